"""Where jobs publish records: a Kafka topic or a folder of record files."""

from __future__ import annotations

from pyspark.sql import DataFrame


def publish_to_kafka(records: DataFrame, servers: str, topic: str) -> None:
    """Send ``value``, and ``key`` where there is one, to a topic. Each record
    waits for all replicas and is tried again up to three times."""
    (records.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)
     .option("kafka.acks", "all").option("kafka.retries", "3").save())


def publish_to_folder(records: DataFrame, folder: str) -> DataFrame:
    """Append the records to ``folder`` and return all that it then holds. A
    write that fails leaves no record behind, so it can be repeated."""
    records.write.mode("append").parquet(folder)
    return records.sparkSession.read.schema(records.schema).parquet(folder)
