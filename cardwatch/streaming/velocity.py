"""The streaming velocity job: topic -> decode -> validate -> watermark ->
sliding-window count per card -> JSON alert records appended once each.

The windowed aggregate keeps one small state row per card and open window
(count and last transaction), pre-aggregates before its one shuffle, and
emits a window once the watermark (5 s behind the greatest event time seen)
passes its end. State, the watermark and consumed positions live in the
checkpoint, so a restart neither loses an open window nor repeats an alert;
the file sink's commit log makes each alert appear once.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor, wait

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardwatch.functions.timeparse import iso_instant
from cardwatch.operators import records, velocity
from cardwatch.schemas import SIGNAL_ALERT_FIELDS
from cardwatch.session import use_utc

WATERMARK_DELAY = "5 seconds"
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def configure(spark: SparkSession) -> None:
    """Session settings for stateful streaming: UTC, RocksDB state (spills
    to local disk) with changelog checkpointing.

    With changelog checkpointing a micro-batch commits only the state rows
    it changed; full snapshots are uploaded by background maintenance
    instead of on every batch. Settings the session already holds are kept."""
    use_utc(spark)
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", "").endswith("HDFSBackedStateStoreProvider") \
            or not spark.conf.get("spark.sql.streaming.stateStore.providerClass", ""):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    changelog = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
    if spark.conf.get(changelog, None) is None:
        spark.conf.set(changelog, "true")


def accepted_with_watermark(messages: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Decode and validate messages, then track event time with a watermark
    ``delay`` behind the greatest event time seen; rejected messages are left
    out."""
    return records.accepted_transactions(messages).withWatermark("event_time", delay)


def velocity_stream(messages: DataFrame, threshold: int = velocity.THRESHOLD,
                    size_s: int = velocity.WINDOW_SECONDS, slide_s: int = velocity.SLIDE_SECONDS,
                    delay: str = WATERMARK_DELAY, detected_at: Column | None = None) -> DataFrame:
    """Velocity alerts over a message stream; each closed window alerts once.
    ``detected_at`` defaults to the micro-batch's processing time."""
    tx = accepted_with_watermark(messages, delay)
    return velocity.velocity_alerts(tx, threshold, size_s, slide_s,
                                    detected_at=F.current_timestamp() if detected_at is None else detected_at)


def start_json_sink(alerts: DataFrame, folder: str, checkpoint: str, name: str | None = None,
                    trigger: dict | None = None) -> StreamingQuery:
    """Append alerts as one JSON record per line (no key) to ``folder``."""
    w = (records.signal_alert_records(alerts).writeStream.format("text").outputMode("append")
         .option("checkpointLocation", checkpoint))
    if name:
        w = w.queryName(name)
    if trigger:
        w = w.trigger(**trigger)
    return w.start(folder)


def read_json_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alert records written by a JSON sink, back as alert columns (times as
    instants, details as JSON text). Only committed files are read."""
    schema = ("alert_id string, transaction_id string, card_id string, amount double, signal_type string, "
              "score double, window_start string, window_end string, detected_at string, details string")
    raw = spark.read.text(folder)
    rows = raw.select(F.from_json("value", schema).alias("r")).select("r.*")
    return rows.select(
        "alert_id", "transaction_id", "card_id", "amount", "signal_type", "score",
        iso_instant("window_start").alias("window_start"), iso_instant("window_end").alias("window_end"),
        iso_instant("detected_at").alias("detected_at"), "details").select(*SIGNAL_ALERT_FIELDS)


def drain(query: StreamingQuery, late_dir: str | None = None) -> list[dict]:
    """Run ``query`` until its source has nothing more, stop it and return its
    progress reports (watermark, rows dropped as late, durations).

    Spark keeps only the latest reports, so they are fetched while the query runs.
    With ``late_dir``, micro-batches that dropped late rows are added to a table
    there: ``batch_id``, the ``watermark`` and how many window rows were ``dropped``.
    """
    reports: dict[int, dict] = {}

    def fetch() -> None:
        # an idle trigger repeats the number of the batch to come, without its rows
        for p in query.recentProgress:
            if p["numInputRows"] or p["batchId"] not in reports or dropped_rows([p]):
                reports[p["batchId"]] = p

    with ThreadPoolExecutor(1) as pool:
        try:
            done = pool.submit(query.processAllAvailable)
            while not wait([done], timeout=1).done:
                fetch()
            done.result()
        finally:
            fetch()
            query.stop()
    progress = list(reports.values())
    late = [(p["batchId"], p["eventTime"].get("watermark"), dropped_rows([p])) for p in progress if dropped_rows([p])]
    if late_dir and late:
        query_rows = SparkSession.active().createDataFrame(late, "batch_id bigint, watermark string, dropped bigint")
        query_rows.withColumn("watermark", F.to_timestamp("watermark")).coalesce(1).write.mode("append").parquet(late_dir)
    return progress


def dropped_rows(progress: list[dict]) -> int:
    """Window rows dropped as late, summed over a query's progress reports."""
    total = 0
    for p in progress:
        for op in p.get("stateOperators", []) or []:
            total += int(op.get("numRowsDroppedByWatermark", 0) or 0)
    return total
