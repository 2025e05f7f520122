"""Data-quality checks over the landed history and the raw feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.operators.history import HISTORY_COLUMNS

WATERMARK_DELAY_SECONDS = 5


def dedup_history(tx: DataFrame) -> DataFrame:
    """One row per transaction id: the first delivered copy, values as
    stored, with ``copies`` the number of rows the id had."""
    payload = F.struct(*[F.col(c) for c in HISTORY_COLUMNS if c != "transaction_id"])
    g = tx.groupBy("transaction_id").agg(F.min_by(payload, F.col("ingested_at")).alias("_r"),
                                         F.count(F.lit(1)).alias("copies"))
    return g.select("transaction_id", *[F.col(f"_r.{c}").alias(c) for c in HISTORY_COLUMNS if c != "transaction_id"],
                    "copies")


def duplicate_transactions(tx: DataFrame) -> DataFrame:
    """Transaction ids delivered more than once, with how often and when."""
    g = tx.groupBy("transaction_id").agg(
        F.min_by("card_id", "ingested_at").alias("card_id"),
        F.count(F.lit(1)).alias("copies"),
        F.min("ingested_at").alias("first_ingested_at"), F.max("ingested_at").alias("last_ingested_at"))
    return g.where(F.col("copies") > 1)


def feed_redeliveries(feed: DataFrame) -> DataFrame:
    """Messages (same key and text) delivered more than once."""
    first = F.min(F.struct("kafka_timestamp", "kafka_partition", "kafka_offset"))
    g = feed.groupBy("kafka_key", "kafka_value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("kafka_timestamp").alias("first_arrival"), F.max("kafka_timestamp").alias("last_arrival"),
        first.alias("_f"))
    return g.where(F.col("copies") > 1).select(
        "kafka_key", "kafka_value", "copies", "first_arrival", "last_arrival",
        F.col("_f.kafka_partition").alias("first_partition"), F.col("_f.kafka_offset").alias("first_offset"))


def late_arrivals(tx: DataFrame, delay_s: int = WATERMARK_DELAY_SECONDS, bucket_s: int = 1) -> DataFrame:
    """Rows that a ``delay_s`` watermark over arrival order would drop.

    The watermark of a row is the greatest event time among rows that landed
    strictly earlier, minus the delay. It is a running maximum over arrival
    time, computed in two distributed steps: the maximum per arrival bucket
    (whose running maximum over the bucket table is small, its size set by
    the time span), then the running maximum inside each bucket. Rows with
    no landing time have no place in arrival order and are left out.
    """
    b_us = bucket_s * 1_000_000
    rows = (tx.where(F.col("event_time").isNotNull() & F.col("ingested_at").isNotNull())
            .select("transaction_id", "card_id", "event_time", "ingested_at",
                    F.unix_micros("ingested_at").alias("_i"), F.unix_micros("event_time").alias("_e"))
            .withColumn("_b", F.floor(F.col("_i") / b_us).cast("long")))
    per_bucket = rows.groupBy("_b").agg(F.max("_e").alias("_m"))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.select("_b", F.max("_m").over(before).alias("_prior"))
    inside = Window.partitionBy("_b").orderBy("_i").rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_in", F.max("_e").over(inside)).join(prefix, "_b")
    top = F.greatest("_prior", "_in")
    wm = top - F.lit(delay_s * 1_000_000)
    out = rows.withColumn("_wm", wm).where(F.col("_wm").isNotNull() & (F.col("_e") <= F.col("_wm")))
    return out.select("transaction_id", "card_id", "event_time", "ingested_at",
                      F.timestamp_micros("_wm").alias("watermark"),
                      F.floor((F.col("_wm") - F.col("_e")) / 1000).cast("long").alias("lateness_ms"))


# Transaction ids delivered more than once, in DuckDB SQL over ``card_transactions``.
DUPLICATE_TRANSACTIONS_SQL = """
SELECT transaction_id, max(card_id) AS card_id, count(*) AS copies,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM card_transactions
GROUP BY transaction_id
HAVING count(*) > 1
"""

# Messages delivered more than once, in DuckDB SQL.
FEED_REDELIVERIES_SQL = """
WITH r AS (
    SELECT kafka_key, kafka_value, kafka_partition, kafka_offset,
           row_number() OVER w AS rn,
           count(*) OVER g AS copies,
           min(kafka_timestamp) OVER g AS first_arrival,
           max(kafka_timestamp) OVER g AS last_arrival
    FROM transaction_feed
    WINDOW g AS (PARTITION BY kafka_key, kafka_value),
           w AS (PARTITION BY kafka_key, kafka_value ORDER BY kafka_timestamp, kafka_partition, kafka_offset)
)
SELECT kafka_key, kafka_value, copies, first_arrival, last_arrival,
       kafka_partition AS first_partition, kafka_offset AS first_offset
FROM r
WHERE rn = 1 AND copies > 1
"""

# Rows a 5-second watermark over arrival order would drop, in DuckDB SQL: the
# watermark is the running maximum event time over strictly earlier landings.
LATE_ARRIVALS_SQL = """
WITH r AS (
    SELECT transaction_id, card_id, event_time, ingested_at,
           epoch_us(event_time) AS e, epoch_us(ingested_at) AS i
    FROM card_transactions
    WHERE event_time IS NOT NULL AND ingested_at IS NOT NULL
), w AS (
    SELECT *, max(e) OVER (ORDER BY i RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000000 AS wm
    FROM r
)
SELECT transaction_id, card_id, event_time, ingested_at,
       make_timestamp(wm) AS watermark,
       CAST(floor((wm - e) / 1000.0) AS BIGINT) AS lateness_ms
FROM w
WHERE wm IS NOT NULL AND e <= wm
"""
