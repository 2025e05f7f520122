"""Velocity signal: too many transactions of one card in a sliding window.

Every transaction falls in ``size / slide`` windows aligned to the epoch. On a stream
the aggregate is keyed by card and window. In batch, each row is shuffled once, to its
card's bucket of an hour, summed up in panes there, and only then put into windows; a
busy card spreads over many buckets rather than one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.alerts import as_alerts, capped_score

THRESHOLD = 10
WINDOW_SECONDS = 60
SLIDE_SECONDS = 10
BUCKET_SECONDS = 3600


def _check(threshold: int, size_s: int, slide_s: int) -> None:
    if threshold < 1:
        raise ValueError("threshold must be at least 1")
    if not 0 < slide_s <= size_s:
        raise ValueError("slide must be positive and no larger than the window")


def windowed(tx: DataFrame, size_s: int = WINDOW_SECONDS, slide_s: int = SLIDE_SECONDS):
    """Group usable rows (card and event time present) by card and window;
    repeated rows count each time."""
    rows = tx.where(F.col("card_id").isNotNull() & F.col("event_time").isNotNull())
    if slide_s == size_s:
        w = F.window("event_time", f"{size_s} seconds")
    else:
        w = F.window("event_time", f"{size_s} seconds", f"{slide_s} seconds")
    return rows.groupBy("card_id", w.alias("window"))


def window_counts(tx: DataFrame, size_s: int = WINDOW_SECONDS, slide_s: int = SLIDE_SECONDS) -> DataFrame:
    """Transactions per card in every window holding at least one row."""
    _check(1, size_s, slide_s)
    return (windowed(tx, size_s, slide_s).agg(F.count(F.lit(1)).alias("transaction_count"))
            .select("card_id", F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "transaction_count"))


def last_row(tx: DataFrame) -> Column:
    """Aggregate: the row with the greatest event time, then the greatest
    transaction id; among repeats of that id, the last delivered."""
    delivery = [c for c in ("ingested_at", "kafka_partition", "kafka_offset") if c in tx.columns]
    return F.max(F.struct("event_time", "transaction_id", *delivery, "amount"))


def _whole(value: Column, unit: int) -> Column:
    """How many whole units lie in an integer, rounded down."""
    return ((value - F.pmod(value, F.lit(unit))) / unit).cast("long")


def windows_from_panes(tx: DataFrame, size_s: int, slide_s: int, spent_over: float | None = None) -> DataFrame:
    """``card_id``, ``window_start``, ``window_end``, ``_last`` and ``n`` of every window.
    With ``spent_over``, also ``total``, the sum of the amounts, of windows where it can
    exceed that.

    A pane is a stretch that no window cuts. A window is made once, by the last pane with
    rows in it, which also sees the panes before it. Windows belong to the bucket in which
    they start, so a bucket also holds the panes that its last windows reach."""
    pane_s = math.gcd(size_s, slide_s)
    width, step = size_s // pane_s, slide_s // pane_s
    bucket = max(BUCKET_SECONDS // pane_s, width)
    pane, number = F.col("_pane"), F.col("_bucket")
    placed = _whole(F.unix_micros("event_time"), pane_s * 1_000_000)
    rows = tx.where(F.col("card_id").isNotNull() & F.col("event_time").isNotNull()).withColumn("_pane", placed)
    own = _whole(pane, bucket)
    reached = F.when(F.pmod(pane, F.lit(bucket)) < width - 1, F.array(own, own - 1)).otherwise(F.array(own))
    # rows travel with one form of their time
    panes = (rows.withColumn("_bucket", F.explode(reached)).drop("_pane").repartition("card_id", "_bucket").withColumn("_pane", placed).groupBy("card_id", "_bucket", "_pane")
             .agg(last_row(tx).alias("_last"), F.count(F.lit(1)).alias("_n"), *([] if spent_over is None else [F.sum("amount").alias("_sum")])))
    order = Window.partitionBy("card_id", "_bucket").orderBy("_pane")
    near = order.rangeBetween(-(width - 1), 0)
    measures = ["_n"] if spent_over is None else ["_n", "_sum"]
    seen = panes.select("*", F.lead("_pane").over(order).alias("_next"), F.collect_list(F.struct("_pane", *measures)).over(near).alias("_near"))
    if spent_over is not None:
        # these panes hold all of the windows made here; sums of amounts differ by their order
        seen = seen.withColumn("_most", F.sum("_sum").over(near)).where(F.col("_most") > spent_over - 1)
    first = F.greatest(pane - (width - 1), number * bucket)
    first = first + F.pmod(-first, F.lit(step))
    last = F.least(pane, (number + 1) * bucket - 1, F.col("_next") - width)
    made = seen.withColumn("_start", F.explode(F.when(first <= last, F.sequence(first, last, F.lit(step).cast("long")))))

    def within(measure: str, zero: Column) -> Column:
        return F.aggregate("_near", zero, lambda total, p: total + F.when(p["_pane"] >= F.col("_start"), p[measure]).otherwise(zero))

    total = [] if spent_over is None else [within("_sum", F.lit(0.0)).alias("total")]
    return made.select("card_id", F.timestamp_seconds(F.col("_start") * pane_s).alias("window_start"),
                       F.timestamp_seconds(F.col("_start") * pane_s + size_s).alias("window_end"), "_last",
                       within("_n", F.lit(0).cast("long")).alias("n"), *total)


def window_last_transaction(tx: DataFrame, size_s: int = WINDOW_SECONDS,
                            slide_s: int = SLIDE_SECONDS, having: Column | None = None) -> DataFrame:
    """Per card and window: the row count and the last row, which names a
    velocity alert. Windows for which the aggregate ``having`` is not true are left out."""
    _check(1, size_s, slide_s)
    if having is None and not tx.isStreaming:
        windows = windows_from_panes(tx, size_s, slide_s)
    else:
        grouped = windowed(tx, size_s, slide_s).agg(last_row(tx).alias("_last"), F.count(F.lit(1)).alias("n"),
                                                    (F.lit(True) if having is None else having).alias("_having"))
        windows = grouped.where("_having").select("card_id", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "_last", "n")
    return windows.select("card_id", "window_start", "window_end", F.col("_last.transaction_id").alias("transaction_id"),
                          F.col("_last.event_time").alias("event_time"), F.col("_last.amount").alias("amount"), "n")


def velocity_alerts(tx: DataFrame, threshold: int = THRESHOLD, size_s: int = WINDOW_SECONDS,
                    slide_s: int = SLIDE_SECONDS, detected_at: Column | None = None,
                    having: Column | None = None) -> DataFrame:
    """One scored alert per card and window holding more than ``threshold`` rows.

    Overlapping windows alert independently. The score is the relative
    excess over the threshold, capped at 1. ``having`` is a further condition
    on a window's rows, as an aggregate.
    """
    _check(threshold, size_s, slide_s)
    t = float(threshold)
    details = F.to_json(F.struct(F.col("n").alias("transaction_count"),
                                 F.lit(threshold).alias("threshold"),
                                 F.lit(size_s).alias("window_seconds")))
    hits = (window_last_transaction(tx, size_s, slide_s, having)
            .where(F.col("n") > threshold)
            .withColumn("score", capped_score((F.col("n") - F.lit(t)) / F.lit(t)))
            .withColumn("details", details))
    return as_alerts(hits, "velocity", detected_at, per_transaction=False)


def velocity_tumbling(tx: DataFrame, threshold: int = THRESHOLD, size_s: int = WINDOW_SECONDS,
                      detected_at: Column | None = None) -> DataFrame:
    """The velocity signal over tumbling windows (slide equal to size)."""
    return velocity_alerts(tx, threshold, size_s, size_s, detected_at)


def velocity_near_threshold(tx: DataFrame, threshold: int = THRESHOLD, margin: int = 3,
                            size_s: int = WINDOW_SECONDS, slide_s: int = SLIDE_SECONDS) -> DataFrame:
    """Windows whose count lies in ``[threshold - margin + 1, threshold]``:
    the ones a lower threshold would start to alert on."""
    counts = window_counts(tx, size_s, slide_s)
    return counts.where(F.col("transaction_count").between(threshold - margin + 1, threshold))


# The velocity alerts stated in DuckDB SQL over the ``card_transactions``
# table: every row is expanded into the six windows holding it, and the last
# row of each window (greatest event time, then id) names the alert.
VELOCITY_ALERTS_SQL = """
WITH usable AS (
    SELECT card_id, transaction_id, amount, ingested_at, epoch_us(event_time) AS us
    FROM card_transactions
    WHERE card_id IS NOT NULL AND event_time IS NOT NULL
), placed AS (
    SELECT u.*, (CAST(floor(us / 10000000) AS BIGINT) - k) * 10000000 AS ws
    FROM usable u, range(0, 6) AS t(k)
), ranked AS (
    SELECT card_id, ws, transaction_id, amount,
           count(*) OVER (PARTITION BY card_id, ws) AS n,
           row_number() OVER (PARTITION BY card_id, ws ORDER BY us DESC, transaction_id DESC, ingested_at DESC, amount DESC NULLS LAST) AS rn
    FROM placed
)
SELECT sha256(concat_ws('|', 'velocity', card_id, CAST(ws // 1000 AS VARCHAR),
                        CAST((ws + 60000000) // 1000 AS VARCHAR))) AS alert_id,
       transaction_id, card_id, amount, 'velocity' AS signal_type,
       least(1.0, round((n - 10) / 10.0, 3)) AS score,
       make_timestamp(ws) AS window_start,
       make_timestamp(ws + 60000000) AS window_end,
       make_timestamp(ws + 65000000) AS detected_at,
       CAST(json_object('transaction_count', n, 'threshold', 10, 'window_seconds', 60) AS VARCHAR) AS details
FROM ranked
WHERE rn = 1 AND n > 10
"""

# The velocity alerts over tumbling one-minute windows, in DuckDB SQL: each
# row lies in exactly one window.
VELOCITY_TUMBLING_SQL = """
WITH usable AS (
    SELECT card_id, transaction_id, amount, ingested_at, epoch_us(event_time) AS us
    FROM card_transactions
    WHERE card_id IS NOT NULL AND event_time IS NOT NULL
), placed AS (
    SELECT u.*, CAST(floor(us / 60000000) AS BIGINT) * 60000000 AS ws
    FROM usable u
), ranked AS (
    SELECT card_id, ws, transaction_id, amount,
           count(*) OVER (PARTITION BY card_id, ws) AS n,
           row_number() OVER (PARTITION BY card_id, ws ORDER BY us DESC, transaction_id DESC, ingested_at DESC, amount DESC NULLS LAST) AS rn
    FROM placed
)
SELECT sha256(concat_ws('|', 'velocity', card_id, CAST(ws // 1000 AS VARCHAR),
                        CAST((ws + 60000000) // 1000 AS VARCHAR))) AS alert_id,
       transaction_id, card_id, amount, 'velocity' AS signal_type,
       least(1.0, round((n - 10) / 10.0, 3)) AS score,
       make_timestamp(ws) AS window_start,
       make_timestamp(ws + 60000000) AS window_end,
       make_timestamp(ws + 65000000) AS detected_at,
       CAST(json_object('transaction_count', n, 'threshold', 10, 'window_seconds', 60) AS VARCHAR) AS details
FROM ranked
WHERE rn = 1 AND n > 10
"""

# Transactions per card and sliding window, in DuckDB SQL.
WINDOW_COUNTS_SQL = """
WITH usable AS (
    SELECT card_id, epoch_us(event_time) AS us
    FROM card_transactions
    WHERE card_id IS NOT NULL AND event_time IS NOT NULL
), placed AS (
    SELECT card_id, (CAST(floor(us / 10000000) AS BIGINT) - k) * 10000000 AS ws
    FROM usable, range(0, 6) AS t(k)
)
SELECT card_id, make_timestamp(ws) AS window_start, make_timestamp(ws + 60000000) AS window_end,
       count(*) AS transaction_count
FROM placed
GROUP BY card_id, ws
"""

# Windows holding 8 to 10 transactions (threshold 10, margin 3), in DuckDB SQL.
VELOCITY_NEAR_THRESHOLD_SQL = """
WITH usable AS (
    SELECT card_id, epoch_us(event_time) AS us
    FROM card_transactions
    WHERE card_id IS NOT NULL AND event_time IS NOT NULL
), placed AS (
    SELECT card_id, (CAST(floor(us / 10000000) AS BIGINT) - k) * 10000000 AS ws
    FROM usable, range(0, 6) AS t(k)
)
SELECT card_id, make_timestamp(ws) AS window_start, make_timestamp(ws + 60000000) AS window_end,
       count(*) AS transaction_count
FROM placed
GROUP BY card_id, ws
HAVING count(*) BETWEEN 8 AND 10
"""

# The last row of each card and sliding window, in DuckDB SQL. Among copies of
# one id, which may differ in amount, the last delivered is taken.
WINDOW_LAST_TRANSACTION_SQL = """
WITH usable AS (
    SELECT card_id, transaction_id, amount, event_time, ingested_at, epoch_us(event_time) AS us
    FROM card_transactions
    WHERE card_id IS NOT NULL AND event_time IS NOT NULL
), placed AS (
    SELECT u.*, (CAST(floor(us / 10000000) AS BIGINT) - k) * 10000000 AS ws
    FROM usable u, range(0, 6) AS t(k)
), ranked AS (
    SELECT card_id, ws, transaction_id, event_time, amount,
           count(*) OVER (PARTITION BY card_id, ws) AS n,
           row_number() OVER (PARTITION BY card_id, ws ORDER BY us DESC, transaction_id DESC, ingested_at DESC, amount DESC NULLS LAST) AS rn
    FROM placed
)
SELECT card_id, make_timestamp(ws) AS window_start, make_timestamp(ws + 60000000) AS window_end,
       transaction_id, event_time, amount, n
FROM ranked
WHERE rn = 1
"""
