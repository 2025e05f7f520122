"""Shared steps over the landed transaction history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HISTORY_COLUMNS = ["transaction_id", "card_id", "amount", "currency", "merchant",
                   "country", "city", "event_time", "is_fraud_label", "ingested_at"]


def first_delivered(tx: DataFrame, columns: list[str] | None = None, order: Column | None = None) -> DataFrame:
    """One row per ``transaction_id``: the copy with the smallest ``ingested_at``,
    or the smallest ``order`` where that is given.

    Copies of an id carry one payload, so the choice among equal arrival times
    does not matter. The aggregate is keyed by the id alone; partial
    aggregation runs before the shuffle.
    """
    columns = [c for c in (columns or tx.columns) if c != "transaction_id"]
    if order is None and "ingested_at" in tx.columns:
        order = F.col("ingested_at")
    payload = F.struct(*[F.col(c) for c in columns])
    if order is None:
        picked = F.first(payload)
    else:
        picked = F.min_by(payload, order)
    return (tx.groupBy("transaction_id").agg(picked.alias("_r"))
            .select("transaction_id", *[F.col(f"_r.{c}").alias(c) for c in columns]))


def signal_rows(tx: DataFrame) -> DataFrame:
    """The first delivery of each transaction with the columns the
    per-transaction signals read (card, event time, amount, country).

    The deviation and geography signals both start here, so when they run
    in one plan the scan, the shuffle by ``transaction_id`` and the
    aggregate are the same subplan and Spark computes them once."""
    cols = ["transaction_id", "card_id", "event_time", "amount",
            F.col("country") if "country" in tx.columns else F.lit(None).cast("string").alias("country")]
    if "ingested_at" in tx.columns:
        cols.append("ingested_at")
    return first_delivered(tx.select(*cols), ["card_id", "event_time", "amount", "country"])


def lookback_buckets(rows: DataFrame, time_col: str, lookback: int, bucket: int) -> DataFrame:
    """Spread each card's rows over event-time buckets so no card lands in one task.

    ``time_col`` is an integer time (for example epoch microseconds) and
    ``lookback`` and ``bucket`` are in its unit. A row belongs to bucket
    ``floor(time / bucket)``; when it lies within ``lookback`` of the bucket's
    end it is also copied into the next bucket as context (``_context`` true).
    A frame of ``lookback`` before any non-context row then lies wholly inside
    its bucket, so windows partitioned by ``(card_id, _bucket)`` give the same
    answers as per-card windows, and a card's work spreads over its buckets.
    """
    if bucket < lookback:
        raise ValueError("bucket must be at least lookback")
    t = F.col(time_col)
    b0 = F.floor(t / F.lit(bucket)).cast("long")
    spills = (t - b0 * F.lit(bucket)) >= F.lit(bucket - lookback)
    offsets = F.when(spills, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    return (rows.withColumn("_off", F.explode(offsets))
            .withColumn("_bucket", b0 + F.col("_off"))
            .withColumn("_context", F.col("_off") == 1)
            .drop("_off"))


def within_lookback(points: DataFrame, values: DataFrame, length: int, keep: list[str] | None = None) -> DataFrame:
    """For each of ``points`` (``transaction_id``, ``card_id``, ``at``, and the columns to
    ``keep``): ``n``, how many of its card's ``values`` (``card_id``, ``at``, ``value``) lie
    in ``[at - length, at)``, and ``greatest``, the greatest value among them.

    Time is cut into panes of that length, so a lookback covers the end of one pane and
    the beginning of the next. Both are running aggregates, linear in the rows.
    """
    keep = keep or []
    ends = F.array(F.struct(F.lit(False).alias("begins"), F.col("at")), F.struct(F.lit(True).alias("begins"), (F.col("at") - length).alias("at")))
    asked = points.select("transaction_id", "card_id", *keep, F.explode(ends).alias("_e")).select("transaction_id", "card_id", *keep, "_e.*")
    given = values.where("card_id is not null and at is not null").select("card_id", "at", "value", F.lit(True).alias("given"))
    rows = asked.unionByName(given, allowMissingColumns=True).withColumn("_pane", F.floor(F.col("at") / length))
    pane = Window.partitionBy("card_id", "_pane")
    before = pane.orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    since = pane.orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def part(f, column: str) -> Column:
        return F.when(F.col("begins"), f(column).over(since)).otherwise(f(column).over(before))

    parts = rows.select("transaction_id", *keep, "begins", part(F.count, "given").alias("n"), part(F.max, "value").alias("greatest"))
    return (parts.where("begins is not null").groupBy("transaction_id")
            .agg(*[F.first(c).alias(c) for c in keep], F.sum("n").alias("n"), F.max("greatest").alias("greatest")))
