"""Incidents: a card's alerts whose windows overlap or touch, directly or in a chain.

Windows are first merged among the alerts of one card that begin in the same hour.
What remains of an hour are stretches that do not touch, and only those are merged
across hours. So an attacked card's alerts spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.timeparse import iso_instant

_HOUR_US = 3_600_000_000


def _chains(rows: DataFrame, by: list[str], low: str, high: str, name: str) -> DataFrame:
    """Number the chains of touching intervals within each group of ``by``."""
    ordered = Window.partitionBy(*by).orderBy(low, high)
    reached = F.max(high).over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    starts = rows.withColumn("_new", F.when(F.col(low) > reached, 1).otherwise(0))
    return starts.withColumn(name, F.sum("_new").over(ordered.rowsBetween(Window.unboundedPreceding, 0))).drop("_new")


def assign_incidents(alerts: DataFrame) -> DataFrame:
    """All alerts with ``incident_start`` and ``incident_end``, the limits of the
    incident that each belongs to, or the ``reason`` why it belongs to none: no card
    (``missing_card_id``), an unreadable time (``bad_window``), or a window that ends
    before it starts (``reversed_window``). Repeated alerts share an incident."""
    low, high = F.unix_micros(iso_instant("window_start")), F.unix_micros(iso_instant("window_end"))
    read = alerts.withColumn("_low", low).withColumn("_high", high)
    reason = (F.when(F.col("card_id").isNull(), "missing_card_id").when(F.col("_low").isNull() | F.col("_high").isNull(), "bad_window")
              .when(F.col("_low") > F.col("_high"), "reversed_window"))
    read = read.withColumn("reason", reason)
    hours = _chains(read.where("reason is null").withColumn("_hour", F.expr(f"_low div {_HOUR_US}")), ["card_id", "_hour"], "_low", "_high", "_piece")
    pieces = hours.groupBy("card_id", "_hour", "_piece").agg(F.min("_low").alias("_from"), F.max("_high").alias("_to"))
    whole = Window.partitionBy("card_id", "_chain")
    pieces = (_chains(pieces, ["card_id"], "_from", "_to", "_chain")
              .select("card_id", "_hour", "_piece", F.timestamp_micros(F.min("_from").over(whole)).alias("incident_start"),
                      F.timestamp_micros(F.max("_to").over(whole)).alias("incident_end")))
    columns = [*alerts.columns, "incident_start", "incident_end", "reason"]
    left_out = read.where("reason is not null").withColumns({c: F.lit(None).cast("timestamp") for c in ("incident_start", "incident_end")})
    return hours.join(pieces, ["card_id", "_hour", "_piece"]).select(*columns).unionByName(left_out.select(*columns))


def incident_summary(assigned: DataFrame) -> DataFrame:
    """One row per incident: its alerts, transactions, signals and highest score."""
    score = F.when(~F.isnan("score"), F.col("score"))
    return (assigned.where("reason is null").groupBy("card_id", "incident_start", "incident_end")
            .agg(F.count(F.lit(1)).alias("alert_count"), F.count_distinct("transaction_id").alias("transaction_count"),
                 F.array_sort(F.collect_set("signal_type")).alias("signals"), F.max(score).alias("max_score")))


# Incidents by one pass over each card's alerts, in DuckDB SQL.
ALERT_INCIDENTS_SQL = r"""
WITH read AS (
    SELECT *, CASE WHEN regexp_full_match(window_start, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?') THEN try_cast(window_start AS TIMESTAMPTZ) END AS low,
           CASE WHEN regexp_full_match(window_end, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?') THEN try_cast(window_end AS TIMESTAMPTZ) END AS high
    FROM card_alerts
), marked AS (
    SELECT *, CASE WHEN low <= max(high) OVER (PARTITION BY card_id ORDER BY low, high ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 0 ELSE 1 END AS new
    FROM read
    WHERE card_id IS NOT NULL AND low <= high
), chained AS (
    SELECT *, sum(new) OVER (PARTITION BY card_id ORDER BY low, high ROWS UNBOUNDED PRECEDING) AS chain
    FROM marked
)
SELECT card_id, min(low)::TIMESTAMP AS incident_start, max(high)::TIMESTAMP AS incident_end, count(*) AS alert_count,
       count(DISTINCT transaction_id) AS transaction_count,
       coalesce(list_sort(list(DISTINCT signal_type) FILTER (signal_type IS NOT NULL)), []) AS signals,
       max(score) FILTER (NOT isnan(score)) AS max_score
FROM chained
GROUP BY card_id, chain
"""
