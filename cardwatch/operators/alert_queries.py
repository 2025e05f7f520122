"""Queries over the stored alert table: listings, lookups and statistics.

The table keeps times as ISO-8601 text; every ordering and bucketing reads
them as instants first, so ``Z``, ``+00:00`` and other offsets sort together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.timeparse import iso_instant
from cardwatch.schemas import ALERT_FIELDS

DEFAULT_LIMIT = 50
MAX_LIMIT = 500
SIGNALS = ("velocity", "amount_deviation", "geography")


def _filter_value(v: str | None) -> str | None:
    return v if v else None


def alerts_filter(alerts: DataFrame, signal_type: str | None = None, card_id: str | None = None) -> DataFrame:
    """Alerts of an optional signal type and card; exact equality, and an
    empty or missing value means no filter."""
    out = alerts
    if _filter_value(signal_type) is not None:
        out = out.where(F.col("signal_type") == F.lit(signal_type))
    if _filter_value(card_id) is not None:
        out = out.where(F.col("card_id") == F.lit(card_id))
    return out


def alerts_filtered_total(alerts: DataFrame, signal_type: str | None = None,
                          card_id: str | None = None) -> DataFrame:
    """One row: the number of alerts matching the list filters."""
    return alerts_filter(alerts, signal_type, card_id).agg(F.count(F.lit(1)).alias("total"))


def _check_page(limit: int, offset: int) -> None:
    if not 1 <= limit <= MAX_LIMIT:
        raise ValueError(f"limit must lie in [1, {MAX_LIMIT}]")
    if offset < 0:
        raise ValueError("offset must not be negative")


def alerts_page(alerts: DataFrame, signal_type: str | None = None, card_id: str | None = None,
                limit: int = DEFAULT_LIMIT, offset: int = 0) -> DataFrame:
    """One page of the filtered alerts, newest first.

    Order: detection instant descending with unreadable times first, then
    alert id. The page is a top-(offset + limit) selection, planned as
    ``TakeOrderedAndProject`` so no global sort of the table is needed.
    """
    _check_page(limit, offset)
    keyed = alerts_filter(alerts, signal_type, card_id).withColumn("_t", iso_instant("detected_at"))
    top = keyed.orderBy(F.col("_t").desc_nulls_first(), F.col("alert_id").asc_nulls_first()).limit(offset + limit)
    ranked = top.withColumn("position", F.row_number().over(
        Window.orderBy(F.col("_t").desc_nulls_first(), F.col("alert_id").asc_nulls_first())).cast("long"))
    return ranked.where(F.col("position") > offset).select("position", *ALERT_FIELDS)


def alerts_recent(alerts: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """The newest ``limit`` alerts; the first page of an unfiltered listing."""
    return alerts_page(alerts, None, None, limit, 0)


def alert_lookup(alerts: DataFrame, alert_id: str) -> DataFrame:
    """The alert with this exact id, or no rows."""
    return alerts.where(F.col("alert_id") == F.lit(alert_id))


def alerts_by_signal(alerts: DataFrame) -> DataFrame:
    """Row count per stored signal type, exact text; null is its own group."""
    return alerts.groupBy("signal_type").agg(F.count(F.lit(1)).alias("alert_count"))


def alert_stats(alerts: DataFrame) -> DataFrame:
    """One row: total, a map of counts per signal type (null under ``"null"``)
    and the mean score rounded half away from zero to 3 places (0.0 when no
    score). Counts are grouped first, so only one row per type meets in the
    final single-row aggregate."""
    per_type = (alerts.groupBy(F.coalesce(F.col("signal_type"), F.lit("null")).alias("k"))
                .agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("s"), F.count("score").alias("c")))
    entries = F.collect_list(F.struct("k", "n"))
    total_score = F.sum("s")
    scored = F.sum("c")
    mean = F.try_divide(total_score, scored)
    return per_type.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_alerts"),
        F.map_from_entries(entries).alias("by_signal_type"),
        F.round(F.coalesce(mean, F.lit(0.0)), 3).cast("double").alias("avg_fraud_score"),
    )


def alert_rollup(alerts: DataFrame, bucket_s: int = 60) -> DataFrame:
    """Alert count and score sum per detection-time bucket and signal type."""
    t = iso_instant("detected_at")
    return (alerts.withColumn("_t", t).where(F.col("_t").isNotNull())
            .groupBy(F.window("_t", f"{bucket_s} seconds").start.alias("bucket_start"), "signal_type")
            .agg(F.count(F.lit(1)).alias("alert_count"),
                 F.coalesce(F.sum("score"), F.lit(0.0)).alias("score_sum")))


def signal_score_summary(alerts: DataFrame) -> DataFrame:
    """Score distribution per signal type, out-of-range scores counted apart."""
    s = F.col("score")
    return alerts.groupBy("signal_type").agg(
        F.count(F.lit(1)).alias("alert_count"),
        F.count(s).alias("scored_count"),
        F.min(s).alias("min_score"), F.max(s).alias("max_score"), F.avg(s).alias("avg_score"),
        F.count_if((s < 0) | (s > 1)).alias("out_of_range_count"),
    )


def card_alert_summary(alerts: DataFrame) -> DataFrame:
    """Per card: alerts, distinct transactions, counts of the three signals,
    highest score and first and last detection instant."""
    t = iso_instant("detected_at")
    sig = F.col("signal_type")
    return (alerts.where(F.col("card_id").isNotNull()).withColumn("_t", t)
            .groupBy("card_id").agg(
                F.count(F.lit(1)).alias("alert_count"),
                F.count_distinct("transaction_id").alias("transaction_count"),
                *[F.count_if(sig == F.lit(n)).alias(f"{n}_count") for n in SIGNALS],
                F.max("score").alias("max_score"),
                F.min("_t").alias("first_detected_at"), F.max("_t").alias("last_detected_at")))


def top_alerted_cards(alerts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` cards with the most alerts, ties by card id."""
    if k < 1:
        raise ValueError("k must be at least 1")
    counts = alerts.where(F.col("card_id").isNotNull()).groupBy("card_id").agg(F.count(F.lit(1)).alias("alert_count"))
    order = [F.col("alert_count").desc(), F.col("card_id").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "card_id", "alert_count")


def multi_signal_cards(alerts: DataFrame) -> DataFrame:
    """Cards hit by two or more of the three signals within one UTC hour."""
    t = iso_instant("detected_at")
    rows = (alerts.where(F.col("card_id").isNotNull() & F.col("signal_type").isin(*SIGNALS))
            .withColumn("_t", t).where(F.col("_t").isNotNull()))
    groups = rows.groupBy("card_id", F.date_trunc("hour", "_t").alias("hour_start")).agg(
        F.array_sort(F.collect_set("signal_type")).alias("signals"),
        F.count(F.lit(1)).alias("alert_count"))
    return groups.where(F.size("signals") >= 2)


def flagged_transactions(alerts: DataFrame) -> DataFrame:
    """One row per transaction named by any alert: alert count, sorted
    distinct signal types, highest score and first detection instant."""
    t = iso_instant("detected_at")
    return (alerts.where(F.col("transaction_id").isNotNull()).withColumn("_t", t)
            .groupBy("transaction_id").agg(
                F.count(F.lit(1)).alias("alert_count"),
                F.array_sort(F.collect_set("signal_type")).alias("signals"),
                F.max("score").alias("max_score"),
                F.min("_t").alias("first_detected_at")))


def signal_overlap(alerts: DataFrame) -> DataFrame:
    """Flagged transactions counted by the exact set of signals naming them."""
    return (flagged_transactions(alerts).groupBy("signals")
            .agg(F.count(F.lit(1)).alias("transaction_count")))


# The alert summary in DuckDB SQL over the ``card_alerts`` table.
ALERT_STATS_SQL = """
WITH per_type AS (
    SELECT coalesce(signal_type, 'null') AS k, count(*) AS n
    FROM card_alerts
    GROUP BY 1
)
SELECT (SELECT count(*) FROM card_alerts) AS total_alerts,
       (SELECT coalesce(map_from_entries(list({'key': k, 'value': n})), MAP {}) FROM per_type) AS by_signal_type,
       (SELECT coalesce(round(avg(score), 3), 0.0) FROM card_alerts) AS avg_fraud_score
"""

# Alert counts per stored signal type, in DuckDB SQL.
ALERTS_BY_SIGNAL_SQL = """
SELECT signal_type, count(*) AS alert_count
FROM card_alerts
GROUP BY signal_type
"""

# The number of alerts the unfiltered listing matches, in DuckDB SQL.
ALERTS_FILTERED_TOTAL_SQL = """
SELECT count(*) AS total FROM card_alerts
"""

# One row per transaction named by any alert, in DuckDB SQL. Detection times
# with an offset are read as instants; those without one are read as UTC.
FLAGGED_TRANSACTIONS_SQL = """
WITH named AS (
    SELECT transaction_id, signal_type, score,
           CASE WHEN regexp_matches(detected_at,
                    '^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?(Z|[+-]\\d{2}:\\d{2})?$')
                THEN CASE WHEN regexp_matches(detected_at, '(Z|[+-]\\d{2}:\\d{2})$')
                          THEN epoch_us(try_cast(detected_at AS TIMESTAMPTZ))
                          ELSE epoch_us(try_cast(detected_at AS TIMESTAMP)) END
           END AS detected_us
    FROM card_alerts
    WHERE transaction_id IS NOT NULL
)
SELECT transaction_id,
       count(*) AS alert_count,
       coalesce(list_sort(list_distinct(list(signal_type) FILTER (WHERE signal_type IS NOT NULL))),
                CAST([] AS VARCHAR[])) AS signals,
       max(score) AS max_score,
       make_timestamp(min(detected_us)) AS first_detected_at
FROM named
GROUP BY transaction_id
"""

# The ten cards with the most alerts (ties by card id), in DuckDB SQL.
TOP_ALERTED_CARDS_SQL = """
WITH counts AS (
    SELECT card_id, count(*) AS alert_count
    FROM card_alerts
    WHERE card_id IS NOT NULL
    GROUP BY card_id
)
SELECT CAST(row_number() OVER (ORDER BY alert_count DESC, card_id ASC) AS INTEGER) AS rank,
       card_id, alert_count
FROM counts
QUALIFY rank <= 10
"""

# Score distribution per stored signal type, in DuckDB SQL.
SIGNAL_SCORE_SUMMARY_SQL = """
SELECT signal_type,
       count(*) AS alert_count,
       count(score) AS scored_count,
       min(score) AS min_score,
       max(score) AS max_score,
       avg(score) AS avg_score,
       count(*) FILTER (WHERE score < 0 OR score > 1) AS out_of_range_count
FROM card_alerts
GROUP BY signal_type
"""

# Per-card alert summary in DuckDB SQL; detection times are read as in
# FLAGGED_TRANSACTIONS_SQL.
CARD_ALERT_SUMMARY_SQL = """
WITH named AS (
    SELECT card_id, transaction_id, signal_type, score,
           CASE WHEN regexp_matches(detected_at,
                    '^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?(Z|[+-]\\d{2}:\\d{2})?$')
                THEN CASE WHEN regexp_matches(detected_at, '(Z|[+-]\\d{2}:\\d{2})$')
                          THEN epoch_us(try_cast(detected_at AS TIMESTAMPTZ))
                          ELSE epoch_us(try_cast(detected_at AS TIMESTAMP)) END
           END AS detected_us
    FROM card_alerts
    WHERE card_id IS NOT NULL
)
SELECT card_id,
       count(*) AS alert_count,
       count(DISTINCT transaction_id) AS transaction_count,
       count(*) FILTER (WHERE signal_type = 'velocity') AS velocity_count,
       count(*) FILTER (WHERE signal_type = 'amount_deviation') AS amount_deviation_count,
       count(*) FILTER (WHERE signal_type = 'geography') AS geography_count,
       max(score) AS max_score,
       make_timestamp(min(detected_us)) AS first_detected_at,
       make_timestamp(max(detected_us)) AS last_detected_at
FROM named
GROUP BY card_id
"""

# Cards hit by two or more of the three signals within one UTC hour of
# detection, in DuckDB SQL; detection times are read as in
# FLAGGED_TRANSACTIONS_SQL.
MULTI_SIGNAL_CARDS_SQL = """
WITH named AS (
    SELECT card_id, signal_type,
           CASE WHEN regexp_matches(detected_at,
                    '^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?(Z|[+-]\\d{2}:\\d{2})?$')
                THEN CASE WHEN regexp_matches(detected_at, '(Z|[+-]\\d{2}:\\d{2})$')
                          THEN epoch_us(try_cast(detected_at AS TIMESTAMPTZ))
                          ELSE epoch_us(try_cast(detected_at AS TIMESTAMP)) END
           END AS detected_us
    FROM card_alerts
    WHERE card_id IS NOT NULL AND signal_type IN ('velocity', 'amount_deviation', 'geography')
)
SELECT card_id,
       make_timestamp(CAST(floor(detected_us / 3600000000.0) AS BIGINT) * 3600000000) AS hour_start,
       list_sort(list_distinct(list(signal_type))) AS signals,
       count(*) AS alert_count
FROM named
WHERE detected_us IS NOT NULL
GROUP BY 1, 2
HAVING count(DISTINCT signal_type) >= 2
"""

# Flagged transactions counted by the exact set of signals naming them, in
# DuckDB SQL.
SIGNAL_OVERLAP_SQL = """
WITH per_tx AS (
    SELECT transaction_id,
           coalesce(list_sort(list_distinct(list(signal_type) FILTER (WHERE signal_type IS NOT NULL))),
                    CAST([] AS VARCHAR[])) AS signals
    FROM card_alerts
    WHERE transaction_id IS NOT NULL
    GROUP BY transaction_id
)
SELECT signals, count(*) AS transaction_count
FROM per_tx
GROUP BY signals
"""

# Alert count and score sum per one-minute detection bucket and signal type,
# in DuckDB SQL; detection times are read as in FLAGGED_TRANSACTIONS_SQL.
ALERT_ROLLUP_SQL = """
WITH named AS (
    SELECT signal_type, score,
           CASE WHEN regexp_matches(detected_at,
                    '^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?(Z|[+-]\\d{2}:\\d{2})?$')
                THEN CASE WHEN regexp_matches(detected_at, '(Z|[+-]\\d{2}:\\d{2})$')
                          THEN epoch_us(try_cast(detected_at AS TIMESTAMPTZ))
                          ELSE epoch_us(try_cast(detected_at AS TIMESTAMP)) END
           END AS detected_us
    FROM card_alerts
)
SELECT make_timestamp(CAST(floor(detected_us / 60000000.0) AS BIGINT) * 60000000) AS bucket_start,
       signal_type,
       count(*) AS alert_count,
       coalesce(sum(score), 0.0) AS score_sum
FROM named
WHERE detected_us IS NOT NULL
GROUP BY 1, 2
"""
