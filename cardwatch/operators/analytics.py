"""Analyses joining stored alerts, landed history, labels and the card master.

Totals that a ratio needs are scalar subqueries, so no query cross-joins or
collects rows to the driver. Joins are plain equi-joins; Spark picks a
broadcast only when its size estimate is under the configured threshold, and
adaptive execution splits skewed join partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.text import norm_country, norm_merchant
from cardwatch.functions.timeparse import iso_instant
from cardwatch.operators import velocity
from cardwatch.operators.history import first_delivered

PERCENTILES = (0.5, 0.95, 0.99)


def _finite(c):
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def _finite_positive(c):
    return _finite(c) & (c > 0)


def _number(c):
    return c.isNotNull() & ~F.isnan(c)


def _flagged_ids(alerts: DataFrame) -> DataFrame:
    """Distinct transaction ids named by any alert."""
    return alerts.where(F.col("transaction_id").isNotNull()).select("transaction_id").distinct()


def _with_flag(tx_one: DataFrame, alerts: DataFrame) -> DataFrame:
    flagged = _flagged_ids(alerts).withColumn("_flagged", F.lit(True))
    return (tx_one.join(flagged, "transaction_id", "left")
            .withColumn("_flagged", F.coalesce("_flagged", F.lit(False))))


def _pct(col: str, p: float):
    """Nearest-rank percentile: the smallest value with at least ``p`` of the
    group at or below it."""
    return F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY {col})")


# ---------------------------------------------------------------- joins

def alert_history_join(alerts: DataFrame, tx: DataFrame) -> DataFrame:
    """Each alert with the transaction it names (one per id) or nulls."""
    wanted = alerts.where(F.col("transaction_id").isNotNull()).select("transaction_id").distinct()
    cand = tx.join(wanted, "transaction_id", "left_semi")
    one = first_delivered(cand.select("transaction_id", "event_time", "amount", "country", "merchant", "ingested_at"),
                          ["event_time", "amount", "country", "merchant"])
    one = one.select("transaction_id", F.lit(True).alias("tx_found"),
                     F.col("event_time").alias("tx_event_time"), F.col("amount").alias("tx_amount"),
                     F.col("country").alias("tx_country"), F.col("merchant").alias("tx_merchant"))
    joined = alerts.select("alert_id", "transaction_id", "card_id", "signal_type", "score").join(
        one, "transaction_id", "left")
    return joined.select("alert_id", "transaction_id", "card_id", "signal_type", "score",
                         F.coalesce("tx_found", F.lit(False)).alias("tx_found"),
                         "tx_event_time", "tx_amount", "tx_country", "tx_merchant")


def alert_window_history(alerts: DataFrame, tx: DataFrame, bucket_s: int = 60) -> DataFrame:
    """For each alert, the card's transactions with event time in the
    alert's ``[window_start, window_end)``.

    A range join: each alert is expanded into the ``bucket_s`` time buckets
    its window touches and joined on ``(card_id, bucket)``, so a busy card is
    compared only with transactions near each window.
    """
    b_us = bucket_s * 1_000_000
    a = (alerts.where(F.col("card_id").isNotNull())
         .select("alert_id", "card_id", iso_instant("window_start").alias("ws"), iso_instant("window_end").alias("we"))
         .where(F.col("ws").isNotNull() & F.col("we").isNotNull() & (F.col("we") > F.col("ws"))))
    first_b = F.floor(F.unix_micros("ws") / b_us).cast("long")
    last_b = F.floor((F.unix_micros("we") - 1) / b_us).cast("long")
    a = a.withColumn("_b", F.explode(F.sequence(first_b, last_b)))
    t = first_delivered(tx.select("transaction_id", "card_id", "event_time", "amount", "country", "ingested_at"),
                        ["card_id", "event_time", "amount", "country"])
    t = (t.where(F.col("card_id").isNotNull() & F.col("event_time").isNotNull())
         .withColumn("_b", F.floor(F.unix_micros("event_time") / b_us).cast("long")))
    j = a.join(t, ["card_id", "_b"]).where((F.col("event_time") >= F.col("ws")) & (F.col("event_time") < F.col("we")))
    return j.select("alert_id", "transaction_id", "event_time", "amount", "country")


# ---------------------------------------------------------------- labels

def _universe(tx: DataFrame) -> DataFrame:
    """Distinct transaction ids with their label (null meaning false)."""
    return (tx.groupBy("transaction_id")
            .agg(F.coalesce(F.bool_or("is_fraud_label"), F.lit(False)).alias("fraud")))


def label_evaluation(alerts: DataFrame, tx: DataFrame) -> DataFrame:
    """Per signal type: confusion counts, precision and recall of its alerts
    against the fraud labels over all distinct transactions."""
    uni = _universe(tx)
    size = uni.select(F.count(F.lit(1))).scalar()
    frauds = uni.select(F.count_if("fraud")).scalar()
    types = alerts.where(F.col("signal_type").isNotNull()).select("signal_type").distinct()
    named = (alerts.where(F.col("signal_type").isNotNull() & F.col("transaction_id").isNotNull())
             .select("signal_type", "transaction_id").distinct())
    hits = (named.join(uni, "transaction_id")
            .groupBy("signal_type").agg(F.count_if("fraud").alias("tp"), F.count_if(~F.col("fraud")).alias("fp")))
    out = types.join(hits, "signal_type", "left").select(
        "signal_type", F.coalesce("tp", F.lit(0)).cast("long").alias("tp"),
        F.coalesce("fp", F.lit(0)).cast("long").alias("fp"))
    out = out.withColumn("fn", (frauds - F.col("tp")).cast("long"))
    out = out.withColumn("tn", (size - F.col("tp") - F.col("fp") - F.col("fn")).cast("long"))
    return out.select("signal_type", "tp", "fp", "fn", "tn",
                      F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")).cast("double").alias("precision"),
                      F.try_divide(F.col("tp"), F.col("tp") + F.col("fn")).cast("double").alias("recall"))


def threshold_tuning(tx: DataFrame, low: int = 5, high: int = 30,
                     size_s: int = velocity.WINDOW_SECONDS, slide_s: int = velocity.SLIDE_SECONDS) -> DataFrame:
    """Precision, recall and F1 of the velocity rule for each threshold in
    ``[low, high]``; the best F1 (ties to the larger threshold) is chosen.

    A transaction is flagged at threshold T when some window naming it holds
    more than T rows, so one pass computes, per transaction, the largest
    count among the windows it names; each threshold is then a conditional
    count over the distinct transactions.
    """
    last = velocity.window_last_transaction(tx, size_s, slide_s)
    peak = last.groupBy("transaction_id").agg(F.max("n").alias("peak"))
    rows = _universe(tx).join(peak, "transaction_id", "left")
    ts = list(range(low, high + 1))
    aggs = []
    for t in ts:
        hit = F.col("peak") > t
        aggs += [F.count_if(hit & F.col("fraud")).alias(f"tp_{t}"),
                 F.count_if(hit & ~F.col("fraud")).alias(f"fp_{t}"),
                 F.count_if(~F.coalesce(hit, F.lit(False)) & F.col("fraud")).alias(f"fn_{t}")]
    wide = rows.agg(*aggs)
    stack = ", ".join(f"{t}, tp_{t}, fp_{t}, fn_{t}" for t in ts)
    long = wide.selectExpr(f"stack({len(ts)}, {stack}) AS (threshold, tp, fp, fn)")
    p = F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")).cast("double")
    r = F.try_divide(F.col("tp"), F.col("tp") + F.col("fn")).cast("double")
    scored = long.select(F.col("threshold").cast("int").alias("threshold"), "tp", "fp", "fn",
                         p.alias("precision"), r.alias("recall"))
    f1 = F.when((F.col("precision") > 0) & (F.col("recall") > 0),
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(F.lit(0.0))
    scored = scored.withColumn("f1", f1)
    best = Window.orderBy(F.col("f1").desc(), F.col("threshold").desc())
    return scored.withColumn("chosen", F.row_number().over(best) == 1).orderBy("threshold")


# ---------------------------------------------------------------- dashboard

def throughput(tx: DataFrame, bucket_s: int = 60) -> DataFrame:
    """Rows per event-time bucket, per second, and a running total.

    The running total is a window over the per-bucket counts, whose number
    is bounded by the time span, not by the data."""
    counts = (tx.where(F.col("event_time").isNotNull())
              .groupBy(F.window("event_time", f"{bucket_s} seconds").start.alias("bucket_start"))
              .agg(F.count(F.lit(1)).alias("transaction_count")))
    running = Window.orderBy("bucket_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.select("bucket_start", "transaction_count",
                         (F.col("transaction_count") / F.lit(float(bucket_s))).alias("per_second"),
                         F.sum("transaction_count").over(running).cast("long").alias("cumulative_count"))


def fraud_rate(tx: DataFrame, alerts: DataFrame, bucket_s: int = 60) -> DataFrame:
    """Share of distinct transactions flagged by any alert, per bucket."""
    one = first_delivered(tx.select("transaction_id", "event_time", "ingested_at"), ["event_time"])
    rows = _with_flag(one.where(F.col("event_time").isNotNull()), alerts)
    return (rows.groupBy(F.window("event_time", f"{bucket_s} seconds").start.alias("bucket_start"))
            .agg(F.count(F.lit(1)).alias("transaction_count"), F.count_if("_flagged").alias("flagged_count"))
            .withColumn("fraud_rate", F.col("flagged_count") / F.col("transaction_count")))


def _latencies(alerts: DataFrame, tx: DataFrame) -> DataFrame:
    a = (alerts.where(F.col("signal_type").isNotNull())
         .select("signal_type", "transaction_id", iso_instant("detected_at").alias("_d"))
         .where(F.col("_d").isNotNull() & F.col("transaction_id").isNotNull()))
    cand = tx.join(a.select("transaction_id").distinct(), "transaction_id", "left_semi")
    times = cand.where(F.col("event_time").isNotNull()).groupBy("transaction_id").agg(F.min("event_time").alias("_e"))
    lat = F.floor((F.unix_micros("_d") - F.unix_micros("_e")) / 1000).cast("long")
    return a.join(times, "transaction_id").select("signal_type", lat.alias("latency_ms"))


def detection_latency(alerts: DataFrame, tx: DataFrame) -> DataFrame:
    """Exact p50, p95 and p99 of detection latency per signal type."""
    return (_latencies(alerts, tx).groupBy("signal_type").agg(
        F.count(F.lit(1)).alias("alert_count"),
        *[_pct("latency_ms", p).cast("long").alias(f"p{int(p * 100)}_ms") for p in PERCENTILES]))


def approx_detection_latency(alerts: DataFrame, tx: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Detection-latency percentiles from a bounded-memory quantile sketch
    (rank error at most 1 / ``accuracy`` of the count)."""
    q = F.percentile_approx("latency_ms", list(PERCENTILES), accuracy)
    out = _latencies(alerts, tx).groupBy("signal_type").agg(F.count(F.lit(1)).alias("alert_count"), q.alias("_q"))
    return out.select("signal_type", "alert_count",
                      *[F.col("_q")[i].cast("long").alias(f"p{int(p * 100)}_ms") for i, p in enumerate(PERCENTILES)])


def approx_active_cards(tx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and an HyperLogLog estimate of distinct cards per UTC hour."""
    return (tx.where(F.col("card_id").isNotNull() & F.col("event_time").isNotNull())
            .groupBy(F.date_trunc("hour", "event_time").alias("bucket_start"))
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.approx_count_distinct("card_id", rsd).alias("active_cards")))


def approx_top_cards(tx: DataFrame, share: float = 0.01, error: float = 0.001) -> DataFrame:
    """Cards holding at least ``share`` of all rows.

    Counts are exact per card (partial aggregation before the shuffle keeps
    one small row per card and task), so every reported count lies within
    ``error`` of the truth and no card below ``share`` is reported."""
    if not 0 < error <= share:
        raise ValueError("need 0 < error <= share")
    rows = tx.where(F.col("card_id").isNotNull())
    n = rows.select(F.count(F.lit(1))).scalar()
    counts = rows.groupBy("card_id").agg(F.count(F.lit(1)).alias("estimated_count"))
    return counts.where(F.col("estimated_count") >= F.lit(share) * n)


def ingest_lag(tx: DataFrame) -> DataFrame:
    """Landing delay after card use, per event-time hour: exact p50, p95,
    p99 and the maximum, in milliseconds."""
    lag = F.floor((F.unix_micros("ingested_at") - F.unix_micros("event_time")) / 1000).cast("long")
    rows = tx.where(F.col("event_time").isNotNull()).select(
        F.date_trunc("hour", "event_time").alias("bucket_start"), lag.alias("lag_ms"))
    return rows.groupBy("bucket_start").agg(
        F.count(F.lit(1)).alias("row_count"),
        *[_pct("lag_ms", p).cast("long").alias(f"p{int(p * 100)}_lag_ms") for p in PERCENTILES],
        F.max("lag_ms").alias("max_lag_ms"))


# ---------------------------------------------------------------- profiles

def card_profiles(tx: DataFrame) -> DataFrame:
    """Per card: transactions, mean and sample deviation of finite positive
    amounts, most frequent normalised country (ties to the smallest code),
    first and last use."""
    one = first_delivered(tx.select("transaction_id", "card_id", "amount", "country", "event_time", "ingested_at"),
                          ["card_id", "amount", "country", "event_time"])
    one = one.where(F.col("card_id").isNotNull())
    amt = F.when(_finite_positive(F.col("amount")), F.col("amount"))
    return one.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.avg(amt).alias("mean_amount"), F.stddev_samp(amt).alias("stddev_amount"),
        F.mode(norm_country("country"), True).alias("home_country"),
        F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"))


def profile_check(tx: DataFrame, profiles: DataFrame | None = None, sigmas: float = 5.0) -> DataFrame:
    """Transactions far above the card's usual spend or outside its home
    country, against profiles learned from the whole history."""
    profiles = card_profiles(tx) if profiles is None else profiles
    one = first_delivered(tx.select("transaction_id", "card_id", "amount", "country", "event_time", "ingested_at"),
                          ["card_id", "amount", "country", "event_time"])
    one = one.where(F.col("card_id").isNotNull())
    flagged = flag_against_profiles(one, profiles, sigmas)
    return flagged.select("transaction_id", "card_id", "event_time", "amount", "country", "amount_flag", "country_flag")


def flag_against_profiles(rows: DataFrame, profiles: DataFrame, sigmas: float = 5.0) -> DataFrame:
    """Join rows to card profiles and keep those with a raised flag.

    Works on a stream as well: the profiles are a static table and the join
    needs no watermark."""
    p = profiles.select("card_id", "mean_amount", "stddev_amount", "home_country")
    j = rows.join(p, "card_id", "left")
    amount_ok = _finite(F.col("amount")) & _finite(F.col("stddev_amount")) & _finite(F.col("mean_amount"))
    amount_flag = F.when(amount_ok, F.col("amount") >= F.col("mean_amount") + F.lit(sigmas) * F.col("stddev_amount"))
    country = norm_country("country")
    country_flag = F.when(country.isNotNull() & F.col("home_country").isNotNull(), country != F.col("home_country"))
    j = j.withColumn("amount_flag", amount_flag).withColumn("country_flag", country_flag).withColumn("country", country)
    return j.where(F.coalesce("amount_flag", F.lit(False)) | F.coalesce("country_flag", F.lit(False)))


def alert_cohorts(tx: DataFrame, alerts: DataFrame) -> DataFrame:
    """Share of each first-seen-day cohort's cards alerted, by age in days."""
    first = (tx.where(F.col("card_id").isNotNull() & F.col("event_time").isNotNull())
             .groupBy("card_id").agg(F.to_date(F.min("event_time")).alias("cohort_date")))
    sizes = first.groupBy("cohort_date").agg(F.count(F.lit(1)).alias("cohort_size"))
    a = (alerts.where(F.col("card_id").isNotNull())
         .select("card_id", F.to_date(iso_instant("detected_at")).alias("_day")).where(F.col("_day").isNotNull())
         .distinct())
    aged = (a.join(first, "card_id").withColumn("age_days", F.datediff("_day", "cohort_date"))
            .where(F.col("age_days") >= 0))
    hit = aged.groupBy("cohort_date", "age_days").agg(F.count_distinct("card_id").alias("alerted_cards"))
    out = hit.join(sizes, "cohort_date")
    return out.select("cohort_date", F.col("age_days").cast("int").alias("age_days"), "cohort_size", "alerted_cards",
                      (F.col("alerted_cards") / F.col("cohort_size")).alias("alerted_share"))


def merchant_flag_rate(tx: DataFrame, alerts: DataFrame) -> DataFrame:
    """Share of each merchant's distinct transactions flagged by an alert."""
    one = first_delivered(tx.select("transaction_id", "merchant", "ingested_at"), ["merchant"])
    rows = _with_flag(one.withColumn("merchant", norm_merchant("merchant")), alerts)
    return (rows.groupBy("merchant").agg(F.count(F.lit(1)).alias("transaction_count"),
                                         F.count_if("_flagged").alias("flagged_count"))
            .withColumn("flag_rate", F.col("flagged_count") / F.col("transaction_count")))


def home_country_check(tx: DataFrame, accounts: DataFrame) -> DataFrame:
    """Transactions made outside the home country of the card master."""
    one = first_delivered(tx.select("transaction_id", "card_id", "event_time", "country", "ingested_at"),
                          ["card_id", "event_time", "country"])
    one = one.where(F.col("card_id").isNotNull() & F.col("country").isNotNull())
    cards = (accounts.where(F.col("home_country").isNotNull())
             .select("card_id", norm_country("home_country").alias("home_country")))
    j = one.join(cards, "card_id").withColumn("country", norm_country("country"))
    return j.where(F.col("country") != F.col("home_country")).select(
        "transaction_id", "card_id", "event_time", "country", "home_country")


def unknown_card_activity(tx: DataFrame, accounts: DataFrame) -> DataFrame:
    """Cards that transact but are missing from the card master."""
    rows = tx.where(F.col("card_id").isNotNull()).join(accounts.select("card_id"), "card_id", "left_anti")
    return rows.groupBy("card_id").agg(F.count_distinct("transaction_id").alias("transaction_count"),
                                       F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"))


def alert_reconciliation(alerts: DataFrame, tx: DataFrame) -> DataFrame:
    """Stored velocity alerts against the velocity rule recomputed over
    history: matched, unsupported (stored only) and missing (computed only)."""
    stored = (alerts.where(F.lower(F.trim("signal_type")) == "velocity")
              .where(F.col("card_id").isNotNull())
              .select("card_id", iso_instant("window_start").alias("window_start"),
                      F.col("alert_id").alias("stored_alert_id"), F.col("score").alias("stored_score"))
              .where(F.col("window_start").isNotNull()).withColumn("_s", F.lit(True)))
    computed = (velocity.velocity_alerts(tx)
                .select("card_id", "window_start", F.col("score").alias("computed_score"))
                .withColumn("_c", F.lit(True)))
    j = stored.join(computed, ["card_id", "window_start"], "full_outer")
    status = (F.when(F.col("_s") & F.col("_c"), F.lit("matched"))
              .when(F.col("_s"), F.lit("unsupported")).otherwise(F.lit("missing")))
    diff = F.when((status == "matched") & _number(F.col("stored_score")) & _number(F.col("computed_score")),
                  F.col("stored_score") - F.col("computed_score"))
    return j.select("card_id", "window_start", status.alias("status"), "stored_alert_id", "stored_score",
                    F.when(F.col("_c"), F.col("computed_score")).alias("computed_score"), diff.alias("score_diff"))


# Cards that transact but are missing from the card master, in DuckDB SQL.
UNKNOWN_CARD_ACTIVITY_SQL = """
SELECT t.card_id, count(DISTINCT t.transaction_id) AS transaction_count,
       min(t.event_time) AS first_seen, max(t.event_time) AS last_seen
FROM card_transactions t
WHERE t.card_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM card_accounts a WHERE a.card_id = t.card_id)
GROUP BY t.card_id
"""

# Each merchant's share of flagged transactions, in DuckDB SQL; the first
# delivered copy of a transaction gives its merchant.
MERCHANT_FLAG_RATE_SQL = """
WITH one AS (
    SELECT transaction_id, merchant
    FROM card_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at) = 1
),
flagged AS (
    SELECT DISTINCT transaction_id FROM card_alerts WHERE transaction_id IS NOT NULL
)
SELECT lower(regexp_replace(o.merchant, '^\\s+|\\s+$', '', 'g')) AS merchant,
       count(*) AS transaction_count,
       count(f.transaction_id) AS flagged_count,
       count(f.transaction_id) / count(*) AS flag_rate
FROM one o LEFT JOIN flagged f ON o.transaction_id = f.transaction_id
GROUP BY 1
"""

# Transactions outside the card's registered home country, in DuckDB SQL.
HOME_COUNTRY_CHECK_SQL = """
WITH one AS (
    SELECT transaction_id, card_id, event_time, country
    FROM card_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at) = 1
)
SELECT o.transaction_id, o.card_id, o.event_time,
       upper(trim(o.country)) AS country, upper(trim(a.home_country)) AS home_country
FROM one o JOIN card_accounts a ON o.card_id = a.card_id
WHERE o.card_id IS NOT NULL AND o.country IS NOT NULL AND a.home_country IS NOT NULL
  AND upper(trim(o.country)) <> upper(trim(a.home_country))
"""

# Confusion counts, precision and recall of each stored signal type against
# the fraud labels, in DuckDB SQL.
LABEL_EVALUATION_SQL = """
WITH u AS (
    SELECT transaction_id, bool_or(coalesce(is_fraud_label, false)) AS fraud
    FROM card_transactions
    GROUP BY transaction_id
),
tot AS (SELECT count(*) AS n, count(*) FILTER (WHERE fraud) AS f FROM u),
types AS (SELECT DISTINCT signal_type FROM card_alerts WHERE signal_type IS NOT NULL),
flags AS (
    SELECT DISTINCT signal_type, transaction_id
    FROM card_alerts
    WHERE signal_type IS NOT NULL AND transaction_id IS NOT NULL
),
hits AS (
    SELECT fl.signal_type, count(*) FILTER (WHERE u.fraud) AS tp, count(*) FILTER (WHERE NOT u.fraud) AS fp
    FROM flags fl JOIN u ON fl.transaction_id = u.transaction_id
    GROUP BY fl.signal_type
)
SELECT t.signal_type,
       coalesce(h.tp, 0) AS tp,
       coalesce(h.fp, 0) AS fp,
       tot.f - coalesce(h.tp, 0) AS fn,
       tot.n - tot.f - coalesce(h.fp, 0) AS tn,
       CASE WHEN coalesce(h.tp, 0) + coalesce(h.fp, 0) = 0 THEN NULL
            ELSE coalesce(h.tp, 0) / (coalesce(h.tp, 0) + coalesce(h.fp, 0)) END AS precision,
       CASE WHEN tot.f = 0 THEN NULL ELSE coalesce(h.tp, 0) / tot.f END AS recall
FROM types t CROSS JOIN tot LEFT JOIN hits h ON h.signal_type = t.signal_type
"""

# Each stored alert with the transaction it names, in DuckDB SQL.
ALERT_HISTORY_JOIN_SQL = """
WITH one AS (
    SELECT transaction_id, event_time, amount, country, merchant
    FROM card_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at) = 1
)
SELECT a.alert_id, a.transaction_id, a.card_id, a.signal_type, a.score,
       o.transaction_id IS NOT NULL AS tx_found,
       o.event_time AS tx_event_time, o.amount AS tx_amount, o.country AS tx_country, o.merchant AS tx_merchant
FROM card_alerts a LEFT JOIN one o ON a.transaction_id = o.transaction_id
"""

# Rows per 60 s event-time bucket with a running total, in DuckDB SQL.
THROUGHPUT_SQL = """
WITH b AS (
    SELECT make_timestamp(CAST(floor(epoch_us(event_time) / 60000000.0) AS BIGINT) * 60000000) AS bucket_start
    FROM card_transactions
    WHERE event_time IS NOT NULL
)
SELECT bucket_start,
       count(*) AS transaction_count,
       count(*) / 60.0 AS per_second,
       CAST(sum(count(*)) OVER (ORDER BY bucket_start) AS BIGINT) AS cumulative_count
FROM b
GROUP BY bucket_start
"""

# Share of distinct transactions flagged by any alert per 60 s bucket, in
# DuckDB SQL.
FRAUD_RATE_SQL = """
WITH one AS (
    SELECT transaction_id, event_time
    FROM card_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at) = 1
),
flagged AS (SELECT DISTINCT transaction_id FROM card_alerts WHERE transaction_id IS NOT NULL),
b AS (
    SELECT make_timestamp(CAST(floor(epoch_us(o.event_time) / 60000000.0) AS BIGINT) * 60000000) AS bucket_start,
           f.transaction_id IS NOT NULL AS is_flagged
    FROM one o LEFT JOIN flagged f ON o.transaction_id = f.transaction_id
    WHERE o.event_time IS NOT NULL
)
SELECT bucket_start,
       count(*) AS transaction_count,
       count(*) FILTER (WHERE is_flagged) AS flagged_count,
       count(*) FILTER (WHERE is_flagged) / count(*) AS fraud_rate
FROM b
GROUP BY bucket_start
"""

# Nearest-rank p50, p95 and p99 of detection latency per signal type, in
# DuckDB SQL: pX is the smallest latency with at least X% of the signal's
# latencies at or below it.
DETECTION_LATENCY_SQL = """
WITH a AS (
    SELECT signal_type, transaction_id,
           CASE WHEN regexp_matches(detected_at,
                    '^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?(Z|[+-]\\d{2}:\\d{2})?$')
                THEN CASE WHEN regexp_matches(detected_at, '(Z|[+-]\\d{2}:\\d{2})$')
                          THEN epoch_us(try_cast(detected_at AS TIMESTAMPTZ))
                          ELSE epoch_us(try_cast(detected_at AS TIMESTAMP)) END
           END AS detected_us
    FROM card_alerts
    WHERE signal_type IS NOT NULL AND transaction_id IS NOT NULL
),
t AS (
    SELECT transaction_id, min(epoch_us(event_time)) AS event_us
    FROM card_transactions
    WHERE event_time IS NOT NULL
    GROUP BY transaction_id
),
lat AS (
    SELECT a.signal_type, CAST(floor((a.detected_us - t.event_us) / 1000.0) AS BIGINT) AS latency_ms
    FROM a JOIN t ON a.transaction_id = t.transaction_id
    WHERE a.detected_us IS NOT NULL
),
ranked AS (
    SELECT signal_type, latency_ms,
           row_number() OVER (PARTITION BY signal_type ORDER BY latency_ms) AS rn,
           count(*) OVER (PARTITION BY signal_type) AS n
    FROM lat
)
SELECT signal_type,
       max(n) AS alert_count,
       min(latency_ms) FILTER (WHERE 100 * rn >= 50 * n) AS p50_ms,
       min(latency_ms) FILTER (WHERE 100 * rn >= 95 * n) AS p95_ms,
       min(latency_ms) FILTER (WHERE 100 * rn >= 99 * n) AS p99_ms
FROM ranked
GROUP BY signal_type
"""

# Card spending profiles over the first delivered copy of each transaction,
# in DuckDB SQL.
CARD_PROFILES_SQL = """
WITH one AS (
    SELECT *
    FROM card_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at) = 1
),
c AS (SELECT * FROM one WHERE card_id IS NOT NULL),
per_country AS (
    SELECT card_id, upper(trim(country)) AS cty, count(*) AS k
    FROM c WHERE country IS NOT NULL
    GROUP BY 1, 2
),
home AS (
    SELECT card_id, cty
    FROM per_country
    QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY k DESC, cty ASC) = 1
)
SELECT c.card_id,
       count(*) AS transaction_count,
       avg(c.amount) FILTER (WHERE c.amount > 0 AND NOT isnan(c.amount) AND NOT isinf(c.amount)) AS mean_amount,
       stddev_samp(c.amount) FILTER (WHERE c.amount > 0 AND NOT isnan(c.amount) AND NOT isinf(c.amount))
           AS stddev_amount,
       any_value(h.cty) AS home_country,
       min(c.event_time) AS first_seen,
       max(c.event_time) AS last_seen
FROM c LEFT JOIN home h ON c.card_id = h.card_id
GROUP BY c.card_id
"""

# Landing delay per event-time hour with nearest-rank percentiles, in DuckDB
# SQL.
INGEST_LAG_SQL = """
WITH r AS (
    SELECT CAST(floor(epoch_us(event_time) / 3600000000.0) AS BIGINT) * 3600000000 AS b,
           CAST(floor((epoch_us(ingested_at) - epoch_us(event_time)) / 1000.0) AS BIGINT) AS lag_ms
    FROM card_transactions
    WHERE event_time IS NOT NULL
), ranked AS (
    SELECT b, lag_ms,
           row_number() OVER (PARTITION BY b ORDER BY lag_ms) AS rn,
           count(lag_ms) OVER (PARTITION BY b) AS n
    FROM r
)
SELECT make_timestamp(b) AS bucket_start,
       count(*) AS row_count,
       min(lag_ms) FILTER (WHERE lag_ms IS NOT NULL AND 100 * rn >= 50 * n) AS p50_lag_ms,
       min(lag_ms) FILTER (WHERE lag_ms IS NOT NULL AND 100 * rn >= 95 * n) AS p95_lag_ms,
       min(lag_ms) FILTER (WHERE lag_ms IS NOT NULL AND 100 * rn >= 99 * n) AS p99_lag_ms,
       max(lag_ms) AS max_lag_ms
FROM ranked
GROUP BY b
"""

# Share of each first-seen-day cohort's cards alerted, by age in days, in
# DuckDB SQL; detection times are read as in DETECTION_LATENCY_SQL.
ALERT_COHORTS_SQL = """
WITH first AS (
    SELECT card_id, CAST(floor(min(epoch_us(event_time)) / 86400000000.0) AS BIGINT) AS cohort_day
    FROM card_transactions
    WHERE card_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY card_id
), sizes AS (
    SELECT cohort_day, count(*) AS cohort_size FROM first GROUP BY cohort_day
), a AS (
    SELECT card_id,
           CASE WHEN regexp_matches(detected_at,
                    '^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?(Z|[+-]\\d{2}:\\d{2})?$')
                THEN CASE WHEN regexp_matches(detected_at, '(Z|[+-]\\d{2}:\\d{2})$')
                          THEN epoch_us(try_cast(detected_at AS TIMESTAMPTZ))
                          ELSE epoch_us(try_cast(detected_at AS TIMESTAMP)) END
           END AS detected_us
    FROM card_alerts
    WHERE card_id IS NOT NULL
), hit AS (
    SELECT f.cohort_day, CAST(floor(a.detected_us / 86400000000.0) AS BIGINT) - f.cohort_day AS age_days,
           count(DISTINCT a.card_id) AS alerted_cards
    FROM a JOIN first f ON a.card_id = f.card_id
    WHERE a.detected_us IS NOT NULL
    GROUP BY 1, 2
)
SELECT CAST(make_timestamp(h.cohort_day * 86400000000) AS DATE) AS cohort_date,
       CAST(h.age_days AS INTEGER) AS age_days, s.cohort_size, h.alerted_cards,
       h.alerted_cards / s.cohort_size AS alerted_share
FROM hit h JOIN sizes s ON h.cohort_day = s.cohort_day
WHERE h.age_days >= 0
"""
