"""What blocking a card after an alert would have stopped, for each minimum score."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.timeparse import iso_instant
from cardwatch.operators.history import first_delivered, within_lookback

BLOCK_SECONDS = 24 * 3600
#: Minimum scores in percent.
LEVELS = tuple(range(0, 101, 10))


def card_block_backtest(tx: DataFrame, alerts: DataFrame, block_s: int = BLOCK_SECONDS) -> DataFrame:
    """One row per minimum score, also where no alert reaches it.

    An alert blocks its card from its detection on. A transaction is stopped at every
    minimum up to the greatest score that blocks it, so one look back per transaction
    serves all rows, and overlapping blocks stop it once. Transactions count once, with
    a finite amount above zero.
    """
    found = alerts.select("card_id", F.unix_micros(iso_instant("detected_at")).alias("at"), F.col("score").alias("value"))
    found = found.where("card_id is not null and at is not null and value is not null and not isnan(value)")
    once = first_delivered(tx.select("transaction_id", "card_id", "event_time", "amount", "is_fraud_label", "ingested_at"))
    paid = once.where((F.col("amount") > 0) & (F.col("amount") < float("inf")) & F.col("card_id").isNotNull() & F.col("event_time").isNotNull())
    # a block holds the moment of detection but not its own end
    points = paid.select("transaction_id", "card_id", (F.unix_micros("event_time") + 1).alias("at"), "amount", F.coalesce("is_fraud_label", F.lit(False)).alias("fraud"))
    judged = within_lookback(points, found, block_s * 1_000_000, ["amount", "fraud"])

    def reached(score: str):
        return F.coalesce(sum((F.col(score) >= level / 100).cast("int") for level in LEVELS), F.lit(0)).alias("reached")

    none, nothing = F.lit(0).cast("bigint"), F.lit(0.0)
    payments = judged.groupBy(reached("greatest"), "fraud").agg(F.count("*").alias("n"), F.sum("amount").alias("amount")).select(
        "reached", none.alias("cards"), "fraud", "n", "amount")
    cards = found.groupBy("card_id").agg(F.max("value").alias("best")).groupBy(reached("best")).agg(F.count("*").alias("cards")).select(
        "reached", "cards", F.lit(False).alias("fraud"), none.alias("n"), nothing.alias("amount"))
    empty = tx.sparkSession.range(1).select(F.lit(0).alias("reached"), none.alias("cards"), F.lit(False).alias("fraud"), none.alias("n"), nothing.alias("amount"))
    levels = payments.union(cards).union(empty).select("*", F.posexplode(F.array(*map(F.lit, LEVELS))).alias("place", "min_score_pct"))
    stopped, fraud = F.col("reached") > F.col("place"), F.col("fraud")

    def total(of: str, where, name: str):
        return F.sum(F.when(where, F.col(of)).otherwise(F.lit(0))).alias(name)

    return levels.groupBy("min_score_pct").agg(
        total("cards", stopped, "blocked_cards"), total("n", stopped & fraud, "stopped_fraud"), total("n", stopped & ~fraud, "stopped_genuine"),
        total("amount", stopped & fraud, "stopped_fraud_amount"), total("amount", stopped & ~fraud, "stopped_genuine_amount"),
        total("amount", ~stopped & fraud, "missed_fraud_amount"))


# The same rows in DuckDB SQL, each transaction being joined with all blocks of its card.
CARD_BLOCK_BACKTEST_SQL = r"""
WITH one AS (
    SELECT transaction_id, card_id, event_time, amount, coalesce(is_fraud_label, false) AS fraud
    FROM card_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at) = 1
), paid AS (
    SELECT * FROM one WHERE card_id IS NOT NULL AND event_time IS NOT NULL AND isfinite(amount) AND amount > 0
), found AS (
    SELECT card_id, score, CASE WHEN regexp_full_match(detected_at, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
                                THEN try_cast(detected_at AS TIMESTAMPTZ)::TIMESTAMP END AS found_at
    FROM card_alerts
    WHERE card_id IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)
), best AS (
    SELECT p.transaction_id, any_value(fraud) AS fraud, any_value(amount) AS amount, max(score) AS score
    FROM paid p LEFT JOIN found f ON f.card_id = p.card_id AND p.event_time >= f.found_at AND p.event_time < f.found_at + INTERVAL 24 HOUR
    GROUP BY p.transaction_id
), levels AS (
    SELECT CAST(unnest(range(0, 101, 10)) AS INTEGER) AS pct
)
SELECT pct AS min_score_pct, (SELECT count(DISTINCT card_id) FROM found WHERE found_at IS NOT NULL AND score >= pct / 100) AS blocked_cards,
       count(*) FILTER (fraud AND score >= pct / 100) AS stopped_fraud, count(*) FILTER (NOT fraud AND score >= pct / 100) AS stopped_genuine,
       coalesce(sum(amount) FILTER (fraud AND score >= pct / 100), 0) AS stopped_fraud_amount,
       coalesce(sum(amount) FILTER (NOT fraud AND score >= pct / 100), 0) AS stopped_genuine_amount,
       coalesce(sum(amount) FILTER (fraud AND (score IS NULL OR score < pct / 100)), 0) AS missed_fraud_amount
FROM levels, best
GROUP BY pct
"""
