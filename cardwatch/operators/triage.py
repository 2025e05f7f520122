"""Lists that analysts work through: one alert per transaction, and merchants where
card data was probably stolen."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.text import norm_merchant
from cardwatch.functions.timeparse import iso_instant


def best_alert_per_transaction(alerts: DataFrame) -> DataFrame:
    """Of the alerts that name one transaction, the one with the highest score; ties go
    to the smallest alert id. Null and NaN scores rank below all numbers. Alerts that
    name no transaction are all kept."""
    unscored = F.col("score").isNull() | F.isnan("score")
    rank = F.struct(unscored.alias("unscored"), F.when(~unscored, -F.col("score")).alias("score"), "alert_id")
    alone = F.when(F.col("transaction_id").isNull(), F.col("alert_id"))
    return (alerts.groupBy("transaction_id", alone.alias("_alone")).agg(F.min_by(F.struct(*alerts.columns), rank).alias("a")).select("a.*"))


def compromised_merchants(tx: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per merchant the alerted cards that paid there before their first alert, the cards
    never alerted that paid there, and the alerted share. A card counts once for each
    merchant; merchants where none counts are left out."""
    first = alerts.where("card_id is not null").groupBy("card_id").agg(F.min(iso_instant("window_start")).alias("first_alert"), F.lit(True).alias("alerted"))
    visits = (tx.where("card_id is not null and merchant is not null and event_time is not null")
              .groupBy("card_id", norm_merchant("merchant").alias("merchant")).agg(F.min("event_time").alias("first_visit")))
    cards = visits.join(first, "card_id", "left")
    counts = cards.groupBy("merchant").agg(F.count_if(F.col("first_visit") < F.col("first_alert")).alias("alerted_cards"),
                                           F.count_if(F.col("alerted").isNull()).alias("clean_cards"))
    total = F.col("alerted_cards") + F.col("clean_cards")
    return counts.where(total > 0).withColumn("alerted_share", F.col("alerted_cards") / total)


# The alert of highest score for each transaction, in DuckDB SQL.
BEST_ALERT_SQL = """
SELECT *
FROM card_alerts
QUALIFY transaction_id IS NULL OR row_number() OVER (
    PARTITION BY transaction_id ORDER BY CASE WHEN isnan(score) THEN NULL ELSE score END DESC NULLS LAST, alert_id) = 1
"""

# Cards alerted after a visit against cards never alerted, per merchant, in DuckDB SQL.
COMPROMISED_MERCHANTS_SQL = r"""
WITH first AS (
    SELECT card_id, min(CASE WHEN regexp_full_match(window_start, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
                             THEN try_cast(window_start AS TIMESTAMPTZ)::TIMESTAMP END) AS first_alert
    FROM card_alerts
    WHERE card_id IS NOT NULL
    GROUP BY card_id
), visits AS (
    SELECT lower(regexp_replace(merchant, '^\s+|\s+$', '', 'g')) AS merchant, t.card_id, f.card_id IS NOT NULL AS alerted,
           bool_or(event_time < first_alert) AS before
    FROM card_transactions t LEFT JOIN first f ON t.card_id = f.card_id
    WHERE t.card_id IS NOT NULL AND merchant IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
)
SELECT merchant, count(*) FILTER (before) AS alerted_cards, count(*) FILTER (NOT alerted) AS clean_cards,
       count(*) FILTER (before) / count(*) FILTER (before OR NOT alerted) AS alerted_share
FROM visits
GROUP BY merchant
HAVING count(*) FILTER (before OR NOT alerted) > 0
"""
