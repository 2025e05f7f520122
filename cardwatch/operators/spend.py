"""Spend signal: a card whose total spend in a sliding window exceeds a limit.

Amounts are first summed up in slide-wide panes of a card's hour, so a busy card costs
little more than a quiet one and spreads over many tasks. Panes with which no window can
reach the limit are left out before windows are made.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.alerts import as_alerts, capped_score
from cardwatch.operators.deviation import scorable
from cardwatch.operators.velocity import windows_from_panes

LIMIT = 50_000.0
WINDOW_SECONDS = 600
SLIDE_SECONDS = 10


def spend_velocity_alerts(tx: DataFrame, limit: float = LIMIT, size_s: int = WINDOW_SECONDS, slide_s: int = SLIDE_SECONDS,
                          detected_at: Column | None = None) -> DataFrame:
    """One alert per card and window whose amounts, rounded to cents, sum to more than
    ``limit``. Each transaction counts once; only finite amounts above zero count. The
    window's last transaction names the alert. ``size_s`` is a multiple of ``slide_s``."""
    if slide_s <= 0 or size_s % slide_s:
        raise ValueError("the window must be a multiple of the slide")
    totals = windows_from_panes(scorable(tx), size_s, slide_s, limit).withColumn("total", F.round("total", 2)).where(F.col("total") > limit)
    details = F.to_json(F.struct(F.col("total").alias("total_amount"), F.col("n").alias("transaction_count"), F.lit(limit).alias("limit"),
                                 F.lit(size_s).alias("window_seconds")))
    shaped = totals.select("card_id", "_last.transaction_id", "_last.amount", capped_score((F.col("total") - limit) / limit).alias("score"),
                           "window_start", "window_end", details.alias("details"))
    return as_alerts(shaped, "spend_velocity", detected_at, per_transaction=False)


# The same windows in DuckDB SQL, each transaction being put into all 60 that hold it.
SPEND_VELOCITY_SQL = """
WITH one AS (
    SELECT transaction_id, card_id, amount, event_time
    FROM card_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at) = 1
), placed AS (
    SELECT card_id, transaction_id, amount, event_time, (CAST(floor(epoch_us(event_time) / 10000000) AS BIGINT) - k) * 10 AS s
    FROM one, range(0, 60) AS t(k)
    WHERE card_id IS NOT NULL AND event_time IS NOT NULL AND isfinite(amount) AND amount > 0
), summed AS (
    SELECT card_id, s, round(sum(amount), 2) AS total, count(*) AS n, max_by((transaction_id, amount), (event_time, transaction_id)) AS last
    FROM placed
    GROUP BY card_id, s
)
SELECT card_id, make_timestamp(s * 1000000) AS window_start, make_timestamp((s + 600) * 1000000) AS window_end,
       last[1] AS transaction_id, last[2] AS amount, least(1.0, round((total - 50000) / 50000, 3)) AS score, total AS total_amount, n AS transaction_count
FROM summed
WHERE total > 50000
"""
