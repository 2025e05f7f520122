"""Alert columns shared by every signal: id, score, window and details."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.schemas import SIGNAL_ALERT_FIELDS


def alert_id(signal_type: str, card_id: Column, window_start: Column, window_end: Column,
             transaction_id: Column | None = None) -> Column:
    """Deterministic alert id: SHA-256 of the signal, card and window bounds in
    epoch milliseconds (and the transaction for per-transaction signals),
    joined by ``|``. A recomputed alert keeps its id, so storing is idempotent."""
    parts = [F.lit(signal_type), card_id,
             F.unix_millis(window_start).cast("string"), F.unix_millis(window_end).cast("string")]
    if transaction_id is not None:
        parts.append(transaction_id)
    return F.sha2(F.concat_ws("|", *parts), 256)


def capped_score(excess: Column) -> Column:
    """Score in [0, 1]: the excess rounded half up to 3 places, capped at 1."""
    return F.least(F.lit(1.0), F.round(excess, 3))


WATERMARK_DELAY_SECONDS = 5


def detection_time(detected_at: Column | None) -> Column:
    """Detection time of a batch alert.

    By default the moment a stream with the 5-second watermark would have
    closed the alert's window (``window_end + 5 s``). It is deterministic, so
    a rerun over the same history gives identical rows. Pass
    ``F.current_timestamp()`` to stamp the wall clock instead.
    """
    if detected_at is None:
        return F.col("window_end") + F.expr(f"INTERVAL {WATERMARK_DELAY_SECONDS} SECONDS")
    return detected_at


def as_alerts(df: DataFrame, signal_type: str, detected_at: Column | None, per_transaction: bool) -> DataFrame:
    """Shape rows carrying ``card_id, transaction_id, amount, score,
    window_start, window_end, details`` into the ten alert columns."""
    aid = alert_id(signal_type, F.col("card_id"), F.col("window_start"), F.col("window_end"),
                   F.col("transaction_id") if per_transaction else None)
    return df.select(
        aid.alias("alert_id"),
        "transaction_id", "card_id",
        F.col("amount").cast("double").alias("amount"),
        F.lit(signal_type).alias("signal_type"),
        F.col("score").cast("double").alias("score"),
        "window_start", "window_end",
        detection_time(detected_at).alias("detected_at"),
        "details",
    ).select(*SIGNAL_ALERT_FIELDS)
