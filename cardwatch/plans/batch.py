"""Batch jobs over a folder of tables, one function per published result.

Each function takes ``(spark, tables_dir)``, reads the tables it needs with
their declared schemas and returns a lazy DataFrame; the caller collects or
writes it. Parameters keep the project's defaults and can be passed by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.operators import alert_queries as aq
from cardwatch.operators import analytics as an
from cardwatch.operators import (backtest, blocking, deviation, features, geography, incidents, profiles, quality, records, signals, spend, travel,
                                 triage, upsert, velocity)
from cardwatch.operators.history import first_delivered
from cardwatch.session import scratch_path, use_utc
from cardwatch.sources import alert_store, signal_store, topics
from cardwatch.sources.alert_store import scan_table
from cardwatch.sources.tables import read_table, table_path


def _tx(spark: SparkSession, d: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, d, "card_transactions")


def _alerts(spark: SparkSession, d: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, d, "card_alerts")


def _feed(spark: SparkSession, d: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, d, "transaction_feed")


# ---------------------------------------------------------------- signals

def velocity_alerts(spark, tables_dir, threshold=velocity.THRESHOLD, size_s=velocity.WINDOW_SECONDS,
                    slide_s=velocity.SLIDE_SECONDS):
    return velocity.velocity_alerts(_tx(spark, tables_dir), threshold, size_s, slide_s)


def velocity_tumbling(spark, tables_dir, threshold=velocity.THRESHOLD, size_s=velocity.WINDOW_SECONDS):
    return velocity.velocity_tumbling(_tx(spark, tables_dir), threshold, size_s)


def window_counts(spark, tables_dir):
    return velocity.window_counts(_tx(spark, tables_dir))


def window_last_transaction(spark, tables_dir):
    return velocity.window_last_transaction(_tx(spark, tables_dir))


def velocity_near_threshold(spark, tables_dir, threshold=velocity.THRESHOLD, margin=3):
    return velocity.velocity_near_threshold(_tx(spark, tables_dir), threshold, margin)


def rolling_amount_stats(spark, tables_dir):
    return deviation.rolling_amount_stats(_tx(spark, tables_dir))


def amount_deviation_alerts(spark, tables_dir, sigmas=deviation.SIGMAS):
    return deviation.amount_deviation_alerts(_tx(spark, tables_dir), sigmas)


def geography_alerts(spark, tables_dir, max_gap_s=geography.MAX_GAP_SECONDS):
    return geography.geography_alerts(_tx(spark, tables_dir), max_gap_s)


def spend_velocity(spark, tables_dir, limit=spend.LIMIT):
    return spend.spend_velocity_alerts(_tx(spark, tables_dir), limit)


def impossible_travel_alerts(spark, tables_dir, max_speed_kmh=travel.MAX_SPEED_KMH):
    return travel.impossible_travel_alerts(_tx(spark, tables_dir), read_table(spark, tables_dir, "city_locations"), max_speed_kmh)


def signal_backtest(spark, tables_dir):
    """Run five signals over the labelled history. The first delivery of each transaction
    is written once; all signals that take one row per transaction start from it."""
    tx = _tx(spark, tables_dir)
    path = scratch_path(spark, "first-delivered")
    first_delivered(tx, ["card_id", "amount", "country", "city", "event_time", "is_fraud_label"]).write.parquet(path)
    once = spark.read.parquet(path)
    return backtest.signal_backtest(once, {
        "velocity": velocity.velocity_alerts(tx),
        "amount_deviation": deviation.amount_deviation_alerts(once),
        "geography": geography.geography_alerts(once),
        "spend_velocity": spend.spend_velocity_alerts(once),
        "impossible_travel": travel.impossible_travel_alerts(once, read_table(spark, tables_dir, "city_locations")),
    })


def all_alerts(spark, tables_dir):
    return signals.all_alerts(_tx(spark, tables_dir))


def detect_and_store(spark, tables_dir, store, threshold=velocity.THRESHOLD, size_s=velocity.WINDOW_SECONDS,
                     slide_s=velocity.SLIDE_SECONDS, sigmas=deviation.SIGMAS,
                     max_gap_s=geography.MAX_GAP_SECONDS) -> int:
    """Run the three signals over the history and upsert their alerts into
    the alert table at ``store`` (created when missing); returns the version
    written. Alert ids are deterministic, so a rerun adds no rows."""
    alerts = signals.all_alerts(_tx(spark, tables_dir), threshold=threshold, size_s=size_s, slide_s=slide_s,
                                sigmas=sigmas, max_gap_s=max_gap_s)
    return signal_store.upsert(spark, store, alerts)


def batch_detect_store(spark, tables_dir, store=None, runs=2, **params):
    """The alert table after the detect-and-store job has run ``runs`` times
    over the same history; it equals ``all_alerts``."""
    store = store or scratch_path(spark, "detected-alerts")
    for _ in range(runs):
        detect_and_store(spark, tables_dir, store, **params)
    return signal_store.read_table(spark, store)


# Lead-in before a replayed range: the longest look-back of the signals
# (the amount baseline's 600 s covers the 300 s country gap and the 60 s
# velocity window).
REPLAY_LEAD_IN_SECONDS = max(deviation.LOOKBACK_SECONDS, geography.MAX_GAP_SECONDS, velocity.WINDOW_SECONDS)


def in_replay_range(start, end):
    """Whether an alert belongs to the event-time range [start, end): velocity
    windows ending in (start, end], and per-transaction alerts whose
    transaction (the window end) lies in [start, end)."""
    from pyspark.sql import functions as F
    we = F.col("window_end")
    is_velocity = F.col("signal_type") == "velocity"
    cond = F.lit(True)
    if start is not None:
        s = F.lit(start).cast("timestamp")
        cond = cond & F.when(is_velocity, we > s).otherwise(we >= s)
    if end is not None:
        e = F.lit(end).cast("timestamp")
        cond = cond & F.when(is_velocity, we <= e).otherwise(we < e)
    return cond


def replay_range(spark, tables_dir, start=None, end=None, store=None):
    """Rerun detection over the event-time range [start, end) of the history
    (default: all of it) and upsert the alerts into the alert table at
    ``store``; return the table's alerts that belong to the range.

    Only the range and the lead-in before it are read: the range filter
    reaches the Parquet scan. A replayed alert equals the alert of a full
    run, and its id too, so replaying a range twice or overlapping ranges
    adds no duplicates.
    """
    from pyspark.sql import functions as F
    tx = _tx(spark, tables_dir)
    if start is not None:
        lead = F.lit(start).cast("timestamp") - F.expr(f"INTERVAL {REPLAY_LEAD_IN_SECONDS} SECONDS")
        tx = tx.where(F.col("event_time") >= lead)
    if end is not None:
        tx = tx.where(F.col("event_time") < F.lit(end).cast("timestamp"))
    store = store or scratch_path(spark, "replayed-alerts")
    signal_store.upsert(spark, store, signals.all_alerts(tx).where(in_replay_range(start, end)))
    return signal_store.read_table(spark, store).where(in_replay_range(start, end))


def country_switch_matrix(spark, tables_dir):
    return geography.country_switch_matrix(geography.geography_alerts(_tx(spark, tables_dir)))


def custom_signal(spark, tables_dir):
    """The example signal built on the extension point: spend within a
    sliding 10-minute window above 50,000."""
    return signals.spend_velocity(_tx(spark, tables_dir))


def custom_window_function(spark, tables_dir):
    """The example per-window user function: three or more merchants within
    one card's 60-second window."""
    return signals.custom_window_function(_tx(spark, tables_dir), signals.merchant_hopping, min_rows=3)


# ---------------------------------------------------------------- alert table

def alert_table_scan(spark, tables_dir, location=None):
    use_utc(spark)
    return scan_table(spark, location or table_path(tables_dir, "card_alerts"))


def alert_upsert(spark, tables_dir, store=None, rejects_dir=None):
    """Apply the alert feed to the stored alert table as one batch.

    The new table is written as a new version of ``store``; until it is
    finished the previous version (at first, the ``card_alerts`` table
    itself) stays the table in force. Messages that cannot be applied are
    written to ``rejects_dir`` with their raw text and a reason.
    """
    use_utc(spark)
    store = store or scratch_path(spark, "alert-table")
    v = alert_store.current_version(spark, store)
    before = _alerts(spark, tables_dir) if v is None else alert_store.read_current(spark, store)
    target = 1 if v is None else v + 1
    feed = read_table(spark, tables_dir, "alert_feed")
    rejects_dir = rejects_dir or f"{store}/rejects/{alert_store.VERSION_PREFIX}{target:012d}"
    upsert.set_aside(feed).write.mode("overwrite").parquet(rejects_dir)
    alert_store.write_version(upsert.apply_alert_messages(before, feed), store, target)
    return alert_store.read_current(spark, store)


def alerts_filter(spark, tables_dir, signal_type=None, card_id=None):
    return aq.alerts_filter(_alerts(spark, tables_dir), signal_type, card_id)


def alerts_filtered_total(spark, tables_dir, signal_type=None, card_id=None):
    return aq.alerts_filtered_total(_alerts(spark, tables_dir), signal_type, card_id)


def alerts_page(spark, tables_dir, signal_type=None, card_id=None, limit=aq.DEFAULT_LIMIT, offset=0):
    return aq.alerts_page(_alerts(spark, tables_dir), signal_type, card_id, limit, offset)


def alerts_recent(spark, tables_dir, limit=aq.DEFAULT_LIMIT):
    return aq.alerts_recent(_alerts(spark, tables_dir), limit)


def alert_lookup(spark, tables_dir, alert_id=None):
    """Look up ``alert_id``; by default the smallest stored id, so the
    example returns one row."""
    alerts = _alerts(spark, tables_dir)
    if alert_id is None:
        from pyspark.sql import functions as F
        alert_id = alerts.select(F.min("alert_id")).first()[0] or ""
    return aq.alert_lookup(alerts, alert_id)


def alert_stats(spark, tables_dir):
    return aq.alert_stats(_alerts(spark, tables_dir))


def alerts_by_signal(spark, tables_dir):
    return aq.alerts_by_signal(_alerts(spark, tables_dir))


def alert_rollup(spark, tables_dir):
    return aq.alert_rollup(_alerts(spark, tables_dir))


def signal_score_summary(spark, tables_dir):
    return aq.signal_score_summary(_alerts(spark, tables_dir))


def card_alert_summary(spark, tables_dir):
    return aq.card_alert_summary(_alerts(spark, tables_dir))


def top_alerted_cards(spark, tables_dir, k=10):
    return aq.top_alerted_cards(_alerts(spark, tables_dir), k)


def multi_signal_cards(spark, tables_dir):
    return aq.multi_signal_cards(_alerts(spark, tables_dir))


def flagged_transactions(spark, tables_dir):
    return aq.flagged_transactions(_alerts(spark, tables_dir))


def signal_overlap(spark, tables_dir):
    return aq.signal_overlap(_alerts(spark, tables_dir))


def alert_incidents(spark, tables_dir, location=None):
    """Merge overlapping alerts into incidents. Which incident each alert belongs to, or
    why it belongs to none, is written to ``location``, replacing any earlier output."""
    location = location or scratch_path(spark, "incident-alerts")
    incidents.assign_incidents(_alerts(spark, tables_dir)).write.mode("overwrite").parquet(location)
    return incidents.incident_summary(spark.read.parquet(location))


def alert_dedup_across_signals(spark, tables_dir):
    return triage.best_alert_per_transaction(_alerts(spark, tables_dir))


def compromised_merchants(spark, tables_dir):
    return triage.compromised_merchants(_tx(spark, tables_dir), _alerts(spark, tables_dir))


def transaction_features(spark, tables_dir):
    return features.transaction_features(_tx(spark, tables_dir), _alerts(spark, tables_dir))


def card_block_backtest(spark, tables_dir):
    return blocking.card_block_backtest(_tx(spark, tables_dir), _alerts(spark, tables_dir))


def alert_json(spark, tables_dir):
    return records.alert_json(_alerts(spark, tables_dir))


# ---------------------------------------------------------------- records

def transaction_decode(spark, tables_dir):
    return records.decode_transactions(_feed(spark, tables_dir)).select(*records.DECODED_FIELDS)


def transaction_validate(spark, tables_dir):
    return records.validate_transactions(records.decode_transactions(_feed(spark, tables_dir))).select(*records.VALID_TRANSACTION_FIELDS)


def transaction_rejects(spark, tables_dir):
    return records.transaction_rejects(records.decode_transactions(_feed(spark, tables_dir)))


def feed_schema_report(spark, tables_dir):
    return records.schema_report(_feed(spark, tables_dir))


def event_time_parse(spark, tables_dir):
    return records.event_time_parse(records.decode_transactions(_feed(spark, tables_dir)))


def alert_validate(spark, tables_dir):
    use_utc(spark)
    return records.validate_alerts(read_table(spark, tables_dir, "alert_feed"))


def transaction_publish(spark, tables_dir, folder=None):
    """Append all transactions, keyed by card, to a folder of records."""
    return topics.publish_to_folder(records.transaction_records(_tx(spark, tables_dir)),
                                    folder or scratch_path(spark, "transaction-records"))


def alert_sink(spark, tables_dir, folder=None):
    """Append the velocity alerts to a folder of records."""
    alerts = velocity.velocity_alerts(_tx(spark, tables_dir))
    return topics.publish_to_folder(records.signal_alert_records(alerts), folder or scratch_path(spark, "alert-records"))


# ---------------------------------------------------------------- analytics

def alert_history_join(spark, tables_dir):
    return an.alert_history_join(_alerts(spark, tables_dir), _tx(spark, tables_dir))


def alert_window_history(spark, tables_dir):
    return an.alert_window_history(_alerts(spark, tables_dir), _tx(spark, tables_dir))


def label_evaluation(spark, tables_dir):
    return an.label_evaluation(_alerts(spark, tables_dir), _tx(spark, tables_dir))


def throughput(spark, tables_dir):
    return an.throughput(_tx(spark, tables_dir))


def fraud_rate(spark, tables_dir):
    return an.fraud_rate(_tx(spark, tables_dir), _alerts(spark, tables_dir))


def detection_latency(spark, tables_dir):
    return an.detection_latency(_alerts(spark, tables_dir), _tx(spark, tables_dir))


def approx_detection_latency(spark, tables_dir):
    return an.approx_detection_latency(_alerts(spark, tables_dir), _tx(spark, tables_dir))


def approx_active_cards(spark, tables_dir):
    return an.approx_active_cards(_tx(spark, tables_dir))


def approx_top_cards(spark, tables_dir, share=0.01, error=0.001):
    return an.approx_top_cards(_tx(spark, tables_dir), share, error)


def threshold_tuning(spark, tables_dir):
    return an.threshold_tuning(_tx(spark, tables_dir))


def card_profiles(spark, tables_dir):
    return an.card_profiles(_tx(spark, tables_dir))


def card_profile_daily(spark, tables_dir, store=None):
    """Card profiles day by day, each day's partition built from the
    previous day's; written under ``store``."""
    store = store or scratch_path(spark, "card-profile-daily")
    return profiles.build_daily_profiles(spark, _tx(spark, tables_dir), store)


def profile_check(spark, tables_dir):
    return an.profile_check(_tx(spark, tables_dir))


def alert_cohorts(spark, tables_dir):
    return an.alert_cohorts(_tx(spark, tables_dir), _alerts(spark, tables_dir))


def merchant_flag_rate(spark, tables_dir):
    return an.merchant_flag_rate(_tx(spark, tables_dir), _alerts(spark, tables_dir))


def home_country_check(spark, tables_dir):
    return an.home_country_check(_tx(spark, tables_dir), read_table(spark, tables_dir, "card_accounts"))


def unknown_card_activity(spark, tables_dir):
    return an.unknown_card_activity(_tx(spark, tables_dir), read_table(spark, tables_dir, "card_accounts"))


def alert_reconciliation(spark, tables_dir):
    return an.alert_reconciliation(_alerts(spark, tables_dir), _tx(spark, tables_dir))


# ---------------------------------------------------------------- quality

def history_dedup(spark, tables_dir, location=None):
    """Write the deduplicated history (first delivered copy per id, with its
    number of copies) to ``location``, replacing any earlier output."""
    use_utc(spark)
    location = location or scratch_path(spark, "history-dedup")
    quality.dedup_history(_tx(spark, tables_dir)).write.mode("overwrite").parquet(location)
    return spark.read.parquet(location)


def duplicate_transactions(spark, tables_dir):
    return quality.duplicate_transactions(_tx(spark, tables_dir))


def feed_redeliveries(spark, tables_dir):
    return quality.feed_redeliveries(_feed(spark, tables_dir))


def late_arrivals(spark, tables_dir):
    return quality.late_arrivals(_tx(spark, tables_dir))


def ingest_lag(spark, tables_dir):
    return an.ingest_lag(_tx(spark, tables_dir))
