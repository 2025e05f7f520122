"""Jobs that are started again: more history, more messages, another
checkpoint. All messages and transactions are made up for the test."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from cardwatch.functions import jsonvalue, timeparse
from cardwatch.operators import profiles, records
from cardwatch.schemas import ALERT_FEED
from cardwatch.streaming import jobs

T0 = dt.datetime(2026, 3, 2, 9, 0, 0)


def test_daily_profiles_follow_growing_and_corrected_history(spark, tmp_path):
    schema = "transaction_id string, card_id string, amount double, event_time timestamp, ingested_at timestamp"

    def history(*amounts):
        rows = [(f"t{i}", "card_a", a, T0 + dt.timedelta(days=i), T0 + dt.timedelta(days=i)) for i, a in enumerate(amounts)]
        return spark.createDataFrame(rows, schema)

    def build(*amounts):
        got = profiles.build_daily_profiles(spark, history(*amounts), str(tmp_path / "profiles"))
        return [(r.transaction_count, r.mean_amount) for r in got.orderBy("day").collect()]

    assert build() == []
    assert build(10.0) == [(1, 10.0)]
    assert build(10.0, 20.0) == [(1, 10.0), (2, 15.0)]
    assert build(30.0, 20.0) == [(1, 30.0), (2, 25.0)]


def test_new_checkpoint_on_an_existing_alert_table(spark, tmp_path):
    store, rollup = str(tmp_path / "store"), str(tmp_path / "rollup")

    def ingest(name, alert_id, score):
        text = json.dumps({"alert_id": alert_id, "transaction_id": "t", "card_id": "c", "amount": 1.0, "signal_type": "velocity",
                           "score": score, "window_start": "2026-03-02T12:00:00Z", "window_end": "2026-03-02T12:01:00Z",
                           "detected_at": "2026-03-02T12:01:05Z", "details": {}})
        topic = str(tmp_path / f"topic-{name}")
        spark.createDataFrame([(text, 0, 0, T0)], ALERT_FEED).write.mode("ignore").parquet(topic)
        jobs.run_alert_ingest(spark, topic, store, str(tmp_path / name), rollup_store=rollup)
        return {r.alert_id: r.score for r in jobs.read_alert_table(spark, store).collect()}

    assert ingest("one", "a1", 0.25) == {"a1": 0.25}
    assert ingest("two", "a2", 0.5) == {"a1": 0.25, "a2": 0.5}
    assert ingest("one", "a1", 0.25) == {"a1": 0.25, "a2": 0.5}
    assert [(r.alert_count, r.score_sum) for r in jobs.read_rollup(spark, rollup).collect()] == [(2, 0.75)]


def test_only_whole_json_objects_are_decoded(spark):
    texts = ['{"amount": 1}', ' {"amount": "2.5"} ', '{"amount": 1} junk', '{"amount": 1} {"amount": 2}', '{}, {}', '{}], [{}', "",
             '{"amount": "1.5d"}', '{"amount": NaN, "merchant": "a, NaN, b"}', '{"amount": NaN, "merchant": "say \\"x, NaN, y"}']
    feed = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "kafka_offset int, kafka_value string")
    got = {r.kafka_offset: r for r in records.decode_transactions(feed).collect()}
    assert [got[i].parse_ok for i in range(10)] == [True, True] + [False] * 5 + [True] * 3
    assert [got[i].amount for i in (0, 1, 7)] == [1.0, 2.5, None]
    assert got[8].amount != got[8].amount and got[8].merchant == "a, NaN, b"
    assert got[9].merchant == 'say "x, NaN, y'
    assert spark.range(1).select(jsonvalue.parse(F.lit(None).cast("string")).isNull()).first()[0]


def test_times_end_with_their_text(spark):
    rows = spark.createDataFrame([("2026-03-02T09:00:00Z",), ("2026-03-02T09:00:00Z\n",), ("2026-03-02T09:00:00\n",)], "t string")
    assert [r[0] is None for r in rows.select(timeparse.strict_event_time("t")).collect()] == [False, True, True]
