"""Signals that read far back, the backtest over labels, and the topic backfill,
against SQL and brute force. Rows that tests add are made up."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from cardwatch.operators import backtest, records, spend, travel
from cardwatch.plans import batch
from cardwatch.schemas import TRANSACTION_FEED
from cardwatch.sources.tables import read_table
from conftest import duck, same_rows

T0 = dt.datetime(2026, 3, 2, 9)
FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_impossible_travel_matches_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    details = F.from_json("details", "previous_city string, city string, distance_km double, gap_ms bigint")
    got = batch.impossible_travel_alerts(spark, tables).select("transaction_id", "card_id", "amount", "window_start", "window_end", details.alias("d"))
    got = got.select("*", "d.*").drop("d").withColumn("distance_km", F.round("distance_km", 3))
    expected = duck(tables).execute(travel.IMPOSSIBLE_TRAVEL_SQL).df()
    assert len(expected) and same_rows(got.toPandas(), expected)


def test_the_previous_place_is_found_after_idle_days(spark):
    places = spark.createDataFrame([("A", 0.0, 0.0), ("B", 0.0, 10.0), ("C", None, 5.0)], "city string, latitude double, longitude double")
    rows = [("t1", "x", 5.0, "A", T0), ("t2", "x", 5.0, "B", T0 + dt.timedelta(days=9)), ("t3", "x", 5.0, "C", T0 + dt.timedelta(days=9, seconds=1)),
            ("t4", "x", 5.0, "A", T0 + dt.timedelta(days=9, hours=1)), ("t5", "x", 5.0, "A", T0 + dt.timedelta(days=12))]
    tx = spark.createDataFrame(rows, "transaction_id string, card_id string, amount double, city string, event_time timestamp")
    assert [r.transaction_id for r in travel.impossible_travel_alerts(tx, places).collect()] == ["t4"]
    slow = travel.impossible_travel_alerts(tx, places, max_speed_kmh=1.0).collect()
    assert {r.transaction_id: r.window_start for r in slow} == {"t2": T0, "t4": T0 + dt.timedelta(days=9), }


@pytest.mark.parametrize("folder", FOLDERS)
def test_spend_matches_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    details = F.from_json("details", "total_amount double, transaction_count bigint")
    got = batch.spend_velocity(spark, tables).select("card_id", "window_start", "window_end", "transaction_id", "amount", "score", details.alias("d"))
    expected = duck(tables).execute(spend.SPEND_VELOCITY_SQL).df()
    assert len(expected) and same_rows(got.select("*", "d.*").drop("d").toPandas(), expected)


def test_backtest_counts_each_signal_alone_and_together(spark):
    labels = spark.createDataFrame([("a", True), ("b", True), ("c", None), ("d", False), ("e", True)], "transaction_id string, is_fraud_label boolean")
    named = {"one": ["a", "a", "c"], "two": ["a", "b", "d"], "none": []}
    alerts = {s: spark.createDataFrame([(t,) for t in ids], "transaction_id string") for s, ids in named.items()}
    got = {r.signal_type: tuple(r)[1:] for r in backtest.signal_backtest(labels, alerts).collect()}
    assert got == {"one": (3, 1, 1, 2, 0, 0.5, 1 / 3), "two": (3, 2, 1, 1, 1, 2 / 3, 2 / 3), "none": (0, 0, 0, 3, 0, None, 0.0)}


@pytest.mark.parametrize("folder", FOLDERS)
def test_backtest_over_tables(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    alerts = {"velocity": batch.velocity_alerts, "amount_deviation": batch.amount_deviation_alerts, "geography": batch.geography_alerts,
              "spend_velocity": batch.spend_velocity, "impossible_travel": batch.impossible_travel_alerts}
    fraud = {r[0] for r in duck(tables).execute("SELECT transaction_id FROM card_transactions QUALIFY row_number() OVER "
                                                "(PARTITION BY transaction_id ORDER BY ingested_at) = 1 AND is_fraud_label").fetchall()}
    named = {s: [r[0] for r in q(spark, tables).select("transaction_id").collect()] for s, q in alerts.items()}
    got = {r.signal_type: r for r in batch.signal_backtest(spark, tables).collect()}
    assert set(got) == set(alerts)
    for s, ids in named.items():
        others = {t for o, ts in named.items() if o != s for t in ts}
        hit = set(ids) & fraud
        assert tuple(got[s])[1:6] == (len(ids), len(hit), len(set(ids) - fraud), len(fraud - hit), len(hit - others))


def _message(tid, card, at, amount=10.0, country="IN"):
    return json.dumps({"transaction_id": tid, "card_id": card, "amount": amount, "currency": "INR", "merchant": "Shop", "country": country,
                       "city": "City", "timestamp": at.isoformat(timespec="milliseconds") + "Z"})


def test_schema_report_counts_every_field(spark):
    texts = ['{"transaction_id": "a", "amount": NaN, "x\\u0041 b": [1], "currency": null}', '{"transaction_id": 1, "amount": "2", "x": {}, "x": true}',
             '{}', '[1]', "", '{"amount":         -Infinity, "amount": 1.5}']
    feed = spark.createDataFrame([(None, t, 0, i, T0 + dt.timedelta(seconds=i)) for i, t in enumerate(texts)], TRANSACTION_FEED)
    batch.use_utc(spark)
    got = {(r.field_name, r.json_type): (r.message_count, (r.first_seen - T0).seconds, (r.last_seen - T0).seconds, r.conforms)
           for r in records.schema_report(feed).collect()}
    model = {k: v for k, v in got.items() if k[0] in ("transaction_id", "amount", "currency") or not v[3] is None and k[1] != "missing"}
    assert model == {("transaction_id", "string"): (1, 0, 0, True), ("transaction_id", "number"): (1, 1, 1, False), ("transaction_id", "missing"): (2, 2, 5, False),
                     ("amount", "number"): (2, 0, 5, True), ("amount", "string"): (1, 1, 1, False), ("amount", "missing"): (1, 2, 2, False),
                     ("currency", "null"): (1, 0, 0, False), ("currency", "missing"): (3, 1, 5, True)}
    assert got[("xA b", "array")] == (1, 0, 0, None) and got[("x", "boolean")] == (1, 1, 1, None)
    assert got[("is_fraud_label", "missing")][3] and not got[("city", "missing")][3]


@pytest.mark.parametrize("folder", FOLDERS)
def test_schema_report_adds_up(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    rows = batch.feed_schema_report(spark, tables).collect()
    read = batch.transaction_decode(spark, tables).where("parse_ok").count()
    for field in records.TRANSACTION_RECORD_FIELDS:
        assert sum(r.message_count for r in rows if r.field_name == field) == read


@pytest.mark.parametrize("text, amount", [('{"amount": "0x1p3"}', None), ('{"amount": " 1.5e2 "}', 150.0), ('{"amount": "7d"}', None),
                                          ('{"amount": 1, "amount": 2}', 2.0), ('{"b": "x",' + " " * 40 + '"amount": 3}', 3.0)])
def test_amounts_are_decimal_numbers_and_the_last_of_a_field_counts(spark, text, amount):
    batch.use_utc(spark)
    row = records.decode_transactions(spark.createDataFrame([(None, text, 0, 0, T0)], TRANSACTION_FEED)).first()
    assert row.parse_ok and row.amount == amount


def test_bare_nan_is_read_after_any_number_of_spaces(spark):
    batch.use_utc(spark)
    rows = [(None, '{"amount":' + " " * n + 'NaN, "city": ": NaN"}', 0, n, T0) for n in (0, 1, 9, 300)]
    for row in records.decode_transactions(spark.createDataFrame(rows, TRANSACTION_FEED)).collect():
        assert row.parse_ok and row.amount != row.amount and row.city == ": NaN"
