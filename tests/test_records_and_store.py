"""Message decoding and validation, the alert upsert and the alert listings,
on messages the test makes up (including malformed and partial ones)."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from cardwatch.operators import alert_queries, records
from cardwatch.schemas import ALERT_FEED, ALERT_TABLE, TRANSACTION_FEED
from cardwatch.sources import alert_store

T0 = dt.datetime(2026, 3, 2, 12, 0, 0)


def _tx_message(**overrides):
    body = {"transaction_id": "t1", "card_id": "card_0000000001", "amount": 12.5, "currency": "INR",
            "merchant": "Shop", "country": "IN", "city": "Pune", "timestamp": "2026-03-02T12:00:00.123456Z",
            "is_fraud_label": False}
    body.update(overrides)
    return json.dumps({k: v for k, v in body.items() if v is not _DROP})


_DROP = object()


@pytest.fixture(scope="module")
def feed(spark):
    # Made-up messages: one good, one per rule broken, and some that are not JSON objects.
    texts = [
        _tx_message(),
        _tx_message(transaction_id="t2", currency=_DROP, is_fraud_label=_DROP),
        _tx_message(transaction_id="t3", amount=-1),
        _tx_message(transaction_id="t4", amount=0),
        _tx_message(transaction_id="t5", card_id=None),
        _tx_message(transaction_id="t6", timestamp="yesterday"),
        _tx_message(transaction_id="t7", merchant=_DROP),
        '{"transaction_id": "t8", "amount": NaN}',
        "not json at all",
        "[1, 2, 3]",
        _tx_message(transaction_id="t9", amount="12.5"),
    ]
    rows = [(None, t, 0, i, T0 + dt.timedelta(seconds=i)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, TRANSACTION_FEED)


def test_decode_keeps_every_message(feed):
    decoded = records.decode_transactions(feed).toPandas()
    assert len(decoded) == feed.count()
    assert decoded.parse_ok.tolist().count(False) == 2


def test_validate_and_reject_split_the_feed(feed):
    decoded = records.decode_transactions(feed)
    valid = records.validate_transactions(decoded).toPandas()
    rejects = records.transaction_rejects(decoded).toPandas()
    assert len(valid) + len(rejects) == feed.count()
    assert set(valid.transaction_id) <= {"t1", "t2", "t9"}
    assert {"t1", "t2"} <= set(valid.transaction_id)
    t2 = valid[valid.transaction_id == "t2"].iloc[0]
    assert t2.currency == "INR" and not bool(t2.is_fraud_label)
    t1 = valid[valid.transaction_id == "t1"].iloc[0]
    assert t1.event_time.microsecond == 123000, "event time is cut to whole milliseconds"
    reasons = {r.kafka_offset: list(r.reasons) for r in rejects.itertuples()}
    assert reasons[2] == ["bad_amount"] and reasons[3] == ["bad_amount"]
    assert reasons[4] == ["missing_card_id"]
    assert reasons[5] == ["bad_timestamp"]
    assert reasons[6] == ["missing_merchant"]
    assert reasons[8] == ["malformed"] and reasons[9] == ["malformed"]


def _alert_msg(alert_id, **fields):
    return json.dumps({"alert_id": alert_id, **fields})


FULL = dict(transaction_id="t1", card_id="card_0000000001", amount=10.0, signal_type="velocity", score=0.5,
            window_start="2026-03-02T12:00:00Z", window_end="2026-03-02T12:01:00Z",
            detected_at="2026-03-02T12:01:05Z", details={"transaction_count": 15})


@pytest.fixture(scope="module")
def alert_feed(spark):
    # Made-up alert messages: a full insert, partial updates, an explicit null,
    # a redelivery of an earlier text and messages that cannot be applied.
    texts = [
        _alert_msg("a1", **FULL),
        _alert_msg("a2", **{**FULL, "score": 0.9}),
        _alert_msg("a1", score=0.7),
        _alert_msg("a1", card_id=None),
        _alert_msg("a1", score=0.5),
        _alert_msg("a1", score=0.7),
        "broken {",
        json.dumps({"score": 0.1}),
        _alert_msg("a3", surprise=1),
    ]
    rows = [(t, 0, i, T0 + dt.timedelta(seconds=i)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, ALERT_FEED)


def test_validate_alerts(alert_feed):
    got = {r.kafka_offset: (r.valid, list(r.reasons)) for r in records.validate_alerts(alert_feed).collect()}
    assert got[0] == (True, [])
    assert got[2][0] is False and "missing_card_id" in got[2][1]
    assert got[6] == (False, ["malformed"])


def test_scan_creates_missing_table(spark, tmp_path):
    location = str(tmp_path / "missing")
    df = alert_store.scan_table(spark, location)
    assert df.count() == 0 and df.schema == ALERT_TABLE


@pytest.fixture(scope="module")
def stored(spark):
    rows = []
    for i in range(30):
        t = T0 + dt.timedelta(minutes=i)
        rows.append((f"a{i:02d}", f"t{i}", f"card_{i % 3}", 1.0, ["velocity", "geography"][i % 2],
                     i / 30, "", "", t.strftime("%Y-%m-%dT%H:%M:%SZ"), "{}"))
    rows.append(("zz", "t", "card_0", 1.0, "velocity", 0.1, "", "", "not a time", "{}"))
    return spark.createDataFrame(rows, ALERT_TABLE)


def test_pages_cover_the_filtered_list_once(stored):
    ids = []
    for offset in range(0, 20, 7):
        page = alert_queries.alerts_page(stored, "velocity", None, limit=7, offset=offset).toPandas()
        assert list(page.position) == list(range(offset + 1, offset + 1 + len(page)))
        ids += list(page.alert_id)
    total = alert_queries.alerts_filtered_total(stored, "velocity").collect()[0].total
    assert len(ids) == len(set(ids)) == total == 16
    assert ids[0] == "zz", "an unreadable detection time sorts first"
    assert ids[1:] == sorted(ids[1:], reverse=True)


def test_page_bounds(stored):
    with pytest.raises(ValueError):
        alert_queries.alerts_page(stored, limit=501)
    with pytest.raises(ValueError):
        alert_queries.alerts_page(stored, offset=-1)
    assert alert_queries.alerts_recent(stored, 500).count() == stored.count()


def test_lookup(stored):
    assert alert_queries.alert_lookup(stored, "a05").count() == 1
    assert alert_queries.alert_lookup(stored, "nope").count() == 0
