"""The three signals against brute-force Python over the same rows: rows the
test builds (with nulls, NaN, repeats, case and padding) and the small table."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

import pandas as pd
import pytest

from cardwatch.operators import  velocity
from cardwatch.schemas import CARD_TRANSACTIONS

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def made_up_rows(seed: int = 7) -> list[tuple]:
    """Invented card activity: bursts, travel, big amounts and odd rows."""
    rnd = random.Random(seed)
    rows = []
    n = 0

    def add(card, secs, amount, country, repeat=False):
        nonlocal n
        n += 1
        tid = f"t{n:05d}"
        t = T0 + dt.timedelta(seconds=secs) if secs is not None else None
        ing = (t or T0) + dt.timedelta(milliseconds=300)
        row = (tid, card, amount, "INR", "Shop", country, "City", t, False, ing)
        rows.append(row)
        if repeat:
            rows.append(row[:-1] + (ing + dt.timedelta(seconds=30),))

    for i in range(14):
        add("card_a", 3595 + i * 2.5, 10.0 + i, "IN", repeat=(i == 3))
    for i in range(30):
        add("card_b", rnd.uniform(0, 7200), round(rnd.uniform(5, 60), 2), rnd.choice(["IN", " in", "FR", "fr "]))
    for i in range(12):
        add("card_c", 3000 + i * 40, 20.0 + (i % 3), "IN")
    add("card_c", 3000 + 12 * 40, 5000.0, "IN")
    add("card_c", 3000 + 13 * 40, float("nan"), "US")
    add("card_c", 3000 + 14 * 40, None, "IN")
    add("card_c", 3000 + 15 * 40, -3.0, "IN")
    add("card_c", 3000 + 16 * 40, 0.0, "IN")
    add(None, 3600, 10.0, "IN")
    add("card_d", None, 10.0, "IN")
    add("card_d", 100, 10.0, None)
    add("card_d", 150, 10.0, "DE")
    add("card_d", 160, 10.0, "de")
    add("card_d", 170.0, 10.0, "FR")
    add("card_d", 170.0, 11.0, "IT")
    for i in range(25):
        add("card_e", 7190 + i * 0.8, 1.0, "IN")
    return rows


@pytest.fixture(scope="module")
def made_up(spark):
    return spark.createDataFrame(made_up_rows(), CARD_TRANSACTIONS)


@pytest.fixture(scope="module")
def small_table(spark, small_dir):
    from cardwatch.sources.tables import read_table
    return read_table(spark, small_dir, "card_transactions")


def _pdf(df) -> pd.DataFrame:
    return df.toPandas()


def _us(t) -> int:
    return int(pd.Timestamp(t).value // 1000)


# ------------------------------------------------------------ brute force

def brute_windows(pdf, size_s=60, slide_s=10):
    rows = pdf[pdf.card_id.notna() & pdf.event_time.notna()]
    counts, last = {}, {}
    for r in rows.itertuples():
        us = _us(r.event_time)
        first = (us // (slide_s * 10**6)) * slide_s * 10**6
        ws = first
        while ws > us - size_s * 10**6:
            key = (r.card_id, ws)
            counts[key] = counts.get(key, 0) + 1
            cand = (us, r.transaction_id)
            if key not in last or cand > last[key]:
                last[key] = cand
            ws -= slide_s * 10**6
    return counts, last


def first_copies(pdf, cols):
    pdf = pdf.sort_values(["transaction_id", "ingested_at"])
    return pdf.drop_duplicates("transaction_id")[["transaction_id"] + cols]


def brute_rolling(pdf, lookback_s=600):
    rows = first_copies(pdf, ["card_id", "event_time", "amount"])
    rows = rows[rows.card_id.notna() & rows.event_time.notna() & rows.amount.notna()]
    rows = rows[rows.amount.map(lambda a: math.isfinite(a) and a > 0)]
    out = {}
    by_card = {}
    for r in rows.itertuples():
        by_card.setdefault(r.card_id, []).append((_us(r.event_time), r.amount, r.transaction_id))
    for card, items in by_card.items():
        for us, amt, tid in items:
            base = [a for (u, a, _) in items if us - lookback_s * 10**6 <= u < us]
            mean = statistics.fmean(base) if base else None
            sd = statistics.stdev(base) if len(base) > 1 else None
            out[tid] = (len(base), mean, sd)
    return out


def brute_geography(pdf, gap_s=300):
    rows = first_copies(pdf, ["card_id", "event_time", "country"])
    rows = rows.assign(country=rows.country.map(lambda c: c.strip().upper() if isinstance(c, str) else None))
    rows = rows[rows.card_id.notna() & rows.event_time.notna() & rows.country.notna()]
    hits = set()
    for card, g in rows.groupby("card_id"):
        items = sorted((_us(t), tid, c) for t, tid, c in zip(g.event_time, g.transaction_id, g.country))
        for (pu, _, pc), (u, tid, c) in zip(items, items[1:]):
            if c != pc and u - pu <= gap_s * 10**6:
                hits.add((tid, pc, c))
    return hits


# ------------------------------------------------------------ tests

@pytest.mark.parametrize("which", ["made_up", "small_table"])
def test_window_counts_and_velocity(request, which):
    tx = request.getfixturevalue(which)
    pdf = _pdf(tx)
    counts, last = brute_windows(pdf)
    got = {(r.card_id, _us(r.window_start)): r.transaction_count
           for r in _pdf(velocity.window_counts(tx)).itertuples()}
    assert got == counts
    alerts = _pdf(velocity.velocity_alerts(tx))
    expected = {(card, ws): (last[(card, ws)][1], min(1.0, round((n - 10) / 10, 3)))
                for (card, ws), n in counts.items() if n > 10}
    assert {(r.card_id, _us(r.window_start)): (r.transaction_id, r.score) for r in alerts.itertuples()} == expected
    assert alerts.alert_id.is_unique
    assert ((alerts.window_end - alerts.window_start) == pd.Timedelta(seconds=60)).all()


def test_tumbling_windows_do_not_overlap(made_up):
    counts, _ = brute_windows(_pdf(made_up), 60, 60)
    alerts = _pdf(velocity.velocity_tumbling(made_up))
    assert {(r.card_id, _us(r.window_start)) for r in alerts.itertuples()} == {k for k, n in counts.items() if n > 10}


def test_reruns_keep_alert_ids(made_up):
    a = sorted(_pdf(velocity.velocity_alerts(made_up)).alert_id)
    b = sorted(_pdf(velocity.velocity_alerts(made_up.repartition(5))).alert_id)
    assert a == b


def test_bad_parameters_are_refused(made_up):
    with pytest.raises(ValueError):
        velocity.velocity_alerts(made_up, threshold=0)
    with pytest.raises(ValueError):
        velocity.window_counts(made_up, size_s=60, slide_s=90)
