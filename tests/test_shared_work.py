"""Windows, stored alerts and window functions do each piece of work once; all rows are made up."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from cardwatch.operators import  spend, velocity

SCHEMA = "transaction_id string, card_id string, amount double, event_time timestamp, ingested_at timestamp, merchant string"


def _transactions(spark, count=600):
    rng = random.Random(4)
    starts = [dt.datetime(2026, 3, 9, 10, 59), dt.datetime(2026, 3, 9, 12), dt.datetime(1969, 12, 31, 23, 59)]
    rows = []
    for i in range(count):
        at = rng.choice(starts) + dt.timedelta(seconds=rng.choice([0, 10, rng.uniform(0, 130)]))
        rows.append((f"t{i % (count - 20)}", rng.choice(["a", "b", None]), float(i), at, at + dt.timedelta(seconds=i), f"shop {i % 5}"))
    return spark.createDataFrame([*rows, ("none", "a", 1.0, None, starts[0], None)], SCHEMA)


@pytest.mark.parametrize("size, slide", [(60, 10), (60, 60), (90, 60), (5000, 1000)])
def test_windows_are_made_after_the_shuffle(spark, size, slide):
    tx = _transactions(spark)
    made = velocity.window_last_transaction(tx, size, slide)
    assert "Expand" not in made._jdf.queryExecution().executedPlan().toString()
    each = velocity.window_last_transaction(tx, size, slide, having=F.max(F.lit(True)))
    assert sorted(map(tuple, made.collect())) == sorted(map(tuple, each.collect()))


def _shuffles(df) -> list[str]:
    """What each shuffle of a plan is keyed by, and its number of partitions."""
    return re.findall(r"hashpartitioning\(([^)]*)\)", re.sub(r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString()))


def test_spend_of_a_card_is_shared_among_tasks(spark):
    start = dt.datetime(2026, 3, 9, 10, 55)
    rows = [(f"t{i}", "busy", 9000.0, start + dt.timedelta(seconds=70 * i), start, None) for i in range(20)]
    alerts = spend.spend_velocity_alerts(spark.createDataFrame(rows, SCHEMA))
    assert not any(re.fullmatch(r"card_id, \d+", keys) for keys in _shuffles(alerts))
    epoch = [int((r[3] - dt.datetime(1970, 1, 1)).total_seconds()) for r in rows]
    expected = {s: [i for i, t in enumerate(epoch) if s <= t < s + 600] for s in range(epoch[0] // 10 * 10 - 600, epoch[-1] + 10, 10)}
    got = {(r.start, r.transaction_id, r.score) for r in alerts.select(F.unix_seconds("window_start").alias("start"), "transaction_id", "score").collect()}
    assert got == {(s, f"t{own[-1]}", round((9000 * len(own) - 50000) / 50000, 3)) for s, own in expected.items() if 9000 * len(own) > 50000}
