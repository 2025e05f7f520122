"""Published records are read back from where they were written, and the
command line stores the same alerts as the signals give."""

from __future__ import annotations

import json
from cardwatch.plans import batch


def test_published_transactions_are_appended_with_their_card_as_key(spark, small_dir, tmp_path):
    folder = str(tmp_path / "transactions")
    rows = batch._tx(spark, small_dir).count()
    first = batch.transaction_publish(spark, small_dir, folder)
    assert first.columns == ["key", "value"] and first.count() == rows
    assert all(r.key == json.loads(r.value)["card_id"] for r in first.limit(500).collect())
    assert batch.transaction_publish(spark, small_dir, folder).count() == 2 * rows


def test_published_alerts_equal_the_velocity_alerts(spark, small_dir, tmp_path):
    found = [json.loads(r.value) for r in batch.alert_sink(spark, small_dir, str(tmp_path / "alerts")).collect()]
    alerts = batch.velocity_alerts(spark, small_dir).collect()
    assert alerts and sorted((a["alert_id"], a["transaction_id"], a["score"]) for a in found) == sorted(
        (a.alert_id, a.transaction_id, a.score) for a in alerts)
    assert all(set(a["details"]) == {"transaction_count", "threshold", "window_seconds"} for a in found)
