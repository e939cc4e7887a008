"""Streaming jobs over small file logs built by the tests, with a restart."""

import json
import os

from carewatch.operators.incidents import incident_events
from carewatch.operators.status import patient_status, station_feed, status_changes
from carewatch.operators.trends import heart_rate_alerts, heart_rate_windows
from carewatch.sinks import tables as sinks
from carewatch.streaming import jobs
from helpers import messages

TRIGGER = {"availableNow": True}


def _deliver(df, log_dir, index):
    """Write one log file and give it a modification time after the earlier ones."""
    target = f"{log_dir}/batch-{index:03d}"
    df.coalesce(1).write.parquet(target)
    for name in os.listdir(target):
        if name.endswith(".parquet"):
            os.utime(os.path.join(target, name), (1_000_000 + index, 1_000_000 + index))
            os.rename(os.path.join(target, name), f"{log_dir}/{index:03d}-{name}")


def _run(query):
    for q in query if isinstance(query, list) else [query]:
        q.awaitTermination()


def test_statuses_follow_detection_order_in_any_delivery_order(spark, tmp_path):
    def alert(seq, second, event):
        body = {"patient_id": 1, "rule": "FALL_DETECTED", "incident_event_type": event, "active_incident_count": 0,
                "detected_at": f"2024-01-01T00:00:0{second}Z"}
        return seq, "nurse-urgent-alerts", json.dumps(body)
    opened, resolved = alert(9, 1, "INCIDENT_OPEN"), alert(5, 2, "INCIDENT_RESOLVED")
    for name, order in (("late", [resolved, opened]), ("early", [opened, resolved])):
        for row in order:
            changes = status_changes(station_feed(messages(spark, [row])), by_detection=True)
            visible = sinks.apply_status_changes(changes, str(tmp_path / name))
        assert visible.count() == 0
