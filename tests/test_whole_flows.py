"""Jobs and reports that combine several operators, by the content of their results."""

import json
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

from carewatch import tables
from carewatch.plans import alerting, board, detection, inputs, telemetry
from carewatch.sinks import storage, tables as sinks
from helpers import messages, reading, telemetry as raw_telemetry


def test_ingest_splits_the_log_once(spark, small, tmp_path):
    stored = sorted(map(str, telemetry.telemetry_ingest_job(spark, small).collect()))
    assert stored and stored == sorted(map(str, telemetry.parsed_readings(spark, small).collect()))

    raw = tables.load(spark, small, tables.TELEMETRY_RAW)
    paths = [str(tmp_path / name) for name in ("readings", "quarantine")]
    first = telemetry.ingest(raw, *paths, storage.new_write_id()).count()
    again = telemetry.ingest(raw, *paths, storage.new_write_id())
    assert again.count() == first == len(stored)
    quarantined = [r.seq for r in spark.read.parquet(paths[1]).collect()]
    assert sorted([r.seq for r in again.collect()] + quarantined) == sorted(r.seq for r in raw.collect())


def test_trend_alerts_on_device_time(spark, sf001):
    rates = {r.seq: r.heart_rate for r in inputs.readings(spark, sf001).select("seq", "heart_rate").collect()}
    windows = defaultdict(list)
    epoch = datetime(1970, 1, 1)
    for r in inputs.clocked_readings(spark, sf001).collect():
        windows[r.patient_id, (r.event_time - epoch) // timedelta(seconds=10)].append((r.event_time, r.seq))
    expected = {}
    for (patient, k), held in windows.items():
        mean = sum(rates[seq] for _, seq in held) / len(held)
        if not 50 <= mean <= 120:
            priority = "WARNING" if 45 <= mean <= 130 else "URGENT"
            expected[patient, epoch + timedelta(seconds=10 * k)] = (len(held), round(mean, 9), priority, max(held)[1])
    found = detection.trend_alerts_on_device_time(spark, sf001).collect()
    assert len(found) == len(expected) > 0
    assert {(r.patient_id, r.window_start): (r.readings, round(r.avg_heart_rate, 9), r.priority, r.last_seq) for r in found} == expected
    assert all(r.detected_at == r.window_end == r.window_start + timedelta(seconds=10) for r in found)


def test_channels_publish_each_alert_once(spark, small, tmp_path):
    routed = alerting.routed(spark, small).collect()
    as_text = lambda rows: sorted((r.channel, r.payload, r.seq, r.rule, r.kind, r.priority) for r in rows)
    assert routed and as_text(alerting.published_channels(spark, small).collect()) == as_text(routed)

    path = str(tmp_path / "channels")
    alerts = alerting.routed_alerts(inputs.shared_readings(spark, small), readings_stored=True)
    assert sinks.write_channels(alerts, path, storage.new_write_id()).count() == len(routed)
    assert sinks.write_channels(alerts, path, storage.new_write_id()).count() == 0
    assert as_text(sinks.read_channels(spark, path).collect()) == as_text(routed)


def test_zone_alert_rates(spark, tmp_path):
    # Two falls in the hall, one of them in the next hour, a slow heart in the garden, and a quiet room.
    rows = [reading(1, 10, zone="Hall", movement="Fall Detected"), reading(2, 20, zone="Hall"), reading(3, 3700, zone="Hall", movement="Fall Detected"),
            reading(4, 30, zone="Garden", hr=40), reading(5, 40, zone="Room 1"), reading(5, 50, zone="Room 1")]
    raw_telemetry(spark, rows).write.parquet(tables.table_path(str(tmp_path), tables.TELEMETRY_RAW))
    alerts = alerting.alerts_from_readings(inputs.shared_readings(spark, str(tmp_path)), keep_reading=True).collect()
    counts = Counter((r.location_zone, r.detected_at.hour) for r in alerts)
    found = {(r.location_zone, r.hour.hour): r for r in alerting.zone_alert_rates(spark, str(tmp_path)).collect()}
    assert {k: (r.readings, r.incidents, r.trend_alerts) for k, r in found.items()} == {
        ("Hall", 0): (2, 1, 0), ("Hall", 1): (1, 1, 0), ("Garden", 0): (1, 0, 1), ("Room 1", 0): (2, 0, 0)}
    assert all(r.alerts == counts[k] and r.alerts_per_1000 == 1000 * counts[k] / r.readings for k, r in found.items())


def test_live_board_follows_queues_and_pin_requests(spark, tmp_path):
    def alert(patient, **more):
        return json.dumps({"patient_id": patient, "rule": "FALL_DETECTED", "message": f"fall of {patient}", "location_zone": "Garden",
                           "detected_at": "2024-01-01T00:00:00Z", **more})

    urgent, closed = "nurse-urgent-alerts", {"incident_event_type": "INCIDENT_RESOLVED", "active_incident_count": 0}
    start = datetime(2024, 1, 1, tzinfo=timezone.utc)
    made = {
        tables.ALERT_MESSAGES: messages(spark, [(1, urgent, alert(2)), (2, urgent, alert(3)), (3, urgent, alert(3, **closed)), (4, urgent, alert("007")),
                                                (5, urgent, alert("ward"))]),
        tables.PATIENT_REGISTRY: spark.createDataFrame(
            [(k, f"Name {k}", f"Room {k}", False, 70, 96) for k in (1, 2, 3)],
            "patient_id long, patient_name string, home_zone string, dementia_flag boolean, baseline_heart_rate int, baseline_oxygen_level int"),
        tables.PIN_COMMANDS: spark.createDataFrame(
            [(1, 1, "PIN", start), (2, 3, "PIN", start), (3, 1, "UNPIN", start)], "cmd_seq long, patient_id long, action string, requested_at timestamp")}
    for name, table in made.items():
        table.write.parquet(tables.table_path(str(tmp_path), name))
    found = sorted(board.live_status_board(spark, str(tmp_path)).collect(), key=lambda r: r.rank)
    assert [(r.patient_id, r.pinned, r.active_alert, r.last_message) for r in found if r.active_alert] == [
        (2, False, True, "fall of 2"), (7, False, True, "fall of 007")]
    assert [(r.patient_id, r.pinned) for r in found] == [(3, True), (2, False), (7, False), (1, False)]
