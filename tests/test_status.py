import json

from carewatch.operators.pins import apply_pin_commands, pinned_patients
from carewatch.operators.status import latest_status, station_feed, status_changes
from carewatch.sinks import tables as sinks
from helpers import messages

U, W = "nurse-urgent-alerts", "nurse-warnings"


def _alert(pid, rule="FALL_DETECTED", event=None, count=...):
    body = {"patient_id": pid, "rule": rule, "message": f"m{pid}", "location_zone": "Garden",
            "detected_at": "2024-01-01T00:00:00Z"}
    if event:
        body["incident_event_type"] = event
    if count is not ...:
        body["active_incident_count"] = count
    return json.dumps(body)


def test_feed_defaults_and_modes(spark):
    rows = [(1, U, '{"rule": "X"}'), (2, W, _alert(5)), (3, "ward-b-Warnings", _alert("5")), (4, U, "[1]"),
            (5, U, "not json"), (6, U, None), (7, "alert-archive", _alert(5))]
    feed = {r.message_seq: r for r in station_feed(messages(spark, rows)).collect()}
    assert sorted(feed) == [1, 2, 3]
    assert feed[1].patient_key == "unknown" and feed[1].incident_event_type == "ALERT" and feed[1].mode == "urgent"
    assert feed[2].mode == "warning" and feed[3].mode == "warning" and feed[3].patient_key == "5"
    assert feed[1].detected_at == "2024-01-01T00:00:01Z"


def test_changes_and_latest_status(spark):
    rows = [(1, U, _alert(1)), (2, U, _alert(1, event="INCIDENT_RESOLVED", count=1)),
            (3, U, _alert(2)), (4, U, _alert(2, event="INCIDENT_RESOLVED", count=0)),
            (5, U, _alert(3)), (6, W, _alert(3, rule="HEART_RATE_TREND_10S")),
            (7, U, _alert(4)), (8, U, _alert(4, rule="PATIENT_RECOVERED")),
            (9, U, _alert(5, event="INCIDENT_RESOLVED", count=" 2 ")), (10, U, _alert(6, event="INCIDENT_RESOLVED", count="2.0"))]
    changes = {r.message_seq: r.action for r in status_changes(station_feed(messages(spark, rows))).collect()}
    assert changes == {1: "upsert", 2: "noop", 3: "upsert", 4: "delete", 5: "upsert", 6: "upsert", 7: "upsert",
                       8: "delete", 9: "noop", 10: "delete"}
    latest = {r.patient_key: r for r in latest_status(status_changes(station_feed(messages(spark, rows)))).collect()}
    assert sorted(latest) == ["1", "3"]
    assert latest["3"].status == "WARNING" and latest["1"].status == "CRITICAL"


def test_tombstones_survive_batches(spark, tmp_path):
    path = str(tmp_path / "status")
    batch1 = status_changes(station_feed(messages(spark, [(5, U, _alert(1, event="INCIDENT_RESOLVED"))])))
    batch2 = status_changes(station_feed(messages(spark, [(3, U, _alert(1)), (6, U, _alert(2))])))
    sinks.apply_status_changes(batch1, path)
    visible = sinks.apply_status_changes(batch2, path)
    assert [r.patient_key for r in visible.collect()] == ["2"]
    replay = sinks.apply_status_changes(batch2, path)
    assert [r.patient_key for r in replay.collect()] == ["2"]


def test_pins(spark):
    commands = spark.createDataFrame([(1, 5, "PIN"), (2, 5, "UNPIN"), (3, 6, "PIN"), (4, 6, "PIN"), (5, 123, "UNPIN"),
                                      (6, -3, "PIN")], "cmd_seq long, patient_id long, action string")
    assert sorted(r.patient_id for r in pinned_patients(commands).collect()) == [-3, 6]
    members = spark.createDataFrame([("5",), ("0123",), ("123",), ("7",)], "member string")
    assert sorted(r.member for r in apply_pin_commands(members, commands).collect()) == ["-3", "0123", "6", "7"]


def test_deltas_and_compaction_match_one_pass(spark, tmp_path, sf001):
    from carewatch.plans import inputs
    from carewatch.sinks.tables import COMPACT_EVERY, DELTA, FULL
    from carewatch.sinks import storage
    messages = inputs.alert_messages(spark, sf001)
    changes = status_changes(station_feed(messages))
    expected = {tuple(r) for r in latest_status(changes).collect()}
    path = str(tmp_path / "status")
    slices = 2 * COMPACT_EVERY + 3
    bounds = messages.agg({"message_seq": "max"}).collect()[0][0] // slices + 1
    for i in range(slices):
        part = changes.where((changes.message_seq >= i * bounds) & (changes.message_seq < (i + 1) * bounds))
        visible = sinks.apply_status_changes(part, path)
    assert {tuple(r) for r in visible.collect()} == expected
    assert len(storage.subfolder_values(spark, path, FULL)) == 3
    assert len(storage.subfolder_values(spark, path, DELTA)) == slices - 3
    # replaying an early slice as a new write changes nothing
    again = sinks.apply_status_changes(changes.where(changes.message_seq < bounds), path)
    assert {tuple(r) for r in again.collect()} == expected
