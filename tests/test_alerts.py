import datetime as dt
import json

from carewatch.operators import alerts as A
from carewatch.operators.parse import parse_telemetry
from carewatch.plans.alerting import alerts_from_readings, routed_alerts
from helpers import reading, telemetry

READINGS = [reading(1, 0, 97), reading(1, 1, 88, hr=44), reading(1, 2, 88, hr=45), reading(1, 15, 97, hr=70),
            reading(2, 0, 95, zone="Exit Gate", dementia=True, hr=131), reading(2, 3, 95, zone="Room 1", hr=132)]

INCIDENT_KEYS = {"incident_event_type", "incident_id", "incident_key", "incident_started_at",
                 "active_incident_count", "dedup_key"}
TREND_KEYS = {"avg_heart_rate", "window_start", "window_end"}


def _instant(text):
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(dt.timezone.utc).replace(tzinfo=None)


def test_payload_round_trip(spark):
    readings = parse_telemetry(telemetry(spark, READINGS))
    alerts = {r.alert_id: r for r in alerts_from_readings(readings, keep_reading=True).collect()}
    encoded = A.encode_alerts(alerts_from_readings(readings, keep_reading=True)).collect()
    assert len(encoded) == len(alerts) and {r.kind for r in encoded} >= {"TREND", "INCIDENT_OPEN"}
    for row in encoded:
        payload = json.loads(row.payload)
        alert = alerts[payload["alert_id"]]
        assert "priority" not in payload
        assert payload["rule"] == alert.rule and payload["patient_id"] == alert.patient_id
        assert payload["heart_rate"] == alert.heart_rate and payload["location_zone"] == alert.location_zone
        assert _instant(payload["detected_at"]) == alert.detected_at
        if row.kind == "TREND":
            assert TREND_KEYS <= set(payload) and not (INCIDENT_KEYS & set(payload))
            assert payload["avg_heart_rate"] == alert.avg_heart_rate
            assert _instant(payload["window_end"]) == alert.window_end
        else:
            assert INCIDENT_KEYS <= set(payload) and not (TREND_KEYS & set(payload))
            assert payload["dedup_key"] == f"{alert.incident_key}|{alert.incident_id}"
            assert _instant(payload["incident_started_at"]) == alert.incident_started_at


def test_routing_two_rows_per_alert(spark):
    readings = parse_telemetry(telemetry(spark, READINGS))
    routed = routed_alerts(readings).collect()
    by_alert = {}
    for r in routed:
        by_alert.setdefault(r.alert_id, []).append(r)
    for rows in by_alert.values():
        channels = sorted(r.channel for r in rows)
        assert len(rows) == 2 and "alert-archive" in channels
        nurse = [c for c in channels if c != "alert-archive"][0]
        assert nurse == ("nurse-urgent-alerts" if rows[0].priority.upper() == "URGENT" else "nurse-warnings")
        assert rows[0].payload == rows[1].payload


def test_route_odd_priorities(spark):
    encoded = spark.createDataFrame([(1, "R", "TREND", "urgent", "{}", "a"), (2, "R", "TREND", None, "{}", "b"),
                                     (3, "R", "TREND", "WARNING", "{}", "c")],
                                    "seq long, rule string, kind string, priority string, payload string, alert_id string")
    got = sorted((r.seq, r.channel) for r in A.route_alerts(encoded).collect())
    assert got == [(1, "alert-archive"), (1, "nurse-urgent-alerts"), (2, "alert-archive"), (2, "nurse-warnings"),
                   (3, "alert-archive"), (3, "nurse-warnings")]


def test_alert_timeline_matches_sorted_gaps(spark):
    from collections import defaultdict
    readings = parse_telemetry(telemetry(spark, READINGS))
    alerts = alerts_from_readings(readings)
    rows = alerts.collect()
    per_patient = defaultdict(list)
    for r in rows:
        per_patient[r.patient_id].append(r)
    expected = {}
    for items in per_patient.values():
        items.sort(key=lambda r: (r.detected_at, r.seq, r.rule, r.kind))
        for prev, cur in zip([None] + items[:-1], items):
            gap = None if prev is None else (cur.detected_at - prev.detected_at).total_seconds()
            expected[cur.alert_id] = (gap, prev.rule if prev else None)
    for block in (1, 3600):
        got = {r.alert_id: (r.seconds_since_previous, r.previous_rule)
               for r in A.alert_timeline(alerts, block_seconds=block).collect()}
        assert got == expected
