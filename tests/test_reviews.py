"""Review reports on small logs, against values worked out by hand."""

import json
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from carewatch import tables
from carewatch.operators import reviews as R
from carewatch.operators.incidents import incident_events, incidents
from carewatch.operators.parse import parse_telemetry, split_telemetry
from carewatch.operators.trends import heart_rate_alerts, heart_rate_windows
from carewatch.schemas import ARCHIVE
from carewatch.session import materialize
from helpers import T0, raw_rows, reading, telemetry
from lifecycle_model import lifecycle


def test_device_silences(spark):
    rows = [reading(1, 0), reading(1, 60), reading(1, 3700, spo2=80, zone="Exit Gate", dementia=True), reading(2, 3650),
            reading(2, 3740)]
    readings = materialize(parse_telemetry(telemetry(spark, rows)))
    log_end = int(T0.timestamp() + 3800) * 1_000_000
    found = {(r.patient_id, r.last_seq): (r.silent_seconds, r.silent_until is None, r.open_rules)
             for r in R.device_silences(readings, log_end).collect()}
    assert found == {(1, 2): (3640.0, False, []), (2, 4): (90.0, False, []),
                     (1, 3): (100.0, True, ["VITALS_OXYGEN_LOW", "GEOFENCE_EXIT_GATE"])}
    assert R.device_silences(readings.limit(0), None).count() == 0


def test_patient_risk_is_split_at_midnight(spark):
    midnight = 86_400
    rows = [reading(1, midnight - 120, spo2=88), reading(1, midnight + 60, spo2=97, hr=140),
            reading(2, 5, movement="Fall Detected"), reading(2, 65, movement="Fall Detected", hr=40)]
    readings = parse_telemetry(telemetry(spark, rows))
    table = R.patient_risk_daily(incidents(incident_events(readings)), heart_rate_alerts(heart_rate_windows(readings)), readings)
    found = {(r.patient_id, r.day): (r.oxygen_critical + r.oxygen_severe, r.fall_critical, r.urgent_trends, r.warning_trends)
             for r in table.collect()}
    assert found == {(1, date(2024, 1, 1)): (2.0, 0.0, 0, 0), (1, date(2024, 1, 2)): (1.0, 0.0, 1, 0),
                     (2, date(2024, 1, 1)): (0.0, 1.0, 1, 0)}


def test_vitals_history_counts_retries_once(spark):
    def message(rate, stamp=None):
        fields = {"patient_id": 1, "heart_rate": rate, "oxygen_level": 95, "location_zone": "A", "movement_status": "B",
                  "dementia_flag": False}
        return json.dumps(fields | ({"timestamp": stamp} if stamp else {}))

    late = message(60, "2023-12-31T23:59:00Z")
    texts = [late, late, message(70), message(70), message(None), "not json"]
    found = sorted(tuple(r) for r in R.vitals_history(split_telemetry(raw_rows(spark, texts)))
                   .withColumn("hour", F.unix_timestamp("hour")).collect())
    hour = int(T0.timestamp())
    assert found == [(1, hour - 3600, 1, 60, 60.0, 60, 95, 95.0, 95), (1, hour, 3, 70, 70.0, 70, 95, 95.0, 95)]


def test_archived_incidents(spark):
    def row(incident, event, detected, patient=7, rule="FALL_DETECTED", severity="critical"):
        payload = json.dumps({"incident_id": incident, "incident_event_type": event, "incident_started_at": "2024-01-01T00:00:00Z"})
        values = {"patient_id": patient, "rule": rule, "severity": severity, "detected_at": detected, "raw_payload": payload}
        return tuple(values.get(name) for name in ARCHIVE.fieldNames())

    rows = [row("a", "INCIDENT_HEARTBEAT", "soon", patient=-1, rule="UNKNOWN_RULE"),
            row("a", "INCIDENT_RESOLVED", "2024-01-01T00:05:00Z", severity="NORMAL"), row(" ", "INCIDENT_OPEN", None),
            row(5, "INCIDENT_OPEN", None)]
    (found,) = R.archived_incidents(spark.createDataFrame(rows, ARCHIVE)).collect()
    assert (found.incident_id, found.patient_id, found.rule, found.severity_rank) == ("a", 7, "FALL_DETECTED", 3)
    assert (found.alerts, found.openings, found.escalations, found.heartbeats, found.resolutions) == (2, 0, 0, 1, 1)
    assert found.resolved_at - found.started_at == timedelta(minutes=5)


@pytest.mark.parametrize("rate", [None, 0])
def test_vitals_history_without_usable_values(spark, rate):
    text = json.dumps({"patient_id": 1, "heart_rate": rate, "oxygen_level": 95, "location_zone": "A", "movement_status": "B",
                       "dementia_flag": False})
    (found,) = R.vitals_history(split_telemetry(raw_rows(spark, [text]))).collect()
    assert (found.readings, found.hr_min, found.hr_mean, found.ox_mean) == (1, None, None, 95.0)


def test_threshold_review_equals_a_replay_for_each_threshold(spark, small):
    readings = materialize(parse_telemetry(tables.load(spark, small, tables.TELEMETRY_RAW)))
    rows = [r.asDict() for r in readings.withColumn("t_us", F.unix_micros("ingest_time")).collect()]
    windows = heart_rate_windows(readings).collect()
    expected = {}
    for t in R.OXYGEN_TRIALS:
        events = [e for e in lifecycle(rows, oxygen_below=t) if e[2] == "VITALS_OXYGEN_LOW"]
        expected["OXYGEN_BELOW", t] = (len(events), sum(e[3] == "INCIDENT_OPEN" for e in events), len({e[1] for e in events}))
    for bound, trials, side in (("HEART_RATE_BELOW", R.HEART_RATE_LOW_TRIALS, -1), ("HEART_RATE_ABOVE", R.HEART_RATE_HIGH_TRIALS, 1)):
        for t in trials:
            beyond = [w.patient_id for w in windows if (w.avg_heart_rate - t) * side > 0]
            expected[bound, t] = (len(beyond), None, len(set(beyond)))
    found = {(r.bound, r.threshold): (r.alerts, r.incidents, r.patients) for r in R.threshold_review(readings).collect()}
    assert found == expected
    assert found["OXYGEN_BELOW", 94][0] > found["OXYGEN_BELOW", 86][0] > 0


def test_threshold_review_without_readings(spark):
    nothing = materialize(parse_telemetry(raw_rows(spark, ["not json"])))
    assert {(r.alerts, r.incidents or 0, r.patients) for r in R.threshold_review(nothing).collect()} == {(0, 0, 0)}
