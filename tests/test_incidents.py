from collections import Counter

from pyspark.sql import functions as F

from carewatch import tables
from carewatch.operators import incidents as I
from carewatch.operators.parse import parse_telemetry
from helpers import reading, telemetry
from lifecycle_model import lifecycle

# A hand-made trace covering openings, escalation, greedy heartbeats, resolution,
# recovery and the untrimmed geofence zone.
TRACE = [
    reading(1, 0, 97), reading(1, 5, 88), reading(1, 30, 84, zone="Garden"), reading(1, 64, 87, zone="Garden"),
    reading(1, 70, 87, zone="Garden"), reading(1, 125, 87, zone="Garden"), reading(1, 130, 87, zone="Garden"),
    reading(1, 131, 90, zone="Garden"),
    reading(2, 0, 84, zone="exit gate", movement="Fall Detected", dementia=True),
    reading(2, 1, 84, zone="Exit Gate", movement="recovered", dementia=True),
    reading(2, 2, 97, zone="Room 14", movement="Recovered", dementia=True),
    reading(3, 0, 89, zone="Room 19"), reading(3, 1, 95, zone="Room 19", movement="Fall Detected"),
    reading(4, 0, 95, zone="Exit Gate"), reading(4, 60, 95, zone="Exit Gate", dementia=True),
    reading(4, 61, 95, zone=" Exit Gate", dementia=True),
    reading(5, 0, 85, zone="Room 14", movement="Fall Detected"), reading(5, 1, 85, zone="Room 14", movement="Resting"),
]

O, G, FL = "VITALS_OXYGEN_LOW", "GEOFENCE_EXIT_GATE", "FALL_DETECTED"
EXPECTED = [
    (2, O, "INCIDENT_OPEN", "CRITICAL", 1), (3, O, "INCIDENT_ESCALATED", "SEVERE_CRITICAL", 1),
    (5, O, "INCIDENT_HEARTBEAT", "SEVERE_CRITICAL", 1), (7, O, "INCIDENT_HEARTBEAT", "SEVERE_CRITICAL", 1),
    (8, O, "INCIDENT_RESOLVED", "NORMAL", 0),
    (9, O, "INCIDENT_OPEN", "SEVERE_CRITICAL", 1), (9, G, "INCIDENT_OPEN", "HIGH_RISK", 2),
    (9, FL, "INCIDENT_OPEN", "CRITICAL", 3),
    (10, O, "INCIDENT_RESOLVED", "NORMAL", 2), (10, G, "INCIDENT_RESOLVED", "NORMAL", 1),
    (10, FL, "INCIDENT_RESOLVED", "NORMAL", 0),
    (12, O, "INCIDENT_OPEN", "CRITICAL", 1), (13, O, "INCIDENT_RESOLVED", "NORMAL", 0),
    (13, FL, "INCIDENT_OPEN", "CRITICAL", 1),
    (14, G, "INCIDENT_OPEN", "ELEVATED_RISK", 1), (15, G, "INCIDENT_ESCALATED", "HIGH_RISK", 1),
    (15, G, "INCIDENT_HEARTBEAT", "HIGH_RISK", 1), (16, G, "INCIDENT_RESOLVED", "NORMAL", 0),
    (17, O, "INCIDENT_OPEN", "CRITICAL", 1), (17, FL, "INCIDENT_OPEN", "CRITICAL", 2),
    (18, FL, "INCIDENT_RESOLVED", "NORMAL", 1),
]


def test_golden_trace(spark):
    events = I.incident_events(parse_telemetry(telemetry(spark, TRACE)))
    got = sorted((r.seq, r.rule, r.incident_event_type, r.severity, r.active_incident_count)
                 for r in events.collect())
    assert got == sorted(EXPECTED)


def test_identity_fixed_at_opening(spark):
    events = I.incident_events(parse_telemetry(telemetry(spark, TRACE))).where("patient_id = 1").collect()
    assert {r.incident_key for r in events} == {"1|VITALS_OXYGEN_LOW|ROOM_12"}
    assert {r.opening_seq for r in events} == {2}
    assert len({r.incident_id for r in events}) == 1
    assert len({r.alert_id for r in events}) == len(events)
    assert all(r.priority == "URGENT" for r in events)


def test_recovery_resolutions(spark):
    detailed = I.incident_events_detailed(parse_telemetry(telemetry(spark, TRACE)))
    rec = sorted((r.seq, r.rule, r.active_incident_count) for r in I.recovered_resolutions(detailed).collect())
    assert rec == sorted([(10, O, 2), (10, G, 1), (10, FL, 0)])


def test_incident_table_and_counts(spark):
    readings = parse_telemetry(telemetry(spark, TRACE))
    table = {(r.patient_id, r.rule): r for r in I.incidents(I.incident_events(readings)).collect()}
    ox = table[(1, O)]
    assert (ox.opening_severity, ox.highest_severity, ox.escalations, ox.heartbeats, ox.resolved_seq) == \
        ("CRITICAL", "SEVERE_CRITICAL", 1, 2, 8)
    assert table[(3, FL)].resolved_seq is None
    durations = {r.rule: r for r in I.incident_durations(I.incidents(I.incident_events(readings))).collect()}
    assert durations[FL].opened == 3 and durations[FL].resolved == 2
    open_now = I.open_incidents(I.incidents(I.incident_events(readings)), readings).collect()
    assert sorted((r.patient_id, r.rule) for r in open_now) == [(3, FL), (5, O)]
    counts = {r.seq: r.open_incidents for r in I.active_incident_counts(readings).collect()}
    assert counts[9] == 3 and counts[10] == 0 and counts[17] == 2 and counts[18] == 1


def _compare_with_model(spark, folder, block_seconds):
    readings = parse_telemetry(tables.load(spark, folder, "telemetry_raw")).cache()
    events = I.incident_events(readings, block_seconds=block_seconds)
    got = Counter((r.seq, r.patient_id, r.rule, r.incident_event_type, r.severity, r.opening_seq,
                   r.active_incident_count) for r in events.collect())
    rows = [r.asDict() for r in readings.withColumn("t_us", F.unix_micros("ingest_time")).collect()]
    assert got == Counter(lifecycle(rows))


def test_matches_sequential_model(spark, sf001, data_root):
    _compare_with_model(spark, sf001, 3600)
    _compare_with_model(spark, f"{data_root}/odd", 3600)


def test_small_blocks_do_not_change_results(spark, small, sf001):
    _compare_with_model(spark, small, 5)
    _compare_with_model(spark, sf001, 45)
    _compare_with_model(spark, sf001, 300)


def test_ward_shift_report(spark):
    import datetime as dt
    # made-up incidents: one spanning two shifts, one resolved in its shift, one still open
    t0 = dt.datetime(2024, 1, 1, 6, 0)
    table = spark.createDataFrame([
        (1, "VITALS_OXYGEN_LOW", 1, t0, t0 + dt.timedelta(hours=3)),
        (1, "FALL_DETECTED", 2, t0 + dt.timedelta(minutes=30), t0 + dt.timedelta(minutes=45)),
        (2, "GEOFENCE_EXIT_GATE", 3, t0 + dt.timedelta(hours=1), None),
    ], "patient_id int, rule string, opening_seq long, started_at timestamp, resolved_at timestamp")
    readings = spark.createDataFrame([(1, t0 + dt.timedelta(hours=3)), (2, t0 + dt.timedelta(hours=20))],
                                     "patient_id int, ingest_time timestamp")
    registry = spark.createDataFrame([(1, " room 4")], "patient_id int, home_zone string")
    rows = {(r.ward, r.shift_start): r for r in I.ward_shift_report(table, readings, registry).collect()}
    day = dt.datetime(2024, 1, 1)

    def at(hours):
        return day + dt.timedelta(hours=hours)
    assert (rows[("ROOM 4", at(0))].opened, rows[("ROOM 4", at(0))].resolved) == (2, 1)
    assert rows[("ROOM 4", at(0))].longest_resolved_seconds == 900.0
    assert (rows[("ROOM 4", at(8))].open_at_start, rows[("ROOM 4", at(8))].resolved) == (1, 1)
    assert rows[("ROOM 4", at(8))].longest_resolved_seconds == 10800.0
    assert rows[("Unregistered", at(0))].opened == 1
    assert [rows[("Unregistered", at(h))].open_at_start for h in (8, 16, 24)] == [1, 1, 1]
    assert len(rows) == 6


def test_no_join_gathers_an_incident(spark, small):
    events = I.incident_events(parse_telemetry(tables.load(spark, small, "telemetry_raw")), heartbeat_seconds=None)
    plan = events._jdf.queryExecution().executedPlan().toString()
    keys = [line for line in plan.splitlines() if "Join" in line]
    # Rows of one long incident share its run; the scan joins on blocks of time.
    assert keys and all("_blk" in line and "run#" not in line for line in keys)
