"""Property tests of the incident lifecycle on generated traces."""

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carewatch.operators.incidents import incident_events
from carewatch.operators.parse import parse_telemetry
from helpers import reading, telemetry
from lifecycle_model import lifecycle

RANK = {"NORMAL": 0, "ELEVATED_RISK": 2, "HIGH_RISK": 3, "CRITICAL": 3, "SEVERE_CRITICAL": 4}

readings_strategy = st.lists(
    st.tuples(
        st.integers(1, 3),                                              # patient
        st.sampled_from([0, 0.5, 1, 20, 59.999, 60, 61, 200]),          # gap since the previous reading
        st.sampled_from([97, 90, 89, 86, 85, 84, 0]),                   # SpO2
        st.sampled_from(["Room 1", "Exit Gate", "exit gate", " Exit Gate", "EXIT GATE"]),
        st.sampled_from(["Active", "Resting", "Fall Detected", "fall detected", "Recovered", "RECOVERED"]),
        st.booleans()),
    min_size=1, max_size=40)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(readings_strategy)
def test_lifecycle_properties(spark, trace):
    t = 0.0
    rows = []
    for patient, gap, spo2, zone, movement, dementia in trace:
        t += gap
        rows.append(reading(patient, t, spo2, zone=zone, movement=movement, dementia=dementia))
    readings = parse_telemetry(telemetry(spark, rows))
    events = incident_events(readings, block_seconds=30).collect()

    got = sorted((e.seq, e.patient_id, e.rule, e.incident_event_type, e.severity, e.opening_seq,
                  e.active_incident_count) for e in events)
    model_rows = [r.asDict() for r in readings.withColumn("t_us", F.unix_micros("ingest_time")).collect()]
    assert got == sorted(lifecycle(model_rows))

    by_incident = defaultdict(list)
    for e in sorted(events, key=lambda e: (e.detected_at, e.seq, e.incident_event_type)):
        by_incident[e.incident_id].append(e)
    for items in by_incident.values():
        kinds = [e.incident_event_type for e in items]
        assert kinds[0] == "INCIDENT_OPEN"
        assert all(k in ("INCIDENT_ESCALATED", "INCIDENT_HEARTBEAT") for k in kinds[1:-1])
        assert kinds[-1] != "INCIDENT_OPEN" or len(kinds) == 1
        ranks = [RANK[e.severity] for e in items if e.incident_event_type != "INCIDENT_RESOLVED"]
        assert ranks == sorted(ranks)
        assert len({(e.incident_key, e.opening_seq) for e in items}) == 1
