"""Every rule query over whole tables against plain Python over the same readings."""

from collections import Counter, defaultdict

import pytest

from carewatch.plans import alerting, detection, inputs, telemetry


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, inputs.readings(spark, folder).collect()


def _state(r):
    oxygen, zone, movement = r.oxygen_level, r.location_zone.lower() == "exit gate", r.movement_status.lower()
    return {"oxygen": (oxygen < 90, "SEVERE_CRITICAL" if oxygen < 85 else "CRITICAL"),
            "geofence": (zone, "HIGH_RISK" if r.dementia_flag else "ELEVATED_RISK"),
            "fall": (movement == "fall detected", "CRITICAL")}, movement == "recovered"


def test_single_rules(spark, case):
    folder, readings = case
    for name, query in (("oxygen", detection.oxygen_checks), ("geofence", detection.geofence_checks), ("fall", detection.fall_checks)):
        expected = {(r.seq, r.patient_id, _state(r)[0][name][0], _state(r)[0][name][1] if _state(r)[0][name][0] else None) for r in readings}
        found = query(spark, folder).collect()
        assert len(found) == len(readings) and {tuple(r) for r in found} == expected
        assert {active for _, _, active, _ in expected} == {True, False}


def test_recovery_overrides_the_rules(spark, case):
    folder, readings = case
    expected = set()
    for r in readings:
        rules, recovered = _state(r)
        expected.add((r.seq, r.patient_id, recovered, *(active and not recovered for active, _ in rules.values())))
    assert {tuple(r) for r in detection.recovery_checks(spark, folder).collect()} == expected


def test_stateless_alerts(spark, case):
    folder, readings = case
    expected = []
    for r in readings:
        rules, recovered = _state(r)
        names = {"oxygen": "VITALS_OXYGEN_LOW", "geofence": "GEOFENCE_EXIT_GATE", "fall": "FALL_DETECTED"}
        found = [(names[k], "CRITICAL" if k == "oxygen" else severity) for k, (active, severity) in rules.items() if active]
        expected += [(r.seq, r.patient_id, rule, severity, "URGENT", r.ingest_time)
                     for rule, severity in found + [("PATIENT_RECOVERED", "NORMAL")] * recovered]
    rows = detection.stateless_alerts(spark, folder).collect()
    assert sorted(tuple(r)[:6] for r in rows) == sorted(expected)
    assert all(str(r.patient_id) in r.message for r in rows)


def test_unregistered_senders(spark, case):
    folder, readings = case
    known = {r.patient_id for r in inputs.registry(spark, folder).collect()}
    times = defaultdict(list)
    for r in readings:
        if r.patient_id not in known:
            times[r.patient_id].append(r.ingest_time)
    # The smallest table has none.
    assert times or folder.endswith("sf0.001")
    assert {tuple(r) for r in telemetry.unregistered_senders(spark, folder).collect()} == {
        (p, len(t), min(t), max(t)) for p, t in times.items()}


def test_vitals_against_baseline(spark, case):
    folder, readings = case
    profiles = {r.patient_id: r for r in inputs.registry(spark, folder).collect()}
    vitals = defaultdict(list)
    for r in readings:
        vitals[r.patient_id].append((r.heart_rate, r.oxygen_level))
    rows = detection.vitals_against_baseline(spark, folder).collect()
    assert {r.patient_id for r in rows} == {
        p for p in vitals if p in profiles and None not in (profiles[p].baseline_heart_rate, profiles[p].baseline_oxygen_level)}
    for r in rows:
        profile = profiles[r.patient_id]
        rates, levels = (sorted(v) for v in zip(*vitals[r.patient_id], strict=True))
        # Small groups fit in the quantile's sketch, so the median is exact: the value at half of the count, rounded up.
        middle = (len(rates) + 1) // 2 - 1
        assert (r.hr_median, r.ox_median) == (rates[middle], levels[middle])
        assert (r.hr_drift, r.ox_drift) == (rates[middle] - profile.baseline_heart_rate, levels[middle] - profile.baseline_oxygen_level)


def test_top_patients(spark, case):
    folder, _ = case
    counts = defaultdict(Counter)
    for r in alerting.alert_table(spark, folder).select("patient_id", "kind").collect():
        counts[r.patient_id][r.kind] += 1
    ranked = sorted(counts, key=lambda p: (-counts[p].total(), p))[:10]
    assert [tuple(r) for r in sorted(alerting.top_patients(spark, folder).collect())] == [
        (k, p, counts[p].total(), counts[p]["INCIDENT_OPEN"], counts[p]["TREND"]) for k, p in enumerate(ranked, 1)]
