"""Reports checked against brute-force computations over the same tables."""

import datetime as dt
import json
import math
from collections import defaultdict

from carewatch import tables
from carewatch.functions.time import ISO_DATE_TIME
from carewatch.plans import archive, detection, inputs


def _within_rank(values, q, got):
    """``got`` is an actual value whose rank is within 1% (at least one) of ceil(q*n)."""
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    slack = max(1, math.floor(0.01 * n))
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= slack


def test_vital_quantiles_rank_error(spark, sf001):
    by_patient = defaultdict(lambda: ([], []))
    for r in inputs.readings(spark, sf001).select("patient_id", "heart_rate", "oxygen_level").collect():
        by_patient[r.patient_id][0].append(r.heart_rate)
        by_patient[r.patient_id][1].append(r.oxygen_level)
    rows = detection.vital_quantiles(spark, sf001).collect()
    assert len(rows) == len(by_patient)
    for row in rows:
        hr, ox = by_patient[row.patient_id]
        assert row.readings == len(hr) and row.hr_min == min(hr) and row.ox_max == max(ox)
        assert _within_rank(hr, 0.5, row.hr_median) and _within_rank(hr, 0.9, row.hr_p90)
        assert _within_rank(ox, 0.5, row.ox_median) and _within_rank(ox, 0.9, row.ox_p90)


def test_delivery_delays(spark, data_root):
    exact = ISO_DATE_TIME.replace(r"\z", r"\Z")  # the same anchor as Python spells it
    import re
    for folder in (f"{data_root}/sf0.01", f"{data_root}/odd"):
        delays = defaultdict(list)
        for m in tables.load(spark, folder, "alert_messages").collect():
            try:
                payload = json.loads(m.payload)
            except (TypeError, ValueError):
                continue
            text = payload.get("detected_at") if isinstance(payload, dict) else None
            match = re.match(exact, text) if isinstance(text, str) else None
            if not match or not match.group(4):
                continue
            stamp = dt.datetime.fromisoformat(text.replace("Z", "+00:00").replace(" ", "T"))
            published = m.published_at.replace(tzinfo=dt.timezone.utc)
            delays[m.channel].append((published - stamp).total_seconds())
        rows = {r.channel: r for r in archive.publication_delays(spark, folder).collect()}
        assert set(rows) == set(delays)
        for channel, values in delays.items():
            row = rows[channel]
            assert row.messages == len(values)
            assert abs(row.max_delay - max(values)) < 1e-6
            assert _within_rank([round(v, 6) for v in values], 0.5, round(row.p50_delay, 6))
            assert _within_rank([round(v, 6) for v in values], 0.99, round(row.p99_delay, 6))


def test_channel_reconciliation(spark, data_root):
    for folder in (f"{data_root}/sf0.01", f"{data_root}/odd"):
        copies = defaultdict(lambda: (set(), set()))
        first = {}
        for m in tables.load(spark, folder, "alert_messages").collect():
            try:
                payload = json.loads(m.payload)
            except (TypeError, ValueError):
                continue
            if not isinstance(payload, dict):
                continue
            alert_id = payload.get("alert_id")
            if not isinstance(alert_id, str) or not alert_id.strip():
                continue
            copies[alert_id][m.channel == "alert-archive"].add(m.message_seq)
            first[alert_id] = min(first.get(alert_id, m.published_at), m.published_at)
        expected = {k: (len(n), len(a)) for k, (n, a) in copies.items() if len(n) != len(a)}
        got = {r.alert_id: (r.nurse_copies, r.archive_copies) for r in archive.copy_mismatches(spark, folder).collect()}
        assert got == expected


def test_hourly_patients_within_tolerance(spark, sf001):
    exact = defaultdict(set)
    for r in tables.load(spark, sf001, "alert_archive").collect():
        if r.patient_id != -1:
            exact[r.archived_at.replace(minute=0, second=0, microsecond=0)].add(r.patient_id)
    rows = archive.hourly_alerted_patients(spark, sf001).collect()
    assert len(rows) == len(exact)
    for r in rows:
        n = len(exact[r.hour])
        assert abs(r.patients_approx - n) <= max(1, 0.05 * n)
