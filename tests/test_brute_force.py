"""Queries over real and odd tables against direct Python computations."""

import json
from collections import defaultdict

from pyspark.sql import functions as F

from carewatch import tables
from carewatch.operators.archive import archive_records
from carewatch.operators.parse import parse_telemetry, telemetry_clock
from carewatch.operators.quality import out_of_order_readings
from carewatch.operators.trends import heart_rate_alerts, heart_rate_windows

FOLDERS = ("sf0.01", "odd")


def _readings(spark, folder):
    return parse_telemetry(tables.load(spark, folder, "telemetry_raw")).withColumn("t_us", F.unix_micros("ingest_time"))


def test_trend_windows_and_alerts(spark, data_root):
    for name in FOLDERS:
        folder = f"{data_root}/{name}"
        readings = _readings(spark, folder)
        groups = defaultdict(list)
        for r in readings.collect():
            groups[(r.patient_id, r.t_us // 10_000_000)].append(r)
        expected = {}
        for (pid, w), rows in groups.items():
            last = max(rows, key=lambda r: (r.t_us, r.seq))
            mean = sum(r.heart_rate for r in rows) / len(rows)
            expected[(pid, w)] = (len(rows), mean, last.seq, last.location_zone)
        windows = heart_rate_windows(readings).withColumn("w", F.unix_micros("window_start") / 10_000_000)
        got = {(r.patient_id, int(r.w)): (r.readings, r.avg_heart_rate, r.last_seq, r.location_zone)
               for r in windows.collect()}
        assert got.keys() == expected.keys()
        for key, (n, mean, seq, zone) in expected.items():
            g = got[key]
            assert (g[0], g[2], g[3]) == (n, seq, zone) and abs(g[1] - mean) < 1e-9
        alerts = heart_rate_alerts(heart_rate_windows(readings)).withColumn(
            "w", (F.unix_micros("window_start") / 10_000_000).cast("long"))
        got_alerts = {(r.patient_id, r.w): r.priority for r in alerts.collect()}
        want = {k: ("URGENT" if v[1] < 45 or v[1] > 130 else "WARNING")
                for k, v in expected.items() if v[1] < 50 or v[1] > 120}
        assert got_alerts == want


def test_out_of_order(spark, data_root):
    for name in FOLDERS:
        folder = f"{data_root}/{name}"
        clocked = telemetry_clock(tables.load(spark, folder, "telemetry_raw"))
        rows = clocked.where("device_time is not null").withColumn("t_us", F.unix_micros("ingest_time")) \
            .withColumn("d_us", F.unix_micros("device_time")).collect()
        by_patient = defaultdict(list)
        for r in rows:
            by_patient[r.patient_id].append(r)
        expected = {}
        for items in by_patient.values():
            ahead = None
            for r in sorted(items, key=lambda r: (r.t_us, r.seq)):
                if ahead is not None and r.d_us < ahead:
                    expected[r.seq] = (ahead - r.d_us) / 1e6
                ahead = r.d_us if ahead is None else max(ahead, r.d_us)
        got = {r.seq: r.behind_seconds for r in out_of_order_readings(clocked, block_seconds=600).collect()}
        assert got.keys() == expected.keys()
        assert all(abs(got[k] - v) < 1e-6 for k, v in expected.items())


def _archive_model(m):
    """An archive record by the rules of the archiving service (JSON node text access)."""
    p = m.payload
    if m.channel != "alert-archive" or p is None or not p.strip():
        return None
    try:
        node, error = json.JSONDecoder().raw_decode(p.lstrip())[0], False
    except ValueError:
        node, error = {}, True
    node = node if isinstance(node, dict) else {}

    def text(key, default):
        v = node.get(key)
        if v is None:
            return default
        t = v if isinstance(v, str) else json.dumps(v)
        return default if not t.strip() else t

    try:
        pid = int(float(node.get("patient_id")))
        pid = pid if -2 ** 31 <= pid < 2 ** 31 else -1
    except (TypeError, ValueError, OverflowError):
        pid = -1
    avg = node.get("avg_heart_rate")
    avg = float(avg) if isinstance(avg, (int, float)) and not isinstance(avg, bool) else None

    def bound(key):
        return text(key, "") if key in node else None
    return (m.message_seq, text("rule", "UNKNOWN_RULE"), text("severity", "UNKNOWN"), pid,
            text("location_zone", "Unknown"), text("message", "No message"), error, avg,
            bound("window_start"), bound("window_end"))


def test_archive_records(spark, data_root):
    for name in FOLDERS:
        messages = tables.load(spark, f"{data_root}/{name}", "alert_messages")
        expected = sorted(filter(None, (_archive_model(m) for m in messages.collect())), key=repr)
        got = sorted(((r.message_seq, r.rule, r.severity, r.patient_id, r.location_zone, r.message, r.parse_error,
                       r.avg_heart_rate, r.window_start, r.window_end) for r in archive_records(messages).collect()),
                     key=repr)
        assert got == expected
