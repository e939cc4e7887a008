import json

from pyspark.sql import functions as F

from carewatch import tables
from carewatch.functions.time import parse_iso
from carewatch.operators.parse import parse_telemetry, telemetry_clock, telemetry_rejects
from helpers import raw_rows

BASE = {"patient_id": 3, "heart_rate": 75, "oxygen_level": 98, "location_zone": "Room 19",
        "movement_status": "Resting", "dementia_flag": False, "timestamp": "2024-01-01T00:00:00.250000+00:00"}


def with_field(key, raw_value):
    body = json.dumps({k: v for k, v in BASE.items() if k != key})
    return body[:-1] + f', "{key}": {raw_value}' + "}"


def parse_one(spark, value):
    rows = parse_telemetry(raw_rows(spark, [value])).collect()
    return rows[0] if rows else None


def test_integer_coercions(spark):
    for raw, expected in [("88", 88), ('"88"', 88), ("88.9", 88), ('"88.9"', 88), ("-3.7", -3), ("true", 1),
                          ("false", 0), ("null", 0), ('"abc"', 0), ('"n/a"', 0), ("[1]", 0), ('{"a": 1}', 0)]:
        row = parse_one(spark, with_field("oxygen_level", raw))
        assert row is not None and row.oxygen_level == expected, raw


def test_text_and_flag_defaults(spark):
    assert parse_one(spark, with_field("location_zone", "null")).location_zone == "Unknown"
    assert parse_one(spark, with_field("location_zone", '""')).location_zone == ""
    assert parse_one(spark, with_field("location_zone", '" Exit Gate"')).location_zone == " Exit Gate"
    no_zone = json.dumps({k: v for k, v in BASE.items() if k != "movement_status"})
    assert parse_one(spark, no_zone).movement_status == "Unknown"
    for raw, expected in [("true", True), ('"true"', True), ("1", True), ("0", False), ('"yes"', False),
                          ("null", False)]:
        assert parse_one(spark, with_field("dementia_flag", raw)).dementia_flag is expected, raw


def test_timestamp_text_kept_or_ingest_time(spark):
    assert parse_one(spark, json.dumps(BASE)).telemetry_timestamp == BASE["timestamp"]
    missing = json.dumps({k: v for k, v in BASE.items() if k != "timestamp"})
    assert parse_one(spark, missing).telemetry_timestamp == "2024-01-01T00:00:00Z"
    assert parse_one(spark, with_field("timestamp", "1704067200000")).telemetry_timestamp == "1704067200000"


def test_structure_cases(spark):
    # made-up device messages, including deliberately corrupted ones
    values = [
        json.dumps(BASE),                                   # 1 ok
        '{"patient_id": 1, "heart_rate": 2, "oxygen_level": 80, "oxygen_level": 95}',  # 2 last key wins
        json.dumps(BASE) + " trailing text",                # 3 ok, tail ignored
        '{"patient_id": 1, "heart_rate": 2}',               # 4 missing field
        '{"patient_id": null, "heart_rate": null, "oxygen_level": null}',  # 5 present nulls are kept
        "[1, 2]",                                           # 6 not an object
        "42",                                               # 7 not an object
        '{"patient_id": 1, "heart_rate": 2, "oxy',          # 8 truncated
        "{'patient_id': 1, 'heart_rate': 2, 'oxygen_level': 3}",  # 9 single quotes
        "   ",                                              # 10 blank
        None,                                               # 11 null
        "not json",                                         # 12 words
    ]
    raw = raw_rows(spark, values)
    accepted = {r.seq: r for r in parse_telemetry(raw).collect()}
    rejected = {r.seq: r.reason for r in telemetry_rejects(raw).collect()}
    assert sorted(accepted) == [1, 2, 3, 5]
    assert accepted[2].oxygen_level == 95
    assert accepted[5].oxygen_level == 0 and accepted[5].patient_id == 0
    assert rejected == {4: "missing_field", 6: "missing_field", 7: "missing_field", 8: "malformed",
                        9: "malformed", 10: "malformed", 11: "malformed", 12: "malformed"}


def test_device_clock(spark):
    stamps = ["2026-03-02T00:00:16.396Z", "2026-03-02T01:00:00+01:00", "2026-03-02 00:20:47",
              "2026-03-02T00", "1772411690705", "2026-03-02T00:00:00.1234567+0000", "2026-13-02T00:00:00Z"]
    values = [with_field("timestamp", json.dumps(s) if not s.isdigit() else s) for s in stamps]
    rows = {r.seq: r for r in telemetry_clock(raw_rows(spark, values)).collect()}
    iso = {k: (v.device_time.isoformat() if v.device_time else None) for k, v in rows.items()}
    assert iso[1] == "2026-03-02T00:00:16.396000"
    assert iso[2] == "2026-03-02T00:00:00"
    assert iso[3] == "2026-03-02T00:20:47"
    assert iso[4] is None and iso[5] is None and iso[7] is None
    assert iso[6] == "2026-03-02T00:00:00.123456"
    assert rows[4].event_time == rows[4].ingest_time and rows[4].lag_seconds == 0.0


def _model_parse(value):
    """Plain-Python reading of the parsing rules."""
    if value is None or not value.strip():
        return None
    try:
        obj, _ = json.JSONDecoder().raw_decode(value.lstrip())
    except ValueError:
        return None
    if not isinstance(obj, dict) or any(k not in obj for k in ("patient_id", "heart_rate", "oxygen_level")):
        return None

    def as_int(x):
        if isinstance(x, bool):
            return int(x)
        if isinstance(x, (int, float)):
            return int(x) if abs(x) < 2 ** 31 else 0
        if isinstance(x, str):
            try:
                f = float(x.strip())
                return int(f) if abs(f) < 2 ** 31 else 0
            except ValueError:
                return 0
        return 0

    def as_text(x):
        return "Unknown" if x is None else (x if isinstance(x, str) else json.dumps(x))

    flag = obj.get("dementia_flag")
    flag = flag if isinstance(flag, bool) else (
        flag != 0 if isinstance(flag, int) else (flag.strip() == "true" if isinstance(flag, str) else False))
    return (as_int(obj["patient_id"]), as_int(obj["heart_rate"]), as_int(obj["oxygen_level"]),
            as_text(obj.get("location_zone")), as_text(obj.get("movement_status")), flag)


def test_matches_model_on_real_and_odd_tables(spark, sf001, data_root):
    for folder in (sf001, f"{data_root}/odd"):
        raw = tables.load(spark, folder, "telemetry_raw")
        got = {r.seq: (r.patient_id, r.heart_rate, r.oxygen_level, r.location_zone, r.movement_status,
                       r.dementia_flag) for r in parse_telemetry(raw).collect()}
        rejected = {r.seq for r in telemetry_rejects(raw).collect()}
        for r in raw.select("seq", "value").collect():
            expected = _model_parse(r.value)
            if expected is None:
                assert r.seq in rejected and r.seq not in got, r.value
            else:
                assert got[r.seq] == expected, r.value


def test_time_text_is_matched_once(spark):
    texts = {"2026-03-02T01:02:03.1234567+05:30": "2026-03-01 19:32:03.123456", "2026-03-02 01:02:03-0130": "2026-03-02 02:32:03",
             "2026-03-02T01:02:03+05": "2026-03-01 20:02:03", "2026-03-02T01:02:03": "2026-03-02 01:02:03", "2026-03-02": None,
             "2026-02-30T00:00:00Z": None, "2026-03-02T24:00:00Z": None, "2026-03-02T00:00:00+19:00": None, " 2026-03-02T01:02:03": None}
    parsed = spark.createDataFrame([(t,) for t in texts], "text string").select("text", parse_iso(F.col("text")).cast("string").alias("at"))
    assert {r.text: r["at"] for r in parsed.collect()} == texts
    # Every further pattern costs as much as the parsing of a message.
    assert parsed._jdf.queryExecution().analyzed().toString().count("[0-9]{4}") == 1
