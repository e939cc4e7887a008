"""Builders for small test inputs."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from carewatch.schemas import ALERT_MESSAGES, TELEMETRY_RAW

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)


def raw_rows(spark, values, start=T0, step_seconds=1.0):
    """Raw telemetry rows: value texts with seq 1..n and increasing ingest times."""
    rows = [(i + 1, None, v, 0, start + timedelta(seconds=i * step_seconds)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TELEMETRY_RAW)


def reading(patient_id, t, spo2=97, zone="Room 12", movement="Active", dementia=False, hr=70, seq=None):
    return {"seq": seq, "patient_id": patient_id, "t": t, "spo2": spo2, "zone": zone, "movement": movement,
            "dementia": dementia, "hr": hr}


def telemetry(spark, readings):
    """Raw telemetry from reading dicts; ``t`` is seconds after ``T0`` (arrival time)."""
    rows = []
    for i, r in enumerate(readings):
        value = json.dumps({"patient_id": r["patient_id"], "heart_rate": r["hr"], "oxygen_level": r["spo2"],
                            "location_zone": r["zone"], "movement_status": r["movement"],
                            "dementia_flag": r["dementia"]})
        rows.append((r["seq"] or i + 1, str(r["patient_id"]), value, 0, T0 + timedelta(seconds=r["t"])))
    return spark.createDataFrame(rows, TELEMETRY_RAW)


def messages(spark, rows):
    """Queue deliveries from (message_seq, channel, payload) with one-second publish steps."""
    return spark.createDataFrame(
        [(seq, ch, p, T0 + timedelta(seconds=seq)) for seq, ch, p in rows], ALERT_MESSAGES)
