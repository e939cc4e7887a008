"""All alerts of a live log from one pass: incidents as they happen, trends as their windows close.

Each message is parsed once and goes to the state of its group of patients, which
holds their open incidents and heart-rate windows. Rejected messages pass through
beside them, so that one query feeds every output.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from carewatch.operators import alerts as A
from carewatch.operators import incidents as I
from carewatch.operators import trends
from carewatch.operators.parse import REJECT_COLUMNS
from carewatch.streaming import groups
from carewatch.streaming import incidents as lifecycle
from carewatch.streaming import trends as windows

INCIDENT, TREND, REJECT = "incident", "trend", "reject"
LATE = "late_for_trend"

_REJECT = T.StructType([T.StructField("value", T.StringType()), T.StructField("reason", T.StringType())])
_FOUND = T.StructType([T.StructField("found", T.StringType()), *lifecycle.TRANSITION_SCHEMA.fields,
                       *(f for f in windows.CLOSED_SCHEMA.fields if f.name not in lifecycle.TRANSITION_SCHEMA.names), *_REJECT.fields])


def patient_findings(raw: DataFrame | list[DataFrame], heartbeat_seconds: int = I.HEARTBEAT_SECONDS) -> DataFrame:
    """Transitions of incidents, abnormal closed windows and rejected messages, told apart by ``found``.

    ``raw`` is the log, or a list with the stream of each of its partitions (see
    ``clocked_messages``). A reading that comes after its window has closed
    still counts for incidents, and is also listed as a rejected one with reason
    ``late_for_trend``.
    """
    advance_incidents, advance_windows = lifecycle.lifecycle_steps(heartbeat_seconds), windows.window_steps()
    names = _FOUND.fieldNames()
    columns = ["patient_id", "t_us", "seq", "heart_rate", "last", *lifecycle.RANKS, "value", "reason"]

    def as_found(kind: str, rows: pd.DataFrame) -> pd.DataFrame:
        nothing = np.full(len(rows), None, object)
        filled = {name: rows[name].to_numpy(object) if name in rows else nothing for name in names}
        return pd.DataFrame(filled | {"found": np.full(len(rows), kind, object)})

    def step(key, batches, state):
        incidents, open_windows = state.get if state.exists else (None, None)
        rows = groups.rows_of(state, batches, columns)
        rejected = rows["reason"].notna()
        readings = rows[~rejected]
        if len(readings):
            incidents, events = advance_incidents(incidents, readings)
            if len(events):
                yield as_found(INCIDENT, events)
        open_windows, abnormal, late, closes = advance_windows(
            open_windows, readings.rename(columns={"t_us": "at"}), state.getCurrentWatermarkMs() * 1000)
        if len(abnormal):
            yield as_found(TREND, abnormal)
        for rejects in (rows[rejected], readings[late].assign(reason=LATE) if late.any() else readings[:0]):
            if len(rejects):
                yield as_found(REJECT, rejects[["seq", "t_us", "value", "reason"]])
        if incidents or open_windows:
            state.update((incidents, open_windows))
            if open_windows:
                state.setTimeoutTimestamp(closes // 1000)
        elif state.exists:
            state.remove()

    # Rejected messages have no patient; they are spread over the groups.
    rejected = F.col("reason").isNotNull()
    keyed = windows.clocked_messages(raw, with_rejects=True).select(
        F.when(rejected, groups.patient_group("seq")).otherwise(groups.patient_group()).alias("patient_group"),
        "patient_id", F.unix_micros("ingest_time").alias("t_us"), "seq", "heart_rate", groups.last_fields().alias("last"),
        *[rank.alias(name) for name, rank in lifecycle.rule_ranks().items()], F.when(rejected, F.col("value")).alias("value"), "reason",
        windows.CLOCK)
    return keyed.groupBy("patient_group").applyInPandasWithState(
        step, _FOUND, "incidents binary, windows binary", "append", GroupStateTimeout.EventTimeTimeout)


def alerts_of(findings: DataFrame) -> DataFrame:
    """The incident and trend alerts among one batch of findings, with the fields of their readings."""
    events = lifecycle.as_events(findings.where(F.col("found") == INCIDENT).select(*lifecycle.TRANSITION_SCHEMA.fieldNames()))
    closed = windows.as_windows(findings.where(F.col("found") == TREND).select(*windows.CLOSED_SCHEMA.fieldNames()))
    return A.incident_alerts(events).unionByName(A.trend_alerts(trends.heart_rate_alerts(closed, keep_reading=True)))


def rejects_of(findings: DataFrame) -> DataFrame:
    """The rejected messages among one batch of findings."""
    return findings.where(F.col("found") == REJECT).withColumn("ingest_time", F.timestamp_micros("t_us")).select(*REJECT_COLUMNS)
