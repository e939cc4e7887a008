"""Streaming incident lifecycle with keyed state.

Spark evaluates every rule as column expressions before the state function;
that only finds, in one group of patients, where a rule turns active or inactive, gets
more severe or is due for a heartbeat, in ``(ingest_time, seq)`` order of each
patient. The state holds the open incidents: their opening reading and start, the
highest severity rank and the last heartbeat. Idle patients cost nothing.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from carewatch.functions import severity as S
from carewatch.operators import incidents as I
from carewatch.operators import rules as R
from carewatch.streaming import groups

EVENT_TYPES = (S.OPEN, S.ESCALATED, S.HEARTBEAT, S.RESOLVED)
OPENED, ESCALATED, HEARTBEAT, RESOLVED = range(4)

# The rule_order of an open incident, and what its later events need. ``opening`` has the fields of its first reading.
OPEN_INCIDENTS = pa.schema([
    ("patient_id", pa.int32()), ("rule_order", pa.int32()), ("opening_seq", pa.int64()), ("started_us", pa.int64()),
    ("opening", pa.string()), ("rank", pa.int32()), ("last_hb_us", pa.int64())])

# Ranks tell severities of a rule apart; event_order is the place in EVENT_TYPES.
TRANSITION_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("patient_id", T.IntegerType()), T.StructField("t_us", T.LongType()),
    T.StructField("last", T.StringType()), T.StructField("rule_order", T.IntegerType()), T.StructField("event_order", T.IntegerType()),
    T.StructField("rank", T.IntegerType()), T.StructField("rank_before", T.IntegerType()),
    T.StructField("active_incident_count", T.IntegerType()), T.StructField("opening_seq", T.LongType()),
    T.StructField("started_us", T.LongType()), T.StructField("opening", T.StringType())])

RANKS = [f"rank_{r}" for _, _, r in I.RULES]


def rule_ranks() -> dict[str, Column]:
    """For each rule its severity rank on a reading, 0 if it is inactive or the patient has recovered."""
    active = {"o": (R.oxygen_condition(), R.oxygen_severity()), "g": (R.geofence_condition(), R.geofence_severity()),
              "f": (R.fall_condition(), R.fall_severity())}
    return {f"rank_{r}": F.when(on & ~R.recovered(), S.severity_rank(severity)).otherwise(0) for r, (on, severity) in active.items()}


def lifecycle_steps(heartbeat_seconds: int) -> Callable:
    """A function that moves the incidents of a group of patients on.

    It takes the stored incidents and new readings (patient_id, t_us, seq, last
    and RANKS), and returns the incidents to store and the transitions.
    """
    interval = max(int(heartbeat_seconds), 1) * 1_000_000
    columns = TRANSITION_SCHEMA.fieldNames()

    def advance(stored: bytes | None, readings: pd.DataFrame) -> tuple[bytes | None, pd.DataFrame]:
        held = {(row[0], row[1]): row[2:] for row in zip(*(c.tolist() for c in groups.unpack(stored, OPEN_INCIDENTS)), strict=True)}
        patient, t, seq = (readings[c].to_numpy(np.int64) for c in ("patient_id", "t_us", "seq"))
        order = np.lexsort((seq, t, patient))
        patient, t, seq, last = patient[order], t[order], seq[order], readings["last"].to_numpy(object)[order]
        first = groups.changes(patient)
        ranks = [readings[c].to_numpy(np.int64)[order] for c in RANKS]
        active = [r > 0 for r in ranks]
        before = [_before(a, first, patient, [p for p, rule in held if rule == k + 1]) for k, a in enumerate(active)]
        found = []

        def event(row, rule, kind, count, incident, rank=None, rank_before=None):
            found.append((row, rule, kind, rank, rank_before, int(count[row]), *incident[:3]))

        for k, (rank, on, was) in enumerate(zip(ranks, active, before, strict=True)):
            # Rules are visited in order, so the later ones still are as the reading before left them.
            count = np.sum([*active[:k + 1], *before[k + 1:]], axis=0)
            breaks = np.append(np.flatnonzero(first | ~on), len(t))
            # An incident's readings here begin where it opens, or with the patient's first one.
            at = np.flatnonzero((on & (first | ~was)) | (~on & was))
            ends = breaks[np.searchsorted(breaks, at, "right")]
            incident = None
            for row, end in zip(at.tolist(), ends.tolist(), strict=True):
                key = int(patient[row]), k + 1
                if first[row]:
                    incident = held.pop(key, None)
                elif on[row]:
                    incident = None
                if not on[row]:
                    event(row, k + 1, RESOLVED, count, incident)
                    continue
                begin = row
                if incident is None:
                    incident = int(seq[row]), int(t[row]), last[row], int(rank[row]), int(t[row])
                    event(row, k + 1, OPENED, count, incident, incident[3])
                    begin += 1
                *opening, highest, beat = incident
                highests = np.maximum.accumulate(np.append(highest, rank[begin:end]))
                for i in np.flatnonzero(np.diff(highests)).tolist():
                    event(begin + i, k + 1, ESCALATED, count, incident, int(highests[i + 1]), int(highests[i]))
                times = t[begin:end]
                while (i := int(times.searchsorted(beat + interval))) < len(times):
                    beat = int(times[i])
                    event(begin + i, k + 1, HEARTBEAT, count, incident, int(highests[i + 1]))
                incident = *opening, int(highests[-1]), beat
                if end == len(t) or first[end]:
                    held[key] = incident
        rows = np.array([f[0] for f in found], np.int64)
        values = [seq[rows], patient[rows], t[rows], last[rows], *([f[i] for f in found] for i in range(1, 9))]
        events = pd.DataFrame({c: pd.Series(v, dtype=object) for c, v in zip(columns, values, strict=True)})
        kept = [(*key, *incident) for key, incident in held.items()]
        return groups.pack(list(zip(*kept, strict=True)), OPEN_INCIDENTS) if kept else None, events

    return advance


def _before(active: np.ndarray, first: np.ndarray, patient: np.ndarray, held: list[int]) -> np.ndarray:
    """Whether an incident was open before each reading, given the patients who had one at the start."""
    before = np.append(False, active[:-1])[:len(active)]
    before[first] = np.isin(patient[first], held)
    return before


def as_events(transitions: DataFrame) -> DataFrame:
    """Transitions (TRANSITION_SCHEMA) as lifecycle events with ids and messages."""
    rule = F.element_at(F.array(*[F.lit(name) for _, name, _ in I.RULES]), F.col("rule_order"))
    texts = I.condition_texts()
    return I.finish_events(
        transitions.withColumns({"last": F.from_json("last", groups.FIELD_TYPES), "opening": F.from_json("opening", groups.FIELD_TYPES), "rule": rule})
        .select("*", "last.*")
        .withColumns({
            "ingest_time": F.timestamp_micros("t_us"), "incident_started_at": F.timestamp_micros("started_us"),
            "opening_zone_key": I.zone_key(F.col("opening.location_zone")), "recovered": R.recovered(),
            "incident_event_type": F.element_at(F.array(*map(F.lit, EVENT_TYPES)), F.col("event_order") + 1),
            "severity": F.when(F.col("event_order") == RESOLVED, "NORMAL").otherwise(I.rank_name(F.col("rule"), F.col("rank"))),
            "escalated_from": I.rank_name(F.col("rule"), F.col("rank_before")),
            "condition": F.when(F.col("rule_order") == 1, texts["o"]).when(F.col("rule_order") == 2, texts["g"]).otherwise(texts["f"])}))


def incident_stream(readings: DataFrame, heartbeat_seconds: int = I.HEARTBEAT_SECONDS) -> DataFrame:
    """Lifecycle events of a stream of parsed readings (append mode).

    Emits the same rows as ``incident_events_detailed`` would for the same
    readings, as long as each patient's readings arrive in order.
    """
    advance = lifecycle_steps(heartbeat_seconds)
    columns = ["patient_id", "t_us", "seq", "last", *RANKS]

    def step(key, batches, state):
        kept, events = advance(state.get[0] if state.exists else None, groups.rows_of(state, batches, columns))
        if kept:
            state.update((kept,))
        elif state.exists:
            state.remove()
        yield events

    keyed = readings.select(groups.patient_group().alias("patient_group"), "patient_id", F.unix_micros("ingest_time").alias("t_us"), "seq",
                            groups.last_fields().alias("last"), *[rank.alias(name) for name, rank in rule_ranks().items()])
    return as_events(keyed.groupBy("patient_group").applyInPandasWithState(
        step, TRANSITION_SCHEMA, "incidents binary", "append", GroupStateTimeout.NoTimeout))
