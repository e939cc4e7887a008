"""Incident lifecycle per patient and rule.

Each reading visits the oxygen, geofence and fall rules in that order. A rule
that turns active opens an incident; while it stays active the incident can
escalate (severity rank rising above its highest so far) and send heartbeats;
when it turns inactive, or the patient reports ``Recovered``, it resolves.
Readings of a patient are ordered by ``(ingest_time, seq)``.

The plan avoids a per-patient window and joins on incidents: a time-blocked scan
gives every reading the previous reading's state per rule and the number of
inactive readings before it (which numbers the incident runs); a second one
carries each incident's opening and highest rank along; the greedy heartbeat
chain is followed in blocks of its own (``heartbeats``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carewatch.functions import severity as S
from carewatch.functions.ids import stable_id
from carewatch.operators import rules as R
from carewatch.operators.heartbeats import heartbeat_rows
from carewatch.operators.scan import Carry, ordered_scan
from carewatch.session import materialize

HEARTBEAT_SECONDS = 60
BLOCK_SECONDS = 3600
RULES = ((1, S.OXYGEN, "o"), (2, S.GEOFENCE, "g"), (3, S.FALL, "f"))
_READING_FIELDS = ["heart_rate", "oxygen_level", "location_zone", "movement_status", "dementia_flag",
                   "telemetry_timestamp"]


def zone_key(zone: Column) -> Column:
    """Zone part of an incident key: trimmed of ASCII spaces and control
    characters, upper-cased, spaces replaced by ``_``; ``UNKNOWN`` if null."""
    trimmed = F.regexp_replace(zone, r"^[\x00-\x20]+|[\x00-\x20]+$", "")
    return F.coalesce(F.replace(F.upper(trimmed), F.lit(" "), F.lit("_")), F.lit("UNKNOWN"))


def rule_flags(readings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Per reading: arrival micros, each rule's active flag (after the recovery
    override) and severity, and the columns to ``keep``."""
    rec = R.recovered()
    return readings.select(
        "seq", "patient_id", "ingest_time", F.unix_micros("ingest_time").alias("t_us"), *_READING_FIELDS,
        rec.alias("recovered"),
        (R.oxygen_condition() & ~rec).alias("c_o"), R.oxygen_severity().alias("sev_o"),
        (R.geofence_condition() & ~rec).alias("c_g"), R.geofence_severity().alias("sev_g"),
        (R.fall_condition() & ~rec).alias("c_f"), R.fall_severity().alias("sev_f"), *keep,
    )


def condition_texts() -> dict[str, Column]:
    """Each rule's condition text for a reading, keyed by rule letter."""
    return {"o": R.oxygen_message(), "g": R.geofence_message(), "f": R.fall_message()}


def rule_states(readings: DataFrame, block_seconds: int = BLOCK_SECONDS, readings_stored: bool = False) -> DataFrame:
    """Per reading: each rule's state before (``p_*``) and after (``c_*``) it,
    and ``run_*``, the number of earlier readings where the rule was inactive."""
    flags = rule_flags(readings)
    carries = []
    for _, _, r in RULES:
        carries.append(Carry(f"p_{r}", "lag", F.col(f"c_{r}")))
        carries.append(Carry(f"run_{r}", "sum_before", (~F.col(f"c_{r}")).cast("long")))
    block = F.floor(F.col("t_us") / F.lit(block_seconds * 1_000_000))
    scanned = ordered_scan(flags, ["patient_id"], ["t_us", "seq"], block, carries, input_is_stored=readings_stored)
    # a patient's first reading has no previous state: every rule was closed
    return scanned.withColumns({f"p_{r}": F.coalesce(F.col(f"p_{r}"), F.lit(False)) for _, _, r in RULES})


def _rule_rows(states: DataFrame) -> DataFrame:
    """One row per reading and rule that is active now or was active before."""
    count_after = {
        "o": F.col("c_o").cast("int") + F.col("p_g").cast("int") + F.col("p_f").cast("int"),
        "g": F.col("c_o").cast("int") + F.col("c_g").cast("int") + F.col("p_f").cast("int"),
        "f": F.col("c_o").cast("int") + F.col("c_g").cast("int") + F.col("c_f").cast("int"),
    }
    per_rule = F.array(*[
        F.struct(F.lit(order).alias("rule_order"), F.lit(name).alias("rule"),
                 F.col(f"c_{r}").alias("c"), F.col(f"p_{r}").alias("p"), F.col(f"run_{r}").alias("run"),
                 F.col(f"sev_{r}").alias("severity"), count_after[r].alias("active_incident_count"))
        for order, name, r in RULES])
    texts = condition_texts()
    # condition texts are formatted here, only for the readings kept
    condition = (F.when(F.col("rule_order") == 1, texts["o"]).when(F.col("rule_order") == 2, texts["g"])
                 .otherwise(texts["f"]))
    return (states
            .select("seq", "patient_id", "ingest_time", "t_us", "recovered", *_READING_FIELDS,
                    F.explode(F.filter(per_rule, lambda x: x["c"] | x["p"])).alias("x"))
            .select("*", "x.*").drop("x")
            .withColumn("rank", S.severity_rank(F.col("severity")))
            .withColumn("condition", condition))


def rank_name(rule: Column, rank: Column) -> Column:
    return (F.when(rank == 4, F.lit("SEVERE_CRITICAL"))
            .when((rank == 3) & (rule == S.GEOFENCE), F.lit("HIGH_RISK"))
            .when(rank == 3, F.lit("CRITICAL"))
            .when(rank == 2, F.lit("ELEVATED_RISK")))


def incident_events_detailed(readings: DataFrame, heartbeat_seconds: int | None = HEARTBEAT_SECONDS,
                             block_seconds: int = BLOCK_SECONDS, readings_stored: bool = False) -> DataFrame:
    """``incident_events`` plus the reading's vitals, zone, movement, dementia
    flag and device timestamp (for alert payloads), and ordering helpers.

    Pass ``readings_stored`` when ``readings`` already reads a written table
    (parsing happens once either way), and None for ``heartbeat_seconds`` to
    leave heartbeats out."""
    # The rule rows (readings inside or just after an incident) feed the scan
    # and the heartbeats: write them once so the readings are parsed and scanned once.
    rows = materialize(_rule_rows(rule_states(readings, block_seconds, readings_stored)), "incident_rows")
    is_open, active = F.col("c") & ~F.col("p"), F.col("c") & F.col("p")
    opening = F.when(is_open, F.struct("run", F.col("seq").alias("opening_seq"), F.col("ingest_time").alias("started_at"),
                                       zone_key(F.col("location_zone")).alias("zone_key")))
    # Runs are numbered in order, so the greatest opening so far is that of the
    # current incident, and the greatest rank so far is of it or of an earlier one.
    block = F.floor(F.col("t_us") / F.lit(block_seconds * 1_000_000))
    rows = ordered_scan(rows, ["patient_id", "rule_order"], ["t_us", "seq"], block, [
        Carry("earlier_opening", "max_before", opening), Carry("highest", "max_before", F.when(F.col("c"), F.struct("run", "rank")))],
        input_is_stored=True)
    rows = rows.withColumn("opening", F.coalesce(opening, "earlier_opening")).withColumn(
        "rank_before", F.when(F.col("highest.run") == F.col("run"), F.col("highest.rank")))

    if heartbeat_seconds is None:
        rows = rows.withColumn("heartbeat", F.lit(False))
    else:
        # No reading within the first interval fires, so incidents shorter than that come down to their opening.
        later = F.col("t_us") - F.unix_micros("opening.started_at") >= max(heartbeat_seconds, 1) * 1_000_000
        hb = heartbeat_rows(rows.where(is_open | (active & later)), heartbeat_seconds, block_seconds)
        rows = rows.join(hb.select("seq", "rule_order", F.lit(True).alias("heartbeat")), ["seq", "rule_order"], "left")

    escalated = active & (F.col("rank") > F.col("rank_before"))
    beat = active & F.coalesce(F.col("heartbeat"), F.lit(False))
    resolved = ~F.col("c") & F.col("p")

    before = rank_name(F.col("rule"), F.col("rank_before"))
    after = rank_name(F.col("rule"), F.greatest("rank_before", "rank"))
    events = F.array(
        F.struct(F.lit(0).alias("event_order"), F.lit(S.OPEN).alias("type"), is_open.alias("hit"),
                 F.col("severity").alias("sev")),
        F.struct(F.lit(1).alias("event_order"), F.lit(S.ESCALATED).alias("type"), escalated.alias("hit"),
                 F.col("severity").alias("sev")),
        F.struct(F.lit(2).alias("event_order"), F.lit(S.HEARTBEAT).alias("type"), beat.alias("hit"),
                 after.alias("sev")),
        F.struct(F.lit(3).alias("event_order"), F.lit(S.RESOLVED).alias("type"), resolved.alias("hit"),
                 F.lit("NORMAL").alias("sev")),
    )
    raw_events = rows.select(
        "seq", "patient_id", "ingest_time", "rule_order", "rule", "recovered", "condition", "active_incident_count",
        *_READING_FIELDS, F.explode(F.filter(events, lambda e: e["hit"])).alias("e"),
        F.col("opening.opening_seq").alias("opening_seq"), F.col("opening.started_at").alias("incident_started_at"),
        F.col("opening.zone_key").alias("opening_zone_key"), before.alias("escalated_from"))
    return finish_events(raw_events.select("*", F.col("e.type").alias("incident_event_type"),
                                           F.col("e.sev").alias("severity"),
                                           F.col("e.event_order").alias("event_order")).drop("e"))


def finish_events(raw_events: DataFrame) -> DataFrame:
    """Messages, incident keys and deterministic ids for lifecycle transitions.

    Shared by the batch plan and the streaming state function, which only
    decide *which* transitions happen.
    """
    typ = F.col("incident_event_type")
    recovery_text = F.concat(F.lit("Patient recovered. "),
                             F.when(F.col("rule") == S.OXYGEN, F.lit("Oxygen"))
                             .when(F.col("rule") == S.GEOFENCE, F.lit("Geofence")).otherwise(F.lit("Fall")),
                             F.lit(" incident resolved."))
    message = (F.when(typ == S.OPEN, F.col("condition"))
               .when(typ == S.ESCALATED, F.format_string("Severity escalated from %s to %s. %s", F.col("escalated_from"),
                                                         F.col("severity"), F.col("condition")))
               .when(typ == S.HEARTBEAT, F.concat(F.lit("Incident still active. "), F.col("condition")))
               .when(F.col("recovered"), recovery_text)
               .otherwise(F.lit("Patient returned to normal for this rule")))
    incident_id = stable_id("incident", F.col("patient_id"), F.col("rule"), F.col("opening_seq"))
    return (raw_events
            .withColumn("incident_id", incident_id)
            .select("seq", "patient_id", "rule", "incident_event_type", "severity",
                    F.lit(S.URGENT).alias("priority"), F.col("ingest_time").alias("detected_at"),
                    "opening_seq", "incident_started_at",
                    F.concat_ws("|", F.col("patient_id").cast("string"), F.col("rule"),
                                F.col("opening_zone_key")).alias("incident_key"),
                    F.col("active_incident_count").cast("int").alias("active_incident_count"), "incident_id",
                    stable_id("incident-event", F.col("incident_id"), F.col("seq"), typ).alias("alert_id"),
                    message.alias("message"), *_READING_FIELDS, "recovered", "rule_order", "event_order"))


EVENT_COLUMNS = ["seq", "patient_id", "rule", "incident_event_type", "severity", "priority", "detected_at",
                 "opening_seq", "incident_started_at", "incident_key", "active_incident_count", "incident_id",
                 "alert_id", "message"]


def incident_events(readings: DataFrame, heartbeat_seconds: int | None = HEARTBEAT_SECONDS,
                    block_seconds: int = BLOCK_SECONDS, readings_stored: bool = False) -> DataFrame:
    """Open, escalate, heartbeat and resolve events from ordered readings.

    All events are URGENT and detected at the reading's ``ingest_time``.
    ``opening_seq``, ``incident_started_at`` and ``incident_key`` are fixed at
    the opening; ``active_incident_count`` is the patient's open incidents
    right after this rule's step. Ids are hashes of the defining fields.
    """
    return incident_events_detailed(readings, heartbeat_seconds, block_seconds, readings_stored).select(*EVENT_COLUMNS)


def events_of_type(events: DataFrame, event_type: str) -> DataFrame:
    return events.where(F.col("incident_event_type") == event_type)


def recovered_resolutions(events_detailed: DataFrame) -> DataFrame:
    """Resolutions caused by a ``Recovered`` reading."""
    return (events_detailed.where((F.col("incident_event_type") == S.RESOLVED) & F.col("recovered"))
            .select(*EVENT_COLUMNS))


def incidents(events: DataFrame) -> DataFrame:
    """One row per incident: identity, opening and highest severity, counts and resolution."""
    rank = S.severity_rank(F.col("severity"))
    typ = F.col("incident_event_type")
    return (events.groupBy("patient_id", "rule", "opening_seq").agg(
        F.first("incident_key").alias("incident_key"),
        F.first("incident_started_at").alias("started_at"),
        F.max(F.when(typ == S.OPEN, F.col("severity"))).alias("opening_severity"),
        F.max_by(F.col("severity"), F.when(typ.isin(S.OPEN, S.ESCALATED), rank)).alias("highest_severity"),
        F.count_if(typ == S.ESCALATED).cast("int").alias("escalations"),
        F.count_if(typ == S.HEARTBEAT).cast("int").alias("heartbeats"),
        F.max(F.when(typ == S.RESOLVED, F.col("seq"))).alias("resolved_seq"),
        F.max(F.when(typ == S.RESOLVED, F.col("detected_at"))).alias("resolved_at"),
        F.first("incident_id").alias("incident_id"),
    ).select("patient_id", "rule", "opening_seq", "incident_key", "started_at", "opening_severity",
             "highest_severity", "escalations", "heartbeats", "resolved_seq", "resolved_at", "incident_id"))


def active_incident_counts(readings: DataFrame) -> DataFrame:
    """Which of the patient's incidents are open after each reading.

    An incident of a rule is open after a reading exactly when the rule is
    active on it and the reading is not a recovery, so no ordering is needed.
    """
    rec = R.recovered()
    o, g, f = (R.oxygen_condition() & ~rec), (R.geofence_condition() & ~rec), (R.fall_condition() & ~rec)
    return readings.select("seq", "patient_id", o.alias("open_oxygen"), g.alias("open_geofence"),
                           f.alias("open_fall"),
                           (o.cast("int") + g.cast("int") + f.cast("int")).alias("open_incidents"))


def open_incidents(incident_table: DataFrame, readings: DataFrame) -> DataFrame:
    """Incidents still open at the end of input, with how long they have been open."""
    last_seen = readings.groupBy("patient_id").agg(F.max("ingest_time").alias("last_reading_at"))
    return (incident_table.where(F.col("resolved_seq").isNull()).join(last_seen, "patient_id", "left")
            .select("patient_id", "rule", "opening_seq", "incident_key", "started_at", "highest_severity",
                    "last_reading_at",
                    ((F.unix_micros("last_reading_at") - F.unix_micros("started_at")) / 1e6).alias("open_seconds")))


def incident_durations(incident_table: DataFrame) -> DataFrame:
    """Per rule: incidents opened, resolved, escalated, and resolved durations."""
    spark = incident_table.sparkSession
    all_rules = spark.createDataFrame([(r,) for r in S.INCIDENT_RULES], "rule string")
    duration = (F.unix_micros("resolved_at") - F.unix_micros("started_at")) / 1e6
    stats = incident_table.groupBy("rule").agg(
        F.count(F.lit(1)).alias("opened"),
        F.count("resolved_at").alias("resolved"),
        F.count_if(F.col("escalations") > 0).alias("escalated"),
        F.avg(duration).alias("mean_seconds"),
        F.max(duration).alias("max_seconds"))
    return (all_rules.join(stats, "rule", "left")
            .select("rule", F.coalesce("opened", F.lit(0)).alias("opened"),
                    F.coalesce("resolved", F.lit(0)).alias("resolved"),
                    F.coalesce("escalated", F.lit(0)).alias("escalated"), "mean_seconds", "max_seconds"))


SHIFT_HOURS = 8


def ward_shift_report(incident_table: DataFrame, readings: DataFrame, registry: DataFrame,
                      shift_hours: int = SHIFT_HOURS) -> DataFrame:
    """Shift handover figures per ward (the patient's registered home zone).

    Shifts are ``shift_hours`` long from midnight UTC. Per ward and shift:
    incidents open when the shift starts, opened during it, resolved during
    it, and the longest duration among those resolved in it. An incident
    still open at the end of input counts as open until the patient's last
    reading. Each incident is expanded only into the shifts it spans.
    Patients without a profile are reported under ``Unregistered``, and those
    whose profile names no zone under ``No home zone``.
    """
    shift_us = shift_hours * 3600 * 1_000_000
    last_seen = readings.groupBy("patient_id").agg(F.max("ingest_time").alias("_last"))
    spans = (incident_table.join(last_seen, "patient_id", "left")
             .select("patient_id", "started_at", "resolved_at",
                     F.coalesce("resolved_at", "_last", "started_at").alias("_end")))
    first_shift = F.floor(F.unix_micros("started_at") / F.lit(shift_us))
    last_shift = F.floor(F.unix_micros("_end") / F.lit(shift_us))
    per_shift = spans.select("*", F.explode(F.sequence(first_shift, last_shift)).alias("_shift"))
    start_us = F.col("_shift") * F.lit(shift_us)
    duration = (F.unix_micros("resolved_at") - F.unix_micros("started_at")) / 1e6
    resolved_here = F.floor(F.unix_micros("resolved_at") / F.lit(shift_us)) == F.col("_shift")
    wards = registry.select("patient_id", F.coalesce(F.upper(F.trim("home_zone")), F.lit("No home zone")).alias("ward"))
    return (per_shift.join(wards, "patient_id", "left")
            .withColumn("ward", F.coalesce("ward", F.lit("Unregistered")))
            .groupBy("ward", F.timestamp_micros(start_us).alias("shift_start"))
            .agg(F.count_if(F.unix_micros("started_at") < start_us).alias("open_at_start"),
                 F.count_if(F.floor(F.unix_micros("started_at") / F.lit(shift_us)) == F.col("_shift"))
                 .alias("opened"),
                 F.count_if(F.coalesce(resolved_here, F.lit(False))).alias("resolved"),
                 F.max(F.when(resolved_here, duration)).alias("longest_resolved_seconds")))
