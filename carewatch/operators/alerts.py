"""One alert table from both detection branches, its JSON encoding and routing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carewatch.functions import severity as S
from carewatch.functions.ids import stable_id
from carewatch.functions.time import iso_instant

TREND_KIND = "TREND"
ALERT_COLUMNS = ["seq", "kind", "rule", "patient_id", "severity", "priority", "detected_at", "avg_heart_rate",
                 "window_start", "window_end", "incident_key", "incident_started_at", "active_incident_count",
                 "alert_id", "incident_id", "message"]
_READING = ["heart_rate", "oxygen_level", "location_zone", "movement_status", "dementia_flag",
            "telemetry_timestamp"]


def incident_alerts(events_detailed: DataFrame) -> DataFrame:
    """Incident lifecycle events as alerts, with the triggering reading's fields."""
    return events_detailed.select(
        "seq", F.col("incident_event_type").alias("kind"), "rule", "patient_id", "severity", "priority",
        "detected_at", F.lit(None).cast("double").alias("avg_heart_rate"),
        F.lit(None).cast("timestamp").alias("window_start"), F.lit(None).cast("timestamp").alias("window_end"),
        "incident_key", "incident_started_at", "active_incident_count", "alert_id", "incident_id", "message",
        *_READING)


def trend_alerts(alerts_with_reading: DataFrame) -> DataFrame:
    """Heart-rate trend alerts as alerts, with the fields of the window's last reading."""
    return alerts_with_reading.select(
        F.col("last_seq").alias("seq"), F.lit(TREND_KIND).alias("kind"), "rule", "patient_id", "severity",
        "priority", "detected_at", "avg_heart_rate", "window_start", "window_end",
        F.lit(None).cast("string").alias("incident_key"), F.lit(None).cast("timestamp").alias("incident_started_at"),
        F.lit(None).cast("int").alias("active_incident_count"),
        stable_id("trend", F.col("patient_id"), F.col("window_start")).alias("alert_id"),
        F.lit(None).cast("string").alias("incident_id"), "message", *_READING)


def all_alerts(incident_events_detailed: DataFrame, trend_alerts_with_reading: DataFrame,
               keep_reading: bool = False) -> DataFrame:
    """Bag union of incident lifecycle events and heart-rate trend alerts.

    ``kind`` is the lifecycle event type or ``TREND``; ``seq`` is the
    triggering reading (a trend window's last reading). Columns of the other
    branch are null. With ``keep_reading`` the triggering reading's fields are
    kept for payload encoding.
    """
    cols = ALERT_COLUMNS + (_READING if keep_reading else [])
    return incident_alerts(incident_events_detailed).unionByName(trend_alerts(trend_alerts_with_reading)).select(*cols)


def alert_payload() -> F.Column:
    """The alert as a JSON object with its standard field names; nulls omitted.

    Times are ISO-8601 UTC text; ``dedup_key`` joins the incident key and id.
    The priority is not part of the payload.
    """
    fields = [
        F.col("alert_id"), F.col("rule"), F.col("severity"), F.col("patient_id"), F.col("message"),
        F.col("heart_rate"), F.col("oxygen_level"), F.col("location_zone"), F.col("movement_status"),
        F.col("dementia_flag"), F.col("telemetry_timestamp"),
        iso_instant(F.col("detected_at")).alias("detected_at"),
        F.col("avg_heart_rate"),
        iso_instant(F.col("window_start")).alias("window_start"),
        iso_instant(F.col("window_end")).alias("window_end"),
        F.when(F.col("kind") != TREND_KIND, F.col("kind")).alias("incident_event_type"),
        F.col("incident_id"), F.col("incident_key"),
        iso_instant(F.col("incident_started_at")).alias("incident_started_at"),
        F.col("active_incident_count"),
        F.when(F.col("incident_id").isNotNull(),
               F.concat_ws("|", F.col("incident_key"), F.col("incident_id"))).alias("dedup_key"),
    ]
    return F.to_json(F.struct(*fields))


def encode_alerts(alerts_with_reading: DataFrame) -> DataFrame:
    """Priority plus JSON payload per alert."""
    return alerts_with_reading.select("seq", "rule", "kind", "priority", alert_payload().alias("payload"),
                                      "alert_id")


def delivery_position() -> F.Column:
    """Position of an alert's messages in its queues.

    Alerts are ordered by reading, then trends before incidents, then by rule and
    lifecycle event, whichever query published them and when.
    """
    rule = F.array_position(F.array(*map(F.lit, S.INCIDENT_RULES)), F.col("rule"))
    event = F.array_position(F.array(*map(F.lit, (S.ESCALATED, S.HEARTBEAT, S.RESOLVED))), F.col("kind"))
    return F.col("seq") * 16 + rule * 4 + event


def route_alerts(encoded: DataFrame, urgent_channel: str = S.URGENT_CHANNEL,
                 warning_channel: str = S.WARNING_CHANNEL, archive_channel: str = S.ARCHIVE_CHANNEL) -> DataFrame:
    """Two rows per alert: its nurse channel by priority, and the archive channel.

    Priority URGENT (any letter case) goes to the urgent channel; anything
    else, null included, to the warning channel.
    """
    nurse = F.when(F.coalesce(F.upper(F.col("priority")) == "URGENT", F.lit(False)), F.lit(urgent_channel)) \
        .otherwise(F.lit(warning_channel))
    return (encoded.withColumn("channel", F.explode(F.array(nurse, F.lit(archive_channel))))
            .select("seq", "rule", "kind", "channel", "priority", "payload", *(
                ["alert_id"] if "alert_id" in encoded.columns else [])))


def top_alerting_patients(alerts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` patients with the most alerts, with incident and trend counts.

    Per-patient counts are a partial aggregation; the ranking then orders one
    row per patient, and only the top ``n`` rows leave the final sort.
    """
    per_patient = alerts.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_if(F.col("kind") == S.OPEN).alias("incidents"),
        F.count_if(F.col("kind") == TREND_KIND).alias("trend_alerts"))
    top = per_patient.orderBy(F.desc("alerts"), F.asc("patient_id")).limit(n)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("alerts"), F.asc("patient_id")))
                           .cast("int"))
            .select("rank", "patient_id", "alerts", "incidents", "trend_alerts"))


def alert_timeline(alerts: DataFrame, block_seconds: int = 3600) -> DataFrame:
    """Each patient's alerts in order, with the gap to the previous alert.

    Ordered by ``(detected_at, seq, rule, kind)``. The previous alert is
    carried with the time-blocked scan, so a patient with a very large share
    of all alerts is still split over many tasks.
    """
    from carewatch.operators.scan import Carry, ordered_scan

    rows = alerts.select("patient_id", "alert_id", "kind", "rule", "severity", "priority", "detected_at", "seq",
                         F.unix_micros("detected_at").alias("t_us"))
    block = F.floor(F.col("t_us") / F.lit(block_seconds * 1_000_000))
    scanned = ordered_scan(rows, ["patient_id"], ["t_us", "seq", "rule", "kind"], block,
                           [Carry("previous_us", "lag", F.col("t_us")), Carry("previous_rule", "lag", F.col("rule")),
                            Carry("previous_kind", "lag", F.col("kind"))])
    return scanned.select("patient_id", "alert_id", "kind", "rule", "severity", "priority", "detected_at", "seq",
                          "previous_rule", "previous_kind",
                          ((F.col("t_us") - F.col("previous_us")) / 1e6).alias("seconds_since_previous"))
