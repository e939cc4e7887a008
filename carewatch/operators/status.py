"""Nurse-station status: decoding queue deliveries, classifying them as status
changes, and reducing changes to the latest status per patient."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carewatch.functions import json as J
from carewatch.functions import severity as S
from carewatch.functions.time import iso_instant, parse_iso
from carewatch.operators.delivery import OBJECT_TEXT

UPSERT, DELETE, NOOP = "upsert", "delete", "noop"
CHANGE_COLUMNS = ["message_seq", "patient_key", "action", "status", "last_rule", "last_message", "location_zone",
                  "updated_at"]
DETECTION_ORDER = "detection_order"
# Fields of an alert as the stations show them, with what stands in for an absent or null one.
FEED_DEFAULTS = {"patient_id": "unknown", "rule": "UNKNOWN_RULE", "severity": "UNKNOWN", "message": "No message",
                 "location_zone": "Unknown", "incident_event_type": "ALERT"}


def station_mode(channel: F.Column, mode: str | F.Column | None = None) -> F.Column:
    """Explicit mode, else ``warning`` when the channel name mentions it, else ``urgent``."""
    if mode is not None:
        return F.lit(mode)
    return F.when(F.lower(channel).contains("warning"), F.lit("warning")).otherwise(F.lit("urgent"))


def station_feed(messages: DataFrame, mode: str | F.Column | None = None, archive_channel: str = S.ARCHIVE_CHANNEL) -> DataFrame:
    """Decoded nurse-queue alerts with the station's defaults.

    Deliveries whose payload is not one JSON object, with nothing after it, are dropped. Absent or null
    keys take defaults; present values are kept as text (numbers in JSON form).
    """
    rows = messages.where((F.col("channel") != archive_channel) & F.col("payload").rlike(OBJECT_TEXT))
    d, names = F.col("_doc"), [*FEED_DEFAULTS, "active_incident_count", "detected_at"]
    parsed = rows.select("message_seq", "channel", "published_at", J.parse_whole(F.col("payload")).alias("_doc"))
    # A generator of no or one row: a filter would be pushed below the parsing and parse every payload again.
    texts = parsed.select("message_seq", "channel", "published_at", F.inline(
        F.when(d.isNotNull(), F.array(F.struct(*[J.text(d, f).alias(f) for f in names]))).otherwise(F.array())))
    feed = {f: F.coalesce(f, F.lit(default)) for f, default in FEED_DEFAULTS.items()}
    return texts.select(
        "message_seq", "channel", station_mode(F.col("channel"), mode).alias("mode"), feed.pop("patient_id").alias("patient_key"),
        *[value.alias(f) for f, value in feed.items()], "active_incident_count",
        F.coalesce("detected_at", iso_instant(F.col("published_at"))).alias("detected_at"), "published_at")


def status_changes(feed: DataFrame, by_detection: bool = False) -> DataFrame:
    """Delete, no-op or upsert per decoded alert (first matching case wins).

    A resolution with no positive open-incident count deletes the status, one
    with a positive count changes nothing, a recovery alert deletes, anything
    else upserts CRITICAL (urgent station) or WARNING (warning station).

    Changes take effect in delivery order or, with ``by_detection``, in the order
    in which their alerts were detected, trends first, so that queues which run
    apart give the same status.
    """
    count_text = F.col("active_incident_count")
    count = F.when(count_text.rlike(r"^\s*[+-]?[0-9]+\s*$"), F.trim(count_text).try_cast("decimal(38,0)"))
    resolved = F.col("incident_event_type") == S.RESOLVED
    action = (F.when(resolved & (count.isNull() | (count <= 0)), F.lit(DELETE))
              .when(resolved, F.lit(NOOP))
              .when(F.col("rule") == S.RECOVERED, F.lit(DELETE))
              .otherwise(F.lit(UPSERT)))
    upsert = action == UPSERT
    detected = F.unix_micros(parse_iso(F.col("detected_at"))) * 2 + (F.col("rule") != S.TREND).cast("long")
    return feed.select(
        "message_seq", "patient_key", action.alias("action"),
        F.when(upsert, F.when(F.col("mode") == "urgent", F.lit("CRITICAL")).otherwise(F.lit("WARNING"))).alias("status"),
        F.when(upsert, F.col("rule")).alias("last_rule"),
        F.when(upsert, F.col("message")).alias("last_message"),
        F.when(upsert, F.col("location_zone")).alias("location_zone"),
        F.when(upsert, F.col("detected_at")).alias("updated_at"), *([detected.alias(DETECTION_ORDER)] if by_detection else []))


def status_versions(changes: DataFrame) -> DataFrame:
    """Latest change per patient, deletes kept as tombstones (the stored form).

    The latest change is the greatest ``message_seq``, after the order of
    detection if the changes have one. A grouped ``max_by`` reduces map-side, so a
    chatty patient does not become one hot task.
    """
    fields = [c for c in changes.columns if c != "patient_key"]
    order = [c for c in (DETECTION_ORDER, "message_seq") if c in fields]
    return (changes.where(F.col("action") != NOOP)
            .groupBy("patient_key")
            .agg(F.max_by(F.struct(*fields), F.struct(*order)).alias("c"))
            .select("patient_key", *[F.col(f"c.{c}").alias(c) for c in fields]))


def visible_status(versions: DataFrame) -> DataFrame:
    """Rows of the status table a reader sees: upserts, without tombstones."""
    return (versions.where(F.col("action") == UPSERT)
            .select("patient_key", "status", "last_rule", "last_message", "location_zone", "updated_at",
                    "message_seq"))


def patient_status(status: DataFrame) -> DataFrame:
    """Status rows with a typed ``patient_id``, as the board takes them.

    Keys that name the same 32-bit id, such as 7 and 007, must already be one
    row. Keys that are not an unsigned id are left out.
    """
    patient_id = F.when(F.col("patient_key").rlike(r"^[0-9]+\z"), F.col("patient_key").try_cast("int"))
    return (status.select(patient_id.alias("patient_id"), "status", "last_rule", "last_message", "location_zone", "updated_at")
            .where(F.col("patient_id").isNotNull()))


def latest_status(changes: DataFrame) -> DataFrame:
    """Current status per patient after all upserts and deletes in delivery order."""
    return visible_status(status_versions(changes))

