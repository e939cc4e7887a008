"""Alert archive: normalising queue payloads, first-write-wins deduplication,
insert-only selection against the stored archive, and history reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carewatch.functions import json as J
from carewatch.functions import severity as S
from carewatch.functions.ids import stable_id
from carewatch.functions.time import iso_instant
from carewatch.schemas import ARCHIVE_COLUMNS

BLANK = r"^\s*$"


# Text fields of a record, with what stands in for an absent, null or blank one.
TEXT_DEFAULTS = {"rule": "UNKNOWN_RULE", "severity": "UNKNOWN", "location_zone": "Unknown", "movement_status": "Unknown",
                 "message": "No message", "telemetry_timestamp": "Unknown"}


def _or_default(name: str, default: Column) -> Column:
    return F.coalesce(F.when(~F.col(name).rlike(BLANK), F.col(name)), default).alias(name)


def archive_records(messages: DataFrame, channel: str = S.ARCHIVE_CHANNEL) -> DataFrame:
    """Archive records for the deliveries of the archive channel.

    Null or blank payloads are skipped; malformed ones are kept with
    ``parse_error`` and default fields. Text fields fall back to defaults
    when absent, null or blank. ``patient_id`` is a number or text holding one,
    with decimals truncated, true as 1 and false as 0; else -1.
    ``avg_heart_rate`` is kept only when it is a JSON number. An absent window
    bound stays null and a null one becomes ``""``. Without an ``alert_id`` the
    record gets a deterministic id from its delivery.
    """
    rows = messages.where((F.col("channel") == channel) & F.col("payload").isNotNull()
                          & ~F.col("payload").rlike(BLANK))
    d, bounds = F.col("_doc"), ["window_start", "window_end"]
    # Each field is looked up once; what follows reads these columns.
    fields = rows.select("message_seq", "channel", "payload", "published_at", J.parse(F.col("payload")).alias("_doc")).select(
        "message_seq", "channel", "payload", "published_at", d.isNull().alias("parse_error"),
        *[J.text(d, f).alias(f) for f in ("alert_id", "detected_at", "patient_id", *TEXT_DEFAULTS, *bounds)],
        *[F.to_json(J.field(d, f)).alias(f"{f}__json") for f in ("patient_id", "avg_heart_rate", *bounds)])
    mean = F.col("avg_heart_rate__json")
    return fields.select(
        _or_default("alert_id", stable_id("archive", F.col("channel"), F.col("message_seq"))),
        _or_default("rule", F.lit(TEXT_DEFAULTS["rule"])), _or_default("severity", F.lit(TEXT_DEFAULTS["severity"])),
        J.coerce_int(F.col("patient_id__json"), F.col("patient_id"), -1).alias("patient_id"),
        *[_or_default(f, F.lit(TEXT_DEFAULTS[f])) for f in ("location_zone", "movement_status", "message", "telemetry_timestamp")],
        _or_default("detected_at", iso_instant(F.col("published_at"))),
        F.coalesce(F.col("channel"), F.lit("unknown")).alias("source_queue"),
        F.col("published_at").alias("archived_at"), F.col("payload").alias("raw_payload"), "parse_error",
        F.when(J.is_number(mean), mean.try_cast("double")).alias("avg_heart_rate"),
        *[F.when(F.col(f"{b}__json").isNotNull(), _or_default(b, F.lit(""))).alias(b) for b in bounds],
        "message_seq")


def dedup_archive(records: DataFrame) -> DataFrame:
    """First record per ``alert_id`` by ``message_seq``.

    A grouped ``min_by`` combines map-side, so an id delivered many times is
    reduced before the shuffle instead of landing in one task.
    """
    cols = [c for c in records.columns if c != "alert_id"]
    return (records.groupBy("alert_id")
            .agg(F.min_by(F.struct(*cols), F.col("message_seq")).alias("r"))
            .select("alert_id", *[F.col(f"r.{c}").alias(c) for c in cols]))


def new_archive_rows(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Records of ``batch`` whose ``alert_id`` is not stored yet.

    The stored archive is only probed for the batch's ids (a semi-join that
    keeps just the matching ids), so the full history is scanned but never
    shuffled when the batch is small.
    """
    ids = batch.select("alert_id").distinct()
    seen = stored.select("alert_id").join(ids, "alert_id", "left_semi")
    return batch.join(seen, "alert_id", "left_anti")


def as_stored(records: DataFrame) -> DataFrame:
    """Archive rows in the stored column order (no delivery position)."""
    return records.select(*ARCHIVE_COLUMNS)


def archive_daily_counts(archive: DataFrame) -> DataFrame:
    """Alerts, distinct patients and parse errors per UTC day, rule and severity."""
    return (archive.groupBy(F.to_date("archived_at").alias("day"), "rule", "severity")
            .agg(F.count(F.lit(1)).alias("alerts"),
                 F.count_distinct(F.when(F.col("patient_id") != -1, F.col("patient_id"))).alias("patients"),
                 F.count_if(F.col("parse_error")).alias("parse_errors")))


def archive_patient_summary(archive: DataFrame) -> DataFrame:
    """Per patient: alert counts, first and last alert, last rule and rules seen."""
    return (archive.where(F.col("patient_id") != -1).groupBy("patient_id")
            .agg(F.count(F.lit(1)).alias("alerts"),
                 F.count_if(F.col("rule") == S.TREND).alias("trend_alerts"),
                 F.min("archived_at").alias("first_archived"),
                 F.max("archived_at").alias("last_archived"),
                 F.max_by("rule", F.struct("archived_at", "alert_id")).alias("last_rule"),
                 F.array_sort(F.collect_set("rule")).alias("rules")))


def alerting_patients_approx(archive: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Alerts and approximate distinct patients per UTC hour (HyperLogLog++)."""
    return (archive.where(F.col("patient_id") != -1)
            .groupBy(F.date_trunc("hour", "archived_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("alerts"),
                 F.approx_count_distinct("patient_id", rsd).alias("patients_approx")))
