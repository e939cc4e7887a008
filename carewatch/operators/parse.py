"""Validation and typing of raw device readings.

A raw message is accepted when it is a JSON object holding the keys
``patient_id``, ``heart_rate`` and ``oxygen_level`` (a key present with null
counts as present). Field values are coerced leniently, as device firmware
sends numbers as text, decimals or booleans; nothing is range-checked.
Rejected messages are kept with a reason instead of being lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carewatch.functions import json as J
from carewatch.functions.time import iso_instant, parse_iso, seconds_between
from carewatch.schemas import READING_COLUMNS

REQUIRED_KEYS = ("patient_id", "heart_rate", "oxygen_level")
UNKNOWN = "Unknown"
MALFORMED = "malformed"
REJECT_COLUMNS = ["seq", "value", "reason", "ingest_time"]
MISSING_FIELD = "missing_field"


FIELDS = ("patient_id", "heart_rate", "oxygen_level", "location_zone", "movement_status", "dementia_flag",
          "timestamp")


def _with_doc(raw: DataFrame) -> DataFrame:
    """Parse each message once and extract every field once.

    Per field ``f``: ``f__json`` is its JSON text (NULL when absent) and
    ``f__text`` its string value. Later projections only look at these
    columns, so the document is not walked again per coercion branch.
    """
    doc = raw.select("seq", "value", "ingest_time", J.parse(F.col("value")).alias("_doc"))
    fields = doc.select(
        "seq", "value", "ingest_time", F.col("_doc").isNull().alias("_malformed"),
        *[F.to_json(J.field(F.col("_doc"), f)).alias(f"{f}__json") for f in FIELDS],
        *[F.variant_get(F.col("_doc"), f"$.{f}", "string").alias(f"{f}__text") for f in FIELDS])
    has_required = F.lit(True)
    for key in REQUIRED_KEYS:
        has_required = has_required & F.col(f"{key}__json").isNotNull()
    return fields.withColumn("_reason", F.when(F.col("_malformed"), F.lit(MALFORMED))
                             .when(~has_required, F.lit(MISSING_FIELD)))


def _reading_columns() -> list[Column]:
    def js(f):
        return F.col(f"{f}__json")

    def tx(f):
        return F.col(f"{f}__text")

    return [
        F.col("seq"),
        J.coerce_int(js("patient_id"), tx("patient_id")).alias("patient_id"),
        J.coerce_int(js("heart_rate"), tx("heart_rate")).alias("heart_rate"),
        J.coerce_int(js("oxygen_level"), tx("oxygen_level")).alias("oxygen_level"),
        J.coerce_text(js("location_zone"), tx("location_zone"), UNKNOWN).alias("location_zone"),
        J.coerce_text(js("movement_status"), tx("movement_status"), UNKNOWN).alias("movement_status"),
        J.coerce_bool(js("dementia_flag"), tx("dementia_flag")).alias("dementia_flag"),
        J.coerce_text(js("timestamp"), tx("timestamp"), iso_instant(F.col("ingest_time"))).alias("telemetry_timestamp"),
        F.col("ingest_time"),
    ]


def _sent_at() -> Column:
    """The message's own timestamp; NULL if it has none or an unusable one."""
    return parse_iso(F.when(F.col("timestamp__json") != "null", F.col("timestamp__text")))


def _keep(checked: DataFrame, accepted: bool, names: list[str], columns: list[Column]) -> DataFrame:
    """Rows whose reason matches ``accepted``, as the given columns.

    Written as a generator over a zero-or-one element array rather than a
    filter: a filter would be pushed below the field extraction and parse
    every message a second time.
    """
    test = F.col("_reason").isNull() if accepted else F.col("_reason").isNotNull()
    one = F.when(test, F.array(F.struct(*columns))).otherwise(F.array())
    return checked.select(F.inline(one)).toDF(*names)


def parse_telemetry(raw: DataFrame) -> DataFrame:
    """Typed readings, one per accepted raw message (``seq`` is kept)."""
    return _keep(_with_doc(raw), True, READING_COLUMNS, _reading_columns())


def telemetry_rejects(raw: DataFrame) -> DataFrame:
    """The raw messages ``parse_telemetry`` drops, with ``reason``.

    ``malformed`` for null, blank or non-JSON text; ``missing_field`` for valid
    JSON that is not an object or lacks a required key.
    """
    return _keep(_with_doc(raw), False, REJECT_COLUMNS,
                 [F.col("seq"), F.col("value"), F.col("_reason"), F.col("ingest_time")])


def split_telemetry(raw: DataFrame) -> DataFrame:
    """Readings and rejects in one pass: every row carries ``reason`` (NULL if accepted) and ``device_time``.

    Lets a job parse each message once and write both outputs from the same
    cached or checkpointed result.
    """
    checked = _with_doc(raw)
    return checked.select(*_reading_columns(), F.col("value"), F.col("_reason").alias("reason"),
                          _sent_at().alias("device_time"))


def device_time(readings: DataFrame) -> Column:
    """The device clock of a reading, when it is usable ISO-8601 text."""
    return parse_iso(F.col("telemetry_timestamp"))


def telemetry_clock(raw: DataFrame) -> DataFrame:
    """Device time, event time and arrival lag of each accepted raw message.

    ``device_time`` is NULL if the message has no timestamp or an unusable one;
    a reading's ``telemetry_timestamp`` cannot tell, as it then holds the arrival time.

    ``event_time`` is the device time, falling back to ``ingest_time``;
    ``lag_seconds`` is ``ingest_time - event_time`` (negative when the device
    clock runs ahead).
    """
    patient = J.coerce_int(F.col("patient_id__json"), F.col("patient_id__text"))
    return (_keep(_with_doc(raw), True, ["seq", "patient_id", "device_time", "ingest_time"],
                  [F.col("seq"), patient.alias("patient_id"), _sent_at().alias("device_time"), F.col("ingest_time")])
            .withColumn("event_time", F.coalesce("device_time", "ingest_time"))
            .withColumn("lag_seconds", seconds_between(F.col("ingest_time"), F.col("event_time")))
            .select("seq", "patient_id", "device_time", "event_time", "ingest_time", "lag_seconds"))
