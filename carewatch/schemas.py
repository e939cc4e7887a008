"""Fixed schemas of the inputs and outputs. Nothing is inferred from data."""

from __future__ import annotations

from pyspark.sql import types as T

TELEMETRY_RAW = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("partition_id", T.IntegerType()),
    T.StructField("ingest_time", T.TimestampType()),
])

READING_COLUMNS = ["seq", "patient_id", "heart_rate", "oxygen_level", "location_zone",
                   "movement_status", "dementia_flag", "telemetry_timestamp", "ingest_time"]

ALERT_MESSAGES = T.StructType([
    T.StructField("message_seq", T.LongType()),
    T.StructField("channel", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
])

ARCHIVE = T.StructType([
    T.StructField("alert_id", T.StringType()),
    T.StructField("rule", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("patient_id", T.IntegerType()),
    T.StructField("location_zone", T.StringType()),
    T.StructField("movement_status", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("telemetry_timestamp", T.StringType()),
    T.StructField("detected_at", T.StringType()),
    T.StructField("source_queue", T.StringType()),
    T.StructField("archived_at", T.TimestampType()),
    T.StructField("raw_payload", T.StringType()),
    T.StructField("parse_error", T.BooleanType()),
    T.StructField("avg_heart_rate", T.DoubleType()),
    T.StructField("window_start", T.StringType()),
    T.StructField("window_end", T.StringType()),
])
ARCHIVE_COLUMNS = [f.name for f in ARCHIVE.fields]

BOARD_COLUMNS = ["patient_id", "patient_name", "status", "last_rule", "last_message", "location_zone",
                 "home_zone", "dementia_flag", "baseline_heart_rate", "baseline_oxygen_level",
                 "updated_at", "pinned", "active_alert"]

STATUS_COLUMNS = ["patient_key", "status", "last_rule", "last_message", "location_zone",
                  "updated_at", "message_seq"]


ROUTED_COLUMNS = ["seq", "rule", "kind", "channel", "priority", "payload"]
