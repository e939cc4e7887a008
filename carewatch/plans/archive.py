"""Archive flow: normalising the archive queue, insert-only archiving, reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carewatch import session
from carewatch.operators import archive as AR
from carewatch.operators import delivery as D
from carewatch.plans import inputs
from carewatch.schemas import ARCHIVE, ARCHIVE_COLUMNS
from carewatch.sinks import storage, tables as sinks


def archive_queue_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return AR.archive_records(inputs.alert_messages(spark, data_dir))


def first_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return AR.dedup_archive(archive_queue_records(spark, data_dir))


def unseen_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return AR.new_archive_rows(first_records(spark, data_dir), inputs.stored_archive(spark, data_dir))


def run_archive(messages: DataFrame, archive_path: str, write_id: str, earlier: DataFrame | None = None) -> DataFrame:
    """Archive job: archive-queue deliveries appended to the table if unseen there and in ``earlier``."""
    with session.intermediates(messages.sparkSession):
        return sinks.insert_archive(AR.archive_records(messages), archive_path, write_id, earlier=earlier)


def archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows appended by one archive run; the stored archive is read in place."""
    return run_archive(inputs.alert_messages(spark, data_dir), session.job_folder(spark, "archive"),
                       storage.new_write_id(), inputs.stored_archive(spark, data_dir))


def archive_after_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole archive after inserting the queue's deliveries."""
    stored = inputs.stored_archive(spark, data_dir).select(*[F.col(f.name).cast(f.dataType) for f in ARCHIVE.fields])
    return stored.unionByName(archive_job(spark, data_dir))


def archive_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.stored_archive(spark, data_dir).select(*ARCHIVE_COLUMNS)


def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return AR.archive_daily_counts(inputs.stored_archive(spark, data_dir))


def patient_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return AR.archive_patient_summary(inputs.stored_archive(spark, data_dir))


def hourly_alerted_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return AR.alerting_patients_approx(inputs.stored_archive(spark, data_dir))


def urgent_channel_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.channel_feed(inputs.alert_messages(spark, data_dir, spread=False))


def copy_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.channel_reconciliation(inputs.alert_messages(spark, data_dir))


def publication_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.delivery_delays(inputs.alert_messages(spark, data_dir))


# Equivalent SQL (DuckDB dialect), used as a test oracle, for the queries that read stored tables directly.
ARCHIVE_SCAN_SQL = """
SELECT alert_id, rule, severity, patient_id, location_zone, movement_status, message, telemetry_timestamp,
       detected_at, source_queue, archived_at, raw_payload, parse_error, avg_heart_rate, window_start, window_end
FROM alert_archive"""
DAILY_COUNTS_SQL = """
SELECT CAST(timezone('UTC', archived_at) AS DATE) AS day, rule, severity, count(*) AS alerts,
       count(DISTINCT CASE WHEN patient_id <> -1 THEN patient_id END) AS patients,
       count_if(parse_error) AS parse_errors
FROM alert_archive GROUP BY ALL"""
PATIENT_HISTORY_SQL = """
SELECT patient_id, count(*) AS alerts, count_if(rule = 'HEART_RATE_TREND_10S') AS trend_alerts,
       min(archived_at) AS first_archived, max(archived_at) AS last_archived,
       arg_max(rule, struct_pack(t := archived_at, id := alert_id)) AS last_rule,
       list_sort(list_distinct(list(rule))) AS rules
FROM alert_archive WHERE patient_id <> -1 GROUP BY patient_id"""
URGENT_FEED_SQL = """
SELECT message_seq, channel, payload, published_at FROM alert_messages WHERE channel = 'nurse-urgent-alerts'"""
