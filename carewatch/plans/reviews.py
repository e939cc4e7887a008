"""Reports for reviews, over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carewatch import session
from carewatch.operators import incidents as I
from carewatch.operators import reviews as R
from carewatch.operators import trends as T
from carewatch.operators.parse import split_telemetry
from carewatch.plans import inputs
from carewatch.sinks import storage


def silent_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = inputs.shared_readings(spark, data_dir)
    log_end = inputs.raw_telemetry(spark, data_dir).agg(F.unix_micros(F.max("ingest_time"))).first()[0]
    return R.device_silences(readings, log_end)


def daily_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = inputs.shared_readings(spark, data_dir)
    incident_table = I.incidents(I.incident_events(readings, heartbeat_seconds=None, readings_stored=True))
    return R.patient_risk_daily(incident_table, T.heart_rate_alerts(T.heart_rate_windows(readings)), readings)


def vitals_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hourly history as a new table and return it."""
    history = R.vitals_history(split_telemetry(inputs.raw_telemetry(spark, data_dir)))
    return storage.write_version(history, f"{session.job_folder(spark, 'vitals-history')}/vitals_history", 1)


def incidents_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.archived_incidents(inputs.stored_archive(spark, data_dir))


def threshold_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert load and patients reached under other thresholds, over the whole log."""
    return R.threshold_review(inputs.shared_readings(spark, data_dir))
