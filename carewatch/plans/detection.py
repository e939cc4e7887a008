"""Detection reports: per-reading rules, heart-rate trends and incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carewatch.functions import severity as S
from carewatch.operators import incidents as I
from carewatch.operators import rules as R
from carewatch.operators import trends as T
from carewatch.operators.parse import device_time
from carewatch.plans import inputs


def oxygen_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.oxygen_rule(inputs.readings(spark, data_dir))


def geofence_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.geofence_rule(inputs.readings(spark, data_dir))


def fall_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.fall_rule(inputs.readings(spark, data_dir))


def recovery_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.recovery_rule(inputs.readings(spark, data_dir))


def stateless_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.threshold_alerts(inputs.readings(spark, data_dir))


def trend_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.heart_rate_windows(inputs.readings(spark, data_dir))


def trend_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.heart_rate_alerts(T.heart_rate_windows(inputs.readings(spark, data_dir)))


def trend_alerts_on_device_time(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = inputs.readings(spark, data_dir)
    clocked = readings.withColumn("event_time", F.coalesce(device_time(readings), F.col("ingest_time")))
    return T.heart_rate_alerts_device_time(clocked)


def vital_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.vital_quantiles(inputs.readings(spark, data_dir))


def vitals_against_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.baseline_drift(T.vital_quantiles(inputs.readings(spark, data_dir)), inputs.registry(spark, data_dir))


def lifecycle_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.incident_events(inputs.readings(spark, data_dir))


def _events_without_heartbeats(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.incident_events(inputs.readings(spark, data_dir), heartbeat_seconds=None)


def openings(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.events_of_type(_events_without_heartbeats(spark, data_dir), S.OPEN)


def escalations(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.events_of_type(_events_without_heartbeats(spark, data_dir), S.ESCALATED)


def heartbeats(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.events_of_type(lifecycle_events(spark, data_dir), S.HEARTBEAT)


def resolutions(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.events_of_type(_events_without_heartbeats(spark, data_dir), S.RESOLVED)


def recovery_resolutions(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.recovered_resolutions(I.incident_events_detailed(inputs.readings(spark, data_dir), heartbeat_seconds=None))


def incident_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.incidents(lifecycle_events(spark, data_dir))


def open_incident_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.active_incident_counts(inputs.readings(spark, data_dir))


def still_open_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = inputs.shared_readings(spark, data_dir)
    return I.open_incidents(I.incidents(I.incident_events(readings, readings_stored=True)), readings)


def incident_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.incident_durations(incident_table(spark, data_dir))


def shift_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ward and 8-hour shift: incidents open at the start, opened, resolved."""
    readings = inputs.shared_readings(spark, data_dir)
    return I.ward_shift_report(I.incidents(I.incident_events(readings, readings_stored=True)), readings,
                               inputs.registry(spark, data_dir))
