"""The alerting flow: both detection branches, one alert table, payloads,
routing, channel output, and the whole batch alerting job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carewatch import session
from carewatch.operators import alerts as A
from carewatch.operators import incidents as I
from carewatch.operators import parse
from carewatch.operators import trends as T
from carewatch.plans import inputs
from carewatch.schemas import READING_COLUMNS, ROUTED_COLUMNS
from carewatch.sinks import storage, tables as sinks


def alerts_from_readings(readings: DataFrame, keep_reading: bool = False,
                         heartbeat_seconds: int = I.HEARTBEAT_SECONDS, readings_stored: bool = False) -> DataFrame:
    """Incident events and trend alerts of the same readings, as one table."""
    events = I.incident_events_detailed(readings, heartbeat_seconds, readings_stored=readings_stored)
    trends = T.heart_rate_alerts(T.heart_rate_windows(readings), keep_reading=True)
    return A.all_alerts(events, trends, keep_reading=keep_reading)


def routed_alerts(readings: DataFrame, readings_stored: bool = False) -> DataFrame:
    """Routed channel messages (with ``alert_id``) for the readings."""
    return A.route_alerts(A.encode_alerts(alerts_from_readings(readings, keep_reading=True,
                                                               readings_stored=readings_stored)))


def alert_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts_from_readings(inputs.shared_readings(spark, data_dir), readings_stored=True)


def encoded_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.encode_alerts(alerts_from_readings(inputs.shared_readings(spark, data_dir), keep_reading=True,
                                                readings_stored=True)) \
        .select("seq", "rule", "kind", "priority", "payload")


def routed(spark: SparkSession, data_dir: str) -> DataFrame:
    return routed_alerts(inputs.shared_readings(spark, data_dir), readings_stored=True).select(*ROUTED_COLUMNS)


def published_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the routed alerts to channel folders and return the published messages read back."""
    out = session.job_folder(spark, "channels")
    with session.intermediates(spark):
        messages = routed_alerts(inputs.shared_readings(spark, data_dir), readings_stored=True)
        sinks.write_channels(messages, out, storage.new_write_id())
    return sinks.read_channels(spark, out)


def top_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_alerting_patients(alert_table(spark, data_dir))


def run_alerting(raw: DataFrame, channels_path: str, quarantine_path: str, write_id: str) -> DataFrame:
    """Batch alerting job: parse once, quarantine rejects, detect, route, publish.

    Returns the messages this run published. Ids are deterministic, so a
    rerun publishes nothing new.
    """
    spark = raw.sparkSession
    with session.intermediates(spark):
        split = session.materialize(parse.split_telemetry(raw), "split_telemetry")
        readings = split.where(F.col("reason").isNull()).select(*READING_COLUMNS)
        rejected = split.where(F.col("reason").isNotNull()).select("seq", "value", "reason", "ingest_time")
        sinks.write_keyed(rejected, quarantine_path, "seq", write_id)
        return sinks.write_channels(routed_alerts(readings, readings_stored=True), channels_path,
                                    write_id).select(*ROUTED_COLUMNS)


def alerting_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = session.job_folder(spark, "alerting")
    run_alerting(inputs.raw_telemetry(spark, data_dir), f"{out}/channels", f"{out}/quarantine",
                 storage.new_write_id())
    return sinks.read_channels(spark, f"{out}/channels")


def zone_alert_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts per location zone and hour, per 1,000 readings from that zone.

    Finds areas of the home with unusual alert rates. Both sides are reduced
    to one row per (zone, hour) before they are joined, so the join is small
    however many readings there are. A trend alert counts in the hour in which
    its window ends; without readings in that hour its rate is null.
    """
    readings = inputs.shared_readings(spark, data_dir)
    hour = F.date_trunc("hour", F.col("ingest_time"))
    volume = readings.groupBy(F.col("location_zone"), hour.alias("hour")).agg(F.count(F.lit(1)).alias("readings"))
    alerts = (alerts_from_readings(readings, keep_reading=True, readings_stored=True)
              .groupBy("location_zone", F.date_trunc("hour", F.col("detected_at")).alias("hour"))
              .agg(F.count(F.lit(1)).alias("alerts"),
                   F.count_if(F.col("kind") == "INCIDENT_OPEN").alias("incidents"),
                   F.count_if(F.col("kind") == A.TREND_KIND).alias("trend_alerts")))
    return (volume.join(alerts, ["location_zone", "hour"], "full")
            .select("location_zone", "hour", F.coalesce("readings", F.lit(0)).alias("readings"), F.coalesce("alerts", F.lit(0)).alias("alerts"),
                    F.coalesce("incidents", F.lit(0)).alias("incidents"),
                    F.coalesce("trend_alerts", F.lit(0)).alias("trend_alerts"),
                    (F.coalesce("alerts", F.lit(0)) * 1000.0 / F.col("readings")).alias("alerts_per_1000")))


def alert_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per patient, every alert in order with the time since the previous one,
    for reviewing alert fatigue."""
    return A.alert_timeline(alerts_from_readings(inputs.shared_readings(spark, data_dir), readings_stored=True))
