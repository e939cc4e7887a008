"""Telemetry reports and the ingestion job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carewatch import session
from carewatch.operators import parse, quality
from carewatch.plans import inputs
from carewatch.schemas import READING_COLUMNS
from carewatch.sinks import storage, tables as sinks


def parsed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings of every accepted raw message."""
    return inputs.readings(spark, data_dir)


def rejected_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine view: raw messages parsing drops, with the reason."""
    return parse.telemetry_rejects(inputs.raw_telemetry(spark, data_dir))


def raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The telemetry log as stored: position, message text and arrival time."""
    return inputs.raw_telemetry(spark, data_dir).select("seq", "value", "ingest_time")


def reading_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device time, event time and arrival lag per accepted reading."""
    return inputs.clocked_readings(spark, data_dir)


def producer_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identical raw messages that arrived more than once."""
    return quality.repeated_readings(inputs.raw_telemetry(spark, data_dir))


def late_device_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose device time is behind an earlier arrival of the same patient."""
    return quality.out_of_order_readings(inputs.clocked_readings(spark, data_dir))


def unregistered_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients sending readings without a registry profile."""
    return quality.unregistered_patients(inputs.readings(spark, data_dir), inputs.registry(spark, data_dir))


def ingest(raw: DataFrame, readings_path: str, quarantine_path: str, write_id: str) -> DataFrame:
    """Ingestion job: parse once, write readings and quarantine insert-only by ``seq``.

    The parse result is written once to the shared checkpoint folder so both
    outputs come from one pass over the log. Returns the readings written.
    """
    spark = raw.sparkSession
    with session.intermediates(spark):
        split = session.materialize(parse.split_telemetry(raw), "split_telemetry")
        accepted = split.where(F.col("reason").isNull()).select(*READING_COLUMNS)
        rejected = split.where(F.col("reason").isNotNull()).select("seq", "value", "reason", "ingest_time")
        sinks.write_keyed(rejected, quarantine_path, "seq", write_id)
        sinks.write_keyed(accepted, readings_path, "seq", write_id)
    return storage.read_insert_only(spark, readings_path, accepted.schema).select(*READING_COLUMNS)


def telemetry_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingestion job into a fresh output folder; returns the readings table."""
    out = session.job_folder(spark, "telemetry-ingest")
    return ingest(inputs.raw_telemetry(spark, data_dir), f"{out}/readings", f"{out}/quarantine",
                  storage.new_write_id())


# Equivalent SQL (DuckDB dialect), used as a test oracle, for the queries over the raw log alone.
RAW_LOG_SQL = "SELECT seq, value, ingest_time FROM telemetry_raw"
PRODUCER_RETRIES_SQL = """
SELECT value, count(*) AS copies, min(seq) AS first_seq, max(seq) AS last_seq,
       min(ingest_time) AS first_ingest, max(ingest_time) AS last_ingest,
       arg_min_null(msg_key, seq) AS patient_key
FROM telemetry_raw WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2"""
