"""Typed inputs of a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carewatch import session, tables
from carewatch.operators.parse import parse_telemetry, telemetry_clock
from carewatch.sources.dimensions import load_registry, pins_from_members, status_from_keys


PARSE_PARTITIONS = "spark.carewatch.parsePartitions"


def spread_scan(df: DataFrame) -> DataFrame:
    """Spread the rows over ``spark.carewatch.parsePartitions`` tasks before they are parsed, if that is set.

    Parsing is the costliest step and runs before any shuffle, so one task would
    parse a table stored as one large row group. Tables in many files need no
    spreading, which is why it is left to the caller.
    """
    partitions = df.sparkSession.conf.get(PARSE_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df


def raw_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    session.configure(spark)
    return spread_scan(tables.load(spark, data_dir, tables.TELEMETRY_RAW))


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_telemetry(raw_telemetry(spark, data_dir))


def shared_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed readings written once, for plans that read them in several branches."""
    return session.materialize(readings(spark, data_dir), "readings")


def clocked_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry_clock(raw_telemetry(spark, data_dir))


def alert_messages(spark: SparkSession, data_dir: str, spread: bool = True) -> DataFrame:
    """Queue deliveries; spread over the cores when payloads will be parsed."""
    session.configure(spark)
    df = tables.load(spark, data_dir, tables.ALERT_MESSAGES)
    return spread_scan(df) if spread else df


def stored_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, tables.ALERT_ARCHIVE)


def registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_registry(tables.load(spark, data_dir, tables.PATIENT_REGISTRY))


def status_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_from_keys(tables.load(spark, data_dir, tables.STATUS_ENTRIES))


def pins(spark: SparkSession, data_dir: str) -> DataFrame:
    return pins_from_members(tables.load(spark, data_dir, tables.PIN_MEMBERS))


def pin_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, tables.PIN_MEMBERS)


def pin_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, tables.PIN_COMMANDS)
