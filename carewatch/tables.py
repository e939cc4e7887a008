"""Loading the source tables of a dataset folder.

A dataset folder holds one Parquet table per name (``<name>.parquet``). Each
loader selects the columns it needs by name, so Parquet column pruning applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TELEMETRY_RAW = "telemetry_raw"
PATIENT_REGISTRY = "patient_registry"
ALERT_MESSAGES = "alert_messages"
ALERT_ARCHIVE = "alert_archive"
STATUS_ENTRIES = "status_entries"
PIN_MEMBERS = "pin_members"
PIN_COMMANDS = "pin_commands"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))
