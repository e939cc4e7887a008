"""The patient status board: who is alerting, who is monitored, who is pinned.

Each board row comes from exactly one source, chosen by row presence: the
status row when one exists, else the registry profile, else the pin alone.
The three parts are disjoint, so the board is their union; every join is on
``patient_id`` with dimension-sized inputs that the planner can broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carewatch.functions.severity import is_critical_status
from carewatch.operators.ranking import global_rank
from carewatch.schemas import BOARD_COLUMNS

FALLBACK_HEART_RATE = 70
FALLBACK_OXYGEN = 96
MONITORED_MESSAGE = "Monitored patient, no active alerts"


def _pinned_flag(rows: DataFrame, pins: DataFrame) -> DataFrame:
    flagged = pins.select("patient_id", F.lit(True).alias("_pin"))
    return rows.join(flagged, "patient_id", "left").withColumn("pinned", F.coalesce("_pin", F.lit(False))).drop("_pin")


def _fallback_name() -> F.Column:
    return F.concat(F.lit("Patient "), F.col("patient_id").cast("string"))


def enrich_status(status: DataFrame, registry: DataFrame, pins: DataFrame) -> DataFrame:
    """Board rows for patients with a status row, with registry or fallback profile."""
    reg = registry.select("patient_id", "patient_name", "home_zone", F.col("dementia_flag").alias("_dementia"),
                          "baseline_heart_rate", "baseline_oxygen_level", F.lit(True).alias("_registered"))
    rows = status.join(reg, "patient_id", "left")
    registered = F.coalesce(F.col("_registered"), F.lit(False))
    out = rows.select(
        "patient_id",
        F.when(registered, F.col("patient_name")).otherwise(_fallback_name()).alias("patient_name"),
        F.coalesce("status", F.lit("UNKNOWN")).alias("status"),
        F.coalesce("last_rule", F.lit("UNKNOWN_RULE")).alias("last_rule"),
        F.coalesce("last_message", F.lit("No message")).alias("last_message"),
        F.coalesce("location_zone", F.lit("Unknown")).alias("location_zone"),
        F.when(registered, F.col("home_zone")).otherwise(F.lit("Unknown")).alias("home_zone"),
        F.when(registered, F.col("_dementia")).otherwise(F.lit(False)).alias("dementia_flag"),
        F.when(registered, F.col("baseline_heart_rate")).otherwise(F.lit(FALLBACK_HEART_RATE)).alias("baseline_heart_rate"),
        F.when(registered, F.col("baseline_oxygen_level")).otherwise(F.lit(FALLBACK_OXYGEN)).alias("baseline_oxygen_level"),
        F.coalesce("updated_at", F.lit("Unknown")).alias("updated_at"),
        F.lit(True).alias("active_alert"))
    return _pinned_flag(out, pins).select(*BOARD_COLUMNS)


def monitored_patients(registry: DataFrame, status: DataFrame, pins: DataFrame) -> DataFrame:
    """Board rows for registered patients without a status row."""
    rows = registry.join(status.select("patient_id"), "patient_id", "left_anti")
    out = rows.select(
        "patient_id", "patient_name", F.lit("NORMAL").alias("status"), F.lit("NO_ACTIVE_ALERT").alias("last_rule"),
        F.lit(MONITORED_MESSAGE).alias("last_message"), F.col("home_zone").alias("location_zone"), "home_zone",
        "dementia_flag", "baseline_heart_rate", "baseline_oxygen_level", F.lit("N/A").alias("updated_at"),
        F.lit(False).alias("active_alert"))
    return _pinned_flag(out, pins).select(*BOARD_COLUMNS)


def pinned_only(pins: DataFrame, registry: DataFrame, status: DataFrame) -> DataFrame:
    """Board rows for pinned ids known to neither the registry nor the status rows."""
    rows = (pins.select("patient_id")
            .join(registry.select("patient_id"), "patient_id", "left_anti")
            .join(status.select("patient_id"), "patient_id", "left_anti"))
    return rows.select(
        "patient_id", _fallback_name().alias("patient_name"), F.lit("NORMAL").alias("status"),
        F.lit("NO_ACTIVE_ALERT").alias("last_rule"), F.lit(MONITORED_MESSAGE).alias("last_message"),
        F.lit("Unknown").alias("location_zone"), F.lit("Unknown").alias("home_zone"),
        F.lit(False).alias("dementia_flag"), F.lit(FALLBACK_HEART_RATE).alias("baseline_heart_rate"),
        F.lit(FALLBACK_OXYGEN).alias("baseline_oxygen_level"), F.lit("N/A").alias("updated_at"),
        F.lit(True).alias("pinned"), F.lit(False).alias("active_alert"))


def flag_pinned(registry: DataFrame, status: DataFrame, pins: DataFrame) -> DataFrame:
    """Pinned flag for every id in the registry or the status rows."""
    ids = registry.select("patient_id").unionByName(status.select("patient_id")).distinct()
    return _pinned_flag(ids, pins).select("patient_id", "pinned")


def status_board(registry: DataFrame, status: DataFrame, pins: DataFrame) -> DataFrame:
    """One row per id in the registry, the status rows or the pin set."""
    return (enrich_status(status, registry, pins)
            .unionByName(monitored_patients(registry, status, pins))
            .unionByName(pinned_only(pins, registry, status)))


def order_board(board: DataFrame) -> DataFrame:
    """Board with ``rank``: pinned first, then critical, then patient id."""
    critical = is_critical_status(F.col("status"))
    return global_rank(board, [F.col("pinned").desc(), critical.desc(), F.col("patient_id").asc()])


def board_sections(ordered: DataFrame) -> DataFrame:
    """Critical and normal sections, with ``position`` 1..m inside each in rank order.

    The order keeps each section's pinned and other rows together, so the ranks at
    which these (at most four) blocks start give all positions.
    """
    section = F.when(is_critical_status(F.col("status")), F.lit("critical")).otherwise(F.lit("normal"))
    rows = ordered.withColumn("section", section)
    pinned_first = Window.partitionBy("section").orderBy(F.desc("pinned")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = (rows.groupBy("section", "pinned").agg(F.min("rank").alias("_first"), F.count("*").alias("_rows"))
              .select("section", "pinned", (F.col("_first") - 1 - F.coalesce(F.sum("_rows").over(pinned_first), F.lit(0))).alias("_before")))
    return (rows.join(F.broadcast(blocks), ["section", "pinned"])
            .select(*ordered.columns, "section", (F.col("rank") - F.col("_before")).cast("int").alias("position")))


def board_summary(board: DataFrame) -> DataFrame:
    """Total, pinned, critical and normal counts; one row, zeros for an empty board."""
    critical = is_critical_status(F.col("status"))
    return board.agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("pinned")).alias("pinned"),
                     F.count_if(critical).alias("critical")) \
        .withColumn("normal", F.col("total") - F.col("critical"))


def triage_class(board: DataFrame) -> DataFrame:
    """critical (CRITICAL or URGENT), warning (WARNING) or neutral, from the status text."""
    up = F.upper(F.col("status"))
    triage = (F.when(is_critical_status(F.col("status")), F.lit("critical"))
              .when(F.coalesce(up.contains("WARNING"), F.lit(False)), F.lit("warning"))
              .otherwise(F.lit("neutral")))
    return board.select("patient_id", "status", triage.alias("triage"))
