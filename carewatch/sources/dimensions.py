"""Board inputs: patient registry, key-value status scan and pin set members."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATUS_KEY = r"^patient_([0-9]+)_status\z"
INT_MEMBER = r"^[+-]?[0-9]+\z"
STATUS_FIELDS = ["status", "last_rule", "last_message", "location_zone", "updated_at"]


def load_registry(registry: DataFrame) -> DataFrame:
    """Typed patient dimension: one row per id that fits a 32-bit int; values unchanged."""
    return (registry.select(F.col("patient_id").try_cast("int").alias("patient_id"), "patient_name", "home_zone",
                            "dementia_flag", F.col("baseline_heart_rate").cast("int").alias("baseline_heart_rate"),
                            F.col("baseline_oxygen_level").cast("int").alias("baseline_oxygen_level"))
            .where(F.col("patient_id").isNotNull()))


def status_from_keys(entries: DataFrame) -> DataFrame:
    """Status rows from a key-value store scan.

    Only keys ``patient_<digits>_status`` (lower case, ASCII digits, leading
    zeros allowed, fitting a 32-bit int) are kept. If two keys name one id,
    the one with the smallest key is kept.
    """
    pid = F.when(F.col("store_key").rlike(STATUS_KEY),
                 F.regexp_extract("store_key", STATUS_KEY, 1).try_cast("int"))
    keyed = entries.select(pid.alias("patient_id"), "store_key", *STATUS_FIELDS).where(F.col("patient_id").isNotNull())
    return (keyed.groupBy("patient_id")
            .agg(F.min_by(F.struct(*STATUS_FIELDS), F.col("store_key")).alias("s"))
            .select("patient_id", *[F.col(f"s.{c}").alias(c) for c in STATUS_FIELDS]))


def pins_from_members(members: DataFrame) -> DataFrame:
    """Distinct pinned ids from set members that are signed ASCII integers fitting 32 bits."""
    return (members.where(F.col("member").rlike(INT_MEMBER))
            .select(F.col("member").try_cast("int").alias("patient_id"))
            .where(F.col("patient_id").isNotNull())
            .distinct())
