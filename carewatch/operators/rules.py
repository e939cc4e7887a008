"""Per-reading incident rules and the stateless threshold alerts.

Each rule is a pair of column expressions (condition, severity) evaluated on
one reading, so batch windows and the streaming state function share them.
Text comparisons ignore letter case only: zones and movements are not
trimmed, so ``" Exit Gate"`` does not match the geofence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carewatch.functions import severity as S

OXYGEN_LOW = 90
OXYGEN_SEVERE = 85
GEOFENCE_ZONE = "Exit Gate"


def recovered(movement: Column | None = None) -> Column:
    movement = F.col("movement_status") if movement is None else movement
    return F.coalesce(F.lower(movement) == "recovered", F.lit(False))


def oxygen_condition(low: int = OXYGEN_LOW) -> Column:
    return F.coalesce(F.col("oxygen_level") < F.lit(low), F.lit(False))


def oxygen_severity(low: int = OXYGEN_LOW, severe: int = OXYGEN_SEVERE) -> Column:
    return (F.when(F.col("oxygen_level") < F.lit(severe), F.lit("SEVERE_CRITICAL"))
            .when(oxygen_condition(low), F.lit("CRITICAL")))


def geofence_condition(zone: str = GEOFENCE_ZONE) -> Column:
    return F.coalesce(F.lower(F.col("location_zone")) == F.lit(zone.lower()), F.lit(False))


def geofence_severity(zone: str = GEOFENCE_ZONE) -> Column:
    return (F.when(geofence_condition(zone) & F.col("dementia_flag"), F.lit("HIGH_RISK"))
            .when(geofence_condition(zone), F.lit("ELEVATED_RISK")))


def fall_condition() -> Column:
    return F.coalesce(F.lower(F.col("movement_status")) == "fall detected", F.lit(False))


def fall_severity() -> Column:
    return F.when(fall_condition(), F.lit("CRITICAL"))


def oxygen_message() -> Column:
    return F.format_string("Oxygen alert: patient %d in %s has SpO2=%d%%",
                           F.col("patient_id"), F.col("location_zone"), F.col("oxygen_level"))


def geofence_message(zone: str = GEOFENCE_ZONE) -> Column:
    return F.format_string(f"Geofence breach: patient %d entered {zone} (dementia=%s)",
                           F.col("patient_id"), F.col("dementia_flag").cast("string"))


def fall_message() -> Column:
    return F.format_string("Fall detected for patient %d in %s", F.col("patient_id"), F.col("location_zone"))


def oxygen_rule(readings: DataFrame, low: int = OXYGEN_LOW, severe: int = OXYGEN_SEVERE) -> DataFrame:
    """Low-oxygen test per reading: active below ``low``, severe below ``severe``."""
    return readings.select("seq", "patient_id", oxygen_condition(low).alias("active"),
                           oxygen_severity(low, severe).alias("severity"))


def geofence_rule(readings: DataFrame, zone: str = GEOFENCE_ZONE) -> DataFrame:
    """Exit-gate test per reading; HIGH_RISK when the reading flags dementia."""
    return readings.select("seq", "patient_id", geofence_condition(zone).alias("active"),
                           geofence_severity(zone).alias("severity"))


def fall_rule(readings: DataFrame) -> DataFrame:
    """Fall test per reading; always CRITICAL when active."""
    return readings.select("seq", "patient_id", fall_condition().alias("active"),
                           fall_severity().alias("severity"))


def recovery_rule(readings: DataFrame, low: int = OXYGEN_LOW, zone: str = GEOFENCE_ZONE) -> DataFrame:
    """Recovery flag per reading and the three rule flags after its override."""
    rec = recovered()
    return readings.select("seq", "patient_id", rec.alias("recovered"),
                           (oxygen_condition(low) & ~rec).alias("oxygen_active"),
                           (geofence_condition(zone) & ~rec).alias("geofence_active"),
                           (fall_condition() & ~rec).alias("fall_active"))


def threshold_alerts(readings: DataFrame, low: int = OXYGEN_LOW, zone: str = GEOFENCE_ZONE) -> DataFrame:
    """Stateless alerting: one URGENT alert per reading and matching condition.

    Oxygen (CRITICAL), geofence (HIGH_RISK with dementia, else ELEVATED_RISK),
    fall (CRITICAL) and recovery (NORMAL). Recovery does not suppress the
    others, so one reading can give up to four alerts. This is the simple
    alerting mode without incident tracking; the incident lifecycle is the
    default pipeline.
    """
    candidates = F.array(
        F.struct(oxygen_condition(low).alias("hit"), F.lit(S.OXYGEN).alias("rule"),
                 F.lit("CRITICAL").alias("severity"),
                 F.format_string("Critical oxygen event for patient %d in %s: SpO2=%d%%",
                                 F.col("patient_id"), F.col("location_zone"), F.col("oxygen_level")).alias("message")),
        F.struct(geofence_condition(zone).alias("hit"), F.lit(S.GEOFENCE).alias("rule"),
                 geofence_severity(zone).alias("severity"), geofence_message(zone).alias("message")),
        F.struct(fall_condition().alias("hit"), F.lit(S.FALL).alias("rule"),
                 F.lit("CRITICAL").alias("severity"), fall_message().alias("message")),
        F.struct(recovered().alias("hit"), F.lit(S.RECOVERED).alias("rule"), F.lit("NORMAL").alias("severity"),
                 F.format_string("Patient %d recovered and returned to baseline telemetry",
                                 F.col("patient_id")).alias("message")),
    )
    return (readings
            .select("seq", "patient_id", "ingest_time",
                    F.explode(F.filter(candidates, lambda c: c["hit"])).alias("a"))
            .select("seq", "patient_id", F.col("a.rule").alias("rule"), F.col("a.severity").alias("severity"),
                    F.lit(S.URGENT).alias("priority"), F.col("ingest_time").alias("detected_at"),
                    F.col("a.message").alias("message")))
