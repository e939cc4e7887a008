"""Heart-rate trends over tumbling windows, and per-patient vital statistics.

Windows are ``[k*size, (k+1)*size)`` from the epoch on a chosen clock: arrival
time (``ingest_time``) by default, or the device's event time for historical
replays. Each window is one group of a ``groupBy(patient_id, window)`` whose
partial aggregation runs map-side, so a very busy device only adds rows to
its own windows rather than one hot group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carewatch.functions import severity as S
from carewatch.functions.ids import stable_id

WINDOW = "10 seconds"
WARN_LOW, WARN_HIGH = 50, 120
URGENT_LOW, URGENT_HIGH = 45, 130

READING_FIELDS = ("heart_rate", "oxygen_level", "location_zone", "movement_status",
                        "dementia_flag", "telemetry_timestamp")


def heart_rate_windows(readings: DataFrame, size: str = WINDOW, clock: str = "ingest_time") -> DataFrame:
    """Count and unrounded mean heart rate per patient and tumbling window.

    The window's last reading, by ``(clock, seq)``, supplies ``last_seq`` and
    the vitals, zone, movement, dementia flag and device timestamp.
    """
    last = F.max_by(F.struct(F.col("seq").alias("last_seq"), *[F.col(c) for c in READING_FIELDS]),
                    F.struct(F.col(clock), F.col("seq")))
    return (readings
            .groupBy("patient_id", F.window(clock, size).alias("w"))
            .agg(F.count("*").alias("readings"), F.avg("heart_rate").alias("avg_heart_rate"), last.alias("last"))
            .select("patient_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "readings", "avg_heart_rate", "last.last_seq", *[F.col(f"last.{c}") for c in READING_FIELDS]))


def trend_message() -> F.Column:
    return F.format_string("Heart-rate trend alert for patient %d: avg bpm %.1f over 10s window",
                           F.col("patient_id"), F.col("avg_heart_rate"))


def abnormal(windows: DataFrame, warn=(WARN_LOW, WARN_HIGH), urgent=(URGENT_LOW, URGENT_HIGH)) -> DataFrame:
    """Windows whose mean is outside ``warn`` (strict), with their priority."""
    mean = F.col("avg_heart_rate")
    return (windows.where((mean < warn[0]) | (mean > warn[1]))
            .withColumn("priority", F.when((mean < urgent[0]) | (mean > urgent[1]), F.lit(S.URGENT))
                        .otherwise(F.lit(S.WARNING))))


def heart_rate_alerts(windows: DataFrame, warn=(WARN_LOW, WARN_HIGH), urgent=(URGENT_LOW, URGENT_HIGH),
                      keep_reading: bool = False) -> DataFrame:
    """Trend alerts for windows with an abnormal mean heart rate.

    Means below ``warn[0]`` or above ``warn[1]`` alert; below ``urgent[0]`` or
    above ``urgent[1]`` they are URGENT, else WARNING. ``detected_at`` is the
    window end. With ``keep_reading`` the last reading's fields are kept for
    payload encoding.
    """
    out = (abnormal(windows, warn, urgent)
           .withColumn("rule", F.lit(S.TREND))
           .withColumn("severity", F.lit("TREND_ALERT"))
           .withColumn("detected_at", F.col("window_end"))
           .withColumn("message", trend_message()))
    cols = ["patient_id", "window_start", "window_end", "avg_heart_rate", "priority", "rule", "severity",
            "detected_at", "last_seq", "message"]
    if keep_reading:
        cols += ["readings", *READING_FIELDS]
    return out.select(*cols)


def trend_alert_id() -> F.Column:
    return stable_id("trend", F.col("patient_id"), F.col("window_start"))


def heart_rate_alerts_device_time(clocked_readings: DataFrame, size: str = WINDOW) -> DataFrame:
    """Trend alerts replayed on device time (``event_time``) for late-arrival analysis."""
    windows = heart_rate_windows(clocked_readings, size, clock="event_time")
    return (abnormal(windows)
            .withColumn("detected_at", F.col("window_end"))
            .select("patient_id", "window_start", "window_end", "readings", "avg_heart_rate", "priority",
                    "detected_at", "last_seq"))


def vital_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of heart rate and SpO2 per patient.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank
    error ``1/accuracy``) and merges sketches map-side, so a busy device costs
    no more memory than a quiet one. Counts, minima and maxima are exact.
    """
    qs = F.array(F.lit(0.5), F.lit(0.9))
    return (readings.groupBy("patient_id")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.percentile_approx("heart_rate", qs, accuracy).alias("hr_q"),
                 F.min("heart_rate").alias("hr_min"), F.max("heart_rate").alias("hr_max"),
                 F.percentile_approx("oxygen_level", qs, accuracy).alias("ox_q"),
                 F.min("oxygen_level").alias("ox_min"), F.max("oxygen_level").alias("ox_max"))
            .select("patient_id", "readings",
                    F.col("hr_q")[0].alias("hr_median"), F.col("hr_q")[1].alias("hr_p90"), "hr_min", "hr_max",
                    F.col("ox_q")[0].alias("ox_median"), F.col("ox_q")[1].alias("ox_p90"), "ox_min", "ox_max"))


def baseline_drift(quantiles: DataFrame, registry: DataFrame) -> DataFrame:
    """Observed median vitals against each registered patient's baseline."""
    reg = registry.where(F.col("baseline_heart_rate").isNotNull() & F.col("baseline_oxygen_level").isNotNull())
    return (quantiles.join(reg.select("patient_id", "baseline_heart_rate", "baseline_oxygen_level"), "patient_id")
            .select("patient_id", "baseline_heart_rate", "hr_median",
                    (F.col("hr_median") - F.col("baseline_heart_rate")).alias("hr_drift"),
                    "baseline_oxygen_level", "ox_median",
                    (F.col("ox_median") - F.col("baseline_oxygen_level")).alias("ox_drift")))
