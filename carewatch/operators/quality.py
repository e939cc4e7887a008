"""Data-quality views of the telemetry log: retries, clock disorder, unknown patients."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carewatch.operators.scan import Carry, ordered_scan

BLOCK_SECONDS = 3600


def repeated_readings(raw: DataFrame) -> DataFrame:
    """Raw messages (exact text) that arrived more than once, with their span.

    Most messages are unique, so grouping by the full text would shuffle
    nearly the whole log. Candidates are found first by a 64-bit hash and the
    length of the text (16 bytes per message through the shuffle); only
    messages whose fingerprint repeats are grouped by their exact text.
    """
    messages = raw.where(F.col("value").isNotNull()).withColumns(
        {"_h": F.xxhash64("value"), "_n": F.length("value")})
    repeated = (messages.groupBy("_h", "_n").agg(F.count(F.lit(1)).alias("_c"))
                .where(F.col("_c") >= 2).select("_h", "_n"))
    return (messages.join(repeated, ["_h", "_n"], "left_semi")
            .groupBy("value")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
                 F.min("ingest_time").alias("first_ingest"), F.max("ingest_time").alias("last_ingest"),
                 F.min_by("msg_key", "seq").alias("patient_key"))
            .where(F.col("copies") >= 2))


def out_of_order_readings(clocked: DataFrame, block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """Readings whose device time is behind an earlier-arrived reading of the patient.

    Arrival order is ``(ingest_time, seq)``; the running maximum of earlier
    device times is carried across time blocks, so a busy device is split.
    """
    rows = (clocked.where(F.col("device_time").isNotNull())
            .select("seq", "patient_id", "device_time", "ingest_time",
                    F.unix_micros("ingest_time").alias("t_us"), F.unix_micros("device_time").alias("d_us")))
    block = F.floor(F.col("t_us") / F.lit(block_seconds * 1_000_000))
    scanned = ordered_scan(rows, ["patient_id"], ["t_us", "seq"], block,
                           [Carry("ahead_us", "max_before", F.col("d_us"))])
    return (scanned.where(F.col("d_us") < F.col("ahead_us"))
            .select("seq", "patient_id", "device_time", "ingest_time",
                    ((F.col("ahead_us") - F.col("d_us")) / 1e6).alias("behind_seconds")))


def unregistered_patients(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Patients sending readings without a registry profile, with reading counts."""
    per_patient = readings.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("readings"), F.min("ingest_time").alias("first_ingest"),
        F.max("ingest_time").alias("last_ingest"))
    return per_patient.join(registry.select("patient_id"), "patient_id", "left_anti")
