"""Queue-level checks: consuming one channel, copy reconciliation, delivery delays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carewatch.functions import json as J
from carewatch.functions import severity as S
from carewatch.functions.time import ISO_DATE_TIME, parse_iso, seconds_between

OBJECT_TEXT = r"^\s*\{"


def channel_feed(messages: DataFrame, channel: str = S.URGENT_CHANNEL) -> DataFrame:
    """Deliveries of one channel (exact name), redeliveries and blank payloads included."""
    return messages.where(F.col("channel") == channel).select("message_seq", "channel", "payload", "published_at")


def channel_reconciliation(messages: DataFrame, archive_channel: str = S.ARCHIVE_CHANNEL) -> DataFrame:
    """Alert ids whose nurse-queue and archive-queue copy counts differ.

    Copies are distinct delivery positions, so a redelivery counts once.
    """
    doc = J.parse(F.col("payload"))
    with_id = messages.select("message_seq", "channel", "published_at", doc.alias("_doc"))
    alert_id_raw = J.raw(F.col("_doc"), "alert_id")
    alert_id = F.when(J.is_string(alert_id_raw), F.variant_get(F.col("_doc"), "$.alert_id", "string"))
    keyed = (with_id.select("message_seq", "published_at", (F.col("channel") == archive_channel).alias("archive"),
                            alert_id.alias("alert_id"))
             .where(F.col("alert_id").isNotNull() & ~F.col("alert_id").rlike(r"^\s*$")))
    copies = (keyed.groupBy("alert_id", "archive", "message_seq").agg(F.min("published_at").alias("published_at")))
    per_id = copies.groupBy("alert_id").agg(
        F.count_if(~F.col("archive")).alias("nurse_copies"),
        F.count_if(F.col("archive")).alias("archive_copies"),
        F.min("published_at").alias("first_published"))
    return per_id.where(F.col("nurse_copies") != F.col("archive_copies"))


def delivery_delays(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Seconds from detection to publication per channel: count, p50, p99, max.

    Only payloads whose ``detected_at`` is ISO-8601 text with a zone count.
    Quantiles are approximate (bounded sketch per channel, merged map-side).
    """
    doc = J.parse(F.col("payload"))
    with_doc = messages.where(F.col("payload").rlike(OBJECT_TEXT)).select("channel", "published_at", doc.alias("_doc"))
    detected_raw = J.raw(F.col("_doc"), "detected_at")
    detected_text = F.when(J.is_string(detected_raw), F.variant_get(F.col("_doc"), "$.detected_at", "string"))
    zoned = detected_text.rlike(ISO_DATE_TIME) & (F.regexp_extract(detected_text, ISO_DATE_TIME, 4) != "")
    delays = (with_doc.select("channel", "published_at",
                              F.when(zoned, parse_iso(detected_text)).alias("detected_at"))
              .where(F.col("detected_at").isNotNull())
              .select("channel", seconds_between(F.col("published_at"), F.col("detected_at")).alias("delay")))
    return (delays.groupBy("channel")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.percentile_approx("delay", [0.5, 0.99], accuracy).alias("q"),
                 F.max("delay").alias("max_delay"))
            .select("channel", "messages", F.col("q")[0].alias("p50_delay"), F.col("q")[1].alias("p99_delay"),
                    "max_delay"))
