"""Continuous jobs: alerting, archiving, status, and raw log capture.

Each ``start_*`` function returns the started ``StreamingQuery``; pass a
trigger (for example ``{"availableNow": True}`` for a catch-up run) and a
checkpoint folder on shared storage. Restarting with the same checkpoint
resumes after the last committed micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carewatch.functions import severity as S
from carewatch.operators import alerts as A
from carewatch.operators import trends as T
from carewatch.operators.archive import archive_records
from carewatch.operators.parse import parse_telemetry
from carewatch.operators.status import station_feed, status_changes
from carewatch.schemas import ROUTED_COLUMNS
from carewatch.sinks import storage
from carewatch.sinks import tables as sinks
from carewatch.streaming import sources
from carewatch.streaming.alerting import alerts_of, patient_findings, rejects_of
from carewatch.streaming.incidents import incident_stream
from carewatch.streaming.trends import abnormal_windows, clocked_messages

# A batch of alerts is stored in no more files than this for each queue, however
# many tasks found them: those who read the queues pay for every file.
FILES_PER_QUEUE = 8


def _writer(df: DataFrame, checkpoint: str, trigger: dict | None, name: str):
    w = df.writeStream.queryName(name).option("checkpointLocation", checkpoint).outputMode("append")
    return w.trigger(**trigger) if trigger else w


def heart_rate_stream(raw: DataFrame | list[DataFrame], keep_reading: bool = False) -> DataFrame:
    """Trend alerts of closed 10-second arrival-time windows, each emitted once.

    ``raw`` is the log, or a list with the stream of each of its partitions, as
    in all jobs on trends (see ``trends.clocked_messages``).
    """
    return T.heart_rate_alerts(abnormal_windows(clocked_messages(raw), F.col("ingest_time")), keep_reading=keep_reading)


def heart_rate_stream_device_time(raw: DataFrame | list[DataFrame], lateness_seconds: int = 120) -> DataFrame:
    """Trend alerts on device time. Readings are dropped if the whole log was over
    ``lateness_seconds`` past their window when they arrived."""
    windows = abnormal_windows(clocked_messages(raw), F.coalesce("device_time", "ingest_time"), lateness_seconds)
    return (T.abnormal(windows).withColumn("detected_at", F.col("window_end"))
            .select("patient_id", "window_start", "window_end", "readings", "avg_heart_rate", "priority",
                    "detected_at", "last_seq"))


def start_alerting(raw: DataFrame | list[DataFrame], channels_path: str, quarantine_path: str, checkpoint: str,
                   trigger: dict | None = None, heartbeat_seconds: int = 60, channels: dict[str, str] | None = None,
                   publisher: Callable[[DataFrame, str], None] | None = None) -> StreamingQuery:
    """Start the alerting job: one query from the raw log to the queues and a quarantine of rejects.

    ``raw`` is the log, or a list with the stream of each of its partitions.
    ``channels`` may name the queues: ``urgent_channel``, ``warning_channel``
    and ``archive_channel``. A ``publisher`` is called with the messages of each
    batch and the batch's id once they are stored, to pass them to a message
    broker. After a failure it may see a batch again, with the same ids.
    """
    def publish(findings: DataFrame, batch_id: int) -> None:
        # Each alert and each rejected message belongs to exactly one micro-batch,
        # and a retried batch replaces its own write, so no history probe is needed.
        write_id = storage.batch_write_id(batch_id)
        findings.persist()
        try:
            routed = A.route_alerts(A.encode_alerts(alerts_of(findings)), **(channels or {}))
            few_files = routed.repartition("channel", F.pmod(F.hash("alert_id"), F.lit(FILES_PER_QUEUE)))
            stored = sinks.write_channels(few_files, channels_path, write_id, probe_history=False)
            if publisher:
                publisher(stored, write_id)
            sinks.write_keyed(rejects_of(findings).coalesce(FILES_PER_QUEUE), quarantine_path, "seq", write_id, probe_history=False)
        finally:
            findings.unpersist()

    return _writer(patient_findings(raw, heartbeat_seconds), checkpoint, trigger, "alerting").foreachBatch(publish).start()


def start_trends(raw: DataFrame | list[DataFrame], output_path: str, checkpoint: str, trigger: dict | None = None,
                 device_time: bool = False) -> StreamingQuery:
    """Trend alerts to a Parquet folder (file sink: exactly-once per batch)."""
    alerts = heart_rate_stream_device_time(raw) if device_time else heart_rate_stream(raw)
    return _writer(alerts, checkpoint, trigger, "trends").format("parquet").option("path", output_path).start()


def start_incidents(raw: DataFrame, output_path: str, checkpoint: str, trigger: dict | None = None,
                    heartbeat_seconds: int = 60) -> StreamingQuery:
    """Incident lifecycle events to a Parquet folder."""
    from carewatch.operators.incidents import EVENT_COLUMNS
    events = incident_stream(parse_telemetry(raw), heartbeat_seconds).select(*EVENT_COLUMNS)
    return _writer(events, checkpoint, trigger, "incidents").format("parquet").option("path", output_path).start()


def start_capture(raw: DataFrame, output_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep every raw message with its source position (file sink)."""
    return (_writer(raw.select("seq", "value", "ingest_time"), checkpoint, trigger, "capture")
            .format("parquet").option("path", output_path).start())


def start_archiving(messages: DataFrame, archive_path: str, checkpoint: str, trigger: dict | None = None,
                    channels: dict[str, str] | None = None) -> StreamingQuery:
    """Archive the archive queue continuously; redeliveries add nothing.

    ``channels`` names the queues as in ``start_alerting``.
    """
    queue = (channels or {}).get("archive_channel", S.ARCHIVE_CHANNEL)

    def archive(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            sinks.insert_archive(archive_records(batch, queue), archive_path, storage.batch_write_id(batch_id),
                                 write_batch_once=False)
        finally:
            batch.unpersist()

    return _writer(messages, checkpoint, trigger, "archiving").foreachBatch(archive).start()


def start_status(messages: DataFrame, status_path: str, checkpoint: str, trigger: dict | None = None,
                 channels: dict[str, str] | None = None, by_detection: bool = False) -> StreamingQuery:
    """Maintain the status table from the nurse queues; one snapshot version per batch.

    ``channels`` names the queues as in ``start_alerting``. Alerts count in delivery
    order or, with ``by_detection``, in the order in which they were detected.
    """
    names = channels or {}
    archive_queue = names.get("archive_channel", S.ARCHIVE_CHANNEL)
    mode = None
    if "warning_channel" in names:
        mode = F.when(F.col("channel") == names["warning_channel"], F.lit("warning")).otherwise(F.lit("urgent"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        changes = status_changes(station_feed(batch, mode, archive_queue), by_detection)
        sinks.apply_status_changes(changes, status_path, version=batch_id + 1)

    return _writer(messages, checkpoint, trigger, "status").foreachBatch(apply).start()


def start_queue_consumers(spark: SparkSession, channels_path: str, archive_path: str, status_path: str, checkpoint: str,
                          trigger: dict | None = None, channels: dict[str, str] | None = None) -> list[StreamingQuery]:
    """Feed the archive and the patient statuses from the queues that ``start_alerting`` writes.

    Start both with the same ``channels_path`` and ``channels`` to run the whole
    chain. Results do not depend on how far the queues run apart.
    """
    sinks.ensure_archive(spark, archive_path)
    return [start_archiving(sources.published_messages(spark, channels_path), archive_path, f"{checkpoint}/archiving", trigger, channels),
            start_status(sources.published_messages(spark, channels_path), status_path, f"{checkpoint}/status", trigger, channels,
                         by_detection=True)]


def read_channels(spark, path: str) -> DataFrame:
    return sinks.read_channels(spark, path).select(*ROUTED_COLUMNS)
