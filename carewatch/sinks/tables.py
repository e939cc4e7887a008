"""The job outputs: channel messages, readings and quarantine, alert archive,
status table and pin set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carewatch.operators.alerts import delivery_position
from carewatch.operators.archive import as_stored, dedup_archive, new_archive_rows
from carewatch.operators.status import CHANGE_COLUMNS, DETECTION_ORDER, status_versions, visible_status
from carewatch.schemas import ALERT_MESSAGES, ARCHIVE, ARCHIVE_COLUMNS, ROUTED_COLUMNS
from carewatch.session import materialize
from carewatch.sinks import storage


def write_channels(routed: DataFrame, path: str, write_id: str, probe_history: bool = True) -> DataFrame:
    """Publish routed alerts, one folder per channel (``channel=<name>``).

    Messages are keyed by (channel, alert_id); a message already published
    is not written again. Each gets its delivery position and time, so that the
    archive and status jobs can read the folders as queues. Returns the messages
    this write added.
    """
    messages = routed.select(*ROUTED_COLUMNS, "alert_id", delivery_position().alias("message_seq"),
                             F.current_timestamp().alias("published_at"))
    return storage.append_unseen(messages, path, ["channel", "alert_id"], write_id, partition_by=["channel"],
                                 probe_history=probe_history)


CHANNEL_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("rule", T.StringType()), T.StructField("kind", T.StringType()),
    T.StructField("priority", T.StringType()), T.StructField("payload", T.StringType()),
    T.StructField("alert_id", T.StringType()), T.StructField("message_seq", T.LongType()),
    T.StructField("published_at", T.TimestampType()), T.StructField("channel", T.StringType()),
])


def read_channels(spark: SparkSession, path: str) -> DataFrame:
    return storage.read_table(spark, path, CHANNEL_SCHEMA).select(*ROUTED_COLUMNS)


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """The published messages as queue deliveries, the input of the archive and status jobs."""
    return storage.read_table(spark, path, CHANNEL_SCHEMA).select(*ALERT_MESSAGES.fieldNames())


def write_keyed(df: DataFrame, path: str, key: str, write_id: str, probe_history: bool = True) -> DataFrame:
    """Insert-only write of rows unique on ``key`` (readings, quarantine)."""
    return storage.append_unseen(df, path, [key], write_id, probe_history=probe_history)


# The archive is hash-bucketed on alert_id (a partition column), so an insert
# probes only the buckets its batch touches instead of the whole history.
ARCHIVE_BUCKETS = 64
ID_BUCKET = "id_bucket"
ARCHIVE_STORED = T.StructType(ARCHIVE.fields + [T.StructField(ID_BUCKET, T.IntegerType())])


def id_bucket(alert_id: F.Column, buckets: int = ARCHIVE_BUCKETS) -> F.Column:
    return F.pmod(F.xxhash64(alert_id), F.lit(buckets)).cast("int")


def _write_archive_rows(rows: DataFrame, path: str, write_id: str) -> None:
    # Dealt out by bucket, so that each bucket gets one file and not one from every task.
    (rows.select(*ARCHIVE_COLUMNS, id_bucket(F.col("alert_id")).alias(ID_BUCKET), F.lit(write_id).alias(storage.WRITE_ID))
     .repartition(ID_BUCKET).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(ID_BUCKET, storage.WRITE_ID).parquet(path))


def ensure_archive(spark: SparkSession, path: str, initial: DataFrame | None = None) -> None:
    """Create the archive table if missing, from ``initial`` rows when given."""
    if storage.subfolder_values(spark, path, ID_BUCKET):
        return
    if initial is None:
        storage.make_folder(spark, path)
        return
    rows = initial.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ARCHIVE.fields])
    _write_archive_rows(rows, path, "base")


def read_archive(spark: SparkSession, path: str, exclude_write_id: str | None = None) -> DataFrame:
    """Stored archive rows (optionally without the rows of one write)."""
    table = storage.read_table(spark, path, ARCHIVE_STORED)
    if exclude_write_id is not None:
        table = table.where(F.col(storage.WRITE_ID) != F.lit(exclude_write_id))
    return table.select(*ARCHIVE_COLUMNS)


def insert_archive(records: DataFrame, path: str, write_id: str, write_batch_once: bool = True,
                   earlier: DataFrame | None = None) -> DataFrame:
    """Insert archive records whose ``alert_id`` is not stored; first delivery wins.

    Only the id buckets present in the batch are read (partition pruning);
    the bucket list is at most ``ARCHIVE_BUCKETS`` values. Returns the rows
    added. Stored rows are never changed, and a retry of the same write id
    replaces its own rows. The deduplicated batch is used twice; by default it
    is written once to the checkpoint folder, while a streaming micro-batch
    that is already persisted passes ``write_batch_once=False``. Alerts archived
    in another table, ``earlier``, count as stored; that table stays as it is.
    """
    spark = records.sparkSession
    first = dedup_archive(records).withColumn(ID_BUCKET, id_bucket(F.col("alert_id")))
    if write_batch_once:
        first = materialize(first, "archive_batch")
    buckets = [r[0] for r in first.select(ID_BUCKET).distinct().collect()]
    stored = (storage.read_table(spark, path, ARCHIVE_STORED)
              .where(F.col(ID_BUCKET).isin(buckets) & (F.col(storage.WRITE_ID) != F.lit(write_id))).select("alert_id"))
    if earlier is not None:
        stored = stored.unionByName(earlier.select("alert_id"))
    _write_archive_rows(as_stored(new_archive_rows(first, stored)), path, write_id)
    return storage.read_write(spark, path, ARCHIVE_STORED, write_id, partitions=1).select(*ARCHIVE_COLUMNS)


# Status table layout: full snapshots ``full=<n>`` and per-write deltas
# ``delta=<n>``, each holding the latest change per patient (tombstones kept).
# A write costs the size of its batch; every COMPACT_EVERY-th write folds the
# deltas into a new snapshot so reads stay bounded.
FULL, DELTA = "full", "delta"
STORED_CHANGE_COLUMNS = [*CHANGE_COLUMNS, DETECTION_ORDER]
COMPACT_EVERY = 10


def _versions(spark: SparkSession, path: str, family: str) -> list[int]:
    return storage.finished_versions(spark, path, family)


def _status_parts(spark: SparkSession, path: str, upto: int) -> tuple[int | None, list[DataFrame]]:
    """The newest snapshot at or below ``upto`` and the deltas after it, as DataFrames."""
    fulls = [v for v in _versions(spark, path, FULL) if v <= upto]
    base = fulls[-1] if fulls else None
    deltas = [v for v in _versions(spark, path, DELTA) if (base is None or v > base) and v <= upto]
    parts = ([spark.read.parquet(f"{path}/{FULL}={base}")] if base is not None else [])
    parts += [spark.read.parquet(f"{path}/{DELTA}={v}") for v in deltas]
    return base, [p.select(*STORED_CHANGE_COLUMNS) for p in parts]


def _reduce(parts: list[DataFrame]) -> DataFrame:
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.unionByName(part)
    return status_versions(merged)


def apply_status_changes(changes: DataFrame, path: str, version: int | None = None) -> DataFrame:
    """Apply a batch of status changes; returns the visible status after it.

    ``version`` defaults to one past the newest stored write; a stream passes
    its batch id so that a retried batch rewrites the same version. Changes
    older (by ``message_seq``) than the stored change of a patient lose, so a
    replayed batch or a late delivery cannot revive a cleared status.
    """
    spark = changes.sparkSession
    existing = _versions(spark, path, FULL) + _versions(spark, path, DELTA)
    if version is None:
        version = max(existing) + 1 if existing else 0
    base, parts = _status_parts(spark, path, version - 1)
    if DETECTION_ORDER not in changes.columns:
        changes = changes.withColumn(DETECTION_ORDER, F.lit(None).cast("long"))
    batch = status_versions(changes.select(*STORED_CHANGE_COLUMNS))
    if base is None or version - base >= COMPACT_EVERY:
        target = f"{path}/{FULL}={version}"
        rows = _reduce(parts + [batch]) if parts else batch
    else:
        target = f"{path}/{DELTA}={version}"
        rows = batch
    rows.select(*STORED_CHANGE_COLUMNS).write.mode("overwrite").parquet(target)
    return read_status(spark, path, upto=version)


def read_status(spark: SparkSession, path: str, upto: int | None = None) -> DataFrame:
    """Visible status rows: the newest snapshot merged with the deltas after it."""
    if upto is None:
        existing = _versions(spark, path, FULL) + _versions(spark, path, DELTA)
        if not existing:
            return visible_status(spark.createDataFrame([], STATUS_CHANGE_SCHEMA))
        upto = max(existing)
    _, parts = _status_parts(spark, path, upto)
    return visible_status(_reduce(parts))


STATUS_CHANGE_SCHEMA = T.StructType(
    [T.StructField("message_seq", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in CHANGE_COLUMNS if c != "message_seq"])


def write_pin_set(members: DataFrame, path: str) -> DataFrame:
    """Write the pin set as a new snapshot version; returns it."""
    spark = members.sparkSession
    newest = storage.latest_version(spark, path)
    return storage.write_version(members.select("member"), path, 0 if newest is None else newest + 1)
