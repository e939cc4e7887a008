"""Insert-only Parquet tables and snapshot folders on any Hadoop file system.

An insert-only table is a folder of writes, ``<table>/write_id=<id>/``. A
write adds only rows whose key is not stored yet, and a retried write with
the same id replaces its own folder, so a retry neither loses nor repeats
rows. Snapshot tables keep one complete version per folder,
``<table>/version=<n>/``; readers take the newest version and a writer never
overwrites the folder it reads.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WRITE_ID = "write_id"
VERSION = "version"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def make_folder(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def subfolder_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values ``v`` of the ``<column>=v`` folders directly under ``path``."""
    if not path_exists(spark, path):
        return []
    fs, p = _fs(spark, path)
    pattern = re.compile(rf"^{re.escape(column)}=(.+)$")
    values = []
    for status in fs.listStatus(p):
        match = pattern.match(status.getPath().getName())
        if status.isDirectory() and match:
            values.append(match.group(1))
    return values


def finished_versions(spark: SparkSession, path: str, column: str) -> list[int]:
    """Numbers of the ``<column>=<n>`` folders whose write has finished, ascending."""
    fs, _ = _fs(spark, path)
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return sorted(int(v) for v in subfolder_values(spark, path, column)
                  if v.isdigit() and fs.exists(done(f"{path.rstrip('/')}/{column}={v}/_SUCCESS")))


def new_write_id() -> str:
    return "w" + uuid.uuid4().hex


def batch_write_id(batch_id: int) -> str:
    return f"b{batch_id:012d}"


def with_write_id(schema: T.StructType) -> T.StructType:
    fields = [f for f in schema.fields if f.name != WRITE_ID]
    return T.StructType(fields + [T.StructField(WRITE_ID, T.StringType())])


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows of an insert-only table (empty when nothing was written yet)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], with_write_id(schema))
    return spark.read.schema(with_write_id(schema)).parquet(path)


def read_insert_only(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return read_table(spark, path, schema).drop(WRITE_ID)


def read_write(spark: SparkSession, path: str, schema: T.StructType, write_id: str, partitions: int = 0) -> DataFrame:
    """Rows of one write, below ``partitions`` levels of partition folders.

    Lists only the folders of that write, however many others the table has.
    """
    folders = f"{path.rstrip('/')}{'/*' * partitions}/{WRITE_ID}={write_id}"
    fs, pattern = _fs(spark, folders)
    if not fs.globStatus(pattern):
        return spark.createDataFrame([], schema)
    return spark.read.schema(with_write_id(schema)).option("basePath", path).parquet(folders).select(*schema.fieldNames())


def append_unseen(df: DataFrame, path: str, keys: list[str], write_id: str,
                  partition_by: list[str] | None = None, probe_history: bool = True) -> DataFrame:
    """Append the rows of ``df`` whose ``keys`` are not stored yet; return them.

    Stored keys are probed only for the keys present in ``df`` (a semi-join),
    so the stored history is scanned but not shuffled for small writes.
    Rows of ``df`` must already be unique on ``keys``. A writer whose batches
    are disjoint by construction (a stream, where a retry reuses its write id
    and replaces its own rows) can skip the probe with ``probe_history``.
    """
    spark = df.sparkSession
    schema = df.schema
    if probe_history and path_exists(spark, path):
        stored = read_table(spark, path, schema).where(F.col(WRITE_ID) != F.lit(write_id)).select(*keys)
        seen = stored.join(df.select(*keys).distinct(), keys, "left_semi")
        df = df.join(seen, keys, "left_anti")
    (df.withColumn(WRITE_ID, F.lit(write_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*(partition_by or []), WRITE_ID).parquet(path))
    return read_write(spark, path, schema, write_id, len(partition_by or []))


def latest_version(spark: SparkSession, path: str) -> int | None:
    versions = finished_versions(spark, path, VERSION)
    return max(versions) if versions else None


def write_version(df: DataFrame, path: str, version: int) -> DataFrame:
    """Write a complete snapshot as ``version`` (replacing a failed attempt of it)."""
    target = f"{path.rstrip('/')}/{VERSION}={version}"
    df.write.mode("overwrite").parquet(target)
    return df.sparkSession.read.parquet(target)
