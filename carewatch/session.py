"""Spark session settings the library relies on, and shared storage folders."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

# Settings every carewatch job needs: UTC wall clock for all time columns, and
# JSON parsing that keeps the last value of a repeated key (as device firmware
# that re-sends a field intends).
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Sensible defaults for a cluster; callers may override any of them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings carewatch needs to an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "carewatch",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with carewatch's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **REQUIRED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    On a cluster this is ``spark.checkpoint.dir``, which must name storage all
    executors share; it is an error if it is unset. Only a local session, as in
    tests, then gets a fresh local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="carewatch-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, job_name: str) -> str:
    """A new, empty folder under the checkpoint root for one run of a job."""
    path = f"{checkpoint_root(spark)}/{job_name}/{uuid.uuid4().hex}"
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    return path


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run made with ``job_folder``."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


TEXT_BATCH_ROWS = 1000


@contextmanager
def text_batches(spark: SparkSession) -> Iterator[None]:
    """Pass fewer rows at once to Python in the jobs that run in this block.

    A batch is held by Spark and by the Python worker, for each task of an
    executor, and whole texts make rows large.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, TEXT_BATCH_ROWS)
    try:
        yield
    finally:
        spark.conf.set(key, before)


_intermediates: ContextVar[list[str] | None] = ContextVar("intermediates", default=None)


@contextmanager
def intermediates(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that ``materialize`` writes in this block when the block ends.

    For jobs that store their results elsewhere before they leave the block.
    """
    folders: list[str] = []
    outer = _intermediates.set(folders)
    try:
        yield
    finally:
        _intermediates.reset(outer)
        for path in folders:
            remove_folder(spark, path)


def materialize(df, name: str = "intermediate"):
    """Write ``df`` as a Parquet table in the shared checkpoint folder and
    continue from the written table.

    Used where one intermediate result feeds several branches of a plan, so
    its lineage (JSON parsing above all) is computed once, in one job. The
    lineage is cut: a lost executor re-reads the files instead of recomputing.
    """
    spark = df.sparkSession
    folder = job_folder(spark, "materialized")
    made = _intermediates.get()
    if made is not None:
        made.append(folder)
    path = f"{folder}/{name}"
    df.write.parquet(path)
    return spark.read.parquet(path)
