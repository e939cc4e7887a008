"""Nurse status, pins and the status board."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carewatch import session
from carewatch.operators import board as B
from carewatch.operators import pins as P
from carewatch.operators import status as ST
from carewatch.plans import inputs
from carewatch.schemas import STATUS_COLUMNS
from carewatch.sinks import tables as sinks


def nurse_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.station_feed(inputs.alert_messages(spark, data_dir))


def nurse_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.status_changes(nurse_feed(spark, data_dir))


def current_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.latest_status(ST.status_changes(nurse_feed(spark, data_dir)))


def run_status(messages: DataFrame, status_path: str, version: int | None = None) -> DataFrame:
    """Status job: nurse-queue deliveries applied to the status table."""
    return sinks.apply_status_changes(ST.status_changes(ST.station_feed(messages)), status_path, version)


def status_after_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status table after applying all changes."""
    path = f"{session.job_folder(spark, 'status')}/status"
    return run_status(inputs.alert_messages(spark, data_dir), path).select(*STATUS_COLUMNS)


def status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{session.job_folder(spark, 'status')}/status"
    run_status(inputs.alert_messages(spark, data_dir), path)
    return sinks.read_status(spark, path).select(*STATUS_COLUMNS)


def registry_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.registry(spark, data_dir)


def status_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.status_rows(spark, data_dir)


def pinned_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.pins(spark, data_dir)


def pinned_by_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.pinned_patients(inputs.pin_commands(spark, data_dir))


def pin_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pin requests to the stored set, write the new set."""
    path = f"{session.job_folder(spark, 'pins')}/pin_set"
    new_set = P.apply_pin_commands(inputs.pin_members(spark, data_dir), inputs.pin_commands(spark, data_dir))
    return sinks.write_pin_set(new_set, path)


def board_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Registry, status rows and pinned ids of a dataset folder, typed for the board."""
    return inputs.registry(spark, data_dir), inputs.status_rows(spark, data_dir), inputs.pins(spark, data_dir)


def alerting_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    registry, status, pins = board_inputs(spark, data_dir)
    return B.enrich_status(status, registry, pins)


def monitored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    registry, status, pins = board_inputs(spark, data_dir)
    return B.monitored_patients(registry, status, pins)


def pinned_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    registry, status, pins = board_inputs(spark, data_dir)
    return B.flag_pinned(registry, status, pins)


def pinned_only_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    registry, status, pins = board_inputs(spark, data_dir)
    return B.pinned_only(pins, registry, status)


def board(spark: SparkSession, data_dir: str) -> DataFrame:
    registry, status, pins = board_inputs(spark, data_dir)
    return B.status_board(registry, status, pins)


def ordered_board(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.order_board(board(spark, data_dir))


def sections(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.board_sections(ordered_board(spark, data_dir)).select("patient_id", "section", "position", "pinned",
                                                                   "status")


def summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.board_summary(board(spark, data_dir))


def triage(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.triage_class(board(spark, data_dir))


def board_view(registry: DataFrame, status: DataFrame, pins: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The board read: ordered rows with section and position, and the headline counts."""
    whole = B.status_board(registry, status, pins)
    return B.board_sections(B.order_board(whole)), B.board_summary(whole)


def deliver_board(registry: DataFrame, status: DataFrame, pins: DataFrame, path: str) -> None:
    """Write the board's rows to ``<path>/rows`` and its headline counts to ``<path>/counts``."""
    with session.intermediates(registry.sparkSession):
        rows, _ = board_view(registry, status, pins)
        rows.write.parquet(f"{path}/rows")
    # Counted from the rows just written, so both outputs always agree.
    B.board_summary(registry.sparkSession.read.parquet(f"{path}/rows")).write.parquet(f"{path}/counts")


def board_from_status_table(registry: DataFrame, status_path: str, pins: DataFrame, path: str) -> DataFrame:
    """Deliver the board of the statuses that the status job maintains; returns the rows."""
    spark = registry.sparkSession
    deliver_board(registry, ST.patient_status(sinks.read_status(spark, status_path)), pins, path)
    return spark.read.parquet(f"{path}/rows")


def board_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver the whole board with its counts; returns the rows."""
    path = session.job_folder(spark, "board")
    deliver_board(*board_inputs(spark, data_dir), path)
    return spark.read.parquet(f"{path}/rows")


# Equivalent SQL (DuckDB dialect), used as a test oracle, for the board queries, over the source tables.
_BOARD_INPUTS_SQL = """
registry AS (
  SELECT CAST(patient_id AS INTEGER) AS patient_id, patient_name, home_zone, dementia_flag,
         CAST(baseline_heart_rate AS INTEGER) AS baseline_heart_rate,
         CAST(baseline_oxygen_level AS INTEGER) AS baseline_oxygen_level
  FROM patient_registry WHERE patient_id BETWEEN -2147483648 AND 2147483647),
keyed AS (
  SELECT TRY_CAST(regexp_extract(store_key, '^patient_([0-9]+)_status$', 1) AS INTEGER) AS patient_id, store_key,
         status, last_rule, last_message, location_zone, updated_at
  FROM status_entries WHERE regexp_matches(store_key, '^patient_[0-9]+_status$')),
status AS (
  SELECT patient_id, status, last_rule, last_message, location_zone, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY store_key) AS rn
    FROM keyed WHERE patient_id IS NOT NULL) WHERE rn = 1),
pins AS (
  SELECT DISTINCT TRY_CAST(member AS INTEGER) AS patient_id FROM pin_members
  WHERE regexp_matches(member, '^[+-]?[0-9]+$') AND TRY_CAST(member AS INTEGER) IS NOT NULL)"""

_BOARD_PARTS_SQL = _BOARD_INPUTS_SQL + """,
enriched AS (
  SELECT s.patient_id,
         CASE WHEN r.patient_id IS NOT NULL THEN r.patient_name ELSE 'Patient ' || s.patient_id END AS patient_name,
         coalesce(s.status, 'UNKNOWN') AS status, coalesce(s.last_rule, 'UNKNOWN_RULE') AS last_rule,
         coalesce(s.last_message, 'No message') AS last_message, coalesce(s.location_zone, 'Unknown') AS location_zone,
         CASE WHEN r.patient_id IS NOT NULL THEN r.home_zone ELSE 'Unknown' END AS home_zone,
         CASE WHEN r.patient_id IS NOT NULL THEN r.dementia_flag ELSE false END AS dementia_flag,
         CASE WHEN r.patient_id IS NOT NULL THEN r.baseline_heart_rate ELSE 70 END AS baseline_heart_rate,
         CASE WHEN r.patient_id IS NOT NULL THEN r.baseline_oxygen_level ELSE 96 END AS baseline_oxygen_level,
         coalesce(s.updated_at, 'Unknown') AS updated_at, p.patient_id IS NOT NULL AS pinned, true AS active_alert
  FROM status s LEFT JOIN registry r ON r.patient_id = s.patient_id LEFT JOIN pins p ON p.patient_id = s.patient_id),
monitored AS (
  SELECT r.patient_id, r.patient_name, 'NORMAL' AS status, 'NO_ACTIVE_ALERT' AS last_rule,
         'Monitored patient, no active alerts' AS last_message, r.home_zone AS location_zone, r.home_zone,
         r.dementia_flag, r.baseline_heart_rate, r.baseline_oxygen_level, 'N/A' AS updated_at,
         p.patient_id IS NOT NULL AS pinned, false AS active_alert
  FROM registry r LEFT JOIN pins p ON p.patient_id = r.patient_id
  WHERE r.patient_id NOT IN (SELECT patient_id FROM status)),
pinned_alone AS (
  SELECT p.patient_id, 'Patient ' || p.patient_id AS patient_name, 'NORMAL' AS status, 'NO_ACTIVE_ALERT' AS last_rule,
         'Monitored patient, no active alerts' AS last_message, 'Unknown' AS location_zone, 'Unknown' AS home_zone,
         false AS dementia_flag, 70 AS baseline_heart_rate, 96 AS baseline_oxygen_level, 'N/A' AS updated_at,
         true AS pinned, false AS active_alert
  FROM pins p WHERE p.patient_id NOT IN (SELECT patient_id FROM registry)
    AND p.patient_id NOT IN (SELECT patient_id FROM status)),
board AS (SELECT * FROM enriched UNION ALL SELECT * FROM monitored UNION ALL SELECT * FROM pinned_alone),
ordered AS (
  SELECT *, CAST(row_number() OVER (ORDER BY pinned DESC,
           (upper(status) LIKE '%CRITICAL%' OR upper(status) LIKE '%URGENT%') DESC, patient_id) AS INTEGER) AS rank
  FROM board),
sectioned AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY section ORDER BY rank) AS INTEGER) AS position FROM (
    SELECT *, CASE WHEN upper(status) LIKE '%CRITICAL%' OR upper(status) LIKE '%URGENT%' THEN 'critical'
                   ELSE 'normal' END AS section FROM ordered))"""

REGISTRY_DIMENSION_SQL = "WITH" + _BOARD_INPUTS_SQL + "\nSELECT * FROM registry"
STATUS_SCAN_SQL = "WITH" + _BOARD_INPUTS_SQL + "\nSELECT * FROM status"
PINNED_MEMBERS_SQL = "WITH" + _BOARD_INPUTS_SQL + "\nSELECT * FROM pins"
ALERTING_ROWS_SQL = "WITH" + _BOARD_PARTS_SQL + "\nSELECT * FROM enriched"
MONITORED_ROWS_SQL = "WITH" + _BOARD_PARTS_SQL + "\nSELECT * FROM monitored"
PINNED_ONLY_ROWS_SQL = "WITH" + _BOARD_PARTS_SQL + "\nSELECT * FROM pinned_alone"
PINNED_FLAGS_SQL = "WITH" + _BOARD_PARTS_SQL + """
SELECT i.patient_id, p.patient_id IS NOT NULL AS pinned
FROM (SELECT patient_id FROM registry UNION SELECT patient_id FROM status) i
LEFT JOIN pins p ON p.patient_id = i.patient_id"""
BOARD_SQL = "WITH" + _BOARD_PARTS_SQL + "\nSELECT * FROM board"
ORDERED_BOARD_SQL = "WITH" + _BOARD_PARTS_SQL + "\nSELECT * FROM ordered"
SECTIONS_SQL = "WITH" + _BOARD_PARTS_SQL + "\nSELECT patient_id, section, position, pinned, status FROM sectioned"
BOARD_JOB_SQL = "WITH" + _BOARD_PARTS_SQL + "\nSELECT * FROM sectioned"
SUMMARY_SQL = "WITH" + _BOARD_PARTS_SQL + """
SELECT count(*) AS total, count_if(pinned) AS pinned,
       count_if(upper(status) LIKE '%CRITICAL%' OR upper(status) LIKE '%URGENT%') AS critical,
       count(*) - count_if(upper(status) LIKE '%CRITICAL%' OR upper(status) LIKE '%URGENT%') AS normal
FROM board"""
TRIAGE_SQL = "WITH" + _BOARD_PARTS_SQL + """
SELECT patient_id, status,
       CASE WHEN upper(status) LIKE '%CRITICAL%' OR upper(status) LIKE '%URGENT%' THEN 'critical'
            WHEN upper(status) LIKE '%WARNING%' THEN 'warning' ELSE 'neutral' END AS triage
FROM board"""
PINNED_BY_REQUESTS_SQL = """
SELECT patient_id FROM (
  SELECT patient_id, arg_max(action, cmd_seq) AS last_action FROM pin_commands GROUP BY patient_id)
WHERE last_action = 'PIN'"""
PIN_SET_SQL = """
WITH last AS (
  SELECT CAST(patient_id AS VARCHAR) AS member, arg_max(action, cmd_seq) AS last_action
  FROM pin_commands GROUP BY 1)
SELECT member FROM pin_members WHERE member NOT IN (SELECT member FROM last)
UNION
SELECT member FROM last WHERE last_action = 'PIN'"""


def live_status_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordered board driven end to end by the queues and pin requests.

    Status rows come from the nurse-queue deliveries (latest status per
    patient, tombstones applied) instead of a stored key-value scan, and the
    pin set from the pin request log. Keys that name the same 32-bit id, such
    as 7 and 007, are one patient; other keys are left out.
    """
    changes = nurse_status_changes(spark, data_dir).withColumn(
        "patient_key", F.when(F.col("patient_key").rlike(r"^[0-9]+\z"), F.col("patient_key").try_cast("int").cast("string")))
    status = ST.patient_status(ST.latest_status(changes.where(F.col("patient_key").isNotNull())))
    pins = (P.pinned_patients(inputs.pin_commands(spark, data_dir))
            .select(F.col("patient_id").try_cast("int").alias("patient_id")).where(F.col("patient_id").isNotNull()))
    return B.order_board(B.status_board(inputs.registry(spark, data_dir), status, pins))
