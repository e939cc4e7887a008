import pytest

from carewatch.plans import archive, board, telemetry
from sql_compare import same_rows

CASES = [
    (telemetry.raw_log, telemetry.RAW_LOG_SQL),
    (telemetry.producer_retries, telemetry.PRODUCER_RETRIES_SQL),
    (archive.urgent_channel_feed, archive.URGENT_FEED_SQL),
    (archive.archive_table_scan, archive.ARCHIVE_SCAN_SQL),
    (archive.daily_counts, archive.DAILY_COUNTS_SQL),
    (archive.patient_history, archive.PATIENT_HISTORY_SQL),
    (board.registry_dimension, board.REGISTRY_DIMENSION_SQL),
    (board.status_scan, board.STATUS_SCAN_SQL),
    (board.pinned_members, board.PINNED_MEMBERS_SQL),
    (board.pinned_by_requests, board.PINNED_BY_REQUESTS_SQL),
    (board.pin_job, board.PIN_SET_SQL),
    (board.alerting_rows, board.ALERTING_ROWS_SQL),
    (board.monitored_rows, board.MONITORED_ROWS_SQL),
    (board.pinned_flags, board.PINNED_FLAGS_SQL),
    (board.pinned_only_rows, board.PINNED_ONLY_ROWS_SQL),
    (board.board, board.BOARD_SQL),
    (board.ordered_board, board.ORDERED_BOARD_SQL),
    (board.sections, board.SECTIONS_SQL),
    (board.summary, board.SUMMARY_SQL),
    (board.board_job, board.BOARD_JOB_SQL),
    (board.triage, board.TRIAGE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_equivalent_sql(spark, data_root, folder, query, sql):
    path = f"{data_root}/{folder}"
    ok, detail = same_rows(query(spark, path), path, sql)
    assert ok, detail
