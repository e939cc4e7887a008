from carewatch.operators import board as B
from carewatch.sources.dimensions import load_registry, pins_from_members, status_from_keys


def _inputs(spark):
    registry = load_registry(spark.createDataFrame(
        [(i, f"Name {i}", f"Room {i}", i == 1, 60 + i, 95) for i in (1, 2, 3, 4)],
        "patient_id long, patient_name string, home_zone string, dementia_flag boolean, "
        "baseline_heart_rate int, baseline_oxygen_level int"))
    status = status_from_keys(spark.createDataFrame(
        [("patient_2_status", "WARNING", "HEART_RATE_TREND_10S", "m", "Garden", "t"),
         ("patient_3_status", "CRITICAL", "FALL_DETECTED", "m", "Room 3", "t"),
         ("patient_9_status", "CRITICAL", None, None, None, None),
         ("patient_unknown_status", "CRITICAL", "x", "m", "z", "t"),
         ("patient_-1_status", "CRITICAL", "x", "m", "z", "t"),
         ("PATIENT_5_STATUS", "CRITICAL", "x", "m", "z", "t")],
        "store_key string, status string, last_rule string, last_message string, location_zone string, "
        "updated_at string"))
    pins = pins_from_members(spark.createDataFrame([("4",), ("42",), ("abc",), ("+4",), ("99999999999",)],
                                                   "member string"))
    return registry, status, pins


def test_board_order_sections_summary(spark):
    registry, status, pins = _inputs(spark)
    board = B.status_board(registry, status, pins)
    ordered = sorted(B.order_board(board).collect(), key=lambda r: r.rank)
    assert [r.patient_id for r in ordered] == [4, 42, 3, 9, 1, 2]
    assert [r.rank for r in ordered] == [1, 2, 3, 4, 5, 6]
    rows = {r.patient_id: r for r in ordered}
    assert rows[9].patient_name == "Patient 9" and rows[42].patient_name == "Patient 42"
    assert rows[9].last_rule == "UNKNOWN_RULE" and rows[9].baseline_oxygen_level == 96
    assert {p for p, r in rows.items() if r.active_alert} == {2, 3, 9}
    assert rows[1].status == "NORMAL" and rows[1].location_zone == "Room 1"
    sections = B.board_sections(B.order_board(board)).collect()
    by_section = {}
    for r in sorted(sections, key=lambda r: r.position):
        by_section.setdefault(r.section, []).append(r.patient_id)
    assert by_section == {"critical": [3, 9], "normal": [4, 42, 1, 2]}
    s = B.board_summary(board).collect()[0]
    assert (s.total, s.pinned, s.critical, s.normal) == (6, 2, 2, 4)


def test_empty_board_summary(spark):
    registry, status, pins = _inputs(spark)
    empty = B.status_board(registry.limit(0), status.limit(0), pins.limit(0))
    s = B.board_summary(empty).collect()[0]
    assert (s.total, s.pinned, s.critical, s.normal) == (0, 0, 0, 0)


def test_triage(spark):
    df = spark.createDataFrame([(1, "critical"), (2, "Urgent care"), (3, "warning"), (4, None), (5, "NORMAL")],
                               "patient_id int, status string")
    assert {r.patient_id: r.triage for r in B.triage_class(df).collect()} == \
        {1: "critical", 2: "critical", 3: "warning", 4: "neutral", 5: "neutral"}


def test_ranking_large_is_gap_free(spark):
    df = spark.range(0, 5000).selectExpr("cast(id as int) as patient_id", "id % 7 = 0 as pinned",
                                         "case when id % 5 = 0 then 'CRITICAL' else 'NORMAL' end as status")
    ranks = sorted((r.rank, r.pinned, r.status, r.patient_id) for r in B.order_board(df).collect())
    assert [r[0] for r in ranks] == list(range(1, 5001))
    keys = [(not p, s != "CRITICAL", pid) for _, p, s, pid in ranks]
    assert keys == sorted(keys)
