"""Physical-plan properties the design relies on."""

from carewatch.plans import archive, board, detection, telemetry

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_pushdown_and_pruning(spark, sf001):
    feed = plan_of(archive.urgent_channel_feed(spark, sf001))
    assert "PushedFilters: [IsNotNull(channel), EqualTo(channel,nurse-urgent-alerts)]" in feed
    counts = plan_of(archive.daily_counts(spark, sf001))
    assert "ReadSchema: struct<rule:string,severity:string,patient_id:bigint,archived_at:timestamp," \
           "parse_error:boolean>" in counts


def test_no_python_in_relational_queries(spark, sf001):
    for query in (telemetry.parsed_readings, telemetry.late_device_readings, detection.trend_alerts,
                  detection.vital_quantiles, board.board_job, archive.first_records,
                  detection.openings):
        plan = plan_of(query(spark, sf001))
        assert not any(node in plan for node in PYTHON_NODES), query.__name__


def test_lifecycle_python_is_limited_to_heartbeat_walks(spark, sf001):
    plan = plan_of(detection.lifecycle_events(spark, sf001))
    # candidate walk, block chaining and the chosen-chain walk
    assert plan.count("MapInPandas") == 3
    assert not any(node in plan for node in PYTHON_NODES if node != "MapInPandas")


def test_trend_windows_combine_map_side(spark, sf001):
    plan = plan_of(detection.trend_windows(spark, sf001))
    # a partial aggregation before the shuffle, a final one after it
    assert plan.count("SortAggregate") + plan.count("HashAggregate") >= 2
