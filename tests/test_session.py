from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa

from carewatch import session
from carewatch.plans.inputs import PARSE_PARTITIONS, spread_scan
from carewatch.session import intermediates, materialize


def test_scans_are_spread_only_on_request(spark):
    single = spark.range(100).coalesce(1)
    assert spread_scan(single) is single
    spark.conf.set(PARSE_PARTITIONS, "5")
    try:
        assert spread_scan(single).rdd.getNumPartitions() == 5
    finally:
        spark.conf.unset(PARSE_PARTITIONS)


def test_intermediates_are_removed_and_others_stay(spark):
    kept = materialize(spark.range(3).toDF("id"))
    with intermediates(spark):
        made = materialize(spark.range(4).toDF("id"))
        assert made.count() == 4
    assert kept.count() == 3
    assert not Path(urlparse(made.inputFiles()[0]).path).exists()


def test_materialize_reads_back_a_written_table(spark):
    df = spark.range(50).selectExpr("id", "cast(id * 2 as string) as doubled")
    stored = materialize(df, "session-test")
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, df.collect()))
    assert "FileScan parquet" in stored._jdf.queryExecution().executedPlan().toString()


def test_text_batches_are_smaller_only_inside_their_block(spark):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    with session.text_batches(spark):
        rows = spark.range(5000, numPartitions=1).mapInArrow(
            lambda batches: (b.slice(0, 1).set_column(0, "id", pa.array([b.num_rows])) for b in batches), "id long").collect()
    assert sum(r.id for r in rows) == 5000 and max(r.id for r in rows) <= session.TEXT_BATCH_ROWS
    assert spark.conf.get(key) == before
