import json

from carewatch.operators.archive import archive_records, dedup_archive, new_archive_rows
from carewatch.sinks import storage
from carewatch.sinks import tables as sinks
from helpers import messages

A = "alert-archive"


def _payload(**kw):
    base = {"alert_id": "a1", "rule": "FALL_DETECTED", "severity": "CRITICAL", "patient_id": 7}
    base.update(kw)
    return json.dumps({k: v for k, v in base.items() if v is not ...})


def test_normalisation(spark):
    # made-up queue deliveries, including deliberately broken payloads
    rows = [(1, A, None), (2, A, ""), (3, A, " \t"), (4, A, "not json"), (5, A, "not json"), (6, A, "5"),
            (7, A, "{}"), (8, A, _payload(alert_id="a8", rule="  ")), (9, A, _payload(alert_id="a9", patient_id=None)),
            (10, A, _payload(alert_id="a10", patient_id="abc")), (11, A, _payload(alert_id="a11", avg_heart_rate="44")),
            (12, A, _payload(alert_id="a12", window_start=None)), (13, A, _payload(alert_id="a13", patient_id="12")),
            (14, "nurse-warnings", _payload(alert_id="n1"))]
    recs = {r.message_seq: r for r in archive_records(messages(spark, rows)).collect()}
    assert sorted(recs) == list(range(4, 14))
    assert recs[4].parse_error and recs[4].patient_id == -1 and recs[4].rule == "UNKNOWN_RULE"
    assert recs[4].alert_id != recs[5].alert_id
    assert not recs[6].parse_error and recs[6].severity == "UNKNOWN" and recs[7].message == "No message"
    assert recs[8].rule == "UNKNOWN_RULE"
    assert recs[9].patient_id == -1 and recs[10].patient_id == -1 and recs[13].patient_id == 12
    assert recs[11].avg_heart_rate is None
    assert recs[12].window_start == "" and recs[11].window_start is None
    assert recs[4].detected_at == "2024-01-01T00:00:04Z" and recs[4].source_queue == A


def test_first_write_wins_and_insert_only(spark, tmp_path):
    rows = [(1, A, _payload(alert_id="x", rule="FIRST")), (2, A, _payload(alert_id="x", rule="SECOND")),
            (3, A, _payload(alert_id="y"))]
    recs = archive_records(messages(spark, rows))
    first = {r.alert_id: r.rule for r in dedup_archive(recs).collect()}
    assert first == {"x": "FIRST", "y": "FALL_DETECTED"}
    stored = spark.createDataFrame([("y",)], "alert_id string")
    assert [r.alert_id for r in new_archive_rows(dedup_archive(recs), stored).collect()] == ["x"]

    path = str(tmp_path / "archive")
    sinks.ensure_archive(spark, path)
    added = sinks.insert_archive(recs, path, storage.new_write_id())
    assert sorted(r.alert_id for r in added.collect()) == ["x", "y"]
    again = sinks.insert_archive(recs, path, storage.new_write_id())
    assert again.count() == 0
    assert sinks.read_archive(spark, path).count() == 2


def test_alerts_of_an_earlier_table_count_as_stored(spark, tmp_path):
    recs = archive_records(messages(spark, [(1, A, _payload(alert_id="old")), (2, A, _payload(alert_id="new"))]))
    earlier = spark.createDataFrame([("old",)], "alert_id string")
    path = str(tmp_path / "archive")
    for expected in (["new"], []):
        added = sinks.insert_archive(recs, path, storage.new_write_id(), earlier=earlier)
        assert [r.alert_id for r in added.collect()] == expected


def test_retried_write_replaces_its_own_folder(spark, tmp_path):
    recs = archive_records(messages(spark, [(1, A, _payload(alert_id="z"))]))
    path = str(tmp_path / "archive")
    sinks.ensure_archive(spark, path)
    sinks.insert_archive(recs, path, "b000000000001")
    retried = sinks.insert_archive(recs, path, "b000000000001")
    assert retried.count() == 1 and sinks.read_archive(spark, path).count() == 1


def test_each_bucket_gets_one_file_from_a_write(spark, tmp_path):
    records = archive_records(messages(spark, [(i, A, _payload(alert_id=f"a{i}")) for i in range(1000)]).repartition(8))
    assert sinks.insert_archive(records, str(tmp_path), "w1").count() == 1000
    folders = list(tmp_path.glob(f"{sinks.ID_BUCKET}=*"))
    assert len(folders) == sinks.ARCHIVE_BUCKETS
    assert len(list(tmp_path.rglob("*.parquet"))) == len(folders)


def test_initial_archive_rows_from_many_tasks_get_one_file_for_each_bucket(spark, tmp_path):
    records = archive_records(messages(spark, [(i, A, _payload(alert_id=f"a{i}")) for i in range(1000)]))
    sinks.ensure_archive(spark, str(tmp_path), records.repartition(8))
    assert len(list(tmp_path.rglob("*.parquet"))) == sinks.ARCHIVE_BUCKETS
