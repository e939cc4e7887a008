"""Values at the edge of what readers accept, and outputs of unfinished or repeated writes."""

import json
from datetime import timezone

import pytest
from helpers import messages, raw_rows

from carewatch import session
from carewatch.operators.archive import archive_records
from carewatch.operators.parse import telemetry_clock
from carewatch.operators.status import station_feed, status_changes
from carewatch.plans import board
from carewatch.sinks import tables as sinks
from carewatch.sources.dimensions import pins_from_members, status_from_keys


def test_device_time_comes_from_the_message_alone(spark):
    base = {"patient_id": 1, "heart_rate": 70, "oxygen_level": 97}
    stamps = [{}, {"timestamp": None}, {"timestamp": "2024-01-01T00:00:05Z"}, {"timestamp": "2024-01-01T00:00:05Z\n"}, {"timestamp": 5}]
    rows = sorted(telemetry_clock(raw_rows(spark, [json.dumps(base | s) for s in stamps])).collect())
    assert [r.device_time is not None for r in rows] == [False, False, True, False, False]
    assert all(r.event_time == r.ingest_time and r.lag_seconds == 0 for r in rows if r.device_time is None)
    assert rows[2].device_time.astimezone(timezone.utc).second == 5


def test_patient_ids_in_the_archive(spark):
    forms = {"12": 12, "12.5": 12, "-12.9": -12, '"12.5"': 12, '" 7 "': 7, '"+3"': 3, "12.0": 12, "true": 1, "false": 0, "null": -1, '""': -1,
             '"x"': -1, "[1]": -1, "{}": -1, "99999999999": -1, '"99999999999"': -1}
    rows = [(i, "alert-archive", f'{{"patient_id":{form}}}') for i, form in enumerate(forms)] + [(99, "alert-archive", "{}")]
    found = {r.message_seq: r.patient_id for r in archive_records(messages(spark, rows)).collect()}
    assert list(forms.values()) + [-1] == [found[k] for k in sorted(found)]


def test_stations_drop_payloads_with_more_than_one_value(spark):
    whole = '{"patient_id":3}'
    texts = [whole, f" {whole}\n", whole + "] x", whole + ', "end"] x', whole + ",", whole + "," + whole, whole + " x", f"[{whole}]", "3"]
    found = station_feed(messages(spark, [(i, "nurse-urgent-alerts", t) for i, t in enumerate(texts)])).collect()
    assert sorted((r.message_seq, r.patient_key) for r in found) == [(0, "3"), (1, "3")]


def test_decimals_keep_their_form_at_the_stations(spark):
    payload = '{"alert_id":"a","patient_id":12.0,"incident_event_type":"INCIDENT_RESOLVED","active_incident_count":2.0}'
    feed = station_feed(messages(spark, [(1, "nurse-urgent-alerts", payload), (2, "nurse-urgent-alerts", payload + " more")]))
    assert [(r.patient_key, r.active_incident_count) for r in feed.collect()] == [("12.0", "2.0")]
    assert status_changes(feed).first().action == "delete"


def test_keys_end_where_their_pattern_ends(spark):
    entries = spark.createDataFrame([(k, "x", "x", "x", "x", "x") for k in ("patient_5_status\n", "patient_6_status")],
                                    "store_key string, status string, last_rule string, last_message string, location_zone string, updated_at string")
    assert [r.patient_id for r in status_from_keys(entries).collect()] == [6]
    assert [r.patient_id for r in pins_from_members(spark.createDataFrame([("7\n",), ("8",)], "member string")).collect()] == [8]


def test_status_readers_skip_unfinished_versions(spark, tmp_path):
    payload = '{"patient_id":1,"rule":"LOW_OXYGEN"}'
    changes = status_changes(station_feed(messages(spark, [(1, "nurse-urgent-alerts", payload)])))
    path = str(tmp_path / "status")
    first = sinks.apply_status_changes(changes, path).collect()
    (tmp_path / "status" / "delta=1").mkdir()
    assert sinks.read_status(spark, path).collect() == first
    assert sinks.apply_status_changes(changes, path).collect() == first


def test_board_delivers_rows_and_counts(spark, small, tmp_path):
    board.deliver_board(*board.board_inputs(spark, small), str(tmp_path))
    rows, counts = (spark.read.parquet(f"{tmp_path}/{k}") for k in ("rows", "counts"))
    found = counts.first()
    assert (found.total, found.pinned) == (rows.count(), rows.where("pinned").count())
    assert found.critical == rows.where("section = 'critical'").count()


def test_cluster_needs_a_shared_folder():
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()
        conf = {}

    with pytest.raises(ValueError):
        session.checkpoint_root(Session())
