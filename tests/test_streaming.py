"""Tests for streaming jobs under restarts, late data and duplicates, using synthetic records."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    HF_CODE,
    backdate_file,
    make_codeable_concept,
    make_diagnosis,
    make_df,
    make_measurement,
    make_message,
    make_resource,
    make_visit,
    write_dataset,
    write_table,
)
from tests.helpers import (
    assert_same_rows,
    column_by_key,
    index_by_key,
    rows_of,
    stage_inputs,
)
from wardlens.jobs import streams as jobs
from wardlens.jobs.fhir import flatten_messages
from wardlens.jobs.models import readmission_scores, train_readmission_model
from wardlens.operators.stays import VISIT_COLUMNS, readmission_flags_all_cause
from wardlens.program import HRRP
from wardlens.sources.datasets import read_table
from wardlens.sources.files import Location
from wardlens.sources.flat_tables import read_versions
from wardlens.sources.store import Store
from wardlens.sources.streams import write_batches
from wardlens.streaming import visit_feed
from wardlens.streaming.timelines import TimelineUpdate


class StreamHarness:
    """Writes files to a landing folder and restarts the streaming job after each one.

    Each file is backdated so that it is older than the previous one.
    """

    def __init__(self, spark, folder, table, job, *job_args):
        self.landing = folder / "landing"
        self.target = str(folder / "target")
        self.table, self.deliveries = table, 0
        self.resume = lambda: job(spark, str(self.landing), self.target, *job_args)
        self.stored = lambda name: Store(spark, self.target).read(name)

    def deliver(self, *rows):
        self.deliveries += 1
        path = self.landing / f"{self.deliveries}.parquet"
        write_table(path, self.table, list(rows))
        backdate_file(path, years=self.deliveries - 1)
        return self.resume()


def inject_commit_failure(monkeypatch, after_commit):
    """Make the job fail just before or just after it commits a batch to its store."""
    original_commit = Store.commit

    def failing_commit(store):
        if after_commit:
            original_commit(store)
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(Store, "commit", failing_commit)


def test_ingest_upserts_latest_versions_into_existing_flat_tables(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, "fhir_messages", jobs.ingest_messages)
    malformed = make_message(9, "{")
    initial = [
        make_message(n, make_resource("Patient", p, 5, gender="male"))
        for n, p in enumerate("ab")
    ]
    flatten_messages(
        spark,
        write_dataset(tmp_path, fhir_messages=[*initial, malformed]),
        stream.target,
    )

    older = make_resource("Patient", "a", 4, gender="stale")
    newer = make_resource("Patient", "b", 6)
    result = stream.deliver(make_message(3, older), make_message(4, newer), malformed)
    assert column_by_key(result, "resource_id", "code") == {"a": "male", "b": None}
    store = Store(spark, stream.target)
    store.compact(max_folders=1)
    store.commit()
    assert_same_rows(stream.deliver(*initial, malformed), result)
    assert read_versions(Store(spark, stream.target)).count() == 4
    assert stream.stored("fhir_quarantine").count() == 1


def test_newer_encounter_version_retracts_previous_counts(spark, tmp_path):
    def make_encounter(message_id, updated, code, start):
        fields = {"class": {"code": code}, "period": {"start": start}}
        return make_message(
            message_id, make_resource("Encounter", "e", updated, **fields)
        )

    def collect_counts(df):
        return [tuple(row.values()) for row in rows_of(df)]

    stream = StreamHarness(spark, tmp_path, "fhir_messages", jobs.track_visit_volume)
    assert collect_counts(stream.deliver(make_encounter(1, 1, "EMER", None))) == [
        (None, 1, 0, 1)
    ]
    assert collect_counts(stream.deliver(make_encounter(2, 3, "IMP", "2021-03"))) == [
        ("2021-03", 1, 1, 0)
    ]
    result = stream.deliver(
        make_encounter(3, 2, "AMB", "2021-02"), make_encounter(2, 3, "IMP", "2021-03")
    )
    assert collect_counts(result) == [("2021-03", 1, 1, 0)]


def test_lab_alerts_are_deduplicated_and_use_initial_baseline(spark, tmp_path):
    def make_lab(message_id, value):
        fields = {"code": make_codeable_concept("L"), "valueQuantity": {"value": value}}
        return make_message(
            message_id, make_resource("Observation", "o", message_id, **fields)
        )

    def write_baseline(mean):
        measurements = [
            make_measurement(n, "L", mean + (-1.0) ** n) for n in range(102)
        ]
        return write_dataset(tmp_path / "stored", measurement=measurements)

    stream = StreamHarness(
        spark, tmp_path, "fhir_messages", jobs.flag_abnormal_labs, write_baseline(10)
    )
    assert list(
        index_by_key(stream.deliver(make_lab(1, 13), make_lab(2, 11)), "message_id")
    ) == [1]
    write_baseline(500)
    alerts = stream.deliver(
        make_lab(1, 13), make_lab(3, 7), make_lab(3, 7), make_lab(4, 10)
    )
    assert sorted(index_by_key(alerts, "message_id")) == [1, 3]


def test_late_visit_sets_readmission_flag_and_retracts_index_admission(spark, tmp_path):
    def collect_flags(df):
        return column_by_key(df, "visit_occurrence_id", "readmitted_30d")

    stream = StreamHarness(spark, tmp_path, "visit_occurrence", jobs.track_readmissions)
    first = make_visit(1, 1, 0, 1)
    other = make_visit(9, 2, 0, 0)
    assert collect_flags(stream.deliver(first, make_visit(2, 1, 100, 101), other)) == {
        1: 0,
        2: 0,
        9: 0,
    }
    assert collect_flags(stream.deliver(make_visit(3, 1, 20, 21), other)) == {
        1: 1,
        9: 0,
    }
    ends_before_start = make_visit(4, 1, 50, -200)
    assert collect_flags(stream.deliver(ends_before_start, first)) == {1: 1, 2: 0, 9: 0}


def test_batch_loads_only_affected_history(spark, tmp_path):
    history = [
        make_visit(1, 1, 0, 1),
        make_visit(2, 1, 200, 700),
        make_visit(3, 1, 300, 301),
        make_visit(4, 1, 780, 781),
        make_visit(5, 2, 780, 781),
    ]
    stream = StreamHarness(spark, tmp_path, "visit_occurrence", jobs.track_readmissions)
    stream.deliver(*history)
    new_visit = make_visit(6, 1, 800, 801)
    new_and_late_visits = make_df(
        spark, "visit_occurrence", [new_visit, make_visit(7, 3, -900, -899)]
    )
    batch = new_and_late_visits.select(*VISIT_COLUMNS, "visit_concept_id")
    store = Store(spark, stream.target)
    key = "visit_occurrence_id"
    update = TimelineUpdate(
        batch, store, visit_feed.INDEX_ADMISSIONS_TABLE, [key], HRRP
    )
    assert sorted(index_by_key(update.visits, key)) == [2, 3, 4, 6, 7]
    assert column_by_key(stream.deliver(new_visit), key, "readmitted_30d") == {
        1: 0,
        2: 0,
        4: 1,
        5: 0,
    }


def test_small_batch_avoids_full_scan_and_cleans_up_checkpoints(spark, tmp_path):
    def list_checkpoints():
        return set(Location(spark, spark.sparkContext.getCheckpointDir()).names())

    stream = StreamHarness(spark, tmp_path, "visit_occurrence", jobs.track_readmissions)
    stream.deliver(*(make_visit(n, n, 0, 1) for n in range(150_000)))
    checkpoints_before = list_checkpoints()
    with stage_inputs(spark) as input_counts:
        result = stream.deliver(make_visit(-1, 70_000, 9, 10))
    assert sum(input_counts) < 50_000
    assert not list_checkpoints() - checkpoints_before
    assert list(index_by_key(result.filter("readmitted_30d = 1"), "person_id")) == [
        70_000
    ]


def test_streaming_flags_match_batch_for_irregular_and_late_visits(spark, tmp_path):
    rng, visits = random.Random(6), []
    for visit_id in range(400):
        start = rng.randrange(1500)
        length = rng.choice([None, -40, 0, 1, 1, 5, 5, 60])
        end = None if length is None else start + length
        visits.append(
            (
                start + rng.choice([0, 0, 45]),
                make_visit(visit_id, visit_id % 25, start, end),
            )
        )
    arrivals = [row for _, row in sorted(visits, key=lambda arrival: arrival[0])]

    stream = StreamHarness(spark, tmp_path, "visit_occurrence", jobs.track_readmissions)
    for offset in range(0, 400, 100):
        result = stream.deliver(*arrivals[max(0, offset - 3) : offset + 100])
    expected = readmission_flags_all_cause(make_df(spark, "visit_occurrence", arrivals))
    assert_same_rows(result, expected)
    assert_same_rows(stream.deliver(), expected)


def test_alerts_are_logged_exactly_once_across_crashes(spark, tmp_path, monkeypatch):
    conditions = [make_diagnosis(person, person, HF_CODE, -900) for person in range(9)]
    dataset = write_dataset(tmp_path / "stored", condition_occurrence=conditions)
    stream = StreamHarness(
        spark, tmp_path, "visit_occurrence", jobs.monitor_err, dataset
    )

    def deliver_with_crash(after_commit, *rows):
        with monkeypatch.context() as patcher, pytest.raises(StreamingQueryException):
            inject_commit_failure(patcher, after_commit)
            stream.deliver(*rows)
        return column_by_key(stream.resume(), "hospital_id", "alert_open")

    assert deliver_with_crash(True, make_visit(1, 0, 0, 1), make_visit(2, 0, 5, 6)) == {
        1: True
    }
    other_hospital_visits = [
        make_visit(10 + person, person, -50, -49, hospital=2) for person in range(9)
    ]
    assert deliver_with_crash(False, *other_hospital_visits) == {2: False}
    alert_log = rows_of(stream.stored(visit_feed.ERR_ALERTS_TABLE).orderBy("sequence"))
    transitions = [(row["hospital_id"], row["direction"]) for row in alert_log]
    assert transitions == [(1, "raised"), (1, "cleared")]


def test_streaming_discharge_scores_match_batch(spark, small_dataset, tmp_path):
    model_store = Store(spark, tmp_path / "models")
    landing = str(tmp_path / "landing")
    train_readmission_model(model_store, small_dataset)
    model_store.commit()
    visits = read_table(spark, small_dataset, "visit_occurrence")
    files_per_batch = write_batches(visits.union(visits), landing, batches=2)
    paths = landing, str(tmp_path / "scores"), small_dataset, model_store.root.uri
    scores = jobs.score_discharges(spark, *paths, files_per_batch=files_per_batch)
    assert_same_rows(
        scores, readmission_scores(model_store).select(*visit_feed.SCORE_COLUMNS)
    )
