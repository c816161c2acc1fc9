"""Tests for deploying, refreshing and upserting OMOP tables. All resources are synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    make_codeable_concept,
    make_df,
    link,
    make_message,
    make_resource,
    write_dataset,
)
from tests.helpers import assert_same_rows, column_by_key, index_by_key, rows_of
from wardlens.functions.keys import surrogate_key
from wardlens.jobs import deployment
from wardlens.jobs import omop as jobs
from wardlens.operators import fhir, omop, patients
from wardlens.operators.vocabulary import ConceptMap
from wardlens.sources.store import Store


def make_encounter(resource_id, updated, patient, start, end):
    period = {"start": start, "end": end}
    return make_resource(
        "Encounter", resource_id, updated, subject=link(patient), period=period
    )


def test_refresh_moves_updates_and_deletes_rows(spark, tmp_path):
    lab_fields = {"code": make_codeable_concept("L1"), "subject": link("p")}
    initial = [
        make_resource("Patient", "p", 1, deceasedDateTime="2021-01-01"),
        make_resource("Observation", "gains", 1, **lab_fields),
        make_resource(
            "Observation", "loses", 1, valueQuantity={"value": 0}, **lab_fields
        ),
        make_encounter("long", 1, "p", "2019", "2022"),
        make_encounter("short", 1, "p", "2020", "2020-02"),
        make_encounter("moved", 5, "q", "2020-03", "2020-04"),
    ]
    updates = [
        make_resource("Patient", "p", 2),
        make_resource(
            "Observation", "gains", 2, valueQuantity={"value": 1}, **lab_fields
        ),
        make_resource("Observation", "loses", 2, **lab_fields),
        make_encounter("long", 2, "p", "2020-06", "2020-07"),
        make_encounter("moved", 6, "p", "2020-03", "2020-04"),
        make_encounter("short", 0, "outdated", "1990", "1991"),
        "not JSON",
    ]
    messages = [
        make_message(n, payload, n // len(initial))
        for n, payload in enumerate([*initial, *updates])
    ]
    initial_dataset = write_dataset(
        tmp_path / "first", fhir_messages=messages[: len(initial)]
    )
    full_dataset = write_dataset(tmp_path / "both", fhir_messages=messages)
    target = tmp_path / "out"

    row_counts_df = deployment.deploy_omop(spark, initial_dataset, target, "refreshed")
    initial_counts = column_by_key(row_counts_df, "relation", "row_count")
    assert (
        initial_counts["omop_death"],
        initial_counts["omop_observation_period"],
    ) == (1, 2)
    refreshed = index_by_key(
        deployment.refresh_omop(spark, full_dataset, target), "relation", "resource_id"
    )
    assert refreshed.keys() == {
        ("omop_person", "p"),
        ("omop_observation_period", "p"),
        ("omop_measurement", "gains"),
        ("omop_observation", "loses"),
        *(("omop_visit_occurrence", name) for name in ("long", "short", "moved")),
    }
    period = refreshed["omop_observation_period", "p"]
    assert (period["start_date"], period["end_date"]) == (
        date(2020, 1, 1),
        date(2020, 7, 1),
    )

    store = Store(spark, target)
    assert len(store.progress[deployment.APPLIED_LOADS]) == 2
    assert store.read("fhir_quarantine").count() == 1
    deployment.refresh_omop(spark, full_dataset, target)
    assert Store(spark, target).next_commit == store.next_commit
    for name in omop.RELATIONS:
        assert_same_rows(
            spark.newSession().table(f"refreshed.{name}"), store.read(name)
        )

    store.compact(max_folders=1)
    store.commit()
    deployment.refresh_omop(spark, full_dataset, target)
    (folder,) = store.folders("omop_person")
    input_files = spark.newSession().table("refreshed.omop_person").inputFiles()
    assert all(folder.split("/")[-1] in name for name in input_files)


def test_refresh_ingests_messages_at_or_before_last_loaded_timestamp(spark, tmp_path):
    days = [1, 10, 5, 10, 11]
    messages = [
        make_message(9 - n, make_resource("Patient", f"p{n}"), day)
        for n, day in enumerate(days)
    ]
    initial_dataset = write_dataset(tmp_path / "first", fhir_messages=messages[:2])
    deployment.deploy_omop(spark, initial_dataset, tmp_path / "out")
    full_dataset = write_dataset(tmp_path / "every", fhir_messages=messages)
    refreshed_df = deployment.refresh_omop(spark, full_dataset, tmp_path / "out")
    assert sorted(index_by_key(refreshed_df, "resource_id")) == [
        f"p{n}" for n in range(5)
    ]
    assert Store(spark, tmp_path / "out").history("patient").count() == 5


def test_upsert_patients_is_idempotent(spark, tmp_path):
    existing_ids = {"kept": 1, "revived": 2, "still dead": 3}
    colliding_id = spark.range(1).select(surrogate_key(F.lit("new"))).first()[0]
    dataset = write_dataset(
        tmp_path / "in",
        person=[
            {"person_id": person_id, "person_source_value": name, "year_of_birth": 1950}
            for name, person_id in existing_ids.items()
        ],
        death=[
            {
                "person_id": person_id,
                "death_date": date(2020, 1, 1),
                "cause_source_value": "cause",
            }
            for person_id in (*existing_ids.values(), colliding_id)
        ],
        fhir_messages=[
            make_message(1, make_resource("Patient", "revived", deceasedBoolean=True)),
            make_message(
                2, make_resource("Patient", "still dead", deceasedDateTime="2021")
            ),
            make_message(3, make_resource("Patient", "new", gender="female")),
        ],
    )
    target = tmp_path / "out"
    merged = index_by_key(
        jobs.upsert_patients(spark, dataset, target), "person_source_value"
    )
    assert {
        name: (row["action"], row["death_date"]) for name, row in merged.items()
    } == {
        "kept": ("kept", date(2020, 1, 1)),
        "revived": ("updated", None),
        "still dead": ("updated", date(2021, 1, 1)),
        "new": ("inserted", None),
    }
    assert (merged["revived"]["person_id"], merged["revived"]["year_of_birth"]) == (
        2,
        None,
    )
    assert merged["new"]["person_id"] not in (*existing_ids.values(), colliding_id)

    tables = {
        name: rows_of(Store(spark, target).read(name)) for name in ("person", "death")
    }
    causes = {row["person_id"]: row["cause_source_value"] for row in tables["death"]}
    assert causes == dict.fromkeys([1, 3, colliding_id], "cause")
    jobs.upsert_patients(spark, dataset, target)
    for name, rows in tables.items():
        assert_same_rows(Store(spark, target).read(name), rows)


def test_colliding_person_ids_are_regenerated(spark, monkeypatch):
    monkeypatch.setattr(
        patients, "surrogate_key", lambda text: surrogate_key(text) % 16
    )
    new_persons_df = spark.range(6).select(
        F.col("id").cast("string").alias("person_source_value")
    )
    assigned_df = patients.assign_unique_person_ids(
        new_persons_df, spark.range(4).toDF("person_id")
    )
    ids = set(column_by_key(assigned_df, "person_source_value", "person_id").values())
    assert len(ids) == 6
    assert min(ids) >= 4


def test_drug_exposure_length_uses_supply_duration(spark):
    expected_days = {
        "10 d": 10,
        "2 wk": 14,
        "4000 d": 4000,
        "-1 d": 30,
        "1e30 d": 30,
        "5 tablets": 30,
    }
    requests = []
    for supply in expected_days:
        value, unit = supply.split()
        dispense = {"expectedSupplyDuration": {"value": float(value), "unit": unit}}
        request = make_resource(
            "MedicationRequest", supply, authoredOn="2021", dispenseRequest=dispense
        )
        requests.append(make_message(len(requests), request))
    resources = fhir.parse_current_resources(make_df(spark, "fhir_messages", requests))
    exposures_df = omop.drug_exposure(
        resources, ConceptMap(make_df(spark, "concept_map", []))
    )
    days = F.datediff("drug_exposure_end_date", "drug_exposure_start_date")
    assert (
        column_by_key(exposures_df.withColumn("days", days), "resource_id", "days")
        == expected_days
    )


def test_open_omop_makes_tables_queryable_with_sql(spark, small_dataset):
    row_counts = column_by_key(
        jobs.open_omop(spark, small_dataset), "relation", "row_count"
    )
    assert (
        spark.sql("SELECT count(*) FROM omop_death").first()[0]
        == row_counts["omop_death"]
        > 0
    )
