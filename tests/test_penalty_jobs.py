"""Tests for annual, crosswalk, peer group and plan penalties, hand-computed on synthetic hospitals."""

import json

import pytest

from tests.builders import HF_CODE, make_diagnosis, make_visit, write_dataset
from tests.helpers import column_by_key, index_by_key, rows_of
from wardlens.jobs import penalties as jobs
from wardlens.queries import penalties as queries
from wardlens.sources.store import Store

HF_RATE = 0.215
HF_COST = 13_500
COPD_COST = 11_800


@pytest.fixture(scope="module")
def ward(tmp_path_factory):
    """Write a dataset of four heart failure patients, each discharged in late 2021 and late 2022.

    One patient is readmitted in January 2022.
    """
    stays = [
        make_visit(day + n, n, day, day + 2) for day in (358, 723) for n in range(4)
    ]
    mappings = [("SNOMED", HF_CODE, "ICD10", icd) for icd in "AB"]
    mappings += [
        ("ICD10", icd, "HRRP", name) for icd, name in zip("ABA", ["COPD", "COPD", "hf"])
    ]
    columns = ["source_vocabulary", "source_code", "target_vocabulary", "target_code"]
    return write_dataset(
        tmp_path_factory.mktemp("ward"),
        visit_occurrence=[*stays, *stays, make_visit(99, 0, 370, 371, hospital=2)],
        condition_occurrence=[make_diagnosis(n, n, HF_CODE) for n in range(4)],
        hospitals=[{"hospital_id": 1, "base_drg_revenue": 85e6}],
        code_crosswalk=[dict(zip(columns, mapping)) for mapping in mappings],
    )


def make_report(hospital_id, category, rate):
    metrics = {"discharges": 100, "readmission_rate": rate}
    return {"hospital_id": hospital_id, "hrrp_category": category, **metrics}


def test_restating_one_year_leaves_other_years_unchanged(spark, ward, tmp_path):
    def publish_penalties(**options):
        published_df = jobs.publish_annual_penalties(spark, ward, tmp_path, **options)
        return column_by_key(published_df, "discharge_year", "penalty_amount")

    assert publish_penalties() == pytest.approx(
        {2021: (1 - 4 * HF_RATE) * HF_COST, 2022: 0}
    )
    folders_2022 = Store(spark, tmp_path).folders(f"{jobs.ANNUAL_PENALTIES_PREFIX}2022")
    restated = publish_penalties(year=2021, national_rates={2021: {"HF": 0.125}})
    assert restated == {2021: 0.5 * HF_COST, 2022: 0}
    assert (
        Store(spark, tmp_path).folders(f"{jobs.ANNUAL_PENALTIES_PREFIX}2022")
        == folders_2022
    )


def test_categories_come_only_from_crosswalk(spark, ward, tmp_path):
    rows = index_by_key(
        jobs.publish_crosswalk_penalties(spark, ward, tmp_path / "out"), "hrrp_category"
    )
    assert (rows["COPD"]["index_admissions"], rows["COPD"]["readmitted"]) == (8, 1)
    assert (len(rows), rows["HF"]["readmission_rate"], rows["COPD"]["err"]) == (
        6,
        None,
        0.641,
    )

    empty_dataset = write_dataset(tmp_path / "empty")
    rerun_rows = rows_of(
        jobs.publish_crosswalk_penalties(spark, ward, tmp_path / "out", empty_dataset)
    )
    assert [(row["index_admissions"], row["penalty_amount"]) for row in rerun_rows] == [
        (0, 0)
    ] * 6


def test_json_export_includes_baseline_metrics(spark, ward):
    documents = column_by_key(
        queries.surface_json_export(spark, ward), "hospital_id", "document"
    )
    baseline = json.loads(documents[1])["baseline"]
    conditions = baseline.pop("conditions")
    assert baseline == dict(
        overallRate=12.5, totalVisits=8, totalPatients=4, avgLosHours=48
    )
    assert conditions["HF"] == {"visits": 8, "rate": 12.5, "nationalRate": 21.5}
    assert conditions["AMI"] == {"visits": 0, "rate": None, "nationalRate": 15.5}


def test_surface_table_is_registered_with_table_and_column_descriptions(spark, ward):
    written_df = queries.surface_table_sink(spark, ward)
    new_session = spark.newSession()
    table = f"{queries.SCRATCH_DATABASE}.{jobs.HOSPITAL_SURFACES}"
    assert new_session.table(table).count() == written_df.count() == 2 * 45 * 50
    assert new_session.catalog.getTable(table).description == jobs.SURFACE_DESCRIPTION
    descriptions = {
        column.name: column.description
        for column in new_session.catalog.listColumns(table)
    }
    assert descriptions == jobs.COLUMN_DESCRIPTIONS


def test_dual_eligible_share_on_boundary_falls_in_upper_peer_group(spark, tmp_path):
    shares = {1: 9.9, 2: 10, 3: 15}
    rates = {1: 0.4, 2: 0.3, 3: 0.4}
    dataset = write_dataset(
        tmp_path / "in",
        hospitals=[
            {
                "hospital_id": hospital_id,
                "base_drg_revenue": 1e8,
                "dual_eligible_pct": share,
            }
            for hospital_id, share in shares.items()
        ],
        condition_mix=[
            make_report(hospital_id, "HF", rate) for hospital_id, rate in rates.items()
        ],
    )
    rows = index_by_key(
        jobs.publish_peer_penalties(spark, dataset, tmp_path / "out", [10]),
        "hospital_id",
    )
    assert [rows[hospital_id]["peer_group"] for hospital_id in shares] == [1, 2, 2]
    assert [rows[n]["penalty_amount"] for n in shares] == [
        0,
        0,
        pytest.approx(5 * HF_COST),
    ]
    assert rows[1]["national_penalty_amount"] == pytest.approx(18.5 * HF_COST)

    default_groups_df = jobs.publish_peer_penalties(spark, dataset, tmp_path / "out")
    quintiles = column_by_key(
        queries.peer_group_err(spark, dataset), "hospital_id", "peer_group"
    )
    assert column_by_key(default_groups_df, "hospital_id", "peer_group") == quintiles


def test_capped_penalty_is_reduced_only_by_combined_interventions(spark, tmp_path):
    scenarios = [
        {
            "scenario_id": 1,
            "hrrp_category": "HF",
            "target_rate": 0.2,
            "relative_reduction": 1,
        },
        {"scenario_id": 2, "hrrp_category": "COPD", "relative_reduction": 0.5},
        {"scenario_id": 3, "hrrp_category": "COPD", "relative_reduction": 0.25},
    ]
    dataset = write_dataset(
        tmp_path / "in",
        hospitals=[{"hospital_id": 1, "base_drg_revenue": 5e6}],
        condition_mix=[make_report(1, "HF", 0.4), make_report(1, "COPD", 0.4)],
        interventions=scenarios,
    )
    plans = {10: [1], 20: [2], 30: [1, 2, 3], 40: [], 50: [77]}
    rows = index_by_key(
        jobs.publish_plan_savings(spark, dataset, tmp_path / "out", plans), "plan_id"
    )
    combined_saving = pytest.approx(150_000 - 0.5 * COPD_COST)
    assert [rows[plan]["saving"] for plan in plans] == [0, 0, combined_saving, 0, 0]
    assert [rows[plan]["prevented_readmissions"] for plan in plans] == [
        20,
        20,
        40,
        0,
        0,
    ]
    rollout_savings = column_by_key(
        queries.combined_savings(spark, dataset), "plan_id", "saving"
    )
    assert rollout_savings == {1: 0, 2: combined_saving, 3: combined_saving}
