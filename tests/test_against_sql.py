"""Check that every query with a reference SQL implementation returns exactly the same result.

Each query is compared on the sample data and on synthetic edge-case data. Queries with a separate
plan for skewed keys or large lookup tables are also compared under that plan, and queries that
must produce output for empty tables are also compared on empty input.
"""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module

import pytest
from pyspark.sql import SparkSession

from tests.builders import write_dataset
from tests.helpers import SKEW_SETTINGS, assert_matches_sql
from tests.odd_data import make_edge_case_tables
from wardlens.queries import all_queries

QUERIES = all_queries()
SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
}
SKEW_AWARE_QUERIES = [
    "abnormal_labs",
    "combined_savings",
    "comorbidity_pairs",
    "concept_mapping",
    "condition_categories_icd10",
    "drug_condition_lift",
    "fhir_report_results",
    "index_admissions_by_condition",
    "omop_characterization",
    "omop_integrity_audit",
    "peer_group_err",
    "projected_savings",
    "readmission_by_age",
    "readmission_episodes",
    "readmission_features",
    "readmission_flags_by_condition",
    "unmapped_codes",
]
EMPTY_INPUT_QUERIES = [
    "annual_penalty_run",
    "comorbidity_sets",
    "fhir_ndjson_load",
    "fhir_to_penalty",
    "next_admission_rate",
    "omop_deploy",
    "omop_incremental_refresh",
    "omop_scan",
    "readmission_baseline",
    "stream_err_monitor",
    "top_penalty_scenarios",
]
CASES = [
    *((name, data) for data in ("sample", "odd") for name in SQL),
    *((name, "skewed") for name in SKEW_AWARE_QUERIES),
    *((name, "empty") for name in EMPTY_INPUT_QUERIES),
]


@pytest.fixture(scope="module")
def comparisons(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    dataset: str,
    tmp_path_factory: pytest.TempPathFactory,
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons in a thread pool, since no single one saturates the machine."""
    edge_case_dataset = write_dataset(
        tmp_path_factory.mktemp("odd"), **make_edge_case_tables()
    )
    skew_session = spark.newSession()
    for key, value in SKEW_SETTINGS.items():
        skew_session.conf.set(key, value)
    inputs = {
        "sample": (spark, dataset),
        "odd": (spark, edge_case_dataset),
        "skewed": (skew_session, edge_case_dataset),
        "empty": (spark, write_dataset(tmp_path_factory.mktemp("empty"))),
    }

    def run_comparison(query_name: str, input_name: str) -> None:
        session, dataset_dir = inputs[input_name]
        assert_matches_sql(
            QUERIES[query_name](session, dataset_dir), dataset_dir, SQL[query_name]
        )

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_comparison, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "data"), CASES)
def test_query_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()
