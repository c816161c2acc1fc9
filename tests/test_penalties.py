"""Tests for penalty calculations, using hand-computed values, and the jobs that publish them."""

import json

import pyarrow as pa
import pytest

from tests.builders import make_df, write_dataset
from tests.helpers import assert_same_rows, column_by_key, index_by_key, rows_of
from wardlens.jobs import penalties as jobs
from wardlens.operators import calculator, charts, peers, profiles
from wardlens.operators.calculator import Grid
from wardlens.operators.rates import HOSPITAL_KEYS
from wardlens.program import HRRP
from wardlens.queries import penalties as queries
from wardlens.sources.store import Store

ACTUAL_GRID = Grid((1.0,), (85e6,))


def make_baselines_df(spark, *cases):
    """Build one hospital baseline per (index admissions, HF admissions, HF rate) tuple.

    All other categories have zero admissions.
    """
    rows = [
        {
            "hospital_id": hospital_id,
            "total_index_admissions": total,
            "total_patients": total,
            "overall_readmission_rate": rate or 0.0,
            "avg_los_hours": 40.5,
            "categories": [
                {
                    "hrrp_category": name,
                    "index_admissions": admissions if name == "HF" else 0,
                    "readmission_rate": rate if name == "HF" else 0.0,
                }
                for name in HRRP.names
            ],
        }
        for hospital_id, (total, admissions, rate) in enumerate(cases)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def documents(store, name):
    return [
        json.loads(line)
        for (line,) in store.spark.read.text(store.folders(name)).collect()
    ]


def make_report(hospital_id, category, discharges, rate):
    values = (hospital_id, category, discharges, rate)
    return dict(
        zip(["hospital_id", "hrrp_category", "discharges", "readmission_rate"], values)
    )


def test_penalties_match_hand_computed_values(spark):
    baselines_df = make_baselines_df(
        spark, *((12_000, 800, rate) for rate in (0.235, 0.2, 0.6)), (0, 0, None)
    )
    surface_df = calculator.savings_surface(
        baselines_df, HOSPITAL_KEYS, Grid((1.0, 2.0), (85e6,))
    )
    actual = index_by_key(surface_df, "hospital_id", "rate_multiplier")
    columns = ["err_hf", "total_excess_readmissions", "penalty_amount", "penalty_pct"]
    columns += ["savings_per_prevented_readmission", "weighted_err"]
    expected = {
        (0, 1.0): [1.093, 16.0, 216_000, 0.2541, 13_500, 1.0155],
        (1, 1.0): [0.9302, 0, 0, 0, 0, 0.9884],
        (2, 1.0): [2.3256, 228.0, 2_550_000, 3.0, 11_184.21, 1.2209],
        (3, 2.0): [2.0, 0.9, 13_317, 0.0157, 13_317, 2.0],
    }
    assert {
        key: [actual[key][name] for name in columns] for key in expected
    } == expected


def test_discharges_are_truncated_as_doubles_and_excess_rounds_half_up(spark):
    excess_df = calculator.compute_grid_excess(
        make_baselines_df(spark, (100, 29, 0.2275)), grid=ACTUAL_GRID
    )
    heart_failure = index_by_key(
        calculator.format_category_detail(excess_df), "hrrp_category"
    )["HF"]
    assert (heart_failure["discharges"], heart_failure["excess_readmissions"]) == (
        28,
        0.4,
    )


def test_penalty_is_capped_and_monotonic_at_national_scale(spark):
    baselines_df = make_baselines_df(
        spark, (20_000_000_000, 3_000_000_000, 0.2151), (900, 70, 0.1234)
    )
    surface_rows = rows_of(
        calculator.savings_surface(baselines_df, HOSPITAL_KEYS, Grid.evenly(8, 3))
    )
    curves = {}
    for row in sorted(surface_rows, key=lambda row: row["rate_multiplier"]):
        curves.setdefault((row["hospital_id"], row["base_drg_revenue"]), []).append(row)
    assert [len(curve) for curve in curves.values()] == [8] * 6
    for (_, revenue), curve in curves.items():
        amounts = [row["penalty_amount"] for row in curve]
        assert amounts == sorted(amounts)
        assert amounts[0] == 0 < amounts[-1] <= 0.03 * revenue


def test_penalty_is_zero_for_non_positive_revenue(spark):
    no_revenue_grid = Grid((2.0,), (0.0, -1.0))
    surface_df = calculator.savings_surface(
        make_baselines_df(spark, (100, 29, 0.3)), grid=no_revenue_grid
    )
    assert {
        (row["penalty_amount"], row["penalty_pct"]) for row in rows_of(surface_df)
    } == {(0, 0)}


def test_grid_construction_and_baseline_point():
    assert calculator.DEFAULT_GRID.multipliers == tuple(
        n / 100 for n in range(30, 251, 5)
    )
    assert calculator.find_baseline_point() == Grid((1.0,), (80e6,))
    assert calculator.find_baseline_point(Grid.evenly(2, 2)) is None
    assert Grid.evenly(1, 1) == Grid((0.3,), (10e6,))
    with pytest.raises(ValueError):
        Grid.evenly(0, 5)


def test_invalid_benchmarks_are_rejected():
    with pytest.raises(ValueError, match="Sepsis"):
        HRRP.with_benchmarks({"Sepsis": 0.1})
    with pytest.raises(ValueError, match="HF"):
        HRRP.with_benchmarks({"HF": 21.5})


def test_matrix_uses_largest_multiplier_for_tied_rates_and_zero_fills_gaps(spark):
    grid = Grid((1.0, 2.0), (10e6, 85e6))
    surface_df = calculator.savings_surface(
        make_baselines_df(spark, (0, 0, None)), grid=grid
    )
    assert rows_of(charts.surface_matrix(surface_df))[0]["penalty_amount"] == [
        [13_317, 13_317]
    ]

    surface_df = calculator.savings_surface(
        make_baselines_df(spark, (12_000, 800, 0.235)), grid=grid
    )
    (matrix,) = rows_of(
        charts.surface_matrix(surface_df.filter("penalty_amount != 300000"))
    )
    assert (matrix["rates"], matrix["revenues"]) == ([23.5, 47.0], [10e6, 85e6])
    assert matrix["penalty_amount"] == [[25_380, 216_000], [0, 2_550_000]]


def test_calculator_publishes_chart_and_table_with_descriptions(
    spark, small_dataset, tmp_path
):
    target = tmp_path / "out"

    def run_calculator(**options):
        return jobs.run_savings_calculator(
            spark, small_dataset, target, database="hrrp", **options
        )

    dry_run_rows = rows_of(run_calculator(rate_steps=4, revenue_steps=3, dry_run=True))
    assert len(dry_run_rows) == 12
    assert not target.exists() and not spark.catalog.databaseExists("hrrp")

    run_calculator(rate_steps=2, revenue_steps=2, chart_target=tmp_path / "web")
    assert len(documents(Store(spark, tmp_path / "web"), jobs.CHART)) == 1
    assert_same_rows(run_calculator(rate_steps=4, revenue_steps=3), dry_run_rows)
    table = f"hrrp.{jobs.SURFACE}"
    assert_same_rows(spark.table(table), dry_run_rows)
    assert spark.catalog.getTable(table).description == jobs.SURFACE_DESCRIPTION
    descriptions = {
        column.name: column.description for column in spark.catalog.listColumns(table)
    }
    assert descriptions == {
        name: jobs.COLUMN_DESCRIPTIONS[name] for name in dry_run_rows[0]
    }

    (chart,) = documents(Store(spark, target), jobs.CHART)
    for row in dry_run_rows:
        matrix_row = chart["penaltyAmount"][
            chart["rates"].index(row["readmission_rate_pct"])
        ]
        cell = matrix_row[chart["revenues"].index(row["base_drg_revenue"])]
        assert cell == pytest.approx(row["penalty_amount"], abs=0.5)
    assert list(chart["baseline"]["conditions"]) == HRRP.names
    assert chart["baseline"]["conditions"]["HF"].keys() == {
        "visits",
        "rate",
        "nationalRate",
    }

    zero_costs = dict.fromkeys(HRRP.names, 0)
    run_calculator(rate_steps=2, revenue_steps=1, per_hospital=True, costs=zero_costs)
    hospital_rows = rows_of(spark.table(table))
    assert len({row["hospital_id"] for row in hospital_rows}) > 1
    assert {row["penalty_amount"] for row in hospital_rows} == {0}


def test_json_export_contains_matrices_for_each_hospital(spark, small_dataset):
    matrices = index_by_key(queries.surface_matrix(spark, small_dataset), "hospital_id")
    export_df = queries.surface_json_export(spark, small_dataset)
    json_by_hospital = column_by_key(export_df, "hospital_id", "document")
    assert json_by_hospital.keys() == matrices.keys()
    for hospital_id, text in json_by_hospital.items():
        document = json.loads(text)
        assert all(
            document[name] == matrices[hospital_id][col]
            for name, col, _ in charts.MATRIX_SPECS
        )
    assert any('"rate":null' in text for text in json_by_hospital.values())


def test_report_for_mid_size_hospital(spark, tmp_path):
    dataset = write_dataset(
        tmp_path / "in",
        hospitals=[{"hospital_id": 1, "base_drg_revenue": 85e6}, {"hospital_id": 2}],
        condition_mix=[
            *[make_report(1, "HF", 800, 0.235)] * 2,
            make_report(1, "hf", 800, 0.4),
            make_report(9, "HF", 800, 0.4),
        ],
        interventions=[
            {"scenario_id": 5, "hrrp_category": "HF", "target_rate": 0.2},
            {"scenario_id": 6, "hrrp_category": "HF", "relative_reduction": 1.0},
        ],
    )
    jobs.report_hospitals(spark, dataset, tmp_path / "out", costs={"HF": 42_500})
    store = Store(spark, tmp_path / "out")
    report, empty_report = sorted(
        documents(store, jobs.REPORTS), key=lambda doc: doc["hospital_id"]
    )
    assert (report["penalty_amount"], report["penalty_pct"]) == pytest.approx(
        (680_000, 0.8)
    )
    assert (report["readmissions_to_prevent"], report["best_scenario_id"]) == (16, 5)
    assert round(report["categories"][0]["err"], 3) == 1.093
    projection = report["projections"][0]
    assert round(projection["prevented_readmissions"]) == 28
    assert round(projection["saving_per_prevented"]) == 24_286
    assert (empty_report["penalty_amount"], empty_report["categories"]) == (None, [])
    rejection_reasons = column_by_key(
        store.read(jobs.UNUSABLE_REPORTS), "hospital_id", "reason"
    )
    assert rejection_reasons == {1: "unknown_category", 9: "unknown_hospital"}


def test_peer_groups_accept_published_boundaries(spark):
    hospital_rows = [
        {"hospital_id": n, "dual_eligible_pct": 10.0 * n} for n in range(4)
    ]
    hospitals_df = make_df(spark, "hospitals", hospital_rows)
    reports_df = make_df(
        spark,
        "condition_mix",
        [make_report(n, "HF", 1, 0.1 * (n + 1)) for n in range(4)],
    )
    peer_err_df = peers.peer_group_err(
        hospitals_df, profiles.assess_penalties(hospitals_df, reports_df), [10.0]
    )
    expected = {0: 1 / 1.5, 1: 2 / 1.5, 2: 3 / 3.5, 3: 4 / 3.5}
    assert column_by_key(peer_err_df, "hospital_id", "peer_err") == pytest.approx(
        expected
    )
