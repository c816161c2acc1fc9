"""Tests for skew-safe operations against brute-force results, and for their physical plans."""

import random
import re
from collections import Counter
from itertools import combinations, product
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.builders import make_visit, write_dataset
from tests.helpers import (
    SKEW_SETTINGS,
    assert_same_rows,
    index_by_key,
    rows_of,
    settings,
    stage_inputs,
)
from wardlens.plans import groups, itemsets
from wardlens.plans.cooccurrence import CODES_PER_BLOCK, count_cooccurrences
from wardlens.plans.frames import run_concurrently
from wardlens.plans.groups import (
    find_hot_keys,
    max_before,
    min_before,
    apply_per_group,
    sum_before,
)
from wardlens.plans.lookups import (
    BROADCAST_BYTES_SETTING,
    KeySet,
    Lookup,
    fits_broadcast,
)
from wardlens.plans.scratch import (
    checkpoint,
    create_scratch_dir,
    scratch_scope,
    get_checkpoint_dir,
)
from wardlens.queries import fhir, models, omop, penalties, readmissions
from wardlens.sources.files import Location
from wardlens.sources.store import Store


@pytest.fixture(scope="module")
def events():
    """Return a skewed table where key 1 and the null key each hold about a third of the rows."""
    rng = random.Random(3)
    keys = [rng.choice([1, None, rng.randrange(2, 60)]) for _ in range(400)]
    values = [rng.choice([None, rng.randrange(-50, 50)]) for _ in keys]
    return pa.table({"key": keys, "step": rng.sample(range(400), 400), "value": values})


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_small_input_has_no_hot_keys(spark, events):
    assert find_hot_keys(spark.createDataFrame(events), ["key"]) is None


def test_key_with_one_third_of_rows_is_hot(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 1000)
    df = spark.range(900_000).select(key.alias("key"))
    assert rows_of(find_hot_keys(df, ["key"]).table) == [{"key": -1}]


@pytest.mark.parametrize("listed", [1, 100])
def test_running_aggregates_are_exact_regardless_of_hot_key_limit(
    spark, events, skew_plans, monkeypatch, listed
):
    monkeypatch.setattr(groups, "MAX_HOT_KEYS", listed)
    df = spark.createDataFrame(events)
    value = F.col("value")
    assert find_hot_keys(df, ["key"]).table.count() == min(listed, 2)
    aggregates = {
        "total": sum_before(value),
        "high": max_before(value),
        "low": min_before(value),
    }
    result_df = apply_per_group(
        df,
        ["key"],
        lambda part: part.running(part.rows_of(df), [F.desc("step")], **aggregates),
    )

    expected = []
    non_null_rows = [row for row in events.to_pylist() if row["value"] is not None]
    for row in events.to_pylist():
        preceding = [
            r["value"]
            for r in non_null_rows
            if r["key"] == row["key"] and r["step"] > row["step"]
        ]
        extremes = {
            "high": max(preceding, default=None),
            "low": min(preceding, default=None),
        }
        expected.append({**row, "total": sum(preceding), **extremes})
    assert_same_rows(result_df, expected)


def test_hot_key_is_spread_across_partitions(spark, skew_plans):
    df = spark.range(8_000).select(F.lit(1).alias("key"), "id")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked_df = apply_per_group(
            df,
            ["key"],
            lambda part: part.running(
                part.rows_of(df), ["id"], rank=sum_before(F.lit(1))
            ),
        )
        rows = rows_of(ranked_df.withColumn("task", F.spark_partition_id()))
    assert all(row["rank"] == row["id"] for row in rows)
    assert max(Counter(row["task"] for row in rows).values()) < len(rows) / 3


def test_hot_key_results_are_stable_after_shuffle_output_loss(spark, skew_plans):
    df = spark.range(8_000).select(F.lit(1).alias("key"), "id")
    ranked_df = apply_per_group(
        df,
        ["key"],
        lambda part: part.running(part.rows_of(df), ["id"], rank=sum_before(F.lit(1))),
    )
    rows_before = sorted(ranked_df.collect())
    # Simulate executor loss by unregistering its shuffle output, as the scheduler does.
    spark_env = spark.sparkContext._jsc.env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert (
        sorted(ranked_df.collect()) == rows_before == [(1, n, n) for n in range(8_000)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_plain_join(spark, events, skew_plans, how):
    df = spark.createDataFrame(events)
    lookup_df = spark.createDataFrame(
        pa.table({"key": [1, 1, 2, None], "label": list("abcd")})
    )
    lookup = Lookup(lookup_df, ["key"])
    assert not lookup.small
    assert_same_rows(lookup.join(df, how), df.join(lookup_df, "key", how))


def test_string_length_counts_toward_broadcast_threshold(spark):
    with settings(spark, {BROADCAST_BYTES_SETTING: "10000"}):
        assert fits_broadcast(spark.range(10).select(F.lit("short")))
        assert not fits_broadcast(
            spark.range(10).select(F.lit("long" * 500).alias("code"))
        )


@pytest.mark.parametrize("group_rows", ["100000", "3"])
def test_cooccurrence_counts_with_basket_spanning_multiple_blocks(spark, group_rows):
    rng = random.Random(5)
    vocabulary = [f"c{n}" for n in range(5 * CODES_PER_BLOCK)]
    baskets = [
        vocabulary,
        *(rng.sample(vocabulary[:12], rng.randrange(1, 6)) for _ in range(80)),
    ]
    row_codes = set(vocabulary[::4])
    column_codes = set(vocabulary[::3])
    owner_codes = [
        {
            "owner": owner,
            "code": code,
            "is_row": code in row_codes,
            "is_column": code in column_codes,
        }
        for owner, basket in enumerate(baskets)
        for code in basket
    ]
    expected = Counter(
        cell
        for basket in baskets
        for cell in product(row_codes & set(basket), column_codes & set(basket))
    )
    with settings(spark, {groups.GROUP_ROWS_SETTING: group_rows}):
        counts_df = count_cooccurrences(
            spark.createDataFrame(pa.Table.from_pylist(owner_codes)), "owner"
        )
        cells = index_by_key(counts_df, "row_code", "column_code")
    assert {cell: row["owners"] for cell, row in cells.items()} == expected


@pytest.mark.parametrize("changed", [{}, SKEW_SETTINGS], ids=["broadcast", "salted"])
def test_frequent_itemsets_match_brute_force_counts(spark, changed):
    rng = random.Random(2)
    codes = ["", "10", "9", "a", "é", "\uffff", "😀"]
    baskets = [codes, *(rng.sample(codes, rng.randrange(6)) for _ in range(150))]
    subset_counts = Counter(
        subset
        for basket in baskets
        for size in range(1, len(basket) + 1)
        for subset in combinations(sorted(basket), size)
    )
    with settings(spark, changed):
        itemsets_df = itemsets.find_frequent_itemsets(
            spark.createDataFrame(pa.table({"items": baskets})), 9
        )
        expected = [
            {"items": list(subset), "freq": n}
            for subset, n in subset_counts.items()
            if n >= 9
        ]
        assert_same_rows(itemsets_df, expected)


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first = create_scratch_dir(spark)
    second = create_scratch_dir(spark)
    assert first != second
    assert Path(first).name in Location(spark, get_checkpoint_dir(spark)).names()


def test_scratch_scope_cleans_up_only_paths_created_by_its_threads(spark, tmp_path):
    def list_checkpoints():
        return set(Location(spark, spark.sparkContext.getCheckpointDir()).names())

    outer_dir = create_scratch_dir(spark)
    initial_checkpoints = list_checkpoints()
    with pytest.raises(ZeroDivisionError), scratch_scope():
        scoped_dir, df = run_concurrently(
            spark, lambda: create_scratch_dir(spark), lambda: checkpoint(spark.range(3))
        )
        assert (
            Location(spark, scoped_dir).exists()
            and list_checkpoints() - initial_checkpoints
        )
        df.count() / 0
    assert (
        not Location(spark, scoped_dir).exists()
        and not list_checkpoints() - initial_checkpoints
    )
    assert Location(spark, outer_dir).exists()
    with pytest.raises(PermissionError):
        Location(spark, tmp_path).remove_temporary()


def test_readmission_flags_use_one_scan_and_shuffle_after_hot_key_detection(
    spark, small_dataset, capsys
):
    plan = get_query_plan(
        readmissions.get_readmission_flags_all_cause(spark, small_dataset), capsys
    )
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        1,
        1,
        0,
    )
    assert "visit_source_value" not in plan


@pytest.mark.parametrize(
    ("group_rows", "scans"), [("100000", 2), ("100", 3)], ids=["even", "hot"]
)
def test_readmission_features_visit_scan_count(spark, tmp_path, group_rows, scans):
    visits = [make_visit(n, n % 200 if n % 3 else -1, n, n + 1) for n in range(997)]
    dataset = write_dataset(tmp_path, visit_occurrence=visits)
    with settings(spark, {groups.GROUP_ROWS_SETTING: group_rows}), stage_inputs(
        spark
    ) as counts:
        assert len(rows_of(models.readmission_features(spark, dataset))) == len(visits)
    assert counts.count(len(visits)) == scans


@pytest.mark.parametrize(
    "wanted", [[], [3, 70_000], range(500, 800)], ids=["none", "few", "many"]
)
def test_key_set_prunes_scan_of_sorted_table(spark, tmp_path, wanted):
    sorted_df = Store(spark, tmp_path).replace(
        "t", spark.range(200_000), sorted_by=["id"]
    )
    keys = KeySet(
        spark.createDataFrame(pa.table({"id": pa.array(wanted, pa.int64())})), ["id"]
    )
    with stage_inputs(spark) as counts:
        assert sorted(index_by_key(keys.rows_in(sorted_df), "id")) == list(wanted)
    assert sum(counts) <= 5_000


def test_category_code_filter_is_pushed_down(spark, small_dataset, capsys):
    plan = get_query_plan(
        readmissions.get_condition_categories(spark, small_dataset), capsys
    )
    assert "PushedFilters: [In(condition_source_value" in plan


def test_savings_surface_scans_each_table_once_without_cross_join(
    spark, small_dataset, capsys
):
    plan = get_query_plan(penalties.savings_surface(spark, small_dataset), capsys)
    assert plan.count("FileScan") == 2
    assert not any(node in plan for node in ("Cartesian", "NestedLoop", "Python"))


def test_payload_is_reparsed_only_after_parse_failure(spark, small_dataset, capsys):
    plan = get_query_plan(omop.omop_visit_occurrence(spark, small_dataset), capsys)
    fallback_parse, _ = (line for line in plan.splitlines() if "parseJson" in line)
    assert plan.count("parseJson") == 2
    assert "coalesce(document" in fallback_parse
    assert re.search(r"ArrowEvalPython \[abridge\(CASE WHEN \(isnull\(document", plan)


def test_version_selection_aggregates_exclude_payloads(spark, small_dataset, capsys):
    plan = get_query_plan(fhir.fhir_flatten(spark, small_dataset), capsys)
    aggregates = [line for line in plan.splitlines() if "Aggregate" in line]
    assert aggregates and not any("raw_json" in line for line in aggregates)
