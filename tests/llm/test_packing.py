"""Test sequence packing against exhaustive search and a reference best-fit decreasing."""

import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import rows_of, settings
from tests.llm.corpora import (
    make_corpus_df,
    make_edge_case_rows,
    load_sample_rows,
    count_by_columns,
    with_conflicting_columns,
)
from wardlens.llm import packing, queries
from wardlens.llm.packing_plan import plan_packing


def optimal_bin_count(lengths, capacity):
    @cache
    def solve(remaining):
        """Return the minimum bin count for a set of items, and the minimum load of the last bin."""
        options = []
        for item in remaining:
            num_bins, last_load = solve(remaining - {item})
            fits = last_load + lengths[item] <= capacity
            options.append(
                (num_bins, last_load + lengths[item])
                if fits
                else (num_bins + 1, lengths[item])
            )
        return min(options, default=(0, capacity))

    return solve(frozenset(range(len(lengths))))[0]


def best_fit_loads(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    return sorted(loads)


def validate_and_group_sequences(packed_rows, capacity):
    """Group pieces by sequence, asserting that they are contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row["offset"]):
        assert row["offset"] == sum(
            piece["length"] for piece in sequences[row["sequence_id"]]
        )
        assert row["offset"] + row["length"] <= capacity
        sequences[row["sequence_id"]].append(row)
    assert sorted(sequences) == list(range(len(sequences)))
    return sequences


def get_planned_sequences(lengths, capacity):
    """Return the piece lengths per sequence, as (fixed by dominance, packed by best fit)."""
    packed_rows = [
        {
            **run._asdict(),
            "rank": run.first_rank + i,
            "sequence_id": run.first_sequence + i // run.per_sequence,
            "offset": run.offset + i % run.per_sequence * run.length,
        }
        for run in plan_packing(Counter(lengths), capacity)
        for i in range(run.items)
    ]
    expected_counts = Counter(
        (length, rank) for length, n in Counter(lengths).items() for rank in range(n)
    )
    assert count_by_columns(packed_rows, "length", "rank") == expected_counts
    sequences_by_dominance = {True: [], False: []}
    for rows in validate_and_group_sequences(packed_rows, capacity).values():
        sequences_by_dominance[rows[0]["by_dominance"]].append(
            [row["length"] for row in rows]
        )
    return sequences_by_dominance[True], sequences_by_dominance[False]


def expected_pieces(rows, plain_ids, capacity):
    for row in rows:
        ids = np.array(plain_ids(row["text"]), "<u4")
        for piece, start in enumerate(range(0, len(ids), capacity)):
            piece_ids = ids[start : start + capacity]
            metadata = {
                "doc_id": row["doc_id"],
                "piece": piece,
                "start": start,
                "length": len(piece_ids),
            }
            yield {
                **metadata,
                "ids": piece_ids.tobytes(),
                "ids_crc32": zlib.crc32(piece_ids),
            }


def test_dominance_reduction_preserves_optimum_and_remainder_uses_best_fit():
    rng, case_counts = random.Random(7), Counter()
    for _ in range(400):
        capacity = rng.randrange(8, 50)
        min_length, max_length = rng.choice([1, capacity // 4]), rng.choice(
            [capacity // 2, capacity]
        )
        lengths = [
            rng.randint(min_length, max_length) for _ in range(rng.randrange(10))
        ]
        fixed_bins, best_fit_bins = get_planned_sequences(lengths, capacity)
        remaining = sum(best_fit_bins, [])
        assert len(fixed_bins) + optimal_bin_count(
            remaining, capacity
        ) == optimal_bin_count(lengths, capacity)
        assert sorted(map(sum, best_fit_bins)) == best_fit_loads(remaining, capacity)
        case_counts.update([*map(len, fixed_bins), *["rest"] * bool(remaining)])
    assert min(case_counts[case] for case in (1, 2, 3, "rest")) > 20


def test_dominance_reduction_uses_fewer_bins_than_best_fit_alone():
    lengths = [58, 50, 31, 20, 19, 17]
    assert (
        len(sum(get_planned_sequences(lengths, 100), [])),
        len(best_fit_loads(lengths, 100)),
    ) == (2, 3)


def test_best_fit_packs_repeated_lengths_in_bulk():
    lengths = random.Random(8).choices([3, 7, 12, 13, 31, 44], k=600)
    _, best_fit_bins = get_planned_sequences(lengths, 100)
    assert sorted(map(sum, best_fit_bins)) == best_fit_loads(
        sum(best_fit_bins, []), 100
    )

    runs = plan_packing({length: 10**12 // length for length in range(1, 4097)}, 4096)
    assert len(runs) < 10 * 4096


def test_chunks_packs_and_assembles_edge_case_documents(spark, encoder, plain_ids):
    pieces_df = packing.chunk_documents(
        make_corpus_df(spark, make_edge_case_rows()), encoder, 301
    )
    packed_df = packing.pack(pieces_df, 301)
    rows = rows_of(packed_df)
    columns = ["doc_id", "piece", "start", "length", "ids"]
    assert count_by_columns(rows, *columns) == count_by_columns(
        [*expected_pieces(make_edge_case_rows(), plain_ids, 301)], *columns
    )

    sequences = validate_and_group_sequences(rows, 301)
    for sequence in rows_of(packing.assemble_sequences(packed_df)):
        sequence_pieces = sequences.pop(sequence["sequence_id"])
        assert sequence["ids"] == b"".join(row["ids"] for row in sequence_pieces)
        assert sequence["offsets"] == [row["offset"] for row in sequence_pieces]
    assert not sequences


def test_packing_balances_skewed_lengths_and_is_independent_of_partitioning(spark):
    length = (
        F.when(F.col("id") % 3 > 0, 30).otherwise(F.col("id") % 97 + 1).alias("length")
    )
    pieces_df = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.lit(0).alias("piece"), length
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        packed_rows = rows_of(
            packing.pack(pieces_df, 100).withColumn("task", F.spark_partition_id())
        )
    assert max(count_by_columns(packed_rows, "task").values()) < 600
    assert len(validate_and_group_sequences(packed_rows, 100)) <= len(
        best_fit_loads([r["length"] for r in packed_rows], 100)
    )

    repacked_df = packing.pack(with_conflicting_columns(pieces_df.repartition(3)), 100)
    assert repacked_df.columns.count("offset") == 1
    renamed_df = repacked_df.toDF(
        *map(str, range(len(repacked_df.columns) - 3)), *packing.PLACEMENT_COLUMNS
    )
    assert count_by_columns(renamed_df, "0", "sequence_id") == count_by_columns(
        packed_rows, "doc_id", "sequence_id"
    )


def test_handles_empty_input_and_rejects_pieces_that_do_not_fit(spark, encoder):
    assert (
        packing.pack(
            packing.chunk_documents(make_corpus_df(spark, []), encoder, 8), 8
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="2 pieces"):
        packing.pack(spark.range(10).selectExpr("id doc_id", "0 piece", "id length"), 8)


def test_sample_packing_is_near_optimal(spark, small_dataset, plain_ids):
    rows = rows_of(queries.packed_pieces(spark, small_dataset))
    expected = [*expected_pieces(load_sample_rows(small_dataset), plain_ids, 4096)]
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    assert count_by_columns(rows, *columns) == count_by_columns(expected, *columns)
    assert (
        len(validate_and_group_sequences(rows, 4096))
        <= sum(row["length"] for row in rows) // 4096 + 2
    )
