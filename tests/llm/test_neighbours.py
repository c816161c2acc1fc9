"""Test multi-index nearest-neighbour search against brute-force scoring of all pairs."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import assert_same_rows, rows_of
from tests.llm.corpora import (
    load_sample_rows,
    count_by_columns,
    with_conflicting_columns,
)
from wardlens.llm import multi_index, neighbours, queries


def table(spark, id_vector_pairs):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    rows = [
        {"vec_id": vec_id, "embedding": vector} for vec_id, vector in id_vector_pairs
    ]
    return with_conflicting_columns(
        spark.createDataFrame(pa.Table.from_pylist(rows, schema))
    )


def brute_force_neighbours(vectors, query_ids, k):
    results = []
    for query_id in query_ids:
        candidates = [
            (-float(np.dot(vectors[query_id], v)), n)
            for n, v in vectors.items()
            if n != query_id
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(candidates)[:k], start=1):
            results.append(
                {
                    "query_id": query_id,
                    "rank": rank,
                    "vec_id": vec_id,
                    "score": -neg_score,
                }
            )
    return results


@pytest.mark.parametrize("radius", [0, 7, 16, 45, 128])
def test_probing_retrieves_all_codes_within_hamming_radius(radius):
    rng = np.random.default_rng(1)
    bits = (
        rng.random((5, 128))[rng.integers(5, size=600)] + rng.normal(0, 0.1, (600, 128))
        > 0.5
    )
    codes = np.packbits(bits, axis=1)
    index = multi_index.MultiIndex(np.arange(600), np.ones((600, 1)), codes)
    expected = np.nonzero((bits[:30, None] != bits).sum(axis=2) <= radius)
    assert np.array_equal(index.within(codes[:30], radius), expected)


def test_learned_rotation_is_orthogonal_and_reduces_quantization_error():
    rng = np.random.default_rng(2)
    sample = rng.normal(size=(12, 64))[rng.integers(12, size=500)] + rng.normal(
        0, 0.3, (500, 64)
    )
    random_rotation, learned_rotation = (
        multi_index.learn_rotation(sample, 64, steps) for steps in (1, 20)
    )
    assert learned_rotation @ learned_rotation.T == pytest.approx(np.eye(64), abs=1e-9)
    assert (
        np.abs(sample @ learned_rotation).mean()
        > 1.1 * np.abs(sample @ random_rotation).mean()
    )


@pytest.mark.parametrize("width", [2, 16, 300])
@pytest.mark.parametrize("shape", ["even", "clusters", "lengths", "off centre"])
def test_recall_is_high_across_dimensions_and_distributions(width, shape):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1500, width))
    vectors = {
        "even": vectors,
        "clusters": vectors[rng.integers(20, size=1500)] + 0.2 * vectors,
        "lengths": vectors * rng.lognormal(size=(1500, 1)),
        "off centre": vectors + 3,
    }[shape]
    rotation = multi_index.learn_rotation(vectors, 128)
    ids = np.arange(1500)
    codes = multi_index.encode(vectors, rotation)
    index = multi_index.MultiIndex(ids, vectors, codes)
    query_idx, row_idx, _ = index.nearest(ids[:40], vectors[:40], codes[:40], 20, 0.95)
    scores = vectors[:40] @ vectors.T - np.eye(40, 1500) * 1e99
    assert np.mean(scores[query_idx, row_idx] >= np.sort(scores)[query_idx, -20]) >= 0.9


def test_search_handles_invalid_vectors_ties_and_fewer_than_k_rows(spark):
    valid_vectors = {0: [1, 2], 20: [-1, -2], 3: [1, 2], -4: [1, 2], 5: [4, 0]}
    valid_vectors |= {6: [1e-200, 0], 7: [0, 1e100]}
    invalid_vectors = [None, [], [0, -0.0], [1, None], [1, math.nan], [-math.inf, 1]]
    edge_cases = [
        (None, [1, 1]),
        (3, [1, 2]),
        (5, [4]),
        (5, [9, 9]),
        *enumerate(invalid_vectors, start=40),
    ]
    vectors_df = table(spark, [*valid_vectors.items(), *edge_cases])
    index = neighbours.build_index(vectors_df)
    for k in (2, 20):
        assert_same_rows(
            neighbours.search(index, vectors_df, k),
            brute_force_neighbours(valid_vectors, valid_vectors, k),
        )
    assert neighbours.search(index, table(spark, []), 3).count() == 0
    assert (
        neighbours.search(
            neighbours.build_index(table(spark, [])), vectors_df, 3
        ).count()
        == 0
    )


def test_sharded_search_handles_heavily_duplicated_vector(spark):
    points = np.random.default_rng(4).integers(-9, 10, (900, 12)).astype(float)
    points[::3] = points[0]
    vectors_df, queries_df = (
        table(spark, enumerate(matrix.tolist())) for matrix in (points, points[:30])
    )
    exact_df = neighbours.exact_neighbours(
        vectors_df, queries_df, 10, shard_values=2000
    )
    assert_same_rows(
        exact_df, brute_force_neighbours(dict(enumerate(points)), range(30), 10)
    )
    approx_df = neighbours.search(
        neighbours.build_index(vectors_df), queries_df, 10, shard_values=2000
    )
    assert neighbours.recall(approx_df, exact_df) >= 0.95
    assert neighbours.recall(exact_df.filter("rank <= 4"), exact_df) == 0.4


def test_sample_search_has_high_recall_and_exact_scores(spark, dataset):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in load_sample_rows(dataset, "embeddings")
    }
    expected = brute_force_neighbours(vectors, [n for n in vectors if n % 20 == 0], 20)
    result = queries.nearest_vectors(spark, dataset)
    actual = rows_of(result)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert count_by_columns(actual, "query_id", "rank") == count_by_columns(
        expected, "query_id", "rank"
    )
    true_positives = count_by_columns(actual, "query_id", "vec_id") & count_by_columns(
        expected, "query_id", "vec_id"
    )
    assert len(true_positives) >= 0.95 * len(expected)
    for row in actual:
        exact_score = np.dot(vectors[row["query_id"]], vectors[row["vec_id"]])
        assert row["score"] == pytest.approx(exact_score, abs=1e-14)
