"""Distributed connected components for graphs too large for a single machine."""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.tasks import Batches, map_batches
from wardlens.plans.lookups import salted_join
from wardlens.plans.scratch import checkpoint

LINKS_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Map each ``node`` in the edge list ``(a, b)`` to its component's representative ``label``.

    The graph is contracted until no edges remain. In each iteration, tasks convert their edges to
    star graphs, and every node merges into the lowest-ranked of itself and its neighbors. Ranks are
    rehashed every iteration, so the iteration count is logarithmic even for a path graph. A node's
    edges never need to be collected into a single task, and each iteration is checkpointed.
    """
    edges = checkpoint(edges.select("a", "b").filter("a != b"))
    labels = edges.select(F.col("a").alias("node"), F.col("a").alias("label")).limit(0)
    for iteration in count():
        if not (num_edges := edges.count()):
            return labels
        star_edges = checkpoint(
            _contract_to_stars(
                edges.coalesce(-(-num_edges // links_per_task)),
                iteration,
                links_per_task,
            )
        )
        endpoints = star_edges.select(F.explode(F.array("a", "b")).alias("node"), "a")
        min_rank_label = F.min_by("a", F.xxhash64(F.lit(iteration), "a")).alias("label")
        node_mapping = checkpoint(endpoints.groupBy("node").agg(min_rank_label))

        labels = (
            checkpoint(_relabel_nodes(labels, "label", node_mapping))
            if iteration
            else node_mapping
        )
        remaining_edges = _relabel_nodes(
            _relabel_nodes(star_edges, "a", node_mapping), "b", node_mapping
        ).filter("a != b")
        canonical_edges = remaining_edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        edges = checkpoint(canonical_edges.distinct())


def label_local_components(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label each node ``0 .. num_nodes - 1`` with the smallest node in its connected component."""
    labels = np.arange(num_nodes)
    while (is_unmerged := labels[a] != labels[b]).any():
        a = labels[a[is_unmerged]]
        b = labels[b[is_unmerged]]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
    return labels


def _contract_to_stars(
    edges: DataFrame, iteration: int, links_per_task: int
) -> DataFrame:
    """Rewrite each task-local component as a star centered on its lowest-ranked node ``a``."""

    def contract(edge_batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        a, b, rank_a, rank_b = (
            column.to_numpy() for column in pa.Table.from_batches(edge_batches)
        )
        ranks = np.concatenate([rank_a, rank_b])
        _, first_idx, endpoint_idx = np.unique(
            ranks, return_index=True, return_inverse=True
        )
        nodes = np.concatenate([a, b])[first_idx]
        centers = nodes[
            label_local_components(
                len(nodes), endpoint_idx[: len(a)], endpoint_idx[len(a) :]
            )
        ]
        return pa.record_batch(
            {"a": centers[centers != nodes], "b": nodes[centers != nodes]}
        )

    def contract_partition(batches: Batches) -> Batches:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= links_per_task:
                yield contract(buffer)
                buffer = []
        if buffer:
            yield contract(buffer)

    # xxhash64 is a bijection on a single 64-bit value, so node ranks never collide.
    rank_cols = [
        F.xxhash64(F.lit(iteration), endpoint).alias(f"rank_{endpoint}")
        for endpoint in "ab"
    ]
    return map_batches(
        edges.select("a", "b", *rank_cols), contract_partition, "a bigint, b bigint"
    )


def _relabel_nodes(df: DataFrame, column: str, node_mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with the node it was merged into, if any."""
    joined_df = salted_join(
        df, node_mapping.toDF(column, "merged_into"), [column], "left"
    )
    return joined_df.withColumn(column, F.coalesce("merged_into", column)).select(
        *df.columns
    )
