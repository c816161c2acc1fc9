"""Patient segmentation: k-means on condition burden, polypharmacy and utilization."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.numbers import rounded_mean
from wardlens.models.logistic import (
    WEIGHT_COLUMN,
    assemble_features,
    compress_to_weighted_rows,
)
from wardlens.plans.frames import map_concurrently, create_literal_df
from wardlens.plans.scratch import checkpoint
from wardlens.sources.store import Store

MODEL_NAME = "patient_segments"
COUNT_FEATURES = ["total_conditions", "total_medications", "total_visits"]

_CELLS_PER_TASK = 250_000

Point = tuple[float, ...]


@dataclass(frozen=True)
class SegmentModel:
    """The mean and standard deviation of each feature, and the standardized cluster centroids.

    Segments are numbered from 1, lowest burden first. A model without centroids is unfitted.
    """

    means: Point = (0.0,) * len(COUNT_FEATURES)
    spreads: Point = (1.0,) * len(COUNT_FEATURES)
    centres: tuple[Point, ...] = ()
    training_rows: int = 0

    def standardized(self) -> list[str]:
        """Return SQL expressions that standardize the count features to z-scores."""
        scaling = zip(COUNT_FEATURES, self.means, self.spreads)
        return [
            f"({feature} - {mean!r}D) / {stddev!r}D"
            for feature, mean, stddev in scaling
        ]

    def nearest(self) -> str:
        """Return SQL for a struct of the nearest centroid's squared ``distance`` and ``number``."""
        candidates = []
        for segment_id, centroid in enumerate(self.centres, start=1):
            squared_diffs = (
                f"pow({value} - {coord!r}D, 2)"
                for value, coord in zip(self.standardized(), centroid)
            )
            candidates.append(
                f"struct({' + '.join(squared_diffs)} AS distance, {segment_id}L AS number)"
            )
        return f"array_min(array({', '.join(candidates)}))"

    def formula(self) -> str:
        """Return a SQL expression for a row's segment id; null if unfitted."""
        return f"{self.nearest()}.number" if self.centres else "CAST(NULL AS BIGINT)"

    def assign(self, patient_features: DataFrame) -> DataFrame:
        """Return the persons with a known age, with their ``segment_id``; empty if unfitted."""
        persons = patient_features.filter(
            F.col("age").isNotNull() & F.lit(bool(self.centres))
        )
        return persons.withColumn("segment_id", F.expr(self.formula()))

    def save(self, store: Store, name: str = MODEL_NAME) -> DataFrame:
        """Save the model as a table with one row per segment and return it."""
        scaling = {"means": list(self.means), "spreads": list(self.spreads)}
        centroids = F.lit([list(centroid) for centroid in self.centres]).cast(
            "array<array<double>>"
        )
        table = create_literal_df(store.spark, [scaling]).select(
            F.posexplode(centroids).alias("segment_id", "centre"),
            *scaling,
            F.lit(self.training_rows).cast("bigint").alias("training_rows"),
        )
        return store.replace(
            name, table.withColumn("segment_id", F.col("segment_id") + 1)
        )

    @classmethod
    def load(cls, store: Store, name: str = MODEL_NAME) -> "SegmentModel":
        """Load the model stored under ``name``."""
        rows = sorted(store.read(name).collect())
        if not rows:
            return cls()
        first_row = rows[0]
        centroids = tuple(tuple(row.centre) for row in rows)
        return cls(
            tuple(first_row.means),
            tuple(first_row.spreads),
            centroids,
            first_row.training_rows,
        )


def fit(
    patient_features: DataFrame, num_segments: int = 5, num_runs: int = 3
) -> SegmentModel:
    """Cluster the persons with a known age, keeping the best of ``num_runs`` seeded runs."""
    weighted_df = compress_to_weighted_rows(
        patient_features.filter(F.col("age").isNotNull()), COUNT_FEATURES
    )

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * F.col(WEIGHT_COLUMN)) / F.sum(WEIGHT_COLUMN)

    feature_cols = [F.col(name).cast("double") for name in COUNT_FEATURES]
    num_points, num_persons, means, mean_squares = weighted_df.agg(
        F.count("*"),
        F.sum(WEIGHT_COLUMN),
        F.array(*(weighted_mean(col) for col in feature_cols)),
        F.array(*(weighted_mean(col * col) for col in feature_cols)),
    ).first()
    if not num_points:
        return SegmentModel()
    variances = (
        mean_square - mean**2 for mean_square, mean in zip(mean_squares, means)
    )
    scaling = tuple(means), tuple(
        variance**0.5 if variance > 0 else 1.0 for variance in variances
    )

    scaled_features = assemble_features(SegmentModel(*scaling).standardized())

    def build_model(centroids: Iterable[np.ndarray]) -> SegmentModel:
        points = (tuple(centroid.tolist()) for centroid in centroids)
        return SegmentModel(
            *scaling, tuple(sorted(points, key=lambda p: (sum(p), p))), num_persons
        )

    if num_points <= num_segments:
        return build_model(
            row.features.toArray()
            for row in weighted_df.select(scaled_features).collect()
        )

    # Seeded runs are reproducible only if partitioning and row order are deterministic.
    training_df = checkpoint(
        weighted_df.repartition(1 + num_points // _CELLS_PER_TASK, *COUNT_FEATURES)
        .sortWithinPartitions(*COUNT_FEATURES)
        .select(scaled_features, WEIGHT_COLUMN)
    )

    def fit_kmeans(seed: int) -> SegmentModel:
        estimator = KMeans(
            k=num_segments,
            weightCol=WEIGHT_COLUMN,
            seed=seed,
            initSteps=num_segments,
            maxIter=100,
            tol=1e-3,
        )
        return build_model(estimator.fit(training_df).clusterCenters())

    def model_cost(model: SegmentModel) -> Column:
        """Rank by most non-empty segments, then least mean squared distance. Lower is better."""
        nearest = F.expr(model.nearest())
        num_nonempty = F.size(F.collect_set(nearest["number"]))
        return F.struct(-num_nonempty, F.round(weighted_mean(nearest["distance"]), 9))

    models = map_concurrently(weighted_df.sparkSession, fit_kmeans, range(num_runs))
    costs = weighted_df.agg(*(model_cost(model) for model in models)).first()
    return models[costs.index(min(costs))]


def summarize_segments(segmented: DataFrame) -> DataFrame:
    """Return each segment's patient count and feature averages, largest segment first."""
    return (
        segmented.groupBy("segment_id")
        .agg(
            F.count("*").alias("patient_count"),
            rounded_mean(F.col("age"), 0).alias("avg_age"),
            *(
                rounded_mean(F.col(name), 1).alias(name.replace("total", "avg"))
                for name in COUNT_FEATURES
            ),
        )
        .orderBy(F.desc("patient_count"), "segment_id")
    )
