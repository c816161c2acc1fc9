"""Document quality grading with ordinal regression on hashed text features, trained on ratings.

A single weight vector maps each text to a latent score, and ordered thresholds divide the score
range into grades. Each document gets an expected grade for ranking and the probability of reaching
a target grade for filtering. The model is fitted on a bounded sample and applied to every document
without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.llm.columns import documents, restore_original_rows, select_typed_columns
from wardlens.llm.ordinal import fit_ordinal, sigmoid
from wardlens.llm.ragged import Ragged, sizes_to_offsets
from wardlens.llm.tasks import map_texts, ship_package, chunk_text_batches
from wardlens.llm.text_features import Featurizer

# Bounds on the weights' prior standard deviations; features below the lower bound are dropped.
_LEAST_SD, _GREATEST_SD = 0.02, 8.0
_FITS = 5
_MODEL_SCHEMA = "grades array<bigint>, thresholds array<double>, weights array<float>"


@dataclass(frozen=True)
class GradeModel:
    """Ordinal model: sorted ``grades``, the ``thresholds`` between them, and per-bucket weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def tails(self, features: Ragged) -> np.ndarray:
        """Return the tail probability ``P(grade >= g)`` for each text and each grade ``g``."""
        scores = np.bincount(
            features.owners(), self.weights[features.values], len(features)
        )
        return sigmoid(scores[:, None] - np.append(-np.inf, self.thresholds))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a one-row Parquet table."""
        table = pa.table({name: [values] for name, values in vars(self).items()})
        spark.createDataFrame(table).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "GradeModel":
        """Read a saved model."""
        table = spark.read.schema(_MODEL_SCHEMA).parquet(path).toArrow()
        return cls(*(Ragged.of_lists(column).values for column in table.columns))


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = 10_000,
    buckets: int = 2**22,
) -> GradeModel:
    """Fit a model on the documents that have an integer ``grade`` in ``ratings``.

    At most ``max_examples`` rated documents, sampled by id hash, are collected to the driver.
    Ratings with a null id, a null grade or no matching document are ignored. Ratings and rows are
    deduplicated, but each distinct grade of a document counts as a separate example. With no
    ratings the model always predicts grade 0; with one distinct grade it always predicts that one.
    """
    docs_df = documents(docs)
    ratings_df = (
        select_typed_columns(ratings, doc_id="bigint", grade="bigint")
        .dropna()
        .distinct()
    )
    sample_order = [F.xxhash64("doc_id"), "doc_id", "grade"]
    sampled_ratings_df = (
        ratings_df.join(docs_df, "doc_id", "semi")
        .orderBy(*sample_order)
        .limit(max_examples)
    )
    broadcast_featurizer = docs.sparkSession.sparkContext.broadcast(Featurizer(buckets))

    def featurize(batch: pa.RecordBatch) -> dict:
        features = broadcast_featurizer.value.features(batch["text"]).to_binary()
        return {
            "doc_id": batch["doc_id"],
            "grade": batch["grade"],
            "features": features,
        }

    training_df = docs_df.join(F.broadcast(sampled_ratings_df), "doc_id")
    features_df = map_texts(
        training_df, featurize, "doc_id bigint, grade bigint, features binary"
    )
    # The second limit enforces max_examples even if many different texts share an id.
    examples = (
        features_df.distinct()
        .orderBy(*sample_order, "features")
        .limit(max_examples)
        .toArrow()
    )
    features = Ragged.of_binary(examples["features"].combine_chunks(), np.int32)
    return fit_examples(features, examples["grade"].to_numpy(), buckets)


def fit_examples(features: Ragged, labels: np.ndarray, buckets: int) -> GradeModel:
    """Fit a model on a sample of hashed text features and their grade labels.

    Most words are noise and would overfit a small sample, so only significant features get
    weights. The model is refitted several times, using each weight's previous magnitude as its
    prior standard deviation. This concentrates weight on the few predictive features and shrinks
    the many that are merely correlated with them.
    """
    grades, levels = np.unique(labels, return_inverse=True)
    weights = np.zeros(buckets, np.float32)
    if len(grades) < 2:
        return GradeModel(
            grades if len(grades) else np.zeros(1, np.int64), np.empty(0), weights
        )
    # A feature that occurs in only one example cannot generalise to other texts.
    selected = (
        np.bincount(_deduplicate_features(features).values, minlength=buckets) > 1
    )
    selected[selected] = _find_significant_features(
        _select_features(_deduplicate_features(features), selected), levels
    )
    weights[selected] = 1
    for _ in range(_FITS):
        selected = np.abs(weights) > _LEAST_SD
        prior_sd = np.abs(weights[selected]).clip(max=_GREATEST_SD)
        weights[:] = 0
        weights[selected], thresholds = fit_ordinal(
            _select_features(features, selected), levels, prior_sd
        )
    return GradeModel(grades, thresholds, weights)


def grade_documents(
    docs: DataFrame,
    model: GradeModel,
    min_grade: int | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``expected_grade``, ``tail_probability`` and ``kept`` for each row.

    ``tail_probability`` is the probability of ``min_grade`` or higher; ``min_grade`` defaults to
    the model's highest grade. ``kept`` is true if that probability is at least ``min_probability``.
    Every row is scored on its full text, including duplicates and rows with a null id. Null or
    empty text has no features, so only the thresholds determine its grade. Empty input produces
    no rows.
    """
    graded_df = _with_grade_predictions(
        documents(docs), model, min_grade, min_probability
    )
    return graded_df.select("doc_id", "verdict.*")


def filter_by_grade(
    docs: DataFrame,
    model: GradeModel,
    min_grade: int | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the rows that ``grade_documents`` marks as ``kept``, with their original columns."""
    graded_df = _with_grade_predictions(
        documents(docs, keep_row=True), model, min_grade, min_probability
    )
    return restore_original_rows(graded_df.filter("verdict.kept"), docs)


def _with_grade_predictions(
    df: DataFrame, model: GradeModel, min_grade: int | None, min_probability: float
) -> DataFrame:
    ship_package(df.sparkSession)
    broadcast_state = df.sparkSession.sparkContext.broadcast(
        (model, Featurizer(len(model.weights)))
    )
    min_grade_index = np.searchsorted(
        model.grades, model.grades[-1] if min_grade is None else min_grade
    )

    @F.arrow_udf("expected_grade double, tail_probability double, kept boolean")
    def predict(texts: pa.Array) -> pa.Array:
        fitted_model, featurizer = broadcast_state.value
        batches = chunk_text_batches([pa.record_batch({"text": texts})])
        tail_probs = np.vstack(
            [
                fitted_model.tails(featurizer.features(batch["text"]))
                for batch in batches
            ]
        )
        expected_grades = tail_probs @ np.diff(fitted_model.grades, prepend=0)
        probs = (
            tail_probs[:, min_grade_index]
            if min_grade_index < len(fitted_model.grades)
            else np.zeros(len(tail_probs))
        )
        field_names = ["expected_grade", "tail_probability", "kept"]
        return pa.StructArray.from_arrays(
            [expected_grades, probs, probs >= min_probability], field_names
        )

    return df.withColumn("verdict", predict("text"))


def _deduplicate_features(examples: Ragged) -> Ragged:
    """Remove duplicate features within each example. Features must already be sorted."""
    is_first = np.ones(len(examples.values) + 1, bool)
    is_first[1:-1] = examples.values[1:] != examples.values[:-1]
    is_first[examples.bounds] = True
    return Ragged(
        examples.values[is_first[:-1]], sizes_to_offsets(is_first)[examples.bounds]
    )


def _select_features(examples: Ragged, feature_mask: np.ndarray) -> Ragged:
    """Keep only the features in ``feature_mask`` and reindex them consecutively."""
    is_selected = feature_mask[examples.values]
    new_indices = np.cumsum(feature_mask, dtype=np.int32) - 1
    return Ragged(
        new_indices[examples.values[is_selected]],
        sizes_to_offsets(is_selected)[examples.bounds],
    )


def _find_significant_features(examples: Ragged, levels: np.ndarray) -> np.ndarray:
    """Return a mask of the features that pass a G-test adjusted for multiple comparisons."""
    level_counts = np.bincount(levels)
    num_features = examples.values.max(initial=-1) + 1
    cell_indices = examples.values * len(level_counts) + levels[examples.owners()]
    present_counts = np.bincount(
        cell_indices, minlength=num_features * len(level_counts)
    ).reshape(-1, len(level_counts))
    g_statistic = np.zeros(num_features)
    for observed in (present_counts, level_counts - present_counts):
        expected = np.outer(observed.sum(axis=1), level_counts / len(levels))
        g_statistic += 2 * (
            observed * np.log(observed.clip(1) / expected.clip(1e-9))
        ).sum(axis=1)
    return g_statistic > np.log(max(num_features, 1)) + len(level_counts) - 3
