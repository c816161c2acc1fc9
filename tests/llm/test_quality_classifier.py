"""Tests for the ordinal quality classifier: parameter recovery and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import column_by_key, index_by_key, rows_of
from tests.llm.corpora import (
    make_corpus_df,
    make_doc,
    make_edge_case_rows,
    generate_text,
    count_by_columns,
    with_conflicting_columns,
)
from wardlens.llm import quality_classifier, queries
from wardlens.llm.ordinal import fit_ordinal
from wardlens.llm.quality_classifier import GradeModel
from wardlens.llm.ragged import Ragged, sizes_to_offsets
from wardlens.llm.text_features import Featurizer

BUCKETS = 2**16


def make_text_for_grade(grade, seed):
    """Generate all-caps text for grade 1, prose with an insult for 3, or clean prose for 5."""
    clean_text = generate_text(seed, 60)
    return {
        1: clean_text.upper().replace(" ", "!! "),
        3: f"{clean_text} nitwit",
        5: clean_text,
    }[grade]


def make_ratings_df(spark, pairs):
    schema = pa.schema({"doc_id": pa.int64(), "grade": pa.int64()})
    rows = [{"doc_id": doc_id, "grade": grade} for doc_id, grade in pairs]
    return with_conflicting_columns(
        spark.createDataFrame(pa.Table.from_pylist(rows, schema))
    )


@pytest.fixture(scope="module")
def model(spark):
    grades = {1000 + n: [1, 3, 5, 5][n % 4] for n in range(160)}
    rows = make_edge_case_rows() + [
        make_doc(n, make_text_for_grade(grade, n)) for n, grade in grades.items()
    ]
    edge_case_ratings = [(None, 9), (1000, None), (77_777, 9), (1000, 1)]
    ratings_df = make_ratings_df(spark, [*grades.items(), *edge_case_ratings])
    return quality_classifier.fit_quality_model(
        make_corpus_df(spark, rows), ratings_df, 120, BUCKETS
    )


def test_fit_ordinal_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    feature_mask = rng.random((20_000, 5)) < 0.4
    weights = np.array([2, -1.5, 0.7, 0, -0.3])
    thresholds = np.array([-1, 0.2, 2])
    levels = np.searchsorted(
        thresholds, feature_mask @ weights + rng.logistic(size=len(feature_mask))
    )
    examples = Ragged(
        np.nonzero(feature_mask)[1], sizes_to_offsets(feature_mask.sum(axis=1))
    )
    fitted = fit_ordinal(examples, levels, np.full(5, 10.0))
    assert np.concatenate(fitted) == pytest.approx([*weights, *thresholds], abs=0.1)


def test_featurizer_does_not_truncate_long_text():
    texts = pa.array(
        [generate_text(1, 50_000), generate_text(1, 50_000) + " Nitwit!", "nitwit", ""]
    )
    features = Featurizer(2**22).features(texts)
    without_word, with_word, word_only, empty = (set(features[row]) for row in range(4))
    assert len(with_word - without_word) == 2
    assert with_word - without_word < word_only
    assert not empty


def test_word_forms_share_stem_and_term_frequency_is_capped_at_two():
    texts = [
        "nitwit",
        "Nitwits",
        *(f"{generate_text(1, 200)}{' nitwit and' * n}" for n in (1, 2, 5)),
    ]
    features = Featurizer(2**22).features(pa.array(texts))
    (stem,) = set(features[0]) & set(features[1])
    assert [list(features[row]).count(stem) for row in (2, 3, 4)] == [1, 2, 2]


def test_uninformative_features_predict_class_priors():
    features = Featurizer(BUCKETS).features(pa.array(["", "same words"] * 4))
    model = quality_classifier.fit_examples(
        features, np.repeat([1, 2, 2, 2], 2), BUCKETS
    )
    assert model.tails(features)[:, 1] == pytest.approx(0.75, abs=0.01)


def test_reloaded_model_grades_unseen_documents(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    loaded_model = GradeModel.load(spark, str(tmp_path / "model"))
    assert loaded_model.grades.tolist() == [1, 3, 5]
    assert loaded_model.thresholds[0] < loaded_model.thresholds[1]

    docs_df = make_corpus_df(
        spark, [make_doc(grade, make_text_for_grade(grade, 5)) for grade in (1, 3, 5)]
    )
    for min_grade, expected_grades in (
        (None, [5]),
        (2, [3, 5]),
        (0, [1, 3, 5]),
        (6, []),
    ):
        graded = index_by_key(
            quality_classifier.grade_documents(docs_df, loaded_model, min_grade),
            "doc_id",
        )
        assert (
            sorted(grade for grade, row in graded.items() if row["kept"])
            == expected_grades
        )
        assert all(
            abs(row["expected_grade"] - grade) < 0.3 for grade, row in graded.items()
        )


def test_grades_all_edge_case_rows_and_filter_preserves_values(spark, model):
    rows = [*make_edge_case_rows(), make_doc(9, make_text_for_grade(1, 1))]
    docs_df = make_corpus_df(spark, rows)
    graded = rows_of(quality_classifier.grade_documents(docs_df, model))
    assert [row["doc_id"] for row in graded] == [row["doc_id"] for row in rows]
    assert all(1 <= row["expected_grade"] <= 5 for row in graded)
    assert graded[0]["tail_probability"] == graded[1]["tail_probability"]

    filtered_df = quality_classifier.filter_by_grade(docs_df, model)
    expected = [row for row, prediction in zip(rows, graded) if prediction["kept"]]
    assert filtered_df.dtypes == docs_df.dtypes
    assert count_by_columns(
        filtered_df, "doc_id", "text", "source"
    ) == count_by_columns(expected, "doc_id", "text", "source")
    assert 0 < len(expected) < len(rows)
    assert (
        quality_classifier.filter_by_grade(make_corpus_df(spark, []), model).count()
        == 0
    )


@pytest.mark.parametrize(
    "pairs", [[], [(500, 4), (501, 4)]], ids=["no ratings", "one grade"]
)
def test_model_with_fewer_than_two_grades_keeps_all_rows(spark, pairs):
    docs_df = make_corpus_df(spark, make_edge_case_rows())
    model = quality_classifier.fit_quality_model(
        docs_df, make_ratings_df(spark, pairs), buckets=BUCKETS
    )
    assert quality_classifier.filter_by_grade(docs_df, model).count() == len(
        make_edge_case_rows()
    )


def test_labels_to_ratings_maps_flags_to_grades(spark):
    flags = {"quality": [0, 0, 1, 1, 1, None], "toxic": [1, None, 1, 0, None, 0]}
    labels_df = spark.createDataFrame(pa.table({"doc_id": range(6), **flags}))
    grades = column_by_key(queries.labels_to_ratings(labels_df), "doc_id", "grade")
    assert grades == {0: 0, 1: 0, 2: 1, 3: 2, 4: None, 5: None}


def test_held_out_accuracy_on_sample_data(spark, dataset):
    larger_dataset = dataset.replace("sf0.01", "sf0.1")
    docs_df = queries.read_table(spark, larger_dataset, "documents")
    ratings_df = queries.labels_to_ratings(
        queries.read_table(spark, larger_dataset, "labels")
    )
    model = quality_classifier.fit_quality_model(
        docs_df, ratings_df.filter("doc_id % 4 > 0")
    )
    held_out_df = ratings_df.filter("doc_id % 4 = 0")
    graded_df = quality_classifier.grade_documents(
        docs_df.join(held_out_df, "doc_id"), model
    )
    counts = count_by_columns(graded_df.join(held_out_df, "doc_id"), "grade", "kept")
    keep_rates = [
        counts[g, True] / (counts[g, True] + counts[g, False]) for g in range(3)
    ]
    assert keep_rates[0] < 0.05 and keep_rates[1] < 0.2 and keep_rates[2] > 0.99


def test_quality_grades_query_covers_all_sample_documents(spark, dataset):
    graded = index_by_key(queries.quality_grades(spark, dataset), "doc_id")
    ratings = rows_of(
        queries.labels_to_ratings(queries.read_table(spark, dataset, "labels"))
    )
    assert len(graded) == queries.read_table(spark, dataset, "documents").count()
    assert (
        np.mean(
            [graded[row["doc_id"]]["kept"] == (row["grade"] == 2) for row in ratings]
        )
        > 0.9
    )
