"""Test stupid-backoff scores against a reference implementation of the recursive definition."""

import math
from collections import Counter

import pytest

from tests.helpers import assert_matches_sql, assert_same_rows, index_by_key, rows_of
from tests.llm.corpora import (
    make_corpus_df,
    make_doc,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from wardlens.llm import backoff_lm, queries, queries_sql
from wardlens.llm.backoff_lm import CountTables

ROWS = make_edge_case_rows() + [
    make_doc(1000 + n, generate_text(n, 60, vocabulary=12).title()) for n in range(30)
]


def lowercase_per_char(text):
    """Lowercase per character and split into words; the model ignores case context and expansions."""
    return split_words("".join(char.lower()[0] for char in text or ""))


def reference_ngram_counts(text, order):
    words = lowercase_per_char(text)
    counts = Counter({(): len(words)})
    for n in range(1, order + 1):
        counts.update(zip(*(words[offset:] for offset in range(n))))
    return counts


def reference_score(row, get_count, order, backoff):
    words = lowercase_per_char(row["text"])
    log10_score = 0.0
    hits = [0] * (order + 1)
    for end in range(1, len(words) + 1):
        ngram = tuple(words[max(0, end - order) : end])
        factor = 1.0
        while ngram and not get_count(ngram):
            ngram, factor = ngram[1:], factor * backoff
        ratio = (
            get_count(ngram) / get_count(ngram[:-1])
            if ngram
            else 1 / max(get_count(()), 1)
        )
        log10_score += math.log10(factor * ratio)
        hits[len(ngram)] += 1
    perplexity = 10 ** (-log10_score / len(words)) if words else None
    metrics = {
        "n_words": len(words),
        "log10_score": log10_score,
        "perplexity": perplexity,
        "hits": hits,
    }
    return {"doc_id": row["doc_id"], **metrics}


def test_leave_one_out_scores_match_reference_on_edge_cases(spark):
    doc_counts = [reference_ngram_counts(row["text"], 4) for row in ROWS]
    corpus_counts = Counter()
    for counts in doc_counts:
        corpus_counts.update(counts)
    expected = [
        reference_score(row, lambda ngram: corpus_counts[ngram] - counts[ngram], 4, 0.3)
        for row, counts in zip(ROWS, doc_counts)
    ]
    assert_same_rows(
        backoff_lm.score_corpus(make_corpus_df(spark, ROWS).repartition(3), 4, 0.3),
        expected,
    )
    assert all(any(row["hits"][n] for row in expected) for n in range(5))


def test_scores_new_documents_with_saved_counts(spark, tmp_path):
    training_rows = [
        make_doc(n, "the ward is quiet " * 200 + generate_text(n, 80, vocabulary=12))
        for n in range(9)
    ]
    backoff_lm.count_ngrams(
        make_corpus_df(spark, training_rows), str(tmp_path), order=2, min_count=2
    )
    counts = sum(
        (reference_ngram_counts(row["text"], 2) for row in training_rows), Counter()
    )
    rows = [
        *ROWS,
        make_doc(-100, "The ward is quiet"),
        make_doc(-101, "quiet is ward the"),
    ]

    scores = backoff_lm.score_documents(
        make_corpus_df(spark, rows), CountTables.load(spark, str(tmp_path))
    )
    expected = [
        reference_score(row, lambda ngram: counts[ngram] * (counts[ngram] > 1), 2, 0.4)
        for row in rows
    ]
    assert_same_rows(scores, expected)
    fluent, scrambled = map(
        index_by_key(scores.filter("doc_id < -99"), "doc_id").get, (-100, -101)
    )
    assert 3 * fluent["perplexity"] < scrambled["perplexity"]


@pytest.mark.parametrize("rows", [[], [make_doc(1, None)]], ids=["no rows", "no words"])
def test_handles_corpus_without_words(spark, rows):
    scores = rows_of(backoff_lm.score_corpus(make_corpus_df(spark, rows), order=2))
    assert scores == [reference_score(row, None, 2, 0.4) for row in rows]


def test_sample_scores_match_reference_sql(spark, small_dataset):
    scores = queries.backoff_scores(spark, small_dataset)
    assert_matches_sql(scores, small_dataset, queries_sql.BACKOFF_SCORES)
