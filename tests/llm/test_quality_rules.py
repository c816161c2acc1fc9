"""Test rule signals against a pure-Python reference and host filtering on synthetic hosts."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import SKEW_SETTINGS, assert_matches_sql, rows_of, settings
from tests.llm.corpora import (
    make_corpus_df,
    make_doc,
    make_edge_case_rows,
    generate_text,
    count_by_columns,
    split_words,
)
from wardlens.llm import quality_rules, queries, queries_sql
from wardlens.llm.quality_rules import SIGNALS


def plain_signals(row):
    text = row["text"] or ""
    words = split_words(row["text"])
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    return {
        **row,
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def test_signals_match_reference_on_edge_case_and_repetitive_texts(spark):
    rng = random.Random(5)
    passage = generate_text(9, 15)
    texts = [
        " ".join(rng.choices(["a", "b", "b\n"], k=rng.randrange(60)))
        for _ in range(200)
    ]
    boundary_texts = [generate_text(1, 19), generate_text(1, 20)]
    boundary_texts += [
        f"{passage} {generate_text(3, gap_words)} {passage}" for gap_words in (69, 70)
    ]
    rows = make_edge_case_rows() + [
        make_doc(1000 + n, text) for n, text in enumerate(texts + boundary_texts)
    ]
    expected = list(map(plain_signals, rows))
    columns = ["doc_id", *SIGNALS, "base_failed"]
    assert [row["base_failed"] for row in expected[-4:]] == [True, False, True, False]
    result_df = quality_rules.apply_rules(make_corpus_df(spark, rows))
    assert count_by_columns(result_df, *columns) == count_by_columns(expected, *columns)


@pytest.mark.parametrize("changed", [{}, SKEW_SETTINGS], ids=["broadcast", "salted"])
def test_rejects_low_quality_host_unless_it_has_few_documents(spark, changed):
    def make_pages(source, n_good, n_bad, bad_text="too short"):
        return [(source, generate_text(n, 25)) for n in range(n_good)] + [
            (source, bad_text)
        ] * n_bad

    pages = [
        *(page for n in range(12) for page in make_pages(f"site{n}.example", 18, 2)),
        *make_pages("https://WWW.spam.example/a?b", 3, 20),
        *make_pages("spam.example.", 3, 20, generate_text(1, 25).replace(" ", " ### ")),
        *make_pages("small.example", 1, 2),
        *make_pages(None, 2, 20),
        *make_pages(" ", 1, 20),
    ]
    docs_df = make_corpus_df(
        spark, [make_doc(n, text, source) for n, (source, text) in enumerate(pages)]
    )
    with settings(spark, changed):
        results = rows_of(quality_rules.apply_rules(docs_df))
        filtered_df = quality_rules.filter_by_rules(docs_df)
        assert count_by_columns(filtered_df, "doc_id") == count_by_columns(
            [row for row in results if row["kept"]], "doc_id"
        )
    assert filtered_df.dtypes == docs_df.dtypes
    assert {row["host"] for row in results if row["host_rejected"]} == {"spam.example"}
    kept_per_host = Counter(row["host"] for row in results if row["kept"])
    assert [
        kept_per_host[host] for host in ("spam.example", "small.example", None)
    ] == [0, 1, 3]


def test_fit_prior_recovers_beta_parameters(spark):
    rng = np.random.default_rng(1)
    doc_counts = rng.integers(1, 80, 20_000)
    failures = rng.binomial(doc_counts, rng.beta(4, 16, len(doc_counts)))
    hosts_df = spark.createDataFrame(
        pa.table({"documents": doc_counts, "failures": failures})
    )
    assert quality_rules.fit_prior(hosts_df, 1) == pytest.approx((0.2, 20), rel=0.1)


@pytest.mark.parametrize(
    "texts", [[], [None], [generate_text(1, 30)] * 2], ids=["none", "bad", "good"]
)
def test_handles_empty_and_single_host_input(spark, texts):
    docs_df = make_corpus_df(spark, [make_doc(1, text) for text in texts])
    assert [row["kept"] for row in rows_of(quality_rules.apply_rules(docs_df))] == [
        *map(bool, texts)
    ]


def test_verdicts_match_sql_and_signals_need_no_udf_or_shuffle(spark, dataset, capsys):
    assert_matches_sql(
        queries.rule_verdicts(spark, dataset), dataset, queries_sql.RULE_VERDICTS
    )
    quality_rules.compute_signals(
        queries.read_table(spark, dataset, "documents")
    ).explain()
    plan = capsys.readouterr().out
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
    assert plan.count("split(") == 1
