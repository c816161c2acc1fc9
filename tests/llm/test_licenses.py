"""Test license scanning against a brute-force comparison of every passage with every template."""

import random
import re
import textwrap
from fractions import Fraction
from itertools import groupby

import pytest

from tests.helpers import index_by_key, rows_of
from tests.llm.corpora import (
    make_corpus_df,
    make_doc,
    make_edge_case_rows,
    generate_text,
    load_sample_rows,
    count_by_columns,
)
from wardlens.llm import licenses, queries
from wardlens.llm.license_templates import Template, standard_templates

TEMPLATES = standard_templates()


def longest(license_id):
    return max(
        (template.text for template in TEMPLATES if template.license_id == license_id),
        key=len,
    )


def bigrams(text):
    words = re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens"))
    return set(zip(words, words[1:]))


def passages(text, all_template_bigrams):
    def is_candidate(indexed_sentence):
        sentence_bigrams = bigrams(indexed_sentence[1])
        return 3 * len(sentence_bigrams & all_template_bigrams) >= 2 * len(
            sentence_bigrams
        )

    yield "text", 0, text
    paragraphs = re.split(r"\n[ \t\r]*\n", text)
    sentences = re.split(r"\n|[.!?] (?!\d)", text)
    for scope, parts in (("paragraph", paragraphs), ("sentence", sentences)):
        yield from (
            (scope, *indexed_part)
            for indexed_part in enumerate(parts)
            if len(parts) > 1
        )
    for is_candidate_run, run in groupby(enumerate(sentences), is_candidate):
        positions, parts = zip(*run)
        if is_candidate_run and sum(bool(bigrams(part)) for part in parts) > 1:
            yield "run", positions[0], " ".join(parts)


def test_pruning_preserves_all_matches(spark):
    rng, rows = random.Random(4), []
    for doc_id, template in enumerate(rng.sample(TEMPLATES, 60) + TEMPLATES[:1]):
        words = template.text.split(" ")
        for _ in range(rng.randrange(len(words) // 5 + 2)):
            index = rng.randrange(len(words))
            words[index : index + rng.randrange(2)] = ["other"] * rng.randrange(3)
        rows.append(
            make_doc(
                doc_id, rng.choice(["", "Intro.\n", "Intro\n\n"]) + " ".join(words)
            )
        )
    rows += [make_doc(100 + n, longest("MIT")[: -60 * n]) for n in range(1, 9)]

    template_bigrams = [bigrams(template.text) for template in TEMPLATES]
    expected = []
    name_bigrams = [bigrams(template.name) for template in TEMPLATES]
    for row in rows:
        for scope, position, passage in passages(
            row["text"], set().union(*template_bigrams)
        ):
            passage_bigrams = bigrams(passage)
            candidates = [
                t
                for t, name in zip(template_bigrams, name_bigrams)
                if passage_bigrams & name or not name
            ]
            dice = max(
                Fraction(2 * len(passage_bigrams & t), len(passage_bigrams) + len(t))
                for t in candidates
            )
            if dice >= Fraction(4, 5):
                expected.append((row["doc_id"], scope, position, float(dice)))
    matches = licenses.match_passages(make_corpus_df(spark, rows))
    actual = count_by_columns(matches, "doc_id", "scope", "position", "dice")
    assert sorted(actual.elements()) == sorted(expected)
    assert 20 < len({match[0] for match in expected}) < len(rows)
    assert any(match[3] == 0.8 for match in expected)
    assert {match[1] for match in expected} == set(licenses.SCOPES)


def test_detects_wrapped_and_embedded_licenses(spark):
    header = textwrap.indent(longest("BSD-2-Clause"), " * ", lambda line: True)
    notice = "This work is licensed under the GNU General Public License, version 2."
    embedded_texts = {
        "BSD-3-Clause": f"\n\n{longest('BSD-3-Clause')}\n\n",
        "BSD-2-Clause": f"\n/*\n{header}\n */\n",
        "GPL-2.0": f"{textwrap.fill(notice, 28)} ",
        "GPL-3.0": f"{textwrap.fill(notice.replace('2', '3'), 60)} ",
        "ISC": f"{textwrap.fill(longest('ISC'), 40)} ",
    }
    rows = [
        make_doc(n, f"{generate_text(n, 400)}. {text}{generate_text(9, 400)}")
        for n, text in enumerate(embedded_texts.values())
    ]
    unknown_license_doc = make_doc(99, "This work is licensed under the EUPL.")
    scan = index_by_key(
        licenses.scan_licenses(make_corpus_df(spark, [*rows, unknown_license_doc])),
        "doc_id",
    )
    assert [scan[n]["licenses"] for n in range(len(rows))] == [
        [license_id] for license_id in embedded_texts
    ]
    assert scan[99]["licenses"] == []


def test_detects_notices_headers_and_license_files_among_edge_cases(spark):
    comment_header = "\n".join(
        f"# {line}" for line in longest("Apache-2.0").splitlines()
    )
    cases = {
        900: (f"Copyright 2020 A. Person\n\n{longest('MIT')}", ["MIT"], "permissive"),
        901: (
            f"{comment_header}\n\n{generate_text(1, 900)}",
            ["Apache-2.0"],
            "permissive",
        ),
        902: (longest("BSD-3-Clause").upper(), ["BSD-3-Clause"], "permissive"),
        903: (longest("GPL-2.0"), ["GPL-2.0"], "copyleft"),
        904: (
            f"{generate_text(2, 20_000)}. Licenced under CC BY-SA 4.0! Go",
            ["CC-BY-SA-4.0"],
            "copyleft",
        ),
        905: (
            "SPDX-License-Identifier: MIT\n(c) 2020 Someone. All rights reserved.",
            ["All-Rights-Reserved", "MIT"],
            "reserved",
        ),
        906: ("She lost her licence under the bridge near MIT.", [], None),
    }
    rows = (
        make_edge_case_rows()
        + [make_doc(doc_id, text) for doc_id, (text, *_) in cases.items()] * 2
    )
    scan = index_by_key(licenses.scan_licenses(make_corpus_df(spark, rows)), "doc_id")
    assert scan.keys() == {row["doc_id"] for row in rows}
    for doc_id, row in scan.items():
        assert (row["licenses"], row["terms"]) == cases.get(doc_id, (None, [], None))[
            1:
        ]
    assert (scan[905]["license_id"], scan[905]["dice"]) == ("All-Rights-Reserved", 1.0)
    assert (scan[906]["license_id"], scan[906]["dice"]) == (None, None)


def test_handles_custom_templates_empty_inputs_and_invalid_threshold(spark):
    docs = make_corpus_df(spark, [make_doc(1, "For ward use only, please")])
    custom_templates = [
        Template("House", "internal", "For ward use only"),
        Template("Short", "x", "Word"),
    ]
    (row,) = rows_of(licenses.scan_licenses(docs, custom_templates))
    assert (row["license_id"], row["terms"], row["dice"]) == (
        "House",
        "internal",
        6 / 7,
    )
    assert licenses.match_passages(docs, []).count() == 0
    assert (
        licenses.scan_licenses(make_corpus_df(spark, []), custom_templates).count() == 0
    )
    with pytest.raises(ValueError):
        licenses.match_passages(docs, threshold=0)


def test_detects_all_sample_notices_without_python_udfs_or_cross_joins(
    spark, small_dataset, capsys
):
    license_by_phrase = {
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "General Public License": "GPL-3.0",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "All rights reserved": "All-Rights-Reserved",
    }
    expected = {
        row["doc_id"]: sorted(
            license_id
            for phrase, license_id in license_by_phrase.items()
            if phrase in row["text"]
        )
        for row in load_sample_rows(small_dataset)
    }
    scan = queries.license_scan(spark, small_dataset)
    assert {
        doc_id: row["licenses"] for doc_id, row in index_by_key(scan, "doc_id").items()
    } == expected
    assert any(expected.values())
    scan.explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )
