"""Test batched Viterbi encoding and trie-based token counts against the SentencePiece library."""

import random
import struct
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tests.helpers import index_by_key, rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    make_edge_case_rows,
    load_sample_rows,
    count_by_columns,
    get_tokenizer_path,
    with_conflicting_columns,
)
from wardlens.llm import piece_coding, queries, token_counts
from wardlens.llm.piece_coding import PieceCoder
from wardlens.llm.piece_model import PieceModel
from wardlens.llm.ragged import Ragged
from wardlens.llm.words import arrow_to_list


@pytest.fixture(scope="module")
def content():
    return Path(get_tokenizer_path(queries.PIECE_MODEL_FILE)).read_bytes()


@pytest.fixture(scope="module")
def model(content):
    return PieceModel(content)


@pytest.fixture(scope="module")
def library(content):
    return SentencePieceProcessor(model_proto=content)


def build_synthetic_model(scores, model_type, byte_fallback, piece_type=1):
    """Serialize a SentencePiece model protobuf with synthetic pieces, field by field."""

    def encode_field(field_number, value):
        return bytes([field_number << 3 | 2, len(value)]) + value

    def encode_piece(name, score, type_id):
        score_and_type = b"\x15" + struct.pack("<f", score) + bytes([0x18, type_id])
        return encode_field(1, encode_field(1, name.encode()) + score_and_type)

    pieces = [
        encode_piece("<unk>", 0, 2),
        encode_piece("<s>", 0, 3),
        encode_piece("</s>", 0, 3),
    ]
    pieces += [
        encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256 * byte_fallback)
    ]
    pieces += [encode_piece(name, score, piece_type) for name, score in scores.items()]
    trainer_spec = encode_field(2, bytes([0x18, model_type, 0x98, 0x02, byte_fallback]))
    return (
        b"".join(pieces)
        + trainer_spec
        + encode_field(3, encode_field(1, b"identity") + b"\x20\x00")
    )


def assert_matches_sentencepiece(content, model, texts):
    expected = SentencePieceProcessor(model_proto=content).encode(texts, num_threads=1)
    assert PieceCoder(model).encode(pa.array(texts)).to_lists().to_pylist() == expected

    words = model.split_words(pa.array(texts))
    pre_tokens, offsets = piece_coding.pre_tokenize(
        model, arrow_to_list(words.distinct)
    )
    tokens_per_word = Ragged(
        token_counts.count_tokens_per_pre_token(model, pre_tokens), offsets
    ).sums()
    counts = Ragged(tokens_per_word[words.texts.values], words.texts.bounds).sums()
    assert counts.tolist() == [len(ids) for ids in expected]


def test_random_piece_sequences_match_sentencepiece(content, model, library):
    rng = random.Random(1)
    pieces = [library.id_to_piece(n).replace("▁", " ") for n in range(259, 32_000)]
    texts = [
        "".join(rng.choices(pieces[: rng.choice([300, 32_000])], k=6))
        for _ in range(3000)
    ]
    whitespace_texts = [
        " " * count + suffix for count in range(50) for suffix in ("", "a", "1")
    ]
    assert_matches_sentencepiece(
        content, model, [*texts, *whitespace_texts, "▁ a▁b", *EDGE_CASE_TEXTS[1:]]
    )


def test_long_character_runs_match_sentencepiece(content, model):
    dna_sequence = "".join(random.Random(5).choices("acgt", k=3000))
    runs = [
        "x" * 1_000_001,
        "ha" * 9001 + "t",
        " " * 5003 + "a",
        "=" * 20_001,
        "abc" * 7000,
        dna_sequence,
    ]
    assert_matches_sentencepiece(content, model, runs)


@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize("seed", range(3))
def test_unigram_model_with_tied_scores_matches_sentencepiece(seed, byte_fallback):
    rng = random.Random(seed)
    names = [
        "▁" * rng.randrange(2) + "".join(rng.choices("abcé", k=n % 5))
        for n in range(150)
    ]
    scores = {name: -rng.randrange(4, 12) / 2 for name in [*"▁abcé", *names] if name}
    content = build_synthetic_model(scores, 1, byte_fallback)
    texts = [
        "".join(rng.choices("aaabbbccé  字x", k=rng.randrange(40))) for _ in range(500)
    ]
    assert_matches_sentencepiece(content, PieceModel(content), texts)


def test_rejects_unsupported_models():
    for scores, model_type, piece_type in (
        ({"a": -1}, 3, 1),
        ({"a": -1}, 1, 4),
        ({"a": -1, "▁": -1, "a▁a": -1}, 1, 1),
        ({"aaa": -1, "aa": -2, "a": -3}, 2, 1),
    ):
        with pytest.raises(ValueError):
            PieceModel(build_synthetic_model(scores, model_type, False, piece_type))


def test_decoding_random_ids_matches_sentencepiece(model, library):
    rng = random.Random(2)
    id_limits = [4, 400, 32_000]
    rows = [
        [rng.randrange(rng.choice(id_limits)) for _ in range(n % 7)]
        for n in range(3000)
    ]
    ids = Ragged.of_lists(pa.array(rows))
    assert PieceCoder(model).decode(ids).to_pylist() == [
        library.decode(row) for row in rows
    ]


def test_shared_prefix_is_scored_once(model):
    pre_tokens, _ = model.cut_words([" inter", " intern", " internal", " interest"])
    with patch.object(model, "advance", wraps=model.advance) as advance_spy:
        assert token_counts.count_tokens_per_pre_token(model, pre_tokens).tolist() == [
            1,
            1,
            1,
            1,
        ]
    n_scored_nodes = sum(len(call.args[0]) for call in advance_spy.call_args_list)
    assert n_scored_nodes == len(" internal") + len("est")


def test_encodes_counts_and_decodes_edge_case_rows(spark, model, library):
    rows = [{**row, "text": row["text"] or ""} for row in make_edge_case_rows()]
    for row in rows:
        row["ids"] = library.encode(row["text"])
        row["n_tokens"], row["n_bytes"] = len(row["ids"]), len(row["text"].encode())
    docs_df = make_corpus_df(spark, make_edge_case_rows())
    encoded_df = piece_coding.encode_documents(docs_df, model)
    decoded_df = piece_coding.decode_documents(
        with_conflicting_columns(encoded_df), model
    )
    for result_df, columns in (
        (encoded_df, ["ids", "n_tokens"]),
        (decoded_df, ["text"]),
        (token_counts.count_tokens(docs_df, model), ["n_tokens", "n_bytes"]),
    ):
        assert count_by_columns(result_df, "doc_id", *columns) == count_by_columns(
            rows, "doc_id", *columns
        )

    totals = index_by_key(
        token_counts.aggregate_token_counts(docs_df, model, by=("source",)), "source"
    )
    for source in (None, "a", "b"):
        source_counts = [row["n_tokens"] for row in rows if row["source"] == source]
        assert (totals[source]["documents"], totals[source]["n_tokens"]) == (
            len(source_counts),
            sum(source_counts),
        )


def test_null_and_out_of_range_ids_decode_as_unknown_piece(spark, model, library):
    id_lists = [None, [], [1, 2], [264, None, -1, 2**40]]
    ids_df = spark.createDataFrame(pa.table({"doc_id": np.arange(4), "ids": id_lists}))
    texts = [
        row["text"] for row in rows_of(piece_coding.decode_documents(ids_df, model))
    ]
    assert texts == ["", "", "", library.decode([264, 0, 0, 0])]


@pytest.mark.parametrize(
    "rows", [[], make_edge_case_rows()[:2]], ids=["no rows", "no words"]
)
def test_handles_input_without_text(spark, model, rows):
    docs_df = make_corpus_df(spark, rows)
    encoded_df = piece_coding.encode_documents(docs_df, model, round_trip=True)
    assert list(count_by_columns(encoded_df, "ids", "round_trip").elements()) == [
        ((), True)
    ] * len(rows)
    counts_df = token_counts.count_tokens(docs_df, model)
    assert list(
        count_by_columns(counts_df, *token_counts.COUNT_COLUMNS).elements()
    ) == [(0, 0, 0)] * len(rows)


def test_queries_match_sentencepiece_on_sample_data(spark, small_dataset, library):
    expected = {
        row["doc_id"]: library.encode(row["text"])
        for row in load_sample_rows(small_dataset)
    }
    encoded = index_by_key(queries.sentencepiece_ids(spark, small_dataset), "doc_id")
    counts = index_by_key(queries.document_token_counts(spark, small_dataset), "doc_id")
    assert encoded.keys() == counts.keys() == expected.keys()
    for doc_id, ids in expected.items():
        assert (encoded[doc_id]["ids"], encoded[doc_id]["round_trip"]) == (ids, True)
        assert counts[doc_id]["n_tokens"] == len(ids)
