"""Tests for document encoding and for writing and reading binary records."""

import random
import struct
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.helpers import assert_same_rows, rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    make_doc,
    make_edge_case_rows,
    load_sample_rows,
    count_by_columns,
    get_tokenizer_path,
)
from wardlens.llm import queries, records
from wardlens.llm.checksums import crc32c
from wardlens.llm.encoder import ID_TYPE, Encoder
from wardlens.llm.words import WordCache, split_on_whitespace


def bitwise_crc32c(message):
    register = 0xFFFFFFFF
    for byte in message:
        register ^= byte
        for _ in range(8):
            register = register >> 1 ^ 0x82F63B78 * (register & 1)
    return register ^ 0xFFFFFFFF


@pytest.fixture(scope="module")
def written(spark, encoder, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("records") / "it's 100% new"
    records.write_records(
        make_corpus_df(spark, make_edge_case_rows()[::-1]),
        str(output_dir),
        encoder,
        shards=4,
    )
    return output_dir


def test_crc32c_matches_reference_across_message_lengths():
    messages = [
        random.Random(size).randbytes(size) for size in [*range(140), 4096, 10_001]
    ]
    assert crc32c(messages).tolist() == [
        bitwise_crc32c(message) for message in messages
    ]
    assert crc32c([b"123456789"]).tolist() == [0xE3069283]


def test_frame_layout_and_corruption_detection_at_every_offset():
    def masked_crc(message):
        crc = bitwise_crc32c(message)
        return struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32)

    (frame,) = records.encode_frames([b"abc"])
    length = struct.pack("<Q", 3)
    assert frame == length + masked_crc(length) + b"abc" + masked_crc(b"abc")
    for offset in range(len(frame)):
        for corrupted in (
            frame[:offset],
            frame[:offset] + bytes([frame[offset] ^ 4]) + frame[offset + 1 :],
        ):
            with pytest.raises(records.CorruptRecord):
                records.decode_frames([corrupted])


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("literal_specials", [False, True])
def test_encoder_matches_full_text_tokenization(name, literal_specials):
    rng = random.Random(3)
    fragments = [
        *"aAΣİ'sé1.!\x01́ͅ \n\t\x1c\x85\xa0字",
        "'ll",
        "<|endoftext|>",
        "ᄒ",
        "ᅡ",
    ]
    fragments_without_soh = [fragment for fragment in fragments if fragment != "\x01"]
    random_texts = (
        "".join(rng.choices(fragments_without_soh if n < 4000 else fragments, k=12))
        for n in range(4100)
    )
    texts = [*EDGE_CASE_TEXTS[1:], *random_texts]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer.encode_special_tokens = literal_specials
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]
    encoder = Encoder.from_file(get_tokenizer_path(name), 7, literal_specials)
    assert encoder.encode(pa.array(texts)).to_lists().to_pylist() == expected


def test_word_cache_eviction_does_not_change_results():
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.extend(words) or map(str.encode, words), capacity=4
    )
    for _ in range(2):
        expanded = cache.expand(
            split_on_whitespace(pa.array(["a b a c", "", "d e"])), "u1"
        )
        assert expanded.to_binary().to_pylist() == [b"abac", b"", b"de"]
    assert cache_misses == [*"abcde", *"cde"]


def test_edge_case_rows_round_trip_in_doc_id_order(spark, written, plain_ids):
    actual = sorted(
        rows_of(records.read_records(spark, str(written))), key=lambda row: row["start"]
    )
    expected = [
        {**row, "ids": np.array(plain_ids(row["text"]), ID_TYPE).tobytes()}
        for row in make_edge_case_rows()
    ]
    assert count_by_columns(actual, "doc_id", "ids") == count_by_columns(
        expected, "doc_id", "ids"
    )
    doc_ids = [row["doc_id"] for row in actual]
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]
    end_offsets = list(accumulate(row["n_tokens"] for row in actual))
    assert [row["start"] for row in actual] == [0, *end_offsets[:-1]]
    assert records.read_manifest(spark, str(written)).count() == 4


def test_shuffled_reads_are_deterministic_per_seed_and_skip_orphaned_shards(
    spark, written
):
    (written / "shards" / "part-000000-999999.tfrecord").write_bytes(b"cut off")
    unshuffled = rows_of(records.read_records(spark, str(written)))
    epochs = (records.read_shuffled(spark, str(written), seed) for seed in (1, 1, 2))
    first_epoch, same_seed_epoch, other_seed_epoch = map(rows_of, epochs)
    assert first_epoch == same_seed_epoch != other_seed_epoch != unshuffled
    assert_same_rows(first_epoch, unshuffled)


def test_supports_uint32_ids_and_rejects_existing_output_and_truncated_shard(
    spark, tmp_path
):
    uint32_encoder = Encoder.from_file(
        get_tokenizer_path(queries.TOKENIZER_FILE), 2**32 - 1
    )
    docs_df = make_corpus_df(spark, [make_doc(1, "")])
    records.write_records(docs_df, str(tmp_path), uint32_encoder)
    assert records.read_records(spark, str(tmp_path)).first().ids == b"\xff" * 4
    with pytest.raises(FileExistsError):
        records.write_records(docs_df, str(tmp_path), uint32_encoder)

    (shard,) = (tmp_path / "shards").iterdir()
    shard.write_bytes(shard.read_bytes()[:-3])
    with pytest.raises(PythonException, match="CorruptRecord"):
        records.read_records(spark, str(tmp_path)).collect()


def test_empty_input_produces_no_records(spark, encoder, tmp_path):
    assert (
        records.write_records(make_corpus_df(spark, []), str(tmp_path), encoder).count()
        == 0
    )
    assert records.read_records(spark, str(tmp_path)).count() == 0
    assert records.read_shuffled(spark, str(tmp_path), 0).count() == 0


def test_token_record_digests_match_reference_on_sample_data(
    spark, small_dataset, plain_ids
):
    expected, start = [], 0
    for row in sorted(load_sample_rows(small_dataset), key=lambda row: row["doc_id"]):
        ids = np.array(plain_ids(row["text"]), "<u4")
        digest = {"start": start, "n_tokens": len(ids), "ids_crc32": zlib.crc32(ids)}
        expected.append({"doc_id": row["doc_id"], **digest})
        start += len(ids)
    assert_same_rows(queries.token_records(spark, small_dataset), expected)
