"""Stupid Backoff language model scoring (Brants et al., "Large language models in machine
translation", 2007), implemented as joins between exploded n-grams and count tables.

A word's score is its n-gram count divided by the count of that n-gram's context. For an unseen
n-gram, the score is ``backoff`` times the score at the next lower order. For each order:

1. Explode blocks of documents into their distinct n-grams, keyed by a 64-bit hash.
2. Aggregate the counts into a table partitioned by that hash.
3. Join the exploded n-grams to the matching partition of the table.
4. Shuffle the counts back to their block and sum the word scores per document.

All keys for one (block, partition) pair are packed into a single row, which takes far less shuffle
space and time than one row per n-gram. Each block emits an n-gram only once, regardless of its
frequency. Text is lowercased and split into words on ASCII whitespace.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from wardlens.llm.columns import documents
from wardlens.llm.ragged import Ragged, sizes_to_offsets, find_sorted, concat_ranges
from wardlens.llm.tasks import Batches, map_batches, chunk_text_batches
from wardlens.llm.words import arrow_to_list, split_on_whitespace
from wardlens.plans.frames import get_shuffle_partitions, union_by_name
from wardlens.plans.scratch import create_scratch_dir, scratch_scope

BLOCK_BYTES = 10 * 2**20
PARTITION_WORDS = 2_000_000

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BLOCKS_SCHEMA = """
    block bigint, n_words bigint, doc_ids array<bigint>, lengths array<bigint>,
    vocabulary binary, words binary"""
_NGRAMS_SCHEMA = "part bigint, block bigint, keys binary, counts binary"
_COUNTS_SCHEMA = "part bigint, keys binary, counts binary"
_LOOKUP_RESULTS_SCHEMA = "block bigint, n int, part bigint, counts binary"
_SUMMARY_SCHEMA = "n_words bigint, parts bigint, max_order bigint"
_SCORES_SCHEMA = "doc_id bigint, n_words bigint, log10_score double, hits array<bigint>"


@dataclass(frozen=True)
class CountTables:
    """N-gram counts for a corpus of ``n_words`` words, stored in ``parts`` hash partitions."""

    folder: str
    n_words: int
    parts: int
    order: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CountTables":
        """Load the tables written by ``count_ngrams``."""
        return cls(
            path, *spark.read.schema(_SUMMARY_SCHEMA).parquet(f"{path}/summary").first()
        )

    def table(self, spark: SparkSession, n: int) -> DataFrame:
        """Read the order-``n`` table: one row per partition, with sorted keys and their counts."""
        return spark.read.schema(_COUNTS_SCHEMA).parquet(f"{self.folder}/order-{n}")


def count_ngrams(
    corpus: DataFrame, output_dir: str, order: int = 3, min_count: int = 1
) -> CountTables:
    """Count the n-grams in all rows of a reference corpus and write them to a new directory.

    N-grams that occur fewer than ``min_count`` times are dropped. Null and empty texts are ignored.
    """
    with scratch_scope():
        tables = _BlockStore(corpus).count(output_dir, order, min_count)
    summary_cols = (
        F.lit(value).cast("bigint") for value in (tables.n_words, tables.parts, order)
    )
    summary_df = corpus.sparkSession.range(1, numPartitions=1).select(*summary_cols)
    summary_df.toDF("n_words", "parts", "max_order").write.parquet(
        f"{output_dir}/summary"
    )
    return tables


def score_documents(
    docs: DataFrame, tables: CountTables, backoff: float = 0.4
) -> DataFrame:
    """Score each row against the n-gram counts of a reference corpus.

    Returns ``doc_id``, ``n_words``, the summed ``log10_score``, ``perplexity`` and ``hits``.
    ``hits[n]`` is the number of words scored at order ``n``, and ``hits[0]`` is the number of
    out-of-vocabulary words. These back off one more time, to 1 / corpus size. The first words of a
    document use the available context without a penalty.

    Every row is scored in full, including duplicates and rows with a null ID. A null or empty text
    gets a score of 0 and a null perplexity. Empty input returns no rows.
    """
    block_store = _BlockStore(docs)
    lookup_paths = block_store.look_up(tables, create_scratch_dir(docs.sparkSession))
    return block_store.score(lookup_paths, tables, backoff, leave_own_out=False)


def score_corpus(docs: DataFrame, order: int = 3, backoff: float = 0.4) -> DataFrame:
    """Score each row like ``score_documents``, using leave-one-out counts from the same corpus.

    A document's own n-grams are subtracted from the counts, since they would make any text look
    fluent. Duplicate rows count as separate documents, so they do raise each other's scores.
    """
    block_store = _BlockStore(docs)
    lookup_dir = create_scratch_dir(docs.sparkSession)
    with scratch_scope():
        # A singleton n-gram occurs in no other document, so pruning it does not affect the scores.
        tables = block_store.count(
            create_scratch_dir(docs.sparkSession), order, min_count=2
        )
        lookup_paths = block_store.look_up(tables, lookup_dir)
    return block_store.score(lookup_paths, tables, backoff, leave_own_out=True)


class _BlockStore:
    """Dictionary-encoded documents, materialized so that every pass reads the same blocks."""

    def __init__(self, docs: DataFrame) -> None:
        self._caller = docs.sparkSession
        self._folder = f"{create_scratch_dir(self._caller)}/blocks"
        blocks_df = map_batches(documents(docs), _to_blocks, _BLOCKS_SCHEMA)
        _write(blocks_df, self._folder)
        self._passes = _create_multipass_session(self._caller)

    def count(self, output_dir: str, order: int, min_count: int) -> CountTables:
        if order < 1:
            raise ValueError("the order must be at least 1")
        n_words = self._read(self._passes).agg(F.sum("n_words")).first()[0] or 0
        num_partitions = max(
            math.ceil(n_words / PARTITION_WORDS),
            4 * get_shuffle_partitions(self._passes),
        )

        def sum_counts(partition: pa.Table) -> pa.Table:
            keys, inverse = np.unique(
                _decode_keys(partition).values, return_inverse=True
            )
            counts = np.bincount(inverse, _decode_counts(partition)).astype(np.int64)
            is_frequent = counts >= min_count
            offsets = np.array([0, np.sum(counts >= min_count)])
            keys = Ragged(keys[is_frequent], offsets).to_binary()
            counts = _encode_varints(Ragged(counts[is_frequent], offsets))
            return pa.table(
                {"part": partition["part"][:1], "keys": keys, "counts": counts}
            )

        for n in range(order, 0, -1):
            counts_df = (
                self._ngrams(n, num_partitions)
                .groupBy("part")
                .applyInArrow(sum_counts, _COUNTS_SCHEMA)
            )
            _write(counts_df, f"{output_dir}/order-{n}")
        return CountTables(output_dir, n_words, num_partitions, order)

    def look_up(self, tables: CountTables, output_dir: str) -> list[str]:
        """Join each order's n-grams to its count table, write the results and return the paths."""
        output_paths = []
        for n in range(tables.order, 0, -1):
            grouped_ngrams = (
                self._ngrams(n, tables.parts).drop("counts").groupBy("part")
            )
            cogrouped = grouped_ngrams.cogroup(
                tables.table(self._passes, n).groupBy("part")
            )
            joined_df = cogrouped.applyInArrow(
                _join_counts, "block bigint, part bigint, counts binary"
            )
            output_paths.append(f"{output_dir}/answers-{n}")
            _write(joined_df.withColumn("n", F.lit(n)), output_paths[-1])
        return output_paths

    def score(
        self,
        lookup_paths: list[str],
        tables: CountTables,
        backoff: float,
        leave_own_out: bool,
    ) -> DataFrame:
        def score_group(block: pa.Table, counts: pa.Table) -> pa.Table:
            return _score_block(block, counts, tables, backoff, leave_own_out)

        counts_df = union_by_name(
            self._passes.read.schema(_LOOKUP_RESULTS_SCHEMA).parquet(path)
            for path in lookup_paths
        )
        cogrouped = (
            self._read(self._passes)
            .groupBy("block")
            .cogroup(counts_df.groupBy("block"))
        )
        scores_path = f"{create_scratch_dir(self._caller)}/scores"
        cogrouped.applyInArrow(score_group, _SCORES_SCHEMA).write.parquet(scores_path)
        scores_df = self._caller.read.schema(_SCORES_SCHEMA).parquet(scores_path)
        perplexity = F.pow(10.0, -F.try_divide("log10_score", "n_words")).alias(
            "perplexity"
        )
        return scores_df.select("doc_id", "n_words", "log10_score", perplexity, "hits")

    def _read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(_BLOCKS_SCHEMA).parquet(self._folder)

    def _ngrams(self, n: int, num_partitions: int) -> DataFrame:
        """Return each block's distinct n-grams and local counts, one row per hash partition."""

        def explode_ngrams(batches: Batches) -> Batches:
            for block in (
                batch[row : row + 1] for batch in batches for row in range(len(batch))
            ):
                words = _word_hashes(block)
                ngram_keys = _ngram_keys(words.values, n)[
                    _word_positions(words) >= n - 1
                ]
                keys, counts = np.unique(ngram_keys, return_counts=True)
                # Keys are range-partitioned, so each partition is contiguous in the sorted keys.
                partition_ids, sizes = np.unique(
                    (keys >> 32) * np.uint64(num_partitions) >> 32, return_counts=True
                )
                yield pa.record_batch(
                    {
                        "part": partition_ids.astype(np.int64),
                        "block": np.full(len(partition_ids), block["block"][0].as_py()),
                        "keys": Ragged(keys, sizes_to_offsets(sizes)).to_binary(),
                        "counts": _encode_varints(
                            Ragged(counts, sizes_to_offsets(sizes))
                        ),
                    }
                )

        return map_batches(
            self._read(self._passes).drop("doc_ids"), explode_ngrams, _NGRAMS_SCHEMA
        )


def _create_multipass_session(spark: SparkSession) -> SparkSession:
    """Clone the session, configured for multi-megabyte rows and shuffle cleanup after each pass."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
    session.conf.set("spark.sql.parquet.columnarReaderBatchSize", "4")
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BLOCK_BYTES))
    return session


def _write(df: DataFrame, path: str) -> None:
    """Write multi-megabyte rows to Parquet, checking page size more often than the default."""
    options = {
        "parquet.page.size.row.check.min": "1",
        "parquet.block.size": str(BLOCK_BYTES),
    }
    df.write.options(**options).parquet(path, compression="zstd")


def _to_blocks(batches: Batches) -> Batches:
    for block_idx, docs in enumerate(_coalesce_batches(batches)):
        words = split_on_whitespace(pc.utf8_lower(docs["text"]).combine_chunks())
        vocabulary = arrow_to_list(words.distinct.cast(pa.large_binary()))
        hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), "<u8", len(vocabulary))
        # Assign the smallest IDs to the most frequent words to minimize the varint-encoded size.
        frequency_order = np.argsort(-np.bincount(words.texts.values), kind="stable")
        word_ids = np.argsort(frequency_order)[words.texts.values]
        doc_ids = docs["doc_id"].combine_chunks()
        yield pa.record_batch(
            {
                "block": [TaskContext.get().partitionId() << 32 | block_idx],
                "n_words": [len(word_ids)],
                "doc_ids": pa.ListArray.from_arrays([0, len(docs)], doc_ids),
                "lengths": [words.texts.sizes],
                "vocabulary": [hashes[frequency_order].tobytes()],
                "words": _encode_varints(
                    Ragged(word_ids, np.array([0, len(word_ids)]))
                ),
            }
        )


def _coalesce_batches(batches: Batches) -> Iterator[pa.Table]:
    buffer = []
    for chunk in chunk_text_batches(batches):
        buffer.append(chunk)
        if sum(batch.nbytes for batch in buffer) >= BLOCK_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _join_counts(asked: pa.Table, table: pa.Table) -> pa.Table:
    """Left join the requested keys to one partition of the count table; unmatched keys get 0."""
    keys = _decode_keys(asked)
    matched, match_indices = find_sorted(_decode_keys(table).values, keys.values)
    counts = np.zeros(len(keys.values), np.int64)
    counts[matched] = _decode_counts(table)[match_indices]
    encoded_counts = _encode_varints(Ragged(counts, keys.bounds))
    return pa.table(
        {"block": asked["block"], "part": asked["part"], "counts": encoded_counts}
    )


def _score_block(
    block: pa.Table,
    lookup_results: pa.Table,
    tables: CountTables,
    backoff: float,
    leave_own_out: bool,
) -> pa.Table:
    words = _word_hashes(block)
    doc_idx = words.owners()
    positions = _word_positions(words)
    penalty = math.log10(backoff)
    context_counts = np.maximum(tables.n_words - leave_own_out * words.sizes, 1)[
        doc_idx
    ]
    scores = penalty - np.log10(context_counts)
    matched_order = np.zeros(len(doc_idx), np.int8)
    for n in range(1, tables.order + 1):
        ngram_ends = np.flatnonzero(positions >= n - 1)
        _, key_idx = np.unique(
            _ngram_keys(words.values, n)[ngram_ends], return_inverse=True
        )
        counts = _decode_counts(
            lookup_results.filter(pc.field("n") == n).sort_by("part")
        )[key_idx]
        if leave_own_out:
            _, pair_idx, in_doc_counts = np.unique(
                doc_idx[ngram_ends] << 32 | key_idx,
                return_inverse=True,
                return_counts=True,
            )
            counts -= in_doc_counts[pair_idx]
        matched = ngram_ends[counts > 0]
        counts = counts[counts > 0]
        if n > 1:
            scores[ngram_ends] += penalty
        scores[matched], matched_order[matched] = (
            np.log10(counts / np.maximum(context_counts[matched], counts)),
            n,
        )
        context_counts = np.zeros(len(doc_idx) + 1, np.int64)
        context_counts[matched + 1] = counts

    num_bins = tables.order + 1
    hits = np.bincount(
        doc_idx * num_bins + matched_order, minlength=len(words) * num_bins
    )
    return pa.table(
        {
            "doc_id": pc.list_flatten(block["doc_ids"]),
            "n_words": words.sizes,
            "log10_score": np.bincount(doc_idx, scores, len(words)).astype(float),
            "hits": Ragged(hits, np.arange(len(words) + 1) * num_bins).to_lists(),
        }
    )


def _word_hashes(block: pa.Table | pa.RecordBatch) -> Ragged:
    """Decode a block into one row of word hashes per document."""
    vocabulary = np.frombuffer(block["vocabulary"][0].as_py(), "<u8")
    word_ids = _decode_varints(np.frombuffer(block["words"][0].as_py(), np.uint8))
    return Ragged(
        vocabulary[word_ids], sizes_to_offsets(Ragged.of_lists(block["lengths"]).values)
    )


def _word_positions(words: Ragged) -> np.ndarray:
    return concat_ranges(np.zeros(len(words), np.int64), words.sizes)


def _ngram_keys(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram ending at each position; invalid for a document's first ``n - 1`` words."""
    keys = hashes
    for _ in range(n - 1):
        keys = np.roll((keys ^ keys >> 29) * _HASH_MULTIPLIER, 1) + hashes
    return keys


def _decode_keys(rows: pa.Table) -> Ragged:
    return Ragged.of_binary(rows["keys"].combine_chunks(), "<u8")


def _decode_counts(rows: pa.Table) -> np.ndarray:
    return _decode_varints(Ragged.of_binary(rows["counts"].combine_chunks()).values)


def _encode_varints(numbers: Ragged) -> pa.Array:
    """Encode rows of mostly small integers as varints: 7 bits per byte, least significant first."""
    sizes = 1 + np.searchsorted(2 ** np.arange(7, 63, 7), numbers.values, side="right")
    offsets = sizes_to_offsets(sizes)
    encoded = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    remaining = numbers.values
    while positions.size:
        has_more = remaining > 127
        encoded[positions] = remaining & 127 | has_more << 7
        positions = positions[has_more] + 1
        remaining = remaining[has_more] >> 7
    return Ragged(encoded, offsets[numbers.bounds]).to_binary()


def _decode_varints(encoded: np.ndarray) -> np.ndarray:
    positions = np.flatnonzero(encoded < 128)
    numbers = encoded[positions].astype(np.int64)
    active_idx = np.arange(len(positions))
    while active_idx.size:
        # At position 0 the index wraps to the last byte, whose continuation bit is never set.
        has_more = encoded[positions - 1] > 127
        positions = positions[has_more] - 1
        active_idx = active_idx[has_more]
        numbers[active_idx] = numbers[active_idx] << 7 | encoded[positions] & 127
    return numbers
