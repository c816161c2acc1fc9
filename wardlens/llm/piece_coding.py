"""SentencePiece encoding with batched Viterbi search, and decoding.

Words of equal length are stacked into a matrix and processed together. Substring hashes are looked
up in the model's sorted piece keys, each step selects the best piece ending at that position and
stores a backpointer, and the paths are recovered by backtracking. Each worker caches the encodings
of common words. No shuffle is required.
"""

import re
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wardlens.llm.columns import documents, select_typed_columns
from wardlens.llm.piece_model import CONTROL_BYTE, EMPTY_KEY, NO_PIECE, PieceModel
from wardlens.llm.ragged import Ragged, sizes_to_offsets
from wardlens.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    map_batches,
    map_texts,
    slice_by_size,
)
from wardlens.llm.words import WordCache, arrow_to_list

_MATRIX_CHARACTERS = 2**16
# Long segments are searched in windows and split about _MARGIN characters before each window ends.
_WINDOW, _MARGIN = 256, 48
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode_documents(
    docs: DataFrame, model: PieceModel, round_trip: bool = False
) -> DataFrame:
    """Tokenize documents, returning ``doc_id``, ``ids`` (without BOS or EOS) and ``n_tokens``.

    If ``round_trip`` is set, a column of that name indicates whether decoding the ids reproduces
    the text. It is false when the model's normalisation changes the text, or when the text
    contains the model's whitespace marker.

    Every row is encoded without truncation, including duplicates and rows with a null id. Null or
    empty text produces no ids, and empty input produces no rows.
    """
    broadcast_coder = docs.sparkSession.sparkContext.broadcast(PieceCoder(model))

    def encode(batch: pa.RecordBatch) -> dict:
        ids = broadcast_coder.value.encode(batch["text"])
        columns = {
            "doc_id": batch["doc_id"],
            "ids": ids.to_lists(),
            "n_tokens": ids.sizes,
        }
        if round_trip:
            columns["round_trip"] = pc.equal(
                broadcast_coder.value.decode(ids), batch["text"]
            )
        return columns

    schema = "doc_id bigint, ids array<int>, n_tokens bigint"
    return map_texts(
        documents(docs), encode, schema + ", round_trip boolean" * round_trip
    )


def decode_documents(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode a DataFrame of ``doc_id`` and ``ids`` into ``doc_id`` and ``text``.

    A null or empty array decodes to an empty string. Control ids are skipped, null and
    out-of-vocabulary ids decode as the unknown piece, and each invalid UTF-8 byte becomes U+FFFD.
    """
    broadcast_coder = encoded_df.sparkSession.sparkContext.broadcast(PieceCoder(model))

    def decode(batches: Batches) -> Batches:
        for batch in batches:
            sizes = pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
            for row_slice in slice_by_size(sizes, CHUNK_BYTES):
                texts = broadcast_coder.value.decode(
                    Ragged.of_lists(batch["ids"][row_slice])
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "text": texts}
                )

    typed_df = select_typed_columns(encoded_df, doc_id="bigint", ids="array<bigint>")
    return map_batches(typed_df, decode, "doc_id bigint, text string")


class PieceCoder:
    """SentencePiece encoder and decoder that processes one batch of texts at a time."""

    def __init__(self, model: PieceModel) -> None:
        self.model = model

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode non-null texts as token ids."""
        return self._cache.expand(self.model.split_words(texts), np.int32)

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each row of token ids to text."""
        model = self.model
        in_vocab = (ids.values >= 0) & (ids.values < len(model.surfaces))
        pieces = np.where(in_vocab, ids.values, model.unknown_id).astype(np.int64)
        surfaces = Ragged.of_binary(model.surfaces.take(pieces))
        # Strip the leading space added during encoding from the first non-control piece.
        non_control = np.flatnonzero(~model.is_control[pieces])
        first = np.searchsorted(non_control, ids.bounds[:-1])
        skips = np.append(model.drops_first_space[pieces[non_control]], False)[
            first
        ].tolist()
        raw_texts = arrow_to_list(surfaces.joined(ids.bounds).to_binary())
        return pa.array(
            [_decode_utf8(raw)[skip:] for raw, skip in zip(raw_texts, skips)],
            pa.string(),
        )

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._encode_words)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        model = self.model
        segments, word_offsets = pre_tokenize(model, words)
        code_points = segments.values
        lengths = segments.sizes
        piece_at_end = np.full(len(code_points), NO_PIECE, np.int32)
        for length in np.unique(lengths):
            starts = segments.bounds[:-1][lengths == length]
            for row_slice in slice_by_size(
                np.full(len(starts), length), _MATRIX_CHARACTERS
            ):
                indices = starts[row_slice, None] + np.arange(length)
                piece_at_end[indices] = viterbi(model, code_points[indices])

        token_counts = (piece_at_end != NO_PIECE) * model.tokens_per_piece(
            piece_at_end, code_points
        )
        ids = np.repeat(piece_at_end, token_counts)
        if model.byte_ids is not None:
            unknown_chars = (
                code_points[piece_at_end == model.unknown_id]
                .astype("<u4")
                .tobytes()
                .decode("utf-32-le")
            )
            ids[ids == model.unknown_id] = model.byte_ids[
                np.frombuffer(unknown_chars.encode(), np.uint8)
            ]
        return arrow_to_list(
            Ragged(
                ids, sizes_to_offsets(token_counts)[segments.bounds[word_offsets]]
            ).to_binary()
        )


def pre_tokenize(model: PieceModel, words: list[str]) -> tuple[Ragged, np.ndarray]:
    """Split words into short, independently encodable segments; also return per-word offsets."""
    segments, word_offsets = model.cut_words(words)
    long_indices = np.flatnonzero(segments.sizes > 2 * _WINDOW) if model.merges else []
    split_points = [
        segments.bounds[i] + _find_token_boundaries(model, segments[i])
        for i in long_indices
    ]
    offsets = np.sort(np.concatenate([segments.bounds, *split_points]))
    return Ragged(segments.values, offsets), np.searchsorted(
        offsets, segments.bounds[word_offsets]
    )


def viterbi(model: PieceModel, code_points: np.ndarray) -> np.ndarray:
    """Return the best-path piece ending at each character, given a matrix with one word per row."""
    num_words, length = code_points.shape
    lattice = _build_lattice(model, code_points)
    width = lattice.shape[2]
    scores = np.zeros((num_words, length + 1))
    last_pieces = np.full((num_words, length + 1), NO_PIECE, np.int32)
    backpointers = np.zeros((num_words, length + 1), np.int64)
    for end in range(1, length + 1):
        start = max(end - width, 0)
        best, last_pieces[:, end], scores[:, end] = model.advance(
            lattice[end - 1, :, start - end :],
            scores[:, start:end],
            last_pieces[:, start:end],
        )
        backpointers[:, end] = start + best

    piece_at_end = np.full((num_words, length), NO_PIECE, np.int32)
    rows = np.arange(num_words)
    ends = np.full(num_words, length)
    while rows.size:
        piece_at_end[rows, ends - 1] = last_pieces[rows, ends]
        ends = backpointers[rows, ends]
        rows, ends = rows[ends > 0], ends[ends > 0]
    return piece_at_end


def _build_lattice(model: PieceModel, code_points: np.ndarray) -> np.ndarray:
    """Build a lattice where ``[pos, word, -size]`` is the length-``size`` piece ending at ``pos``."""
    num_words, length = code_points.shape
    width = min(length, model.longest_piece)
    lattice = np.full((length, num_words, width), NO_PIECE, np.int32)
    keys = np.full((length + 1, num_words), EMPTY_KEY)
    codes_by_position = np.ascontiguousarray(code_points.T)
    for size in range(1, width + 1):
        keys, lattice[size - 1 :, :, -size] = model.extend(
            keys[:-1], codes_by_position[size - 1 :]
        )
    return lattice


def _find_token_boundaries(model: PieceModel, code_points: np.ndarray) -> np.ndarray:
    """Find safe BPE split points in a long segment, such as one letter repeated a million times.

    Each window yields one candidate, and identical windows are searched only once. The candidates
    are valid if BPE would not merge across any of them; otherwise the segment is left unsplit.
    """

    @cache
    def encode_window(window: bytes) -> tuple[np.ndarray, np.ndarray]:
        piece_at_end = viterbi(model, np.frombuffer(window, code_points.dtype)[None])[0]
        return (
            piece_at_end[piece_at_end != NO_PIECE],
            np.flatnonzero(piece_at_end != NO_PIECE) + 1,
        )

    starts, first_pieces, last_pieces = [0], [], []
    while True:
        pieces, ends = encode_window(
            code_points[starts[-1] : starts[-1] + _WINDOW].tobytes()
        )
        first_pieces.append(pieces[0])
        if starts[-1] + _WINDOW >= len(code_points):
            break
        last_index = np.searchsorted(ends, _WINDOW - _MARGIN)
        last_pieces.append(pieces[last_index])
        starts.append(starts[-1] + ends[last_index])
    all_valid = model.merges.keeps_apart(
        np.array(last_pieces), np.array(first_pieces[1:])
    ).all()
    return np.array(starts[1:] if all_valid else [], np.int64)


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        parts = (
            part.decode(errors="surrogateescape") for part in data.split(CONTROL_BYTE)
        )
        return _INVALID_BYTE_PATTERN.sub("\N{REPLACEMENT CHARACTER}", "".join(parts))
