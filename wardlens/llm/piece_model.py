"""A SentencePiece vocabulary stored as NumPy lookup tables, with a vectorised Viterbi step.

For a unigram model, the best path through a word maximises the sum of piece scores. BPE scores
only rank the merges, so a piece may follow another only if BPE encodes their concatenation as
those same two pieces. Exactly one path through a word satisfies this constraint at every step,
and it is the word's BPE encoding (Berglund and van der Merwe, "Formalizing BPE tokenization",
2023). For both model types, the ids match those of the SentencePiece library.
"""

from collections.abc import Iterator, Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from wardlens.llm.ragged import Ragged, sizes_to_offsets, find_sorted
from wardlens.llm.words import EncodedWords, arrow_to_list, split_before_spaces

NO_PIECE = -1
# The hash of the empty string, and the sentinel for a string that is not a prefix of any piece.
EMPTY_KEY, DEAD_KEY = np.uint64(1), np.uint64(0)
CODE_POINT_BITS = 21
# Placeholder for a control piece when decoding: it emits no text but separates adjacent bytes.
CONTROL_BYTE = b"\xff"

_HASH_BASE = 0x9E3779B97F4A7C15
_SPACE_MARK = "▁"
_UNKNOWN_PENALTY = 10.0

# Field numbers and enum values from the model file's protobuf schema.
_PIECES_FIELD, _TRAINER_FIELD, _TYPE_FIELD = 1, 2, 3
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6


class PieceModel:
    """A unigram or BPE model without user-defined pieces. ``merges`` is set only for BPE.

    Its size depends only on the vocabulary, so it can be broadcast.
    """

    def __init__(self, model_proto: bytes) -> None:
        self._library = processor = SentencePieceProcessor(model_proto=model_proto)
        model_type, piece_types = _read_types(model_proto)
        if model_type not in (_UNIGRAM, _BPE) or set(piece_types) - {
            _NORMAL,
            _UNKNOWN,
            _CONTROL,
            _BYTE,
        }:
            raise ValueError(
                "the model must be a unigram or BPE one without user-defined pieces"
            )
        ids = list(range(len(piece_types)))
        pieces = [
            piece.replace(_SPACE_MARK, " ") for piece in processor.id_to_piece(ids)
        ]
        vocab = {
            pieces[piece_id]: piece_id
            for piece_id in ids
            if piece_types[piece_id] == _NORMAL
        }

        self.unknown_id = processor.unk_id()
        self.byte_ids = None
        if _BYTE in piece_types:
            self.byte_ids = np.array(
                processor.piece_to_id([f"<0x{b:02X}>" for b in range(256)])
            )
        # NO_PIECE (-1) indexes the trailing -inf score.
        self._scores = np.array([*processor.get_score(ids), -np.inf])
        self._scores[self.unknown_id] = (
            self._scores[list(vocab.values())].min() - _UNKNOWN_PENALTY
        )

        self._bridges = np.unique(
            [
                ord(a) << CODE_POINT_BITS | ord(b)
                for piece in vocab
                for a, b in zip(piece, piece[1:])
            ]
        ).astype(np.int64)
        self._characters = np.array(
            sorted(ord(piece) for piece in vocab if len(piece) == 1)
        )
        self.merges = _MergeTable(vocab, -self._scores) if model_type == _BPE else None
        self._index_prefixes(self.merges.reachable if self.merges else vocab)

        self.surfaces = pa.array(
            map(self._surface, ids, piece_types, pieces), pa.large_binary()
        )
        self.is_control = np.array(piece_types) == _CONTROL
        adds_prefix_space = processor.normalize("a").startswith(_SPACE_MARK)
        self.drops_first_space = np.array(
            [adds_prefix_space and piece[0] == " " for piece in pieces]
        )

    @classmethod
    def from_file(cls, path: str | Path) -> "PieceModel":
        """Load a ``.model`` file on the driver; executors do not need access to the file."""
        return cls(Path(path).read_bytes())

    def split_words(self, texts: pa.Array) -> EncodedWords:
        """Apply the model's normalisation and split the texts before each run of spaces."""
        normalized = pa.array(
            map(self._library.normalize, arrow_to_list(texts)), pa.large_string()
        )
        return split_before_spaces(pc.replace_substring(normalized, _SPACE_MARK, " "))

    def cut_words(self, words: list[str]) -> tuple[Ragged, np.ndarray]:
        """Split words at character pairs that occur in no piece, which preserves the encoding.

        Return the code points of the segments and each word's offsets into the segments.
        """
        codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(
            np.int64
        )
        word_offsets = sizes_to_offsets(list(map(len, words)))
        is_start = np.ones(len(codes) + 1, bool)
        known_bigrams, _ = find_sorted(
            self._bridges, codes[:-1] << CODE_POINT_BITS | codes[1:]
        )
        is_start[known_bigrams + 1] = False
        is_start[word_offsets] = True
        if self.byte_ids is None:
            # Consecutive unknown characters form a single token, so keep only the first.
            is_unknown = ~np.isin(codes, self._characters)
            mask = np.ones(len(codes) + 1, bool)
            mask[1:-1] = ~(
                is_unknown[1:]
                & is_unknown[:-1]
                & is_start[:-2]
                & is_start[1:-1]
                & is_start[2:]
            )
            mask[word_offsets] = True
            codes = codes[mask[:-1]]
            is_start = is_start[mask]
            word_offsets = sizes_to_offsets(mask)[word_offsets]
        starts = np.flatnonzero(is_start)
        return Ragged(codes, starts), np.searchsorted(starts, word_offsets)

    def extend(
        self, keys: np.ndarray, codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend hashed substrings by one character and return the new hashes and piece ids.

        A key match with the same last character cannot be a hash collision: given that character
        the hash step is invertible, so the preceding prefixes must have had the same key too.
        """
        active = np.flatnonzero(keys)
        prefix_keys = keys.ravel()[active]
        next_codes = np.broadcast_to(codes, keys.shape).ravel()[active]
        matches, key_indices = find_sorted(
            self._keys, prefix_keys * np.uint64(_HASH_BASE) + next_codes.astype("u8")
        )
        same_last_char = self._last_codes[key_indices] == next_codes[matches]
        matches = active[matches[same_last_char]]
        key_indices = key_indices[same_last_char]

        new_keys = np.full(keys.size, DEAD_KEY)
        piece_ids = np.full(keys.size, NO_PIECE, np.int32)
        new_keys[matches], piece_ids[matches] = (
            self._keys[key_indices],
            self._key_pieces[key_indices],
        )
        piece_ids = piece_ids.reshape(keys.shape)
        piece_ids[(keys == EMPTY_KEY) & (piece_ids == NO_PIECE)] = self.unknown_id
        return new_keys.reshape(keys.shape), piece_ids

    def advance(
        self, piece_ids: np.ndarray, scores: np.ndarray, previous_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run one batched Viterbi step and return each row's best column, piece id and score.

        Columns are the candidate start positions of a row's last piece, earliest first. For each,
        ``piece_ids`` holds the candidate piece, while ``scores`` and ``previous_ids`` hold the
        score and last piece of the best path to that position. Ties go to the longest piece.
        """
        path_scores = scores + self._scores[piece_ids]
        if self.merges:
            pairs = np.nonzero((piece_ids != NO_PIECE) & (previous_ids != NO_PIECE))
            allowed = self.merges.keeps_apart(previous_ids[pairs], piece_ids[pairs])
            path_scores[pairs] = np.where(allowed, path_scores[pairs], -np.inf)
        rows = np.arange(len(path_scores))
        best = path_scores.argmax(axis=1)
        return best, piece_ids[rows, best], path_scores[rows, best]

    def tokens_per_piece(
        self, piece_ids: np.ndarray, last_codes: np.ndarray
    ) -> np.ndarray:
        """Return each piece's token count: 1, or the UTF-8 length when byte fallback applies."""
        extra_bytes = np.searchsorted([0x80, 0x800, 0x10000], last_codes, side="right")
        return 1 + extra_bytes * (
            (piece_ids == self.unknown_id) & (self.byte_ids is not None)
        )

    def _index_prefixes(self, vocab: Mapping[str, int]) -> None:
        if any(" " in piece.lstrip(" ") for piece in vocab):
            raise ValueError("models with pieces that span words are not supported")
        hashes = {"": int(EMPTY_KEY)}
        for prefix in sorted(
            {piece[:end] for piece in vocab for end in range(1, len(piece) + 1)}
        ):
            hashes[prefix] = (
                hashes[prefix[:-1]] * _HASH_BASE + ord(prefix[-1])
            ) % 2**64
        if len({*hashes.values(), int(DEAD_KEY)}) <= len(hashes):
            raise ValueError("two pieces of the model have the same hash")
        prefixes = sorted(filter(None, hashes), key=hashes.get)
        self._keys = np.array([hashes[prefix] for prefix in prefixes], np.uint64)
        self._last_codes = np.array([ord(prefix[-1]) for prefix in prefixes])
        self._key_pieces = np.array(
            [vocab.get(prefix, NO_PIECE) for prefix in prefixes], np.int32
        )
        self.longest_piece = max(map(len, vocab))

    def _surface(self, piece_id: int, piece_type: int, piece: str) -> bytes:
        if piece_type == _CONTROL:
            return CONTROL_BYTE
        if piece_type == _BYTE:
            # 0xFF is reserved for CONTROL_BYTE, so substitute 0xFE; both are invalid in UTF-8.
            return bytes.fromhex(piece[3:5]).replace(CONTROL_BYTE, b"\xfe")
        return (
            piece if piece_type == _NORMAL else self._library.decode([piece_id])
        ).encode()


class _MergeTable:
    """The final merge that produces each piece of a BPE model. Lower-ranked merges apply first."""

    _MEMO_SLOTS = 1_048_573

    def __init__(self, vocab: Mapping[str, int], ranks: np.ndarray) -> None:
        self._size = size = len(ranks)
        self._left = np.zeros(size, np.int64)
        self._right = np.zeros(size, np.int64)
        self._made_at = np.full(size, -np.inf)
        self.reachable: dict[str, int] = {}
        rank_by_piece = {
            piece: float(ranks[piece_id]) for piece, piece_id in vocab.items()
        }
        for piece, piece_id in vocab.items():
            self._replay(piece, piece_id, vocab, rank_by_piece)
        rank_by_pair = {
            vocab[piece[:split]] * size + vocab[piece[split:]]: rank
            for piece, rank in rank_by_piece.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        }
        self._pairs = np.array(sorted(rank_by_pair), np.int64)
        self._pair_ranks = np.array(
            [rank_by_pair[pair] for pair in self._pairs.tolist()]
        )

    def keeps_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE encodes each concatenated pair of pieces as the same two pieces."""
        pair_keys = left.astype(np.int64) * self._size + right
        slots = pair_keys % self._MEMO_SLOTS
        entries = self._memo[slots]
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        if misses.size:
            entries[misses] = pair_keys[misses] << 1 | self._undo_merges(
                left[misses], right[misses]
            )
            self._memo[slots[misses]] = entries[misses]
        return (entries & 1).astype(bool)

    @cached_property
    def _memo(self) -> np.ndarray:
        """Direct-mapped cache of recent pairs, with each result stored in the lowest bit."""
        return np.full(self._MEMO_SLOTS, -1, np.int64)

    def _undo_merges(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Undo merges in reverse order, checking that no merge across the boundary applies first."""
        is_separate = np.ones(len(left), bool)
        rows = np.arange(len(left))
        left = left.astype(np.int64)
        left_limit = right_limit = np.full(len(left), np.inf)
        while rows.size:
            matches, pair_indices = find_sorted(self._pairs, left * self._size + right)
            rank = self._pair_ranks[pair_indices]
            # Among merges of equal rank, the leftmost applies first.
            is_separate[
                rows[
                    matches[
                        (rank < left_limit[matches]) & (rank <= right_limit[matches])
                    ]
                ]
            ] = False

            left_rank = self._made_at[left]
            right_rank = self._made_at[right]
            active = is_separate[rows] & (np.maximum(left_rank, right_rank) > -np.inf)
            undo_left = left_rank > right_rank
            left = np.where(undo_left, self._right[left], left)[active]
            right = np.where(undo_left, right, self._left[right])[active]
            left_limit = np.where(undo_left, left_rank, left_limit)[active]
            right_limit = np.where(undo_left, right_limit, right_rank)[active]
            rows = rows[active]
        return is_separate

    def _replay(
        self, piece: str, piece_id: int, vocab: Mapping[str, int], rank_by_piece: dict
    ) -> None:
        """Run BPE on a piece's text and record its final merge if the piece is reachable."""
        symbols, last_rank, merged_pair = list(piece), -np.inf, (piece, piece)
        while len(symbols) > 1:
            adjacent_pairs = enumerate(zip(symbols, symbols[1:]))
            rank, pos = min(
                (rank_by_piece.get(a + b, np.inf), pos)
                for pos, (a, b) in adjacent_pairs
            )
            if rank == np.inf:
                return
            merged_pair = symbols[pos : pos + 2]
            if rank < last_rank or not all(symbol in vocab for symbol in merged_pair):
                raise ValueError(
                    f"the piece {piece!r} isn't made of pieces of lower rank"
                )
            last_rank, symbols[pos : pos + 2] = rank, ["".join(merged_pair)]
        self.reachable[piece], self._made_at[piece_id] = piece_id, last_rank
        self._left[piece_id], self._right[piece_id] = (
            vocab[symbol] for symbol in merged_pair
        )


def _read_types(model_proto: bytes) -> tuple[int, list[int]]:
    """Parse the model type and piece types, which the SentencePiece library does not expose."""
    fields = list(_fields(model_proto))
    pieces = [
        dict(_fields(value))
        for field_number, value in fields
        if field_number == _PIECES_FIELD
    ]
    trainer_spec = dict(_fields(dict(fields).get(_TRAINER_FIELD, b"")))
    return trainer_spec.get(_TYPE_FIELD, _UNIGRAM), [
        piece.get(_TYPE_FIELD, _NORMAL) for piece in pieces
    ]


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while True:
            value, shift, pos = (
                value | (message[pos] & 127) << shift,
                shift + 7,
                pos + 1,
            )
            if message[pos - 1] < 128:
                return value

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            yield field_number, message[pos : pos + size]
            pos += size
