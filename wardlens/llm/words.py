"""Split texts into dictionary-encoded words so that each distinct word is processed only once."""

from collections.abc import Callable, Iterable
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardlens.llm.ragged import Ragged, sizes_to_offsets

_MAX_CACHED_WORD_LENGTH = 48


class EncodedWords(NamedTuple):
    """Dictionary-encoded texts: the ``distinct`` words, and a row of indices into them per text."""

    distinct: pa.Array
    texts: Ragged


def split_on_whitespace(texts: pa.Array) -> EncodedWords:
    """Split texts into words on ASCII whitespace."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    sizes = pc.list_value_length(word_lists).fill_null(0).to_numpy()
    return _dictionary_encode(word_lists.flatten(), sizes_to_offsets(sizes))


def split_before_spaces(texts: pa.Array) -> EncodedWords:
    """Split texts into words that keep their leading spaces, so concatenation restores the text."""
    text_bytes = Ragged.of_binary(texts)
    is_space = text_bytes.values == ord(" ")
    is_boundary = np.zeros(len(is_space) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[text_bytes.bounds] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = Ragged(text_bytes.values, word_offsets).to_binary().view(pa.string())
    return _dictionary_encode(words, np.searchsorted(word_offsets, text_bytes.bounds))


def arrow_to_list(strings: pa.Array) -> list:
    """Convert Arrow strings or binaries to a Python list, much faster than ``to_pylist``."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def _dictionary_encode(words: pa.Array, offsets: np.ndarray) -> EncodedWords:
    encoded = words.dictionary_encode()
    return EncodedWords(encoded.dictionary, Ragged(encoded.indices.to_numpy(), offsets))


class WordCache:
    """Caches the bytes that ``compute`` returns for each word, up to about ``capacity`` words.

    When full, it evicts the newest half, since the words seen first tend to be the most frequent.
    """

    def __init__(
        self, compute: Callable[[list[str]], Iterable[bytes]], capacity: int = 500_000
    ) -> None:
        self._compute, self._capacity = compute, capacity
        self._known: dict[str, bytes] = {}

    def expand(self, words: EncodedWords, dtype: np.dtype | str) -> Ragged:
        """Concatenate the computed bytes for each text's words and reinterpret them as ``dtype``."""
        if len(self._known) > self._capacity:
            self._known = dict(islice(self._known.items(), self._capacity // 2))
        distinct_words = arrow_to_list(words.distinct)
        results = list(map(self._known.get, distinct_words))
        cache_misses = [i for i, result in enumerate(results) if result is None]
        for i, result in zip(
            cache_misses, self._compute([distinct_words[i] for i in cache_misses])
        ):
            results[i] = result
            if len(distinct_words[i]) <= _MAX_CACHED_WORD_LENGTH:
                self._known[distinct_words[i]] = result
        ordered_results = pa.array(results, pa.large_binary()).take(words.texts.values)
        return Ragged.of_binary(ordered_results, dtype).joined(words.texts.bounds)
