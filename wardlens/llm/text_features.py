"""Feature hashing for whole texts, using words, stems and word shape frequencies.

A stem is the first four letters of a word. This needs no dictionary and lets rare inflections
share weights with common ones, which matters most in languages with few ratings.

A word shape collapses runs of uppercase letters, lowercase letters and digits to ``A``, ``a`` and
``0``, as in ``Aa,`` or ``A!!``. Unlike words, shapes generalize across languages and topics.
"""

import struct
from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh32_intdigest

from wardlens.llm.ragged import Ragged
from wardlens.llm.words import WordCache, arrow_to_list, split_on_whitespace

# A shape emits one feature for each threshold that its relative frequency in a text reaches. The
# denominator is smoothed with _EXTRA_WORDS so that very short texts reach few thresholds.
_SHARE_THRESHOLDS = (1 / 16, 1 / 8, 1 / 4, 1 / 2)
_EXTRA_WORDS = 8
# Sentinel shape for a word that repeats the previous word.
_ECHO = 0
_STEM_LENGTH = 4
# A cap of 2 distinguishes repeated from one-off terms; a higher cap would let long texts dominate.
_MAX_TERM_FREQUENCY = 2

_SHAPE_RULES = (
    (r"[^\PL\p{Lu}][\p{Ll}\p{Lo}\pM]*", "a"),
    (r"\p{Lu}+", "A"),
    (r"\pN+", "0"),
)
_PUNCTUATION_PATTERN = r"^[^\pL\pN]+|[^\pL\pN]+$"
_HASH_STRUCT = struct.Struct("<III")


class Featurizer:
    """Hashes texts to sorted feature indices below ``buckets``; repeated features appear twice."""

    def __init__(self, buckets: int) -> None:
        self.buckets = buckets

    def features(self, texts: pa.Array) -> Ragged:
        """Return a row of feature indices per non-null text. Texts without words get an empty row."""
        hashes = self._cache.expand(split_on_whitespace(texts), "<u4")
        words = Ragged(hashes.values[0::3], hashes.bounds // 3)
        doc_idx = words.owners()
        stems = hashes.values[1::3]
        shapes = hashes.values[2::3]

        repeat_doc_idx = doc_idx[1:][
            (words.values[1:] == words.values[:-1]) & (doc_idx[1:] == doc_idx[:-1])
        ]
        shape_keys = np.concatenate(
            [doc_idx << 32 | shapes, repeat_doc_idx << 32 | _ECHO]
        )
        shape_keys, counts = np.unique(shape_keys, return_counts=True)
        row_idx, shape = np.divmod(shape_keys, 2**32)
        frequencies = counts / (words.sizes[row_idx] + _EXTRA_WORDS)

        feature_keys = [doc_idx * self.buckets + words.values % self.buckets]
        feature_keys.append(
            (doc_idx * self.buckets + stems % self.buckets)[stems != words.values]
        )
        for level, threshold in enumerate(_SHARE_THRESHOLDS):
            feature_keys.append(
                (row_idx * self.buckets + (shape + level) % self.buckets)[
                    frequencies >= threshold
                ]
            )
        sorted_keys = np.sort(np.concatenate(feature_keys))
        within_cap = np.ones(len(sorted_keys), bool)
        within_cap[_MAX_TERM_FREQUENCY:] = (
            sorted_keys[_MAX_TERM_FREQUENCY:] != sorted_keys[:-_MAX_TERM_FREQUENCY]
        )
        row_idx, bucket = np.divmod(sorted_keys[within_cap], self.buckets)
        return Ragged(
            bucket.astype(np.int32), np.searchsorted(row_idx, np.arange(len(words) + 1))
        )

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(_hash_words)


def _hash_words(words: list[str]) -> list[bytes]:
    """Return the packed hashes of each word's normalized form, stem and shape.

    Normalization lowercases and strips surrounding punctuation. A short word equals its stem, so
    the two produce a single feature.
    """
    shapes = raw_words = pa.array(words, pa.large_string())
    for pattern, replacement in _SHAPE_RULES:
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(raw_words), _PUNCTUATION_PATTERN, ""
    )
    stems = pc.utf8_slice_codeunits(normalized, 0, _STEM_LENGTH)
    hashes = (
        map(
            xxh32_intdigest,
            arrow_to_list(strings.cast(pa.large_binary())),
            repeat(seed),
        )
        for strings, seed in ((normalized, 0), (stems, 0), (shapes, 1))
    )
    return list(map(_HASH_STRUCT.pack, *hashes))
