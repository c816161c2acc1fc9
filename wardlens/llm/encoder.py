"""Token ids of whole documents, from a vocabulary file of the ``tokenizers`` library."""

import os
from collections.abc import Iterator
from functools import cached_property
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from wardlens.llm.ragged import Ragged
from wardlens.llm.words import WordCache, arrow_to_list, split_on_whitespace

# Columns of token ids are binaries of this type: ``numpy.frombuffer(ids, ID_TYPE)`` reads one.
ID_TYPE = np.dtype("<u4")

# Made up to show whether white space, or the word beside it, changes how a word is encoded.
_PROBE_TEXT = " The  end of the\tline.\n\nIt 's 1 000 ,\r\n\x0bNew York \u0301é 字 \x0c"
# A character that texts rarely hold, and that byte-level vocabularies have as one token.
_SENTINEL = "\x01"


class Encoder:
    """Encodes texts without special tokens, and closes each with ``end_id``.

    If the tokenizer drops white space, a text's ids are those of its words, and a worker encodes
    each common word once. Any other tokenizer is given whole texts. With ``literal_specials``
    the names of special tokens in a text are ordinary text.
    """

    def __init__(
        self, definition: str, end_id: int, literal_specials: bool = False
    ) -> None:
        self._arguments = (definition, end_id, literal_specials)
        self.end_id = end_id

    @classmethod
    def from_file(
        cls, path: str | Path, end_id: int, literal_specials: bool = False
    ) -> "Encoder":
        """Read a ``tokenizer.json`` where the job starts; executors needn't have the file."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id, literal_specials)

    def __reduce__(self) -> tuple:
        return type(self), self._arguments

    def encode(self, texts: pa.Array) -> Ragged:
        """The ids of non-null texts."""
        if self._drops_white_space:
            ids = self._cache.expand(split_on_whitespace(texts), ID_TYPE)
        else:
            whole = pa.array(self._encode_each(arrow_to_list(texts)), pa.large_binary())
            ids = Ragged.of_binary(whole, ID_TYPE)
        closed = np.insert(ids.values, ids.bounds[1:], self.end_id)
        return Ragged(closed, ids.bounds + np.arange(len(ids.bounds)))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        definition, _, literal_specials = self._arguments
        # A task has one core, on which the library's own threads would only wait for each other.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = literal_specials
        return tokenizer

    @cached_property
    def _drops_white_space(self) -> bool:
        whole, *words = self._encode_each([_PROBE_TEXT, *_PROBE_TEXT.split()])
        return whole == b"".join(words)

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._encode_words)

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        """Encode words in lines, at half the cost, and cut the ids at a mark after each word."""
        mark = np.frombuffer(next(self._encode_each([_SENTINEL])), ID_TYPE)
        for some in batched(words, 4096):
            lines = [f" {_SENTINEL} ".join([*line, ""]) for line in batched(some, 48)]
            ids = np.frombuffer(b"".join(self._encode_each(lines)), ID_TYPE)
            marks = np.flatnonzero(np.isin(ids, mark))
            if len(mark) == 1 and len(marks) == len(some):
                ends = marks - np.arange(len(marks))
                yield from arrow_to_list(
                    Ragged(np.delete(ids, marks), np.append(0, ends)).to_binary()
                )
            else:
                # A word holds the mark itself, or the vocabulary lacks it.
                yield from self._encode_each(some)

    def _encode_each(self, texts: list[str]) -> Iterator[bytes]:
        for some in batched(texts, 256):
            for encoding in self._tokenizer.encode_batch_fast(
                some, add_special_tokens=False
            ):
                yield np.array(encoding.ids, ID_TYPE).tobytes()
