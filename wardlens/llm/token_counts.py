"""Count SentencePiece tokens without materializing them.

The distinct pre-tokens in a chunk of documents are inserted into a trie, one level at a time. The
Viterbi forward pass runs on the trie nodes, so each prefix's best score and token count are
computed once for all words that share it. A pre-token's count is read from its terminal node.
This requires no backtracking and no shuffle of the documents.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm import piece_coding
from wardlens.llm.columns import documents
from wardlens.llm.piece_model import CODE_POINT_BITS, EMPTY_KEY, NO_PIECE, PieceModel
from wardlens.llm.ragged import Ragged
from wardlens.llm.tasks import CHUNK_BYTES, map_texts
from wardlens.llm.words import arrow_to_list

COUNT_COLUMNS = ("n_tokens", "n_words", "n_bytes")


def count_tokens(
    docs: DataFrame, model: PieceModel, label_cols: tuple[str, ...] = ()
) -> DataFrame:
    """Return each row's ``doc_id``, ``label_cols`` (cast to string) and ``COUNT_COLUMNS``.

    ``n_tokens`` is the encoded length of the full text, excluding BOS and EOS tokens, and
    ``n_words`` is the number of space-prefixed words. All rows are counted, including duplicates
    and rows with a null id. Null or empty text counts as 0, and empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def count_chunk(chunk: pa.RecordBatch) -> dict:
        words = broadcast_model.value.split_words(chunk["text"])
        pre_tokens, word_offsets = piece_coding.pre_tokenize(
            broadcast_model.value, arrow_to_list(words.distinct)
        )
        tokens_per_word = Ragged(
            count_tokens_per_pre_token(broadcast_model.value, pre_tokens), word_offsets
        ).sums()
        return {
            **{name: chunk[name] for name in ("doc_id", *label_cols)},
            "n_tokens": Ragged(
                tokens_per_word[words.texts.values], words.texts.bounds
            ).sums(),
            "n_words": words.texts.sizes,
            "n_bytes": pc.binary_length(chunk["text"]).cast(pa.int64()),
        }

    input_df = documents(docs, **dict.fromkeys(label_cols, "string"))
    schema_fields = [
        *(f"`{name}` string" for name in label_cols),
        *(f"{name} bigint" for name in COUNT_COLUMNS),
    ]
    # Use larger chunks so that more words share prefixes in the trie.
    return map_texts(
        input_df,
        count_chunk,
        ", ".join(["doc_id bigint", *schema_fields]),
        2 * CHUNK_BYTES,
    )


def aggregate_token_counts(
    docs: DataFrame, model: PieceModel, by: tuple[str, ...] = ()
) -> DataFrame:
    """Return ``documents``, summed ``COUNT_COLUMNS`` and ``tokens_per_word`` for each group.

    Null keys form their own group.
    """
    grouped = count_tokens(docs, model, by).groupBy(*by)
    totals = grouped.agg(
        F.count("*").alias("documents"), *(F.sum(c).alias(c) for c in COUNT_COLUMNS)
    )
    return totals.withColumn("tokens_per_word", F.try_divide("n_tokens", "n_words"))


def count_tokens_per_pre_token(model: PieceModel, pre_tokens: Ragged) -> np.ndarray:
    """Count the tokens in each pre-token, given as a non-empty row of code points."""
    counts = np.zeros(len(pre_tokens), np.int64)
    lengths = pre_tokens.sizes
    active = np.arange(len(pre_tokens))
    nodes = np.zeros(len(pre_tokens), np.int64)
    # Viterbi state: a row per node at this depth, and a column for the node and each ancestor where a
    # piece could start. Holds the suffix hash and the best path's score, last piece and token count.
    keys, scores = np.full((1, 1), EMPTY_KEY), np.zeros((1, 1))
    last_pieces, path_lengths = np.full((1, 1), NO_PIECE, np.int32), np.zeros(
        (1, 1), np.int64
    )
    for depth in range(lengths.max(initial=0)):
        code_points = pre_tokens.values[pre_tokens.bounds[active] + depth]
        edges, nodes = np.unique(
            nodes << CODE_POINT_BITS | code_points, return_inverse=True
        )
        parents, code_points = np.divmod(edges, 1 << CODE_POINT_BITS)

        keys, pieces = model.extend(keys[parents], code_points[:, None])
        window_start = int(np.append(keys[:, :-1].any(axis=0), True).argmax())
        scores, last_pieces, path_lengths = (
            state[parents, window_start:]
            for state in (scores, last_pieces, path_lengths)
        )
        best_idx, piece, score = model.advance(
            pieces[:, window_start:], scores, last_pieces
        )
        node_counts = path_lengths[
            np.arange(len(best_idx)), best_idx
        ] + model.tokens_per_piece(piece, code_points)

        keys = np.column_stack([keys[:, window_start:], np.full(len(edges), EMPTY_KEY)])
        scores, last_pieces = np.column_stack([scores, score]), np.column_stack(
            [last_pieces, piece]
        )
        path_lengths = np.column_stack([path_lengths, node_counts])

        is_finished = lengths[active] == depth + 1
        counts[active[is_finished]] = node_counts[nodes[is_finished]]
        active = active[~is_finished]
        nodes = nodes[~is_finished]
    return counts
