"""Text corpus preprocessing for language model training.

========================  ===========================================================
``licenses``              License detection by Dice similarity to templates
``piece_coding``          SentencePiece encoding (batched Viterbi) and decoding
``token_counts``          SentencePiece token counts via dynamic programming on a trie
``records``               Checksummed binary token ID records with an offset index
``backoff_lm``            Stupid Backoff n-gram scoring
``quality_classifier``    Quality grading via ordinal regression on hashed features
``quality_rules``         Heuristic quality rules and per-host verdicts
``simhash``               Near-duplicate detection with SimHash and BK-trees
``neighbours``            Nearest neighbor search with multi-index hashing
``packing``               Document packing into fixed-length sequences
========================  ===========================================================

Operators take a DataFrame with ``doc_id`` and ``text`` columns and ignore all other columns,
regardless of name. ``queries`` applies each operator to a dataset. The rest of the library does not
depend on this package.
"""
