"""Builders for small test corpora. All text is synthetic."""

import os
import random
import re
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import Rows, rows_of

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})

# Names of the operators' intermediate and output columns, plus names Spark has trouble resolving.
CONFLICTING_COLUMN_NAMES = (
    "TEXT Doc_Id a.b `x input_row c0 ids kept verdict host n_words n_tokens fingerprint least turn "
    "length piece start offset sequence_id grade dice size block score rank code shard"
).split()


def generate_text(seed: int, num_words: int, vocabulary: int = 3000) -> str:
    """Generate seeded random sentences with no repeated passages."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ne", "su", "té", "or", "an"]
    word_ids = (rng.randrange(vocabulary) for _ in range(num_words))
    words = (
        "".join(syllables[int(digit)] for digit in f"{word_id:o}")
        for word_id in word_ids
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two  WORDS ",
    "No break here\x1c, nor\x85here\x00.",
    "İstanbul ΟΔΟΣ Straße é ́ ﬁn 字字字 🙂🙂 \U00020000",
    "It's 1,024.5 <|endoftext|> <s> <0x41> #*$%&|<>",
    "same line\nsame line\n \n \nsame line\r\n",
    "a" * 700 + " " * 45 + "b" + "=" * 70,
    "echo " * 300,
    generate_text(1, 40),
    generate_text(1, 40),
    generate_text(2, 30_000),
]


def make_edge_case_rows() -> Rows:
    """Build rows with edge-case texts, duplicate rows and ids, null and extreme ids, and null sources."""
    rows = [
        make_doc(3 * n - 7, text, [None, "a", "b"][n % 3])
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    id_seed_pairs = [
        (500, 3),
        (500, 3),
        (501, 4),
        (501, 5),
        (None, 6),
        (None, 7),
        (2**63 - 1, 8),
    ]
    return rows + [
        make_doc(doc_id, generate_text(seed, 50)) for doc_id, seed in id_seed_pairs
    ]


def make_doc(doc_id: int | None, text: str | None, source: str | None = "a") -> dict:
    """Build a single document row."""
    return {"doc_id": doc_id, "text": text, "source": source}


def make_corpus_df(spark: SparkSession, rows: Rows) -> DataFrame:
    """Create a corpus DataFrame from rows, with all the conflicting columns added."""
    return with_conflicting_columns(
        spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMA))
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a constant column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return df.select(
        "*", *(F.lit("clash").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def load_sample_rows(dataset: str, table: str = "documents") -> Rows:
    """Load a table from a sample dataset as Python rows."""
    return pq.read_table(f"{dataset}/{table}.parquet").to_pylist()


def count_by_columns(rows: DataFrame | Rows, *columns: str) -> Counter:
    """Count the rows for each combination of values in the given columns."""
    collected_rows = rows if isinstance(rows, list) else rows_of(rows)
    values = ([row[column] for column in columns] for row in collected_rows)
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in values
    )


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_tokenizer_path(filename: str) -> str:
    """Return the path to a public tokenizer file in ``TOKENIZER_DIR``."""
    return str(Path(os.environ["TOKENIZER_DIR"], filename))
