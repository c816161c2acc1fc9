"""Predefined corpus queries, each applying one operator to a full table of a dataset.

A dataset is a directory with ``documents.parquet``, ``labels.parquet`` and ``embeddings.parquet``.
Vocabulary files are read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR``
environment variable.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.llm import (
    backoff_lm,
    licenses,
    neighbours,
    packing,
    piece_coding,
    quality_classifier,
    quality_rules,
    records,
    simhash,
    token_counts,
)
from wardlens.llm.columns import select_typed_columns
from wardlens.llm.encoder import Encoder
from wardlens.llm.piece_model import PieceModel
from wardlens.plans.scratch import create_scratch_dir

TOKENIZER_FILE = "word_bpe_49k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
END_ID = 1
SEQUENCE_LENGTH = 4096


def license_scan(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the licences declared in each document and their most restrictive terms."""
    return licenses.scan_licenses(read_table(spark, dataset, "documents"))


def sentencepiece_ids(
    spark: SparkSession, dataset: str, tokenizer_dir: str = ""
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    model = PieceModel.from_file(_vocabulary(tokenizer_dir, PIECE_MODEL_FILE))
    docs = read_table(spark, dataset, "documents")
    return piece_coding.encode_documents(docs, model, round_trip=True)


def token_records(
    spark: SparkSession, dataset: str, tokenizer_dir: str = ""
) -> DataFrame:
    """Write all documents as binary records, read them back, and checksum each record's ids."""
    output_dir = create_scratch_dir(spark)
    records.write_records(
        read_table(spark, dataset, "documents"),
        output_dir,
        _load_encoder(tokenizer_dir),
    )
    return _replace_ids_with_checksum(records.read_records(spark, output_dir))


def backoff_scores(spark: SparkSession, dataset: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model of the corpus."""
    return backoff_lm.score_corpus(read_table(spark, dataset, "documents"))


def quality_grades(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each document's expected grade and whether it likely has the highest grade."""
    docs = read_table(spark, dataset, "documents")
    return quality_classifier.grade_documents(docs, fit_grade_model(spark, dataset))


def document_token_counts(
    spark: SparkSession, dataset: str, tokenizer_dir: str = ""
) -> DataFrame:
    """Count the SentencePiece tokens, words and bytes in each document."""
    model = PieceModel.from_file(_vocabulary(tokenizer_dir, PIECE_MODEL_FILE))
    return token_counts.count_tokens(read_table(spark, dataset, "documents"), model)


def packed_pieces(
    spark: SparkSession, dataset: str, tokenizer_dir: str = ""
) -> DataFrame:
    """Return the position of each document chunk in packed 4,096-token sequences."""
    return pack_documents(read_table(spark, dataset, "documents"), tokenizer_dir)


def simhash_groups(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its group at Hamming distance <= 3."""
    return simhash.find_near_duplicate_groups(read_table(spark, dataset, "documents"))


def nearest_vectors(spark: SparkSession, dataset: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    embeddings_df = read_table(spark, dataset, "embeddings")
    vectors_df = select_typed_columns(
        embeddings_df, vec_id="bigint", embedding="array<double>"
    )
    queries_df = vectors_df.filter(F.col("vec_id") % 20 == 0)
    return neighbours.search(neighbours.build_index(vectors_df), queries_df, k=20)


def rule_verdicts(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each document's quality signals and whether it and its host pass the rules."""
    return quality_rules.apply_rules(read_table(spark, dataset, "documents"))


def read_table(spark: SparkSession, dataset: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the dataset directory."""
    return spark.read.parquet(f"{dataset}/{table_name}.parquet")


def labels_to_ratings(labels: DataFrame) -> DataFrame:
    """Map label flags to grades: 0 for low quality, 1 for high quality but toxic, 2 for clean.

    The grade is null when a flag needed to determine it is null.
    """
    flags_df = select_typed_columns(
        labels, doc_id="bigint", quality="boolean", toxic="boolean"
    )
    high_quality_grade = F.when(F.col("quality"), 2 - F.col("toxic").cast("int"))
    return flags_df.select(
        "doc_id",
        F.when(~F.col("quality"), 0).otherwise(high_quality_grade).alias("grade"),
    )


def fit_grade_model(spark: SparkSession, dataset: str) -> quality_classifier.GradeModel:
    """Fit the quality classifier on a dataset's labelled documents."""
    ratings = labels_to_ratings(read_table(spark, dataset, "labels"))
    return quality_classifier.fit_quality_model(
        read_table(spark, dataset, "documents"), ratings
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str = "") -> DataFrame:
    """Pack documents into training sequences, replacing each chunk's ids with a checksum."""
    chunks_df = packing.chunk_documents(
        docs, _load_encoder(tokenizer_dir), SEQUENCE_LENGTH
    )
    return packing.pack(_replace_ids_with_checksum(chunks_df), SEQUENCE_LENGTH)


def _replace_ids_with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def _load_encoder(tokenizer_dir: str) -> Encoder:
    return Encoder.from_file(_vocabulary(tokenizer_dir, TOKENIZER_FILE), END_ID)


def _vocabulary(tokenizer_dir: str, filename: str) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
