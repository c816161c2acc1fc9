"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the dataset directory, and processes
the full output of the previous stage. Filter stages preserve their input schema.
Every stage treats null text as empty, reads text without truncation, ignores extra columns
regardless of their names, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from wardlens.llm import quality_classifier, quality_rules, queries, simhash
from wardlens.plans.scratch import create_scratch_dir


def keep_well_graded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents predicted to be clean by a classifier trained on the dataset's labels.

    Predictions depend only on the text, so duplicate rows get the same result and ids may be null.
    Rows with a clean probability of exactly 0.5 are kept, as are all rows if no grades differ.
    """
    return quality_classifier.filter_by_grade(
        docs, queries.fit_grade_model(spark, sf_dir)
    )


def keep_rule_abiding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short or repetitive documents, and all documents from hosts that mostly fail the rules.

    Empty texts are dropped. Rows without a source skip the host check, and each duplicate row
    counts towards its host's statistics. Ids may be null, and values exactly at a threshold pass.
    """
    return quality_rules.filter_by_rules(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group.

    Null ids sort last, ties on id are broken by a hash of the text, and only one of several
    identical rows is kept. Texts without words form a single group.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into pieces and assign each a position in a 4,096-token sequence.

    All rows are packed, including duplicates and null ids. An empty text yields only the end token,
    a text longer than one sequence is split, and pieces of equal length are ordered by their ids.
    """
    return queries.pack_documents(docs)


STAGES = [
    ("quality_classifier", keep_well_graded),
    ("quality_rules", keep_rule_abiding),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str = "") -> DataFrame:
    """Run all stages on the dataset's documents and return the packed pieces.

    Each stage's output is written as Parquet under ``output_dir`` (a scratch directory by default)
    and read back as the next stage's input.
    """
    output_dir = output_dir or create_scratch_dir(spark)
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs
