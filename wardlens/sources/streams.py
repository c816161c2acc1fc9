"""Streaming file sources for reading a landing folder or replaying a stored table."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from wardlens.sources.schemas import full_schema

# By default Spark skips files over a week older than the newest one, which can drop copied files.
_UNLIMITED_MAX_FILE_AGE = "10000000d"


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that picks up every unprocessed file, regardless of modification time."""
    return spark.readStream.option("maxFileAge", _UNLIMITED_MAX_FILE_AGE)


def stream_table(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder`` using the table's declared schema."""
    reader = create_file_stream_reader(spark).schema(full_schema(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def write_batches(df: DataFrame, folder: str, batches: int = 3) -> int:
    """Copy a stored table to a new landing folder and return the number of files per micro-batch.

    Rows are distributed round-robin, unchanged and regardless of timestamp or ID, so records arrive
    out of order and duplicates can land in different micro-batches. Use this to backfill a
    streaming job or to compare it with its batch equivalent.
    """
    num_tasks = max(
        df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism
    )
    files_per_batch = ceil(num_tasks / batches)
    df.repartition(batches * files_per_batch).write.parquet(folder)
    return files_per_batch
