"""Scratch directories and checkpoints, kept in shared storage to survive executor loss.

Everything created here is deleted when the enclosing ``scratch_scope`` exits, or otherwise when
the application ends.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wardlens.sources.files import Location

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_scoped_dirs: ContextVar[list[Location] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, setting it on the SparkContext if needed.

    Only local mode, where all tasks share a disk, falls back to a directory under the warehouse.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = f"{spark.conf.get('spark.sql.warehouse.dir')}/_scratch"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories and checkpoints created in a block or decorated function.

    DataFrames that depend on them must not be used outside the scope.
    """
    created_dirs: list[Location] = []
    token = _scoped_dirs.set(created_dirs)
    try:
        yield
    finally:
        _scoped_dirs.reset(token)
        for directory in created_dirs:
            directory.remove_temporary()


def create_application_dir(spark: SparkSession) -> Location:
    """Create a directory in shared storage that lasts until the application ends, regardless of scope."""
    directory = (
        Location(spark, get_checkpoint_dir(spark)) / f"wardlens-{uuid.uuid4().hex}"
    )
    if directory.exists():
        raise FileExistsError(directory.uri)
    directory.make_folder()
    return directory.mark_temporary()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a scratch directory in shared storage and return its URI."""
    return _register_with_scope(create_application_dir(spark)).uri


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and truncate its lineage, preserving its partitioning."""
    get_checkpoint_dir(df.sparkSession)
    checkpointed_df = df.checkpoint()
    checkpoint_path = (
        checkpointed_df._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    )
    _register_with_scope(Location(df.sparkSession, checkpoint_path).mark_temporary())
    return checkpointed_df


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but write Parquet, which is smaller and supports column pruning."""
    path = f"{create_scratch_dir(df.sparkSession)}/rows"
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _register_with_scope(directory: Location) -> Location:
    if (created_dirs := _scoped_dirs.get()) is not None:
        created_dirs.append(directory)
    return directory
