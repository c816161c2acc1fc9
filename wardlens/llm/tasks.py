"""Helpers for running this package's NumPy code in Spark tasks on size-bounded chunks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

import wardlens
from wardlens.plans.scratch import create_application_dir

CHUNK_BYTES = 2**21

Batches = Iterable[pa.RecordBatch]

_ship_lock = Lock()
_shipped_to: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors, since it may be installed only on the driver."""
    sc = spark.sparkContext
    package_dir = Path(wardlens.__file__).parent
    with _ship_lock:
        # A package imported from an archive was already distributed via --py-files.
        if sc.applicationId in _shipped_to or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source_file in package_dir.rglob("*.py"):
                archive.write(source_file, source_file.relative_to(package_dir.parent))
        archive_path = create_application_dir(spark) / "wardlens-tasks.zip"
        archive_path.create_file(buffer.getvalue())
        sc.addPyFile(archive_path.escaped_uri())
        _shipped_to.add(sc.applicationId)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` after shipping this package to the executors."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func``, which returns a dict of columns, to chunks of whole documents."""

    def process_batches(batches: Batches) -> Batches:
        for chunk in chunk_text_batches(batches, chunk_bytes):
            yield pa.record_batch(func(chunk))

    return map_batches(docs, process_batches, schema)


def chunk_text_batches(
    batches: Batches, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks whose text exceeds ``chunk_bytes`` by at most one document."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), chunk_bytes
        ):
            yield batch[row_slice]


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield consecutive slices, ending each once its total size reaches ``target_size``."""
    cumulative_sizes = np.cumsum(sizes, dtype=np.int64)
    start = 0
    consumed = 0
    while start < len(cumulative_sizes):
        stop = min(
            int(np.searchsorted(cumulative_sizes, consumed + target_size)) + 1,
            len(cumulative_sizes),
        )
        yield slice(start, stop)
        start, consumed = stop, cumulative_sizes[stop - 1]
