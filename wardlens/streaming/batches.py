"""Exactly-once processing of streaming micro-batches into a store.

Jobs keep their state in tables instead of using watermarks, because clinical records must be
processed even when they arrive years late. Each micro-batch writes only the rows it changes.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wardlens.plans.lookups import KeySet
from wardlens.plans.scratch import checkpoint, scratch_scope
from wardlens.sources.store import Store


def start_foreach_batch_query(
    stream_df: DataFrame,
    target: str,
    job_name: str,
    apply_batch: Callable[[DataFrame, Store], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that applies each micro-batch of ``stream_df`` to the store at ``target``.

    With an ``interval`` such as ``"1 minute"``, the query runs until stopped. Without one, it
    processes the available data and terminates, and the next run resumes from that point.

    The batch ID is committed atomically with the batch's changes, which makes retries idempotent:
    a replayed batch is skipped if it was committed, and otherwise sees nothing from the earlier
    attempt. DataFrame checkpoints created during a batch are removed when it ends.
    """

    @scratch_scope()
    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        store = Store(spark, target)
        # Batch IDs restart under a new query ID, e.g. after the streaming checkpoint is deleted.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        last_committed = store.progress.get(job_name, {})
        if (
            last_committed
            and last_committed["query"] == query_id
            and batch_id <= last_committed["batch"]
        ):
            return
        store.progress[job_name] = {"query": query_id, "batch": batch_id}
        apply_batch(batch, store)
        store.compact()
        store.commit()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(commit_batch)
        .option("checkpointLocation", f"{target}/_progress/{job_name}")
        .trigger(**trigger)
        .start()
    )


def append_if_absent(store: Store, name: str, df: DataFrame, key: str) -> None:
    """Append the rows whose ``key`` is not already in the table.

    The stored keys are first filtered to those in the batch to avoid shuffling the table.
    """
    if name in store:
        df = checkpoint(df)
        existing_keys = KeySet(df.select(key), [key]).rows_in(
            store.read(name).select(key)
        )
        df = df.join(existing_keys, key, "anti").select(*df.columns)
    store.add(name, df, sorted_by=[key])
