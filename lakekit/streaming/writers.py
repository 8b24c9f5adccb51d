"""Structured Streaming writers for lake tables.

Spark replays the last micro-batch if the query stops before committing it to the checkpoint. Writes are idempotent:
an appended batch overwrites itself, and a merged batch is skipped by its batch ID, which is committed with its rows.

`every` is the trigger interval, such as "1 minute". Without it a query processes the available data and stops.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lakekit.lake import Table
from lakekit.lake.details import Metadata
from lakekit.operators.maintenance import merge_into, upsert
from lakekit.scratch import cached
from lakekit.session import using_settings

BATCH_MARKER_KEY = "stream_batch"


def for_each_batch(
    stream_df: DataFrame,
    table: Table,
    batch_fn: Callable[[DataFrame, int], object],
    every: str | None = None,
    output_mode: str = "append",
    reads_all: bool = False,
) -> StreamingQuery:
    """Start a query that calls `batch_fn(batch_df, batch_id)` and checkpoints under the directory of `table`.

    Batches up to and including the table's `stream_batch` marker are skipped. Pass `reads_all=True` if `batch_fn`
    always consumes the entire batch, which avoids an extra pass over it.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_new = batch_id > table.mark(BATCH_MARKER_KEY, -1)
        with cached(batch_df):
            # Stateful operators must be fully evaluated exactly once, regardless of how `batch_fn` uses the batch.
            if not (is_new and reads_all):
                batch_df.count()
            if is_new:
                batch_fn(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    # No output here waits for the watermark, so a no-data micro-batch would have nothing to commit.
    with using_settings(
        stream_df.sparkSession,
        {"spark.sql.streaming.noDataMicroBatches.enabled": "false"},
    ):
        return writer.option("checkpointLocation", f"{table.path}/_progress").start()


def append_stream(
    stream_df: DataFrame,
    table: Table,
    metadata: Metadata | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Append each row exactly once, writing each micro-batch to its own `load_no` partition."""
    return for_each_batch(
        stream_df,
        table,
        lambda df, batch_id: table.write_load(df, batch_id, metadata),
        every,
    )


def upsert_stream(
    updates_df: DataFrame,
    table: Table,
    keys: Sequence[str],
    metadata: Metadata | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Keep the table in sync with a streaming aggregation by upserting the groups changed in each micro-batch."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert(table, batch_df, keys, metadata, {BATCH_MARKER_KEY: batch_id})

    return for_each_batch(updates_df, table, upsert_batch, every, "update")


def fold_stream(
    stream_df: DataFrame,
    table: Table,
    keys: Sequence[str],
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    prepare_fn: Callable[[DataFrame], DataFrame],
    metadata: Metadata | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Merge each micro-batch into the table as `merge_fn(existing_df, prepare_fn(batch_df))`.

    Use this for results that arbitrarily late data may change. The table holds the state, so nothing accumulates in
    Spark's state store.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_into(
            table,
            prepare_fn(batch_df),
            keys,
            merge_fn,
            metadata,
            {BATCH_MARKER_KEY: batch_id},
        )

    return for_each_batch(stream_df, table, merge_batch, every)
