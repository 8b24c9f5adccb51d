"""Replay a stored table to a streaming query in batches, for backfills and testing."""

import math
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from lakekit.functions.times import time_bucket
from lakekit.operators.ranking import compute_range_bounds, range_partition_id
from lakekit.operators.sizing import estimate_size_bytes
from lakekit.scratch import new_scratch_path
from lakekit.session import get_shuffle_partitions, using_settings
from lakekit.storage import Storage

MIN_BATCHES = 3
BYTES_PER_CORE = 256 * 1024 * 1024
BYTES_PER_PARTITION = 16 * 1024 * 1024


def _estimate_batch_count(df: DataFrame) -> int:
    """Estimate how many batches are needed for each one to fit within the cluster's capacity."""
    capacity_bytes = BYTES_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    return max(MIN_BATCHES, math.ceil(_estimate_input_bytes(df) / capacity_bytes))


def _estimate_input_bytes(df: DataFrame) -> int:
    return estimate_size_bytes(df) if df.inputFiles() else 0


class Replay:
    """A streaming file source that receives a table's rows, unchanged, one batch at a time."""

    def __init__(self, df: DataFrame, batch_index: Column, n_batches: int):
        """Stage `df` for replay. `batch_index` assigns each row to a batch, from 0 to `n_batches - 1`."""
        self.spark = df.sparkSession
        self.delivery_bytes = _estimate_input_bytes(df) // n_batches
        self._no_rows = df.limit(0)
        self._storage = Storage(self.spark)
        scratch_path = new_scratch_path(self.spark, "feed")
        self._waiting = f"{scratch_path}/waiting"
        self._inbox = f"{scratch_path}/inbox"
        self._due = list(range(n_batches))
        df.withColumn("_delivery", batch_index).write.partitionBy("_delivery").parquet(
            self._waiting
        )
        self._storage.make_folder(self._inbox)

    @classmethod
    def in_order(
        cls, df: DataFrame, time_col: str, n_batches: int | None = None
    ) -> "Replay":
        """Create a replay of roughly equal batches in `time_col` order. Rows with a null timestamp come first."""
        n_batches = n_batches or _estimate_batch_count(df)
        second_bucket = time_bucket(time_col, timedelta(seconds=1))
        return cls(
            df,
            range_partition_id(
                second_bucket, compute_range_bounds(df, second_bucket, n_batches)
            ),
            n_batches,
        )

    @classmethod
    def shuffled(
        cls, df: DataFrame, keys: Sequence[Column | str], n_batches: int | None = None
    ) -> "Replay":
        """Create an unordered replay, hash-partitioned by `keys`. Rows with equal keys arrive in the same batch."""
        n_batches = n_batches or _estimate_batch_count(df)
        return cls(df, pmod(xxhash64(*keys), lit(n_batches)), n_batches)

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.schema(self._no_rows.schema)
        return reader.option("recursiveFileLookup", True).parquet(self._inbox)

    def deliver(self) -> bool:
        """Move the next batch into the stream's input directory. Return False if no batches remain."""
        if not self._due:
            return False
        batch_index = self._due.pop(0)
        staging_path = f"{self._waiting}/_delivery={batch_index}"
        inbox_path = f"{self._inbox}/delivery_{batch_index}"
        if self._storage.exists(staging_path):
            self._storage.rename(staging_path, inbox_path)
        else:
            self._no_rows.write.parquet(inbox_path)
        return True


def replay_feeds(
    start_queries: Callable[..., StreamingQuery | Sequence[StreamingQuery]],
    *feeds: Replay,
) -> None:
    """After delivering each batch, call `start_queries` with the feeds' streams and wait for the queries to finish.

    Queries stop between batches and resume from their checkpoints, as scheduled runs do. A stateful query commits
    one state store per shuffle partition, so the partition count is capped at what a batch needs.
    """
    spark = feeds[0].spark
    batch_bytes = sum(feed.delivery_bytes for feed in feeds)
    target_partitions = max(
        spark.sparkContext.defaultParallelism, batch_bytes // BYTES_PER_PARTITION
    )
    settings = {
        "spark.sql.shuffle.partitions": str(
            min(target_partitions, get_shuffle_partitions(spark))
        )
    }
    while any([feed.deliver() for feed in feeds]):
        with using_settings(spark, settings):
            started = start_queries(*(feed.stream() for feed in feeds))
        queries = [started] if isinstance(started, StreamingQuery) else started
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
