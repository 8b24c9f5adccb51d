"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession

from lakekit.storage import ManagedFolders, Storage, unique_name

_scoped_temp_folder: ContextVar[str | None] = ContextVar(
    "short_lived_folder", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lakekit-"))
    return sc.getCheckpointDir()


def _get_scratch_root(spark: SparkSession) -> str:
    return _scoped_temp_folder.get() or get_checkpoint_folder(spark)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared scratch folder."""
    return f"{_get_scratch_root(spark)}/{unique_name(purpose)}"


def _write_and_reload(df: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    df.write.partitionBy(*partition_by).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write `df` to scratch storage and reload it, truncating its lineage and giving the optimizer its actual size."""
    return _write_and_reload(
        df, new_scratch_path(df.sparkSession, "result"), *partition_by
    )


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete intermediate results created inside the `with` block on exit.

    Yields a function that materializes a DataFrame in the enclosing scope, so that it outlives the block.
    """
    parent_folder = _get_scratch_root(spark)
    folders = ManagedFolders(Storage(spark))
    token = _scoped_temp_folder.set(temp_folder := folders.new(parent_folder, "block"))
    try:
        yield lambda df: _write_and_reload(
            df, f"{parent_folder}/{unique_name('result')}"
        )
    finally:
        _scoped_temp_folder.reset(token)
        folders.discard(temp_folder)


def materialize_splits(
    df: DataFrame, split_id: Column, n_splits: int
) -> list[DataFrame]:
    """Return one DataFrame per 0-based `split_id`, partitioned on disk so reading one does not scan the others."""
    materialized = materialize(df.withColumn("_part", split_id), "_part")
    return [
        materialized.filter(f"_part = {index}").drop("_part")
        for index in range(n_splits)
    ]


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` for the duration of the `with` block. Lost partitions are recomputed from its lineage."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


class IterationCheckpointer:
    """Checkpoints the state of an iterative job, retaining only the latest checkpoint."""

    def __init__(self, spark: SparkSession):
        self._parent = _get_scratch_root(spark)
        self._folders = ManagedFolders(Storage(spark))
        self._previous: str | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Checkpoint the next state. The DataFrame returned by the previous call can no longer be read."""
        folder = self._folders.new(self._parent, "state")
        checkpointed = _write_and_reload(df, folder)
        if self._previous:
            self._folders.discard(self._previous)
        self._previous = folder
        return checkpointed
