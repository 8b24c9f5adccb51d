"""Table maintenance: merges, upserts, file compaction and erasure by key."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)

from lakekit.functions.columns import (
    all_of,
    column,
    create_small_df,
    union_by_name,
    build_pruning_filter,
)
from lakekit.lake import Table
from lakekit.lake.details import Metadata
from lakekit.lake.table import LOAD_COLUMN
from lakekit.operators.joins import lookup_join
from lakekit.operators.ranking import compute_range_bounds, range_partition_id
from lakekit.operators.sizing import estimate_size_bytes
from lakekit.scratch import materialize
from lakekit.session import run_concurrently

TARGET_FILE_BYTES = 128 * 1024 * 1024
KEY_RANGE_BYTES = 8 * TARGET_FILE_BYTES
MAX_KEY_RANGES = 4096
RANGE_GROWTH_FACTOR = 4


class IncompleteErasureError(RuntimeError):
    """Raised when erased rows are gone from all tables but remain in `folders` that this run may not delete."""

    def __init__(self, folders: Sequence[str]):
        super().__init__(
            f"Erased rows are still stored. Delete these folders and run again: {', '.join(folders)}"
        )
        self.folders = list(folders)


def merge_into(
    table: Table,
    changes: DataFrame,
    keys: Sequence[str],
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    metadata: Metadata | None = None,
    marks: Mapping[str, Any] | None = None,
) -> Table:
    """Replace the table's rows with `merge_fn(target_df, changes)` in one commit, creating the table if needed.

    If the table is partitioned by a subset of `keys`, only the affected partitions are read and rewritten.
    `changes` is evaluated more than once, so it should be materialised or cheap to recompute.
    """
    if not table.exists():
        return table.write(merge_fn(changes.limit(0), changes), metadata, marks=marks)
    version = table.version()
    partition_by = version.details.partition_by
    if version.location or not partition_by or not set(partition_by) <= set(keys):
        return table.write(
            merge_fn(table.read(), changes).to(version.schema), marks=marks
        )
    target_df = table.read().filter(build_pruning_filter(changes, partition_by))
    return table.write_partitions(merge_fn(target_df, changes), marks=marks)


def upsert(
    table: Table,
    changes: DataFrame,
    keys: Sequence[str],
    metadata: Metadata | None = None,
    marks: Mapping[str, Any] | None = None,
) -> Table:
    """Upsert `changes`, which must have one row per key, using null-safe key matching."""

    def replace_rows(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
        source_keys = source_df.select(
            *(column(key).alias(f"_new_{i}") for i, key in enumerate(keys))
        )
        join_condition = all_of(
            column(key).eqNullSafe(col(f"_new_{i}")) for i, key in enumerate(keys)
        )
        return target_df.join(source_keys, join_condition, "left_anti").unionByName(
            source_df
        )

    return merge_into(table, changes, keys, replace_rows, metadata, marks)


@dataclass(frozen=True)
class RangePartitionedTable:
    """A table range-partitioned by an integer `key`, so that an upsert rewrites only the affected ranges."""

    table: Table
    key: str
    range_bytes: int = KEY_RANGE_BYTES

    def create(
        self,
        df: DataFrame,
        metadata: Metadata | None = None,
        marks: Mapping[str, Any] | None = None,
    ) -> None:
        """Write `df`, a scan of stored data. Range bounds are computed from it and saved in the table properties."""
        bounds = compute_range_bounds(
            df,
            column(self.key),
            min(estimate_size_bytes(df) // self.range_bytes + 1, MAX_KEY_RANGES),
        )
        layout = {
            "partition_by": ["key_range"] if bounds else [],
            "key_range_ends": bounds,
        }
        self.table.write(
            self._with_range(df, bounds), {**(metadata or {}), **layout}, marks=marks
        )

    @property
    def _ends(self) -> list[int]:
        return self.table.version().details.properties["key_range_ends"]

    def upsert(self, changes: DataFrame) -> None:
        upsert(
            self.table, self._with_range(changes, self._ends), ["key_range", self.key]
        )

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        marks: Mapping[str, Any] | None = None,
    ) -> None:
        """Overwrite the affected ranges with `merge_fn(target_df, changes)`, creating the table if needed.

        The table is repartitioned if it has no range bounds yet, or if the affected ranges have grown to
        several times their target size.
        """
        if not self.table.exists():
            return self.create(
                materialize(merge_fn(changes.limit(0), changes)), marks=marks
            )
        if "key_range_ends" not in self.table.version().details.properties:
            self._cut_anew()
        bounds = self._ends
        prev_folders = self.table.version().live_folders(self.table.path)

        def merge_ranges(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
            return self._with_range(
                merge_fn(target_df.drop("key_range"), source_df.drop("key_range")),
                bounds,
            )

        merge_into(
            self.table,
            self._with_range(changes, bounds),
            ["key_range"],
            merge_ranges,
            marks=marks,
        )
        version = self.table.version()
        new_folders = set(version.live_folders(self.table.path)) - set(prev_folders)
        n_bytes = (
            estimate_size_bytes(
                changes.sparkSession.read.schema(version.schema).parquet(*new_folders)
            )
            if new_folders
            else 0
        )
        if (
            n_bytes > RANGE_GROWTH_FACTOR * self.range_bytes * len(new_folders)
            and len(bounds) + 1 < MAX_KEY_RANGES
        ):
            self._cut_anew()

    def _cut_anew(self) -> None:
        details = self.table.version().details
        self.create(
            self.read(), {**details.properties, "description": details.description}
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("key_range")

    def _with_range(self, df: DataFrame, bounds: list[int]) -> DataFrame:
        return df.withColumn("key_range", range_partition_id(column(self.key), bounds))


def partition_sizes(table: Table) -> DataFrame:
    """Return `n_rows`, `n_files` and `n_bytes` per non-empty partition, or for the whole table if unpartitioned."""
    partition_cols = [column(name) for name in table.version().details.partition_by]
    df = table.read()
    path = col("_metadata.file_path")
    size = col("_metadata.file_size")
    if not df.inputFiles():
        path, size = lit(""), lit(0)
    file_stats = df.groupBy(*partition_cols, path.alias("_file")).agg(
        count("*").alias("_n_rows"), F.max(size).alias("_n_bytes")
    )
    return file_stats.groupBy(*partition_cols).agg(
        F.sum("_n_rows").alias("n_rows"),
        count("*").alias("n_files"),
        F.sum("_n_bytes").alias("n_bytes"),
    )


def compact(
    table: Table, unique_by: Sequence[str] = (), file_bytes: int = TARGET_FILE_BYTES
) -> Table:
    """Rewrite each partition into files of about `file_bytes`, without increasing its file count.

    If `unique_by` is given, rows are also deduplicated on those columns.
    Each output file is written by its own task, so large partitions are written in parallel.
    """
    partition_by = table.version().details.partition_by
    partition_key = to_json(struct(lit(0), *map(column, partition_by))).alias(
        "_partition"
    )
    sizes = (
        partition_sizes(table)
        .filter("n_files > 0")
        .select(partition_key, "n_files", "n_bytes")
        .collect()
    )
    if not sizes:
        return table
    file_counts = [
        min(size.n_files, math.ceil(size.n_bytes / file_bytes)) for size in sizes
    ]
    plan = zip(
        (size[0] for size in sizes), accumulate(file_counts, initial=0), file_counts
    )
    plan_df = create_small_df(
        table.lake.spark, plan, "_partition string, _first_file int, _n_files int"
    )

    df = table.read()
    if unique_by:
        hashed_df = df.dropDuplicates(list(unique_by)).withColumn(
            "_hash", xxhash64(*map(column, unique_by))
        )
    else:
        hashed_df = df.withColumn(
            "_hash", xxhash64("_metadata.file_path", "_metadata.row_index")
        )
    file_id = (col("_first_file") + pmod("_hash", "_n_files")).cast("int")
    repartitioned_df = lookup_join(
        hashed_df.select("*", partition_key), plan_df, ["_partition"]
    ).repartitionById(sum(file_counts), file_id)
    return table.write(
        repartitioned_df.select(*map(column, df.columns)), rebalance=False
    )


def compact_loads(table: Table) -> Table:
    """Merge a table's appended loads into the oldest one, to limit the folder count of a long-running stream.

    The latest load keeps its id because the writer may still retry it. Run this between the writer's runs.
    """
    df, load_id = table.read(), col(LOAD_COLUMN)
    oldest_id, latest_id = df.agg(F.min(load_id), F.max(load_id)).first()
    return table.write(
        df.withColumn(
            LOAD_COLUMN, when(load_id == latest_id, load_id).otherwise(oldest_id)
        )
    )


def erase_keys(tables: Sequence[Table], keys_df: DataFrame, ledger: Table) -> DataFrame:
    """Delete rows whose key is in the single-column `keys_df` from every table, and return a per-table report.

    The keys are first saved to the `ledger` table, which identifies this erasure. A restart with the same
    ledger erases the same keys, even if they were derived from a table that has since been rewritten, and skips
    completed tables. Old files that this run did not write are never deleted. If any remain, an
    `IncompleteErasureError` is raised, listing their folders for the owner to delete.
    """
    [key] = keys_df.columns
    if not ledger.exists():
        ledger.write(
            keys_df.dropna().distinct(), {"description": "Keys whose rows are erased"}
        )
    marker_key = f"erased:{ledger.sql_name}"

    def erase_from_table(table: Table) -> list[str]:
        if table.mark(marker_key) is None:
            df = table.read()
            prev_state = {
                "rows_before": df.count(),
                "location": table.version().location,
            }
            table.write(
                lookup_join(df, ledger.read(), [key], "left_anti"),
                marks={marker_key: prev_state},
            )
        stale_folders = filter(
            None, [table.mark(marker_key)["location"], *table.purge()]
        )
        return list(filter(table.lake.storage.exists, stale_folders))

    def build_report(table: Table) -> DataFrame:
        rows_before = lit(table.mark(marker_key)["rows_before"]).cast("long")
        return table.read().agg(
            lit(table.name).alias("table_name"),
            rows_before.alias("rows_before"),
            (rows_before - count("*")).alias("rows_deleted"),
            count("*").alias("rows_after"),
            count_distinct(column(key)).alias("keys_after"),
        )

    if remaining_folders := [
        folder
        for folders in run_concurrently(keys_df.sparkSession, erase_from_table, tables)
        for folder in folders
    ]:
        raise IncompleteErasureError(remaining_folders)
    return union_by_name(map(build_report, tables))
