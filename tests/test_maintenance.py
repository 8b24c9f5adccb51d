from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from lakekit import Table
from lakekit.operators.maintenance import (
    IncompleteErasureError,
    RangePartitionedTable,
    compact,
    erase_keys,
    compact_loads,
    partition_sizes,
    upsert,
)
from lakekit.operators.sizing import estimate_size_bytes
from tests.support import assert_rows_equal, local, reopen_lake

SCHEMA = "region string, id int, value string"


def read_stored_ids(table: Table) -> set:
    """Return the IDs in all Parquet files under the table path, including files the table no longer references."""
    return {
        value
        for file in local(table.path).rglob("*.parquet")
        for value in pq.read_table(file)["id"].to_pylist()
    }


def test_upsert_is_idempotent_and_rewrites_only_affected_partitions(lake, frame):
    df = frame(
        SCHEMA,
        ("north", 1, "a"),
        ("south", 1, "b"),
        ("south", 2, "c"),
        (None, None, "d"),
    )
    table = upsert(
        lake.table("crm", "t"), df, ["region", "id"], {"partition_by": ["region"]}
    )
    north_files = {file for file in table.read().inputFiles() if "north" in file}
    for _ in range(2):
        upsert(
            table,
            frame(SCHEMA, ("south", 1, None), (None, None, "e"), ("west", 1, "f")),
            ["region", "id"],
        )
    expected = [
        ("north", 1, "a"),
        ("south", 1, None),
        ("south", 2, "c"),
        (None, None, "e"),
        ("west", 1, "f"),
    ]
    assert_rows_equal(table.read(), expected)
    assert north_files < set(table.read().inputFiles())


def test_upsert_rewrites_only_affected_key_ranges(spark, lake, frame):
    source_df = (
        lake.table("crm", "source")
        .write(spark.range(1000).selectExpr("id", "'old' AS value"))
        .read()
    )
    range_table = RangePartitionedTable(
        lake.table("crm", "t"), "id", range_bytes=estimate_size_bytes(source_df) // 5
    )
    range_table.create(source_df)
    writes_before = range_table.table.version().writes
    range_table.upsert(frame("id long, value string", (0, "new"), (5000, "new")))
    assert_rows_equal(
        range_table.read(),
        [(0, "new"), *((key, "old") for key in range(1, 1000)), (5000, "new")],
    )
    rewritten = {
        part
        for part, write in range_table.table.version().writes.items()
        if write != writes_before[part]
    }
    assert rewritten == {"key_range=0", "key_range=5"}
    assert all(
        150 < row.n_rows < 180 for row in partition_sizes(range_table.table).collect()
    )


def test_unpartitioned_table_is_range_partitioned_on_first_merge(lake, frame):
    range_table = RangePartitionedTable(
        lake.table("crm", "t").write(frame("id long", [1]), {"description": "kept"}),
        "id",
    )
    range_table.merge(
        frame("id long", [2]), lambda existing_df, new_df: existing_df.union(new_df)
    )
    assert_rows_equal(range_table.read(), [(1,), (2,)])
    assert range_table.table.version().details.description == "kept"


def test_upsert_moves_key_between_partitions(lake, frame):
    table = lake.table("crm", "t").write(
        frame(SCHEMA, ("north", 1, "a")), {"partition_by": ["region"]}
    )
    assert_rows_equal(
        upsert(table, frame(SCHEMA, ("south", 1, "a")), ["id"]).read(),
        [("south", 1, "a")],
    )


def test_failed_upsert_leaves_table_readable(spark, lake):
    table = lake.table("crm", "t").write(spark.range(2))
    with pytest.raises(SparkRuntimeException):
        upsert(
            table,
            spark.range(1).selectExpr("if(id = 0, raise_error('stop'), id) AS id"),
            ["id"],
        )
    assert_rows_equal(table.read(), [(0,), (1,)])


def test_compaction_sizes_files_per_partition_and_optionally_deduplicates(spark, lake):
    df = spark.range(6000, numPartitions=6).selectExpr(
        "id", "sha2(string(id), 512) AS text", "id % 600 = 0 AS small"
    )
    table = lake.table("crm", "t").write(
        df.union(df.filter("small")), {"partition_by": ["small"]}, rebalance=False
    )
    assert compact(table).read().count() == 6010
    assert_rows_equal(partition_sizes(table).select("n_files"), [(1,), (1,)])

    table.write(df.union(df.filter("small")), rebalance=False)
    compact(table, unique_by=["id"], file_bytes=300_000)
    assert_rows_equal(table.read(), df)
    assert_rows_equal(
        partition_sizes(table).select("small", "n_files"), [(True, 1), (False, 3)]
    )


def test_unpartitioned_and_empty_tables_can_be_compacted(spark, lake):
    assert (
        len(compact(lake.table("crm", "t").write(spark.range(9))).read().inputFiles())
        == 1
    )
    assert compact(lake.table("crm", "empty").write(spark.range(0))).read().isEmpty()


def test_compact_loads_merges_old_loads_and_keeps_latest_replayable(lake, frame):
    table = lake.table("crm", "t")
    for load_id in range(3):
        table.write_load(frame("id int", [load_id]), load_id)
    compact_loads(table).write_load(frame("id int", [7]), 2)
    assert_rows_equal(table.read(), [(0, 0), (1, 0), (7, 2)])


def test_resumed_erasure_deletes_original_keys_from_all_files(lake, frame):
    df = frame("id int", [1], [1], [2], [None])
    people, orders = (
        lake.table("crm", name).write(df) for name in ("people", "orders")
    )
    erasure_log = lake.table("crm", "erased")
    erase_keys([people], people.read().filter("id = 1"), erasure_log)
    report_df = erase_keys(
        [people, orders], people.read().filter("id = 1"), erasure_log
    )
    assert_rows_equal(report_df, [("people", 4, 2, 2, 1), ("orders", 4, 2, 2, 1)])
    assert read_stored_ids(people) == read_stored_ids(orders) == {2, None}


def test_erasure_fails_until_files_from_previous_runs_are_purged(lake, frame):
    [stale_dir] = local(
        lake.table("crm", "t").write(frame("id int", [1], [2])).path
    ).glob("lake_write=*")
    reopened_lake = reopen_lake(lake)
    erase_args = (
        [reopened_lake.table("crm", "t")],
        frame("id int", [1]),
        reopened_lake.table("crm", "erased"),
    )
    with pytest.raises(IncompleteErasureError) as exc_info:
        erase_keys(*erase_args)
    assert list(map(local, exc_info.value.folders)) == [stale_dir]
    assert_rows_equal(reopened_lake.table("crm", "t").read(), [(2,)])
    lake.table("crm", "t").purge()
    assert_rows_equal(erase_keys(*erase_args), [("t", 2, 1, 1, 1)])
