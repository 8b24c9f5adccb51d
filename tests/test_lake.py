from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from lakekit import Lake, TableNotFoundError, get_table, list_datasets, register_table
from lakekit.lake.names import is_name, sanitize_name, resolve_groups
from lakekit.operators import inventory
from lakekit.scratch import IterationCheckpointer, materialize, short_lived
from lakekit.session import run_concurrently
from lakekit.storage import ConcurrentWriteError, Journal
from tests.support import assert_rows_equal, local, get_query_plan, reopen_lake

PARTITION_BY_DAY = {"partition_by": ["day"]}
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


@pytest.mark.parametrize(
    ("default_space", "groups", "resolved"),
    [
        (None, ["a", "b"], ["users", "test_user", "a", "b"]),
        ([], [], ["users", "test_user"]),
        (["users", "test_user"], ["a", "b"], ["a", "b"]),
        (["x", "y"], None, ["x", "y"]),
    ],
)
def test_groups_resolve_to_namespace(default_space, groups, resolved):
    assert resolve_groups("test_user", default_space, groups) == resolved


def test_groups_must_be_a_list():
    with pytest.raises(TypeError):
        resolve_groups("test_user", (), "finance")


@pytest.mark.parametrize(
    "name", ["", "..", "a/b", "A", "a__b", "_a", "a_", "a-b", "a\n", "é"]
)
def test_rejects_unsafe_names_in_every_table_identifier_part(lake, name):
    for part in (
        {"dataset": name},
        {"table": name},
        {"zone": name},
        {"groups": [name]},
        {"sector": name},
    ):
        with pytest.raises(ValueError, match="Invalid"):
            lake.table(**{"dataset": "d", "table": "t", **part})


def test_sanitize_name_returns_valid_unique_names():
    names = [sanitize_name(text) for text in ("a_b", "a b", "A B", "", "../é")]
    assert names[0] == "a_b"
    assert all(map(is_name, names))
    assert len(set(names)) == len(names)


def test_table_resolves_by_path_and_sql_name(spark, lake, frame):
    table = lake.table("crm", "t", "raw", ["a"]).write(frame("id int", [1]))
    assert table.path == f"{lake.root}/lake/users__test_user__a/crm/raw/t"
    assert_rows_equal(
        spark.table(f"{lake.tenant}__lake__users__test_user__a__crm__raw.t"), [(1,)]
    )
    assert_rows_equal(get_table(reopen_lake(lake), "crm", "t", ["a"]), [(1,)])
    for wrong_location in (
        {},
        {"groups": ["a"], "sector": "other"},
        {"groups": ["a"], "zone": "derived"},
    ):
        with pytest.raises(TableNotFoundError):
            get_table(lake, "crm", "t", **wrong_location)


def test_ambiguous_table_name_requires_zone(lake, frame):
    for zone in ("raw", "derived"):
        lake.table("crm", "t", zone).write(frame("zone string", [zone]))
    with pytest.raises(ValueError, match="derived"):
        get_table(lake, "crm", "t")
    assert_rows_equal(get_table(lake, "crm", "t", zone="raw"), [("raw",)])


def test_self_overwrite_preserves_reader_snapshot_and_metadata(lake, frame):
    table = lake.table("crm", "t").write(
        frame("id int", [1]), {"description": "kept", "owner": "sales"}
    )
    snapshot_df = table.read()
    table.write(table.read().withColumn("id", col("id") + 1))
    assert_rows_equal(table.read(), [(2,)])
    assert_rows_equal(snapshot_df, [(1,)])
    assert (
        table.version().details.description,
        table.version().details.properties,
    ) == ("kept", {"owner": "sales"})


def test_failed_write_rolls_back_without_orphan_files(spark, lake):
    table = lake.table("crm", "t").write(spark.range(2))
    with pytest.raises(SparkRuntimeException):
        table.write(
            spark.range(8, numPartitions=1).selectExpr(
                "if(id = 7, raise_error('stop'), id) AS id"
            )
        )
    assert_rows_equal(table.read(), [(0,), (1,)])
    assert len(list(local(table.path).glob("lake_write=*"))) == 1


def test_partition_overwrite_leaves_other_partitions_untouched(spark, lake, frame):
    table = lake.table("crm", "t").write(
        frame("n int, day date", (1, MONDAY), (2, TUESDAY), (3, None)), PARTITION_BY_DAY
    )
    monday_files = {file for file in table.read().inputFiles() if str(MONDAY) in file}
    table.write_partitions(
        frame("day date, n int", (None, 4)), clear=[f"day={TUESDAY}"]
    )
    assert_rows_equal(table.read(), [(1, MONDAY), (4, None)])
    assert_rows_equal(spark.table(table.sql_name), table.read())
    assert monday_files < set(table.read().inputFiles())
    with pytest.raises(ValueError, match="columns"):
        table.write_partitions(frame("day date, other int", (None, 4)))


def test_edge_case_partition_values_round_trip(spark, lake, frame):
    rows = [
        (1, code)
        for code in ("007", "a/b=c", "it's \\ 100%", "ü [*] {x}", "${x}", "null", None)
    ]
    table = lake.table("crm", "t").write(
        frame("n int, code string", *rows), {"partition_by": "code"}
    )
    assert_rows_equal(table.read(), rows)
    assert_rows_equal(spark.table(table.sql_name), rows)


def test_rerunning_load_replaces_all_its_rows(lake, frame):
    table = lake.table("crm", "t")
    table.write_load(frame("n int, day date", (1, MONDAY)), 0, PARTITION_BY_DAY)
    table.write_load(frame("n int, day date", (2, MONDAY), (3, TUESDAY)), 1)
    table.write_load(frame("n int, day date", (4, MONDAY)), 1)
    assert_rows_equal(table.read(), [(1, MONDAY, 0), (4, MONDAY, 1)])


def test_filters_and_projections_are_pushed_down(lake, frame):
    lake.table("crm", "t").write(
        frame("n int, unused string, day date", (1, "x", MONDAY)), PARTITION_BY_DAY
    )
    plan = get_query_plan(
        get_table(lake, "crm", "t")
        .filter(col("day") == MONDAY)
        .filter("n > 0")
        .select("n")
    )
    assert "= 2024-01-01)]" in plan.partition("PartitionFilters")[2].splitlines()[0]
    assert "GreaterThan(n,0)" in plan
    assert "ReadSchema: struct<n:int>" in plan


def test_only_directories_created_by_current_run_are_deleted(lake, frame, tmp_path):
    lake.table("crm", "t").write(
        frame("n int, day date", (1, MONDAY)), PARTITION_BY_DAY
    )
    table = reopen_lake(lake).table("crm", "t")
    table.write_partitions(frame("n int, day date", (2, MONDAY), (3, TUESDAY)))
    table.write_partitions(frame("n int, day date", (4, MONDAY)))
    [previous_run_dir] = table.purge()
    assert table.superseded_folders() == [previous_run_dir]
    assert local(previous_run_dir).exists()
    assert_rows_equal(table.read(), [(4, MONDAY), (3, TUESDAY)])
    with pytest.raises(PermissionError):
        lake.own_folders.discard(str(tmp_path))


def test_journal_retains_all_entries_and_rejects_concurrent_writes(lake, tmp_path):
    journal = Journal(lake.storage, str(tmp_path / "journal"))
    assert journal.last() is None
    for sequence_number in range(1, 12):
        assert (
            journal.add({"n": sequence_number})
            == journal.last_number()
            == sequence_number
        )
    with pytest.raises(ConcurrentWriteError):
        journal.add({"n": 0}, 11)
    assert (journal.read(1), journal.last()) == ({"n": 1}, {"n": 11})


def test_list_datasets_includes_table_counts(spark, lake):
    lake.table("crm", "a", "raw").write(spark.range(1))
    lake.table("crm", "a", "derived").write(spark.range(1))
    Lake(spark, lake.root, "other", ["common"], lake.tenant).table("ledger", "b").write(
        spark.range(1)
    )
    lake.dataset("planned").create()
    assert [dataset.name for dataset in lake.datasets()] == ["crm", "planned"]
    columns = ["space_name", "dataset_name", "n_tables"]
    expected = [
        ("users__test_user", "crm", 2),
        ("users__test_user", "planned", 0),
        ("common", "ledger", 1),
    ]
    assert_rows_equal(list_datasets(lake).select(columns), expected)
    assert_rows_equal(
        list_datasets(lake, "EDGE").select(columns), [("common", "ledger", 1)]
    )


def test_listings_count_live_and_registered_files_by_logical_key(
    spark, lake, frame, tmp_path
):
    snapshots_df = frame("n int, snapshot_date date", (1, MONDAY), (2, TUESDAY))
    for _ in range(3):
        lake.table("crm", "t").write(snapshots_df, {"partition_by": ["snapshot_date"]})
    spark.range(5, numPartitions=1).write.parquet(str(tmp_path / "outside"))
    register_table(lake, "archive", "u", tmp_path / "outside")
    assert_rows_equal(
        list_datasets(lake).select("dataset_name", "n_rows", "n_files"),
        [("crm", 2, 2), ("archive", 5, 1)],
    )
    objects_df = inventory.list_objects(lake)
    assert (
        inventory.find_layout_violations(objects_df).isEmpty()
        and inventory.find_missing_files(objects_df).isEmpty()
    )
    assert_rows_equal(
        inventory.find_expired_snapshots(objects_df, 1, date.max).select(
            "snapshot_date", "n_files"
        ),
        [(MONDAY, 1)],
    )


def test_table_with_no_partitions_is_listed_as_empty(lake, frame):
    lake.table("crm", "t").write(
        frame("n int, snapshot_date date"), {"partition_by": ["snapshot_date"]}
    )
    assert_rows_equal(
        list_datasets(lake).select("n_tables", "n_rows", "n_files", "n_bytes"),
        [(1, 0, 0, 0)],
    )
    assert inventory.list_objects(lake).isEmpty()


def test_rejects_empty_string_partition_value(lake, frame):
    with pytest.raises(SparkRuntimeException, match="empty text"):
        lake.table("crm", "t").write(
            frame("n int, code string", (1, "")), {"partition_by": "code"}
        )


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = local(spark.conf.get("spark.checkpoint.dir"))
    assert all(
        local(file).is_relative_to(checkpoint_dir)
        for file in materialize(spark.range(3)).inputFiles()
    )
    checkpointer = IterationCheckpointer(spark)
    first_df = checkpointer.advance(spark.range(3))
    first_files = first_df.inputFiles()
    assert_rows_equal(
        checkpointer.advance(first_df.selectExpr("id + 1")), [(1,), (2,), (3,)]
    )
    assert not any(local(file).exists() for file in first_files)


def test_short_lived_cleans_up_intermediate_results_unless_retained(spark):
    source_df = materialize(spark.range(1))
    with short_lived(spark) as retain:
        [temp_df] = run_concurrently(spark, materialize, [source_df])
        temp_files = temp_df.inputFiles()
        retained_df = retain(temp_df)
    assert temp_files and not any(local(file).exists() for file in temp_files)
    assert_rows_equal(retained_df, source_df)
