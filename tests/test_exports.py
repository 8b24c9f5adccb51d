import csv
import json
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from lakekit import download_table, export_csv, get_table, preview_table, upload_table
from lakekit.jobs.workspace import dashboard_database
from lakekit.sinks.files import read_csv_export, write_files
from tests.awkward_tables import EDGE_CASE_TEXTS
from tests.support import assert_rows_equal

SAMPLE_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 0, 123456)


@pytest.fixture
def database(spark):
    return dashboard_database(spark)


def make_failing_df(spark):
    return spark.range(4, numPartitions=1).selectExpr(
        "if(id = 3, raise_error('stop'), id) AS id"
    )


def test_exported_csv_is_readable_by_standard_csv_reader(frame, tmp_path):
    assert export_csv(
        frame("id int, text string", *enumerate(EDGE_CASE_TEXTS)),
        tmp_path / "t.csv",
        single_file=True,
    )
    with open(tmp_path / "t.csv", encoding="utf-8", newline="") as file:
        header, *records = csv.reader(file)
    assert header == ["id", "text"]
    assert_rows_equal(
        records, [(str(i), text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    )


def test_null_marker_distinguishes_null_from_empty_string(spark, frame, tmp_path):
    df = frame("id int, text string", (1, ""), (2, None))
    export_csv(df, tmp_path / "t", null_value="<null>")
    assert_rows_equal(read_csv_export(spark, tmp_path / "t", df.schema, "<null>"), df)


def test_single_column_export_preserves_null_rows(spark, frame, tmp_path):
    export_csv(frame("text string", ["a"], [None], [""]), tmp_path / "t")
    assert_rows_equal(
        read_csv_export(spark, tmp_path / "t", "text string"),
        [("a",), (None,), (None,)],
    )


def test_export_and_upload_round_trip_preserves_types(lake, frame, tmp_path):
    scalar_fields = "at timestamp_ntz, utc timestamp, day date, amount decimal(12,2), ratio double, ok boolean, raw binary"
    df = frame(
        f"{scalar_fields}, list array<int>, tally map<string,int>, home struct<zip: string, at: timestamp_ntz>",
        (
            SAMPLE_TIMESTAMP,
            SAMPLE_TIMESTAMP,
            date.max,
            Decimal("0.10"),
            1e-9,
            True,
            bytes(200),
            [1, None],
            {"a": 1},
            {"at": SAMPLE_TIMESTAMP},
        ),
        [None] * 10,
    )
    export_csv(df, tmp_path / "t")
    upload_table(lake, "crm", tmp_path / "t", metadata={"schema": df.schema})
    assert_rows_equal(get_table(lake, "crm", "t"), df)


def test_export_skips_existing_output_and_can_be_retried_after_failure(spark, tmp_path):
    with pytest.raises(SparkRuntimeException):
        export_csv(make_failing_df(spark), tmp_path / "t")
    assert not any(path.is_file() for path in tmp_path.rglob("*"))
    assert export_csv(spark.range(1), tmp_path / "t")
    assert not export_csv(make_failing_df(spark), tmp_path / "t")
    assert_rows_equal(read_csv_export(spark, tmp_path / "t", "id long"), [(0,)])


@pytest.mark.parametrize("many_files", [5, 200])
def test_download_numbers_files_consecutively_and_rejects_existing_output(
    spark, lake, tmp_path, monkeypatch, many_files
):
    monkeypatch.setattr("lakekit.sinks.files.MANY_FILES", many_files)
    df = spark.range(24).selectExpr("id", "id < 4 AS early")
    lake.table("crm", "t").write(df, {"partition_by": ["early"]})
    paths = download_table(
        lake, "crm", "t", target=tmp_path / "out", max_rows_per_file=2
    )
    assert paths == [f"{tmp_path}/out/t.{i}.parquet" for i in range(12)]
    assert {str(path) for path in (tmp_path / "out").glob("[!.]*")} == set(paths)
    assert_rows_equal(spark.read.parquet(*paths), df)
    with pytest.raises(FileExistsError):
        download_table(lake, "crm", "t", target=tmp_path / "out")


def test_preview_saves_returned_rows_unless_file_exists(spark, lake, tmp_path):
    snapshots_df = spark.range(1200).selectExpr(
        "id", "make_date(2024, 1, 1 + id div 600) AS snapshot_date"
    )
    lake.table("crm", "t").write(snapshots_df)
    preview_df = preview_table(lake, "crm", "t", folder=tmp_path / "data")
    assert (
        preview_df.filter("id >= 600").distinct().count() == preview_df.count() == 500
    )
    first_two_df = preview_table(
        lake, "crm", "t", limit=2, folder=tmp_path / "data", order_by=["id"]
    )
    assert_rows_equal(first_two_df.select("id"), [(600,), (601,)])
    assert (tmp_path / "data" / "t.csv").is_file()
    assert_rows_equal(
        read_csv_export(spark, tmp_path / "data" / "t.csv", preview_df.schema),
        preview_df,
    )


@pytest.mark.parametrize("rel_path", ["../outside", "/absolute", "a//b", "a/.."])
def test_write_files_rejects_path_traversal(frame, tmp_path, rel_path):
    with pytest.raises(SparkRuntimeException, match="Not a path inside"):
        write_files(
            frame("rel_path string, file_text string", (rel_path, "x")),
            tmp_path / "inside",
        )
    assert list(tmp_path.iterdir()) == []


def test_publish_replaces_table_only_on_success(spark, database):
    database.publish(spark.range(5), "t")
    database.publish(spark.range(2), "t")
    with pytest.raises(SparkRuntimeException):
        database.publish(make_failing_df(spark), "t")
    assert_rows_equal(database.read("t", split_on="id"), [(0,), (1,)])


def test_publish_changes_is_incremental_and_idempotent(frame, database):
    schema = "id long, text string, run int"
    database.publish(
        frame(schema, (1, "a", 1), (2, None, 1), (3, None, 1), (4, None, 1)),
        "t",
        keys=["id"],
    )
    source_df = frame(schema, (1, "a ", 2), (2, None, 2), (3, "", 2), (5, None, 2))
    assert database.publish_changes(source_df, "t", "id", ["text"]) == {
        "insert": 1,
        "update": 2,
        "delete": 1,
    }
    assert database.publish_changes(source_df, "t", "id", ["text"]) == {
        "insert": 0,
        "update": 0,
        "delete": 0,
    }
    assert_rows_equal(
        database.read("t"), [(1, "a ", 2), (2, None, 1), (3, "", 2), (5, None, 2)]
    )


def test_republishing_same_schema_preserves_dependent_views(spark, database):
    database.publish(spark.range(5), "t", keys=["id"])
    database.execute('CREATE VIEW "v" AS SELECT "id" FROM "t"')
    database.publish(spark.range(2), "t", keys=["id"])
    assert_rows_equal(database.read("v"), [(0,), (1,)])
