from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from lakekit import (
    Lake,
    Table,
    TableExistsError,
    UploadError,
    clone_table,
    create_table,
    get_table,
    initialize_dataset,
    load_uploads,
    register_table,
    run_sql,
    union_parts,
    upload_table,
)
from lakekit.session import using_settings
from lakekit.sources.routing import load_by_destination, route_uploads
from lakekit.sources.uploads import IncrementalUploadLoader
from tests.support import (
    assert_rows_equal,
    local,
    get_query_plan,
    reopen_lake,
    write_file_tree,
)

NUMBERS_METADATA = {"schema": "n int"}
UPLOADS_SCHEMA = "upload_id long, file_text string"
CSV_TABLE_METADATA = {"format": "csv", "schema": "a int, b string"}
TASK_COUNT_SQL = "SELECT count(*), count(DISTINCT task) FROM (SELECT spark_partition_id() AS task FROM t)"


def write_parquet(path, **columns) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def test_upload_infers_table_name_and_schema(lake, tmp_path):
    write_file_tree(
        tmp_path, {"people.csv": "h1,zip,n,day\nv1,007,1,2024-01-01\nv2,010,2.5,\n"}
    )
    upload_table(lake, "crm", tmp_path / "people.csv")
    assert_rows_equal(
        get_table(lake, "crm", "people"),
        [("v1", "007", 1.0, date(2024, 1, 1)), ("v2", "010", 2.5, None)],
    )
    with pytest.raises(TableExistsError):
        upload_table(lake, "crm", tmp_path / "people.csv")
    write_file_tree(tmp_path, {"people.csv": "n\n1"})
    upload_table(lake, "crm", tmp_path / "people.csv", replace=True)
    assert_rows_equal(get_table(lake, "crm", "people"), [(1,)])


def test_uploads_local_files_to_remote_filesystem(spark, lake, tmp_path):
    (tmp_path / "remote").mkdir()
    mount_key = f"fs.viewfs.mounttable.{lake.tenant.replace('_', '')}.link./data"
    spark.sparkContext._jsc.hadoopConfiguration().set(
        mount_key, (tmp_path / "remote").as_uri()
    )
    remote_lake = Lake(
        spark,
        f"viewfs://{lake.tenant.replace('_', '')}/data/lake",
        lake.user,
        tenant=lake.tenant,
    )
    write_file_tree(tmp_path, {"sent [1].csv": "n,part\n1,a"})
    upload_table(
        remote_lake,
        "crm",
        tmp_path / "sent [1].csv",
        "t",
        metadata={"partition_by": ["part"]},
    )
    assert_rows_equal(run_sql(remote_lake, "TABLE t", "crm"), [(1, "a")])
    assert all(
        file.startswith("viewfs:")
        for file in get_table(remote_lake, "crm", "t").inputFiles()
    )


@pytest.mark.parametrize("faulty", ["a,b\nx,2", "a,b\n1", "b,a\n1,2"])
def test_one_malformed_file_fails_entire_upload(lake, tmp_path, faulty):
    source = {
        "local_path": write_file_tree(
            tmp_path / "in", {"good.csv": "a,b\n1,2", "faulty.csv": faulty}
        )
    }
    for dry_run in (True, False):
        with pytest.raises(UploadError) as exc_info:
            create_table(
                lake,
                "crm",
                "t",
                source=source,
                metadata={"schema": "a int, b int"},
                dry_run=dry_run,
            )
        assert exc_info.value.report.filter("verdict = 'ok'").count() == 1
    assert not local(lake.root).exists()


@pytest.mark.parametrize("text", ["", "\r\n"])
def test_empty_file_does_not_create_table(lake, tmp_path, text):
    with pytest.raises(UploadError):
        upload_table(
            lake,
            "crm",
            write_file_tree(tmp_path / "t", {"t.csv": text}),
            metadata=NUMBERS_METADATA,
        )
    assert not lake.table("crm", "t").exists()


def test_validation_report_covers_every_file_in_directory(lake, tmp_path):
    source_dir = write_file_tree(
        tmp_path / "t", {"é 1.csv": "n\n1", "no bytes.csv": "", "blank.csv": "\n\r\n"}
    )
    report_df = upload_table(
        lake, "crm", source_dir, metadata=NUMBERS_METADATA, dry_run=True
    )
    assert_rows_equal(report_df.select("verdict"), [("ok",), ("empty",), ("empty",)])


def test_reader_options_apply_to_all_ingestion_methods(lake, frame, tmp_path):
    text = "\ufeff1|'a|''b''\r\n\"'|10.03.2024 02:30\nNA|,|NA\n"
    options = {
        "sep": "|",
        "quote": "'",
        "header": False,
        "nullValue": "NA",
        "timestampFormat": "dd.MM.yyyy HH:mm",
    }
    metadata = {"schema": "n int, note string, at timestamp_ntz", "options": options}
    source_dir = write_file_tree(
        tmp_path / "tree", {"t.csv": text, "u.csv": "a|b\n1|2"}
    )
    upload_table(lake, "single", f"{source_dir}/t.csv", metadata=metadata)
    load_uploads(lake, frame(UPLOADS_SCHEMA, (1, text)), "batch", "t", metadata)
    initialize_dataset(lake, "folder", source_dir, table_details={"t": metadata})
    files_df = frame(
        "rel_path string, file_text string", ("t.csv", text), ("u.csv", "a|b\n1|2")
    )
    initialize_dataset(lake, "texts", files_df, table_details={"t": metadata})
    expected = [(1, "a|'b'\r\n\"", datetime(2024, 3, 10, 2, 30)), (None, ",", None)]
    for dataset in ("single", "batch", "folder", "texts"):
        assert_rows_equal(get_table(lake, dataset, "t").drop("upload_id"), expected)
    assert (
        get_table(lake, "folder", "u").columns
        == get_table(lake, "texts", "u").columns
        == ["a|b"]
    )


@pytest.mark.parametrize(
    "options",
    [{"comment": "#"}, {"encoding": "latin-1"}, {"sep": "||"}, {"header": False}],
)
def test_unsupported_reader_options_fail_before_writing(lake, tmp_path, options):
    source_dir = write_file_tree(tmp_path / "tree", {"t.csv": "n\n1", "u.csv": "n\n1"})
    with pytest.raises(ValueError, match="options"):
        upload_table(lake, "crm", f"{source_dir}/t.csv", metadata={"options": options})
    with pytest.raises(ValueError, match="options"):
        initialize_dataset(
            lake, "crm", source_dir, table_details={"t": {"options": options}}
        )
    assert not local(lake.root).exists()


def test_register_and_clone_loads_other_csv_dialects(lake, tmp_path):
    source_dir = write_file_tree(tmp_path / "t", {"t.csv": "a;b\n1,5;2"})
    metadata = {"format": "csv", "options": {"sep": ";"}}
    clone = clone_table(
        register_table(lake, "crm", "sent", source_dir, metadata=metadata),
        lake.table("crm", "t"),
    )
    assert_rows_equal(clone.read(), [("1,5", "2")])
    assert clone.version().details.format == "parquet"


def test_batch_uploads_fail_independently_and_dry_run_writes_nothing(lake, frame):
    uploads_df = frame(UPLOADS_SCHEMA, (1, "n\n1\n1"), (2, "n\n2\nx"), (3, "m\n3"))
    expected_failures = [
        (2, "bad_records", 2, 1, 2),
        (3, "bad_header", None, None, None),
    ]
    assert_rows_equal(
        load_uploads(lake, uploads_df, "crm", "t", NUMBERS_METADATA, dry_run=True),
        expected_failures,
    )
    assert not local(lake.root).exists()
    assert_rows_equal(
        load_uploads(lake, uploads_df, "crm", "t", NUMBERS_METADATA), expected_failures
    )
    assert_rows_equal(run_sql(lake, "SELECT * FROM t", "crm"), [(1, 1), (1, 1)])


def test_incremental_loader_ingests_exactly_once_across_restarts(lake, frame):
    def make_loader(target_lake):
        return IncrementalUploadLoader(
            target_lake.table("crm", "t"),
            target_lake.table("crm", "ledger"),
            NUMBERS_METADATA,
        )

    assert make_loader(lake).run(frame(UPLOADS_SCHEMA, (1, "n\n1")))
    make_loader(lake).write_pending(frame(UPLOADS_SCHEMA, (1, "n\n1"), (2, "n\n2")))
    restarted_loader = make_loader(reopen_lake(lake))
    uploads_df = frame(
        UPLOADS_SCHEMA, (1, "n\n-1"), (2, "n\n2"), (3, "n\n3\nx"), (4, "wrong header")
    )
    assert restarted_loader.run(uploads_df)
    assert_rows_equal(restarted_loader.target.read().select("n"), [(1,), (2,), (3,)])
    version = restarted_loader.target.version()
    assert not restarted_loader.run(uploads_df)
    assert restarted_loader.target.version() == version


def test_routing_writes_only_accepted_files_and_preserves_content(lake, frame):
    namespace_ddl = "user_name string, default_space array<string>, group_names array<string>, dataset_name string"
    request_ddl = "table_name string, zone_name string, table_details string, dry_run boolean, file_name string"
    requests_df = frame(
        f"{UPLOADS_SCHEMA}, {namespace_ddl}, {request_ddl}",
        (
            1,
            "\ufeffé\r\n",
            "kim",
            None,
            ["a"],
            "crm",
            None,
            None,
            '{"x": 1}',
            False,
            "t.csv",
        ),
        (2, "", "kim", ["common"], [], "crm", "u", "raw", None, False, "any name"),
        (3, "x", "kim", None, None, "crm", "t", None, "{}", True, "t.csv"),
        (4, "x", "kim", None, None, "../crm", "t", None, "{}", False, "t.csv"),
    )
    for _ in range(2):
        route_uploads(lake, requests_df)
    root = local(lake.root)
    assert {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    } == {
        "lake/users__kim__a/crm/default/t/_uploads/1.csv": "\ufeffé\r\n".encode(),
        "lake/users__kim__a/crm/default/t/_uploads/1.json": b'{"x": 1}',
        "lake/common/crm/raw/u/_uploads/2.csv": b"",
    }


@pytest.mark.parametrize(
    "kinds", [["local_path", "s3_path"], ["clone", "local_path"], ["url"]]
)
def test_rejects_conflicting_and_unknown_sources(lake, kinds):
    with pytest.raises(ValueError, match="at most one source"):
        create_table(lake, "crm", "t", source=dict.fromkeys(kinds, "somewhere"))


@pytest.mark.parametrize("partition_by", [[], ["v"]])
def test_empty_table_preserves_schema(lake, partition_by):
    with pytest.raises(ValueError, match="schema"):
        create_table(lake, "crm", "t")
    create_table(
        lake,
        "crm",
        "t",
        metadata={"schema": "id bigint, v string", "partition_by": partition_by},
    )
    for df in (get_table(lake, "crm", "t"), run_sql(lake, "TABLE t", "crm")):
        assert df.dtypes == [("id", "bigint"), ("v", "string")]
        assert df.isEmpty()
    assert get_table(lake, "crm", "t", index="i").isEmpty()


def test_dry_run_creates_nothing_for_any_source(lake, frame, tmp_path):
    lake.table("crm", "original").write(frame("n int", [1]))
    write_parquet(tmp_path / "stored" / "t.0.parquet", n=[1])
    sources = [
        {},
        {"local_path": write_file_tree(tmp_path / "sent", {"t.csv": "n\n1"})},
        {"s3_path": tmp_path / "stored"},
        {"clone": {"dataset": "crm", "table": "original"}},
    ]
    for source in sources:
        assert not local(
            create_table(
                lake, "crm", "t", None, source, NUMBERS_METADATA, dry_run=True
            ).path
        ).exists()
    with pytest.raises(FileNotFoundError):
        create_table(
            lake,
            "crm",
            "t",
            source={"storage_path": tmp_path / "missing"},
            dry_run=True,
        )


def test_clone_deep_copies_data_and_metadata(lake, frame):
    df = frame(
        "tags array<string>, home struct<zip: string>, region string",
        (["a", None], {"zip": "007"}, "north"),
    )
    original = lake.table("crm", "t").write(
        df, {"partition_by": ["region"], "description": "d", "owner": "sales"}
    )
    clone = create_table(
        lake,
        "crm",
        "t",
        source={"clone": {"dataset": "crm", "table": "t"}},
        groups=["archive"],
    )
    assert clone.version().details == original.version().details
    assert original.write(df.limit(0)).purge() == []
    assert clone.read().dtypes == df.dtypes
    assert_rows_equal(clone.read(), df)
    assert all("/region=north/" in file for file in clone.read().inputFiles())


def test_register_table_copies_no_data_and_discovers_new_partitions(lake, tmp_path):
    source_dir = write_file_tree(
        tmp_path / "points", {"month=01/a.csv": 'code,note\n007,"a\nb"'}
    )
    metadata = {"format": "csv", "schema": "code string, note string, month string"}
    register_table(lake, "crm", "t", source_dir, metadata=metadata)
    assert_rows_equal(run_sql(lake, "TABLE t", "crm"), [("007", "a\nb", "01")])
    assert {path.suffix for path in local(lake.root).rglob("*.*")} <= {".json", ".crc"}
    assert [path.name for path in (tmp_path / "points").rglob("*.*")] == ["a.csv"]
    write_file_tree(tmp_path / "points", {"month=02/b.csv": "code,note\n8,"})
    assert_rows_equal(run_sql(lake, "SELECT month FROM t", "crm"), [("01",), ("02",)])
    assert_rows_equal(get_table(lake, "crm", "t").select("month"), [("01",), ("02",)])


@pytest.mark.parametrize(
    "later", ["b,a\n1,2", "a,b\nx,2", "a,b\n1,2,3", 'a,b\n1,"two\nlines"']
)
def test_incompatible_file_in_registered_table_fails_query(lake, tmp_path, later):
    register_table(
        lake,
        "crm",
        "t",
        write_file_tree(tmp_path / "t", {"first.csv": "a,b\n1,x"}),
        metadata=CSV_TABLE_METADATA,
    )
    write_file_tree(tmp_path / "t", {"later.csv": later})
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        run_sql(lake, "SELECT a FROM t", "crm").collect()


def test_mixed_line_endings_are_parsed_correctly_or_rejected(lake, tmp_path):
    register_table(
        lake,
        "crm",
        "t",
        write_file_tree(tmp_path / "t", {"t.csv": "a,b\n1,x\r\n2,y\n"}),
        metadata=CSV_TABLE_METADATA,
    )
    assert_rows_equal(get_table(lake, "crm", "t"), [(1, "x"), (2, "y")])
    crlf_first_dir = write_file_tree(
        tmp_path / "u", {"u.csv": '\ufeffa,b\r\n1,x\n2,"y\nz"\r\n'}
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        register_table(
            lake, "crm", "u", crlf_first_dir, metadata=CSV_TABLE_METADATA
        ).read().collect()
    lf_first_dir = write_file_tree(tmp_path / "v", {"v.csv": 'a,b\n1,x\r\n2,"y\nz"\n'})
    with pytest.raises(ValueError, match="mix LF and CRLF"):
        register_table(lake, "crm", "v", lf_first_dir, metadata=CSV_TABLE_METADATA)


def test_registered_csv_is_splittable_and_partitions_are_repaired_once(
    spark, lake, tmp_path, monkeypatch
):
    source_dir = write_file_tree(
        tmp_path / "t", {"day=1/t.csv": "a,b\n" + '1,"x,y"\n' * 1000}
    )
    register_table(lake, "crm", "t", source_dir, metadata=CSV_TABLE_METADATA)
    monkeypatch.setattr(spark, "sql", lambda statement: pytest.fail(statement))
    with using_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        n_rows, n_tasks = run_sql(lake, TASK_COUNT_SQL, "crm").first()
    assert n_rows == 1000 and n_tasks > 3


def test_uploads_are_appended_to_destination_tables(lake, frame, monkeypatch):
    plans, original_append = [], Table.append
    monkeypatch.setattr(
        Table,
        "append",
        lambda *args: plans.append(get_query_plan(args[1])) or original_append(*args),
    )
    namespace_ddl = "user_name string, default_space array<string>, group_names array<string>, dataset_name string"
    requests_df = frame(
        f"{UPLOADS_SCHEMA}, {namespace_ddl}, table_name string, zone_name string, dry_run boolean, file_name string",
        (1, "n\n1\nx", lake.user, None, ["a"], "crm", None, None, False, "t.csv"),
        (2, "m\n2", lake.user, None, None, "crm", "misheaded", None, False, "t.csv"),
        (3, "n\n3", lake.user, None, None, "crm", "rehearsed", None, True, "t.csv"),
        (4, "n\n4", lake.user, None, None, "../crm", "t", None, False, "t.csv"),
    )
    for _ in range(2):
        result = load_by_destination(lake, requests_df, NUMBERS_METADATA)
    assert (
        list(result.tables) == ["users__test_user__a/crm/default/t"]
        and len(lake.search()) == 1
    )
    assert_rows_equal(run_sql(lake, "TABLE t", "crm", groups=["a"]), [(1, 1), (1, 1)])
    expected_rejected = [
        (1, 2, "bad_value", "x"),
        (2, None, "bad_header", "m\n2"),
        (4, None, "bad_name", None),
    ]
    assert_rows_equal(result.rejected, expected_rejected)
    assert "folder" in plans[0].partition("PartitionFilters")[2].splitlines()[0]


def test_initialize_dataset_from_directory(lake, tmp_path):
    files = {
        "json.csv": "n,note\n1,x",
        "Odd [name]/deep/a.csv": "a,b\n1,2",
        "Odd [name]/b.csv": "c,a\n3,4",
        "Odd [name]/notes.txt": "not data",
        "Odd [name]/_old/a.csv": "hidden\n1",
        "blank/only.csv": "\n",
        "Odd [name]/none.csv": "",
    }
    source_dir = write_file_tree(tmp_path / "tree", files)
    write_parquet(tmp_path / "tree" / "parts" / "year=2024" / "parts.0.parquet", id=[5])
    result = initialize_dataset(
        lake,
        "crm",
        source_dir,
        table_details={"json": {**NUMBERS_METADATA, "description": "d"}},
    )
    assert list(result.tables) == ["Odd [name]", "json", "parts"]
    assert_rows_equal(
        result.tables["Odd [name]"].read().select("a", "b", "c"),
        [("1", "2", None), ("4", None, "3")],
    )
    assert_rows_equal(result.tables["json"].read(), [(1, "x")])
    assert_rows_equal(result.tables["parts"].read(), [(5, 2024)])
    skip_reasons = {
        "notes.txt": "unknown_format",
        "_old/a.csv": "hidden",
        "none.csv": "empty",
    }
    assert_rows_equal(
        result.skipped,
        [(f"Odd [name]/{name}", reason) for name, reason in skip_reasons.items()],
    )


def test_initialize_dataset_from_dataframe_infers_types(lake, frame):
    files_df = frame(
        "rel_path string, file_text string",
        ("t/a.csv", "n\n1"),
        ("t/.b.csv", "n\nx"),
        ("t/c.tmp", "n\nx"),
    )
    result = initialize_dataset(lake, "crm", files_df, infer_types=True)
    assert_rows_equal(result.tables["t"].read(), [(1,)])
    assert_rows_equal(
        result.skipped, [("t/.b.csv", "hidden"), ("t/c.tmp", "unknown_format")]
    )


def test_table_name_collision_fails_before_writing(lake, tmp_path):
    source_dir = write_file_tree(
        tmp_path / "tree", {"a.csv": "n\n1", "t.csv": "n\n1", "t/x.csv": "n\n2"}
    )
    with pytest.raises(ValueError, match="the table t"):
        initialize_dataset(lake, "crm", source_dir)
    assert not local(lake.root).exists()


def test_invalid_cast_raises_instead_of_returning_null(lake, frame):
    files_df = frame("rel_path string, file_text string", ("t.csv", "n\n1\nmany"))
    with pytest.raises(SparkRuntimeException, match="n is declared int but holds many"):
        initialize_dataset(lake, "crm", files_df, table_details={"t": NUMBERS_METADATA})


def test_union_parts_merges_schemas_in_single_scan(spark, tmp_path):
    write_parquet(tmp_path / "t.2.parquet", id=pa.array([1], pa.int32()), a=["x"])
    write_parquet(tmp_path / "t.10.parquet", b=[2**40], id=[1])
    df = union_parts(spark, [str(tmp_path)])
    assert df.dtypes == [("id", "bigint"), ("a", "string"), ("b", "bigint")]
    assert_rows_equal(df, [(1, "x", None), (1, None, 2**40)])
    assert "Union" not in get_query_plan(df)


def test_integers_widen_to_double_but_not_to_string(spark, tmp_path):
    write_parquet(tmp_path / "k=a" / "t.0.parquet", n=[1])
    write_parquet(tmp_path / "k=b" / "t.1.parquet", n=[2.5])
    assert_rows_equal(union_parts(spark, [str(tmp_path)]), [(1.0, "a"), (2.5, "b")])
    write_parquet(tmp_path / "k=c" / "t.2.parquet", n=["many"])
    with pytest.raises(
        ValueError, match="'n' is stored as bigint and double and string"
    ):
        union_parts(spark, [str(tmp_path)])


def test_registered_table_widens_types_across_part_files(lake, tmp_path):
    write_parquet(tmp_path / "t" / "t.0.parquet", n=pa.array([1], pa.int32()))
    write_parquet(tmp_path / "t" / "t.1.parquet", at=[datetime(2024, 1, 1)], n=[2**40])
    register_table(lake, "crm", "t", tmp_path / "t")
    assert_rows_equal(
        get_table(lake, "crm", "t", index="i"),
        [(0, 1, None), (1, 2**40, datetime(2024, 1, 1))],
    )


def test_row_index_is_ordered_by_file_number_then_position(lake, tmp_path):
    for i in range(12):
        values = pa.array(range(3 * i, 3 * i + 3), pa.int64())
        write_parquet(tmp_path / "t" / f"t.{2 * i}.parquet", v=values)
    write_parquet(tmp_path / "t" / "t.5.parquet", v=pa.array([], pa.int64()))
    register_table(lake, "crm", "t", tmp_path / "t")
    assert_rows_equal(
        get_table(lake, "crm", "t", index="row_id"), [(v, v) for v in range(36)]
    )


def test_row_index_follows_append_order(lake, frame):
    for i in range(12):
        lake.table("crm", "t").append(frame("n int", [i]))
    assert_rows_equal(
        get_table(lake, "crm", "t", index="i"), [(i, i) for i in range(12)]
    )


def test_part_files_are_read_regardless_of_extension_and_sorted_numerically(
    spark, lake, tmp_path
):
    write_parquet(tmp_path / "t" / "part-10.parquet", n=[1])
    write_parquet(tmp_path / "t" / "part-2", n=[0])
    assert_rows_equal(union_parts(spark, [str(tmp_path / "t")]), [(0,), (1,)])
    register_table(lake, "crm", "t", tmp_path / "t")
    assert_rows_equal(get_table(lake, "crm", "t", index="i"), [(0, 0), (1, 1)])


def test_row_index_by_origin_reads_table_files_directly(lake, frame):
    origins = [
        ("t.2.parquet", 5),
        ("t.2.parquet", 250_000),
        ("t.10.parquet", None),
        ("t.10.parquet", 0),
        (None, 1),
    ]
    table = lake.table("crm", "t").write(frame("file string, position long", *origins))
    indexed_df = get_table(lake, "crm", "t", index="i", origin=["file", "position"])
    assert_rows_equal(
        indexed_df, [(index, *origin) for index, origin in enumerate(origins)]
    )
    assert set(table.read().inputFiles()) < set(indexed_df.inputFiles())
