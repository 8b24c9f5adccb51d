from datetime import date

import pytest
from pyspark.errors import AnalysisException

from lakekit import Lake, TableExistsError, TableNotFoundError, get_table, run_sql
from tests.support import assert_rows_equal, get_query_plan, reopen_lake

JANUARY = date(2024, 1, 31)
FEBRUARY = date(2024, 2, 29)
SNAPSHOTS_SCHEMA = "id int, snapshot_date date"


def test_unqualified_names_resolve_in_dataset_without_modifying_session(
    spark, lake, frame
):
    for dataset in ("crm", "ledger"):
        lake.table(dataset, "origin").write(frame("name string", [dataset]))
    frame("name string", ["view"]).createOrReplaceTempView("origin")
    assert_rows_equal(
        run_sql(lake, "SELECT origin.name FROM ORIGIN; -- done", "crm"), [("crm",)]
    )
    assert_rows_equal(
        run_sql(
            lake,
            "WITH origin AS (SELECT upper(name) FROM origin) TABLE origin",
            "ledger",
        ),
        [("LEDGER",)],
    )
    assert_rows_equal(spark.table("origin"), [("view",)])
    assert spark.catalog.currentDatabase() == "default"
    spark.catalog.dropTempView("origin")


def test_supports_order_by_parameters_and_registered_functions(spark, lake):
    lake.table("crm", "t").write(spark.range(20))
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION twice(n BIGINT) RETURN 2 * n")
    # Synthetic SQL injection payload for this test.
    payload = "'; DROP TABLE t; --"
    rows = run_sql(
        lake,
        "SELECT twice(id) AS n, :text FROM t ORDER BY id DESC",
        "crm",
        {"text": payload},
    ).collect()
    assert [tuple(row) for row in rows] == [
        (2 * i, payload) for i in reversed(range(20))
    ]
    assert (
        run_sql(lake, "SELECT * FROM IDENTIFIER(:name)", "crm", {"name": "t"}).count()
        == 20
    )


def test_qualified_names_resolve_tables_written_by_another_application(lake, frame):
    lake.table("crm", "t", "raw", ["a"]).write(
        frame(SNAPSHOTS_SCHEMA, (1, JANUARY), (2, FEBRUARY))
    )
    reopened_lake = reopen_lake(lake)
    assert_rows_equal(
        run_sql(
            reopened_lake,
            f"SELECT id FROM {reopened_lake.table('crm', 't', 'raw', ['a']).sql_name}_latest",
        ),
        [(2,)],
    )


def test_lakes_with_same_tenant_name_are_isolated(spark, lake, frame, tmp_path):
    lakes = [lake, Lake(spark, tmp_path / "other", lake.user, tenant=lake.tenant)]
    for i, current_lake in enumerate(lakes):
        current_lake.table("crm", "t").write(frame("n int", [i]))
    assert [
        run_sql(current_lake, "TABLE t", "crm").first().n for current_lake in lakes
    ] == [0, 1]


def test_write_does_not_drop_managed_table_with_same_name(spark, lake):
    lake.table("crm", "first").write(spark.range(1))
    table = lake.table("crm", "t")
    spark.range(2).write.saveAsTable(table.sql_name)
    with pytest.raises(FileExistsError, match="managed"):
        table.write(spark.range(5))
    assert spark.table(table.sql_name).count() == 2


def test_latest_relation_tracks_new_snapshots_and_prunes_partitions(lake, frame):
    table = lake.table("crm", "t").write(
        frame(SNAPSHOTS_SCHEMA, (1, JANUARY), (2, None)),
        {"partition_by": ["snapshot_date"]},
    )
    assert_rows_equal(run_sql(lake, "SELECT id FROM t_latest", "crm"), [(1,)])
    reopen_lake(lake).table("crm", table.name).write_partitions(
        frame(SNAPSHOTS_SCHEMA, (3, FEBRUARY), (3, FEBRUARY))
    )
    latest_df = run_sql(lake, "SELECT id FROM t_latest", "crm")
    assert_rows_equal(latest_df, [(3,), (3,)])
    assert (
        f"= {FEBRUARY})"
        in get_query_plan(latest_df).partition("PartitionFilters")[2].splitlines()[0]
    )
    assert "Subquery" not in get_query_plan(latest_df)


def test_stored_table_takes_precedence_over_latest_relation(lake, frame):
    lake.table("crm", "t").write(frame(SNAPSHOTS_SCHEMA, (1, JANUARY)))
    lake.table("crm", "t_latest").write(frame("id int", [7]))
    lake.table("crm", "t").write(frame(SNAPSHOTS_SCHEMA, (2, FEBRUARY)))
    for current_lake in (lake, reopen_lake(lake)):
        assert_rows_equal(
            run_sql(current_lake, "SELECT id FROM t_latest", "crm"), [(7,)]
        )


def test_ambiguous_table_name_requires_zone(lake, frame):
    for zone in ("raw", "derived"):
        lake.table("crm", "t", zone).write(frame("zone string", [zone]))
    with pytest.raises(AnalysisException, match="could mean"):
        run_sql(lake, "TABLE t", "crm")
    assert_rows_equal(run_sql(lake, "TABLE t", "crm", zone="raw"), [("raw",)])


@pytest.mark.parametrize(
    "query",
    [
        "SELECT x AS `owner's` FROM t WHERE x = 'a'",
        'SELECT replace("--", "--", x) FROM t',
        "SELECT x FROM (SELECT 1 AS k) p, `T` /* ; */ ; -- ;",
        "SELECT (SELECT max(x) FROM t) WHERE EXISTS (WITH t AS (SELECT 1) TABLE t)",
        "WITH RECURSIVE r(x) AS (SELECT x FROM t UNION ALL SELECT x FROM r WHERE false) TABLE r",
    ],
)
def test_unqualified_name_resolution_matches_spark(lake, frame, query):
    lake.table("crm", "t").write(frame("x string", ["a"]))
    assert_rows_equal(run_sql(lake, query, "crm"), [("a",)])


def test_parameter_binding_preserves_values_across_types(lake):
    # The synthetic text value deliberately resembles SQL syntax and a session variable.
    params = {
        "text": "\\' ${spark.master} :day",
        "day": JANUARY,
        "none": None,
        "list": [1, 2],
        "share": 0.1,
    }
    assert_rows_equal(
        run_sql(lake, "SELECT :text, :day, :none, :list, :share", params=params),
        [tuple(params.values())],
    )


def test_create_insert_and_drop_table_statements(spark, lake):
    lake.table("crm", "t", "raw").write(spark.range(2))
    run_sql(
        lake, "CREATE TABLE u COMMENT 'about' AS SELECT id, 'old' AS age FROM t", "crm"
    )
    initial_files = set(get_table(lake, "crm", "u").inputFiles())
    run_sql(
        lake,
        "WITH n AS (SELECT id + :n AS id FROM u) INSERT INTO u SELECT id, 'new' FROM n",
        "crm",
        {"n": 2},
    )
    run_sql(lake, "INSERT INTO u (ID) VALUES (9)", "crm")
    run_sql(lake, "CREATE TABLE IF NOT EXISTS u (other int)", "crm")
    expected = [(0, "old"), (1, "old"), (2, "new"), (3, "new"), (9, None)]
    for df in (
        get_table(reopen_lake(lake), "crm", "u"),
        run_sql(lake, "TABLE u", "crm"),
    ):
        assert_rows_equal(df, expected)
    assert initial_files < set(get_table(lake, "crm", "u").inputFiles())
    assert lake.table("crm", "u").superseded_folders() == []
    with pytest.raises(TableExistsError):
        run_sql(lake, "CREATE TABLE t (id int)", "crm")

    run_sql(lake, "DROP TABLE u", "crm")
    assert not spark.catalog.tableExists(lake.table("crm", "u").sql_name)
    with pytest.raises(TableNotFoundError):
        run_sql(lake, "DROP TABLE u", "crm")
    run_sql(lake, "CREATE TABLE u (n int, part string) PARTITIONED BY (part)", "crm")
    for statement in (
        "INSERT OVERWRITE u VALUES (1, 'a'), (2, 'b')",
        "INSERT INTO u VALUES (3, 'b')",
    ):
        run_sql(lake, statement, "crm")
    assert_rows_equal(run_sql(lake, "TABLE u", "crm"), [(1, "a"), (2, "b"), (3, "b")])


def test_views_reflect_table_updates_and_persist_across_sessions(spark, lake):
    table = lake.table("crm", "t").write(spark.range(2))
    run_sql(lake, "CREATE VIEW v (n) AS SELECT count(*) FROM t", "crm")
    run_sql(
        lake,
        "CREATE VIEW w AS SELECT a.n * b.n AS square FROM v a JOIN v b USING (n)",
        "crm",
    )
    table.write(spark.range(3))
    assert_rows_equal(run_sql(reopen_lake(lake), "TABLE w", "crm"), [(9,)])
    with pytest.raises(ValueError, match="would read itself"):
        run_sql(lake, "CREATE OR REPLACE VIEW v AS TABLE w", "crm")
    run_sql(lake, "DROP VIEW w", "crm")
    assert_rows_equal(
        run_sql(lake, "SHOW TABLES", "crm"),
        [("t", "default", "table"), ("v", None, "view")],
    )


def test_show_describe_and_explain_are_read_only(spark, lake, frame):
    table = lake.table("crm", "t").write(frame(SNAPSHOTS_SCHEMA, (1, JANUARY)))
    lake.table("ledger", "t2").write(spark.range(1))
    assert_rows_equal(
        run_sql(lake, "SHOW TABLES LIKE 't*'", "crm").select("table_name"), [("t",)]
    )
    for target in ("t", "t_latest", table.sql_name, "QUERY TABLE t"):
        assert_rows_equal(
            run_sql(lake, f"DESCRIBE {target}", "crm"),
            [("id", "int", 1), ("snapshot_date", "date", 2)],
        )
    assert_rows_equal(
        run_sql(lake, "SHOW COLUMNS IN t", "crm"), run_sql(lake, "DESCRIBE t", "crm")
    )
    assert_rows_equal(run_sql(lake, "SHOW FUNCTIONS LIKE 'crc*'"), [("crc32",)])
    for statement in ("FORMATTED TABLE t", "INSERT INTO t TABLE t"):
        assert (
            "Scan parquet" in run_sql(lake, f"EXPLAIN {statement}", "crm").first().plan
        )
    assert table.version().number == 1


def test_rejects_statements_that_bypass_journal(spark, lake, tmp_path):
    table = lake.table("crm", "t").write(spark.range(1))
    statements = [
        f"TRUNCATE TABLE {table.sql_name}",
        f"ALTER TABLE {table.sql_name} ADD COLUMN x int",
        f"FROM t INSERT INTO {table.sql_name} SELECT id INSERT INTO {table.sql_name} SELECT id",
        f"INSERT OVERWRITE DIRECTORY '{tmp_path}/out' USING parquet TABLE t",
        f"CREATE TABLE u USING csv LOCATION '{tmp_path}/out' AS TABLE t",
        f"EXECUTE IMMEDIATE 'INSERT INTO {table.sql_name} VALUES (1)'",
    ]
    for statement in statements:
        with pytest.raises(ValueError):
            run_sql(lake, statement, "crm")
    assert_rows_equal(table.read(), [(0,)])
