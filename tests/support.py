"""Test helpers for comparing DataFrames with expected rows, inspecting query plans and working with files."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lakekit import Lake


def _to_comparable(value):
    if isinstance(value, float):
        return f"{value:.9g}"
    return repr(value) if isinstance(value, (list, dict)) else value


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def to_multiset(rows) -> Counter:
    """Convert a DataFrame, Arrow table or list of tuples to a multiset of rows for order-independent comparison."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = _to_tuples(rows)
    return Counter(tuple(map(_to_comparable, row)) for row in rows)


def assert_rows_equal(actual, expected) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list((actual - expected).items())
    missing = list((expected - actual).items())
    assert (
        not unexpected and not missing
    ), f"surplus: {unexpected[:5]}, missing: {missing[:5]}"


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB, with each Parquet file in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    actual = result_df.toArrow()
    expected = query_duckdb(data_dir, sql)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_rows_equal(actual, expected)


def get_query_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final adaptive (AQE) plan, in which reused exchanges have no child nodes."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def get_recent_plans(spark: SparkSession, n: int = 50) -> list[str]:
    """Return the physical plans of the last `n` SQL executions, oldest first, including streaming queries."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = (
        spark._jsparkSession.sharedState().statusStore().executionsList().takeRight(n)
    )
    return [
        executions.apply(i).physicalPlanDescription() for i in range(executions.size())
    ]


def local(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def write_file_tree(root_dir: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        path = root_dir / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(root_dir)


def reopen_lake(lake: Lake) -> Lake:
    """Reopen the same storage as a new application would, with no catalog entries or owned directories."""
    return Lake(
        lake.spark, lake.root, lake.user, lake.default_space, f"{lake.tenant}_later"
    )


def reference_roc_auc(pairs) -> float:
    """Compute the ROC AUC of (label, score) pairs by pairwise comparison, ignoring unlabeled rows."""
    positives = [score for label, score in pairs if label]
    negatives = [score for label, score in pairs if label is False]
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / (len(positives) * len(negatives))
