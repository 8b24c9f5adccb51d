"""Data profiling for a dataset's tables: value ranges, frequent values, referential integrity and drift."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import NumericType, StringType, StructField

from lakekit.functions.columns import (
    column,
    quoted,
    create_small_df,
    sql_string_literal,
    union_by_name,
)
from lakekit.lake import Lake, TableNotFoundError
from lakekit.lake.lake import Groups
from lakekit.operators.ranking import top_per_group


def profile_tables(
    tables: Mapping[str, DataFrame], profile: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Profile each table and union the results, with `table_name` as the first column."""
    return union_by_name(
        profile(df).select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )


def profile_columns(
    rows: DataFrame,
    fields: Iterable[StructField],
    build_metrics: Callable[[StructField], dict[str, str]],
) -> DataFrame:
    """Return one row per field with its `column_name` and metrics, computed in a single scan.

    `build_metrics` returns a field's SQL aggregate expressions, keyed by output column name.
    """

    def build_struct_sql(field: StructField) -> str:
        exprs = {"column_name": sql_string_literal(field.name), **build_metrics(field)}
        return (
            f"struct({', '.join(f'{expr} AS {name}' for name, expr in exprs.items())})"
        )

    return rows.selectExpr(
        f"array({', '.join(map(build_struct_sql, fields))}) AS profile"
    ).select(inline("profile"))


def describe_table(rows: DataFrame) -> DataFrame:
    """Return each top-level column's type, row count, null count and, if numeric, min and max excluding NaN."""

    def build_metrics(field: StructField) -> dict[str, str]:
        name = quoted(field.name)
        is_numeric = isinstance(field.dataType, NumericType)
        return {
            "data_type": sql_string_literal(field.dataType.simpleString()),
            "n_rows": "count(*)",
            "n_null": f"count_if({name} IS NULL)",
            "min_value": (
                f"min(nanvl(double({name}), NULL))" if is_numeric else "double(NULL)"
            ),
            "max_value": (
                f"max(nanvl(double({name}), NULL))" if is_numeric else "double(NULL)"
            ),
        }

    return profile_columns(rows, rows.schema, build_metrics)


def describe_dataset(lake: Lake, name: str, groups: Groups = ()) -> DataFrame:
    """Run `describe_table` on every table in a dataset, adding `zone` and `table_name` columns."""
    dataset = lake.dataset(name, groups)
    tables = dataset.tables()
    if not tables:
        raise TableNotFoundError(f"There are no tables under {dataset.path}")
    return union_by_name(
        describe_table(table.read()).select(
            lit(table.zone).alias("zone"), lit(table.name).alias("table_name"), "*"
        )
        for table in tables
    )


def value_counts(rows: DataFrame) -> DataFrame:
    """Return the row, non-null and exact distinct counts for each column of an all-string table."""
    names_df = create_small_df(
        rows.sparkSession, [[name] for name in rows.columns], "column_name string"
    )
    unpivoted = rows.unpivot([], None, "column_name", "value").withColumn(
        "is_row", lit(True)
    )
    return (
        union_by_name([unpivoted, names_df])
        .groupBy("column_name")
        .agg(
            count("is_row").alias("n_rows"),
            count("value").alias("n_filled"),
            count_distinct("value").alias("n_distinct"),
        )
    )


def top_values(rows: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` most frequent values of each string column, with their `share` of all rows.

    Ties are broken by value, in ascending order.
    """
    string_cols = [
        column(field.name)
        for field in rows.schema
        if isinstance(field.dataType, StringType)
    ]
    unpivoted = rows.select(string_cols or lit(None).cast("string")).unpivot(
        [], None, "column_name", "column_value"
    )
    counts = (
        unpivoted.dropna()
        .groupBy("column_name", "column_value")
        .agg(count("*").alias("n_rows"))
    )
    top_k = top_per_group(counts, ["column_name"], [desc("n_rows"), "column_value"], k)
    share = col("n_rows") / rows.agg(count("*")).scalar()
    return top_k.select(
        "column_name", "place", "column_value", "n_rows", share.alias("share")
    )


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key in which `table.column` references `target_table.target_column`."""

    table: str
    column: str
    target_table: str
    target_column: str


def check_foreign_keys(
    tables: Mapping[str, DataFrame], foreign_keys: Iterable[ForeignKey]
) -> DataFrame:
    """Count the rows, null keys, orphan rows and distinct orphan keys for each foreign key.

    Both sides are reduced to one row per key before the join, so hot keys and duplicate target keys do not affect it.
    """

    def count_rows_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("count"))), lit(0))

    def check_foreign_key(fk: ForeignKey) -> DataFrame:
        key_counts = tables[fk.table].groupBy(column(fk.column).alias("key")).count()
        target_keys = (
            tables[fk.target_table]
            .select(column(fk.target_column).alias("known"))
            .distinct()
        )
        is_orphan = col("key").isNotNull() & col("known").isNull()
        return key_counts.join(target_keys, col("key") == col("known"), "left").agg(
            lit(fk.table).alias("table_name"),
            lit(fk.column).alias("column_name"),
            count_rows_where(lit(True)).alias("n_rows"),
            count_rows_where(col("key").isNull()).alias("n_null"),
            count_rows_where(is_orphan).alias("n_orphan_rows"),
            count_if(is_orphan).alias("n_orphan_keys"),
        )

    return union_by_name(map(check_foreign_key, foreign_keys))


def category_drift(
    rows: DataFrame, features: Sequence[str], is_train: Column, is_scored: Column
) -> DataFrame:
    """Compare the frequency of each feature value, including null, between training and scored rows."""
    feature_cols = (column(name).cast("string").alias(name) for name in features)
    flagged = rows.filter(is_train | is_scored).select(
        is_train.alias("_train"), is_scored.alias("_scored"), *feature_cols
    )
    counts = [
        count_if("_train").alias("n_train"),
        count_if("_scored").alias("n_scored"),
    ]
    return (
        flagged.unpivot(["_train", "_scored"], None, "feature", "feature_value")
        .groupBy("feature", "feature_value")
        .agg(*counts)
        .withColumn("_totals", flagged.agg(struct(*counts)).scalar())
        .withColumns(
            {
                "train_share": try_divide("n_train", "_totals.n_train"),
                "scored_share": try_divide("n_scored", "_totals.n_scored"),
                "unseen": col("n_train") == 0,
            }
        )
        .drop("_totals")
    )
