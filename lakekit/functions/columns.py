"""Helpers for naming, quoting and combining columns and DataFrames."""

import json
import operator
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    explode,
    expr,
    from_json,
    lit,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(value: str) -> str:
    """Return an escaped SQL string literal, for statements that cannot be parameterized."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        + "'"
    )


def column(name: str) -> Column:
    """Return the top-level column with exactly this name, even if the name contains a dot."""
    return col(quoted(name))


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def build_pruning_filter(
    changes: DataFrame, partition_by: Sequence[str], key: str | None = None
) -> Column:
    """Build a filter for the partitions affected by `changes`, using literal values to enable partition pruning.

    If `key` is given, also filter on that column's min/max range in `changes`, computed in the same pass.
    """
    partition_cols = [column(name) for name in partition_by]
    if key is None:
        affected = changes.select(*partition_cols).distinct()
    else:
        affected = changes.groupBy(*partition_cols).agg(
            array(F.min(column(key)), F.max(column(key))).alias("_ends")
        )
    partition_rows = affected.withColumns(
        {name: column(name).cast("string") for name in partition_by}
    ).collect()

    def build_in_filter(field: StructField) -> Column:
        values = {row[field.name] for row in partition_rows}
        literals = [
            f"CAST({sql_string_literal(value)} AS {field.dataType.simpleString()})"
            for value in values - {None}
        ]
        in_filter = expr(f"{quoted(field.name)} IN ({', '.join(literals) or 'NULL'})")
        return in_filter | column(field.name).isNull() if None in values else in_filter

    partition_filter = all_of(
        build_in_filter(affected.schema[name]) for name in partition_by
    )
    if key is None:
        return partition_filter
    key_bounds = lit([bound for row in partition_rows for bound in row["_ends"]])
    return partition_filter & column(key).between(
        array_min(key_bounds), array_max(key_bounds)
    )


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive expression so that selecting it evaluates it only once per row.

    Spark inlines a plain projection into every filter that uses it, but never inlines a generator's output.
    """
    return explode(array(expression))


def collection_literal(value: Any, data_type: str) -> Column:
    """Build an array or map literal as a single expression, regardless of the number of entries."""
    return from_json(lit(json.dumps(value, default=str)), data_type)


def finite_or_null(number: Column | str) -> Column:
    """Cast to double, returning null for NaN or infinite values."""
    number = as_column(number).cast("double")
    return when(F.abs(number) < float("inf"), number)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so that reading it does not start a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    if not records:
        return spark.range(0).select(
            *(lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
