"""Schema inference for CSV files, based on a full scan of their values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count_if,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from lakekit.functions.columns import evaluate_once
from lakekit.functions.parsing import BOOLEAN_PATTERN, TIME_PATTERN, DATE_PATTERN
from lakekit.functions.text import full_match
from lakekit.sources.csv_records import field_at

MAX_COLUMNS = 10_000

SPARK_TYPES = {
    "boolean": BooleanType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "date": DateType(),
    "timestamp": TimestampNTZType(),
    "string": StringType(),
}

# No leading zeros: values like `007` are codes and must remain strings.
_INTEGER_PATTERN = "-?(?:0|[1-9][0-9]{0,17})"


def _infer_narrowest_type(value: Column) -> Column:
    def is_parseable(pattern: str, data_type: str) -> Column:
        return full_match(value, pattern) & value.try_cast(data_type).isNotNull()

    return (
        when(value.isNull(), None)
        .when(full_match(value, _INTEGER_PATTERN), "bigint")
        .when(full_match(value, rf"{_INTEGER_PATTERN}\.[0-9]+"), "double")
        .when(full_match(value, BOOLEAN_PATTERN), "boolean")
        .when(is_parseable(DATE_PATTERN, "date"), "date")
        .when(
            is_parseable(f"{DATE_PATTERN} {TIME_PATTERN}", "timestamp_ntz"), "timestamp"
        )
        .otherwise("string")
    )


def infer_column_types(
    records_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Infer types from a `csv_records` reader's output, returning one row per group and `column_name`.

    `data_type` is the narrowest type that fits every value, `n_files` counts the headers containing the column,
    and `place` is its minimum index across those headers.
    """
    is_header = col("position") == 0
    cells_df = records_df.select(
        *group_cols,
        "position",
        "fields",
        posexplode("header").alias("place", "column_name"),
    )
    value = when(~is_header, field_at("place"))
    type_stats_df = (
        cells_df.withColumn("value", evaluate_once(value))
        .groupBy(
            *group_cols,
            "column_name",
            _infer_narrowest_type(col("value")).alias("value_type"),
        )
        .agg(count_if(is_header).alias("n_files"), F.min("place").alias("place"))
    )
    observed_types = sort_array(collect_set("value_type"))
    data_type = (
        when(size(observed_types) == 1, get(observed_types, 0))
        .when(observed_types == array(lit("bigint"), lit("double")), "double")
        .otherwise("string")
    )
    return type_stats_df.groupBy(*group_cols, "column_name").agg(
        data_type.alias("data_type"),
        F.sum("n_files").alias("n_files"),
        F.min("place").alias("place"),
    )


def header_columns(headers_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """List columns like `infer_column_types`, but from `header` alone, so every `data_type` is `string`."""
    names_df = headers_df.select(
        *group_cols, posexplode("header").alias("place", "column_name")
    )
    return names_df.groupBy(*group_cols, "column_name").agg(
        lit("string").alias("data_type"), F.min("place").alias("place")
    )


def collect_columns(columns_df: DataFrame, max_columns: int) -> list[Row]:
    """Collect named columns in header order. `max_columns` guards against headerless files inflating the count."""
    columns = (
        columns_df.filter("column_name <> ''")
        .orderBy("place", "column_name")
        .take(max_columns + 1)
    )
    if len(columns) > max_columns:
        raise ValueError(
            f"The files name more than {max_columns} columns: do they all have a header?"
        )
    return columns


def infer_schema(records_df: DataFrame, max_columns: int = MAX_COLUMNS) -> StructType:
    """Infer a single schema across all files in `records_df`."""
    columns = collect_columns(infer_column_types(records_df), max_columns)
    return StructType(
        [StructField(row.column_name, SPARK_TYPES[row.data_type]) for row in columns]
    )
