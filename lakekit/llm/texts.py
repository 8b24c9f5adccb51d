"""Helpers for deriving columns from full document text with Python UDFs."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from lakekit.functions.columns import as_column, evaluate_once
from lakekit.storage import unique_name

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession, size: str = "4m") -> None:
    """Limit the Arrow batch size to bound Python worker memory, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, size)


def whole_text(text: Column | str) -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(as_column(text).cast("string"), lit("")))


def apply_row_udf(func: Callable, return_type: str, *input_cols: Column) -> Column:
    """Apply `func` to each row in an Arrow UDF, converting only one row at a time to Python objects."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [func(*(value.as_py() for value in row)) for row in zip(*columns)],
            arrow_type,
        )

    return arrow_udf(apply, spark_type)(*input_cols)


def with_derived_columns(
    df: DataFrame, expr: Column, derive: Callable[[Column], dict[str, Column]]
) -> DataFrame:
    """Add the columns returned by `derive(expr)`, evaluating `expr` once per row regardless of downstream filters."""
    temp_col = unique_name("value")
    return (
        df.withColumn(temp_col, evaluate_once(expr))
        .withColumns(derive(col(temp_col)))
        .drop(temp_col)
    )


def uniform(*seeds: Column | str) -> Column:
    """Hash the seeds to a uniform value in the open interval (0, 1), so task retries produce the same result."""
    return (shiftrightunsigned(xxhash64(*seeds), 12) + 0.5) / float(2**52)
