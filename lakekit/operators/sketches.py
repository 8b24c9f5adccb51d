"""Approximate aggregations using mergeable sketches.

Tasks shuffle a bounded-size summary per group, regardless of how many rows they read.
"""

import math
from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    get,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    when,
)
from pyspark.sql.types import StructField

from lakekit.functions.columns import column, quoted
from lakekit.functions.parsing import NESTED_TYPES
from lakekit.functions.times import day_of, explode_date_range, moment
from lakekit.operators.joins import approx_frequent_values
from lakekit.operators.profiling import profile_columns

# 2^14 HyperLogLog registers give a standard error of 0.8%.
HLL_PRECISION = 14


def _hll_sketch_sql(col_name: str) -> str:
    return f"hll_sketch_agg(if({quoted(col_name)} IS NULL, NULL, xxhash64({quoted(col_name)})), {HLL_PRECISION})"


def column_cardinality(rows: DataFrame) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each non-nested column."""

    def build_metrics(field: StructField) -> dict[str, str]:
        estimate = f"hll_sketch_estimate({_hll_sketch_sql(field.name)})"
        return {"n_filled": f"count({quoted(field.name)})", "approx_distinct": estimate}

    scalar_fields = [
        field for field in rows.schema if not isinstance(field.dataType, NESTED_TYPES)
    ]
    return profile_columns(rows, scalar_fields, build_metrics)


def approx_quantiles(
    rows: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    rank_error: float = 0.0002,
) -> DataFrame:
    """Return each group's non-null count (`n_values`) and one column per named quantile.

    Each estimate is a value from the group whose rank is within `rank_error` of the requested quantile.
    """
    estimates = percentile_approx(
        value_col, list(quantiles.values()), math.ceil(1 / rank_error)
    )
    grouped = rows.filter(col(value_col).isNotNull()).groupBy(*group_by)
    return grouped.agg(
        count("*").alias("n_values"), estimates.alias("_estimates")
    ).select(
        *group_by,
        "n_values",
        *(get("_estimates", index).alias(name) for index, name in enumerate(quantiles)),
    )


def find_heavy_hitters(rows: DataFrame, key: str, min_share: float = 0.01) -> DataFrame:
    """Return every key that accounts for at least `min_share` of the rows with a non-null key.

    Keys below half of `min_share` are never returned. The sketch error is well under a quarter of `min_share`,
    so the cutoff is set at three quarters of it.
    """
    frequent_keys = approx_frequent_values(column(key), math.ceil(4 / min_share))
    summary = rows.filter(column(key).isNotNull()).agg(
        frequent_keys.alias("top"), count("*").alias("n_keyed")
    )
    candidates = summary.select(inline("top").alias(key, "approx_rows"), "n_keyed")
    return candidates.filter(col("approx_rows") >= 0.75 * min_share * col("n_keyed"))


def rolling_distinct_counts(
    rows: DataFrame,
    key: str,
    time_col: str,
    start_date: date,
    end_date: date,
    window_days: Mapping[str, int],
) -> DataFrame:
    """Estimate distinct keys in each named trailing window, for every `day` from `start_date` through `end_date`.

    Each window includes `day` itself. The input is read once to build daily sketches, which are merged per window.
    """
    max_days = max(window_days.values())
    start = moment(start_date - timedelta(max_days - 1))
    end = moment(end_date + timedelta(1))
    filtered = rows.filter(
        (col(time_col) >= start) & (col(time_col) < end) & col(key).isNotNull()
    )
    daily = filtered.groupBy(day_of(time_col).alias("active_on")).agg(
        expr(_hll_sketch_sql(key)).alias("sketch")
    )
    exploded = daily.select(
        "*", explode(sequence(lit(0), lit(max_days - 1))).alias("age")
    )
    window_sketches = exploded.select(
        date_add("active_on", "age").alias("day"), "age", "sketch"
    )
    date_spine = rows.sparkSession.range(1).select(
        explode_date_range(start_date, end_date).alias("day")
    )
    estimates = (
        hll_sketch_estimate(
            hll_union_agg(when(col("age") < days, col("sketch")))
        ).alias(name)
        for name, days in window_days.items()
    )
    all_days = window_sketches.unionByName(date_spine, allowMissingColumns=True)
    return (
        all_days.filter(col("day").between(start_date, end_date))
        .groupBy("day")
        .agg(*estimates)
    )
