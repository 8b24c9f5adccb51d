"""Joins that handle data skew by salting hot keys."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from lakekit.functions.columns import column
from lakekit.operators.sizing import can_broadcast

MAX_HOT_KEYS = 1000
HOT_KEY_ROW_THRESHOLD = 100_000
MAX_SALT_BUCKETS = 4096

_EXACT_TYPES = (
    IntegralType,
    DecimalType,
    StringType,
    DateType,
    TimestampType,
    TimestampNTZType,
)


def approx_frequent_values(value: Column, k: int) -> Column:
    """Aggregate the `k` most frequent values as (item, count) pairs, using a fixed-size mergeable sketch."""
    return call_function("approx_top_k", value, lit(k), lit(max(10_000, 10 * k)))


@dataclass(frozen=True)
class HotKeys:
    """Keys too large for one task. `is_hot` matches their rows; `n_slices` is the number of salt buckets per key."""

    is_hot: Column
    n_slices: int

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], hot_rows: int = HOT_KEY_ROW_THRESHOLD
    ) -> "HotKeys":
        """Detect hot keys in one pass, without a shuffle. Any key outside the top 1000 has under 0.1% of the rows."""
        key_hash = xxhash64(
            *(column(key).try_cast(df.schema[key].dataType) for key in keys)
        )
        frequent_keys = df.agg(approx_frequent_values(key_hash, MAX_HOT_KEYS)).first()[
            0
        ]
        hot_key_counts = {
            item: count for item, count in frequent_keys if count > hot_rows
        }
        if not hot_key_counts:
            return cls(lit(False), 1)
        # Salt buckets are hash-partitioned across tasks, so several per task are needed to balance the load.
        n_buckets = 16 * math.ceil(max(hot_key_counts.values()) / hot_rows)
        return cls(
            key_hash.isin(list(hot_key_counts)), min(n_buckets, MAX_SALT_BUCKETS)
        )


def _row_hash(df: DataFrame) -> Column:
    """Return a row hash that is stable across task attempts but differs for duplicates in different partitions.

    Floating-point sums and collected arrays can change when recomputed, so columns of those types are excluded.
    """
    stable_cols = [
        field.name for field in df.schema if isinstance(field.dataType, _EXACT_TYPES)
    ]
    return xxhash64(spark_partition_id(), *map(column, stable_cols))


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot_rows: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Join `df` to `lookup_df`, which has few rows per join key. `how` is left, inner, left_semi or left_anti.

    A lookup table within the broadcast threshold is left to Spark's broadcast join. Otherwise, one pass detects
    hot keys, including null. Their rows are salted across many buckets, and only their lookup rows are
    replicated to each bucket. Adaptive query execution alone is not enough: it splits a skewed join only if both
    sides come directly from a shuffle, which is not the case for a lookup table that was just aggregated by key.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how!r} join")
    lookup_cols = (
        [name for name in lookup_df.columns if name not in keys]
        if how in ("left", "inner")
        else []
    )
    if (
        not can_broadcast(lookup_df)
        and (hot_keys := HotKeys.of(df, keys, hot_rows)).n_slices > 1
    ):
        n_buckets = when(hot_keys.is_hot, hot_keys.n_slices).otherwise(1)
        salted_df = df.withColumn("_slice", pmod(_row_hash(df), n_buckets).cast("int"))
        replicated_df = lookup_df.withColumn(
            "_slice", explode(sequence(lit(0), n_buckets - 1))
        )
        joined_df = salted_df.join(replicated_df, [*keys, "_slice"], how)
    else:
        joined_df = df.join(lookup_df, list(keys), how)
    return joined_df.select(*map(column, [*df.columns, *lookup_cols]))
