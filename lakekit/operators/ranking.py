"""Ranking and row numbering operators that avoid sorting an entire table or group in a single task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    count,
    get,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    percentile_approx,
    posexplode,
    row_number,
    sha2,
    spark_partition_id,
    struct,
    when,
)

from lakekit.functions.columns import column, collection_literal
from lakekit.scratch import materialize

Order = Sequence[Column | str]


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest `order_by` value. Nulls sort lowest.

    Uses an aggregate rather than a window, so each task shuffles at most one row per key.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest_row = max_by(struct(*map(column, value_cols)), struct(*order_by))
    latest_df = df.groupBy(*map(column, keys)).agg(latest_row.alias("_newest"))
    return latest_df.select(*map(column, keys), "_newest.*").select(
        *map(column, df.columns)
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with a 1-based row number in the `place` column.

    Spark applies the limit in every task before the shuffle (a partial `WindowGroupLimit`), so a group's
    task receives at most `k` rows from each. This optimization only applies up to a configured threshold;
    for a larger `k`, a preliminary window over each input partition is used instead.
    """
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        local_rank = row_number().over(
            Window.partitionBy(*keys, "_part").orderBy(*order_by)
        )
        ranked = df.withColumn("_part", spark_partition_id()).withColumn(
            "place", local_rank
        )
        df = ranked.filter(col("place") <= k).drop("_part", "place")
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= k)


def compute_range_bounds(df: DataFrame, value: Column, n_ranges: int) -> list[int]:
    """Return the inclusive upper bounds of `n_ranges` ranges with similar row counts, omitting the last bound."""
    quantiles = [index / n_ranges for index in range(1, n_ranges)]
    bounds = (
        df.agg(percentile_approx(value, quantiles)).first()[0] if quantiles else None
    )
    return bounds or []


def range_partition_id(value: Column, bounds: Sequence[int]) -> Column:
    """Return the 0-based range index of an integer, using a binary search of `bounds`. Null maps to range 0."""
    steps = collection_literal(
        [1 << bit for bit in reversed(range(len(bounds).bit_length()))], "array<int>"
    )

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(collection_literal(bounds, "array<bigint>"), index + step - 1) < value,
            index + step,
        ).otherwise(index)

    return aggregate(steps, lit(0), advance)


def _range_offset(partitioned: DataFrame, weight: Column) -> Column:
    """Return the total weight of all ranges preceding each row's range. Collects one total per shuffle partition."""
    totals = dict(partitioned.groupBy("_range").agg(F.sum(weight)).collect())
    ordered_totals = [totals.get(index) or 0 for index in range(max(totals, default=0))]
    return get(
        collection_literal(
            list(accumulate(ordered_totals, initial=0)), "array<bigint>"
        ),
        col("_range"),
    )


def with_global_row_number(
    df: DataFrame, order_by: Order, output_col: str
) -> DataFrame:
    """Add a consecutive, 0-based row number following the total order given by `order_by`.

    Equal-sized range partitions are sorted in parallel. They are materialized because Spark would otherwise
    sample different range bounds each time the plan is reused.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    local_index = monotonically_increasing_id().bitwiseAND(2**33 - 1)
    partitioned = materialize(
        sorted_df.withColumns({"_range": spark_partition_id(), output_col: local_index})
    )
    return partitioned.withColumn(
        output_col, column(output_col) + _range_offset(partitioned, lit(1))
    ).drop("_range")


def with_prefix_sum(
    df: DataFrame, order_by: Order, weight_col: str, output_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of the integer column `weight_col`, in the total order given by `order_by`."""
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    preceding_rows = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_sum = coalesce(F.sum(weight_col).over(preceding_rows), lit(0))
    return partitioned.withColumn(
        output_col, local_sum + _range_offset(partitioned, col(weight_col))
    ).drop("_range")


def with_quantile_scores(
    df: DataFrame, measures: Mapping[str, Column], n_scores: int
) -> DataFrame:
    """Add a score from 1 to `n_scores` for each non-null measure: 1 + floor(n_scores * fraction of smaller rows).

    Equal values get equal scores. The exact lower bound of each score is computed from the counts of
    distinct values, so scoring the rows requires neither a sort nor a join. `df` is read twice.
    """
    values = posexplode(array(*measures.values())).alias("measure", "value")
    counts = df.select(values).groupBy("measure", "value").agg(count("*").alias("n"))
    ranked = with_prefix_sum(counts, ["measure", "value"], "n", "n_earlier")
    n_rows = lit(max(df.count(), 1)).cast("long")
    n_smaller = col("n_earlier") - col("measure") * n_rows
    scored = ranked.withColumn(
        "score", call_function("div", n_smaller * n_scores, n_rows) + 1
    )
    thresholds = sorted(
        scored.groupBy("measure", "score").agg(F.min("value")).collect()
    )

    def build_score(index: int, measure: Column) -> Column:
        result = lit(1)
        for _, score, lower_bound in (
            row for row in thresholds if row.measure == index
        ):
            result = when(measure >= lower_bound, score).otherwise(result)
        return result

    return df.withColumns(
        {
            name: build_score(i, measure)
            for i, (name, measure) in enumerate(measures.items())
        }
    )


def stratified_sample(
    df: DataFrame, stratum_col: str, key: str, n_per_stratum: int
) -> DataFrame:
    """Sample the rows with the lowest SHA-256 of `key` in each stratum, reproducibly across runs and systems.

    Adds `stratum_size` and `weight` columns; the weights sum to the input row count.
    """
    sampled = top_per_group(
        df, [stratum_col], [sha2(column(key).cast("string"), 256)], n_per_stratum
    )
    sizes = df.groupBy(column(stratum_col).alias("_stratum")).agg(
        count("*").alias("stratum_size")
    )
    weight = col("stratum_size") / least("stratum_size", lit(n_per_stratum))
    joined = sampled.join(sizes, column(stratum_col).eqNullSafe(col("_stratum")))
    return joined.withColumn("weight", weight).drop("_stratum", "place")
