"""Near-duplicate detection for records whose strings have an edit distance of at most 1.

Two strings are within one edit if and only if they are equal, deleting one character from one gives the other, or
deleting the same position from both gives the same string (Bocek, Hunt and Stiller, "Fast similarity search in
large dictionaries", 2007). Matches are therefore found with an equi-join on deletion variants, which avoids
pairwise comparison within large blocks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    size,
    struct,
    substr,
    xxhash64,
)

from lakekit.operators.joins import lookup_join
from lakekit.scratch import materialize
from lakekit.session import get_shuffle_partitions

IDS_PER_TILE = 500


def _build_tiles(records: DataFrame, ids_per_tile: int) -> DataFrame:
    """Group the ids of each distinct (block, text) into hash buckets (tiles) of up to roughly `ids_per_tile` ids."""
    hot_keys = (
        records.groupBy("block", "text").count().filter(col("count") > ids_per_tile)
    )
    n_tiles = coalesce(ceil(col("count") / ids_per_tile), lit(1))
    return (
        lookup_join(records, hot_keys, ["block", "text"])
        .groupBy("block", "text", pmod(xxhash64("id"), n_tiles).alias("tile"))
        .agg(collect_list("id").alias("ids"))
    )


def _deletion_variants(tiles: DataFrame) -> DataFrame:
    """Explode each string into the original (`cut` = 0) and all its single-character deletions.

    The block and variant are hashed to a 128-bit digest, which keeps rows small for long strings and sorts quickly.
    """
    text, position = col("text"), col("cut")
    char = text.substr(position, lit(1))
    starts_run = (position == 1) | (char != text.substr(position - 1, lit(1)))
    return (
        tiles.withColumn("cut", explode(sequence(lit(0), length(text))))
        .withColumn(
            "rest", concat(F.left(text, position - 1), substr(text, position + 1))
        )
        .select(
            xxhash64("block", "rest").alias("digest_1"),
            xxhash64(lit(1), "rest", "block").alias("digest_2"),
            struct(
                position,
                char.alias("letter"),
                starts_run.alias("starts_run"),
                "block",
                "tile",
                "ids",
            ).alias("side"),
        )
    )


def find_near_duplicates(
    df: DataFrame,
    key: str,
    block_col: str,
    text_col: str,
    ids_per_tile: int = IDS_PER_TILE,
) -> DataFrame:
    """Return pairs of rows that share the blocking key `block_col` and whose `text_col` values are within one edit.

    Each pair appears once, with `key` < `other_<key>` and a `distance` of 0 or 1. `df` is read more than once.
    When many rows share a string, pair generation is distributed across the cluster by tile.
    """
    records = df.select(key, block_col, text_col).toDF("id", "block", "text").dropna()
    join_keys = ["digest_1", "digest_2"]
    # Few distinct strings can share a variant and most share none, so few rows remain to materialize and join.
    n_records = F.sum(size("side.ids")).over(Window.partitionBy(*join_keys))
    variants = _deletion_variants(_build_tiles(records, ids_per_tile)).withColumn(
        "n_records", n_records
    )
    candidates = materialize(variants.filter("n_records > 1").drop("n_records"))

    left, right = col("one"), col("other")
    is_equal = (
        (left["cut"] == 0) & (right["cut"] == 0) & (left["tile"] <= right["tile"])
    )
    # Any deletion within a run of repeated characters gives the same variant, so match only the first.
    is_insertion = (left["cut"] == 0) & (right["cut"] > 0) & right["starts_run"]
    is_substitution = (
        (left["cut"] > 0)
        & (left["cut"] == right["cut"])
        & (left["letter"] < right["letter"])
    )
    tile_pairs = (
        candidates.withColumnRenamed("side", "one")
        .join(candidates.withColumnRenamed("side", "other"), join_keys)
        .filter(is_equal | is_insertion | is_substitution)
        .select(
            "one.block",
            (~is_equal).cast("int").alias("distance"),
            (is_equal & (left["tile"] == right["tile"])).alias("same_tile"),
            "one.ids",
            right["ids"].alias("other_ids"),
        )
    )
    # Use an explicit partition count: size-based coalescing would merge the tile pairs into too few tasks.
    n_partitions = get_shuffle_partitions(df.sparkSession)
    return (
        tile_pairs.repartition(n_partitions, array_min("ids"), array_min("other_ids"))
        .withColumn("id", explode("ids"))
        .withColumn("other_id", explode("other_ids"))
        .filter(~col("same_tile") | (col("id") < col("other_id")))
        .select(
            least("id", "other_id").alias(key),
            greatest("id", "other_id").alias(f"other_{key}"),
            col("block").alias(block_col),
            "distance",
        )
    )
