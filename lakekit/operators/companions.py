"""For each item, the other items that most of its buyers also bought. The counts are exact.

The buyers with the very largest baskets, such as a shared guest account, would contribute the square of the
catalogue. Their pairs are never formed: each item carries one bit per such buyer, and what two items have in
common there is a bit count. All other baskets are cut into bounded tiles, whose pairs are counted in the
task that forms them, so no task's work depends on the size of a basket.
"""

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    element_at,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    stack,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from lakekit.functions.columns import create_small_df
from lakekit.operators.joins import lookup_join
from lakekit.operators.ranking import top_per_group
from lakekit.scratch import materialize
from lakekit.session import get_shuffle_partitions

ITEMS_PER_TILE = 128
MAX_BITMAP_BUYERS = 8


def _count_cooccurrences(
    bought: DataFrame, large_baskets: DataFrame, items_per_tile: int
) -> DataFrame:
    """For every `item` and `other` that share a buyer in `bought`: `n_both`, which includes their common bits."""
    n_tiles = coalesce(ceil(col("count") / items_per_tile), lit(1))
    tiles = (
        lookup_join(bought, large_baskets, ["buyer"])
        .groupBy(
            "buyer",
            n_tiles.alias("n_tiles"),
            pmod(xxhash64("item"), n_tiles).alias("tile"),
        )
        .agg(collect_list(struct("item", "bits")).alias("items"))
    )
    meeting = struct("buyer", least("tile", "partner"), greatest("tile", "partner"))
    # A fixed number of partitions: by their bytes, tiles would be merged into too few tasks.
    n_partitions = get_shuffle_partitions(bought.sparkSession)
    tile_pairs = (
        tiles.withColumn("partner", explode(sequence(lit(0), col("n_tiles") - 1)))
        .select(meeting.alias("meeting"), "items")
        .repartition(n_partitions, "meeting")
        .groupBy("meeting")
        .agg(collect_list("items").alias("sides"))
    )
    common_bits = bit_count(col("a_bits").bitwiseAND(col("b_bits")))
    counts = (
        tile_pairs.select("sides", inline(element_at("sides", 1)).alias("a", "a_bits"))
        .select("*", inline(element_at("sides", -1)).alias("b", "b_bits"))
        .filter((size("sides") == 2) | (col("a") < col("b")))
        .groupBy(
            least("a", "b").alias("a"),
            greatest("a", "b").alias("b"),
            common_bits.alias("n_bits"),
        )
        .count()
        .withColumn("n_both", col("count") + col("n_bits"))
    )
    return counts.select(
        stack(lit(2), "a", "b", "b", "a").alias("item", "other"), "n_both"
    )


def _top_k_by_bitmap_overlap(items: DataFrame, k: int) -> DataFrame:
    """Each item's best companions if only the bit buyers counted.

    A companion that no other buyer links to an item can only be among its best if it is among these. Items
    with the same bits are alike, so the first `k + 1` of each of the at most 255 patterns stand for all.
    """
    marked = items.filter("bits <> 0")
    firsts = top_per_group(marked, ["bits"], ["item"], k + 1).collect()
    best = [
        (bits, other, -negated)
        for bits in {row.bits for row in firsts}
        for negated, other in heapq.nsmallest(
            k + 1, ((-(bits & row.bits).bit_count(), row.item) for row in firsts)
        )
    ]
    schema = (
        StructType()
        .add("bits", "long")
        .add("other", items.schema["item"].dataType)
        .add("n_both", "long")
    )
    offers = lookup_join(
        marked, create_small_df(items.sparkSession, best, schema), ["bits"], "inner"
    )
    return offers.filter("item <> other").select("item", "other", "n_both")


def top_cooccurring_items(
    rows: DataFrame,
    buyer: str,
    item: str,
    k: int,
    min_both: int = 1,
    items_per_tile: int = ITEMS_PER_TILE,
) -> DataFrame:
    """Per item the `k` others with the most common buyers (`n_both`, at least `min_both`); ties go to the least.

    Returns `item`, `place`, `other_<item>`, `n_both` and the item's own `n_buyers`.
    """
    bought = materialize(
        rows.select(buyer, item).toDF("buyer", "item").dropna().distinct()
    )
    large_baskets = (
        bought.groupBy("buyer").count().filter(col("count") > items_per_tile)
    )
    bit_buyers = [
        row.buyer
        for row in large_baskets.orderBy(desc("count"), "buyer").take(MAX_BITMAP_BUYERS)
    ]
    bit = coalesce(
        *(when(col("buyer") == who, 1 << i) for i, who in enumerate(bit_buyers)), lit(0)
    )
    items = materialize(
        bought.groupBy("item").agg(
            count("*").alias("n_buyers"), F.sum(bit).alias("bits")
        )
    )

    def best(candidates: DataFrame) -> DataFrame:
        enough = candidates.filter(col("n_both") >= max(min_both, 1))
        return top_per_group(enough, ["item"], [desc("n_both"), "other"], k)

    popular = items.filter(col("n_buyers") >= min_both).select("item", "bits")
    pairs = _count_cooccurrences(
        lookup_join(bought.filter(bit == 0), popular, ["item"], "inner"),
        large_baskets,
        items_per_tile,
    )
    if bit_buyers:
        candidates = (
            best(pairs).drop("place").union(_top_k_by_bitmap_overlap(popular, k))
        )
        pairs = candidates.groupBy("item", "other").agg(F.max("n_both").alias("n_both"))
    ranked = (
        best(pairs)
        .join(items, "item")
        .select("item", "place", "other", "n_both", "n_buyers")
    )
    return ranked.withColumnsRenamed({"item": item, "other": f"other_{item}"})
