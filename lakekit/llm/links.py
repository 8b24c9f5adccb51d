"""Shared helpers for near-duplicate detection: tiled self-joins within buckets, and connected components.

No task holds more than two chunks of a bucket, and candidate pairs never leave a task: each tile emits only the
edges needed to connect its matches, so it has fewer edges than members.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from lakekit.operators.components import component_labels
from lakekit.operators.joins import lookup_join
from lakekit.scratch import materialize

CHUNK_SIZE = 1024
NO_CLIQUE = -1


def _plan_clique_chunks(members: DataFrame, chunk_size: int) -> DataFrame:
    """Return the chunk range and number of chunks to compare against for each clique in an oversized bucket.

    A large clique gets dedicated chunks, which need no comparison with each other. All other members share the
    first chunks.
    """
    oversized_buckets = materialize(
        members.groupBy("bucket")
        .count()
        .filter(col("count") > chunk_size)
        .select("bucket")
    )
    clique_sizes = (
        lookup_join(members, oversized_buckets, ["bucket"], "left_semi")
        .groupBy("bucket", "clique")
        .count()
    )
    bucket_window = Window.partitionBy("bucket")
    is_large = (col("clique") != NO_CLIQUE) & (col("count") > chunk_size)
    n_dedicated = when(is_large, ceil(col("count") / chunk_size)).otherwise(0)
    n_shared = ceil(
        F.sum(when(is_large, 0).otherwise(col("count"))).over(bucket_window)
        / chunk_size
    )
    dedicated_start = (
        n_shared
        + F.sum(n_dedicated).over(bucket_window.orderBy("clique"))
        - n_dedicated
    )
    return clique_sizes.select(
        "bucket",
        "clique",
        when(is_large, dedicated_start).otherwise(0).alias("first_chunk"),
        when(is_large, n_dedicated).otherwise(n_shared).alias("n_chunks"),
        n_dedicated.alias("n_skipped"),
        (n_shared + F.sum(n_dedicated).over(bucket_window) - n_dedicated).alias(
            "n_partners"
        ),
    )


def tiled_self_join(members: DataFrame, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Self-join each bucket into tiles of (`bucket`, `ones`, `others`) that cover each pair of members once.

    `members` has a `bucket`, a `member` value that is unique within the bucket, and a `clique`. Members of the same
    clique, other than NO_CLIQUE, are known to be connected, so their pairs may be skipped. Compare `ones` with
    `others`, or with each other if `others` is null. Oversized buckets are salted into chunks of about `chunk_size`
    members.
    """
    planned_df = lookup_join(
        members,
        materialize(_plan_clique_chunks(members, chunk_size)),
        ["bucket", "clique"],
    )
    planned_df = planned_df.fillna(
        {"first_chunk": 0, "n_chunks": 1, "n_skipped": 0, "n_partners": 1}
    )
    chunk = col("first_chunk") + pmod(xxhash64("member"), col("n_chunks"))
    partner_indices = when(
        col("n_partners") > 0, sequence(lit(0), col("n_partners") - 1)
    )
    partner_chunk = col("turn") + when(
        col("turn") >= col("first_chunk"), col("n_skipped")
    ).otherwise(0)
    replicated_df = planned_df.withColumn("turn", explode(partner_indices)).select(
        "bucket",
        least(chunk, partner_chunk).alias("low"),
        greatest(chunk, partner_chunk).alias("high"),
        when(chunk <= partner_chunk, col("member")).alias("one"),
        when(chunk > partner_chunk, col("member")).alias("other"),
    )
    agg_exprs = collect_list("one").alias("ones"), collect_list("other").alias("others")
    tiles = replicated_df.groupBy("bucket", "low", "high").agg(*agg_exprs)
    is_cross_chunk = col("low") < col("high")
    has_pairs = when(is_cross_chunk, least(size("ones"), size("others")) > 0).otherwise(
        size("ones") > 1
    )
    return tiles.filter(has_pairs).select(
        "bucket", "ones", when(is_cross_chunk, col("others")).alias("others")
    )


def find_component_roots(
    n_members: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the lowest index in each tile member's connected component, given edges between `src` and `dst`."""
    roots = np.arange(n_members)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def with_component_labels(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the connected component `label` of each row's `vertex`, based on `edges`, and materialize the result."""
    labels = component_labels(edges).toDF("vertex", "label")
    return materialize(
        lookup_join(df, labels, ["vertex"]).withColumn(
            "label", coalesce("label", "vertex")
        )
    )


def with_component_ids(labeled_df: DataFrame) -> DataFrame:
    """Add `component_id`, the minimum `id` among rows with the same `label`."""
    component_ids = materialize(
        labeled_df.groupBy("label").agg(F.min("id").alias("component_id"))
    )
    return lookup_join(labeled_df, component_ids, ["label"])
