"""Connected components of records that are linked by shared keys.

The graph is reduced by randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020) until no edges remain. Each iteration removes a constant fraction of the nodes in expectation
and never adds an edge, so path graphs take a logarithmic number of iterations and star graphs take one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    min_by,
    posexplode,
    struct,
    when,
    xxhash64,
)

from lakekit.operators.joins import lookup_join
from lakekit.scratch import IterationCheckpointer, materialize


def _distinct_edges(pairs: DataFrame, node: str, other: str) -> DataFrame:
    endpoints = [least(node, other).alias("a"), greatest(node, other).alias("b")]
    return pairs.filter(col(node) != col(other)).select(*endpoints).distinct()


def _select_leaders(
    edges: DataFrame, choices: IterationCheckpointer, seed: int
) -> DataFrame:
    """Assign each node the leader it will be contracted into.

    Each node selects its lowest-ranked neighbour in a pseudo-random order. The leader is that neighbour or the
    neighbour's own selection, whichever has the lower rank.
    """

    def rank(node: str) -> Column:
        # For a fixed seed, the hash is a permutation of the 64-bit integers, so ranks never tie.
        return xxhash64(lit(seed), node)

    directions = [
        struct(col(src).alias("node"), col(dst).alias("neighbour"))
        for src, dst in ("ab", "ba")
    ]
    neighbours = edges.select(inline(array(*directions)))
    selected = choices.advance(
        neighbours.groupBy("node").agg(
            min_by("neighbour", rank("neighbour")).alias("near")
        )
    )
    two_hops = lookup_join(selected, selected.toDF("near", "far"), ["near"], "inner")
    leader = when(rank("near") < rank("far"), col("near")).otherwise(col("far"))
    return two_hops.select("node", leader.alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = lookup_join(
            edges, leaders.toDF(endpoint, f"leader_{endpoint}"), [endpoint], "inner"
        )
    return _distinct_edges(edges, "leader_a", "leader_b")


def component_labels(pairs: DataFrame) -> DataFrame:
    """Return each non-isolated `node` in the id `pairs` with a `label`: the id of some node in its component."""
    checkpointer = IterationCheckpointer(pairs.sparkSession)
    neighbour_checkpointer = IterationCheckpointer(pairs.sparkSession)
    id_pairs = pairs.toDF("one", "other").select(
        col("one").cast("long"), col("other").cast("long")
    )
    edges = checkpointer.advance(_distinct_edges(id_pairs, "one", "other"))
    leader_mappings = []
    while edges.count():
        leader_mappings.append(
            materialize(
                _select_leaders(
                    edges, neighbour_checkpointer, seed=len(leader_mappings)
                )
            )
        )
        edges = checkpointer.advance(_contract_edges(edges, leader_mappings[-1]))

    labels = (leader_mappings.pop() if leader_mappings else edges).toDF("node", "label")
    for leaders in reversed(leader_mappings):
        expanded = lookup_join(leaders, labels.toDF("leader", "label"), ["leader"])
        labels = checkpointer.advance(
            expanded.select("node", coalesce("label", "leader").alias("label"))
        )
    return labels


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return each non-isolated `node` in the id `pairs` with its `component` (minimum node id) and component `size`."""
    labels = component_labels(pairs)
    component_stats = labels.groupBy("label").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return lookup_join(labels, component_stats, ["label"], "inner").drop("label")


def link_by_shared_keys(df: DataFrame, id_col: str, keys: list[Column]) -> DataFrame:
    """Link records that match on any non-null key, returning one row per id with its `component` and `size`.

    Records that share a key are linked to the one with the minimum id rather than pairwise, so the number of
    edges per key is linear, not quadratic, in the number of records.
    """
    key_strings = array(*(key.cast("string") for key in keys))
    record_keys = materialize(
        df.select(id_col, posexplode(key_strings).alias("kind", "key"))
        .dropna()
        .distinct()
    )
    key_groups = record_keys.groupBy("kind", "key").agg(
        F.min(id_col).alias("hub"), count("*").alias("n_holders")
    )
    edges = lookup_join(
        record_keys, key_groups.filter("n_holders > 1"), ["kind", "key"], "inner"
    )
    components = connected_components(edges.select(id_col, "hub")).withColumnRenamed(
        "node", id_col
    )
    return (
        df.select(id_col)
        .distinct()
        .join(components, id_col, "left")
        .withColumns(
            {
                "component": coalesce("component", id_col),
                "size": coalesce("size", lit(1)),
            }
        )
    )
