"""Operators for parent-child hierarchies of any depth, including those with missing parents or cycles.

Both operators use pointer jumping: each iteration doubles the distance of every node's ancestor pointer, so
depth d takes about log2(d) iterations over one row per node. The transitive closure is never materialised.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    struct,
    when,
)

from lakekit.operators.joins import lookup_join
from lakekit.scratch import IterationCheckpointer


def _join_ancestor(df: DataFrame, ancestors: DataFrame, how: str = "left") -> DataFrame:
    """Join the row of the node referenced by `up` as the struct column `ancestor`."""
    return lookup_join(
        df,
        ancestors.select(col("node").alias("up"), struct("*").alias("ancestor")),
        ["up"],
        how,
    )


def find_roots(nodes: DataFrame, key_col: str, parent_col: str) -> DataFrame:
    """Return each node's `root`, its `depth` below that root and a `status`.

    The status is `rooted` if the root has no parent, `orphaned` if the root's parent is missing from `nodes`,
    and `loop`, with a null root and depth, if the ancestor path contains a cycle.
    """
    edges = nodes.select(col(key_col).alias("node"), col(parent_col).alias("up"))
    is_root = col("ancestor").isNull()
    checkpointer = IterationCheckpointer(nodes.sparkSession)
    paths = checkpointer.advance(
        _join_ancestor(edges, edges.select("node")).select(
            "node",
            coalesce("ancestor.node", "node").alias("up"),
            (~is_root).cast("long").alias("depth"),
            when(col("up").isNull(), "rooted")
            .when(is_root, "orphaned")
            .alias("status"),
        )
    )
    is_pending = col("status").isNull()
    prev_n_pending = 0
    # Depths below a root are contiguous, so if an iteration resolves no path, all pending paths lead to cycles.
    while (n_pending := paths.filter(is_pending).count()) not in (0, prev_n_pending):
        extended = _join_ancestor(paths.filter(is_pending), paths, "inner").select(
            "node",
            "ancestor.up",
            (col("depth") + col("ancestor.depth")).alias("depth"),
            "ancestor.status",
        )
        paths = checkpointer.advance(
            paths.filter(~is_pending).union(extended).hint("rebalance")
        )
        prev_n_pending = n_pending
    return paths.select(
        col("node").alias(key_col),
        coalesce("status", lit("loop")).alias("status"),
        when(~is_pending, col("up")).alias("root"),
        when(~is_pending, col("depth").cast("int")).alias("depth"),
    )


def _pointer_jumping_step(sums: DataFrame) -> DataFrame:
    """Extend each node's subtree sums and ancestor pointer from `r` levels to `2r` levels.

    `least` is the minimum node id in the `r` levels from a node upwards. `reached` is true if any pointer
    targets the node, and `settled` is true if the next `r` levels up have the same `least`.
    """
    by_ancestor = sums.dropna(subset="up").groupBy(col("up").alias("node"))
    descendant_sums = by_ancestor.agg(
        F.sum("size").alias("size_below"), F.sum("total").alias("total_below")
    )
    total = col("total") + coalesce("total_below", lit(0))
    return (
        _join_ancestor(sums, sums.select("node", "up", "least"))
        .join(descendant_sums, "node", "left")
        .select(
            "node",
            "own",
            "ancestor.up",
            (col("size") + coalesce("size_below", lit(0))).alias("size"),
            total.cast(sums.schema["total"].dataType).alias("total"),
            least("least", "ancestor.least").alias("least"),
            col("size_below").isNotNull().alias("reached"),
            col("least").eqNullSafe(col("ancestor.least")).alias("settled"),
        )
    )


def roll_up_hierarchy(
    nodes: DataFrame, key_col: str, parent_col: str, value_col: str
) -> DataFrame:
    """Return each node's value, plus the `group_size` and `group_total` of the node and all its descendants.

    Each member is counted once, so all nodes in a cycle share one group: the cycle and all its descendants.
    """
    sum_type = nodes.agg(F.sum(value_col)).schema[0].dataType
    checkpointer = IterationCheckpointer(nodes.sparkSession)
    sums = checkpointer.advance(
        nodes.select(
            col(key_col).alias("node"),
            col(value_col).alias("own"),
            col(parent_col).alias("up"),
            lit(1).cast("long").alias("size"),
            coalesce(value_col, lit(0)).cast(sum_type).alias("total"),
            col(key_col).alias("least"),
        )
    )
    prev_n_reached = 0
    while True:
        sums = checkpointer.advance(_pointer_jumping_step(sums))
        n_reached, n_unconverged = (
            sums.filter("reached").agg(count("*"), count_if(~col("settled"))).first()
        )
        # If doubling the distance reaches the same nodes, those nodes form cycles and all other sums are final.
        if n_reached in (0, prev_n_reached) and not n_unconverged:
            break
        prev_n_reached = n_reached

    cycle_nodes = sums.filter("reached")
    cycle_sums = (
        _join_ancestor(
            sums.select("own", "up").dropna(subset="up"),
            cycle_nodes.select("node", "least"),
            "inner",
        )
        .groupBy("ancestor.least")
        .agg(count("*").alias("size"), coalesce(F.sum("own"), lit(0)).alias("total"))
    )
    cycle_rollups = lookup_join(
        cycle_nodes.select("node", "own", "least"), cycle_sums, ["least"]
    ).drop("least")
    rollups = (
        sums.filter(~col("reached")).select(*cycle_rollups.columns).union(cycle_rollups)
    )
    return rollups.toDF(key_col, value_col, "group_size", "group_total")
