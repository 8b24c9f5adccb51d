"""Near-duplicate embedding detection using spherical k-means and blockwise cosine similarity within each cell.

Each vector is assigned to several of its nearest cells, so a similar pair is missed only if it shares no cell. Edges
are verified in double precision. By the triangle inequality, vectors within half the threshold angle of a centroid
form a clique. Its edges are counted without pairwise comparison, so a large group of duplicates takes linear time.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    lit,
    mode,
    monotonically_increasing_id,
    size,
    struct,
    when,
    zeroifnull,
)

from lakekit.functions.columns import column, finite_or_null, union_by_name
from lakekit.llm.carried import PassthroughColumns
from lakekit.llm.links import (
    CHUNK_SIZE,
    NO_CLIQUE,
    find_component_roots,
    tiled_self_join,
    with_component_ids,
    with_component_labels,
)
from lakekit.llm.texts import uniform
from lakekit.operators.joins import lookup_join
from lakekit.scratch import materialize, short_lived
from lakekit.session import using_settings

# Size limit for the broadcast centroids. Once it is reached, cells grow larger and are compared in more tiles.
CENTROID_BYTES = 32 * 2**20
_DOT_PRODUCTS_PER_BATCH = 2**22
# Centroid sums use fixed-point arithmetic so that the result does not depend on summation order.
_FIXED_POINT_SCALE = 2**24
# Without this, Spark keeps a finished query's shuffle files until the next garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row so its squared norm cannot overflow or underflow. Using a power of two avoids rounding."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale_vectors(vectors)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 0.5)


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Convert vectors to float64 rows, truncated or zero-padded to `dim`. Null vectors become all zeros."""
    vectors = pc.list_slice(vectors, 0, dim)
    matrix = np.zeros((len(vectors), dim))
    matrix[
        np.arange(dim) < vectors.value_lengths().fill_null(0).to_numpy()[:, None]
    ] = vectors.flatten().to_numpy()
    return matrix


def _blocks(n_rows: int, n_columns: int) -> Iterator[slice]:
    block_size = max(1, _DOT_PRODUCTS_PER_BATCH // n_columns)
    return (
        slice(start, min(start + block_size, n_rows))
        for start in range(0, n_rows, block_size)
    )


def _nearest_centroids(
    unit_vectors: np.ndarray, centroids: np.ndarray, n: int
) -> np.ndarray:
    """Return the indices of each vector's `n` nearest centroids, nearest first."""
    cells = np.empty((len(unit_vectors), n), np.int32)
    for block in _blocks(len(unit_vectors), len(centroids)):
        similarities = unit_vectors[block] @ centroids.T
        for rank in range(n):
            cells[block, rank] = similarities.argmax(axis=1)
            similarities[np.arange(len(similarities)), cells[block, rank]] = -np.inf
    return cells


def _deduplicate_centroids(centroids: np.ndarray, threshold: float) -> np.ndarray:
    """Drop near-duplicates of earlier centroids, which would split a large duplicate group across many cells."""
    is_duplicate = [
        np.tril(
            centroids[block] @ centroids[: block.stop].T >= threshold, block.start - 1
        ).any(axis=1)
        for block in _blocks(len(centroids), len(centroids))
    ]
    return centroids[~np.concatenate(is_duplicate)]


def _update_centroids(sample_df: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one k-means iteration and return each non-empty cell's mean direction. Tasks emit only partial sums."""
    broadcast_centroids = sample_df.sparkSession.sparkContext.broadcast(centroids)
    dim = centroids.shape[1]

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(broadcast_centroids.value.shape, np.int64)
        for batch in batches:
            unit_vectors = _l2_normalize(_to_matrix(batch["vector"], dim))
            np.add.at(
                totals,
                _nearest_centroids(unit_vectors, broadcast_centroids.value, 1)[:, 0],
                np.rint(unit_vectors * _FIXED_POINT_SCALE).astype(np.int64),
            )
        flat_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            [flat_indices, totals.ravel()[flat_indices]], ["place", "total"]
        )

    flat_indices, totals = (
        sample_df.mapInArrow(compute_partial_sums, "place long, total long")
        .groupBy("place")
        .sum("total")
        .toArrow()
    )
    broadcast_centroids.unpersist()
    cell_sums = np.zeros(centroids.shape)
    cell_sums.flat[flat_indices.to_numpy()] = totals.to_numpy()
    return (
        _l2_normalize(cell_sums[cell_sums.any(axis=1)])
        if cell_sums.any()
        else centroids
    )


def _find_new_edges(
    threshold: float, cell: int, members: pa.StructArray, n_left: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the endpoint indices of a tile's edges, excluding pairs that share a clique or a lower-numbered cell."""
    vectors = (
        members.field("vector")
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(members), -1)
    )
    vectors = _rescale_vectors(vectors)
    right_offset = n_left % len(members)
    norms = np.linalg.norm(vectors, axis=1)
    cliques = members.field("clique").to_numpy()
    is_edge = (
        vectors[:n_left]
        @ vectors[right_offset:].T
        / np.outer(norms[:n_left], norms[right_offset:])
        >= threshold
    )
    is_edge &= (cliques[:n_left, None] != cliques[right_offset:]) | (
        cliques[right_offset:] == NO_CLIQUE
    )
    left_indices, right_indices = np.nonzero(
        is_edge if right_offset else np.triu(is_edge, 1)
    )
    right_indices = right_indices + right_offset
    cells = members.field("cells").flatten().to_numpy().reshape(len(members), -1)
    for lower_cells in np.where(cells < cell, cells, -1).T:
        is_new = (lower_cells[left_indices, None] != cells[right_indices]).all(axis=1)
        left_indices = left_indices[is_new]
        right_indices = right_indices[is_new]
    return left_indices, right_indices


def _compare_tiles(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for bucket, left, right in zip(*batch.columns):
            members = pa.concat_arrays(
                [side.values for side in (left, right) if side.is_valid]
            )
            endpoints = _find_new_edges(
                threshold, bucket["cell"].as_py(), members, len(left)
            )
            n_links = np.bincount(np.concatenate(endpoints), minlength=len(members))
            vertices = members.field("vertex")
            output_arrays = [
                members.field("serial"),
                n_links,
                vertices,
                vertices.take(find_component_roots(len(members), *endpoints)),
            ]
            if n_links.any():
                yield pa.record_batch(
                    output_arrays, ["serial", "n_links", "vertex", "root"]
                ).filter(n_links > 0)


@dataclass(frozen=True)
class EmbeddingDedup:
    """Finds near-duplicate vectors whose cosine similarity is at least `threshold`.

    Each vector is assigned to `probes` cells; more probes improve recall at a higher cost. Centroids are fitted in
    `iterations` steps on about `sample_per_cell` vectors per cell. All vectors are then assigned and compared.
    Cells are processed in `waves` sequential passes, so executor disks hold `probes / waves` copies of the vectors
    at a time.
    """

    threshold: float = 0.9
    probes: int = 8
    waves: int = 4
    iterations: int = 3
    sample_per_cell: int = 40
    chunk_size: int = CHUNK_SIZE
    seed: int = 0

    def _centroids(self, valid_df: DataFrame) -> np.ndarray:
        n_vectors, dim = valid_df.agg(count("*"), mode(size("vector"), True)).first()
        if not n_vectors:
            return np.ones((1, 1))
        # Use enough cells for each to fit in a chunk, capped where assignment would cost more than comparison.
        target_cells = self.probes * min(
            1.5 * n_vectors / self.chunk_size, math.sqrt(n_vectors / 2)
        )
        n_cells = max(1, min(math.ceil(target_cells), CENTROID_BYTES // (8 * dim)))
        keyed_df = valid_df.select(
            (uniform(lit(self.seed), "id", "vector") * n_vectors).alias("lot"), "vector"
        )
        sample_df = materialize(
            keyed_df.filter(col("lot") < n_cells * self.sample_per_cell).distinct()
        )
        seed_vectors = (
            sample_df.filter(col("lot") < n_cells)
            .toArrow()
            .sort_by("lot")["vector"]
            .combine_chunks()
        )
        centroids = _l2_normalize(
            _to_matrix(seed_vectors[:n_cells], dim)
            if len(seed_vectors)
            else np.ones((1, dim))
        )
        for _ in range(self.iterations):
            centroids = _update_centroids(
                sample_df, _deduplicate_centroids(centroids, self.threshold)
            )
        return _deduplicate_centroids(centroids, self.threshold)

    def _placement(self, df: DataFrame) -> Column:
        """Assign each vector its `cells`, with the nearest as its `clique` if within half the threshold angle."""
        with short_lived(df.sparkSession):
            broadcast_centroids = df.sparkSession.sparkContext.broadcast(
                self._centroids(df.filter(col("vector").isNotNull()))
            )
        probes = self.probes
        clique_threshold = math.sqrt((1 + self.threshold) / 2) + 1e-9

        def assign_cells(vectors: pa.Array) -> pa.Array:
            centroids = broadcast_centroids.value
            unit_vectors = _l2_normalize(_to_matrix(vectors, centroids.shape[1]))
            cells = _nearest_centroids(
                unit_vectors, centroids, min(probes, len(centroids))
            )
            has_expected_dim = (
                vectors.value_lengths().fill_null(0).to_numpy() == centroids.shape[1]
            )
            in_clique = has_expected_dim & (
                np.einsum("ij,ij->i", unit_vectors, centroids[cells[:, 0]])
                >= clique_threshold
            )
            cell_lists = pa.FixedSizeListArray.from_arrays(
                cells.ravel(), cells.shape[1]
            ).cast(pa.list_(pa.int32()))
            cliques = np.where(in_clique, cells[:, 0], NO_CLIQUE)
            return pa.StructArray.from_arrays(
                [cell_lists, cliques], ["cells", "clique"]
            )

        return arrow_udf(assign_cells, "struct<cells: array<int>, clique: int>")(
            "vector"
        )

    def _compared(self, indexed_df: DataFrame, vector_col: str) -> DataFrame:
        """Return each row's edge count and local component root for every tile in which it has edges."""
        member = struct(
            "serial", "vertex", "clique", "cells", col(vector_col).alias("vector")
        ).alias("member")
        exploded_df = indexed_df.filter("width > 0").select(
            explode("cells").alias("cell"), "width", "clique", member
        )
        members_df = exploded_df.select(
            struct("cell", "width").alias("bucket"), "clique", "member"
        )
        tiles_df = tiled_self_join(members_df, self.chunk_size)
        wave_dfs = (
            tiles_df.filter(col("bucket.cell") % self.waves == wave)
            for wave in range(self.waves)
        )
        output_schema = "serial long, n_links long, vertex long, root long"
        with using_settings(indexed_df.sparkSession, _SHUFFLE_CLEANUP_CONF):
            return union_by_name(
                materialize(
                    wave_df.mapInArrow(
                        partial(_compare_tiles, self.threshold), output_schema
                    )
                )
                for wave_df in wave_dfs
            )

    def mark(
        self, df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding"
    ) -> DataFrame:
        """Add `n_links` (direct match count), `component_id` (smallest id in the connected component) and `kept`.

        `kept` is true for the row whose id equals its `component_id`. Vectors that are null, empty or all zeros, or
        contain a null or non-finite element, match nothing. Vectors of different lengths never match. Exact
        duplicate rows match each other. A row with a null id is matched as usual but is never kept. Added columns
        replace input columns with the same name.
        """
        vector = column(vector_col)
        is_valid = forall(vector, lambda x: finite_or_null(x).isNotNull()) & exists(
            vector, lambda x: x != 0
        )
        passthrough = PassthroughColumns(
            df, id=column(id_col), vector=when(is_valid, vector)
        )
        assigned_df = passthrough.rows.withColumn(
            "place", self._placement(passthrough.rows)
        )
        surrogate_key = monotonically_increasing_id().alias("serial")
        dim = size("vector").alias("width")
        indexed_df = materialize(
            assigned_df.select(*passthrough.names, "id", surrogate_key, dim, "place.*")
        )
        # Collapse each clique into a single graph vertex.
        has_no_clique = col("clique") == NO_CLIQUE
        indexed_df = indexed_df.withColumn(
            "vertex", when(has_no_clique, col("serial")).otherwise(-1 - col("clique"))
        )

        matches_df = self._compared(indexed_df, passthrough.name_of(vector_col))
        match_counts_df = matches_df.groupBy("serial").agg(
            F.sum("n_links").alias("n_compared")
        )
        clique_counts_df = materialize(
            indexed_df.filter(~has_no_clique)
            .groupBy("clique")
            .agg((count("*") - 1).alias("n_known"))
        )
        labelled_df = with_component_labels(
            indexed_df.select("serial", "id", "vertex", "clique"),
            matches_df.select("vertex", "root"),
        )
        components_df = lookup_join(
            with_component_ids(labelled_df), clique_counts_df, ["clique"]
        ).join(match_counts_df, "serial", "left")
        added_cols = {
            "n_links": zeroifnull("n_compared") + zeroifnull("n_known"),
            "component_id": col("component_id"),
            "kept": coalesce(col("id") == col("component_id"), lit(False)),
        }
        return passthrough.restored(
            indexed_df.select("serial", *passthrough.names).join(
                components_df, "serial"
            ),
            added_cols,
        )
