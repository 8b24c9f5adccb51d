"""Near-duplicate detection using SimHash with pigeonhole blocking.

Fingerprints are split into more blocks than the maximum Hamming distance, so near-duplicates match on some blocks.
Joining on every such block combination finds all near-duplicate pairs (Manku, Jain and Das Sarma, "Detecting
near-duplicates for web crawling", 2007). Identical fingerprints are deduplicated before the join.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, struct, xxhash64

from lakekit.functions.columns import column
from lakekit.llm.carried import PassthroughColumns
from lakekit.llm.links import (
    CHUNK_SIZE,
    NO_CLIQUE,
    find_component_roots,
    tiled_self_join,
    with_component_ids,
    with_component_labels,
)
from lakekit.llm.texts import apply_row_udf, whole_text
from lakekit.operators.joins import lookup_join
from lakekit.scratch import materialize
from lakekit.session import get_shuffle_partitions

HASH_SEED = 42
_SHINGLES_PER_BATCH = 2**15


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash. Each bit is set if it is set in over half of the shingles' XXH64 hashes.

    A-Z are lowercased and words are split on ASCII whitespace. A text with fewer than `shingle_words` words forms
    a single shingle; a text with no words hashes to 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges connecting each tile's fingerprints that are within Hamming distance `max_distance`."""
    for batch in batches:
        edges = [np.empty((2, 0), np.int64)]
        for left_chunk, right_chunk in zip(batch["ones"], batch["others"]):
            left = left_chunk.values.to_numpy()
            members = (
                np.concatenate([left, right_chunk.values.to_numpy()])
                if right_chunk.is_valid
                else left
            )
            right_offset = len(left) if right_chunk.is_valid else 0
            distances = np.bitwise_count(
                (left[:, None] ^ members[right_offset:]).view(np.uint64)
            )
            rows, columns = np.nonzero((distances <= max_distance) & (distances > 0))
            if len(rows):
                roots = members[
                    find_component_roots(len(members), rows, columns + right_offset)
                ]
                edges.append(np.stack([members, roots])[:, members != roots])
        yield pa.record_batch(
            list(np.ascontiguousarray(np.hstack(edges))), ["one", "other"]
        )


@dataclass(frozen=True)
class SimHashDedup:
    """Clusters documents whose fingerprints differ in at most `max_distance` bits.

    `shared_blocks` is the number of blocks in a join key and affects only performance. The default gives 20 keys of
    32 bits, whose buckets stay small for billions of documents, whereas single blocks would give 4 keys of 16 bits.
    """

    shingle_words: int = 3
    max_distance: int = 3
    shared_blocks: int = 3
    chunk_size: int = CHUNK_SIZE

    def _key_masks(self) -> list[int]:
        n_blocks = self.max_distance + self.shared_blocks
        blocks = [
            (1 << high) - (1 << low)
            for low, high in pairwise(64 * i // n_blocks for i in range(n_blocks + 1))
        ]
        masks = [
            sum(combination) for combination in combinations(blocks, self.shared_blocks)
        ]
        return np.array(masks, np.uint64).view(np.int64).tolist()

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return edges over a fingerprint column with the same connected components as all near-duplicate pairs."""

        def build_bucket_key(mask_index: int, mask: int) -> Column:
            # Hash collisions are harmless: they only merge two buckets, and every edge is verified.
            return xxhash64(lit(mask_index), col("member").bitwiseAND(lit(mask)))

        keys = array(
            *(
                build_bucket_key(mask_index, mask)
                for mask_index, mask in enumerate(self._key_masks())
            )
        )
        distinct_df = materialize(fingerprints.toDF("member").distinct())
        # Fingerprints are small on disk but explode into many keys, so file splits would give too little parallelism.
        repartitioned_df = distinct_df.repartition(
            get_shuffle_partitions(fingerprints.sparkSession), "member"
        )
        members = repartitioned_df.select(
            "member", explode(keys).alias("bucket"), lit(NO_CLIQUE).alias("clique")
        )
        tiles = tiled_self_join(members, self.chunk_size)
        return tiles.mapInArrow(
            partial(_verify_candidates, self.max_distance), "one long, other long"
        )

    def _labelled(self, documents: DataFrame, row_id: str, text: str) -> DataFrame:
        content = whole_text(column(text))
        fingerprint = apply_row_udf(
            partial(simhash, shingle_words=self.shingle_words),
            "long",
            content.cast("binary"),
        )
        hashed_df = documents.select(column(row_id), xxhash64(content), fingerprint)
        vertices = materialize(hashed_df.toDF("id", "digest", "vertex"))
        return with_component_labels(vertices, self.links(vertices.select("vertex")))

    def groups(
        self, documents: DataFrame, row_id: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return each document's ID, `fingerprint` and `component_id`, the minimum ID in its connected component.

        Null, empty and blank texts have fingerprint 0 and are matched normally. Duplicate rows are preserved. Rows
        with null IDs still connect other rows; a component with only null IDs has a null `component_id`. Other
        columns are dropped, so texts are read once and never shuffled.
        """
        components = with_component_ids(self._labelled(documents, row_id, text))
        return components.select(
            col("id").alias(row_id), col("vertex").alias("fingerprint"), "component_id"
        )

    def drop_copies(
        self, documents: DataFrame, row_id: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Deduplicate to exactly one row per component, keeping all columns of the lowest-ID row (nulls last)."""
        identities = (
            self._labelled(documents, row_id, text)
            .groupBy("label", "id", "digest")
            .count()
        )
        min_identity = F.min(
            struct(
                col("id").isNull(), struct("id", "digest").alias("identity"), "count"
            )
        )
        first_per_component = identities.groupBy("label").agg(
            min_identity.alias("first")
        )
        canonical_keys = materialize(
            first_per_component.select("first.identity", "first.count")
        )

        identity = struct(
            column(row_id).alias("id"),
            xxhash64(whole_text(column(text))).alias("digest"),
        )
        passthrough = PassthroughColumns(documents, identity=identity)
        deduplicated_df = lookup_join(
            passthrough.rows,
            canonical_keys.filter("count = 1"),
            ["identity"],
            "left_semi",
        )
        # Duplicate rows are reduced map-side before the shuffle. Most corpora have none and skip this extra scan.
        if not (duplicate_keys := canonical_keys.filter("count > 1")).isEmpty():
            duplicates_df = lookup_join(
                passthrough.rows, materialize(duplicate_keys), ["identity"], "left_semi"
            )
            deduplicated_df = deduplicated_df.union(
                duplicates_df.dropDuplicates(["identity"])
            )
        return passthrough.restored(deduplicated_df)
