"""Size-balanced sharding with sampled split points, using only native Spark operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import greatest, lit, octet_length, xxhash64

from lakekit.functions.columns import as_column
from lakekit.llm.ranges import OrderedRows, lookup_by_range
from lakekit.llm.texts import whole_text
from lakekit.scratch import short_lived

RECORD_OVERHEAD_BYTES = 16


def record_size(text: Column | str = "text") -> Column:
    """Return a document's size in a shard, in bytes: its UTF-8 text plus its ID and length fields."""
    return octet_length(whole_text(text)).cast("long") + RECORD_OVERHEAD_BYTES


def text_key(text: Column | str = "text") -> Column:
    """Return a hash key that orders documents pseudo-randomly and keeps identical texts adjacent."""
    return xxhash64(whole_text(text))


def assign_shards(
    df: DataFrame,
    n_shards: int,
    size: Column | str,
    key: Column | str,
    row_id: Column | str = "doc_id",
) -> DataFrame:
    """Add a zero-based `shard` and a contiguous, zero-based `slot` within it. Output is sorted by both.

    Shards are consecutive ranges of the integer key (`key`, `row_id`). Boundaries are quantiles of key samples
    weighted by `size`, and a range that would overflow its shard is subdivided until one row remains. Each shard's
    size thus differs from the mean by at most the largest row's size, and is independent of sampling and input layout.
    Rows with the same key stay together unless their total size exceeds that row's; a hot key spans several shards.

    Null keys and IDs sort last, sizes that are null or below 1 count as 1, and duplicate rows each get a slot.
    With few rows, or a row larger than a shard, some shards stay empty. Existing `shard` and `slot` columns are
    overwritten. The input is materialized once, so pass only the columns you need. Several hundred keys are collected
    to the driver per shard, which scales to a few thousand shards; a large shard is spread across many tasks.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    ordered = OrderedRows(
        df, as_column(key), as_column(row_id), greatest(as_column(size), lit(1))
    )
    ranges = ordered.ranges(n_shards)
    total_weight = sum(r.weight for r in ranges)
    # Assign each range to the shard that contains its midpoint.
    shards = [
        (2 * r.weight_before + r.weight) * n_shards // (2 * total_weight)
        for r in ranges
    ]
    start_by_shard: dict[int, int] = {}
    shard_starts = [
        start_by_shard.setdefault(shard, r.rows_before)
        for shard, r in zip(shards, ranges)
    ]

    def derive_shard_columns(rows_before: Column, _: Column) -> dict[str, Column]:
        return {
            "shard": lookup_by_range(shards).cast("int"),
            "slot": rows_before - lookup_by_range(shard_starts),
        }

    return ordered.placed(ranges, derive_shard_columns)


def write_shards(
    documents: DataFrame,
    path: str,
    n_shards: int,
    text: str = "text",
    row_id: str = "doc_id",
) -> None:
    """Write documents, with their `slot`, as Parquet under `<path>/shard=<n>`. The path must not already exist."""
    with short_lived(documents.sparkSession):
        sharded_df = assign_shards(
            documents, n_shards, record_size(text), text_key(text), row_id
        )
        sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(path)
