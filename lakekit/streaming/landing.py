"""Ingest out-of-order feeds: uploads, redelivered events, extracts and purchases. Late data is never dropped."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, least, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from lakekit.functions.columns import column, build_pruning_filter
from lakekit.functions.money import sum_or_zero
from lakekit.functions.times import day_of, month_of
from lakekit.lake import Table
from lakekit.lake.details import Metadata
from lakekit.lake.table import LOAD_COLUMN
from lakekit.operators.joins import lookup_join
from lakekit.operators.maintenance import KEY_RANGE_BYTES, RangePartitionedTable
from lakekit.operators.sizing import can_broadcast
from lakekit.sources.uploads import load_with_quarantine
from lakekit.streaming.writers import BATCH_MARKER_KEY, fold_stream, for_each_batch


def ingest_uploads(
    uploads_df: DataFrame,
    target: Table,
    quarantine: Table,
    metadata: Metadata,
    every: str | None = None,
) -> StreamingQuery:
    """Append the valid records of incoming uploads to `target`, and the rest to `quarantine`."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_with_quarantine(batch_df, target, quarantine, metadata, batch_id)

    return for_each_batch(uploads_df, target, process_batch, every)


def ingest_deduplicated(
    events_df: DataFrame,
    table: Table,
    key: str,
    partition_col: str,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest one row per `key` from a feed that may redeliver an event at any later time.

    No watermark can bound these duplicates, so keys are checked against the table instead of the state store.
    Duplicates share a `partition_col` value, so each batch reads keys only from the partitions it touches and the
    row groups within its key range. If the batch's keys can be broadcast, the stored keys are not shuffled.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = batch_df.dropDuplicates([key])
        if table.exists():
            existing_df = table.read().filter(
                build_pruning_filter(batch_df, [partition_col], key)
                & (col(LOAD_COLUMN) < batch_id)
            )
            batch_keys_df = batch_df.select(column(key))
            existing_keys_df = existing_df.select(column(key))
            if can_broadcast(batch_keys_df):
                existing_keys_df = existing_keys_df.join(
                    broadcast(batch_keys_df), key, "left_semi"
                )
            new_df = new_df.join(existing_keys_df, key, "left_anti")
        table.write_load(
            new_df.select(*batch_df.columns),
            batch_id,
            {"partition_by": [partition_col]},
        )

    return for_each_batch(events_df, table, process_batch, every, reads_all=True)


def upsert_latest(
    extracts_df: DataFrame,
    table: Table,
    key: str,
    order_by: Sequence[str] = ("snapshot_date", "revision"),
    every: str | None = None,
    range_bytes: int = KEY_RANGE_BYTES,
) -> StreamingQuery:
    """Upsert each key's latest row by `order_by`, with its earliest date in `first_listed`. Null-date rows are ignored.

    The table is a `RangePartitionedTable` on the integer `key`, so a batch rewrites only the ranges it touches.
    """
    date_col = order_by[0]
    values = struct(*(name for name in extracts_df.columns if name != key))

    def merge_latest(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        return (
            existing_df.unionByName(incoming_df)
            .groupBy(key)
            .agg(
                max_by(values, struct(*order_by)).alias("_row"),
                F.min("first_listed").alias("first_listed"),
            )
            .select(key, "_row.*", "first_listed")
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = batch_df.withColumn("first_listed", col(date_col))
        RangePartitionedTable(table, key, range_bytes).merge(
            incoming_df, merge_latest, {BATCH_MARKER_KEY: batch_id}
        )

    return for_each_batch(
        extracts_df.dropna(subset=date_col), table, process_batch, every
    )


def track_region_revenue(
    purchases_df: DataFrame,
    stores_df: DataFrame,
    table: Table,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain purchase counts, revenue and refunds per day and region, rewriting only the months a batch touches."""
    keys = ["month", "day", "region_name"]

    def aggregate_by_store(batch_df: DataFrame) -> DataFrame:
        totals_df = batch_df.groupBy(
            day_of("purchased_at").alias("day"), "store_code"
        ).agg(
            count("*").alias("n_purchases"),
            sum_or_zero("amount").alias("revenue"),
            sum_or_zero(least("amount", lit(0))).alias("refunds"),
        )
        enriched_df = lookup_join(
            totals_df, stores_df.select("store_code", "region_name"), ["store_code"]
        )
        return enriched_df.withColumn("month", month_of("day")).drop("store_code")

    def merge_totals(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        amounts = (sum_or_zero(name).alias(name) for name in ("revenue", "refunds"))
        return (
            existing_df.unionByName(incoming_df)
            .groupBy(*keys)
            .agg(F.sum("n_purchases").alias("n_purchases"), *amounts)
        )

    projected_df = purchases_df.select("purchased_at", "store_code", "amount")
    return fold_stream(
        projected_df,
        table,
        keys,
        merge_totals,
        aggregate_by_store,
        {"partition_by": ["month"]},
        every,
    )
