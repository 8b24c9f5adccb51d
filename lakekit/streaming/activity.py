"""Streaming views of the interaction feed, which arrives in `received_at` order and may contain duplicates.

A row is on time if its `occurred_at` is within `tolerance` of its `received_at`, in either direction. No future
on-time row can therefore have occurred more than `tolerance` before the feed's high watermark, so older state
can be finalized.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from lakekit.functions.columns import union_by_name
from lakekit.functions.times import (
    to_event_timestamp,
    duration,
    hour_of,
    moment,
    month_of,
    time_bucket,
)
from lakekit.lake import Table
from lakekit.operators.joins import lookup_join
from lakekit.operators.timelines import activity_spans, merge_spans
from lakekit.scratch import cached
from lakekit.streaming.writers import (
    BATCH_MARKER_KEY,
    append_stream,
    for_each_batch,
    upsert_stream,
)

LATENESS_TOLERANCE = timedelta(hours=24)
OPEN_SENTINEL = -1

_INITIAL_WATERMARK = "0002-01-01"


def is_on_time(tolerance: timedelta = LATENESS_TOLERANCE) -> Column:
    return coalesce(
        F.abs(col("received_at") - col("occurred_at")) <= duration(tolerance),
        lit(False),
    )


def _deduplicate_locally(df: DataFrame) -> DataFrame:
    """Deduplicate within each Arrow batch. Streaming `dropDuplicates` would send all of a row's duplicates to one task."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)


def _deduplicate_interactions(interactions_df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by `interaction_id`. Duplicates share a `received_at`, so state expires once the watermark passes it."""
    return (
        _deduplicate_locally(
            interactions_df.select("interaction_id", "received_at", *columns)
        )
        .withColumn("_clock", to_event_timestamp("received_at"))
        .withWatermark("_clock", "1 hour")
        .dropDuplicates(["interaction_id", "_clock"])
        .drop("_clock")
    )


def _get_high_watermark(table: Table, marker_key: str, batch_max: str | None) -> str:
    """Return the latest timestamp seen in this or any earlier batch, as a string."""
    return max(
        table.mark(marker_key, _INITIAL_WATERMARK), batch_max or _INITIAL_WATERMARK
    )


def count_hourly(
    interactions_df: DataFrame,
    counts: Table,
    quarantine: Table,
    tolerance: timedelta = LATENESS_TOLERANCE,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Upsert hourly interaction and checkout counts per channel into `counts`; rows not on time go to `quarantine`.

    One on-time row may be `tolerance` ahead and the next equally far behind, and truncating to the hour adds
    up to one more hour. The watermark delay is the sum of all three, so on-time rows are never dropped.
    """
    watermark_delay = 2 * tolerance + timedelta(hours=1)
    on_time_df = interactions_df.filter(is_on_time(tolerance))
    hourly_df = (
        _deduplicate_locally(
            on_time_df.select(
                "interaction_id",
                hour_of("occurred_at").alias("hour_start"),
                "channel",
                "activity",
            )
        )
        .withColumn("_clock", to_event_timestamp("hour_start"))
        .withWatermark("_clock", f"{int(watermark_delay.total_seconds())} seconds")
        .dropDuplicates(["interaction_id", "_clock"])
        .groupBy("_clock", "hour_start", "channel")
        .agg(
            count("*").alias("n_interactions"),
            count_if(col("activity") == "checkout").alias("n_checkouts"),
        )
        .withColumn("month", month_of("hour_start"))
        .drop("_clock")
    )
    return [
        upsert_stream(
            hourly_df,
            counts,
            ["month", "hour_start", "channel"],
            {"partition_by": ["month"]},
            every,
        ),
        append_stream(
            interactions_df.filter(~is_on_time(tolerance)), quarantine, every=every
        ),
    ]


def track_sessions(
    interactions_df: DataFrame,
    sessions: Table,
    gap: timedelta,
    tolerance: timedelta = LATENESS_TOLERANCE,
    every: str | None = None,
) -> StreamingQuery:
    """Sessionize interactions by contact and channel into a table that includes open sessions.

    Spark's `session_window` emits a session only after it closes. Here, sessions that a late row could still
    extend or merge are stored in partition `closed_in=-1`, which each batch merges with its rows and overwrites.
    Closed sessions are partitioned by the ID of the batch that closed them and are never read again.
    """
    keys = ["contact_id", "channel"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        watermark = _get_high_watermark(
            sessions,
            "reached",
            batch_df.agg(F.max("received_at").cast("string")).first()[0],
        )
        spans_df = activity_spans(batch_df, keys, "occurred_at", gap)
        if sessions.exists():
            open_sessions_df = (
                sessions.read()
                .filter(col("closed_in") == OPEN_SENTINEL)
                .drop("closed_in")
            )
            spans_df = spans_df.unionByName(
                open_sessions_df.withColumnRenamed("n_interactions", "n_events")
            )
        is_closed = col("ended_at") < moment(watermark) - duration(tolerance + gap)
        merged_df = merge_spans(spans_df, keys, gap).select(
            *keys,
            "started_at",
            "ended_at",
            col("n_events").alias("n_interactions"),
            when(is_closed, batch_id)
            .otherwise(OPEN_SENTINEL)
            .cast("long")
            .alias("closed_in"),
        )
        sessions.write_partitions(
            merged_df,
            {"partition_by": ["closed_in"]},
            clear=[f"closed_in={OPEN_SENTINEL}"],
            marks={BATCH_MARKER_KEY: batch_id, "reached": watermark},
            rebalance=False,
        )

    eligible_df = interactions_df.filter(
        is_on_time(tolerance) & col("contact_id").isNotNull()
    )
    return for_each_batch(
        _deduplicate_interactions(eligible_df, *keys, "occurred_at"),
        sessions,
        process_batch,
        every,
    )


@dataclass(frozen=True)
class AbandonedCartDetector:
    """Detects carts whose contact makes no purchase within `patience`, using the interaction and purchase feeds.

    A stream-stream join would pair every cart of a high-volume contact with every purchase, and could not
    finalize the last carts when the feeds end. Instead, the `waiting` state table holds pending carts and each
    contact's first and last purchase per time bucket of length `patience`. A cart converts if and only if the last
    purchase in its bucket is at or after it, or the first purchase in the next bucket is within `patience` of it.
    """

    abandoned: Table
    waiting: Table
    patience: timedelta = timedelta(hours=1)
    tolerance: timedelta = LATENESS_TOLERANCE

    def start(
        self,
        interactions_df: DataFrame,
        purchases_df: DataFrame,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start the query. Purchases must arrive in `purchased_at` order. Either feed may run ahead of the other."""
        is_cart = (
            (col("activity") == "cart")
            & col("contact_id").isNotNull()
            & is_on_time(self.tolerance)
        )
        carts_df = _deduplicate_interactions(
            interactions_df.filter(is_cart), "contact_id", "occurred_at", "channel"
        )
        events_df = union_by_name(
            [carts_df, purchases_df.select("contact_id", "purchased_at").dropna()]
        )
        return for_each_batch(events_df, self.waiting, self._apply, every)

    def finish(self) -> None:
        """Mark all pending carts as abandoned. Call this only after both feeds have ended permanently."""
        self.abandoned.write_load(
            self._carts(self.waiting.read()), self.waiting.mark(BATCH_MARKER_KEY) + 1
        )

    @staticmethod
    def _carts(df: DataFrame) -> DataFrame:
        return df.dropna(subset="interaction_id").select(
            "interaction_id", "contact_id", "occurred_at", "channel"
        )

    def _purchase_slots(self, df: DataFrame) -> DataFrame:
        return (
            df.dropna(subset="purchased_at")
            .groupBy(
                "contact_id", time_bucket("purchased_at", self.patience).alias("slot")
            )
            .agg(
                F.min("purchased_at").alias("first_at"),
                F.max("purchased_at").alias("last_at"),
            )
        )

    def _unanswered(self, carts_df: DataFrame, buckets_df: DataFrame) -> DataFrame:
        join_keys = ["contact_id", "slot"]
        cart_time = col("occurred_at")
        is_converted = (col("last_at") >= cart_time) | (
            col("first_at") <= cart_time + duration(self.patience)
        )
        next_buckets_df = buckets_df.select(
            "contact_id", (col("slot") - 1).alias("slot"), "first_at"
        )
        purchase_bounds = union_by_name(
            [buckets_df.drop("first_at"), next_buckets_df]
        ).groupBy(*join_keys)
        purchase_bounds = purchase_bounds.agg(
            F.max("last_at").alias("last_at"), F.min("first_at").alias("first_at")
        )
        joined_df = lookup_join(
            carts_df.withColumn("slot", time_bucket(cart_time, self.patience)),
            purchase_bounds,
            join_keys,
        )
        return joined_df.filter(~is_converted.eqNullSafe(True)).select(
            *carts_df.columns
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        time_cols = ["received_at", "purchased_at"]
        max_times = batch_df.agg(
            *(F.max(time_col).cast("string") for time_col in time_cols)
        ).first()
        watermarks = {
            time_col: _get_high_watermark(self.waiting, time_col, value)
            for time_col, value in zip(time_cols, max_times)
        }
        events_df = (
            union_by_name([batch_df, self.waiting.read()])
            if self.waiting.exists()
            else batch_df
        )
        is_expired = col("occurred_at") + duration(self.patience) < moment(
            watermarks["purchased_at"]
        )
        may_match_future_cart = col("purchased_at") >= moment(
            watermarks["received_at"]
        ) - duration(self.tolerance)
        boundary_times = explode(array_distinct(array("first_at", "last_at"))).alias(
            "purchased_at"
        )
        retained_purchases_df = self._purchase_slots(
            events_df.filter(may_match_future_cart)
        ).select("contact_id", boundary_times)
        with cached(
            self._unanswered(self._carts(events_df), self._purchase_slots(events_df))
        ) as unconverted_df:
            # Write the state last so that a failure between the writes retries the batch against the same state.
            self.abandoned.write_load(unconverted_df.filter(is_expired), batch_id)
            state_df = union_by_name(
                [unconverted_df.filter(~is_expired), retained_purchases_df]
            )
            self.waiting.write(
                state_df, marks={BATCH_MARKER_KEY: batch_id, **watermarks}
            )
