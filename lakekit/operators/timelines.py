"""Sessionization and lookback joins over each key's time-ordered events.

A window over all events of a key would send a hot key to a single task. To avoid this skew, events are
bucketed by time, and each window partition holds either one row per bucket or the events of one bucket.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    row_number,
    sequence,
    struct,
    when,
    zeroifnull,
)

from lakekit.functions.columns import quoted, union_by_name
from lakekit.functions.times import duration, interval_sql, time_bucket
from lakekit.operators.joins import HOT_KEY_ROW_THRESHOLD, HotKeys

BUCKETS_PER_SPAN = 168


def activity_spans(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    *aggs: Column,
    unique_by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate events into one span (`started_at`, `ended_at`, `n_events`) per key and time bucket.

    Events in the same bucket are less than `gap` apart. If `unique_by` is given, events are deduplicated by key,
    timestamp and those columns. Duplicates fall in the same bucket, so this needs no extra shuffle.
    """
    bucket = time_bucket(time_col, gap)
    if unique_by:
        # Unlike `distinct`, a window needs no hash table on top of the sort that the aggregation already requires.
        dedup_window = Window.partitionBy(*keys, "_slot", time_col, *unique_by).orderBy(
            time_col
        )
        bucketed = events.repartition(*keys, bucket).withColumn("_slot", bucket)
        bucketed = bucketed.withColumn(
            "_copy_no", row_number().over(dedup_window)
        ).filter("_copy_no = 1")
    else:
        bucketed = events.withColumn("_slot", bucket)
    bounds = [F.min(time_col).alias("started_at"), F.max(time_col).alias("ended_at")]
    return (
        bucketed.groupBy(*keys, "_slot")
        .agg(*bounds, count("*").alias("n_events"), *aggs)
        .drop("_slot")
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], gap: timedelta, *aggs: Column
) -> DataFrame:
    """Merge each key's spans that overlap or are at most `gap` apart into sessions, numbered by `session_no`."""
    window = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
    prev_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = coalesce(
        col("started_at") > prev_max_end + duration(gap), lit(True)
    )
    numbered = spans.withColumn("_opens", is_new_session).withColumn(
        "session_no", count_if("_opens").over(window)
    )
    bounds = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    ]
    return numbered.groupBy(*keys, "session_no").agg(
        *bounds, F.sum("n_events").alias("n_events"), *aggs
    )


def sessionize(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    payload_cols: Sequence[str],
    event_id: str | None = None,
) -> DataFrame:
    """Return one row per session, splitting each key's events wherever inactivity exceeds `gap`.

    `first_event` and `last_event` hold the timestamp and `payload_cols`, which also break timestamp ties.
    If given, `event_id` is the first tiebreaker, and rows equal in all of these columns are deduplicated.
    """
    tiebreakers = [event_id, *payload_cols] if event_id else payload_cols
    event = struct(time_col, *tiebreakers)
    # A key's spans never tie on time, so only the payload columns of their first and last events are shuffled again.
    first_values = {f"_first_{name}": F.min(event)[name] for name in payload_cols}
    last_values = {f"_last_{name}": F.max(event)[name] for name in payload_cols}
    boundary_aggs = (
        value.alias(name) for name, value in (first_values | last_values).items()
    )
    spans = activity_spans(
        events,
        keys,
        time_col,
        gap,
        *boundary_aggs,
        unique_by=tiebreakers if event_id else (),
    )
    first = struct(
        col("started_at").alias(time_col),
        *(col(f"_first_{name}").alias(name) for name in payload_cols),
    )
    last = struct(
        col("ended_at").alias(time_col),
        *(col(f"_last_{name}").alias(name) for name in payload_cols),
    )
    return merge_spans(
        spans,
        keys,
        gap,
        F.min(first).alias("first_event"),
        F.max(last).alias("last_event"),
    )


def _bucket_events(
    events: DataFrame,
    key: str,
    time_col: str,
    lookback: timedelta,
    get_bucket: Callable[[Column], Column],
) -> list[DataFrame]:
    """Assign events to time buckets, returning individual boundary events and pre-aggregated interior buckets.

    An event matches probes from its timestamp until `lookback` later. It is emitted individually to the buckets
    where that interval starts and ends. Probes in the buckets in between only need the count of such events
    and the latest one.
    """
    ts = col(time_col)
    event = struct(
        ts, *(name for name in events.columns if name not in (key, time_col))
    )
    bucket_ranges = events.dropna(subset=[key, time_col]).select(
        key,
        event.alias("_event"),
        get_bucket(ts).alias("first"),
        get_bucket(ts + duration(lookback)).alias("last"),
    )
    boundary_events = bucket_ranges.withColumn(
        "_slot", explode(array_distinct(array("first", "last")))
    )
    interior_summaries = (
        bucket_ranges.filter("last - first > 1")
        .groupBy(key, "first", "last")
        .agg(F.max("_event").alias("_event"), count("*").alias("_weight"))
        .withColumn("_slot", explode(sequence(col("first") + 1, col("last") - 1)))
        .groupBy(key, "_slot")
        .agg(F.max("_event").alias("_event"), F.sum("_weight").alias("_weight"))
    )
    return [
        boundary_events.select(key, "_slot", "_event", lit(1).alias("_weight")),
        interior_summaries,
    ]


def lookback_join(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    probe_time_col: str,
    event_time_col: str,
    lookback: timedelta,
    hot_key_threshold: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """For each probe row, summarize its key's events in the inclusive `lookback` window ending at its timestamp.

    Adds `n_events` and `last_event`, a struct of the event's timestamp and remaining columns, which break ties.

    Probes and events are unioned into one timeline per key rather than joined, and the count is the difference
    of two running counts. Keys with more than `hot_key_threshold` rows are split into independent time buckets.
    """
    is_valid = col(key).isNotNull() & col(probe_time_col).isNotNull()
    hot_keys = HotKeys.of(
        probes.filter(is_valid).select(key).union(events.select(key)),
        [key],
        hot_key_threshold,
    )
    bucket_width = max(lookback / BUCKETS_PER_SPAN, timedelta(seconds=1))

    def get_bucket(ts: Column) -> Column:
        return when(hot_keys.is_hot, time_bucket(ts, bucket_width)).otherwise(0)

    valid_probes = probes.filter(is_valid).withColumn(
        "_slot", get_bucket(col(probe_time_col))
    )
    timeline = union_by_name(
        [
            valid_probes,
            *_bucket_events(events, key, event_time_col, lookback, get_bucket),
        ]
    )

    def running_agg(agg_sql: str, lag: timedelta) -> Column:
        frame = f"RANGE BETWEEN UNBOUNDED PRECEDING AND {interval_sql(lag)} PRECEDING"
        return expr(
            f"{agg_sql} OVER (PARTITION BY {quoted(key)}, _slot ORDER BY _at {frame})"
        )

    no_lag = timedelta(0)
    expiry_lag = lookback + timedelta.resolution
    n_events = zeroifnull(running_agg("sum(_weight)", no_lag)) - zeroifnull(
        running_agg("sum(_weight)", expiry_lag)
    )
    enriched = (
        timeline.withColumn(
            "_at", coalesce(probe_time_col, col("_event")[event_time_col])
        )
        .withColumns(
            {"n_events": n_events, "_last": running_agg("max(_event)", no_lag)}
        )
        .filter("_event IS NULL")
        .select(
            *probes.columns,
            "n_events",
            when(col("n_events") > 0, col("_last")).alias("last_event"),
        )
    )
    return union_by_name(
        [enriched, probes.filter(~is_valid).withColumn("n_events", lit(0))]
    )
