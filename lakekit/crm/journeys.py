"""Customer journey sessions, funnels and attribution. Rows with the same `interaction_id` are duplicates."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from lakekit.functions.columns import build_pruning_filter
from lakekit.functions.json_values import with_json_fields
from lakekit.functions.times import day_of
from lakekit.lake import Table
from lakekit.operators.joins import lookup_join
from lakekit.operators.sizing import ensure_parallelism
from lakekit.operators.timelines import lookback_join, sessionize

SESSION_GAP = timedelta(minutes=30)


def activity_timestamp(activity: str) -> Column:
    """Return `occurred_at` for rows with the given activity, and null otherwise."""
    return when(col("activity") == activity, col("occurred_at"))


def sessions(interactions: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return each contact's numbered sessions across all channels, with the first and last activity of each."""
    events = interactions.dropna(subset=["contact_id", "occurred_at"])
    return sessionize(
        events,
        ["contact_id"],
        "occurred_at",
        gap,
        ["activity"],
        event_id="interaction_id",
    ).select(
        "contact_id",
        "session_no",
        "started_at",
        "ended_at",
        col("n_events").alias("n_interactions"),
        col("first_event.activity").alias("first_activity"),
        col("last_event.activity").alias("last_activity"),
    )


def checkout_funnel(interactions: DataFrame) -> DataFrame:
    """Count the contacts per day who reached each funnel step (view, cart, checkout) in strict time order.

    A cart event counts if it follows the contact's first view of the day, and converts if it precedes their
    last checkout of the day. This avoids sorting each contact's events.
    """
    visit_keys = ["contact_id", "day"]
    events = interactions.dropna(subset=["contact_id", "occurred_at"]).withColumn(
        "day", day_of("occurred_at")
    )
    visits = (
        events.filter(col("activity").isin("view", "checkout"))
        .groupBy(*visit_keys)
        .agg(
            F.min(activity_timestamp("view")).alias("first_view"),
            F.max(activity_timestamp("checkout")).alias("last_checkout"),
        )
        .dropna(subset="first_view")
    )
    carts = (
        events.filter(col("activity") == "cart")
        .select(*visit_keys, "occurred_at")
        .distinct()
    )
    daily_conversions = (
        lookup_join(carts, visits, visit_keys, "inner")
        .filter(col("occurred_at") > col("first_view"))
        .groupBy(*visit_keys)
        .agg(bool_or(col("occurred_at") < col("last_checkout")).alias("checked_out"))
        .groupBy("day")
        .agg(
            count("*").alias("n_carted"), count_if("checked_out").alias("n_checked_out")
        )
    )
    return (
        visits.groupBy("day")
        .agg(count("*").alias("n_viewed"))
        .join(daily_conversions, "day", "left")
        .fillna(0)
    )


def last_click_attribution(
    purchases: DataFrame, interactions: DataFrame, lookback: timedelta
) -> DataFrame:
    """Return the buyer's campaign click count and latest click in the `lookback` window before each purchase."""
    is_click = (col("activity") == "click") & col("campaign_code").isNotNull()
    clicks = interactions.filter(is_click).select(
        "contact_id", "occurred_at", "interaction_id", "campaign_code"
    )
    conversions = purchases.select(
        "purchase_id", "contact_id", "purchased_at", "amount"
    )
    return lookback_join(
        conversions,
        clicks.distinct(),
        "contact_id",
        "purchased_at",
        "occurred_at",
        lookback,
    ).select(
        "purchase_id",
        "amount",
        col("n_events").alias("n_clicks"),
        "last_event.interaction_id",
        "last_event.campaign_code",
    )


def parse_properties(interactions: DataFrame) -> DataFrame:
    """Parse page, device OS and load time from the JSON. Return one row per interaction with a `json_status`."""
    fields = {
        "page": ("page", "string"),
        "device_os": ("device.os", "string"),
        "load_ms": ("load_ms", "bigint"),
    }
    parsed = with_json_fields(ensure_parallelism(interactions), "properties", fields)
    return parsed.select("interaction_id", "json_status", *fields).distinct()


def refresh_daily_activity(
    summary_table: Table, interactions: DataFrame, is_new: Column, run_no: int
) -> Table:
    """Recompute the day partitions that have rows matching `is_new`, using all `interactions` for those days.

    The summary counts interactions and contacts per day and channel. Other partitions are not rewritten.
    """
    events = interactions.dropna(subset="occurred_at").withColumn(
        "day", day_of("occurred_at")
    )
    # Redundant with the day filter, but only this lower bound lets the scan skip old row groups.
    is_recent = (
        col("occurred_at")
        >= events.filter(is_new).agg(F.min("day").cast("timestamp_ntz")).scalar()
    )
    counts = (
        events.filter(is_recent & build_pruning_filter(events.filter(is_new), ["day"]))
        .select("interaction_id", "day", "channel", "contact_id")
        .distinct()
        .groupBy("day", "channel")
        .agg(
            count("*").alias("n_interactions"),
            count_distinct("contact_id").alias("n_contacts"),
        )
        .withColumn("written_by_run", lit(run_no))
    )
    # Daily summaries are tiny, so rebalancing by size would leave a single task writing every partition.
    repartitioned = counts.repartition(
        interactions.sparkSession.sparkContext.defaultParallelism, "day"
    )
    return summary_table.write_partitions(
        repartitioned, {"partition_by": ["day"]}, rebalance=False
    )
