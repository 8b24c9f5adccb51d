"""Jobs that backfill the streaming tables from historical data.

Each job replays its inputs as streams in several batches, restarts the query from its checkpoint for every
batch, and returns the final table. For a live stream, call the functions in `lakekit.streaming` directly.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from lakekit.crm.journeys import SESSION_GAP
from lakekit.functions.money import total
from lakekit.functions.times import day_of, duration, month_of
from lakekit.jobs.models import (
    CONVERSION_TASK,
    TEST_LEADS_FILTER,
    LEAD_LABELS,
    setup_leads_lake,
    train_conversion_model,
)
from lakekit.jobs.uploads import PURCHASE_METADATA
from lakekit.jobs.workspace import (
    DATASET,
    DERIVED,
    RAW,
    create_crm_dataset,
    read_input,
    read_inputs,
)
from lakekit.lake.table import LOAD_COLUMN
from lakekit.streaming import activity, landing
from lakekit.streaming.replay import Replay, replay_feeds
from lakekit.streaming.writers import append_stream


def _interaction_feed(spark: SparkSession, data_dir: str, *unused: str) -> Replay:
    return Replay.in_order(
        read_input(spark, data_dir, "crm_interactions").drop(*unused), "received_at"
    )


def stream_upload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each upload exactly once as it arrives, and aggregate the loaded purchases by day."""
    crm = create_crm_dataset(spark)
    purchases = crm.table("purchases", RAW)
    quarantine = crm.table("purchases_quarantine", RAW)
    replay_feeds(
        lambda uploads: landing.ingest_uploads(
            uploads.filter("NOT dry_run"), purchases, quarantine, PURCHASE_METADATA
        ),
        Replay.in_order(read_input(spark, data_dir, "csv_uploads"), "uploaded_at"),
    )
    purchases_by_day = purchases.read().groupBy(day_of("purchased_at").alias("day"))
    return purchases_by_day.agg(
        count("*").alias("n_rows"),
        count_distinct("upload_id").alias("n_uploads"),
        total("amount").alias("total_amount"),
    )


def stream_land_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest interactions from an out-of-order stream, deduplicating across batches."""
    table = create_crm_dataset(spark).table("interactions", RAW)
    feed = Replay.shuffled(
        read_input(spark, data_dir, "crm_interactions"), ["_metadata.row_index"]
    )
    replay_feeds(
        lambda stream_df: landing.ingest_deduplicated(
            stream_df.withColumn("month", month_of("received_at")),
            table,
            "interaction_id",
            "month",
        ),
        feed,
    )
    return table.read().select(
        "interaction_id",
        "contact_id",
        "occurred_at",
        day_of("received_at").alias("received_on"),
        "activity",
        (
            col("received_at")
            > col("occurred_at") + duration(activity.LATENESS_TOLERANCE)
        ).alias("is_late"),
    )


def stream_latest_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest row for each contact from snapshots that arrive out of order."""
    table = create_crm_dataset(spark).table("latest_contacts", DERIVED)
    feed = Replay.shuffled(
        read_input(spark, data_dir, "contact_snapshots"), ["snapshot_date"]
    )
    replay_feeds(
        lambda snapshots: landing.upsert_latest(snapshots, table, "contact_id"), feed
    )
    output_columns = [
        "contact_id",
        "snapshot_date",
        "revision",
        "email",
        "segment",
        "opted_in",
        "first_listed",
    ]
    return table.read().select(*output_columns)


def stream_region_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the dashboard's revenue by day and region as purchases arrive in any order."""
    table = create_crm_dataset(spark).table("region_revenue", DERIVED)
    purchases, stores = read_inputs(
        spark, data_dir, "crm_purchases", "crm_stores"
    ).values()
    replay_feeds(
        lambda stream_df: landing.track_region_revenue(stream_df, stores, table),
        Replay.shuffled(purchases, ["purchase_id"]),
    )
    return table.read().drop("month")


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count interactions per hour and channel. Rows more than a day early or late go to `untimely_interactions`."""
    crm = create_crm_dataset(spark)
    counts = crm.table("hourly_activity", DERIVED)
    quarantine = crm.table("untimely_interactions", RAW)
    replay_feeds(
        lambda stream_df: activity.count_hourly(stream_df, counts, quarantine),
        _interaction_feed(spark, data_dir),
    )
    return counts.read().drop("month")


def stream_contact_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize interactions by contact and channel, merging two sessions when a late event bridges their gap."""
    table = create_crm_dataset(spark).table("channel_sessions", DERIVED)
    feed = _interaction_feed(spark, data_dir, "properties")
    replay_feeds(
        lambda stream_df: activity.track_sessions(stream_df, table, SESSION_GAP), feed
    )
    return table.read().drop("closed_in")


def stream_abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect carts with no purchase in the following hour, using the interaction and purchase streams."""
    crm = create_crm_dataset(spark)
    detector = activity.AbandonedCartDetector(
        crm.table("abandoned_carts", DERIVED), crm.table("waiting_carts", DERIVED)
    )
    purchases = read_input(spark, data_dir, "crm_purchases").select(
        "contact_id", "purchased_at"
    )
    replay_feeds(
        detector.start,
        _interaction_feed(spark, data_dir, "properties"),
        Replay.in_order(purchases, "purchased_at"),
    )
    detector.finish()
    return detector.abandoned.read().drop(LOAD_COLUMN)


def stream_score_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score new leads with the saved conversion model as they arrive."""
    models, leads = setup_leads_lake(spark, data_dir)
    train_conversion_model(models)
    model = models.load(CONVERSION_TASK.name)
    table = models.lake.table(DATASET, "lead_scores", DERIVED)
    replay_feeds(
        lambda new_leads: append_stream(
            model.score(new_leads).select("lead_id", "created_at", "score"), table
        ),
        Replay.in_order(
            leads.filter(TEST_LEADS_FILTER).drop(*LEAD_LABELS), "created_at"
        ),
    )
    return table.read().drop(LOAD_COLUMN)
