"""Jobs that read, copy, export and maintain stored tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from lakekit.crm.journeys import refresh_daily_activity
from lakekit.functions.times import moment, month_of
from lakekit.jobs.workspace import (
    DATASET,
    DERIVED,
    RAW,
    input_path,
    create_crm_dataset,
    create_lake,
    read_input,
    register_inputs,
)
from lakekit.operators.maintenance import erase_keys
from lakekit.operators.snapshots import Extracts
from lakekit.scratch import new_scratch_path
from lakekit.session import run_concurrently
from lakekit.sinks.files import download_table, export_csv, read_csv_export
from lakekit.sources import creation
from lakekit.sources.parts import get_table

PURCHASE_COLUMNS = [
    "purchase_id",
    "contact_id",
    "store_code",
    "sku",
    "quantity",
    "amount",
    "purchased_at",
    "note",
]
CONTACT_TABLES = [
    "contact_snapshots",
    "crm_interactions",
    "crm_purchases",
    "support_tickets",
]


def read_whole_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all purchases with a zero-based row index in source file order."""
    crm = register_inputs(create_lake(spark), data_dir, "crm_purchases")
    order_columns = ["file_name", "row_in_file", "purchase_id"]
    indexed_df = get_table(
        crm.lake, DATASET, "crm_purchases", index="row_index", origin=order_columns
    )
    return indexed_df.select("row_index", *PURCHASE_COLUMNS)


def scan_table_filtered(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2024, 10, 15),
    end: date = date(2024, 12, 1),
) -> DataFrame:
    """Partition interactions by month, then read a date range's cart and checkout events with partition pruning."""
    crm = create_crm_dataset(spark)
    interactions = read_input(spark, data_dir, "crm_interactions").withColumn(
        "month", month_of("received_at")
    )
    crm.table("crm_interactions", RAW).write(interactions, {"partition_by": ["month"]})
    month = col("month")
    received_at = col("received_at")
    return (
        get_table(crm.lake, DATASET, "crm_interactions")
        .filter((month >= start.replace(day=1)) & (month < end))
        .filter(
            (received_at >= moment(start))
            & (received_at < moment(end))
            & col("activity").isin("cart", "checkout")
        )
        .select(
            "interaction_id",
            "contact_id",
            "occurred_at",
            "received_at",
            "channel",
            "activity",
        )
    )


def clone_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the contact snapshots by cloning the table into the `archive` space, then truncating the original."""
    lake = create_lake(spark)
    metadata = {
        "partition_by": ["snapshot_date"],
        "description": "Month-end extracts of all contacts",
    }
    original = lake.table(DATASET, "contact_snapshots", RAW)
    original.write(read_input(spark, data_dir, "contact_snapshots"), metadata)
    clone = creation.clone_table(
        original, lake.table(DATASET, "contact_snapshots", RAW, groups=["archive"])
    )
    original.write(original.read().limit(0)).purge()
    return clone.read().select(
        "contact_id",
        "snapshot_date",
        "revision",
        "full_name",
        "email",
        "credit_limit",
        "address.postcode",
        array_size("tags").alias("n_tags"),
    )


def download_table_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the purchases as numbered Parquet files, and return each row with its export file name."""
    lake = create_lake(spark)
    creation.register_table(
        lake, DATASET, "purchases", input_path(data_dir, "crm_purchases"), RAW
    )
    files = download_table(
        lake,
        DATASET,
        "purchases",
        target=f"{new_scratch_path(spark, 'download')}/{DATASET}",
    )
    return spark.read.parquet(*files).select(
        *PURCHASE_COLUMNS, col("_metadata.file_name").alias("export_file")
    )


def download_and_read_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download the purchases as numbered files, and read them back as one table with a row index in file order."""
    lake = register_inputs(create_lake(spark), data_dir, "crm_purchases").lake
    target = new_scratch_path(spark, "download")
    download_table(lake, DATASET, "crm_purchases", target=target)
    creation.register_table(lake, "downloads", "crm_purchases", target)
    return get_table(lake, "downloads", "crm_purchases", index="row_index").select(
        "row_index", *PURCHASE_COLUMNS
    )


def export_table_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the support tickets as CSV and read them back. A second export to the same path is a no-op."""
    tickets = read_input(spark, data_dir, "support_tickets")
    target = f"{new_scratch_path(spark, 'export')}/support_tickets"
    export_csv(tickets, target)
    export_csv(tickets.filter(col("closed_at").isNotNull()), target)
    return read_csv_export(spark, target, tickets.schema)


def refresh_late_days(
    spark: SparkSession, data_dir: str, first_run_until: date = date(2024, 12, 1)
) -> DataFrame:
    """Build the daily activity summary up to `first_run_until`, then rewrite only the days affected by later arrivals."""
    interactions = read_input(spark, data_dir, "crm_interactions")
    summary = create_crm_dataset(spark).table("daily_activity", DERIVED)
    is_initial_load = col("received_at") < moment(first_run_until)
    refresh_daily_activity(
        summary, interactions.filter(is_initial_load), is_initial_load, run_no=1
    )
    return refresh_daily_activity(
        summary, interactions, ~is_initial_load, run_no=2
    ).read()


def erase_removed_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete all rows for contacts that are no longer in the latest snapshot, and return a per-table audit report."""
    crm = create_crm_dataset(spark)
    tables = run_concurrently(
        spark,
        lambda name: crm.table(name, RAW).write(read_input(spark, data_dir, name)),
        CONTACT_TABLES,
    )
    removed_keys = Extracts(
        crm.table("contact_snapshots", RAW).read(), "contact_id"
    ).vanished_keys()
    report = erase_keys(tables, removed_keys, crm.table("erased_contacts", "audit"))
    return report.withColumnRenamed("keys_after", "contacts_after")
