"""Jobs on `contact_snapshots`, which holds month-end snapshots of all contacts."""

from pyspark.sql import DataFrame, SparkSession

from lakekit.functions.text import normalize_email
from lakekit.jobs.workspace import (
    DATASET,
    DERIVED,
    write_derived_table,
    read_contact_extracts,
    create_crm_dataset,
    create_lake,
    read_input,
    register_inputs,
)
from lakekit.operators.ranking import stratified_sample
from lakekit.plans.sql import preview_table, run_sql
from lakekit.scratch import new_scratch_path

SNAPSHOT_KEY_COLUMNS = ["contact_id", "snapshot_date", "revision"]
ATTRIBUTE_COLUMNS = [
    "full_name",
    "email",
    "phone",
    "account_id",
    "segment",
    "opted_in",
    "credit_limit",
]


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the latest snapshot from the `contact_snapshots_latest` view."""
    crm = register_inputs(create_lake(spark), data_dir, "contact_snapshots")
    latest_df = run_sql(crm.lake, "SELECT * FROM contact_snapshots_latest", DATASET)
    return latest_df.select(*SNAPSHOT_KEY_COLUMNS, "updated_at", *ATTRIBUTE_COLUMNS)


def preview_latest_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview up to 500 rows of the latest snapshot, and save them as a single CSV file."""
    crm = register_inputs(create_lake(spark), data_dir, "contact_snapshots")
    preview_df = preview_table(
        crm.lake,
        DATASET,
        "contact_snapshots",
        folder=new_scratch_path(spark, "preview"),
    )
    return preview_df.select(
        *SNAPSHOT_KEY_COLUMNS, "full_name", "email", "segment", "credit_limit"
    )


def sample_latest_by_segment(
    spark: SparkSession, data_dir: str, per_segment: int = 100
) -> DataFrame:
    """Return a deterministic sample of the latest snapshot, stratified by segment, with sampling weights."""
    contacts = read_contact_extracts(spark, data_dir).newest(["segment"])
    sample = stratified_sample(contacts, "segment", "contact_id", per_segment)
    return sample.withColumnRenamed("stratum_size", "segment_size")


def latest_row_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row for each contact, including contacts removed from the CRM."""
    return read_contact_extracts(spark, data_dir).current(
        [*SNAPSHOT_KEY_COLUMNS[1:], "updated_at", *ATTRIBUTE_COLUMNS]
    )


def diff_latest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contacts added, removed or changed in the latest snapshot, with the columns that changed."""
    return read_contact_extracts(spark, data_dir).changes(
        [*ATTRIBUTE_COLUMNS, "address", "tags"]
    )


def contact_history_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an SCD Type 2 table with one row per validity interval of a contact's segment, account and opt-in status."""
    history = read_contact_extracts(spark, data_dir).history(
        ["segment", "account_id", "opted_in"]
    )
    return write_derived_table(history, "contact_history")


def merge_snapshot_into_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current-state table from the earlier snapshots, then incrementally merge in the latest one."""
    snapshots = read_contact_extracts(spark, data_dir)
    columns = ["revision", "email", "segment"]
    _, latest_date = snapshots.last_two_dates
    current_table = (
        create_crm_dataset(spark)
        .table("current_contacts", DERIVED)
        .write(snapshots.before(latest_date).lifespans(columns))
    )
    return current_table.write(
        snapshots.merge_lifespans(current_table.read(), latest_date, columns)
    ).read()


def purchases_with_segment_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each purchase to the buyer's segment and account as of the purchase date, never using later snapshots."""
    purchases = read_input(spark, data_dir, "crm_purchases").select(
        "purchase_id", "contact_id", "purchased_at"
    )
    return read_contact_extracts(spark, data_dir).as_of(
        purchases, "purchased_at", ["segment", "account_id"]
    )


def snapshot_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, duplicate contacts and missing emails per snapshot, to help detect bad loads."""
    trend = read_contact_extracts(spark, data_dir).quality_trend(
        {"n_no_email": normalize_email("email").isNull()}
    )
    return trend.withColumnRenamed("n_keys", "n_contacts")
