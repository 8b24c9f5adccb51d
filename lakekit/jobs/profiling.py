"""Profiling and data quality jobs for the CRM tables, using exact aggregates or approximate sketches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lakekit.jobs.workspace import (
    DATASET,
    create_lake,
    read_input,
    read_inputs,
    register_inputs,
)
from lakekit.operators import profiling, sketches
from lakekit.operators.profiling import ForeignKey, profile_tables

FACT_TABLES = ["crm_interactions", "crm_purchases", "support_tickets"]
LINKED_TABLES = [*FACT_TABLES, "contact_snapshots", "crm_accounts", "crm_stores"]
FOREIGN_KEYS = [
    *(
        ForeignKey(table, "contact_id", "contact_snapshots", "contact_id")
        for table in FACT_TABLES
    ),
    ForeignKey("contact_snapshots", "account_id", "crm_accounts", "account_id"),
    ForeignKey("crm_accounts", "parent_account_id", "crm_accounts", "account_id"),
    ForeignKey("crm_purchases", "store_code", "crm_stores", "store_code"),
]


def describe_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type, row count, null count and numeric range of every column in the CRM dataset."""
    crm = register_inputs(create_lake(spark), data_dir, *LINKED_TABLES, "crm_leads")
    return profiling.describe_dataset(crm.lake, DATASET).drop("zone")


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orphaned rows for each CRM foreign key."""
    return profiling.check_foreign_keys(
        read_inputs(spark, data_dir, *LINKED_TABLES), FOREIGN_KEYS
    )


def top_column_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values of each string column, to reveal placeholders and variant spellings."""
    tables = read_inputs(
        spark, data_dir, "contact_snapshots", "crm_purchases", "crm_leads"
    )
    return profile_tables(tables, profiling.top_values)


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every scalar column in the large tables, with one scan per table."""
    tables = read_inputs(
        spark, data_dir, "crm_interactions", "contact_snapshots", "crm_purchases"
    )
    return profile_tables(tables, sketches.column_cardinality)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each store's median, 90th and 99th percentile of purchase amounts, without sorting them."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = sketches.approx_quantiles(
        read_input(spark, data_dir, "crm_purchases"),
        ["store_code"],
        "amount",
        quantiles,
    )
    return estimates.withColumnRenamed("n_values", "n_amounts")


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the contacts that account for at least 1% of a fact table's rows, such as guest accounts and bots."""
    return profile_tables(
        read_inputs(spark, data_dir, *FACT_TABLES),
        lambda df: sketches.find_heavy_hitters(df, "contact_id"),
    )


def approx_rolling_active_contacts(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Estimate the daily, weekly and monthly active contacts on every day of a year."""
    return sketches.rolling_distinct_counts(
        read_input(spark, data_dir, "crm_interactions"),
        "contact_id",
        "occurred_at",
        date(year, 1, 1),
        date(year, 12, 31),
        {"active_1d": 1, "active_7d": 7, "active_30d": 30},
    )
