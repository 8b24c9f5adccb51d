"""Sales reporting jobs by store, product, buyer and account."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakekit.crm import revenue
from lakekit.jobs.workspace import (
    write_derived_table,
    read_contact_extracts,
    read_input,
    read_inputs,
)
from lakekit.operators.companions import top_cooccurring_items


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a dashboard table of revenue and buyer counts for every combination of region, store format and month."""
    purchases, stores = read_inputs(
        spark, data_dir, "crm_purchases", "crm_stores"
    ).values()
    return write_derived_table(
        revenue.revenue_cube(purchases, stores), "revenue_rollup"
    )


def top_products_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's top ten products by revenue."""
    return revenue.get_top_products(read_input(spark, data_dir, "crm_purchases"), 10)


def rolling_store_revenue(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Return gap-filled daily revenue per store, with rolling 28-day and year-to-date totals."""
    purchases, stores = read_inputs(
        spark, data_dir, "crm_purchases", "crm_stores"
    ).values()
    return revenue.daily_store_revenue(purchases, stores, year)


def recency_frequency_value_scores(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 1, 1)
) -> DataFrame:
    """Write a table that scores every buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return write_derived_table(
        revenue.compute_rfm_scores(read_input(spark, data_dir, "crm_purchases"), as_of),
        "buyer_scores",
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention rates for buyer cohorts defined by month of first purchase."""
    return revenue.cohort_retention(read_input(spark, data_dir, "crm_purchases"))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top five co-purchased products by number of shared buyers, excluding refunds."""
    purchases = read_input(spark, data_dir, "crm_purchases").filter(col("amount") > 0)
    cooccurrences = top_cooccurring_items(
        purchases, "contact_id", "sku", k=5, min_both=2
    )
    return cooccurrences.withColumn("share", col("n_both") / col("n_buyers"))


def account_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's revenue from its own contacts, and roll up revenue from all its descendant accounts."""
    accounts, purchases = read_inputs(
        spark, data_dir, "crm_accounts", "crm_purchases"
    ).values()
    return revenue.roll_up_account_revenue(
        accounts,
        read_contact_extracts(spark, data_dir).current(["account_id"]),
        purchases,
    )
