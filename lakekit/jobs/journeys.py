"""Session, funnel and campaign attribution jobs on `crm_interactions`."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from lakekit.crm import journeys
from lakekit.jobs.workspace import write_derived_table, read_input, read_inputs


def sessionize_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table of numbered sessions per contact, split on inactivity gaps of more than 30 minutes."""
    return write_derived_table(
        journeys.sessions(read_input(spark, data_dir, "crm_interactions")), "sessions"
    )


def checkout_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the contacts per day that reached each funnel step in order: view, cart, checkout."""
    return journeys.checkout_funnel(read_input(spark, data_dir, "crm_interactions"))


def attribute_purchases_to_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the buyer's last campaign click within a seven-day lookback window."""
    purchases, interactions = read_inputs(
        spark, data_dir, "crm_purchases", "crm_interactions"
    ).values()
    return journeys.last_click_attribution(purchases, interactions, timedelta(days=7))


def flatten_interaction_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each interaction's JSON into a table of typed columns. Rows with malformed JSON are flagged and kept."""
    properties = journeys.parse_properties(
        read_input(spark, data_dir, "crm_interactions")
    )
    return write_derived_table(properties, "interaction_properties")
