"""Jobs for contact identity resolution, account hierarchies and contact data sharing."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lakekit.crm import contacts
from lakekit.jobs.workspace import (
    write_derived_table,
    read_contact_extracts,
    read_input,
    read_inputs,
)
from lakekit.operators.hierarchy import find_roots
from lakekit.scratch import materialize, new_scratch_path
from lakekit.sinks.files import export_csv

# This salt is public and only suitable for demos. Use a secret salt to protect tokens from dictionary attacks.
DEMO_SALT = "demo-salt"


def share_masked_contacts(
    spark: SparkSession, data_dir: str, salt: str = DEMO_SALT
) -> DataFrame:
    """Write the latest contacts to the `shared` zone, with direct identifiers hashed or dropped."""
    latest_contacts = read_contact_extracts(spark, data_dir).newest(
        ["email", "address", "segment", "opted_in"]
    )
    return write_derived_table(
        contacts.mask_contacts(latest_contacts, salt), "contacts", zone="shared"
    )


def export_campaign_audience(
    spark: SparkSession, data_dir: str, since: date = date(2024, 10, 1)
) -> DataFrame:
    """Export the contacts eligible for an abandoned cart reminder to CSV, deduplicated by email."""
    latest_contacts = read_contact_extracts(spark, data_dir).newest(
        ["full_name", "email", "opted_in"]
    )
    interactions, purchases = read_inputs(
        spark, data_dir, "crm_interactions", "crm_purchases"
    ).values()
    audience = materialize(
        contacts.build_cart_reminder_audience(
            latest_contacts, interactions, purchases, since
        )
    )
    export_csv(audience, f"{new_scratch_path(spark, 'export')}/cart_reminder_audience")
    return audience


def resolve_contact_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table mapping each contact to a `person_id`, linking records that share an email or phone."""
    return write_derived_table(
        contacts.resolve_identities(read_input(spark, data_dir, "contact_snapshots")),
        "persons",
    )


def match_similar_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contact pairs with the same postcode and similar names, for review as possible duplicates."""
    return contacts.find_likely_duplicates(
        read_contact_extracts(spark, data_dir).current(["full_name", "address"])
    )


def account_hierarchy_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each account's root and depth in the ownership hierarchy, flagging missing parents and cycles."""
    roots = find_roots(
        read_input(spark, data_dir, "crm_accounts"), "account_id", "parent_account_id"
    )
    return roots.withColumnRenamed("root", "root_account_id")
