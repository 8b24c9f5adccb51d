"""Contact identity resolution, PII masking and campaign audience selection."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    lit,
    lower,
    struct,
    substring,
    trim,
)

from lakekit.crm.journeys import activity_timestamp
from lakekit.functions.text import normalize_email, normalize_phone, salted_hash
from lakekit.functions.times import moment
from lakekit.operators.components import link_by_shared_keys
from lakekit.operators.similarity import find_near_duplicates
from lakekit.scratch import materialize


def mask_contacts(contacts: DataFrame, salt: str) -> DataFrame:
    """Replace id and email with salted hashes, truncate the postcode to its area, and drop name and phone."""
    return contacts.select(
        salted_hash("contact_id", salt).alias("contact_token"),
        salted_hash(normalize_email("email"), salt).alias("email_token"),
        "address.region_name",
        substring("address.postcode", 1, 2).alias("postcode_area"),
        "segment",
        "opted_in",
    )


def resolve_identities(records: DataFrame) -> DataFrame:
    """Assign the same `person_id` to contacts that ever shared an email or phone, directly or transitively."""
    components = link_by_shared_keys(
        records, "contact_id", [normalize_email("email"), normalize_phone("phone")]
    )
    return components.withColumnsRenamed(
        {"component": "person_id", "size": "n_contacts"}
    )


def find_likely_duplicates(contacts: DataFrame) -> DataFrame:
    """Find contact pairs with the same postcode whose trimmed, lowercased names are within edit distance 1."""
    normalized = contacts.select(
        "contact_id", "address.postcode", lower(trim("full_name")).alias("name")
    )
    candidates = materialize(
        normalized.filter((col("name") != "") & (col("postcode") != ""))
    )
    return find_near_duplicates(candidates, "contact_id", "postcode", "name")


def build_cart_reminder_audience(
    contacts: DataFrame, interactions: DataFrame, purchases: DataFrame, since: date
) -> DataFrame:
    """Return contacts who abandoned a cart on or after `since`, deduplicated by email.

    A contact must have opted in, never unsubscribed, and made no purchase since their latest cart event.
    """
    activity = col("activity")
    carts = (
        interactions.filter(activity.isin("cart", "unsubscribe"))
        .groupBy("contact_id")
        .agg(
            F.max(activity_timestamp("cart")).alias("last_cart_at"),
            bool_or(activity == "unsubscribe").alias("left"),
        )
        .filter((col("last_cart_at") >= moment(since)) & ~col("left"))
    )
    recent_purchases = purchases.filter(col("purchased_at") >= moment(since))
    last_purchases = recent_purchases.groupBy("contact_id").agg(
        F.max("purchased_at").alias("last_purchase_at")
    )
    subscribers = (
        contacts.filter("opted_in")
        .withColumn("email", normalize_email("email"))
        .dropna(subset="email")
    )
    return (
        subscribers.join(carts, "contact_id")
        .join(last_purchases, "contact_id", "left")
        .filter(coalesce(col("last_purchase_at") < col("last_cart_at"), lit(True)))
        .groupBy("email")
        .agg(F.min(struct("contact_id", "full_name", "last_cart_at")).alias("contact"))
        .select("email", "contact.*")
    )
