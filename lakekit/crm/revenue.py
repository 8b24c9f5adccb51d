"""Revenue by store, product, buyer and account. Refunds are negative amounts and are included unless noted."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    grouping_id,
    lit,
    months_between,
    when,
    zeroifnull,
)

from lakekit.functions.money import TOTAL_TYPE, amount_or_zero, total, sum_or_zero
from lakekit.functions.times import day_of, explode_date_range, moment, month_of
from lakekit.operators.hierarchy import roll_up_hierarchy
from lakekit.operators.joins import lookup_join
from lakekit.operators.ranking import top_per_group, with_quantile_scores
from lakekit.scratch import materialize


def revenue_cube(purchases: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute a cube of purchases, exact distinct buyers and revenue over region, store format and month.

    `totalled` is the grouping id: a bitmask of the rolled-up dimensions (region 4, store format 2, month 1).
    """
    dimensions = ["region_name", "store_format", "month"]
    sales = purchases.select(
        "store_code", month_of("purchased_at").alias("month"), "contact_id", "amount"
    )
    # Pre-aggregate by buyer and dimensions, because the cube expands each input row into eight.
    per_buyer = (
        lookup_join(
            sales,
            stores.select("store_code", "region_name", "store_format"),
            ["store_code"],
        )
        .groupBy(*dimensions, "contact_id")
        .agg(count("*").alias("n_purchases"), F.sum("amount").alias("revenue"))
    )
    cube = per_buyer.cube(*dimensions).agg(
        grouping_id().cast("int").alias("totalled"),
        F.sum("n_purchases").alias("n_purchases"),
        count_distinct("contact_id").alias("n_contacts"),
        sum_or_zero("revenue").alias("revenue"),
    )
    return cube.select("totalled", *dimensions, "n_purchases", "n_contacts", "revenue")


def get_top_products(purchases: DataFrame, k: int) -> DataFrame:
    """Return each store's top `k` products by revenue, along with the store's total revenue."""
    sales = purchases.dropna(subset=["store_code", "sku", "amount"])
    per_product = sales.groupBy("store_code", "sku").agg(
        count("*").alias("n_purchases"), total("amount").alias("revenue")
    )
    per_store = sales.groupBy("store_code").agg(total("amount").alias("store_revenue"))
    top_k = top_per_group(
        per_product, ["store_code"], [desc("revenue"), "sku"], k
    ).join(per_store, "store_code")
    return top_k.select(
        "store_code", "place", "sku", "n_purchases", "revenue", "store_revenue"
    )


def daily_store_revenue(
    purchases: DataFrame, stores: DataFrame, year: int
) -> DataFrame:
    """Compute each store's revenue for every day of `year`, with rolling 28-day and year-to-date totals."""
    start_date = date(year, 1, 1)
    end_date = date(year, 12, 31)
    purchased_at = col("purchased_at")
    daily_totals = (
        purchases.filter(
            (purchased_at >= moment(start_date))
            & (purchased_at < moment(end_date + timedelta(1)))
        )
        .groupBy("store_code", day_of(purchased_at).alias("day"))
        .agg(total("amount").alias("amount"))
    )
    date_spine = stores.select(
        "store_code", explode_date_range(start_date, end_date).alias("day")
    )
    window = Window.partitionBy("store_code").orderBy("day")
    return date_spine.join(daily_totals, ["store_code", "day"], "left").select(
        "store_code",
        "day",
        amount_or_zero("amount").alias("revenue"),
        amount_or_zero(F.sum("amount").over(window.rowsBetween(-27, 0))).alias(
            "revenue_28d"
        ),
        amount_or_zero(
            F.sum("amount").over(window.rowsBetween(Window.unboundedPreceding, 0))
        ).alias("revenue_ytd"),
    )


def compute_rfm_scores(purchases: DataFrame, as_of: date) -> DataFrame:
    """Score each buyer's recency, distinct purchase days and revenue before `as_of` by quintile, 1 (worst) to 5."""
    purchase_date = day_of("purchased_at")
    buyers = (
        purchases.filter(
            col("contact_id").isNotNull() & (col("purchased_at") < moment(as_of))
        )
        .groupBy("contact_id")
        .agg(
            datediff(lit(as_of), F.max(purchase_date)).alias("recency_days"),
            count_distinct(purchase_date).alias("frequency"),
            sum_or_zero("amount").alias("revenue"),
        )
    )
    rfm_metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("frequency"),
        "revenue_score": col("revenue"),
    }
    return with_quantile_scores(materialize(buyers), rfm_metrics, 5)


def cohort_retention(purchases: DataFrame) -> DataFrame:
    """Compute monthly retention for buyer cohorts defined by month of first purchase. Refunds are excluded."""
    monthly_spend = (
        purchases.filter(col("amount") > 0)
        .dropna(subset=["contact_id", "purchased_at"])
        .groupBy("contact_id", month_of("purchased_at").alias("month"))
        .agg(F.sum("amount").alias("amount"))
    )
    cohorts = (
        monthly_spend.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("contact_id"))
        )
        .groupBy(
            "cohort_month",
            months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(count("*").alias("n_buyers"), total("amount").alias("revenue"))
        .withColumn(
            "cohort_size", F.max("n_buyers").over(Window.partitionBy("cohort_month"))
        )
    )
    retention = (col("n_buyers") / col("cohort_size")).alias("retention")
    return cohorts.select(
        "cohort_month", "months_since", "cohort_size", "n_buyers", retention, "revenue"
    )


def roll_up_account_revenue(
    accounts: DataFrame, employers: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Compute each account's revenue from its own contacts, and its group revenue including all descendants.

    `employers` has one row per `contact_id`, with its `account_id`.
    """
    per_contact = purchases.groupBy("contact_id").agg(F.sum("amount").alias("amount"))
    per_account = (
        per_contact.join(employers, "contact_id")
        .groupBy("account_id")
        .agg(total("amount").alias("own"))
    )
    account_revenue = accounts.join(per_account, "account_id", "left").withColumn(
        "own_revenue", amount_or_zero("own")
    )
    return roll_up_hierarchy(
        account_revenue, "account_id", "parent_account_id", "own_revenue"
    ).select(
        "account_id",
        "own_revenue",
        "group_size",
        col("group_total").cast(TOTAL_TYPE).alias("group_revenue"),
    )


def build_churn_examples(
    purchases: DataFrame, interactions: DataFrame, cutoff: date, horizon: timedelta
) -> DataFrame:
    """Build point-in-time features and a `churned` label for each contact with a purchase before `cutoff`.

    `n_recent` counts the interactions received within `horizon` before the cutoff. A buyer has churned if they
    made no purchase in `[cutoff, cutoff + horizon)`.
    """
    purchased_at = col("purchased_at")
    received_at = col("received_at")
    is_before_cutoff = purchased_at < moment(cutoff)
    buyers = (
        purchases.filter(
            col("contact_id").isNotNull() & (purchased_at < moment(cutoff + horizon))
        )
        .groupBy("contact_id")
        .agg(
            count_if(is_before_cutoff).alias("n_purchases"),
            datediff(
                lit(cutoff), F.max(when(is_before_cutoff, day_of(purchased_at)))
            ).alias("recency_days"),
            bool_and(is_before_cutoff).alias("churned"),
        )
        .filter("n_purchases > 0")
    )
    recent_activity = (
        interactions.filter(
            (received_at >= moment(cutoff - horizon)) & (received_at < moment(cutoff))
        )
        .groupBy("contact_id")
        .agg(count_distinct("interaction_id").alias("n_recent"))
    )
    return buyers.join(recent_activity, "contact_id", "left").select(
        lit(cutoff).alias("cut"),
        "contact_id",
        "n_purchases",
        "recency_days",
        zeroifnull("n_recent").alias("n_recent"),
        "churned",
    )
