"""Exact monetary aggregations. Totals keep the same decimal type across repeated aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from lakekit.functions.columns import as_column

TOTAL_TYPE = "decimal(22,2)"


def amount_or_zero(amount: Column | str) -> Column:
    return coalesce(as_column(amount), lit(0)).cast(TOTAL_TYPE)


def total(amount: Column | str) -> Column:
    """Sum the amounts in a group, returning null if there are no non-null amounts."""
    return F.sum(amount).cast(TOTAL_TYPE)


def sum_or_zero(amount: Column | str) -> Column:
    return amount_or_zero(F.sum(amount))
