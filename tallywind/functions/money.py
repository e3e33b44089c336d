"""Recurring revenue represented as integer twelfths of a pound.

An annual price divided over twelve months is a whole number of twelfths. Sums and running totals
in this unit are exact, so results do not depend on Spark's aggregation order.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTHS_PER_YEAR = 12


def monthly_revenue_twelfths() -> Column:
    """Return a staged subscription period's MRR in twelfths, or 0 if not monthly or annual."""
    billing_period = F.col("billing_period")
    price = F.col("price_gbp").cast("long")
    return (
        F.when(billing_period == "monthly", price * MONTHS_PER_YEAR)
        .when(billing_period == "annual", price)
        .otherwise(0)
    )


def twelfths_to_pounds(twelfths: Column) -> Column:
    """Convert twelfths of a pound to pounds."""
    return twelfths / MONTHS_PER_YEAR
