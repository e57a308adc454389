"""Order-level values and the additive totals every report is built from.

All business figures here are sums or counts, so they can be computed per SKU
first and summed again per category, channel or month.  Spark drops the totals
a query does not select, so asking for the full set costs nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def order_revenue() -> Column:
    """Gross value of one order line: unit price times units; DECIMAL(21,2)."""
    return F.col("unit_price") * F.col("units_sold")


def order_net_revenue() -> Column:
    return order_revenue() - F.col("discount_amount") - F.col("platform_fee")


def order_totals() -> list[Column]:
    """Additive totals over clean order rows."""
    return [
        F.count(F.lit(1)).alias("orders"),
        F.sum("units_sold").alias("units"),
        F.sum(order_revenue()).alias("revenue"),
        F.sum("discount_amount").alias("discounts"),
        F.sum("platform_fee").alias("fees"),
        F.count_if(F.col("return_flag")).alias("returned_orders"),
        F.count("return_flag").alias("flagged_orders"),
        F.count_if(F.col("discount_amount") > 0).alias("discounted_orders"),
        F.sum(F.when(F.col("return_flag"), order_revenue())).alias("returned_revenue"),
    ]


def resum_totals() -> list[Column]:
    """Totals over rows that already hold totals (and an optional ``cost``)."""
    names = ["orders", "units", "revenue", "discounts", "fees", "returned_orders",
             "flagged_orders", "discounted_orders", "returned_revenue", "cost"]
    return [F.sum(n).alias(n) for n in names]


TOTAL_NAMES = ("orders", "units", "revenue", "discounts", "fees", "returned_orders",
               "flagged_orders", "discounted_orders", "returned_revenue")
