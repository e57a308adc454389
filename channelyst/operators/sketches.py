"""Approximate summaries with mergeable sketches, for exports too large for exact answers.

Each sketch is built per partition and merged, so a hot key or a big channel
never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.aggregates import order_revenue

# HyperLogLog++ relative standard deviation; the answer stays within a few percent.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error is about 1 / accuracy.
QUANTILE_ACCURACY = 10_000
HEAVY_HITTER_SHARE = 0.01


def approx_distinct_skus_by_month(orders: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct SKUs per calendar month and channel (HyperLogLog++)."""
    dated = orders.where(F.col("order_date").isNotNull())
    return dated.groupBy(F.year("order_date").alias("order_year"),
                         F.month("order_date").alias("order_month"), "channel").agg(
        F.approx_count_distinct("sku", rsd).cast("double").alias("distinct_skus_estimate"))


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per channel."""
    q = F.percentile_approx(order_revenue(), [0.5, 0.9, 0.99], accuracy)
    g = orders.groupBy("channel").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
    return g.select("channel", "orders", *[F.col("_q")[i].cast("double").alias(n)
                                           for i, n in enumerate(("p50", "p90", "p99"))])


def approx_top_skus(orders: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """SKUs holding at least ``share`` of all orders, with their order counts.

    Counting per SKU is one pass with map-side combining, so even a SKU with a
    third of all orders is reduced to one partial count per task before the
    shuffle; the per-SKU table is small and the threshold is applied to it.
    """
    counts = orders.groupBy("sku").agg(F.count(F.lit(1)).alias("_n"))
    total = counts.select(F.sum("_n")).scalar()
    return counts.where(F.col("_n") >= total * F.lit(share)).select(
        "sku", F.col("_n").cast("double").alias("estimated_orders"))
