"""Joining clean orders to the product catalog, and per-order money metrics.

Reports that group by a product attribute first sum the orders per SKU (and per
any other grouping key) and only then join the catalog.  The join then sees at
most one row per SKU and key instead of every order, and the fact is never
shuffled on ``sku``, whose most popular value can hold a large share of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.aggregates import order_revenue, order_totals
from ..functions.money import percent

PRODUCT_COLUMNS = ("cost_of_goods", "category", "product_name", "color")


def catalog_side(catalog: DataFrame, columns=PRODUCT_COLUMNS) -> DataFrame:
    """The catalog columns a join needs, broadcast when provably small."""
    return catalog.select("sku", *columns)


def attach_products(orders: DataFrame, catalog: DataFrame, how: str = "inner",
                    columns=PRODUCT_COLUMNS) -> DataFrame:
    """Order rows with product attributes by exact SKU.

    ``how="inner"`` drops orders whose SKU is not in the catalog (the reports'
    sales); ``how="left"`` keeps them with null attributes (the star model).
    """
    return orders.join(catalog_side(catalog, columns), "sku", how)


def sku_totals(orders: DataFrame, catalog: DataFrame, by=(), how: str = "inner",
               columns=PRODUCT_COLUMNS) -> DataFrame:
    """Order totals per SKU and ``by`` key, with product attributes and ``cost``.

    ``cost`` is unit cost times units; since the unit cost is fixed per SKU it
    equals the sum of the per-order costs exactly.
    """
    totals = orders.groupBy("sku", *by).agg(*order_totals())
    out = totals.join(catalog_side(catalog, columns), "sku", how)
    if "cost_of_goods" in columns:
        out = out.withColumn("cost", F.col("cost_of_goods") * F.col("units"))
    return out


def order_metrics(sales: DataFrame) -> DataFrame:
    """Per-order revenue, net revenue, cost and after-fee margin percent (unrounded)."""
    revenue = order_revenue()
    cost = F.col("cost_of_goods") * F.col("units_sold")
    return sales.withColumns({
        "revenue": revenue,
        "net_revenue": revenue - F.col("discount_amount") - F.col("platform_fee"),
        "cost": cost,
        "gross_margin_pct": percent(revenue - cost - F.col("platform_fee"), revenue),
    })
