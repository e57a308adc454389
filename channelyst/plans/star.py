"""The reporting star model: order fact with product, channel and date dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import sqltext as S
from ..operators.cleaning import clean_orders
from ..sources.files import store_table


def calendar_labels(day: Column) -> dict[str, Column]:
    """What reports group and sort by, for a date."""
    return {
        "year": F.year(day),
        "month_number": F.month(day),
        "month_name": F.date_format(day, "MMMM"),
        "quarter": F.concat(F.lit("Q"), F.quarter(day).cast("string")),
        "year_month": F.date_format(day, "MMM yyyy"),
        "year_month_number": F.year(day) * 100 + F.month(day),
    }


def date_dimension(orders: DataFrame) -> DataFrame:
    """Every day of each calendar year from the first to the last year holding a dated order.

    Only the first and last year leave the aggregation; the days are generated
    from them, so the fact is read once and never joined.
    """
    years = orders.agg(F.min(F.year("order_date")).alias("_first"),
                       F.max(F.year("order_date")).alias("_last"))
    days = years.where(F.col("_first").isNotNull()).select(F.explode(F.sequence(
        F.make_date(F.col("_first"), F.lit(1), F.lit(1)),
        F.make_date(F.col("_last"), F.lit(12), F.lit(31)))).alias("date"))
    return days.select("date", *[label.alias(name) for name, label in calendar_labels(F.col("date")).items()])


def star_join(fact: DataFrame, products: DataFrame, channels: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """Every order with its product, channel and date attributes, orders kept when a key has no match.

    Without ``dates``, calendar labels come from the order date itself, so nothing is joined for them.
    Dimensions have one row per key.  Spark sends small ones to every task and splits hot SKUs otherwise.
    """
    out = fact.join(products, "sku", "left")
    out = out.join(channels, "channel", "left")
    if dates is None:
        return out.withColumns(calendar_labels(F.col("order_date")))
    return out.join(dates.withColumnRenamed("date", "order_date"), "order_date", "left")


STAR_TABLES = ("fact_orders", "dim_product", "dim_channel", "dim_date")


def build_star_model(raw: DataFrame, catalog: DataFrame, terms: DataFrame, folder: str) -> DataFrame:
    """Store the fact and the three dimensions under ``folder`` and by name; rows per stored table.

    The fact is the clean order table with unknown channels and SKUs kept; the
    dimensions have unique keys (the product and channel tables are reduced to
    one row per key should a delivery repeat one).  The date dimension is derived
    from the stored fact, not from the raw export again.
    """
    fact = store_table(clean_orders(raw, terms), f"{folder}/fact_orders", "fact_orders")
    product = store_table(catalog.dropDuplicates(["sku"]), f"{folder}/dim_product", "dim_product")
    channel = store_table(terms.dropDuplicates(["channel"]), f"{folder}/dim_channel", "dim_channel")
    dates = store_table(date_dimension(fact), f"{folder}/dim_date", "dim_date")
    return row_counts({"fact_orders": fact, "dim_product": product, "dim_channel": channel,
                       "dim_date": dates})


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def row_counts_against_expected(tables: dict[str, DataFrame], expected: dict[str, int]) -> DataFrame:
    """Row count of every table in ``expected`` beside the count given there; a difference is only reported."""
    wanted = F.create_map(*[F.lit(x) for pair in expected.items() for x in pair])[F.col("table_name")]
    return (row_counts({name: tables[name] for name in expected})
            .withColumn("expected_count", wanted.cast("bigint"))
            .withColumn("difference", F.col("row_count") - F.col("expected_count")))


# Reference SQL (DuckDB) stating what the date dimension holds -------------------------------------

DATE_DIMENSION_SQL = S.with_clean_and("""
y AS (SELECT min(year(order_date)) AS y0, max(year(order_date)) AS y1 FROM clean),
d AS (SELECT CAST(unnest(generate_series(make_date(y0, 1, 1), make_date(y1, 12, 31), INTERVAL 1 DAY)) AS DATE)
             AS date FROM y WHERE y0 IS NOT NULL)""", """
SELECT date, CAST(year(date) AS INT) AS year, CAST(month(date) AS INT) AS month_number,
       strftime(date, '%B') AS month_name, 'Q' || quarter(date) AS quarter,
       strftime(date, '%b %Y') AS year_month, CAST(year(date) * 100 + month(date) AS INT) AS year_month_number
FROM d""")

STAR_JOIN_SQL = S.with_clean("""
SELECT c.order_id, c.order_date, c.sku, c.channel, c.units_sold, c.unit_price, c.discount_amount, c.shipping_cost,
       c.platform_fee, c.return_flag, p.product_name, p.category, p.color, p.cost_of_goods, t.avg_fee_pct,
       t.avg_shipping_cost, CAST(year(order_date) AS INT) AS year, CAST(month(order_date) AS INT) AS month_number,
       strftime(order_date, '%B') AS month_name, 'Q' || quarter(order_date) AS quarter,
       strftime(order_date, '%b %Y') AS year_month,
       CAST(year(order_date) * 100 + month(order_date) AS INT) AS year_month_number
FROM clean c LEFT JOIN product_catalog p ON p.sku = c.sku LEFT JOIN channel_terms t ON t.channel = c.channel""")

ROW_COUNTS_AGAINST_EXPECTED_SQL = """
SELECT *, row_count - expected_count AS difference FROM (
  SELECT 'product_catalog' AS table_name, count(*) AS row_count, CAST(170 AS BIGINT) AS expected_count FROM product_catalog
  UNION ALL SELECT 'channel_terms', count(*), 2 FROM channel_terms
  UNION ALL SELECT 'order_export', count(*), 10015 FROM order_export)"""
