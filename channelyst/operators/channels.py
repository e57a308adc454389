"""Per-channel, per-category, per-style and per-SKU summaries of orders and returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import sqltext as S
from ..functions.aggregates import order_net_revenue, order_totals, resum_totals
from ..functions.money import as_sum_money, fraction, round_ratio
from ..functions.ranking import ordered_running_total
from .enrich import catalog_side, sku_totals


def channel_totals(orders: DataFrame) -> DataFrame:
    return orders.groupBy("channel").agg(*order_totals())


def category_totals(orders: DataFrame, catalog: DataFrame, by=(), attr: str = "category") -> DataFrame:
    """Totals and cost per product attribute (and ``by`` keys), over sales with a catalog SKU."""
    t = sku_totals(orders, catalog, by=by, columns=("cost_of_goods", attr))
    return t.groupBy(attr, *by).agg(*resum_totals())


def return_rate_by_channel(orders: DataFrame) -> DataFrame:
    """Orders, returned orders and return rate (percent of orders with a known flag)."""
    t = channel_totals(orders)
    return t.select("channel", F.col("orders").alias("total_orders"), "returned_orders",
                    round_ratio(F.col("returned_orders"), F.col("flagged_orders"))
                    .alias("return_rate_pct"))


def aov_by_channel(orders: DataFrame) -> DataFrame:
    """Order count and average gross order value per channel."""
    t = channel_totals(orders)
    return t.select("channel", F.col("orders").alias("total_orders"),
                    round_ratio(F.col("revenue"), F.col("orders"), times=1).alias("avg_order_value"))


def aov_by_category(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    t = category_totals(orders, catalog)
    return t.select("category", F.col("orders").alias("total_orders"),
                    round_ratio(F.col("revenue"), F.col("orders"), times=1).alias("avg_order_value"))


def channel_revenue_share(orders: DataFrame) -> DataFrame:
    """Each channel's share of all net revenue and of all orders (fractions)."""
    t = orders.groupBy("channel").agg(
        as_sum_money(F.sum(order_net_revenue())).alias("net_revenue"),
        F.count(F.lit(1)).alias("orders"))
    everything = Window.partitionBy()
    return t.select("channel", "net_revenue", "orders",
                    fraction(F.col("net_revenue"), F.sum("net_revenue").over(everything))
                    .alias("net_revenue_share"),
                    fraction(F.col("orders"), F.sum("orders").over(everything)).alias("order_share"))


def return_rate_matrix(orders: DataFrame, catalog: DataFrame, terms: DataFrame) -> DataFrame:
    """Return rate for every (category with sales) x (known channel) cell, empty cells included."""
    names = terms.agg(F.collect_set("channel")).scalar()
    entry = F.struct("channel", F.struct("orders", "returned_orders", "flagged_orders"))
    sold = F.map_from_entries(F.collect_list(F.when(F.col("channel").isNotNull(), entry)))
    cells = (category_totals(orders, catalog, by=["channel"]).groupBy("category").agg(sold.alias("_sold"))
             .select("category", "_sold", F.explode(names).alias("channel"))
             .withColumn("_cell", F.try_element_at("_sold", F.col("channel"))))
    return cells.select("category", "channel", F.coalesce("_cell.orders", F.lit(0)).cast("bigint").alias("orders"),
                        fraction(F.col("_cell.returned_orders"), F.col("_cell.flagged_orders")).alias("return_rate"))


def return_rate_by_style(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    t = category_totals(orders, catalog, attr="product_name")
    return t.select("product_name", "flagged_orders",
                    fraction(F.col("returned_orders"), F.col("flagged_orders")).alias("return_rate"))


def return_rate_by_color(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    t = category_totals(orders, catalog, attr="color")
    return t.select("color", "orders", "flagged_orders",
                    fraction(F.col("returned_orders"), F.col("flagged_orders")).alias("return_rate"))


def returned_revenue_by_category(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Gross revenue of returned orders per category and channel; unknown flags count as kept."""
    t = category_totals(orders, catalog, by=["channel"])
    returned = F.coalesce(F.col("returned_revenue"), F.lit(0))
    return t.select("category", "channel", as_sum_money(F.col("revenue")).alias("revenue"),
                    as_sum_money(returned).alias("returned_revenue"),
                    fraction(returned, F.col("revenue")).alias("returned_share"))


def units_per_order_by_category(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    t = category_totals(orders, catalog)
    return t.select("category", "orders", F.col("units").cast("bigint").alias("units"),
                    fraction(F.col("units"), F.col("orders")).alias("avg_units"))


def sku_channel_coverage(orders: DataFrame, catalog: DataFrame, terms: DataFrame,
                         base: str = "Website", target: str = "Marketplace") -> DataFrame:
    """Label every catalog SKU: sold on both base and target, on one of them, or neither."""
    known = terms.select("channel").distinct()
    sold = orders.select("sku", "channel").join(known, "channel", "left_semi")
    # one row per (sku, channel) first, so counting channels needs no distinct aggregate
    per_sku = sold.distinct().groupBy("sku").agg(
        F.count(F.lit(1)).alias("channel_count"),
        F.max(F.col("channel") == base).alias("_on_base"),
        F.max(F.col("channel") == target).alias("_on_target"))
    out = catalog.select("sku").join(per_sku, "sku", "left")
    on_base = F.coalesce(F.col("_on_base"), F.lit(False))
    on_target = F.coalesce(F.col("_on_target"), F.lit(False))
    coverage = (F.when(on_base & on_target, "both").when(on_base, "base_only")
                .when(on_target, "target_only").otherwise("neither"))
    return out.select("sku", F.coalesce(F.col("channel_count"), F.lit(0)).cast("int")
                      .alias("channel_count"), coverage.alias("coverage"))


def channel_affinity(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Style x channel revenue with the style's channel share over the channel's overall share."""
    pairs = category_totals(orders, catalog, by=["channel"], attr="product_name").select(
        "product_name", "channel", "revenue")
    per_channel = pairs.groupBy("channel").agg(F.sum("revenue").alias("_channel_revenue"))
    per_channel = per_channel.withColumn("_total_revenue",
                                         F.sum("_channel_revenue").over(Window.partitionBy()))
    style_total = F.sum("revenue").over(Window.partitionBy("product_name"))
    out = (pairs.withColumn("_style_revenue", style_total)
           .join(per_channel, "channel"))
    style_share = fraction(F.col("revenue"), F.col("_style_revenue"))
    channel_share = fraction(F.col("_channel_revenue"), F.col("_total_revenue"))
    return out.select("product_name", "channel", as_sum_money(F.col("revenue")).alias("revenue"),
                      style_share.alias("style_share"), channel_share.alias("channel_share"),
                      F.when(channel_share != 0, style_share / channel_share).alias("affinity"))


def sku_revenue(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Gross revenue per SKU over sales with a catalog SKU."""
    return (orders.groupBy("sku").agg(F.sum(F.col("unit_price") * F.col("units_sold")).alias("revenue"))
            .join(catalog_side(catalog, ()), "sku", "left_semi"))


def top_skus_by_revenue(orders: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """The k SKUs with the highest gross revenue; ties go to the lower SKU code."""
    top = sku_revenue(orders, catalog).orderBy(F.col("revenue").desc(), F.col("sku")).limit(k)
    ranked = top.withColumn("revenue_rank", F.row_number().over(
        Window.orderBy(F.col("revenue").desc(), F.col("sku"))))
    # k rows after the limit: Spark broadcasts them against the catalog from its own statistics
    return ranked.join(catalog.select("sku", "product_name", "category"), "sku").select(
        "revenue_rank", "sku", "product_name", "category", as_sum_money(F.col("revenue")).alias("revenue"))


def sku_abc_classification(orders: DataFrame, catalog: DataFrame,
                           a_share: str = "0.80", b_share: str = "0.95") -> DataFrame:
    """Rank SKUs by revenue and class them A/B/C by cumulative share of all revenue.

    The ranking and running total are computed within ranges of revenue with
    an offset for each, so no single task holds every SKU.
    """
    rev = sku_revenue(orders, catalog).withColumn("revenue", as_sum_money(F.col("revenue")))
    ranked = ordered_running_total(rev, "revenue", "sku")
    running, total = F.col("_running"), F.col("_total")
    cls = (F.when(running <= total * F.lit(a_share).cast("decimal(5,2)"), "A")
           .when(running <= total * F.lit(b_share).cast("decimal(5,2)"), "B")
           .otherwise("C"))
    return ranked.select("sku", "revenue", F.col("_rank").cast("int").alias("revenue_rank"),
                         fraction(running, total).alias("cumulative_share"), cls.alias("abc_class"))


# Reference SQL (DuckDB) stating what each report above returns -----------------------------------

RETURN_RATE_BY_CHANNEL_SQL = S.with_clean(f"""
SELECT channel, count(*) AS total_orders, count(*) FILTER (WHERE return_flag) AS returned_orders,
       {S.round2('count(*) FILTER (WHERE return_flag)', 'count(return_flag)')} AS return_rate_pct
FROM clean GROUP BY channel""")

AOV_BY_CHANNEL_SQL = S.with_clean(f"""
SELECT channel, count(*) AS total_orders, {S.round2('sum(rev)', 'count(*)', times=1)} AS avg_order_value
FROM clean GROUP BY channel""")

CHANNEL_REVENUE_SHARE_SQL = S.with_clean_and("""
c AS (SELECT channel, sum(rev - discount_amount - platform_fee) AS net, count(*) AS orders
      FROM clean GROUP BY channel),
t AS (SELECT *, sum(net) OVER () AS all_net, sum(orders) OVER () AS all_orders FROM c)""", f"""
SELECT channel, {S.money('net')} AS net_revenue, orders,
       {S.frac('net', 'all_net')} AS net_revenue_share, {S.frac('orders', 'all_orders')} AS order_share
FROM t""")

AOV_BY_CATEGORY_SQL = S.with_clean(f"""
SELECT category, count(*) AS total_orders, {S.round2('sum(rev)', 'count(*)', times=1)} AS avg_order_value
FROM sales GROUP BY category""")

RETURN_RATE_MATRIX_SQL = S.with_clean_and("""
cats AS (SELECT DISTINCT category FROM sales),
cells AS (SELECT category, channel, count(*) AS orders, count(*) FILTER (WHERE return_flag) AS ret,
                 count(return_flag) AS flagged
          FROM sales GROUP BY ALL)""", f"""
SELECT k.category, t.channel, CAST(coalesce(c.orders, 0) AS BIGINT) AS orders,
       {S.frac('c.ret', 'c.flagged')} AS return_rate
FROM cats k CROSS JOIN (SELECT DISTINCT channel FROM channel_terms) t
LEFT JOIN cells c ON c.category = k.category AND c.channel = t.channel""")

RETURN_RATE_BY_STYLE_SQL = S.with_clean(f"""
SELECT product_name, count(return_flag) AS flagged_orders,
       {S.frac('count(*) FILTER (WHERE return_flag)', 'count(return_flag)')} AS return_rate
FROM sales GROUP BY product_name""")

RETURN_RATE_BY_COLOR_SQL = S.with_clean(f"""
SELECT color, count(*) AS orders, count(return_flag) AS flagged_orders,
       {S.frac('count(*) FILTER (WHERE return_flag)', 'count(return_flag)')} AS return_rate
FROM sales GROUP BY color""")

RETURNED_REVENUE_BY_CATEGORY_SQL = S.with_clean_and("""
g AS (SELECT category, channel, sum(rev) AS r,
             sum(CASE WHEN return_flag THEN rev ELSE 0 END) AS rr
      FROM sales GROUP BY ALL)""", f"""
SELECT category, channel, {S.money('r')} AS revenue, {S.money('rr')} AS returned_revenue,
       {S.frac('rr', 'r')} AS returned_share
FROM g""")

UNITS_PER_ORDER_BY_CATEGORY_SQL = S.with_clean(f"""
SELECT category, count(*) AS orders, CAST(sum(units_sold) AS BIGINT) AS units,
       {S.frac('sum(units_sold)', 'count(*)')} AS avg_units
FROM sales GROUP BY category""")

SKU_CHANNEL_COVERAGE_SQL = S.with_clean_and("""
sold AS (SELECT sku, count(DISTINCT channel) AS n,
                bool_or(channel = 'Website') AS on_base, bool_or(channel = 'Marketplace') AS on_target
         FROM clean WHERE channel IN (SELECT channel FROM channel_terms) GROUP BY sku)""", """
SELECT p.sku, CAST(coalesce(s.n, 0) AS INT) AS channel_count,
       CASE WHEN coalesce(s.on_base, FALSE) AND coalesce(s.on_target, FALSE) THEN 'both'
            WHEN coalesce(s.on_base, FALSE) THEN 'base_only'
            WHEN coalesce(s.on_target, FALSE) THEN 'target_only' ELSE 'neither' END AS coverage
FROM product_catalog p LEFT JOIN sold s ON s.sku = p.sku""")

CHANNEL_AFFINITY_SQL = S.with_clean_and("""
p AS (SELECT product_name, channel, sum(rev) AS r FROM sales GROUP BY ALL),
w AS (SELECT *, sum(r) OVER (PARTITION BY product_name) AS style_r,
             sum(r) OVER (PARTITION BY channel) AS channel_r, sum(r) OVER () AS all_r FROM p)""", f"""
SELECT product_name, channel, {S.money('r')} AS revenue, {S.frac('r', 'style_r')} AS style_share,
       {S.frac('channel_r', 'all_r')} AS channel_share,
       {S.frac('r', 'style_r')} / {S.frac('channel_r', 'all_r')} AS affinity
FROM w""")

TOP_SKUS_BY_REVENUE_SQL = S.with_clean_and("""
r AS (SELECT sku, product_name, category, sum(rev) AS revenue FROM sales GROUP BY ALL)""", f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, sku) AS INT) AS revenue_rank, sku, product_name,
       category, {S.money('revenue')} AS revenue
FROM r ORDER BY revenue DESC, sku LIMIT 10""")

SKU_ABC_CLASSIFICATION_SQL = S.with_clean_and("""
r AS (SELECT sku, CAST(sum(rev) AS DECIMAL(38,2)) AS revenue FROM sales GROUP BY sku),
k AS (SELECT *, row_number() OVER (ORDER BY revenue DESC, sku) AS rk,
             sum(revenue) OVER (ORDER BY revenue DESC, sku ROWS UNBOUNDED PRECEDING) AS run,
             sum(revenue) OVER () AS total FROM r)""", f"""
SELECT sku, revenue, CAST(rk AS INT) AS revenue_rank, {S.frac('run', 'total')} AS cumulative_share,
       CASE WHEN run <= total * 0.80 THEN 'A' WHEN run <= total * 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM k""")
