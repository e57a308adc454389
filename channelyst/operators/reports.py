"""The report's measures at any grain, headline figures, cubes and drill-down matrices.

Measures are aggregate Columns over rows that already hold additive totals, so
they can be evaluated at any grain: totals per SKU and key are summed first
(one map-side-combined aggregation over orders), joined to the catalog, and then
re-summed to the requested grain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import sqltext as S
from ..functions.aggregates import resum_totals
from ..functions.money import as_sum_money, fraction
from .enrich import sku_totals


# The five report measures over rows holding totals (see ``resum_totals``).
def total_revenue() -> Column:
    return as_sum_money(F.col("revenue")).alias("total_revenue")


def total_cost() -> Column:
    """Sum of unit cost x units; rows without a catalog match add no cost."""
    return as_sum_money(F.col("cost")).alias("total_cost")


def net_revenue() -> Column:
    return as_sum_money(F.col("revenue") - F.col("discounts") - F.col("fees")).alias("net_revenue")


def gross_margin() -> Column:
    """After-fee margin as a fraction; a missing cost counts as no cost."""
    cost = F.coalesce(F.col("cost"), F.lit(0))
    return fraction(F.col("revenue") - cost - F.col("fees"), F.col("revenue")).alias("gross_margin")


def return_rate() -> Column:
    """Returned orders over all orders, unknown flags in the divisor."""
    return fraction(F.col("returned_orders"), F.col("orders")).alias("return_rate")


MEASURES = (total_revenue, total_cost, net_revenue, gross_margin, return_rate)


def star_totals(orders: DataFrame, catalog: DataFrame, by=(), attrs=("category",)) -> DataFrame:
    """Totals at the ``by`` grain plus product ``attrs``, orders without a catalog SKU kept."""
    t = sku_totals(orders, catalog, by=by, how="left", columns=("cost_of_goods", *attrs))
    return t.groupBy(*attrs, *by).agg(*resum_totals())


def measures_by(orders: DataFrame, catalog: DataFrame, by=(), attrs=("category",),
                where: Column | None = None) -> DataFrame:
    """The five measures per ``attrs`` and ``by`` keys, after an optional filter on orders."""
    src = orders if where is None else orders.where(where)
    t = star_totals(src, catalog, by=by, attrs=attrs)
    return t.select(*attrs, *by, *[m() for m in MEASURES])


def kpi_summary(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row of headline figures over every clean order."""
    t = star_totals(orders, catalog, attrs=())
    return t.select(*[m() for m in MEASURES])


def measures_by_month_channel_category(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """The five measures per order year, month, channel and category (null keys kept as groups)."""
    o = orders.withColumns({"order_year": F.year("order_date"), "order_month": F.month("order_date")})
    t = star_totals(o, catalog, by=["order_year", "order_month", "channel"])
    return t.select("order_year", "order_month", "channel", "category", *[m() for m in MEASURES])


def report_measures_by_selection(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """The five measures under every choice of category and order year; null stands for all of them.

    Orders without a category or a date count where all are chosen and have no choice of their own.
    """
    o = orders.withColumn("order_year", F.year("order_date"))
    chosen = star_totals(o, catalog, by=["order_year"]).cube("category", "order_year").agg(
        *resum_totals(), F.grouping("category").alias("_any_category"), F.grouping("order_year").alias("_any_year"))
    return (chosen.where((F.col("category").isNotNull() | (F.col("_any_category") == 1))
                         & (F.col("order_year").isNotNull() | (F.col("_any_year") == 1)))
            .select("category", "order_year", *[m() for m in MEASURES]))


def _filter_rows(df: DataFrame, filters: dict | None, ignore=()) -> DataFrame:
    """Keep rows whose columns hold one of the listed values, for every filtered column not ignored."""
    for col, values in (filters or {}).items():
        if col not in ignore:
            df = df.where(F.col(col).isin(list(values)))
    return df


def measures_at(orders: DataFrame, catalog: DataFrame, by=(), filters: dict | None = None) -> DataFrame:
    """The five measures per ``by`` keys under report filters given as column -> allowed values.

    Filters may name order columns, ``order_year``, ``order_month`` or product
    attributes.  Totals are taken at the grain of ``by`` plus the filtered
    columns, filtered there, and summed to ``by``; the measures are additive, so
    this equals filtering the orders first.
    """
    o = orders.withColumns({"order_year": F.year("order_date"), "order_month": F.month("order_date")})
    attrs = [c for c in ("category", "product_name", "color") if c in by or c in (filters or {})]
    keys = [c for c in list(by) + list(filters or {}) if c not in attrs]
    t = star_totals(o, catalog, by=list(dict.fromkeys(keys)), attrs=tuple(attrs))
    t = _filter_rows(t, filters).groupBy(*by).agg(*resum_totals())
    return t.select(*by, *[m() for m in MEASURES])


def base_channel_price(base: str = "Website") -> Column:
    """Highest unit price on the base channel, whatever channel filter is in force."""
    return F.max(F.when(F.col("channel") == base, F.col("unit_price"))).alias("base_price")


def target_channel_price(target: str = "Marketplace") -> Column:
    return F.max(F.when(F.col("channel") == target, F.col("unit_price"))).alias("target_price")


def price_measures(orders: DataFrame, catalog: DataFrame, terms: DataFrame, base: str = "Website",
                   target: str = "Marketplace", filters: dict | None = None) -> DataFrame:
    """Per SKU: base and target price, parity price and uplift under report filters.

    The channel entry of ``filters`` is ignored, because each price names its own
    channel; other entries (year, month, product attributes) apply.  Blank where
    either price is missing or parity cannot be reached.  Valid per SKU only.
    """
    from .profitability import _parity_terms, target_fee

    o = orders.withColumns({"order_year": F.year("order_date"), "order_month": F.month("order_date")})
    product_filters = {k: v for k, v in (filters or {}).items() if k in ("category", "product_name", "color")}
    o = _filter_rows(o, {k: v for k, v in (filters or {}).items() if k not in product_filters},
                     ignore=("channel",))
    per = o.groupBy("sku").agg(base_channel_price(base), target_channel_price(target))
    products = _filter_rows(catalog.select("sku", "cost_of_goods", "category", "product_name", "color"),
                            product_filters)
    p = _parity_terms(per.join(products, "sku"), target_fee(terms, target))
    ok = F.col("base_price").isNotNull() & F.col("target_price").isNotNull() & (F.col("_den") > 0)
    required = F.when(ok, fraction(F.col("_num"), F.col("_den"), in_scale=6))
    uplift = F.when(ok, fraction(F.col("_uplift_num"), F.col("_uplift_den"), in_scale=8))
    return p.select("sku", "base_price", "target_price", required.alias("required_target_price"),
                    uplift.alias("target_price_uplift"))


def style_color_drilldown(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Revenue and units per style and colour, with style subtotals and a grand total."""
    t = sku_totals(orders, catalog, columns=("product_name", "color"))
    r = t.rollup("product_name", "color").agg(
        F.grouping_id().alias("_gid"), as_sum_money(F.sum("revenue")).alias("revenue"),
        F.sum("units").cast("bigint").alias("units"))
    level = F.when(F.col("_gid") == 0, "color").when(F.col("_gid") == 1, "style").otherwise("total")
    return r.select(level.alias("level"), "product_name", "color", "revenue", "units")


def revenue_cube(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Revenue and orders for all eight grouping sets of category, channel and order year."""
    o = orders.withColumn("order_year", F.year("order_date"))
    t = sku_totals(o, catalog, by=["channel", "order_year"], columns=("category",))
    c = t.cube("category", "channel", "order_year").agg(
        F.grouping_id().cast("int").alias("grouping_id"),
        as_sum_money(F.sum("revenue")).alias("revenue"),
        F.sum("orders").cast("bigint").alias("orders"))
    return c.select("grouping_id", "category", "channel", "order_year", "revenue", "orders")


# Reference SQL (DuckDB) stating what each report above returns -----------------------------------

_STAR = """
star AS (SELECT c.*, p.category, p.product_name, p.color, p.cost_of_goods * c.units_sold AS cost
         FROM clean c LEFT JOIN product_catalog p ON p.sku = c.sku)"""


def _measures() -> str:
    return f"""{S.money('sum(rev)')} AS total_revenue, {S.money('sum(cost)')} AS total_cost,
       {S.money('sum(rev) - sum(discount_amount) - sum(platform_fee)')} AS net_revenue,
       {S.frac('sum(rev) - coalesce(sum(cost), 0) - sum(platform_fee)', 'sum(rev)')} AS gross_margin,
       {S.frac('count(*) FILTER (WHERE return_flag)', 'count(*)')} AS return_rate"""


KPI_SUMMARY_SQL = S.with_clean_and(_STAR, f"""
SELECT {_measures()} FROM star""")

MEASURES_BY_MONTH_CHANNEL_CATEGORY_SQL = S.with_clean_and(_STAR, f"""
SELECT CAST(year(order_date) AS INT) AS order_year, CAST(month(order_date) AS INT) AS order_month,
       channel, category, {_measures()}
FROM star GROUP BY ALL""")

REPORT_MEASURES_BY_SELECTION_SQL = S.with_clean_and(_STAR + """,
by_year AS (SELECT *, CAST(year(order_date) AS INT) AS order_year FROM star WHERE order_date IS NOT NULL
            UNION ALL SELECT *, NULL FROM star),
chosen AS (SELECT * FROM by_year WHERE category IS NOT NULL
           UNION ALL SELECT * REPLACE (NULL AS category) FROM by_year)""", f"""
SELECT category, order_year, {_measures()} FROM chosen GROUP BY category, order_year""")

STYLE_COLOR_DRILLDOWN_SQL = S.with_clean(f"""
SELECT CASE grouping(product_name, color) WHEN 0 THEN 'color' WHEN 1 THEN 'style' ELSE 'total' END AS level,
       product_name, color, {S.money('sum(rev)')} AS revenue, CAST(sum(units_sold) AS BIGINT) AS units
FROM sales GROUP BY ROLLUP (product_name, color)""")

REVENUE_CUBE_SQL = S.with_clean(f"""
SELECT CAST(grouping(category, channel, year(order_date)) AS INT) AS grouping_id, category, channel,
       CAST(year(order_date) AS INT) AS order_year, {S.money('sum(rev)')} AS revenue,
       count(*) AS orders
FROM sales GROUP BY CUBE (category, channel, year(order_date))""")


