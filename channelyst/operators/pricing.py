"""List pricing rules: markup to a fixed price ending, channel premiums, order pricing,
and the history of prices actually charged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import sqltext as S
from ..functions.money import fraction, money

MARKUP = "1.43"
ENDING = "0.99"
PREMIUM_LOW = "1"
PREMIUM_HIGH = "5"
DISCOUNT_RATE = "0.10"


def _dec(value: str) -> Column:
    return F.lit(value).cast("decimal(10,4)")


def _floor_units(value: Column) -> Column:
    """Floor to a whole currency unit, exactly, for an exact decimal."""
    return F.floor(value).cast("decimal(28,0)")


def base_price(cost: Column, markup: str = MARKUP, ending: str = ENDING) -> Column:
    """floor(cost x markup) + ending; a marked-up 20.00 gives 28.60 -> 28.99, it never rounds up."""
    return (_floor_units(cost * _dec(markup)) + _dec(ending)).cast("decimal(10,2)")


def target_price(cost: Column, base: Column, lo: Column, hi: Column, low: str = PREMIUM_LOW,
                 high: str = PREMIUM_HIGH, ending: str = ENDING) -> Column:
    """floor(base + premium) + ending, premium rising linearly from ``low`` at ``lo`` to ``high`` at ``hi``.

    With ``span = hi - lo`` the floor is taken of ``((base + low) * span + (high - low) * (cost - lo)) / span``
    in exact decimal arithmetic, so no rounded quotient can push a price across a whole unit.
    """
    span = hi - lo
    scaled = (base + _dec(low)) * span + (_dec(high) - _dec(low)) * (cost - lo)
    # both sides as whole numbers of 1e-6 units; then floor of an exact integer quotient
    x = (scaled * F.lit(1_000_000)).cast("decimal(38,0)")
    y = (span * F.lit(1_000_000)).cast("decimal(38,0)")
    floored = ((x - x % y) / y).cast("decimal(28,0)")
    flat = _floor_units(base + _dec(low))
    return (F.when(span == 0, flat).otherwise(floored) + _dec(ending)).cast("decimal(10,2)")


def _cost_range(costs: DataFrame) -> tuple[Column, Column]:
    """Lowest and highest unit cost as scalar subqueries."""
    return (costs.select(F.min("cost_of_goods")).scalar(),
            costs.select(F.max("cost_of_goods")).scalar())


def markup_prices(catalog: DataFrame, markup: str = MARKUP, ending: str = ENDING) -> DataFrame:
    return catalog.select("sku", "cost_of_goods",
                          base_price(F.col("cost_of_goods"), markup, ending).alias("base_price"))


def channel_price_list(catalog: DataFrame, low: str = PREMIUM_LOW, high: str = PREMIUM_HIGH,
                       ending: str = ENDING, markup: str = MARKUP,
                       cost_pool: DataFrame | None = None) -> DataFrame:
    """Base and target list prices per SKU; the premium scales over the cost range of ``cost_pool``."""
    lo, hi = _cost_range(cost_pool if cost_pool is not None else catalog)
    base = base_price(F.col("cost_of_goods"), markup, ending)
    return catalog.select("sku", "cost_of_goods", base.alias("base_price")).withColumn(
        "target_price",
        target_price(F.col("cost_of_goods"), F.col("base_price"), lo, hi, low, high, ending))


def build_variant_catalog(styles: DataFrame, colors: DataFrame) -> DataFrame:
    """One catalog row per planned style and known colour, coded ``STYLE-CODE``, tier-costed.

    Colours match the colour table exactly; unknown labels are dropped and a
    repeated colour yields one row.
    """
    planned = styles.select("style_code", "style_name", "category", "basic_cost", "fashion_cost",
                            F.explode(F.array_distinct("colors")).alias("color"))
    coded = planned.join(colors, "color")
    cost = (F.when(F.col("tier") == "basic", F.col("basic_cost"))
            .when(F.col("tier") == "fashion", F.col("fashion_cost")))
    return coded.select(F.concat_ws("-", "style_code", "color_code").alias("sku"),
                        F.col("style_name").alias("product_name"), "category", "color",
                        cost.cast("decimal(10,2)").alias("cost_of_goods"))


def new_style_price_list(styles: DataFrame, colors: DataFrame, catalog: DataFrame,
                         **rules) -> DataFrame:
    """Launch prices for planned variants, scaled over the current and new cost range together."""
    new = build_variant_catalog(styles, colors)
    pool = catalog.select("cost_of_goods").unionByName(new.select("cost_of_goods"))
    priced = channel_price_list(new, cost_pool=pool, **rules)
    return new.select("sku", "category").join(priced, "sku").select(
        "sku", "category", "cost_of_goods", "base_price", "target_price")


def price_orders(orders: DataFrame, catalog: DataFrame, terms: DataFrame, base: str = "Website",
                 target: str = "Marketplace", rate: str = DISCOUNT_RATE) -> DataFrame:
    """Price orders from the channel price list: unit price, flat shipping, fee and one-unit discount.

    ``orders`` needs ``order_id, sku, channel, units_sold, discounted``.  Fee and
    discount are rounded half away from zero to cents from their exact values.
    """
    prices = channel_price_list(catalog).select("sku", "base_price", "target_price")
    lines = (orders.where(F.col("channel").isin(base, target))
             .join(prices, "sku")
             .join(terms.select("channel", "avg_fee_pct", "avg_shipping_cost"),
                   "channel"))
    unit = F.when(F.col("channel") == base, F.col("base_price")).otherwise(F.col("target_price"))
    lines = lines.withColumn("unit_price", unit.cast("decimal(10,2)"))
    fee = F.round(F.col("unit_price") * F.col("units_sold") * F.col("avg_fee_pct"), 2)
    discount = F.when(F.col("discounted"), F.round(F.col("unit_price") * _dec(rate), 2)).otherwise(
        money("0.00"))
    return lines.select("order_id", "sku", "channel", "units_sold", "unit_price",
                        discount.cast("decimal(10,2)").alias("discount_amount"),
                        F.col("avg_shipping_cost").cast("decimal(10,2)").alias("shipping_cost"),
                        fee.cast("decimal(10,2)").alias("platform_fee"))


def price_change_history(orders: DataFrame) -> DataFrame:
    """Per SKU and channel: prices charged, latest price and orders sold below the highest price.

    Orders are first counted per distinct price (with the last day each price was
    charged), so the second aggregation sees one row per price, not per order.
    The latest price is the highest price charged on the latest order day;
    undated orders are ignored for it.
    """
    per_price = orders.groupBy("sku", "channel", "unit_price").agg(
        F.count(F.lit(1)).alias("_n"), F.max("order_date").alias("_last_day"))
    g = per_price.groupBy("sku", "channel").agg(
        F.sum("_n").alias("orders"), F.count(F.lit(1)).alias("distinct_prices"),
        F.min("unit_price").alias("min_price"), F.max("unit_price").alias("max_price"),
        F.max(F.struct(F.col("_last_day"), F.col("unit_price"))).alias("_latest"),
        F.max_by("_n", "unit_price").alias("_at_max"))
    return g.select(
        "sku", "channel", F.col("orders").cast("bigint").alias("orders"),
        F.col("distinct_prices").cast("bigint").alias("distinct_prices"), "min_price", "max_price",
        F.when(F.col("_latest._last_day").isNotNull(), F.col("_latest.unit_price"))
        .alias("latest_price"),
        (F.col("orders") - F.col("_at_max")).cast("bigint").alias("markdown_orders"))


def price_gap_at_order_time(orders: DataFrame, catalog: DataFrame, base: str = "Website", target: str = "Marketplace") -> DataFrame:
    """Every order on ``target`` beside the price that ``base`` last charged for the SKU, on that day or before.

    Orders of SKUs outside the catalog and undated orders are left out.  Of several prices on a day the highest counts;
    without an earlier sale on ``base`` its date and price are null.
    """
    sales = (orders.where(F.col("order_date").isNotNull()).select("order_id", "sku", "order_date", "channel", "unit_price")
             .join(catalog.select("sku").distinct(), "sku", "left_semi"))
    # Prices are looked up among one row for each SKU and day, so a SKU with very many orders makes no large window.
    days = sales.where(F.col("channel").isin(base, target)).groupBy("sku", "order_date").agg(
        F.max(F.when(F.col("channel") == base, F.col("unit_price"))).alias("price"))
    known = F.when(F.col("price").isNotNull(), F.struct(F.col("order_date").alias("base_date"), F.col("price").alias("base_price")))
    latest = F.last(known, ignorenulls=True).over(Window.partitionBy("sku").orderBy("order_date"))
    return (sales.where(F.col("channel") == target).join(days.select("sku", "order_date", latest.alias("latest")), ["sku", "order_date"])
            .select("order_id", "sku", "order_date", F.col("unit_price").alias("target_price"), "latest.base_date", "latest.base_price",
                    (fraction(F.col("unit_price"), F.col("latest.base_price")) - 1).alias("price_gap")))


# Reference SQL (DuckDB) stating what each rule above returns -------------------------------------

_BASE = "CAST(floor(cost_of_goods * 1.43) + 0.99 AS DECIMAL(10,2))"

MARKUP_PRICES_SQL = f"""
SELECT sku, cost_of_goods, {_BASE} AS base_price FROM product_catalog"""


def _target(lo: str, hi: str) -> str:
    span = f"({hi} - {lo})"
    whole = (f"(CAST(CAST(({_BASE} + 1) * {span} + 4 * (cost_of_goods - {lo}) AS DECIMAL(38,6)) * 1000000 AS HUGEINT)"
             f" // CAST(CAST({span} AS DECIMAL(38,6)) * 1000000 AS HUGEINT))")
    return (f"CAST(CASE WHEN {span} = 0 THEN floor({_BASE} + 1) ELSE {whole} END + 0.99 AS DECIMAL(10,2))")


CHANNEL_PRICE_LIST_SQL = f"""
WITH r AS (SELECT min(cost_of_goods) AS lo, max(cost_of_goods) AS hi FROM product_catalog)
SELECT sku, cost_of_goods, {_BASE} AS base_price, {_target('r.lo', 'r.hi')} AS target_price
FROM product_catalog, r"""

_VARIANTS = """
variants AS (
  SELECT s.style_code || '-' || k.color_code AS sku, s.style_name AS product_name, s.category,
         k.color, CAST(CASE k.tier WHEN 'basic' THEN s.basic_cost WHEN 'fashion' THEN s.fashion_cost END
                       AS DECIMAL(10,2)) AS cost_of_goods
  FROM (SELECT DISTINCT style_code, style_name, category, basic_cost, fashion_cost, unnest(colors) AS color
        FROM style_plan) s
  JOIN color_codes k ON k.color = s.color)"""

BUILD_VARIANT_CATALOG_SQL = f"""
WITH {_VARIANTS}
SELECT * FROM variants"""

NEW_STYLE_PRICE_LIST_SQL = f"""
WITH {_VARIANTS},
r AS (SELECT min(c) AS lo, max(c) AS hi
      FROM (SELECT cost_of_goods AS c FROM product_catalog UNION ALL SELECT cost_of_goods FROM variants))
SELECT sku, category, cost_of_goods, {_BASE} AS base_price, {_target('r.lo', 'r.hi')} AS target_price
FROM variants, r"""

PRICE_ORDERS_SQL = S.with_clean_and(f"""
r AS (SELECT min(cost_of_goods) AS lo, max(cost_of_goods) AS hi FROM product_catalog),
prices AS (SELECT sku, {_BASE} AS b, {_target('r.lo', 'r.hi')} AS t FROM product_catalog, r),
priced AS (
  SELECT c.order_id, c.sku, c.channel, c.units_sold, c.discount_amount > 0 AS discounted,
         CASE WHEN c.channel = 'Website' THEN p.b ELSE p.t END AS unit_price,
         k.avg_fee_pct, k.avg_shipping_cost
  FROM clean c JOIN prices p ON p.sku = c.sku JOIN channel_terms k ON k.channel = c.channel
  WHERE c.channel IN ('Website', 'Marketplace'))""", """
SELECT order_id, sku, channel, units_sold, unit_price,
       CAST(CASE WHEN discounted THEN round(unit_price * 0.10, 2) ELSE 0 END AS DECIMAL(10,2)) AS discount_amount,
       CAST(avg_shipping_cost AS DECIMAL(10,2)) AS shipping_cost,
       CAST(round(unit_price * units_sold * avg_fee_pct, 2) AS DECIMAL(10,2)) AS platform_fee
FROM priced""")

PRICE_CHANGE_HISTORY_SQL = S.with_clean_and("""
g AS (SELECT sku, channel, count(*) AS orders, count(DISTINCT unit_price) AS distinct_prices,
             min(unit_price) AS min_price, max(unit_price) AS max_price, max(order_date) AS last_day
      FROM clean GROUP BY ALL),
l AS (SELECT c.sku, c.channel, max(c.unit_price) AS latest_price
      FROM clean c JOIN g ON g.sku = c.sku AND g.channel = c.channel AND c.order_date = g.last_day
      GROUP BY ALL),
m AS (SELECT c.sku, c.channel, count(*) FILTER (WHERE c.unit_price < g.max_price) AS markdown_orders
      FROM clean c JOIN g ON g.sku = c.sku AND g.channel = c.channel GROUP BY ALL)""", """
SELECT g.sku, g.channel, g.orders, g.distinct_prices, g.min_price, g.max_price, l.latest_price,
       m.markdown_orders
FROM g LEFT JOIN l ON l.sku = g.sku AND l.channel = g.channel
JOIN m ON m.sku = g.sku AND m.channel = g.channel""")

PRICE_GAP_AT_ORDER_TIME_SQL = S.with_clean_and("""
base AS (
  SELECT sku, order_date, max(unit_price) AS price FROM sales
  WHERE channel = 'Website' AND order_date IS NOT NULL GROUP BY sku, order_date
),
gaps AS (
  SELECT s.order_id, s.sku, s.order_date, s.unit_price AS target_price, b.order_date AS base_date, b.price AS base_price
  FROM sales s ASOF LEFT JOIN base b ON s.sku = b.sku AND s.order_date >= b.order_date
  WHERE s.channel = 'Marketplace' AND s.order_date IS NOT NULL
)""", """
SELECT *, """ + S.frac("target_price", "base_price") + """ - 1 AS price_gap
FROM gaps""")
