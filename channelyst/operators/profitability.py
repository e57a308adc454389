"""Margins by category, channel, SKU and discount status, and the margin-parity price.

Three margins are used on purpose, all over gross revenue and none with shipping:
product margin (revenue - cost), after-fee margin (revenue - cost - fees) and
after-discount margin (revenue - cost - fees - discounts).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import sqltext as S
from ..functions.aggregates import resum_totals
from ..functions.money import as_sum_money, fraction, percent, round_ratio
from .channels import category_totals
from .enrich import catalog_side

BASE = "Website"
TARGET = "Marketplace"


def _after_fee(prefix: str = "") -> Column:
    p = prefix
    return F.col(f"{p}revenue") - F.col(f"{p}cost") - F.col(f"{p}fees")


def gross_margin_by_category(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Revenue, product cost and product margin (before fees and discounts) per category."""
    t = category_totals(orders, catalog)
    return t.select("category", as_sum_money(F.col("revenue")).alias("revenue"),
                    as_sum_money(F.col("cost")).alias("total_cost"),
                    round_ratio(F.col("revenue") - F.col("cost"), F.col("revenue"))
                    .alias("gross_margin_pct"))


def category_margin_after_fees(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """After-fee margin per category as a ratio of sums."""
    t = category_totals(orders, catalog)
    return t.select("category", as_sum_money(F.col("revenue")).alias("revenue"),
                    round_ratio(_after_fee(), F.col("revenue")).alias("margin_pct"))


def category_channel_margin(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """After-fee and after-discount margin for every category on every channel with sales."""
    t = category_totals(orders, catalog, by=["channel"])
    return t.select(
        "category", "channel",
        *[as_sum_money(F.col(c)).alias(a) for c, a in
          (("revenue", "revenue"), ("cost", "cost"), ("fees", "fees"), ("discounts", "discounts"))],
        round_ratio(_after_fee(), F.col("revenue")).alias("after_fee_margin_pct"),
        round_ratio(_after_fee() - F.col("discounts"), F.col("revenue"))
        .alias("after_discount_margin_pct"))


def style_channel_margin(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Revenue, units and after-fee margin of every style on every channel with sales.

    The drill-through view below the category table: which styles lose the most
    margin on the fee-charging channel.
    """
    t = category_totals(orders, catalog, by=["channel"], attr="product_name")
    return t.select("product_name", "channel", as_sum_money(F.col("revenue")).alias("revenue"),
                    F.col("units").cast("bigint").alias("units"),
                    round_ratio(_after_fee(), F.col("revenue")).alias("after_fee_margin_pct"))


def _discount_groups(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    status = F.when(F.col("discount_amount") > 0, "Discounted").otherwise("Not Discounted")
    return category_totals(orders.withColumn("discount_status", status), catalog,
                           by=["discount_status"], attr="category").groupBy("discount_status").agg(
        *resum_totals())


def discount_margin_impact(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Orders, gross revenue and after-discount margin of discounted vs undiscounted orders."""
    g = _discount_groups(orders, catalog)
    return g.select("discount_status", F.col("orders").alias("order_count"),
                    as_sum_money(F.col("revenue")).alias("gross_revenue"),
                    round_ratio(_after_fee() - F.col("discounts"), F.col("revenue")).alias("margin_pct"))


def discount_margin_cost(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Margin points that discounted orders lose against undiscounted ones (one row)."""
    g = _discount_groups(orders, catalog).withColumn(
        "_margin", percent(_after_fee() - F.col("discounts"), F.col("revenue")))
    one = g.agg(
        F.max(F.when(F.col("discount_status") == "Not Discounted", F.col("_margin")))
        .alias("not_discounted_margin_pct"),
        F.max(F.when(F.col("discount_status") == "Discounted", F.col("_margin")))
        .alias("discounted_margin_pct"))
    return one.withColumn("margin_cost_pts",
                          F.col("not_discounted_margin_pct") - F.col("discounted_margin_pct"))


def sku_channel_pairs(orders: DataFrame, catalog: DataFrame, base: str = BASE,
                      target: str = TARGET, how: str = "inner") -> DataFrame:
    """Per catalog SKU: revenue, cost, fees, orders and highest price on base and target.

    ``how="inner"`` keeps SKUs with sales; ``how="right"`` keeps every catalog SKU.
    """
    two = orders.where(F.col("channel").isin(base, target))
    per = two.groupBy("sku", "channel").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("units_sold").alias("units"),
        F.sum(F.col("unit_price") * F.col("units_sold")).alias("revenue"),
        F.sum("platform_fee").alias("fees"), F.max("unit_price").alias("max_price"))
    aggs = []
    for side, name in (("base", base), ("target", target)):
        on = F.col("channel") == name
        aggs += [
            F.sum(F.when(on, F.col("orders"))).alias(f"{side}_orders"),
            F.sum(F.when(on, F.col("units"))).alias(f"{side}_units"),
            F.sum(F.when(on, F.col("revenue"))).alias(f"{side}_revenue"),
            F.sum(F.when(on, F.col("fees"))).alias(f"{side}_fees"),
            F.max(F.when(on, F.col("max_price"))).alias(f"{side}_price"),
        ]
    wide = per.groupBy("sku").agg(*aggs)
    side = catalog.select("sku", "category", "cost_of_goods")
    if how == "inner":
        out = wide.join(side, "sku")
    else:
        out = side.join(wide, "sku", "left")
    for s in ("base", "target"):
        out = out.withColumn(f"{s}_cost", F.col("cost_of_goods") * F.col(f"{s}_units"))
    return out


def _side_margin(side: str) -> Column:
    return round_ratio(_after_fee(f"{side}_"), F.col(f"{side}_revenue"))


def sku_channel_profitability(orders: DataFrame, catalog: DataFrame, base: str = BASE,
                              target: str = TARGET) -> DataFrame:
    """Revenue and after-fee margin on base and target for SKUs sold on both."""
    p = sku_channel_pairs(orders, catalog, base, target)
    both = p.where((F.col("base_orders") > 0) & (F.col("target_orders") > 0))
    return both.select("sku", "category",
                       as_sum_money(F.col("base_revenue")).alias("base_revenue"),
                       as_sum_money(F.col("target_revenue")).alias("target_revenue"),
                       _side_margin("base").alias("base_margin_pct"),
                       _side_margin("target").alias("target_margin_pct"))


def target_fee(terms: DataFrame, target: str = TARGET) -> Column:
    """The target channel's fee fraction as a scalar subquery (null if the channel is unknown)."""
    return terms.where(F.col("channel") == target).select(F.max("avg_fee_pct")).scalar()


def margin_floor_audit(orders: DataFrame, catalog: DataFrame, terms: DataFrame, channel: str = TARGET,
                       floor: str = "0.10") -> DataFrame:
    """Per SKU, the lowest price on ``channel`` that leaves the margin ``floor`` after its fee, and the orders
    below it.  No rows when fee and floor take the whole price.

    Orders are first counted by SKU and price, so a best-selling SKU moves few rows.
    """
    prices = orders.where(F.col("channel") == channel).groupBy("sku", "unit_price").agg(
        F.count(F.lit(1)).alias("_orders"), F.sum("units_sold").alias("_units"))
    # whole ten-thousandths of the price, and whole cents, so that rounding up is exact
    left = ((1 - target_fee(terms, channel) - F.lit(floor).cast("decimal(5,4)")) * 10000).cast("bigint")
    priced = (prices.join(catalog.select("sku", "cost_of_goods"), "sku").withColumn("_left", left).where("_left > 0")
              .withColumn("_cost", (F.col("cost_of_goods") * 1000000).cast("bigint"))
              .withColumn("floor_price", F.expr("cast(((_cost + _left - 1) div _left) as decimal(20,0)) / 100")
                          .cast("decimal(12,2)")))
    below = F.col("unit_price") < F.col("floor_price")
    gap = F.when(below, (F.col("floor_price") - F.col("unit_price")) * F.col("_units")).otherwise(0)
    return priced.groupBy("sku", "cost_of_goods", "floor_price").agg(
        F.min("unit_price").alias("lowest_price"), F.sum("_orders").alias("orders"),
        F.sum(F.when(below, F.col("_orders")).otherwise(0)).alias("orders_below_floor"),
        as_sum_money(F.sum(gap)).alias("shortfall"))


def _parity_terms(df: DataFrame, fee: Column) -> DataFrame:
    """Exact pieces of the parity price p = c*b / (c - f*b) and of p / t - 1."""
    c, b, t = F.col("cost_of_goods"), F.col("base_price"), F.col("target_price")
    return df.withColumns({"_fee": fee}).withColumns({
        "_num": c * b,                                    # scale 4
        "_den": c - F.col("_fee") * b,                    # scale 6
    }).withColumns({
        "_uplift_num": F.col("_num") - t * F.col("_den"),  # scale 8
        "_uplift_den": t * F.col("_den"),                  # scale 8
    })


def margin_parity_price(orders: DataFrame, catalog: DataFrame, terms: DataFrame,
                        base: str = BASE, target: str = TARGET) -> DataFrame:
    """Target price that gives the base channel's product margin after the target's fee.

    Prices are each channel's highest price, not the latest; the base fee is taken
    as zero; the target fee comes from the channel table.  SKUs where no price
    can reach parity (cost <= fee x base price) are left out.
    """
    p = sku_channel_pairs(orders, catalog, base, target).where(
        (F.col("base_orders") > 0) & (F.col("target_orders") > 0))
    p = _parity_terms(p, target_fee(terms, target)).where(F.col("_den") > 0)
    return p.select(
        "sku", "cost_of_goods", "base_price", "target_price",
        round_ratio(F.col("base_price") - F.col("cost_of_goods"), F.col("base_price"))
        .alias("base_margin_pct"),
        round_ratio(F.col("_num"), F.col("_den"), times=1, in_scale=6).alias("required_target_price"),
        round_ratio(F.col("_uplift_num"), F.col("_uplift_den"), in_scale=8).alias("uplift_pct"))


def parity_price_all_skus(orders: DataFrame, catalog: DataFrame, terms: DataFrame,
                          base: str = BASE, target: str = TARGET) -> DataFrame:
    """Highest base and target prices and the unrounded parity price for every sold catalog SKU."""
    per = orders.groupBy("sku").agg(
        F.max(F.when(F.col("channel") == base, F.col("unit_price"))).alias("base_price"),
        F.max(F.when(F.col("channel") == target, F.col("unit_price"))).alias("target_price"))
    p = per.join(catalog.select("sku", "cost_of_goods"), "sku")
    return (_unrounded_parity(p, target_fee(terms, target))
            .select("sku", "cost_of_goods", "base_price", "target_price", "required_target_price", "target_price_uplift"))


def _unrounded_parity(priced: DataFrame, fee: Column) -> DataFrame:
    """``priced`` with the parity price and uplift, null where a price is missing or none can reach parity."""
    p = _parity_terms(priced, fee)
    ok = F.col("base_price").isNotNull() & F.col("target_price").isNotNull() & (F.col("_den") > 0)
    return p.withColumns({
        "required_target_price": F.when(ok, fraction(F.col("_num"), F.col("_den"), in_scale=6)),
        "target_price_uplift": F.when(ok, fraction(F.col("_uplift_num"), F.col("_uplift_den"), in_scale=8))})


def channel_comparison_page(orders: DataFrame, catalog: DataFrame, terms: DataFrame,
                            base: str = BASE, target: str = TARGET) -> DataFrame:
    """Every SKU's margin and highest price on base and target and its parity price, for each order year and,
    under a null year, for all sales.

    Orders are summed per SKU and year first; the choice of all years adds those sums up again.
    """
    totals, sums = [], []
    for side, name in (("base", base), ("target", target)):
        on = F.col("channel") == name
        for total, value in (("revenue", F.col("unit_price") * F.col("units_sold")), ("units", F.col("units_sold")),
                             ("fees", F.col("platform_fee"))):
            totals.append(F.sum(F.when(on, value)).alias(f"{side}_{total}"))
            sums.append(F.sum(f"{side}_{total}").alias(f"{side}_{total}"))
        totals.append(F.max(F.when(on, F.col("unit_price"))).alias(f"{side}_price"))
        sums.append(F.max(f"{side}_price").alias(f"{side}_price"))
    yearly = orders.groupBy("sku", F.year("order_date").alias("year")).agg(*totals)
    chosen = F.explode(F.array_distinct(F.array("year", F.lit(None).cast("int")))).alias("order_year")
    per = (yearly.select("*", chosen).groupBy("order_year", "sku").agg(*sums)
           .join(catalog.select("sku", "category", "cost_of_goods"), "sku"))
    for side in ("base", "target"):
        per = per.withColumn(f"{side}_cost", F.col("cost_of_goods") * F.col(f"{side}_units"))
    margin = lambda side: fraction(_after_fee(f"{side}_"), F.col(f"{side}_revenue")).alias(f"{side}_margin")
    return (_unrounded_parity(per, target_fee(terms, target))
            .select("order_year", "sku", "category", margin("base"), margin("target"), "base_price", "target_price",
                    "required_target_price", "target_price_uplift"))


def channel_margin_summary(orders: DataFrame, catalog: DataFrame, terms: DataFrame,
                           base: str = BASE, target: str = TARGET) -> DataFrame:
    """SKUs compared, base-channel wins, mean margin gap and mean parity uplift (one row)."""
    p = sku_channel_pairs(orders, catalog, base, target).where(
        (F.col("base_orders") > 0) & (F.col("target_orders") > 0))
    p = _parity_terms(p, target_fee(terms, target))
    bm = percent(_after_fee("base_"), F.col("base_revenue"))
    tm = percent(_after_fee("target_"), F.col("target_revenue"))
    # base margin > target margin, compared exactly by cross-multiplying positive revenues
    wins = (_after_fee("base_") * F.col("target_revenue")
            > _after_fee("target_") * F.col("base_revenue"))
    priced = F.col("_den") > 0
    uplift = F.when(priced, percent(F.col("_uplift_num"), F.col("_uplift_den"), in_scale=8))
    valid = (F.col("base_revenue") != 0) & (F.col("target_revenue") != 0)
    return p.agg(
        F.count(F.lit(1)).alias("skus_compared"),
        F.count_if(valid & wins).alias("base_wins"),
        F.avg(bm - tm).alias("mean_margin_gap"),
        F.count_if(priced).alias("skus_priced"),
        F.avg(uplift).alias("mean_uplift_pct"))


def sku_profitability_report(orders: DataFrame, catalog: DataFrame, terms: DataFrame,
                             base: str = BASE, target: str = TARGET) -> DataFrame:
    """One row per catalog SKU: coverage, per-channel revenue and margin, and parity price."""
    from .channels import sku_channel_coverage

    p = sku_channel_pairs(orders, catalog, base, target, how="right")
    p = _parity_terms(p, target_fee(terms, target))
    both = (F.col("base_orders") > 0) & (F.col("target_orders") > 0) & (F.col("_den") > 0)
    zero = F.lit(0).cast("decimal(38,2)")
    cov = sku_channel_coverage(orders, catalog, terms, base, target).select("sku", "coverage")
    return p.join(cov, "sku", "left").select(
        "sku", "category", "coverage",
        as_sum_money(F.coalesce(F.col("base_revenue"), zero)).alias("base_revenue"),
        as_sum_money(F.coalesce(F.col("target_revenue"), zero)).alias("target_revenue"),
        _side_margin("base").alias("base_margin_pct"),
        _side_margin("target").alias("target_margin_pct"),
        F.when(both, round_ratio(F.col("_num"), F.col("_den"), times=1, in_scale=6))
        .alias("required_target_price"),
        F.when(both, round_ratio(F.col("_uplift_num"), F.col("_uplift_den"), in_scale=8))
        .alias("uplift_pct"))


def top_sku_margin_gap(orders: DataFrame, catalog: DataFrame, k: int = 10, base: str = BASE,
                       target: str = TARGET) -> DataFrame:
    """Plain mean of order margins on base and target for the k best-selling SKUs.

    Unlike the ratio-of-sums margins, every order weighs the same here.  An order's
    after-fee margin is ``1 - c/p - fee/(p*u)`` (unit cost c, price p, units u),
    and c is fixed per SKU, so the mean over a SKU's orders on a channel follows
    from three sums per SKU and channel: order count, sum of 1/p and sum of
    fee/(p*u).  Ranking and means therefore come from one aggregation of the
    orders, with no second pass over them for the chosen SKUs.
    """
    price = F.col("unit_price").cast("double")
    revenue = F.col("unit_price") * F.col("units_sold")
    priced = revenue != 0
    per = orders.groupBy("sku", "channel").agg(
        F.sum(revenue).alias("revenue"),
        F.count(F.when(priced, 1)).alias("_n"),
        F.sum(F.when(priced, 1.0 / price)).alias("_inv_price"),
        F.sum(F.when(priced, F.col("platform_fee").cast("double") / revenue.cast("double")))
        .alias("_fee_share"))
    per = per.join(catalog_side(catalog, ("cost_of_goods",)), "sku")
    cost = F.col("cost_of_goods").cast("double")
    mean = 100.0 * (1.0 - cost * F.col("_inv_price") / F.col("_n") - F.col("_fee_share") / F.col("_n"))
    per = per.withColumn("_mean", F.when(F.col("_n") > 0, mean))
    by_sku = per.groupBy("sku").agg(
        F.sum("revenue").alias("revenue"),
        F.max(F.when(F.col("channel") == base, F.col("_mean"))).alias("base_mean_margin_pct"),
        F.max(F.when(F.col("channel") == target, F.col("_mean"))).alias("target_mean_margin_pct"))
    order = [F.col("revenue").desc(), F.col("sku")]
    top = by_sku.orderBy(*order).limit(k).withColumn(
        "revenue_rank", F.row_number().over(Window.orderBy(*order)))
    return top.select(
        "revenue_rank", "sku", as_sum_money(F.col("revenue")).alias("revenue"),
        "base_mean_margin_pct", "target_mean_margin_pct",
        (F.col("base_mean_margin_pct") - F.col("target_mean_margin_pct")).alias("margin_gap"))


def channel_price_gap_by_category(orders: DataFrame, catalog: DataFrame, base: str = BASE,
                                  target: str = TARGET) -> DataFrame:
    """Mean and largest premium of the target's highest price over the base's, per category."""
    p = sku_channel_pairs(orders, catalog, base, target).where(
        (F.col("base_orders") > 0) & (F.col("target_orders") > 0))
    gap = fraction(F.col("target_price") - F.col("base_price"), F.col("base_price"))
    return p.withColumn("_gap", gap).groupBy("category").agg(
        F.count(F.lit(1)).alias("skus"), F.avg("_gap").alias("mean_price_gap"),
        F.max("_gap").alias("max_price_gap"))


def category_scorecard(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Revenue, after-fee margin and return rate per category, with competition ranks."""
    t = category_totals(orders, catalog).select(
        "category", as_sum_money(F.col("revenue")).alias("total_revenue"),
        fraction(_after_fee(), F.col("revenue")).alias("gross_margin"),
        fraction(F.col("returned_orders"), F.col("orders")).alias("return_rate"))
    by_rev = Window.orderBy(F.col("total_revenue").desc())
    by_margin = Window.orderBy(F.col("gross_margin").desc())
    return t.select("*", F.rank().over(by_rev).alias("revenue_rank"),
                    F.when(F.col("gross_margin").isNotNull(), F.rank().over(by_margin))
                    .alias("margin_rank"))


# Reference SQL (DuckDB) stating what each report above returns -----------------------------------

GROSS_MARGIN_BY_CATEGORY_SQL = S.with_clean(f"""
SELECT category, {S.money('sum(rev)')} AS revenue, {S.money('sum(cost)')} AS total_cost,
       {S.round2('sum(rev) - sum(cost)', 'sum(rev)')} AS gross_margin_pct
FROM sales GROUP BY category""")

CATEGORY_MARGIN_AFTER_FEES_SQL = S.with_clean(f"""
SELECT category, {S.money('sum(rev)')} AS revenue,
       {S.round2('sum(rev) - sum(cost) - sum(platform_fee)', 'sum(rev)')} AS margin_pct
FROM sales GROUP BY category""")

CATEGORY_CHANNEL_MARGIN_SQL = S.with_clean_and("""
g AS (SELECT category, channel, sum(rev) AS r, sum(cost) AS c, sum(platform_fee) AS f,
             sum(discount_amount) AS d FROM sales GROUP BY ALL)""", f"""
SELECT category, channel, {S.money('r')} AS revenue, {S.money('c')} AS cost, {S.money('f')} AS fees,
       {S.money('d')} AS discounts, {S.round2('r - c - f', 'r')} AS after_fee_margin_pct,
       {S.round2('r - c - f - d', 'r')} AS after_discount_margin_pct
FROM g""")

STYLE_CHANNEL_MARGIN_SQL = S.with_clean(f"""
SELECT product_name, channel, {S.money('sum(rev)')} AS revenue, CAST(sum(units_sold) AS BIGINT) AS units,
       {S.round2('sum(rev) - sum(cost) - sum(platform_fee)', 'sum(rev)')} AS after_fee_margin_pct
FROM sales GROUP BY ALL""")

_DISCOUNT_GROUPS = """
g AS (SELECT CASE WHEN discount_amount > 0 THEN 'Discounted' ELSE 'Not Discounted' END AS discount_status,
             count(*) AS n, sum(rev) AS r, sum(rev - discount_amount - cost - platform_fee) AS m
      FROM sales GROUP BY 1)"""

DISCOUNT_MARGIN_IMPACT_SQL = S.with_clean_and(_DISCOUNT_GROUPS, f"""
SELECT discount_status, n AS order_count, {S.money('r')} AS gross_revenue, {S.round2('m', 'r')} AS margin_pct
FROM g""")

DISCOUNT_MARGIN_COST_SQL = S.with_clean_and(_DISCOUNT_GROUPS, f"""
SELECT max(CASE WHEN discount_status = 'Not Discounted' THEN {S.pct('m', 'r')} END) AS not_discounted_margin_pct,
       max(CASE WHEN discount_status = 'Discounted' THEN {S.pct('m', 'r')} END) AS discounted_margin_pct,
       max(CASE WHEN discount_status = 'Not Discounted' THEN {S.pct('m', 'r')} END)
       - max(CASE WHEN discount_status = 'Discounted' THEN {S.pct('m', 'r')} END) AS margin_cost_pts
FROM g""")

_PAIRS = """
pairs AS (
  SELECT sku, category, cost_of_goods,
         count(*) FILTER (WHERE channel = 'Website') AS b_n,
         count(*) FILTER (WHERE channel = 'Marketplace') AS t_n,
         sum(rev) FILTER (WHERE channel = 'Website') AS b_r,
         sum(rev) FILTER (WHERE channel = 'Marketplace') AS t_r,
         sum(cost) FILTER (WHERE channel = 'Website') AS b_c,
         sum(cost) FILTER (WHERE channel = 'Marketplace') AS t_c,
         sum(platform_fee) FILTER (WHERE channel = 'Website') AS b_f,
         sum(platform_fee) FILTER (WHERE channel = 'Marketplace') AS t_f,
         max(unit_price) FILTER (WHERE channel = 'Website') AS b_p,
         max(unit_price) FILTER (WHERE channel = 'Marketplace') AS t_p
  FROM sales GROUP BY sku, category, cost_of_goods),
fee AS (SELECT max(avg_fee_pct) AS f FROM channel_terms WHERE channel = 'Marketplace'),
parity AS (
  SELECT pairs.*, cost_of_goods * b_p AS num, cost_of_goods - fee.f * b_p AS den
  FROM pairs, fee)"""

SKU_CHANNEL_PROFITABILITY_SQL = S.with_clean_and(_PAIRS, f"""
SELECT sku, category, {S.money('b_r')} AS base_revenue, {S.money('t_r')} AS target_revenue,
       {S.round2('b_r - b_c - b_f', 'b_r')} AS base_margin_pct,
       {S.round2('t_r - t_c - t_f', 't_r')} AS target_margin_pct
FROM pairs WHERE b_n > 0 AND t_n > 0""")

MARGIN_PARITY_PRICE_SQL = S.with_clean_and(_PAIRS, f"""
SELECT sku, cost_of_goods, b_p AS base_price, t_p AS target_price,
       {S.round2('b_p - cost_of_goods', 'b_p')} AS base_margin_pct,
       {S.round2('num', 'den', times=1, in_scale=6)} AS required_target_price,
       {S.round2('num - t_p * den', 't_p * den', in_scale=8)} AS uplift_pct
FROM parity WHERE b_n > 0 AND t_n > 0 AND den > 0""")

PARITY_PRICE_ALL_SKUS_SQL = S.with_clean_and(_PAIRS, f"""
SELECT sku, cost_of_goods, b_p AS base_price, t_p AS target_price,
       CASE WHEN b_p IS NOT NULL AND t_p IS NOT NULL AND den > 0
            THEN {S.frac('num', 'den', in_scale=6)} END AS required_target_price,
       CASE WHEN b_p IS NOT NULL AND t_p IS NOT NULL AND den > 0
            THEN {S.frac('num - t_p * den', 't_p * den', in_scale=8)} END AS target_price_uplift
FROM parity""")

CHANNEL_MARGIN_SUMMARY_SQL = S.with_clean_and(_PAIRS, f"""
SELECT count(*) AS skus_compared,
       count(*) FILTER (WHERE (b_r - b_c - b_f) / b_r > (t_r - t_c - t_f) / t_r) AS base_wins,
       avg({S.pct('b_r - b_c - b_f', 'b_r')} - {S.pct('t_r - t_c - t_f', 't_r')}) AS mean_margin_gap,
       count(*) FILTER (WHERE den > 0) AS skus_priced,
       avg(CASE WHEN den > 0 THEN {S.pct('num - t_p * den', 't_p * den', in_scale=8)} END) AS mean_uplift_pct
FROM parity WHERE b_n > 0 AND t_n > 0""")

SKU_PROFITABILITY_REPORT_SQL = S.with_clean_and(_PAIRS + """,
sold AS (SELECT sku, bool_or(channel = 'Website') AS on_b, bool_or(channel = 'Marketplace') AS on_t
         FROM clean GROUP BY sku)""", f"""
SELECT c.sku, c.category,
       CASE WHEN coalesce(s.on_b, FALSE) AND coalesce(s.on_t, FALSE) THEN 'both'
            WHEN coalesce(s.on_b, FALSE) THEN 'base_only'
            WHEN coalesce(s.on_t, FALSE) THEN 'target_only' ELSE 'neither' END AS coverage,
       {S.money('coalesce(p.b_r, 0)')} AS base_revenue, {S.money('coalesce(p.t_r, 0)')} AS target_revenue,
       {S.round2('p.b_r - p.b_c - p.b_f', 'p.b_r')} AS base_margin_pct,
       {S.round2('p.t_r - p.t_c - p.t_f', 'p.t_r')} AS target_margin_pct,
       CASE WHEN p.b_n > 0 AND p.t_n > 0 AND p.den > 0
            THEN {S.round2('p.num', 'p.den', times=1, in_scale=6)} END AS required_target_price,
       CASE WHEN p.b_n > 0 AND p.t_n > 0 AND p.den > 0
            THEN {S.round2('p.num - p.t_p * p.den', 'p.t_p * p.den', in_scale=8)} END AS uplift_pct
FROM product_catalog c LEFT JOIN parity p ON p.sku = c.sku LEFT JOIN sold s ON s.sku = c.sku""")

TOP_SKU_MARGIN_GAP_SQL = S.with_clean_and("""
r AS (SELECT sku, sum(rev) AS revenue FROM sales GROUP BY sku),
top AS (SELECT sku, revenue, row_number() OVER (ORDER BY revenue DESC, sku) AS rk
        FROM r ORDER BY revenue DESC, sku LIMIT 10),
m AS (SELECT sku, channel, CAST(CAST((rev - cost - platform_fee) * 100 AS HUGEINT) AS DOUBLE) * 100.0
                            / CAST(CAST(rev * 100 AS HUGEINT) AS DOUBLE) AS margin
      FROM sales WHERE rev <> 0),
a AS (SELECT sku, avg(margin) FILTER (WHERE channel = 'Website') AS bm,
             avg(margin) FILTER (WHERE channel = 'Marketplace') AS tm
      FROM m GROUP BY sku)""", f"""
SELECT CAST(top.rk AS INT) AS revenue_rank, top.sku, {S.money('top.revenue')} AS revenue,
       a.bm AS base_mean_margin_pct, a.tm AS target_mean_margin_pct, a.bm - a.tm AS margin_gap
FROM top LEFT JOIN a ON a.sku = top.sku""")

CHANNEL_PRICE_GAP_BY_CATEGORY_SQL = S.with_clean_and(_PAIRS, f"""
SELECT category, count(*) AS skus, avg({S.frac('t_p - b_p', 'b_p')}) AS mean_price_gap,
       max({S.frac('t_p - b_p', 'b_p')}) AS max_price_gap
FROM pairs WHERE b_n > 0 AND t_n > 0 GROUP BY category""")

CATEGORY_SCORECARD_SQL = S.with_clean_and("""
g AS (SELECT category, sum(rev) AS r, sum(cost) AS c, sum(platform_fee) AS f, count(*) FILTER (WHERE return_flag) AS ret,
             count(*) AS n FROM sales GROUP BY category)""", f"""
SELECT category, {S.money('r')} AS total_revenue, {S.frac('r - c - f', 'r')} AS gross_margin,
       {S.frac('ret', 'n')} AS return_rate,
       CAST(rank() OVER (ORDER BY r DESC) AS INT) AS revenue_rank,
       CASE WHEN r <> 0 THEN CAST(rank() OVER (ORDER BY {S.frac('r - c - f', 'r')} DESC NULLS LAST) AS INT) END
         AS margin_rank
FROM g""")

MARGIN_FLOOR_AUDIT_SQL = S.with_clean_and("""
f AS (SELECT CAST((1 - max(avg_fee_pct) - 0.10) * 10000 AS BIGINT) AS l FROM channel_terms
      WHERE channel = 'Marketplace'),
p AS (SELECT c.*, k.cost_of_goods AS cost,
             CAST((CAST(k.cost_of_goods * 1000000 AS BIGINT) + l - 1) // l AS DECIMAL(14,2)) * 0.01 AS floor_price
      FROM clean c JOIN product_catalog k ON k.sku = c.sku, f WHERE c.channel = 'Marketplace' AND l > 0)""", f"""
SELECT sku, cost AS cost_of_goods, CAST(floor_price AS DECIMAL(12,2)) AS floor_price,
       min(unit_price) AS lowest_price, count(*) AS orders,
       count(*) FILTER (WHERE unit_price < floor_price) AS orders_below_floor,
       {S.money('sum(CASE WHEN unit_price < floor_price THEN (floor_price - unit_price) * units_sold ELSE 0 END)')}
           AS shortfall
FROM p GROUP BY ALL""")

CHANNEL_COMPARISON_PAGE_SQL = S.with_clean_and("""
chosen AS (SELECT *, CAST(year(order_date) AS INT) AS order_year FROM sales WHERE order_date IS NOT NULL
           UNION ALL SELECT *, NULL FROM sales),
fee AS (SELECT max(avg_fee_pct) AS f FROM channel_terms WHERE channel = 'Marketplace'),
sides AS (
  SELECT order_year, sku, category, cost_of_goods AS c,
         sum(rev) FILTER (WHERE channel = 'Website') AS b_r, sum(rev) FILTER (WHERE channel = 'Marketplace') AS t_r,
         sum(rev - cost - platform_fee) FILTER (WHERE channel = 'Website') AS b_m,
         sum(rev - cost - platform_fee) FILTER (WHERE channel = 'Marketplace') AS t_m,
         max(unit_price) FILTER (WHERE channel = 'Website') AS b_p,
         max(unit_price) FILTER (WHERE channel = 'Marketplace') AS t_p
  FROM chosen GROUP BY ALL),
priced AS (SELECT *, c * b_p AS num, c - f * b_p AS den FROM sides, fee)""", f"""
SELECT order_year, sku, category, {S.frac('b_m', 'b_r')} AS base_margin, {S.frac('t_m', 't_r')} AS target_margin,
       b_p AS base_price, t_p AS target_price,
       CASE WHEN t_p IS NOT NULL AND den > 0 THEN {S.frac('num', 'den', in_scale=6)} END AS required_target_price,
       CASE WHEN t_p IS NOT NULL AND den > 0
            THEN {S.frac('num - t_p * den', 't_p * den', in_scale=8)} END AS target_price_uplift
FROM priced""")
