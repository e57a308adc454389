"""Revenue, units, discount and margin over calendar time.

Every operator aggregates first; windows (lag, running totals, shares) run only on
the aggregated rows, whose count is bounded by channels x months or categories x
months, never on order rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import sqltext as S
from ..functions.aggregates import order_net_revenue, order_revenue, order_totals
from ..functions.dates import month_start
from ..functions.money import as_sum_money, fraction, round_ratio
from .enrich import sku_totals


def _year_month(df: DataFrame) -> DataFrame:
    return df.withColumns({"order_year": F.year("order_date"), "order_month": F.month("order_date")})


def _dated(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("order_date").isNotNull())


def monthly_revenue_by_channel(orders: DataFrame) -> DataFrame:
    """Gross revenue per channel and calendar month; undated orders form their own month."""
    return (_year_month(orders).groupBy("channel", "order_year", "order_month")
            .agg(as_sum_money(F.sum(order_revenue())).alias("revenue")))


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Gross revenue per calendar month over dated orders, all channels."""
    return (_year_month(_dated(orders)).groupBy("order_year", "order_month")
            .agg(as_sum_money(F.sum(order_revenue())).alias("revenue")))


def mom_revenue_growth(orders: DataFrame) -> DataFrame:
    """Growth against the nearest earlier month that had orders (months without orders are skipped)."""
    monthly = monthly_revenue(orders)
    w = Window.orderBy("order_year", "order_month")
    prev = F.lag("revenue").over(w)
    return (monthly.withColumn("prev_month_revenue", prev)
            .withColumn("mom_growth_pct",
                        round_ratio(F.col("revenue") - F.col("prev_month_revenue"),
                                    F.col("prev_month_revenue"))))


def running_units_by_channel(orders: DataFrame) -> DataFrame:
    """Monthly units per channel with a running total that never resets at a year end."""
    monthly = (_year_month(_dated(orders)).groupBy("channel", "order_year", "order_month")
               .agg(F.sum("units_sold").cast("bigint").alias("monthly_units")))
    w = (Window.partitionBy("channel").orderBy("order_year", "order_month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.withColumn("running_total_units", F.sum("monthly_units").over(w).cast("bigint"))


def monthly_net_revenue_by_channel(orders: DataFrame) -> DataFrame:
    """Revenue after discounts and platform fees per month start and channel."""
    return (_dated(orders).groupBy(month_start(F.col("order_date")).alias("month_start"), "channel")
            .agg(as_sum_money(F.sum(order_net_revenue())).alias("net_revenue")))


def channel_mix_by_month(orders: DataFrame) -> DataFrame:
    """Each channel's share of the month's gross revenue."""
    monthly = (_dated(orders).groupBy(month_start(F.col("order_date")).alias("month_start"), "channel")
               .agg(as_sum_money(F.sum(order_revenue())).alias("revenue")))
    month_total = F.sum("revenue").over(Window.partitionBy("month_start"))
    return monthly.withColumn("month_share", fraction(F.col("revenue"), month_total))


def discount_rate_by_month_channel(orders: DataFrame) -> DataFrame:
    """How often and how deeply each channel discounts, per calendar month."""
    t = (_year_month(_dated(orders)).groupBy("order_year", "order_month", "channel")
         .agg(*order_totals()))
    return t.select(
        "order_year", "order_month", "channel", "orders", "discounted_orders",
        as_sum_money(F.col("discounts")).alias("discount_total"),
        as_sum_money(F.col("revenue")).alias("revenue"),
        fraction(F.col("discounts"), F.col("revenue")).alias("discount_share"))


def category_seasonality(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Gross revenue per month start and category; the same month of two years stays apart."""
    t = sku_totals(_dated(orders), catalog, by=[month_start(F.col("order_date")).alias("month_start")],
                   columns=("category",))
    return (t.groupBy("month_start", "category")
            .agg(as_sum_money(F.sum("revenue")).alias("revenue")))


def year_over_year_category_revenue(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Category revenue per month beside the same month one year earlier."""
    t = sku_totals(_year_month(_dated(orders)), catalog, by=["order_year", "order_month"],
                   columns=("category",))
    cur = (t.groupBy("category", "order_year", "order_month")
           .agg(as_sum_money(F.sum("revenue")).alias("revenue")))
    prev = cur.select("category", (F.col("order_year") + 1).alias("order_year"), "order_month",
                      F.col("revenue").alias("prev_year_revenue"))
    out = cur.join(prev, ["category", "order_year", "order_month"], "left")
    return out.withColumn(
        "yoy_growth_pct",
        round_ratio(F.col("revenue") - F.col("prev_year_revenue"), F.col("prev_year_revenue")))


def monthly_margin_trend_by_channel(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """After-fee margin per month start and channel over sales with a catalog SKU."""
    t = sku_totals(_dated(orders), catalog,
                   by=[month_start(F.col("order_date")).alias("month_start"), "channel"],
                   columns=("cost_of_goods",))
    g = t.groupBy("month_start", "channel").agg(
        F.sum("revenue").alias("revenue"), F.sum("cost").alias("cost"), F.sum("fees").alias("fees"))
    return g.select(
        "month_start", "channel", as_sum_money(F.col("revenue")).alias("revenue"),
        round_ratio(F.col("revenue") - F.col("cost") - F.col("fees"), F.col("revenue"))
        .alias("margin_pct"))


def month_calendar(dates: DataFrame) -> DataFrame:
    """One row per month start over a date dimension."""
    return dates.select(month_start(F.col("date")).alias("month_start")).distinct()


def months_of_years(monthly: DataFrame) -> DataFrame:
    """Every month start from January of the first year to December of the last year of ``monthly``."""
    years = monthly.agg(F.min(F.year("month_start")).alias("_y0"), F.max(F.year("month_start")).alias("_y1"))
    return years.where(F.col("_y0").isNotNull()).select(F.explode(F.sequence(
        F.make_date(F.col("_y0"), F.lit(1), F.lit(1)), F.make_date(F.col("_y1"), F.lit(12), F.lit(1)),
        F.expr("INTERVAL 1 MONTH"))).alias("month_start"))


def calendar_mom_growth(orders: DataFrame, dates: DataFrame | None = None, by=(),
                        filters: dict | None = None) -> DataFrame:
    """Growth against the previous calendar month; an empty month is a real gap.

    Without ``by``, months come from the date dimension (or, when ``dates`` is
    None, from the calendar years of the orders themselves, which is the same
    set of years and needs no second pass), so every month of the calendar years
    appears: a month without sales after one with sales shows
    growth -1 and the month after it has no previous revenue.  With ``by`` keys
    (a channel, a category column present on ``orders``), each group gets its
    months with sales and the month after each of them, which are the only
    months whose growth is defined.  ``filters`` (column -> allowed values) on
    ``order_year`` or ``order_month`` are applied after the previous month is
    found, so a filtered month still compares with the month before it; other
    filters apply to the orders.
    """
    filters = dict(filters or {})
    calendar_filters = {k: filters.pop(k) for k in ("order_year", "order_month") if k in filters}
    o = _dated(orders)
    for col, values in filters.items():
        o = o.where(F.col(col).isin(list(values)))
    revenue = (o.groupBy(*by, month_start(F.col("order_date")).alias("month_start"))
               .agg(as_sum_money(F.sum(order_revenue())).alias("revenue")))
    prev = revenue.select(*by, F.add_months("month_start", 1).alias("month_start"),
                          F.col("revenue").alias("prev_revenue"))
    calendar = month_calendar(dates) if dates is not None else months_of_years(revenue)
    if by:
        last = calendar.agg(F.max("month_start")).scalar()
        months = (revenue.select(*by, "month_start")
                  .unionByName(prev.select(*by, "month_start").where(F.col("month_start") <= last))
                  .distinct())
    else:
        months = calendar
    keys = [*by, "month_start"]
    out = months.join(revenue, keys, "left").join(prev, keys, "left")
    for col, values in calendar_filters.items():
        part = F.year("month_start") if col == "order_year" else F.month("month_start")
        out = out.where(part.isin(list(values)))
    current = F.coalesce(F.col("revenue"), F.lit(0).cast("decimal(38,2)"))
    return out.select(*keys, "revenue", "prev_revenue",
                      fraction(current - F.col("prev_revenue"), F.col("prev_revenue")).alias("growth"))


# Reference SQL (DuckDB) stating what each report above returns -----------------------------------

MONTHLY_REVENUE_BY_CHANNEL_SQL = S.with_clean(f"""
SELECT channel, CAST(year(order_date) AS INT) AS order_year, CAST(month(order_date) AS INT) AS order_month,
       {S.money('sum(rev)')} AS revenue
FROM clean GROUP BY ALL""")

MOM_REVENUE_GROWTH_SQL = S.with_clean_and("""
m AS (SELECT CAST(year(order_date) AS INT) AS order_year, CAST(month(order_date) AS INT) AS order_month,
             sum(rev) AS revenue
      FROM clean WHERE order_date IS NOT NULL GROUP BY ALL),
g AS (SELECT *, lag(revenue) OVER (ORDER BY order_year, order_month) AS prev FROM m)""", f"""
SELECT order_year, order_month, {S.money('revenue')} AS revenue, {S.money('prev')} AS prev_month_revenue,
       {S.round2('revenue - prev', 'prev')} AS mom_growth_pct
FROM g""")

RUNNING_UNITS_BY_CHANNEL_SQL = S.with_clean_and("""
m AS (SELECT channel, CAST(year(order_date) AS INT) AS order_year, CAST(month(order_date) AS INT) AS order_month,
             CAST(sum(units_sold) AS BIGINT) AS monthly_units
      FROM clean WHERE order_date IS NOT NULL GROUP BY ALL)""", """
SELECT *, CAST(sum(monthly_units) OVER (PARTITION BY channel ORDER BY order_year, order_month
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total_units
FROM m""")

MONTHLY_NET_REVENUE_BY_CHANNEL_SQL = S.with_clean(f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start, channel,
       {S.money('sum(rev - discount_amount - platform_fee)')} AS net_revenue
FROM clean WHERE order_date IS NOT NULL GROUP BY ALL""")

CHANNEL_MIX_BY_MONTH_SQL = S.with_clean_and("""
m AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start, channel, sum(rev) AS revenue
      FROM clean WHERE order_date IS NOT NULL GROUP BY ALL),
t AS (SELECT *, sum(revenue) OVER (PARTITION BY month_start) AS month_total FROM m)""", f"""
SELECT month_start, channel, {S.money('revenue')} AS revenue, {S.frac('revenue', 'month_total')} AS month_share
FROM t""")

DISCOUNT_RATE_BY_MONTH_CHANNEL_SQL = S.with_clean_and("""
m AS (SELECT CAST(year(order_date) AS INT) AS order_year, CAST(month(order_date) AS INT) AS order_month,
             channel, count(*) AS orders, count_if(discount_amount > 0) AS discounted_orders,
             sum(discount_amount) AS d, sum(rev) AS r
      FROM clean WHERE order_date IS NOT NULL GROUP BY ALL)""", f"""
SELECT order_year, order_month, channel, CAST(orders AS BIGINT) AS orders,
       CAST(discounted_orders AS BIGINT) AS discounted_orders, {S.money('d')} AS discount_total,
       {S.money('r')} AS revenue, {S.frac('d', 'r')} AS discount_share
FROM m""")

CATEGORY_SEASONALITY_SQL = S.with_clean(f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start, category, {S.money('sum(rev)')} AS revenue
FROM sales WHERE order_date IS NOT NULL GROUP BY ALL""")

YEAR_OVER_YEAR_CATEGORY_REVENUE_SQL = S.with_clean_and("""
m AS (SELECT category, CAST(year(order_date) AS INT) AS order_year, CAST(month(order_date) AS INT) AS order_month,
             sum(rev) AS revenue
      FROM sales WHERE order_date IS NOT NULL GROUP BY ALL)""", f"""
SELECT a.category, a.order_year, a.order_month, {S.money('a.revenue')} AS revenue,
       {S.money('b.revenue')} AS prev_year_revenue,
       {S.round2('a.revenue - b.revenue', 'b.revenue')} AS yoy_growth_pct
FROM m a LEFT JOIN m b
  ON a.category = b.category AND b.order_year = a.order_year - 1 AND a.order_month = b.order_month""")

MONTHLY_MARGIN_TREND_BY_CHANNEL_SQL = S.with_clean_and("""
m AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start, channel, sum(rev) AS r,
             sum(cost) AS c, sum(platform_fee) AS f
      FROM sales WHERE order_date IS NOT NULL GROUP BY ALL)""", f"""
SELECT month_start, channel, {S.money('r')} AS revenue, {S.round2('r - c - f', 'r')} AS margin_pct FROM m""")

CALENDAR_MOM_GROWTH_SQL = S.with_clean_and("""
yrs AS (SELECT min(year(order_date)) AS y0, max(year(order_date)) AS y1 FROM clean WHERE order_date IS NOT NULL),
months AS (SELECT CAST(unnest(generate_series(make_date(y0, 1, 1), make_date(y1, 12, 1), INTERVAL 1 MONTH))
                  AS DATE) AS month_start FROM yrs WHERE y0 IS NOT NULL),
r AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start, sum(rev) AS revenue
      FROM clean WHERE order_date IS NOT NULL GROUP BY ALL)""", f"""
SELECT m.month_start, {S.money('cur.revenue')} AS revenue, {S.money('prev.revenue')} AS prev_revenue,
       {S.frac('coalesce(cur.revenue, 0) - prev.revenue', 'prev.revenue')} AS growth
FROM months m
LEFT JOIN r cur ON cur.month_start = m.month_start
LEFT JOIN r prev ON prev.month_start = CAST(m.month_start - INTERVAL 1 MONTH AS DATE)""")
