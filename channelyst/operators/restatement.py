"""Month-end figures as they were known at the close, beside today's."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import sqltext as S
from ..functions.aggregates import order_revenue
from ..functions.dates import month_start, utc_day
from ..functions.money import as_sum_money
from .cleaning import clean_rows

# A month closes when this many days of the next one have passed (UTC).
CLOSE_AFTER_DAYS = 5


def month_close_restatement(raw: DataFrame, terms: DataFrame, close_after_days: int = CLOSE_AFTER_DAYS) -> DataFrame:
    """Orders and revenue per month and channel as known at the month's close and now.

    Of the versions of an order that were exported between two closes, only the latest was ever known at
    a close.  The others go before the shuffle, which leaves one row per order and close at most.
    """
    day = utc_day(F.col("exported_at"))
    raw = raw.withColumn("_period", month_start(F.date_sub(day, close_after_days)))
    newest = Window.partitionBy("order_id", "_period").orderBy(F.col("exported_at").desc())
    known = raw.withColumn("_n", F.row_number().over(newest)).where("_n = 1")
    replaced = F.lead("_period").over(Window.partitionBy("order_id").orderBy("exported_at"))
    versions = (clean_rows(known.withColumn("_replaced", replaced), terms).where(F.col("order_date").isNotNull())
                .withColumn("month_start", month_start(F.col("order_date"))))
    # what is exported in period p is first known at the close of month p
    closed = ((F.col("_period") <= F.col("month_start"))
              & (F.col("_replaced").isNull() | (F.col("_replaced") > F.col("month_start"))))
    current = F.col("_replaced").isNull()
    revenue = lambda when: as_sum_money(F.coalesce(F.sum(F.when(when, order_revenue())), F.lit(0)))
    return (versions.where(closed | current).groupBy("month_start", "channel").agg(
                F.count_if(closed).alias("closed_orders"), F.count_if(current).alias("current_orders"),
                revenue(closed).alias("closed_revenue"), revenue(current).alias("current_revenue"))
            .withColumn("restatement", as_sum_money(F.col("current_revenue") - F.col("closed_revenue"))))


# Reference SQL (DuckDB): cleans the exports known at every close anew ---------------------------------

MONTH_CLOSE_RESTATEMENT_SQL = S.with_clean_and(f"""
months AS (SELECT DISTINCT CAST(date_trunc('month', {S.parsed_date('order_date')}) AS DATE) AS m FROM order_export),
at_close AS (
  SELECT m, e.* FROM months JOIN order_export e
    ON e.exported_at < CAST(m + INTERVAL 1 MONTH + INTERVAL 5 DAY AS TIMESTAMP)
  QUALIFY row_number() OVER (PARTITION BY m, order_id ORDER BY exported_at DESC) = 1),
closed AS (
  SELECT m, coalesce(k.canonical, a.channel) AS channel, count(*) AS n, sum(unit_price * units_sold) AS r
  FROM at_close a LEFT JOIN {S.CHANNEL_KEYS} k ON upper(trim(a.channel, {S.PAD})) = k.ck
  WHERE date_trunc('month', {S.parsed_date('order_date')}) = m GROUP BY ALL),
today AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS m, channel, count(*) AS n, sum(rev) AS r
  FROM clean WHERE order_date IS NOT NULL GROUP BY ALL)""", f"""
SELECT coalesce(c.m, t.m) AS month_start, coalesce(c.channel, t.channel) AS channel,
       coalesce(c.n, 0) AS closed_orders, coalesce(t.n, 0) AS current_orders,
       {S.money('coalesce(c.r, 0)')} AS closed_revenue, {S.money('coalesce(t.r, 0)')} AS current_revenue,
       {S.money('coalesce(t.r, 0) - coalesce(c.r, 0)')} AS restatement
FROM closed c FULL JOIN today t ON t.m = c.m AND t.channel = c.channel""")
