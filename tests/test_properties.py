"""Properties: cleaning ignores row order and partitioning; totals agree at every grain."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from channelyst.operators import reports, trends
from channelyst.operators.cleaning import clean_orders
from channelyst.operators.quality import null_counts
from channelyst.plans.star import date_dimension, star_join
from channelyst.sources.tables import Tables


def _sample(spark, folder):
    t = Tables(spark, folder)
    return t.orders.where(F.col("order_id").endswith("1")), t.terms, t.catalog


@settings(max_examples=4, deadline=None)
@given(seed=st.integers(0, 10_000), parts=st.integers(1, 9))
def test_cleaning_ignores_row_order_and_partitioning(spark, odd, seed, parts):
    raw, terms, _ = _sample(spark, odd)
    base = sorted(tuple(r) for r in clean_orders(raw, terms).collect())
    shuffled = raw.orderBy(F.rand(seed)).repartition(parts)
    assert sorted(tuple(r) for r in clean_orders(shuffled, terms).collect()) == base


def test_revenue_total_is_the_same_at_every_grain(spark, odd):
    raw, terms, catalog = _sample(spark, odd)
    o = clean_orders(raw, terms)
    total = reports.kpi_summary(o, catalog).first().total_revenue
    by_month = trends.monthly_revenue_by_channel(o).agg(F.sum("revenue")).first()[0]
    by_grain = reports.measures_by_month_channel_category(o, catalog).agg(F.sum("total_revenue")).first()[0]
    assert total == by_month == by_grain


def test_last_running_total_is_total_units(spark, odd):
    raw, terms, _ = _sample(spark, odd)
    o = clean_orders(raw, terms)
    run = trends.running_units_by_channel(o)
    last = run.groupBy("channel").agg(F.max("running_total_units").alias("last"))
    units = o.where(F.col("order_date").isNotNull()).groupBy("channel").agg(F.sum("units_sold").alias("u"))
    assert last.join(units, "channel").where(F.col("last") != F.col("u")).count() == 0


def test_parity_price_restores_the_base_margin(spark, sf001):
    from channelyst.operators.profitability import parity_price_all_skus

    t = Tables(spark, sf001)
    p = parity_price_all_skus(clean_orders(t.orders, t.terms), t.catalog, t.terms)
    fee = float(t.terms.where("channel = 'Marketplace'").first().avg_fee_pct)
    for r in p.where(F.col("required_target_price").isNotNull()).collect():
        c, b, price = float(r.cost_of_goods), float(r.base_price), r.required_target_price
        assert abs((price * (1 - fee) - c) / price - (b - c) / b) < 1e-9


def test_star_join_keeps_every_order_and_nulls_are_counted(spark, odd):
    raw, terms, catalog = _sample(spark, odd)
    o = clean_orders(raw, terms)
    star = star_join(o, catalog, terms, date_dimension(o))
    assert star.count() == o.count()
    nulls = {r.column_name: r.nulls for r in null_counts(raw).collect()}
    cleaned = {r.column_name: r.nulls for r in null_counts(o).collect()}
    assert nulls["discount_amount"] >= 0 and cleaned["discount_amount"] == 0 and cleaned["shipping_cost"] == 0
    assert isinstance(star.where(F.col("category").isNotNull()).agg(F.sum("cost_of_goods")).first()[0], Decimal)
