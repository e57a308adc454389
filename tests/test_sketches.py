"""Approximate answers stay within their stated error of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from channelyst.operators import sketches
from channelyst.operators.cleaning import clean_orders
from channelyst.sources.tables import Tables


def _clean(spark, folder):
    t = Tables(spark, folder)
    return clean_orders(t.orders, t.terms)


def test_distinct_skus_within_five_percent(spark, sf001):
    o = _clean(spark, sf001)
    est = sketches.approx_distinct_skus_by_month(o)
    exact = (o.where(F.col("order_date").isNotNull())
             .groupBy(F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month"),
                      "channel").agg(F.count_distinct("sku").alias("exact")))
    rows = est.join(exact, ["order_year", "order_month", "channel"], "full").collect()
    assert rows and all(abs(r.distinct_skus_estimate - r.exact) <= 0.05 * r.exact for r in rows)


def test_quantiles_within_one_percent_of_rank(spark, sf001):
    o = _clean(spark, sf001).withColumn("v", (F.col("unit_price") * F.col("units_sold")).cast("double"))
    q = {r.channel: r for r in sketches.approx_order_value_quantiles(o).collect()}
    values = {}
    for r in o.select("channel", "v").collect():
        values.setdefault(r.channel, []).append(r.v)
    for ch, vs in values.items():
        n = len(vs)
        assert q[ch].orders == n
        for p, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(q[ch], name)
            assert sum(x < v for x in vs) / n <= p + 0.01
            assert sum(x <= v for x in vs) / n >= p - 0.01


def test_heavy_hitters(spark, sf001):
    o = _clean(spark, sf001)
    total = o.count()
    exact = {r.sku: r["count"] for r in o.groupBy("sku").count().collect()}
    got = {r.sku: r.estimated_orders for r in sketches.approx_top_skus(o).collect()}
    for sku, n in exact.items():
        if n >= 0.01 * total:
            assert sku in got and abs(got[sku] - n) <= 0.05 * n
        if n < 0.005 * total:
            assert sku not in got
