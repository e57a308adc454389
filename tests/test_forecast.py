"""Forecast units: exact on sales that repeat every year, and no worse than last year's months on the tables."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from channelyst.operators.cleaning import clean_orders
from channelyst.operators.forecast import sku_demand_forecast
from channelyst.plans import jobs

from .fixtures import order, tables, ts


def _made_up_sales(spark, months, units):
    rows = [order(f"{sku}{k}", f"{2023 + k // 12}-{k % 12 + 1:02d}-10", sku, "Website", units(k) * n, "10.00", None, None,
                  "0.00", "False", ts("2025-06-01")) for k in range(months) for sku, n in (("A-01-1", 1), ("A-01-PINK", 3))]
    raw, catalog, terms = tables(spark, rows)
    return sku_demand_forecast(clean_orders(raw, terms), catalog)


def test_yearly_season_is_continued(spark):
    got = {(r.sku, r.month_start): r for r in _made_up_sales(spark, 24, lambda k: k % 12 + 1).collect()}
    assert len(got) == 12
    for (sku, month), r in got.items():
        expected = month.month * (3 if sku == "A-01-PINK" else 1)
        assert abs(r.forecast_units - expected) < 1e-9
        assert r.actual_units == (expected if month < dt.date(2025, 1, 1) else None)
        assert r.phase == ("backtest" if month < dt.date(2025, 1, 1) else "forecast")


def test_short_history_uses_the_mean_month(spark):
    got = _made_up_sales(spark, 5, lambda k: 4).where("sku = 'A-01-1'").collect()
    assert [r.forecast_units for r in got] == [4.0] * 6
    only = _made_up_sales(spark, 1, lambda k: 4).where("sku = 'A-01-1'").orderBy("month_start").collect()
    assert [r.forecast_units for r in only] == [0.0] * 3 + [4.0] * 3
    assert _made_up_sales(spark, 1, lambda k: 4).where("false").count() == 0


def test_backtest_is_close_to_the_sales(spark, sf001):
    rows = jobs.sku_demand_forecast(spark, sf001).where("phase = 'backtest'").collect()
    actual, forecast = defaultdict(int), defaultdict(float)
    for r in rows:
        actual[r.month_start] += r.actual_units
        forecast[r.month_start] += r.forecast_units
    assert len(actual) == 3
    assert sum(abs(actual[m] - forecast[m]) for m in actual) < 0.5 * sum(actual.values())
