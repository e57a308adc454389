"""Customer reports and restated months on a few made-up orders, worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D
from channelyst.operators.cleaning import clean_orders
from channelyst.operators.restatement import month_close_restatement

from .fixtures import order, tables, ts


def _order(order_id, day, channel, price, fee="0.00", flag="False", exported="2024-05-01", hour=2):
    return order(order_id, day, "A-01-1", channel, 1, price, None, None, fee, flag, ts(exported, hour))


def _customer_orders(spark):
    raw, _, terms = tables(spark, [
        _order("O1", "2024-01-05", "Website", "10.00"), _order("O2", "2024-03-05", "Website", "20.00", flag="True"),
        _order("O3", "2024-01-09", "Marketplace", "30.00", fee="4.50"), _order("O4", "2024-01-09", "Website", "40.00"),
        _order("O5", "2024-02-01", "Marketplace", "50.00", fee="7.50"), _order("O6", "2024-02-01", "Website", "60.00"),
        _order("O7", "no date", "Website", "70.00", flag="?")])
    accounts = spark.createDataFrame([("O1", 1), ("O2", 1), ("O3", 2), ("O4", 2), ("O5", 3), ("O6", None), ("O7", 3)],
                                     "order_id string, customer_id bigint")
    return clean_orders(raw, terms), accounts


def test_closed_months_keep_what_was_known(spark):
    raw, _, terms = tables(spark, [
        _order("O1", "2024-01-05", "Website", "90.00", exported="2024-01-06"),
        _order("O1", "2024-01-05", "Website", "100.00", exported="2024-02-05"),
        _order("O1", "2024-01-05", "Website", "50.00", exported="2024-02-10"),
        _order("O2", "2024-01-31", "Website", "10.00", exported="2024-02-06", hour=0),   # at the close, so too late
        _order("O3", "2024-01-31", "Website", "7.00", exported="2024-02-01"),
        _order("O3", "2024-02-01", "Website", "7.00", exported="2024-02-20")])            # moved to February
    got = sorted(tuple(r) for r in month_close_restatement(raw, terms).collect())
    assert got == [
        (dt.date(2024, 1, 1), "Website", 2, 2, D("107.00"), D("60.00"), D("-47.00")),
        (dt.date(2024, 2, 1), "Website", 1, 1, D("7.00"), D("7.00"), D("0.00"))]
