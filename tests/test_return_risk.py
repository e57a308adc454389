"""Return scores: better than the base rate where returns follow the product, and defined without any training order."""

from __future__ import annotations

from channelyst.operators.cleaning import clean_orders
from channelyst.operators.return_risk import log_loss, return_risk_model
from channelyst.plans import jobs

from .fixtures import order, tables, ts


def _scored(spark, rows):
    raw, catalog, terms = tables(spark, rows)
    return return_risk_model(clean_orders(raw, terms), catalog)


def _sale(k, sku, flag, day="2024-01-05", price="10.00"):
    return order(f"O{k}", day, sku, "Website", 1, price, None, None, "0.00", flag, ts("2024-02-01"))


def test_learns_which_product_comes_back(spark):
    # Made up: pink ones come back four times in five, the others once in twenty.
    rows = [_sale(k, "A-01-PINK" if k % 2 else "B-01-1", str(k // 2 % 5 > 0 if k % 2 else k // 2 % 20 == 0)) for k in range(2000)]
    rows += [_sale("x", "A-01-PINK", "?"), _sale("y", "no such", "False", day="no date", price=None), _sale("z", None, "False")]
    scored = _scored(spark, rows).cache()
    loss = log_loss(scored).first()
    assert loss.orders > 300 and loss.model < 0.75 * loss.base_rate
    got = {r.order_id: r for r in scored.collect()}
    assert len(got) == 2003 and all(0 < r.return_score < 1 for r in got.values())
    assert got["Ox"].returned is None and got["Ox"].return_score > 0.6 > 0.2 > got["O2"].return_score


def test_without_training_orders_or_returns(spark):
    assert [(r.return_score, r.base_rate) for r in _scored(spark, [_sale(k, "B-01-1", "?") for k in range(9)]).collect()] == [(None, None)] * 9
    assert {r.return_score for r in _scored(spark, [_sale(k, "B-01-1", "False") for k in range(30)]).collect()} == {0.0}


def test_scores_every_clean_order(spark, odd, sf001):
    for folder in (odd, sf001):
        scored = jobs.return_risk_model(spark, folder).cache()
        assert scored.count() == jobs.clean_orders(spark, folder).count()
        loss = log_loss(scored).first()
        assert loss.model < 1.05 * loss.base_rate
