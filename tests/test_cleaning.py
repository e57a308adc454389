"""Cleaning rules on hand-made rows, including the awkward ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from channelyst.operators.cleaning import clean_orders

from .fixtures import ORDER_ROWS, order, tables, ts


def _clean(spark, rows):
    raw, _, terms = tables(spark, orders=rows)
    return {r.order_id: r for r in clean_orders(raw, terms).collect()}


def test_one_row_per_order_and_defaults(spark):
    out = _clean(spark, ORDER_ROWS)
    assert len(out) == 8
    assert out["O5"].order_date == dt.date(2024, 4, 3)
    assert out["O2"].discount_amount == D("0.00") and out["O2"].channel == "Marketplace"
    assert out["O3"].shipping_cost == D("6.50") and out["O3"].return_flag is True
    assert out["O5"].channel == "Website"


def test_latest_export_wins_whatever_the_row_order(spark):
    early = order("X", "2024-01-01", "A-01-1", "Website", 3, "28.99", "0.00", "6.50", "0.00", "False", ts("2024-01-02"))
    late = order("X", "2024-01-01", "A-01-1", "Website", 2, "28.99", "0.00", "6.50", "0.00", "True", ts("2024-02-10"))
    for rows in ([early, late], [late, early]):
        got = _clean(spark, rows)["X"]
        assert got.units_sold == 2 and got.return_flag is True


def test_bad_dates_become_null_and_rows_stay(spark):
    texts = ["2024-02-30", "13/04/2024", "3/4/2024", "2024-3-4", " 2024-01-01", "2024-01-01 10:00", ""]
    rows = [order(f"D{i}", t, "A-01-1", "Website", 1, "1.00", "0.00", "6.50", "0.00", "False", ts("2024-06-01"))
            for i, t in enumerate(texts)]
    out = _clean(spark, rows)
    assert len(out) == len(texts)
    assert all(r.order_date is None for r in out.values())


def test_channel_labels_and_flags(spark):
    labels = [" website ", "\tMarketplace\r\n", "Retail", "ＷＥＢＳＩＴＥ", "Market place"]
    flags = ["yes", "1", "TRUE", " True", ""]
    rows = [order(f"L{i}", "2024-01-01", "A-01-1", lab, 1, "1.00", "0.00", "6.50", "0.00", flag, ts("2024-01-02"))
            for i, (lab, flag) in enumerate(zip(labels, flags))]
    out = _clean(spark, rows)
    assert [out[f"L{i}"].channel for i in range(5)] == ["Website", "Marketplace", "Retail", "ＷＥＢＳＩＴＥ",
                                                         "Market place"]
    assert all(out[f"L{i}"].return_flag is None for i in range(5))


def test_shipping_default_keeps_decimal_type(spark):
    raw, _, terms = tables(spark)
    types = dict(clean_orders(raw, terms).dtypes)
    assert types["shipping_cost"] == "decimal(10,2)" and types["discount_amount"] == "decimal(10,2)"
    assert types["order_date"] == "date" and types["return_flag"] == "boolean"


def test_replayed_order_changes_nothing_else(spark):
    # made-up export: one order replayed many times, spread over several input partitions
    hot = [order("HOT", "2024-01-01", "A-01-1", "Website", 1, "28.99", "0.00", "6.50", "0.00", "False",
                 ts("2024-01-02", hour=h % 5)) for h in range(200)]
    raw, _, terms = tables(spark, orders=hot + ORDER_ROWS)
    once, _, _ = tables(spark, orders=hot[-1:] + ORDER_ROWS)
    replayed = sorted(tuple(r) for r in clean_orders(raw.repartition(7), terms).collect())
    assert replayed == sorted(tuple(r) for r in clean_orders(once, terms).collect()) and len(replayed) == 9


def test_unknown_channels_can_be_blanked_and_strict_dates_fail(spark):
    import pytest

    from channelyst.operators.cleaning import clean_rows

    rows = [order("U1", "2024-01-01", "A-01-1", "Retail", 1, "1.00", "0.00", "6.50", "0.00", "False", ts("2024-01-02")),
            order("U2", "2024-02-30", "A-01-1", "Website", 1, "1.00", "0.00", "6.50", "0.00", "False", ts("2024-03-02"))]
    raw, _, terms = tables(spark, orders=rows)
    got = {r.order_id: r.channel for r in clean_rows(raw, terms, unknown_channels="null").collect()}
    assert got == {"U1": None, "U2": "Website"}
    with pytest.raises(Exception, match="no accepted layout"):
        clean_rows(raw, terms, strict_dates=True).collect()


def test_replayed_order_is_cut_down_before_the_shuffle(spark):
    from channelyst.operators.cleaning import latest_per_key

    # made-up export: one order replayed a thousand times among a hundred ordinary orders
    hot = [order("HOT", "2024-01-01", "A-01-1", "Website", 1, "28.99", "0.00", "6.50", "0.00", "False",
                 ts("2024-01-02", hour=h % 7)) for h in range(1000)]
    plain = [order(f"N{i}", "2024-01-01", "A-01-1", "Website", 1, "1.00", "0.00", "6.50", "0.00", "False",
                   ts("2024-01-02")) for i in range(100)]
    raw, _, _ = tables(spark, orders=hot + plain)
    latest = latest_per_key(raw.repartition(5))
    plan = latest._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
    rows = latest.collect()
    assert len(rows) == 101 and {r.order_id: r.exported_at for r in rows}["HOT"].hour == 6


def test_enriched_export_compares_only_repeated_orders_in_full(spark, monkeypatch):
    from channelyst.operators import cleaning
    from channelyst.plans.pipeline import enriched_orders

    # made-up export: one order exported three times among fifty exported once
    rows = [order(f"N{i}", "2024-01-01", "A-01-1", "Website", 1, "1.00", "0.00", "6.50", "0.00", "False",
                  ts("2024-01-02")) for i in range(50)]
    rows += [order("R", "2024-01-01", "A-01-1", "Website", units, "1.00", "0.00", "6.50", "0.00", "False",
                   ts("2024-01-02", hour=hour)) for units, hour in ((1, 3), (3, 5), (2, 4))]
    compared, latest_per_key = [], cleaning.latest_per_key

    def counted(df, *args):
        compared.append(df.count())
        return latest_per_key(df, *args)

    monkeypatch.setattr(cleaning, "latest_per_key", counted)
    raw, catalog, terms = tables(spark, orders=rows)
    units = {r.order_id: r.units_sold for r in enriched_orders(raw.repartition(4), terms, catalog).collect()}
    assert units == {f"N{i}": 1 for i in range(50)} | {"R": 3}
    assert compared == [3]


def test_wide_rows_keep_the_same_exports_however_many_repeat(spark):
    from channelyst.operators.cleaning import latest_of_wide_rows, latest_per_key

    # made-up export: every third order comes again later, and two rows have no order id
    rows = [order(f"N{i}" if i else None, "2024-01-01", "A-01-1", "Website", 1 + hour, "1.00", "0.00", "6.50", "0.00",
                  "False", ts("2024-01-02", hour=hour)) for i in range(30) for hour in range(2 if i % 3 == 0 else 1)]
    raw, _, _ = tables(spark, orders=rows)
    expected = sorted(map(str, latest_per_key(raw).collect()))
    assert len(expected) == 30
    for limit in (0, 9, 10, 1000):
        assert sorted(map(str, latest_of_wide_rows(raw, max_repeated=limit).collect())) == expected


def test_cleaning_before_the_latest_export_is_chosen_gives_the_same_orders(spark):
    # made-up exports: replaced ones with odd dates and labels, copies, nulls, and rows without an order id
    rows = [order(key, day, "A-01-1", label, units, "1.00", None, None, "0.00", flag, ts("2024-01-02", hour=hour))
            for key in ("O1", "O2", None)
            for day, label, units, flag, hour in (("31.12.2023", "WEBSITE ", 1, "yes", 1), ("01/02/2024", "shop", 2, None, 2),
                                                  ("2024-01-03", None, None, "True", 3), ("2024-01-03", None, None, "True", 3))]
    rows.append(order("O3", None, None, "marketplace", 1, None, None, None, None, "False", None))
    for raw, _, terms in (tables(spark, orders=rows), tables(spark), tables(spark, orders=[])):
        expected = sorted(map(str, clean_orders(raw, terms, keep_exported_at=True).collect()))
        found = clean_orders(raw.repartition(3), terms, keep_exported_at=True, clean_first=True)
        assert sorted(map(str, found.collect())) == expected
