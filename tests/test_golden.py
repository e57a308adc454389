"""Golden values on the nine-row fixture, worked out by hand in exact decimal arithmetic."""

from __future__ import annotations

from decimal import Decimal as D

from channelyst.operators import channels, profitability, reports, trends
from channelyst.operators.cleaning import clean_orders
from channelyst.plans.star import date_dimension

from .fixtures import tables


def _setup(spark):
    raw, catalog, terms = tables(spark)
    return clean_orders(raw, terms), catalog, terms


def test_headline_measures(spark):
    o, catalog, _ = _setup(spark)
    k = reports.kpi_summary(o, catalog).first()
    assert k.total_revenue == D("554.86") and k.total_cost == D("380.32") and k.net_revenue == D("510.66")
    assert k.return_rate == 0.25


def test_three_margins_rank_categories_differently(spark):
    o, catalog, _ = _setup(spark)
    q02 = {r.category: r.gross_margin_pct for r in profitability.gross_margin_by_category(o, catalog).collect()}
    assert q02 == {"Braids": D("35.02"), "Lace Wigs": D("31.57"), "Wigs": D("30.02")}
    a01 = {r.category: r.margin_pct for r in profitability.category_margin_after_fees(o, catalog).collect()}
    assert a01 == {"Braids": D("28.78"), "Wigs": D("27.84"), "Lace Wigs": D("23.93")}


def test_sku_channel_margins_and_parity(spark):
    o, catalog, terms = _setup(spark)
    q04 = {r.sku: (r.base_margin_pct, r.target_margin_pct)
           for r in profitability.sku_channel_profitability(o, catalog).collect()}
    assert q04 == {"A-01-1": (D("27.68"), D("20.46")), "B-01-1": (D("33.29"), D("22.45")),
                   "C-01-1": (D("30.26"), D("17.84"))}
    q11 = {r.sku: (r.required_target_price, r.uplift_pct)
           for r in profitability.margin_parity_price(o, catalog, terms).collect()}
    assert q11 == {"C-01-1": (D("165.61"), D("22.68")), "B-01-1": (D("19.34"), D("20.94")),
                   "A-01-1": (D("37.04"), D("19.54"))}


def test_growth_skips_empty_months_but_calendar_growth_does_not(spark):
    o, _, _ = _setup(spark)
    q06 = [(r.order_month, r.revenue, r.mom_growth_pct) for r in
           trends.mom_revenue_growth(o).orderBy("order_year", "order_month").collect()]
    assert q06 == [(1, D("88.97"), None), (2, D("76.95"), D("-13.51")), (4, D("363.95"), D("372.97")),
                   (5, D("24.99"), D("-93.13"))]
    cal = {r.month_start.month: r.growth for r in trends.calendar_mom_growth(o, date_dimension(o)).collect()}
    assert cal[3] == -1.0 and cal[4] is None
    assert date_dimension(o).count() == 366


def test_order_values_and_half_cent_rounding(spark):
    o, catalog, _ = _setup(spark)
    aov = {r.channel: r.avg_order_value for r in channels.aov_by_channel(o).collect()}
    assert aov == {"Website": D("71.38"), "Marketplace": D("65.99")}
    cat = {r.category: r.avg_order_value for r in channels.aov_by_category(o, catalog).collect()}
    assert cat == {"Lace Wigs": D("132.49"), "Wigs": D("53.23"), "Braids": D("38.48")}
    rr = {r.channel: r.return_rate_pct for r in channels.return_rate_by_channel(o).collect()}
    assert rr == {"Website": D("20.00"), "Marketplace": D("33.33")}


def test_discount_groups_and_running_units(spark):
    o, catalog, _ = _setup(spark)
    q09 = {r.discount_status: (r.order_count, r.gross_revenue, r.margin_pct)
           for r in profitability.discount_margin_impact(o, catalog).collect()}
    assert q09 == {"Discounted": (2, D("174.96"), D("22.75")), "Not Discounted": (6, D("379.90"), D("23.83"))}
    run = {}
    for r in trends.running_units_by_channel(o).orderBy("order_year", "order_month").collect():
        run.setdefault(r.channel, []).append(r.running_total_units)
    assert run == {"Website": [2, 5, 9, 10], "Marketplace": [1, 3, 4]}


def test_top_sku_mean_margin_differs_from_ratio_of_sums(spark):
    o, catalog, _ = _setup(spark)
    gap = {r.sku: r.base_mean_margin_pct for r in profitability.top_sku_margin_gap(o, catalog).collect()}
    assert round(gap["A-01-1"], 2) == 25.49


def test_report_filters(spark):
    o, catalog, terms = _setup(spark)
    web = reports.measures_at(o, catalog, by=("category",), filters={"channel": ["Website"]})
    got = {r.category: r.total_revenue for r in web.collect()}
    assert got == {"Wigs": D("98.97") + D("57.98") + D("24.99"), "Braids": D("44.97"), "Lace Wigs": D("129.99")}
    # price measures ignore the channel filter (D16)
    p = {r.sku: r.base_price for r in reports.price_measures(o, catalog, terms,
                                                             filters={"channel": ["Marketplace"]}).collect()}
    assert p["A-01-1"] == D("28.99")
    a = {r.sku: r.required_target_price for r in reports.price_measures(o, catalog, terms).collect()}
    assert a["A-01-PINK"] is None
    # a February filter still compares February with January
    feb = trends.calendar_mom_growth(o, date_dimension(o), filters={"order_month": [2]}).collect()
    assert len(feb) == 1 and feb[0].prev_revenue == D("88.97")
    by_channel = {(r.channel, r.month_start.month): r.growth
                  for r in trends.calendar_mom_growth(o, date_dimension(o), by=["channel"]).collect()}
    assert by_channel[("Marketplace", 3)] == -1.0 and by_channel[("Website", 3)] == -1.0


def test_quartiles_interpolate_and_preview(spark):
    from channelyst.operators.quality import numeric_summary, table_preview

    df = spark.createDataFrame([(1,), (2,), (3,)], "units_sold int")
    r = numeric_summary(df, columns=("units_sold",)).first()
    assert (r.q25, r.median, r.q75, r.mean, r.stddev) == (1.5, 2.0, 2.5, 2.0, 1.0)
    approx = numeric_summary(df, columns=("units_sold",), approximate=True).first()
    assert approx.median == 2.0
    assert [x.units_sold for x in table_preview(df, "units_sold", 2).collect()] == [1, 2]
