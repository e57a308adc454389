"""Report jobs: each reads one delivery folder and returns its report as a DataFrame.

Every job takes ``(spark, folder)`` where ``folder`` holds the delivered tables as
Parquet files named after the tables.  Jobs stay lazy; the caller decides where
the result goes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import parse_order_date
from ..operators import baskets as bk
from ..operators import catalog as cat
from ..operators import channels as ch
from ..operators import customers as cu
from ..operators import forecast as fc
from ..operators import pricing as pr
from ..operators import profitability as pf
from ..operators import quality as q
from ..operators import reports as rp
from ..operators import restatement as rs
from ..operators import return_risk as rr
from ..operators import sketches as sk
from ..operators import trends as tr
from ..operators.cleaning import canonical_channels
from ..operators.cleaning import clean_orders as clean
from ..sources.tables import Tables
from .star import date_dimension as dates_of
from .star import row_counts_against_expected as compare_counts
from .star import star_join as join_star

# Rows of a complete delivery of the retailer's first exports.
EXPECTED_ROWS = {"product_catalog": 170, "channel_terms": 2, "order_export": 10015}


def _clean(spark: SparkSession, folder: str, **kw) -> tuple[Tables, DataFrame]:
    t = Tables(spark, folder)
    return t, clean(t.orders, t.terms, **kw)


# cleaning and model ----------------------------------------------------------------------------

def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The clean orders, also published as the view ``clean_orders``."""
    orders = _clean(spark, folder)[1]
    orders.createOrReplaceTempView("clean_orders")
    return orders


def date_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return dates_of(_clean(spark, folder)[1])


def star_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean order with its product, channel and calendar attributes."""
    t, o = _clean(spark, folder, clean_first=True)
    joined = join_star(o, t.catalog.select("sku", "product_name", "category", "color", "cost_of_goods"),
                       t.terms.select("channel", "avg_fee_pct", "avg_shipping_cost"))
    added = [c for c in joined.columns if c not in o.columns]
    return joined.select(*o.columns, *added)


# trends ----------------------------------------------------------------------------------------

def monthly_revenue_by_channel(spark, folder):
    return tr.monthly_revenue_by_channel(_clean(spark, folder)[1])


def mom_revenue_growth(spark, folder):
    return tr.mom_revenue_growth(_clean(spark, folder)[1])


def running_units_by_channel(spark, folder):
    return tr.running_units_by_channel(_clean(spark, folder)[1])


def monthly_net_revenue_by_channel(spark, folder):
    return tr.monthly_net_revenue_by_channel(_clean(spark, folder)[1])


def channel_mix_by_month(spark, folder):
    return tr.channel_mix_by_month(_clean(spark, folder)[1])


def discount_rate_by_month_channel(spark, folder):
    return tr.discount_rate_by_month_channel(_clean(spark, folder)[1])


def category_seasonality(spark, folder):
    t, o = _clean(spark, folder)
    return tr.category_seasonality(o, t.catalog)


def year_over_year_category_revenue(spark, folder):
    t, o = _clean(spark, folder)
    return tr.year_over_year_category_revenue(o, t.catalog)


def monthly_margin_trend_by_channel(spark, folder):
    t, o = _clean(spark, folder)
    return tr.monthly_margin_trend_by_channel(o, t.catalog)


def calendar_mom_growth(spark, folder):
    return tr.calendar_mom_growth(_clean(spark, folder)[1])


# channels, categories, styles, SKUs ------------------------------------------------------------

def return_rate_by_channel(spark, folder):
    return ch.return_rate_by_channel(_clean(spark, folder)[1])


def aov_by_channel(spark, folder):
    return ch.aov_by_channel(_clean(spark, folder)[1])


def channel_revenue_share(spark, folder):
    return ch.channel_revenue_share(_clean(spark, folder)[1])


def aov_by_category(spark, folder):
    t, o = _clean(spark, folder)
    return ch.aov_by_category(o, t.catalog)


def return_rate_matrix(spark, folder):
    t, o = _clean(spark, folder)
    return ch.return_rate_matrix(o, t.catalog, t.terms)


def return_rate_by_style(spark, folder):
    t, o = _clean(spark, folder)
    return ch.return_rate_by_style(o, t.catalog)


def return_rate_by_color(spark, folder):
    t, o = _clean(spark, folder)
    return ch.return_rate_by_color(o, t.catalog)


def returned_revenue_by_category(spark, folder):
    t, o = _clean(spark, folder)
    return ch.returned_revenue_by_category(o, t.catalog)


def units_per_order_by_category(spark, folder):
    t, o = _clean(spark, folder)
    return ch.units_per_order_by_category(o, t.catalog)


def sku_channel_coverage(spark, folder):
    t, o = _clean(spark, folder)
    return ch.sku_channel_coverage(o, t.catalog, t.terms)


def channel_affinity(spark, folder):
    t, o = _clean(spark, folder)
    return ch.channel_affinity(o, t.catalog)


def top_skus_by_revenue(spark, folder):
    t, o = _clean(spark, folder)
    return ch.top_skus_by_revenue(o, t.catalog)


def sku_abc_classification(spark, folder):
    t, o = _clean(spark, folder)
    return ch.sku_abc_classification(o, t.catalog)


# margins and prices ----------------------------------------------------------------------------

def gross_margin_by_category(spark, folder):
    t, o = _clean(spark, folder)
    return pf.gross_margin_by_category(o, t.catalog)


def category_margin_after_fees(spark, folder):
    t, o = _clean(spark, folder)
    return pf.category_margin_after_fees(o, t.catalog)


def category_channel_margin(spark, folder):
    t, o = _clean(spark, folder)
    return pf.category_channel_margin(o, t.catalog)


def style_channel_margin(spark, folder):
    t, o = _clean(spark, folder)
    return pf.style_channel_margin(o, t.catalog)


def discount_margin_impact(spark, folder):
    t, o = _clean(spark, folder)
    return pf.discount_margin_impact(o, t.catalog)


def discount_margin_cost(spark, folder):
    t, o = _clean(spark, folder)
    return pf.discount_margin_cost(o, t.catalog)


def sku_channel_profitability(spark, folder):
    t, o = _clean(spark, folder)
    return pf.sku_channel_profitability(o, t.catalog)


def margin_parity_price(spark, folder):
    t, o = _clean(spark, folder)
    return pf.margin_parity_price(o, t.catalog, t.terms)


def parity_price_all_skus(spark, folder):
    t, o = _clean(spark, folder)
    return pf.parity_price_all_skus(o, t.catalog, t.terms)


def channel_margin_summary(spark, folder):
    t, o = _clean(spark, folder)
    return pf.channel_margin_summary(o, t.catalog, t.terms)


def sku_profitability_report(spark, folder):
    t, o = _clean(spark, folder)
    return pf.sku_profitability_report(o, t.catalog, t.terms)


def top_sku_margin_gap(spark, folder):
    t, o = _clean(spark, folder)
    return pf.top_sku_margin_gap(o, t.catalog)


def channel_price_gap_by_category(spark, folder):
    t, o = _clean(spark, folder)
    return pf.channel_price_gap_by_category(o, t.catalog)


def category_scorecard(spark, folder):
    t, o = _clean(spark, folder)
    return pf.category_scorecard(o, t.catalog)


def price_change_history(spark, folder):
    return pr.price_change_history(_clean(spark, folder)[1])


def markup_prices(spark, folder):
    return pr.markup_prices(Tables(spark, folder).catalog)


def channel_price_list(spark, folder):
    return pr.channel_price_list(Tables(spark, folder).catalog)


def build_variant_catalog(spark, folder):
    t = Tables(spark, folder)
    return pr.build_variant_catalog(t.styles, t.colors)


def new_style_price_list(spark, folder):
    t = Tables(spark, folder)
    return pr.new_style_price_list(t.styles, t.colors, t.catalog)


def price_orders(spark, folder):
    """Re-price the clean orders of the two priced channels as if they arrived unpriced."""
    t, o = _clean(spark, folder)
    unpriced = o.select("order_id", "sku", "channel", "units_sold",
                        (F.col("discount_amount") > 0).alias("discounted"))
    return pr.price_orders(unpriced, t.catalog, t.terms)


# report measures -------------------------------------------------------------------------------

def kpi_summary(spark, folder):
    t, o = _clean(spark, folder)
    return rp.kpi_summary(o, t.catalog)


def report_measures_by_selection(spark, folder):
    t, o = _clean(spark, folder)
    return rp.report_measures_by_selection(o, t.catalog)


def channel_comparison_page(spark, folder):
    t, o = _clean(spark, folder)
    return pf.channel_comparison_page(o, t.catalog, t.terms)


def measures_by_month_channel_category(spark, folder):
    t, o = _clean(spark, folder)
    return rp.measures_by_month_channel_category(o, t.catalog)


def style_color_drilldown(spark, folder):
    t, o = _clean(spark, folder)
    return rp.style_color_drilldown(o, t.catalog)


def revenue_cube(spark, folder):
    t, o = _clean(spark, folder)
    return rp.revenue_cube(o, t.catalog)


def selected_category_label(spark, folder):
    return cat.selected_category_label(Tables(spark, folder).catalog)


def catalog_summary(spark, folder):
    return cat.catalog_summary(Tables(spark, folder).catalog)


def style_variants(spark, folder):
    return cat.style_variants(Tables(spark, folder).catalog)


# profiling and audits --------------------------------------------------------------------------

def order_quality_profile(spark, folder):
    t = Tables(spark, folder)
    return q.order_quality_profile(t.orders, t.catalog)


def table_overview(spark, folder):
    return q.table_overview(Tables(spark, folder).orders)


def numeric_summary(spark, folder):
    return q.numeric_summary(Tables(spark, folder).orders)


def order_null_counts(spark, folder):
    t = Tables(spark, folder)
    return q.order_null_counts(t.orders, t.terms)


def value_counts(spark, folder):
    return q.value_counts(Tables(spark, folder).orders)


def constraint_violations(spark, folder):
    t = Tables(spark, folder)
    return q.constraint_violations(t.orders, t.catalog, t.terms)


def date_format_violations(spark, folder):
    return q.date_format_violations(Tables(spark, folder).orders)


def orphan_sku_orders(spark, folder):
    t, o = _clean(spark, folder)
    return q.orphan_sku_orders(o, t.catalog)


def orphan_sku_repair(spark, folder):
    t, o = _clean(spark, folder)
    return q.orphan_sku_repair(o, t.catalog)


def margin_floor_audit(spark, folder):
    t, o = _clean(spark, folder)
    return pf.margin_floor_audit(o, t.catalog, t.terms)


def channel_label_mapping(spark, folder):
    t = Tables(spark, folder)
    return q.channel_label_mapping(t.orders, t.terms)


def platform_fee_audit(spark, folder):
    t, o = _clean(spark, folder)
    return q.platform_fee_audit(o, t.terms)


def late_export_audit(spark, folder):
    """Each order's latest date and channel beside its first export time, in one aggregation per order."""
    t = Tables(spark, folder)
    orders = t.orders.where("order_id is not null").groupBy("order_id").agg(
        F.min("exported_at").alias("first_exported_at"),
        F.max(F.struct("exported_at", "order_date", "channel")).alias("latest"))
    latest = orders.select("first_exported_at", parse_order_date(F.col("latest.order_date")).alias("order_date"), "latest.channel")
    return q.late_export_audit(canonical_channels(latest, t.terms))


def order_revision_log(spark, folder):
    return q.order_revision_log(Tables(spark, folder).orders)


def export_batch_summary(spark, folder):
    return q.export_batch_summary(Tables(spark, folder).orders)


def month_close_restatement(spark, folder):
    t = Tables(spark, folder)
    return rs.month_close_restatement(t.orders, t.terms)


def row_counts_against_expected(spark, folder, expected=EXPECTED_ROWS):
    t = Tables(spark, folder)
    return compare_counts({"product_catalog": t.catalog, "channel_terms": t.terms, "order_export": t.orders}, expected)


# customers and demand ----------------------------------------------------------------------------

def customer_acquisition_by_channel(spark, folder):
    t, o = _clean(spark, folder)
    return cu.customer_acquisition_by_channel(o, t.customers)


def customer_cohort_retention(spark, folder):
    t, o = _clean(spark, folder)
    return cu.customer_cohort_retention(o, t.customers)


def customer_reorder_survival(spark, folder):
    t, o = _clean(spark, folder)
    return cu.customer_reorder_survival(o, t.customers)


def price_gap_at_order_time(spark, folder):
    t, o = _clean(spark, folder)
    return pr.price_gap_at_order_time(o, t.catalog)


def customer_return_profile(spark, folder):
    t, o = _clean(spark, folder)
    return cu.customer_return_profile(o, t.customers)


def products_bought_together(spark, folder):
    t, o = _clean(spark, folder)
    return bk.products_bought_together(o, t.catalog, t.customers)


def return_risk_model(spark, folder):
    t, o = _clean(spark, folder)
    return rr.return_risk_model(o, t.catalog)


def sku_demand_forecast(spark, folder):
    t, o = _clean(spark, folder)
    return fc.sku_demand_forecast(o, t.catalog)


# sketches --------------------------------------------------------------------------------------

def approx_distinct_skus_by_month(spark, folder):
    return sk.approx_distinct_skus_by_month(_clean(spark, folder)[1])


def approx_order_value_quantiles(spark, folder):
    return sk.approx_order_value_quantiles(_clean(spark, folder)[1])


def approx_top_skus(spark, folder):
    return sk.approx_top_skus(_clean(spark, folder)[1])
