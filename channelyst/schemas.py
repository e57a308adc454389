"""Declared schemas of the delivered tables and of the clean order table."""

from __future__ import annotations

from pyspark.sql import types as T

ORDER_EXPORT = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("units_sold", T.IntegerType()),
    T.StructField("unit_price", T.DecimalType(10, 2)),
    T.StructField("discount_amount", T.DecimalType(10, 2)),
    T.StructField("shipping_cost", T.DecimalType(10, 2)),
    T.StructField("platform_fee", T.DecimalType(10, 2)),
    T.StructField("return_flag", T.StringType()),
    T.StructField("exported_at", T.TimestampType()),
])

PRODUCT_CATALOG = T.StructType([
    T.StructField("sku", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("color", T.StringType()),
    T.StructField("cost_of_goods", T.DecimalType(10, 2)),
])

CHANNEL_TERMS = T.StructType([
    T.StructField("channel", T.StringType()),
    T.StructField("avg_fee_pct", T.DecimalType(5, 4)),
    T.StructField("avg_shipping_cost", T.DecimalType(10, 2)),
])

COLOR_CODES = T.StructType([
    T.StructField("color", T.StringType()),
    T.StructField("color_code", T.StringType()),
    T.StructField("tier", T.StringType()),
])

STYLE_PLAN = T.StructType([
    T.StructField("style_code", T.StringType()),
    T.StructField("style_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("basic_cost", T.DecimalType(10, 2)),
    T.StructField("fashion_cost", T.DecimalType(10, 2)),
    T.StructField("colors", T.ArrayType(T.StringType())),
])

DELIVERED = {
    "order_export": ORDER_EXPORT,
    "product_catalog": PRODUCT_CATALOG,
    "channel_terms": CHANNEL_TERMS,
    "color_codes": COLOR_CODES,
    "style_plan": STYLE_PLAN,
}

CLEAN_COLUMNS = ("order_id", "order_date", "sku", "channel", "units_sold", "unit_price",
                 "discount_amount", "shipping_cost", "platform_fee", "return_flag")
