"""Catalog summaries: SKUs and styles per category, the SKUs of each style, drill-through labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALL_CATEGORIES = "All Categories"


def catalog_summary(catalog: DataFrame) -> DataFrame:
    """SKU and distinct style counts per category, plus a total row with a null category."""
    return (catalog.rollup("category")
            .agg(F.count(F.lit(1)).alias("sku_count"),
                 F.count_distinct("product_name").alias("style_count"))
            .select("category", "sku_count", "style_count"))


def style_variants(catalog: DataFrame) -> DataFrame:
    """The SKUs of each style name, sorted by code point and without repeats."""
    return catalog.groupBy("product_name").agg(
        F.count(F.lit(1)).alias("sku_count"),
        F.array_sort(F.collect_set("sku")).alias("skus"))


def selected_category_label(catalog: DataFrame, default: str = ALL_CATEGORIES) -> DataFrame:
    """The style's category when all its SKUs share one, else the all-categories label."""
    one = F.min("category") == F.max("category")
    return catalog.groupBy("product_name").agg(
        F.when(one, F.min("category")).otherwise(F.lit(default)).alias("category_label"))


# Reference SQL (DuckDB) stating what each summary above returns ----------------------------------

CATALOG_SUMMARY_SQL = """
SELECT category, count(*) AS sku_count, count(DISTINCT product_name) AS style_count
FROM product_catalog GROUP BY ROLLUP (category)"""

STYLE_VARIANTS_SQL = """
SELECT product_name, count(*) AS sku_count, list_sort(list_distinct(list(sku))) AS skus
FROM product_catalog GROUP BY product_name"""

SELECTED_CATEGORY_LABEL_SQL = """
SELECT product_name, CASE WHEN count(DISTINCT category) = 1 THEN min(category) ELSE 'All Categories' END
       AS category_label
FROM product_catalog GROUP BY product_name"""
