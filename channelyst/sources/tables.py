"""Reading the delivered tables from a folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``{folder}/{name}.parquet`` as a DataFrame; Parquet carries its own schema."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass
class Tables:
    """Lazy handles on one delivery of the retailer's tables."""

    spark: SparkSession
    folder: str

    def _get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def orders(self) -> DataFrame:
        return self._get("order_export")

    @property
    def catalog(self) -> DataFrame:
        return self._get("product_catalog")

    @property
    def terms(self) -> DataFrame:
        return self._get("channel_terms")

    @property
    def colors(self) -> DataFrame:
        return self._get("color_codes")

    @property
    def styles(self) -> DataFrame:
        return self._get("style_plan")

    @property
    def customers(self) -> DataFrame:
        return self._get("order_customers")
