"""Delimited-text and database sources, and file sinks.

Deliveries are read with their declared schema: no inference pass, and a record
that does not fit stops the load.  CSV line ends may be LF or CRLF, and a file
that holds only its header yields an empty table of the declared types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def load_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Typed load: header skipped, columns bound by position, malformed records fail the job."""
    return (spark.read.schema(schema)
            .option("header", True)
            .option("mode", "FAILFAST")
            .option("enforceSchema", True)
            .csv(path))


def load_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Column names from the header and types guessed from the values (an extra pass over the data)."""
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


def read_jdbc(spark: SparkSession, url: str, table: str, *, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int = 8, predicates: list[str] | None = None,
              properties: dict | None = None) -> DataFrame:
    """A whole database table, split into parallel reads.

    Either a numeric ``partition_column`` with bounds (one range per task) or a
    list of ``predicates`` (one WHERE clause per task) splits the read; without
    either the table arrives through a single connection.
    """
    props = dict(properties or {})
    if predicates:
        return spark.read.jdbc(url, table, predicates=predicates, properties=props)
    if partition_column is not None:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions,
                               properties=props)
    return spark.read.jdbc(url, table, properties=props)


def export_csv(df: DataFrame, path: str) -> None:
    """Write with a header row and no index column, one part file per task.

    Values are written exactly: Spark's CSV writer would otherwise trim leading
    and trailing spaces, which are part of raw codes such as a mistyped SKU.
    """
    (df.write.mode("overwrite").option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def store_table(df: DataFrame, path: str, name: str | None = None,
                partition_by: list[str] | None = None, database: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and, if ``name`` is given, register it under that name
    (in ``database`` when given, which is created if missing).

    Returns the stored table read back, so later steps start from the files and
    not from the lineage that produced them.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    spark = df.sparkSession
    if name:
        qualified = f"`{name}`"
        if database:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
            qualified = f"`{database}`.`{name}`"
        # an external table: dropping its name leaves the files alone; a managed one would lose its rows
        if spark.catalog.tableExists(qualified):
            if spark.catalog.getTable(qualified).tableType == "MANAGED":
                raise ValueError(f"{qualified} is a managed table; store under another name or database")
            spark.sql(f"DROP TABLE {qualified}")
        spark.catalog.createTable(qualified.replace("`", ""), path=path, source="parquet")
        if partition_by:
            spark.sql(f"MSCK REPAIR TABLE {qualified}")
        return spark.table(qualified)
    return spark.read.parquet(path)
