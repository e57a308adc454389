"""Jobs that store what they produce: ingest, enriched export, star model, merge and the nightly refresh.

Each job writes under a folder it is given (or a fresh one under the session's
shared checkpoint folder) and returns a small table describing what it stored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..functions import sqltext as S
from ..functions.aggregates import order_revenue
from ..functions.dates import utc_day
from ..functions.money import as_sum_money
from ..operators import profitability as pf
from ..operators import reports as rp
from ..operators import trends as tr
from ..operators.cleaning import clean_orders, clean_rows, latest_of_wide_rows
from ..operators.enrich import attach_products, order_metrics
from ..operators.quality import order_problems
from ..schemas import CLEAN_COLUMNS, DELIVERED
from ..sources.files import export_csv, load_csv, load_csv_inferred, store_table
from ..sources.tables import Tables
from . import upsert
from .star import build_star_model as store_star_model
from .star import row_counts
from .storage import new_run_folder

INGESTED = ("order_export", "product_catalog", "channel_terms")


def read_delivered(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One delivered table read with its declared schema (CSV: ``{name}.csv``, file or folder)."""
    schema = DELIVERED[name]
    if fmt == "csv":
        return load_csv(spark, f"{folder}/{name}.csv", schema)
    return spark.read.schema(schema).parquet(f"{folder}/{name}.parquet")


def ingest_exports(spark: SparkSession, source: str, target: str, fmt: str = "parquet",
                   database: str | None = None) -> DataFrame:
    """Store the order, catalog and channel exports by name, as delivered; rows per stored table.

    Nothing is dropped, repaired or deduplicated here.  The clean orders are
    published as the view ``clean_orders`` over the stored raw table.
    """
    stored = {name: store_table(read_delivered(spark, source, name, fmt), f"{target}/{name}", name,
                                database=database)
              for name in INGESTED}
    clean_orders(stored["order_export"], stored["channel_terms"]).createOrReplaceTempView("clean_orders")
    return row_counts(stored)


EXPORT_COLUMNS = (list(CLEAN_COLUMNS) + ["cost_of_goods", "revenue", "net_revenue", "cost",
                                         "gross_margin_pct", "category", "product_name"])
EXPORT_SCHEMA = (
    "order_id string, order_date date, sku string, channel string, units_sold int, "
    "unit_price decimal(10,2), discount_amount decimal(10,2), shipping_cost decimal(10,2), "
    "platform_fee decimal(10,2), return_flag boolean, cost_of_goods decimal(10,2), "
    "revenue decimal(21,2), net_revenue decimal(23,2), cost decimal(21,2), gross_margin_pct double, "
    "category string, product_name string")


def enriched_orders(raw: DataFrame, terms: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every clean order with product attributes (null when the SKU is unknown) and money metrics."""
    clean = clean_rows(latest_of_wide_rows(raw), terms).select(*CLEAN_COLUMNS)
    o = attach_products(clean, catalog, how="left", columns=("cost_of_goods", "category", "product_name"))
    return order_metrics(o).select(*EXPORT_COLUMNS)


def enrich_and_export(raw: DataFrame, terms: DataFrame, catalog: DataFrame, path: str) -> DataFrame:
    """Write the 17-column enriched orders as CSV with a header; return the export as read back."""
    export_csv(enriched_orders(raw, terms, catalog), path)
    spark = raw.sparkSession
    return spark.read.schema(EXPORT_SCHEMA).option("header", True).option("mode", "FAILFAST").csv(path)


def merge_deliveries(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Merge every export in ``folder`` into the clean order table at ``target``: the history first, then the
    latest export day as a night's batch."""
    t = Tables(spark, folder)
    batches = upsert.batch_rows(t.orders).checkpoint()  # one row per day, for both merges
    latest = F.lit(batches.agg(F.max("batch_day")).first()[0])
    tonight = F.coalesce(utc_day(F.col("exported_at")) == latest, F.lit(False))
    last_batch = F.coalesce(F.col("batch_day") == latest, F.lit(False))
    # a plain comparison reaches the scan; a day's margin covers every time zone
    recent = F.col("exported_at") >= F.date_sub(latest, 1).cast("timestamp")
    upsert.merge_exports(t.orders.where(~tonight), t.terms, target, batches.where(~last_batch))
    upsert.merge_exports(t.orders.where(recent & tonight), t.terms, target, batches.where(last_batch))
    return upsert.stored_orders(spark, target)


def store_accepted_orders(raw: DataFrame, terms: DataFrame, catalog: DataFrame, folder: str) -> DataFrame:
    """Store the orders that reports can use under ``folder/accepted`` and all others, with every problem, under
    ``folder/quarantined``; returns the latter.  An order is judged by its latest export, so a corrected one is released."""
    judged = order_problems(raw, terms, catalog).checkpoint()
    good = F.size("problems") == 0
    store_table(judged.where(good).select(*CLEAN_COLUMNS), f"{folder}/accepted")
    return store_table(judged.where(~good).select("order_id", "problems", "exported.*", as_sum_money(order_revenue()).alias("revenue")),
                       f"{folder}/quarantined")


# nightly refresh --------------------------------------------------------------------------------

REPORTS = ("monthly_revenue_by_channel", "sku_channel_profitability", "margin_parity_price",
           "measures_by_month_channel_category")


def _done(spark: SparkSession, marker: str) -> DataFrame | None:
    try:
        return spark.read.parquet(marker)
    except AnalysisException:
        return None


def _mark(spark: SparkSession, marker: str, **fields) -> None:
    spark.createDataFrame([tuple(fields.values())], ", ".join(f"{k} string" for k in fields)) \
        .write.mode("overwrite").parquet(marker)


def _report(name: str, fact: DataFrame, catalog: DataFrame, terms: DataFrame) -> DataFrame:
    if name == "monthly_revenue_by_channel":
        return tr.monthly_revenue_by_channel(fact)
    if name == "sku_channel_profitability":
        return pf.sku_channel_profitability(fact, catalog)
    if name == "margin_parity_price":
        return pf.margin_parity_price(fact, catalog, terms)
    return rp.measures_by_month_channel_category(fact, catalog)


def nightly_refresh(spark: SparkSession, exports: str, run_date: str | None, location: str,
                    fmt: str = "csv") -> DataFrame:
    """Ingest and merge the exports delivered up to ``run_date``, then rebuild the report tables.

    ``exports`` holds ``order_export``, ``product_catalog`` and ``channel_terms``
    (CSV files or Parquet, see ``fmt``).  Only export days that the batch log lacks, or
    holds with another number of rows, are merged.  Every stage leaves a marker under
    ``location/runs``, named after ``run_date`` (or else the latest export time) and the number of
    rows delivered.  A rerun skips finished stages, so a run that failed part way resumes where it
    stopped; when an export arrives late, the next run merges it and rebuilds all reports.
    Each report is written to a new folder, then recorded in ``location/manifest``, and
    only then marked as finished, so readers never see a half-written report and a
    finished report is never missing.  Returns rows per stored output.
    """
    orders = read_delivered(spark, exports, "order_export", fmt)
    if run_date:
        orders = orders.where(utc_day(F.col("exported_at")) <= F.to_date(F.lit(run_date)))
    latest = F.date_format(F.max("exported_at"), "yyyyMMdd-HHmmss-SSSSSS")
    latest, rows = orders.agg(latest, F.count(F.lit(1))).first()
    run = run_date or latest or "empty"
    stage = f"{location}/runs/{run}-{rows}"
    catalog = read_delivered(spark, exports, "product_catalog", fmt)
    terms = read_delivered(spark, exports, "channel_terms", fmt)
    fact_path = f"{location}/fact_orders"
    batches = upsert.new_batches(orders, fact_path)
    if batches is not None:
        upsert.merge_exports(batches, terms, fact_path)
    fact = upsert.stored_orders(spark, fact_path)
    outputs = {"fact_orders": fact}
    for name in REPORTS:
        marker = _done(spark, f"{stage}/{name}")
        if marker is None:
            path = f"{location}/reports/{name}/{run}-{uuid.uuid4().hex}"
            _report(name, fact.select(*CLEAN_COLUMNS), catalog, terms).write.parquet(path)
            (spark.createDataFrame([(name, path, run)], "table_name string, path string, run string")
             .withColumn("published_at", F.current_timestamp()).write.mode("append").parquet(f"{location}/manifest"))
            _mark(spark, f"{stage}/{name}", stage=name, path=path)
        else:
            path = marker.first()["path"]
        outputs[name] = spark.read.parquet(path)
    return row_counts(outputs)


def current_reports(spark: SparkSession, location: str) -> DataFrame:
    """Which folder holds the current version of each report: one row per report."""
    version = F.max_by(F.struct("path", "run", "published_at"), "published_at")
    return (spark.read.parquet(f"{location}/manifest").groupBy("table_name").agg(version.alias("v"))
            .select("table_name", "v.*"))


# Reference SQL (DuckDB) stating what each job returns -------------------------------------------

INGEST_ORDER_EXPORTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in INGESTED)

ENRICH_AND_EXPORT_ORDERS_SQL = S.with_clean("""
SELECT c.order_id, c.order_date, c.sku, c.channel, c.units_sold, c.unit_price, c.discount_amount,
       c.shipping_cost, c.platform_fee, c.return_flag, p.cost_of_goods,
       CAST(c.rev AS DECIMAL(21,2)) AS revenue,
       CAST(c.rev - c.discount_amount - c.platform_fee AS DECIMAL(23,2)) AS net_revenue,
       CAST(p.cost_of_goods * c.units_sold AS DECIMAL(21,2)) AS cost,
       """ + S.pct("c.rev - p.cost_of_goods * c.units_sold - c.platform_fee", "c.rev") + """ AS gross_margin_pct,
       p.category, p.product_name
FROM clean c LEFT JOIN product_catalog p ON p.sku = c.sku""")

BUILD_STAR_MODEL_SQL = S.with_clean("""
SELECT 'fact_orders' AS table_name, count(*) AS row_count FROM clean
UNION ALL SELECT 'dim_product', count(DISTINCT sku) FROM product_catalog
UNION ALL SELECT 'dim_channel', count(DISTINCT channel) FROM channel_terms
UNION ALL SELECT 'dim_date', CAST(make_date(max(year(order_date)), 12, 31) - make_date(min(year(order_date)), 1, 1)
                                  + 1 AS BIGINT) FROM clean""")

UPSERT_ORDER_EXPORTS_SQL = S.with_clean("""
SELECT order_id, order_date, sku, channel, units_sold, unit_price, discount_amount, shipping_cost,
       platform_fee, return_flag, exported_at
FROM clean""")


# job entry points -------------------------------------------------------------------------------

def ingest_order_exports(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_exports(spark, folder, new_run_folder(spark, "ingest"))


def enrich_and_export_orders(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return enrich_and_export(t.orders, t.terms, t.catalog, f"{new_run_folder(spark, 'export')}/orders_clean")


def build_star_model(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return store_star_model(t.orders, t.catalog, t.terms, new_run_folder(spark, "star"))


def upsert_order_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the export history and then the latest export day into a new clean order table."""
    return merge_deliveries(spark, folder, new_run_folder(spark, "upsert"))


def quarantine_bad_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The orders that reports can't place or value, with every reason."""
    t = Tables(spark, folder)
    return store_accepted_orders(t.orders, t.terms, t.catalog, new_run_folder(spark, "quarantine"))


def nightly_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh over every export delivered so far, from the delivered Parquet tables."""
    return nightly_refresh(spark, folder, None, new_run_folder(spark, "refresh"), fmt="parquet")


def load_inferred_exports(spark: SparkSession, path: str) -> DataFrame:
    """An order export in CSV, with names from its header and guessed types."""
    return load_csv_inferred(spark, path)
