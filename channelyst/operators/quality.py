"""Profiling and audits of raw and clean orders: defects, constraints, fees, lateness, revisions.

Everything is returned as a table.  Scalars from other tables are attached as
scalar subqueries rather than by joining one-row tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import sqltext as S
from ..functions.dates import ISO_DATE, US_DATE, parse_order_date, parse_strict, utc_day
from ..functions.labels import channel_lookup, label_key
from ..functions.money import as_sum_money, fraction
from ..schemas import CLEAN_COLUMNS
from .cleaning import clean_rows, latest_per_key

NUMERIC_COLUMNS = ("units_sold", "unit_price", "discount_amount", "shipping_cost", "platform_fee")
LABEL_COLUMNS = ("channel", "return_flag")
LATE_AFTER_DAYS = 2


def _catalog_match(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    skus = catalog.select(F.col("sku").alias("_catalog_sku")).distinct()
    return raw.join(skus, F.col("sku") == F.col("_catalog_sku"), "left")


def order_quality_profile(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row of defect counts over the raw export, before any cleaning.

    Each row is reduced to its order id, export time, a 64-bit hash of the whole
    row and its defect flags.  Copies are combined before they move, so an order
    that is exported very often costs no task more than the others.
    """
    iso = parse_strict(F.col("order_date"), ISO_DATE)
    parsed = parse_order_date(F.col("order_date"))
    flags = {"_null_discount": F.col("discount_amount").isNull(),
             "_null_shipping": F.col("shipping_cost").isNull(),
             "_non_iso": iso.isNull(), "_unparsed": parsed.isNull(),
             "_orphan": F.col("_catalog_sku").isNull()}
    narrow = _catalog_match(raw, catalog).select(
        "order_id", "exported_at", F.xxhash64(*raw.columns).alias("_row"), parsed.alias("_date"),
        *[c.cast("int").alias(n) for n, c in flags.items()])
    sums = [F.sum(n).alias(n) for n in flags]
    rows = narrow.groupBy("order_id", "exported_at", "_row").agg(
        F.count(F.lit(1)).alias("_n"), *sums, F.min("_date").alias("_first"), F.max("_date").alias("_last"))
    ids = rows.groupBy("order_id").agg(
        F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_distinct"), *sums,
        F.min("_first").alias("_first"), F.max("_last").alias("_last"))
    one = ids.agg(
        F.sum("_n").alias("raw_rows"), *sums,
        F.sum(F.col("_n") - F.col("_distinct")).alias("surplus_copies"),
        F.sum(F.col("_n") - 1).alias("surplus_ids"),
        F.min("_first").alias("first_date"), F.max("_last").alias("last_date"))
    count = {n: F.coalesce(F.col(n), F.lit(0)).cast("bigint") for n in
             ["raw_rows", *flags, "surplus_copies", "surplus_ids"]}
    return one.select(
        count["raw_rows"].alias("raw_rows"), count["_null_discount"].alias("null_discount"),
        count["_null_shipping"].alias("null_shipping"), count["surplus_copies"].alias("surplus_copies"),
        count["surplus_ids"].alias("surplus_ids"), count["_non_iso"].alias("non_iso_dates"),
        count["_unparsed"].alias("unparsed_dates"), count["_orphan"].alias("orphan_rows"),
        "first_date", "last_date")


def table_overview(df: DataFrame) -> DataFrame:
    """Columns in order with their Spark SQL type names, and the table's row count on every row."""
    spark = df.sparkSession
    rows = [(i + 1, f.name, f.dataType.simpleString().lower()) for i, f in enumerate(df.schema.fields)]
    schema = "position int, column_name string, data_type string"
    cols = spark.createDataFrame(rows, schema)
    return cols.withColumn("row_count", df.select(F.count(F.lit(1))).scalar().cast("bigint"))


def table_preview(df: DataFrame, order_by: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order; a top-n that never sorts the whole table."""
    return df.orderBy(order_by).limit(n)


def numeric_summary(raw: DataFrame, columns=NUMERIC_COLUMNS, approximate: bool = False,
                    accuracy: int = 10_000) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact quartiles per numeric column.

    One aggregation computes every statistic of every column; the wide result row
    is then turned into one row per column.  Quartiles interpolate between order
    statistics and are exact: Spark keeps a count per distinct value, which stays
    small for prices and unit counts.  For columns with very many distinct values
    ``approximate=True`` uses a quantile sketch instead (rank error about
    1 / ``accuracy``, and no interpolation).
    """
    aggs = []
    for c in columns:
        x = F.col(c)
        aggs += [
            F.count(x).alias(f"{c}__n"),
            F.sum(x).alias(f"{c}__sum"),
            F.stddev_samp(x.cast("double")).alias(f"{c}__sd"),
            F.min(x).cast("double").alias(f"{c}__min"),
            F.max(x).cast("double").alias(f"{c}__max"),
            (F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy) if approximate
             else F.percentile(x, [0.25, 0.5, 0.75])).alias(f"{c}__q"),
        ]
    wide = raw.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("non_null"),
                 fraction(F.col(f"{c}__sum"), F.col(f"{c}__n")).alias("mean"),
                 F.when(F.col(f"{c}__n") >= 2, F.col(f"{c}__sd")).alias("stddev"),
                 F.col(f"{c}__min").alias("min"),
                 F.col(f"{c}__q")[0].cast("double").alias("q25"),
                 F.col(f"{c}__q")[1].cast("double").alias("median"),
                 F.col(f"{c}__q")[2].cast("double").alias("q75"),
                 F.col(f"{c}__max").alias("max"))
        for c in columns])
    return wide.select(F.inline(rows))


def null_counts(df: DataFrame) -> DataFrame:
    """Null values per column, in one pass; run it before and after cleaning to see what was filled."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_{i}") for i, c in enumerate(df.columns)])
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_{i}").alias("nulls"))
                      for i, c in enumerate(df.columns)])
    return wide.select(F.inline(cells))


def order_null_counts(raw: DataFrame, terms: DataFrame) -> DataFrame:
    """Nulls per order column in the raw export and after cleaning, side by side.

    Every exported row is cleaned where it is read and then keeps only its order id, its export time and one number
    with a bit per null column.  Finding each order's latest export sorts and moves these short rows, not whole orders.
    """
    bits = [F.when(F.col(c).isNull(), 1 << i).otherwise(0) for i, c in enumerate(CLEAN_COLUMNS)]
    short = clean_rows(raw, terms).select("order_id", "exported_at", reduce(Column.bitwiseOR, bits).alias("_nulls"))
    clean = latest_per_key(short).select(
        *[F.when(F.col("_nulls").bitwiseAND(1 << i) == 0, True).alias(c) for i, c in enumerate(CLEAN_COLUMNS)])
    before = null_counts(raw.select(*CLEAN_COLUMNS)).withColumnRenamed("nulls", "raw_nulls")
    after = null_counts(clean).withColumnRenamed("nulls", "clean_nulls")
    return before.join(after, "column_name")


def value_counts(raw: DataFrame, columns=LABEL_COLUMNS) -> DataFrame:
    """Rows per distinct raw value of each label column, exactly as stored; null is a value too."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in columns])
    return (raw.select(F.inline(pairs)).groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("rows")))


# Declared text limits, in characters, per table and column.
MAX_LENGTHS = {
    "product_catalog": {"sku": 20, "product_name": 100, "category": 30, "color": 30},
    "channel_terms": {"channel": 20},
    "order_export": {"order_id": 20, "order_date": 20, "sku": 20, "channel": 20, "return_flag": 10},
}
# Columns that may be null; every other column is declared NOT NULL.
NULLABLE = {"order_export": ("discount_amount", "shipping_cost")}
PRIMARY_KEYS = {"product_catalog": "sku", "channel_terms": "channel"}


def _rule_rows(df: DataFrame, table: str, extra: list[tuple[str, str, Column]]) -> DataFrame:
    """Evaluate every rule on one table in a single aggregation, then one row per rule."""
    rules: list[tuple[str, str, Column]] = []
    for c in df.columns:
        if c not in NULLABLE.get(table, ()) and not c.startswith("_"):
            rules.append((c, "not_null", F.count_if(F.col(c).isNull())))
    for c, n in MAX_LENGTHS.get(table, {}).items():
        rules.append((c, "max_length", F.count_if(F.length(c) > n)))
    rules += extra
    wide = df.agg(*[agg.alias(f"r{i}") for i, (_, _, agg) in enumerate(rules)])
    cells = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                               F.lit(r).alias("rule"), F.col(f"r{i}").cast("bigint").alias("violations"))
                      for i, (c, r, _) in enumerate(rules)])
    return wide.select(F.inline(cells))


def constraint_violations(raw: DataFrame, catalog: DataFrame, terms: DataFrame) -> DataFrame:
    """Violations per declared NOT NULL, length, primary-key and catalog-reference rule."""
    def pk(df: DataFrame, key: str) -> list[tuple[str, str, Column]]:
        return [(key, "primary_key", F.count(F.lit(1)) - F.count_distinct(key))]

    orders = _catalog_match(raw, catalog)
    fk = [("sku", "foreign_key", F.count_if(F.col("_catalog_sku").isNull()))]
    return (_rule_rows(orders, "order_export", fk)
            .unionByName(_rule_rows(catalog, "product_catalog", pk(catalog, "sku")))
            .unionByName(_rule_rows(terms, "channel_terms", pk(terms, "channel"))))


def date_format_violations(raw: DataFrame) -> DataFrame:
    """Each order-date text that is not a valid exact ISO date, its rows and its US-layout reading."""
    bad = raw.where(parse_strict(F.col("order_date"), ISO_DATE).isNull())
    return bad.groupBy(F.col("order_date").alias("order_date_text")).agg(
        F.count(F.lit(1)).alias("rows")).withColumn(
        "parsed_date", parse_strict(F.col("order_date_text"), US_DATE))


def orphan_sku_orders(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Clean orders whose SKU matches no catalog SKU exactly."""
    skus = catalog.select("sku").distinct()
    return orders.join(skus, "sku", "left_anti").select(
        "order_id", "sku", "channel", "order_date", "units_sold", "unit_price")


def orphan_sku_repair(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each unknown SKU text with the one product it names once case and outer white space are ignored.

    A text that could mean several products is left without one.
    """
    key = F.upper(F.btrim(F.col("sku"), F.lit(" \t\r\n")))
    products = catalog.groupBy(key.alias("_key")).agg(
        F.count(F.lit(1)).alias("candidates"), F.max("sku").alias("_sku"), F.max("cost_of_goods").alias("_cost"))
    texts = orphan_sku_orders(orders, catalog).groupBy("sku").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.col("unit_price") * F.col("units_sold")).alias("revenue"),
        F.sum("units_sold").alias("_units"))
    only = F.col("candidates") == 1
    return texts.withColumn("_key", key).join(products, "_key", "left").select(
        "sku", F.when(only, F.col("_sku")).alias("catalog_sku"),
        F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"), "orders",
        as_sum_money(F.col("revenue")).alias("revenue"),
        as_sum_money(F.when(only, F.col("_cost") * F.col("_units"))).alias("regained_cost"))


def channel_label_mapping(raw: DataFrame, terms: DataFrame) -> DataFrame:
    """Every distinct raw channel label, its row count and the canonical channel it maps to."""
    labels = raw.groupBy(F.col("channel").alias("raw_label")).agg(F.count(F.lit(1)).alias("rows"))
    lookup = channel_lookup(terms)
    out = labels.join(lookup, label_key(F.col("raw_label")) == F.col("_channel_key"), "left")
    return out.select("raw_label", F.col("_canonical").alias("canonical"), "rows")


def platform_fee_audit(orders: DataFrame, terms: DataFrame) -> DataFrame:
    """Recorded against expected platform fees per known channel (fee on the gross, before discount)."""
    rates = terms.select("channel", "avg_fee_pct")
    lines = orders.join(rates, "channel")
    expected = F.round(F.col("unit_price") * F.col("units_sold") * F.col("avg_fee_pct"), 2)
    lines = lines.withColumn("_expected", expected)
    return lines.groupBy("channel").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("platform_fee").cast("decimal(38,2)").alias("recorded_fee"),
        F.sum("_expected").cast("decimal(38,2)").alias("expected_fee"),
        F.count_if(F.col("platform_fee") != F.col("_expected")).alias("mismatched_orders"))


def late_export_audit(orders_with_first_export: DataFrame, threshold_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Lag from order day to first export, per channel and order month.

    Input: clean orders with ``first_exported_at``, the earliest export of each order.
    """
    o = orders_with_first_export.where(F.col("order_date").isNotNull())
    lag = F.datediff(utc_day(F.col("first_exported_at")), F.col("order_date"))
    o = o.withColumn("_lag", lag)
    return o.groupBy("channel", F.year("order_date").alias("order_year"),
                     F.month("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("_lag") > threshold_days).alias("late_orders"),
        F.max("_lag").cast("int").alias("max_lag_days"))


def order_revision_log(raw: DataFrame) -> DataFrame:
    """Orders exported more than once with differing content, and the raw columns that changed.

    Copies share order id and export time, so distinct versions are distinct export
    times.  First and last export per order come from a map-side-combined
    aggregation of two fixed-width columns, which a replayed order cannot skew;
    only rows of orders exported at two or more times go on to the column-by-
    column comparison.  A column changed when its values differ across versions,
    null against a value included; copies cannot change that, so no dedupe pass
    is needed.
    """
    cols = sorted(c for c in raw.columns if c not in ("order_id", "exported_at"))
    spans = (raw.groupBy("order_id").agg(F.min("exported_at").alias("first_export"),
                                         F.max("exported_at").alias("last_export"))
             .where(F.col("first_export") < F.col("last_export")))
    # no size check here: it would recompute the spans; Spark and AQE pick the join
    revised = raw.join(spans, "order_id")
    # at most a handful of versions per order, so the set stays small
    aggs = [F.size(F.collect_set("exported_at")).alias("versions"),
            F.first("first_export").alias("first_export"), F.first("last_export").alias("last_export")]
    for c in cols:
        x = F.col(c)
        mixed_nulls = (F.count_if(x.isNull()) > 0) & (F.count(x) > 0)
        aggs.append(((F.min(x) != F.max(x)) | mixed_nulls).alias(f"_chg_{c}"))
    g = revised.groupBy("order_id").agg(*aggs)
    changed = F.filter(F.array(*[F.when(F.col(f"_chg_{c}"), F.lit(c)) for c in cols]),
                       lambda v: v.isNotNull())
    return g.select("order_id", F.col("versions").cast("bigint"), "first_export", "last_export",
                    changed.alias("changed_columns"))


def export_batch_summary(raw: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per export day: rows, new orders, revisions of earlier orders, exact copies and late rows.

    Copies share order id and export time, so rows are first counted per version
    (order id, export time) with map-side combining, which also shrinks a replayed
    order to one row per version.  Each version then meets its order's first
    export, and per-day counts are summed from there.
    """
    day = utc_day(F.col("exported_at"))
    late = F.coalesce(F.datediff(day, parse_order_date(F.col("order_date"))) > late_after_days, F.lit(False))
    versions = raw.groupBy("order_id", "exported_at").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum(late.cast("int")).alias("_late"))
    first = versions.groupBy("order_id").agg(F.min("exported_at").alias("_first"))
    v = versions.join(first, "order_id").withColumn("batch_day", day)
    per_order_day = v.groupBy("order_id", "batch_day").agg(
        F.sum("_rows").alias("_rows"), F.count(F.lit(1)).alias("_versions"),
        F.max(utc_day(F.col("_first")) == F.col("batch_day")).alias("_new"),
        F.max(F.col("exported_at") > F.col("_first")).alias("_revision"),
        F.sum("_late").alias("_late"))
    return per_order_day.groupBy("batch_day").agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.count_if("_new").alias("new_orders"),
        F.count_if("_revision").alias("revisions"),
        (F.sum("_rows") - F.sum("_versions")).cast("bigint").alias("copy_rows"),
        F.sum("_late").cast("bigint").alias("late_rows"))


def order_problems(raw: DataFrame, terms: DataFrame, catalog: DataFrame) -> DataFrame:
    """The clean orders with ``problems``, the names of all reasons why reports can't place or value an order, and
    ``exported``, its date, SKU, channel and return flag as the latest export wrote them.

    ``amount``: a price or number of units of 0 or less, or a negative discount, shipping cost or fee.  ``channel`` and
    ``sku``: not in the channel table or catalog.  ``date`` and ``return_flag``: unreadable.
    """
    exported = F.struct("order_date", "sku", "channel", "return_flag", "exported_at")
    latest = latest_per_key(raw).withColumn("exported", exported)
    known = catalog.select(F.col("sku").alias("_sku")).distinct()
    orders = clean_rows(latest, terms, unknown_channels="null").join(known, F.col("sku") == F.col("_sku"), "left")
    wrong = {
        "amount": (F.least("units_sold", "unit_price") <= 0) | (F.least("discount_amount", "shipping_cost", "platform_fee") < 0),
        "channel": F.col("channel").isNull(), "date": F.col("order_date").isNull(),
        "return_flag": F.col("return_flag").isNull(), "sku": F.col("_sku").isNull()}
    problems = F.array_compact(F.array(*[F.when(condition, name) for name, condition in wrong.items()]))
    return orders.select(*CLEAN_COLUMNS, "exported", problems.alias("problems"))


# Reference SQL (DuckDB) stating what each audit above returns -----------------------------------

ORDER_QUALITY_PROFILE_SQL = f"""
SELECT count(*) AS raw_rows, count_if(discount_amount IS NULL) AS null_discount,
       count_if(shipping_cost IS NULL) AS null_shipping,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_export)) AS surplus_copies,
       count(*) - count(DISTINCT order_id) AS surplus_ids,
       count_if({S.iso_date('order_date')} IS NULL) AS non_iso_dates,
       count_if({S.parsed_date('order_date')} IS NULL) AS unparsed_dates,
       count_if(sku NOT IN (SELECT sku FROM product_catalog)) AS orphan_rows,
       min({S.parsed_date('order_date')}) AS first_date, max({S.parsed_date('order_date')}) AS last_date
FROM order_export"""

NUMERIC_SUMMARY_SQL = " UNION ALL ".join(f"""
SELECT '{c}' AS column_name, count({c}) AS non_null, {S.frac(f'sum({c})', f'count({c})')} AS mean,
       stddev_samp(CAST({c} AS DOUBLE)) AS stddev, CAST(min({c}) AS DOUBLE) AS min,
       quantile_cont(CAST({c} AS DOUBLE), 0.25) AS q25, quantile_cont(CAST({c} AS DOUBLE), 0.5) AS median,
       quantile_cont(CAST({c} AS DOUBLE), 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max
FROM order_export""" for c in NUMERIC_COLUMNS)

ORDER_NULL_COUNTS_SQL = S.with_clean(" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, (SELECT count(*) FROM order_export WHERE {c} IS NULL) AS raw_nulls, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS clean_nulls FROM clean"
    for c in ("order_id", "order_date", "sku", "channel", "units_sold", "unit_price", "discount_amount",
              "shipping_cost", "platform_fee", "return_flag")))

VALUE_COUNTS_SQL = " UNION ALL ".join(f"""
SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS rows FROM order_export GROUP BY {c}"""
                                      for c in LABEL_COLUMNS)


def _rules_sql() -> str:
    parts = []
    tables = {"order_export": ["order_id", "order_date", "sku", "channel", "units_sold", "unit_price",
                               "discount_amount", "shipping_cost", "platform_fee", "return_flag",
                               "exported_at"],
              "product_catalog": ["sku", "product_name", "category", "color", "cost_of_goods"],
              "channel_terms": ["channel", "avg_fee_pct", "avg_shipping_cost"]}
    for t, cols in tables.items():
        for c in cols:
            if c not in NULLABLE.get(t, ()):
                parts.append(f"SELECT '{t}', '{c}', 'not_null', count_if({c} IS NULL) FROM {t}")
        for c, n in MAX_LENGTHS[t].items():
            parts.append(f"SELECT '{t}', '{c}', 'max_length', count_if(length({c}) > {n}) FROM {t}")
    for t, k in PRIMARY_KEYS.items():
        parts.append(f"SELECT '{t}', '{k}', 'primary_key', count(*) - count(DISTINCT {k}) FROM {t}")
    parts.append("SELECT 'order_export', 'sku', 'foreign_key', "
                 "count_if(sku NOT IN (SELECT sku FROM product_catalog)) FROM order_export")
    body = " UNION ALL ".join(parts)
    return (f"SELECT col0 AS table_name, col1 AS column_name, col2 AS rule, CAST(col3 AS BIGINT) AS violations "
            f"FROM ({body}) AS r(col0, col1, col2, col3)")


CONSTRAINT_VIOLATIONS_SQL = _rules_sql()

DATE_FORMAT_VIOLATIONS_SQL = f"""
SELECT order_date AS order_date_text, count(*) AS rows, {S.us_date('order_date')} AS parsed_date
FROM order_export WHERE {S.iso_date('order_date')} IS NULL GROUP BY order_date"""

ORPHAN_SKU_ORDERS_SQL = S.with_clean("""
SELECT order_id, sku, channel, order_date, units_sold, unit_price FROM clean
WHERE sku NOT IN (SELECT sku FROM product_catalog)""")

ORPHAN_SKU_REPAIR_SQL = S.with_clean_and("""
o AS (SELECT sku, count(*) AS orders, sum(rev) AS r, sum(units_sold) AS u FROM clean
      WHERE sku NOT IN (SELECT sku FROM product_catalog) GROUP BY sku),
k AS (SELECT upper(trim(sku, chr(32) || chr(9) || chr(13) || chr(10))) AS ck, count(*) AS n, max(sku) AS s,
             max(cost_of_goods) AS c FROM product_catalog GROUP BY ck)""", f"""
SELECT o.sku, CASE WHEN n = 1 THEN s END AS catalog_sku, coalesce(n, 0) AS candidates, orders,
       {S.money('r')} AS revenue, {S.money('CASE WHEN n = 1 THEN c * u END')} AS regained_cost
FROM o LEFT JOIN k ON k.ck = upper(trim(o.sku, chr(32) || chr(9) || chr(13) || chr(10)))""")

CHANNEL_LABEL_MAPPING_SQL = f"""
SELECT e.channel AS raw_label, k.canonical, count(*) AS rows
FROM order_export e LEFT JOIN {S.CHANNEL_KEYS} k ON upper(trim(e.channel, {S.PAD})) = k.ck
GROUP BY e.channel, k.canonical"""

PLATFORM_FEE_AUDIT_SQL = S.with_clean_and("""
x AS (SELECT c.channel, c.platform_fee, round(c.rev * t.avg_fee_pct, 2) AS expected
      FROM clean c JOIN channel_terms t ON t.channel = c.channel)""", """
SELECT channel, count(*) AS orders, CAST(sum(platform_fee) AS DECIMAL(38,2)) AS recorded_fee,
       CAST(sum(expected) AS DECIMAL(38,2)) AS expected_fee, count_if(platform_fee <> expected) AS mismatched_orders
FROM x GROUP BY channel""")

LATE_EXPORT_AUDIT_SQL = S.with_clean_and("""
f AS (SELECT order_id, min(exported_at) AS first_export FROM order_export GROUP BY order_id),
x AS (SELECT c.channel, c.order_date,
             CAST(CAST(timezone('UTC', f.first_export) AS DATE) - c.order_date AS INT) AS lag
      FROM clean c JOIN f ON f.order_id = c.order_id WHERE c.order_date IS NOT NULL)""", f"""
SELECT channel, CAST(year(order_date) AS INT) AS order_year, CAST(month(order_date) AS INT) AS order_month,
       count(*) AS orders, count(*) FILTER (WHERE lag > {LATE_AFTER_DAYS}) AS late_orders, CAST(max(lag) AS INT) AS max_lag_days
FROM x GROUP BY ALL""")

_REVISED = sorted(["order_date", "sku", "channel", "units_sold", "unit_price", "discount_amount",
                   "shipping_cost", "platform_fee", "return_flag"])

ORDER_REVISION_LOG_SQL = """
SELECT order_id, count(DISTINCT exported_at) AS versions, min(exported_at) AS first_export,
       max(exported_at) AS last_export,
       list_filter([""" + ", ".join(
    f"CASE WHEN count(DISTINCT {c}) > 1 OR (count({c}) > 0 AND count({c}) < count(*)) THEN '{c}' END"
    for c in _REVISED) + """], lambda x: x IS NOT NULL) AS changed_columns
FROM order_export GROUP BY order_id HAVING count(DISTINCT exported_at) >= 2"""

EXPORT_BATCH_SUMMARY_SQL = f"""
WITH r AS (SELECT *, CAST(timezone('UTC', exported_at) AS DATE) AS batch_day,
                  min(exported_at) OVER (PARTITION BY order_id) AS first_export
           FROM order_export),
d AS (SELECT batch_day, count(*) AS n FROM (SELECT DISTINCT * EXCLUDE (first_export) FROM r) GROUP BY batch_day)
SELECT r.batch_day, count(*) AS rows,
       count(DISTINCT CASE WHEN CAST(timezone('UTC', first_export) AS DATE) = r.batch_day THEN order_id END)
         AS new_orders,
       count(DISTINCT CASE WHEN exported_at > first_export THEN order_id END) AS revisions,
       count(*) - max(d.n) AS copy_rows,
       count(*) FILTER (WHERE r.batch_day - {S.parsed_date('order_date')} > {LATE_AFTER_DAYS}) AS late_rows
FROM r JOIN d ON d.batch_day = r.batch_day GROUP BY r.batch_day"""

QUARANTINE_BAD_ORDERS_SQL = S.with_clean_and("""
judged AS (
  SELECT c.order_id, list_filter([
           CASE WHEN c.units_sold <= 0 OR c.unit_price <= 0 OR c.discount_amount < 0 OR c.shipping_cost < 0
                  OR c.platform_fee < 0 THEN 'amount' END,
           CASE WHEN c.channel NOT IN (SELECT channel FROM channel_terms) THEN 'channel' END,
           CASE WHEN c.order_date IS NULL THEN 'date' END,
           CASE WHEN c.return_flag IS NULL THEN 'return_flag' END,
           CASE WHEN c.sku NOT IN (SELECT sku FROM product_catalog) THEN 'sku' END], lambda x: x IS NOT NULL) AS problems,
         c.rev
  FROM clean c
)""", """
SELECT order_id, j.problems, e.order_date, e.sku, e.channel, e.return_flag, e.exported_at,
       CAST(j.rev AS DECIMAL(38,2)) AS revenue
FROM judged j JOIN latest_export e USING (order_id) WHERE len(j.problems) > 0""")
