"""Global row numbers and running totals without a single-partition window.

A window with an ORDER BY but no PARTITION BY moves every row into one task.
Here the values are cut into ranges instead.  The row count and sum of each range
are small (one row per range), so their prefix sums are cheap, and every row then
gets its range's offset plus its rank inside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ordered_running_total(df: DataFrame, value: str, tie: str, ranges: int | None = None) -> DataFrame:
    """Add ``_rank`` (1..n, largest ``value`` first, then by ``tie``), ``_running`` (sum of ``value`` up
    to the row) and ``_total``.

    ``tie`` must be unique so that ranks are deterministic.  The limits of the ranges are read once, so a
    row's range depends on its value only, however often Spark computes the rows.  Rows with equal values
    share a range.
    """
    n = max(2, ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    limits = df.agg(F.percentile_approx(value, [k / n for k in range(1, n)])).first()[0]
    limits = F.array(*[F.lit(x) for x in sorted(set(limits or [0]))])
    above = F.size(F.filter(limits, lambda x: x > F.col(value)))
    parted = df.withColumn("_part", F.when(F.col(value).isNull(), n).otherwise(above))
    stats = parted.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_s"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.select(
        "_part",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_rows_before"),
        F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_sum_before"),
        F.sum("_s").over(Window.partitionBy()).alias("_total"))
    inside = Window.partitionBy("_part").orderBy(F.col(value).desc(), F.col(tie))
    local = parted.withColumns({
        "_local_rank": F.row_number().over(inside),
        "_local_sum": F.sum(value).over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    })
    # at most n + 1 rows by construction
    out = local.join(F.broadcast(stats), "_part")
    return out.withColumns({
        "_rank": F.col("_rows_before") + F.col("_local_rank"),
        "_running": F.col("_sum_before") + F.col("_local_sum"),
    }).drop("_part", "_rows_before", "_sum_before", "_local_rank", "_local_sum")
