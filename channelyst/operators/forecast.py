"""Units to order for the next months, from each SKU's sales and its category's season."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Months forecast, and months at the end of the sales that the backtest predicts.
HORIZON = 3


def _between(first: Column, last: Column) -> Column:
    return F.sum(F.when(F.col("month").between(first, last), F.col("units")).otherwise(0))


def sku_demand_forecast(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Units per SKU and month: three months of backtest, then the three months to come.

    A category is expected to sell what it sold in the same month a year earlier, and each SKU its share of
    the category's last twelve months.  Where sales don't reach back a year, a month is expected to be like the
    mean month so far.  The backtest learns only from sales before its first month.
    """
    number = F.year("order_date") * 12 + F.month("order_date") - 1
    sales = (orders.where(F.col("order_date").isNotNull()).groupBy("sku", number.alias("month"))
             .agg(F.sum("units_sold").alias("units")).join(catalog.select("sku", "category"), "sku"))
    span = sales.agg(F.struct(F.min("month").alias("first"), F.max("month").alias("last"))).scalar()
    sales = sales.withColumn("span", span)
    last = F.col("span.last")
    # months are learned up to the one before a phase starts
    starts = {"backtest": last - (HORIZON - 1), "forecast": last + 1}
    learned = [_between(start - 12, start - 1).alias(f"{phase}_year") for phase, start in starts.items()]
    seasons = [_between(start - 12 + k, start - 12 + k).alias(f"{phase}_{k}")
               for phase, start in starts.items() for k in range(HORIZON)]
    actual = [_between(starts["backtest"] + k, starts["backtest"] + k).alias(f"actual_{k}") for k in range(HORIZON)]

    skus = sales.groupBy("sku", "category", "span").agg(*learned, *actual)
    groups = sales.groupBy(F.col("category").alias("group")).agg(
        *learned, *seasons).withColumnsRenamed({f"{phase}_year": f"{phase}_group" for phase in starts})
    both = skus.join(groups, F.col("category").eqNullSafe(F.col("group")))

    rows = []
    for phase, start in starts.items():
        for k in range(HORIZON):
            seasonal = F.try_divide(F.col(f"{phase}_{k}") * F.col(f"{phase}_year").cast("double"), F.col(f"{phase}_group"))
            mean = F.try_divide(F.col(f"{phase}_year").cast("double"), F.least(F.lit(12), start - F.col("span.first")))
            expected = F.when(F.col("span.first") <= start - 12 + k, seasonal).otherwise(mean)
            month = start + k
            rows.append(F.struct(
                F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1)).alias("month_start"),
                F.lit(phase).alias("phase"),
                (F.col(f"actual_{k}") if phase == "backtest" else F.lit(None)).cast("bigint").alias("actual_units"),
                F.greatest(F.coalesce(expected, F.lit(0.0)), F.lit(0.0)).alias("forecast_units")))
    return both.select("sku", F.inline(F.array(*rows)))
