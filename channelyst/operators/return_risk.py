"""How likely each order is to come back, learned from the orders whose return flag is known."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One order in so many is held out of the training.
HELD_OUT_OF = 5
# Places for the feature values, and so the most coefficients that a model has.
PLACES = 1 << 16
# Strength of the pull towards the overall return rate.
SHRINKAGE = 0.01

FEATURES = ("sku", "category", "color", "channel", "month", "price_band", "discount_band")


def held_out(order_id: Column) -> Column:
    return F.coalesce(F.crc32(order_id) % HELD_OUT_OF == 0, F.lit(False))


def _described(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Orders with their features as text; what isn't known is null and doesn't count.

    A price band is a quarter of a doubling, a discount band five percent of the order's value.
    """
    products = catalog.groupBy("sku").agg(F.min(F.struct("category", "color")).alias("product"))
    value = F.col("unit_price") * F.col("units_sold")
    discount = F.try_divide(F.col("discount_amount").cast("double"), value.cast("double"))
    price = F.when(F.col("unit_price") > 0, F.floor(4 * F.log2(F.col("unit_price").cast("double"))))
    return orders.join(products, "sku", "left").select(
        "order_id", "order_date", "sku", "channel", F.col("return_flag").alias("returned"),
        held_out(F.col("order_id")).alias("held_out"), F.col("product.category").alias("category"),
        F.col("product.color").alias("color"), F.month("order_date").cast("string").alias("month"),
        price.cast("string").alias("price_band"), F.ceil(discount * 20).cast("string").alias("discount_band"))


def return_risk_model(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every clean order with ``return_score``, its chance of being returned, from a logistic regression.

    Columns: order_id, order_date, sku, channel, returned, held_out (not trained on), return_score and base_rate (the
    share of returns among the training orders, which a useful model has to beat).  SKU, category, colour, channel,
    month, price and discount are the features.  Orders without a known flag are scored but not trained on; without
    any training order both figures are null.

    Orders alike in all features are counted together first, so the training reads rows per combination of features,
    however many orders there are.
    """
    described = _described(orders, catalog)
    cells = (described.where("returned is not null and not held_out").groupBy(*FEATURES, F.col("returned").cast("double").alias("label"))
             .agg(F.count(F.lit(1)).cast("double").alias("orders")).checkpoint())
    kept = ["order_id", "order_date", "sku", "channel", "returned", "held_out"]
    totals = cells.agg(F.sum("orders").alias("all"), F.sum(F.col("orders") * F.col("label")).alias("returned")).first()
    rate = F.lit(totals["returned"] / totals["all"] if totals["all"] else None).cast("double")
    if totals["returned"] in (None, 0.0, totals["all"]):
        return described.select(*kept, rate.alias("return_score"), rate.alias("base_rate"))
    hasher = FeatureHasher(inputCols=list(FEATURES), outputCol="features", numFeatures=PLACES)
    model = LogisticRegression(weightCol="orders", regParam=SHRINKAGE, standardization=False, maxIter=30).fit(hasher.transform(cells))
    scored = model.transform(hasher.transform(described))
    return scored.select(*kept, vector_to_array("probability")[1].alias("return_score"), rate.alias("base_rate"))


def log_loss(scored: DataFrame) -> DataFrame:
    """Mean log loss of the scores and of the base rate over the held-out orders, one row: orders, model, base_rate."""
    def loss(chance: str) -> Column:
        return F.avg(-F.log(F.when(F.col("returned"), F.col(chance)).otherwise(1 - F.col(chance))))
    return scored.where("held_out and returned is not null").agg(
        F.count(F.lit(1)).alias("orders"), loss("return_score").alias("model"), loss("base_rate").alias("base_rate"))
