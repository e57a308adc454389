"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _mark(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())


def components(links: DataFrame) -> DataFrame:
    """(id, component_id) for every id in ``links`` (columns a, b); component_id is the smallest id reachable.

    Every round first ties each row's larger neighbours, then its smaller ones, to the smallest id it knows
    (alternating large and small stars), so long chains shrink quickly.  Smallest neighbours are aggregated and
    joined back, so the links of a row that has very many of them are never gathered in one place.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    edges = edges.distinct().checkpoint()
    before, now = None, _mark(edges)
    while before != now:
        least = edges.groupBy("high").agg(F.min("low").alias("least")).withColumnRenamed("high", "low")
        # Dealt by high once, for the aggregate and the join alike.
        large = edges.join(least, "low", "left").select("high", F.coalesce("least", "low").alias("low")).repartition("high")
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        tied = F.explode(F.array(F.struct("high", F.col("least").alias("low")), F.struct(F.col("low").alias("high"), F.col("least").alias("low"))))
        edges = large.join(least, "high").select(tied.alias("edge")).select("edge.*").where("high <> low").distinct().checkpoint()
        before, now = now, _mark(edges)
    return edges.select(F.col("high").alias("id"), F.col("low").alias("component_id")).union(
        edges.select("low", "low").distinct())
