"""Ranks and running totals over many rows, also when Spark computes shared steps more than once."""

from __future__ import annotations

from pyspark.sql import functions as F

from channelyst.functions.ranking import ordered_running_total


def test_ranks_have_no_gaps_without_exchange_reuse(spark):
    rows = spark.range(1_000_000).select("id", (F.xxhash64("id") % 50_000).cast("decimal(20,2)").alias("v"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = ordered_running_total(rows.repartition(7), "v", "id").agg(
            F.min("_rank"), F.max("_rank"), F.count_distinct("_rank"),
            F.max(F.when(F.col("_rank") == 1_000_000, F.col("_running") - F.col("_total")))).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert tuple(got) == (1, 1_000_000, 1_000_000, 0)


def test_order_ties_and_missing_values(spark):
    rows = spark.createDataFrame([("a", 5), ("b", 9), ("c", 5), ("d", None)], "k string, v int")
    got = ordered_running_total(rows, "v", "k", ranges=3).orderBy("_rank").select("k", "_rank", "_running").collect()
    assert [(r.k, r._rank) for r in got] == [("b", 1), ("a", 2), ("c", 3), ("d", 4)]
    assert [r._running for r in got][:3] == [9, 14, 19]
    assert ordered_running_total(rows.limit(0), "v", "k").count() == 0
