"""Exact half-away-from-zero rounding of ratios, checked against Python's Decimal."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal, localcontext

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from channelyst.functions.money import fraction, round_ratio

cents = st.integers(min_value=-10**12, max_value=10**12)


def _expected(n: int, d: int) -> Decimal:
    with localcontext() as ctx:
        ctx.prec = 80
        q = Decimal(n) / Decimal(d) * 100
        return q.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(cents, cents.filter(lambda x: x != 0)), min_size=1, max_size=40))
def test_round_ratio_is_exact(spark, pairs):
    rows = [(Decimal(n) / 100, Decimal(d) / 100) for n, d in pairs]
    df = spark.createDataFrame(rows, "n decimal(38,2), d decimal(38,2)")
    got = [r.r for r in df.select(round_ratio(F.col("n"), F.col("d"), out_type="decimal(38,2)").alias("r"))
           .collect()]
    assert got == [_expected(n, d) for n, d in pairs]


def test_ties_and_zero_divisor(spark):
    df = spark.createDataFrame([(Decimal("0.01"), Decimal("0.08")), (Decimal("-1"), Decimal("8")),
                                (Decimal("5"), Decimal("0")), (None, Decimal("1"))],
                               "n decimal(38,2), d decimal(38,2)")
    got = [r.r for r in df.select(round_ratio(F.col("n"), F.col("d")).alias("r")).collect()]
    assert got == [Decimal("12.50"), Decimal("-12.50"), None, None]
    half = spark.createDataFrame([(Decimal("76.95"), 2)], "n decimal(38,2), d bigint")
    assert half.select(round_ratio(F.col("n"), F.col("d"), times=1).alias("r")).first().r == Decimal("38.48")


def test_fraction_is_the_correctly_rounded_double(spark):
    df = spark.createDataFrame([(Decimal("1.00"), Decimal("3.00")), (Decimal("2"), Decimal("0"))],
                               "n decimal(38,2), d decimal(38,2)")
    got = [r.f for r in df.select(fraction(F.col("n"), F.col("d")).alias("f")).collect()]
    assert got == [1 / 3, None]
