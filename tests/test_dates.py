"""The strict order-date rule against a plain Python statement of it, on generated text."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from channelyst.functions.dates import parse_order_date


def expected(text: str) -> dt.date | None:
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        y, m, d = int(text[:4]), int(text[5:7]), int(text[8:10])
    elif re.fullmatch(r"[0-9]{2}/[0-9]{2}/[0-9]{4}", text):
        y, m, d = int(text[6:]), int(text[:2]), int(text[3:5])
    else:
        return None
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


years = st.integers(1000, 2999)
months = st.integers(0, 13)
days = st.integers(0, 32)
iso = st.builds(lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}", years, months, days)
us = st.builds(lambda y, m, d: f"{m:02d}/{d:02d}/{y:04d}", years, months, days)
unpadded = st.builds(lambda y, m, d: f"{y}-{m}-{d}", years, months, days)
day_first = st.builds(lambda y, m, d: f"{d:02d}/{m:02d}/{y:04d}", years, months, days)
decorated = st.builds(lambda s, pre, post: pre + s + post, st.one_of(iso, us),
                      st.sampled_from(["", " ", "\t"]), st.sampled_from(["", " ", " 10:00", "Z"]))
junk = st.text(alphabet="0123456789-/ T:", max_size=12)
texts = st.one_of(iso, us, unpadded, day_first, decorated, junk)


@settings(max_examples=20, deadline=None)
@given(st.lists(texts, min_size=1, max_size=60))
def test_matches_the_plain_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r.d for r in df.select(parse_order_date(F.col("t")).alias("d")).collect()]
    assert got == [expected(v) for v in values]
