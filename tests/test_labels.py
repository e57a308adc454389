"""Channel label matching against a plain statement of the rule, on generated labels."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from channelyst.operators.cleaning import canonical_channels
from channelyst.schemas import CHANNEL_TERMS

NAMES = ["Website", "Marketplace", "Social Shop"]


def expected(label: str) -> str:
    key = label.strip(" \t\r\n").upper()
    return next((n for n in NAMES if n.upper() == key), label)


def _variant(name: str, flips: list[bool], pre: str, post: str) -> str:
    body = "".join(c.swapcase() if f else c for c, f in zip(name, flips + [False] * len(name)))
    return pre + body + post


pads = st.sampled_from(["", " ", "\t", "\r\n", "  \t"])
variants = st.builds(_variant, st.sampled_from(NAMES), st.lists(st.booleans(), max_size=12), pads, pads)
others = st.sampled_from(["Pop-Up Store", "wholesale", "Market place", "ＷＥＢＳＩＴＥ", "", "Web site", "SOCIALSHOP"])
labels = st.one_of(variants, others, st.text(alphabet="abcWEB \t-", max_size=8))


@settings(max_examples=20, deadline=None)
@given(st.lists(labels, min_size=1, max_size=40))
def test_matches_the_plain_rule(spark, values):
    terms = spark.createDataFrame([(n, Decimal("0.1000"), Decimal("6.50")) for n in NAMES], CHANNEL_TERMS)
    df = spark.createDataFrame(list(enumerate(values)), "i int, channel string")
    got = [r.channel for r in canonical_channels(df, terms).orderBy("i").collect()]
    assert got == [expected(v) for v in values]
