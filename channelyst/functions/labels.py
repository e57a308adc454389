"""Text label cleaning: channel names and return flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters stripped from both ends of a channel label: space, tab, CR, LF.
LABEL_PADDING = " \t\r\n"

# The two exact texts a return flag may hold; anything else is unknown.
FLAG_TRUE = "True"
FLAG_FALSE = "False"


def label_key(raw: Column) -> Column:
    """Match key for a label: padding removed, upper-cased, no Unicode folding."""
    return F.upper(F.btrim(raw, F.lit(LABEL_PADDING)))


def flag_from_text(text: Column) -> Column:
    """Exactly 'True' is true, exactly 'False' is false, anything else null."""
    return F.when(text == FLAG_TRUE, F.lit(True)).when(text == FLAG_FALSE, F.lit(False))


def channel_lookup(terms: DataFrame) -> DataFrame:
    """One row per match key with the canonical channel name.

    Should two names differ only in case, the smaller name wins so that the
    lookup never multiplies order rows.
    """
    return (terms.select(label_key(F.col("channel")).alias("_channel_key"),
                         F.col("channel").alias("_canonical"))
            .groupBy("_channel_key").agg(F.min("_canonical").alias("_canonical")))
