"""Order cleaning: one row per order, fixed dates, canonical channels, defaults, flags.

The only shuffle is on ``order_id`` to pick each order's latest export; every
other step is a per-row expression or a join to the small channel table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import sqltext as S
from ..functions.dates import parse_order_date
from ..functions.labels import channel_lookup, flag_from_text, label_key
from ..functions.money import money
from ..schemas import CLEAN_COLUMNS

DEFAULT_DISCOUNT = "0.00"
DEFAULT_SHIPPING = "6.50"
# Up to this many repeated keys are sent to every executor, as 8-byte hashes (some 100 MB there).
MAX_REPEATED_KEYS = 4_000_000


def latest_per_key(df: DataFrame, key: str = "order_id", newest: str = "exported_at") -> DataFrame:
    """Keep the row with the greatest ``newest`` per ``key``.

    Rows that tie on key and ``newest`` are copies of each other in an export, so
    any of them may survive.  Spark keeps one row per key in each task before the
    shuffle on ``key``, so an order that is exported very often reaches the last
    step as one row per task.
    """
    newest_first = Window.partitionBy(key).orderBy(F.col(newest).desc())
    return df.withColumn("_version", F.row_number().over(newest_first)).where("_version = 1").drop("_version")


def latest_of_wide_rows(df: DataFrame, key: str = "order_id", newest: str = "exported_at",
                        max_repeated: int = MAX_REPEATED_KEYS) -> DataFrame:
    """The rows of ``latest_per_key``, for jobs that keep every column of very many rows.

    Only a hash of ``key`` is shuffled for all rows.  Rows whose hash occurs once
    stay where they are; the others, which are few when most orders are exported
    once, are compared in full.  With more than ``max_repeated`` repeated hashes all
    rows are compared in full.  Runs a job to find the repeated hashes.
    """
    hashed = df.withColumn("_hash", F.xxhash64(key))
    repeated = (hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
                .select("_hash").checkpoint())
    if repeated.count() > max_repeated:
        return latest_per_key(df, key, newest)
    repeated = F.broadcast(repeated)
    once = hashed.join(repeated, "_hash", "left_anti")
    several = latest_per_key(hashed.join(repeated, "_hash", "left_semi"), key, newest)
    return once.unionByName(several).drop("_hash")


def canonical_channels(df: DataFrame, terms: DataFrame, col: str = "channel",
                       unknown: str = "keep") -> DataFrame:
    """Replace ``col`` by the channel_terms name whose upper-cased form it matches.

    Padding (space, tab, CR, LF) is ignored and letter case does not matter.
    Unmatched labels stay as they were (``unknown="keep"``) or become null
    (``unknown="null"``).
    """
    lookup = channel_lookup(terms)
    joined = df.join(lookup, label_key(F.col(col)) == F.col("_channel_key"), "left")
    fallback = F.col(col) if unknown == "keep" else F.lit(None).cast("string")
    return (joined.withColumn(col, F.coalesce(F.col("_canonical"), fallback))
            .drop("_channel_key", "_canonical"))


def clean_rows(df: DataFrame, terms: DataFrame, *, discount_default: str = DEFAULT_DISCOUNT,
               shipping_default: str = DEFAULT_SHIPPING, unknown_channels: str = "keep",
               strict_dates: bool = False) -> DataFrame:
    """Row-level cleaning only, without removing repeated orders.

    ``unknown_channels="null"`` blanks labels that match no channel instead of
    keeping them.  ``strict_dates=True`` fails the job at the first order date
    that is in neither accepted layout, instead of keeping the row with no date.
    """
    out = canonical_channels(df, terms, unknown=unknown_channels)
    parsed = parse_order_date(F.col("order_date"))
    if strict_dates:
        parsed = F.when(parsed.isNotNull(), parsed).otherwise(F.raise_error(
            F.concat(F.lit("order date in no accepted layout: "), F.coalesce(F.col("order_date"), F.lit("null")))
        ).cast("date"))
    return out.withColumns({
        "order_date": parsed,
        "discount_amount": F.coalesce(F.col("discount_amount"), money(discount_default)),
        "shipping_cost": F.coalesce(F.col("shipping_cost"), money(shipping_default)),
        "return_flag": flag_from_text(F.col("return_flag")),
    })


def clean_orders(raw: DataFrame, terms: DataFrame, *, keep_exported_at: bool = False, clean_first: bool = False,
                 **defaults) -> DataFrame:
    """One clean row per ``order_id`` from raw order exports.

    The survivor is the latest export of the order.  Dates are accepted only as
    exact ``yyyy-MM-dd`` or ``MM/dd/yyyy``; channel labels map to the channel
    table's names; null discount and shipping get defaults; the return flag text
    becomes a boolean.  Input row order and partitioning do not matter.

    With ``clean_first`` every export is cleaned before the latest is chosen, so that
    dates and flags are sorted and shuffled as values, which are shorter than their
    texts.  That suits jobs that keep all columns.  ``strict_dates`` then also fails at
    exports that a later one replaces.
    """
    if clean_first:
        cleaned = latest_per_key(clean_rows(raw, terms, **defaults))
    else:
        cleaned = clean_rows(latest_per_key(raw), terms, **defaults)
    cols = list(CLEAN_COLUMNS) + (["exported_at"] if keep_exported_at else [])
    return cleaned.select(*cols)


# Reference SQL (DuckDB) stating what the clean order table holds ----------------------------------

CLEAN_ORDERS_SQL = S.with_clean("""
SELECT order_id, order_date, sku, channel, units_sold, unit_price, discount_amount, shipping_cost,
       platform_fee, return_flag
FROM clean""")
