"""Date parsing and calendar helpers as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two order-date layouts the exports use: ISO, then US month-first.
ISO_DATE = ("^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd")
US_DATE = ("^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "MM/dd/yyyy")
ORDER_DATE_FORMATS = (ISO_DATE, US_DATE)

_MICROS_PER_DAY = 86_400_000_000


def parse_strict(text: Column, layout: tuple[str, str]) -> Column:
    """The date when ``text`` has exactly the layout's shape and is a real day, else null.

    The pattern guard rejects unpadded, padded or suffixed text that a lenient
    parser would accept; ``try_to_date`` rejects impossible days such as 30 February.
    """
    pattern, fmt = layout
    return F.when(text.rlike(pattern), F.try_to_date(text, fmt))


def parse_order_date(text: Column, layouts=ORDER_DATE_FORMATS) -> Column:
    """First layout that parses wins; anything else is null and the row is kept."""
    return F.coalesce(*[parse_strict(text, layout) for layout in layouts])


def utc_day(ts: Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def month_start(day: Column) -> Column:
    return F.trunc(day, "month")
