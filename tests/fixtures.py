"""Small hand-made delivery tables for edge cases.  Every row here is made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from channelyst.schemas import CHANNEL_TERMS, ORDER_EXPORT, PRODUCT_CATALOG


def ts(day: str, hour: int = 2) -> dt.datetime:
    return dt.datetime.fromisoformat(day) + dt.timedelta(hours=hour)


def order(order_id, order_date, sku, channel, units, price, discount, shipping, fee, flag, exported):
    return (order_id, order_date, sku, channel, units, None if price is None else D(price),
            None if discount is None else D(discount), None if shipping is None else D(shipping),
            None if fee is None else D(fee), flag, exported)


CATALOG_ROWS = [
    ("A-01-1", "Alpha Bob", "Wigs", "1", D("20.00")),
    ("A-01-PINK", "Alpha Bob", "Wigs", "Pink", D("23.00")),
    ("B-01-1", "Beta Braid", "Braids", "1", D("10.00")),
    ("C-01-1", "Gamma Lace", "Lace Wigs", "1", D("90.66")),
    ("D-01-1", "Delta Weave", "Weaves", "1", D("40.00")),
]

TERMS_ROWS = [("Website", D("0.0000"), D("6.50")), ("Marketplace", D("0.1500"), D("6.50"))]

# Nine raw order rows: March is empty, O3 is copied, O8 sells below the usual price.
ORDER_ROWS = [
    order("O1", "2024-01-05", "A-01-1", "Website", 2, "28.99", "0.00", "6.50", "0.00", "False", ts("2024-01-06")),
    order("O2", "01/20/2024", "A-01-1", "MARKETPLACE", 1, "30.99", None, "6.50", "4.65", "False", ts("2024-01-21")),
    order("O3", "2024-02-10", "B-01-1", "website", 3, "14.99", "1.50", None, "0.00", "True", ts("2024-02-11")),
    order("O3", "2024-02-10", "B-01-1", "website", 3, "14.99", "1.50", None, "0.00", "True", ts("2024-02-11")),
    order("O4", "2024-02-29", "B-01-1", "Marketplace", 2, "15.99", "0.00", "6.50", "4.80", "False", ts("2024-03-01")),
    order("O5", "04/03/2024", "C-01-1", "WebSite", 1, "129.99", "13.00", "6.50", "0.00", "False", ts("2024-04-04")),
    order("O6", "2024-04-15", "C-01-1", "marketplace", 1, "134.99", "0.00", "6.50", "20.25", "True", ts("2024-04-16")),
    order("O7", "2024-04-30", "A-01-PINK", "Website", 3, "32.99", "0.00", "6.50", "0.00", "False", ts("2024-05-01")),
    order("O8", "2024-05-31", "A-01-1", "Website", 1, "24.99", "0.00", "6.50", "0.00", "False", ts("2024-06-01")),
]


def tables(spark, orders=ORDER_ROWS, catalog=CATALOG_ROWS, terms=TERMS_ROWS):
    return (spark.createDataFrame(orders, ORDER_EXPORT), spark.createDataFrame(catalog, PRODUCT_CATALOG),
            spark.createDataFrame(terms, CHANNEL_TERMS))
