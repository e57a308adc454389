"""Nulls before and after cleaning, on made-up exports."""

from __future__ import annotations

import re
from datetime import datetime

from channelyst.operators.quality import order_null_counts
from channelyst.schemas import DELIVERED


def test_latest_exports_are_found_on_short_rows(spark, capsys):
    early, late = datetime(2024, 1, 2), datetime(2024, 1, 3)
    # order, date, sku, channel, units, price, discount, shipping, fee, returned, exported
    rows = [("A", "soon", "S", "website", None, None, None, None, None, "True", early),
            ("A", "2024-01-01", "S", " WEBSITE ", 1, None, None, None, None, "maybe", late),
            ("A", "2024-01-01", "S", " WEBSITE ", 1, None, None, None, None, "maybe", late),
            ("B", "01/40/2024", None, None, 2, None, None, None, None, None, None)]
    names = ("order_id", "order_date", "sku", "channel", "units_sold", "unit_price", "discount_amount",
             "shipping_cost", "platform_fee", "return_flag", "exported_at")
    schema = DELIVERED["order_export"]
    raw = spark.createDataFrame([tuple(dict(zip(names, r))[f.name] for f in schema.fields) for r in rows],
                                ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields))
    terms = spark.createDataFrame([("Website",), ("Marketplace",)], "channel string")
    counts = order_null_counts(raw, terms)
    assert {r.column_name: (r.raw_nulls, r.clean_nulls) for r in counts.collect()} == {
        "order_id": (0, 0), "order_date": (0, 1), "sku": (1, 1), "channel": (1, 1), "units_sold": (1, 0),
        "unit_price": (4, 2), "discount_amount": (4, 0), "shipping_cost": (4, 0), "platform_fee": (4, 2),
        "return_flag": (1, 2)}

    capsys.readouterr()
    counts.explain("formatted")
    sorts = r"\) Sort\s*\nInput \[(\d+)\].*\nArguments: \[order_id"
    widths = [int(n) for n in re.findall(sorts, capsys.readouterr().out)]
    assert widths and max(widths) <= 3
