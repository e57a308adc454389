"""Delimited sources: declared schema, CRLF line ends, header-only files, failing records."""

from __future__ import annotations

import os
import tempfile
import uuid

import pytest

from channelyst.plans.storage import shared_folder
from channelyst.schemas import CHANNEL_TERMS, ORDER_EXPORT
from channelyst.sources.files import load_csv, load_csv_inferred, store_table

HEADER = ("order_id,order_date,sku,channel,units_sold,unit_price,discount_amount,shipping_cost,"
          "platform_fee,return_flag,exported_at")
# made-up export lines for the tests
LINES = ["ORD-1,2024-01-05,A-01-1,Website,2,28.99,0.00,6.50,0.00,False,2024-01-06 02:00:00",
         "ORD-2,01/20/2024,A-01-1,MARKETPLACE,1,30.99,,6.50,4.65,False,2024-01-21 02:00:00"]


def _write(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "order_export.csv")
    with open(path, "w", newline="") as f:
        f.write(text)
    return path


def test_crlf_and_lf_read_the_same(spark):
    lf = load_csv(spark, _write("\n".join([HEADER, *LINES]) + "\n"), ORDER_EXPORT).collect()
    crlf = load_csv(spark, _write("\r\n".join([HEADER, *LINES]) + "\r\n"), ORDER_EXPORT).collect()
    assert lf == crlf and len(lf) == 2
    assert crlf[0].exported_at.hour == 2 and crlf[1].discount_amount is None


def test_header_only_gives_an_empty_typed_table(spark):
    df = load_csv(spark, _write(HEADER + "\r\n"), ORDER_EXPORT)
    assert df.count() == 0 and df.schema == ORDER_EXPORT


def test_record_that_does_not_fit_fails(spark):
    path = _write("channel,avg_fee_pct,avg_shipping_cost\nWebsite,abc,6.50\n")
    with pytest.raises(Exception):
        load_csv(spark, path, CHANNEL_TERMS).collect()


def test_inferred_types(spark):
    df = load_csv_inferred(spark, _write("\n".join([HEADER, *LINES]) + "\n"))
    types = dict(df.dtypes)
    assert types["units_sold"] == "int" and types["order_date"] == "string"


def test_ingest_publishes_tables_in_a_database(spark, odd):
    import uuid

    from channelyst.plans.pipeline import ingest_exports
    from channelyst.plans.storage import shared_folder

    counts = ingest_exports(spark, odd, f"{shared_folder(spark)}/tests/ingest-{uuid.uuid4().hex}",
                            database="retail_raw")
    got = {r.table_name: r.row_count for r in counts.collect()}
    assert got["order_export"] == spark.table("retail_raw.order_export").count()
    assert spark.table("retail_raw.channel_terms").schema["avg_fee_pct"].dataType.simpleString() == "decimal(5,4)"
    assert spark.table("clean_orders").count() <= got["order_export"]


def test_storing_never_replaces_a_managed_table(spark):
    name, folder = f"managed_{uuid.uuid4().hex}", f"{shared_folder(spark)}/tests/store-{uuid.uuid4().hex}"
    spark.range(3).write.saveAsTable(name)
    with pytest.raises(ValueError, match="managed"):
        store_table(spark.range(1), folder, name)
    assert spark.table(name).count() == 3
    for rows in (1, 2):
        assert store_table(spark.range(rows), f"{folder}-{rows}", f"{name}_stored").count() == rows
