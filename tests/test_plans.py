"""Physical plans: one shuffle to clean orders, no cartesian products, no Python in the hot path,
pruned scans."""

from __future__ import annotations

import pytest

from channelyst.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_shuffles_once_on_order_id_and_prunes_columns(spark, sf001):
    plan = _plan(jobs.monthly_revenue_by_channel(spark, sf001))
    assert plan.count("hashpartitioning(order_id") == 1
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "order_export" in line][0]
    for unused in ("shipping_cost", "return_flag", "sku,"):
        assert unused not in scan.split("ReadSchema")[1]


def test_star_join_reads_the_exports_once(spark, sf001):
    plan = _plan(jobs.star_join(spark, sf001)).split("== Initial Plan ==")[0]
    assert sum("FileScan parquet" in line and "order_export" in line for line in plan.splitlines()) == 1


def test_star_join_sorts_dates_not_their_texts(spark, sf001):
    """Dates are parsed below the window that picks each order's latest export, so it holds shorter rows."""
    plan = jobs.star_join(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert plan.index("Window") < plan.index("RLIKE")


REPORT_JOBS = sorted(n for n, f in vars(jobs).items()
                     if callable(f) and not n.startswith("_") and f.__module__ == jobs.__name__)


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_no_cartesian_product_or_python(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in plan


def test_catalog_joins_after_aggregation(spark, sf001):
    """The catalog meets per-SKU totals, not order rows: the join sits above a partial aggregate."""
    plan = _plan(jobs.gross_margin_by_category(spark, sf001))
    join_at = plan.find("Join")
    assert join_at != -1 and "HashAggregate" in plan[join_at:]
