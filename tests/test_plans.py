"""Physical plan checks: filters reach the scan, scans read only what is used,
top-k is limited before the shuffle, and no Python runs in the table jobs."""

import contextlib
import io

import pytest

from marketlens.plans import catalog, history, hierarchy, sales
from marketlens.plans.common import sales_by_post_month

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_top_sellers_plan(spark, sf001):
    # the year's sales are pre-aggregated and materialised first; their scan
    # carries the date range and reads only the columns the job uses
    sales_plan = plan_of(sales_by_post_month(sales.year_sales(spark, sf001, 2020)))
    assert "GreaterThanOrEqual(sale_date,2020-01-01)" in sales_plan
    assert "LessThan(sale_date,2021-01-01)" in sales_plan
    scan = [line for line in sales_plan.splitlines() if "ReadSchema" in line and "sale_id" in line][0]
    assert "buyer_id" not in scan
    plan = plan_of(sales.top_sellers_monthly(spark, sf001))
    assert "WindowGroupLimit" in plan
    scans = [line for line in plan.splitlines() if line.startswith("(") and "Scan parquet" in line]
    assert len(scans) == 3


def test_pre_aggregation_before_listing_join(spark, sf001):
    plan = plan_of(sales.seller_monthly_revenue(spark, sf001))
    assert plan.count("HashAggregate") >= 4


@pytest.mark.parametrize("job", [
    sales.top_sellers_monthly, sales.seller_revenue_rank, sales.sale_payment_reconciliation,
    history.price_changes, history.sale_price_vs_snapshot, catalog.search_result_ids,
    catalog.catalog_collection_summary, hierarchy.category_name_match,
])
def test_no_python_in_table_jobs(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)
