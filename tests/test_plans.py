"""Physical plans: filters reach the scan, days prune partitions, catalogues are broadcast,
and no Python runs in the batch hot path."""

import contextlib
import io

import pytest

from tillroll.functions.days import DayRange
from tillroll.plans import models, store_reports
from tillroll.sources.tables import read_sources

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def tables(spark, data_root):
    tx, products, stores = read_sources(spark, f"{data_root}/sf0.01", "retail_transactions", "products", "stores")
    return tx, products, stores


def test_day_filter_reaches_the_scan_and_catalogue_is_broadcast(tables):
    tx, products, _ = tables
    plan = plan_text(models.fact_transactions(tx, products, DayRange.of("2025-08-04")))
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at,2025-08-04T00:00)" in plan
    assert "BroadcastHashJoin" in plan
    assert "ReadSchema: struct<transaction_id:string,customer_id:string,product_id:string,store_id:string,quantity:bigint,created_at:timestamp_ntz>" in plan


def test_marts_and_reports_stay_in_the_jvm(tables):
    tx, products, stores = tables
    fact = models.fact_transactions(tx, products)
    frames = [
        models.mart_store_sales(models.store_day_totals(fact), models.dim_stores(stores)),
        models.mart_store_top_product(fact, models.dim_products(products)),
        store_reports.store_daily_kpis(tx, products),
        store_reports.store_rolling_7day_sales(tx, products),
    ]
    for frame in frames:
        plan = plan_text(frame)
        assert not any(node in plan for node in PYTHON_NODES)


def test_top_product_is_a_group_limit_and_kpis_need_no_window(tables):
    tx, products, _ = tables
    fact = models.fact_transactions(tx, products)
    assert "WindowGroupLimit" in plan_text(models.mart_store_top_product(fact, models.dim_products(products)))
    assert "Window" not in plan_text(store_reports.store_daily_kpis(tx, products))
