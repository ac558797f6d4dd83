"""Hand-checked small inputs: the fact and marts on edge rows, re-runs, keys and landing."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.functions.days import DayRange
from tillroll.plans import models
from tillroll.schemas import CUSTOMERS, PRODUCTS, STORES, TRANSACTIONS
from tillroll.sources.csv_landing import land_csv, read_landed_csv
from tillroll.plans.recovery import restart_drill
from tillroll.sources.tables import read_sources

DAY = dt.date(2025, 7, 21)
T0 = dt.datetime(2025, 7, 21)
# Ids below are made up for the test; the UUID-shaped ones are not real records.
UUID_A = "0b6f2a4e-1c3d-4e5f-8a9b-0c1d2e3f4a5b"
SOURCES = ("stores", "employees", "products", "customers", "retail_transactions")


def tx_row(tid, customer, product, store, quantity, created_at, employee=None, method="Cash", inserted_at=None):
    return (tid, customer, product, employee, store, quantity, method, created_at, inserted_at or created_at)


@pytest.fixture()
def edge(spark):
    stores = spark.createDataFrame([("S1", "North", T0), ("S2", "South", T0)], STORES.schema)
    customers = spark.createDataFrame([("C1", "Lee", "lee@example.com", T0), ("C2", "Sam", "sam@example.com", T0)], CUSTOMERS.schema)
    products = spark.createDataFrame(
        [
            ("P1", "Tea", "Beverages", Decimal("10.50"), 50, T0),
            ("P2", "Rice", "Groceries", Decimal("5.25"), 50, T0),
            ("P3", "Lamp", "Household", None, 50, T0),
        ],
        PRODUCTS.schema,
    )
    tx = spark.createDataFrame(
        [
            tx_row("T1", "C1", "P1", "S1", 2, T0),
            tx_row("T2", "C1", "P2", "S1", 2, dt.datetime(2025, 7, 21, 23, 59, 59, 999999)),
            tx_row("T3", "C2", "P2", "S2", 1, T0 + dt.timedelta(hours=12)),
            tx_row("T4", "C2", "P3", "S2", 3, T0 + dt.timedelta(hours=13)),
            tx_row("T5", "C9", "P1", "S9", 1, T0 + dt.timedelta(hours=14)),
            tx_row("T6", "C1", "P9", "S1", 5, T0 + dt.timedelta(hours=15)),
            tx_row("T7", "C1", "P1", "S1", 4, dt.datetime(2025, 7, 22)),
        ],
        TRANSACTIONS.schema,
    )
    return {"stores": stores, "customers": customers, "products": products, "retail_transactions": tx}


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=lambda t: [(v is None, str(v)) for v in t])


def test_fact_amounts_and_day_bounds(edge):
    fact = models.fact_transactions(edge["retail_transactions"], edge["products"], DayRange.of(DAY))
    got = {r.transaction_id: r.total_amount for r in fact.collect()}
    assert got == {"T1": Decimal("21.00"), "T2": Decimal("10.50"), "T3": Decimal("5.25"), "T4": None, "T5": Decimal("10.50")}


def test_store_marts(edge):
    fact = models.fact_transactions(edge["retail_transactions"], edge["products"], DayRange.of(DAY))
    totals = models.store_day_totals(fact)
    dim = models.dim_stores(edge["stores"])
    sales = {r.store_id: (r.store_name, r.total_sales) for r in models.mart_store_sales(totals, dim).collect()}
    assert sales == {"S1": ("North", 31.5), "S2": ("South", 5.25), "S9": (None, 10.5)}
    counts = {r.store_id: r.transaction_count for r in models.mart_store_transaction_count(totals, dim).collect()}
    assert counts == {"S1": 2, "S2": 2, "S9": 1}
    means = {r.store_id: r.avg_transaction for r in models.mart_store_avg_transaction(totals, dim).collect()}
    assert means == {"S1": 15.75, "S2": 5.25, "S9": 10.5}
    top = rows(models.mart_store_top_product(fact, models.dim_products(edge["products"])), "store_id", "product_id", "units_sold")
    assert top == [("S1", "P1", 2), ("S2", "P3", 3), ("S9", "P1", 1)]
    avg = {r.customer_id: (r.customer_name, r.avg_purchase) for r in models.mart_customer_avg_purchase(fact, models.dim_customers(edge["customers"])).collect()}
    assert avg == {"C1": ("Lee", 15.75), "C2": ("Sam", 5.25), "C9": (None, 10.5)}


def test_product_staged_twice_doubles_its_sales(spark, edge):
    products = edge["products"].unionByName(edge["products"].where("product_id = 'P1'"))
    assert models.dim_products(products).count() == 3
    assert models.fact_transactions(edge["retail_transactions"], products, DayRange.of(DAY)).count() == 7


def test_renamed_store_shows_full_total_under_each_name(spark, edge):
    stores = edge["stores"].unionByName(spark.createDataFrame([("S1", "North Plaza", T0)], STORES.schema))
    fact = models.fact_transactions(edge["retail_transactions"], edge["products"], DayRange.of(DAY))
    sales = rows(models.mart_store_sales(models.store_day_totals(fact), models.dim_stores(stores)), "store_name", "total_sales")
    assert ("North", 31.5) in sales and ("North Plaza", 31.5) in sales


def test_csv_landing_keeps_awkward_values(spark, scratch):
    # Made-up values chosen to break naive CSV handling.
    awkward = [
        ('A "B", C', "line one\nline two", "  padded  ", None, "S1", 1, "é ü 漢字", dt.datetime(2025, 7, 21, 1, 2, 3, 456789), dt.datetime(2025, 7, 22)),
        ("T2", "", None, None, None, None, None, dt.datetime(2025, 7, 21), dt.datetime(2025, 7, 21, 0, 0, 0, 1)),
    ]
    df = spark.createDataFrame(awkward, TRANSACTIONS.schema)
    land_csv(df, f"{scratch}/landing")
    back = read_landed_csv(spark, f"{scratch}/landing", TRANSACTIONS.schema)
    assert sorted(map(repr, (tuple(r) for r in back.collect()))) == sorted(map(repr, awkward))


def test_csv_landing_fails_on_malformed_lines(spark, scratch):
    path = f"{scratch}/bad"
    os.makedirs(path)
    with open(f"{path}/part-0.csv", "w") as f:
        f.write(",".join(TRANSACTIONS.columns) + "\n")
        f.write("T1,C1,P1,E1,S1,not-a-number,Cash,2025-07-21 00:00:00.000000,2025-07-21 00:00:00.000000\n")
    with pytest.raises(Exception):
        read_landed_csv(spark, path, TRANSACTIONS.schema).collect()


@pytest.mark.parametrize("stop_after", [0, 6, 12])
def test_restarted_run_ends_like_a_clean_run(spark, data_root, scratch, stop_after):
    # 2025-07-21 is the day the catalogue is staged, so the fact and marts have rows.
    sources = {name: df for name, df in zip(SOURCES, read_sources(spark, f"{data_root}/odd", *SOURCES))}
    result = restart_drill(spark, sources, scratch, DAY, stop_after)
    rows_by_table = {r.table_name: (r.stored_rows, r.matches_clean_run) for r in result.collect()}
    assert all(match for _, match in rows_by_table.values())
    assert rows_by_table["fact_transactions"][0] > 0 and rows_by_table["mart_store_sales"][0] > 0


def test_restart_drill_prices_sales_by_all_products_staged_so_far(spark, data_root, scratch):
    day = DayRange.of("2025-08-04")
    sources = dict(zip(SOURCES, read_sources(spark, f"{data_root}/sf0.001", *SOURCES), strict=True))
    known = sources["products"].where(F.col("created_at") < F.lit("2025-08-05").cast("timestamp_ntz"))
    sold = sources["retail_transactions"].where(day.covers_time("created_at")).join(known, "product_id").count()
    found = {r.table_name: r for r in restart_drill(spark, sources, scratch, day.first, 7).collect()}
    assert sold > 0 and found["fact_transactions"].stored_rows == sold
    assert all(r.matches_clean_run for r in found.values())
