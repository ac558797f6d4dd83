"""Nightly runs that repair past days, and runs with added tables."""

import datetime as dt
from decimal import Decimal

import pytest
from tillroll.plans.star import SHOP, Dimension
from tillroll.schemas import CUSTOMERS, EMPLOYEES, PRODUCTS, STORES, TRANSACTIONS, TableSpec

T0 = dt.datetime(2025, 7, 21, 9)


def at(day, hour=0):
    return T0 + dt.timedelta(days=day, hours=hour)


@pytest.fixture()
def shop(spark):
    """Made-up sales; some reach the source days after they happened."""
    sales = [("a", 0, 0), ("b", 0, 2), ("c", 1, 1), ("d", 1, 2), ("e", 2, 2), ("e", 2, 2), ("f", 0, 4), ("g", None, 2), ("h", 5, 6)]
    rows = [(name, "C1", "P9" if name == "h" else "P1", None, "S1", 2, "Cash", None if sold is None else at(sold), at(came, 3)) for name, sold, came in sales]
    return {
        "stores": spark.createDataFrame([("S1", "North", T0)], STORES.schema),
        "employees": spark.createDataFrame([], EMPLOYEES.schema),
        "products": spark.createDataFrame([("P1", "Tea", "Beverages", Decimal("1.50"), 50, T0)], PRODUCTS.schema),
        "customers": spark.createDataFrame([("C1", "Lee", None, T0)], CUSTOMERS.schema),
        "retail_transactions": spark.createDataFrame(rows, TRANSACTIONS.schema),
    }


def test_additions_cannot_replace_tables():
    spec = TableSpec("visits", STORES.schema, key="store_id")
    with pytest.raises(ValueError, match="stg_stores"):
        SHOP.adding(sources=[STORES])
    with pytest.raises(ValueError, match="mart_store_sales"):
        SHOP.adding(sources=[spec], marts={"mart_store_sales": SHOP.marts["mart_store_sales"]})
    with pytest.raises(ValueError, match="no such source table: orders"):
        SHOP.adding(sources=[spec], dimensions={"dim_orders": Dimension("orders", lambda rows: rows, STORES.schema)})
