"""Small hand-made cases for re-runs, clock errors, odd ids and time zones.

All rows here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest

from tillroll.functions.columns import is_uuid
from tillroll.plans import approximate
from tillroll.schemas import SOURCE_TABLES


def sales(spark, rows):
    """Transactions from (store, customer, event time, arrival time)."""
    spec = SOURCE_TABLES["retail_transactions"]
    values = [
        {"transaction_id": f"t{k}", "customer_id": c, "product_id": "AA-1", "store_id": s, "quantity": 1, "created_at": at, "inserted_at": came}
        for k, (s, c, at, came) in enumerate(rows)
    ]
    return spark.createDataFrame([tuple(v.get(f.name) for f in spec.schema) for v in values], spec.schema)


@pytest.fixture()
def products(spark):
    spec = SOURCE_TABLES["products"]
    row = {"product_id": "AA-1", "price": Decimal("2.00"), "created_at": dt.datetime(2025, 1, 1)}
    return spark.createDataFrame([tuple(row.get(f.name) for f in spec.schema)], spec.schema)


def day(number, hour=12):
    return dt.datetime(2025, 6, 1, hour) + dt.timedelta(days=number)


def test_uuid_with_a_line_end_is_none(spark):
    good = "0b6cf5a1-97c4-4bb5-8b6f-0b8b4b8f2a10"
    rows = spark.createDataFrame([(good,), (good + "\n",)], "id string")
    assert [r[0] for r in rows.select(is_uuid("id")).collect()] == [True, False]


def test_sample_does_not_depend_on_partitions(spark, products):
    rows = sales(spark, [("S", f"c{k}", day(k % 9), day(20)) for k in range(3000)])
    found = [sorted(map(tuple, approximate.sampled_daily_sales_estimate(rows.repartition(n), products, 0.1).collect())) for n in (1, 7)]
    assert found[0] == found[1] and 200 < sum(row[1] for row in found[0]) < 400
