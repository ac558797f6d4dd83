"""Catching up on missed days, and the stored tables read by name, on small rows made for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.plans import catch_up
from tillroll.schemas import SOURCE_TABLES, STAGING_DAY, staging_schema
from tillroll.sources.tables import Warehouse, empty_frame


@pytest.fixture()
def shop(spark):
    def at(day):
        return dt.datetime(2025, 8, day, 9)

    tables = {name: empty_frame(spark, spec.schema) for name, spec in SOURCE_TABLES.items()}
    stores = [("AA-1", "North", at(1)), ("AA-1", "North", at(1)), ("AA-2", None, at(2)), ("AA-3", "South", at(3)), ("AA-4", "Lost", None)]
    tables["stores"] = spark.createDataFrame(stores, SOURCE_TABLES["stores"].schema)
    tables["products"] = spark.createDataFrame([("P-1", "Tea", "Groceries", None, 5, at(2))], SOURCE_TABLES["products"].schema).withColumn(
        "price", F.lit(2.5).cast("decimal(18,2)")
    )
    sale = ("t1", None, "P-1", None, "AA-1", 2, "Cash", at(2), at(2))
    tables["retail_transactions"] = spark.createDataFrame([sale, sale], SOURCE_TABLES["retail_transactions"].schema)
    return tables


def test_only_missed_days_are_staged_and_a_second_run_finds_none(spark, shop, scratch):
    warehouse = Warehouse(spark, scratch)
    log = [
        (1, "stores", dt.datetime(2025, 8, 2), dt.datetime(2025, 8, 2), None),
        (2, "stores", dt.datetime(2025, 8, 3), dt.datetime(2025, 8, 3), None),
        (3, "stores", dt.datetime(2025, 8, 3), dt.datetime(2025, 8, 3), dt.datetime(2025, 8, 3)),
    ]
    spark.createDataFrame(log, catch_up.LOAD_LOG_SCHEMA).write.parquet(warehouse.path(catch_up.LOAD_LOG))
    found = {tuple(row) for row in catch_up.catch_up(spark, shop, warehouse).collect()}
    second = dt.date(2025, 8, 2)
    assert found == {
        ("stores", dt.date(2025, 8, 1), 1, 2),
        ("stores", dt.date(2025, 8, 3), 0, 1),
        ("products", second, 0, 1),
        ("retail_transactions", second, 0, 2),
    }
    staged = warehouse.read("stg_stores", staging_schema(SOURCE_TABLES["stores"]))
    assert staged.where(F.col(STAGING_DAY) == second).count() == 0
    assert catch_up.catch_up(spark, shop, warehouse).count() == 0
    assert staged.count() == 3
