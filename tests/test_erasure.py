"""Erasing customers from all stored tables. All people and addresses are made up for the test."""

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pytest

from tillroll.plans import erasure
from tillroll.sources.tables import Warehouse


def at(day):
    return dt.datetime(2025, 8, day, 9)


def files(root):
    return {path: path.stat().st_mtime_ns for path in Path(root).rglob("part-*") if "dim_customers" not in str(path)}


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_a_warehouse_without_customers_has_nothing_to_erase(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    ids = spark.createDataFrame([("C1",)], "customer_id string")
    erasure.erase_customers(warehouse, ids)
    assert {r.rows for r in erasure.erased_counts(warehouse, ids).collect()} == {0}
