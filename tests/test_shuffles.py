"""Rows are shuffled once where one shuffle serves several steps. All rows are made up for the tests."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tillroll.plans import customer_reports
from tillroll.schemas import SOURCE_TABLES
from tillroll.sources.tables import empty_frame


@pytest.fixture()
def shuffles(capsys):
    def count(df) -> int:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.count("Exchange hashpartitioning")

    return count


@pytest.fixture()
def tables(spark):
    return {name: empty_frame(spark, spec.schema) for name, spec in SOURCE_TABLES.items()}


def sales(spark, count):
    columns = {"transaction_id": F.col("id").cast("string"), "customer_id": F.lit("c"), "product_id": F.lit("p")}
    times = {name: F.lit("2025-06-01 12:00:00").cast("timestamp_ntz") for name in ("created_at", "inserted_at")}
    spec = SOURCE_TABLES["retail_transactions"]
    values = columns | times
    return spark.range(count).select(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in spec.schema])


def test_visits_shuffle_sales_once_and_fragments_once(spark, shuffles):
    rows = sales(spark, 9)
    visits = customer_reports.customer_visits(rows.union(rows))
    assert shuffles(visits) == 2
    assert [(r.lines, r.products) for r in visits.collect()] == [(9, 1)]
