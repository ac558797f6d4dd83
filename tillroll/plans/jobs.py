"""Runnable jobs over a folder of source tables.

Each job takes a session and the folder holding the five source tables as
``<name>.parquet``, runs one step of the pipeline into a warehouse folder and returns what it
stored. Without an explicit ``warehouse_root`` a fresh folder below the session's shared
checkpoint folder is used.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.days import DayRange, day_of
from tillroll.plans import models, pipeline
from tillroll.plans.star import SHOP, Star
from tillroll.schemas import FACT_SCHEMA, MART_DAY, MART_SCHEMAS, SOURCE_TABLES, STAGING_DAY
from tillroll.session import new_run_dir
from tillroll.sources.tables import Warehouse, read_source

DEFAULT_INGEST_LOGICAL_DATE = dt.date(2025, 8, 5)


def sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {name: read_source(spark, source_dir, name) for name in SOURCE_TABLES}


def _warehouse(spark: SparkSession, label: str, warehouse_root: str | None) -> Warehouse:
    return Warehouse(spark, warehouse_root or new_run_dir(spark, label))


def _dimension(spark: SparkSession, source_dir: str, dim_name: str, warehouse_root: str | None) -> DataFrame:
    warehouse = _warehouse(spark, dim_name, warehouse_root)
    dimension = SHOP.dimensions[dim_name]
    warehouse.replace_table(dimension.build(read_source(spark, source_dir, dimension.source)), dim_name)
    return warehouse.read(dim_name, dimension.schema)


def build_dim_stores(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Replace the store dimension with every distinct (store_id, store_name) pair."""
    return _dimension(spark, source_dir, "dim_stores", warehouse_root)


def build_dim_employees(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Replace the employee dimension with every distinct (employee_id, name, home store)."""
    return _dimension(spark, source_dir, "dim_employees", warehouse_root)


def build_dim_products(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Replace the product dimension with every distinct (product_id, name, price)."""
    return _dimension(spark, source_dir, "dim_products", warehouse_root)


def build_dim_customers(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Replace the customer dimension with every distinct (customer_id, name)."""
    return _dimension(spark, source_dir, "dim_customers", warehouse_root)


def build_fact_transactions(
    spark: SparkSession, source_dir: str, days: DayRange | None = None, warehouse_root: str | None = None
) -> DataFrame:
    """Price the transactions of ``days`` (default: all days with sales) into the stored fact."""
    warehouse = _warehouse(spark, "fact_transactions", warehouse_root)
    staged = sources(spark, source_dir)
    days = days or pipeline.transaction_days(staged["retail_transactions"])
    if days is None:
        return warehouse.read("fact_transactions", FACT_SCHEMA)
    pipeline.write_fact(warehouse, staged, days)
    return warehouse.read_days("fact_transactions", FACT_SCHEMA, STAGING_DAY, days).select(*FACT_SCHEMA.fieldNames())


def _mart(
    spark: SparkSession, source_dir: str, name: str, days: DayRange | None, warehouse_root: str | None
) -> DataFrame:
    """Compute one mart for ``days`` from the source tables and replace those days of it."""
    warehouse = _warehouse(spark, name, warehouse_root)
    staged = sources(spark, source_dir)
    days = days or pipeline.transaction_days(staged["retail_transactions"])
    schema = MART_SCHEMAS[name]
    if days is None:
        return warehouse.read(name, schema)
    fact = models.fact_transactions(staged["retail_transactions"], staged["products"], days)
    if name == "mart_customer_avg_purchase":
        frame = models.mart_customer_avg_purchase(fact, models.dim_customers(staged["customers"]), staged["customers"])
    elif name == "mart_store_top_product":
        frame = models.mart_store_top_product(fact, models.dim_products(staged["products"]))
    else:
        builder = {
            "mart_store_sales": models.mart_store_sales,
            "mart_store_transaction_count": models.mart_store_transaction_count,
            "mart_store_avg_transaction": models.mart_store_avg_transaction,
        }[name]
        frame = builder(models.store_day_totals(fact), models.dim_stores(staged["stores"]))
    warehouse.ensure(name, schema, MART_DAY)
    warehouse.replace_days(frame.select(*schema.fieldNames()), name, MART_DAY, days)
    return pipeline.read_mart(warehouse, name, days)


def build_mart_store_sales(spark, source_dir, days=None, warehouse_root=None) -> DataFrame:
    """Daily revenue per store, named through the store dimension."""
    return _mart(spark, source_dir, "mart_store_sales", days, warehouse_root)


def build_mart_store_transaction_count(spark, source_dir, days=None, warehouse_root=None) -> DataFrame:
    """Daily number of priced transaction rows per store."""
    return _mart(spark, source_dir, "mart_store_transaction_count", days, warehouse_root)


def build_mart_customer_avg_purchase(spark, source_dir, days=None, warehouse_root=None) -> DataFrame:
    """Daily mean transaction amount per customer across all stores."""
    return _mart(spark, source_dir, "mart_customer_avg_purchase", days, warehouse_root)


def build_mart_store_top_product(spark, source_dir, days=None, warehouse_root=None) -> DataFrame:
    """Best-selling product by units per store and day."""
    return _mart(spark, source_dir, "mart_store_top_product", days, warehouse_root)


def build_mart_store_avg_transaction(spark, source_dir, days=None, warehouse_root=None) -> DataFrame:
    """Daily mean transaction amount per store."""
    return _mart(spark, source_dir, "mart_store_avg_transaction", days, warehouse_root)


def run_transform_days(
    spark: SparkSession, source_dir: str, days: DayRange | None = None, warehouse_root: str | None = None
) -> DataFrame:
    """Dimensions, fact and marts for ``days``, treating the source tables as staged history."""
    warehouse = _warehouse(spark, "transform", warehouse_root)
    return pipeline.transform(spark, sources(spark, source_dir), warehouse, days)


def run_ingest_day(
    spark: SparkSession,
    source_dir: str,
    logical_date: dt.date | str = DEFAULT_INGEST_LOGICAL_DATE,
    warehouse_root: str | None = None,
) -> DataFrame:
    """Stage the target day of the five source tables through the CSV landing area."""
    warehouse = _warehouse(spark, "ingest", warehouse_root)
    return pipeline.ingest_day(spark, sources(spark, source_dir), warehouse, logical_date)


def source_days(tables: dict[str, DataFrame], star: Star = SHOP) -> DayRange | None:
    """From the earliest to the latest day on which any of the tables has a row."""
    lows, highs = [], []
    for name, df in tables.items():
        day = day_of(star.sources[name].event_time)
        lo, hi = df.agg(F.min(day), F.max(day)).first()
        if lo is not None:
            lows.append(lo)
            highs.append(hi)
    return DayRange(min(lows), max(highs)) if lows else None


def run_backfill(
    spark: SparkSession, source_dir: str, days: DayRange | None = None, warehouse_root: str | None = None
) -> DataFrame:
    """Ingest and transform every day of ``days`` (default: all days of any source table)."""
    warehouse = _warehouse(spark, "backfill", warehouse_root)
    tables = sources(spark, source_dir)
    days = days or source_days(tables)
    return pipeline.backfill(spark, tables, warehouse, days)
