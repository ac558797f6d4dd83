"""Erasing the personal data of single customers from everything the daily runs have stored.

A customer's name and email address stand in the landing files and in staging, the name also in
the customer dimension and in marts. They become NULL in all of these; ids, days and sales figures
stay as they are. Only days that still hold a value to erase are written again, and every write
replaces the files it changes, so no old copy stays behind and a second run finds nothing to do.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.days import DaySet, day_of
from tillroll.operators.joins import bounded_broadcast
from tillroll.plans import jobs, pipeline
from tillroll.plans.star import SHOP, Star, staging_name
from tillroll.schemas import CUSTOMERS, DIMENSION_SCHEMAS, MART_DAY, STAGING_DAY, staging_schema
from tillroll.session import new_run_dir
from tillroll.sources.csv_landing import land_csv, read_landed_csv
from tillroll.sources.tables import Warehouse

PERSONAL = ("name", "email")
#: Marts that show customers' names.
NAMING_MARTS = ("mart_customer_avg_purchase",)
ERASED_DOMAIN = "@example.org"


def _of(rows: DataFrame, ids: DataFrame) -> DataFrame:
    return rows.join(ids, "customer_id", "left_semi")


def _erase_days(rows: DataFrame, ids: DataFrame, write: Callable[[DataFrame], None]) -> None:
    """Rewrite those days of ``rows`` on which one of ``ids`` still has personal data."""
    named = reduce(lambda a, b: a | b, (F.col(column).isNotNull() for column in PERSONAL))
    days = [row[0] for row in _of(rows.where(named), ids).select(STAGING_DAY).distinct().collect()]
    if not days:
        return
    touched = F.col(STAGING_DAY).isin([day for day in days if day is not None])
    if None in days:
        touched = F.col(STAGING_DAY).isNull() | touched
    marked = rows.where(touched).join(ids.withColumn("erased", F.lit(True)), "customer_id", "left")
    kept = {column: F.when(F.col("erased").isNull(), F.col(column)) for column in PERSONAL}
    # The files of a day are swapped when all new ones are there, so reading them until then is safe.
    write(marked.withColumns(kept).select(*rows.columns))


def erase_customers(warehouse: Warehouse, customer_ids: DataFrame, star: Star = SHOP, naming_marts: tuple[str, ...] = NAMING_MARTS) -> None:
    """Set name and email of the customers in ``customer_ids`` (customer_id) to NULL wherever they are stored.

    A NULL id erases nothing; repeated ids, and ids that no table holds, do no harm. Dimensions made
    from customers are rebuilt, and so are the days of ``naming_marts`` on which these customers
    bought. A customer who had several names then has one row in each.
    """
    spark = warehouse.spark
    # Days are replaced even where the daily runs append to them.
    warehouse = Warehouse(spark, warehouse.root)
    ids = bounded_broadcast(customer_ids.select("customer_id").where("customer_id is not null").distinct().checkpoint())
    schema, staging = staging_schema(CUSTOMERS), staging_name(CUSTOMERS.name)
    landing = f"{pipeline.landing_root(warehouse)}/{CUSTOMERS.name}"

    if warehouse.exists(landing.removeprefix(f"{warehouse.root}/")):
        _erase_days(read_landed_csv(spark, landing, schema), ids, lambda rows: land_csv(rows, landing, STAGING_DAY))
    _erase_days(warehouse.read(staging, schema), ids, lambda rows: warehouse.replace_days(rows, staging, STAGING_DAY, None))

    dimensions = {name: dimension for name, dimension in star.dimensions.items() if dimension.source == CUSTOMERS.name}
    pipeline.build_dimensions(warehouse, {CUSTOMERS.name: warehouse.read(staging, schema).select(*CUSTOMERS.columns)}, Star(star.sources, dimensions, {}))
    for name in naming_marts:
        mart = star.marts[name]
        named = warehouse.read(name, mart.schema).where("customer_name is not null")
        days = [row[0] for row in _of(named, ids).select(MART_DAY).distinct().collect()]
        if days:
            pipeline.write_marts(warehouse, DaySet.of(days), Star(star.sources, star.dimensions, {name: mart}))


def stage_everything(tables: Mapping[str, DataFrame], warehouse: Warehouse, star: Star = SHOP) -> None:
    """Land and stage all rows of the source tables, those without a day included."""
    for name, spec in star.sources.items():
        path = f"{pipeline.landing_root(warehouse)}/{name}"
        land_csv(tables[name].select(*spec.columns).withColumn(STAGING_DAY, day_of(spec.event_time)), path, STAGING_DAY, spec.bulk)
        warehouse.ensure(staging_name(name), staging_schema(spec), STAGING_DAY)
        if not tables[name].isEmpty():
            warehouse.replace_days(read_landed_csv(warehouse.spark, path, staging_schema(spec)), staging_name(name), STAGING_DAY, None, by_day=spec.bulk)


def erased_counts(warehouse: Warehouse, customer_ids: DataFrame) -> DataFrame:
    """``(table_name, rows, erased_rows)``: rows of each table that knew customers' names, and those of ``customer_ids``."""
    tables = {
        CUSTOMERS.name: warehouse.read(staging_name(CUSTOMERS.name), staging_schema(CUSTOMERS)),
        "dim_customers": warehouse.read("dim_customers", DIMENSION_SCHEMAS["dim_customers"]),
        **{name: pipeline.read_mart(warehouse, name, None) for name in NAMING_MARTS},
    }
    ids = bounded_broadcast(customer_ids.select("customer_id").distinct().withColumn("erased", F.lit(True)), probe=customer_ids)
    counts = [
        table.join(ids, "customer_id", "left").agg(F.lit(name).alias("table_name"), F.count("*").alias("rows"), F.count("erased").alias("erased_rows"))
        for name, table in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def run_erasure(spark: SparkSession, source_dir: str, domain: str = ERASED_DOMAIN, warehouse_root: str | None = None) -> DataFrame:
    """Stage and transform everything, then erase all customers who ever had an address at ``domain``."""
    warehouse = Warehouse(spark, warehouse_root or new_run_dir(spark, "erasure"))
    tables = jobs.sources(spark, source_dir)
    stage_everything(tables, warehouse)
    pipeline.transform(spark, pipeline.read_staged(warehouse), warehouse, by_day=True)
    ids = tables["customers"].where(F.lower(F.trim("email")).endswith(domain)).select("customer_id").distinct()
    erase_customers(warehouse, ids)
    return erased_counts(warehouse, ids)
