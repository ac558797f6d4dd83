"""The stored star schema as named tables, so that analysts query it in SQL.

``publish`` registers the dimensions, the fact and the marts of a warehouse folder in a catalog
database. The files stay where they are; publishing again after a run makes new days visible
under the same names.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from tillroll.plans import jobs, pipeline
from tillroll.schemas import DIMENSION_SCHEMAS, FACT_SCHEMA, MART_DAY, MART_SCHEMAS, STAGING_DAY
from tillroll.session import new_run_dir
from tillroll.sources.tables import Warehouse

#: Schema and day column of every published table.
PUBLISHED: dict[str, tuple[StructType, str | None]] = {
    **{name: (schema, None) for name, schema in DIMENSION_SCHEMAS.items()},
    "fact_transactions": (FACT_SCHEMA, STAGING_DAY),
    **{name: (schema, MART_DAY) for name, schema in MART_SCHEMAS.items()},
}


def publish(warehouse: Warehouse, database: str) -> None:
    """Make the stored tables readable as ``<database>.<table>``; a table never written is empty."""
    spark = warehouse.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{warehouse.root}'")
    for name, (schema, day_col) in PUBLISHED.items():
        warehouse.ensure(name, schema, day_col)
        table = f"`{database}`.`{name}`"
        columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema)
        days = f"PARTITIONED BY (`{day_col}`)" if day_col else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet {days} LOCATION '{warehouse.path(name)}'")
        if day_col:
            spark.catalog.recoverPartitions(table)
        spark.catalog.refreshTable(table)


def profile(spark: SparkSession, database: str) -> DataFrame:
    """Rows, NULLs and distinct values of every column of the published tables, read by name.

    Distinct values are exact, and NULL for floating-point columns.
    """
    return reduce(DataFrame.unionByName, [_profile_table(spark.table(f"`{database}`.`{name}`"), name, schema) for name, (schema, _) in PUBLISHED.items()])


def _profile_table(table: DataFrame, name: str, schema: StructType) -> DataFrame:
    measures, columns = [F.count(F.lit(1)).alias("rows")], []
    for k, field in enumerate(schema):
        measures.append(F.count(field.name).alias(f"known_{k}"))
        distinct = F.lit(None).cast("long")
        if not isinstance(field.dataType, DoubleType):
            measures.append(F.count_distinct(field.name).alias(f"distinct_{k}"))
            distinct = F.col(f"distinct_{k}")
        columns.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.col("rows"),
                (F.col("rows") - F.col(f"known_{k}")).alias("null_rows"),
                distinct.alias("distinct_values"),
            )
        )
    return table.agg(*measures).select(F.lit(name).alias("table_name"), F.inline(F.array(*columns)))


def run_warehouse_profile(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Build the star schema over all days, publish it under a name of its own and profile it."""
    warehouse = Warehouse(spark, warehouse_root or new_run_dir(spark, "warehouse"))
    pipeline.transform(spark, jobs.sources(spark, source_dir), warehouse)
    database = "".join(c if c.isalnum() else "_" for c in os.path.basename(warehouse.root)).lower()
    publish(warehouse, database)
    return profile(spark, database)
