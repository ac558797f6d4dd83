"""Catching up: stage exactly the days that no load ever brought into staging.

Every attempt to load a table for a day is a row of the load log, with the time at which the
day's rows were in staging, or NULL if the attempt failed. The log's logical date is the day
after the one loaded.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampNTZType

from tillroll.functions.days import day_of
from tillroll.plans import pipeline
from tillroll.schemas import SOURCE_TABLES, STAGING_DAY, staging_schema
from tillroll.sources.tables import Warehouse

LOAD_LOG = "staging_loads"
LOAD_LOG_SCHEMA = StructType(
    [
        StructField("load_id", LongType()),
        StructField("table_name", StringType()),
        StructField("logical_date", TimestampNTZType()),
        StructField("started_at", TimestampNTZType()),
        StructField("loaded_at", TimestampNTZType()),
    ]
)
MISSED_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField(STAGING_DAY, DateType()),
        StructField("failed_attempts", LongType()),
        StructField("staged_rows", LongType()),
    ]
)


def missed_days(sources: Mapping[str, DataFrame], loads: DataFrame) -> DataFrame:
    """``(table_name, created_date, failed_attempts)`` of every day with rows but without a successful load."""
    held = reduce(
        DataFrame.unionByName,
        [
            sources[name].select(F.lit(name).alias("table_name"), day_of(spec.event_time).alias(STAGING_DAY)).distinct()
            for name, spec in SOURCE_TABLES.items()
        ],
    )
    attempts = loads.groupBy("table_name", F.date_sub(F.to_date("logical_date"), 1).alias(STAGING_DAY)).agg(
        F.count(F.lit(1)).alias("attempts"), F.count("loaded_at").alias("loads")
    )
    found = held.where(F.col(STAGING_DAY).isNotNull()).join(attempts, ["table_name", STAGING_DAY], "left")
    return found.where(F.coalesce("loads", F.lit(0)) == 0).select(
        "table_name", STAGING_DAY, F.coalesce("attempts", F.lit(0)).alias("failed_attempts")
    )


def catch_up(spark: SparkSession, sources: Mapping[str, DataFrame], warehouse: Warehouse) -> DataFrame:
    """Stage every missed day and log its load, so that a second run finds nothing to do.

    Returns one row per missed table and day with the rows then staged. Other days stay as they
    are. A day is logged once it is staged; a run that stops in between stages it again.
    """
    pipeline.ensure_staging(warehouse)
    log = warehouse.read(LOAD_LOG, LOAD_LOG_SCHEMA)
    # One row per table and calendar day.
    missed = missed_days(sources, log).collect()
    last_id = log.agg(F.max("load_id")).first()[0] or 0
    results = []
    for name, spec in SOURCE_TABLES.items():
        failed = {row[STAGING_DAY]: row["failed_attempts"] for row in missed if row["table_name"] == name}
        if not failed:
            continue
        days, started = sorted(failed), dt.datetime.now()
        rows = sources[name].select(*spec.columns).where(day_of(spec.event_time).isin(days))
        landed = pipeline.through_landing(spark, warehouse, name, rows, days)
        warehouse.replace_days(landed, pipeline.staging_name(name), STAGING_DAY, None)
        staged = warehouse.read(pipeline.staging_name(name), staging_schema(spec)).where(F.col(STAGING_DAY).isin(days))
        counts = dict(staged.groupBy(STAGING_DAY).count().collect())
        results += [(name, day, failed[day], counts.get(day, 0)) for day in days]
        logical = [dt.datetime.combine(day + dt.timedelta(days=1), dt.time()) for day in days]
        entries = [(last_id + k, name, date, started, dt.datetime.now()) for k, date in enumerate(logical, 1)]
        spark.createDataFrame(entries, LOAD_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(warehouse.path(LOAD_LOG))
        last_id += len(days)
    return spark.createDataFrame(results, MISSED_SCHEMA)
