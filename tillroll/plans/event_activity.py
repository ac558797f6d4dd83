"""Use of the shop's app: tables added to the daily runs without changing them.

The runs stage the app's events by day, keep one row per user, and count events and users per type
and day. ``WITH_EVENTS`` is all that defines these tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType

from tillroll.functions.days import day_of
from tillroll.operators.joins import bounded_broadcast
from tillroll.plans import jobs, pipeline
from tillroll.plans.star import SHOP, Dimension, Mart, StoredDays
from tillroll.schemas import MART_DAY, STAGING_DAY, TableSpec
from tillroll.session import new_run_dir
from tillroll.sources.tables import Warehouse, read_source

EVENTS = TableSpec(
    "events",
    StructType(
        [
            StructField("event_id", LongType()),
            StructField("ts", TimestampNTZType()),
            StructField("user_id", LongType()),
            StructField("event_type", StringType()),
            StructField("value", DoubleType()),
            StructField("props", StringType()),
        ]
    ),
    key="event_id",
    event_time="ts",
    bulk=True,
)
USERS = StructType([StructField("user_id", LongType()), StructField("first_seen", DateType())])
ACTIVITY = StructType(
    [
        StructField("event_type", StringType()),
        StructField(MART_DAY, DateType()),
        StructField("events", LongType()),
        StructField("users", LongType()),
        StructField("new_users", LongType()),
    ]
)


def first_seen_users(events: DataFrame) -> DataFrame:
    """Every known user with the day of their first event."""
    known = events.where(F.col("user_id").isNotNull())
    return known.groupBy("user_id").agg(F.min(day_of("ts")).alias("first_seen"))


def event_activity(stored: StoredDays) -> DataFrame:
    """Events, users and first-time users per type of event and day; events without a type form a group."""
    events = stored.staged("events")
    per_user = events.groupBy("event_type", F.col(STAGING_DAY).alias(MART_DAY), "user_id").agg(F.count("*").alias("events"))
    seen = per_user.join(bounded_broadcast(stored.dimension("dim_users")), "user_id", "left")
    return seen.groupBy("event_type", MART_DAY).agg(
        F.sum("events").alias("events"),
        F.count("user_id").alias("users"),
        F.count_if(F.col("first_seen") == F.col(MART_DAY)).alias("new_users"),
    )


WITH_EVENTS = SHOP.adding(
    sources=[EVENTS],
    dimensions={"dim_users": Dimension("events", first_seen_users, USERS)},
    marts={"mart_event_activity": Mart(event_activity, ACTIVITY)},
)


def run_event_activity(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Ingest and transform every day of any table, the app's events included; returns their mart."""
    warehouse = Warehouse(spark, warehouse_root or new_run_dir(spark, "with_events"))
    tables = {name: read_source(spark, source_dir, name, spec) for name, spec in WITH_EVENTS.sources.items()}
    days = jobs.source_days(tables, WITH_EVENTS)
    if days is not None:
        pipeline.backfill(spark, tables, warehouse, days, WITH_EVENTS)
    return pipeline.read_mart(warehouse, "mart_event_activity", days, WITH_EVENTS)
