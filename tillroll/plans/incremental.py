"""Incremental staging by arrival time with a committed watermark.

Each run stages the rows that reached the source in ``(last committed watermark, upper
bound]``, under the calendar day of their event time, then commits the upper bound. A run
writes its rows into its own folder (named by its upper bound) with overwrite, so a run
repeated after a crash replaces its earlier partial output instead of adding to it; and
the watermark is committed only after that write succeeded. Together this stages every
row exactly once across stops and restarts. The watermark log is append-only: the latest
committed bound is its maximum.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType, TimestampNTZType
from pyspark.errors import AnalysisException

from tillroll.functions.days import day_of, wall_time
from tillroll.schemas import STAGING_DAY, TRANSACTIONS, staging_schema
from tillroll.session import new_run_dir
from tillroll.sources.tables import is_missing, read_source

RUN_COLUMN = "run_end"
WATERMARK_SCHEMA = StructType([StructField("watermark", TimestampNTZType())])
RESULT = StructType([StructField("created_date", DateType()), StructField("staged_rows", LongType())])


class WatermarkStager:
    """Stages a source table incrementally into ``<root>/staging`` with a log in ``<root>/watermarks``."""

    def __init__(self, spark: SparkSession, root: str, arrival: str = "inserted_at", event_time: str = "created_at"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.arrival = arrival
        self.event_time = event_time

    @property
    def staging_path(self) -> str:
        return f"{self.root}/staging"

    @property
    def log_path(self) -> str:
        return f"{self.root}/watermarks"

    def committed(self) -> dt.datetime | None:
        """The last committed watermark, None before the first run."""
        try:
            return self.spark.read.schema(WATERMARK_SCHEMA).parquet(self.log_path).agg(F.max("watermark")).first()[0]
        except AnalysisException as error:
            if not is_missing(error):
                raise
            return None

    def run(self, source: DataFrame, upper: dt.datetime, low: dt.datetime | None = None) -> None:
        """Stage rows arriving in ``(low, upper]`` and then commit ``upper``.

        ``low`` defaults to the last committed watermark; a caller running several runs in a
        row passes the bound it committed last instead of reading the log again.
        """
        low = self.committed() if low is None else low
        arrived = F.col(self.arrival) <= wall_time(upper)
        if low is not None:
            arrived &= F.col(self.arrival) > wall_time(low)
        rows = source.where(arrived).withColumn(STAGING_DAY, day_of(self.event_time))
        folder = f"{self.staging_path}/{RUN_COLUMN}={upper.strftime('%Y%m%dT%H%M%S')}"
        rows.write.mode("overwrite").partitionBy(STAGING_DAY).parquet(folder)
        self.spark.createDataFrame([(upper,)], WATERMARK_SCHEMA).write.mode("append").parquet(self.log_path)

    def staged(self, schema: StructType) -> DataFrame:
        try:
            return self.spark.read.schema(schema).option("basePath", self.staging_path).parquet(f"{self.staging_path}/*")
        except AnalysisException:
            return self.spark.createDataFrame([], schema)


def run_bounds(first_arrival: dt.datetime, last_arrival: dt.datetime, step: dt.timedelta) -> list[dt.datetime]:
    """Upper bounds on the ``step`` grid from the first arrival until the last one is covered."""
    start = dt.datetime.combine(first_arrival.date(), dt.time())
    bounds, bound = [], start + step
    while bound <= first_arrival:
        bound += step
    while True:
        bounds.append(bound)
        if bound >= last_arrival:
            return bounds
        bound += step


def catch_up(stager: WatermarkStager, source: DataFrame, step: dt.timedelta) -> None:
    """Run every scheduled run not yet committed, in order, until all arrivals are covered."""
    first, last = source.agg(F.min(stager.arrival), F.max(stager.arrival)).first()
    if first is None:
        return
    committed = stager.committed()
    for upper in run_bounds(first, last, step):
        if committed is None or upper > committed:
            stager.run(source, upper, committed)
            committed = upper


def staged_rows_per_day(stager: WatermarkStager) -> DataFrame:
    staged = stager.staged(staging_schema(TRANSACTIONS))
    return staged.groupBy(STAGING_DAY).agg(F.count(F.lit(1)).alias("staged_rows"))


def run_incremental_ingest_watermark(
    spark: SparkSession, source_dir: str, step: dt.timedelta = dt.timedelta(days=1), root: str | None = None
) -> DataFrame:
    """Stage all transactions by arrival in runs of ``step`` and report rows staged per day."""
    stager = WatermarkStager(spark, root or new_run_dir(spark, "incremental"))
    catch_up(stager, read_source(spark, source_dir, "retail_transactions"), step)
    return staged_rows_per_day(stager)
