"""Restart drill for the daily run: stop it part-way, run it again, compare with a clean run.

Every write of the pipeline replaces a whole table or whole days, so a run that stopped after
any prefix of its writes (the last one possibly torn) and was started again from the top
must leave exactly the tables of one uninterrupted run, with no cleanup in between.
"""

from __future__ import annotations

import datetime as dt
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from tillroll.functions.days import DayRange
from tillroll.plans import jobs, pipeline
from tillroll.schemas import DIMENSION_SCHEMAS, FACT_SCHEMA, MART_SCHEMAS, SOURCE_TABLES, STAGING_DAY, staging_schema
from tillroll.session import new_run_dir
from tillroll.sources.tables import Warehouse, read_source

DEFAULT_DAY = dt.date(2025, 8, 4)
RESULT = StructType(
    [
        StructField("table_name", StringType()),
        StructField("stored_rows", LongType()),
        StructField("matches_clean_run", BooleanType()),
    ]
)


class RunInterrupted(RuntimeError):
    """Raised by the drill's warehouse to stop a run at a chosen write."""


class InterruptingWarehouse(Warehouse):
    """A warehouse that completes ``writes`` table writes, then tears the next one and stops.

    The torn write stores only part of its rows, as a job killed while committing would.
    """

    def __init__(self, spark: SparkSession, root: str, writes: int):
        super().__init__(spark, root)
        self.remaining = writes
        self._lock = threading.Lock()

    def _torn(self, df: DataFrame) -> DataFrame:
        return df.where(F.pmod(F.xxhash64(*df.columns), F.lit(2)) == 0)

    def _may_write(self) -> bool:
        # Writes may run from parallel threads; each takes one unit of the budget.
        with self._lock:
            self.remaining -= 1
            return self.remaining >= 0

    def replace_table(self, df: DataFrame, name: str) -> None:
        if not self._may_write():
            super().replace_table(self._torn(df), name)
            raise RunInterrupted(name)
        super().replace_table(df, name)

    def replace_days(self, df: DataFrame, name: str, day_col: str, days: DayRange | None, by_day: bool = False) -> None:
        if not self._may_write():
            super().replace_days(self._torn(df), name, day_col, days, by_day)
            raise RunInterrupted(name)
        super().replace_days(df, name, day_col, days, by_day)


def daily_run(spark: SparkSession, sources: dict[str, DataFrame], warehouse: Warehouse, day: dt.date) -> None:
    """Ingest the target day, then transform it: the whole daily run."""
    days = DayRange.of(day)
    pipeline.ingest(spark, sources, warehouse, days)
    pipeline.transform(spark, pipeline.read_staged(warehouse, days), warehouse, days)


def stored_tables(warehouse: Warehouse, day: dt.date) -> dict[str, DataFrame]:
    """What a run for ``day`` leaves: that day of staging, fact and marts; whole dimensions."""
    days = DayRange.of(day)
    tables = {
        name: warehouse.read_days(pipeline.staging_name(name), staging_schema(spec), STAGING_DAY, days)
        for name, spec in SOURCE_TABLES.items()
    }
    tables.update({name: warehouse.read(name, schema) for name, schema in DIMENSION_SCHEMAS.items()})
    tables["fact_transactions"] = warehouse.read_days("fact_transactions", FACT_SCHEMA, STAGING_DAY, days)
    tables.update({name: pipeline.read_mart(warehouse, name, days) for name in MART_SCHEMAS})
    return {name: df.select(*sorted(df.columns)) for name, df in tables.items()}


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Equal as multisets of rows."""
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def stage_earlier_days(spark: SparkSession, sources: dict[str, DataFrame], warehouse: Warehouse, day: dt.date) -> None:
    """Stage what the daily runs before ``day`` have staged: sales are priced by every product staged so far."""
    known = jobs.source_days(sources)
    if known is not None and known.first < day:
        pipeline.ingest(spark, sources, warehouse, DayRange(known.first, day - dt.timedelta(days=1)))


def restart_drill(
    spark: SparkSession, sources: dict[str, DataFrame], root: str, day: dt.date, stop_after_writes: int
) -> DataFrame:
    """Rows that each table holds for ``day`` after a stopped and repeated run, and whether they equal those of a clean run."""
    clean = Warehouse(spark, f"{root}/clean")
    for name in ("clean", "restarted"):
        stage_earlier_days(spark, sources, Warehouse(spark, f"{root}/{name}"), day)
    daily_run(spark, sources, clean, day)
    interrupted = InterruptingWarehouse(spark, f"{root}/restarted", stop_after_writes)
    try:
        daily_run(spark, sources, interrupted, day)
    except RunInterrupted:
        pass
    restarted = Warehouse(spark, f"{root}/restarted")
    daily_run(spark, sources, restarted, day)
    expected = stored_tables(clean, day)
    got = stored_tables(restarted, day)
    rows = [(name, got[name].count(), same_rows(got[name], expected[name])) for name in expected]
    return spark.createDataFrame(rows, RESULT)


def run_rerun_after_failure(
    spark: SparkSession, source_dir: str, day: dt.date = DEFAULT_DAY, stop_after_writes: int = 7
) -> DataFrame:
    """Stop the daily run for ``day`` after ``stop_after_writes`` writes (the next one torn),
    restart it, and compare every stored table with an uninterrupted run."""
    sources = {name: read_source(spark, source_dir, name) for name in SOURCE_TABLES}
    return restart_drill(spark, sources, new_run_dir(spark, "restart_drill"), day, stop_after_writes)

