"""Reading the source tables and keeping the stored tables of the warehouse.

The warehouse is a folder of Parquet tables addressed by path. Day-partitioned tables are
replaced one day at a time with dynamic partition overwrite, so a re-run of a day replaces
exactly that day and never touches the others.
"""

from __future__ import annotations

import datetime as dt
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException

from tillroll.functions.days import DayRange
from tillroll.schemas import SOURCE_TABLES, TableSpec


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """A DataFrame with no rows and the given schema, built inside the JVM."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_source(spark: SparkSession, source_dir: str, name: str, spec: TableSpec | None = None) -> DataFrame:
    """One source table, stored as ``<source_dir>/<name>.parquet``, with its declared schema."""
    spec = spec or SOURCE_TABLES[name]
    return spark.read.schema(spec.schema).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def read_sources(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    return [read_source(spark, source_dir, name) for name in names]


def is_missing(error: AnalysisException) -> bool:
    """Whether reading failed because nothing is stored at that path; any other fault is a real one."""
    return error.getCondition() == "PATH_NOT_FOUND"


# Ranges up to this many days list their own day folders instead of the whole table.
SHORT_RANGE_DAYS = 62
#: Rows of single days are mostly ids written as hexadecimal text, which this codec stores in half the space.
DAY_COMPRESSION = "zstd"


class Warehouse:
    """Parquet tables below one root folder: staging, dimensions, fact and marts.

    ``mode="replace"`` (the default) makes every day write replace that day, so re-running a
    day changes nothing. ``mode="append"`` adds the rows to the day instead, as a pipeline
    that only ever appends would; re-running a day then stores its rows twice.
    """

    def __init__(self, spark: SparkSession, root: str, mode: str = "replace"):
        if mode not in ("replace", "append"):
            raise ValueError(f"unknown write mode {mode!r}")
        self.spark = spark
        self.root = root.rstrip("/")
        self.mode = mode

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        """Whether the table's folder exists; a listing on the driver, no job."""
        try:
            self.spark.read.schema("_probe string").parquet(self.path(name))
            return True
        except AnalysisException as error:
            if not is_missing(error):
                raise
            return False

    def read(self, name: str, schema: StructType) -> DataFrame:
        """A stored table; a table that was never written reads as empty."""
        try:
            return self.spark.read.schema(schema).parquet(self.path(name))
        except AnalysisException as error:
            if not is_missing(error):
                raise
            return empty_frame(self.spark, schema)

    def ensure(self, name: str, schema: StructType, day_col: str | None = None) -> None:
        """Create an empty table unless one exists."""
        if self.exists(name):
            return
        writer = empty_frame(self.spark, schema).write.mode("ignore")
        if day_col:
            writer = writer.partitionBy(day_col)
        writer.parquet(self.path(name))

    def replace_table(self, df: DataFrame, name: str) -> None:
        """Replace a whole unpartitioned table with ``df``."""
        df.write.mode("overwrite").parquet(self.path(name))

    def _listed_files(self, path: str) -> list[str]:
        try:
            return self.spark.read.schema("_probe string").parquet(path).inputFiles()
        except AnalysisException as error:
            if not is_missing(error):
                raise
            return []

    def stored_files_by_day(self, name: str, day_col: str, days: DayRange) -> dict[dt.date, set[str]]:
        """Data files of the table per stored day of ``days``, from file listings alone.

        A short range lists just its own day folders; a long one lists the table once.
        """
        root = self.path(name)
        if len(days) <= SHORT_RANGE_DAYS:
            listed = {day: self._listed_files(f"{root}/{day_col}={day.isoformat()}") for day in days.days()}
            return {day: set(files) for day, files in listed.items() if files}
        marker = f"/{day_col}="
        by_day: dict[dt.date, set[str]] = {}
        for path in self._listed_files(root):
            if marker not in path:
                continue
            value = path.split(marker, 1)[1].split("/", 1)[0]
            try:
                day = dt.date.fromisoformat(value)
            except ValueError:
                continue
            if day in days:
                by_day.setdefault(day, set()).add(path)
        return by_day

    def replace_days(self, df: DataFrame, name: str, day_col: str, days: DayRange | None, by_day: bool = False) -> None:
        """Replace the days of ``days`` in a day-partitioned table with the rows of ``df``.

        Days present in ``df`` are swapped in by dynamic partition overwrite, so other days
        are never touched. Stored days of the range that got no new rows are then emptied.
        They are found from file listings before and after the write: a day whose files
        are all older than the write got no rows. ``days=None`` replaces just the days
        ``df`` holds. In append mode the rows are added to their days instead.

        ``by_day`` says that ``df`` was read from files of one day each and not shuffled since.
        Then it is written as it comes, in no more files than it was read from.
        """
        if self.mode == "append":
            df = df if days is None else df.where(days.covers_day(day_col))
            df.write.mode("append").partitionBy(day_col).parquet(self.path(name), compression=DAY_COMPRESSION)
            return
        before = {} if days is None else self.stored_files_by_day(name, day_col, days)
        if days is not None:
            df = df.where(days.covers_day(day_col))
        # Over several days, rebalancing on the day lets adaptive execution cut each day
        # into files of the advisory size, so no task writes a sliver of every day. A single
        # day needs no extra shuffle: every task already writes one file.
        if not by_day and (days is None or len(days) > 1):
            df = df.hint("rebalance", day_col)
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(day_col)
            .parquet(self.path(name), compression=DAY_COMPRESSION)
        )
        if not before:
            return
        old_files = set().union(*before.values())
        after = self.stored_files_by_day(name, day_col, days)
        empty_schema = StructType([f for f in df.schema.fields if f.name != day_col])
        for day, files in sorted(after.items()):
            if files <= old_files:
                self.clear_day(name, day_col, day, empty_schema)

    def clear_day(self, name: str, day_col: str, day: dt.date, schema: StructType) -> None:
        """Empty one day of a partitioned table by overwriting it with no rows."""
        (
            empty_frame(self.spark, schema)
            .write.mode("overwrite")
            .parquet(f"{self.path(name)}/{day_col}={day.isoformat()}")
        )

    def read_days(self, name: str, schema: StructType, day_col: str, days: DayRange | None) -> DataFrame:
        df = self.read(name, schema)
        return df if days is None else df.where(days.covers_day(day_col))
