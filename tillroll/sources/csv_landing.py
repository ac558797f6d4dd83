"""The CSV landing area: header CSV files per table and day, read back by declared schema.

Spark's CSV defaults lose data (backslash escaping, trimmed spaces, millisecond timestamps,
values split at newlines), so both sides pin the options below. Quotes are doubled as in
RFC 4180, every value keeps its edge spaces, and timestamps keep six fractional digits.
A malformed line fails the read rather than being skipped or shifted.

Files that may hold newlines inside quoted values must be read whole (``multiLine``), so
read parallelism comes from the number of part files the landing write produced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # A whole-midnight column may have been written date-only by other tools.
    "timestampNTZFormat": "yyyy-MM-dd[ HH:mm:ss[.SSSSSS]]",
    "encoding": "UTF-8",
    "enforceSchema": "true",
    # Nothing between two commas is NULL, and "" an empty text. The reader marks NULLs by this value,
    # which by default is the empty text itself.
    "nullValue": "\0",
}


def land_csv(df: DataFrame, path: str, partition_col: str | None = None, compress: bool = False) -> None:
    """Write ``df`` as header CSV (gzipped with ``compress``) under ``path``, replacing the days (or folder) it covers."""
    writer = df.write.mode("overwrite").options(**WRITE_OPTIONS, compression="gzip" if compress else "none")
    if partition_col:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(partition_col)
    writer.csv(path)


def read_landed_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read landed CSV with the declared schema, columns by position after the header.

    Folders named ``<col>=<value>`` below ``path`` become that partition column when the
    schema lists it.
    """
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
