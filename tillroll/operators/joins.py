"""Join helpers that keep the join strategy safe at any data size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import shared_root

# Narrow dimension rows (an id, a price, a label) take well under 100 bytes each, so this
# bound keeps a broadcast side below about 50 MB per executor.
BROADCAST_MAX_ROWS = 500_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, probe: DataFrame | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only when it provably holds at most ``max_rows`` rows.

    The check is a plain count, for which every partition sends one number. When ``df`` is a
    distinct or grouped form of a table, pass that table as ``probe``: it has at least as many
    rows, and counting a table reads little more than its file footers. Beyond the bound the side is left to the planner: a
    shuffle join, with adaptive execution splitting skewed keys.
    """
    counted = df if probe is None else probe
    if counted.count() <= max_rows:
        return F.broadcast(df)
    return df


def with_null_safe_key(df: DataFrame, column: str, prefix: str = "_k") -> tuple[DataFrame, list[str]]:
    """Add an exact join key for ``column`` under which NULL matches NULL.

    Two columns (is-NULL flag, value or empty text) make an ordinary equi-join match NULL
    with NULL while keeping it apart from every real value, so hash and broadcast joins
    still apply.
    """
    flag, value = f"{prefix}_{column}_null", f"{prefix}_{column}_value"
    keyed = df.withColumn(flag, F.col(column).isNull()).withColumn(value, F.coalesce(F.col(column).cast("string"), F.lit("")))
    return keyed, [flag, value]


def unknown_references(rows: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """``_unknown``: the distinct non-NULL values of ``column`` that no row of ``parent`` has as its key.

    There are few of them, however many rows and parents there are, so joining ``rows`` with them
    needs no shuffle of ``rows``.
    """
    shared_root(rows.sparkSession)
    used = rows.select(F.col(column).alias("_unknown")).where("_unknown is not null").distinct()
    known = parent.select(F.col(parent_key).alias("_known"))
    return bounded_broadcast(used.join(known, F.col("_unknown") == F.col("_known"), "left_anti").checkpoint())
