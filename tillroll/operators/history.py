"""Validity intervals (type-2 history) from a table of dated versions, and as-of lookups.

A history has few versions per key (a product is re-priced now and then), so the window
that orders one key's rows is short, and the as-of lookup joins each sale to the handful
of versions of its key and keeps the one whose interval holds the sale's time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.joins import bounded_broadcast


def validity_intervals(df: DataFrame, key: str, value: str, ts: str, tie_order: Column) -> DataFrame:
    """One row per version of ``value`` per ``key``: ``valid_from``, ``valid_to``, ``is_current``.

    Rows with a NULL ``ts`` are ignored. Rows are ordered by ``ts`` then ``tie_order``;
    consecutive rows with equal value (NULL equal to NULL) merge into one version, which
    starts at its first row. ``valid_to`` is the next version's start, NULL for the last.
    """
    order = Window.partitionBy(key).orderBy(F.col(ts), tie_order)
    rows = df.where(F.col(ts).isNotNull()).select(key, value, ts)
    starts = rows.withColumn("_prev", F.lag(F.struct(F.col(value).alias("v"))).over(order)).where(
        F.col("_prev").isNull() | ~F.col("_prev.v").eqNullSafe(F.col(value))
    )
    by_start = Window.partitionBy(key).orderBy(F.col(ts), tie_order)
    return starts.select(
        key,
        value,
        F.col(ts).alias("valid_from"),
        F.lead(ts).over(by_start).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def as_of_lookup(
    events: DataFrame, versions: DataFrame, key: str, ts: str, value: str, alias: str, probe: DataFrame | None = None
) -> DataFrame:
    """Attach to each event the ``value`` of the version of its key in force at ``ts``.

    A version is in force on ``[valid_from, valid_to)``, the last one open-ended. Events
    before every version of their key, or whose key has none, get NULL. Versions never
    overlap, so each event keeps exactly one row. ``probe`` is the table the versions came
    from, which bounds their number for the broadcast check.
    """
    v = versions.select(
        F.col(key).alias("_k"), F.col(value).alias(alias), F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to")
    )
    cond = (
        (F.col(key) == F.col("_k"))
        & (F.col(ts) >= F.col("_from"))
        & (F.col("_to").isNull() | (F.col(ts) < F.col("_to")))
    )
    return events.join(bounded_broadcast(v, probe=probe), cond, "left").drop("_k", "_from", "_to")
