"""Sessions: runs of events per key with no gap longer than a limit.

A plain window over each key would put all of a key's events into one sorted partition, and
one customer may hold a large share of all sales. Here events are cut into clock-hour
buckets per key and sorted only within a bucket, and each in-bucket run is summarised as a
fragment. Fragments (a handful per key and hour) are then chained into sessions per key, so
whole events are shuffled at most once. No partition holds more than one key's events of one hour, and a
session may still run across any number of buckets.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.dedup import drop_copies

BUCKET = "_bucket"


def session_fragments(
    events: DataFrame, keys: Sequence[str], ts: str, gap: dt.timedelta, aggregates: Sequence[Column] = (), copies: bool = True
) -> DataFrame:
    """Session fragments per key, each tagged with the start of its session.

    Per key (NULL is a key value of its own), events sorted by ``ts`` start a new session at
    the first event and wherever an event comes more than ``gap`` after the previous one;
    events with equal ``ts`` share a session. The result has one row per in-bucket
    fragment of a session, with its session's ``session_start``, the fragment's last
    ``_fragment_end`` and ``events``, plus ``aggregates`` computed per fragment; callers
    merge fragments per (keys, session_start). Without ``copies``, events equal in all columns count once.
    """
    gap_expr = F.expr(f"INTERVAL {int(gap.total_seconds())} SECONDS")
    rows = events.withColumn(BUCKET, F.date_trunc("hour", F.col(ts)))
    if not copies:
        # Copies have equal keys and times, so the shuffle that the windows need brings them together too.
        rows = drop_copies(rows.repartition(*keys, BUCKET))

    in_bucket = Window.partitionBy(*keys, BUCKET).orderBy(ts)
    rows = rows.withColumn("_cut", (F.col(ts) > F.lag(ts).over(in_bucket) + gap_expr).cast("int"))
    running = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_fragment", F.coalesce(F.sum("_cut").over(running), F.lit(0)))
    fragments = rows.groupBy(*keys, BUCKET, "_fragment").agg(
        F.min(ts).alias("_from"), F.max(ts).alias("_fragment_end"), F.count(F.lit(1)).alias("events"), *aggregates
    )

    # Chain fragments: one that begins soon after the end of the one before it belongs to the same session.
    by_start = Window.partitionBy(*keys).orderBy("_from")
    before = F.lag("_fragment_end").over(by_start)
    chained = fragments.withColumn("_opening", F.when(before.isNull() | (F.col("_from") > before + gap_expr), F.col("_from")))
    until_here = by_start.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    chained = chained.withColumn("session_start", F.max("_opening").over(until_here))
    return chained.drop(BUCKET, "_fragment", "_from", "_opening")
