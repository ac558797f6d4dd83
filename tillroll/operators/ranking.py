"""Top-k per group.

``row_number`` followed by a filter on it is planned by Spark as a ``WindowGroupLimit``: each
task keeps only its best k rows per group before the shuffle, so a group never ships more
than k rows per task however large it is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group under ``order`` (which must break all ties), numbered 1..k."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window)).where(F.col(rank_col) <= k)


def best_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The single first row of each group under ``order``."""
    return top_k_per_group(df, keys, order, 1, "_rank").drop("_rank")


def count_below(df: DataFrame, value: str, out: str, buckets: int = 64) -> DataFrame:
    """Add ``out``: how many rows of ``df`` have a strictly smaller ``value`` (non-NULL).

    An exact global rank without a single-partition window. Rows collapse to distinct
    values with their multiplicity first, so a value held by a third of all rows is one
    row. Distinct values are cut into ``buckets`` ranges at approximate quantiles; bucket
    totals (one small row per bucket) give each bucket's offset, and a window inside each
    bucket adds the count below within it. Equal values always share a bucket, so the
    result is exact whatever the quantile error.
    """
    # Materialised once: the quantiles, the bucket totals and the ranks all read it.
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n")).where(F.col(value).isNotNull()).checkpoint()
    probs = [i / buckets for i in range(1, buckets)]
    bounds = sorted(set(counts.approxQuantile(value, probs, 0.001)))
    bucket = F.lit(0)
    for b in bounds:
        bucket = bucket + (F.col(value) > F.lit(b)).cast("int")
    counts = counts.withColumn("_bucket", bucket)
    # One row per bucket reaches the driver to turn bucket totals into offsets.
    totals = dict(counts.groupBy("_bucket").agg(F.sum("_n").alias("t")).collect())
    offsets, running = {}, 0
    for b in sorted(totals):
        offsets[b] = running
        running += totals[b]
    offset_col = F.lit(0)
    for b, off in offsets.items():
        offset_col = F.when(F.col("_bucket") == b, F.lit(off)).otherwise(offset_col)
    within = Window.partitionBy("_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.select(value, (offset_col + F.coalesce(F.sum("_n").over(within), F.lit(0))).alias(out))
    return df.join(ranked, value, "left")
