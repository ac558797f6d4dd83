"""Removing re-run copies and keeping the latest version of a keyed row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ranking import best_per_group


def drop_copies(df: DataFrame) -> DataFrame:
    """One row per distinct row over all columns (NULLs equal to each other)."""
    return df.distinct()


def latest_versions(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """One row per ``key``: the first under ``order``; remaining columns break any tie.

    Copies of a row are equal under that order, so taking the first also removes them.
    """
    rest = [F.col(c).asc_nulls_last() for c in df.columns if c != key]
    return best_per_group(df, [key], [*order, *rest])
