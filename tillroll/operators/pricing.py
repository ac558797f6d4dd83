"""Pricing transactions against the product catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import line_amount
from tillroll.functions.days import DayRange, day_of
from tillroll.operators.joins import bounded_broadcast


def priced_rows(
    transactions: DataFrame,
    products: DataFrame,
    days: DayRange | None = None,
    product_columns: tuple[str, ...] = (),
) -> DataFrame:
    """Every transaction row paired with every products row of the same ``product_id``.

    This is the fact's own rule: copies on either side multiply, a product staged twice
    (also at another price) prices its sales twice, and rows with a NULL or unknown product
    are dropped. Adds ``price`` (plus any ``product_columns``), ``total_amount`` and
    ``created_date``. With ``days`` only transactions of those days are kept; the bound is a
    timestamp range, so it reaches the Parquet scan as a pushed filter.

    The catalogue is small next to the sales, so it is broadcast when its size is proven
    small; the hot product then costs nothing extra. Otherwise the planner shuffles both
    sides and adaptive execution splits the hot key.
    """
    if days is not None:
        transactions = transactions.where(days.covers_time("created_at"))
    catalogue = products.select("product_id", "price", *product_columns).where(F.col("product_id").isNotNull())
    return (
        transactions.join(bounded_broadcast(catalogue), "product_id", "inner")
        .withColumn("total_amount", line_amount("price", "quantity"))
        .withColumn("created_date", day_of("created_at"))
    )


def dated_priced_rows(transactions: DataFrame, products: DataFrame, product_columns: tuple[str, ...] = ()) -> DataFrame:
    """Priced rows with a known day: rows with a NULL ``created_at`` are left out."""
    return priced_rows(transactions.where(F.col("created_at").isNotNull()), products, None, product_columns)
