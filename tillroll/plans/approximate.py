"""Approximate answers with stated error: distinct buyers, amount quantiles, heavy hitters
and sample-based revenue estimates.

Each one keeps a bounded summary per group and merges summaries across tasks, so memory and
shuffle volume stay fixed however many rows a group holds.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.days import day_of
from tillroll.operators.pricing import dated_priced_rows
from tillroll.sources.tables import read_source, read_sources

# HyperLogLog with 2^12 registers: about 1.6% standard error, 4 KB per group.
HLL_LG_K = 12
# Quantile sketch accuracy: rank error about 1 / QUANTILE_ACCURACY of the group's rows.
QUANTILE_ACCURACY = 10_000
HEAVY_HITTER_SHARE = 0.01
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42


def _tx_products(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    tx, products = read_sources(spark, source_dir, "retail_transactions", "products")
    return tx, products


def distinct_customer_sketches(transactions: DataFrame) -> DataFrame:
    """Per store and day: exact rows and a mergeable HyperLogLog sketch of buyer ids.

    Sketches of several groups merge with ``hll_union_agg`` into the sketch of their union.
    """
    return (
        transactions.where(F.col("created_at").isNotNull())
        .groupBy("store_id", day_of("created_at").alias("date"))
        .agg(F.count(F.lit(1)).alias("rows"), F.hll_sketch_agg("customer_id", HLL_LG_K).alias("customers_sketch"))
    )


def merged_distinct_customers(sketches: DataFrame, keys: list[str]) -> DataFrame:
    """Approximate distinct buyers of coarser groups (for example per store over all days),
    by merging the per-store-day sketches instead of re-reading the sales."""
    return sketches.groupBy(*keys).agg(
        F.sum("rows").alias("rows"),
        F.hll_sketch_estimate(F.hll_union_agg("customers_sketch")).alias("approx_customers"),
    )


def approx_distinct_customers_per_store_day(transactions: DataFrame) -> DataFrame:
    """Approximate distinct buyers per store and day, from the sketches."""
    return distinct_customer_sketches(transactions).select(
        "store_id", "date", "rows", F.hll_sketch_estimate("customers_sketch").alias("approx_customers")
    )


def run_approx_distinct_customers_per_store_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_distinct_customers_per_store_day(read_source(spark, source_dir, "retail_transactions"))


def approx_amount_quantiles_per_store(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile amount per store over all dated sales."""
    amount = F.col("total_amount").cast("double")
    q = F.percentile_approx(amount, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        dated_priced_rows(transactions, products)
        .where(F.col("total_amount").isNotNull())
        .groupBy("store_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("store_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def run_approx_amount_quantiles_per_store(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_amount_quantiles_per_store(*_tx_products(spark, source_dir))


def approx_top_products(transactions: DataFrame, products: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Products holding at least ``share`` of all priced rows, with their row counts.

    Priced rows per product are the product's sales times its catalogue rows, so both sides
    are counted per product first and nothing is joined row by row. The counts are exact,
    which meets any stated error; the per-product aggregate is already bounded by the
    catalogue size, so no sketch is needed to keep it small.
    """
    sales = transactions.where(F.col("created_at").isNotNull()).groupBy("product_id").agg(F.count(F.lit(1)).alias("sold"))
    staged = products.groupBy("product_id").agg(F.count(F.lit(1)).alias("staged"))
    per_product = sales.join(staged, "product_id").select("product_id", (F.col("sold") * F.col("staged")).alias("est_rows"))
    # One row per product: the catalogue bounds this window, whatever the sales volume.
    total = F.sum("est_rows").over(Window.partitionBy(F.lit(0)))
    with_total = per_product.withColumn("_total", total)
    return with_total.where(F.col("est_rows") >= F.lit(share) * F.col("_total")).select("product_id", "est_rows")


def run_approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_top_products(*_tx_products(spark, source_dir))


def _with_place(rows: DataFrame, name: str) -> DataFrame:
    """Add a number that tells every row from the others, however the rows are split over tasks.

    Rows read from files are told apart by where they are stored, others by their values and a count of copies.
    """
    try:
        return rows.withColumn(name, F.xxhash64("_metadata.file_name", "_metadata.row_index"))
    except AnalysisException as error:
        if not (error.getCondition() or "").startswith("UNRESOLVED_COLUMN"):
            raise
    copy = F.row_number().over(Window.partitionBy(*rows.columns).orderBy(F.lit(0)))
    return rows.withColumn(name, F.xxhash64(*rows.columns, copy))


def sampled_daily_sales_estimate(
    transactions: DataFrame, products: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Daily revenue estimated from a Bernoulli sample of priced rows (unbiased: sum / fraction).

    A hash of the seed and of the places of both rows decides, so equal rows are drawn one by one,
    and the sample is the same however the tables are split.
    """
    priced = dated_priced_rows(_with_place(transactions, "_sale"), _with_place(products, "_offer"), ("_offer",))
    drawn = F.pmod(F.xxhash64(F.lit(seed), "_sale", "_offer"), F.lit(1_000_000))
    sample = priced.where(drawn < F.lit(round(fraction * 1_000_000)))
    return sample.groupBy(F.col("created_date").alias("date")).agg(
        F.count(F.lit(1)).alias("sampled_rows"),
        (F.coalesce(F.sum("total_amount").cast("double"), F.lit(0.0)) / F.lit(fraction)).alias("est_sales"),
    )


def run_sampled_daily_sales_estimate(spark: SparkSession, source_dir: str) -> DataFrame:
    return sampled_daily_sales_estimate(*_tx_products(spark, source_dir))
