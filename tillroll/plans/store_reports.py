"""Store-level reports over priced sales: KPIs, payment mix, hourly profile and trends.

Every report starts from priced rows as the fact defines them (each transaction row paired
with every catalogue row of its product) and aggregates by store before anything else, so
shuffles carry one partial aggregate per store and day rather than one row per sale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import PAYMENT_METHODS, fold_text, sum_double, sum_double_or_zero
from tillroll.functions.days import day_of
from tillroll.operators.joins import bounded_broadcast
from tillroll.operators.pricing import dated_priced_rows
from tillroll.operators.ranking import top_k_per_group
from tillroll.plans import models
from tillroll.sources.tables import read_source, read_sources

# Units of one line above this count as a bulk sale; the shop sells 1 to 5 as a rule.
USUAL_MAX_QUANTITY = 5


def _tx_products(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    tx, products = read_sources(spark, source_dir, "retail_transactions", "products")
    return tx, products


def best_product_struct(units: str = "units", product: str = "product_id"):
    """Sort key whose minimum is the product with most units (NULL lowest), ties to the lowest id."""
    return F.struct(F.col(units).isNull().alias("no_units"), (-F.col(units)).alias("neg_units"), F.col(product).alias("product_id"))


def store_daily_kpis(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Per store and day: revenue, row count, mean amount and the top product by units.

    Aggregates to (store, day, product) once; the day totals and the winner both come from
    that small intermediate in one more aggregation, with no join and no window.
    """
    per_product = (
        dated_priced_rows(transactions, products)
        .groupBy("store_id", F.col("created_date").alias("date"), "product_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("total_amount").alias("revenue"),
            F.count("total_amount").alias("priced"),
            F.sum("quantity").alias("units"),
        )
    )
    per_day = per_product.groupBy("store_id", "date").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("rows").alias("transaction_count"),
        F.sum("priced").alias("priced"),
        F.min(best_product_struct()).alias("best"),
    )
    return per_day.select(
        "store_id",
        "date",
        F.col("revenue").cast("double").alias("total_sales"),
        "transaction_count",
        F.try_divide(F.col("revenue").cast("double"), F.col("priced")).alias("avg_transaction"),
        F.col("best.product_id").alias("top_product_id"),
        (-F.col("best.neg_units")).alias("top_units"),
    )


def run_store_daily_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return store_daily_kpis(*_tx_products(spark, source_dir))


def payment_method_mix(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Rows, revenue and share of rows per store, day and payment method (spellings unified)."""
    per_method = (
        dated_priced_rows(transactions, products)
        .groupBy("store_id", F.col("created_date").alias("date"), fold_text("payment_method").alias("payment_method"))
        .agg(F.count(F.lit(1)).alias("rows"), sum_double("total_amount").alias("sales"))
    )
    store_day = Window.partitionBy("store_id", "date")
    return per_method.withColumn("share_of_rows", F.col("rows") / F.sum("rows").over(store_day))


def run_payment_method_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return payment_method_mix(*_tx_products(spark, source_dir))


def store_payment_pivot(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Daily store revenue in one column per payment method; unknown or NULL methods in ``other``.

    The methods are known in advance, so this is conditional aggregation in one pass rather
    than a pivot that would first have to discover its columns.
    """
    method = fold_text("payment_method")
    amount = F.col("total_amount")
    columns = [
        sum_double_or_zero(F.when(method == name, amount)).alias(name.replace(" ", "_").replace("-", "_"))
        for name in PAYMENT_METHODS
    ]
    other = sum_double_or_zero(F.when(method.isNull() | ~method.isin(*PAYMENT_METHODS), amount)).alias("other")
    return (
        dated_priced_rows(transactions, products)
        .groupBy("store_id", F.col("created_date").alias("date"))
        .agg(*columns, other)
    )


def run_store_payment_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    return store_payment_pivot(*_tx_products(spark, source_dir))


def hourly_sales_profile(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Rows, revenue and active days per store and wall-clock hour of day."""
    return (
        dated_priced_rows(transactions, products)
        .groupBy("store_id", F.hour("created_at").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            sum_double("total_amount").alias("sales"),
            F.count_distinct("created_date").alias("days"),
        )
    )


def run_hourly_sales_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return hourly_sales_profile(*_tx_products(spark, source_dir))


def daily_store_sales(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Per store and day with sales: revenue as a double, 0 when no amount is known."""
    return (
        dated_priced_rows(transactions, products)
        .groupBy("store_id", F.col("created_date").alias("date"))
        .agg(sum_double_or_zero("total_amount").alias("daily_sales"))
    )


def store_running_sales(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Cumulative revenue per store up to each day it sold.

    The window runs over one row per store and day, so even the busiest store is a short
    partition.
    """
    running = Window.partitionBy("store_id").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily_store_sales(transactions, products).withColumn("cumulative_sales", F.sum("daily_sales").over(running))


def run_store_running_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return store_running_sales(*_tx_products(spark, source_dir))


def store_sales_day_over_day(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Each store-day's revenue beside the previous calendar day's, with the change."""
    by_day = Window.partitionBy("store_id").orderBy("date")
    daily = daily_store_sales(transactions, products)
    prev_date = F.lag("date").over(by_day)
    prev_sales = F.lag("daily_sales").over(by_day)
    out = daily.withColumn(
        "prev_day_sales", F.when(prev_date == F.date_sub(F.col("date"), 1), prev_sales)
    )
    return out.select(
        "store_id",
        "date",
        "daily_sales",
        "prev_day_sales",
        (F.col("daily_sales") - F.col("prev_day_sales")).alias("change"),
        F.when(F.col("prev_day_sales") != 0, (F.col("daily_sales") - F.col("prev_day_sales")) / F.col("prev_day_sales")).alias(
            "pct_change"
        ),
    )


def run_store_sales_day_over_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return store_sales_day_over_day(*_tx_products(spark, source_dir))


def store_rolling_7day_sales(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Trailing seven calendar days of revenue per store on each day it sold.

    A range frame over the day number counts missing days as zero instead of skipping them.
    """
    daily = daily_store_sales(transactions, products).withColumn("day_number", F.unix_date("date"))
    trailing = Window.partitionBy("store_id").orderBy("day_number").rangeBetween(-6, 0)
    return daily.select(
        "store_id",
        "date",
        F.sum("daily_sales").over(trailing).alias("sales_7d"),
        F.count(F.lit(1)).over(trailing).alias("active_days_7d"),
        (F.sum("daily_sales").over(trailing) / 7.0).alias("avg_daily_7d"),
    )


def run_store_rolling_7day_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return store_rolling_7day_sales(*_tx_products(spark, source_dir))


def top_products_by_revenue_per_store(transactions: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` highest-revenue products per store and day, ties to the lowest product id."""
    revenue = (
        dated_priced_rows(transactions, products)
        .groupBy("store_id", F.col("created_date").alias("date"), "product_id")
        .agg(sum_double("total_amount").alias("revenue"))
    )
    ranked = top_k_per_group(
        revenue, ["store_id", "date"], [F.col("revenue").desc_nulls_last(), F.col("product_id").asc()], k
    )
    return ranked.select("store_id", "date", F.col("rank").cast("int"), "product_id", "revenue")


def run_top_products_by_revenue_per_store(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_products_by_revenue_per_store(*_tx_products(spark, source_dir))


def store_sales_rollup(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Rows and revenue by store and day, by store, and in total, as one result.

    ``grouping_id`` tells a subtotal's NULL apart from a NULL store or day in the data.
    """
    rolled = (
        dated_priced_rows(transactions, products)
        .rollup("store_id", F.col("created_date").alias("date"))
        .agg(
            F.grouping_id().alias("gid"),
            F.count(F.lit(1)).alias("rows"),
            sum_double("total_amount").alias("sales"),
        )
    )
    level = F.when(F.col("gid") == 0, "store_day").when(F.col("gid") == 1, "store").otherwise("all")
    return rolled.select(level.alias("level"), "store_id", "date", "rows", "sales")


def run_store_sales_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return store_sales_rollup(*_tx_products(spark, source_dir))


def quantity_anomaly_report(transactions: DataFrame) -> DataFrame:
    """Per store and day: rows with returns, zero, missing or bulk quantities."""
    q = F.col("quantity")
    return (
        transactions.where(F.col("created_at").isNotNull())
        .groupBy("store_id", day_of("created_at").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count(F.when(q < 0, 1)).alias("negative_rows"),
            F.count(F.when(q == 0, 1)).alias("zero_rows"),
            F.count(F.when(q.isNull(), 1)).alias("null_rows"),
            F.count(F.when(q > USUAL_MAX_QUANTITY, 1)).alias("bulk_rows"),
        )
    )


def run_quantity_anomaly_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quantity_anomaly_report(read_source(spark, source_dir, "retail_transactions"))


def amount_median_per_store_day(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Exact median, minimum and maximum amount per store and day.

    ``percentile`` keeps one counter per distinct amount of a group and merges partial
    counters, so its memory follows the number of distinct amounts, not of sales.
    """
    amount = F.col("total_amount").cast("double")
    return (
        dated_priced_rows(transactions, products)
        .where(F.col("total_amount").isNotNull())
        .groupBy("store_id", F.col("created_date").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile(amount, 0.5).alias("median_amount"),
            F.min(amount).alias("min_amount"),
            F.max(amount).alias("max_amount"),
        )
    )


def run_amount_median_per_store_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return amount_median_per_store_day(*_tx_products(spark, source_dir))


def employee_sales_day(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Rows, revenue and distinct stores per employee and day."""
    return (
        dated_priced_rows(transactions, products)
        .groupBy("employee_id", F.col("created_date").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            sum_double("total_amount").alias("sales"),
            F.count_distinct("store_id").alias("stores"),
        )
    )


def run_employee_sales_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return employee_sales_day(*_tx_products(spark, source_dir))


def employee_store_mismatch(transactions: DataFrame, employees: DataFrame) -> DataFrame:
    """Per store and day: sales rung up by an employee of another store, or by an unknown one.

    Each employee's home stores are gathered once (a handful per employee) and joined to the
    sales, so the test of "none of the home stores" is one array lookup per row.
    """
    homes = employees.groupBy("employee_id").agg(F.collect_set("store_id").alias("homes"))
    rows = transactions.where(F.col("store_id").isNotNull() & F.col("created_at").isNotNull())
    joined = rows.join(bounded_broadcast(homes, probe=employees), "employee_id", "left")
    known = F.col("homes").isNotNull()
    cross = known & (F.size("homes") > 0) & ~F.array_contains("homes", F.col("store_id"))
    return joined.groupBy("store_id", day_of("created_at").alias("date")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count(F.when(cross, 1)).alias("cross_store_rows"),
        F.count(F.when(~known, 1)).alias("unknown_employee_rows"),
    )


def run_employee_store_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    tx, employees = read_sources(spark, source_dir, "retail_transactions", "employees")
    return employee_store_mismatch(tx, employees)


def mart_reconciliation(transactions: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Per day: do the store count and sales marts add up to the fact they came from?

    The marts are built by the same models the pipeline uses; a store with several names is
    counted once by taking one row per (store, day) before summing.
    """
    fact = models.fact_transactions(transactions, products)
    fact_side = fact.groupBy(F.col("created_date").alias("date")).agg(
        F.count(F.lit(1)).alias("fact_rows"), sum_double_or_zero("total_amount").alias("fact_amount")
    )
    totals = models.store_day_totals(fact)
    dim = models.dim_stores(stores)
    counts = models.mart_store_transaction_count(totals, dim)
    sales = models.mart_store_sales(totals, dim)
    count_side = counts.groupBy("store_id", "date").agg(F.max("transaction_count").alias("cnt"))
    count_side = count_side.groupBy("date").agg(F.sum("cnt").alias("mart_count_total"))
    sales_side = sales.groupBy("store_id", "date").agg(F.max(F.coalesce("total_sales", F.lit(0.0))).alias("s"))
    sales_side = sales_side.groupBy("date").agg(F.sum("s").alias("mart_sales_total"))
    out = fact_side.join(count_side, "date", "left").join(sales_side, "date", "left")
    agree = F.abs(F.col("fact_amount") - F.col("mart_sales_total")) <= 1e-9 * F.greatest(
        F.abs("fact_amount"), F.abs("mart_sales_total"), F.lit(1e-300)
    )
    return out.select(
        "date",
        "fact_rows",
        "fact_amount",
        "mart_count_total",
        "mart_sales_total",
        (F.coalesce(F.col("fact_rows") == F.col("mart_count_total"), F.lit(False)) & F.coalesce(agree, F.lit(False))).alias(
            "balanced"
        ),
    )


def run_mart_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    tx, products, stores = read_sources(spark, source_dir, "retail_transactions", "products", "stores")
    return mart_reconciliation(tx, products, stores)


def late_arrival_report(transactions: DataFrame, extract_lag_days: int = 2) -> DataFrame:
    """Per event day: rows that reached the source after that day's daily extract had run.

    The extract of day d runs at d + 2 00:00 (target day = logical date - 1, run after the
    logical date ends), so a row is late when it arrived at or after that instant.
    """
    day = day_of("created_at")
    extract_at = F.date_add(day, extract_lag_days).cast("timestamp_ntz")
    return (
        transactions.where(F.col("created_at").isNotNull())
        .groupBy(day.alias("created_date"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("inserted_at") >= extract_at, 1)).alias("late_rows"),
            F.max("inserted_at").alias("last_inserted_at"),
        )
    )


def run_late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_arrival_report(read_source(spark, source_dir, "retail_transactions"))
