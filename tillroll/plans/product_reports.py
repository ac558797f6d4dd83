"""Product and catalogue reports: best sellers, categories, stock, price history and
as-of pricing, plus the current-state and copy-free views of the transactions they rely on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import fold_text, line_amount, sum_double, sum_double_or_zero
from tillroll.functions.days import day_of
from tillroll.operators.dedup import drop_copies, latest_versions
from tillroll.operators.history import as_of_lookup, validity_intervals
from tillroll.operators.joins import bounded_broadcast
from tillroll.operators.pricing import dated_priced_rows, priced_rows
from tillroll.session import new_run_dir
from tillroll.sources.tables import Warehouse, read_source, read_sources

TOP_PRODUCTS = 10


def _tx_products(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    tx, products = read_sources(spark, source_dir, "retail_transactions", "products")
    return tx, products


def top_products_overall(transactions: DataFrame, products: DataFrame, k: int = TOP_PRODUCTS) -> DataFrame:
    """The ``k`` best sellers by units over all rows (undated ones too), with their revenue.

    Aggregation leaves one row per product; the ordered limit is then a distributed top-k.
    """
    per_product = priced_rows(transactions, products).groupBy("product_id").agg(
        F.sum("quantity").alias("units"), sum_double("total_amount").alias("revenue")
    )
    order = [F.col("units").desc_nulls_last(), F.col("product_id").asc()]
    top = per_product.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "product_id", "units", "revenue"
    )


def run_top_products_overall(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_products_overall(*_tx_products(spark, source_dir))


def category_share_per_store(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's share of its store's revenue over all dated sales."""
    per_category = (
        dated_priced_rows(transactions, products, ("category",))
        .groupBy("store_id", fold_text("category").alias("category"))
        .agg(sum_double_or_zero("total_amount").alias("revenue"))
    )
    store_total = F.sum("revenue").over(Window.partitionBy("store_id"))
    return per_category.withColumn("share", F.when(store_total != 0, F.col("revenue") / store_total))


def run_category_share_per_store(spark: SparkSession, source_dir: str) -> DataFrame:
    return category_share_per_store(*_tx_products(spark, source_dir))


def revenue_by_category_day(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Rows, units and revenue per category (spellings unified) and day."""
    return (
        dated_priced_rows(transactions, products, ("category",))
        .groupBy(fold_text("category").alias("category"), F.col("created_date").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("quantity").alias("units"),
            sum_double("total_amount").alias("revenue"),
        )
    )


def run_revenue_by_category_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_by_category_day(*_tx_products(spark, source_dir))


def stock_vs_units_sold(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Recorded stock of each product next to the units sold against it, flagging oversold ones.

    Stock comes from the product's latest row (ties to the greater stock, NULL losing).
    Sales are summed per product before the join, so the join sees one row per product.
    """
    latest = F.struct(
        F.col("created_at").isNotNull(), F.col("created_at"), F.col("stock").isNotNull(), F.col("stock")
    )
    stock = products.groupBy("product_id").agg(F.max(latest).alias("_latest")).select(
        "product_id", F.col("_latest.stock").alias("stock")
    )
    sold = transactions.groupBy("product_id").agg(
        F.sum("quantity").alias("units_sold"), F.count(F.lit(1)).alias("transaction_rows")
    )
    joined = stock.join(sold, "product_id", "left")
    units = F.coalesce(F.col("units_sold"), F.lit(0))
    return joined.select(
        "product_id",
        "stock",
        units.alias("units_sold"),
        F.coalesce(F.col("transaction_rows"), F.lit(0)).alias("transaction_rows"),
        (units > F.col("stock")).alias("oversold"),
    )


def run_stock_vs_units_sold(spark: SparkSession, source_dir: str) -> DataFrame:
    return stock_vs_units_sold(*_tx_products(spark, source_dir))


def fact_double_count_report(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Per day: transactions the fact multiplies because their product was staged more than once.

    Counting catalogue rows per product turns the fact's row count into a sum, so the
    report needs no fact rows at all.
    """
    staged = products.groupBy("product_id").agg(F.count(F.lit(1)).alias("staged_rows"))
    matched = transactions.where(F.col("created_at").isNotNull()).join(
        bounded_broadcast(staged, probe=products), "product_id", "inner"
    )
    out = matched.groupBy(day_of("created_at").alias("created_date")).agg(
        F.count(F.lit(1)).alias("matched_rows"),
        F.count(F.when(F.col("staged_rows") > 1, 1)).alias("affected_rows"),
        F.sum("staged_rows").alias("fact_rows"),
    )
    return out.withColumn("extra_rows", F.col("fact_rows") - F.col("matched_rows"))


def run_fact_double_count_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact_double_count_report(*_tx_products(spark, source_dir))


def product_price_history(products: DataFrame) -> DataFrame:
    """Price versions per product with validity intervals; re-staged copies add no version."""
    return validity_intervals(products, "product_id", "price", "created_at", F.col("price").asc_nulls_first())


def run_product_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_price_history(read_source(spark, source_dir, "products"))


def store_name_history(stores: DataFrame) -> DataFrame:
    """Name versions per store with validity intervals."""
    return validity_intervals(stores, "store_id", "store_name", "created_at", F.col("store_name").asc_nulls_first())


def run_store_name_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return store_name_history(read_source(spark, source_dir, "stores"))


FACT_ASOF_COLUMNS = (
    "transaction_id",
    "customer_id",
    "store_id",
    "product_id",
    "quantity",
    "unit_price",
    "total_amount",
    "created_at",
    "created_date",
)


def fact_price_asof(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Each dated sale of a catalogued product, priced at the price in force when it happened.

    One output row per input row: copies stay copies but are never multiplied by re-staged
    prices. Sales before the product's first price get a NULL price.
    """
    known = products.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    sales = transactions.where(F.col("created_at").isNotNull()).join(
        bounded_broadcast(known, probe=products), "product_id", "left_semi"
    )
    priced = as_of_lookup(
        sales, product_price_history(products), "product_id", "created_at", "price", "unit_price", probe=products
    )
    return priced.select(
        "transaction_id",
        "customer_id",
        "store_id",
        "product_id",
        "quantity",
        "unit_price",
        line_amount("unit_price", "quantity").alias("total_amount"),
        "created_at",
        day_of("created_at").alias("created_date"),
    )


def run_fact_price_asof(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Write the as-of priced fact partitioned by day and return what was stored."""
    tx, products = _tx_products(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_root or new_run_dir(spark, "fact_price_asof"))
    fact = fact_price_asof(tx, products)
    warehouse.replace_days(fact, "fact_price_asof", "created_date", None)
    return warehouse.read("fact_price_asof", fact.schema).select(*FACT_ASOF_COLUMNS)


def current_transactions(transactions: DataFrame) -> DataFrame:
    """The current state of each transaction id: its latest arrival wins.

    Among rows tied on ``inserted_at`` the smaller quantity, then the smaller payment
    method wins (NULL last); identical copies count as one row.
    """
    return latest_versions(
        transactions,
        "transaction_id",
        [F.col("inserted_at").desc_nulls_last(), F.col("quantity").asc_nulls_last(), F.col("payment_method").asc_nulls_last()],
    )


def store_sales_corrected(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Daily store revenue from current-state transactions priced as of their time."""
    fact = fact_price_asof(current_transactions(transactions), products)
    return fact.groupBy("store_id", F.col("created_date").alias("date")).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        sum_double("total_amount").alias("total_sales"),
        F.try_divide(sum_double("total_amount"), F.count("total_amount")).alias("avg_transaction"),
    )


def run_store_sales_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    return store_sales_corrected(*_tx_products(spark, source_dir))


def store_day_kpis_corrected(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Daily store KPIs with the top product by units, free of copies and restaged prices."""
    fact = fact_price_asof(current_transactions(transactions), products).withColumnRenamed("created_date", "date")
    per_product = fact.groupBy("store_id", "date", "product_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("total_amount").alias("sales"), F.count("total_amount").alias("priced"), F.sum("quantity").alias("units")
    )
    # Greatest units first (NULL lowest), then the smallest id: the least of these structs.
    best = F.min(F.struct(F.col("units").isNull().alias("none"), (-F.col("units")).alias("fewer"), "product_id", "units"))
    return (
        per_product.groupBy("store_id", "date")
        .agg(F.sum("rows").alias("transaction_count"), sum_double("sales").alias("total_sales"), F.sum("priced").alias("priced"), best.alias("top"))
        .select(
            "store_id",
            "date",
            "transaction_count",
            "total_sales",
            F.try_divide("total_sales", "priced").alias("avg_transaction"),
            F.col("top.product_id").alias("top_product_id"),
            F.col("top.units").alias("top_units"),
        )
    )


def run_store_day_kpis_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    return store_day_kpis_corrected(*_tx_products(spark, source_dir))


def price_change_effect(transactions: DataFrame, products: DataFrame, days: int = 7) -> DataFrame:
    """Units sold in the ``days`` before and after every price change of a product."""
    versions = Window.partitionBy("product_id").orderBy("valid_from", F.col("valid_to").asc_nulls_last())
    changes = (
        product_price_history(products)
        .withColumn("place", F.row_number().over(versions))
        .withColumn("old_price", F.lag("price").over(versions))
        .where("place > 1")
        .select(F.col("product_id").alias("_id"), F.col("valid_from").alias("changed_at"), "old_price", F.col("price").alias("new_price"), "place")
    )
    span = F.make_dt_interval(F.lit(days))
    sales = current_transactions(transactions).select("product_id", "quantity", "created_at")
    near = (F.col("product_id") == F.col("_id")) & (F.col("created_at") >= F.col("changed_at") - span) & (F.col("created_at") < F.col("changed_at") + span)
    # Sales are summed per change before they meet the list of changes again, which keeps those without any.
    sums = sales.join(bounded_broadcast(changes.select("_id", "changed_at", "place"), probe=products), near).groupBy("_id", "place").agg(
        F.sum(F.when(F.col("created_at") < F.col("changed_at"), F.col("quantity"))).alias("before"),
        F.sum(F.when(F.col("created_at") >= F.col("changed_at"), F.col("quantity"))).alias("after"),
    )
    found = changes.join(sums, ["_id", "place"], "left").select(
        F.col("_id").alias("product_id"),
        "changed_at",
        "old_price",
        "new_price",
        F.coalesce("before", F.lit(0)).alias("units_before"),
        F.coalesce("after", F.lit(0)).alias("units_after"),
    )
    change = F.col("units_after") / F.col("units_before") - 1
    return found.withColumn("units_change", F.when(F.col("units_before") > 0, change))


def run_price_change_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    return price_change_effect(*_tx_products(spark, source_dir))


def run_transactions_drop_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct transaction row once; differing rows of one id all stay."""
    return drop_copies(read_source(spark, source_dir, "retail_transactions"))
