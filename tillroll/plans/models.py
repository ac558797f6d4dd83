"""The star schema: four dimensions, the fact and five daily marts.

Each model is a function from DataFrames to a DataFrame, with no I/O. Dimensions are built
from all staged history; the fact and the marts from the days being processed.

Marts aggregate first and attach names afterwards. Joining a dimension only repeats a group
once per name a key carries, so aggregating by key before the join gives the same rows while
the join then sees one row per group instead of one per sale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import exact_mean
from tillroll.functions.days import DayRange
from tillroll.operators.joins import bounded_broadcast
from tillroll.operators.pricing import priced_rows
from tillroll.operators.ranking import best_per_group
from tillroll.schemas import FACT_SCHEMA


def dim_stores(stores: DataFrame) -> DataFrame:
    """Every distinct (store_id, store_name) pair ever staged; a renamed store has two rows."""
    return stores.select("store_id", "store_name").distinct()


def dim_employees(employees: DataFrame) -> DataFrame:
    return employees.select("employee_id", "employee_name", "store_id").distinct()


def dim_products(products: DataFrame) -> DataFrame:
    """Distinct (product_id, product_name, price); a re-priced product has two rows."""
    return products.select("product_id", "product_name", "price").distinct()


def dim_customers(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", F.col("name").alias("customer_name")).distinct()


def fact_transactions(transactions: DataFrame, products: DataFrame, days: DayRange | None = None) -> DataFrame:
    """One row per (transaction row, products row) pair of equal product_id, for ``days``.

    Transactions with no day are left out; all staged product rows price them.
    """
    tx = transactions.where(F.col("created_at").isNotNull())
    return priced_rows(tx, products, days).select(*FACT_SCHEMA.fieldNames())


def store_day_totals(fact: DataFrame) -> DataFrame:
    """Per (store_id, date): fact rows, exact revenue and the count of non-NULL amounts."""
    return fact.groupBy("store_id", F.col("created_date").alias("date")).agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum("total_amount").alias("revenue"),
        F.count("total_amount").alias("priced_rows"),
    )


def _named_by_store(totals: DataFrame, dim_stores_df: DataFrame, measure) -> DataFrame:
    named = totals.join(bounded_broadcast(dim_stores_df), "store_id", "left")
    return named.select("store_id", "store_name", "date", measure)


def mart_store_sales(totals: DataFrame, dim_stores_df: DataFrame) -> DataFrame:
    """Revenue per store name and day; a store with two names shows its total under each."""
    return _named_by_store(totals, dim_stores_df, F.col("revenue").cast("double").alias("total_sales"))


def mart_store_transaction_count(totals: DataFrame, dim_stores_df: DataFrame) -> DataFrame:
    return _named_by_store(totals, dim_stores_df, F.col("fact_rows").alias("transaction_count"))


def mart_store_avg_transaction(totals: DataFrame, dim_stores_df: DataFrame) -> DataFrame:
    mean = (F.col("revenue").cast("double") / F.col("priced_rows")).alias("avg_transaction")
    return _named_by_store(totals, dim_stores_df, mean)


def mart_customer_avg_purchase(
    fact: DataFrame, dim_customers_df: DataFrame, customers: DataFrame | None = None
) -> DataFrame:
    """Mean amount per customer and day across stores; guests form one group per day.

    ``customers``, when the dimension is computed rather than stored, bounds its size for
    the broadcast check without computing it twice.
    """
    per_customer = fact.groupBy("customer_id", F.col("created_date").alias("date")).agg(
        exact_mean("total_amount").alias("avg_purchase")
    )
    named = per_customer.join(bounded_broadcast(dim_customers_df, probe=customers), "customer_id", "left")
    return named.select("customer_id", "customer_name", "date", "avg_purchase")


def store_product_units(fact: DataFrame) -> DataFrame:
    return fact.groupBy("store_id", "product_id", F.col("created_date").alias("date")).agg(
        F.sum("quantity").alias("units_sold")
    )


def mart_store_top_product(fact: DataFrame, dim_products_df: DataFrame) -> DataFrame:
    """Best seller per store and day by units; NULL units rank lowest, ties to the lowest id.

    The winner is chosen before names are attached, then joined to every product row of its
    id, so a product staged at two prices repeats its row.
    """
    winners = best_per_group(
        store_product_units(fact),
        ["store_id", "date"],
        order=[F.col("units_sold").desc_nulls_last(), F.col("product_id").asc()],
    )
    named = winners.join(bounded_broadcast(dim_products_df.select("product_id", "product_name")), "product_id", "left")
    return named.select("store_id", "product_name", "product_id", "units_sold", "date")
