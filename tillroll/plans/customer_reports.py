"""Customer reports: identities, lifetime value, retention, RFM scores, loyalty and visits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import empty_as_null, fold_text, squeeze_space, sum_double_or_zero
from tillroll.operators.components import key_components
from tillroll.operators.joins import bounded_broadcast
from tillroll.operators.pricing import dated_priced_rows
from tillroll.operators.ranking import best_per_group, count_below
from tillroll.operators.sessions import session_fragments
from tillroll.session import new_run_dir, shared_root
from tillroll.sources.tables import Warehouse, read_source, read_sources

INACTIVE_AFTER_DAYS = 14
VISIT_GAP = dt.timedelta(minutes=30)
MIN_PAIR_VISITS = 2
RFM_LEVELS = 5


def _tx_products(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    tx, products = read_sources(spark, source_dir, "retail_transactions", "products")
    return tx, products


def _buyer_rows(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Dated priced rows of known (non-NULL) customers."""
    return dated_priced_rows(transactions, products).where(F.col("customer_id").isNotNull())


def customer_email_dupes(customers: DataFrame) -> DataFrame:
    """Addresses (trimmed, lower-cased) held by more than one distinct customer id."""
    email = fold_text("email")
    pairs = customers.where(F.col("email").isNotNull()).select(email.alias("email"), "customer_id").distinct()
    grouped = pairs.groupBy("email").agg(
        F.count(F.lit(1)).alias("customer_count"), F.array_sort(F.collect_list("customer_id")).alias("customer_ids")
    )
    return grouped.where(F.col("customer_count") > 1)


def run_customer_email_dupes(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_email_dupes(read_source(spark, source_dir, "customers"))


def customer_identity_clusters(customers: DataFrame) -> DataFrame:
    """Customer ids that are probably one person, closed transitively.

    Two ids are linked by a shared address, or by a shared name registered at the same
    instant. ``cluster_id`` is the cluster's smallest id.
    """
    by_email = customers.select(
        "customer_id", F.concat(F.lit("e:"), fold_text("email")).alias("key")
    )
    name = F.lower(squeeze_space("name"))
    by_name = customers.select(
        "customer_id",
        F.when(
            name.isNotNull() & F.col("created_at").isNotNull(),
            F.concat(F.lit("n:"), name, F.lit("@"), F.col("created_at").cast("string")),
        ).alias("key"),
    )
    components = key_components(by_email.unionByName(by_name), "customer_id", "key")
    size = F.count(F.lit(1)).over(Window.partitionBy("component"))
    return components.select("customer_id", F.col("component").alias("cluster_id"), size.alias("cluster_size"))


def run_customer_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_identity_clusters(read_source(spark, source_dir, "customers"))


def cluster_lifetime_summary(transactions: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Lifetime purchases per probable person: buying customer ids grouped by identity
    cluster (a buyer missing from the registry is a cluster of its own).

    Sales are first summed per customer id; only that one row per buyer meets the cluster
    map, and a second aggregation adds the distinct stores from (customer, store) pairs.
    """
    clusters = customer_identity_clusters(customers).select("customer_id", "cluster_id")
    buyers = _buyer_rows(transactions, products)
    per_customer = buyers.groupBy("customer_id").agg(
        F.min("created_at").alias("first_purchase_at"),
        F.max("created_at").alias("last_purchase_at"),
        F.count(F.lit(1)).alias("transactions"),
        F.sum("total_amount").alias("spent"),
    )
    cluster_of = F.coalesce(F.col("cluster_id"), F.col("customer_id")).alias("cluster_id")
    totals = per_customer.join(clusters, "customer_id", "left").groupBy(cluster_of).agg(
        F.count(F.lit(1)).alias("customers"),
        F.min("first_purchase_at").alias("first_purchase_at"),
        F.max("last_purchase_at").alias("last_purchase_at"),
        F.sum("transactions").alias("transactions"),
        F.coalesce(F.sum("spent").cast("double"), F.lit(0.0)).alias("total_spent"),
    )
    visited = (
        buyers.where(F.col("store_id").isNotNull())
        .select("customer_id", "store_id")
        .distinct()
        .join(clusters, "customer_id", "left")
        .groupBy(cluster_of)
        .agg(F.count_distinct("store_id").alias("stores"))
    )
    return totals.join(visited, "cluster_id", "left").select(
        "cluster_id",
        "customers",
        "first_purchase_at",
        "last_purchase_at",
        "transactions",
        "total_spent",
        F.coalesce(F.col("stores"), F.lit(0)).alias("stores"),
    )


def run_cluster_lifetime_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    tx, products, customers = read_sources(spark, source_dir, "retail_transactions", "products", "customers")
    return cluster_lifetime_summary(tx, products, customers)


def dim_customers_cleaned(customers: DataFrame) -> DataFrame:
    """One row per customer id: the latest row, with a tidy name and a folded address."""
    latest = best_per_group(
        customers,
        ["customer_id"],
        [
            F.col("created_at").desc_nulls_last(),
            F.col("name").asc_nulls_last(),
            F.col("email").asc_nulls_last(),
        ],
    )
    return latest.select(
        "customer_id",
        empty_as_null(squeeze_space("name")).alias("customer_name"),
        empty_as_null(fold_text("email")).alias("email"),
        "created_at",
    )


def run_dim_customers_cleaned(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Replace the stored clean customer dimension and return it."""
    warehouse = Warehouse(spark, warehouse_root or new_run_dir(spark, "dim_customers_cleaned"))
    dim = dim_customers_cleaned(read_source(spark, source_dir, "customers"))
    warehouse.replace_table(dim, "dim_customers_cleaned")
    return warehouse.read("dim_customers_cleaned", dim.schema)


def customer_lifetime_summary(transactions: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """First and last purchase, rows, spend and stores per buying customer.

    Sales are summed per customer before the registry is consulted, so the join sees one
    row per customer.
    """
    summary = _buyer_rows(transactions, products).groupBy("customer_id").agg(
        F.min("created_at").alias("first_purchase_at"),
        F.max("created_at").alias("last_purchase_at"),
        F.count(F.lit(1)).alias("transactions"),
        sum_double_or_zero("total_amount").alias("total_spent"),
        F.count_distinct("store_id").alias("stores"),
    )
    registered = customers.select("customer_id").distinct().withColumn("known_customer", F.lit(True))
    return summary.join(bounded_broadcast(registered, probe=customers), "customer_id", "left").withColumn(
        "known_customer", F.coalesce("known_customer", F.lit(False))
    )


def run_customer_lifetime_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    tx, products, customers = read_sources(spark, source_dir, "retail_transactions", "products", "customers")
    return customer_lifetime_summary(tx, products, customers)


def new_vs_returning_customers(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Per day: buying customers, how many bought for the first time, and guest rows."""
    per_day = (
        dated_priced_rows(transactions, products)
        .groupBy("customer_id", F.col("created_date").alias("date"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    first_day = F.min("date").over(Window.partitionBy("customer_id"))
    flagged = per_day.withColumn("is_new", F.col("date") == first_day)
    known = F.col("customer_id").isNotNull()
    out = flagged.groupBy("date").agg(
        F.count(F.when(known, 1)).alias("buyers"),
        F.count(F.when(known & F.col("is_new"), 1)).alias("new_buyers"),
        F.coalesce(F.sum(F.when(~known, F.col("rows"))), F.lit(0)).alias("guest_rows"),
    )
    return out.select("date", "buyers", "new_buyers", (F.col("buyers") - F.col("new_buyers")).alias("returning_buyers"), "guest_rows")


def run_new_vs_returning_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return new_vs_returning_customers(*_tx_products(spark, source_dir))


def week_start(day) -> F.Column:
    """The Monday on or before ``day``."""
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)


def customer_cohort_retention(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Share of each first-purchase week's customers active in each later week."""
    weeks = _buyer_rows(transactions, products).select("customer_id", week_start(F.col("created_date")).alias("week")).distinct()
    cohort = F.min("week").over(Window.partitionBy("customer_id"))
    activity = weeks.withColumn("cohort_week", cohort).withColumn(
        "week_offset", (F.datediff("week", "cohort_week") / 7).cast("int")
    )
    active = activity.groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("active_customers"))
    sizes = active.where(F.col("week_offset") == 0).select("cohort_week", F.col("active_customers").alias("cohort_size"))
    return active.join(sizes, "cohort_week").select(
        "cohort_week",
        "week_offset",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


def run_customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_cohort_retention(*_tx_products(spark, source_dir))


def rfm_scores(transactions: DataFrame, products: DataFrame, levels: int = RFM_LEVELS) -> DataFrame:
    """Recency, frequency and monetary scores 1..``levels`` for every buying customer.

    A score is ``1 + floor(levels * share of customers strictly worse)``, so equal values
    get equal scores. The shares come from exact distributed ranks (``count_below``).
    """
    shared_root(transactions.sparkSession)
    # Materialised once: three ranks and the totals below all read it.
    per_customer = (
        _buyer_rows(transactions, products)
        .groupBy("customer_id")
        .agg(
            F.max("created_date").alias("last_date"),
            F.count(F.lit(1)).alias("frequency"),
            sum_double_or_zero("total_amount").alias("monetary"),
        )
        .checkpoint()
    )
    latest = per_customer.agg(F.max("last_date")).first()[0]
    total = per_customer.count()
    if latest is None:
        return per_customer.select(
            "customer_id",
            F.lit(None).cast("int").alias("recency_days"),
            "frequency",
            "monetary",
            *[F.lit(None).cast("int").alias(c) for c in ("r_score", "f_score", "m_score")],
        )
    as_of_day = latest + dt.timedelta(days=1)
    scored = per_customer.withColumn("recency_days", F.datediff(F.lit(as_of_day), "last_date"))
    scored = scored.withColumn("_neg_recency", -F.col("recency_days"))
    scored = count_below(scored, "_neg_recency", "_more_recent_than")
    scored = count_below(scored, "frequency", "_below_frequency")
    scored = count_below(scored, "monetary", "_below_monetary")

    def score(below: str):
        return (F.lit(1) + F.floor(F.lit(levels) * F.col(below) / F.lit(total))).cast("int")

    return scored.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        score("_more_recent_than").alias("r_score"),
        score("_below_frequency").alias("f_score"),
        score("_below_monetary").alias("m_score"),
    )


def run_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return rfm_scores(*_tx_products(spark, source_dir))


def customer_store_loyalty(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Each customer's favourite store and the share of their rows bought there.

    One aggregation to (customer, store), then one per customer that picks the favourite
    with a minimum over a sort key; no window over a customer's sales.
    """
    per_store = _buyer_rows(transactions, products).groupBy("customer_id", "store_id").agg(
        F.count(F.lit(1)).alias("rows")
    )
    fav_key = F.when(F.col("store_id").isNotNull(), F.struct((-F.col("rows")).alias("neg_rows"), F.col("store_id").alias("store_id")))
    per_customer = per_store.groupBy("customer_id").agg(
        F.min(fav_key).alias("fav"),
        F.sum("rows").alias("all_rows"),
        F.count("store_id").alias("stores_visited"),
    )
    return per_customer.where(F.col("fav").isNotNull()).select(
        "customer_id",
        F.col("fav.store_id").alias("favourite_store"),
        (-F.col("fav.neg_rows")).alias("favourite_rows"),
        ((-F.col("fav.neg_rows")) / F.col("all_rows")).alias("share"),
        "stores_visited",
    )


def run_customer_store_loyalty(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_store_loyalty(*_tx_products(spark, source_dir))


def inactive_customers(
    transactions: DataFrame, products: DataFrame, customers: DataFrame, gap_days: int = INACTIVE_AFTER_DAYS
) -> DataFrame:
    """Registered customers without a purchase in the last ``gap_days`` days, or ever."""
    fact = dated_priced_rows(transactions, products)
    as_of = fact.agg(F.max("created_date")).first()[0]
    last = fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max("created_date").alias("last_purchase_date")
    )
    registered = customers.select("customer_id").distinct()
    joined = registered.join(last, "customer_id", "left")
    if as_of is None:
        return joined.select("customer_id", "last_purchase_date", F.lit(None).cast("int").alias("days_inactive"))
    inactive = joined.where(
        F.col("last_purchase_date").isNull() | (F.col("last_purchase_date") <= F.lit(as_of - dt.timedelta(days=gap_days)))
    )
    return inactive.select(
        "customer_id", "last_purchase_date", F.datediff(F.lit(as_of), "last_purchase_date").alias("days_inactive")
    )


def run_inactive_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    tx, products, customers = read_sources(spark, source_dir, "retail_transactions", "products", "customers")
    return inactive_customers(tx, products, customers)


def visits(transactions: DataFrame, gap: dt.timedelta = VISIT_GAP) -> DataFrame:
    """One row per shopping visit with its ``basket`` of distinct products.

    Distinct sale lines of known customers, per customer and store (a NULL store is a store
    of its own): a visit starts at the first line and wherever a line comes more than
    ``gap`` after the previous one. Sessions are found hour by hour and chained
    (``session_fragments``), so a very busy customer is never one task; a basket is bounded
    by the catalogue.
    """
    lines = transactions.where(F.col("customer_id").isNotNull() & F.col("created_at").isNotNull())
    fragments = session_fragments(
        lines, ["customer_id", "store_id"], "created_at", gap, [F.collect_set("product_id").alias("_products")], copies=False
    )
    return fragments.groupBy("customer_id", "store_id", F.col("session_start").alias("visit_start")).agg(
        F.max("_fragment_end").alias("visit_end"),
        F.sum("events").alias("lines"),
        F.array_distinct(F.flatten(F.collect_list("_products"))).alias("basket"),
    )


def customer_visits(transactions: DataFrame, gap: dt.timedelta = VISIT_GAP) -> DataFrame:
    """One row per shopping visit: its start and end, lines and distinct products."""
    return visits(transactions, gap).select(
        "customer_id", "store_id", "visit_start", "visit_end", "lines", F.size("basket").cast("bigint").alias("products")
    )


def run_customer_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_visits(read_source(spark, source_dir, "retail_transactions"))


def product_pairs_in_visits(
    transactions: DataFrame, min_visits: int = MIN_PAIR_VISITS, gap: dt.timedelta = VISIT_GAP
) -> DataFrame:
    """Pairs of products bought in the same visit at least ``min_visits`` times.

    Products found in fewer than ``min_visits`` baskets cannot be part of such a pair, so
    they are pruned before pairs are formed (the a-priori rule); pairs are then formed only
    inside each pruned basket, never across baskets. The baskets are checkpointed because
    four steps read them.
    """
    # One text key per visit; JSON keeps a NULL store apart from any store id.
    visit = F.to_json(F.struct("customer_id", "store_id", "visit_start"))
    shared_root(transactions.sparkSession)
    baskets = visits(transactions, gap).where(F.size("basket") > 0).select(visit.alias("visit"), "basket").checkpoint()
    basket_count = baskets.count()
    items = baskets.select("visit", F.explode("basket").alias("product_id"))
    item_visits = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("item_visits"))
    frequent = item_visits.where(F.col("item_visits") >= min_visits).select("product_id")
    kept = items.join(bounded_broadcast(frequent), "product_id", "left_semi")
    a = kept.select("visit", F.col("product_id").alias("product_a"))
    b = kept.select("visit", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "visit").where(F.col("product_a") < F.col("product_b"))
    counted = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("visits")).where(F.col("visits") >= min_visits)
    with_a = counted.join(item_visits.withColumnRenamed("product_id", "product_a"), "product_a")
    return with_a.select(
        "product_a",
        "product_b",
        "visits",
        (F.col("visits") / F.lit(basket_count)).alias("support"),
        (F.col("visits") / F.col("item_visits")).alias("confidence_a_to_b"),
    )


def run_product_pairs_in_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_pairs_in_visits(read_source(spark, source_dir, "retail_transactions"))
