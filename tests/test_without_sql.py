"""Queries with no exact SQL: checked against brute force, stated error bounds or held-out data."""

import datetime as dt
import math
from collections import defaultdict
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.compare import SOURCE_TABLES
from tillroll.plans import approximate, customer_reports
from tillroll.schemas import PRODUCTS, TRANSACTIONS
from tillroll.sources.tables import read_sources

FACT_SQL = """
SELECT t.*, p.price * t.quantity AS total_amount, CAST(t.created_at AS DATE) AS created_date
FROM retail_transactions t JOIN products p ON t.product_id = p.product_id
WHERE t.created_at IS NOT NULL
"""


@pytest.fixture(scope="module")
def duck(data_root):
    def run(data_set, sql):
        con = duckdb.connect()
        for name in SOURCE_TABLES:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_root}/{data_set}/{name}.parquet')")
        return con.sql(sql).fetchall()

    return run


@pytest.mark.parametrize("data_set", ["odd", "sf0.01"])
def test_identity_clusters_match_union_find(spark, data_root, data_set):
    source_dir = f"{data_root}/{data_set}"
    (customers,) = read_sources(spark, source_dir, "customers")
    records = customers.collect()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for r in records:
        parent.setdefault(r.customer_id, r.customer_id)
    groups = defaultdict(set)
    for r in records:
        if r.email is not None:
            groups[("e", r.email.strip().lower())].add(r.customer_id)
        if r.name is not None and r.created_at is not None:
            name = " ".join(r.name.split()).lower()
            groups[("n", name, r.created_at)].add(r.customer_id)
    for members in groups.values():
        first, *rest = sorted(members)
        for other in rest:
            union(first, other)
    roots = {cid: find(cid) for cid in parent}
    sizes = defaultdict(int)
    for root in roots.values():
        sizes[root] += 1
    expected = {cid: (root, sizes[root]) for cid, root in roots.items()}
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in customer_reports.customer_identity_clusters(customers).collect()}
    assert got == expected


def test_approx_distinct_customers_within_error(spark, data_root, duck):
    exact = {
        (r[0], r[1]): (r[2], r[3])
        for r in duck(
            "sf0.01",
            "SELECT store_id, CAST(created_at AS DATE), COUNT(*), COUNT(DISTINCT customer_id) "
            "FROM retail_transactions WHERE created_at IS NOT NULL GROUP BY ALL",
        )
    }
    got = approximate.run_approx_distinct_customers_per_store_day(spark, f"{data_root}/sf0.01").collect()
    assert len(got) == len(exact)
    within5 = 0
    for r in got:
        rows, distinct = exact[(r.store_id, r.date)]
        assert r.rows == rows
        if distinct == 0:
            assert r.approx_customers == 0
            within5 += 1
            continue
        error = abs(r.approx_customers - distinct)
        assert error <= math.ceil(0.15 * distinct)
        within5 += error <= math.ceil(0.05 * distinct)
    assert within5 >= 0.95 * len(got)


def test_approx_quantiles_within_rank_error(spark, data_root, duck):
    amounts = defaultdict(list)
    for store, amount in duck("sf0.01", f"SELECT store_id, CAST(total_amount AS DOUBLE) FROM ({FACT_SQL}) WHERE total_amount IS NOT NULL"):
        amounts[store].append(amount)
    for r in approximate.run_approx_amount_quantiles_per_store(spark, f"{data_root}/sf0.01").collect():
        values = sorted(amounts[r.store_id])
        n = len(values)
        assert r.n == n and r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rank - target) for rank in ranks) <= 0.01 * n + 1


def test_heavy_hitters_cover_every_frequent_product(spark, data_root, duck):
    counts = dict(duck("sf0.01", f"SELECT product_id, COUNT(*) FROM ({FACT_SQL}) GROUP BY product_id"))
    total = sum(counts.values())
    got = {r.product_id: r.est_rows for r in approximate.run_approx_top_products(spark, f"{data_root}/sf0.01").collect()}
    for product, n in counts.items():
        if n >= 0.01 * total:
            assert product in got
        if product in got:
            assert n >= 0.005 * total and abs(got[product] - n) <= 0.005 * total
    assert max(counts, key=counts.get) in got


def test_sampled_estimate_is_reproducible_and_close(spark, data_root, duck):
    source = f"{data_root}/sf0.1"
    first = {r.date: (r.sampled_rows, r.est_sales) for r in approximate.run_sampled_daily_sales_estimate(spark, source).collect()}
    second = {r.date: (r.sampled_rows, r.est_sales) for r in approximate.run_sampled_daily_sales_estimate(spark, source).collect()}
    assert first == second
    exact = dict(duck("sf0.1", f"SELECT created_date, CAST(SUM(total_amount) AS DOUBLE) FROM ({FACT_SQL}) GROUP BY 1"))
    est_total = sum(v[1] for v in first.values())
    assert abs(est_total - sum(exact.values())) <= 0.15 * sum(exact.values())


def test_equal_rows_are_sampled_one_by_one(spark, scratch):
    sale = (None, None, "P1", None, None, 1, "Cash", dt.datetime(2025, 8, 1), dt.datetime(2025, 8, 1))
    spark.createDataFrame([sale], TRANSACTIONS.schema).withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(40_000)))).drop("copy").write.parquet(f"{scratch}/retail_transactions.parquet")
    spark.createDataFrame([("P1", "Tea", None, Decimal("2.00"), 1, None)], PRODUCTS.schema).write.parquet(f"{scratch}/products.parquet")
    (row,) = approximate.run_sampled_daily_sales_estimate(spark, scratch).collect()
    assert 300 < row.sampled_rows < 500 and abs(row.est_sales - row.sampled_rows * 200) < 1e-6


def test_merged_sketches_estimate_the_union(spark, data_root, duck):
    (tx,) = read_sources(spark, f"{data_root}/sf0.01", "retail_transactions")
    sketches = approximate.distinct_customer_sketches(tx)
    merged = {r.store_id: r.approx_customers for r in approximate.merged_distinct_customers(sketches, ["store_id"]).collect()}
    exact = dict(
        duck(
            "sf0.01",
            "SELECT store_id, COUNT(DISTINCT customer_id) FROM retail_transactions "
            "WHERE created_at IS NOT NULL GROUP BY store_id",
        )
    )
    assert set(merged) == set(exact)
    for store, distinct in exact.items():
        assert abs(merged[store] - distinct) <= math.ceil(0.05 * distinct)


def test_cluster_lifetime_adds_up_member_lifetimes(spark, data_root):
    source_dir = f"{data_root}/odd"
    tx, products, customers = read_sources(spark, source_dir, "retail_transactions", "products", "customers")
    clusters = {r.customer_id: r.cluster_id for r in customer_reports.customer_identity_clusters(customers).collect()}
    members = defaultdict(lambda: [0, 0.0, 0])
    for r in customer_reports.customer_lifetime_summary(tx, products, customers).collect():
        cluster = clusters.get(r.customer_id, r.customer_id)
        members[cluster][0] += 1
        members[cluster][1] += r.total_spent
        members[cluster][2] += r.transactions
    got = {r.cluster_id: r for r in customer_reports.cluster_lifetime_summary(tx, products, customers).collect()}
    assert set(got) == set(members)
    for cluster, (count, spent, rows) in members.items():
        assert got[cluster].customers == count and got[cluster].transactions == rows
        assert math.isclose(got[cluster].total_spent, spent, rel_tol=1e-9, abs_tol=1e-6)
