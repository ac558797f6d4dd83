"""Connected components against hand-known groups."""

from pyspark.sql import functions as F

from tillroll.operators import components


def test_long_chain_is_closed_in_few_rounds(spark, monkeypatch):
    rounds = []
    original = components._fingerprint
    monkeypatch.setattr(components, "_fingerprint", lambda edges: rounds.append(1) or original(edges))
    chain = spark.range(64).select(F.col("id").alias("left"), (F.col("id") + 1).alias("right"))
    found = {r.node: r.component for r in components.connected_components(chain).collect()}
    assert found == {n: 0 for n in range(65)}
    assert len(rounds) <= 10


def test_loops_repeats_and_nulls_change_nothing(spark):
    rows = [(5, 3), (3, 5), (5, 3), (7, 7), (None, 3), (9, 8), (2, 5)]
    edges = spark.createDataFrame(rows, "left long, right long")
    found = {r.node: r.component for r in components.connected_components(edges).collect()}
    assert found == {2: 2, 3: 2, 5: 2, 8: 8, 9: 8}


def test_no_edges(spark):
    edges = spark.createDataFrame([], "left long, right long")
    assert components.connected_components(edges).count() == 0


def test_records_linked_through_keys(spark):
    rows = [("a", "x"), ("b", "x"), ("b", "y"), ("c", "y"), ("d", None), ("e", "z")]
    found = components.key_components(spark.createDataFrame(rows, "record string, key string"))
    assert {r.record: r.component for r in found.collect()} == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "e"}
