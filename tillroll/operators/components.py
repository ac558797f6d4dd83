"""Connected components of a graph, and of records linked through shared key values.

The graph is contracted by alternating two steps until nothing changes. The large-star step
links every larger neighbour of a node to the smallest node around it, the small-star step
does the same for the smaller neighbours. Each step is one aggregation with map-side
combining and one join, so a node with very many links costs no more than any other, and
the number of rounds grows with the logarithm of the longest chain, not with its length.
The edges are checkpointed every round, which keeps the plan short and lets a lost executor
recompute from the last round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import shared_root


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())


def connected_components(edges: DataFrame, left: str = "left", right: str = "right") -> DataFrame:
    """``(node, component)`` for every node that an edge joins to another one.

    ``component`` is the smallest node of the component. Edges have no direction; repeated
    edges, loops and edges with a NULL end change nothing.
    """
    shared_root(edges.sparkSession)
    edges = (
        edges.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"), (F.col(left) != F.col(right)).alias("apart"))
        .where("apart")
        .select("u", "v")
        .distinct()
        .checkpoint()
    )
    seen = _fingerprint(edges)
    while seen[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        edges = both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
        moved = edges.join(smallest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = moved.unionByName(smallest.select("u", F.col("m").alias("v"))).distinct().checkpoint()
        now = _fingerprint(edges)
        if now == seen:
            break
        seen = now
    roots = edges.select(F.col("v").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def key_components(memberships: DataFrame, record: str = "record", key: str = "key") -> DataFrame:
    """``(record, component)`` for every record of ``memberships`` (rows of record and key).

    Records that share a key value (an address, a name and registration time) are linked: each
    to the smallest record with that value, so no pairs are formed. A record with no key
    (NULL) is its own component. ``component`` is the smallest record id of the component
    in plain string order.
    """
    rows = memberships.select(F.col(record).alias("r"), F.col(key).alias("k"))
    keyed = rows.where(F.col("k").isNotNull()).distinct()
    first = keyed.groupBy("k").agg(F.min("r").alias("first"))
    linked = connected_components(keyed.join(first, "k"), "r", "first")
    records = rows.select("r").distinct()
    return records.join(linked, records.r == linked.node, "left").select(
        F.col("r").alias(record), F.coalesce("component", "r").alias("component")
    )
