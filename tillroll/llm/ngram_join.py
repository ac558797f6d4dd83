"""Documents with nearly the same word n-grams, found by an exact prefix-tree join.

Two texts are linked if the Jaccard similarity of their shingle sets is at least 80 %. The n-grams
have one global order, rare ones first. Sets that similar share several n-grams among the first
quarter of each, so only those few n-grams are shuffled, and most texts drop out at once. What is
left of a set is its path in a prefix tree; texts are compared where their paths meet. Texts with
equal sets are one node from the start.

Candidate pairs are checked in prefix trees: the sets to compare with one set are stored in hash
order, and the tree is walked once, counting what a shared beginning has in common with that set
for all its members together and leaving out subtrees that can no longer reach the needed overlap.

A family of n similar texts has about n * n links. Its members are first compared with the most
typical text of each candidate group only; afterwards just those pairs are left to check that the
links found so far do not already connect. Large groups are joined through a second typical text
before that, and texts a little too different from such a family are told by what their whole sets
share with others, without pairing them with its members. The components are the same as with all links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.text import map_texts, mix, read_table, shingles, utf8_rows
from tillroll.operators.components import connected_components
from tillroll.operators.joins import bounded_broadcast
from tillroll.session import shared_root

SIMILAR_PERCENT = 80
#: N-gram frequencies are estimated in this many shared counters. They only decide the order.
COUNTER_BITS = 16
#: One more leading n-gram for this many in the set. Similar sets must share as many leading ones more.
SPARE = 20
#: Sets that share an n-gram with more sets than this are only paired if their whole contents allow a link.
CROWD = 100

_TOP = np.uint64(56)


def _signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def _node(found: np.ndarray) -> int:
    """One number for a whole set; together with the set's size it stands for the set."""
    return int(_signed(mix(found + np.uint64(len(found))).sum(keepdims=True))[0])


def _counters(found: np.ndarray) -> np.ndarray:
    return (found >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _scan(docs: DataFrame) -> DataFrame:
    """Size and node of every document's set, and rows with the n-gram counters of each task."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            sizes, nodes = [], []
            for data in utf8_rows(batch.column("text")):
                found = shingles(data)
                counts += np.bincount(_counters(found), minlength=len(counts)) if len(found) > 1 << 13 else 0
                if len(found) <= 1 << 13:
                    np.add.at(counts, _counters(found), 1)
                sizes.append(len(found))
                nodes.append(_node(found))
            blank = pa.nulls(len(sizes), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), blank], names)
        seen = np.flatnonzero(counts)
        blank = pa.nulls(len(seen), pa.int64())
        yield pa.RecordBatch.from_arrays([blank, pa.array(counts[seen]), blank, pa.array(seen)], names)

    names = ["doc_id", "n", "node", "counter"]
    return map_texts(docs, scan, "doc_id long, n long, node long, counter long")


def _rarity(scanned: DataFrame) -> np.ndarray:
    """For every counter how far it is above the mean, in 256 steps: the first part of the global order."""
    counts = np.zeros(1 << COUNTER_BITS)
    for counter, total in scanned.where("counter is not null").groupBy("counter").agg(F.sum("n")).collect():
        counts[counter] = total
    return np.clip(8 * np.log2(np.maximum(counts, 1) / max(1.0, counts.mean())), 0, 255).astype(np.uint64)


def _leading(docs: DataFrame, rarity: np.ndarray) -> DataFrame:
    """The first n-grams of every set in the global order: a similar set has ``n / SPARE`` of them and one more."""
    shared = docs.sparkSession.sparkContext.broadcast(rarity)

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[tuple[int, int]] = set()
        for batch in batches:
            columns: list[list[np.ndarray]] = [[np.empty(0, np.int64)] for _ in names]
            for data in utf8_rows(batch.column("text")):
                found = shingles(data)
                size, node = len(found), _node(found)
                if not size or (size, node) in done:
                    continue
                done.add((size, node))
                count = size - -(-SIMILAR_PERCENT * size // 100) + 1 + size // SPARE
                order = np.argsort(shared.value[_counters(found)] << _TOP | found >> np.uint64(8), kind="stable")[:count]
                for column, values in zip(columns, (_signed(found[order]), np.full(count, size), np.full(count, node)), strict=True):
                    column.append(values)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in columns], names)

    names = ["gram", "n", "node"]
    return map_texts(docs, lead, "gram long, n long, node long")


def _least(n: str) -> str:
    """SQL for the size that a set similar to one of size ``n`` has at least."""
    return f"ceil({n} * {SIMILAR_PERCENT} / 100)"


def _telling(leading: DataFrame) -> DataFrame:
    """``(gram, n, node, typical, before)``: the rows of ``leading`` by which similar sets can be found.

    Sets that share too few leading n-grams with all others together are similar to none. Of the
    other sets, the most frequent leading n-grams can go: similar sets share so many that the
    rarest one they share is always left in both. What is left of a set is its path in a prefix
    tree that starts with the rarest n-grams; ``before`` is the n-gram before this one. ``typical``
    is the share of the leading n-grams that other sets have too.
    """
    spare = f"floor({_least('n')} / {SPARE})"
    shared = leading.repartition("gram").groupBy("gram", "n", "node").agg(F.lit(1).alias("one"))
    shared = shared.withColumn("sets", F.count("one").over(Window.partitionBy("gram"))).where("sets > 1")
    path = Window.partitionBy("n", "node")
    shared = shared.select("gram", "n", "node", "sets", F.count("sets").over(path).alias("grams")).where(f"grams > {spare}")
    path = path.orderBy("sets", "gram")
    shared = shared.withColumn("place", F.row_number().over(path)).withColumn("before", F.lag("gram").over(path))
    return shared.where(f"place <= grams - {spare}").selectExpr("gram", "n", "node", "grams / (n + 5) typical", "before")


def _may_be_similar(shared: str) -> str:
    """SQL that tells whether sets a and b, of sizes an and bn, may be similar if they share that many telling n-grams.

    Of the two, take the set whose leading n-grams end first in the global order. Those of them that
    are not shared are missing in the other set altogether, which bounds the overlap.
    """
    gone = ", ".join(f"floor({_least(n)} / {SPARE})" for n in ("an", "bn"))
    rest = ", ".join(f"{_least(n)} - 1 - floor({n} / {SPARE})" for n in ("an", "bn"))
    return f"{100 + SIMILAR_PERCENT} * ({shared} + greatest({gone}) + greatest({rest})) >= {SIMILAR_PERCENT} * (an + bn)"


SIMILAR_SIZES = f"100 * least(an, bn) >= {SIMILAR_PERCENT} * greatest(an, bn)"


def _near_centres(shared: DataFrame) -> DataFrame:
    """Pairs (an, a, bn, b) of each set and the most typical sets of the groups that share an n-gram with it.

    The most typical set of a group is the one that shares most of its leading n-grams.
    """
    centre = F.max(F.struct("typical", "n", "node")).over(Window.partitionBy("gram")).alias("c")
    pairs = shared.select("n", "node", centre).selectExpr("n an", "node a", "c.n bn", "c.node b").where("(an, a) != (bn, b)")
    pairs = pairs.where(SIMILAR_SIZES).groupBy("an", "a", "bn", "b").count()
    return pairs.where(_may_be_similar("count")).select("an", "a", "bn", "b")


def _mixed(labelled: DataFrame) -> DataFrame:
    """The rows whose n-gram is in sets of different components, with the number of its ``sets`` and their sizes."""
    groups = labelled.groupBy("gram").agg(
        F.min("component").alias("low"), F.max("component").alias("high"),
        F.count("n").alias("sets"), F.min("n").alias("least_n"), F.max("n").alias("most_n"),
    )
    return labelled.join(groups.where("low < high").drop("low", "high"), "gram")


def _whole_sets(docs: DataFrame, nodes: DataFrame, firsts: DataFrame) -> DataFrame:
    """``(gram, n, node)`` for every n-gram of the sets in ``nodes``."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = pa.array(np.frombuffer(b"".join(batch.column("grams").to_pylist()), np.int64))
            sizes = batch.column("n").to_numpy()
            repeated = [pa.array(np.repeat(batch.column(name).to_numpy(), sizes)) for name in ("n", "node")]
            yield pa.RecordBatch.from_arrays([grams, *repeated], ["gram", "n", "node"])

    wanted = nodes.join(firsts, ["n", "node"]).select("head").distinct().checkpoint()
    return map_texts(_sets(docs, wanted).select("n", "node", "grams"), spread, "gram long, n long, node long").checkpoint()


def _with_reach(labelled: DataFrame, whole: DataFrame) -> DataFrame:
    """``labelled`` with ``reach``: the most that the set can share with a set of that n-gram in another component.

    That is the whole set or, in a ``crowded`` n-gram, what it has in common with all of them together.
    """
    crowd = labelled.where("crowded").select("n", "node", "component").distinct()
    sets = whole.join(crowd, ["n", "node"]).checkpoint()
    ends = sets.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    common = bounded_broadcast(ends.where("low < high").select("gram").checkpoint())
    reach = sets.join(common, "gram").groupBy("n", "node").agg(F.count("gram").alias("reach"))
    known = labelled.join(reach, ["n", "node"], "left")
    return known.withColumn("reach", F.expr("if(crowded, coalesce(reach, 0), n)")).checkpoint()


def _with_partners(labelled: DataFrame, whole: DataFrame) -> DataFrame:
    """The rows of ``labelled`` whose n-gram may lead to a similar set in another component, with their ``reach``.

    In a large family most sets that have no link to it lack the reach for one, so they are not paired
    with its members. Without them the reach of others shrinks, too, so they are looked at again.
    """
    for _ in range(2):
        # Of the sizes in the group, the one nearest to what can be shared allows most.
        known = _with_reach(_mixed(labelled), whole).withColumn("other_n", F.expr("least(greatest(reach, least_n), most_n)"))
        labelled = known.where(_allows_link("least(reach, other_n)", "n", "other_n")).select(*labelled.columns)
    return _with_reach(_mixed(labelled), whole)


def _allows_link(shared: str, an: str, bn: str) -> str:
    """SQL that tells whether sets of sizes ``an`` and ``bn`` with ``shared`` n-grams in common are similar."""
    return f"{100 + SIMILAR_PERCENT} * {shared} >= {SIMILAR_PERCENT} * ({an} + {bn})"


def _meeting(labelled: DataFrame) -> DataFrame:
    """Pairs (an, a, bn, b) of sets in different components that meet in an n-gram and have the reach for a link.

    Where two paths run together, only the first n-gram of the common stretch gives the pair.
    """
    meet = "a.component < b.component and (a.before is null or b.before is null or a.before != b.before)"
    pairs = labelled.alias("a").join(labelled.alias("b"), "gram").where(meet)
    pairs = pairs.where(_allows_link("least(a.reach, b.reach)", "a.n", "b.n"))
    return pairs.selectExpr("a.n an", "a.node a", "b.n bn", "b.node b")


def _still_apart(shared: DataFrame, labelled: DataFrame, whole: DataFrame) -> DataFrame:
    """Pairs (an, a, bn, b) of sets in different components that may be similar."""
    pairs = _meeting(_with_partners(labelled, whole)).distinct()
    paths = shared.groupBy("n", "node").agg(F.collect_list("gram").alias("grams"))
    pairs = pairs.join(paths.toDF("an", "a", "a_grams"), ["an", "a"]).join(paths.toDF("bn", "b", "b_grams"), ["bn", "b"])
    return pairs.where(_may_be_similar("size(array_intersect(a_grams, b_grams))")).select("an", "a", "bn", "b")


def overlapping(one: np.ndarray, others: list[np.ndarray]) -> list[int]:
    """Indexes of those of ``others`` that are similar to ``one``; all are ascending arrays.

    Sorted by content, the sets that share a beginning stand together, so a stretch of the
    sorted list is a subtree of the prefix tree.
    """
    order = sorted(range(len(others)), key=lambda k: others[k].astype(">u8").tobytes())
    sets = [others[k] for k in order]
    sizes = np.array([len(x) for x in sets])
    found, subtrees = [], [(0, len(sets), 0, 0)]
    while subtrees:
        first, last, depth, common = subtrees.pop()
        a, b = sets[first], sets[last - 1]
        end = min(len(a), len(b))
        differ = np.flatnonzero(a[depth:end] != b[depth:end])
        end = depth + int(differ[0]) if len(differ) else end
        stretch = a[depth:end]
        if len(stretch):
            at = np.minimum(np.searchsorted(one, stretch), len(one) - 1)
            common += int((one[at] == stretch).sum())
        left = len(one) - int(np.searchsorted(one, a[end - 1], "right")) if end else len(one)
        here = sizes[first:last]
        reach = common + np.minimum(left, here - end)
        if not ((100 + SIMILAR_PERCENT) * reach >= SIMILAR_PERCENT * (len(one) + here)).any():
            continue
        while first < last and len(sets[first]) == end:
            if (100 + SIMILAR_PERCENT) * common >= SIMILAR_PERCENT * (len(one) + end):
                found.append(order[first])
            first += 1
        while first < last:
            branch, step = first + 1, sets[first][end]
            while branch < last and sets[branch][end] == step:
                branch += 1
            subtrees.append((first, branch, end, common))
            first = branch
    return found


def _links(docs: DataFrame, pairs: DataFrame, firsts: DataFrame) -> DataFrame:
    """Those ``(left, right)`` documents of candidate ``pairs`` of nodes that are similar."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups: dict[int, list[int]] = {}
            for row, right in enumerate(batch.column("right").to_pylist()):
                groups.setdefault(right, []).append(row)
            lefts, rights = batch.column("left_grams"), batch.column("right_grams")
            kept: list[int] = []
            for rows in groups.values():
                others = [np.frombuffer(lefts[row].as_buffer(), np.uint64) for row in rows]
                kept += [rows[k] for k in overlapping(np.frombuffer(rights[rows[0]].as_buffer(), np.uint64), others)]
            yield batch.select(["left", "right"]).take(pa.array(kept, pa.int64()))

    pairs = pairs.checkpoint()
    nodes = pairs.selectExpr("an n", "a node").unionByName(pairs.selectExpr("bn n", "b node")).distinct()
    wanted = nodes.join(firsts, ["n", "node"]).where("head is not null").select("head").distinct().checkpoint()
    sets = _sets(docs, wanted).checkpoint()
    left = sets.selectExpr("n an", "node a", "doc_id left", "grams left_grams")
    right = sets.selectExpr("n bn", "node b", "doc_id right", "grams right_grams")
    rows = pairs.join(left, ["an", "a"]).join(right, ["bn", "b"]).select("left", "right", "left_grams", "right_grams")
    return map_texts(rows, check, "left long, right long").checkpoint()


def _sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The whole sets of the documents whose ids are in ``wanted``."""

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(data) for data in utf8_rows(batch.column("text"))]
            columns = [
                pa.array([len(x) for x in found], pa.int64()), pa.array([_node(x) for x in found], pa.int64()),
                batch.column("doc_id"), pa.array([x.tobytes() for x in found], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["n", "node", "doc_id", "grams"])

    texts = docs.join(bounded_broadcast(wanted), docs["doc_id"] == wanted["head"], "left_semi")
    return map_texts(texts, load, "n long, node long, doc_id long, grams binary").dropDuplicates(["n", "node"])


def similar_documents(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest ``doc_id`` that links lead to, the document's own included.
    Texts without words (or NULL) have no shingles and no links. Rows with the same ``doc_id`` count
    as one document, linked with whatever one of them is linked with; rows without a ``doc_id``
    belong to the component of an equal text, if there is one with an id, and else have none.
    """
    shared_root(docs.sparkSession)
    docs = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    scanned = _scan(docs).checkpoint()
    documents = scanned.where("counter is null").select("doc_id", "n", "node")
    firsts = documents.where("n > 0").groupBy("n", "node").agg(F.min("doc_id").alias("head"))
    shared = _telling(_leading(docs, _rarity(scanned))).checkpoint()

    links = _links(docs, _near_centres(shared), firsts)
    nodes = shared.select("n", "node").distinct().join(firsts, ["n", "node"]).where("head is not null")
    labelled = _mixed(shared.join(_placed(nodes, links), ["n", "node"])).withColumn("crowded", F.col("sets") > CROWD)
    labelled = labelled.select("gram", "n", "node", "before", "component", "crowded").checkpoint()
    crowded = labelled.where("crowded")
    whole = _whole_sets(docs, crowded.select("n", "node").distinct(), firsts)
    fullest = _with_reach(crowded, whole).withColumn("typical", F.col("reach") / F.col("n"))
    links = links.unionByName(_links(docs, _near_centres(fullest), firsts))
    labelled = labelled.drop("component").join(_placed(nodes, links), ["n", "node"])
    links = links.unionByName(_links(docs, _still_apart(shared, labelled, whole), firsts))
    return documents.join(_placed(firsts, links), ["n", "node"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )


def _placed(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """The component of every node, by the smallest document that has it."""
    components = connected_components(links).withColumnRenamed("node", "head")
    return nodes.join(components, "head", "left").select("n", "node", F.coalesce("component", "head").alias("component"))


def drop_similar(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each component: the one with the smallest ``doc_id``.

    Rows that share a ``doc_id`` stay or go together; rows without one stay.
    """
    found = similar_documents(docs)
    gone = found.where("doc_id != component_id").select(F.col("doc_id").alias("similar_id")).distinct().checkpoint()
    return docs.join(bounded_broadcast(gone), docs["doc_id"] == gone["similar_id"], "left_anti")


def run_ngram_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Component of similar texts for every document."""
    return similar_documents(read_table(spark, source_dir, "documents"))
