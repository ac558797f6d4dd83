"""How five text filters interact: what each removes at each place of every order of them.

The filters, by the letter under which they appear in an order:

- A: fewer than 50 words
- B: fewer than 65 % of the words are different
- C: more than 5 % of the characters are A-Z
- D: holds one of ``#$%&*|``
- E: the same text also exists under a smaller id

Copies are found in compressed tries of whole texts, which hold the smallest id of every text.
Tasks first put their own texts into a trie, so a text with very many copies leaves each task once.
Then texts are dealt out by ranges of their beginnings. A range ends as deep in the text as needed
to cut the sampled texts evenly; where they agree for longer than ``PREFIX`` characters, a hash of
the text decides. Every document is reduced to a mask of the filters it fails, and the masks are
counted per part. All orders follow from these counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.text import map_texts, read_table, utf8_rows, words

FILTERS = "ABCDE"
MIN_WORDS = 50
DIFFERENT_PERCENT = 65
CAPITAL_PERCENT = 5
MARKS = b"#$%&*|"
DUPLICATE = 1 << FILTERS.index("E")

#: Ranges of texts are cut within this many characters.
PREFIX = 256
#: A trie is emptied once it holds this many bytes.
TRIE_BYTES = 32 << 20

#: Result of ``run_filter_audit`` in DuckDB SQL.
FILTER_AUDIT_SQL = r"""
with texts as (
    select doc_id, coalesce(source, '') part, coalesce(text, '') text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') words
    from documents
), judged as (
    select part, coalesce(quality = 1, false) good, coalesce(toxic = 1, false) toxic,
           [len(words) < 50,
            100 * len(list_distinct(words)) < 65 * len(words),
            100 * len(regexp_replace(text, '[^A-Z]', '', 'g')) > 5 * length(text),
            regexp_matches(text, '[#$%&*|]'),
            row_number() over (partition by text order by doc_id) > 1] fails
    from texts left join labels using (doc_id)
), letters as (
    select unnest([1, 2, 3, 4, 5]) f
), orders as (
    select [a.f, b.f, c.f, d.f, e.f] o from letters a, letters b, letters c, letters d, letters e
    where len(list_distinct([a.f, b.f, c.f, d.f, e.f])) = 5
), steps as (
    select o, unnest([1, 2, 3, 4, 5]) step from orders
), outcomes as (
    select part, array_to_string(list_transform(o, lambda x: substr('ABCDE', x, 1)), '') filter_order, step, o[step] f, good, toxic,
           fails[o[step]] failed,
           len(list_filter(o[:step - 1], lambda x: fails[x])) > 0 gone,
           len(list_filter(fails, lambda x: x)) = 1 alone
    from judged, steps
), counted as (
    select part, filter_order, step, f,
           count(*) filter (not gone and not failed) kept,
           count(*) filter (not gone and failed) removed,
           count(*) filter (gone and failed) redundant,
           count(*) filter (failed and alone) unique_fails,
           count(*) filter (not gone and failed and good) good_lost,
           count(*) filter (not gone and failed and toxic) toxic_lost
    from outcomes group by all
)
select part, filter_order, step::int step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       (sum(removed) over (partition by part, f))::bigint shapley
from counted
"""


class TextTrie:
    """Compressed radix trie of whole texts; every terminal holds the smallest id of its text.

    A node is a list: the bytes that lead to it, its children by their first byte, whether a text
    ends here, and the smallest id of that text (None if no row with that text has an id).
    """

    def __init__(self):
        self.root = [b"", {}, False, None]
        self.bytes = 0

    def insert(self, text: bytes, doc_id: int | None) -> None:
        node, at = self.root, 0
        while at < len(text):
            child = node[1].get(text[at])
            if child is None:
                child = node[1][text[at]] = [text[at:], {}, False, None]
                self.bytes += len(text) - at
            elif not text.startswith(child[0], at):
                edge, common = child[0], _common(child[0], text, at)
                child[0] = edge[common:]
                child = node[1][text[at]] = [edge[:common], {edge[common]: child}, False, None]
            node, at = child, at + len(child[0])
        if not node[2] or node[3] is None or (doc_id is not None and doc_id < node[3]):
            node[2:] = True, doc_id

    def texts(self) -> Iterator[tuple[bytes, int | None]]:
        """Every text with its smallest id."""
        left = [(b"", self.root)]
        while left:
            before, node = left.pop()
            text = before + node[0]
            if node[2]:
                yield text, node[3]
            left += [(text, child) for child in node[1].values()]


def _common(edge: bytes, text: bytes, at: int) -> int:
    """How many first bytes of ``edge`` also stand in ``text`` from ``at`` on."""
    low, high = 0, len(edge)
    while low < high:
        middle = (low + high + 1) // 2
        if text.startswith(edge[low:middle], at + low):
            low = middle
        else:
            high = middle - 1
    return low


def _smallest_ids(texts: DataFrame) -> DataFrame:
    """``texts`` (doc_id, text, group) with each text once, or a few times if a task saw too many.

    Equal texts of a group stand together only if the rows come in order of ``group``.
    """

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, last = TextTrie(), None
        for batch in batches:
            for doc_id, text, group in zip(*[column.to_pylist() for column in batch.columns], strict=True):
                if trie.bytes > TRIE_BYTES and group != last:
                    yield from emit(trie)
                    trie = TextTrie()
                trie.insert(text, doc_id)
                last = group
        yield from emit(trie)

    def emit(trie: TextTrie) -> Iterator[pa.RecordBatch]:
        ids, texts, size = [], [], 0
        for text, doc_id in trie.texts():
            ids.append(doc_id)
            texts.append(text)
            size += len(text)
            if size > 1 << 22:
                yield rows(ids, texts)
                ids, texts, size = [], [], 0
        yield rows(ids, texts)

    def rows(ids: list, texts: list[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(texts, pa.binary())], ["doc_id", "text"])

    return map_texts(texts.select("doc_id", "text", "group"), enter, "doc_id long, text binary")


def first_documents(docs: DataFrame) -> DataFrame:
    """``(doc_id, text_key)``: the smallest id of every different text, and a hash of the text."""
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    rows = _smallest_ids(rows.withColumn("group", F.monotonically_increasing_id()))
    beginning = F.substring("text", 1, PREFIX)
    rows = rows.withColumn("beginning", beginning).withColumn("group", F.xxhash64("text"))
    rows = rows.repartitionByRange("beginning", "group").sortWithinPartitions("beginning", "group")
    return _smallest_ids(rows).select("doc_id", F.xxhash64("text").alias("text_key"))


def _text_failures(docs: DataFrame) -> DataFrame:
    """``(doc_id, part, text_key, failed)`` with the mask of all filters but the one for copies."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = np.frombuffer(MARKS, np.uint8)
        for batch in batches:
            masks = []
            for data in utf8_rows(batch.column("text")):
                found = words(data)[2]
                counts = np.bincount(data, minlength=256)
                points = len(data) - int(counts[0x80:0xC0].sum())
                fails = (
                    len(found) < MIN_WORDS,
                    100 * len(np.unique(found)) < DIFFERENT_PERCENT * len(found),
                    100 * int(counts[ord("A") : ord("Z") + 1].sum()) > CAPITAL_PERCENT * points,
                    counts[marks].any(),
                )
                masks.append(sum(1 << place for place, fail in enumerate(fails) if fail))
            yield pa.RecordBatch.from_arrays([*batch.select(names[:3]).columns, pa.array(masks, pa.int32())], names)

    names = ["doc_id", "part", "text_key", "failed"]
    return map_texts(docs, judge, "doc_id long, part string, text_key long, failed int")


def failed_filters(docs: DataFrame) -> DataFrame:
    """``(doc_id, part, failed)`` per row of ``docs`` (doc_id, source, text): bit k is filter k of ``FILTERS``.

    NULL counts as an empty text, and as an empty ``part``. Of rows with equal texts all fail E but
    those with the smallest id; a row without an id fails it if an equal text has one. Other
    columns of ``docs`` are left out.
    """
    docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    judged = _text_failures(docs.withColumn("text_key", F.xxhash64(F.col("text").cast("binary"))))
    firsts = first_documents(docs).select(F.col("doc_id").alias("first_id"), F.col("text_key").alias("first_key"))
    same = (F.col("text_key") == F.col("first_key")) & F.col("doc_id").eqNullSafe(F.col("first_id"))
    copies = F.when(F.col("first_key").isNull(), F.lit(DUPLICATE)).otherwise(0)
    return judged.join(firsts, same, "left").select("doc_id", "part", (F.col("failed") + copies).alias("failed"))


def _steps() -> Column:
    """Every step of every order: its filter as a bit, and the filters before it as a mask."""
    steps = []
    for order in permutations(FILTERS):
        before = 0
        for step, letter in enumerate(order, 1):
            bit = 1 << FILTERS.index(letter)
            steps.append(f"struct('{''.join(order)}' filter_order, {step} step, {bit} bit, {before} before)")
            before |= bit
    return F.expr(f"array({', '.join(steps)})")


def audit_orders(failed: DataFrame) -> DataFrame:
    """Counts per part, order of filters and step, from rows (part, failed, good, toxic).

    Of the documents of a part, ``kept`` pass all filters up to this step, ``removed`` fail this one
    first, ``redundant`` fail it but were removed before, and ``unique_fails`` fail no other filter
    at all. ``good_lost`` and ``toxic_lost`` are the removed ones of that kind. ``shapley`` adds up
    what the step's filter removes over all orders. A part without documents has no rows.
    """
    counts = failed.groupBy("part", "failed").agg(
        F.count("*").alias("docs"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )
    masks = counts.groupBy("part").agg(F.collect_list(F.struct("failed", "docs", "good", "toxic")).alias("masks"))
    steps = masks.select("part", "masks", F.explode(_steps()).alias("s")).select("part", "masks", "s.*")

    def total(condition: str, value: str = "m.docs") -> Column:
        return F.expr(f"aggregate(masks, 0L, (total, m) -> total + if({condition}, {value}, 0L))")

    removed = "m.failed & before = 0 and m.failed & bit != 0"
    orders = len(list(permutations(FILTERS)))
    return steps.select(
        "part",
        "filter_order",
        "step",
        total("m.failed & (before | bit) = 0").alias("kept"),
        total(removed).alias("removed"),
        total("m.failed & before != 0 and m.failed & bit != 0").alias("redundant"),
        total("m.failed = bit").alias("unique_fails"),
        total(removed, "m.good").alias("good_lost"),
        total(removed, "m.toxic").alias("toxic_lost"),
        # Among the filters that a document fails, each comes first in the same number of orders.
        total("m.failed & bit != 0", f"m.docs * ({orders} div bit_count(m.failed))").alias("shapley"),
    )


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``audit_orders`` of ``docs``; ``labels`` (doc_id, quality, toxic) may cover some of them only.

    A document counts as good or toxic if any row of ``labels`` with its id says so.
    """
    marked = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    return audit_orders(failed_filters(docs).join(marked, "doc_id", "left"))


def run_filter_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Interaction of the filters over all documents, per source."""
    return audit_filters(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))
