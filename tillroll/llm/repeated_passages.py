"""Long passages that repeat anywhere in a corpus, removed except where they first occur.

A byte goes if it lies in a stretch of 100 bytes that also starts earlier: in a document with a
smaller id, or further up in the same one.

Comparing every suffix of a corpus with every other would mean sorting all of them. Two steps leave
only those that may repeat. Texts equal to an earlier one go as a whole. In the others, every
100-byte stretch is filed under the smallest hash among its 32-byte parts; equal stretches have
equal smallest hashes and neighbours mostly share theirs, so a text of n bytes gives about n / 35
entries. Only places whose entry occurs twice are looked at further. Neighbours that may equal each
other, as in a word repeated over and over, are filed as two places.

Their suffixes are dealt out by entry and reach each task in document order. A task keeps a family
of suffix arrays: a new batch is sorted, scanned against the existing arrays for earlier starts, and
becomes an array itself; arrays of about equal size are merged, so there are few, of geometrically
growing sizes. As only matches of 100 bytes count, suffixes are ordered by a 64-bit hash of that
many bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.text import BLOCK_BYTES, RollingHash, map_texts, read_table, shared_keys, utf8_rows
from tillroll.operators.joins import bounded_broadcast
from tillroll.session import shared_root

MATCH_BYTES = 100
PART_BYTES = 32
#: Documents without an id come last.
NO_ID = 2**63 - 1

_KEY = ["place", "text_hash"]


class SuffixIndex:
    """Sorted arrays of suffix hashes; tells which suffixes of a new batch were there before."""

    def __init__(self):
        self.levels: list[np.ndarray] = []

    def add(self, suffixes: np.ndarray) -> np.ndarray:
        """Whether each suffix occurs earlier, in this batch or a former one; then index the batch."""
        order = np.argsort(suffixes, kind="stable")
        ranked = suffixes[order]
        fresh = np.ones(len(ranked), bool)
        fresh[1:] = ranked[1:] != ranked[:-1]
        heads = ranked[fresh]
        known = np.zeros(len(heads), bool)
        for level in self.levels:
            known |= level[np.minimum(np.searchsorted(level, heads), len(level) - 1)] == heads
        seen = np.ones(len(ranked), bool)
        seen[order[fresh]] = known
        if not known.all():
            self.levels.append(heads[~known])
        while len(self.levels) > 1 and len(self.levels[-2]) < 2 * len(self.levels[-1]):
            merged = np.concatenate([self.levels.pop(), self.levels.pop()])
            merged.sort(kind="stable")
            self.levels.append(merged)
        return seen


def smallest_parts(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entry, first and last start of every run of stretches that are filed under the same entry.

    A run that may hold the same stretch twice comes in two pieces, so its entry occurs twice. In such
    a run some stretch begins with its smallest part, and the next one has an equal part further on.
    """
    found = []
    for at in range(0, len(data) - MATCH_BYTES + 1, BLOCK_BYTES):
        block = data[at : at + BLOCK_BYTES + MATCH_BYTES - 1]
        parts = RollingHash(block).every(PART_BYTES)
        smallest = _sliding_minimum(parts, MATCH_BYTES - PART_BYTES + 1)
        same = smallest[1:] == smallest[:-1]
        starts = np.concatenate([[0], np.flatnonzero(~same) + 1])
        again = np.flatnonzero(same & (parts[: len(same)] == smallest[:-1])) + 1
        _, cuts = np.unique(np.searchsorted(starts, again), return_index=True)
        starts = np.sort(np.concatenate([starts, again[cuts]]))
        ends = np.concatenate([starts[1:], [len(smallest)]]) - 1
        found.append((smallest[starts].view(np.int64), starts + at, ends + at))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.empty(0, np.int64),) * 3


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` values, from running minima in both directions within blocks of that size."""
    rows = -(-len(values) // width)
    blocks = np.full(rows * width, np.iinfo(values.dtype).max, values.dtype)
    blocks[: len(values)] = values
    blocks = blocks.reshape(rows, width).T.copy()
    forward, backward = np.minimum.accumulate(blocks), np.minimum.accumulate(blocks[::-1])[::-1]
    count = len(values) - width + 1
    return np.minimum(backward.T.reshape(-1)[:count], forward.T.reshape(-1)[width - 1 : width - 1 + count])


def _suspects(docs: DataFrame) -> DataFrame:
    """Places of every document whose entry occurs elsewhere too, as lists of first and last starts."""

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [smallest_parts(data) for data in utf8_rows(batch.column("text"))]
            rows = np.repeat(np.arange(len(found)), [len(x[0]) for x in found])
            entry, first, last = (np.concatenate([x[k] for x in found] or [np.empty(0, np.int64)]) for k in range(3))
            keys = [batch.column(name).take(pa.array(rows)) for name in _KEY]
            yield pa.RecordBatch.from_arrays([pa.array(entry), *keys, pa.array(first, pa.int32()), pa.array(last, pa.int32())], names)

    names = ["entry", *_KEY, "first", "last"]
    found = map_texts(docs, entries, "entry long, place long, text_hash long, first int, last int")
    return shared_keys(found, "entry").groupBy(*_KEY).agg(F.collect_list(F.struct("entry", "first", "last")).alias("suspects"))


def _repeats(docs: DataFrame, suspects: DataFrame) -> DataFrame:
    """``(place, text_hash, start, end)`` of stretches that start earlier elsewhere; they may overlap."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, parts, lists = [], [], batch.column("suspects")
            entries = lists.flatten()
            entry, first, last = (entries.field(k).to_numpy() for k in range(3))
            sizes = np.diff(lists.offsets.to_numpy())
            at = 0
            for row, (data, size) in enumerate(zip(utf8_rows(batch.column("text")), sizes, strict=True)):
                whole = data.tobytes()
                parts += [whole[a : b + MATCH_BYTES] for a, b in zip(first[at : at + size].tolist(), last[at : at + size].tolist(), strict=True)]
                rows.append(np.full(size, row))
                at += size
            keys = [batch.column(name).take(pa.array(np.concatenate(rows))) for name in _KEY]
            yield pa.RecordBatch.from_arrays([pa.array(entry), *keys, pa.array(first), pa.array(parts, pa.binary())], ["entry", *_KEY, "first", "bytes"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, before = SuffixIndex(), None
        for batch in batches:
            if not batch.num_rows:
                continue
            # Rows that are the same document twice come one after the other; they count once.
            keys = np.stack([batch.column(name).to_numpy() for name in (*_KEY, "first")])
            again = np.concatenate([[before is not None and (keys[:, 0] == before).all()], (keys[:, 1:] == keys[:, :-1]).all(axis=0)])
            before = keys[:, -1]
            batch = batch.filter(pa.array(~again))
            texts = list(utf8_rows(batch.column("bytes")))
            sizes = np.array([len(x) for x in texts], np.int64)
            offsets = np.cumsum(sizes) - sizes
            counts = sizes - MATCH_BYTES + 1
            owner = np.repeat(np.arange(len(texts)), counts)
            inside = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
            suffixes = RollingHash(np.concatenate([*texts, np.empty(0, np.uint8)])).at(offsets[owner] + inside, MATCH_BYTES)
            seen = np.flatnonzero(index.add(suffixes))
            if not len(seen):
                continue
            breaks = (np.diff(seen) != 1) | (np.diff(owner[seen]) != 0)
            heads, tails = seen[np.concatenate([[True], breaks])], seen[np.concatenate([breaks, [True]])]
            start = batch.column("first").to_numpy()[owner[heads]] + inside[heads]
            keys = [batch.column(name).take(pa.array(owner[heads])) for name in _KEY]
            end = start + (tails - heads) + MATCH_BYTES
            yield pa.RecordBatch.from_arrays([*keys, pa.array(start, pa.int64()), pa.array(end, pa.int64())], [*_KEY, "start", "end"])

    involved = bounded_broadcast(suspects.select(*_KEY))
    texts = docs.join(involved, _KEY, "left_semi").join(suspects, _KEY).select(*_KEY, "text", "suspects")
    pieces = map_texts(texts, cut, "entry long, place long, text_hash long, first int, bytes binary")
    ordered = pieces.repartition("entry").sortWithinPartitions(*_KEY, "first")
    return map_texts(ordered, compare, "place long, text_hash long, start long, end long")


def _joined(spans: list[dict]) -> list[tuple[int, int]]:
    """Maximal runs covered by ``spans``."""
    runs: list[tuple[int, int]] = []
    for start, end in sorted((span["start"], span["end"]) for span in spans):
        if runs and start <= runs[-1][1]:
            runs[-1] = runs[-1][0], max(end, runs[-1][1])
        else:
            runs.append((start, end))
    return runs


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` for every row; ``kept`` are the remaining bytes.

    Texts are taken as UTF-8, NULL as empty. Documents without an id come last. Rows with the same
    ``doc_id`` and text are one document, which does not repeat itself; with different texts, one of
    them comes first.
    """
    shared_root(docs.sparkSession)
    docs = docs.selectExpr("cast(doc_id as long) doc_id", "coalesce(text, '') text").selectExpr(
        "doc_id", "text", f"coalesce(doc_id, {NO_ID}L) place", "xxhash64(text) text_hash", "cast(octet_length(text) as long) n_bytes"
    )
    long = docs.where(F.col("n_bytes") >= MATCH_BYTES)
    copied = long.groupBy("text_hash", "n_bytes").agg(F.min("place").alias("earliest"), F.max("place").alias("latest")).where("earliest < latest")
    copied = copied.select("text_hash", "n_bytes", "earliest").checkpoint()
    marked = docs.join(bounded_broadcast(copied), ["text_hash", "n_bytes"], "left").withColumn("copy", F.coalesce(F.col("place") > F.col("earliest"), F.lit(False)))
    unique = marked.where(~F.col("copy") & (F.col("n_bytes") >= MATCH_BYTES)).select(*_KEY, "text")

    spans = _repeats(unique, _suspects(unique).checkpoint()).groupBy(*_KEY).agg(F.collect_list(F.struct("start", "end")).alias("spans")).checkpoint()

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, counts, kept = [], [], []
            for data, found in zip(utf8_rows(batch.column("text")), batch.column("spans").to_pylist(), strict=True):
                runs, keep = _joined(found), np.ones(len(data), bool)
                for start, end in runs:
                    keep[start:end] = False
                removed.append(len(data) - int(keep.sum()))
                counts.append(len(runs))
                kept.append(data[keep].tobytes())
            columns = [pa.array(removed, pa.int64()), pa.array(counts, pa.int64()), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), *columns], names)

    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
    changed = bounded_broadcast(spans.select(*_KEY))
    whole = marked.where("not copy").join(changed, _KEY, "left_anti").selectExpr("doc_id", "n_bytes", "0L n_removed", "0L n_spans", "encode(text, 'UTF-8') kept")
    gone = marked.where("copy").selectExpr("doc_id", "n_bytes", "n_bytes n_removed", "1L n_spans", "X'' kept")
    cut = marked.where("not copy").join(changed, _KEY, "left_semi").join(spans, _KEY).select("doc_id", "n_bytes", "text", "spans")
    return whole.unionByName(gone).unionByName(map_texts(cut, remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def run_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is removed from every document, and the hash of what remains."""
    found = remove_repeats(read_table(spark, source_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
