"""Benchmark decontamination: short test items found inside long documents.

Every shingle of the items is indexed with the items that have it. A document's own shingles are
looked up there and counted by item, so none is overlooked: an item counts as contained if the
document has at least 80 % of its word shingles. Items too short for a shingle are looked for as they
are, among the document's word sequences of their length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.text import SHINGLE_WORDS, keep_rows, map_texts, read_table, windows, words

CONTAINED_PERCENT = 80
#: Items that one pass over the documents looks for; further items get further passes.
ITEMS_PER_PASS = 20_000
#: At most 2 to this power marks tell which shingles may be in an index.
MARK_BITS = 24


class ItemIndex:
    """All shingles of a bounded set of items, in ascending order, each with an item that has it.

    Without ``short_inside``, items shorter than a shingle are only found in texts that consist of them.
    """

    def __init__(self, items: list[tuple[int | None, str | None]], short_inside: bool = True):
        hashes = [(item_id, _word_hashes(text)) for item_id, text in items]
        found = [(item_id, np.unique(windows(x, SHINGLE_WORDS))) for item_id, x in hashes]
        self._lengths = [SHINGLE_WORDS, *sorted({len(x) for _, x in hashes if short_inside and 0 < len(x) < SHINGLE_WORDS})]
        self.ids = [item_id for item_id, _ in found]
        self._sizes = np.array([len(shingles) for _, shingles in found], np.int64)
        values = np.concatenate([np.empty(0, np.uint64), *(shingles for _, shingles in found)])
        order = np.argsort(values, kind="stable")
        self._values, self._owners = values[order], np.repeat(np.arange(len(found), dtype=np.int32), self._sizes)[order]
        self._shift = np.uint64(64 - min(MARK_BITS, (16 * len(values)).bit_length() + 1))
        self._marks: np.ndarray | None = None

    def find(self, text: str | None) -> list[tuple[int | None, int, int]]:
        """Item id, shared shingles and shingles of every item that the text contains."""
        if self._marks is None:
            # Made where it is used, as it is larger than what it is made from.
            self._marks = np.zeros(1 << (64 - int(self._shift)), bool)
            self._marks[self._values >> self._shift] = True
        hashes = _word_hashes(text)
        shingles = np.concatenate([windows(hashes, length) for length in self._lengths])
        shingles = np.unique(shingles[self._marks[shingles >> self._shift]])
        first, last = np.searchsorted(self._values, shingles), np.searchsorted(self._values, shingles, "right")
        counts = last - first
        if not counts.any():
            return []
        places = np.arange(counts.sum()) + np.repeat(first - (np.cumsum(counts) - counts), counts)
        owners, shared = np.unique(self._owners[places], return_counts=True)
        sizes = self._sizes[owners]
        contained = 100 * shared >= CONTAINED_PERCENT * sizes
        return [(self.ids[k], n, size) for k, n, size in zip(*(x[contained].tolist() for x in (owners, shared, sizes)), strict=True)]


def _word_hashes(text: str | None) -> np.ndarray:
    return words(np.frombuffer((text or "").lower().encode(), np.uint8))[2]


def item_indexes(items: DataFrame, items_per_pass: int = ITEMS_PER_PASS, short_inside: bool = True) -> Iterator[ItemIndex]:
    """Indexes of about ``items_per_pass`` items each, which together hold all of ``items`` (item_id, text)."""
    rows = items.select("item_id", "text")
    passes = max(1, -(-rows.count() // items_per_pass))
    for part in range(passes):
        yield ItemIndex([tuple(row) for row in rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part).collect()], short_inside)


def find_items(docs: DataFrame, items: DataFrame, items_per_pass: int = ITEMS_PER_PASS) -> DataFrame:
    """``(doc_id, item_id, n_shared, n_shingles)`` for every item that a document contains.

    Shingles are five words, without regard to case; a shorter item has its whole word sequence as
    its one shingle, and is found wherever a document has these words in a row. Texts without words (or NULL) contain nothing and are contained
    nowhere. Repeated rows of either table give repeated rows here.
    """
    found = None
    for index in item_indexes(items, items_per_pass):

        def search(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column("doc_id").to_pylist()
                rows = [(doc_id, *hit) for doc_id, text in zip(ids, batch.column("text"), strict=True) for hit in index.find(text.as_py())]
                columns = zip(*rows, strict=True) if rows else [[]] * 4
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["doc_id", "item_id", "n_shared", "n_shingles"])

        part = map_texts(docs.selectExpr("cast(doc_id as long) doc_id", "text"), search, "doc_id long, item_id long, n_shared long, n_shingles long")
        found = part if found is None else found.unionByName(part)
    return found


def drop_contaminated(docs: DataFrame, items: DataFrame, spare_short_items: bool = False) -> DataFrame:
    """``docs`` without the rows whose text contains an item, as ``find_items`` finds them.

    With ``spare_short_items``, an item of fewer than five words only removes texts that consist of
    it: so few words may stand in a row by chance in many documents.
    """
    for index in item_indexes(items, short_inside=not spare_short_items):
        docs = keep_rows(docs, lambda batch, index=index: [not index.find(text.as_py()) for text in batch.column("text")])
    return docs


def run_decontamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every benchmark item that a document contains."""
    return find_items(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
