"""Words and word shingles of UTF-8 texts as 64-bit hashes, computed a whole text at a time.

A word is a run of bytes other than the ASCII white space 0x20 and 0x09-0x0D. Word hashes come
from one running sum over the text, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SHINGLE_WORDS = 5
#: Texts are hashed in blocks of about this many bytes, cut at white space.
BLOCK_BYTES = 1 << 18

BATCH_ROWS = 1_000
BATCH_ROWS_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def map_texts(rows: DataFrame, function: Callable, schema) -> DataFrame:
    """``rows.mapInArrow(function, schema)`` in batches that stay small when texts are long.

    Sets the session's batch size to 1,000 rows, unless it was set before. A worker hands memory
    back after each task, as it is kept for the next one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        pa.default_memory_pool().release_unused()

    conf = rows.sparkSession.conf
    if conf.get(BATCH_ROWS_KEY, None) is None:
        conf.set(BATCH_ROWS_KEY, str(BATCH_ROWS))
    return rows.mapInArrow(run, schema)


def utf8_rows(column: pa.Array) -> Iterator[np.ndarray]:
    """The bytes of every row, as views into the column; NULL has none."""
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, ends, data = column.buffers()
    kind = np.dtype(np.int64 if wide else np.int32)
    if not len(column):
        return
    ends = np.frombuffer(ends, kind, len(column) + 1, column.offset * kind.itemsize)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    valid = column.is_valid().to_numpy(zero_copy_only=False)
    for row, known in enumerate(valid):
        yield data[ends[row] : ends[row + 1]] if known else data[:0]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64 bits; different values stay different."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, size: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for every i below ``size`` at least."""
    if len(_POWERS.get(base, ())) < size:
        factors = np.full(max(BLOCK_BYTES * 2, 1 << int(size).bit_length()), base, np.uint64)
        factors[0] = 1
        _POWERS[base] = np.multiply.accumulate(factors)
    return _POWERS[base]


class RollingHash:
    """Hashes of any stretches of some bytes, each from two places of one running sum."""

    def __init__(self, data: np.ndarray, fold_case: bool = False):
        values = (_FOLDED_VALUES if fold_case else _BYTE_VALUES)[data]
        values *= _powers(_BASE, len(data))[: len(data)]
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values, out=self._sums[1:])
        self._scale = _powers(_BASE_INVERSE, len(data) + 1)

    def at(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        return (self._sums[starts + sizes] - self._sums[starts]) * self._scale[starts]

    def every(self, size: int) -> np.ndarray:
        """Hash of every stretch of ``size`` bytes."""
        found = self._sums[size:] - self._sums[:-size]
        found *= self._scale[: len(found)]
        return found


def words(data: np.ndarray, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every word; ``fold_case`` hashes A-Z like a-z."""
    found = [_block_words(data[start:end], start, fold_case) for start, end in _blocks(data)]
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    return found[0] if len(found) == 1 else tuple(np.concatenate(part) for part in zip(*found, strict=True))


def _blocks(data: np.ndarray) -> Iterator[tuple[int, int]]:
    start = 0
    while start < len(data):
        end = start + BLOCK_BYTES
        while end < len(data) and not _IS_SPACE[data[end]]:
            end += 1
        end = min(end, len(data))
        yield start, end
        start = end


def _block_words(data: np.ndarray, shift: int, fold_case: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    inside = np.zeros(len(data) + 2, np.int8)
    np.logical_not(_IS_SPACE[data], out=inside[1:-1].view(bool))
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    hashes = mix(RollingHash(data, fold_case).at(starts, ends - starts))
    return starts + shift, ends + shift, hashes


def windows(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words; of the whole sequence if it is shorter."""
    size = min(size, len(word_hashes))
    if not size:
        return word_hashes
    count = len(word_hashes) - size + 1
    total = np.full(count, size, np.uint64)
    for offset in range(size):
        total = total * np.uint64(_BASE) + word_hashes[offset : offset + count]
    return mix(total)


def shingles(data: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The text's distinct shingles of ``size`` case-folded words, in ascending hash order.

    A text with fewer words has its whole word sequence as its one shingle, and a text
    without words has none.
    """
    return np.unique(windows(words(data, fold_case=True)[2], size))


def shared_keys(rows: DataFrame, key: str) -> DataFrame:
    """Only the rows of ``rows`` whose ``key``, a number, occurs in another row too.

    Rows pass through in key order, so no key needs more memory than any other.
    """

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, held_is_shared = None, False
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(key).to_numpy()
            same = keys[1:] == keys[:-1]
            kept = np.concatenate([[False], same]) | np.concatenate([same, [False]])
            if held is not None:
                follows = held.column(key)[0].as_py() == keys[0]
                kept[0] |= follows
                if held_is_shared or follows:
                    yield held
            yield batch.slice(0, len(keys) - 1).filter(pa.array(kept[:-1]))
            held, held_is_shared = batch.slice(len(keys) - 1), bool(kept[-1])
        if held_is_shared:
            yield held

    return map_texts(rows.repartition(key).sortWithinPartitions(key), shared, rows.schema)


def character_grams(text: str, orders: tuple[int, ...], bits: int) -> Iterator[np.ndarray]:
    """Buckets (``bits`` bits) of all character n-grams of the lower-cased text, order by order.

    Long texts come in several blocks, which share no n-gram and miss none.
    """
    for at in range(0, max(1, len(text)), BLOCK_BYTES):
        block = text[at : at + BLOCK_BYTES + max(orders) - 1].lower().encode("utf-32-le", "surrogatepass")
        codes = np.frombuffer(block, np.uint32).astype(np.uint64) + np.uint64(1)
        total = codes
        for order in range(2, max(orders) + 1):
            if order > len(codes):
                break
            total = total[:-1] * np.uint64(_BASE) + codes[order - 1 :]
            if order in orders:
                yield (total[:BLOCK_BYTES] * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - bits)).astype(np.int64)


def keep_rows(docs: DataFrame, kept) -> DataFrame:
    """``docs`` with all its columns, less the rows for which ``kept(batch)`` is false."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(kept(batch), pa.bool_()))

    return map_texts(docs, keep, docs.schema)
