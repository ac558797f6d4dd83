"""Quality rules: text statistics, and how much a text is like trusted ones.

Two multinomial distributions of hashed character n-grams are counted: one over trusted texts
(those labelled good), one over the whole raw corpus. A text's score is the mean log ratio of the
two over its n-grams, so its length plays no part. Texts at or above a fixed threshold are kept,
each decided by its own score alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.text import character_grams, map_texts, read_table, utf8_rows, windows, words

ORDERS = (3,)
BUCKET_BITS = 16
#: Trusted texts are at most this many labelled ones, picked by hash; the raw corpus is counted whole.
MAX_TRUSTED_TEXTS = 20_000
SMOOTHING = 1.0
#: Mean log ratio per n-gram below which a text is unlike trusted ones.
MIN_SCORE = -0.5
MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30

_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[list(b"#*$%&|<>")] = 1
_NEWLINE = ord("\n")


def fit_ratios(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Log ratio of trusted to raw frequency for every bucket of n-grams.

    Trusted are texts whose row in ``labels`` (doc_id, quality) says 1. Without any, all ratios
    are 0, so that every text scores 0.
    """
    trusted = labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
    # At most 20,000 ids, so the broadcast is small whatever the tables hold.
    trusted = F.broadcast(trusted.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TRUSTED_TEXTS).withColumn("trusted", F.lit(True)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << BUCKET_BITS), np.int64)
        for batch in batches:
            for good, text in zip(batch.column("trusted").to_pylist(), batch.column("text"), strict=True):
                for grams in character_grams(text.as_py() or "", ORDERS, BUCKET_BITS):
                    found = np.bincount(grams, minlength=1 << BUCKET_BITS) if len(grams) > 1 << 14 else None
                    for row in (0, 1) if good else (0,):
                        if found is None:
                            np.add.at(counts[row], grams, 1)
                        else:
                            counts[row] += found
        seen = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[0, seen]), pa.array(counts[1, seen])], ["bucket", "raw", "trusted"])

    marked = docs.select("doc_id", "text").join(trusted, "doc_id", "left").select("trusted", "text")
    sums = map_texts(marked, count, "bucket long, raw long, trusted long").groupBy("bucket").agg(F.sum("raw"), F.sum("trusted")).collect()
    counts = np.full((2, 1 << BUCKET_BITS), SMOOTHING)
    for bucket, *found in sums:
        counts[:, bucket] += found
    if counts[1].max() == SMOOTHING:
        return np.zeros(1 << BUCKET_BITS)
    raw, good = counts / counts.sum(axis=1, keepdims=True)
    return np.log(good / raw)


def trust_score(text: str, ratios: np.ndarray) -> float:
    """Mean log ratio of the text's n-grams; 0 for a text too short to have one."""
    found = [(ratios[grams].sum(), len(grams)) for grams in character_grams(text, ORDERS, BUCKET_BITS)]
    total, size = map(sum, zip(*found, strict=True)) if found else (0.0, 0)
    return float(total / size) if size else 0.0


def statistics(data: np.ndarray) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines, and words in repeated windows of a text."""
    starts, ends, hashes = words(data)
    if not len(starts):
        return 0, 0, int(_SYMBOL[data].sum()), 0, 0
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return (
        len(starts),
        int((points[ends] - points[starts]).sum()),
        int(_SYMBOL[data].sum()),
        _repeated_lines(data, starts),
        _repeated_words(hashes),
    )


def _repeated_lines(data: np.ndarray, starts: np.ndarray) -> int:
    breaks = np.flatnonzero(data == _NEWLINE)
    if not len(breaks):
        return 0
    lines = np.unique(np.searchsorted(breaks, starts))
    edges = np.concatenate([[-1], breaks, [len(data)]])
    whole = data.tobytes()
    return len(lines) - len({whole[edges[i] + 1 : edges[i + 1]] for i in lines.tolist()})


def _repeated_words(hashes: np.ndarray) -> int:
    if len(hashes) <= REPEAT_WINDOW:
        return 0
    _, which, counts = np.unique(windows(hashes, REPEAT_WINDOW), return_inverse=True, return_counts=True)
    at = np.flatnonzero(counts[which] > 1)
    change = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + REPEAT_WINDOW, -1)
    return int((np.cumsum(change) > 0).sum())


def judge_quality(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """Statistics and verdict of every row of ``docs``.

    ``base_failed`` marks texts of fewer than 20 words, or of which more than 30 % stand in repeated
    eight-word windows; ``kept`` is true if the text passes that and scores at least the threshold.
    NULL counts as an empty text, which fails.
    """
    schema = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, score double"
    names = [field.split()[0] for field in schema.split(", ")]
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(ratios)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            found = np.array([statistics(data) for data in utf8_rows(texts)], np.int64).reshape(-1, 5)
            scores = pa.array([trust_score(text.as_py() or "", shared.value) for text in texts], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, found.T.copy()), scores], names)

    judged = map_texts(docs.selectExpr("cast(doc_id as long) doc_id", "text"), judge, schema)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("score") >= MIN_SCORE))


def run_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    docs = read_table(spark, source_dir, "documents")
    return judge_quality(docs, fit_ratios(docs, read_table(spark, source_dir, "labels")))
