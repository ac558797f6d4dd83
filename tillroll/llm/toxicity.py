"""Toxicity of texts: a linear classifier over character n-grams scaled by naive Bayes ratios.

A text is the set of its hashed character n-grams. From labelled texts comes, for every n-gram,
the log ratio of how often toxic and other texts hold it. The n-grams whose ratio is surest become
features with that ratio as their value, and a logistic regression learns how much each counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.text import character_grams, keep_rows, map_texts, read_table
from tillroll.session import shared_root

ORDERS = (4, 5, 6)
BUCKET_BITS = 18
FEATURES = 512
#: The classifier learns from at most this many labelled texts of each class, picked by hash.
MAX_TRAINING_TEXTS = {1: 4_000, 0: 8_000}
MIN_TEXTS = 3
SMOOTHING = 0.5
RIDGE = 1.0
THRESHOLD = 0.3
ROUNDS = 25


@dataclass(frozen=True)
class ToxicityModel:
    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def scorer(self):
        """A function from a text to its probability of being toxic."""
        table = _feature_table(self.buckets)

        def score(text: str) -> float:
            total = self.bias + self.weights[_features(text, table)].sum()
            return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))

        return score


def held_out() -> F.Column:
    """Documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def _feature_table(buckets: np.ndarray) -> np.ndarray:
    table = np.full(1 << BUCKET_BITS, -1, np.int16)
    table[buckets] = np.arange(len(buckets))
    return table


def _features(text: str, table: np.ndarray) -> np.ndarray:
    found = [hits[hits >= 0] for hits in (table[grams] for grams in character_grams(text, ORDERS, BUCKET_BITS))]
    return np.unique(np.concatenate(found)) if found else np.empty(0, np.int16)


def _training_texts(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, dict[int, float]]:
    """A bounded set of labelled texts, and how many labelled ones each text of a class stands for."""
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    chosen = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n) for k, n in MAX_TRAINING_TEXTS.items()]
    # At most 12,000 pairs of numbers, so the broadcast is small whatever the tables hold.
    sample = F.broadcast(chosen[0].unionByName(chosen[1]))
    texts = docs.select("doc_id", "text").join(sample, "doc_id").select("toxic", "text").checkpoint()
    return texts, {k: max(1.0, n / MAX_TRAINING_TEXTS[k]) for k, n in counts.items()}


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the rows of ``labels`` (doc_id, toxic 0 or 1) that are not held out.

    Labels that are NULL or without a text are ignored. Without texts of both classes nothing
    can be learned, and every text scores the share of toxic ones (0 without labels).
    """
    shared_root(docs.sparkSession)
    texts, weights = _training_texts(docs, labels)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << BUCKET_BITS), np.int64)
        for batch in batches:
            for toxic, text in zip(batch.column("toxic").to_pylist(), batch.column("text"), strict=True):
                grams = [np.unique(x) for x in character_grams(text.as_py() or "", ORDERS, BUCKET_BITS)]
                if grams:
                    counts[toxic, np.unique(np.concatenate(grams))] += 1
        seen = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[1, seen]), pa.array(counts[0, seen])], ["bucket", "toxic", "other"])

    sizes = {row["toxic"]: row["count"] for row in texts.groupBy("toxic").count().collect()}
    weighted = {k: sizes.get(k, 0) * weights.get(k, 1.0) for k in (0, 1)}
    if not sizes.get(0) or not sizes.get(1):
        share = weighted[1] / max(1.0, weighted[0] + weighted[1])
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), float(np.log((share + 1e-9) / (1 - share + 1e-9))))
    toxic, other = F.col("toxic") + SMOOTHING, F.col("other") + SMOOTHING
    ratio = F.log(toxic / (sizes[1] + 2 * SMOOTHING)) - F.log(other / (sizes[0] + 2 * SMOOTHING))
    best = (
        map_texts(texts, count, "bucket long, toxic long, other long")
        .groupBy("bucket")
        .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        .where(F.col("toxic") + F.col("other") >= MIN_TEXTS)
        .select("bucket", ratio.alias("ratio"), (F.abs(ratio) / F.sqrt(1 / toxic + 1 / other)).alias("sureness"))
        .orderBy(F.desc("sureness"), "bucket")
        .limit(FEATURES)
        .collect()
    )
    buckets, ratios = np.array([r.bucket for r in best], np.int64), np.array([r.ratio for r in best])

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _feature_table(buckets)
        for batch in batches:
            found = [_features(text.as_py() or "", table).astype("<i2").tobytes() for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.binary())], ["toxic", "features"])

    rows = map_texts(texts.select(F.col("toxic").cast("int").alias("toxic"), "text"), select, "toxic int, features binary").collect()
    values = np.zeros((len(rows), len(buckets)))
    for value, row in zip(values, rows, strict=True):
        present = np.frombuffer(row.features, "<i2")
        value[present] = ratios[present]
    marks = np.array([row.toxic for row in rows], float)
    learned = _logistic(values, marks, np.where(marks == 1, weights[1], weights[0]))
    return ToxicityModel(buckets, learned[:-1] * ratios, float(learned[-1]))


def _logistic(values: np.ndarray, marks: np.ndarray, importance: np.ndarray) -> np.ndarray:
    """Ridge logistic regression by Newton steps; the last coefficient is the bias."""
    values = np.column_stack([values, np.ones(len(values))])
    penalty = np.full(values.shape[1], RIDGE * importance.mean())
    penalty[-1] = 1e-6
    found = np.zeros(values.shape[1])
    found[-1] = np.log((marks @ importance) / ((1 - marks) @ importance))
    for _ in range(ROUNDS):
        chance = 1 / (1 + np.exp(-np.clip(values @ found, -30, 30)))
        slope = values.T @ (importance * (marks - chance)) - penalty * found
        curve = (values * (importance * np.maximum(chance * (1 - chance), 1e-6))[:, None]).T @ values + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        found += step * min(1.0, 4 / max(1e-12, np.abs(step).max()))
        if np.abs(step).max() < 1e-6:
            break
    return found


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every row; NULL counts as an empty text."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = model.scorer()
        for batch in batches:
            scores = pa.array([scorer(text.as_py() or "") for text in batch.column("text")], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], ["doc_id", "score"])

    scored = map_texts(docs.selectExpr("cast(doc_id as long) doc_id", "text"), score, "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` without the rows whose text scores at or above the threshold."""

    def kept(batch: pa.RecordBatch) -> list[bool]:
        scorer = model.scorer()
        return [scorer(text.as_py() or "") < THRESHOLD for text in batch.column("text")]

    return keep_rows(docs, kept)


def run_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels that are not held out."""
    docs = read_table(spark, source_dir, "documents")
    return score_toxicity(docs, fit_toxicity(docs, read_table(spark, source_dir, "labels")))
