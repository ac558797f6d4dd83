"""Toxicity classifier: held-out accuracy on made-up texts, and odd tables."""

import random
import zlib

from tillroll.llm import toxicity


def made_up(count):
    """Invented sentences; a few words stand for abuse and occur only in the toxic ones."""
    pick = random.Random(8)
    plain = [a + b for a in ("ter", "lon", "mi", "sand", "ve") for b in ("ra", "do", "lin", "e", "sto", "ker")]
    rows = []
    for doc_id in range(count):
        toxic = int(pick.random() < 0.2)
        words = pick.choices(plain, k=pick.randint(5, 300)) + pick.choices(["grumblax", "vorpish", "snarkel"], k=2 * toxic)
        pick.shuffle(words)
        rows.append((doc_id, " ".join(words), toxic))
    return rows


def test_learns_from_known_labels_only_and_finds_held_out_ones(spark):
    rows = made_up(600)
    kept = {k for k, _, _ in rows if zlib.crc32(str(k).encode()) % 4 == 2}
    docs = spark.createDataFrame([(k, text, "x") for k, text, _ in rows], "doc_id long, text string, score string")
    # Held-out labels are turned round: if they were learned from, the scores would suffer.
    labels = spark.createDataFrame([(k, 1 - toxic if k in kept else toxic) for k, _, toxic in rows], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    found = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert {k for k, r in found.items() if r.held_out} == kept
    right = [found[k].predicted == toxic for k, _, toxic in rows if k in kept]
    assert sum(right) >= 0.97 * len(right)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found.values())
    clean = toxicity.drop_toxic(docs, model)
    assert clean.columns == docs.columns and clean.count() == sum(not r.predicted for r in found.values())


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None), (1, ""), (None, "some text"), (2, "grumblax " * 60_000)], "doc_id long, text string")
    none = spark.createDataFrame([(1, None), (None, 1), (77, 1)], "doc_id long, toxic int")
    found = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, none)).collect()
    assert len(found) == 4 and all(r.predicted == 0 for r in found)
    assert toxicity.score_toxicity(docs.limit(0), toxicity.fit_toxicity(docs.limit(0), none)).count() == 0
