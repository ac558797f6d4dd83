"""Removal of repeated passages against checking every 100-byte string in order."""

import random

import numpy as np

from tillroll.llm.repeated_passages import SuffixIndex, remove_repeats


def plain(rows):
    seen, found = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            part = data[at : at + 100]
            if part in seen:
                gone[at : at + 100] = True
            seen.add(part)
        runs = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        found[doc_id] = len(data), int(gone.sum()), runs, np.frombuffer(data, np.uint8)[~gone].tobytes()
    return found


def texts():
    """Made-up texts that share passages of many lengths, repeat themselves, or are periodic."""
    pick = random.Random(4)
    letters = "abcdefgh é\n"
    passages = ["".join(pick.choices(letters, k=k)) for k in (60, 99, 100, 101, 130, 400, 1500)]
    rows = ["".join(pick.choice(passages) if pick.random() < 0.5 else "".join(pick.choices(letters, k=pick.randint(1, 200))) for _ in range(9)) for _ in range(60)]
    rows += [rows[3], rows[3], "", None, "x" * 99, "x" * 100, "x" * 700, "ab" * 400, "ab" * 300 + "c", "y" * 30]
    pick.shuffle(rows)
    return [(5 * k, text) for k, text in enumerate(rows)]


def test_same_as_checking_every_string(spark):
    rows = texts()
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, entry string").repartition(5)
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(docs).collect()}
    assert found == plain(rows)


def test_passages_repeated_back_to_back_in_one_document(spark):
    """Made-up texts in which a letter, word or line is repeated in a row and occurs nowhere else."""
    pick = random.Random(8)
    units = ["".join(pick.choices("abcdefghijklmnop ", k=k)) for k in (1, 2, 5, 9, 31, 32, 33, 67, 68, 69, 70, 99, 100, 101, 250)]
    around = ["".join(pick.choices("qrstuvwxyz", k=150)) for _ in range(2 * len(units))]
    rows = [(k, around[2 * k] + unit * (2 + 130 // len(unit)) + around[2 * k + 1]) for k, unit in enumerate(units)]
    rows += [(100, "X" * 700), (101, "Y" * 101), (102, "Z" * 100), (103, "Orre " * 60_000)]
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == plain(rows)
    assert found[100][1] == 699


def test_repeated_and_missing_ids(spark):
    text = "".join(random.Random(1).choices("abcdef", k=300))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (None, None)], "doc_id long, text string")
    found = sorted(((r.doc_id, r.n_bytes, r.n_removed) for r in remove_repeats(docs).collect()), key=str)
    assert found == sorted([(1, 300, 0), (1, 300, 0), (None, 300, 300), (None, 0, 0)], key=str)
    assert remove_repeats(docs.limit(0)).count() == 0


def test_index_family_stays_small():
    index, seen, pick = SuffixIndex(), set(), np.random.default_rng(2)
    for _ in range(200):
        batch = pick.integers(0, 3000, 40).astype(np.uint64)
        expected = []
        for value in batch.tolist():
            expected.append(value in seen)
            seen.add(value)
        assert index.add(batch).tolist() == expected
    assert len(index.levels) <= 12 and sum(map(len, index.levels)) == len(seen)
