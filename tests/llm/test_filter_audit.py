"""The filter audit against the same counts in SQL, which plays every order through for each document."""

import random

import duckdb

from tillroll.llm.filter_audit import FILTER_AUDIT_SQL, TextTrie, audit_filters, failed_filters


def texts():
    """Made-up documents that fail none, one or several of the filters."""
    pick = random.Random(3)
    rows = []
    for _ in range(60):
        words = [f"w{k}" for k in pick.sample(range(500), pick.choice([20, 80]))]
        words = words[:30] * 3 if pick.random() < 0.2 else words
        text = " ".join(words).upper() if pick.random() < 0.2 else " ".join(words)
        rows += [text + pick.choice(["", "", " #"])] * pick.choice([1, 1, 4])
    rows += ["", "", None, "É " * 60, "x" * 300_000, "x" * 300_000 + "y", "x" * 299_999]
    pick.shuffle(rows)
    return [(k * 7 % 1000, pick.choice(["news", "web", None]), text) for k, text in enumerate(rows)]


def expected(documents, labels):
    con = duckdb.connect()
    con.execute("create table documents (doc_id bigint, source varchar, text varchar)")
    con.execute("create table labels (doc_id bigint, quality int, toxic int)")
    con.executemany("insert into documents values (?, ?, ?)", documents)
    con.executemany("insert into labels values (?, ?, ?)", labels)
    return sorted(con.sql(FILTER_AUDIT_SQL).fetchall())


def test_same_as_sql(spark):
    documents = texts()
    labels = [(row[0], k % 3 and k % 2, None if k % 5 == 0 else k % 4 == 0) for k, row in enumerate(documents) if k % 3]
    labels = [(doc_id, quality, None if toxic is None else int(toxic)) for doc_id, quality, toxic in labels]
    docs = spark.createDataFrame([(*row, True) for row in documents], "doc_id long, source string, text string, part boolean").repartition(4)
    found = audit_filters(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert sorted(tuple(row) for row in found.collect()) == expected(documents, labels)
    assert audit_filters(docs.limit(0), spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


def test_copies_without_ids_and_with_repeated_ids(spark):
    rows = [(5, "a"), (5, "a"), (6, "a"), (None, "a"), (None, "b"), (None, "b"), (5, "c")]
    docs = spark.createDataFrame([(k, None, text) for k, text in rows], "doc_id int, source string, text string")
    found = sorted(((row.doc_id or 0, row.failed >> 4) for row in failed_filters(docs).collect()))
    assert found == [(0, 0), (0, 0), (0, 1), (5, 0), (5, 0), (5, 0), (6, 1)]


def test_trie_holds_every_text_once():
    pick = random.Random(5)
    rows = [(bytes(pick.choices(b"ab", k=pick.randint(0, 7))), pick.choice([None, *range(50)])) for _ in range(400)]
    trie = TextTrie()
    for text, doc_id in rows:
        trie.insert(text, doc_id)
    wanted = {text: min((k for t, k in rows if t == text and k is not None), default=None) for text, _ in rows}
    found = list(trie.texts())
    assert len(found) == len(wanted) and dict(found) == wanted
