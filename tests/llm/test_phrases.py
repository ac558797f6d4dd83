"""Phrases against the same counts in SQL."""

import random

import duckdb
import pytest

from tillroll.llm import phrases
from tillroll.llm.phrases import PHRASES_SQL, collocations


def texts():
    """Made-up texts in which some words often follow each other."""
    pick = random.Random(9)
    vocabulary = [f"w{k}" for k in range(60)]
    fixed = ["New York City", "as well as", "a a a a a", "to be or not", "Ça va", "x"]
    rows = []
    for k in range(900):
        words = [pick.choice(fixed) if pick.random() < 0.3 else vocabulary[int(60 * pick.random() ** 3)] for _ in range(40)]
        rows.append("".join(word + pick.choice([" ", " ", "  ", "\t", ", ", ".", "\n"]) for word in words))
    rows += ["", None, " . ", "new york city " * 300, "short", "é" * 90_000]
    return [(k, pick.choice(["en", "fr", None]), text) for k, text in enumerate(rows)]


def expected(con):
    return sorted(con.sql(PHRASES_SQL).fetchall())


def found(frame):
    assert frame.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    return sorted(tuple(row) for row in frame.collect())


@pytest.mark.parametrize("numbered", [phrases.NUMBERED, 20])
def test_same_as_sql(spark, numbered):
    """Also if most units are too rare to get a number and are counted by hash."""
    rows = texts()
    con = duckdb.connect()
    con.execute("create table documents (doc_id bigint, lang varchar, text varchar)")
    con.executemany("insert into documents values (?, ?, ?)", rows)
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, lang string, text string, n int").repartition(3)
    wanted = expected(con)
    assert len(wanted) > 50
    assert found(collocations(docs, numbered=numbered)) == wanted
    assert collocations(docs.limit(0)).count() == 0


def test_tiles_filled_by_many_tasks(spark, monkeypatch, data_root):
    """Tiles are counted densely and added up in several steps."""
    monkeypatch.setattr(phrases, "TASKS_AT_ONCE", 2)
    monkeypatch.setattr(phrases, "CELLS_PER_PAIR", 1000)
    monkeypatch.setattr(phrases, "PAIRS_AT_ONCE", 5000)
    path = f"{data_root}/sf0.001/documents.parquet"
    con = duckdb.connect()
    con.execute(f"create view documents as from '{path}'")
    assert found(collocations(spark.read.parquet(path).repartition(7))) == expected(con)
