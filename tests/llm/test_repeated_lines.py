"""Removal of frequent lines against the same steps in SQL, and later batches against earlier ones."""

import duckdb
from pyspark.sql import functions as F

from tillroll.llm.repeated_lines import REPEATED_LINES_SQL, LineRuns, distinct_lines, drop_lines, drop_repeated_lines


def texts():
    """Made-up documents that share menus, notices and blank lines."""
    rows = [f"Home | News\n  text {k}\nÉtoile {k % 2}\n\n{'Rare notice' if k < 9 else 'x'}\n" for k in range(25)]
    rows += ["HOME | news \r\nlast", "home | News", "\x0bHome | News\t", None, "", "\n\n", "x", " x\nx", "word " * 40_000, "a\x00b"]
    return [(k + 5, text) for k, text in enumerate(rows)]


def expected(rows):
    con = duckdb.connect()
    con.execute("create table documents (doc_id bigint, text varchar)")
    con.executemany("insert into documents values (?, ?)", rows)
    return sorted(con.sql(REPEATED_LINES_SQL).fetchall())


def summary(kept):
    return sorted(tuple(row) for row in kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256)).collect())


def test_same_as_sql(spark, scratch):
    rows = texts()
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, line string").repartition(3)
    wanted = expected(rows)
    assert sum(row[2] for row in wanted) > 40
    kept = drop_repeated_lines(docs, f"{scratch}/runs")
    assert kept.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    assert summary(kept) == wanted
    frequent = LineRuns(spark, f"{scratch}/runs").frequent_lines()
    assert frequent.count() == 4
    assert summary(drop_lines(docs, frequent, sent_lines=2)) == wanted
    assert drop_repeated_lines(docs.limit(0), f"{scratch}/none").count() == 0


def test_later_batches_count_with_earlier_ones(spark, scratch):
    runs = LineRuns(spark, scratch, frequent=5)
    for batch in range(7):
        docs = spark.createDataFrame([(batch, f"shared\nown {batch}\nshared"), (None, f"own {batch % 2}")], "doc_id long, text string")
        for _ in range(2):  # as after a restart: the second time changes nothing
            runs.add(f"day {batch}", distinct_lines(docs.withColumn("text", F.encode("text", "utf-8")), "doc_id"))
        assert runs.frequent_lines().count() == (0 if batch < 4 else 1 if batch < 6 else 2)
    assert [len(level) for level in runs.manifest.read()["levels"]] == [1, 2]


def test_repeated_and_missing_ids(spark, scratch):
    docs = spark.createDataFrame([(1, "a\nb")] * 6 + [(None, "a")] * 4, "doc_id long, text string")
    kept = drop_repeated_lines(docs, scratch).collect()
    assert sorted((row.text, row.n_dropped) for row in kept) == [("", 1)] * 4 + [("b", 1)] * 6


def test_documents_same_as_sql(spark, scratch, data_root):
    path = f"{data_root}/sf0.001/documents.parquet"
    con = duckdb.connect()
    con.execute(f"create view documents as from '{path}'")
    wanted = sorted(con.sql(REPEATED_LINES_SQL).fetchall())
    assert summary(drop_repeated_lines(spark.read.parquet(path), scratch)) == wanted
