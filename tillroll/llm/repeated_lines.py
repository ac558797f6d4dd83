"""Removes lines that occur in many documents, such as menus, notices and license headers.

Lines are known by a 64-bit hash of their key: the line without white space at its ends and with
A-Z in lower case. A family of sorted runs in a shared folder holds in how many documents each line
was found. A new batch of documents is joined against the runs; lines that a run already shows to
be frequent need no more counting, and the others become a run of their own. As soon as a level has
a few runs, they are merged into one run of the next level. So a batch costs in proportion to its
own size, and a later batch is judged together with all earlier ones.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.text import map_texts, read_table
from tillroll.session import new_run_dir
from tillroll.sources.manifest import Manifest

#: Lines found in this many documents are removed.
FREQUENT = 10
#: This many runs of one level are merged into a run of the next.
RUNS_PER_LEVEL = 3
#: Up to this many frequent lines (8 bytes each) are sent to every executor; more are joined.
SENT_LINES = 4_000_000

#: Result of ``run_repeated_lines`` in DuckDB SQL.
REPEATED_LINES_SQL = r"""
with lines as (
    select doc_id, unnest(string_split(coalesce(text, ''), chr(10))) line, generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) place
    from documents
), keyed as (
    select *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') key
    from lines
), frequent as (
    select key from keyed where key != '' group by key having count(distinct doc_id) >= 10
)
select doc_id, count(*) n_lines, count(frequent.key) n_dropped,
       sha256(coalesce(string_agg(line, chr(10) order by place) filter (where frequent.key is null), '')) kept_sha256
from keyed left join frequent using (key)
group by doc_id
"""


def line_hashes(lines: list[bytes]) -> np.ndarray:
    """Hash of every line's key; 0 for blank lines."""
    keys = [line.strip().lower() for line in lines]
    return np.array([xxhash.xxh3_64_intdigest(key) or 1 if key else 0 for key in keys], np.uint64).view(np.int64)


def _texts(docs: DataFrame, *more) -> DataFrame:
    return docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"), *more)


def distinct_lines(docs: DataFrame, key: str) -> DataFrame:
    """``(key, line)`` for every different line of each document that is not blank."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(line_hashes(text.as_py().split(b"\n"))) for text in batch.column("text")]
            found = [lines[lines != 0] for lines in found]
            owners = np.repeat(np.arange(len(found)), [len(lines) for lines in found])
            lines = pa.array(np.concatenate([np.empty(0, np.int64), *found]))
            yield pa.RecordBatch.from_arrays([batch.column(key).take(pa.array(owners, pa.int64())), lines], [key, "line"])

    return map_texts(docs, split, f"{key} long, line long")


class LineRuns:
    """How many documents hold each line, over all batches added to ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, frequent: int = FREQUENT):
        self.spark, self.folder, self.frequent = spark, folder, frequent
        self.manifest = Manifest(spark, f"{folder}/versions")

    def _read(self, names: list[str]) -> DataFrame:
        return self.spark.read.schema("line long, docs long").parquet(*[f"{self.folder}/{name}" for name in names])

    def _write(self, rows: DataFrame) -> str:
        name = f"run-{uuid.uuid4().hex}"
        rows.sortWithinPartitions("line").write.parquet(f"{self.folder}/{name}")
        return name

    def add(self, batch: str, lines: DataFrame) -> None:
        """Count ``lines``, one row per document and different line (column ``line``).

        ``batch`` names these documents. A batch that was added before changes nothing, so a job
        that stopped can simply start again.
        """
        state = self.manifest.read() or {"batches": [], "levels": []}
        if batch in state["batches"]:
            return
        levels = [*state["levels"], []]
        counts = lines.groupBy("line").agg(F.count("*").alias("docs"))
        runs = [name for level in levels for name in level]
        if runs:
            known = self._read(runs).where(F.col("docs") >= self.frequent).select("line")
            counts = counts.join(known, "line", "left_anti")
        levels[0].append(self._write(counts))
        for level, above in zip(levels, levels[1:]):
            if len(level) >= RUNS_PER_LEVEL:
                above.append(self._write(self._read(level).groupBy("line").agg(F.sum("docs").alias("docs"))))
                level.clear()
        self.manifest.publish({"batches": [*state["batches"], batch], "levels": levels if levels[-1] else levels[:-1]})

    def frequent_lines(self) -> DataFrame:
        """``line``, once for every line found in at least ``frequent`` documents so far."""
        runs = [name for level in self.manifest.read().get("levels", []) for name in level]
        if not runs:
            return self.spark.createDataFrame([], "line long")
        return self._read(runs).groupBy("line").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= self.frequent).select("line")


def drop_lines(docs: DataFrame, frequent: DataFrame, sent_lines: int = SENT_LINES) -> DataFrame:
    """``(doc_id, text, n_lines, n_dropped)``: every row of ``docs`` without its frequent lines.

    The other lines stay as they are and in order, joined by line feeds. NULL is an empty text,
    which has one blank line; blank lines always stay. Other columns of ``docs`` are left out.
    ``frequent`` (column ``line``) is sent to the executors if it has at most ``sent_lines`` rows,
    and otherwise joined with the lines of every different text. Both ways give the same rows.
    """

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, totals, dropped = [], [], []
            for row, text in enumerate(batch.column("text")):
                text = text.as_py()
                lines = text.split(b"\n")
                found = sent.value if sent else np.sort(np.array(batch.column("frequent")[row].as_py() or [], np.int64))
                gone = _among(line_hashes(lines), found)
                texts.append(b"\n".join([line for line, drop in zip(lines, gone, strict=True) if not drop]) if gone.any() else text)
                totals.append(len(lines))
                dropped.append(int(gone.sum()))
            columns = [batch.column("doc_id"), pa.array(texts, pa.binary()), pa.array(totals, pa.int64()), pa.array(dropped, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_lines", "n_dropped"])

    rows = _texts(docs)
    few = frequent.limit(sent_lines + 1).toArrow().column("line").to_numpy()
    sent = None
    if len(few) <= sent_lines:
        sent = docs.sparkSession.sparkContext.broadcast(np.sort(few))
    else:
        rows = rows.withColumn("text_key", F.xxhash64("text"))
        held = distinct_lines(rows, "text_key").distinct().join(frequent, "line")
        held = held.groupBy("text_key").agg(F.collect_set("line").alias("frequent"))
        rows = rows.join(held, "text_key", "left")
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text binary, n_lines long, n_dropped long"
    return map_texts(rows, drop, schema).withColumn("text", F.col("text").cast("string"))


def _among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which of ``values`` occur in ``ordered``, an ascending array."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def drop_repeated_lines(docs: DataFrame, folder: str, batches: int = 4, frequent: int = FREQUENT) -> DataFrame:
    """``docs`` without the lines that at least ``frequent`` of them hold; see ``drop_lines``.

    The texts are read once for their lines, which then enter the runs in ``folder`` in
    ``batches`` steps. Every row counts as a document of its own, also if it repeats an id.
    """
    spark = docs.sparkSession
    numbered = _texts(docs, F.pmod(F.xxhash64("doc_id", "text"), F.lit(batches)).alias("batch"))
    distinct_lines(numbered, "batch").write.partitionBy("batch").parquet(f"{folder}/lines")
    runs = LineRuns(spark, folder, frequent)
    lines = spark.read.schema("line long, batch long").parquet(f"{folder}/lines")
    for batch in range(batches):
        runs.add(str(batch), lines.where(F.col("batch") == batch))
    return drop_lines(docs, runs.frequent_lines())


def run_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, how many lines it had and lost, and the SHA-256 of the text that is left."""
    kept = drop_repeated_lines(read_table(spark, source_dir, "documents"), new_run_dir(spark, "lines"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
