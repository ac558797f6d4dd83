"""Token ids of a corpus as flat binary files, in document order.

Every partition of the sorted corpus writes three files: the ids of all its documents one after
another as unsigned little-endian integers (16 bits if the vocabulary allows it, else 32), the
64-bit offsets at which documents begin in it, with the total at the end, and their 64-bit
document ids. A manifest table lists the files that count, so those of a lost or repeated task
attempt are never read. A partition's place in the whole corpus is the sum of the partitions
before it; readers map the files into memory.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm.files import create, fresh_name, one_task_each, open_ranged
from tillroll.llm.text import map_texts, read_table
from tillroll.session import new_run_dir

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
#: Words that one Python worker remembers between texts; reaching the bound only empties that memory.
MAX_WORDS = 500_000
#: Marks at the end of a word that are encoded apart from it.
MARKS = ".,;:!?#$%&*()[]{}\"'+-/=@\\^_`~"
LAST_LATIN = "\u024f"
#: Stands for a NULL document id in the files.
NULL_ID = -(2**63)
READ_DOCS = 20_000


class WordEncoder:
    """Ids of texts, put together from those of their words. The tokenizer never joins text across a space or line end."""

    def __init__(self, definition: bytes):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._ids: dict[str, bytes] = {}
        self.kind = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")

    def encode(self, text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        if len(self._ids) >= MAX_WORDS:
            self._ids.clear()
        self._learn(set(words).difference(self._ids))
        return b"".join(map(self._ids.__getitem__, words))

    def _learn(self, words: set[str]) -> None:
        # The tokenizer ignores case and never joins a letter or digit to a following mark, so
        # "Word," needs no encoding of its own. Its special tokens, which hold a "|", do heed case,
        # and letters beyond the Latin ones, like a dotted capital I, may turn into several characters.
        parts = {}
        for word in words:
            plain = word.rstrip(MARKS)
            if plain and plain[-1].isalnum() and "|" not in word and (plain.isascii() or max(plain) <= LAST_LATIN and "İ" not in plain):
                parts[word] = plain.lower(), word[len(plain) :]
            else:
                parts[word] = word, ""
        self._encode_together(sorted({part for pair in parts.values() for part in pair}.difference(self._ids)))
        for word, (plain, marks) in parts.items():
            self._ids[word] = self._ids[plain] + self._ids[marks]

    def _encode_together(self, words: list[str]) -> None:
        """Encode new words in one call, which costs a third less than one call each."""
        if not words:
            return
        found = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        ids, size = np.array(found.ids, self.kind).tobytes(), self.kind.itemsize
        token_starts = np.fromiter((start for start, _ in found.offsets), np.int64, len(found))
        word_ends = np.cumsum([len(word) + 1 for word in words])
        first = 0
        for word, last in zip(words, np.searchsorted(token_starts, word_ends).tolist(), strict=True):
            self._ids[word] = ids[first * size : last * size]
            first = last


@lru_cache(maxsize=2)
def word_encoder(definition: bytes) -> WordEncoder:
    return WordEncoder(definition)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Encode every text of ``docs``, append ``end_id`` to each, and write the files into ``folder``.

    Documents are ordered by ``doc_id``; NULL comes first, and rows with equal ids follow each
    other in the order of their text's hash. A NULL text counts as empty.
    """
    with open(tokenizer_file, "rb") as definition:
        tokenizer = docs.sparkSession.sparkContext.broadcast(definition.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer.value)
        end = np.array([end_id], encoder.kind).tobytes()
        partition = TaskContext.get().partitionId()
        name, sizes, doc_ids = fresh_name(partition), [np.zeros(1, np.int64)], []
        with create(folder, f"{name}.ids") as ids:
            for batch in batches:
                encoded = [encoder.encode(text.as_py() or "") + end for text in batch.column("text")]
                ids.write(b"".join(encoded))
                sizes.append(np.array([len(x) // encoder.kind.itemsize for x in encoded], np.int64))
                doc_ids.append(batch.column("doc_id").fill_null(NULL_ID).to_numpy())
        offsets = np.cumsum(np.concatenate(sizes))
        for suffix, values in (("offsets", offsets), ("docs", np.concatenate(doc_ids or [np.empty(0, np.int64)]))):
            with create(folder, f"{name}.{suffix}") as out:
                out.write(values.astype("<i8").tobytes())
        row = {"partition": partition, "name": name, "id_bytes": encoder.kind.itemsize, "n_docs": len(offsets) - 1, "n_tokens": int(offsets[-1])}
        yield pa.RecordBatch.from_pylist([row], pa.schema([(k, pa.string() if k == "name" else pa.int64()) for k in row]))

    ordered = (
        docs.selectExpr("cast(doc_id as long) doc_id", "text")
        .repartitionByRange("doc_id", F.xxhash64("text"))
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
    )
    schema = "partition long, name string, id_bytes long, n_docs long, n_tokens long"
    map_texts(ordered, write, schema).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document in the files.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the CRC-32 of its ids as
    little-endian 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (row for batch in batches for row in batch.to_pylist()):
            columns = []
            for suffix, kind in (("ids", f"<u{part['id_bytes']}"), ("offsets", "<i8"), ("docs", "<i8")):
                with open_ranged(f"{folder}/{part['name']}.{suffix}") as file:
                    columns.append(np.frombuffer(file.read_buffer(), kind))
            ids, offsets, docs = columns
            for at in range(0, len(docs), READ_DOCS):
                some, ends = docs[at : at + READ_DOCS], offsets[at : at + READ_DOCS + 1]
                sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(ends, ends[1:], strict=False)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(some, mask=some == NULL_ID), pa.array(ends[:-1] + part["base"]), pa.array(np.diff(ends)), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    manifest = spark.read.parquet(f"{folder}/manifest").where("n_docs > 0")
    # One row per file: the window runs over the list of files, not over documents.
    before = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    return one_task_each(placed).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def run_token_files(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token files of all documents and return what reading them back gives."""
    folder = new_run_dir(spark, "token-files")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    write_token_files(read_table(spark, source_dir, "documents"), folder, tokenizer)
    return read_token_files(spark, folder)
