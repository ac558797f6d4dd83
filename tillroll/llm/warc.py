"""WARC archives: writing compressed records and reading them in parallel byte ranges.

Each record is a gzip member of its own. To read an archive, tasks take byte ranges of the files.
A task looks for the gzip magic number from the start of its range, takes a place as the start of
a record only if a WARC header can be decoded there, and owns every record that starts inside the
range, also if it ends beyond. So each record is read once, however the files are cut.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow import NativeFile
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.files import create, fresh_name, one_task_each, open_ranged
from tillroll.llm.text import map_texts, read_table
from tillroll.session import new_run_dir

#: Smaller payloads are always stored in full.
MIN_REVISIT_BYTES = 100
RANGE_BYTES = 32 << 20
BLOCK_BYTES = 1 << 18
HEADER_BYTES = 1 << 12
OUTPUT_BYTES = 8 << 20

_MAGIC = b"\x1f\x8b\x08"
_GZIP = 31
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _member(fields: dict[str, str | None], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    packer = zlib.compressobj(4, wbits=_GZIP)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) into archives in ``folder``.

    Of rows with equal payloads of at least 100 bytes, the one with the smallest ``page_id`` (NULL
    comes last, one of several equal rows) is a response record and the others are revisit records
    that name it and carry no payload. A NULL html is an empty payload; without a URL the record
    has no target. A manifest table lists the archives that count.
    """
    rows = pages.selectExpr(
        "cast(page_id as long) page_id", "url", "encode(coalesce(html, ''), 'UTF-8') payload", "monotonically_increasing_id() row_id"
    ).withColumn("digest", F.sha2("payload", 256))
    place = F.struct(F.col("page_id").isNull().alias("unnamed"), "page_id", "row_id")
    firsts = (
        rows.where(F.octet_length("payload") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min(place).alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select("digest", "first")
    )
    marked = rows.join(firsts, "digest", "left").select(
        "page_id", "url", "payload", "digest", (F.col("first.row_id") != F.col("row_id")).alias("revisit"), F.col("first.page_id").alias("first_id")
    )
    written_at = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"{fresh_name(TaskContext.get().partitionId())}.warc.gz"
        with create(folder, name) as out:
            for row in (row for batch in batches for row in batch.to_pylist()):
                revisit = bool(row["revisit"])
                fields = {
                    "WARC-Type": "revisit" if revisit else "response",
                    "WARC-Record-ID": _urn(row["page_id"]),
                    "WARC-Date": written_at,
                    "WARC-Target-URI": None if row["url"] is None else quote(row["url"], safe="%/:?#[]@!$&'()*+,;=~"),
                    "WARC-Payload-Digest": f"sha256:{row['digest']}",
                    "WARC-Payload-Length": str(len(row["payload"])),
                    "WARC-Refers-To": _urn(row["first_id"]) if revisit else None,
                    "WARC-Profile": _PROFILE if revisit else None,
                    "Content-Type": "application/http; msgtype=response",
                }
                out.write(_member(fields, _HTTP if revisit else _HTTP + row["payload"]))
            size = out.tell()
        yield pa.RecordBatch.from_pydict({"name": [name], "size": [size]})

    map_texts(marked, write, "name string, size long").write.parquet(f"{folder}/manifest")


def _starts_record(head: bytes) -> bool:
    try:
        return zlib.decompressobj(_GZIP).decompress(head, 16).startswith(b"WARC/1.")
    except zlib.error:
        return False


def _next_record(file: NativeFile, at: int, end: int) -> int | None:
    """The first place from ``at`` and before ``end`` where a record starts."""
    while at < end:
        data = file.read_at(BLOCK_BYTES + HEADER_BYTES, at)
        found = data.find(_MAGIC)
        while 0 <= found < BLOCK_BYTES:
            if at + found >= end:
                return None
            if _starts_record(data[found : found + HEADER_BYTES]):
                return at + found
            found = data.find(_MAGIC, found + 1)
        at += BLOCK_BYTES
    return None


def _read_member(file: NativeFile, at: int) -> tuple[bytes, int]:
    """Content of the gzip member at ``at``, and where it ends."""
    unpacker, parts = zlib.decompressobj(_GZIP), []
    while not unpacker.eof:
        data = file.read_at(BLOCK_BYTES, at)
        if not data:
            raise EOFError("the archive ends inside a record")
        parts.append(unpacker.decompress(data))
        at += len(data) - len(unpacker.unused_data)
    return b"".join(parts), at


def records_in_range(file: NativeFile, start: int, end: int) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of every record that starts in the range."""
    at = _next_record(file, start, end)
    while at is not None:
        content, at = _read_member(file, at)
        head, _, rest = content.partition(b"\r\n\r\n")
        pairs = (line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:])
        fields = {name.strip().lower(): value.strip() for name, _, value in pairs}
        yield fields, rest[: int(fields["content-length"])]
        at = _next_record(file, at, end)


def _page_id(urn: str | None) -> int | None:
    number = (urn or "").strip("<>").rpartition(":")[2]
    return int(number) if number else None


def read_archives(spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Every record of the archives in ``folder``: page_id, url, payload and what its header says.

    ``payload`` is NULL for revisits; ``payload_bytes`` and ``payload_digest`` (SHA-256) always
    describe the full payload, and are computed from it where it is stored.
    """
    fields = ["page_id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    kinds = [pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    schema = pa.schema(list(zip(fields, kinds, strict=True)))

    def row(head: dict[str, str], block: bytes) -> tuple:
        kept = head["warc-type"] != "revisit"
        payload = block.partition(b"\r\n\r\n")[2] if kept else None
        size = len(payload) if kept else int(head["warc-payload-length"])
        digest = hashlib.sha256(payload).hexdigest() if kept else head["warc-payload-digest"].partition(":")[2]
        ids = _page_id(head["warc-record-id"]), _page_id(head.get("warc-refers-to"))
        return ids[0], head.get("warc-target-uri"), payload, size, digest, head["warc-type"], ids[1]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [[]] * len(fields)
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)], schema=schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for part in (part for some in batches for part in some.to_pylist()):
            with open_ranged(f"{folder}/{part['name']}") as file:
                for head, block in records_in_range(file, part["start"], min(part["start"] + range_bytes, part["size"])):
                    rows.append(row(head, block))
                    held += len(block)
                    if held > OUTPUT_BYTES:
                        yield batch(rows)
                        rows, held = [], 0
        yield batch(rows)

    ranges = (
        spark.read.parquet(f"{folder}/manifest")
        .where("size > 0")
        .select("name", "size", F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(range_bytes))).alias("start"))
    )
    return one_task_each(ranges).mapInArrow(
        read, "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"
    )


def run_warc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and return what each record says of its page."""
    folder = new_run_dir(spark, "warc")
    write_archives(read_table(spark, source_dir, "pages"), folder)
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
