"""WARC archives: exact round trip, however the files are cut into ranges."""

import gzip
import hashlib
import os

import pytest

from tillroll.llm import warc

LONG = "<p>a page that several addresses serve</p>" * 4
ROWS = [
    (3, "http://b.example/ x\r\ny", LONG), (2, "http://a.example/", LONG), (7, None, LONG), (4, "http://a.example/", "short"),
    (5, "http://a.example/", "short"), (6, "http://a.example/", None), (8, "http://a.example/é", "\x1f\x8b\x08 é " * 30_000),
    (2, "http://a.example/", LONG), (None, "http://a.example/", LONG), (None, None, None),
]


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("warc") / "out")
    warc.write_archives(spark.createDataFrame(ROWS, "page_id long, url string, html string").coalesce(2), folder)
    return folder


@pytest.mark.parametrize("range_bytes", [100, 997, 1 << 25])
def test_every_record_is_read_once(spark, archives, range_bytes):
    found = warc.read_archives(spark, archives, range_bytes).collect()
    wanted = sorted((str(i), len((h or "").encode()), hashlib.sha256((h or "").encode()).hexdigest()) for i, _, h in ROWS)
    assert sorted((str(r.page_id), r.payload_bytes, r.payload_digest) for r in found) == wanted
    long = [(r.page_id, r.record_type, r.refers_to) for r in found if r.payload_bytes == len(LONG)]
    assert sorted(long, key=str) == sorted(
        [(2, "response", None), (2, "revisit", 2), (3, "revisit", 2), (7, "revisit", 2), (None, "revisit", 2)], key=str
    )
    assert all(r.record_type == "response" and r.refers_to is None for r in found if r.payload_bytes != len(LONG))


def test_archives_are_plain_gzip(archives):
    text = b"".join(gzip.open(os.path.join(archives, n)).read() for n in os.listdir(archives) if n.endswith(".warc.gz"))
    assert text.count(b"WARC/1.1\r\n") == len(ROWS)


def test_empty_table(spark, scratch):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/none")
    assert warc.read_archives(spark, f"{scratch}/none").count() == 0
