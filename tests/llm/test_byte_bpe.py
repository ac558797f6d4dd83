"""Byte-level BPE against the tokenizer library that defines it."""

import base64
import hashlib
import os
import random

import pytest
import tiktoken

from tillroll.llm import byte_bpe

ODD_TEXTS = [
    "", "   ", " \n  a  b \t\n c", "a\x1cb \x1d c\x85d \xa0 e f 　 g", "a" * 99 + "===-----", "x'll've'S don't",
    "\U0001f468‍\U0001f469 12 3456 ½", "<|endoftext|>", " " * 50 + "x", "x" + " " * 50,
]


@pytest.fixture(scope="module")
def rank_lines(tokenizer_dir):
    with open(os.path.join(tokenizer_dir, byte_bpe.RANK_FILE), "rb") as lines:
        return lines.read()


@pytest.fixture(scope="module")
def library(rank_lines):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_lines.splitlines())}
    return tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def random_texts(count):
    parts = ["a", "e", "t", "th", "in", "er", " ", "  ", "\n", "=", "-", "1", "é", "日", "本", "'s", "ing", "\t", "A", "_"]
    chosen = random.Random(5)
    return ["".join(chosen.choices(parts, k=chosen.randint(1, 40))) for _ in range(3000)][:count]


def test_encodes_like_the_library_and_decodes_back(rank_lines, library):
    bpe = byte_bpe.ByteBpe(rank_lines)
    for text in ODD_TEXTS + random_texts(3000):
        ids = bpe.encode(text).tolist()
        assert ids == library.encode_ordinary(text)
        assert "".join(bpe.decode([i] for i in ids)) == text


def test_small_memory_and_early_emission_change_nothing(rank_lines, library):
    bpe = byte_bpe.ByteBpe(rank_lines)
    bpe._transducer = byte_bpe.Transducer(bpe._transducer._ranks, memory_bits=6, lookahead=40)
    for text in [*random_texts(300), "abcabc" * 500, "thereinafter" * 200, "=" * 1001]:
        assert bpe.encode(text).tolist() == library.encode_ordinary(text)


def test_every_row_is_encoded(spark, tokenizer_dir, library):
    rows = [(1, "Two words", "x"), (1, "Two words", "y"), (2, None, "x"), (None, "", None), (3, "long " * 50_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    found = byte_bpe.encode_texts(docs, os.path.join(tokenizer_dir, byte_bpe.RANK_FILE)).collect()
    texts = {(i, len(library.encode_ordinary(t or "")), hashlib.sha256((t or "").encode()).hexdigest()) for i, t, _ in rows}
    assert len(found) == 5 and {(r.doc_id, r.n_tokens, r.decoded_sha256) for r in found} == texts
    assert byte_bpe.encode_texts(docs.limit(0), os.path.join(tokenizer_dir, byte_bpe.RANK_FILE)).count() == 0
