"""Token files against direct encoding with the tokenizers library."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from tillroll.llm import token_files


def test_files_read_back_as_written(spark, tokenizer_dir, scratch):
    path = os.path.join(tokenizer_dir, token_files.TOKENIZER_FILE)
    texts = ["Some Words", None, "", "a<|endoftext|>b \tc\x1cd  é\n\nÀ ́x", "don't 123 " * 3000, "日本 語\xa0x"]
    rows = [(9 - i, text, 0) for i, text in enumerate(texts)] + [(7, "again", 1), (7, "again", 1), (None, "no id", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start long").repartition(3)
    token_files.write_token_files(docs, f"{scratch}/files", path)
    found = sorted(token_files.read_token_files(spark, f"{scratch}/files").collect(), key=lambda r: r.start)

    tokenizer = Tokenizer.from_file(path)
    expected = {}
    for doc_id, text, _ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        expected.setdefault(doc_id, []).append((len(ids), zlib.crc32(ids.tobytes())))
    assert [r.doc_id for r in found] == [None, 4, 5, 6, 7, 7, 7, 8, 9]
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1]]
    for doc_id, wanted in expected.items():
        assert sorted((r.n_tokens, r.ids_crc32) for r in found if r.doc_id == doc_id) == sorted(wanted)


def test_words_are_encoded_as_within_their_text(tokenizer_dir):
    with open(os.path.join(tokenizer_dir, token_files.TOKENIZER_FILE), "rb") as definition:
        encoder = token_files.WordEncoder(definition.read())
    parts = ["The", "word", "A1", "é", "'s", "'", ",", ".", "!?", " ", "\n", "\t", "-", "7", "<|endoftext|>", "<|ENDOFTEXT|>", "İ", "Σ", "don't", "LL", "\u0301"]
    pick = random.Random(7)
    for _ in range(5000):
        text = "".join(pick.choices(parts, k=pick.randint(1, 12)))
        wanted = encoder._tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), encoder.kind).tolist() == wanted, text


def test_empty_table(spark, tokenizer_dir, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(docs, f"{scratch}/none", os.path.join(tokenizer_dir, token_files.TOKENIZER_FILE))
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0
