"""Text statistics against a plain version, and verdicts on made-up good and bad texts."""

import random
import re
from collections import Counter

import numpy as np

from tillroll.llm.quality import fit_ratios, judge_quality, statistics


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    counts = Counter(windows)
    covered = {k + j for k, window in enumerate(windows) if counts[window] > 1 for j in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_statistics_equal_the_plain_version():
    pick = random.Random(6)
    for _ in range(800):
        text = "".join(pick.choices(["a", "b ", " é", "日 ", "\n", "#|", "\t", "\x0b", "a b a b a b a b ", " ", "A\r\n", "\x1c"], k=pick.randint(0, 60)))
        assert statistics(np.frombuffer(text.encode(), np.uint8)) == plain(text)


def test_keeps_texts_like_the_trusted_ones(spark):
    pick = random.Random(2)
    good = [" ".join(pick.choices(["lorem", "ipsum", "dolor", "sit", "amet", "vita", "nova"], k=pick.randint(25, 400))) for _ in range(120)]
    bad = [" ".join(pick.choices(["$$$#1", "%%zz&&", "||||", "qq##", "<x>"], k=60)) for _ in range(40)]
    rows = list(enumerate(good + bad)) + [(500, None), (501, ""), (502, "too short"), (503, "lorem " * 90), (None, good[0])]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, n_words int")
    labels = spark.createDataFrame([(k, 1) for k in range(0, 100)] + [(130, 0), (None, 1), (7, None)], "doc_id long, quality int")
    found = judge_quality(docs, fit_ratios(docs, labels)).collect()
    assert {r.doc_id for r in found if r.kept} == {None, *range(120)}
    assert {r.doc_id for r in found if r.base_failed} == {500, 501, 502, 503}
    unlabelled = judge_quality(docs, fit_ratios(docs, labels.limit(0))).collect()
    assert all(r.kept == (not r.base_failed) for r in unlabelled)
    assert judge_quality(docs.limit(0), fit_ratios(docs.limit(0), labels)).count() == 0
