"""Personal data: patterns against plain regular expressions, and the trained classifier.

All addresses, numbers and keys here are made up.
"""

import random
import re

from tillroll.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = [d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_patterns_equal_plain_regular_expressions():
    pick = random.Random(3)
    parts = ["a", "b@", "@", "c.d", "-", ".", "1", "23", "255", "256", " ", "+", "(", ")", "4539 1488 0343 6467", "1.2.3.4", "é", "x@y.z", "0"]
    for _ in range(20_000):
        text = "".join(pick.choices(parts, k=pick.randint(1, 25)))
        wanted = [(k, *m.span()) for k, pattern in PATTERNS.items() for m in re.finditer(pattern, text) if valid(k, m[0])]
        assert personal_data.base_spans(text) == wanted


def test_long_runs_take_linear_time():
    for text in ("a" * 400_000, "1" * 300_000, "1." * 200_000, "@" * 200_000, "+1 " * 100_000, "a@" * 100_000):
        assert len(personal_data.candidate_spans(text, personal_data.base_spans(text))) <= 200_000


def test_finds_keys_masks_them_and_leaves_other_text_alone(spark):
    pick = random.Random(9)
    rows = []
    for k in range(300):
        key = "".join(pick.choices("0123456789abcdef", k=40))
        words = pick.choices(["the", "year", "was", "good", "in", "town"], k=20)
        private = [f'token = "{key}"', f"key{k}@mail.example.com", f"call +1 (555) 555-{k:04d}", "1999 and 2004", ""][k % 5]
        rows.append((k, " ".join([*words, private, *words]), 0, "x"))
    rows += [(900, None, None, "x"), (901, "", 0, None), (None, "a@b.example", 11, "x"), (None, "a@b.example", 11, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int, spans string")
    classifier = personal_data.fit_classifier(docs)
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs, classifier).collect()}
    kinds = {k: {span.split(":")[0] for span in r.spans.split(",") if span} for k, r in found.items()}
    assert [kinds[k] for k in (0, 1, 2, 3, 4, 900, 901, None)] == [{"secret"}, {"email"}, {"phone"}, set(), set(), set(), set(), {"email"}]
    assert all(kinds[k] == kinds[k % 5] for k in range(300))
    masked = personal_data.mask_personal_data(docs, classifier)
    assert masked.schema == docs.schema and masked.count() == len(rows)
    texts = {r.doc_id: r for r in masked.collect()}
    assert '"[secret]"' in texts[0].text and texts[0].n_chars == len(texts[0].text)
    assert texts[3].text == rows[3][1] and texts[900].text is None and texts[None].text == "[email]"
    assert personal_data.fit_classifier(docs.limit(0)).spans("call 555 555 5555 55")[1] == []
