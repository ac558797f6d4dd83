"""Personal data in texts: fixed patterns, and a span classifier trained by weak supervision.

E-mail addresses, IP addresses, card and phone numbers in their usual form are found by patterns
and always count. Further strings that might be private (long numbers, keys, other addresses)
are candidates. Several labelers vote on every candidate and every pattern match: by form, by a
gazetteer of words that announce private data, by the characters around it and by its variety of
characters. Expectation-maximisation over the votes of the whole corpus estimates how reliable
each labeler is, and with that how likely each candidate is private. A logistic classifier over
the form of the span learns from these estimates and decides.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.text import map_texts, read_table

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "address", "number", "secret")
#: Words that announce private data in the text before it.
GAZETTEER = frozenset(
    "account api apikey auth bank call card cell contact credential credit email fax iban id ip key login mail mobile "
    "passport password passwd phone pin pwd secret ssn tel telephone token user username".split()
)
THRESHOLD = 0.5
EM_ROUNDS = 50
CONTEXT_CHARS = 24

_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# A match that fails from the start of a run of digits fails from inside it too.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_ADDRESS = re.compile(r"(?<!\S)[^\s@]{1,64}+ ?@ ?[^\s@]{2,255}")
_NUMBER = re.compile(r"(?<![0-9A-Za-z.])[0-9](?:[ ./()-]{0,2}[0-9]){6,}(?![0-9A-Za-z])")
_SECRET = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+")
_WORD = re.compile(r"[a-z]+")

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[Span]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield "email", start, free
        at = text.find("@", max(free, at + 1))


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def base_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns as (kind, start, end), by kind and then by start."""
    found = list(_emails(text))
    if _DIGIT.search(text) is None:
        return found
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(x.lstrip("0")) <= 3 and int(x) <= 255 for x in m[0].split("."))]
    for match in _CARD.finditer(text):
        if 16 <= match.end() - match.start() <= 37:
            digits = re.sub("[^0-9]", "", match[0])
            if 16 <= len(digits) <= 19 and _luhn(digits):
                found.append(("card", *match.span()))
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_DIGIT.findall(m[0])) <= 15]
    return found


def candidate_spans(text: str, base: list[Span]) -> list[Span]:
    """Strings that may be private and touch no match of a fixed pattern or earlier candidate."""
    patterns = [("address", _ADDRESS)] if "@" in text else []
    if _DIGIT.search(text):
        patterns += [("number", _NUMBER), ("secret", _SECRET)]
    taken = sorted((start, end) for _, start, end in base)
    found = []
    for kind, pattern in patterns:
        fresh = [m.span() for m in pattern.finditer(text)]
        free = _apart(fresh, taken)
        found += [(kind, *span) for span in free]
        taken = sorted(taken + free)
    return found


def _apart(spans: list[tuple[int, int]], taken: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Those of the ordered ``spans`` that overlap none of ``taken``, in one pass over both."""
    free, k, reach = [], 0, -1
    for start, end in spans:
        while k < len(taken) and taken[k][0] < end:
            reach = max(reach, taken[k][1])
            k += 1
        if reach <= start:
            free.append((start, end))
    return free


def votes(text: str, span: Span) -> tuple[int, ...]:
    """What each labeler says: 1 private, -1 not, 0 nothing."""
    kind, start, end = span
    value, before, after = text[start:end], text[max(0, start - CONTEXT_CHARS) : start], text[end : end + 1]
    digits = len(_DIGIT.findall(value))
    if kind in BASE_KINDS:
        form = 1
    elif kind == "number":
        form = 1 if digits >= 9 else -1
    elif kind == "secret":
        form = 1 if digits >= 4 and re.search("[A-Za-z]", value) else -1
    else:
        form = 1 if re.search(r"@ ?[\w-]+\.?\w", value) else -1
    named = 1 if GAZETTEER.intersection(_WORD.findall(before.lower())) else 0
    around = 1 if before.rstrip()[-1:] in ("=", ":") or before[-1:] in ("'", '"') else -1 if before[-1:] in ("/", "$", "#") or after in ("%", "/") else 0
    variety = len(set(value.lower()) - set(" .-()@"))
    varied = 1 if variety >= 6 else -1 if variety <= 2 else 0
    return form, named, around, varied


def features(text: str, span: Span) -> tuple[int, ...]:
    """Form of a span as small numbers: kind, length, share of digits, separators and neighbours."""
    kind, start, end = span
    value = text[start:end]
    share = 4 * len(_DIGIT.findall(value)) // len(value)
    breaks = min(3, sum(value.count(c) for c in " .-()"))
    quoted = int(text[max(0, start - 1) : start] in ("'", '"', "=", ":"))
    return KINDS.index(kind), min(5, len(value) // 8), share, breaks, quoted


@dataclass(frozen=True)
class SpanClassifier:
    weights: dict[tuple[int, int], float]
    bias: float

    def accepts(self, form: tuple[int, ...]) -> bool:
        total = self.bias + sum(self.weights.get(part, 0.0) for part in enumerate(form))
        return total >= np.log(THRESHOLD / (1 - THRESHOLD))

    def spans(self, text: str) -> tuple[list[Span], list[Span]]:
        """Pattern matches, and the further spans that count as private."""
        base = base_spans(text)
        return base, [span for span in candidate_spans(text, base) if self.accepts(features(text, span))]


def fit_classifier(docs: DataFrame) -> SpanClassifier:
    """Estimate the labelers' reliability from all texts of ``docs`` and train the span classifier.

    Only counts of equal votes and forms leave the tasks, and there are few different ones.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column("text"):
                text = text.as_py() or ""
                base = base_spans(text)
                counts.update((votes(text, span), features(text, span)) for span in base + candidate_spans(text, base))
        rows = [(list(said), list(form), n) for (said, form), n in counts.items()]
        said, form, sizes = zip(*rows, strict=True) if rows else ([], [], [])
        small = pa.list_(pa.int32())
        yield pa.RecordBatch.from_arrays([pa.array(said, small), pa.array(form, small), pa.array(sizes, pa.int64())], ["votes", "form", "n"])

    counted = map_texts(docs.select("text"), count, "votes array<int>, form array<int>, n long")
    rows = counted.groupBy("votes", "form").agg(F.sum("n").alias("n")).orderBy("votes", "form").collect()
    if not rows:
        return SpanClassifier({}, -1.0)
    sizes = np.array([row.n for row in rows], float)
    private = _reliable_votes(np.array([row.votes for row in rows]), sizes)
    return _train([tuple(row.form) for row in rows], private, sizes)


def _reliable_votes(said: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Chance that each row is private, by expectation-maximisation over the labelers' votes."""
    chance = 1 / (1 + np.exp(-said.sum(axis=1)))
    given = np.stack([said == vote for vote in (-1, 0, 1)], axis=2)
    for _ in range(EM_ROUNDS):
        logs = []
        for weight in (chance * sizes, (1 - chance) * sizes):
            share = (weight[:, None, None] * given).sum(axis=0) + 0.5
            share /= share.sum(axis=1, keepdims=True)
            logs.append(np.log((weight.sum() + 1) / (sizes.sum() + 2)) + (given * np.log(share)).sum(axis=(1, 2)))
        chance = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -30, 30)))
    return chance


def _train(forms: list[tuple[int, ...]], private: np.ndarray, sizes: np.ndarray) -> SpanClassifier:
    parts = sorted({part for form in forms for part in enumerate(form)})
    place = {part: k for k, part in enumerate(parts)}
    values = np.zeros((len(forms), len(parts) + 1))
    values[:, -1] = 1
    for row, form in zip(values, forms, strict=True):
        row[[place[part] for part in enumerate(form)]] = 1
    found = np.zeros(values.shape[1])
    importance = sizes / sizes.sum()
    for _ in range(30):
        guess = 1 / (1 + np.exp(-np.clip(values @ found, -30, 30)))
        slope = values.T @ (importance * (private - guess)) - 1e-4 * found
        curve = (values * (importance * guess * (1 - guess))[:, None]).T @ values + 1e-4 * np.eye(len(found))
        found += np.clip(np.linalg.solve(curve, slope), -4, 4)
    return SpanClassifier(dict(zip(parts, found[:-1].tolist(), strict=True)), float(found[-1]))


def _written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])))


def find_personal_data(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Count of each fixed pattern, hash of their spans, and all spans, for every row of ``docs``.

    ``spans`` lists ``kind:start:end`` in characters, end exclusive. NULL counts as an empty text.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[] for _ in range(len(BASE_KINDS) + 2)]
            for text in batch.column("text"):
                base, more = classifier.spans(text.as_py() or "")
                kinds = Counter(kind for kind, _, _ in base)
                values = [*(kinds[kind] for kind in BASE_KINDS), hashlib.sha256(_written(base).encode()).hexdigest(), _written(base + more)]
                for column, value in zip(columns, values, strict=True):
                    column.append(value)
            types = [pa.int64()] * len(BASE_KINDS) + [pa.string()] * 2
            arrays = [pa.array(column, kind) for column, kind in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], names)

    schema = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    names = [field.split()[0] for field in schema.split(", ")]
    return map_texts(docs.selectExpr("cast(doc_id as long) doc_id", "text"), find, schema)


def mask(text: str, spans: list[Span]) -> str:
    """The text with each private stretch replaced by its kind; overlapping spans are one stretch."""
    parts, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def mask_personal_data(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """``docs`` with private stretches of ``text`` masked, and ``n_chars``, if there, counted anew."""

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if text is None else mask(text, sum(classifier.spans(text), [])) for text in batch.column("text").to_pylist()]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    masked = map_texts(docs, replace, docs.schema)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def run_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data of every document."""
    docs = read_table(spark, source_dir, "documents")
    return find_personal_data(docs, fit_classifier(docs))
