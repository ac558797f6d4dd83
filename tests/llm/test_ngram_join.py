"""The n-gram join against comparing all pairs."""

import random
import re

from tillroll.llm import ngram_join
from tillroll.llm.ngram_join import drop_similar, similar_documents


def plain_sets(rows):
    found = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        found[doc_id] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    return found


def plain_components(sets):
    component = {k: k for k in sets}
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(component[a], component[b])
            changed |= component[a] != low or component[b] != low
            component[a] = component[b] = low
    return component


def texts():
    """Made-up texts: families of edited copies, a passage that many share, short and odd ones."""
    pick = random.Random(11)
    vocabulary = [f"w{k}" for k in range(900)]
    passage = " ".join(pick.choices(vocabulary, k=60))
    rows = []
    for _ in range(12):
        words = pick.choices(vocabulary, k=pick.choice([6, 30, 80, 300]))
        for _ in range(pick.choice([1, 3, 12])):
            copy = list(words)
            for _ in range(pick.randint(0, max(1, len(words) // 45))):
                copy[pick.randrange(len(copy))] = pick.choice(vocabulary)
            rows.append(" ".join(copy))
        rows.append(" ".join(pick.choices(vocabulary, k=40)) + " " + passage)
    rows += ["One two", "one  TWO", "one", "", None, " \n ", "É a b c d e", "é a b c d e", "x " * 3000, "x " * 40]
    pick.shuffle(rows)
    return [(k * 3 + 1, text) for k, text in enumerate(rows)]


def test_same_components_as_all_pairs(spark):
    rows = texts()
    sets = plain_sets(rows)
    component = plain_components(sets)
    assert 15 < len(set(component.values())) < len(rows) - 15
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, node string").repartition(3)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs).collect()}
    assert found == {k: (len(sets[k]), component[k]) for k in sets}
    left = drop_similar(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(set(component.values()))


def test_repeated_and_missing_ids(spark):
    text = "some words that are used twice in this table"
    docs = spark.createDataFrame([(4, text), (4, text), (None, text), (None, "no id here"), (2, text + " ok"), (9, None)], "doc_id long, text string")
    found = sorted(((r.doc_id, r.n_shingles, r.component_id) for r in similar_documents(docs).collect()), key=str)
    assert found == sorted([(4, 5, 2), (4, 5, 2), (None, 5, 2), (None, 1, None), (2, 6, 2), (9, 0, 9)], key=str)
    assert similar_documents(docs.limit(0)).count() == 0


def test_texts_just_outside_a_large_family_are_not_paired_with_it(spark, monkeypatch):
    """Made-up copies of one text: 130 with one or two words changed, and 120 with four, which link to none."""
    words, rows = [f"w{k}" for k in range(150)], []
    pick = random.Random(5)
    for doc_id in range(250):
        copy = list(words)
        for place in pick.sample(range(5, 145, 6), pick.choice([1, 2]) if doc_id < 130 else 4):
            copy[place] = f"new{doc_id}x{place}"
        rows.append((doc_id, " ".join(copy)))
    counts, still_apart = [], ngram_join._still_apart

    def counted(*args):
        pairs = still_apart(*args).checkpoint()
        counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(ngram_join, "_still_apart", counted)
    # Count the pairs as they are formed, not only those that are left after comparing their leading n-grams.
    monkeypatch.setattr(ngram_join, "_may_be_similar", lambda shared: "true")
    found = {r.doc_id: r.component_id for r in similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == plain_components(plain_sets(rows)) == {k: 0 if k < 130 else k for k in range(250)}
    assert counts[0] < 5 * len(rows)  # more than 22,000 if all that share an n-gram are paired
