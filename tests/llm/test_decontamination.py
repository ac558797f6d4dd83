"""Benchmark items in documents against comparing each item with each document."""

import random

from tillroll.llm.decontamination import ItemIndex, drop_contaminated, find_items


def grams(text):
    words = (text or "").lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_finds_every_item_that_a_document_contains(spark):
    pick = random.Random(12)
    vocabulary = [f"w{k}" for k in range(700)]
    items = [(k, " ".join(pick.choices(vocabulary, k=pick.choice([5, 9, 30, 70, 200])))) for k in range(40)]
    items += [(90, None), (91, ""), (92, "two words"), (93, "two words")]
    rows = []
    for k in range(150):
        words = pick.choices(vocabulary, k=pick.choice([20, 400, 6000]))
        if k % 3 == 0:
            part = pick.choice(items[:40])[1].split()
            if k % 2:
                part[pick.randrange(len(part))] = "changed"
            at = pick.randrange(len(words))
            words[at:at] = part
        rows.append((k, " ".join(words).capitalize()))
    rows += [(200, None), (201, ""), (202, "Two  words"), (202, "Two  words"), (None, items[3][1])]
    wanted = sorted((str(d), i) for d, text in rows for i, item in items if grams(item) and 100 * len(grams(item) & grams(text)) >= 80 * len(grams(item)))
    assert len(wanted) > 30
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, item_id string").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for items_per_pass in (20_000, 15):
        found = sorted((str(r.doc_id), r.item_id) for r in find_items(docs, benchmark, items_per_pass).collect())
        assert found == wanted
    left = drop_contaminated(docs, benchmark)
    assert left.columns == docs.columns
    assert sorted(str(r.doc_id) for r in left.collect()) == sorted({str(d) for d, _ in rows} - {d for d, _ in wanted})
    assert find_items(docs, benchmark.limit(0)).count() == 0 and find_items(docs.limit(0), benchmark).count() == 0


def test_an_item_that_is_barely_contained_is_found():
    """Made-up words around 14 of an item's 17 shingles, chosen so that samples of 24 MinHash values miss it."""
    before = "430 876 358 862 953 437 503 275 996 390 0 239 212 445 461 189 997 543 393 0 908 715 799 465 914 498 74 206 0 0 650 135"
    after = "758 570 675 0 841 129 251 42 840 830 334 0 1 424 583 88 909 120 470 921 879 798 543 955 511 307 913 968 387 674 235 345"
    item = [f"i{k}" for k in range(21)]
    text = " ".join([*(f"o{k}" for k in before.split()), *item[:18], *(f"o{k}" for k in after.split())])
    assert ItemIndex([(1, " ".join(item))]).find(text) == [(1, 14, 17)]


def test_items_of_a_few_words_are_found_inside_documents(spark):
    items = spark.createDataFrame([(1, "Who wrote Emma"), (2, "why"), (3, "emma who"), (4, "one two three four")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "So who wrote  Emma and why not"), (2, "zero one two three four five"), (3, "Why"), (4, "one two three")], "doc_id long, text string")
    assert sorted(map(tuple, find_items(docs, items).collect())) == [(1, 1, 1, 1), (1, 2, 1, 1), (2, 4, 1, 1), (3, 2, 1, 1)]
    assert [r.doc_id for r in drop_contaminated(docs, items).collect()] == [4]
    assert sorted(r.doc_id for r in drop_contaminated(docs, items, spare_short_items=True).collect()) == [1, 2, 4]
