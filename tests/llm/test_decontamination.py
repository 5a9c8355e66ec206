import numpy as np
import pytest

from hazardlens.llm import decontamination
from hazardlens.llm.decontamination import edits_within, find_items, without_items, words_of
from tests.llm.rows import documents, odd_texts, sentence


def edit_distance(item, text):
    """Fewest edits to any stretch of the text, by the textbook table."""
    row = [0] * (len(text) + 1)
    for i, word in enumerate(item, 1):
        new = [i]
        for j, other in enumerate(text, 1):
            new.append(min(row[j - 1] + (word != other), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def edited(rng, text, edits):
    words = text.split()
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at:at + 1] = rng.choice([[], ["changed"], [words[at], "added"]])
    return " ".join(words)


def test_edits_within_matches_the_table(rng):
    for _ in range(300):
        item, text = (np.array([rng.randrange(4) for _ in range(rng.randint(1, 12))]) for _ in range(2))
        edits, start, end = edits_within(item, text)
        assert edits == edit_distance(item.tolist(), text.tolist())
        assert edit_distance(text[start:end].tolist() or [-9] * edits, item.tolist()) <= edits


@pytest.mark.parametrize("per_pass", [5000, 9])
def test_finds_nearly_all_edited_items_and_nothing_else(spark, rng, monkeypatch, per_pass):
    monkeypatch.setattr(decontamination, "ITEMS_PER_PASS", per_pass)
    items = [sentence(rng, rng.choice([1, 5, 12, 20, 40, 60])) for _ in range(40)] + [None, "", "?!"]
    texts = odd_texts() + [sentence(rng, rng.randint(0, 80)) for _ in range(40)]
    for item in items[:40]:
        for share in (0, 0, 0.1, 0.2):
            part = edited(rng, item, int(share * len(item.split())))
            texts.append(f"{sentence(rng, rng.randint(0, 30))} {part}, {sentence(rng, rng.randint(0, 30))}".title())
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = documents(spark, texts, extra=True)
    found = {(r["doc_id"], r["item_id"]): r["edits"] for r in find_items(docs, table).collect()}
    true = {}
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            own = words_of(item)
            if own and (edits := edit_distance(own, words_of(text))) <= int(0.2 * len(own) + 1e-9):
                true[d, i] = edits
    assert set(found) <= set(true)
    assert {k for k, e in true.items() if e == 0} <= set(found)
    assert len(found) >= 0.97 * len(true)
    kept = without_items(docs, table)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(range(len(texts))) - {d for d, _ in found}


def test_empty_tables(spark):
    docs, items = documents(spark, ["a b c"]), spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert find_items(docs.limit(0), items).count() == 0
    assert find_items(docs, items.limit(0)).count() == 0
    assert find_items(docs, items).count() == 1


def test_item_without_an_id(spark):
    items = spark.createDataFrame([(None, "a b c"), (None, None)], "item_id long, text string")
    assert [tuple(r)[:2] for r in find_items(documents(spark, ["x", "z a b c"]), items).collect()] == [(1, None)]


def test_leaks_go_also_without_an_id(spark):
    item = "which river runs through the made up town of lower hill"
    docs = spark.createDataFrame([(None, f"so {item} then", 1), (None, "clean words only", 2), (4, item, 3), (5, None, 4)],
                                 "doc_id long, text string, _row int")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert sorted(r["_row"] for r in without_items(docs, items).collect()) == [2, 4]
