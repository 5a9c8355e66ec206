import re

import pytest

from hazardlens.llm import jaccard_join
from hazardlens.llm.jaccard_join import similar_documents
from tests.llm.rows import documents, odd_texts, sentence


def expected(texts, percent, width):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(lower))
        sets.append({tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return {i: (len(s), label[i]) for i, s in enumerate(sets)}


def made_up_texts(rng):
    """Chains of edited copies, documents that share passages, and odd rows."""
    texts = odd_texts() + odd_texts()
    passage = sentence(rng, 25)
    for _ in range(25):
        words = sentence(rng, rng.randint(3, 120)).split()
        for _ in range(rng.randint(0, 9)):
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = rng.choice(["new", "NEW", "other", "word\nword"])
    texts += [passage + " " + sentence(rng, rng.randint(0, 20)) for _ in range(60)]
    texts += [t.upper() for t in texts[20:30] if t]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("percent, width", [(90, 3), (80, 5), (50, 1)])
def test_matches_comparing_all_pairs(spark, rng, percent, width):
    texts = made_up_texts(rng)
    rows = similar_documents(documents(spark, texts, extra=True), percent, width).collect()
    assert len(rows) == len(texts)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == expected(texts, percent, width)


def test_large_cells_and_windows_lose_no_link(spark, rng, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 400)
    monkeypatch.setattr(jaccard_join, "COMMON_DOCS", 3)
    texts = made_up_texts(rng)
    rows = similar_documents(documents(spark, texts), 80, 3).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == expected(texts, 80, 3)


def test_repeated_and_null_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(4, "a b c d"), (4, "a b c d"), (2, "A b C d"), (None, "a b c d"), (7, None)],
                                 "doc_id long, text string")
    rows = similar_documents(docs, 90, 3).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"]) for r in rows) == [(0, None), (2, 2), (4, 2), (4, 2), (7, 7)]
    assert similar_documents(docs.limit(0)).count() == 0
