import re
from collections import defaultdict

import pytest

from hazardlens.llm.mixing import mix_sources, mixed_documents, taken_words
from tests.llm.rows import documents, odd_texts, sentence


def expected_targets(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    """Reshare by weight, round after round, until no target is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    left, open_, target = share * sum(sizes.values()), set(order), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        above = {s for s in open_ if level * weight[s] > most * sizes[s]}
        if not above:
            return target | {s: level * weight[s] for s in open_}
        for s in above:
            target[s] = most * sizes[s]
            left -= target[s]
        open_ -= above
    return target


@pytest.mark.parametrize("block", [1, 7, 1024])
def test_targets_and_taken_words(spark, rng, block):
    texts = odd_texts() + [sentence(rng, rng.randint(1, 90)) for _ in range(120)]
    names = ["big"] * 60 + [None, "Z", "a", "é", "hollow"] * 20
    sources = [names[i % len(names)] for i in range(len(texts))]
    texts = [("" if s == "hollow" else t) for s, t in zip(sources, texts)]
    docs = documents(spark, texts, sources)
    rows = taken_words(mix_sources(docs, block_words=block)).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    words = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    sizes, taken = defaultdict(int), defaultdict(int)
    for s, t in zip(sources, texts):
        sizes[s] += words(t)
    target = expected_targets(sizes)
    for r in rows:
        s = sources[r["doc_id"]]
        assert (r["size"], r["source_size"]) == (words(texts[r["doc_id"]]), sizes[s])
        assert r["target"] == pytest.approx(target[s])
        assert 0 <= r["taken"] <= 2 * r["size"]
        taken[s] += r["taken"]
    assert {s: taken[s] for s in sizes} == pytest.approx(target, abs=1)


def test_every_stretch_of_the_mix_is_close_to_the_weights(spark, rng):
    texts = [sentence(rng, 50) for _ in range(300)]
    docs = documents(spark, texts, [f"s{i % 3}" for i in range(300)])
    mix = [r for r in mix_sources(docs, share=1.0, block_words=10).collect() if r["slot"] is not None]
    for low in range(0, 1400, 200):
        part = [r for r in mix if low <= r["slot"] < low + 200]
        share = sum(r["n_words"] for r in part if r["source_no"] == 0) / sum(r["n_words"] for r in part)
        assert share == pytest.approx(5 / 8, abs=0.03)


def test_mixed_documents_repeat_and_keep_columns(spark, rng):
    docs = documents(spark, [sentence(rng, 20) for _ in range(40)], ["a"] * 4 + ["b"] * 36, extra=True)
    out = mixed_documents(docs, block_words=8)
    assert out.columns == docs.columns
    ids = [r["doc_id"] for r in out.collect()]
    assert all(ids.count(i) == 2 for i in range(4)) and max(map(ids.count, ids)) <= 2
    assert set(range(4)) < set(ids)


def test_no_words_at_all(spark):
    docs = documents(spark, [None, "", " "])
    assert [r["taken"] for r in taken_words(mix_sources(docs)).collect()] == [0, 0, 0]
    assert taken_words(mix_sources(docs.limit(0))).count() == 0
    assert mixed_documents(docs).count() == 0


def test_rows_without_an_id_and_clashing_columns(spark):
    docs = spark.createDataFrame([(None, "a b c", "s", 1), (None, "d e", "s", 2), (3, "f", "s", 3)],
                                 "doc_id long, text string, source string, _times int").selectExpr("*", "_times AS _time")
    out = mixed_documents(docs, share=1.0)
    assert out.columns == docs.columns
    assert sorted(r["_times"] for r in out.collect()) == [1, 2, 3]
