import hashlib

import pytest

from hazardlens.llm import repeated_passages
from hazardlens.llm.repeated_passages import remove_repeats
from tests.llm.rows import documents, odd_texts, sentence


def expected(texts, length):
    seen, out = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        own = [data[j:j + length] for j in range(len(data) - length + 1)]
        gone = [False] * len(data)
        for j, passage in enumerate(own):
            if passage in seen:
                gone[j:j + length] = [True] * length
        seen |= set(own)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not (j and gone[j - 1]) for j, g in enumerate(gone))
        out[i] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("length", [50, 12])
def test_matches_looking_up_every_passage(spark, rng, length):
    passages = [sentence(rng, n) for n in (8, 12, 30, 60)] + ["ab" * 40, "z" * 120]
    texts = odd_texts() + odd_texts()
    for _ in range(150):
        parts = [sentence(rng, rng.randint(0, 15)) for _ in range(2)] + [rng.choice(passages)[rng.randint(0, 9):]]
        rng.shuffle(parts)
        texts.append(rng.choice([" ", "\n", "é"]).join(parts))
    rows = remove_repeats(documents(spark, texts + texts[:20], extra=True), length).collect()
    assert {r["doc_id"]: tuple(r)[1:5] for r in rows} == expected(texts + texts[:20], length)


def test_a_passage_of_very_many_documents_is_split(spark, rng, monkeypatch):
    monkeypatch.setattr(repeated_passages, "DOCS_PER_MARK", 8)
    sizes, compare = spark.sparkContext.accumulator(0), repeated_passages._covered

    def watched(length):
        def count(rows):
            sizes.add(int(rows["doc_id"].nunique() > 60))
            return compare(length)(rows)
        return count

    monkeypatch.setattr(repeated_passages, "_covered", watched)
    passage = sentence(rng, 14)
    texts = [f"{sentence(rng, 9)} {passage[i % 3:]} {sentence(rng, 9)}" for i in range(200)]
    rows = remove_repeats(documents(spark, texts)).collect()
    assert {r["doc_id"]: tuple(r)[1:5] for r in rows} == expected(texts, 50)
    assert sizes.value == 0


def test_no_repeats_null_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "x" * 60), (2, "x" * 60), (3, None)], "doc_id long, text string")
    assert [r["n_removed"] for r in remove_repeats(docs).collect()] == [0, 0, 0]
    assert remove_repeats(docs.limit(0)).count() == 0
