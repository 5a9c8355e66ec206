from hazardlens.llm.cotraining import co_train, quality
from tests.llm.rows import documents, odd_texts, sentence


def test_held_out_accuracy(spark, rng):
    texts, good = odd_texts(), [1] * len(odd_texts())
    for i in range(600):
        words = sentence(rng, rng.randint(20, 60)).split()
        good.append(int(i % 4 > 0))
        texts.append(" ".join(words) if good[-1] else rng.choice([" | ".join(words), " ".join(w + " " + w for w in words)]))
    docs = documents(spark, texts, extra=True)
    labels = spark.createDataFrame([(i, g) for i, g in enumerate(good) if i % 3 == 0], "doc_id long, quality int")
    rows = quality(docs, co_train(docs, labels)).collect()
    assert len(rows) == len(texts) and all(0 <= r["score"] <= 1 for r in rows)
    held = [(r["score"] >= 0.5) == bool(good[r["doc_id"]]) for r in rows if r["doc_id"] % 3 and r["doc_id"] > 9]
    assert sum(held) / len(held) > 0.95


def test_without_labels_or_documents(spark):
    docs = documents(spark, odd_texts())
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r["score"] for r in quality(docs, co_train(docs, none)).collect()} == {0.5}
    assert quality(docs.limit(0), co_train(docs.limit(0), none)).count() == 0
