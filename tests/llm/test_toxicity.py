from hazardlens.llm.toxicity import Grammar, learn_grammar, toxicity, without_toxic
from tests.llm.rows import documents, odd_texts, sentence


def test_clauses_weigh_more_than_words():
    score = lambda text: Grammar().features(text)[0]
    plain = score("such an idiot")
    assert score("you are such an idiot") > plain > score("he was not an idiot") > 0
    assert score("the paper said an idiot") < plain
    assert score("I will kill you") > 0 == score("kill the lights") == score("")


def test_learns_unknown_insults_on_held_out_documents(spark, rng):
    # Insults made up for the test; each toxic document holds some of them.
    insults = ["grobnak", "grobnik", "flurzel", "idiot"]
    texts, toxic = odd_texts(), [0] * len(odd_texts())
    for i in range(500):
        words = sentence(rng, rng.randint(5, 60)).split()
        bad = i % 5 == 0
        for _ in range(rng.randint(1, 4) if bad else 0):
            words.insert(rng.randint(0, len(words)), rng.choice(insults) + rng.choice(["", "en", "ia"]))
        texts.append(" ".join(words))
        toxic.append(int(bad))
    docs = documents(spark, texts, extra=True)
    labels = spark.createDataFrame([(i, t) for i, t in enumerate(toxic) if i % 3], "doc_id long, toxic int")
    rows = docs.select("doc_id", toxicity(learn_grammar(docs, labels)).alias("p")).collect()
    held = [(r["p"] >= 0.5) == bool(toxic[r["doc_id"]]) for r in rows if r["doc_id"] % 3 == 0]
    assert all(0 <= r["p"] <= 1 for r in rows)
    assert sum(held) / len(held) > 0.95
    kept = without_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert set(range(len(odd_texts()))) <= {r["doc_id"] for r in kept.collect()}


def test_without_labels_or_documents(spark):
    docs = documents(spark, ["you idiot, you pathetic loser", "a fine day", None])
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r["doc_id"] for r in without_toxic(docs, none).collect()] == [1, 2]
    assert without_toxic(docs.limit(0), none).count() == 0
