"""Small document tables made up for the tests, odd rows included."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
VOCABULARY = [a + b for a in ("ka", "lo", "mi", "ru", "te", "zö", "ba", "ni") for b in ("ra", "so", "tu", "vel", "né", "")]


def sentence(rng: random.Random, n_words: int) -> str:
    return " ".join(rng.choice(VOCABULARY) for _ in range(n_words))


def odd_texts() -> list[str | None]:
    return [None, "", " \t\n ", "one", "a" * 3000, "x y z", "Ümläut 漢字 🙂 text", "same words same words same words",
            "tab\tand\x0bvertical\x0cfeed\r\nline"]


def documents(spark, texts, sources=None, extra: bool = False):
    rows = [(i, t, None if i % 5 == 0 else "en", (sources[i] if sources else f"s{i % 4}"), None if t is None else len(t))
            for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, SCHEMA)
    if extra:  # columns whose names operators also use
        from pyspark.sql import functions as F
        for name in ("shard", "slot", "size", "score", "label", "word", "target", "pass", "kept"):
            table = table.withColumn(name, F.lit("other"))
    return table
