"""Find license notices: an exact set-similarity join of stretches of text with notice templates.

A stretch is a line, or a run of words little longer than the template, whatever line
breaks it spans: notices wrap. It meets a template when it holds at least the threshold share of the template's
distinct words, and those that tell its license from others. Template words are ordered by how rare they are in the whole corpus. A
stretch that meets the threshold must hold one of the template's few rarest words (prefix
filter), must have enough template words in all (length filter), and enough of them must
be left after the first shared one (positional filter); only such pairs are compared.
Runs are first joined in overlapping windows that hold any of them whole, then one by one.
Phrases that name a license are counted wherever their words stand one after another.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardlens.llm.common import text_or_empty, written

#: Phrases that name a license, and its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Notices as they are commonly written, and their label.
TEMPLATES = [
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache", "licensed under the apache license version 2 0"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
            "general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-nc", "this work is licensed under a creative commons attribution noncommercial 4 0 international license"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("cc-by-sa", "this work is licensed under a creative commons attribution sharealike 4 0 international license"),
    ("cc-by", "licensed under cc by 4 0"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("reserved", "all rights reserved"),
]
#: Words that tell licenses apart: a notice has to hold those of its template.
TELLING = frozenset("apache attribution by cc general mit nc noncommercial public reserved sa sharealike".split())
#: Telling words that are also everyday words ("mit" is German for with).
EVERYDAY = frozenset(["by", "mit"])
#: Words that make a notice one of another license than the label's.
FOREIGN = {"cc-by": ["nc", "nd", "sa", "noncommercial", "noderivatives", "noderivs", "sharealike"]}
#: What separates words: ASCII characters other than letters and digits. Java looks up listed characters faster than ranges.
SEPARATORS = "".join(rf"\x{c:02X}" for c in range(128) if not chr(c).isalnum())
GAP = f"[{SEPARATORS}]+"


def _words(text: Column) -> Column:
    """Words in order; letter case stays."""
    return F.array_remove(F.split(text, GAP), "")


def _lower(words: Column) -> Column:
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.transform(words, lambda w: F.translate(w, upper, lower))


def _starts(words: Column, phrase: str) -> Column:
    """Positions where the words of ``phrase`` stand one after another."""
    parts = phrase.split()
    places = F.sequence(F.lit(0), F.size(words) - len(parts))
    here = lambda i: F.forall(F.sequence(F.lit(0), F.lit(len(parts) - 1)), lambda j: F.get(words, i + j) == F.get(
        F.array(*map(F.lit, parts)), j))
    return F.when(F.size(words) >= len(parts), F.filter(places, here)).otherwise(F.array().cast("array<int>"))


def phrase_places(docs: DataFrame, phrases: dict[str, str]) -> DataFrame:
    """Per row: doc_id, n_words, n_base, first_word, last_word and base (the labels found)."""
    last_words = "|".join(sorted({p.split()[-1] for p in phrases}))
    counted = docs.select("doc_id", _words(text_or_empty()).alias("_words"),
                          text_or_empty().rlike(f"(?i){last_words}").alias("_may"))
    none = F.array().cast("array<int>")
    counted = counted.select("doc_id", F.size("_words").cast("long").alias("n_words"),
                             F.when(F.col("_may"), _lower(F.col("_words"))).otherwise(F.array().cast("array<string>")).alias("_words"))
    found = counted.select("doc_id", "n_words", *(
        F.when(F.size("_words") > 0, _starts(F.col("_words"), p)).otherwise(none).alias(f"_at{i}")
        for i, p in enumerate(phrases)))
    every = F.concat(*(F.col(f"_at{i}") for i in range(len(phrases))))
    labels = F.array(*(F.when(F.size(f"_at{i}") > 0, F.lit(label)) for i, label in enumerate(phrases.values())))
    return found.select("doc_id", "n_words", F.size(every).cast("long").alias("n_base"),
                        F.array_min(every).cast("long").alias("first_word"),
                        F.array_max(every).cast("long").alias("last_word"), F.array_compact(labels).alias("base"))


def _anchors(words: list[str], need: int) -> list[str]:
    """A few words of a template, one of which is in all that meets it: a telling one, or more than may be missing."""
    rare = sorted(words, key=lambda w: (-len(w), w))
    return [w for w in rare if w in TELLING - EVERYDAY][:1] or rare[:len(words) - need + 1]


def _stretches(docs: DataFrame, anchors: list[str], longest: int) -> DataFrame:
    """Lines, and windows that overlap by ``longest`` words, that hold an anchor: doc_id, whole (a line) and run."""
    # The blank stands in for the separator before the first word: looking back from every letter takes far longer.
    anchored = lambda text: F.concat(F.lit(" "), text).rlike(f"[{SEPARATORS}](?i:{'|'.join(anchors)})(?![^{SEPARATORS}])")
    docs = docs.select("doc_id", text_or_empty().alias("text")).filter(anchored(F.col("text")))
    # One row for a text's lines and one for its windows, so that texts are searched for anchors once.
    docs = docs.select("doc_id", "text", F.explode(F.array(F.lit(True), F.lit(False))).alias("whole"))
    docs = docs.select("doc_id", "whole", F.when(F.col("whole"), F.filter(F.split("text", r"\n"), anchored)).alias("lines"),
                       F.when(~F.col("whole"), _lower(_words(F.col("text")))).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words")), F.lit(longest))
    runs = F.when(F.col("whole"), F.transform("lines", lambda line: _lower(_words(line)))).otherwise(
        F.transform(starts, lambda i: F.slice("words", i, 2 * longest)))
    return (docs.select("doc_id", "whole", F.explode(runs).alias("run"))
            .filter(F.arrays_overlap("run", F.array(*map(F.lit, anchors)))))


def matching_notices(docs: DataFrame, templates: list[tuple[str, str]], threshold: float) -> DataFrame:
    """Every pair of a document and a template of which a stretch holds ``threshold`` or more of the words.

    The stretch also holds the template's telling words and none that is foreign to the
    label. It is a line, or a run of at most the template's length over ``threshold``.
    Returns doc_id, label, template (its number) and score, the best share of its words held.
    """
    spark = docs.sparkSession
    sets = [sorted(set(words.split())) for _, words in templates]
    needs = [ceil(threshold * len(words) - 1e-9) for words in sets]
    spans = [ceil(len(words.split()) / threshold - 1e-9) for _, words in templates]
    vocabulary = sorted({w for s in sets for w in s}.union(*FOREIGN.values()))
    anchors = sorted({w for words, need in zip(sets, needs) for w in _anchors(words, need)})
    stretches = (_stretches(docs, anchors, max(spans))
                 .withColumn("held", F.array_intersect("run", F.array(*map(F.lit, vocabulary)))))
    stretches = written(stretches, "license-stretches")
    counts = {r["word"]: r["n"] for r in stretches.select(F.explode("held").alias("word")).groupBy("word")
              .agg(F.count("*").alias("n")).collect()}  # one row for each template word at most
    rank = {w: i for i, w in enumerate(sorted(vocabulary, key=lambda w: (counts.get(w, 0), w)))}
    prefix = []
    for number, ((label, _), words, need, span) in enumerate(zip(templates, sets, needs, spans)):
        ordered = sorted(words, key=rank.get)
        telling = [w for w in ordered if w in TELLING]
        prefix += [(word, number, label, ordered, telling, FOREIGN.get(label, []), need, span, at)
                   for at, word in enumerate(ordered[:len(ordered) - need + 1])]
    prefix = spark.createDataFrame(
        prefix, "word string, template int, label string, words array<string>, telling array<string>, "
                "foreign array<string>, need int, span int, at int")
    pairs = (stretches.select("doc_id", "whole", "run", "held", F.explode("held").alias("word"))
             .join(F.broadcast(prefix), "word")
             .filter(F.size("held") >= F.col("need"))
             .filter(F.size("words") - F.col("at") >= F.col("need") - F.size(F.array_intersect(
                 F.col("held"), F.slice("words", F.lit(1), F.col("at")))))
             .filter(F.size(F.array_intersect("held", "words")) >= F.col("need"))
             .filter("size(array_except(telling, held)) = 0"))
    # Runs at the ends of a window are also taken shorter, so that a foreign word beside a notice does no harm.
    ends = F.sequence(F.lit(1), F.size("run") + F.col("span") - 1)
    first = lambda end: F.greatest(F.lit(1), end - F.col("span") + 1)
    runs = F.when(F.col("whole"), F.array("run")).otherwise(
        F.transform(ends, lambda end: F.slice("run", first(end), end - first(end) + 1)))
    fits = lambda run: (F.size(F.array_except("telling", run)) == 0) & ~F.arrays_overlap("foreign", run)
    best = F.array_max(F.transform(F.filter(runs, fits), lambda run: F.size(F.array_intersect("words", run))))
    return (pairs.withColumn("shared", best).filter("shared >= need")
            .groupBy("doc_id", "label", "template").agg(F.max(F.col("shared") / F.size("words")).alias("score")))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES,
                  templates: list[tuple[str, str]] = TEMPLATES, threshold: float = 0.8) -> DataFrame:
    """Label the licenses that each document names.

    Returns one row per input row: doc_id, n_words, n_base, first_word, last_word,
    base_labels, labels and score. Words are runs of ASCII letters and digits and of all
    other characters beyond ASCII; A-Z compare as a-z. ``base_labels`` come from phrases,
    ``labels`` also from templates; both are sorted and joined by commas, empty if none.
    ``score`` is 1 where a phrase stands, otherwise the best share of a template, 0 if
    none meets the threshold. Null and empty texts have no words. Each row is labelled by
    its own text, also where doc_id is null or repeated.
    """
    keyed = docs.select(F.struct("doc_id", F.md5(F.encode(text_or_empty(), "UTF-8")).alias("key")).alias("doc_id"), "text")
    notices = (matching_notices(keyed.select(F.col("doc_id.key").alias("doc_id"), "text"), templates, threshold)
               .groupBy(F.col("doc_id").alias("_key"))
               .agg(F.collect_set("label").alias("_more"), F.max("score").alias("_score")))
    joined = lambda labels: F.array_join(F.sort_array(F.array_distinct(labels)), ",")
    none = F.array().cast("array<string>")
    return (phrase_places(keyed, phrases).join(notices, F.col("doc_id.key") == F.col("_key"), "left")
            .select("doc_id.doc_id", "n_words", "n_base", "first_word", "last_word", joined(F.col("base")).alias("base_labels"),
                    joined(F.concat("base", F.coalesce("_more", none))).alias("labels"),
                    F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("_score", F.lit(0.0))).alias("score")))
