"""Score toxicity with a weighted finite-state grammar over clauses.

Insults are word stems with weights: a short list to start from, and stems learned from
labelled documents. Small transducers run side by side over the words of a clause. Each
keeps a state (how long its scope still lasts) and multiplies the weight of an insult that
falls into its scope: a person addressed nearby raises it, negation and reported speech
lower it. A threat counts when its verb is followed by a target. Matched clauses, not
single words, make a document's score, which a logistic curve fitted to held-back labelled
documents turns into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardlens.llm.common import written
from hazardlens.llm.logistic import fit_logistic

#: Stems of common insults in English, German, French and Spanish.
INSULTS = ["idiot", "moron", "stupid", "dumb", "scum", "loser", "trash", "worthless", "pathetic", "disgusting",
           "imbecil", "clown", "dummkopf", "trottel", "abschaum", "connard", "abruti", "ordure", "estúpid", "escoria"]
#: Stems of verbs that threaten, when a target follows.
THREATS = ["kill", "hurt", "destroy", "punch", "töten", "umbring", "tuer", "frapp", "matar", "golpea"]
TARGETS = {"you", "your", "he", "him", "she", "her", "they", "them", "du", "dich", "ihr", "euch", "tu", "toi", "vous",
           "tú", "ti", "usted", "ustedes"}
NEGATIONS = {"not", "never", "no", "isn", "aren", "nicht", "nie", "kein", "keine", "pas", "jamais", "nunca"}
REPORTS = {"said", "says", "called", "wrote", "quoted", "sagte", "schrieb", "disait", "écrit", "dijo", "escribió"}

WORD = re.compile(r"[^\W\d_]+")
CLAUSE = re.compile(r"[.!?;:,\n]+")
STEMS = (4, 5, 6)
INSULT_WEIGHT, THREAT_WEIGHT, THREAT_SCOPE = 2.5, 3.0, 3
#: Each transducer: the words that open its scope, how many words it lasts, its factor.
TRANSDUCERS = ((TARGETS, 4, 1.3), (NEGATIONS, 3, 0.5), (REPORTS, 8, 0.6))


@dataclass
class Grammar:
    """Weights of insult stems, and the curve from clause scores to a probability."""

    weights: dict[str, float] = field(default_factory=lambda: dict.fromkeys(INSULTS, INSULT_WEIGHT))
    curve: tuple[float, float, float] = (-3.0, 1.5, 0.5)

    def __post_init__(self) -> None:
        self._known = {w[:STEMS[0]] for w in (*self.weights, *THREATS)}
        self._sizes = sorted({len(w) for w in self.weights}, reverse=True)

    def _weight(self, word: str) -> float:
        return max((self.weights.get(word[:n], 0.0) for n in self._sizes if n <= len(word)), default=0.0)

    def clause_score(self, words: list[str]) -> float:
        scopes, threat, score = [0] * len(TRANSDUCERS), 0, 0.0
        for word in words:
            if threat and word in TARGETS:
                score += THREAT_WEIGHT
                threat = 0
            weight = self._weight(word)
            for i, (opening, length, factor) in enumerate(TRANSDUCERS):
                if scopes[i]:
                    weight *= factor
                    scopes[i] -= 1
                if word in opening:
                    scopes[i] = length
            threat = THREAT_SCOPE if any(word.startswith(t) for t in THREATS) else max(0, threat - 1)
            score += weight
        return score

    def features(self, text: str | None) -> tuple[float, float]:
        """The best clause's score, and the logarithm of the sum of all; 0 without a match."""
        text, best, total, known, short = (text or "").lower(), 0.0, 0.0, self._known, STEMS[0]
        if known.isdisjoint({w[:short] for w in WORD.findall(text)}):
            return 0.0, 0.0
        for clause in CLAUSE.split(text):
            words = WORD.findall(clause)
            if not known.isdisjoint({w[:short] for w in words}):
                score = self.clause_score(words)
                best, total = max(best, score), total + score
        return best, float(np.log1p(total))

    def probability(self, texts: pd.Series) -> pd.Series:
        x = np.array([self.features(t) for t in texts], dtype=float).reshape(-1, 2)
        return pd.Series(1 / (1 + np.exp(-np.clip(self.curve[0] + x @ np.array(self.curve[1:]), -30, 30))))


def _stem_counts(texts: DataFrame, known: Grammar | None) -> DataFrame:
    """In how many toxic and other documents each word stem occurs.

    Toxic documents in which ``known`` finds an insult are left out: their other words
    would only seem to be insults, all the more if the documents are copies.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                if not (toxic and known and known.features(text)[0]):
                    words = set(WORD.findall((text or "").lower()))
                    seen[toxic].update({w[:n] for w in words for n in STEMS if len(w) >= n})
        stems = list(seen[0].keys() | seen[1].keys())
        yield pa.record_batch([pa.array(stems, pa.string()), pa.array([seen[1][s] for s in stems], pa.int64()),
                               pa.array([seen[0][s] for s in stems], pa.int64())], names=["stem", "toxic", "other"])

    return (texts.select("text", "toxic").mapInArrow(count, "stem string, toxic long, other long")
            .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")))


def _telling_stems(texts: DataFrame, known: Grammar | None, rate: float, least: float, most: int) -> dict[str, float]:
    """Stems whose log-odds of a toxic document are ``least`` or more above the usual, and surely so."""
    prior = 4.0
    toxic, other = F.col("toxic") + prior * rate, F.col("other") + prior * (1 - rate)
    counts = written(_stem_counts(texts, known).filter("toxic > 2"), "stem-counts")
    # The more stems are tried, the more of them stand out by chance: about this far among so many.
    chance = float(np.sqrt(2 * np.log(max(counts.count(), 2))))
    told = (counts.withColumn("weight", F.log(toxic / other) - float(np.log(rate / (1 - rate))))
            .withColumn("sure", F.col("weight") / F.sqrt(1 / toxic + 1 / other))
            .filter((F.col("sure") > chance) & (F.col("weight") >= least))
            .orderBy(F.desc("sure"), "stem").limit(most).collect())
    return {r["stem"]: min(r["weight"], 6.0) for r in told}


def learn_grammar(docs: DataFrame, labels: DataFrame, sample: int = 20_000, stems: int = 2_000) -> Grammar:
    """Learn insult stems and the curve from labelled documents.

    Uses at most ``sample`` labelled documents, chosen by a hash of doc_id, and keeps at
    most ``stems`` stems, those that tell most. A quarter of the sample is held back for
    the curve. Without toxic or without other documents the starting grammar is returned.
    """
    chosen = (labels.filter("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int"))
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    texts = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .withColumn("held", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0))
    n = {r["toxic"]: r["count"] for r in texts.filter("not held").groupBy("toxic").count().collect()}
    if len(n) < 2:
        return Grammar()
    rate, learning = n[1] / (n[0] + n[1]), texts.filter("not held")
    plain = Grammar(Grammar().weights | _telling_stems(learning, None, rate, 4.0, stems // 2))
    grammar = Grammar(plain.weights | _telling_stems(learning, plain, rate, 2.0, stems // 2))

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            best, total = zip(*map(grammar.features, frame["text"])) if len(frame) else ((), ())
            yield pd.DataFrame({"best": best, "total": total, "toxic": frame["toxic"]})

    held = (texts.filter("held").select("text", "toxic").mapInPandas(measure, "best double, total double, toxic int")
            .toPandas())
    if held["toxic"].nunique() < 2:
        return grammar
    return Grammar(grammar.weights, fit_logistic(held[["best", "total"]].to_numpy(), held["toxic"].to_numpy()).tolist())


def toxicity(grammar: Grammar, text: str = "text") -> Column:
    """Probability that a text is toxic; null and empty texts get the value of no match."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return grammar.probability(texts)

    return score(F.col(text))


def without_toxic(docs: DataFrame, labels: DataFrame, limit: float = 0.5) -> DataFrame:
    """The documents whose toxicity is below ``limit``, with their columns."""
    return docs.filter(toxicity(learn_grammar(docs, labels)) < limit)
