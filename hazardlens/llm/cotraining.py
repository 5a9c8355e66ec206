"""Score text quality by co-training two classifiers.

One sees how the text is written, the other what is known about the page: language, source
and length. Both start from the labelled documents. In every round each scores all unlabelled
documents, and the other learns from those of which it is sure: tasks add up what a Newton
step needs, so no document leaves them. At the end both are calibrated on labelled documents
held back for it, and combined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardlens.llm.common import written
from hazardlens.llm.logistic import fit_logistic, logistic, newton_step, newton_sums

UPPER, DIGITS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789"
PLAIN = bytes(range(128, 256)) + b"abcdefghijklmnopqrstuvwxyz" + UPPER + DIGITS + b" \t\n\r.,'"
SOURCES, LANGUAGES = 32, 8


def style(text: str | None) -> list[float]:
    """Numbers that describe how a text is written; zeros for one without words."""
    words = (text or "").split()
    if not words:
        return [0.0] * 8
    data, n = text.encode("utf-8", "replace"), len(words)
    share = lambda gone: len(data.translate(None, gone)) / len(data)
    lines = text.split("\n")
    return [np.log1p(n), len(data) / n / 10, len(set(words)) / n, sum(map(str.__eq__, words, words[1:])) / n,
            10 * share(PLAIN), 1 - share(UPPER), 10 * (1 - share(DIGITS)), len(set(lines)) / len(lines)]


def _page(source: pd.Series, lang: pd.Series, n_chars: pd.Series) -> np.ndarray:
    return np.column_stack([np.eye(SOURCES)[source], np.eye(LANGUAGES)[lang], np.log1p(n_chars) / 10])


@dataclass
class QualityModel:
    text: np.ndarray
    page: np.ndarray
    combine: np.ndarray

    def probability(self, text: np.ndarray, page: np.ndarray) -> np.ndarray:
        views = np.column_stack([_margin(self.text, text), _margin(self.page, page)])
        return logistic(_margin(self.combine, views))


def _margin(beta: np.ndarray, x: np.ndarray) -> np.ndarray:
    return beta[0] + x @ beta[1:]


def _page_columns() -> list[Column]:
    coded = lambda c, n: F.pmod(F.xxhash64(c), F.lit(n)).cast("int").alias(f"_{c}")
    return [coded("source", SOURCES), coded("lang", LANGUAGES),
            F.greatest(F.lit(0), F.coalesce("n_chars", F.lit(0))).cast("double").alias("_length")]


def _features(rows: pd.DataFrame) -> list[np.ndarray]:
    """Both views of described documents."""
    return [np.array(rows["style"].tolist(), dtype=float).reshape(-1, 8),
            _page(rows["_source"], rows["_lang"], rows["_length"])]


def _step_sums(batches: Iterator[pd.DataFrame], teachers: list[np.ndarray], learners: list[np.ndarray],
               sure: float) -> Iterator[pd.DataFrame]:
    """For each learner and class: the number of documents that the other view is sure of, their gradient
    and curvature."""
    totals = {}
    for rows in batches:
        views = _features(rows)
        for learner, teacher in ((0, 1), (1, 0)):
            p = logistic(_margin(teachers[teacher], views[teacher]))
            for label, trust in ((0, 1 - p), (1, p)):
                x = views[learner][trust >= sure]
                sums = np.concatenate([[len(x)], *map(np.ravel, newton_sums(x, np.full(len(x), label), learners[learner]))])
                totals[learner, label] = totals.get((learner, label), 0) + sums
    for (learner, label), sums in totals.items():
        yield pd.DataFrame({"learner": learner, "label": label, "place": np.arange(len(sums)), "value": sums})


def co_train(docs: DataFrame, labels: DataFrame, sample: int = 20_000, rounds: int = 5,
             sure: float = 0.95, steps: int = 3) -> QualityModel:
    """Fit on at most ``sample`` labelled documents, chosen by a hash of doc_id, and on all others.

    A view learns from every document without a label to which the other gives a probability of
    ``sure`` or more. In each class these weigh together as much as the labelled ones in the last
    round, and less before. With fewer than two classes every score is one half.
    """
    known = (labels.filter("quality in (0, 1) and doc_id is not null")
             .select("doc_id", F.col("quality").cast("int")).dropDuplicates(["doc_id"]))
    labelled = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    describe = F.pandas_udf(lambda texts: pd.Series([style(t) for t in texts]), "array<double>")
    described = [describe("text").alias("style"), "_source", "_lang", "_length"]
    pages = docs.select("doc_id", "text", *_page_columns())
    rows = (pages.join(F.broadcast(labelled), "doc_id").select("doc_id", "quality", *described)
            .toPandas().sort_values("doc_id"))  # ``sample`` rows of a few numbers
    y = rows["quality"].to_numpy()
    if not {0, 1} <= set(y.tolist()):
        return QualityModel(np.zeros(9), np.zeros(SOURCES + LANGUAGES + 2), np.zeros(3))
    views = _features(rows)
    held = np.arange(len(y)) % 4 == 0
    if len(set(y[~held].tolist())) < 2 or len(set(y[held].tolist())) < 2:
        held[:] = True
    taught = ~held if not held.all() else held
    betas = [fit_logistic(x[taught], y[taught]) for x in views]
    # Described before the join, so that no text is shuffled.
    others = written(pages.select("doc_id", *described).join(known, "doc_id", "left_anti").drop("doc_id"), "described")
    for turn in range(1, rounds + 1):
        teachers = betas
        for _ in range(steps):
            sums = (others.mapInPandas(partial(_step_sums, teachers=teachers, learners=betas, sure=sure),
                                       "learner int, label int, place int, value double")
                    .groupBy("learner", "label", "place").agg(F.sum("value").alias("value")).toPandas())
            betas = [_taught_step(x[taught], y[taught], beta, sums[sums["learner"] == learner], turn / rounds)
                     for learner, (x, beta) in enumerate(zip(views, betas))]
    margins = np.column_stack([_margin(b, x) for b, x in zip(betas, views)])
    return QualityModel(*betas, fit_logistic(margins[held], y[held]))


def _taught_step(x: np.ndarray, y: np.ndarray, beta: np.ndarray, sums: pd.DataFrame, share: float) -> np.ndarray:
    """One Newton step on labelled documents and on the sums over those that the other view marked."""
    gradient, curvature = newton_sums(x, y, beta)
    for label, rows in sums.groupby("label"):
        n, *values = rows.sort_values("place")["value"]
        if n:
            weight = share * (y == label).sum() / n
            gradient = gradient + weight * np.array(values[:len(beta)])
            curvature = curvature + weight * np.array(values[len(beta):]).reshape(len(beta), -1)
    return beta + newton_step(gradient, curvature, beta)


def quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Score all documents: doc_id and score, the probability of good quality.

    Null and empty texts are scored as texts without words; a null source or language is
    one of its own.
    """
    @F.pandas_udf("double")
    def score(text: pd.Series, source: pd.Series, lang: pd.Series, length: pd.Series) -> pd.Series:
        described = np.array([style(t) for t in text], dtype=float).reshape(-1, 8)
        return pd.Series(model.probability(described, _page(source, lang, length)))

    return docs.select("doc_id", "text", *_page_columns()).select(
        "doc_id", score("text", "_source", "_lang", "_length").alias("score"))
