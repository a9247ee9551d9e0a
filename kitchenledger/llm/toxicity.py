"""Toxicity grades by cumulative-link ordinal regression on the words of a text.

Severity is graded 0, 1, 2, ... One weight per word is shared by all grades, and
ordered thresholds cut the weighted sum into grades: the chance that a text is
graded above k is the logistic function of its sum less the k-th threshold. The
sum of those chances is the expected severity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitchenledger.session import Stages

#: Labelled documents of each grade that the model is fitted on, and words that it may weigh.
SAMPLE, VOCABULARY = 3000, 3000
#: Standard errors by which the mean grade of a word's documents must differ from that of all.
TELLING = 6
_WORD = regex.compile(r"\p{L}+")


@dataclass(frozen=True)
class OrdinalModel:
    weights: dict[str, float]
    thresholds: tuple[float, ...]

    def severity(self, words: set[str]) -> float:
        total = sum(self.weights[w] for w in words if w in self.weights)
        return float(sum(1 / (1 + np.exp(-np.clip(total - t, -500, 500))) for t in self.thresholds))


def words_of(text: str | None) -> set[str]:
    """The distinct lower-cased letter runs of a text, and their first four, five and six letters.

    Beginnings are marked with a hyphen. They carry over what is known of a word
    to its other endings, also to those that no labelled text has.
    """
    words = set(_WORD.findall((text or "").lower()))
    return words | {f"{w[:n]}-" for w in words for n in (4, 5, 6) if len(w) >= n}


def _words_column(texts: pa.Array) -> pa.Array:
    return pa.array([sorted(words_of(t.as_py())) for t in texts], pa.list_(pa.string()))


def graded_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts with a severity grade made from yes-or-no labels (``doc_id``, ``toxic`` 0 or 1).

    Grade 0 is not toxic. A toxic text is graded 2 if toxicity marks make up a
    fiftieth of its distinct words and beginnings or more, else 1; marks are the words that occur in
    toxic documents at least ten times as often as in others, by share of documents.
    Rows with a null label or doc_id are left out.
    """
    spark = docs.sparkSession
    known = labels.where(F.col("toxic").isNotNull()).select("doc_id", F.col("toxic").cast("int"))
    with Stages(spark, "grades") as stages:
        sampled = _sample(known.withColumnRenamed("toxic", "grade"), range(2))
        texts = stages.keep(docs.select("doc_id", "text").join(sampled, "doc_id").select(
            "doc_id", "text", "grade", F.arrow_udf(_words_column, "array<string>")("text").alias("words")))
        sizes = {r["grade"]: r["n"] for r in texts.groupBy("grade").agg(F.count(F.lit(1)).alias("n")).collect()}
        seen = texts.select("grade", F.explode("words").alias("word")).groupBy("word").agg(
            F.sum("grade").alias("toxic"), F.sum(1 - F.col("grade")).alias("clean"))
        share = (F.col("toxic") + 0.1) / max(sizes.get(1, 0), 1), (F.col("clean") + 0.1) / max(sizes.get(0, 0), 1)
        marks = [r["word"] for r in seen.where((F.col("toxic") >= 5) & (share[0] >= 10 * share[1]))
                 .orderBy(F.desc("toxic"), "word").limit(VOCABULARY).collect()]
        marked = F.size(F.array_intersect("words", F.array(*map(F.lit, marks)) if marks else F.expr("array('')")))
        dense = (50 * marked >= F.size("words")).cast("int")
        return stages.result(texts.select("doc_id", "words", F.when(F.col("grade") == 1, 1 + dense).otherwise(0).alias("grade")))


def _sample(labels: DataFrame, grades: range) -> DataFrame:
    """At most SAMPLE labelled rows of each grade, in an order that depends on the doc_id only."""
    parts = [labels.where((F.col("grade") == g) & F.col("doc_id").isNotNull()).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
             for g in grades]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def fit(graded: DataFrame, rounds: int = 300, penalty: float = 1e-4) -> OrdinalModel:
    """Fit the model on a bounded sample of ``graded`` (``doc_id``, ``words``, ``grade``).

    At most ``SAMPLE`` documents of each grade are used, and of their words the
    ``VOCABULARY`` whose occurrence says most about the grade. Grades run from 0
    to the largest one found; without a grade above 0, nothing counts as toxic.
    """
    top = graded.agg(F.max("grade")).first()[0] or 0
    if not top:
        return OrdinalModel({}, ())
    with Stages(graded.sparkSession, "severity") as stages:
        sample = stages.keep(_sample(graded.select("doc_id", "words", "grade"), range(top + 1)))
        mean, spread = sample.agg(F.avg("grade"), F.stddev_pop("grade")).first()
        telling = (sample.select("grade", F.explode("words").alias("word")).groupBy("word")
                   .agg(F.count(F.lit(1)).alias("n"), F.avg("grade").alias("grade"))
                   .withColumn("errors", F.sqrt("n") * F.abs(F.col("grade") - mean) / (spread or 1.0))
                   .where((F.col("n") >= 5) & (F.col("errors") >= TELLING))
                   .orderBy(F.desc("errors"), "word").limit(VOCABULARY))
        vocabulary = {r["word"]: i for i, r in enumerate(telling.collect())}

        def places(words: pa.Array) -> pa.Array:
            return pa.array([[vocabulary[w] for w in row.as_py() if w in vocabulary] for row in words], pa.list_(pa.int32()))

        rows = sample.select("grade", F.arrow_udf(places, "array<int>")("words").alias("at")).toPandas()
    grade = rows["grade"].to_numpy(np.int64)
    lengths = rows["at"].map(len).to_numpy(np.int64)
    at = np.concatenate([np.zeros(0, np.int64), *rows["at"]]).astype(np.int64)
    weights, thresholds = _descend(grade, at, np.repeat(np.arange(len(grade)), lengths), len(vocabulary), top, rounds, penalty)
    return OrdinalModel({w: float(weights[i]) for w, i in vocabulary.items()}, tuple(map(float, thresholds)))


def _descend(grade, at, row, n_words, top, rounds, penalty):
    """Minimise the cumulative-link loss by gradient steps of adaptive size (Adam)."""
    weight = np.full(len(grade), 1 / len(grade))
    # The first threshold is free, the others add positive steps, so they stay in order.
    x, m, v = np.concatenate([np.zeros(n_words), [0.0], np.zeros(top - 1)]), 0.0, 0.0
    for step in range(1, rounds + 1):
        cuts = np.cumsum(np.concatenate([x[n_words:n_words + 1], np.exp(x[n_words + 1:])]))
        edges = np.concatenate([[-np.inf], cuts, [np.inf]])
        total = np.bincount(row, x[at], len(grade))
        above, below = (1 / (1 + np.exp(-np.clip(total - edges[grade + k], -500, 500))) for k in (0, 1))
        chance = np.maximum(above - below, 1e-12)
        d_above, d_below = above * (1 - above), below * (1 - below)
        slope = -weight * (d_above - d_below) / chance
        by_cut = np.zeros(top + 2)
        np.add.at(by_cut, grade, weight * d_above / chance)
        np.add.at(by_cut, grade + 1, -weight * d_below / chance)
        later = np.cumsum(by_cut[1:-1][::-1])[::-1]
        gradient = np.concatenate([np.bincount(at, slope[row], n_words) + penalty * x[:n_words], later[:1],
                                   later[1:] * np.exp(x[n_words + 1:])])
        m, v = 0.9 * m + 0.1 * gradient, 0.99 * v + 0.01 * gradient ** 2
        x = x - 0.05 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return x[:n_words], np.cumsum(np.concatenate([x[n_words:n_words + 1], np.exp(x[n_words + 1:])]))


def score(docs: DataFrame, model: OrdinalModel, limit: float = 0.3) -> DataFrame:
    """Add ``severity`` (expected grade) and ``toxic`` (severity of ``limit`` or more) to every row of ``docs``.

    The whole text counts, whatever its length. A null or empty text is scored as
    one without words. Columns of these names are replaced.
    """
    def severities(texts: pa.Array) -> pa.Array:
        return pa.array([model.severity(words_of(t.as_py())) for t in texts], pa.float64())

    return docs.withColumn("severity", F.arrow_udf(severities, "double")("text")).withColumn("toxic", F.col("severity") >= limit)


__all__ = ["OrdinalModel", "fit", "graded_labels", "score"]
