"""Toxicity by cumulative-link ordinal regression.

A text's severity is one of several ordered grades.  All thresholds between grades
share one weight for each word: P(grade > k) = sigmoid(weights * words - threshold k).
The model is fitted to a bounded sample of labelled texts; every other step runs
over all rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellguard.llm.text import labelled_sample, plain_text

# At most so many labelled texts train the model, and so many words can have a weight.
TRAINING_ROWS = 20_000
FEATURE_WORDS = 4_000
# A word needs so many labelled texts to count as a feature.
LEAST_TEXTS = 10


@dataclass(frozen=True)
class OrdinalModel:
    """Weights by word (UTF-8, lower case) and the ascending thresholds between grades."""

    weights: dict[bytes, float]
    thresholds: list[float]

    def severity(self, text: str | None) -> float:
        """The expected grade: the sum of the chances to be above each threshold."""
        found = Counter(filter(self.weights.__contains__, plain_text(text).split()))
        score = sum(self.weights[w] * (1 + log(n)) for w, n in found.items())
        return float(sum(1 / (1 + np.exp(np.clip(t - score, -500, 500))) for t in self.thresholds))


def fit_ordinal(row: np.ndarray, word: np.ndarray, value: np.ndarray, grade: np.ndarray, words: int, *, steps: int = 400, ridge: float = 1e-5) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds that maximise the likelihood of the grades (0 to their largest).

    The texts come as sparse entries (row, word, value).  Adam steps on the negative
    log-likelihood; the gaps between thresholds are kept positive as exponentials.
    """
    top, n = int(grade.max()), len(grade)
    above = np.array([(grade > k).mean() for k in range(top)])
    cuts = -np.log(above / (1 - above))
    x = np.r_[np.zeros(words), cuts[:1], np.log(np.maximum(np.diff(cuts), 1e-3))]
    m, v = np.zeros_like(x), np.zeros_like(x)
    lines = np.arange(n)
    for step in range(1, steps + 1):
        weights, gaps = x[:words], np.exp(x[words + 1 :])
        cuts = x[words] + np.r_[0.0, np.cumsum(gaps)]
        score = np.bincount(row, weights[word] * value, n)
        # P(grade > k) with certain ends: column g minus column g + 1 is the chance of grade g.
        over = np.c_[np.ones(n), 1 / (1 + np.exp(np.clip(cuts - score[:, None], -50, 50))), np.zeros(n)]
        chance = np.maximum(over[lines, grade] - over[lines, grade + 1], 1e-12)
        slope = over * (1 - over)
        by_score = -(slope[lines, grade] - slope[lines, grade + 1]) / chance / n
        by_cut = np.zeros((n, top + 2))
        by_cut[lines, grade] += slope[lines, grade] / chance / n
        by_cut[lines, grade + 1] -= slope[lines, grade + 1] / chance / n
        by_cut = by_cut.sum(axis=0)[1:-1]
        later = np.cumsum(by_cut[::-1])[::-1]
        g = np.r_[np.bincount(word, by_score[row] * value, words) + ridge * weights, later[0], later[1:] * gaps]
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        x -= 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return x[:words], x[words] + np.r_[0.0, np.cumsum(np.exp(x[words + 1 :]))]


def _word_counts(batch: pd.DataFrame) -> pd.DataFrame:
    """Replace the column ``text`` by word and n, a row for each distinct word; n is 0 for a text without words."""
    found = [Counter(plain_text(t).split()) or Counter({b"": 0}) for t in batch["text"]]
    out = batch.drop(columns="text").loc[batch.index.repeat([len(x) for x in found])]
    return out.assign(word=[w for x in found for w in x], n=[n for x in found for n in x.values()])


def train(texts: DataFrame, *, rows: int = TRAINING_ROWS, feature_words: int = FEATURE_WORDS) -> OrdinalModel | None:
    """Fit a model to ``texts`` (id, text, grade), of which about ``rows`` at most are used.

    Grades are whole numbers from 0; rows without one are left out.  Words count as
    features by how unevenly they spread over harmless and other texts.  Returns
    None if the sample doesn't have a harmless text and another one.
    """

    def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield _word_counts(batch)

    sample = labelled_sample(texts.where("grade is not null and id is not null"), "id", rows)
    found = sample.select("id", "text", "grade").mapInPandas(count_words, "id long, grade int, word binary, n int").checkpoint()
    size, other = found.select("id", "grade").distinct().agg(F.count("*"), F.count_if(F.expr("grade > 0"))).first()
    if not other or other == size:
        return None
    share = other / size
    spread = F.col("texts") * share * (1 - share)
    features = (
        found.where("n > 0").groupBy("word").agg(F.count("*").alias("texts"), F.count_if(F.expr("grade > 0")).alias("bad"))
        .where(F.col("texts") >= LEAST_TEXTS)
        .orderBy(((F.col("bad") - F.col("texts") * share) ** 2 / spread).desc(), "word").limit(feature_words).select("word")
    )
    words = [bytes(r["word"]) for r in features.collect()]
    numbered = texts.sparkSession.createDataFrame(list(zip(words, range(len(words)))), "word binary, number int")
    entries = found.join(F.broadcast(numbered), "word").select("id", "grade", "number", "n")
    every = found.select("id", "grade", F.lit(-1).alias("number"), F.lit(1).alias("n")).distinct()
    # ``rows`` bounds what this one task gets.
    fitted = entries.union(every).coalesce(1).mapInPandas(lambda batches: _fit(batches, len(words)), "number int, value double").collect()
    weights = {words[r["number"]]: r["value"] for r in fitted if r["number"] >= 0}
    return OrdinalModel(weights, sorted(r["value"] for r in fitted if r["number"] < 0))


def _fit(batches: Iterator[pd.DataFrame], words: int) -> Iterator[pd.DataFrame]:
    """Fit a model to all entries (id, grade, number of the word, n): weights by number, thresholds as -1."""
    columns = zip(*[(b["id"].to_numpy(), b["grade"].to_numpy(), b["number"].to_numpy(), b["n"].to_numpy()) for b in batches])
    ids, grades, numbers, counts = map(np.concatenate, columns)
    texts, first, row = np.unique(ids, return_index=True, return_inverse=True)
    _, grade = np.unique(grades[first], return_inverse=True)
    real = numbers >= 0
    weights, cuts = fit_ordinal(row[real], numbers[real], 1 + np.log(counts[real]), grade, words)
    yield pd.DataFrame({"number": np.r_[np.arange(words), np.full(len(cuts), -1)], "value": np.r_[weights, cuts]})


def grade_labels(docs: DataFrame, labels: DataFrame, *, rows: int = TRAINING_ROWS) -> DataFrame:
    """Graded training texts (id, text, grade) from yes-or-no labels (doc_id, toxic).

    Grade 0 is harmless.  Toxic texts get grade 1, or 2 if they hold over four
    words of those that toxic texts have at least twenty times as often.
    """
    known = labelled_sample(labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "doc_id", rows)
    # Bounded by ``rows``.
    texts = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")

    def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield _word_counts(batch)

    found = texts.select("doc_id", "text", "toxic").mapInPandas(count_words, "doc_id long, toxic int, word binary, n int").checkpoint()
    marked = found.groupBy("word").agg(F.count_if(F.expr("toxic > 0")).alias("bad"), F.count_if(F.expr("toxic <= 0")).alias("good"))
    marked = marked.where((F.col("bad") >= LEAST_TEXTS) & (F.col("bad") >= 20 * F.col("good"))).select("word")
    heavy = found.where("toxic > 0").join(marked, "word").groupBy("doc_id").agg(F.sum("n").alias("hits")).where("hits > 4").select("doc_id", F.lit(1).alias("heavy"))
    grade = F.when(F.col("toxic") > 0, 1 + F.coalesce("heavy", F.lit(0))).otherwise(0)
    return texts.join(F.broadcast(heavy), "doc_id", "left").select(F.col("doc_id").alias("id"), "text", grade.alias("grade"))


def severity(model: OrdinalModel | None, text: str) -> Column:
    """The expected severity grade of a text; 0 without a model, and nearly so for NULL or empty texts."""
    if model is None:
        return F.lit(0.0)

    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.severity(t) for t in texts], dtype=float)

    return F.pandas_udf(score, "double")(text)


def score_documents(docs: DataFrame, labels: DataFrame, *, reject_from: float = 0.5) -> DataFrame:
    """Every document's doc_id, expected severity and whether that rejects it."""
    model = train(grade_labels(docs, labels))
    scored = docs.select("doc_id", severity(model, "text").alias("severity"))
    return scored.withColumn("rejected", F.col("severity") >= reject_from)


def drop_toxic(docs: DataFrame, labels: DataFrame, *, reject_from: float = 0.5) -> DataFrame:
    """The rows of ``docs`` with an expected severity under ``reject_from``, all columns as they are."""
    return docs.where(severity(train(grade_labels(docs, labels)), "text") < reject_from)
