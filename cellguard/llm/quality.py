"""Quality rules: base rules on text statistics, then robust multivariate outliers.

Every text is described by a few statistics.  Texts that pass the base rules are
compared with the others of their language and source: a minimum-covariance-
determinant (MCD) estimate of the centre and spread is fitted to the most
concentrated three quarters of each group, from several starts, and a text whose Mahalanobis distance
from it is too large is rejected.  Every source's estimate leans on that of its
language, the more so the fewer documents it has.

Fitting runs as concentration steps over all rows: each step takes the distance
that three quarters of a group stay within, then sums the rows inside it.  Only sums
travel, so no group has to fit into one task, and a group of any size costs the same.
Of the fits that the starts lead to, the one with the smallest determinant counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellguard.llm.text import utf8, windows, word_codes
from cellguard.session import shared_dir

SYMBOLS = "#*$%&|<>"
STATS_SCHEMA = (
    "doc_id long, lang string, source string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
)
# The transformed statistics, and for each the standard deviation that every
# group is granted at least: in many groups most texts have no symbol or repeat
# at all, and a first one is no reason to reject a text.  They are small enough
# for each statistic to reject a text by itself: in a group without repeats, one
# with over 30 percent of its words in repeated windows.
FEATURES = {
    "word_chars / n_words": 0.5,
    "sqrt(n_symbols / word_chars)": 0.04,
    "sqrt(n_dup_lines / n_words)": 0.06,
    "sqrt(n_repeat_words / n_words)": 0.1,
}

# Fits start from these quantiles of each statistic as their centre.
STARTS = [0.5, 0.25, 0.75]
# Up to so many estimates (about 400 bytes each) are sent to all tasks at once.
BROADCAST_ESTIMATES = 50_000
# Beyond that, rows of a group meet its estimates in so many places, however large the group is.
GROUP_PARTS = 32


def repeated_words(codes: np.ndarray, size: int = 3) -> int:
    """Words that stand in a window of ``size`` words which the text has twice or more."""
    if len(codes) < size:
        return 0
    _, group, count = np.unique(windows(codes, size), return_inverse=True, return_counts=True)
    starts = np.flatnonzero(count[group] > 1)
    edge = np.zeros(len(codes) + 1, np.int64)
    edge[starts] += 1
    np.subtract.at(edge, starts + size, 1)
    return int((np.cumsum(edge) > 0).sum())


def text_stats(text: str | None) -> tuple[int, int, int, int, int]:
    """(words, code points in words, symbols, repeated lines, words in repeated windows)."""
    text = text or ""
    codes, symbols = word_codes(utf8(text)), sum(map(text.count, SYMBOLS))
    blanks = sum(map(text.count, " \t\n\r\x0b\x0c"))
    lines = [x for x in text.split("\n") if x.strip(" \t\r\x0b\x0c")]
    return len(codes), len(text) - blanks, symbols, len(lines) - len(set(lines)), repeated_words(codes)


def describe(docs: DataFrame) -> DataFrame:
    """The statistics of every document (STATS_SCHEMA); a NULL text has no words."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            stats = pd.DataFrame([text_stats(x) for x in batch.pop("text")], columns=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"])
            yield pd.concat([batch.reset_index(drop=True).astype({"doc_id": "Int64"}), stats], axis=1)

    return docs.select("doc_id", "lang", "source", "text").mapInPandas(rows, STATS_SCHEMA)


def _estimates(sums: pd.DataFrame, floors: np.ndarray, consistency: float, prior_rows: float) -> pd.DataFrame:
    """Centre, mean products, inverse spread and its determinant's logarithm from counts, sums and sums of products.

    Where there is a prior, it counts as so many further rows.
    """
    p = len(floors)
    out = []
    for n, s, q, centre, square in zip(*(sums[c] for c in ("n", "s", "q", "prior_centre", "prior_square"))):
        if centre is not None:
            n, s, q = n + prior_rows, s + prior_rows * centre, q + prior_rows * square
        mean, square = s / n, q / n
        spread = (square.reshape(p, p) - np.outer(mean, mean)) * consistency + np.diag(floors**2)
        out.append((mean, square, np.linalg.inv(spread).ravel(), np.linalg.slogdet(spread)[1]))
    return pd.DataFrame(out, columns=["centre", "square", "inverse", "log_det"])


def _distance(z: str, centre: str, inverse: str, p: int) -> Column:
    """The squared Mahalanobis distance as plain arithmetic."""
    away = [F.col(z)[i] - F.col(centre)[i] for i in range(p)]
    return sum(away[i] * away[j] * F.col(inverse)[i * p + j] for i in range(p) for j in range(p))


def join_estimates(rows: DataFrame, estimates: DataFrame, few: bool, how: str = "inner") -> DataFrame:
    """``rows`` with the estimates of their ``grp``; ``rows`` come from a checkpoint, so that each keeps its place."""
    if few:
        return rows.join(F.broadcast(estimates), "grp", how)
    parts = estimates.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(GROUP_PARTS - 1))))
    placed = rows.withColumn("part", F.pmod(F.monotonically_increasing_id(), F.lit(GROUP_PARTS)).cast("int"))
    return placed.join(parts, ["grp", "part"], how).drop("part")


def fit_mcd(
    rows: DataFrame, floors: list[float], *, prior: DataFrame | None = None, prior_rows: float = 200.0, share: float = 0.75, steps: int = 6, consistency: float = 1.6
) -> DataFrame:
    """Robust centre and inverse spread of ``z`` (array<double>) for each value of ``grp``.

    Takes ``steps`` concentration steps from each of STARTS, with the floors as
    spread.  ``consistency`` makes up for the tails that the kept ``share`` lacks.
    ``prior`` (grp, prior_centre, prior_square) counts as ``prior_rows`` further rows
    of a group.  Returns grp, centre, square (mean products), inverse.
    """
    p, least = len(floors), np.array(floors)

    def estimate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.concat([batch[["grp", "start"]], _estimates(batch, least, consistency, prior_rows)], axis=1)

    quantiles = [F.percentile_approx(F.col("z")[i], STARTS, 10000).alias(f"z{i}") for i in range(p)]
    starts = [F.struct(F.lit(k).alias("start"), F.array(*[F.col(f"z{i}")[k] for i in range(p)]).alias("centre")) for k in range(len(STARTS))]
    inverse = F.array(*[F.lit(float(i == j) / (2 * floors[i]) ** 2) for i in range(p) for j in range(p)])
    fit = rows.groupBy("grp").agg(*quantiles).select("grp", F.explode(F.array(*starts)).alias("s")).select("grp", "s.*", inverse.alias("inverse")).checkpoint()
    few = fit.count() <= BROADCAST_ESTIMATES
    if prior is None:
        prior = rows.sparkSession.createDataFrame([], "grp string, prior_centre array<double>, prior_square array<double>")
    sums = F.array(*[F.sum(F.col("z")[i]) for i in range(p)])
    products = F.array(*[F.sum(F.col("z")[i] * F.col("z")[j]) for i in range(p) for j in range(p)])
    distance = _distance("z", "centre", "inverse", p)
    for _ in range(steps):
        fit = fit.select("grp", "start", "centre", "inverse")
        cut = join_estimates(rows, fit, few).groupBy("grp", "start").agg(F.percentile_approx(distance, share, 10000).alias("cut"))
        inside = join_estimates(rows, fit.join(cut, ["grp", "start"]), few).where(distance <= F.col("cut"))
        found = inside.groupBy("grp", "start").agg(F.count("*").alias("n"), sums.alias("s"), products.alias("q")).join(prior, "grp", "left")
        fit = found.mapInPandas(estimate, "grp string, start int, centre array<double>, square array<double>, inverse array<double>, log_det double").checkpoint()
    best = F.min_by(F.struct("centre", "square", "inverse"), F.struct("log_det", "start")).alias("best")
    return fit.groupBy("grp").agg(best).select("grp", "best.*").checkpoint()


def judge_documents(docs: DataFrame, *, limit: float = 30.0) -> DataFrame:
    """The statistics of every document with the verdicts ``base_failed`` and ``kept``.

    base_failed: under 50 words, or over half of the words in repeated windows.
    kept: passed the base rules, and within squared distance ``limit`` of its
    group.  Documents are grouped by language and source; see ``fit_mcd`` for how
    the language's estimate counts in that of each source.  NULL languages and
    sources are groups of their own.  Other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    z = F.array(*map(F.expr, FEATURES))
    stats = describe(docs).withColumn("base_failed", failed).withColumn("z", F.when(~F.col("base_failed"), z))
    stats = stats.select("*", F.to_json(F.struct("lang")).alias("language"), F.to_json(F.struct("lang", "source")).alias("grp")).checkpoint()
    usual, floors = stats.where("not base_failed"), list(FEATURES.values())
    languages = fit_mcd(usual.select(F.col("language").alias("grp"), "z"), floors)
    wider = languages.select(F.col("grp").alias("language"), F.col("centre").alias("prior_centre"), F.col("square").alias("prior_square"))
    prior = usual.select("grp", "language").distinct().join(wider, "language").drop("language").checkpoint()
    fit = fit_mcd(usual.select("grp", "z"), floors, prior=prior)
    distance = _distance("z", "centre", "inverse", len(floors))
    return join_estimates(stats, fit, fit.count() <= BROADCAST_ESTIMATES, "left").select(
        *[c for c in stats.columns if c not in ("lang", "source", "base_failed", "z", "language", "grp")],
        "base_failed",
        (~F.col("base_failed") & F.coalesce(distance <= limit, F.lit(True))).alias("kept"),
        distance.alias("distance"),
    )
