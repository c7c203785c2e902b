"""Language identification by Bayesian evidence fusion.

For each candidate language, the likelihood of a text's letter trigrams is
multiplied by that of the language its markup declares and by a prior for where it
comes from.  Priors are smoothed down a hierarchy: those of an address suffix lean
on all rows, those of a host on its suffix, the more so the fewer rows there are.
How far to trust a declaration, and all priors, come from grouped sums over the
rows to be identified.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellguard.llm.text import utf8
from cellguard.session import shared_dir

# About so many labelled texts of each language at most train the trigram model.
TRAINING_ROWS = 5_000
BUCKETS = 1 << 16
# Trigrams' worth of the average language that each one starts with, so that one with few texts
# neither loses by the trigrams they lack nor attracts texts that are in no language.
BACKGROUND = BUCKETS / 2
# So many languages are counted or fetched at once, to bound memory.
LANGUAGES_AT_ONCE = 50
# No language is ruled out entirely, so that chances can be multiplied.
LEAST_CHANCE = 1e-300
# Only well-formed codes name a language; junk in a label column doesn't.
LANGUAGE_CODE = "^[a-z]{2,3}$"
# Rows' worth of the wider prior that a host or suffix starts with.
SMOOTHING = 5.0
# What isn't text in a page.  Each part matches up to its end or that of the page, so no character is
# searched twice; the end tags of scripts and styles are tags of their own.
MARKUP = r"(?is)<(script|style)\b.*?(?=</\1\b|\z)|<!--.*?(?:-->|\z)|<[a-z/!?][^>]*(?:>|\z)|&\w+;"
DECLARED = r"(?i)<html\b[^<>]*?\slang\s*=\s*[\"']?([a-zA-Z]+)"
NOT_LETTERS = bytes(c for c in range(128) if not chr(c).isalpha())
TO_SPACE = bytes.maketrans(NOT_LETTERS, b" " * len(NOT_LETTERS))


def trigrams(text: str | None) -> np.ndarray:
    """Buckets of the byte trigrams of the text's words, each between two spaces."""
    data = utf8(text and text.lower()).translate(TO_SPACE)
    letters = np.frombuffer(b" " + b" ".join(data.split()) + b" ", np.uint8).astype(np.uint32)
    if len(letters) < 3:
        return letters[:0]
    return ((letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]) * np.uint32(2654435761)) >> np.uint32(16)


@dataclass(frozen=True)
class TrigramModel:
    languages: list[str]
    log_shares: np.ndarray  # by bucket and language

    def evidence(self, text: str | None) -> np.ndarray | None:
        """The chance of each language if only the text counts; None for a text without letters or a model without languages."""
        found = trigrams(text)
        if not len(found) or not self.languages:
            return None
        # Long texts are summed in pieces, to bound memory.
        piece = 4_000_000 // len(self.languages) + 1
        total = sum(self.log_shares[found[i : i + piece]].sum(axis=0, dtype=np.float64) for i in range(0, len(found), piece))
        # Every letter stands in three trigrams, but is evidence only once.
        return np.maximum(_softmax(total[None] / 3)[0], LEAST_CHANCE)


def primary(lang: str) -> Column:
    """The language of a tag in lower case, without script and region; NULL for an undetermined or malformed one."""
    tag = F.regexp_extract(F.lower(lang), "^[^-_]*", 0)
    return F.when(tag.rlike(LANGUAGE_CODE) & (tag != "und"), tag)


def train(texts: DataFrame, *, rows: int = TRAINING_ROWS) -> TrigramModel:
    """Fit a model to ``texts`` (doc_id, text, lang), of which about ``rows`` at most are used for each language.

    Every language that labels a text with letters is a candidate, however rare.
    The model takes 256 KB for each.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}

        def counted() -> Iterator[pd.DataFrame]:
            for lang, found in sums.items():
                at = np.flatnonzero(found)
                yield pd.DataFrame({"lang": lang, "bucket": at, "n": found[at]})
            sums.clear()

        for batch in batches:
            for text, lang in batch.itertuples(index=False):
                if lang not in sums and len(sums) == LANGUAGES_AT_ONCE:
                    yield from counted()
                sums.setdefault(lang, np.zeros(BUCKETS, np.int64))[:] += np.bincount(trigrams(text), minlength=BUCKETS)
        yield from counted()

    labelled = texts.select("doc_id", "text", primary("lang").alias("lang")).where("lang is not null and doc_id is not null")
    # The same texts each time: those whose doc_id has a low hash.
    share = F.broadcast(labelled.groupBy("lang").agg((F.lit(rows) / F.count("*")).alias("share")))
    low = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.col("share") * (1 << 30)
    known = labelled.join(share, "lang").where(low).select("text", "lang")
    sums = known.mapInPandas(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).checkpoint()
    languages = sorted(r["lang"] for r in sums.select("lang").distinct().collect())
    counts = np.zeros((BUCKETS, len(languages)), np.float32)
    for start in range(0, len(languages), LANGUAGES_AT_ONCE):
        some = languages[start : start + LANGUAGES_AT_ONCE]
        # A row for each language and bucket at most.
        found = sums.where(F.col("lang").isin(some)).toPandas()
        counts[found["bucket"], found["lang"].map({k: start + i for i, k in enumerate(some)}).astype(int)] = found["n"]
    sizes = counts.sum(axis=0, dtype=np.float64)
    average = sum(((counts[:, i] + 0.5) / (n + BUCKETS / 2) for i, n in enumerate(sizes)), np.zeros(BUCKETS)) / max(1, len(languages))
    for i, n in enumerate(sizes):
        counts[:, i] = np.log((counts[:, i] + BACKGROUND * average) / (n + BACKGROUND))
    return TrigramModel(languages, counts)


def _evidence(model: Broadcast[TrigramModel]) -> Callable[[pd.Series], pd.Series]:
    def evidence(texts: pd.Series) -> pd.Series:
        return pd.Series([model.value.evidence(t) for t in texts], dtype=object)

    return evidence


def text_evidence(model: TrigramModel, df: DataFrame, text: Column | str) -> Column:
    """A column with the chance of each of the model's languages if only the text counts."""
    return F.pandas_udf(_evidence(df.sparkSession.sparkContext.broadcast(model)), "array<double>")(text)


def _softmax(logs: np.ndarray) -> np.ndarray:
    """Chances in proportion to exp(logs), row by row."""
    parts = np.exp(logs - logs.max(axis=1, keepdims=True))
    return parts / parts.sum(axis=1, keepdims=True)


def _verdicts(languages: list[str], total: np.ndarray) -> Callable[..., pd.DataFrame]:
    """Fuses rows' evidence with the sums of those that share their declaration, suffix and host."""

    def judge(evidence: pd.Series, declared: pd.Series, suffix: pd.Series, host: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"lang": None, "confidence": 0.0, "text_lang": None}, index=range(len(evidence)), dtype=object)
        known = np.flatnonzero(evidence.notna())
        step = 100_000 // max(1, len(languages)) + 1
        for at in (known[i : i + step] for i in range(0, len(known), step)):
            mine, *groups = (np.stack(x.iloc[at].to_list()) for x in (evidence, declared, suffix, host))
            # What the other rows of each group say.
            every, declaring, *places = (np.maximum(x - mine, 0) for x in (total, *groups))
            prior = (every + 1) / (every.sum(axis=1, keepdims=True) + len(languages))
            for place in places:
                prior = (place + SMOOTHING * prior) / (place.sum(axis=1, keepdims=True) + SMOOTHING)
            # How often rows of a language declare what this one does.
            trust = (declaring + 0.5) / (every + 1)
            chances = _softmax(np.log(mine) + np.log(prior) + np.log(trust))
            out.iloc[at, 0] = [languages[i] for i in chances.argmax(axis=1)]
            out.iloc[at, 1] = chances.max(axis=1)
            out.iloc[at, 2] = [languages[i] for i in mine.argmax(axis=1)]
        return out.astype({"confidence": float})

    return judge


def fuse(rows: DataFrame, languages: list[str]) -> DataFrame:
    """Fuse the evidence of ``rows``: id, evidence (see text_evidence), declared, suffix, host.

    Returns id, lang, confidence (its posterior chance), text_lang (what the text
    alone says) and declared.  A row without text evidence gets NULL for lang and
    text_lang and confidence 0: address and markup alone don't make a language.
    NULL hosts, suffixes and declarations are groups of their own.  A row's own
    text doesn't count towards its priors.
    """
    shared_dir(rows.sparkSession)
    rows = rows.withColumn("declared", F.lower("declared")).checkpoint()
    known = rows.where("evidence is not null")

    def sums(*by: str) -> DataFrame:
        return known.groupBy(*by).agg(F.array(*[F.sum(F.col("evidence")[i]) for i in range(len(languages))]).cast("array<double>").alias("_".join(["sum", *by])))

    total = np.array([x or 0.0 for x in sums().first()[0]])
    joined = rows
    for by in (["declared"], ["suffix"], ["suffix", "host"]):
        other = sums(*by)
        other = other.select(*[F.col(c).alias(f"{c}_") for c in by], other.columns[-1])
        match = [joined[c].eqNullSafe(other[f"{c}_"]) for c in by]
        joined = joined.join(other, match, "left").drop(*[f"{c}_" for c in by])
    judge = F.pandas_udf(_verdicts(languages, total), "lang string, confidence double, text_lang string")
    found = joined.select("id", "declared", judge("evidence", "sum_declared", "sum_suffix", "sum_suffix_host").alias("found"))
    return found.select("id", "found.*", "declared")


def identify_pages(pages: DataFrame, model: TrigramModel) -> DataFrame:
    """The language of every web page (page_id, url, html): see ``fuse``; the key is page_id.

    The text is what remains without scripts, styles, comments and tags; one that
    doesn't end takes the rest of the page, as in a browser.  The declared language
    is the primary one of the html element's lang attribute.  A page without html or
    letters has no language.  Pages without url form one group; repeated rows count
    and return as often as they stand there, and other columns are ignored.
    """
    text = F.regexp_replace("html", MARKUP, " ")
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]*)", 1))
    declared = F.regexp_extract("html", DECLARED, 1)
    rows = pages.select(
        F.col("page_id").alias("id"), text_evidence(model, pages, text).alias("evidence"), F.nullif(declared, F.lit("")).alias("declared"),
        F.regexp_extract(host, r"([^.]*)$", 1).alias("suffix"), host.alias("host"),
    )
    return fuse(rows, model.languages).withColumnRenamed("id", "page_id")


def drop_unidentified(docs: DataFrame, *, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` in the language they are labelled with, all columns as they are.

    A document (doc_id, text, lang, source) is dropped if its text has no letters,
    if no language reaches the confidence ``least``, or if its label names another
    language than the one found.  Sources act as hosts.  All rows of a
    doc_id share its fate; rows without doc_id stay.
    """
    model = train(docs)
    if not model.languages:
        return docs
    rows = docs.select(
        F.col("doc_id").alias("id"), text_evidence(model, docs, "text").alias("evidence"), primary("lang").alias("declared"),
        F.lit(None).cast("string").alias("suffix"), F.col("source").alias("host"),
    )
    found = fuse(rows, model.languages)
    other = F.col("declared").isin(model.languages) & (F.col("declared") != F.col("lang"))
    rejected = found.where((F.col("confidence") < least) | F.coalesce(other, F.lit(False))).select(F.col("id").alias("doc_id")).distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)
