"""Fingerprints of texts from their most improbable byte windows, comparable by their bits.

Every window of a text has an entropy, and a table says how common each entropy is in
a corpus.  Where one window is the rarest among its neighbours often enough, it becomes
a feature.  Features go into a chain of Bloom filters, a new one whenever the last is
full.  Two texts are alike as far as the filters of each find their bits in those of
the other, beyond the overlap to be expected by chance (Roussev, "Data Fingerprinting
with Similarity Digests", 2010).

A fingerprint depends on the text and the table alone; keep the table to compare texts
of different runs.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from cellguard.llm.text import MIX, mix, runs, utf8

# Bytes of a window, and neighbouring windows among which it must be the rarest.
WINDOW = 32
# Of the groups of neighbours that a window belongs to, those in which it must win.
LEAST_WINS = 8
# Windows with less entropy than this (in bits a byte) are the last choice: rules, blanks, repeated letters.
LEAST_BITS = 1.5
# Bits and features of a filter; each feature sets five bits.
FILTER_BITS = 2048
FILTER_BYTES = FILTER_BITS // 8
FILTER_FEATURES = 160
HASHES = 5
# Texts are read in pieces of about so many bytes, to bound memory.
PIECE_BYTES = 1 << 18

# A byte that occurs n times in a window takes n * log2(n) from its entropy; in units of 1/256 bit.
_SHARE = np.round(256 * np.arange(WINDOW + 1) * np.log2(np.maximum(1, np.arange(WINDOW + 1)))).astype(np.int32)
_STEP = np.diff(_SHARE)
# Entropies are told apart in units of 1/64 bit for the whole window.
LEVELS = int(_SHARE[-1] >> 2) + 1
LEAST_LEVEL = int(LEAST_BITS * WINDOW * 64)
_FACTORS = mix(np.arange(1, WINDOW + 1, dtype=np.uint64) * MIX) | np.uint64(1)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """The entropy of each whole window of ``data``, as a level from 0 to ``LEVELS - 1``."""
    count = len(data) - WINDOW + 1
    if count < 1:
        return np.empty(0, np.int32)
    # How often a byte occurs again among the next and the last bytes of a window's length.
    ahead, before = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for distance in range(1, WINDOW):
        same = (data[distance:] == data[:-distance]).view(np.uint8)
        ahead[:-distance] += same
        before[distance:] += same
    taken = np.empty(count, np.int32)
    taken[0] = _SHARE[np.bincount(data[:WINDOW])].sum()
    taken[1:] = _STEP[before[WINDOW:]] - _STEP[ahead[: count - 1]]
    return (_SHARE[-1] - np.cumsum(taken, dtype=np.int32)) >> 2


def _pieces(texts: list[bytes]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Texts joined to pieces: (first text, number of texts, bytes, end of each text)."""
    for rows in runs([len(t) for t in texts], PIECE_BYTES):
        part = texts[rows]
        yield rows.start, len(part), np.frombuffer(b"".join(part), np.uint8), np.cumsum([len(t) for t in part])


def _window_text(ends: np.ndarray, count: int) -> np.ndarray:
    """The text that each window belongs to; -1 where it reaches over a text's end."""
    starts = np.arange(count)
    text = np.searchsorted(ends, starts, "right")
    return np.where(starts + WINDOW <= ends[text], text, -1)


def level_counts(texts: DataFrame, column: str = "text") -> np.ndarray:
    """How many windows of all texts have each entropy."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LEVELS, np.int64)
        for batch in batches:
            for _, _, data, ends in _pieces([utf8(t) for t in batch.column(0).to_pylist()]):
                levels = entropy_levels(data)
                if len(levels):
                    total += np.bincount(levels[_window_text(ends, len(levels)) >= 0], minlength=LEVELS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["level", "n"])

    # One number for each level reaches the driver, however many texts there are.
    rows = texts.select(column).mapInArrow(count, "level long, n long").groupBy("level").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(LEVELS, np.int64)
    for row in rows:
        out[row["level"]] = row["n"]
    return out


def rarity(counts: np.ndarray) -> np.ndarray:
    """Each entropy's place from the rarest to the most common; the lowest entropies come last."""
    order = np.lexsort((-np.arange(LEVELS), counts, np.arange(LEVELS) < LEAST_LEVEL))
    place = np.empty(LEVELS, np.int64)
    place[order] = np.arange(LEVELS)
    return place


def corpus_rarity(texts: DataFrame, column: str = "text") -> np.ndarray:
    """The table that fingerprints need, from all texts of a corpus."""
    return rarity(level_counts(texts, column))


def _winners(place: np.ndarray) -> np.ndarray:
    """The windows that are the rarest of their neighbours in ``LEAST_WINS`` groups; -1 stands for no window."""
    count = len(place)
    key = np.where(place < 0, np.iinfo(np.int64).max, place << 32 | np.arange(count))
    # Windows over a text's end part the texts, so a group never sees windows of two texts.
    edge = np.full(WINDOW - 1, np.iinfo(np.int64).max)
    least, width = np.concatenate([edge, key, edge]), 1
    while width < WINDOW:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    wins = np.bincount(least[least != np.iinfo(np.int64).max] & 0xFFFFFFFF, minlength=count)
    return np.flatnonzero(wins >= LEAST_WINS)


def _codes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    windows = data[starts[:, None] + np.arange(WINDOW)].astype(np.uint64) + np.uint64(1)
    return mix((windows * _FACTORS).sum(axis=1, dtype=np.uint64))


def _filters(codes: np.ndarray) -> bytes:
    """The chain of Bloom filters that holds each distinct feature once, in order of appearance."""
    _, first = np.unique(codes, return_index=True)
    codes = codes[np.sort(first)]
    chain = np.zeros((-(-len(codes) // FILTER_FEATURES), FILTER_BITS), bool)
    at = np.arange(len(codes)) // FILTER_FEATURES
    for k in range(HASHES):
        chain[at, codes >> np.uint64(11 * k) & np.uint64(FILTER_BITS - 1)] = True
    return np.packbits(chain, axis=1).tobytes()


def text_filters(texts: list[str | None], place: np.ndarray) -> Iterator[bytes]:
    """The Bloom filters of each text: none for an empty one; one shorter than a window is a single feature."""
    for _, count, data, ends in _pieces([utf8(t) for t in texts]):
        levels = entropy_levels(data)
        if len(levels):
            text = _window_text(ends, len(levels))
            starts = _winners(np.where(text < 0, -1, place[levels]))
            codes, edges = _codes(data, starts), np.searchsorted(text[starts], np.arange(count + 1))
        else:
            codes, edges = np.empty(0, np.uint64), np.zeros(count + 1, int)
        begin = 0
        for i, end in enumerate(ends.tolist()):
            if 0 < end - begin < WINDOW:
                short = np.zeros(WINDOW, np.uint8)
                short[: end - begin] = data[begin:end]
                yield _filters(_codes(short, np.zeros(1, int)))
            else:
                yield _filters(codes[edges[i] : edges[i + 1]])
            begin = end


def fingerprint(text: Column | str, place: np.ndarray) -> Column:
    """The fingerprint of a text, in Base64; empty for a NULL or empty text.  ``place`` comes from ``corpus_rarity``."""

    @F.pandas_udf("string")
    def digest(texts: pd.Series) -> pd.Series:
        return pd.Series([base64.b64encode(f).decode() for f in text_filters(texts.tolist(), place)], dtype=object)

    return digest(text)


def _bits(fingerprint: str) -> np.ndarray:
    return np.unpackbits(np.frombuffer(base64.b64decode(fingerprint), np.uint8).reshape(-1, FILTER_BYTES), axis=1).astype(np.float32)


def bit_likeness(a: str | None, b: str | None) -> float:
    """How alike two fingerprints are, from 0 to 1; equal ones are 1, also empty ones."""
    if (a or "") == (b or ""):
        return 1.0
    if not a or not b:
        return 0.0
    x, y = _bits(a), _bits(b)
    ones = x.sum(axis=1)[:, None], y.sum(axis=1)[None, :]
    shared = x @ y.T
    chance = ones[0] * ones[1] / FILTER_BITS
    # Overlaps that chance explains count as none.
    excess = np.where(shared > chance + 3 * np.sqrt(chance), shared - chance, 0)
    # Each text's bits found in the other one, as a share of those that could be.
    found = [(excess / (1 - other / FILTER_BITS)).sum() / own.sum() for own, other in (ones, ones[::-1])]
    return float(min(1.0, *found))


@F.pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """``bit_likeness`` of two columns of fingerprints."""
    return pd.Series(list(map(bit_likeness, a, b)), dtype=float)
