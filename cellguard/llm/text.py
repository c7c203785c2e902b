"""Words and word shingles of whole texts, hashed into numpy arrays.

These helpers run inside Spark tasks, one text at a time, and give the same word
the same 64-bit code on every machine.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIX = np.uint64(0x9E3779B97F4A7C15)
EMPTY = np.empty(0, np.uint64)
# White space between words: space, and tab to carriage return.
SPACE = re.compile(rb"[\x20\x09-\x0D]")
IN_WORD = np.array([SPACE.match(bytes([c])) is None for c in range(256)])
# Texts are hashed in pieces of about so many bytes, to bound memory.
PIECE_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that all their bits look random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# A random number for each byte value at each of 64 places in a word.
_PLACED = mix(np.arange(1, 64 * 256 + 1, dtype=np.uint64) * MIX)


def _piece_codes(piece: np.ndarray) -> np.ndarray:
    inside = IN_WORD[piece]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    lengths = edges[1::2] - edges[::2]
    if not len(lengths):
        return EMPTY
    starts = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(starts, lengths)
    codes = _PLACED[(place & 63) << 8 | piece[inside]]
    if lengths.max() > 64:
        codes *= mix((place >> 6).astype(np.uint64)) | np.uint64(1)
    return mix(np.add.reduceat(codes, starts))


def word_codes(text: bytes) -> np.ndarray:
    """A code for each word of a text in UTF-8; words are runs of anything but ASCII white space."""
    if len(text) <= PIECE_BYTES:
        return _piece_codes(np.frombuffer(text, np.uint8))
    found, start = [], 0
    while start < len(text):
        space = SPACE.search(text, start + PIECE_BYTES)
        end = space.end() if space else len(text)
        found.append(_piece_codes(np.frombuffer(text, np.uint8, end - start, start)))
        start = end
    return np.concatenate(found)


def utf8(text: str | None) -> bytes:
    """The text's bytes; none for NULL."""
    return text.encode("utf-8", "surrogatepass") if text else b""


def windows(codes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each window of ``size`` words; a shorter text is one window."""
    if not len(codes):
        return EMPTY
    size = min(size, len(codes))
    count = len(codes) - size + 1
    out = np.full(count, size, np.uint64)
    for i in range(size):
        out = (out ^ codes[i : i + count]) * MIX
        out ^= out >> np.uint64(32)
    return out


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """The distinct shingles of ``size`` words, sorted."""
    found = np.sort(mix(windows(word_codes(text), size)))
    return found[np.r_[True, found[1:] != found[:-1]]] if len(found) else found


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it (names compare without case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def runs(sizes: list[int], limit: int) -> Iterator[slice]:
    """Cut a batch into consecutive slices of about ``limit`` in total size, one row at least."""
    start = total = 0
    for i, size in enumerate(sizes):
        if total and total + size > limit:
            yield slice(start, i)
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield slice(start, len(sizes))


# ASCII control characters and punctuation count as white space between plain words.
_PUNCTUATION = bytes(c for c in range(128) if not chr(c).isalnum())
_SPACES = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))


def plain_text(text: str | None) -> bytes:
    """A text in lower case, as UTF-8, with spaces in place of ASCII punctuation."""
    return text.lower().encode("utf-8", "surrogatepass").translate(_SPACES) if text else b""


def labelled_sample(rows: DataFrame, key: str, bound: int) -> DataFrame:
    """About ``bound`` rows at most, the same ones each time: those whose key has a low hash."""
    share = min(1.0, bound / max(1, rows.count()))
    return rows if share == 1 else rows.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(share * (1 << 30)))
