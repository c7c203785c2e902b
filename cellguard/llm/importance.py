"""Importance resampling: draw the documents that look most like a target corpus.

Every word and every pair of neighbouring words falls into one of a fixed number of
buckets, by the CRC-32 of its bytes.  A bucket's gain says how much more common it is
in the target than in the documents.  A document weighs the mean gain of its words
and pairs; noise that depends on its doc_id alone turns the heaviest documents into a
random draw in proportion to their weights, the same one on every run.

The checksums of all words of a batch are computed together.  CRC-32 is linear, so a
checksum is the exclusive or of one table entry for each byte, chosen by the byte and
its distance from the end, and of a constant for the length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellguard.llm.text import runs
from cellguard.session import new_workspace

# Distances from a word's end that the table covers; longer words are folded block by block.
BLOCK_BITS = 6
BLOCK = 1 << BLOCK_BITS
# Texts are hashed in pieces of about so many bytes, to bound memory.
PIECE_BYTES = 1 << 20
SPACE = ord(" ")


def _byte_steps() -> np.ndarray:
    """The CRC-32 register after one byte, by the byte that leaves it (polynomial EDB88320, reflected)."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, steps >> 1 ^ np.uint32(0xEDB88320), steps >> 1)
    return steps


_STEPS = _byte_steps()


def _zero_byte(register: np.ndarray) -> np.ndarray:
    return _STEPS[register & 255] ^ register >> 8


def _tables() -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Contributions by distance and byte, start values by length, and moves by 2**k blocks of zero bytes."""
    placed, started = [_STEPS], [np.uint32(0xFFFFFFFF)]
    for _ in range(BLOCK - 1):
        placed.append(_zero_byte(placed[-1]))
        started.append(_zero_byte(started[-1]))
    move = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    for _ in range(BLOCK):
        move = _zero_byte(move)
    moves = [move]
    while len(moves) < 32 - BLOCK_BITS:
        moves.append(_moved(moves[-1], moves[-1]))
    return np.array(placed), np.array(started), moves


def _moved(register: np.ndarray, move: np.ndarray) -> np.ndarray:
    return move[0][register & 255] ^ move[1][register >> 8 & 255] ^ move[2][register >> 16 & 255] ^ move[3][register >> 24]


PLACED, STARTED, MOVES = _tables()


def _shifted(register: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Registers after so many blocks of zero bytes each."""
    for k in range(int(blocks.max(initial=0)).bit_length()):
        register = np.where(blocks >> k & 1, _moved(register, MOVES[k]), register)
    return register


def _folded(codes: np.ndarray, distance: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The exclusive or of all bytes' contributions, for the span from each start to the next."""
    block = distance >> BLOCK_BITS
    parts = PLACED[distance & BLOCK - 1, codes]
    if not block.any():
        return np.bitwise_xor.reduceat(parts, starts)
    new = np.diff(block, prepend=block[0]) != 0
    new[starts] = True
    cuts = np.flatnonzero(new)
    parts = _shifted(np.bitwise_xor.reduceat(parts, cuts), block[cuts])
    return np.bitwise_xor.reduceat(parts, np.searchsorted(cuts, starts))


def _checksums(folded: np.ndarray, length: np.ndarray) -> np.ndarray:
    return ~(folded ^ _shifted(STARTED[length & BLOCK - 1], length >> BLOCK_BITS))


# Bytes of words, with A-Z in lower case; 0 for all others.
_WORD_BYTES = np.array([c if c > 127 or chr(c).isalnum() else 0 for c in bytes(range(256)).lower()], np.uint8)


@dataclass
class Features:
    """Checksums of the words of some texts and of their pairs, with the number of the text each is from."""

    words: np.ndarray
    word_text: np.ndarray
    pairs: np.ndarray
    pair_text: np.ndarray


def features(data: np.ndarray, ends: np.ndarray) -> Features:
    """All words and pairs of texts that lie one after the other in ``data``, each up to its end."""
    codes = _WORD_BYTES[data]
    inside = codes != 0
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    # A text's end also ends its last word.
    cuts = ends[(ends > 0) & (ends < len(data))]
    first[cuts] |= inside[cuts]
    last[cuts - 1] |= inside[cuts - 1]
    begins = np.flatnonzero(first)
    if not len(begins):
        none = np.empty(0, np.uint32)
        return Features(none, none, none, none)
    length = np.flatnonzero(last) + 1 - begins
    text = np.searchsorted(ends, begins, "right")
    codes = codes[inside]
    stops = np.cumsum(length)
    starts = stops - length
    distance = np.repeat(stops, length) - 1 - np.arange(len(codes))
    folded = _folded(codes, distance, starts)
    # In a pair, a space and the next word stand between the first word and the end.
    follows = np.append(length[1:], 0)
    before = _folded(codes, distance + np.repeat(follows + 1, length), starts)
    space = _shifted(PLACED[follows & BLOCK - 1, SPACE], follows >> BLOCK_BITS)
    pairs = _checksums((before ^ space)[:-1] ^ folded[1:], length[:-1] + 1 + length[1:])
    near = text[:-1] == text[1:]
    return Features(_checksums(folded, length), text, pairs[near], text[:-1][near])


def _long_text(data: np.ndarray) -> Iterator[Features]:
    """The features of one long text, piece by piece; a piece starts with the last word of the one before it."""
    start = end = 0
    while end < len(data):
        reach, end = end, min(len(data), end + PIECE_BYTES)
        while end < len(data) and _WORD_BYTES[data[end]]:
            gap = np.flatnonzero(_WORD_BYTES[data[end : end + PIECE_BYTES]] == 0)
            end += gap[0] if len(gap) else len(data[end : end + PIECE_BYTES])
        found = features(data[start:end], np.array([end - start]))
        if start < reach and len(found.words):
            found.words, found.word_text = found.words[1:], found.word_text[1:]
        yield found
        inside = _WORD_BYTES[data[start:end]] != 0
        words = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
        start += words[-1] if len(words) else 0 if inside[:1].any() else end - start


def batch_features(texts: pa.Array) -> Iterator[tuple[int, int, Features]]:
    """The features of a batch of texts: (first row, number of rows, features); a long text comes in several parts."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    for rows in runs(np.diff(offsets).tolist(), PIECE_BYTES):
        start, end = offsets[rows.start], offsets[rows.stop]
        if rows.stop - rows.start == 1 and end - start > PIECE_BYTES:
            for part in _long_text(data[start:end]):
                yield rows.start, 1, part
        else:
            yield rows.start, rows.stop - rows.start, features(data[start:end], offsets[rows.start + 1 : rows.stop + 1] - start)


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many features of the whole column ``text`` fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, found in batch_features(batch.column(0)):
                for codes in (found.words, found.pairs):
                    total += np.bincount(codes % np.uint32(buckets), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    # One number for each bucket reaches the driver, however many texts there are.
    rows = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(buckets, np.int64)
    for row in rows:
        out[row["bucket"]] = row["n"]
    return out


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket, a thousand times the logarithm of its share in the target over that in the documents, floored.

    Every bucket counts as if it held one feature more.
    """
    s, t, buckets = float(documents.sum()), float(target.sum()), len(documents)
    return np.array([math.floor(1000 * math.log((y + 1.0) * (s + buckets) / ((x + 1.0) * (t + buckets)))) for x, y in zip(documents.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gain: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight (the floored mean gain; 0 without features) of every document."""
    buckets = np.uint32(len(gain))

    def weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, pairs, total = (np.zeros(batch.num_rows, np.int64) for _ in range(3))
            for row, rows, found in batch_features(batch.column(1)):
                for codes, text, count in ((found.words, found.word_text, words), (found.pairs, found.pair_text, pairs)):
                    count[row : row + rows] += np.bincount(text, minlength=rows)
                    sums = np.append(0, np.cumsum(gain[codes % buckets]))
                    edges = np.searchsorted(text, np.arange(rows + 1))
                    total[row : row + rows] += np.diff(sums[edges])
            n = words + pairs
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words), pa.array(n), pa.array(total // np.maximum(n, 1))], ["doc_id", "n_words", "n_features", "weight"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(weights, f"doc_id {kind}, n_words long, n_features long, weight long")


def noisy_score(weight: str, seed: int):
    """The weight plus Gumbel noise in thousandths, which depends on the seed and doc_id alone."""
    draw = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(draw, 256), 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    return F.col(weight) + F.floor(-1000 * F.log(-F.log(uniform)))


def rank_documents(
    docs: DataFrame, target: DataFrame, *, percent: int = 25, least_words: int = 20, buckets: int = 10_000, seed: int = 7
) -> DataFrame:
    """Every document's doc_id, n_features, weight, score and its rank in the draw, all long but doc_id.

    Of the documents with ``least_words`` words, the ``percent`` percent with the highest
    scores are drawn and ranked from 1; ties go to the smaller doc_id, a missing one
    first.  All others have no rank.  Words are runs of letters and digits in ASCII,
    without case, and of any other characters.  A NULL or empty text has no features
    and weight 0, also a text of the target.  Repeated rows each count.  Other columns
    are ignored.  Empty tables give an empty result.
    """
    spark = docs.sparkSession
    gain = gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    path = new_workspace(spark, "importance")
    weigh(docs, gain).withColumn("score", noisy_score("weight", seed)).write.parquet(path)
    scored = spark.read.parquet(path).withColumn("fits", F.col("n_words") >= least_words)
    # Scores are whole thousandths of a logarithm: some ten thousand values, however many documents there are.
    counts = scored.where("fits").groupBy("score").count().orderBy(F.desc("score")).collect()
    drawn = sum(r["count"] for r in counts) * percent // 100
    before, ahead = [], 0
    for row in counts:
        if ahead >= drawn:
            break
        before.append((row["score"], True, ahead))
        ahead += row["count"]
    ahead_of = spark.createDataFrame(before, "score long, fits boolean, ahead long")
    place = F.row_number().over(Window.partitionBy("score", "fits").orderBy("doc_id"))
    ranked = scored.withColumn("place", place).join(F.broadcast(ahead_of), ["score", "fits"], "left")
    rank = F.col("ahead") + F.col("place")
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The drawn documents themselves, with all their columns; ``options`` as for ``rank_documents``.

    Rows are drawn by doc_id: rows without one are left out, and rows that share one come together.
    """
    drawn = rank_documents(docs, target, **options).where("rank is not null").select("doc_id").distinct()
    return docs.join(drawn, "doc_id", "left_semi")
