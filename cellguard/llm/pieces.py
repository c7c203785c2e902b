"""Sampled SentencePiece segmentations and lossless decoding.

All ways to cut a text into pieces form a lattice.  A forward pass (filtering)
gives the total weight of all ways to reach each place; a backward pass then
samples one way from the end, each piece in proportion to its weight.  The random
numbers depend only on the row's key, so a row always gets the same pieces.

Pieces never span words, so the forward pass runs once for each distinct word and
the backward pass for all words of many texts at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellguard.llm.text import MIX, mix, runs, utf8

UNIT = re.compile(rb" *[^ ]+| +")
# Text bytes that are sampled at once, and lattice edges that a worker remembers.
RUN_BYTES = 1 << 20
EDGES_KEPT = 1_500_000
CODES_TYPE = "doc_id long, piece_ids array<int>, lossless boolean"


class Vocabulary:
    """Pieces as bytes, with a plain space for the mark of a word's start, and their log-weights."""

    def __init__(self, pieces: list[bytes | None], weights: list[float], single_bytes: dict[int, int]) -> None:
        self.pieces = [p or b"" for p in pieces]
        for value, i in single_bytes.items():
            self.pieces[i] = bytes([value])
        self.weights = np.array(weights)
        self.byte_ids = np.array([single_bytes[b] for b in range(256)], np.int32)
        self._build_trie({p: i for i, p in enumerate(pieces) if p})

    def _build_trie(self, ids: dict[bytes, int]) -> None:
        """Number all beginnings of pieces; (number, next byte) leads to the next one."""
        numbers = {b"": 0}
        steps = {}
        for piece in sorted(ids):
            for n in range(1, len(piece) + 1):
                if piece[:n] not in numbers:
                    steps[numbers[piece[: n - 1]] << 8 | piece[n - 1]] = numbers[piece[:n]] = len(numbers)
        self.step_keys = np.array(sorted(steps), np.int64)
        self.step_to = np.array([steps[k] for k in sorted(steps)], np.int64)
        self.piece_at = np.array([ids.get(p, -1) for p in numbers], np.int32)
        self.from_start = np.full(256, -1)
        first = self.step_keys < 256
        self.from_start[self.step_keys[first]] = self.step_to[first]

    def edges(self, data: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pieces in words that lie end to end: first byte, last byte, piece.

        ``left`` is the number of bytes from each one to its word's end.  A character
        that no piece starts with is spelt in bytes.
        """
        at, node = np.arange(len(data)), self.from_start[data]
        covered = np.zeros(len(data), bool)
        found, size = [], 1
        while len(at):
            on = node >= 0
            at, node = at[on], node[on]
            piece = self.piece_at[node]
            whole = piece >= 0
            covered[at[whole]] = True
            found.append((at[whole], at[whole] + size - 1, piece[whole]))
            more = left[at] > size
            at, node = at[more], node[more]
            keys = node << 8 | data[at + size]
            step = np.searchsorted(self.step_keys, keys)
            step[step == len(self.step_keys)] = 0
            node = np.where(self.step_keys[step] == keys, self.step_to[step], -1)
            size += 1
        bare = np.flatnonzero(~covered)
        found.append((bare, bare, self.byte_ids[data[bare]]))
        return tuple(np.concatenate(x) for x in zip(*found))

    @classmethod
    def load(cls, path: str, sharpness: float = 1.0) -> Vocabulary:
        """Read a SentencePiece model with byte fallback.

        Unigram models hold log-probabilities.  BPE models only rank their pieces;
        weights then fall with the rank as word frequencies do (Zipf's law).
        ``sharpness`` scales log-weights: the higher, the closer to the likeliest cut.
        """
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        pieces: list[bytes | None] = []
        weights, single_bytes = [], {}
        scores = [model.get_score(i) for i in range(len(model))]
        ranked = all(s == int(s) for s in scores)
        for i, score in enumerate(scores):
            plain = not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
            pieces.append(model.id_to_piece(i).replace("\u2581", " ").encode() if plain else None)
            weights.append(sharpness * (-log(len(weights) + 10) if ranked else score))
            if model.is_byte(i):
                single_bytes[int(model.id_to_piece(i)[3:5], 16)] = i
        return cls(pieces, weights, single_bytes)

    def decode(self, ids: Iterator[int]) -> str:
        """The text of a segmentation: its pieces in a row, without the leading space that encoding adds."""
        return b"".join(map(self.pieces.__getitem__, ids))[1:].decode("utf-8", "surrogatepass")


class Sampler:
    """Lattices of the words met so far, as flat arrays of the pieces that end at each byte.

    ``chances`` holds the chance of a piece or one before it among those of its byte.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self._clear()

    def _clear(self) -> None:
        self.last: dict[bytes, int] = {}  # by word, the number of its last byte
        self.bytes = 0
        self.chances, self.before, self.ids = np.empty(0), np.empty(0, np.int32), np.empty(0, np.int32)
        self.starts = np.empty(0, np.int32)  # by byte, its first piece

    def _add(self, words: list[bytes]) -> None:
        """Filter forward through the lattices of new words, byte by byte, all words at once."""
        data = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        sizes = np.array([len(w) for w in words])
        ends = np.cumsum(sizes)
        offset = np.arange(len(data)) - np.repeat(ends - sizes, sizes)
        first, last, ids = self.vocabulary.edges(data, np.repeat(sizes, sizes) - offset)
        # Within a byte the longest piece comes first, as it's mostly the likeliest.
        order = np.lexsort((first, last, offset[last]))
        first, last, ids = first[order], last[order], ids[order]
        weights = self.vocabulary.weights[ids]
        opens = offset[first] == 0
        reached = np.full(len(data), -np.inf)
        chances = np.empty(len(ids))
        starts_at = np.zeros(len(data), np.int32)
        bounds = np.r_[0, np.cumsum(np.bincount(offset[last]))]
        for a, b in zip(bounds, bounds[1:]):
            if a == b:
                continue
            here = last[a:b]
            starts = np.flatnonzero(np.r_[True, here[1:] != here[:-1]])
            counts = np.diff(starts, append=b - a)
            starts_at[here[starts]] = starts + (a + len(self.ids))
            total = weights[a:b] + np.where(opens[a:b], 0.0, reached[first[a:b] - 1])
            most = np.maximum(np.maximum.reduceat(total, starts), -1e300)
            parts = np.exp(total - np.repeat(most, counts))
            sums = np.cumsum(parts)
            before = np.repeat(sums[starts] - parts[starts], counts)
            whole = np.add.reduceat(parts, starts)
            with np.errstate(divide="ignore", invalid="ignore"):  # bytes inside a character aren't reached
                reached[here[starts]] = most + np.log(whole)
                chances[a:b] = np.nan_to_num((sums - before) / np.repeat(whole, counts))
            chances[a:b][np.r_[starts[1:], b - a] - 1] = 1.0
        self.starts = np.concatenate([self.starts, starts_at])
        self.chances = np.concatenate([self.chances, chances])
        before = np.where(opens, -1, first + self.bytes - 1)
        self.before = np.concatenate([self.before, before.astype(np.int32)])
        self.ids = np.concatenate([self.ids, ids])
        self.last.update(zip(words, (ends + self.bytes - 1).tolist()))
        self.bytes += len(data)

    def encode(self, texts: list[bytes], seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sampled piece ids of all texts in a row, and where each text starts among them."""
        if len(self.ids) > EDGES_KEPT:
            self._clear()
        words = [UNIT.findall(b" " + t) if t else [] for t in texts]
        every = [w for own in words for w in own]
        if new := [w for w in dict.fromkeys(every) if w not in self.last]:
            self._add(new)
        places = list(map(self.last.__getitem__, every))
        counts = np.array([len(w) for w in words], np.int64)
        number = np.arange(len(places)) - np.repeat(np.cumsum(counts) - counts, counts)
        state = mix(np.repeat(seeds, counts) + number.astype(np.uint64) * MIX)
        at, who = np.array(places, np.int64), np.arange(len(places))
        lengths, steps = np.zeros(len(places), np.int64), []
        while len(who):
            state = mix(state + MIX)
            draw = (state >> np.uint64(11)).astype(np.float64) * 2.0**-53
            edge = self.starts[at]
            past = np.flatnonzero(self.chances[edge] <= draw)
            while len(past):
                edge[past] += 1
                past = past[self.chances[edge[past]] <= draw[past]]
            steps.append((who, self.ids[edge]))
            lengths[who] += 1
            at = self.before[edge]
            on = at >= 0
            at, who, state = at[on], who[on], state[on]
        ends = np.cumsum(lengths)
        out = np.empty(int(lengths.sum()), np.int32)
        for step, (who, ids) in enumerate(steps, 1):
            out[ends[who] - step] = ids
        return out, np.r_[0, ends][np.r_[0, np.cumsum(counts)]]


def encode_documents(docs: DataFrame, vocabulary: Vocabulary, *, seed: int = 0) -> DataFrame:
    """Sample a segmentation of every document: doc_id, piece_ids, lossless.

    ``lossless`` tells whether decoding gives the very text back.  A NULL text gets
    NULL for both, an empty one an empty list.  Repeated rows get equal pieces; rows
    without doc_id share one seed.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = Sampler(shared.value)
        for batch in batches:
            texts = batch.column("text")
            seeds = batch.column("seed").to_numpy().view(np.uint64)
            for part in runs(pc.binary_length(texts).fill_null(0).to_pylist(), RUN_BYTES):
                own = [utf8(t) if t is not None else None for t in texts.slice(part.start, part.stop - part.start).to_pylist()]
                ids, starts = sampler.encode([t or b"" for t in own], seeds[part])
                pieces = list(map(shared.value.pieces.__getitem__, ids.tolist()))
                same = [None if t is None else b"".join(pieces[a:b])[1:] == t for t, a, b in zip(own, starts, starts[1:])]
                gone = pa.array([t is None for t in own])
                lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids), mask=gone)
                columns = [batch.column("doc_id").slice(part.start, len(own)), lists, pa.array(same, pa.bool_())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece_ids", "lossless"])

    rows = docs.select("doc_id", "text", F.xxhash64(F.lit(seed), F.col("doc_id").cast("long")).alias("seed"))
    return rows.mapInArrow(encode, CODES_TYPE)
