"""Benchmark decontamination: short test items found inside long documents.

Containment, not similarity, tells whether a document leaks an item: the share of
the item's shingles that the document holds, however long it is.  Each item is
represented by its min-hashes, the shingles with the lowest hash values.  Items are
partitioned by size, and each partition takes as many min-hashes as a leaked item
of that size can't miss all of.  A document that holds one becomes a candidate
for the item and is verified against all of the item's shingles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellguard.llm.text import EMPTY, mix, plain_text, shingle_set, windows, word_codes

# Item shingles that are sent to the tasks at once (8 bytes each); a larger benchmark takes several passes.
BLOCK_SHINGLES = 2_000_000
LEAK_TYPE = "array<struct<item_id:long,shared:int,n_shingles:int>>"


class ItemIndex:
    """The min-hashes of a block of items, for looking up many documents."""

    def __init__(self, ids: list[int], sets: list[np.ndarray], percent: int) -> None:
        self.ids, self.sets, self.percent = ids, sets, percent
        owners, hashes = [np.empty(0, np.int64)], [EMPTY]
        for i, s in enumerate(sets):
            # The partition's upper size: missing that many shingles is missing too many.
            upper = (1 << len(s).bit_length()) - 1
            taken = s[: upper * (100 - percent) // 100 + 1]
            owners.append(np.full(len(taken), i))
            hashes.append(taken)
        order = np.argsort(np.concatenate(hashes), kind="stable")
        self.owners, self.hashes = np.concatenate(owners)[order], np.concatenate(hashes)[order]

    def leaks(self, shingles: np.ndarray) -> list[tuple[int, int, int]]:
        """(item, shared shingles, its shingles) of each item that the document contains."""
        if not len(self.hashes) or not len(shingles):
            return []
        first, end = (np.searchsorted(self.hashes, shingles, side) for side in ("left", "right"))
        held = np.flatnonzero(first < end)
        if not len(held):
            return []
        hit = np.concatenate([np.arange(first[i], end[i]) for i in held])
        out = []
        for i in np.unique(self.owners[hit]):
            shared = len(np.intersect1d(self.sets[i], shingles, assume_unique=True))
            if 100 * shared >= self.percent * len(self.sets[i]):
                out.append((self.ids[i], shared, len(self.sets[i])))
        return out


def _item_blocks(items: DataFrame, shingle_words: int) -> Iterator[tuple[list[int], list[np.ndarray], list[int]]]:
    """The items' shingle sets, in blocks of about BLOCK_SHINGLES, with the word counts of those shorter than a shingle."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(plain_text(t), shingle_words) for t in batch["text"]]
            # Only a text of a single shingle can have fewer words than that.
            words = [len(word_codes(plain_text(t))) if len(s) == 1 else shingle_words for t, s in zip(batch["text"], sets)]
            yield pd.DataFrame({"item_id": batch["item_id"].astype("Int64"), "n": [len(s) for s in sets], "words": words, "shingles": [s.tobytes() for s in sets]})

    sets = items.select("item_id", "text").mapInPandas(rows, "item_id long, n int, words int, shingles binary").where("n > 0")
    total = sets.agg(F.sum("n")).first()[0] or 0
    blocks = -(-total // BLOCK_SHINGLES)
    for block in range(blocks):
        got = sets.where(F.pmod(F.xxhash64("shingles"), F.lit(blocks)) == block).orderBy("item_id").collect()
        yield [r["item_id"] for r in got], [np.frombuffer(r["shingles"], np.uint64) for r in got], sorted({r["words"] for r in got if r["words"] < shingle_words})


def _searched(text: bytes, shingle_words: int, shorter: list[int]) -> np.ndarray:
    """A document's shingles, and its windows of as many words as the items have that are shorter than a shingle."""
    found = shingle_set(text, shingle_words)
    if not shorter:
        return found
    codes = word_codes(text)
    # A document of no more words than the item is a single window already.
    return np.concatenate([found, *(np.unique(mix(windows(codes, n))) for n in shorter if n < len(codes))])


def _search(index: Broadcast[ItemIndex], shingle_words: int, shorter: list[int]) -> Callable[[pd.Series], pd.Series]:
    def search(texts: pd.Series) -> pd.Series:
        sets = (_searched(plain_text(t), shingle_words, shorter) for t in texts)
        return pd.Series([[dict(zip(("item_id", "shared", "n_shingles"), x)) for x in index.value.leaks(s)] for s in sets], dtype=object)

    return search


def leaked_items(items: DataFrame, text: str, *, shingle_words: int = 5, percent: int = 80) -> Column:
    """A column with the items (LEAK_TYPE) of which a text holds ``percent`` of the shingles.

    ``items`` has item_id and text.  Case and ASCII punctuation don't count.  An item
    with fewer words than a shingle is found where these stand in a row.
    Items and texts that are NULL or have no words match nothing.
    """
    found = F.array().cast(LEAK_TYPE)
    for ids, sets, shorter in _item_blocks(items, shingle_words):
        index = items.sparkSession.sparkContext.broadcast(ItemIndex(ids, sets, percent))
        found = F.concat(found, F.pandas_udf(_search(index, shingle_words, shorter), LEAK_TYPE)(text))
    return found


def find_leaks(docs: DataFrame, items: DataFrame, *, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row for each document and benchmark item that it contains: doc_id, item_id, shared, n_shingles.

    See ``leaked_items``.  Repeated rows of either table give repeated results;
    other columns are ignored.
    """
    # With plain explode, Spark would compute the column once more to skip empty lists early.
    found = docs.select("doc_id", F.explode_outer(leaked_items(items, "text", shingle_words=shingle_words, percent=percent)).alias("leak"))
    return found.where("leak is not null").select("doc_id", "leak.*")


def drop_leaking(docs: DataFrame, items: DataFrame, *, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` whose text contains no benchmark item, all columns as they are."""
    return docs.where(F.size(leaked_items(items, "text", shingle_words=shingle_words, percent=percent)) == 0)
