"""Exact n-gram Jaccard join: which documents share almost all of their shingles.

Three steps, none of which compares all pairs or gathers a corpus:

1. Documents with equal shingle sets become one class, by their sets' digest.
2. Candidates: shingles are dealt into so many parts that two similar sets, which
   differ in few shingles, must agree in a whole part.  Only parts travel, as
   hashes.  The commonest shingles are left out, so that passages which many
   documents share don't make candidates.
3. T-occurrence search within each group of linked candidates, with DivideSkip:
   the long inverted lists of a document's shingles are set aside, the short ones
   are merged and counted, and only what occurs often enough there is probed in the
   long lists by binary search.  Documents that reach the required overlap are linked.

Groups too large for a task are cut into blocks, each searched against each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import ceil, log, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellguard.llm.components import connected_components
from cellguard.llm.text import EMPTY, mix, runs, shingle_set, utf8
from cellguard.operators.lists import split_by_list
from cellguard.session import shared_dir

# Size classes grow by this factor; a small one makes more signatures of fewer parts.
CLASS_GROWTH = 1.5
# Shingles that so many documents of a batch share count as common; the commonest of them
# are left out of the signatures. This saves false candidates and doesn't change results.
COMMON_FROM = 3
COMMON_KEPT = 200_000
# Shingles that one task of the search holds at most, apart from a single text's own.
BLOCK_SHINGLES = 1_000_000


def shingles_of(text: str | None, size: int) -> np.ndarray:
    """Distinct shingles of the words of a text with A-Z in lower case."""
    return shingle_set(utf8(text).lower(), size)


@lru_cache(None)
def size_class(number: int, percent: int) -> tuple[int, int, int, int]:
    """(smallest size, end, most differing shingles, parts) of a size class.

    A pair belongs to the class of its smaller set.  ``parts`` leaves more parts
    filled than can differ, but for rare sets.
    """
    low = 1
    for _ in range(number):
        low = max(low + 1, ceil(low * CLASS_GROWTH))
    end = max(low + 1, ceil(low * CLASS_GROWTH))
    small = end - 1
    differ = (small + small * 100 // percent) * (100 - percent) // (100 + percent)
    parts = differ + 1
    while differ:
        empty = parts * (1 - 1 / parts) ** low
        spread = max(0.0, empty + parts * (parts - 1) * (1 - 2 / parts) ** low - empty**2)
        if parts - empty - 4 * sqrt(spread) > differ or parts > 8 * differ + 8:
            break
        parts += 1 + parts // 50
    return low, end, differ, parts


def signatures(shingles: np.ndarray, percent: int, common: np.ndarray = EMPTY) -> np.ndarray:
    """Hashes of which two sets share one at least if they are ``percent`` similar.

    ``common`` shingles (sorted) are left out: without them two sets differ in no
    more shingles than before, so whatever they are, no similar pair is lost.
    """
    n, out, number = len(shingles), [], 0
    if len(common):
        at = np.searchsorted(common, shingles)
        at[at == len(common)] = 0
        shingles = shingles[common[at] != shingles]
    while n and size_class(number, percent)[0] <= n:
        low, end, differ, parts = size_class(number, percent)
        if 100 * (end - 1) >= percent * n:
            part = ((shingles >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
            # Sorted shingles lie part by part.
            starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]]) if len(part) else np.empty(0, np.int64)
            sums = np.add.reduceat(mix(shingles), starts) if len(part) else EMPTY
            salt = np.uint64(number << 40)
            out.append(mix(sums ^ mix(part[starts] | salt)))
            if len(starts) <= differ:
                # Too few parts are filled to promise a common one: equal gaps count too.
                gaps = np.setdiff1d(np.arange(parts, dtype=np.uint64), part[starts])
                out.append(mix(gaps | salt | np.uint64(1 << 63)))
        number += 1
    return np.concatenate(out) if out else EMPTY


def _members(docs: DataFrame, size: int) -> DataFrame:
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles_of(t, size) for t in batch["text"]]
            sums = [(int(s.sum(dtype=np.uint64)), int(mix(s ^ np.uint64(len(s))).sum(dtype=np.uint64))) for s in sets]
            shingles, counts = np.unique(np.concatenate([*sets, EMPTY]), return_counts=True)
            often = counts >= COMMON_FROM
            common = [list(zip(shingles[often].view(np.int64).tolist(), counts[often].tolist()))] + [[]] * (len(sets) - 1)
            yield pd.DataFrame({
                "id": batch["id"].astype("Int64"), "n_shingles": [len(s) for s in sets], "same": ["%016x%016x" % x for x in sums],
                "common": [[{"shingle": a, "n": b} for a, b in x] for x in common[: len(sets)]],
            })

    return docs.mapInPandas(rows, "id long, n_shingles long, same string, common array<struct<shingle:long,n:int>>")


def _common_shingles(members: DataFrame) -> np.ndarray:
    """The shingles that most documents share, sorted; COMMON_KEPT at most."""
    counts = members.select(F.inline("common")).groupBy("shingle").agg(F.sum("n").alias("n"))
    most = counts.orderBy(F.desc("n"), "shingle").limit(COMMON_KEPT).agg(F.collect_list("shingle")).first()[0]
    return np.sort(np.array(most, np.int64).view(np.uint64))


def _signature_rows(docs: DataFrame, size: int, percent: int, common: np.ndarray) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[bytes] = set()
        for batch in batches:
            batch = batch[batch["id"].notna()]
            for part in runs([len(t or "") for t in batch["text"]], 4 << 20):
                ids, found = [], []
                for own, text in zip(batch["id"].iloc[part], batch["text"].iloc[part]):
                    shingles = shingles_of(text, size)
                    same = shingles.tobytes() if len(shingles) < 3 else mix(shingles).sum(dtype=np.uint64).tobytes() + shingles[:2].tobytes()
                    if same not in seen:  # copies within a task are sent once
                        seen.add(same)
                        found.append(signatures(shingles, percent, shared.value).view(np.int64))
                        ids.append(np.full(len(found[-1]), own, np.int64))
                if found:
                    yield pd.DataFrame({"id": np.concatenate(ids), "signature": np.concatenate(found)})

    return docs.mapInPandas(rows, "id long, signature long")


class Index:
    """Inverted lists over the shingles of a block of documents."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sizes = np.array([len(s) for s in sets], np.int64)
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        shingles = np.concatenate([*sets, EMPTY])
        order = np.lexsort((owner, shingles))
        self.docs, shingles = owner[order], shingles[order]
        self.starts = np.flatnonzero(np.r_[True, shingles[1:] != shingles[:-1]]) if len(shingles) else np.empty(0, np.int64)
        self.keys = shingles[self.starts]
        self.ends = np.r_[self.starts[1:], len(shingles)]
        # (list, document) as one sorted number, for binary probes into any list.
        self.entries = np.repeat(np.arange(len(self.keys)), self.ends - self.starts) * len(sets) + self.docs

    def lists(self, shingles: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.keys, shingles)
        at[at == len(self.keys)] = 0
        return at[self.keys[at] == shingles] if len(self.keys) else at[:0]

    def short_merge(self, lists: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Set the long lists aside and merge the others: documents, their counts, the long lists.

        Whatever lies in ``least`` lists lies in ``least`` minus the long ones of the short lists.
        """
        sizes = self.ends[lists] - self.starts[lists]
        order = np.argsort(sizes, kind="stable")
        longest = int(sizes[order[-1]]) if len(order) else 1
        aside = min(least - 1, int(least / (0.01 * log(longest + 1) + 1)))
        short, long = lists[order[: len(lists) - aside]], lists[order[len(lists) - aside :]]
        merged = np.concatenate([self.docs[self.starts[x] : self.ends[x]] for x in short]) if len(short) else np.empty(0, np.int64)
        docs, counts = np.unique(merged, return_counts=True)
        enough = counts >= least - aside
        return docs[enough], counts[enough], long

    def probe(self, docs: np.ndarray, long: np.ndarray) -> np.ndarray:
        """In how many of the long lists each document is, by binary search."""
        want = (long[:, None] * len(self.sizes) + docs[None, :]).ravel()
        at = np.searchsorted(self.entries, want)
        at[at == len(self.entries)] = 0
        return (self.entries[at] == want).reshape(len(long), len(docs)).sum(axis=0)


def block_links(ids: np.ndarray, sets: list[np.ndarray], asks: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect the same documents as all similar pairs of a block do.

    ``asks`` marks the documents to search for; the others are searched.  If all
    are marked, each is searched in the ones before it.  Pairs already connected
    aren't verified again.
    """
    index, root = Index(sets), np.arange(len(sets))
    own_block = bool(asks.all())
    links = []

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    for x in np.flatnonzero(asks):
        n = len(sets[x])
        lists = index.lists(sets[x])
        least = max(1, -(-percent * n // 100))
        docs, counts, long = index.short_merge(lists, least)
        usable = docs < x if own_block else ~asks[docs]
        usable &= (100 * index.sizes[docs] >= percent * n) & (percent * index.sizes[docs] <= 100 * n)
        docs, counts = docs[usable], counts[usable]
        order = np.argsort(-counts, kind="stable")
        docs, counts, step = docs[order], counts[order], 1
        while len(docs):
            now, now_counts = docs[:step], counts[:step]
            shared = now_counts + index.probe(now, long)
            near = now[100 * shared >= percent * (n + index.sizes[now] - shared)]
            for y in near:
                if find(x) != find(y):
                    root[find(y)] = find(x)
                    links.append((int(ids[x]), int(ids[y])))
            docs, counts, step = docs[step:], counts[step:], min(512, step * 8)
            if len(near):
                own = find(x)
                apart = np.array([find(y) != own for y in docs], bool)
                docs, counts = docs[apart], counts[apart]
    return links


def _blocks(candidates: DataFrame) -> DataFrame:
    """Deal candidates (id, component, n_shingles) into blocks: id, component, block, asks.

    A component of over BLOCK_SHINGLES is cut into pieces by its documents' ids, and
    every two pieces meet in one block; the pieces' own pairs have blocks of their own.
    """
    pieces = F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int")
    sized = candidates.join(candidates.groupBy("component").agg(pieces.alias("pieces")), "component")
    piece = F.pmod(F.xxhash64("id"), F.col("pieces")).cast("int")
    return sized.withColumn("piece", piece).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))).select(
        "id", "component", F.greatest("piece", "other").alias("high"), F.least("piece", "other").alias("low"), (F.col("piece") >= F.col("other")).alias("asks")
    )


def jaccard_components(docs: DataFrame, *, shingle_words: int, percent: int) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id.

    Two documents link if their shingle sets share at least ``percent`` of their
    union; component_id is the smallest doc_id reachable by links.  A text with
    fewer words than a shingle is one shingle.  NULL texts, texts without words
    and rows without doc_id link with nothing and are their own component.
    Repeated doc_ids each get a row.  Other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").alias("id"), "text")
    members = _members(docs, shingle_words).checkpoint()
    linkable = members.where("id is not null and n_shingles > 0")
    classes = linkable.groupBy("same").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    copies = linkable.join(classes.where("first < last"), "same").select(F.col("id").alias("a"), F.col("first").alias("b")).distinct()

    # The smallest id stands for all documents of a signature, the first of a class for its copies.
    rows = _signature_rows(docs, shingle_words, percent, _common_shingles(members))
    pairs = rows.select(F.col("id").alias("a"), F.min("id").over(Window.partitionBy("signature")).alias("b")).where("a != b").distinct()
    for end in ("a", "b"):
        first = copies.select(F.col("a").alias(end), F.col("b").alias("first"))
        pairs = pairs.join(first, end, "left").withColumn(end, F.coalesce("first", end)).drop("first")
    candidates = connected_components(pairs).join(members.groupBy("id").agg(F.max("n_shingles").alias("n_shingles")), "id")
    blocks = _blocks(candidates).checkpoint()

    def search(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("id")
        sets = [shingles_of(t, shingle_words) for t in block["text"]]
        return pd.DataFrame(block_links(block["id"].to_numpy(), sets, block["asks"].to_numpy(bool), percent), columns=["a", "b"])

    # Most documents have no candidate; their texts stay where they are.
    texts = split_by_list(docs, "id", blocks)[0].join(blocks, "id")
    links = texts.groupBy("component", "high", "low").applyInPandas(search, "a long, b long")
    found = connected_components(copies.union(links))
    return members.join(found, "id", "left").select(
        F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component", "id").alias("component_id")
    )
