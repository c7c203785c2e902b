"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

Rows and virtual nodes lie on a ring of fixed cells.  A row belongs to the next
virtual node clockwise.  Each shard has a capacity; rows that a full shard can't
take continue clockwise to the next shard with room.  Balance is thus guaranteed,
while most rows stay where the ring alone would put them, also when the number
of shards changes.

Only one count for each ring cell reaches the driver, however many rows there
are.  It decides which ranks of a cell go to which shard; the rows themselves are
ranked and placed in parallel, cell by cell.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Mapping
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Cells of the ring: a fixed number, so that tables of cells have a fixed size.
CELL_BITS = 16
CELLS = 1 << CELL_BITS
SPAN_SCHEMA = "cell int, first_rank long, end_rank long, shard int, first_slot long"


def ring(shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node, clockwise; at most one node in a cell and at least one for each shard."""
    if shards > CELLS:
        raise ValueError(f"the ring has room for {CELLS} shards")
    nodes: dict[int, int] = {}
    for v in range(virtual_nodes):
        for shard in range(shards):
            at = int.from_bytes(blake2b(f"{shard}/{v}".encode(), digest_size=8).digest(), "big") % CELLS
            while not v and at in nodes:
                at = (at + 1) % CELLS
            nodes.setdefault(at, shard)
    return sorted(nodes.items())


def capacities(rows: int, shards: int, slack: float) -> list[int]:
    """Rows that each shard may take; without slack they sum to ``rows`` and differ by one at most."""
    if slack:
        return [math.ceil(rows / shards * (1 + slack))] * shards
    return [rows // shards + (s < rows % shards) for s in range(shards)]


def spans(counts: Mapping[int, int], shards: int, virtual_nodes: int, slack: float) -> list[tuple[int, int, int, int, int]]:
    """Which ranks of each cell go to which shard, and the slot of the first of them there."""
    nodes = ring(shards, virtual_nodes)
    at = [cell for cell, _ in nodes]
    room = capacities(sum(counts.values()), shards, slack)
    kept: list[tuple[int, int, int, int]] = []
    over: list[tuple[int, int, int, int]] = []
    for cell in sorted(counts):
        node = bisect_left(at, cell) % len(nodes)
        shard = nodes[node][1]
        take = min(counts[cell], room[shard])
        room[shard] -= take
        if take:
            kept.append((cell, 0, take, shard))
        if take < counts[cell]:
            over.append((cell, take, counts[cell], node))
    for cell, first, end, node in over:
        while first < end:
            node = (node + 1) % len(nodes)
            shard = nodes[node][1]
            take = min(end - first, room[shard])
            if take:
                room[shard] -= take
                kept.append((cell, first, first + take, shard))
                first += take
    slots = [0] * shards
    out = []
    for cell, first, end, shard in sorted(kept):
        out.append((cell, first, end, shard, slots[shard]))
        slots[shard] += end - first
    return out


def shard_rows(df: DataFrame, key: str, shards: int, *, tie: str, virtual_nodes: int = 128, slack: float = 0.0) -> DataFrame:
    """Add ``shard`` and ``slot`` (gapless from 0 in each shard) to every row of ``df``.

    ``key`` places a row on the ring.  ``tie`` orders rows of the same key and
    places those without one, so that many NULL keys don't meet in one cell.
    Without ``slack`` the shards' row counts differ by one at most; with it no
    shard holds over ``1 + slack`` times the mean.  Equal rows may swap slots.  An empty table gives an
    empty result.  ``df`` may not have columns named shard, slot, cell or rank.
    """
    place = F.when(F.col(key).isNull(), F.xxhash64(tie)).otherwise(F.xxhash64(key))
    placed = df.withColumn("cell", F.shiftrightunsigned(place, 64 - CELL_BITS).cast("int"))
    counts = {r["cell"]: r["count"] for r in placed.groupBy("cell").count().collect()}
    plan = df.sparkSession.createDataFrame(
        pd.DataFrame(spans(counts, shards, virtual_nodes, slack), columns=[c.split()[0] for c in SPAN_SCHEMA.split(", ")]), SPAN_SCHEMA
    )
    ranked = placed.withColumn("rank", F.row_number().over(Window.partitionBy("cell").orderBy(key, tie)) - 1)
    # A few rows for each ring cell: the ring's size bounds this broadcast.
    fits = (ranked["cell"] == plan["cell"]) & (ranked["rank"] >= plan["first_rank"]) & (ranked["rank"] < plan["end_rank"])
    return ranked.join(F.broadcast(plan), fits).select(
        *[ranked[c] for c in df.columns], plan["shard"], (plan["first_slot"] + ranked["rank"] - plan["first_rank"]).alias("slot")
    )


def shard_documents(docs: DataFrame, shards: int = 24, *, virtual_nodes: int = 128) -> DataFrame:
    """Deal documents into ``shards`` shards whose row counts differ by one at most.

    Returns doc_id, size (UTF-8 bytes of the text plus 8), text_crc32, law
    (``rows``: the balance that holds), shard, slot and grown_shard (NULL: where a
    row goes with one more shard depends on the other rows).  A NULL text counts
    as empty.  Other columns are ignored.  Repeated rows each get their own slot.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shard_rows(rows, "doc_id", shards, tie="text_crc32", virtual_nodes=virtual_nodes).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
