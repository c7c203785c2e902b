"""Repair of conversations whose turns are lost, empty, repeated, cut short or in the wrong order.

A repaired conversation is empty, or an optional system turn and then user and
assistant in turn, ending with the assistant.  Each original turn is kept (K), given
the other role (R) or deleted (D), and empty turns may be inserted (I).  The cheapest
such edits win; of equally cheap ones, those whose letters come first in ASCII.

The edits form a lattice: a node is the number of turns read and the last role
written.  Two searches, from the start and from the end, look for the cheapest path
until no cheaper or equally cheap meeting is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellguard.session import shared_dir

# White space at the ends of a text: space, and tab to carriage return.
BLANKS = " \t\n\x0b\x0c\r"
# Last roles written: none, system, user, assistant.
STATES = ("", "s", "u", "a")
# The role that a turn gets when it isn't kept, by the role before it.
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
FOLLOWS = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}
ROLES = {"u": "user", "a": "assistant"}
Node = tuple[int, str]


@dataclass(frozen=True)
class Costs:
    """What each edit costs; a truncated turn that isn't deleted costs ``truncated`` more."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


def edits_from(turns: str, node: Node, costs: Costs) -> Iterator[tuple[str, int, Node]]:
    """The edits possible at a node, in ASCII order: letter, cost, next node.

    ``turns`` has two characters a turn: its role's first letter and its fault
    (b blank, d duplicate, t truncated, or a full stop).
    """
    at, last = node
    if 2 * at < len(turns):
        role, fault = turns[2 * at], turns[2 * at + 1]
        stays = fault not in "bd"
        extra = costs.truncated if fault == "t" else 0
        yield "D", costs.delete, (at + 1, last)
    yield "I", costs.insert, (at, NEXT[last])
    if 2 * at < len(turns) and stays:
        if (last, role) in FOLLOWS:
            yield "K", extra, (at + 1, role)
        yield "R", costs.rerole + extra, (at + 1, NEXT[last])


def edits_to(turns: str, node: Node, costs: Costs) -> Iterator[tuple[int, Node]]:
    """The edits that lead to a node: cost, node before."""
    at, last = node
    origins = [(at, s) for s in STATES] + ([(at - 1, s) for s in STATES] if at else [])
    for origin in origins:
        for _, cost, reached in edits_from(turns, origin, costs):
            if reached == node:
                yield cost, origin


def cheapest_edits(turns: str, costs: Costs = Costs()) -> tuple[int, str]:
    """The least cost of a repair and its edits' letters; of several, the least in ASCII order."""
    end = len(turns) // 2
    goals = [(end, ""), (end, "a")]
    ahead: dict[Node, int] = {}
    behind: dict[Node, int] = {}
    # Nodes leave each heap by cost and then by place, so that edits without cost also go forward in this order.
    forth, back = [(0, 0, "")], [(0, -at, s) for at, s in goals]
    near, far = {(0, ""): 0}, dict.fromkeys(goals, 0)
    best = min((near[n] + far[n] for n in near.keys() & far.keys()), default=None)
    while forth and back and (best is None or forth[0][0] + back[0][0] <= best):
        if forth[0][0] <= back[0][0]:
            cost, at, state = heappop(forth)
            node, seen, known, other = (at, state), ahead, near, far
            steps = [(price, reached) for _, price, reached in edits_from(turns, node, costs)] if node not in seen else []
        else:
            cost, at, state = heappop(back)
            node, seen, known, other = (-at, state), behind, far, near
            steps = list(edits_to(turns, node, costs)) if node not in seen else []
        seen.setdefault(node, cost)
        for price, reached in steps:
            total = cost + price
            if total < known.get(reached, total + 1):
                known[reached] = total
                heappush(forth if seen is ahead else back, (total, reached[0] if seen is ahead else -reached[0], reached[1]))
                if reached in other and (best is None or total + other[reached] < best):
                    best = total + other[reached]

    # Nodes from which a cheapest path goes on: into the reverse search, or to another such node.
    leads: set[Node] = set()

    def on_path(cost: int, node: Node) -> bool:
        return far.get(node) == best - cost or (node in leads and ahead[node] == cost)

    for node, cost in reversed(ahead.items()):
        if on_path(cost, node) or any(on_path(cost + price, reached) for _, price, reached in edits_from(turns, node, costs)):
            leads.add(node)
    node, cost, letters = (0, ""), 0, []
    while cost < best or node not in goals:
        letter, price, node = next(e for e in edits_from(turns, node, costs) if on_path(cost + e[1], e[2]))
        cost += price
        letters.append(letter)
    return best, "".join(letters)


def _spoken(c: str) -> Column:
    """A role or text; a missing one is a space."""
    return F.coalesce(F.col(c), F.lit(" "))


def _in_order(digest: str) -> list[Column]:
    return [F.asc_nulls_first("turn"), F.asc("role"), F.asc(digest)]


def plan_repairs(turns: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """Faults and the cheapest repair of each conversation, from rows of conv_id, turn, role and text.

    Turns are read by number, missing numbers first; turns of the same number by role,
    then by their text's digest.  A missing role or text is a space.  A turn's first
    fault counts: ``blank``, ``duplicate`` (role and text seen earlier in the
    conversation), ``truncated`` (doesn't end with a full stop, question or exclamation
    mark).  ``gaps`` are the numbers missing between the first and the last turn, and
    ``illegal`` the neighbours whose roles can't follow each other.  ``cost`` and
    ``audit`` describe the repair.  Texts stay where they are: a conversation is
    gathered as two letters a turn, as its audit is.
    """
    trimmed = F.rtrim(_spoken("text"), F.lit(BLANKS))
    first = F.substring(_spoken("role"), 1, 1)
    rows = turns.select(
        "conv_id", "turn", _spoken("role").alias("role"), F.sha2(_spoken("text"), 256).alias("digest"),
        F.when(first.isin("s", "u", "a"), first).otherwise("?").alias("initial"),
        (trimmed == "").alias("blank"), (~F.right(trimmed, F.lit(1)).isin(".", "?", "!")).alias("cut"),
    )
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn"))) > 1
    fault = F.when(F.col("blank"), "b").when(again, "d").when(F.col("cut"), "t").otherwise(".")
    placed = rows.withColumn("fault", fault).select(
        "conv_id", "turn", "fault", F.concat("initial", "fault").alias("code"),
        F.row_number().over(Window.partitionBy("conv_id").orderBy(*_in_order("digest"))).alias("place"),
    )
    codes = F.array_sort(F.collect_list(F.struct("place", "code")))
    grouped = placed.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == name[0]).alias(name) for name in ("blank", "duplicate", "truncated")],
        F.array_join(F.transform(codes, lambda c: c["code"]), "").alias("turns"),
    )

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for turns in batch.column("turns").to_pylist():
                roles = turns[::2]
                illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
                found.append((illegal, *cheapest_edits(turns, costs)))
            kinds = (pa.int64(), pa.int64(), pa.string())
            added = [pa.array([f[i] for f in found], kind) for i, kind in enumerate(kinds)]
            names = ["conv_id", "gaps", "blank", "duplicate", "truncated"]
            yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in names], *added], [*names, "illegal", "cost", "audit"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    return grouped.mapInArrow(repair, schema)


class _Repair:
    """Applies a conversation's edits to its turns, one after the other."""

    def __init__(self, audit: str):
        self.audit, self.at, self.last = audit, 0, ""

    def inserted(self) -> Iterator[tuple[str, str, str]]:
        while self.audit[self.at : self.at + 1] == "I":
            self.at += 1
            self.last = NEXT[self.last]
            yield ROLES[self.last], "", "I"

    def turn(self, role: str, text: str) -> Iterator[tuple[str, str, str]]:
        yield from self.inserted()
        edit = self.audit[self.at]
        self.at += 1
        if edit == "K":
            self.last = role[0]
            yield role, text, "K"
        elif edit == "R":
            self.last = NEXT[self.last]
            yield ROLES[self.last], text, "R"


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, role, text and edit of every turn, in order within a partition.

    ``plans`` comes from ``plan_repairs``.  A conversation's plan is sorted before its
    turns, which then pass by one at a time, so that its length needs no memory.
    """
    rows = turns.select(
        "conv_id", F.lit(None).cast("string").alias("audit"), "turn", _spoken("role").alias("role"),
        F.sha2(_spoken("text"), 256).alias("digest"), _spoken("text").alias("text"),
    )
    heads = plans.select("conv_id", "audit", *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in rows.columns[2:]])
    lined_up = rows.union(heads.select(rows.columns)).repartition("conv_id")
    ordered = lined_up.sortWithinPartitions("conv_id", F.col("audit").isNull(), *_in_order("digest"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, state, kind = None, _Repair(""), None
        for batch in batches:
            kind, out = batch.schema.field("conv_id").type, []
            for row in batch.to_pylist():
                if row["audit"] is not None:
                    # The next conversation starts; the one before it may end with inserted turns.
                    out += [(conversation, *t) for t in state.inserted()]
                    conversation, state = row["conv_id"], _Repair(row["audit"])
                else:
                    out += [(conversation, *t) for t in state.turn(row["role"], row["text"])]
            yield _turn_batch(out, kind)
        if kind is not None:
            yield _turn_batch([(conversation, *t) for t in state.inserted()], kind)

    kind = turns.schema["conv_id"].dataType.simpleString()
    return ordered.select("conv_id", "audit", "role", "text").mapInArrow(apply, f"conv_id {kind}, role string, text string, edit string")


def _turn_batch(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 4
    arrays = [pa.array(c, k) for c, k in zip(columns, (kind, pa.string(), pa.string(), pa.string()))]
    return pa.RecordBatch.from_arrays(arrays, ["conv_id", "role", "text", "edit"])


def _digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation's ``role:text``, joined by newlines, from turns in order."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, state, kind = None, None, None
        for batch in batches:
            kind, out = batch.schema.field("conv_id").type, []
            for conv_id, role, text in zip(*[batch.column(n).to_pylist() for n in ("conv_id", "role", "text")]):
                if state is None or conv_id != conversation:
                    if state is not None:
                        out.append((conversation, state.hexdigest()))
                    conversation, state = conv_id, sha256()
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode())
            yield _digest_batch(out, kind)
        if state is not None:
            yield _digest_batch([(conversation, state.hexdigest())], kind)

    kind = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.select("conv_id", "role", "text").mapInArrow(digest, f"conv_id {kind}, repaired_sha256 string")


def _digest_batch(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], kind), pa.array([r[1] for r in rows], pa.string())], ["conv_id", "repaired_sha256"])


def repair_report(turns: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """``plan_repairs`` and the SHA-256 of each repaired conversation.

    A NULL conv_id is a conversation of its own.  A conversation of which nothing is
    left has the digest of an empty text.  Other columns are ignored; an empty table
    gives an empty result.
    """
    shared_dir(turns.sparkSession)
    # Used twice: to repair the turns and in the result.
    plans = plan_repairs(turns, costs).checkpoint()
    digests = _digests(repaired_turns(turns, plans)).withColumnRenamed("conv_id", "repaired_id")
    joined = plans.join(digests, plans["conv_id"].eqNullSafe(digests["repaired_id"]), "left")
    digest = F.coalesce("repaired_sha256", F.lit(sha256().hexdigest())).alias("repaired_sha256")
    return joined.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", digest)
