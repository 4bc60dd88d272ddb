"""Repair the turn structure of conversations at the least cost.

A sound conversation is empty, or has an optional system turn and then user and assistant turns
by turns. Its role initials are one of a few strings for each length, so the turns are aligned
with the string of every feasible length by the Wagner-Fischer table of edit costs. All these
strings end alike, so one table of suffixes serves them all; a known repair bounds the cost and
with it the band of the table that can matter. Tracing the table forwards gives the cheapest
edits of each length, and the least of these by cost and letters is the audit.

Long conversations are cut into blocks. Each block is aligned for every role it may follow and
end with, in the tasks that hold the sorted turns; what remains for the task that reads a
conversation in order is to chain the blocks and to digest the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Costs of the edits Delete, Insert and Rerole, and of keeping a truncated turn. Keep is free.
DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5
#: What may come next after nothing, a system, a user and an assistant turn.
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLE = {"u": "user", "a": "assistant"}
WHITE = "' \\t\\n\\u000B\\f\\r'"
BLOCK_TURNS = 128
NEVER = 10**9

#: A turn's role initial, whether it must go, and whether it is truncated.
Turn = tuple[str, bool, bool]


class Alignment:
    """Edit costs of a block's turns against all strings that alternate and end in ``last``."""

    def __init__(self, turns: list[Turn], last: str, bound: int):
        self.turns, self.last = turns, last
        n, other = len(turns), "ua"[last == "u"]
        self.symbols = [last if k % 2 else other for k in range(n + bound // INSERT + 2)]
        # costs[i][k]: turns from i on against the last k symbols, within the band of the bound.
        self.costs: list[dict[int, int]] = [{} for _ in range(n + 1)]
        for i in range(n, -1, -1):
            row, below = self.costs[i], self.costs[i + 1] if i < n else {}
            for k in range(max(0, n - i - bound // DELETE), n - i + bound // INSERT + 1):
                best = row.get(k - 1, NEVER) + INSERT if k or i < n else 0
                if i < n:
                    best = min(best, below.get(k, NEVER) + DELETE)
                    if k:
                        best = min(best, below.get(k - 1, NEVER) + self.hold(i, self.symbols[k]))
                row[k] = best

    def hold(self, i: int, symbol: str) -> int:
        """Cost of turn i in the place of a symbol."""
        initial, must_go, truncated = self.turns[i]
        return NEVER if must_go else TRUNCATED * truncated + REROLE * (initial != symbol)

    def cost(self, i: int, k: int) -> int:
        return self.costs[i].get(k, NEVER) if i < len(self.costs) else NEVER

    def trace(self, i: int, k: int) -> str:
        """The least of the cheapest edits, by letters, from turn i on for the last k symbols."""
        edits = []
        while i < len(self.turns) or k:
            left = self.cost(i, k)
            if self.cost(i + 1, k) + DELETE == left:
                edits.append("D")
                i += 1
            elif k and self.cost(i, k - 1) + INSERT == left:
                edits.append("I")
                k -= 1
            else:
                edits.append("K" if self.turns[i][0] == self.symbols[k] else "R")
                i, k = i + 1, k - 1
        return "".join(edits)


def known_cost(turns: list[Turn]) -> int:
    """Cost of a plain repair: rerole what stands in the wrong place, append what is missing."""
    cost, after = 0, "a"
    for _, must_go, truncated in turns:
        if must_go or truncated:
            cost += DELETE
        else:
            after = NEXT[after]
    held = [t for t in turns if not t[1] and not t[2]]
    cost += sum(REROLE for k, t in enumerate(held) if t[0] != "ua"[k % 2])
    return cost + INSERT * (after == "u")


def moves(turns: list[Turn], whole: bool) -> list[tuple[str, str, int, str]]:
    """Cheapest edits (before, after, cost, edits) of a block for the roles before and after it.

    ``whole`` blocks are conversations of their own: nothing before, and nothing or an assistant
    turn at the end.
    """
    n = len(turns)
    # Two further inserts adapt the known repair to any roles around the block.
    bound = known_cost(turns) + 2 * INSERT
    found = [(state, state, DELETE * n, "D" * n) for state in ([""] if whole else ["", "s"])]
    systems = [i for i, t in enumerate(turns) if t[0] == "s" and not t[1]]

    def with_system(i: int) -> int:
        return DELETE * i + TRUNCATED * turns[i][2]

    if systems and not whole:
        cost = min(with_system(i) + DELETE * (n - i - 1) for i in systems)
        at = max(i for i in systems if with_system(i) + DELETE * (n - i - 1) == cost)
        found.append(("", "s", cost, "D" * at + "K" + "D" * (n - at - 1)))
    for last in "a" if whole else "ua":
        table = Alignment(turns, last, bound)
        for before in [""] if whole else NEXT:
            options = []
            for k, cost in table.costs[0].items():
                if table.symbols[k] == NEXT[before] if k else before == last:
                    options.append((cost, -1, k))
                if not before and k and table.symbols[k] == "u":
                    options += [(with_system(i) + table.cost(i + 1, k), i, k) for i in systems]
            lowest = min(options)[0]
            edits = min(
                table.trace(0, k) if i < 0 else "D" * i + "K" + table.trace(i + 1, k)
                for cost, i, k in options if cost == lowest
            )
            found.append((before, last, lowest, edits))
    return found


def repaired(before: str, edits: str, turns: list[tuple[str, str]]) -> Iterator[str]:
    """``role:text`` of each turn that the edits leave, after a turn of role initial ``before``."""
    rest = iter(turns)
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit != "D":
            if edit != "K":
                role = ROLE[NEXT[before]]
            before = role[:1]
            yield f"{role}:{text}"


class Repair:
    """One conversation, repaired block by block in order.

    For every role the repair may have reached it keeps the cost, the edits so far and the digest
    of the text. Edits that all of these share are settled and kept once.
    """

    def __init__(self) -> None:
        self.settled: list[str] = []
        self.paths = {"": (0, "", hashlib.sha256(), False)}

    def add(self, block: list[tuple[str, str, int, str]], turns: list[tuple[str, str]]) -> None:
        best = {}
        for before, after, cost, edits in block:
            if before in self.paths:
                so_far = self.paths[before]
                option = (so_far[0] + cost, so_far[1] + edits, before, edits)
                best[after] = min(best.get(after, option), option)
        # From an assistant turn one insert at most makes up for any other path.
        limit = best["a"][0] + INSERT if "a" in best else NEVER
        paths = {}
        for after, (cost, edits, before, new) in best.items():
            if cost <= limit:
                digest, begun = self.paths[before][2].copy(), self.paths[before][3]
                for line in repaired(before, new, turns):
                    digest.update((f"\n{line}" if begun else line).encode("utf-8", "replace"))
                    begun = True
                paths[after] = (cost, edits, digest, begun)
        shared = commonprefix([path[1] for path in paths.values()])
        self.settled.append(shared)
        self.paths = {k: (c, e[len(shared) :], d, b) for k, (c, e, d, b) in paths.items()}

    def result(self) -> tuple[int, str, str]:
        """Cost, audit and digest of the cheapest sound conversation."""
        cost, edits, digest, _ = min((self.paths[k] for k in ("", "a") if k in self.paths), key=lambda p: p[:2])
        return cost, "".join(self.settled) + edits, digest.hexdigest()


MOVES = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string()), ("cost", pa.int64()), ("edits", pa.string())]))


def _blocks(batches: Iterator[pa.RecordBatch], block_turns: int) -> Iterator[pa.RecordBatch]:
    """Mark repeated neighbours as duplicates and put each block's moves on its first turn.

    Only conversations that begin and end inside the task are known to be whole.
    """
    held: list[dict] = []
    opened, last = True, None

    def close(whole: bool) -> pa.RecordBatch:
        turns = [(r["role"][:1], r["fault"] in ("blank", "duplicate"), r["fault"] == "truncated") for r in held]
        names = ("before", "after", "cost", "edits")
        held[0]["moves"] = [dict(zip(names, m)) for m in moves(turns, whole)]
        return pa.RecordBatch.from_pylist(held, schema)

    schema = None
    for batch in batches:
        schema = schema or batch.schema.append(pa.field("moves", MOVES))
        for row in batch.to_pylist():
            row["moves"] = None
            if last is not None and row["conv_id"] != last["conv_id"]:
                yield close(whole=not opened)
                held, opened = [], False
            elif len(held) == block_turns:
                yield close(whole=False)
                held, opened = [], True
            if last is not None and not row["fault"] == "blank" and all(
                row[c] == last[c] for c in ("conv_id", "turn", "role", "text")
            ):
                row["fault"] = "duplicate"
            held.append(row)
            last = row
    if held:
        yield close(whole=False)


def _repairs(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """One row a conversation from its turns in order; a block at a time is held."""
    block: list[dict] = []
    repair, counts, out = Repair(), {}, []

    def chain() -> None:
        if block:
            chosen = [tuple(m.values()) for m in block[0]["moves"]]
            repair.add(chosen, [(r["role"], r["text"]) for r in block])
            block.clear()

    def close(conv_id: object) -> dict:
        chain()
        cost, audit, digest = repair.result()
        seen = counts.pop("turns"), counts.pop("first"), counts.pop("last")
        gaps = 0 if seen[1] is None else seen[2] - seen[1] + 1 - seen[0]
        return {"conv_id": conv_id, "gaps": gaps, **counts, "cost": cost, "audit": audit, "repaired_sha256": digest}

    last = None
    for batch in batches:
        for row in batch.to_pylist():
            if last is None or row["conv_id"] != last["conv_id"]:
                if last is not None:
                    out.append(close(last["conv_id"]))
                repair, last = Repair(), None
                counts = dict(blank=0, duplicate=0, truncated=0, illegal=0, turns=0, first=None, last=None)
            if row["moves"] is not None:
                chain()
            block.append(row)
            if row["fault"]:
                counts[row["fault"]] += 1
            if last is not None and last["role"][:1] + row["role"][:1] not in ("su", "ua", "au"):
                counts["illegal"] += 1
            if row["turn"] is not None:
                if counts["first"] is None:
                    counts["first"] = row["turn"]
                counts["turns"] += row["turn"] != counts["last"]
                counts["last"] = row["turn"]
            last = row
        if len(out) >= 1000:
            yield pa.RecordBatch.from_pylist(out, schema)
            out = []
    if last is not None:
        out.append(close(last["conv_id"]))
    if out:
        yield pa.RecordBatch.from_pylist(out, schema)


def turn_faults(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text and ``fault``: blank, duplicate or truncated, the first that
    holds, or an empty string.

    Repeats within one turn number are left to the pass over the sorted turns.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    bare = F.expr(f"rtrim({WHITE}, text)")
    # The first turn number of what a conversation says more than once; NULL comes first.
    content = F.struct(F.xxhash64("role", "text").alias("a"), F.xxhash64(F.lit(1), "role", "text").alias("b"))
    order = F.coalesce("turn", F.lit(-(2**63)))
    rows = rows.withColumns({"bare": bare, "content": content, "order": order})
    repeats = (
        rows.where("bare != ''").groupBy(F.col("conv_id").alias("of"), F.col("content").alias("said"))
        .agg(F.min("order").alias("first"), F.max("order").alias("latest")).where("first < latest")
    )
    fault = (
        F.when(F.col("bare") == "", "blank").when(F.col("first") < F.col("order"), "duplicate")
        .when(~F.substring("bare", -1, 1).isin(".", "!", "?"), "truncated").otherwise("")
    )
    joined = rows.join(repeats, rows["conv_id"].eqNullSafe(repeats["of"]) & (rows["content"] == repeats["said"]), "left")
    return joined.select("conv_id", "turn", "role", "text", fault.alias("fault"))


def repair_turns(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """The cheapest repair of every conversation in ``turns`` (conv_id, turn, role, text).

    Turns are taken by turn number, NULL first, then by role and text. A turn is blank, or
    duplicates an earlier one of its conversation in role and text, or is truncated (does not end
    a sentence). Edits are Keep, Rerole to user or assistant, Delete, and Insert of an empty user
    or assistant turn; blank and duplicate turns must go.

    Returns conv_id, gaps (missing turn numbers), the number of blank, duplicate and truncated
    turns and of illegal neighbours, cost, audit (the edits' initials in order) and
    repaired_sha256, a digest of the repaired turns. NULL roles and texts count as empty, turns
    without a conv_id as one conversation. Other columns are ignored.
    """
    order = ["conv_id", "turn", "role", "text"]
    # Equal beginnings stay in one part, so the parts together are in full order.
    parts = turn_faults(turns).repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 32))
    ordered = parts.sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    kind = "array<struct<before:string,after:string,cost:bigint,edits:string>>"
    aligned = ordered.mapInArrow(
        lambda batches: _blocks(batches, block_turns),
        ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ordered.schema) + f", moves {kind}",
    )
    conv = turns.schema["conv_id"].dataType
    longs = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    fields = [("conv_id", pa.string() if conv.simpleString() == "string" else pa.int64())]
    schema = pa.schema([*fields, *((n, pa.int64()) for n in longs), ("audit", pa.string()), ("repaired_sha256", pa.string())])
    return aligned.repartition("conv_id").sortWithinPartitions("conv_id", "at").mapInArrow(
        lambda batches: _repairs(batches, schema),
        f"conv_id {conv.simpleString()}, {', '.join(f'{n} long' for n in longs)}, audit string, repaired_sha256 string",
    )
