"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and an assistant
turn. Keeping a turn is free, giving it another role costs 1, deleting it 2, inserting an empty turn 5,
and keeping a truncated turn 5 more; blank and repeated turns must go. The cheapest edits are the
shortest way through a lattice of turns and states of that pattern. Two searches, one from each end,
meet in its middle; both go on until no further crossing can be as cheap, and of all cheapest ways the
one with the alphabetically least letters is taken.

Turns are numbered over the whole table and searched in pieces of PIECE_TURNS, so that one task never
holds a long conversation: the pieces first tell what they cost between any two states, from which each
gets the costs that follow it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import groupby, pairwise

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from metricforge.functions.numbering import global_sequence
from metricforge.llm.session import saved, ship_package

#: Turns that are searched at once.
PIECE_TURNS = 4096
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
NEVER = 1 << 60
#: States: nothing yet, after the system turn, after a user turn, after an assistant turn. By state, the role that comes next.
NEXT = "uuau"
#: By state, the roles that complete a conversation.
TAILS = ["", "ua", "a", ""]
_AFTER = {"u": 2, "a": 3}
#: A letter for each role initial (s, u, a or another) and fault (none, truncated, must go).
CODES = "abcdefghijkl"


def _steps(code: str) -> list[tuple[int, int, int, str]]:
    """(state before, state after, cost, letter) of all edits of a turn."""
    role, fault = "sua-"[CODES.index(code) // 3], CODES.index(code) % 3
    steps = [(s, s, DELETE, "D") for s in range(4)]
    if fault < 2:
        extra = TRUNCATED * fault
        steps += [(s, _AFTER[NEXT[s]], REROLE + extra, "R") for s in range(4)]
        steps += [(s, _AFTER[role], extra, "K") for s in range(4) if NEXT[s] == role]
        steps += [(0, 1, extra, "K")] if role == "s" else []
    return steps


def _by(steps: list[tuple[int, int, int, str]], side: int) -> list[list[tuple[int, int, str]]]:
    return [[(step[1 - side], *step[2:]) for step in steps if step[side] == s] for s in range(4)]


_INSERTS = [(s, _AFTER[NEXT[s]], INSERT, "I") for s in range(4)]
_OUT, _IN = ({c: _by(_steps(c), side) for c in CODES} for side in (0, 1))
_INSERT_OUT, _INSERT_IN = _by(_INSERTS, 0), _by(_INSERTS, 1)


def _edges(codes: str, node: int) -> Iterator[tuple[int, int, str]]:
    """Edits from a node (four for each turn); turns are inserted before a turn of the same piece only."""
    at, state = divmod(node, 4)
    if at < len(codes):
        for to, cost, letter in _INSERT_OUT[state]:
            yield 4 * at + to, cost, letter
        for to, cost, letter in _OUT[codes[at]][state]:
            yield 4 * at + 4 + to, cost, letter


def _edges_back(codes: str, node: int) -> Iterator[tuple[int, int]]:
    at, state = divmod(node, 4)
    if at < len(codes):
        for to, cost, _ in _INSERT_IN[state]:
            yield 4 * at + to, cost
    if at:
        for to, cost, _ in _IN[codes[at - 1]][state]:
            yield 4 * at - 4 + to, cost


@lru_cache(maxsize=20_000)
def cheapest_edits(codes: str, start: int, ends: tuple[int, ...]) -> tuple[int, str, int]:
    """Cost, letters and last state of the best edits of `codes`, with `ends[state]` the cost of all that follows."""
    found: list[dict[int, int]] = [{start: 0}, {4 * len(codes) + s: cost for s, cost in enumerate(ends) if cost < NEVER}]
    done: list[dict[int, int]] = [{}, {}]
    heaps = [sorted((cost, node) for node, cost in side.items()) for side in found]
    best = min((cost for node, cost in found[1].items() if node == start), default=NEVER)
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = int(heaps[1][0][0] < heaps[0][0][0])
        cost, node = heappop(heaps[side])
        if node in done[side]:
            continue
        done[side][node] = cost
        for step in (_edges_back if side else _edges)(codes, node):
            to, total = step[0], cost + step[1]
            if total < found[side].get(to, NEVER):
                found[side][to] = total
                heappush(heaps[side], (total, to))
                best = min(best, total + found[1 - side].get(to, NEVER))
    if best >= NEVER:
        return NEVER, "", start
    before, after = found[0], found[1]
    # nodes of the first search from which a cheapest way leads on, found from the crossings backwards
    leads: set[int] = set()

    def ways(node: int) -> list[tuple[str, int]]:
        """The next edits on a cheapest way."""
        so_far = before[node] if node in leads or node in done[0] else best - after[node]
        return [
            (letter, to) for to, cost, letter in _edges(codes, node)
            if so_far + cost + after.get(to, NEVER) == best or (to in leads and so_far + cost == before[to])
        ]

    for node, _ in sorted(done[0].items(), key=lambda item: (item[1], item[0]), reverse=True):
        if ways(node):
            leads.add(node)
    letters, node = [], start
    while node < 4 * len(codes):
        letter, node = min(ways(node))
        letters.append(letter)
    state = node % 4
    return best - ends[state], "".join(letters), state


def _results(letters: str, start: int, codes: str) -> list[str]:
    """For each turn the roles inserted before it, its letter, and its new role if it has one."""
    out, inserted, state, at = [], "", start, 0
    for letter in letters:
        role = NEXT[state]
        if letter == "I":
            inserted += role
        else:
            out.append(inserted + letter + (role if letter == "R" else ""))
            inserted = ""
            if letter == "K" and state == 0 and CODES.index(codes[at]) < 3:
                role = "s"
            at += 1
        if letter != "D":
            state = 1 if role == "s" else _AFTER[role]
    return out


def _pieces(turns: DataFrame) -> DataFrame:
    """The codes of each piece, its first number, the last code before it, and whether it begins or ends its conversation."""
    piece = F.floor(F.col("number") / PIECE_TURNS)
    codes = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("number", "code"))), lambda x: x["code"]), "")
    pieces = turns.groupBy("conv_id", piece.alias("piece")).agg(F.min("number").alias("first"), codes.alias("codes"))
    order = Window.partitionBy("conv_id").orderBy("piece")
    before = F.substring(F.lag("codes").over(order), -1, 1)
    return pieces.select("conv_id", "first", "codes", before.alias("before"), F.lead("piece").over(order).isNull().alias("last"))


def _following_costs(pieces: DataFrame) -> DataFrame:
    """For each piece of a conversation of several (first, ends): by state, the cheapest edits of all later pieces."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        only = [tuple(0 if s == t else NEVER for s in range(4)) for t in range(4)]
        for batch in batches:
            costs = [[cheapest_edits(codes, s, end)[0] for s in range(4) for end in only] for codes in batch["codes"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["first"], pa.array(costs, pa.list_(pa.int64()))], ["conv_id", "first", "costs"])

    def follow(group: pd.DataFrame) -> pd.DataFrame:
        ends, out = [INSERT * len(tail) for tail in TAILS], []
        for first, costs in group.sort_values("first", ascending=False)[["first", "costs"]].itertuples(index=False):
            out.append((first, ends))
            ends = [min(NEVER, *(int(costs[4 * s + t]) + ends[t] for t in range(4))) for s in range(4)]
        return pd.DataFrame(out, columns=["first", "ends"])

    several = pieces.where("before IS NOT NULL OR NOT last").select("conv_id", "first", "codes")
    # a row for PIECE_TURNS turns of a conversation
    return several.mapInArrow(measure, "conv_id long, first long, costs array<long>").groupBy("conv_id").applyInPandas(follow, "first long, ends array<long>")


def _solve(pieces: DataFrame) -> DataFrame:
    """The best edits of each piece; where another comes before it, first for each state it can begin in."""

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        legal = {"su", "ua", "au"}
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                codes, roles = row["codes"], "".join("sua-"[CODES.index(c) // 3] for c in (row["before"] or "") + row["codes"])
                illegal = sum(a + b not in legal for a, b in pairwise(roles))
                for start in range(4) if row["before"] else [0]:
                    cost, letters, end = cheapest_edits(codes, start, tuple(row["ends"] or [INSERT * len(t) for t in TAILS]))
                    tail = TAILS[end] if row["last"] else ""
                    results = _results(letters, start, codes)
                    results[-1] += tail
                    out.append((row["conv_id"], row["first"], row["before"] is None, start, end, illegal, cost + INSERT * len(tail), letters + "I" * len(tail), results))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), kinds, strict=True)], names)

    kinds = [pa.int64(), pa.int64(), pa.bool_(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.string())]
    names = ["conv_id", "first", "begins", "start", "end", "illegal", "cost", "audit", "results"]
    solved = saved(pieces.mapInArrow(
        solve, "conv_id long, first long, begins boolean, start int, end int, illegal long, cost long, audit string, results array<string>"
    ))

    def chain(group: pd.DataFrame) -> pd.DataFrame:
        state, out = 0, []
        for first, rows in group.sort_values("first").groupby("first"):
            out.append((first, state))
            state = int(rows.loc[rows["start"] == state, "end"].iloc[0])
        return pd.DataFrame(out, columns=["first", "start"])

    several = solved.join(solved.where("NOT begins").select(F.col("conv_id").alias("other")).distinct(), F.col("conv_id").eqNullSafe(F.col("other")), "left_semi")
    begun = several.select("conv_id", "first", "start", "end").groupBy("conv_id").applyInPandas(chain, "first long, start int")
    return solved.where("begins").unionByName(solved.where("NOT begins").join(begun, ["first", "start"], "left_semi"))


def repair_conversations(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """The repaired turns and a report on each conversation that has any turn.

    Turns: conv_id, number and place (their order), turn (NULL if inserted), role, text and edit (K: kept,
    R: role changed, I: inserted). Report: conv_id; gaps, the missing numbers between the smallest and the
    largest turn; blank, duplicate and truncated, the turns with that fault, each counted once in this
    order; illegal, the neighbours whose roles may not follow each other; cost; and audit, a letter for each edit.

    Turns are taken by number, NULL first, then role and text; a repeated row is a turn of its own. A NULL
    role or text counts as one space, a NULL id is a conversation. Roles are told by their first letter.
    """
    ship_package(turns.sparkSession)
    rows = turns.select(
        turns[conversation].cast("long").alias("conv_id"), turns[turn].cast("long").alias("turn"),
        F.coalesce(turns[role], F.lit(" ")).alias("role"), F.coalesce(turns[text], F.lit(" ")).alias("text"),
    )
    rows = global_sequence(rows, [F.col(c).asc() for c in rows.columns], name="number")
    same = F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)
    firsts = rows.groupBy("conv_id", same.alias("same")).agg(F.min("number").alias("number")).select("number", F.lit(True).alias("is_first"))
    shown = F.regexp_replace("text", r"[\x20\x09-\x0D]+$", "")
    # the order of these conditions is that of the faults
    fault = (F.when(shown == "", "blank").when(F.col("is_first").isNull(), "duplicate")
             .when(~F.substring(shown, -1, 1).isin(".", "!", "?"), "truncated"))
    initial = F.substring("role", 1, 1)
    kind = F.when(initial == "s", 0).when(initial == "u", 3).when(initial == "a", 6).otherwise(9)
    kind += F.when(F.col("fault").isin("blank", "duplicate"), 2).when(F.col("fault") == "truncated", 1).otherwise(0)
    marked = rows.join(firsts, "number", "left").select("conv_id", "turn", "number", "role", fault.alias("fault"))
    marked = saved(marked.select("conv_id", "turn", "number", "fault", F.substr(F.lit(CODES), kind + 1, F.lit(1)).alias("code")))

    pieces = saved(_pieces(marked))
    if pieces.where("before IS NOT NULL").isEmpty():
        pieces = pieces.withColumn("ends", F.lit(None).cast("array<long>"))
    else:
        pieces = pieces.join(_following_costs(pieces), "first", "left")
    solved = saved(_solve(pieces))

    counts = marked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
    )
    audit = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("first", "audit"))), lambda x: x["audit"]), "")
    edits = solved.groupBy(F.col("conv_id").alias("_conv_id")).agg(F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"), audit.alias("audit"))
    report = counts.join(edits, F.col("conv_id").eqNullSafe(F.col("_conv_id"))).drop("_conv_id")

    each = solved.select("first", F.posexplode("results").alias("at", "result")).select((F.col("first") + F.col("at")).alias("number"), "result")
    part = lambda group: F.regexp_extract("result", "^([ua]*)(K|D|R[ua])([ua]*)$", group)
    name = lambda letter: F.when(letter == "u", "user").otherwise("assistant")
    made = lambda role, text, edit, turn=F.lit(None).cast("long"): F.struct(turn.alias("turn"), role.alias("role"), text.alias("text"), F.lit(edit).alias("edit"))
    inserted = lambda letters: F.transform(F.filter(F.split(letters, ""), lambda x: x != ""), lambda x: made(name(x), F.lit(""), "I"))
    own = (F.when(part(2) == "K", F.array(made(F.col("role"), F.col("text"), "K", F.col("turn"))))
           .when(part(2) != "D", F.array(made(name(F.substring(part(2), 2, 1)), F.col("text"), "R", F.col("turn"))))
           .otherwise(F.array().cast("array<struct<turn: bigint, role: string, text: string, edit: string>>")))
    repaired = rows.join(each, "number").select("conv_id", "number", F.posexplode(F.concat(inserted(part(1)), own, inserted(part(3)))).alias("place", "_"))
    return repaired.select("conv_id", "number", "place", "_.*"), report


def repair_digests(turns: DataFrame) -> DataFrame:
    """The report of `repair_conversations` with repaired_sha256, a digest of the lines `role:text` of the repaired turns."""
    repaired, report = repair_conversations(turns)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = ((i, line) for batch in batches for i, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist(), strict=True))
        done = []
        for conv_id, own in groupby(lines, key=lambda x: x[0]):  # a turn at a time, however many there are
            sha = hashlib.sha256(next(own)[1].encode())
            for _, line in own:
                sha.update(b"\n" + line.encode())
            done.append((conv_id, sha.hexdigest()))
            if len(done) == 10_000:
                yield batch_of(done)
                done = []
        if done:
            yield batch_of(done)

    def batch_of(done: list[tuple[int | None, str]]) -> pa.RecordBatch:
        ids, digests = zip(*done, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(digests)], ["conv_id", "repaired_sha256"])

    ordered = repaired.select("conv_id", "number", "place", F.concat("role", F.lit(":"), "text").alias("line"))
    ordered = ordered.repartition("conv_id").sortWithinPartitions("conv_id", "number", "place")
    digests = ordered.select("conv_id", "line").mapInArrow(digest, "conv_id long, repaired_sha256 string").withColumnRenamed("conv_id", "_conv_id")
    joined = report.join(digests, F.col("conv_id").eqNullSafe(F.col("_conv_id")), "left").drop("_conv_id")
    return joined.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
