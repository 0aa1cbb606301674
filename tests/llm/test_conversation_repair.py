import hashlib
import random
from functools import cache

import pytest

from metricforge.llm import conversation_repair
from metricforge.llm.conversation_repair import repair_conversations, repair_digests


def _expected(rows):
    """The report and digest of a conversation, with the cheapest edits found by trying all of them."""
    rows = sorted(((turn is not None, turn or 0), " " if role is None else role, " " if text is None else text) for turn, role, text in rows)
    numbers = [t for (known, t), _, _ in rows if known]
    faults, seen = [], set()
    for _, role, text in rows:
        shown = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else "")
        seen.add((role, text))
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:], strict=False)]

    @cache
    def best(at, last, room=2):
        """(cost, letters, repaired) of the turns from `at` on, after a turn of role `last`; at most `room` more turns come before `at`."""
        found = [(0, "", ())] if at == len(rows) and last in ("", "a") else []
        expected, name = ("a", "assistant") if last == "u" else ("u", "user")
        edits = [(5, "I", [(name, "")], (at, expected, room - 1))] if room else []
        if at < len(rows):
            _, role, text = rows[at]
            edits.append((2, "D", [], (at + 1, last)))
            if faults[at] not in ("blank", "duplicate"):
                extra = 5 * (faults[at] == "truncated")
                edits.append((1 + extra, "R", [(name, text)], (at + 1, expected)))
                if role[:1] == expected or (role[:1] == "s" and not last):
                    edits.append((extra, "K", [(role, text)], (at + 1, role[:1])))
        for cost, letter, turn, after in edits:
            more, letters, rest = best(*after)
            found.append((cost + more, letter + letters, (*turn, *rest)))
        return min(found, default=(10**9, "", ()))

    cost, audit, repaired = best(0, "")
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest()
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, digest)


def _conversations(n=120):
    """Made up for the test: turns with every fault, in every order."""
    rng = random.Random(8)
    rows = []
    for conv in range(n):
        for turn in range(rng.randrange(1, 12)):
            role = rng.choice(["user", "assistant"] * 4 + ["system", "tool", None]) if rng.random() < 0.4 else ["user", "assistant"][turn % 2]
            text = rng.choice([f"Text {turn}."] * 6 + ["Same.", "cut off", "", " \n", None, "Ok!  ", "é"])
            rows += [(conv, rng.choice([turn] * 9 + [None, turn + 3]), role, text)] * rng.choice([1] * 9 + [2])
    return [*rows, (None, 1, "user", "No id?"), (None, None, "assistant", "No turn.")]


@pytest.mark.parametrize("piece", [3, 4096])
def test_repairs_are_the_cheapest_edits(spark, monkeypatch, piece):
    monkeypatch.setattr(conversation_repair, "PIECE_TURNS", piece)  # with 3, most conversations are searched in several pieces
    rows = _conversations()
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS number", "2 AS fault", "3 AS place")
    got = {r["conv_id"]: r for r in repair_digests(table).collect()}
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    assert set(got) == {r[0] for r in rows}
    for conv, row in got.items():
        assert tuple(row[c] for c in names) == _expected([r[1:] for r in rows if r[0] == conv]), [r for r in rows if r[0] == conv]


def test_repaired_turns_follow_the_pattern_and_name_their_edits(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 2, "user", "Hello?"), (2, 0, "assistant", "cut"), (3, 5, "user", "x " * 200_000 + "end.")]
    repaired, report = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = [tuple(r) for r in repaired.orderBy("conv_id", "number", "place").select("conv_id", "turn", "role", "edit").collect()]
    assert got == [(1, 0, "system", "K"), (1, 1, "user", "K"), (1, 2, "assistant", "R")]
    assert {r["conv_id"]: r["audit"] for r in report.collect()} == {1: "KKR", 2: "D", 3: "D"}
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_digests(empty).count() == 0
