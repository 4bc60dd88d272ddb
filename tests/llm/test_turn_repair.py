"""Conversation repair against trying all edits, on turns that the tests make up."""

import hashlib
import random
import re
from functools import lru_cache

from ridgeline.llm.turn_repair import Repair, moves, repair_turns, repaired


def cheapest(turns):
    """Least cost and, of all repairs that cheap, the least edits, by trying every one of them."""
    @lru_cache(None)
    def rest(i, before, inserts):
        options = [(0, "")] if i == len(turns) and before in ("", "a") else []
        expected = "a" if before == "u" else "u"
        if inserts < 3:
            options.append((5, "I", i, expected, inserts + 1))
        if i < len(turns):
            initial, must_go, truncated = turns[i]
            options.append((2, "D", i + 1, before, 0))
            if not must_go:
                options.append((5 * truncated + (initial != expected), "K" if initial == expected else "R", i + 1, expected, 0))
                if initial == "s" and before == "":
                    options.append((5 * truncated, "K", i + 1, "s", 0))
        found = []
        for option in options:
            if len(option) == 2:
                found.append(option)
            else:
                cost, edits = rest(*option[2:])
                found.append((option[0] + cost, option[1] + edits))
        return min(found, default=(10**9, ""))

    return rest(0, "", 0)


def test_blocks_chain_to_the_cheapest_repair():
    rng = random.Random(7)
    for _ in range(400):
        turns = [(rng.choice("suauaut"), rng.random() < 0.2, rng.random() < 0.2) for _ in range(rng.randrange(1, 12))]
        texts = [(t[0], "text") for t in turns]
        whole, cut, at = Repair(), Repair(), 0
        whole.add(moves(turns, True), texts)
        while at < len(turns):
            size = rng.choice([1, 2, 5])
            cut.add(moves(turns[at : at + size], False), texts[at : at + size])
            at += size
        assert whole.result()[:2] == cheapest(tuple(turns))
        assert cut.result() == whole.result()


def test_faults_gaps_and_digests(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 3, "assistant", "No question."), (2, 5, "user", " \n"), (2, None, "user", "Why?"), (2, 9, "user", "Why?"),
        (3, 1, "user", "cut off"), (3, 1, "user", "cut off"), (4, 1, None, None), (None, 1, "user", "Lost."),
    ]
    table = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn int, role string, text string, fault int")
    got = {r["conv_id"]: r for r in repair_turns(table).collect()}
    assert len(got) == 5 and got[1]["audit"] == "KKK" and got[1]["cost"] == got[1]["illegal"] == got[1]["gaps"] == 0
    assert got[1]["repaired_sha256"] == hashlib.sha256(b"system:Be kind.\nuser:Hi!\nassistant:Hello.").hexdigest()
    assert [got[2][c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal")] == [4, 1, 1, 0, 1]
    assert got[2]["audit"] == "KKDD"
    assert got[3]["duplicate"] == 1 and got[3]["truncated"] == 1 and got[3]["audit"] == "DD"
    assert got[4]["blank"] == 1 and got[4]["audit"] == "D" and got[None]["audit"] == "D"
    assert repair_turns(table.limit(0)).count() == 0


def test_a_long_conversation_in_blocks_and_parts(spark):
    rng = random.Random(3)
    turns = [(k, rng.choice(["user", "assistant"]), f"{k % 700} words{rng.choice('.. ')}") for k in range(2000)]
    rows = [(1, *t) for t in turns] + [(k, 0, "user", "Hi.") for k in range(2, 50)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    small, large = (
        {r["conv_id"]: r for r in repair_turns(table, n).collect()} for n in (16, 5000)
    )
    assert small == large
    kept = "".join(line[0] for line in repaired("", small[1]["audit"], [t[1:] for t in turns]))
    assert re.fullmatch("(ua)+", kept) and small[1]["audit"].count("D") >= 1300 - 700
