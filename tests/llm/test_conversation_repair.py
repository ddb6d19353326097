"""Conversation repair against an exhaustive search over short made-up conversations."""

from __future__ import annotations

import itertools
import random
import re

from bugscope.llm.conversation_repair import cheapest_edits, repair, repair_conversations

LEGAL = re.compile(r"(s?(ua)+)?")


def exhaustive(codes):
    """Try every string of edits with up to three insertions."""
    best = None
    for inserted in range(4):
        for letters in itertools.product("DKR", repeat=len(codes)):
            for places in itertools.combinations_with_replacement(range(len(codes) + 1), inserted):
                audit = "".join("I" * places.count(i) + (letters[i] if i < len(codes) else "") for i in range(len(codes) + 1))
                for roles in itertools.product("ua", repeat=audit.count("I") + audit.count("R")):
                    rows, new, out, cost = iter(codes), iter(roles), "", 0
                    for x in audit:
                        row = "" if x == "I" else next(rows)
                        cost += {"I": 5, "D": 2, "R": 1, "K": 0}[x]
                        if x in "KR":
                            cost += {"x": 1000, "t": 5, "-": 0}[row[1]]
                        out += {"I": lambda: next(new), "R": lambda: next(new), "K": lambda: row[0], "D": lambda: ""}[x]()
                    if LEGAL.fullmatch(out) and (best is None or (cost, audit) < best):
                        best = (cost, audit)
    return best


def test_equals_exhaustive_search():
    rng = random.Random(2)
    kinds = [a + b for a in "sua-" for b in "--tx"]
    for n in (0, 1, 1, 2, 2, 2, 3, 3, 3, 3, 3, 3, 4, 4):
        codes = tuple(rng.choice(kinds) for _ in range(n))
        assert cheapest_edits(codes) == exhaustive(codes), codes
    for codes in itertools.product(kinds, repeat=1):
        assert cheapest_edits(codes) == exhaustive(codes), codes


def plain(codes):
    """Cost and letters by going through the lattice row by row, with whole strings kept."""
    after = {0: 2, 1: 2, 2: 3, 3: 2}
    kept = {("s", 0): 1, ("u", 0): 2, ("u", 1): 2, ("u", 3): 2, ("a", 2): 3}

    def insert(best):
        for _ in range(4):
            for s, (cost, audit) in list(best.items()):
                best[after[s]] = min(best.get(after[s], (10**9, "")), (cost + 5, audit + "I"))
        return best

    best = insert({0: (0, "")})
    for initial, fault in codes:
        new = {}
        for s, (cost, audit) in best.items():
            ways = [(s, 2, "D")]
            if fault != "x":
                extra = 5 * (fault == "t")
                ways += [(after[s], 1 + extra, "R")] + ([(kept[initial, s], extra, "K")] if (initial, s) in kept else [])
            for t, more, letter in ways:
                new[t] = min(new.get(t, (10**9, "")), (cost + more, audit + letter))
        best = insert(new)
    return min(v for s, v in best.items() if s in (0, 3))


def test_long_conversations():
    rng = random.Random(6)
    kinds = [a + b for a in "sua-" for b in "----tx"]
    for n in (5, 8, 13, 40, 40, 300, 5_000):
        codes = tuple(rng.choice(kinds) for _ in range(n))
        assert cheapest_edits(codes) == plain(codes)


def test_faults_and_repair():
    turns = [(0, "system", "Be kind."), (2, "user", "Hi."), (2, "user", "Hi."), (5, "tool", "It is "), (None, "user", " \t"), (6, "user", "And?\n")]
    gaps, blank, duplicate, truncated, illegal, cost, audit, repaired = repair(turns)
    assert (gaps, blank, duplicate, truncated, illegal) == (3, 1, 1, 1, 4)
    assert (cost, audit) == (2 + 2 + 2 + 1, "KKDDDR")
    assert repaired == [{"role": "system", "text": "Be kind."}, {"role": "user", "text": "Hi."}, {"role": "assistant", "text": "And?\n"}]


def test_tables_with_odd_rows(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes."), (1, None, None, None), (None, 0, "user", "x"), (2, 0, "assistant", "A " * 50_000 + ".")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, turns string")
    more = spark.createDataFrame([(1,), (3,), (3,)], "conv_id long")
    got = {r.conv_id: r for r in repair_conversations(turns, more).collect()}
    assert set(got) == {None, 1, 2, 3}
    assert (got[1].blank, got[1].audit, got[1].cost, len(got[1].repaired)) == (1, "DKK", 2, 2)
    assert (got[None].truncated, got[None].audit) == (1, "D")
    assert tuple(got[3])[1:] == (0, 0, 0, 0, 0, 0, "", [])
    assert got[2].audit == "D"
    assert repair_conversations(turns.limit(0)).collect() == []
