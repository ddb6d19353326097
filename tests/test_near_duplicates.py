"""Near-duplicate texts checked against an all-pairs Jaccard on small built rows."""

from __future__ import annotations

import itertools
import random
import re

from bugscope.operators.near_duplicates import near_duplicate_pairs


def _shingles(text):
    if text is None:
        return set()
    w = re.findall(r"[^\W_]+", text.lower())
    return {" ".join(w[i : i + 3]) for i in range(len(w) - 2)}


def _brute(rows, threshold=0.8):
    out = {}
    sets = {i: _shingles(t) for i, t in rows}
    for (a, sa), (b, sb) in itertools.combinations(sorted(sets.items()), 2):
        if sa and sb:
            j = len(sa & sb) / len(sa | sb)
            if j >= threshold:
                out[(a, b)] = j
    return out


def _texts():
    rnd = random.Random(5)
    vocab = [f"w{i}" for i in range(300)] + ["über", "naïve", "crash", "start"]
    rows = []
    next_id = 1
    for _ in range(40):
        base = [rnd.choice(vocab) for _ in range(rnd.randint(20, 60))]
        rows.append((next_id, " ".join(base)))
        next_id += 1
        for _ in range(rnd.randint(0, 3)):
            copy = list(base)
            for _ in range(rnd.randint(0, 3)):
                copy[rnd.randrange(len(copy))] = rnd.choice(vocab)
            rows.append((next_id, " ".join(copy).upper() if rnd.random() < 0.3 else " ".join(copy)))
            next_id += 1
    exact = rows[0][1]
    rows += [(next_id + k, exact) for k in range(5)]
    rows += [(900, "too short"), (901, None), (902, ""), (903, "a b c")]
    return rows


def test_matches_all_pairs(spark):
    rows = _texts()
    df = spark.createDataFrame(rows, "id long, desc_init string")
    got = {(r.id_a, r.id_b): r.jaccard for r in near_duplicate_pairs(df).collect()}
    expected = _brute(rows)
    assert set(got) <= set(expected)
    assert len(got) >= 0.9 * len(expected)
    assert len(expected) > 20
    for k, j in got.items():
        assert abs(j - expected[k]) < 1e-9


def test_long_texts(spark):
    long = " ".join(f"w{k}" for k in range(10_000))
    rows = spark.createDataFrame([(1, long), (2, long + " end"), (3, "other words here")], "id long, desc_init string")
    assert [(r.id_a, r.id_b) for r in near_duplicate_pairs(rows).collect()] == [(1, 2)]


def test_shingles_are_never_gathered_for_a_broadcast(spark, capsys):
    docs = spark.createDataFrame([(1, "a made up text"), (2, "a made up text"), (3, "another made up text")], "id long, desc_init string")
    near_duplicate_pairs(docs).explain()
    assert "BroadcastHashJoin" not in capsys.readouterr().out
