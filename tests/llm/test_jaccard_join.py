"""The similarity join against a comparison of all pairs, on small texts built here."""

from __future__ import annotations

import random

import pytest

from bugscope.llm import jaccard_join
from bugscope.llm.jaccard_join import shingle_links

SCHEMA = "doc_id long, text string, lang string, n_shingles string, component_id string"


def expected(rows):
    """Sizes and smallest reachable ids, by comparing every pair."""
    sets = []
    for _, text in rows:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else ({tuple(w)} if w else set()))
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    low = {g: min(i for (i, _), h in zip(rows, group, strict=True) if h == g) for g in group}
    return sorted((i, len(s), low[g]) for (i, _), s, g in zip(rows, sets, group, strict=True))


def varied(rng, base, edits):
    words = list(base)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return words


@pytest.mark.parametrize("block", [1500, 6])
def test_equals_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", block)
    rng = random.Random(5)
    rows = []
    for family in range(6):
        base = [f"f{family}x{k}" for k in range(rng.randrange(20, 120))]
        for _ in range(14):
            words = varied(rng, base, rng.randrange(0, 4)) + [f"t{rng.randrange(10**6)}" for _ in range(rng.randrange(0, 25))]
            rows.append(" ".join(words))
    rows += ["One two", "one\ttwo", "one two three", "", None, " \n ", "A b c d e", "a B c d e", "É b c d e", "é b c d e"]
    rows += [" ".join(f"long{k}" for k in range(30_000))] * 2
    rng.shuffle(rows)
    rows = list(enumerate(rows))
    got = shingle_links(spark.createDataFrame([(i, t, None, "x", "y") for i, t in rows], SCHEMA))
    assert got.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(map(tuple, got.collect())) == expected(rows)


def test_repeated_and_missing_ids(spark):
    text = "a b c d e f g"
    got = shingle_links(spark.createDataFrame([(4, text), (4, text), (None, text), (None, "other words"), (9, text)], "doc_id long, text string"))
    rows = sorted(map(tuple, got.collect()), key=str)
    assert rows == sorted([(4, 3, 4), (4, 3, 4), (None, 3, 4), (None, 1, None), (9, 3, 4)], key=str)


def test_empty_table(spark):
    assert shingle_links(spark.createDataFrame([], "doc_id long, text string")).collect() == []
