"""Importance resampling against a plain computation on small texts built here."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from bugscope.llm import target_resampling
from bugscope.llm.target_resampling import last_winner, resample

LOWER = {c: c + 32 for c in range(65, 91)}


def buckets(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return len(words), [zlib.crc32(w.encode()) % 10_000 for w in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def expected(docs, target):
    s, t = Counter(), Counter()
    for _, text in docs:
        s.update(buckets(text)[1])
    for text in target:
        t.update(buckets(text)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in range(10_000)]
    out = {}
    for k, text in docs:
        n, own = buckets(text)
        weight = sum(gain[b] for b in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"7:{k}".encode()).hexdigest()[:8], 16)
        out[k] = [n, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))]
    able = sorted((k for k in out if out[k][0] >= 20), key=lambda k: (-out[k][3], k))
    rank = {k: i + 1 for i, k in enumerate(able[: 25 * len(able) // 100])}
    return {k: (*v[1:], rank.get(k)) for k, v in out.items()}


def test_equals_plain_computation(spark, monkeypatch):
    rng = random.Random(4)
    words = [f"w{k}" for k in range(60)] + ["É", "é", "A-B", "ÀB", "x_y", "日本", "9", "|", "\x7f"]
    docs = [(k, " ".join(rng.choice(words) for _ in range(rng.randrange(0, 60)))) for k in range(400)]
    docs += [(1000, None), (1001, ""), (1002, " \n "), (1003, "one"), (1004, "a B " * 40_000)]
    target = [" ".join(rng.choice(words[:10]) for _ in range(50)) for _ in range(20)] + [None, ""]
    table = spark.createDataFrame([(k, t, 1, 2) for k, t in docs], "doc_id long, text string, score int, gains int")
    texts = spark.createDataFrame([(t, "x") for t in target], "text string, buckets string")
    for pivots in (64, 2):
        monkeypatch.setattr(target_resampling, "PIVOTS", pivots)
        got = resample(table, texts)
        assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
        assert {r[0]: tuple(r)[1:] for r in got.collect()} == expected(docs, target)


def test_odd_rows(spark):
    text = " ".join(f"w{k}" for k in range(30))
    docs = spark.createDataFrame([(1, text)] * 3 + [(None, text), (2, text), (3, text), (4, text)], "doc_id long, text string")
    rows = resample(docs, docs.limit(0).select("text"), percent=100).collect()
    assert len(rows) == 7
    assert sorted(r["rank"] for r in rows if r.doc_id) == [1, 2, 3, 4, 5, 6]
    assert [(r.score, r["rank"]) for r in rows if r.doc_id is None] == [(None, None)]
    assert resample(docs.limit(0), docs.select("text")).collect() == []


def test_last_winner_among_ties(spark):
    rows = [(k, k % 3) for k in range(100)]
    table = spark.createDataFrame(rows, "doc_id long, score long")
    order = sorted(rows, key=lambda r: (-r[1], r[0]))
    for k in (1, 33, 34, 99, 100):
        assert last_winner(table, k) == order[k - 1][::-1]
    assert last_winner(table, 0) is None
