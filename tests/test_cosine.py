"""Cosine distance of term maps against a plain computation, with missing, empty and disjoint maps."""

from __future__ import annotations

import math
import random
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from bugscope.operators.text import cosine_distance, sparse_dots


def _unit(weights):
    n = math.sqrt(sum(w * w for w in weights.values()))
    return {t: w / n for t, w in weights.items()}


def _brute(a, b):
    if not a or not b:
        return 1.0
    dot = sum(w * b[t] for t, w in a.items() if t in b)
    return min(max(1.0 - dot, 0.0), 1.0)


def test_cosine_distance_matches_plain_sum(spark):
    rnd = random.Random(11)
    terms = [f"t{i}" for i in range(40)] + ["crash start", "über"]
    rows = [
        (0, None, {"a": 1.0}),
        (1, {}, {"a": 1.0}),
        (2, {"a": 1.0}, {"b": 1.0}),  # nothing in common
        (3, {"a": 1.0}, {"a": 1.0}),  # the same text
        (4, None, None),
    ]
    for i in range(5, 200):
        a = _unit({t: rnd.random() + 0.01 for t in rnd.sample(terms, rnd.randint(1, 20))})
        b = _unit({t: rnd.random() + 0.01 for t in rnd.sample(terms, rnd.randint(1, 20))})
        rows.append((i, a, b))
    df = spark.createDataFrame(rows, "i int, a map<string,double>, b map<string,double>")
    got = {r["i"]: r["d"] for r in df.select("i", cosine_distance(F.col("a"), F.col("b")).alias("d")).collect()}
    for i, a, b in rows:
        assert math.isclose(got[i], _brute(a, b), abs_tol=1e-12), i


def test_many_pairs_take_little_memory_beside_their_maps():
    rows, terms = 6000, 80
    words = pa.array([f"word {i}" for i in range(terms)])
    offsets, names = pa.array(np.arange(rows + 1, dtype=np.int32) * terms), pa.concat_arrays([words] * rows)
    a, b = (pa.MapArray.from_arrays(offsets, names, pa.array(np.full(rows * terms, w))) for w in (0.5, 0.25))
    tracemalloc.start()
    dots = sparse_dots(a, b)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert dots.to_pylist() == [0.125 * terms] * rows
    # Python objects would take over 100 bytes for each of 960,000 terms.
    assert peak < 20e6


def test_pairs_without_a_common_term_can_fill_a_block():
    maps = lambda term, n: pa.array([[(term, 1.0)]] * n + [None, []], pa.map_(pa.string(), pa.float64()))
    assert sparse_dots(maps("a", 3), maps("b", 3)).to_pylist() == [0.0] * 3 + [None] * 2
    assert sparse_dots(maps("a", 0), maps("b", 0)).to_pylist() == [None] * 2
