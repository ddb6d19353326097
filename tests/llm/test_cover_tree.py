"""Cosine links against a comparison of all pairs, on small vectors built here."""

from __future__ import annotations

import numpy as np
import pytest

from bugscope.llm import cover_tree
from bugscope.llm.cover_tree import Tree, cosine_links, links, paths


def expected(ids, vectors, labels, least=0.93):
    """Number of links and smallest reachable id of each vector, by comparing every pair."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= least) & (labels[:, None] == labels)
    np.fill_diagonal(linked, True)
    low = np.array(ids)
    while True:
        new = np.array([low[row].min() for row in linked])
        if (new == low).all():
            return dict(zip(ids, zip((linked.sum(axis=1) - 1).tolist(), low.tolist(), strict=True), strict=True))
        low = new


def vectors_of_all_kinds(rng, dims=16):
    """Loose ones, tight and wide clusters, chains of neighbours and exact copies."""
    parts = [rng.normal(size=(150, dims))]
    for spread in (0.01, 0.03, 0.06, 0.1):
        parts.append(rng.normal(size=dims) / 4 + spread * rng.normal(size=(60, dims)))
    angle = np.linspace(0, 3, 30)
    parts.append(np.stack([np.cos(angle), np.sin(angle), *np.zeros((dims - 2, 30))], axis=1) * rng.uniform(0.1, 9, 30)[:, None])
    parts.append(np.repeat(parts[0][:2], 40, axis=0))
    return np.concatenate(parts).astype(np.float32).astype(float)


@pytest.mark.parametrize("small", [4096, 1])
def test_traversal_equals_all_pairs(monkeypatch, small):
    monkeypatch.setattr(cover_tree, "SMALL", small)
    monkeypatch.setattr(cover_tree, "CELLS", 5000)
    rng = np.random.default_rng(1)
    vectors = vectors_of_all_kinds(rng)
    vectors = vectors[rng.permutation(len(vectors))]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    ids, weights = np.arange(len(vectors)), rng.integers(1, 4, len(vectors))
    tree = lambda part: Tree(ids[part], vectors[part], weights[part], paths(unit[part]))
    linked = unit @ unit.T >= 0.93
    np.fill_diagonal(linked, True)
    one = tree(slice(None))
    held, root = links(one, one, 0.93)
    assert (held == (linked @ weights)[one.ids]).all()
    want = expected(ids.tolist(), vectors, np.zeros(len(ids)))
    assert len({(want[i][1], r) for i, r in zip(one.ids.tolist(), root.tolist(), strict=True)}) == len(set(root.tolist()))
    a, b = tree(slice(0, 200)), tree(slice(200, None))
    held, _ = links(a, b, 0.93)
    assert (held[:200] == (linked[:200, 200:] @ weights[200:])[a.ids]).all()
    assert (held[200:] == (weights[:200] @ linked[:200, 200:])[b.ids - 200]).all()


@pytest.mark.parametrize("block", [4096, 40])
def test_equals_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(cover_tree, "BLOCK", block)
    rng = np.random.default_rng(3)
    vectors = vectors_of_all_kinds(rng)
    ids, labels = rng.permutation(len(vectors)), rng.integers(0, 2, len(vectors))
    rows = [(int(i), v.tolist(), int(x), "g") for i, v, x in zip(ids, vectors, labels, strict=True)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None, *[1.0] * 15], [float("inf")] * 16, [1.0, 2.0], []]
    rows += [(5000 + k, v, 1, "g") for k, v in enumerate(odd)] + [(6000, rows[0][1], None, "g"), (None, rows[0][1], 1, "g"), rows[3]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, group string")
    got = cosine_links(table)
    assert got.columns == ["vec_id", "n_links", "component_id", "kept"]
    found = got.collect()
    want = expected(ids.tolist(), vectors, labels) | {k: (0, k) for k in [*range(5000, 5000 + len(odd)), 6000]}
    assert len(found) == len(want)
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == want
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_empty_table(spark):
    assert cosine_links(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []
