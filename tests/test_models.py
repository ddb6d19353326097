"""Quality figures and boosted models on small rows with known answers."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from bugscope.models import boosting
from bugscope.models.boosting import BoostedTrees, Boosting, fit_boosted, held_out_probabilities, label_of
from bugscope.operators import metrics
from bugscope.schemas import PRIORITY_SCALE


def predictions(spark, pairs):
    return spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "id long, label string, prediction string")


def test_classification_report(spark):
    rows = predictions(spark, [("a", "a"), ("a", "b"), ("b", "b"), ("b", "b"), ("c", "a")])
    got = {r["class"]: tuple(r)[1:] for r in metrics.classification_report(rows).collect()}
    assert got["a"] == pytest.approx((0.5, 0.5, 0.5, 2))
    assert got["b"] == pytest.approx((2 / 3, 1.0, 0.8, 2))
    assert got["c"] == (0.0, 0.0, 0.0, 1)
    assert got["weighted avg"] == pytest.approx((7 / 15, 0.6, 0.52, 5))
    assert tuple(metrics.accuracy(rows).first()) == pytest.approx((5, 0.6))


def test_accuracy_within_one_step_leaves_out_values_off_the_scale(spark):
    severity = predictions(spark, [("major", "major"), ("major", "minor"), ("blocker", "trivial"), ("", "major")])
    assert tuple(metrics.off_by_one_accuracy(severity).first()) == pytest.approx((3, 1 / 3, 2 / 3))
    priority = predictions(spark, [("p1", "p3"), ("p2", "p1")])
    assert tuple(metrics.off_by_one_accuracy(priority, PRIORITY_SCALE).first()) == pytest.approx((2, 0.0, 0.5))
    assert tuple(metrics.off_by_one_accuracy(priority).first()) == (0, None, None)


def test_boosted_classes_are_learned_and_survive_saving(spark, tmp_path):
    data = [(c, [float(k), float(i % 3)]) for k, c in enumerate("xyz") for i in range(12)]
    rows = spark.createDataFrame(data, "label string, features array<double>")
    (model,) = fit_boosted(rows, ["unseen", "x", "y", "z"], Boosting(3, 0.5, 2))
    model.save(spark, str(tmp_path / "model"))
    for m in (model, BoostedTrees.load(spark, str(tmp_path / "model"))):
        scored = m.probabilities(rows, "p")
        for r in scored.withColumn("best", label_of(m.classes, scored["p"])).collect():
            assert r["best"] == r["label"]
            assert sum(r["p"]) == pytest.approx(1) and r["p"][0] == 0


def plain_boosting(x, y, k, settings):
    """Class scores after boosting, by trying every cut of every feature row by row."""
    scores = np.tile(np.log(np.bincount(y, minlength=k) / len(y)), (len(y), 1))

    def leaf(rows, r):
        return settings.rate * (k - 1) / k * r[rows].sum() / (np.abs(r[rows]) * (1 - np.abs(r[rows]))).sum()

    def grow(rows, r, depth, out):
        best = (1e-12, None)
        for f in range(x.shape[1]) if depth else ():
            for cut in np.unique(x[rows, f])[:-1]:
                left, right = rows[x[rows, f] <= cut], rows[x[rows, f] > cut]
                gain = (r[left].mean() - r[right].mean()) ** 2 * len(left) * len(right) / len(rows)
                if gain > best[0] * (1 + 1e-9):
                    best = (gain, (f, cut))
        if best[1] is None:
            out[rows] = leaf(rows, r)
            return
        f, cut = best[1]
        grow(rows[x[rows, f] <= cut], r, depth - 1, out)
        grow(rows[x[rows, f] > cut], r, depth - 1, out)

    for _ in range(settings.stages):
        p = np.exp(scores) / np.exp(scores).sum(axis=1, keepdims=True)
        step = np.zeros_like(scores)
        for c in range(k):
            grow(np.arange(len(y)), (y == c) - p[:, c], settings.depth, step[:, c])
        scores += step
    return np.exp(scores) / np.exp(scores).sum(axis=1, keepdims=True)


def test_boosting_equals_a_plain_computation_in_every_fold(spark):
    rng = np.random.default_rng(1)
    # Few values, so that every one is a cut point.
    x = np.clip((2 * rng.normal(size=(90, 3))).round() / 2, -1.5, 1.5)
    y = (x[:, 0] > 0.2).astype(int) + (x[:, 1] + rng.normal(size=90) > 0)
    fold = np.arange(90) % 2
    rows = spark.createDataFrame([(i, "abc"[y[i]], x[i].tolist(), int(fold[i])) for i in range(90)], "id int, label string, features array<double>, fold int")
    settings = Boosting(12, 0.3, 3)
    models = fit_boosted(rows.repartition(3), "abc", settings, folds=2)
    assert len(models) == 3
    for model, own in zip(models, (fold != 0, fold != 1, fold >= 0), strict=True):
        scores = model.scores(x[own])
        got = np.exp(scores) / np.exp(scores).sum(axis=1, keepdims=True)
        assert np.allclose(got, plain_boosting(x[own], y[own], 3, settings), atol=1e-6)
    held = {r.id: r.p for r in held_out_probabilities(rows, models[:2], "p").collect()}
    one = {r.id: r.p for r in models[1].probabilities(rows.filter(F.col("fold") == 1), "p").collect()}
    assert all(held[i] == pytest.approx(one[i]) for i in one)


def test_half_of_a_level_is_derived_from_the_level_above():
    rng = np.random.default_rng(3)
    bits, gradient, drawn = rng.random((3000, 9)) < 0.5, rng.normal(size=(3000, 2)), rng.random(3000) < 0.8
    place, above = np.zeros((3000, 2), np.int64), None
    for nodes in (1, 2, 4):
        above = boosting._sums(bits, gradient, place, drawn, nodes, above)
        here = (place[..., None] == np.arange(nodes)) & drawn[:, None, None]
        assert np.array_equal(above[..., 0], np.einsum("rb,rkn->bkn", bits.astype(float), here.astype(float)))
        assert np.allclose(above[..., 1], np.einsum("rb,rkn->bkn", bits.astype(float), here * gradient[..., None]), atol=1e-3)
        place = 2 * place + (rng.random(place.shape) < 0.3)


def test_features_with_many_cuts_are_added_up_by_bins():
    rng = np.random.default_rng(4)
    x, cut, feature = rng.normal(size=(5000, 2)), np.tile(np.linspace(-2, 2, 31), 2), np.repeat([0, 1], 31)
    bits = boosting.as_bits(x, feature, cut)
    assert np.array_equal(bits[:, :-1], x[:, feature] <= cut) and bits[:, -1].all()
    few, bins = boosting._bins(bits, feature)
    assert few.tolist() == [62] and len(bins) == 2
    gradient, drawn = rng.uniform(-1, 1, size=(5000, 3)), rng.random(5000) < 0.8
    place, above = np.zeros((5000, 3), np.int64), None
    for nodes in (1, 2, 4):
        above = boosting._sums(bits, gradient, place, drawn, nodes, above)
        for own, sums in boosting._binned_sums(bins, gradient, place, drawn, nodes):
            assert np.array_equal(sums[..., 0], above[own][..., 0])
            assert np.allclose(sums[..., 1], above[own][..., 1], atol=1e-3)
        place = 2 * place + (rng.random(place.shape) < 0.3)


def test_bins_of_the_larger_node_are_the_rest_of_the_level_above():
    rng = np.random.default_rng(5)
    # An odd number of features, with different numbers of cuts.
    feature = np.repeat([0, 1, 2], [31, 20, 25])
    bits = boosting.as_bits(rng.normal(size=(4000, 3)), feature, np.concatenate([np.linspace(-2, 2, n) for n in (31, 20, 25)]))
    _, bins = boosting._bins(bits, feature)
    gradient, drawn = rng.uniform(-1, 1, size=(4000, 3)), rng.random(4000) < 0.8
    place = np.zeros((4000, 3), np.int64)
    stage = boosting._Stage.begin(boosting._in_twos(bins), gradient, drawn)
    assert len(stage.twos) == 2
    for nodes in (1, 2, 4):
        derived = list(boosting._binned_sums(bins, gradient, place, drawn, nodes, stage))
        added = list(boosting._binned_sums(bins, gradient, place, drawn, nodes))
        assert len(derived) == len(added) == 3
        for (own, sums), (same, whole) in zip(derived, added, strict=True):
            assert np.array_equal(own, same) and np.array_equal(sums, whole)
            here = (place[..., None] == np.arange(nodes)) & drawn[:, None, None]
            assert np.array_equal(sums[..., 0], np.einsum("rb,rkn->bkn", bits[:, own].astype(float), here.astype(float)))
        place = 2 * place + (rng.random(place.shape) < 0.3)


def test_bits_are_made_without_a_copy_of_all_numbers():
    rng = np.random.default_rng(6)
    x, order = rng.random((40_000, 50)), rng.permutation(40_000)
    feature, cut = np.repeat(np.arange(50), 2), np.tile([0.3, 0.6], 50)
    tracemalloc.start()
    bits = boosting.as_bits(x, feature, cut, order)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.array_equal(bits[:, :-1], x[order][:, feature] <= cut) and bits[:, -1].all()
    assert peak < bits.nbytes + x.nbytes / 10


def test_trees_may_draw_rows(spark):
    rows = spark.createDataFrame([("ab"[i % 2], [float(i % 2), float(i)]) for i in range(200)], "label string, features array<double>")
    whole, half = fit_boosted(rows, "ab", Boosting(4, 0.5, 1), subsample=(1.0, 0.5))
    assert whole.splits.shape == half.splits.shape
    for m in (whole, half):
        assert m.probabilities(rows, "p").filter(label_of("ab", F.col("p")) != F.col("label")).count() == 0
