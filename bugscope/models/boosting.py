"""Multiclass gradient-boosted trees over binned features, for several training sets at once.

Every number is compared with its cut points once, so a row becomes a string of bits. The best
splits of a tree level come from the gradients' sums on each side of every cut: where features have few
cuts by one matrix product of the bits with the gradients of all classes, and where
they have many by adding each row to the one bin that it lies in, for two features at a time. The trees of a training set are grown by one task, on a sample whose
size is a parameter. Cross-validation folds are such training sets and are fitted side by
side in one job. Cut points, scoring and everything before the fit run over all rows.

The tabular features of a report are its 19 numbers and the word counts of
its component (rare ones folded to 'unimportant') and operating system,
learned from training rows only.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bugscope.functions.text import tokens
from bugscope.operators import features as FT
from bugscope.session import run_dir
from bugscope.sources.tables import overwrite_table


@dataclass(frozen=True)
class Boosting:
    stages: int = 100
    rate: float = 0.1
    depth: int = 3


FEATURE_BOOSTING = Boosting(rate=0.5)
COMBINER_BOOSTING = Boosting(rate=0.1)
#: Cut points of a feature with many values, at most.
CUTS = 31
#: Rows that a model is fitted on, at most.
SAMPLE_ROWS = 200_000
#: Rows multiplied at once.
CHUNK = 1024
#: Rows added to their bins at once.
BINNED_ROWS = 1 << 14
#: Features that have more cuts than this on average are added up by bins.
FEW_CUTS = 16
#: Score of a class that a training set lacks; its probability is 0.
ABSENT = -1e6


def argmax(values: Column) -> Column:
    """0-based index of the first largest element."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def label_of(classes: Sequence[str], probabilities: Column) -> Column:
    """The class with the largest probability (the first on ties)."""
    return F.element_at(F.array(*[F.lit(c) for c in classes]), argmax(probabilities) + 1)


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def as_bits(x: np.ndarray, feature: np.ndarray, cut: np.ndarray, order: np.ndarray | slice = slice(None)) -> np.ndarray:
    """Rows (in ``order``) x cuts: whether a row's number is at most the cut. The last column is always set.

    Columns are made one by one, and numbers are copied for one feature at a time, since all side by side would take many times as much memory.
    """
    bits, numbers = np.ones((len(cut) + 1, len(x)), bool), None
    for i, (f, value) in enumerate(zip(feature, cut, strict=True)):
        if not i or f != feature[i - 1]:
            numbers = np.ascontiguousarray(x[order, f])
        np.less_equal(numbers, value, out=bits[i])
    return bits.T


def leaf_places(bits: np.ndarray, splits: np.ndarray) -> np.ndarray:
    """Node that each row reaches in each tree; ``splits`` (trees x nodes) names the bit that sends a row left."""
    place = np.zeros((len(bits), len(splits)), np.int64)
    tree, row = np.arange(len(splits)), np.arange(len(bits))[:, None]
    for level in range((splits.shape[1] + 1).bit_length() - 1):
        place = 2 * place + ~bits[row, splits[tree, 2**level - 1 + place]]
    return place


@dataclass
class BoostedTrees:
    """``splits`` and ``leaves`` are stages x classes x nodes; bit ``j`` says whether feature ``feature[j]`` is at most ``cut[j]``."""

    classes: list[str]
    feature: np.ndarray
    cut: np.ndarray
    base: np.ndarray
    splits: np.ndarray
    leaves: np.ndarray

    def scores(self, x: np.ndarray, stages: int | None = None) -> np.ndarray:
        bits = as_bits(x, self.feature, self.cut)
        out = np.tile(self.base, (len(x), 1))
        for splits, leaves in zip(self.splits[:stages], self.leaves[:stages], strict=True):
            out += leaves[np.arange(len(splits)), leaf_places(bits, splits)]
        return out

    def probabilities(self, df: DataFrame, out: str = "probabilities", features_col: str = "features", stages: int | None = None) -> DataFrame:
        """Add ``out``: one probability per class, in class order, summing to 1. ``stages`` uses only the first trees."""
        return df.withColumn(out, _scorer([self], stages)(F.col(features_col), F.lit(0)))

    def save(self, spark: SparkSession, path: str) -> None:
        row = (self.classes, self.feature.tolist(), self.cut.tolist(), self.base.tolist(), list(self.splits.shape), self.splits.ravel().tolist(), self.leaves.ravel().tolist())
        schema = "classes array<string>, feature array<int>, cut array<double>, base array<double>, shape array<int>, splits array<int>, leaves array<double>"
        spark.createDataFrame([row], schema).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BoostedTrees":
        r = spark.read.parquet(path).first()
        splits = np.array(r.splits, np.int64).reshape(r.shape)
        leaves = np.array(r.leaves, float).reshape(*r.shape[:2], -1)
        return cls(r.classes, np.array(r.feature, np.int64), np.array(r.cut, float), np.array(r.base, float), splits, leaves)


def _scorer(models: list[BoostedTrees], stages: int | None = None):
    def score(features: pd.Series, which: pd.Series) -> pd.Series:
        out = np.empty(len(features), object)
        for m in which.unique():
            rows = np.flatnonzero(which == m)
            out[rows] = list(softmax(models[m].scores(np.stack(features.iloc[rows].to_list()), stages)))
        return pd.Series(out)

    return F.pandas_udf(score, "array<double>")


def held_out_probabilities(df: DataFrame, models: list[BoostedTrees], out: str, fold_col: str = "fold", features_col: str = "features") -> DataFrame:
    """Add ``out``: the class probabilities of each row by the model of its own fold."""
    return df.withColumn(out, _scorer(models)(F.col(features_col), F.col(fold_col)))


def cut_points(rows: DataFrame, features_col: str = "features") -> tuple[np.ndarray, np.ndarray]:
    """Feature number and value of every cut: the smallest value and up to ``CUTS`` quantiles below the largest."""
    quantiles = F.percentile_approx("col", F.array(*[F.lit(i / (CUTS + 1)) for i in range(1, CUTS + 1)]), F.lit(10_000))
    stats = rows.select(F.posexplode(features_col)).groupBy("pos").agg(quantiles.alias("q"), F.min("col").alias("low"), F.max("col").alias("high"))
    cuts = sorted((r.pos, v) for r in stats.collect() for v in {r.low, *r.q} if v < r.high)
    return np.array([p for p, _ in cuts], np.int64), np.array([v for _, v in cuts], float)


def _sums(bits: np.ndarray, gradient: np.ndarray, place: np.ndarray, drawn: np.ndarray, nodes: int, above: np.ndarray | None) -> np.ndarray:
    """Rows and gradients on the left of every bit, for each class and node of a level.

    Only every other node is added up: its neighbour has the rest of ``above``, the sums of the node that both come from.
    """
    total, first = 0.0, np.arange(0, nodes, 2, place.dtype)
    for at in range(0, len(bits), CHUNK):
        part = slice(at, at + CHUNK)
        here = (place[part, :, None] == first) & drawn[part, None, None]
        columns = np.empty((*here.shape, 2), np.float32)
        columns[..., 0] = here
        np.multiply(here, gradient[part, :, None], out=columns[..., 1], casting="same_kind")
        # Counts of a chunk are exact in single precision; chunks are added in double precision.
        total = total + (bits[part].T.astype(np.float32) @ columns.reshape(len(columns), -1)).astype(float)
    total = total.reshape(bits.shape[1], gradient.shape[1], len(first), 2)
    return total if above is None else np.stack([total, above - total], axis=3).reshape(*total.shape[:2], nodes, 2)


def _bins(bits: np.ndarray, feature: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Bits to be multiplied; for each feature to be added up by bins its bits and how many of its cuts lie below each row's number.

    All features are treated alike, as the two ways round differently and that would decide between equally good splits.
    """
    features = np.unique(feature)
    many = [np.flatnonzero(feature == f) for f in features] if len(feature) > FEW_CUTS * len(features) else []
    few = np.setdiff1d(np.arange(bits.shape[1]), np.concatenate(many) if many else [])
    return few, [(own, (~bits[:, own]).sum(axis=1, dtype=np.int32)) for own in many]


def _in_twos(bins: Sequence[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
    """The bin that each row lies in by two features together, so that rows are added half as often; by one for the last of an odd number."""
    first, second = bins[::2], bins[1::2]
    twos = [below * (len(other) + 1) + below_other for (_, below), (other, below_other) in zip(first, second, strict=False)]
    return [two.astype(np.int64) for two in (*twos, *[below for _, below in first[len(second) :]])]


@dataclass
class _Stage:
    """What the levels of one stage's trees share.

    ``weight`` (classes x rows) holds a drawn row's count and gradient as one whole number, the count in its upper digits: a
    row counts ``row``, and a gradient of ``step`` counts 1. The gradient gets as many digits as leave all sums exact.
    ``above`` are the sums by bins in the level before.
    """

    twos: list[np.ndarray]
    weight: np.ndarray
    row: float
    step: float
    above: list[np.ndarray] | None = None

    @classmethod
    def begin(cls, twos: list[np.ndarray], gradient: np.ndarray, drawn: np.ndarray) -> "_Stage":
        digits = len(gradient).bit_length()
        largest = 2.0 ** np.ceil(np.log2(max(np.abs(gradient).max(initial=0), 1e-300)))
        step, row = largest / 2.0 ** (52 - 2 * digits), 2.0 ** (53 - digits)
        return cls(twos, np.ascontiguousarray(((np.rint(gradient / step) + row) * drawn[:, None]).T), row, step)


def _binned_sums(
    bins: Sequence[tuple[np.ndarray, np.ndarray]], gradient: np.ndarray, place: np.ndarray, drawn: np.ndarray, nodes: int, stage: _Stage | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bits of each feature with the same sums as :func:`_sums`.

    Within a ``stage``, only the smaller of two nodes that come from one is added up: its neighbour has the rest of that one.
    """
    stage = stage or _Stage.begin(_in_twos(bins), gradient, drawn)
    sizes = [len(own) + 1 for own, _ in bins]
    size = max((a * b for a, b in zip(sizes, [*sizes[1:], 1], strict=True)), default=1)
    halved = stage.above is not None
    total = np.zeros((len(stage.twos), gradient.shape[1], (nodes // 2 if halved else nodes) * size))
    if halved:
        rows = np.stack([np.bincount(own, minlength=nodes) for own in place.T])
        smaller = rows.reshape(len(rows), -1, 2).argmin(axis=2)[..., None]
        wanted = (np.arange(2) == smaller).reshape(rows.shape)
    for at in range(0, len(place), BINNED_ROWS):
        part = slice(at, at + BINNED_ROWS)
        together = [two[part] for two in stage.twos]
        for c, (node, weight) in enumerate(zip(place[part].T, stage.weight[:, part], strict=True)):
            mine = np.flatnonzero(wanted[c][node]) if halved else slice(None)
            first, weight = (node[mine].astype(np.int64) >> halved) * size, weight[mine]
            for two, sums in zip(together, total, strict=True):
                sums[c] += np.bincount(two[mine] + first if nodes > 1 else two, weight, sums.shape[1])
    found = []
    for i, n in enumerate(sizes):
        other = sizes[i ^ 1] if i ^ 1 < len(sizes) else 1
        both = total[i // 2].reshape(gradient.shape[1], -1, size)[..., : n * other]
        found.append(both.reshape(*both.shape[:2], other, n).sum(axis=2) if i % 2 else both.reshape(*both.shape[:2], n, other).sum(axis=3))
    if halved:
        rest = [whole - sums for whole, sums in zip(stage.above, found, strict=True)]
        found = [np.stack([np.where(smaller, r, sums), np.where(smaller, sums, r)], axis=2).reshape(len(sums), nodes, -1) for sums, r in zip(found, rest, strict=True)]
    stage.above = found
    for (own, _), sums in zip(bins, found, strict=True):
        sums = sums.cumsum(axis=2)[..., : len(own)].transpose(2, 0, 1)
        count = np.rint(sums / stage.row)
        yield own, np.stack([count, (sums - count * stage.row) * stage.step], axis=-1)


def _best_splits(sums: np.ndarray) -> np.ndarray:
    """For each class and node the bit that parts the gradients best; the last bit, which is always set, keeps a node whole."""
    n, r = sums[..., 0], sums[..., 1]
    other_n, other_r = n[-1] - n, r[-1] - r
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = (r * other_n - other_r * n) ** 2 / (n * other_n * (n + other_n))
    gain = np.where((n > 0.5) & (other_n > 0.5), gain, 0)
    return np.where(gain.max(axis=0) > 1e-12, gain.argmax(axis=0), len(sums) - 1)


def grow_trees(bits: np.ndarray, label: np.ndarray, k: int, settings: Boosting, subsample: float = 1.0, seed: int = 42, feature: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Base scores of ``k`` classes, and the splits and leaves of all stages.

    ``feature`` names the feature of every bit but the last, in order of its cuts.
    """
    few, bins = _bins(bits, np.zeros(0) if feature is None else feature)
    few_bits = np.ascontiguousarray(bits[:, few])
    twos, columns = _in_twos(bins), bits.T
    rng = np.random.default_rng(seed)
    counts = np.bincount(label, minlength=k)
    base = np.where(counts > 0, np.log(np.maximum(counts, 1) / max(len(label), 1)), ABSENT)
    scores, classes = np.tile(base, (len(label), 1)), np.arange(k)
    all_splits = np.full((settings.stages, k, 2**settings.depth - 1), bits.shape[1] - 1)
    all_leaves = np.zeros((settings.stages, k, 2**settings.depth))
    for splits, leaves in zip(all_splits if len(label) else (), all_leaves, strict=False):
        gradient = (label[:, None] == classes) - softmax(scores)
        drawn = rng.random(len(label)) < subsample
        # The places of one class lie side by side.
        place, few_sums = np.zeros(gradient.shape[::-1], np.min_scalar_type(2**settings.depth)).T, None
        stage = _Stage.begin(twos, gradient, drawn) if bins else None
        for level in range(settings.depth):
            begin = 2**level - 1
            sums = np.empty((bits.shape[1], k, begin + 1, 2))
            sums[few] = few_sums = _sums(few_bits, gradient, np.ascontiguousarray(place), drawn, begin + 1, few_sums)
            for own, found in _binned_sums(bins, gradient, place, drawn, begin + 1, stage) if bins else ():
                sums[own] = found
            splits[:, begin : 2 * begin + 1] = best = _best_splits(sums)
            for own_place, cuts in zip(place.T, best, strict=True):
                left = np.zeros(len(label), bool)
                for node, cut in enumerate(cuts):
                    left |= columns[cut] & (own_place == node)
                own_place *= 2
                own_place += ~left
        for c, (own_place, own_gradient) in enumerate(zip(place.T, gradient.T, strict=True)):
            leaf, g = own_place[drawn], own_gradient[drawn]
            curvature = np.bincount(leaf, np.abs(g) * (1 - np.abs(g)), leaves.shape[1])
            curved = curvature > 1e-12
            leaves[c] = np.where(curved, settings.rate * (k - 1) / k * np.bincount(leaf, g, leaves.shape[1]) / np.where(curved, curvature, 1), 0)
            scores[:, c] += leaves[c, own_place]
    return base, all_splits, all_leaves


def fit_boosted(
    rows: DataFrame,
    classes: Sequence[str],
    settings: Boosting = Boosting(),
    folds: int = 0,
    subsample: Sequence[float] | None = None,
    sample_rows: int = SAMPLE_ROWS,
    label_col: str = "label",
    features_col: str = "features",
) -> list[BoostedTrees]:
    """Fit boosted trees of ``features_col`` (array<double>) on several training sets side by side.

    With ``folds``, the column ``fold`` numbers the rows' folds; the result is one model for each fold,
    fitted on the other folds, and then one for all rows. ``subsample`` instead asks for
    one model of all rows per share of rows that each tree draws. From tables of more than
    ``sample_rows`` rows about as many are drawn by a hash. A class without a row gets probability 0.
    """
    spark, classes = rows.sparkSession, list(classes)
    shares = list(subsample or [1.0] * (folds + 1))
    fold = F.col("fold").cast("int") if folds else F.lit(-1)
    rows = rows.select(F.col(features_col).alias("features"), F.col(label_col).alias("label"), fold.alias("fold"))
    rows = overwrite_table(rows.hint("rebalance"), run_dir(spark, "boosting-rows"))
    drawn = F.pmod(F.xxhash64("features", "label"), F.lit(1 << 30)) < (1 << 30) * min(1.0, sample_rows / max(rows.count(), 1))
    sample = rows.filter(drawn)
    feature, cut = cut_points(sample)

    def fit(table: pa.Table) -> pa.Table:
        m = table["training_set"][0].as_py()
        x = table["features"].combine_chunks()
        x = x.flatten().to_numpy(zero_copy_only=False).reshape(len(x), -1)
        label = np.array([classes.index(v) for v in table["label"].to_pylist()])
        # Sums depend on the order of rows, which differs between runs.
        order = np.lexsort([label, *x.T])
        base, splits, leaves = grow_trees(as_bits(x, feature, cut, order), label[order], len(classes), settings, shares[m], feature=feature)
        return pa.table({"training_set": [m], "base": [base], "splits": [splits.ravel()], "leaves": [leaves.ravel()]})

    # Fold m belongs to every training set but the m-th.
    sets = F.explode(F.array_remove(F.array(*[F.lit(m) for m in range(len(shares))]), F.col("fold"))).alias("training_set")
    schema = "training_set long, base array<double>, splits array<long>, leaves array<double>"
    # A range for each training set, so that no task grows the trees of two.
    dealt = sample.select("features", "label", sets).repartitionByRange(len(shares), "training_set")
    fitted = {r.training_set: r for r in dealt.groupBy("training_set").applyInArrow(fit, schema).collect()}
    shape = (settings.stages, len(classes))
    none = grow_trees(np.ones((0, len(cut) + 1), bool), np.zeros(0, np.int64), len(classes), settings)
    models = []
    for m in range(len(shares)):
        base, splits, leaves = (fitted[m].base, fitted[m].splits, fitted[m].leaves) if m in fitted else none
        models.append(BoostedTrees(classes, feature, cut, np.array(base), np.array(splits).reshape(*shape, -1), np.array(leaves).reshape(*shape, -1)))
    return models


@dataclass
class TabularFeatures:
    """The fitted tabular preparation: frequent components and the two category vocabularies."""

    frequent: DataFrame
    component_vocab: CountVectorizerModel
    os_vocab: CountVectorizerModel

    def transform(self, rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """(id, features, *keep) from model-input rows."""
        feats = FT.report_features(rows, keep=[k for k in keep if k != "id"])
        feats = FT.apply_frequent_components(feats, self.frequent)
        feats = feats.withColumn("_comp_tokens", tokens("component_init")).withColumn("_os_tokens", tokens("op_sys_init"))
        feats = self.component_vocab.transform(feats)
        feats = self.os_vocab.transform(feats)
        assembler = VectorAssembler(
            inputCols=[*FT.NUMERIC_FEATURES, "_comp_counts", "_os_counts"], outputCol="features", handleInvalid="keep"
        )
        return assembler.transform(feats).select("id", vector_to_array("features").alias("features"), *[k for k in keep if k != "id"])

    def save(self, path: str) -> None:
        self.frequent.write.mode("overwrite").parquet(os.path.join(path, "frequent_components"))
        self.component_vocab.write().overwrite().save(os.path.join(path, "component_vocab"))
        self.os_vocab.write().overwrite().save(os.path.join(path, "os_vocab"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TabularFeatures":
        return cls(
            spark.read.parquet(os.path.join(path, "frequent_components")),
            CountVectorizerModel.load(os.path.join(path, "component_vocab")),
            CountVectorizerModel.load(os.path.join(path, "os_vocab")),
        )


def fit_tabular_features(train: DataFrame, min_count: int = 100) -> TabularFeatures:
    """Learn the frequent components and the component and OS token vocabularies from training rows."""
    frequent = overwrite_table(FT.frequent_components(train, min_count), run_dir(train.sparkSession, "frequent-components"))
    rows = FT.apply_frequent_components(train.select("id", "component_init", "op_sys_init"), frequent)
    rows = rows.withColumn("_comp_tokens", tokens("component_init")).withColumn("_os_tokens", tokens("op_sys_init"))
    return TabularFeatures(frequent, _token_counter(rows, "_comp_tokens", "_comp_counts"), _token_counter(rows, "_os_tokens", "_os_counts"))


def _token_counter(rows: DataFrame, tokens_col: str, out: str) -> CountVectorizerModel:
    """Counts of every token seen in ``rows``; the model holds them all, so they are collected."""
    seen = sorted(r[0] for r in rows.select(F.explode(tokens_col)).distinct().collect())
    # A vocabulary may not be empty, and no token is.
    return CountVectorizerModel.from_vocabulary(seen or [""], inputCol=tokens_col, outputCol=out)
