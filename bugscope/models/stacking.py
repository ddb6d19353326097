"""The stacked severity / priority classifier.

First level: a naive Bayes model of the description (1- to 3-grams, 30,000
terms, alpha 1e-9), one of the title (1- to 3-grams, 10,000 terms, alpha 1)
and boosted trees over the tabular features. Second level: boosted trees over
the 3K class probabilities of the first level (K classes, in binary order).

The combiner is trained on out-of-fold probabilities: the training rows are
cut into five contiguous folds by id, and every fold is scored by first-level
models fitted on the other four (text vocabularies refitted). All folds, and the models of all
training rows that later score new reports, are fitted together: what a fold leaves out
is subtracted from totals that are counted once.

Every piece is a table, so the whole model saves to one folder and loads back for scoring.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bugscope.models.boosting import (
    COMBINER_BOOSTING,
    FEATURE_BOOSTING,
    BoostedTrees,
    Boosting,
    TabularFeatures,
    fit_boosted,
    fit_tabular_features,
    held_out_probabilities,
    label_of,
)
from bugscope.operators import text as TX
from bugscope.operators.metrics import least_confidence
from bugscope.session import cut_lineage, run_dir
from bugscope.sources.tables import overwrite_table

FOLDS = 5


@dataclass(frozen=True)
class TextSpec:
    field: str
    n_max: int
    max_features: int
    alpha: float


# Description and title naive Bayes settings.
DESCRIPTION = TextSpec("desc_init", 3, 30000, 1e-9)
TITLE = TextSpec("short_desc_init", 3, 10000, 1.0)


@dataclass
class TextModel:
    spec: TextSpec
    vocabulary: DataFrame
    weights: DataFrame

    def probabilities(self, grams: DataFrame, ids: DataFrame, out: str) -> DataFrame:
        """(id, out) for every listed id; ``grams`` are its (id, term, n) rows."""
        w = TX.tfidf(grams.join(ids.select("id"), "id", "left_semi"), self.vocabulary)
        probs, _ = TX.naive_bayes_probabilities(self.weights, ids, w)
        return probs.select("id", F.col("probabilities").alias(out))

    def save(self, path: str) -> None:
        self.vocabulary.write.mode("overwrite").parquet(os.path.join(path, "vocabulary"))
        self.weights.write.mode("overwrite").parquet(os.path.join(path, "weights"))

    @classmethod
    def load(cls, spark: SparkSession, spec: TextSpec, path: str) -> "TextModel":
        return cls(spec, spark.read.parquet(os.path.join(path, "vocabulary")), spark.read.parquet(os.path.join(path, "weights")))


def fit_text_folds(spec: TextSpec, grams: DataFrame, rows: DataFrame, classes: Sequence[str], folds: int = FOLDS) -> tuple[TextModel, DataFrame]:
    """The text model of all ``rows`` (id, label, fold), and (id, probabilities) of each row by the model without its fold.

    Model ``m`` leaves out fold ``m``; model ``folds`` leaves out none. Terms are counted once and each
    model's counts follow by leaving out a fold's share; the models' vocabularies are ranked side by side.
    """
    models = range(folds + 1)
    size = {m: {c: 0 for c in classes} for m in models}
    for r in rows.groupBy("fold", "label").agg(F.count(F.lit(1)).alias("n")).collect():
        for m in models:
            size[m][r.label] += r.n * (r.fold != m)
    docs = {m: sum(size[m].values()) for m in models}
    spark = rows.sparkSession
    own = TX.with_report_columns(grams, rows, ["label", "fold"])
    if own.columns != grams.columns:
        # Stored compressed, since a text has several times as many n-grams as words.
        own = overwrite_table(own, run_dir(spark, "fold-grams"))

    sums = [F.struct(F.sum(F.when(F.col("fold") != m, F.col("n"))).alias("tf"), F.count_if(F.col("fold") != m).alias("df")).alias(f"m{m}") for m in models]
    totals = [F.col(f"m{m}.tf") for m in models]
    counted = overwrite_table(TX.count_frequent_terms(own, sums, totals, spec.max_features), run_dir(spark, "fold-terms"))
    frequent = cut_lineage(TX.frequent_terms(counted, totals, spec.max_features))
    top = lambda m: frequent.select(F.lit(m).alias("model"), "term", f"m{m}.*").filter("df > 0").orderBy(F.desc("tf"), "term").limit(spec.max_features)
    in_model = F.element_at(F.array(*[F.lit(float(docs[m])) for m in models]), F.col("model") + 1)
    vocabulary = reduce(DataFrame.unionByName, [top(m) for m in models])
    vocabulary = cut_lineage(vocabulary.select("model", "term", "tf", "df", (F.log((1 + in_model) / (1 + F.col("df"))) + 1).alias("idf")))

    # At most max_features terms a model.
    terms = vocabulary.select("model", "term", "idf").toPandas()
    codes, names = pd.factorize(terms.term, sort=True)
    idf = np.zeros((len(names), folds + 1))
    idf[codes, terms.model] = terms.idf
    coded = spark.createDataFrame(pa.table({"term": pa.array(names, pa.string()), "code": pa.array(range(len(names)), pa.int32())}))
    known = overwrite_table(TX.known_terms(own, coded, ["label", "fold"]), run_dir(spark, "fold-reports"))

    sums = TX.class_sums(known, idf, classes).toPandas()
    weight = np.zeros((folds + 1, len(names), len(classes)))
    weight[sums.model, sums.code] = sums[[f"s{i}" for i in range(len(classes))]]
    alpha = max(spec.alpha, TX.MIN_ALPHA)
    inside = (idf > 0).T[:, :, None]
    # A class whose rows hold no known term, or that has no rows, still divides by the smoothing alone.
    whole = weight.sum(axis=1, keepdims=True) + alpha * np.maximum(inside.sum(axis=1, keepdims=True), 1)
    theta = np.where(inside, np.log((weight + alpha) / whole), 0)
    prior = {m: [log(size[m][c] / docs[m]) if size[m][c] else None for c in classes] for m in models}

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, code, weight = TX.unit_weights(batch, idf)
            fold = batch["fold"].to_numpy()[row]
            part = weight[np.arange(len(row)), fold][:, None] * theta[fold, code]
            scores = np.stack([np.bincount(row, p, len(batch)) for p in part.T], axis=1)
            yield pa.RecordBatch.from_pydict({"id": batch["id"], "found": pa.array(list(scores), pa.list_(pa.float64()))})

    found = known.select("id", "fold", "codes", "counts").mapInArrow(score, "id long, found array<double>")
    start = F.element_at(F.array(*[F.array(*[F.lit(-1e30 if p is None else p) for p in prior[m]]) for m in models]), F.col("fold") + 1)
    scores = F.when(F.col("found").isNull(), start).otherwise(F.zip_with(start, "found", lambda x, y: x + y))
    scored = rows.select("id", "fold").join(found, "id", "left").select("id", scores.alias("scores"))
    held_out = scored.select("id", TX.softmax(F.col("scores")).alias("probabilities"))

    last = np.flatnonzero(idf[:, folds])
    table = pd.concat([pd.DataFrame({"label": c, "term": names[last], "log_prior": np.nan if prior[folds][i] is None else prior[folds][i], "log_theta": theta[folds, last, i]}) for i, c in enumerate(classes)])
    schema = pa.schema([("label", pa.string()), ("term", pa.string()), ("log_prior", pa.float64()), ("log_theta", pa.float64())])
    weights = spark.createDataFrame(pa.Table.from_pandas(table, schema, preserve_index=False))
    return TextModel(spec, vocabulary.filter(F.col("model") == folds).drop("model"), weights), held_out


def text_grams(rows: DataFrame, spec: TextSpec, keep: Sequence[str] = ()) -> DataFrame:
    """(id, *keep, term, n) of the field; NULL text reads as ''."""
    docs = rows.select("id", *keep, F.coalesce(F.col(spec.field), F.lit("")).alias(spec.field))
    return TX.text_ngrams(docs, spec.field, spec.n_max, keep=keep)


@dataclass
class FirstLevel:
    description: TextModel
    title: TextModel
    tabular: TabularFeatures
    boosted: BoostedTrees

    def probabilities(self, rows: DataFrame, desc_grams: DataFrame | None = None, title_grams: DataFrame | None = None) -> DataFrame:
        """(id, probs): description, title and tabular class probabilities concatenated (3K values)."""
        ids = rows.select("id")
        dg = desc_grams if desc_grams is not None else text_grams(rows, DESCRIPTION)
        tg = title_grams if title_grams is not None else text_grams(rows, TITLE)
        pd_ = self.description.probabilities(dg, ids, "_pd")
        pt = self.title.probabilities(tg, ids, "_pt")
        pf = self.boosted.probabilities(self.tabular.transform(rows), "_pf").select("id", "_pf")
        j = pd_.join(pt, "id").join(pf, "id")
        return j.select("id", F.concat("_pd", "_pt", "_pf").alias("probs"))

    def save(self, spark: SparkSession, path: str) -> None:
        self.description.save(os.path.join(path, "description"))
        self.title.save(os.path.join(path, "title"))
        self.tabular.save(os.path.join(path, "tabular"))
        self.boosted.save(spark, os.path.join(path, "boosted"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FirstLevel":
        return cls(
            TextModel.load(spark, DESCRIPTION, os.path.join(path, "description")),
            TextModel.load(spark, TITLE, os.path.join(path, "title")),
            TabularFeatures.load(spark, os.path.join(path, "tabular")),
            BoostedTrees.load(spark, os.path.join(path, "boosted")),
        )


def fit_first_level(
    train: DataFrame,
    folds: DataFrame,
    classes: Sequence[str],
    desc_grams: DataFrame,
    title_grams: DataFrame,
    settings: Boosting = FEATURE_BOOSTING,
) -> tuple[FirstLevel, DataFrame]:
    """The three models of all training rows, and (id, fold, label, probs) of every row by models fitted without its fold.

    The lists of frequent components and category words use no labels and are learned from all training rows.
    """
    rows = cut_lineage(train.join(folds, "id"))
    labels = rows.select("id", "label", "fold")
    desc, desc_probs = fit_text_folds(DESCRIPTION, desc_grams, labels, classes)
    title, title_probs = fit_text_folds(TITLE, title_grams, labels, classes)
    tabular = fit_tabular_features(rows)
    x = cut_lineage(tabular.transform(rows, keep=["label", "fold"]))
    *by_fold, boosted = fit_boosted(x, classes, settings, folds=FOLDS)
    scored = held_out_probabilities(x, by_fold, "_pf").select("id", "fold", "label", "_pf")
    joined = scored.join(desc_probs.withColumnRenamed("probabilities", "_pd"), "id").join(title_probs.withColumnRenamed("probabilities", "_pt"), "id")
    probs = joined.select("id", "fold", "label", F.concat("_pd", "_pt", "_pf").alias("probs"))
    return FirstLevel(desc, title, tabular, boosted), probs


@dataclass
class StackedModel:
    """``usual`` is the most frequent class; others are predicted from a confidence of ``least`` only."""

    classes: list[str]
    first: FirstLevel
    combiner: BoostedTrees
    usual: str = ""
    least: float = 0.0

    def predict(self, rows: DataFrame) -> DataFrame:
        """(id, probabilities, prediction, probability) for model-input rows."""
        out = self.combiner.probabilities(self.first.probabilities(rows), "probabilities", "probs")
        sure = F.array_max("probabilities") >= self.least
        best = label_of(self.classes, F.col("probabilities"))
        usual = F.get("probabilities", self.classes.index(self.usual) if self.usual in self.classes else 0)
        return out.select(
            "id",
            "probabilities",
            F.when(sure, best).otherwise(F.lit(self.usual)).alias("prediction"),
            F.when(sure, F.array_max("probabilities")).otherwise(usual).alias("probability"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        self.first.save(spark, os.path.join(path, "first"))
        self.combiner.save(spark, os.path.join(path, "combiner"))
        spark.createDataFrame([(self.usual, self.least)], "usual string, least double").write.mode("overwrite").parquet(os.path.join(path, "confidence"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "StackedModel":
        combiner = BoostedTrees.load(spark, os.path.join(path, "combiner"))
        row = spark.read.parquet(os.path.join(path, "confidence")).first()
        return cls(combiner.classes, FirstLevel.load(spark, os.path.join(path, "first")), combiner, row.usual, row.least)


def fit_combiner(oof: DataFrame, classes: Sequence[str], settings: Boosting = COMBINER_BOOSTING) -> BoostedTrees:
    """Boosted trees over the stored out-of-fold probabilities."""
    return fit_boosted(oof, classes, settings, features_col="probs")[0]


def fit_stacked(first: FirstLevel, oof: DataFrame, classes: Sequence[str]) -> StackedModel:
    """Fit the combiner, and learn from rows left out of its fit how sure it must be to depart from the most frequent class."""
    *by_fold, combiner = fit_boosted(oof, classes, COMBINER_BOOSTING, folds=FOLDS, features_col="probs")
    counts = {r.label: r["count"] for r in oof.groupBy("label").count().collect()}
    usual = min(counts, key=lambda c: (-counts[c], c)) if counts else ""
    tried = held_out_probabilities(oof, by_fold, "p", features_col="probs")
    right = lambda prediction: (prediction == F.col("label")).cast("int")
    tried = tried.select(F.array_max("p").alias("confidence"), right(label_of(classes, F.col("p"))).alias("right"), right(F.lit(usual)).alias("usual_right"))
    return StackedModel(list(classes), first, combiner, usual, least_confidence(tried))
