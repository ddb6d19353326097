"""Severity and priority jobs: training, held-out quality, stored models, scoring and tuning grids.

Rows are final-table reports with a real label (severity other than
'normal' and 'enhancement'; priority other than '' and '--'). About 25% are
held out by an id hash. The stacked model is trained on the rest, saved under
the warehouse folder, and scores the held-out rows; the classification
report of those predictions is stored beside the model.
"""

from __future__ import annotations

import threading
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bugscope.models import stacking as ST
from bugscope.models.boosting import FEATURE_BOOSTING, Boosting, fit_boosted, fit_tabular_features, label_of
from bugscope.models.pairs import DuplicateModel
from bugscope.operators import features as FT
from bugscope.operators import metrics as MT
from bugscope.operators import text as TX
from bugscope.plans import duplicates as DJ
from bugscope.plans.workspace import Workspace
from bugscope.schemas import PRIORITY_SCALE, SEVERITY_SCALE
from bugscope.session import cut_lineage
from bugscope.sources.tables import is_complete, overwrite_table, set_complete, table_exists

TARGETS = ("severity", "priority")
SEED = 42

_LOCK = threading.Lock()
_DONE: set[str] = set()


def labeled_rows(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """(id, label, model inputs) of the reports with a real ``target`` label."""
    inputs = FT.model_input(Workspace(spark, data_dir).final())
    if target == "severity":
        rows = FT.severity_labeled(inputs).withColumnRenamed("severity_final", "label")
    elif target == "priority":
        rows = FT.priority_labeled(inputs).withColumnRenamed("priority_final", "label")
    else:
        raise ValueError(f"unknown target {target!r}")
    return rows


def _once(spark: SparkSession, path: str, build) -> DataFrame:
    """The table at ``path``, built and stored by ``build()`` once per process."""
    with _LOCK:
        ready = path in _DONE and table_exists(spark, path)
    if ready:
        return spark.read.parquet(path)
    stored = overwrite_table(build(), path)
    with _LOCK:
        _DONE.add(path)
    return stored


class _Training:
    """The stored inputs of one target's training: rows, split, folds and n-grams, the last two made when first asked for."""

    def __init__(self, spark: SparkSession, data_dir: str, target: str):
        ws = Workspace(spark, data_dir)
        self.spark, self.ws, self.target = spark, ws, target
        rows = _once(spark, ws.path(f"{target}_rows"), lambda: labeled_rows(spark, data_dir, target))
        train, held = FT.split_rows(rows)
        self.rows, self.train, self.test = rows, train, held
        self.classes = sorted(r["label"] for r in train.select("label").distinct().collect())

    def _grams(self, name: str, spec: ST.TextSpec) -> DataFrame:
        """N-grams with their report's label, side of the split and fold (NULL for held-out reports)."""
        marked = lambda: self.rows.withColumn("test", FT.in_test("id")).join(self.folds(), "id", "left")
        return _once(self.spark, self.ws.path(f"{self.target}_{name}_grams"), lambda: ST.text_grams(marked(), spec, ["label", "test", "fold"]))

    @cached_property
    def desc_grams(self) -> DataFrame:
        return self._grams("desc", ST.DESCRIPTION)

    @cached_property
    def title_grams(self) -> DataFrame:
        return self._grams("title", ST.TITLE)

    def folds(self) -> DataFrame:
        return _once(self.spark, self.ws.path(f"{self.target}_folds"), lambda: FT.kfold_assign(self.train))

    def first_level(self) -> tuple[ST.FirstLevel, DataFrame]:
        """The stored first-level models and out-of-fold probabilities, fitted when there are none of these inputs."""
        path = self.ws.path("models", f"{self.target}_first_level")
        if not is_complete(self.spark, path, self.ws.fingerprint()):
            set_complete(self.spark, path, False)
            first, probs = ST.fit_first_level(self.train, self.folds(), self.classes, self.desc_grams, self.title_grams)
            first.save(self.spark, f"{path}/models")
            overwrite_table(probs, f"{path}/out_of_fold")
            set_complete(self.spark, path, True, self.ws.fingerprint())
        return ST.FirstLevel.load(self.spark, f"{path}/models"), self.spark.read.parquet(f"{path}/out_of_fold")


def stacked_model(spark: SparkSession, data_dir: str, target: str, retrain: bool = False) -> ST.StackedModel:
    """The stored stacked model of ``target``, trained when there is none (or when asked)."""
    ws = Workspace(spark, data_dir)
    path = ws.path("models", target)
    if is_complete(spark, path, ws.fingerprint()) and not retrain:
        return ST.StackedModel.load(spark, path)
    set_complete(spark, path, False)
    tr = _Training(spark, data_dir, target)
    first, oof = tr.first_level()
    ST.fit_stacked(first, oof, tr.classes).save(spark, path)
    set_complete(spark, path, True, ws.fingerprint())
    return ST.StackedModel.load(spark, path)


def _train(spark: SparkSession, data_dir: str, target: str, retrain: bool = True) -> DataFrame:
    model = stacked_model(spark, data_dir, target, retrain)
    tr = _Training(spark, data_dir, target)
    scored = model.predict(tr.test)
    out = tr.test.select("id", "label").join(scored, "id").select("id", "label", "prediction", "probability")
    ws = Workspace(spark, data_dir)
    stored = overwrite_table(out, ws.path("models", f"{target}_heldout"))
    overwrite_table(MT.classification_report(stored), ws.path("models", f"{target}_report"))
    return stored


def train_severity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the severity model; held-out (id, label, prediction, probability)."""
    return _train(spark, data_dir, "severity")


def train_priority_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the priority model; held-out (id, label, prediction, probability)."""
    return _train(spark, data_dir, "priority")


def heldout_predictions(spark: SparkSession, data_dir: str, target: str = "severity") -> DataFrame:
    """The stored model's held-out predictions; trains only when there is no whole model."""
    ws = Workspace(spark, data_dir)
    path = ws.path("models", f"{target}_heldout")
    if is_complete(spark, ws.path("models", target), ws.fingerprint()) and table_exists(spark, path):
        return spark.read.parquet(path)
    return _train(spark, data_dir, target, retrain=False)


def classification_report(spark: SparkSession, data_dir: str, target: str = "severity") -> DataFrame:
    return MT.classification_report(heldout_predictions(spark, data_dir, target))


def accuracy(spark: SparkSession, data_dir: str, target: str = "severity") -> DataFrame:
    return MT.accuracy(heldout_predictions(spark, data_dir, target))


def off_by_one_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return MT.off_by_one_accuracy(heldout_predictions(spark, data_dir, "severity"))


def priority_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of the priority model per class on its held-out reports."""
    return classification_report(spark, data_dir, "priority")


def priority_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of held-out reports whose priority is predicted exactly."""
    return accuracy(spark, data_dir, "priority")


def priority_off_by_one_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of held-out reports whose predicted priority is at most one step off."""
    return MT.off_by_one_accuracy(heldout_predictions(spark, data_dir, "priority"), PRIORITY_SCALE)


def feature_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tabular boosted model of severity fitted on the training share; scores every labelled row."""
    tr = _Training(spark, data_dir, "severity")
    tab = fit_tabular_features(tr.train)
    (model,) = fit_boosted(tab.transform(tr.train, keep=["label"]), tr.classes, FEATURE_BOOSTING)
    scored = model.probabilities(tab.transform(tr.rows), "probabilities")
    return scored.select("id", "probabilities", label_of(tr.classes, F.col("probabilities")).alias("prediction"))


def out_of_fold_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold stacking inputs of the severity training rows (stored for the combiner search)."""
    return _Training(spark, data_dir, "severity").first_level()[1].select("id", "fold", "label", "probs")


def predict_unlabeled_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict severity and priority of final-table reports still carrying a default or empty label."""
    ws = Workspace(spark, data_dir)
    inputs = FT.model_input(ws.final())
    sev_missing = F.col("severity_final") == F.lit("normal")
    pri_missing = F.col("priority_final").isin("", "--")
    rows = inputs.filter(sev_missing | pri_missing)
    flags = rows.select("id", sev_missing.alias("_sev"), pri_missing.alias("_pri"))
    sev = stacked_model(spark, data_dir, "severity").predict(rows.filter(sev_missing))
    pri = stacked_model(spark, data_dir, "priority").predict(rows.filter(pri_missing))
    out = (
        flags.join(sev.select("id", F.col("prediction").alias("severity")), "id", "left")
        .join(pri.select("id", F.col("prediction").alias("priority")), "id", "left")
        .select("id", "severity", "priority")
    )
    return overwrite_table(out, ws.path("unlabeled_predictions"))


def model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the three models, load them back, and compare their predictions on held-out rows.

    One row per model: name, rows scored, rows whose reloaded prediction equals the one before saving.
    """
    out = []
    for target in TARGETS:
        model = stacked_model(spark, data_dir, target)
        tr = _Training(spark, data_dir, target)
        path = Workspace(spark, data_dir).path("models", f"{target}_copy")
        model.save(spark, path)
        again = ST.StackedModel.load(spark, path)
        a = model.predict(tr.test).select("id", F.col("prediction").alias("a"))
        b = again.predict(tr.test).select("id", F.col("prediction").alias("b"))
        out.append(a.join(b, "id").agg(F.lit(target).alias("model"), F.count(F.lit(1)).alias("rows"), F.count_if(F.col("a") == F.col("b")).alias("same")))
    dup = DJ.duplicate_model(spark, data_dir)
    path = Workspace(spark, data_dir).path("models", "duplicate_copy")
    dup.save(path)
    dup_again = DuplicateModel.load(spark, path)
    pairs = Workspace(spark, data_dir).stored("duplicate_labeled_pairs").select("id", "duplicate_of_id")
    final = Workspace(spark, data_dir).final()
    s1 = dup.score(pairs, final).withColumnRenamed("score", "a")
    s2 = dup_again.score(pairs, final).withColumnRenamed("score", "b")
    out.append(
        s1.join(s2, ["id", "duplicate_of_id"]).agg(
            F.lit("duplicate").alias("model"),
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.abs(F.col("a") - F.col("b")) < 1e-12).alias("same"),
        )
    )
    result = out[0]
    for o in out[1:]:
        result = result.unionByName(o)
    return result.select("model", F.col("rows").cast("long"), F.col("same").cast("long"))


# Naive Bayes tuning grid: vocabulary sizes and smoothing values (0 is floored to 1e-10).
GRID_MAX_FEATURES = (30000, 20000, 10000)
GRID_ALPHAS = (1.0, 0.5, 0.1, 1e-9, 0.0)


def grid_text(spark: SparkSession, data_dir: str, field: str = "desc_init", target: str = "severity") -> DataFrame:
    """Held-out accuracy of the text naive Bayes for every vocabulary size and smoothing value."""
    tr = _Training(spark, data_dir, target)
    grams = tr.desc_grams if field == "desc_init" else tr.title_grams
    rows = tr.rows.select("id", "label", FT.in_test("id").alias("test"))
    scored = TX.text_grid(grams, rows, tr.classes, GRID_MAX_FEATURES, GRID_ALPHAS)
    return scored.select(F.lit(field).alias("field"), "max_features", F.greatest("alpha", F.lit(TX.MIN_ALPHA)).alias("alpha"), "accuracy")


def tune_text_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of both text models of both targets at every grid point; the best of each is marked and stored."""
    parts = []
    for target in TARGETS:
        tr = _Training(spark, data_dir, target)
        rows = tr.rows.select("id", "label", FT.in_test("id").alias("test"))
        for field, grams in (("short_desc_init", tr.title_grams), ("desc_init", tr.desc_grams)):
            scored = TX.text_grid(grams, rows, tr.classes, GRID_MAX_FEATURES, GRID_ALPHAS)
            parts.append(scored.select(F.lit(target).alias("target"), F.lit(field).alias("field"), "max_features", "alpha", "accuracy"))
    points = cut_lineage(reduce(DataFrame.unionByName, parts))
    best = Window.partitionBy("target", "field").orderBy(F.desc("accuracy"), "max_features", F.desc("alpha"))
    points = points.withColumn("chosen", F.row_number().over(best) == 1)
    ws = Workspace(spark, data_dir)
    overwrite_table(points.filter("chosen").drop("chosen"), ws.path("models", "text_settings"))
    return points


def publish_model_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality figures of all three models in one stored table: (target, class, metric, value, n)."""
    figure = lambda metric, value, n: F.struct(F.lit(metric).alias("metric"), F.col(value).cast("double").alias("value"), F.col(n).cast("long").alias("n"))
    parts = []
    for target, scale in (("severity", SEVERITY_SCALE), ("priority", PRIORITY_SCALE)):
        held = heldout_predictions(spark, data_dir, target)
        report = MT.classification_report(held)
        for rows, figures in (
            (MT.accuracy(held).withColumn("class", F.lit("all")), [figure("accuracy", "accuracy", "n")]),
            (MT.off_by_one_accuracy(held, scale).withColumn("class", F.lit("all")), [figure("off_by_one", "within_one", "n")]),
            (report, [figure(m, m, "support") for m in ("precision", "recall", "f1")]),
        ):
            parts.append(rows.select(F.lit(target).alias("target"), "class", F.inline(F.array(*figures))))
    recall = DJ.recall_at_k(spark, data_dir)
    parts.append(recall.select(F.lit("duplicate").alias("target"), F.lit("all").alias("class"), F.concat(F.lit("top_"), "k").alias("metric"), F.col("recall").alias("value"), "n"))
    return overwrite_table(reduce(DataFrame.unionByName, parts), Workspace(spark, data_dir).path("model_results"))


# Feature boosting tuning grid at learning rate 1.0 and depth 3.
GRID_TREES = (200, 100, 50)
GRID_SUBSAMPLE = (1.0, 0.9)


def grid_features(spark: SparkSession, data_dir: str, target: str = "severity") -> DataFrame:
    """Held-out accuracy of the tabular boosted model for every tree count and subsample rate."""
    tr = _Training(spark, data_dir, target)
    tab = fit_tabular_features(tr.train)
    x = cut_lineage(tab.transform(tr.train, keep=["label"]))
    x_test = cut_lineage(tab.transform(tr.test, keep=["label"]))
    # A model with fewer trees is the beginning of one with more.
    models = fit_boosted(x, tr.classes, Boosting(max(GRID_TREES), 1.0, 3), subsample=GRID_SUBSAMPLE)
    parts = []
    for trees in GRID_TREES:
        for share, model in zip(GRID_SUBSAMPLE, models, strict=True):
            scored = model.probabilities(x_test, "probabilities", stages=trees)
            pred = scored.select("label", label_of(tr.classes, F.col("probabilities")).alias("prediction"))
            parts.append(MT.accuracy(pred).select(F.lit(trees).alias("trees"), F.lit(share).alias("subsample"), "accuracy"))
    return reduce(DataFrame.unionByName, parts)


def grid_stack(spark: SparkSession, data_dir: str, target: str = "severity") -> DataFrame:
    """Held-out accuracy of the combiner on the stored out-of-fold probabilities, split 80/20 by id."""
    _, oof = _Training(spark, data_dir, target).first_level()
    classes = sorted(r["label"] for r in oof.select("label").distinct().collect())
    # These rows already passed a split by SEED, so theirs needs hashes of its own.
    train, test = FT.split_rows(oof, test_share=0.2, seed=SEED + 1)
    scored = ST.fit_combiner(train, classes, Boosting(200, 0.01, 4)).probabilities(test, "probabilities", "probs")
    pred = scored.select("label", label_of(classes, F.col("probabilities")).alias("prediction"))
    return MT.accuracy(pred).select(
        F.lit(0.01).alias("learning_rate"),
        F.lit(200).alias("trees"),
        F.lit(4).alias("depth"),
        F.lit(1.0).alias("subsample"),
        "accuracy",
    )
