"""Choosing among many values, tuning, and the laws that trained jobs keep, on small tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from bugscope.models.choice import ChoiceModel, fit_choice, report_tokens
from bugscope.models.stacking import DESCRIPTION, TextSpec, fit_text_folds
from bugscope.operators import features as FT
from bugscope.operators import text as TX
from bugscope.operators.metrics import least_confidence
from bugscope.plans import models
from bugscope.plans.workspace import Workspace
from bugscope.sources.tables import overwrite_table
from bugscope.streaming import jobs


@pytest.fixture(scope="module")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def test_evidence_is_trusted_only_where_it_helps(spark, tmp_path):
    # Made-up reports: the component tells the developer, the colour tells nothing.
    rows = spark.createDataFrame([(i, f"part {i % 20}", f"colour{i * 7 % 11} bug") for i in range(600)], "id long, component string, title string")
    seen = report_tokens(rows, ["component"], ["title"])
    assert {r.token for r in seen.filter("id = 0").collect()} == {"component=part 0", "title:colour0", "title:bug"}
    known = rows.select("id", F.concat(F.lit("dev"), F.col("id") % 20).alias("label"))
    fit_choice(known, seen, among=1).save(str(tmp_path / "known"))
    model = ChoiceModel.load(spark, str(tmp_path / "known"))
    best = model.rank(seen, 3)
    assert best.filter("rank = 1").join(known, "id").filter("value <> label").count() == 0
    per_report = best.groupBy("id").agg(F.count("*").alias("n"), F.count_distinct("value").alias("v"), F.sum("score").alias("s")).collect()
    assert all((r.n, r.v) == (3, 3) and r.s <= 1 + 1e-9 for r in per_report)
    chance = rows.select("id", F.when(F.xxhash64("id") % 3 == 0, F.concat(F.lit("dev"), F.xxhash64("id") % 50)).otherwise("dev0").alias("label"))
    usual = fit_choice(chance, seen, among=1)
    assert usual.rank(seen, 1).filter("value <> 'dev0'").count() == 0


def test_least_confidence(spark):
    rows = lambda pairs: spark.createDataFrame([(c, r, u) for c, r, u, n in pairs for _ in range(n)], "confidence double, right int, usual_right int")
    assert least_confidence(rows([(0.9, 1, 0, 40), (0.5, 0, 1, 30), (0.5, 1, 0, 10), (0.99, 1, 1, 50)])) == 0.9
    assert least_confidence(rows([(0.9, 1, 0, 5), (0.9, 0, 1, 4)])) == float("inf")
    assert least_confidence(rows([(0.9, 1, 0, 0)])) == float("inf")


@pytest.fixture(scope="module")
def texts(spark):
    words = ["crash", "menu", "colour", "slow", "font", "print", "start", "blue"]
    rows = [(i, " ".join(words[(i * k + k * k) % 8] for k in range(1, 3 + i % 5)) if i % 9 else "", "abc"[(i * i) % 3], i % 5, i % 4 == 0) for i in range(120)]
    return spark.createDataFrame(rows, "id long, desc_init string, label string, fold int, test boolean")


def separate_fit(train, test, grams, size, alpha):
    vocab = TX.text_vocabulary(grams.join(train, "id", "left_semi"), train.count(), size)
    nb = TX.naive_bayes_fit(train.select("id", "label"), TX.tfidf(grams.join(train, "id", "left_semi"), vocab), vocab, alpha, ["a", "b", "c"])
    return TX.naive_bayes_probabilities(nb, test.select("id"), TX.tfidf(grams.join(test, "id", "left_semi"), vocab))[0]


def test_grid_equals_separate_fits(spark, texts):
    grams = TX.text_ngrams(texts, "desc_init", 2)
    got = {(r.max_features, r.alpha): r.accuracy for r in TX.text_grid(grams, texts.select("id", "label", "test"), ["a", "b", "c"], (40, 9), (1.0, 0.0)).collect()}
    assert len(got) == 4
    for (size, alpha), accuracy in got.items():
        test = texts.filter("test")
        scored = separate_fit(texts.filter("not test"), test, grams, size, alpha).join(test, "id")
        assert accuracy == pytest.approx(scored.filter("prediction = label").count() / test.count())


def test_folds_equal_separate_fits(spark, texts):
    spec = TextSpec("desc_init", 2, 12, 0.5)
    grams = TX.text_ngrams(texts, "desc_init", 2)
    whole, by_fold = fit_text_folds(spec, grams, texts.select("id", "label", "fold"), ["a", "b", "c"])
    got = {r.id: r.probabilities for r in by_fold.collect()}
    assert len(got) == 120
    for r in separate_fit(texts.filter("fold <> 3"), texts.filter("fold = 3"), grams, 12, 0.5).collect():
        assert got[r.id] == pytest.approx(r.probabilities)
    new = {r.id: r.p for r in whole.probabilities(grams, texts.select("id"), "p").collect()}
    for r in separate_fit(texts, texts, grams, 12, 0.5).collect():
        assert new[r.id] == pytest.approx(r.probabilities)
    assert DESCRIPTION.max_features == 30_000


def test_ngrams_that_carry_their_fold_are_not_joined(spark, texts, capsys):
    spec = TextSpec("desc_init", 2, 12, 0.5)
    rows, grams = texts.select("id", "label", "fold"), TX.text_ngrams(texts, "desc_init", 2)
    carrying = TX.text_ngrams(texts.withColumn("fold", F.expr("if(id % 7 = 0, null, fold)")), "desc_init", 2, keep=["label", "fold"])
    TX.with_report_columns(carrying, rows, ["label", "fold"]).explain()
    assert "Join" not in capsys.readouterr().out
    kept = rows.filter("id % 7 <> 0")
    one, other = (fit_text_folds(spec, g, kept, ["a", "b", "c"])[1].orderBy("id").collect() for g in (grams, carrying))
    assert [r.id for r in one] == [r.id for r in other]
    assert all(a.probabilities == pytest.approx(b.probabilities) for a, b in zip(one, other, strict=True))


def test_reports_terms_are_brought_together_by_number(spark, tmp_path):
    grams = overwrite_table(spark.createDataFrame([(1, "a", 2), (1, "b", 1), (1, "c", 5), (2, "b", 3), (3, "c", 1)], "id long, term string, n int"), str(tmp_path / "grams"))
    vocabulary = spark.createDataFrame([("b", 2.0), ("a", 1.5)], "term string, idf double")
    weights = TX.tfidf(grams, vocabulary)
    assert {(r.id, r.term): round(r.weight, 9) for r in weights.collect()} == {(1, "a"): round(3 / 13**0.5, 9), (1, "b"): round(2 / 13**0.5, 9), (2, "b"): 1.0}
    assert "partial_collect_list(code" in weights._jdf.queryExecution().executedPlan().toString()
    assert all(f.endswith(".zstd.parquet") for f in map(str, (tmp_path / "grams").glob("part-*")))


def test_longer_terms_are_counted_only_where_their_words_are_frequent(spark):
    # Made-up texts: one sentence again and again, and words of their own around it.
    texts = [(i, f"alpha beta gamma own{i} rare{i} word{i} alpha beta") for i in range(40)]
    grams = TX.text_ngrams(spark.createDataFrame(texts, "id long, text string"), "text", 3, []).cache()
    sums = [F.sum("n").alias("tf"), F.count(F.lit(1)).alias("df")]
    counted = TX.count_frequent_terms(grams, sums, [F.col("tf")], 5)
    assert {r.term: (r.tf, r.df) for r in counted.collect()} == {
        "alpha": (80, 40), "beta": (80, 40), "gamma": (40, 40), "alpha beta": (80, 40), "beta gamma": (40, 40), "alpha beta gamma": (40, 40)
    }
    for size in (3, 5, 6, 50, 1000):
        plain, found = (TX.text_vocabulary(grams, 40, size, n_max).orderBy("term").collect() for n_max in (2, 3))
        assert len(plain) == min(size, grams.select("term").distinct().count()) and plain == found


def test_frequent_terms_are_found_without_sorting_all(spark):
    counted = spark.createDataFrame([(f"t{i}", i // 2, 20 - i if i > 15 else 0) for i in range(20)], "term string, a long, b long")
    found = TX.frequent_terms(counted, [F.col("a"), F.col("b")], 3)
    # The third and fourth largest of a tie at 8; the three largest of b are 4, 3 and 2.
    assert sorted(r.term for r in found.collect()) == ["t16", "t17", "t18", "t19"]
    assert TX.frequent_terms(counted, [F.col("b")], 30).count() == 4


def test_ngrams_are_not_shuffled(spark, texts, capsys):
    TX.text_ngrams(texts, "desc_init", 3).explain()
    plan = capsys.readouterr().out
    # The one exchange moves whole texts: it is below the step that splits them.
    assert plan.count("Exchange") == 1 and plan.index("Generate") < plan.index("Exchange")


def test_trained_models_keep_their_laws(spark, small_dir):
    rows = {t: models.labeled_rows(spark, small_dir, t) for t in models.TARGETS}
    figures = {(r.target, r["class"], r.metric): (r.value, r.n) for r in models.publish_model_results(spark, small_dir).collect()}
    for target in models.TARGETS:
        train, test = FT.split_rows(rows[target])
        held = models.heldout_predictions(spark, small_dir, target).collect()
        assert sorted(r.id for r in held) == sorted(r.id for r in test.select("id").collect())
        assert {r.prediction for r in held} <= {r.label for r in train.select("label").collect()}
        assert all(0 <= r.probability <= 1 for r in held)
        accuracy, n = figures[target, "all", "accuracy"]
        assert n == len(held) and figures[target, "weighted avg", "recall"][0] == pytest.approx(accuracy)
        assert sum(v[1] for k, v in figures.items() if k[0] == target and k[2] == "recall" and k[1] != "weighted avg") == n
    top = [figures["duplicate", "all", f"top_{k}"][0] or 0 for k in (3, 10, 50)]
    assert top == sorted(top)
    unlabeled = models.predict_unlabeled_reports(spark, small_dir)
    assert unlabeled.count() == unlabeled.select("id").distinct().count() > 0


def test_new_reports_are_scored_once_by_the_stream(spark, small_dir):
    first = jobs.stream_triage(spark, small_dir).count()
    assert first == Workspace(spark, small_dir).table("new_reports").count()
    assert jobs.stream_triage(spark, small_dir).count() == first
