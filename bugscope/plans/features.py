"""Feature and text jobs over the final table.

The text jobs follow the severity description model: its vocabulary and
naive Bayes weights are fitted on the training share of the severity-labelled
reports (25% held out by id hash) and applied to the held-out share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bugscope.models.stacking import DESCRIPTION, TextModel
from bugscope.operators import features as FT
from bugscope.operators import text as TX
from bugscope.plans.workspace import Workspace
from bugscope.session import cut_lineage, run_dir
from bugscope.sources.tables import overwrite_table


def _inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.model_input(Workspace(spark, data_dir).final())


def model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inputs(spark, data_dir)


def priority_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.priority_labeled(_inputs(spark, data_dir))


def severity_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.severity_labeled(_inputs(spark, data_dir))


def report_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.report_features(_inputs(spark, data_dir))


def collapse_rare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold rare components together; the list of frequent ones is stored with the models."""
    feats = FT.report_features(_inputs(spark, data_dir))
    frequent = overwrite_table(FT.frequent_components(feats), Workspace(spark, data_dir).path("models", "frequent_components"))
    return FT.apply_frequent_components(feats, frequent).select("id", "component_init")


def category_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = FT.report_features(_inputs(spark, data_dir))
    collapsed = FT.collapse_rare(feats, feats)
    return FT.category_token_counts(collapsed, FT.category_vocabulary(collapsed))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.train_test_split(_inputs(spark, data_dir))


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folds of the training share of the severity-labelled reports."""
    train, _ = FT.split_rows(FT.severity_labeled(_inputs(spark, data_dir)))
    return FT.kfold_assign(train)


def text_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    return TX.text_ngrams(Workspace(spark, data_dir).final(), "desc_init", 3)


def _severity_text(spark: SparkSession, data_dir: str, every_report: bool = False):
    """Training and held-out severity rows, description n-grams (``train`` marks those of training rows), and the vocabulary of the training share."""
    inputs = _inputs(spark, data_dir)
    labeled = FT.severity_labeled(inputs)
    train, test = FT.split_rows(labeled)
    # Texts are marked, not their n-grams, of which there are several times as many.
    texts = (inputs if every_report else labeled).select("id", DESCRIPTION.field)
    texts = texts.join(train.select("id", F.lit(True).alias("train")), "id", "left")
    # Tokenise once: the n-grams feed the vocabulary and the TF-IDF passes, so
    # they and the vocabulary are stored in the shared folder.
    grams = overwrite_table(TX.text_ngrams(texts, DESCRIPTION.field, DESCRIPTION.n_max, keep=["train"]), run_dir(spark, "severity-grams"))
    vocab = cut_lineage(TX.text_vocabulary(grams.filter("train"), train.count(), DESCRIPTION.max_features, DESCRIPTION.n_max))
    return train, test, grams, vocab


def text_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _severity_text(spark, data_dir)[3]


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Description weights of every final-table report under the severity model's vocabulary."""
    _, _, grams, vocab = _severity_text(spark, data_dir, every_report=True)
    return TX.tfidf(grams, vocab)


def _description_model(spark: SparkSession, data_dir: str) -> tuple[TextModel, DataFrame, DataFrame]:
    """The severity model of descriptions, fitted and saved, with the held-out rows and all n-grams."""
    train, test, grams, vocab = _severity_text(spark, data_dir)
    weights = TX.tfidf(grams.filter("train"), vocab)
    labels = train.select("id", train["severity_final"].alias("label"))
    path = Workspace(spark, data_dir).path("models", "severity_description")
    TextModel(DESCRIPTION, vocab, TX.naive_bayes_fit(labels, weights, vocab, DESCRIPTION.alpha)).save(path)
    return TextModel.load(spark, DESCRIPTION, path), test, grams


def naive_bayes_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return _description_model(spark, data_dir)[0].weights


def naive_bayes_score(spark: SparkSession, data_dir: str) -> DataFrame:
    model, test, grams = _description_model(spark, data_dir)
    weights = TX.tfidf(grams.filter("train is null"), model.vocabulary)
    return TX.naive_bayes_score(model.weights, test.select("id"), weights)
