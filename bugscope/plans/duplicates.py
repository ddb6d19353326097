"""Duplicate jobs: training pairs, the pair classifier, candidate scoring and ranking evaluation.

Positive pairs are known links filed while their original was open, in one
product (``firefox`` by default). Each positive gets seven random partners
from the product's pool as negatives. Positives are split 80/20 by an id
hash; the negatives follow their positive. The classifier and its
vocabulary are stored under the warehouse folder, and the scoring jobs read
them back (training first when none is stored).
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bugscope.functions.hashing import unit_hash
from bugscope.models.pairs import DuplicateModel, fit_duplicate_model
from bugscope.operators import duplicates as DP
from bugscope.operators.near_duplicates import near_duplicate_pairs
from bugscope.operators.similar import similar_texts
from bugscope.plans.workspace import Workspace
from bugscope.schemas import DUPLICATE_EVAL
from bugscope.session import cut_lineage
from bugscope.sources.tables import append_rows, is_complete, overwrite_table, set_complete, table_exists

PRODUCT = DP.DEFAULT_PRODUCT
TEST_SHARE = 0.2
SEED = 42

_LOCK = threading.Lock()
_TRAINED: set[str] = set()


def _final(spark: SparkSession, data_dir: str) -> DataFrame:
    return Workspace(spark, data_dir).final()


def _links(spark: SparkSession, data_dir: str) -> DataFrame:
    return Workspace(spark, data_dir).table("dupe_links")


def is_test(seed: int = SEED, share: float = TEST_SHARE):
    """True for the held-out share of duplicate ids."""
    return unit_hash(seed, "id") < F.lit(float(share))


def product_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    return DP.product_pool(_final(spark, data_dir), PRODUCT)


def _as_queries(reports: DataFrame) -> DataFrame:
    """(query_id, product, t): each report at its filing time."""
    return reports.select(F.col("id").alias("query_id"), F.col("product_init").alias("product"), F.col("opening").alias("t"))


def open_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports open at each final-table report's filing time, in its product."""
    final = _final(spark, data_dir)
    return DP.open_candidates(final, _as_queries(final))


def candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return DP.candidate_pairs(_final(spark, data_dir), PRODUCT)


def duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return DP.duplicate_pairs(_links(spark, data_dir), _final(spark, data_dir), PRODUCT)


def duplicate_pair_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return DP.duplicate_pair_funnel(_links(spark, data_dir), _final(spark, data_dir), PRODUCT)


def known_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return DP.known_pairs(_links(spark, data_dir))


def _negative_ids(spark: SparkSession, data_dir: str, positives: DataFrame) -> DataFrame:
    final, links = _final(spark, data_dir), _links(spark, data_dir)
    return DP.negative_pair_ids(positives, DP.product_pool(final, PRODUCT), DP.known_pairs(links), SEED)


def negative_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    final, links = _final(spark, data_dir), _links(spark, data_dir)
    positives = DP.duplicate_pair_ids(links, final, PRODUCT)
    return DP.with_sides(_negative_ids(spark, data_dir, positives).drop("draw"), final)


def labeled_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    final, links = _final(spark, data_dir), _links(spark, data_dir)
    positives = DP.duplicate_pairs(links, final, PRODUCT)
    negatives = DP.with_sides(_negative_ids(spark, data_dir, positives).drop("draw"), final)
    return DP.labeled_pairs(positives, negatives)


def labeled_pair_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, duplicate_of_id, duplicate, test): every positive and its negatives, with the split side.

    Stored once per process under the warehouse; later jobs read the table.
    """
    ws = Workspace(spark, data_dir)
    path = ws.path("duplicate_labeled_pairs")
    with _LOCK:
        ready = path in _TRAINED and table_exists(spark, path)
    if ready:
        return spark.read.parquet(path)
    final, links = _final(spark, data_dir), _links(spark, data_dir)
    positives = DP.duplicate_pair_ids(links, final, PRODUCT)
    negatives = _negative_ids(spark, data_dir, positives).drop("draw")
    both = positives.select("*", F.lit(1).alias("duplicate")).unionByName(negatives.select("*", F.lit(0).alias("duplicate")))
    stored = overwrite_table(both.withColumn("test", is_test()), path)
    with _LOCK:
        _TRAINED.add(path)
    return stored


def pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five features of every labelled pair, under the vocabulary of all query-side descriptions."""
    final = _final(spark, data_dir)
    pairs = labeled_pair_ids(spark, data_dir)
    vocab = overwrite_table(
        DP.pair_vocabulary(final, pairs.select("id")), Workspace(spark, data_dir).path("pair_vocabulary")
    )
    ids = pairs.select("id").unionByName(pairs.select(F.col("duplicate_of_id").alias("id")))
    feats = DP.pair_features(DP.comparison_sides(pairs, final), DP.report_vectors(final, ids, vocab))
    return feats.select("id", "duplicate_of_id", *DP.PAIR_FEATURES)


def duplicate_model(spark: SparkSession, data_dir: str, retrain: bool = False) -> DuplicateModel:
    """The stored pair classifier, trained on the training share when absent (or when asked)."""
    ws = Workspace(spark, data_dir)
    path = ws.path("models", "duplicate")
    if is_complete(spark, path, ws.fingerprint()) and not retrain:
        return DuplicateModel.load(spark, path)
    set_complete(spark, path, False)
    train = labeled_pair_ids(spark, data_dir).filter(~F.col("test"))
    model = fit_duplicate_model(train, _final(spark, data_dir), stored=ws.path("duplicate_training"))
    model.save(path)
    set_complete(spark, path, True, ws.fingerprint())
    return DuplicateModel.load(spark, path)


def train_duplicate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the pair classifier; score every held-out pair (repeats kept)."""
    model = duplicate_model(spark, data_dir, retrain=True)
    ws = Workspace(spark, data_dir)
    test = ws.stored("duplicate_labeled_pairs").filter(F.col("test"))
    scored = model.score_features(model.features(test, _final(spark, data_dir)))
    return scored.select(
        "id", F.col("duplicate_of_id").alias("candidate_id"), F.col("duplicate").cast("int").alias("label"), "score"
    )


def _scored_candidates(spark: SparkSession, data_dir: str, best: int | None = None) -> DataFrame:
    final = _final(spark, data_dir)
    return duplicate_model(spark, data_dir).score_open(_as_queries(DP.product_pool(final, PRODUCT)), final, best)


def duplicate_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate probability of every candidate pair of the product."""
    return _scored_candidates(spark, data_dir)


def top_n_duplicates(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    return DP.top_n_duplicates(_scored_candidates(spark, data_dir, n), n)


def _test_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    final, links = _final(spark, data_dir), _links(spark, data_dir)
    return DP.duplicate_pair_ids(links, final, PRODUCT).filter(is_test())


def _placed_test_candidates(spark: SparkSession, data_dir: str, truth: DataFrame) -> DataFrame:
    final = _final(spark, data_dir)
    true = truth.groupBy(F.col("id").alias("query_id")).agg(F.min("duplicate_of_id").alias("true_id"))
    queries = _as_queries(final).join(true, "query_id")
    # Read twice by the ranking, so scored once and stored.
    return cut_lineage(duplicate_model(spark, data_dir).place_open(queries, final))


def true_duplicate_position(spark: SparkSession, data_dir: str) -> DataFrame:
    truth = _test_truth(spark, data_dir)
    return DP.true_duplicate_position(truth, _placed_test_candidates(spark, data_dir, truth))


def evaluate_duplicate_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all open reports for each held-out duplicate; append positions to duplicate_eval and store recall."""
    ws = Workspace(spark, data_dir)
    truth = _test_truth(spark, data_dir)
    positions = DP.true_duplicate_position(truth, _placed_test_candidates(spark, data_dir, truth))
    run = overwrite_table(positions, ws.path("duplicate_eval_run"))
    append_rows(run.select(*[F.col(f.name).cast(f.dataType) for f in DUPLICATE_EVAL.fields]), ws.path("duplicate_eval"))
    overwrite_table(DP.recall_at_k(run), ws.path("duplicate_recall"))
    return run


def recall_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall of the last stored ranking evaluation; evaluates only when there is none."""
    ws = Workspace(spark, data_dir)
    last = ws.stored("duplicate_eval_run") if ws.has("duplicate_eval_run") else evaluate_duplicate_ranking(spark, data_dir)
    return DP.recall_at_k(last)


def duplicate_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each linked duplicate's ultimate original and the number of links to it."""
    return DP.duplicate_roots(_links(spark, data_dir))


def near_duplicate_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of final-table reports whose first comments share at least 80% of their 3-word shingles."""
    return near_duplicate_pairs(_final(spark, data_dir).select("id", "desc_init"))


def search_similar_reports(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each report awaiting triage, the stored reports with the most similar title and first comment, and how those ended."""
    ws = Workspace(spark, data_dir)
    final = ws.final()
    text = lambda title, comment: F.concat_ws(" ", F.coalesce(title, F.lit("")), F.coalesce(comment, F.lit(""))).alias("text")
    found = similar_texts(ws.table("new_reports").select("id", text("short_desc", "descr")), final.select("id", text("short_desc_init", "desc_init")), k)
    outcomes = final.select(F.col("id").alias("similar_id"), F.col("resolution_final").alias("resolution"))
    return found.join(outcomes, "similar_id").select("id", "rank", "similar_id", "similarity", "resolution")
