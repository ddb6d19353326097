"""Draw the documents that are most like a target collection, by importance resampling.

Words and word pairs fall into hashed buckets. The share of a bucket in the target,
against its share in all documents, is its gain; a document's weight is the mean gain
of its features. Random (Gumbel) noise on the weights turns the highest scores into a draw
without replacement. The lowest score that still wins is found by distributed
quickselect, so only the winners are ever sorted.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bugscope.llm.storage import corpus_table, stored

#: Buckets that features are hashed into.
BUCKETS = 10_000
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
#: Percent of the other documents that are drawn.
PERCENT = 25
SEED = 7
#: Pivots per pass of the quickselect; each pass leaves about one of this many parts.
PIVOTS = 64

#: Runs of ASCII letters, ASCII digits and all characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]++"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def features(docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns, the number of words and the bucket of every word and word pair, repeats kept; NULL texts have none."""
    words = F.regexp_extract_all(F.translate(F.coalesce(text_col, F.lit("")), UPPER, UPPER.lower()), F.lit(WORD), F.lit(0))
    split = docs.select(*keep, words.alias("words"))
    pairs = F.greatest(F.size("words") - 1, F.lit(0))
    bucket = lambda feature: (F.crc32(feature) % BUCKETS).cast("smallint")
    second = F.slice("words", F.lit(2), pairs)
    ones = F.transform("words", bucket)
    twos = F.zip_with(F.slice("words", F.lit(1), pairs), second, lambda a, b: bucket(F.concat(a, F.lit(" "), b)))
    return split.select(*keep, F.size("words").alias("n_words"), F.concat(ones, twos).alias("buckets"))


def bucket_counts(rows: DataFrame, name: str) -> DataFrame:
    return rows.select(F.explode("buckets").alias("bucket")).groupBy("bucket").agg(F.count(F.lit(1)).alias(name))


def bucket_gains(docs: DataFrame, target: DataFrame) -> list[int]:
    """The gain of every bucket, from the ``buckets`` of all documents and of the target texts.

    It is the logarithm of the bucket's smoothed share in the target over that in the
    documents, in thousandths, rounded down.
    """
    counts = bucket_counts(docs, "s").join(bucket_counts(target, "t"), "bucket", "full").fillna(0)
    # One row per bucket, whatever the size of the tables.
    held = {r.bucket: (r.s, r.t) for r in counts.collect()}
    s_all, t_all = (sum(v[k] for v in held.values()) + BUCKETS for k in (0, 1))
    counted = (held.get(b, (0, 0)) for b in range(BUCKETS))
    return [math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in counted]


def gumbel(doc_id: Column, seed: int = SEED) -> Column:
    """Noise in thousandths that depends on the id and the seed only; NULL without an id."""
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def last_winner(scores: DataFrame, k: int) -> tuple[int, int] | None:
    """The ``k``-th (score, doc_id) from the top, ties to smaller ids, by quickselect; None for ``k`` < 1.

    Every pass draws random pivot keys among the rows that are still in question and counts
    exactly how many rows come before and at each; the part that holds the ``k``-th row remains.
    """
    if k < 1:
        return None
    before = lambda key: (F.col("score") > key[0]) | ((F.col("score") == key[0]) & (F.col("doc_id") < key[1]))
    at = lambda key: (F.col("score") == key[0]) & (F.col("doc_id") == key[1])
    part, turn = scores, 0
    while True:
        draw = part.orderBy(F.xxhash64("doc_id", "score", F.lit(turn))).limit(PIVOTS)
        pivots = sorted({(-r.score, r.doc_id) for r in draw.collect()})
        pivots = [(-score, doc_id) for score, doc_id in pivots]
        counts = part.agg(*[F.count_if(c(p)).alias(f"{n}{i}") for i, p in enumerate(pivots) for n, c in (("before", before), ("at", at))]).first()
        low, high, passed = None, None, 0
        for i, pivot in enumerate(pivots):
            first, same = counts[f"before{i}"], counts[f"at{i}"]
            if first < k <= first + same:
                return pivot
            if k <= first:
                high = pivot
                break
            low, passed = pivot, first + same
        # The part shrinks by comparison with two keys more, so its plan stays a filter over the stored scores.
        if low is not None:
            part = part.filter(~before(low) & ~at(low))
        if high is not None:
            part = part.filter(before(high))
        k, turn = k - passed, turn + 1


def ranked(winners: DataFrame) -> DataFrame:
    """Add ``rank``: 1, 2, 3... by falling score and rising id, without sorting all rows in one task."""
    totals = winners.groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    # One row per distinct score, of which there are some ten thousands at any size.
    so_far = F.sum("n").over(Window.orderBy(F.desc("score"))) - F.col("n")
    within = F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    return winners.withColumn("within", within).join(totals.select("score", so_far.alias("above")), "score").withColumn(
        "rank", (F.col("above") + F.col("within")).cast("long")
    ).drop("within", "above")


def resample(
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_text_col: str = "text",
    percent: int = PERCENT,
    least_words: int = LEAST_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_features, weight, score, and the rank of those drawn (NULL for the others).

    ``percent`` of the documents with ``least_words`` words or more are drawn. NULL and empty texts have
    no features and weight 0. Rows without an id have no score and are never drawn. Rows that repeat
    an id and a score stand for one document and are drawn together or not at all, so a draw may
    hold more rows than asked for by as many. An empty target or table of documents is no error.
    """
    spark = docs.sparkSession
    rows = stored(features(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")), keep=("doc_id",)), "features")
    gains = bucket_gains(rows, features(target, target_text_col))
    # 10,000 numbers, whatever the size of the tables.
    table = F.broadcast(spark.createDataFrame([(gains,)], "gains array<long>"))
    total = F.aggregate("buckets", F.lit(0).cast("long"), lambda total, b: total + F.get("gains", b.cast("int")))
    n = F.size("buckets").cast("long")
    weight = F.when(n > 0, F.floor(total.cast("decimal(38,0)") / n)).otherwise(0).cast("long")
    scores = rows.join(table).select("doc_id", "n_words", n.alias("n_features"), weight.alias("weight"))
    scores = stored(scores.withColumn("score", F.col("weight") + gumbel(F.col("doc_id"), seed)), "scores")
    able = scores.filter((F.col("n_words") >= least_words) & F.col("doc_id").isNotNull())
    last = last_winner(able.select("doc_id", "score"), able.count() * percent // 100)
    wins = F.lit(False)
    if last:
        wins = (F.col("score") > last[0]) | ((F.col("score") == last[0]) & (F.col("doc_id") <= last[1]))
    wins = F.coalesce(wins & (F.col("n_words") >= least_words), F.lit(False))
    columns = ("doc_id", "n_features", "weight", "score")
    losers = scores.filter(~wins).select(*columns, F.lit(None).cast("long").alias("rank"))
    return ranked(scores.filter(wins).select(*columns)).select(*columns, "rank").unionByName(losers)


def target_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight and score of every stored document against the benchmark texts, and the rank of the quarter drawn."""
    return resample(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "benchmark"))
