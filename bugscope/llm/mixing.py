"""Mix document sources to target weights by Pareto order sampling.

Every source gets a target number of words. A document first gets the whole
copies that are certain at its source's rate; the rest of the target is drawn
with unequal probabilities: documents are ranked by their random odds divided
by their inclusion odds, and taken in that order until the target is filled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bugscope.llm.storage import corpus_table, free_name, stored

#: Weights of the sources in order of name, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: Words of the mix as a share of all words.
SHARE = 1.5
#: A source, and so a document, is taken this many times at most.
MOST_COPIES = 2.0
#: Rank ranges for running totals; only the one where a source's target ends is sorted.
RANGES = 4096


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for NULL."""
    begins = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++"))
    return F.coalesce(begins, F.lit(0)).cast("long")


def shorter_first(text: Column) -> Column:
    """A mild preference for short texts, which spreads a target over more documents."""
    return 1 / F.log10(F.length(text) + 10)


def weights_in_turn(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """``sources`` (one row per source) with weights dealt out in order of name, NULL last."""
    # One row per source, not per document, meets in this window.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))


def source_targets(sources: DataFrame, share: float = SHARE, most: float = MOST_COPIES) -> DataFrame:
    """Add ``target`` to rows (source, source_size, weight).

    Targets are proportional to the weights and sum to ``share`` of all sizes;
    one that would exceed ``most`` times its source's size stops there, and the others take up the
    excess. Sources without words, or with a weight of 0, get nothing.
    """
    if share > most:
        raise ValueError("the mix cannot be larger than all copies of all documents")
    limit = F.col("source_size") * F.lit(most)
    total = sources.filter("weight > 0").agg(F.sum("source_size")).first()[0] or 0
    rate = 0.0
    while True:
        full = F.col("weight") * F.lit(rate) >= limit
        held, open_weight = (
            sources.filter("weight > 0").agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        )
        # Each pass fills more sources; the rate stands when none is added.
        following = (share * total - (held or 0.0)) / open_weight if open_weight else rate
        if following <= rate * (1 + 1e-12):
            break
        rate = following
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(rate), limit).cast("double"))


def mix(
    docs: DataFrame,
    text_col: str = "text",
    id_col: str = "doc_id",
    source_col: str = "source",
    preference: Column | None = None,
    seed: int = 17,
) -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target and ``copies`` that the mix takes.

    ``preference`` makes the draw unequal within a source too: inclusion odds
    are multiplied by it (NULL or none: 1; keep it positive). Each source's words
    miss its target by half a document at most. The draw depends on id, size and ``seed`` only, so reruns
    agree; rows with equal ids and sizes are alike and any of them may be the one taken.
    NULL texts have size 0 and are never taken; NULL sources form one source.
    """
    sizes = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(source_col).alias("source"),
        word_count(F.col(text_col)).alias("size"),
        F.coalesce(preference if preference is not None else F.lit(1.0), F.lit(1.0)).cast("double").alias("preference"),
    )
    sizes = stored(sizes, "sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = stored(source_targets(stored(weights_in_turn(sources), "weights")), "targets")
    # A source without a name must find its row too; there is one row per source.
    own = sources.withColumnRenamed("source", "of")
    rated = sizes.join(own, F.expr("source <=> of"), "left").drop("of", "weight")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rated = rated.withColumn("certain", F.floor(rate + 1e-9)).withColumn("chance", F.greatest(rate - F.col("certain"), F.lit(0.0)))
    random = (F.shiftrightunsigned(F.xxhash64("doc_id", "size", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    odds = F.col("chance") / (1 - F.col("chance")) * F.col("preference")
    order = random / (1 - random) / odds
    ranked = rated.withColumn("order", F.when((F.col("chance") > 0) & (F.col("size") > 0), order / (1 + order)))
    ranked = ranked.withColumn("range", F.floor(F.col("order") * RANGES).cast("int"))
    ends = _last_range(ranked)
    ranked = ranked.join(ends.withColumnRenamed("source", "of"), F.expr("source <=> of"), "left").drop("of")
    in_order = Window.partitionBy("source").orderBy("order", "doc_id", "size")
    last = ranked.filter("range = last_range").withColumn("before", F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, -1)))
    # The document at which the target is met counts if most of it fits.
    fits = F.coalesce("before", F.lit(0)) + F.col("size") / 2 <= F.col("words_left")
    last = last.withColumn("drawn", fits.cast("int")).drop("before")
    rest = ranked.filter("range is null or last_range is null or range <> last_range").withColumn(
        "drawn", F.coalesce(F.expr("range is not null and (last_range is null or range < last_range)").cast("int"), F.lit(0))
    )
    return rest.unionByName(last).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("certain") + F.col("drawn")).cast("int").alias("copies")
    )


def _last_range(ranked: DataFrame) -> DataFrame:
    """Per source, the rank range in which its target is met and the words then still to take."""
    totals = ranked.filter("range is not null").groupBy("source", "range").agg(
        F.sum("size").alias("words"), F.max(F.col("target") - F.col("source_size") * F.col("certain")).alias("wanted")
    )
    so_far = F.sum("words").over(Window.partitionBy("source").orderBy("range"))
    totals = totals.withColumn("so_far", so_far).filter("so_far > wanted")
    first = totals.groupBy("source").agg(F.min_by(F.struct("range", "wanted", "so_far", "words"), "range").alias("at"))
    return first.select("source", F.col("at.range").alias("last_range"), (F.expr("at.wanted - (at.so_far - at.words)")).alias("words_left"))


def mixture(docs: DataFrame) -> DataFrame:
    """The mix itself: the rows of ``docs`` that it takes, each as often as it takes them.

    Rows that share an id and a size share their number of copies.
    """
    taken = mix(docs, preference=shorter_first(F.col("text"))).filter("copies > 0").groupBy("doc_id", "size").agg(F.max("copies").alias("copies"))
    of, of_size, copies, copy = (free_name(docs, c) for c in ("of", "of_size", "copies", "copy"))
    taken = taken.select("doc_id", "size", "copies").toDF(of, of_size, copies)
    same = F.col("doc_id").eqNullSafe(F.col(of)) & (word_count(F.col("text")) == F.col(of_size))
    rows = docs.join(taken, same).withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(copies))))
    return rows.select(*docs.columns)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from every stored document."""
    docs = corpus_table(spark, data_dir, "documents")
    mixed = mix(docs, preference=shorter_first(F.col("text")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
