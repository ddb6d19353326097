"""Text features and the multinomial naive Bayes text classifier.

Texts become ``(id, term, n)`` rows of word n-grams; a fitted vocabulary is a
small table ``(term, tf, df, idf)`` bounded by ``max_features``; TF-IDF
weights are ``(id, term, weight)`` rows, unit length per report. The naive
Bayes model is a table of ``(label, term, log_prior, log_theta)`` bounded by
classes x vocabulary, so scoring broadcasts it and never shuffles the weights
by term.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bugscope.functions.text import TOKEN_PATTERN
from bugscope.session import cut_lineage, run_dir
from bugscope.sources.tables import overwrite_table

# Smallest smoothing accepted (an alpha of 0 would take the log of zero).
MIN_ALPHA = 1e-10
# Pairs of texts compared at once.
ROWS = 512


def english_stop_words(spark) -> list[str]:
    """Spark's built-in English stop-word list."""
    from pyspark.ml.feature import StopWordsRemover

    return list(StopWordsRemover.loadDefaultStopWords("english"))


def tokens_without_stop_words(docs: DataFrame, field: str, stop_words: Sequence[str], out: str = "_tokens") -> DataFrame:
    """Add ``out``: the lower-cased tokens of ``field`` with stop words removed (order and repeats kept)."""
    from pyspark.ml.feature import StopWordsRemover

    toks = F.coalesce(F.regexp_extract_all(F.lower(F.col(field)), F.lit(TOKEN_PATTERN), 0), F.array().cast("array<string>"))
    with_toks = docs.withColumn("_all_tokens", toks)
    remover = StopWordsRemover(inputCol="_all_tokens", outputCol=out, stopWords=list(stop_words), caseSensitive=True)
    return remover.transform(with_toks).drop("_all_tokens")


def with_ngram_terms(docs: DataFrame, field: str, n_max: int, stop_words: Sequence[str], out: str = "terms") -> DataFrame:
    """Add ``out``: the 1- to ``n_max``-grams of ``field`` (stop words dropped first, so a gram may span one)."""
    from pyspark.ml.feature import NGram

    df = tokens_without_stop_words(docs, field, stop_words)
    cols = []
    for n in range(1, n_max + 1):
        if n == 1:
            cols.append("_tokens")
            continue
        df = NGram(n=n, inputCol="_tokens", outputCol=f"_g{n}").transform(df)
        cols.append(f"_g{n}")
    return df.withColumn(out, F.concat(*[F.col(c) for c in cols])).drop(*cols)


def text_ngrams(docs: DataFrame, field: str, n_max: int = 3, stop_words: Sequence[str] | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """(id, *keep, term, n): occurrences of each n-gram term in each report's ``field``."""
    stops = english_stop_words(docs.sparkSession) if stop_words is None else list(stop_words)
    # Texts are brought together by id before they are split, as their n-grams are several times larger.
    grams = with_ngram_terms(docs.select("id", *keep, field).repartition("id"), field, n_max, stops)
    # Spark tests the list of a plain explode beforehand, which would split every text twice.
    terms = grams.select("id", *keep, F.explode_outer("terms").alias("term")).filter("term is not null")
    return terms.groupBy("id", *keep, "term").agg(F.count(F.lit(1)).cast("int").alias("n"))


def with_report_columns(ngrams: DataFrame, rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """``ngrams`` with the named columns of their reports in ``rows``. N-grams that carry them are not joined, as they are many times the reports."""
    if set(names) <= set(ngrams.columns):
        return ngrams.filter(" and ".join(f"{n} is not null" for n in names))
    return ngrams.join(rows.select("id", *names), "id")


def _least_totals(counted: DataFrame, totals: Sequence[Column], n: int) -> list[int]:
    """For each of ``totals`` the ``n``-th largest one, or 1 when fewer terms have any.

    Totals are counted by size, so that the many rare terms are never sorted.
    """
    sizes = counted.select(F.posexplode(F.array(*totals)).alias("which", "total")).filter("total > 0").groupBy("which", "total").agg(F.count(F.lit(1)).alias("terms"))
    up_to = F.sum("terms").over(Window.partitionBy("which").orderBy(F.desc("total")))
    least = {r.which: r.least for r in sizes.withColumn("up_to", up_to).filter(F.col("up_to") >= n).groupBy("which").agg(F.max("total").alias("least")).collect()}
    return [least.get(i, 1) for i in range(len(totals))]


def _reaching(counted: DataFrame, totals: Sequence[Column], least: Sequence[int]) -> DataFrame:
    return counted.filter(reduce(Column.__or__, [total >= n for total, n in zip(totals, least, strict=True)]))


def frequent_terms(counted: DataFrame, totals: Sequence[Column], n: int) -> DataFrame:
    """The terms among the ``n`` largest of at least one of ``totals``, and those that tie with the last."""
    return _reaching(counted, totals, _least_totals(counted, totals, n))


def count_frequent_terms(ngrams: DataFrame, sums: Sequence[Column], totals: Sequence[Column], n: int) -> DataFrame:
    """``sums`` of each term that can be among the ``n`` largest of at least one of ``totals``, which count occurrences.

    ``ngrams`` holds all shorter n-grams of a text too. A longer one occurs no more often than the two words that it begins or ends
    with, so most are left out before they are counted: nearly every longer n-gram differs from all others.
    """
    begin, end = F.substring_index("term", " ", 2), F.substring_index("term", " ", -2)
    short, long = ngrams.filter(begin == F.col("term")), ngrams.filter(begin != F.col("term"))
    counted = overwrite_table(short.groupBy("term").agg(*sums), run_dir(ngrams.sparkSession, "short-terms"))
    least = _least_totals(counted, totals, n)
    counted = _reaching(counted, totals, least)
    if min(least) > 1:
        # The n most frequent terms for each total, and those that tie with the last.
        known = F.broadcast(counted.select(F.col("term").alias("part")))
        long = long.join(known, begin == F.col("part"), "left_semi").join(known, end == F.col("part"), "left_semi")
    return counted.unionByName(long.groupBy("term").agg(*sums))


def text_vocabulary(ngrams: DataFrame, n_docs: int, max_features: int, n_max: int = 2) -> DataFrame:
    """The ``max_features`` terms with most occurrences (ties by term) with df and smoothed idf.

    ``n_docs`` counts every training report, empty texts included. N-grams of up to ``n_max`` words are read
    twice when these are more than two, and should then be stored.
    """
    sums = [F.sum("n").cast("long").alias("tf"), F.count(F.lit(1)).cast("long").alias("df")]
    stats = count_frequent_terms(ngrams, sums, [F.col("tf")], int(max_features)) if n_max > 2 else ngrams.groupBy("term").agg(*sums)
    top = stats.orderBy(F.desc("tf"), F.asc("term")).limit(int(max_features))
    idf = F.log((F.lit(1.0) + F.lit(float(n_docs))) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)
    return top.select("term", "tf", "df", idf.alias("idf"))


def tfidf(ngrams: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(id, term, weight): count x idf over the vocabulary, scaled to unit length per report.

    A report's terms are brought together by their numbers, which take far less room than the terms.
    """
    # At most max_features terms.
    numbered = vocabulary.select("term", "idf", F.row_number().over(Window.orderBy("term")).alias("code"))
    known = known_terms(ngrams, numbered, []).select("id", F.inline(F.arrays_zip(F.col("codes").alias("code"), F.col("counts").alias("n"))))
    raw = known.join(F.broadcast(numbered), "code").select("id", "term", (F.col("n") * F.col("idf")).alias("w"))
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy("id")))
    return raw.select("id", "term", (F.col("w") / norm).alias("weight"))


def naive_bayes_fit(
    labels: DataFrame, weights: DataFrame, vocabulary: DataFrame, alpha: float, classes: Sequence[str] | None = None
) -> DataFrame:
    """(label, term, log_prior, log_theta) for every class and vocabulary term.

    ``labels`` holds (id, label) of the training reports, ``weights`` their
    TF-IDF rows. prior = n(c)/N; theta = (S(c,t) + alpha) / (S(c) + alpha V)
    where S sums weights. Only (label, term) sums and class counts, both
    bounded by the model size, leave the executors.
    """
    a = max(float(alpha), MIN_ALPHA)
    if classes is None:
        classes = sorted(r["label"] for r in labels.select("label").distinct().collect())
    counts = labels.groupBy("label").agg(F.count(F.lit(1)).alias("n_c"))
    n_total = labels.count()
    vocab = vocabulary.select("term")
    n_terms = vocab.count()
    sums = (
        weights.join(labels.select("id", "label"), "id")
        .groupBy("label", "term")
        .agg(F.sum("weight").alias("s"))
    )
    grid = vocab.select("term", F.explode(F.array(*[F.lit(c) for c in classes])).alias("label"))
    cells = grid.join(sums, ["label", "term"], "left").fillna(0.0, subset=["s"])
    per_class = cells.groupBy("label").agg(F.sum("s").alias("s_c"))
    return (
        cells.join(per_class, "label")
        .join(counts, "label", "left")
        .select(
            "label",
            "term",
            F.log(F.coalesce(F.col("n_c"), F.lit(0)) / F.lit(float(n_total))).alias("log_prior"),
            F.log((F.col("s") + F.lit(a)) / (F.col("s_c") + F.lit(a * n_terms))).alias("log_theta"),
        )
    )


def naive_bayes_classes(model: DataFrame) -> list[str]:
    return sorted(r["label"] for r in model.select("label").distinct().collect())


def naive_bayes_log_scores(model: DataFrame, ids: DataFrame, weights: DataFrame) -> tuple[DataFrame, list[str]]:
    """(id, scores) with one log score per class in binary order; reports without kept terms get the priors."""
    classes = naive_bayes_classes(model)
    theta = model.groupBy("term").agg(
        *[F.max(F.when(F.col("label") == c, F.col("log_theta"))).alias(f"t{i}") for i, c in enumerate(classes)]
    )
    priors = model.groupBy("label").agg(F.first("log_prior").alias("lp")).collect()
    prior = {r["label"]: r["lp"] for r in priors}
    contrib = weights.join(F.broadcast(theta), "term").groupBy("id").agg(
        *[F.sum(F.col("weight") * F.col(f"t{i}")).alias(f"s{i}") for i in range(len(classes))]
    )
    scored = ids.select("id").distinct().join(contrib, "id", "left")
    # A class without training rows has no prior; it scores far below every other class.
    lp = {c: (float(v) if v is not None else -1e30) for c, v in prior.items()}
    scores = F.array(*[F.lit(lp[c]) + F.coalesce(F.col(f"s{i}"), F.lit(0.0)) for i, c in enumerate(classes)])
    return scored.select("id", scores.alias("scores")), classes


def softmax(scores: Column) -> Column:
    """Probabilities from log scores (the maximum is subtracted first)."""
    m = F.array_max(scores)
    e = F.transform(scores, lambda s: F.exp(s - m))
    total = F.aggregate(e, F.lit(0.0), lambda acc, x: acc + x)
    return F.transform(e, lambda x: x / total)


def argmax(values: Column) -> Column:
    """0-based index of the first largest element."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def naive_bayes_probabilities(model: DataFrame, ids: DataFrame, weights: DataFrame) -> tuple[DataFrame, list[str]]:
    """(id, probabilities, prediction) with probabilities in class order."""
    scored, classes = naive_bayes_log_scores(model, ids, weights)
    labels = F.array(*[F.lit(c) for c in classes])
    out = scored.select(
        "id",
        softmax(F.col("scores")).alias("probabilities"),
        F.element_at(labels, argmax(F.col("scores")) + 1).alias("prediction"),
    )
    return out, classes


def naive_bayes_score(model: DataFrame, ids: DataFrame, weights: DataFrame) -> DataFrame:
    """(id, label, probability, predicted): one row per scored report and class."""
    probs, classes = naive_bayes_probabilities(model, ids, weights)
    labels = F.array(*[F.lit(c) for c in classes])
    rows = F.arrays_zip(labels.alias("label"), F.col("probabilities").alias("probability"))
    return probs.select("id", "prediction", F.explode(rows).alias("r")).select(
        "id",
        F.col("r.label").alias("label"),
        F.col("r.probability").alias("probability"),
        (F.col("r.label") == F.col("prediction")).alias("predicted"),
    )


def known_terms(ngrams: DataFrame, vocabulary: DataFrame, keep: Sequence[str]) -> DataFrame:
    """(id, *keep, codes, counts): the terms of each report that ``vocabulary`` (term, code) has, by their numbers."""
    # A vocabulary is bounded by its number of features.
    known = ngrams.join(F.broadcast(vocabulary.select("term", "code")), "term")
    return known.groupBy("id", *keep).agg(F.collect_list("code").alias("codes"), F.collect_list("n").alias("counts"))


def unit_weights(batch: pa.RecordBatch, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, code and TF-IDF weights of all terms in a batch of :func:`known_terms`.

    ``idf`` (codes x vocabularies) is 0 where a vocabulary lacks the term; a report has unit length under each.
    """
    row = np.repeat(np.arange(len(batch)), pc.list_value_length(batch["codes"]).to_numpy())
    code = batch["codes"].flatten().to_numpy()
    weight = batch["counts"].flatten().to_numpy()[:, None] * idf[code]
    length = np.sqrt(np.stack([np.bincount(row, w * w, len(batch)) for w in weight.T], axis=1))
    return row, code, weight / np.where(length > 0, length, 1)[row]


def class_sums(known: DataFrame, idf: np.ndarray, classes: Sequence[str], fold_col: str = "fold") -> DataFrame:
    """(model, code, s0, s1, ...): summed weights of each term per class under each column of ``idf``, without the model's own fold."""
    classes = list(classes)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((idf.shape[1], len(idf) * len(classes)))
        for batch in batches:
            row, code, weight = unit_weights(batch, idf)
            label = np.array([classes.index(v) for v in batch["label"].to_pylist()], np.int64)[row]
            fold = batch[fold_col].to_numpy()[row]
            for m, sums in enumerate(total):
                sums += np.bincount(code * len(classes) + label, weight[:, m] * (fold != m), sums.size)
        sums = total.reshape(-1, len(classes))
        seen = np.flatnonzero(sums.any(axis=1))
        yield pa.RecordBatch.from_pydict({"model": seen // len(idf), "code": seen % len(idf), **{f"s{i}": sums[seen, i] for i in range(len(classes))}})

    names = [f"s{i}" for i in range(len(classes))]
    parts = known.select("label", fold_col, "codes", "counts").mapInArrow(add, "model long, code long, " + ", ".join(f"{s} double" for s in names))
    return parts.groupBy("model", "code").agg(*[F.sum(s).alias(s) for s in names])


def text_grid(
    ngrams: DataFrame, rows: DataFrame, classes: Sequence[str], max_features: Sequence[int], alphas: Sequence[float]
) -> DataFrame:
    """(max_features, alpha, accuracy) of naive Bayes on the ``test`` rows of (id, label, test), fitted on the others.

    Terms are counted and ranked once. A smaller vocabulary is the beginning of a larger one, so the class sums
    of all sizes come from one pass, and another gives the scores of every grid point. Reports
    without a known term are predicted by the class shares alone.
    """
    counts = {(r.label, r.test): r["count"] for r in rows.groupBy("label", "test").count().collect()}
    n = float(sum(v for (_, test), v in counts.items() if not test))
    own = with_report_columns(ngrams, rows, ["label", "test"])
    sums = [F.sum("n").alias("tf"), F.count(F.lit(1)).alias("df")]
    top = count_frequent_terms(own.filter("not test"), sums, [F.col("tf")], max(max_features)).orderBy(F.desc("tf"), "term").limit(max(max_features))
    # At most the largest vocabulary.
    vocabulary = top.select("term", F.row_number().over(Window.orderBy(F.desc("tf"), "term")).alias("rank"), (F.log((1 + F.lit(n)) / (1 + F.col("df"))) + 1).alias("idf"))
    vocabulary = cut_lineage(vocabulary)
    weighed = own.join(F.broadcast(vocabulary), "term").withColumn("w", F.col("n") * F.col("idf"))
    inside = lambda m, value: F.when(F.col("rank") <= m, value)
    length = lambda m: F.sqrt(F.sum(inside(m, F.col("w") * F.col("w"))).over(Window.partitionBy("id")))
    weighed = cut_lineage(weighed.select("id", "label", "test", "term", "rank", *[inside(m, F.col("w") / length(m)).alias(f"w{m}") for m in max_features]))

    cells = [(m, i, c) for m in max_features for i, c in enumerate(classes)]
    sums = weighed.filter("not test").groupBy("term").agg(*[F.coalesce(F.sum(F.when(F.col("label") == c, F.col(f"w{m}"))), F.lit(0.0)).alias(f"s{m}_{i}") for m, i, c in cells])
    sums = cut_lineage(sums.join(vocabulary.select("term", "rank"), "term"))
    totals = sums.agg(*[F.sum(f"s{m}_{i}").alias(f"s{m}_{i}") for m, i, _ in cells], *[F.count_if(F.col("rank") <= m).alias(f"v{m}") for m in max_features]).first()

    points = [(m, k, max(a, MIN_ALPHA)) for m in max_features for k, a in enumerate(alphas)]
    scored = weighed.filter("test").drop("rank").join(F.broadcast(sums), "term")

    def theta(m: int, i: int, a: float) -> Column:
        whole = (totals[f"s{m}_{i}"] or 0.0) + a * (totals[f"v{m}"] or 1)
        return F.log((F.col(f"s{m}_{i}") + a) / F.lit(whole))

    scored = scored.groupBy("id").agg(*[F.array(*[F.sum(F.col(f"w{m}") * theta(m, i, a)) for i in range(len(classes))]).alias(f"p{m}_{k}") for m, k, a in points])
    prior = [counts.get((c, False), 0) / n if n else 0.0 for c in classes]
    start = F.array(*[F.lit(log(p) if p else -1e30) for p in prior])
    tests = rows.filter("test").select("id", "label").join(scored, "id", "left")
    labels = F.array(*[F.lit(c) for c in classes])

    def right(m: int, k: int) -> Column:
        known = F.coalesce(f"p{m}_{k}", F.array(*[F.lit(0.0)] * len(classes)))
        score = F.zip_with(start, known, lambda x, y: x + F.coalesce(y, F.lit(0.0)))
        return F.count_if(F.element_at(labels, argmax(score) + 1) == F.col("label"))

    hits = tests.agg(F.count(F.lit(1)).alias("n"), *[right(m, k).alias(f"h{m}_{k}") for m, k, _ in points])
    out = [F.struct(F.lit(m).alias("max_features"), F.lit(float(alphas[k])).alias("alpha"), F.try_divide(F.col(f"h{m}_{k}").cast("double"), F.col("n")).alias("accuracy")) for m, k, _ in points]
    return hits.select(F.inline(F.array(*out)))


def unit_vectors(weights: DataFrame) -> DataFrame:
    """(id, vec) with each report's TF-IDF weights as a term -> weight map, in term order so that sums over it repeat exactly."""
    return weights.groupBy("id").agg(F.map_from_entries(F.sort_array(F.collect_list(F.struct("term", "weight")))).alias("vec"))


def _entries(maps: pa.MapArray) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Row, term and weight of every entry of all maps."""
    begin = maps.offsets.to_numpy()
    own = slice(begin[0], begin[-1])
    return np.repeat(np.arange(len(maps)), np.diff(begin)), maps.keys[own], maps.items[own].to_numpy()


def sparse_dots(a: pa.Array, b: pa.Array) -> pa.Array:
    """Per row, the sum of a[t] * b[t] over the terms of map ``a`` also in map ``b``; NULL when either side is missing or empty.

    The maps stay Arrow arrays and are compared some rows at a time, as Python objects for
    all terms of a batch would take many times their memory.
    """
    return pa.concat_arrays([pa.array([], pa.float64()), *[_dots(a.slice(at, ROWS), b.slice(at, ROWS)) for at in range(0, len(a), ROWS)]])


def _dots(a: pa.MapArray, b: pa.MapArray) -> pa.Array:
    (row, terms, weight), (other_row, other_terms, other_weight) = _entries(a), _entries(b)
    codes = pa.concat_arrays([terms, other_terms]).dictionary_encode().indices.to_numpy().astype(np.int64)
    n_terms = codes.max(initial=0) + 1
    entry, other = row * n_terms + codes[: len(row)], other_row * n_terms + codes[len(row) :]
    _, mine, theirs = np.intersect1d(entry, other, assume_unique=True, return_indices=True)
    # Added in the order of map ``a``, so that sums repeat exactly.
    order = np.argsort(mine)
    mine, theirs = mine[order], theirs[order]
    total = np.bincount(row[mine], weight[mine] * other_weight[theirs], len(a))
    filled = (np.bincount(row, minlength=len(a)) > 0) & (np.bincount(other_row, minlength=len(a)) > 0)
    # Without any common term the sums are whole numbers.
    return pa.array(total.astype(float), mask=~filled)


def cosine_distance(a: Column, b: Column) -> Column:
    """1 - dot product of two unit-length term maps; 1.0 when either side is empty or missing.

    The dot product runs over Arrow batches and matches the terms of a whole batch at once, so
    a pair costs the size of its two maps, not their product (a lookup in a
    Spark map column scans its keys).
    """
    dot = F.arrow_udf(sparse_dots, "double")(a, b)
    return F.when(dot.isNull(), F.lit(1.0)).otherwise(F.least(F.greatest(F.lit(1.0) - dot, F.lit(0.0)), F.lit(1.0)))
