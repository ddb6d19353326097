"""Duplicate detection: report pairs, candidate lookup, pair features and ranking.

A pair row puts a report (the possible duplicate, ``id``) beside an earlier
report (the possible original, ``duplicate_of_id``); the six attributes of
the original are prefixed ``dof_``.

Candidate lookup is an interval join: a report is a candidate for a query
time ``t`` when it was open then (``opening < t < closing``). A plain join on
product with the range as a residual is quadratic within a product, so each
report's lifetime is cut into fixed time buckets and the join runs on
``(product, bucket)``. A query time falls in exactly one bucket, so no pair
repeats, and a hot product is spread over its buckets.

Texts never travel through the pair table: pairs are built from ids and
flags, and each report's TF-IDF vector is attached once per side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bugscope.functions.hashing import unit_hash
from bugscope.functions.time import micros
from bugscope.operators import text as TX
from bugscope.operators.ranking import DAY_MICROS, global_row_index, prefix_counts
from bugscope.session import cut_lineage

# The six attributes that describe one side of a pair.
SIDE_ATTRS = ("short_desc_init", "desc_init", "product_init", "component_init", "reporter", "op_sys_init")
PAIR_COLUMNS = ("id", "duplicate_of_id", *SIDE_ATTRS, *[f"dof_{a}" for a in SIDE_ATTRS])
# The pair classifier's inputs, in order.
PAIR_FEATURES = ("same_component", "desc_dist", "short_desc_dist", "same_reporter", "same_op_sys")

DEFAULT_PRODUCT = "firefox"
NEGATIVES_PER_POSITIVE = 7
BUCKET_DAYS = 30

# Vocabulary of the pair text distances: 1- and 2-grams, 15,000 terms.
PAIR_NGRAM_MAX = 2
PAIR_MAX_FEATURES = 15000


def _bucket(ts: str | Column, bucket_days: int) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(micros(c) / F.lit(DAY_MICROS * bucket_days))


def product_pool(final: DataFrame, product: str | None = DEFAULT_PRODUCT) -> DataFrame:
    """Final-table reports of one initial product (all when ``product`` is None) with the pair attributes."""
    rows = final if product is None else final.filter(F.col("product_init") == F.lit(product))
    return rows.select("id", *SIDE_ATTRS, "opening", "closing")


def in_bucket(queries: DataFrame, bucket_days: int = BUCKET_DAYS) -> DataFrame:
    """``queries`` with the time bucket ``_b`` of ``t``; without those that have no time or product."""
    return queries.filter(F.col("t").isNotNull() & F.col("product").isNotNull()).withColumn("_b", _bucket("t", bucket_days))


def in_buckets(reports: DataFrame, bucket_days: int = BUCKET_DAYS) -> DataFrame:
    """A row of ``reports`` for each time bucket ``_b`` that its lifetime (``_open`` to ``_close``) touches."""
    lived = reports.filter(F.col("opening").isNotNull() & F.col("closing").isNotNull() & (F.col("closing") > F.col("opening")))
    lifetime = F.sequence(_bucket("opening", bucket_days), _bucket("closing", bucket_days))
    return lived.withColumn("_b", F.explode(lifetime)).withColumnsRenamed({"product_init": "product", "opening": "_open", "closing": "_close"})


def open_at(queries: DataFrame, reports: DataFrame, bucket_days: int = BUCKET_DAYS) -> DataFrame:
    """(query_id, id): reports of the query's product open strictly around the query time.

    ``queries`` has (query_id, product, t); ``reports`` has (id, product_init,
    opening, closing). A NULL closing never matches, and a query never lists
    itself. Further columns of both are carried.
    """
    j = in_bucket(queries, bucket_days).join(in_buckets(reports, bucket_days), ["product", "_b"])
    inside = (F.col("_open") < F.col("t")) & (F.col("t") < F.col("_close")) & (F.col("id") != F.col("query_id"))
    return j.filter(inside).drop("product", "_b", "t", "_open", "_close")


def open_candidates(final: DataFrame, queries: DataFrame, bucket_days: int = BUCKET_DAYS) -> DataFrame:
    """(query_id, id) for a table of (query_id, product, t) against the final table."""
    return open_at(queries, final.select("id", "product_init", "opening", "closing"), bucket_days)


def with_sides(pairs: DataFrame, final: DataFrame) -> DataFrame:
    """Attach the six attributes of both sides to (id, duplicate_of_id, ...) rows."""
    side = final.select("id", *SIDE_ATTRS)
    other = final.select(F.col("id").alias("duplicate_of_id"), *[F.col(a).alias(f"dof_{a}") for a in SIDE_ATTRS])
    extra = [c for c in pairs.columns if c not in ("id", "duplicate_of_id")]
    j = pairs.join(side, "id").join(other, "duplicate_of_id")
    return j.select(*PAIR_COLUMNS, *extra)


def candidate_ids(final: DataFrame, product: str | None = DEFAULT_PRODUCT, bucket_days: int = BUCKET_DAYS) -> DataFrame:
    """(id, duplicate_of_id): every report of the product beside each report open at its filing."""
    d = final if product is None else final.filter(F.col("product_init") == F.lit(product))
    queries = d.filter(F.col("opening").isNotNull()).select(
        F.col("id").alias("query_id"), F.col("product_init").alias("product"), F.col("opening").alias("t")
    )
    pairs = open_candidates(final, queries, bucket_days)
    return pairs.select(F.col("query_id").alias("id"), F.col("id").alias("duplicate_of_id"))


def candidate_pairs(final: DataFrame, product: str | None = DEFAULT_PRODUCT, bucket_days: int = BUCKET_DAYS) -> DataFrame:
    """Candidate pairs with both sides' attributes.

    The attributes enter the interval join with their reports, so the pairs, of which there are far more, are never shuffled.
    """
    d = final if product is None else final.filter(F.col("product_init") == F.lit(product))
    sides = [F.col(a).alias(f"_{a}") for a in SIDE_ATTRS]
    queries = d.select(F.col("id").alias("query_id"), F.col("product_init").alias("product"), F.col("opening").alias("t"), *sides)
    others = [F.col(a).alias(f"dof_{a}") for a in SIDE_ATTRS]
    pairs = open_at(queries, d.select("id", "product_init", "opening", "closing", *others), bucket_days)
    own = [F.col(f"_{a}").alias(a) for a in SIDE_ATTRS]
    return pairs.select(F.col("query_id").alias("id"), F.col("id").alias("duplicate_of_id"), *own, *[f"dof_{a}" for a in SIDE_ATTRS])


def _linked(links: DataFrame, final: DataFrame) -> DataFrame:
    """Distinct non-NULL links with flags for each positive-pair condition."""
    d = final.select("id", F.col("opening").alias("_d_open"), F.col("product_init").alias("_d_product"))
    o = final.select(
        F.col("id").alias("duplicate_of_id"),
        F.col("opening").alias("_o_open"),
        F.col("closing").alias("_o_close"),
        F.col("product_init").alias("_o_product"),
    )
    distinct = links.select("id", "duplicate_of_id").distinct()
    j = distinct.join(d, "id", "left").join(o, "duplicate_of_id", "left")
    known = F.col("duplicate_of_id").isNotNull() & F.col("_d_product").isNotNull() & F.col("_o_product").isNotNull()
    is_open = F.coalesce((F.col("_o_open") < F.col("_d_open")) & (F.col("_d_open") < F.col("_o_close")), F.lit(False))
    same = F.coalesce(F.col("_d_product") == F.col("_o_product"), F.lit(False))
    return j.select("id", "duplicate_of_id", "_d_product", known.alias("_known"), is_open.alias("_open"), same.alias("_same"))


def duplicate_pair_ids(links: DataFrame, final: DataFrame, product: str | None = DEFAULT_PRODUCT) -> DataFrame:
    """(id, duplicate_of_id) of links filed while their original was open, both in one product."""
    flagged = _linked(links, final)
    keep = F.col("_known") & F.col("_open") & F.col("_same")
    if product is not None:
        keep = keep & (F.col("_d_product") == F.lit(product))
    return flagged.filter(keep).select("id", "duplicate_of_id")


def duplicate_pairs(links: DataFrame, final: DataFrame, product: str | None = DEFAULT_PRODUCT) -> DataFrame:
    """Positive training pairs with both sides' attributes."""
    return with_sides(duplicate_pair_ids(links, final, product), final)


def duplicate_pair_funnel(links: DataFrame, final: DataFrame, product: str | None = DEFAULT_PRODUCT) -> DataFrame:
    """(step, name, n): links left after each successive positive-pair condition."""
    flagged = _linked(links, final)
    known, is_open, same = F.col("_known"), F.col("_open"), F.col("_same")
    in_product = F.lit(True) if product is None else F.coalesce(F.col("_d_product") == F.lit(product), F.lit(False))
    counts = flagged.agg(
        F.count(F.lit(1)).alias("all_links"),
        F.count_if(known).alias("target_known"),
        F.count_if(known & is_open).alias("original_open"),
        F.count_if(known & is_open & same).alias("same_product"),
        F.count_if(known & is_open & same & in_product).alias("in_product"),
    )
    names = ["all_links", "target_known", "original_open", "same_product", "in_product"]
    steps = F.array(
        *[F.struct(F.lit(i + 1).alias("step"), F.lit(n).alias("name"), F.col(n).cast("long").alias("n")) for i, n in enumerate(names)]
    )
    return counts.select(F.inline(steps))


def known_pairs(links: DataFrame) -> DataFrame:
    """(a, b): the distinct known links, in both directions."""
    ok = links.filter(F.col("id").isNotNull() & F.col("duplicate_of_id").isNotNull())
    forward = ok.select(F.col("id").alias("a"), F.col("duplicate_of_id").alias("b"))
    backward = ok.select(F.col("duplicate_of_id").alias("a"), F.col("id").alias("b"))
    return forward.unionByName(backward).distinct()


def negative_pair_ids(
    positives: DataFrame,
    pool: DataFrame,
    known: DataFrame,
    seed: int = 42,
    per_positive: int = NEGATIVES_PER_POSITIVE,
) -> DataFrame:
    """(id, duplicate_of_id, draw): ``per_positive`` uniform draws with replacement per positive pair.

    A partner equal to ``id`` or known as linked to it is never drawn: each
    draw picks a uniform position among the valid pool positions directly,
    so no attempt is wasted and a pair gets all its draws whenever the pool
    has a valid partner. The r-th valid position is r plus the number of
    excluded positions with at most r valid positions below them; those
    counts come from a skew-safe prefix count, not from collected lists.
    Draws depend only on the seed and the pair, not on partitioning.
    """
    pos = positives.select("id", "duplicate_of_id").filter(F.col("id").isNotNull())
    indexed = cut_lineage(global_row_index(pool.select("id").filter(F.col("id").isNotNull()).distinct(), "id"))
    n_pool = indexed.count()
    if n_pool == 0:
        return pos.select("id", "duplicate_of_id", F.lit(0).alias("draw")).limit(0)
    ids = pos.select("id").distinct()
    excluded_ids = ids.select("id", F.col("id").alias("b")).unionByName(
        known.join(ids, known["a"] == ids["id"], "left_semi").select(F.col("a").alias("id"), "b")
    )
    excluded = (
        excluded_ids.join(indexed.select(F.col("id").alias("b"), F.col("row_index").alias("pos")), "b")
        .select("id", "pos")
        .distinct()
    )
    ranked = prefix_counts(excluded, ["id"], "pos", F.floor(F.col("pos") / F.lit(4096)))
    gaps = ranked.select("id", (F.col("pos") - F.col("n_before")).alias("g"), F.col("n_key").alias("m"))
    n_excluded = gaps.groupBy("id").agg(F.max("m").alias("m"))
    draws = (
        pos.join(n_excluded, "id", "left")
        .select("id", "duplicate_of_id", (F.lit(n_pool) - F.coalesce(F.col("m"), F.lit(0))).alias("valid"))
        .filter(F.col("valid") > 0)
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(per_positive - 1))).alias("draw"))
        .withColumn("r", F.floor(unit_hash(seed, "id", "duplicate_of_id", "draw") * F.col("valid")).cast("long"))
    )
    shift = (
        draws.join(gaps.select("id", "g"), (draws["id"] == gaps["id"]) & (gaps["g"] <= draws["r"]))
        .groupBy(draws["id"], draws["duplicate_of_id"], draws["draw"])
        .agg(F.count(F.lit(1)).alias("shift"))
    )
    placed = draws.join(shift, ["id", "duplicate_of_id", "draw"], "left").select(
        "id", "duplicate_of_id", "draw", (F.col("r") + F.coalesce(F.col("shift"), F.lit(0))).alias("row_index")
    )
    partners = indexed.select(F.col("id").alias("partner"), "row_index")
    return placed.join(partners, "row_index").select("id", F.col("partner").alias("duplicate_of_id"), "draw")


def negative_pairs(
    positives: DataFrame,
    final: DataFrame,
    links: DataFrame,
    product: str | None = DEFAULT_PRODUCT,
    seed: int = 42,
    per_positive: int = NEGATIVES_PER_POSITIVE,
) -> DataFrame:
    """Negative pairs with both sides' attributes, drawn from the product pool."""
    ids = negative_pair_ids(positives, product_pool(final, product), known_pairs(links), seed, per_positive)
    return with_sides(ids.drop("draw"), final)


def labeled_pairs(positives: DataFrame, negatives: DataFrame) -> DataFrame:
    """Bag union of positives (duplicate = 1) and negatives (duplicate = 0)."""
    cols = list(PAIR_COLUMNS)
    pos = positives.select(*cols, F.lit(1).alias("duplicate"))
    neg = negatives.select(*cols, F.lit(0).alias("duplicate"))
    return pos.unionByName(neg)


def pair_vocabulary(final: DataFrame, query_ids: DataFrame, stop_words: Sequence[str] | None = None) -> DataFrame:
    """Vocabulary of the pair distances, fitted on the query-side descriptions, each report once."""
    docs = final.join(query_ids.select("id").distinct(), "id", "left_semi").select(
        "id", F.coalesce(F.col("desc_init"), F.lit("")).alias("desc_init")
    )
    grams = TX.text_ngrams(docs, "desc_init", PAIR_NGRAM_MAX, stop_words)
    return TX.text_vocabulary(grams, docs.count(), PAIR_MAX_FEATURES)


def report_vectors(final: DataFrame, ids: DataFrame, vocabulary: DataFrame, stop_words: Sequence[str] | None = None) -> DataFrame:
    """(id, desc_vec, title_vec): unit TF-IDF maps of each listed report's description and title."""
    docs = final.join(ids.select("id").distinct(), "id", "left_semi").select("id", "desc_init", "short_desc_init")
    out = docs.select("id")
    for field, name in (("desc_init", "desc_vec"), ("short_desc_init", "title_vec")):
        grams = TX.text_ngrams(docs.select("id", field), field, PAIR_NGRAM_MAX, stop_words)
        vec = TX.unit_vectors(TX.tfidf(grams, vocabulary)).withColumnRenamed("vec", name)
        out = out.join(vec, "id", "left")
    return out


def _same(a: str, b: str) -> Column:
    return F.coalesce(F.col(a) == F.col(b), F.lit(False)).cast("int")


def pair_features(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """The five comparison features of each pair row; extra input columns are carried.

    ``pairs`` needs id, duplicate_of_id and the component, reporter and OS of
    both sides; ``vectors`` is :func:`report_vectors` over both sides' ids.
    """
    d = vectors.select("id", F.col("desc_vec").alias("_d_desc"), F.col("title_vec").alias("_d_title"))
    o = vectors.select(
        F.col("id").alias("duplicate_of_id"), F.col("desc_vec").alias("_o_desc"), F.col("title_vec").alias("_o_title")
    )
    keep = [c for c in pairs.columns if c not in ("id", "duplicate_of_id") and c not in SIDE_ATTRS and not c.startswith("dof_")]
    j = pairs.join(d, "id", "left").join(o, "duplicate_of_id", "left")
    return j.select(
        "id",
        "duplicate_of_id",
        _same("component_init", "dof_component_init").alias("same_component"),
        TX.cosine_distance(F.col("_d_desc"), F.col("_o_desc")).alias("desc_dist"),
        TX.cosine_distance(F.col("_d_title"), F.col("_o_title")).alias("short_desc_dist"),
        _same("reporter", "dof_reporter").alias("same_reporter"),
        _same("op_sys_init", "dof_op_sys_init").alias("same_op_sys"),
        *keep,
    )


def comparison_sides(pairs: DataFrame, final: DataFrame) -> DataFrame:
    """Attach only the compared short attributes (component, reporter, OS) of both sides to id pairs."""
    short = ("component_init", "reporter", "op_sys_init")
    side = final.select("id", *short)
    other = final.select(F.col("id").alias("duplicate_of_id"), *[F.col(a).alias(f"dof_{a}") for a in short])
    return pairs.join(side, "id").join(other, "duplicate_of_id")


def _score_order(score: str) -> list[Column]:
    return [F.col(score).desc(), F.col("duplicate_of_id").asc()]


def top_n_duplicates(scored: DataFrame, n: int = 3, score: str = "score") -> DataFrame:
    """(id, rank, duplicate_of_id, score): each report's ``n`` best candidates, ties to the smaller id."""
    w = Window.partitionBy("id").orderBy(*_score_order(score))
    ranked = scored.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= n).select("id", F.col("rank").cast("int"), "duplicate_of_id", score)


def true_duplicate_position(truth: DataFrame, scored: DataFrame, score: str = "score") -> DataFrame:
    """(id, dupl_pos, candidates): zero-based position of the true original and the candidate count.

    The position is the number of candidates that rank strictly ahead of the
    original (higher score, or equal score and smaller id), so no id's
    candidates are sorted in one task: it is a join and a count. With a column
    ``n``, a row stands for so many candidates on its side of the original.
    """
    n = F.col("n") if "n" in scored.columns else F.lit(1)
    true = truth.groupBy("id").agg(F.min("duplicate_of_id").alias("_true"))
    hit = scored.select("id", F.col("duplicate_of_id").alias("_true"), F.col(score).alias("_true_score"))
    mark = true.join(hit, ["id", "_true"], "left")
    per_id = scored.join(mark, "id").groupBy("id").agg(
        F.sum(n).alias("candidates"),
        F.sum(
            F.when(
                F.col("_true_score").isNotNull()
                & (
                    (F.col(score) > F.col("_true_score"))
                    | ((F.col(score) == F.col("_true_score")) & (F.col("duplicate_of_id") < F.col("_true")))
                ),
                n,
            ).otherwise(0)
        ).alias("_ahead"),
        F.max(F.col("_true_score").isNotNull().cast("int")).alias("_found"),
    )
    out = true.join(per_id, "id", "left")
    return out.select(
        "id",
        F.when(F.col("_found") == 1, F.col("_ahead")).cast("int").alias("dupl_pos"),
        F.coalesce(F.col("candidates"), F.lit(0)).cast("int").alias("candidates"),
    )


def recall_at_k(evaluated: DataFrame, ks: Sequence[int] = (3, 10, 50)) -> DataFrame:
    """(k, n, recall, mean_candidates) over (id, dupl_pos, candidates) rows; a NULL position is a miss."""
    aggs = [F.count(F.lit(1)).alias("n"), F.avg("candidates").alias("mean_candidates")]
    aggs += [F.count_if(F.col("dupl_pos") < F.lit(k)).alias(f"hit{k}") for k in ks]
    totals = evaluated.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(k).alias("k"),
                F.col("n").cast("long").alias("n"),
                F.try_divide(F.col(f"hit{k}").cast("double"), F.col("n")).alias("recall"),
                F.col("mean_candidates").cast("double").alias("mean_candidates"),
            )
            for k in ks
        ]
    )
    return totals.select(F.inline(rows))


def duplicate_roots(links: DataFrame) -> DataFrame:
    """(id, root, hops): follow each id's smallest-target link to its ultimate original.

    Pointer doubling: level j holds, per node, where 2^j steps lead, how many
    real links that walk follows (a node without a link stays put) and the
    smallest id it visits. ceil(log2(n + 1)) levels reach the end of every
    walk, so the rounds grow with the log of the chain length, not with it.
    A walk that ends in a cycle gets the cycle's smallest id as root, and its
    hops (links until it first reaches the cycle) come from binary lifting
    over the stored levels. Each level is checkpointed to keep plans short.
    """
    edges = (
        links.filter(F.col("duplicate_of_id").isNotNull() & (F.col("duplicate_of_id") != F.col("id")))
        .groupBy("id")
        .agg(F.min("duplicate_of_id").alias("nxt"))
    )
    nodes = edges.select("id").unionByName(edges.select(F.col("nxt").alias("id"))).distinct()
    level = cut_lineage(
        nodes.join(edges, "id", "left").select(
            F.col("id").alias("v"),
            F.coalesce("nxt", "id").alias("p"),
            F.col("nxt").isNotNull().cast("long").alias("d"),
            F.coalesce("nxt", "id").alias("m"),
        )
    )
    n = level.count()
    levels_needed = max(1, int(n).bit_length())
    levels = [level]
    for _ in range(levels_needed):
        a, b = levels[-1].alias("a"), levels[-1].alias("b")
        nxt_level = a.join(b, F.col("a.p") == F.col("b.v")).select(
            F.col("a.v").alias("v"),
            F.col("b.p").alias("p"),
            (F.col("a.d") + F.col("b.d")).alias("d"),
            F.least(F.col("a.m"), F.col("b.m")).alias("m"),
        )
        levels.append(cut_lineage(nxt_level))
    top = levels[-1]
    terminal = edges.select(F.col("id").alias("p"), F.lit(False).alias("_t")).unionByName(
        nodes.join(edges, "id", "left_anti").select(F.col("id").alias("p"), F.lit(True).alias("_t"))
    )
    ends = top.join(terminal, "p").join(edges.select(F.col("id").alias("v")), "v", "left_semi")
    cycle = top.join(terminal.filter(~F.col("_t")), "p", "left_semi").select(F.col("p").alias("c")).distinct()
    cycle_min = top.join(cycle, top["v"] == cycle["c"], "left_semi").select(F.col("v").alias("p"), F.col("m").alias("cycle_root"))
    to_terminal = ends.filter(F.col("_t")).select("v", F.col("p").alias("root"), F.col("d").alias("hops"))
    on_cycle = ends.filter(~F.col("_t")).join(cycle, F.col("v") == F.col("c"), "left_semi").join(cycle_min, "p").select(
        "v", F.col("cycle_root").alias("root"), F.lit(0).cast("long").alias("hops")
    )
    tail = ends.filter(~F.col("_t")).join(cycle, F.col("v") == F.col("c"), "left_anti").join(cycle_min, "p")
    walk = tail.select("v", F.col("cycle_root").alias("root"), F.col("v").alias("cur"), F.lit(0).cast("long").alias("t"))
    flagged_cycle = cycle.select(F.col("c").alias("_np"), F.lit(True).alias("_in"))
    for j in range(levels_needed - 1, -1, -1):
        step = levels[j].select(F.col("v").alias("cur"), F.col("p").alias("_np"))
        moved = walk.join(step, "cur").join(flagged_cycle, "_np", "left")
        stay = F.col("_in").isNotNull()
        walk = cut_lineage(
            moved.select(
                "v",
                "root",
                F.when(stay, F.col("cur")).otherwise(F.col("_np")).alias("cur"),
                F.when(stay, F.col("t")).otherwise(F.col("t") + F.lit(2**j)).alias("t"),
            )
        )
    into_cycle = walk.select("v", "root", (F.col("t") + 1).alias("hops"))
    out = to_terminal.unionByName(on_cycle).unionByName(into_cycle)
    return out.select(F.col("v").alias("id"), "root", F.col("hops").cast("int").alias("hops"))
