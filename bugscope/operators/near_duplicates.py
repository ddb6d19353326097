"""Near-duplicate first comments by shingle-set Jaccard similarity.

A text's shingles are the distinct runs of three consecutive words (words
are maximal runs of Unicode letters or digits, lower-cased). Candidates come
from MinHash banding: 100 seeded hashes, 20 bands of 5, so a pair with
Jaccard 0.8 shares a band with probability above 0.999 while dissimilar
pairs rarely do. Every candidate is verified with its exact Jaccard, so no
returned pair is below the threshold.

Texts with identical shingle sets are first collapsed to one representative;
banding runs over representatives only, so a text copied many times does
not fill one band bucket with copies. The copies are paired back at the end
(they are part of the answer, with Jaccard 1).
"""

from __future__ import annotations

from pyspark.ml.feature import NGram
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bugscope.functions.text import words
from bugscope.session import cut_lineage, shuffled

SHINGLE_WORDS = 3
BANDS = 20
ROWS_PER_BAND = 5
THRESHOLD = 0.8


def shingle_sets(docs: DataFrame, text: str, k: int = SHINGLE_WORDS) -> DataFrame:
    """(id, sh): the distinct, sorted k-word shingles of each text; empty for texts under k words."""
    tokens = docs.select("id", F.coalesce(words(text), F.array().cast("array<string>")).alias("_words"))
    grams = NGram(n=k, inputCol="_words", outputCol="_grams").transform(tokens)
    return grams.select("id", F.array_sort(F.array_distinct("_grams")).alias("sh"))


def _minhash(hashes: str, h: int) -> Column:
    """Smallest of the shingles' hashes under the ``h``-th reordering."""
    return F.array_min(F.transform(hashes, lambda s: F.xxhash64(s, F.lit(h))))


def jaccard(a: Column, b: Column) -> Column:
    inter = F.size(F.array_intersect(a, b))
    return inter / (F.size(a) + F.size(b) - inter)


def near_duplicate_pairs(
    docs: DataFrame, text: str = "desc_init", threshold: float = THRESHOLD, bands: int = BANDS, rows: int = ROWS_PER_BAND
) -> DataFrame:
    """(id_a, id_b, jaccard) with id_a < id_b for texts whose shingle-set Jaccard is at least ``threshold``."""
    sets = shingle_sets(docs, text).filter(F.size("sh") > 0)
    sets = sets.withColumn("_sig", F.xxhash64(F.concat_ws("\u0001", "sh")))
    members = sets.select("id", "_sig", F.size("sh").alias("_n"))
    reps = sets.groupBy("_sig", F.size("sh").alias("_n")).agg(F.min("id").alias("rep"), F.first("sh").alias("sh"))
    reps = reps.withColumn("_hashes", F.transform("sh", lambda s: F.xxhash64(s)))
    sig = cut_lineage(reps.select("rep", "_sig", "_n", "sh", F.array(*[_minhash("_hashes", h) for h in range(bands * rows)]).alias("mh")))
    keys = F.array(
        *[
            F.struct(F.lit(b).alias("band"), F.xxhash64(F.slice("mh", b * rows + 1, rows)).alias("key"))
            for b in range(bands)
        ]
    )
    banded = sig.select("rep", F.explode(keys).alias("k")).select("rep", "k.band", "k.key")
    a, b = shuffled(banded.alias("a")), shuffled(banded.alias("b"))
    cand = (
        a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.key") == F.col("b.key")) & (F.col("a.rep") < F.col("b.rep")))
        .select(F.col("a.rep").alias("ra"), F.col("b.rep").alias("rb"))
        .distinct()
    )
    sa = sig.select(F.col("rep").alias("ra"), F.col("sh").alias("sa"), F.col("_sig").alias("sig_a"), F.col("_n").alias("n_a"))
    sb = sig.select(F.col("rep").alias("rb"), F.col("sh").alias("sb"), F.col("_sig").alias("sig_b"), F.col("_n").alias("n_b"))
    verified = (
        cand.join(shuffled(sa), "ra")
        .join(shuffled(sb), "rb")
        .select("sig_a", "n_a", "sig_b", "n_b", jaccard(F.col("sa"), F.col("sb")).alias("jaccard"))
        .filter(F.col("jaccard") >= F.lit(threshold))
    )
    ma = members.select(F.col("id").alias("x"), F.col("_sig").alias("sig_a"), F.col("_n").alias("n_a"))
    mb = members.select(F.col("id").alias("y"), F.col("_sig").alias("sig_b"), F.col("_n").alias("n_b"))
    across = verified.join(shuffled(ma), ["sig_a", "n_a"]).join(shuffled(mb), ["sig_b", "n_b"]).select(
        F.least("x", "y").alias("id_a"), F.greatest("x", "y").alias("id_b"), "jaccard"
    )
    same_a = members.select(F.col("id").alias("x"), "_sig", "_n")
    same_b = members.select(F.col("id").alias("y"), "_sig", "_n")
    within = shuffled(same_a).join(shuffled(same_b), ["_sig", "_n"]).filter(F.col("x") < F.col("y")).select(
        F.col("x").alias("id_a"), F.col("y").alias("id_b"), F.lit(1.0).alias("jaccard")
    )
    return across.unionByName(within)
