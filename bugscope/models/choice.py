"""Choose among very many values, such as developers or components, by evidence from a report's words and fields.

The model is an index from each token to the values seen with it (naive Bayes with one weight per
token and value), so scoring is a join on tokens and only values that share a token with a report are
weighed, next to the most frequent ones. How much the evidence counts against plain frequency is
settled on rows that were held back, and can be nothing at all.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bugscope.functions.hashing import unit_hash
from bugscope.functions.text import tokens
from bugscope.session import cut_lineage

#: Prior count of a token with each value.
SMOOTHING = 0.5
#: Values that the index keeps for a token: those seen with it most often.
VALUES_PER_TOKEN = 100
#: Most frequent values, weighed for every report.
ALWAYS = 10
#: Shares of the evidence that are tried.
TRUST = (0.0, 0.1, 0.3, 1.0)
#: Share of the training rows held back to settle it.
HELD_BACK = 0.25


def report_tokens(rows: DataFrame, fields: Sequence[str], texts: Sequence[str]) -> DataFrame:
    """(id, token): each field with its whole value, and the distinct words of each text."""
    def named(field: str, value: Column) -> Column:
        return F.transform(value, lambda word: F.concat(F.lit(f"{field}:"), word))

    whole = [F.array(F.concat(F.lit(f"{f}="), F.coalesce(f, F.lit("")))) for f in fields]
    words = [named(t, tokens(t)) for t in texts]
    return rows.select("id", F.explode(F.array_distinct(F.concat(*whole, *words))).alias("token"))


@dataclass
class ChoiceModel:
    """``priors``: (value, log_share, absent), ``index``: (token, value, weight), ``usual``: the most frequent values; ``trust`` in the evidence."""

    priors: DataFrame
    index: DataFrame
    trust: float

    def evidence(self, seen: DataFrame) -> DataFrame:
        """(id, value, log_share, evidence) of every value worth weighing, for reports given as (id, token)."""
        ids = seen.groupBy("id").agg(F.count(F.lit(1)).alias("n_tokens"))
        usual = self.priors.orderBy(F.desc("log_share"), "value").limit(ALWAYS).agg(F.collect_list("value").alias("values"))
        always = ids.join(F.broadcast(usual)).select("id", F.explode("values").alias("value"), F.lit(0.0).alias("weight"))
        found = seen.join(self.index, "token").select("id", "value", "weight").unionByName(always)
        found = found.groupBy("id", "value").agg(F.sum("weight").alias("weight")).join(ids, "id").join(self.priors, "value")
        return found.select("id", "value", "log_share", (F.col("weight") + F.col("n_tokens") * F.col("absent")).alias("evidence"))

    def rank(self, seen: DataFrame, n: int) -> DataFrame:
        """(id, rank, value, score): the ``n`` likeliest values, ranked from 1; scores of a report's weighed values sum to 1."""
        return ranked(self.evidence(seen), self.trust, n)

    def save(self, path: str) -> None:
        self.priors.withColumn("trust", F.lit(self.trust)).write.mode("overwrite").parquet(os.path.join(path, "priors"))
        self.index.write.mode("overwrite").parquet(os.path.join(path, "index"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ChoiceModel":
        priors = spark.read.parquet(os.path.join(path, "priors"))
        row = priors.select("trust").first()
        return cls(priors.drop("trust"), spark.read.parquet(os.path.join(path, "index")), row.trust if row else 0.0)


def ranked(evidence: DataFrame, trust: float, n: int) -> DataFrame:
    own = Window.partitionBy("id")
    scored = evidence.withColumn("_log", F.col("log_share") + trust * F.col("evidence"))
    scored = scored.withColumn("_e", F.exp(F.col("_log") - F.max("_log").over(own)))
    scored = scored.withColumn("score", F.col("_e") / F.sum("_e").over(own))
    best = F.row_number().over(own.orderBy(F.desc("_log"), "value"))
    return scored.withColumn("rank", best).filter(F.col("rank") <= n).select("id", F.col("rank").cast("int"), "value", "score")


def _count(labels: DataFrame, seen: DataFrame) -> ChoiceModel:
    n = labels.count()
    counts = labels.groupBy(F.col("label").alias("value")).agg(F.count(F.lit(1)).alias("n"))
    absent = F.log(F.lit(SMOOTHING) / (F.col("n") + SMOOTHING))
    priors = cut_lineage(counts.select("value", F.log(F.col("n") / F.lit(float(max(n, 1)))).alias("log_share"), absent.alias("absent")))
    pairs = seen.join(labels.select("id", F.col("label").alias("value")), "id").groupBy("token", "value").agg(F.count(F.lit(1)).alias("n"))
    place = F.row_number().over(Window.partitionBy("token").orderBy(F.desc("n"), "value"))
    totals = pairs.groupBy("token").agg(F.sum("n").alias("of"))
    pairs = pairs.withColumn("place", place).filter(F.col("place") <= VALUES_PER_TOKEN).join(totals, "token")
    # Against the token's share in all rows, so that common tokens say little.
    weight = F.log(1 + F.col("n") / (SMOOTHING * F.col("of") / float(max(n, 1))))
    return ChoiceModel(priors, cut_lineage(pairs.select("token", "value", weight.alias("weight"))), 1.0)


def fit_choice(labels: DataFrame, seen: DataFrame, among: int = 1) -> ChoiceModel:
    """Fit on (id, label) and (id, token) rows; the trust is the one that puts most held-back labels ``among`` the first values."""
    back = unit_hash(5, "id") < HELD_BACK
    trial = _count(labels.filter(~back), seen)
    truth = labels.filter(back).select("id", "label")
    evidence = cut_lineage(trial.evidence(seen.join(truth.select("id"), "id", "left_semi")))
    hits = {}
    for trust in TRUST:
        first = ranked(evidence, trust, among).join(truth, "id").filter(F.col("value") == F.col("label"))
        hits[trust] = first.count()
    model = _count(labels, seen)
    model.trust = max(TRUST, key=lambda t: (hits[t], -t))
    return model
