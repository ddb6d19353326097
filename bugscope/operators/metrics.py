"""Held-out quality of the severity and priority classifiers.

All metrics are aggregates over (id, label, prediction) rows: a confusion
count per (label, prediction) and its margins. The confusion table is
bounded by classes squared, so only it is combined after the partial
aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bugscope.schemas import SEVERITY_SCALE


def classification_report(predictions: DataFrame) -> DataFrame:
    """(class, precision, recall, f1, support) per class in binary order, then a 'weighted avg' row.

    0/0 is 0. The weighted row averages by support and its support is the row count.
    """
    labels = predictions.select(F.col("label").alias("class"))
    preds = predictions.select(F.col("prediction").alias("class"))
    classes = labels.unionByName(preds).distinct()
    support = predictions.groupBy(F.col("label").alias("class")).agg(F.count(F.lit(1)).alias("support"))
    predicted = predictions.groupBy(F.col("prediction").alias("class")).agg(F.count(F.lit(1)).alias("predicted"))
    hits = (
        predictions.filter(F.col("label") == F.col("prediction"))
        .groupBy(F.col("label").alias("class"))
        .agg(F.count(F.lit(1)).alias("hits"))
    )
    j = classes.join(support, "class", "left").join(predicted, "class", "left").join(hits, "class", "left").fillna(
        0, subset=["support", "predicted", "hits"]
    )
    p = F.coalesce(F.try_divide(F.col("hits").cast("double"), F.col("predicted")), F.lit(0.0))
    r = F.coalesce(F.try_divide(F.col("hits").cast("double"), F.col("support")), F.lit(0.0))
    per = j.select("class", p.alias("precision"), r.alias("recall"), F.col("support").cast("long"))
    per = per.withColumn(
        "f1",
        F.coalesce(
            F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")), F.lit(0.0)
        ),
    ).select("class", "precision", "recall", "f1", "support")
    total = per.agg(
        F.lit("weighted avg").alias("class"),
        F.try_divide(F.sum(F.col("precision") * F.col("support")), F.sum("support")).alias("precision"),
        F.try_divide(F.sum(F.col("recall") * F.col("support")), F.sum("support")).alias("recall"),
        F.try_divide(F.sum(F.col("f1") * F.col("support")), F.sum("support")).alias("f1"),
        F.sum("support").cast("long").alias("support"),
    )
    ordered = per.withColumn("_o", F.lit(0)).unionByName(total.withColumn("_o", F.lit(1)))
    return ordered.orderBy("_o", "class").drop("_o")


def accuracy(predictions: DataFrame) -> DataFrame:
    """(n, accuracy): share of rows whose prediction equals the label; NULL when there is no row."""
    return predictions.agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.try_divide(F.count_if(F.col("prediction") == F.col("label")).cast("double"), F.count(F.lit(1))).alias("accuracy"),
    )


def off_by_one_accuracy(predictions: DataFrame, scale: Sequence[str] = SEVERITY_SCALE) -> DataFrame:
    """(n, exact, within_one) over rows whose label and prediction are both on ``scale``."""
    order = F.array(*[F.lit(v) for v in scale])
    a = F.array_position(order, F.col("label"))
    b = F.array_position(order, F.col("prediction"))
    kept = predictions.select(a.alias("a"), b.alias("b")).filter((F.col("a") > 0) & (F.col("b") > 0))
    n = F.count(F.lit(1))
    return kept.agg(
        n.cast("long").alias("n"),
        F.try_divide(F.count_if(F.col("a") == F.col("b")).cast("double"), n).alias("exact"),
        F.try_divide(F.count_if(F.abs(F.col("a") - F.col("b")) <= 1).cast("double"), n).alias("within_one"),
    )


def least_confidence(rows: DataFrame) -> float:
    """The confidence from which a prediction should replace the usual answer; infinite where that never pays.

    ``rows`` (confidence, right, usual_right) are held-back rows with 0/1 columns. The gain must exceed
    what chance would give, one standard error.
    """
    bins = rows.filter("right <> usual_right").groupBy(F.floor(F.col("confidence") * 200).alias("bin")).agg(
        F.sum(F.col("right") - F.col("usual_right")).alias("gain"), F.count(F.lit(1)).alias("n")
    )
    # At most 201 rows.
    best, least, gain, n = 0.0, float("inf"), 0, 0
    for r in sorted(bins.collect(), key=lambda r: -r.bin):
        gain, n = gain + r.gain, n + r.n
        if gain - n**0.5 > best:
            best, least = gain - n**0.5, r.bin / 200
    return least
