"""Bounded samples of labelled rows, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(rows: DataFrame, label: str, per_label: int, key: Column, seed: int = 11) -> DataFrame:
    """About ``per_label`` rows of each label, or all where there are fewer; NULL labels are left out.

    Rows are kept by a hash of ``key``, so the choice does not depend on how the table is stored.
    """
    rows = rows.filter(F.col(label).isNotNull())
    shares = rows.groupBy(F.col(label).alias("_label")).agg((F.lit(float(per_label)) / F.count(F.lit(1))).alias("_share"))
    place = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    # One row per label, of which a classifier holds far more than this in memory.
    return rows.join(F.broadcast(shares), F.col(label) == F.col("_label")).filter(place < F.col("_share")).drop("_label", "_share")


def held_out(key: Column) -> Column:
    """The fifth of all keys that no model may learn from; NULL keys are not held out."""
    return F.coalesce(F.crc32(key.cast("string")) % 5 == 0, F.lit(False))
