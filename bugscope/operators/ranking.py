"""Rank-like counts that stay balanced when one key holds a large share of rows.

A plain ``rank() OVER (PARTITION BY key ORDER BY t)`` sends every row of a
key to one task. Here rows are first collapsed to distinct ``(key, t)``
with counts (map-side partial aggregation), then ``t`` is cut into coarse
buckets: prefix sums run over the small per-bucket table (bounded by the
number of buckets per key) and, within a bucket, over one key's rows of
that bucket only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def prefix_counts(df: DataFrame, keys: Sequence[str], order: str, bucket: Column) -> DataFrame:
    """Distinct ``(keys, order)`` rows of ``df`` with four counts.

    ``n_at``: rows with this key and order value; ``n_before``: rows of the
    key with a strictly smaller order value; ``n_key``: rows of the key.
    ``bucket`` must be a non-decreasing function of ``order``. Rows with a
    NULL key or order value are left out.
    """
    keys = list(keys)
    valid = df
    for k in keys + [order]:
        valid = valid.filter(F.col(k).isNotNull())
    at = valid.withColumn("_bucket", bucket).groupBy(*keys, order, "_bucket").agg(F.count(F.lit(1)).alias("n_at"))
    per_bucket = at.groupBy(*keys, "_bucket").agg(F.sum("n_at").alias("_n_bucket"))
    key_w = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    per_bucket = per_bucket.select(
        *keys,
        "_bucket",
        F.coalesce(
            F.sum("_n_bucket").over(key_w.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_before_bucket"),
        F.sum("_n_bucket").over(key_w).alias("n_key"),
    )
    in_bucket_w = Window.partitionBy(*keys, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    at = at.withColumn("_before_in_bucket", F.coalesce(F.sum("n_at").over(in_bucket_w), F.lit(0)))
    return at.join(per_bucket, keys + ["_bucket"]).select(
        *keys,
        order,
        F.col("n_at").cast("long").alias("n_at"),
        (F.col("_before_bucket") + F.col("_before_in_bucket")).cast("long").alias("n_before"),
        F.col("n_key").cast("long").alias("n_key"),
    )


def prefix_sums(df: DataFrame, keys: Sequence[str], order: str, bucket: Column, values: Sequence[str]) -> DataFrame:
    """Distinct ``(keys, order)`` rows of ``df`` with two sums of each of ``values``.

    ``<value>`` sums the rows with this key and order value, ``<value>_before`` those of the key with a
    strictly smaller order value. ``bucket`` must be a non-decreasing function of ``order``.
    """
    at = df.withColumn("_bucket", bucket).groupBy(*keys, "_bucket", order).agg(*[F.sum(v).alias(v) for v in values])

    def before(v: str, part: Sequence[str], by: str) -> Column:
        w = Window.partitionBy(*part).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(v).over(w), F.lit(0))

    buckets = at.groupBy(*keys, "_bucket").agg(*[F.sum(v).alias(v) for v in values])
    buckets = buckets.select(*keys, "_bucket", *[before(v, keys, "_bucket").alias(f"_{v}") for v in values])
    at = at.select("*", *[before(v, [*keys, "_bucket"], order).alias(f"{v}_before") for v in values])
    sums = [c for v in values for c in (F.col(v), (F.col(f"{v}_before") + F.col(f"_{v}")).alias(f"{v}_before"))]
    return at.join(buckets, [*keys, "_bucket"]).select(*keys, order, *sums)


def day_bucket(micros_col: str) -> Column:
    """Day number of a microsecond timestamp column."""
    return F.floor(F.col(micros_col) / F.lit(DAY_MICROS))


def global_row_index(df: DataFrame, order: str, buckets: int = 1024) -> DataFrame:
    """Add ``row_index`` (0-based position in ascending ``order``) to rows with distinct, non-NULL ``order``.

    Avoids an unpartitioned window: rows are numbered within ``order`` ranges
    and the running totals of the small table of range counts are added.
    """
    bounds = df.agg(F.min(order).alias("lo"), F.max(order).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return df.withColumn("row_index", F.lit(None).cast("long")).limit(0)
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    width = max(1, (hi - lo) // buckets + 1)
    bucket = F.floor((F.col(order) - F.lit(lo)) / F.lit(width))
    counted = prefix_counts(df.select(order), [], order, bucket)
    return df.join(counted.select(order, F.col("n_before").alias("row_index")), order)
