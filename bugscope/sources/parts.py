"""Stored tables split by a hash of ``id``, of which a merge rewrites only the parts that it touches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bugscope.session import cut_lineage

PARTS = 64


def _part(n: int) -> Column:
    return F.pmod(F.hash("id"), F.lit(n)).cast("int").alias("part")


def _write(rows: DataFrame, numbers: DataFrame, path: str, mode: str) -> None:
    # Each part keeps a row without an id, so that one that loses all its rows is replaced as well.
    rows = rows.unionByName(numbers, allowMissingColumns=True).hint("rebalance", "part")
    rows.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy("part").parquet(path)


def write_parts(rows: DataFrame, path: str, parts: int = PARTS) -> None:
    """Write ``rows``, all with an id, as a new table of ``parts`` parts, replacing one at ``path``."""
    numbers = rows.sparkSession.range(parts).select(F.col("id").cast("int").alias("part"))
    _write(rows.withColumn("part", _part(parts)), numbers, path, "static")


def read_parts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).filter(F.col("id").isNotNull()).drop("part")


def merge_parts(rows: DataFrame, path: str, keys: Sequence[str] = ("id",), gone: DataFrame | None = None) -> None:
    """Put ``rows`` in the place of the stored rows with the same ``keys``, and take out those with a key in ``gone``.

    Files of other parts stay as they are. A merge that was cut short can be repeated.
    """
    spark = rows.sparkSession
    stored = spark.read.parquet(path)
    n = stored.filter(F.col("id").isNull()).count()
    rows = cut_lineage(rows.withColumn("part", _part(n)))
    replaced = rows.select(*keys) if gone is None else rows.select(*keys).unionByName(gone.select(*keys))
    replaced = cut_lineage(replaced.distinct())
    # At most one number per part.
    touched = [r.part for r in replaced.select(_part(n)).distinct().collect()]
    if not touched:
        return
    kept = stored.filter(F.col("id").isNotNull() & F.col("part").isin(touched)).join(replaced, list(keys), "left_anti")
    numbers = spark.createDataFrame([(p,) for p in touched], "part int")
    _write(cut_lineage(kept.select(*rows.columns).unionByName(rows)), numbers, path, "dynamic")
