"""Reading input tables with declared schemas, and writing derived tables.

An input folder holds one Parquet table per name (``<dir>/<name>.parquet``,
a file or a folder of part files). Derived tables are Parquet folders
under a warehouse folder.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bugscope.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``data_dir`` with its declared schema."""
    schema = TABLES[name]
    df = spark.read.schema(schema).parquet(table_path(data_dir, name))
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed Parquet table."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")))


def set_complete(spark: SparkSession, path: str, done: bool, inputs: str = "") -> None:
    """Record whether the model folder ``path`` is whole, and of which inputs; set it to False before writing and to True after."""
    spark.createDataFrame([(done, inputs)], "done boolean, inputs string").write.mode("overwrite").parquet(f"{path}/complete")


def is_complete(spark: SparkSession, path: str, inputs: str = "") -> bool:
    """True when the model folder ``path`` was written to its end from the same inputs, by this or any earlier process."""
    marker = f"{path}/complete"
    if not table_exists(spark, marker):
        return False
    row = spark.read.schema("done boolean, inputs string").parquet(marker).first()
    return bool(row.done) and (row.inputs or "") == inputs


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """A digest of the names, sizes and times of the files under ``paths``; it changes when a table does."""
    jvm, seen = spark.sparkContext._jvm, []
    for path in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        files = fs.listFiles(hpath, True) if fs.exists(hpath) else None
        while files and files.hasNext():
            f = files.next()
            seen.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(seen)).encode()).hexdigest()


def overwrite_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the stored table."""
    # Derived tables are mostly texts and n-grams, which this makes a good deal smaller than the default.
    w = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def append_rows(df: DataFrame, path: str) -> None:
    """Append ``df`` to the table at ``path`` (created when missing)."""
    df.write.mode("append").parquet(path)


def create_tables(spark: SparkSession, warehouse: str, names: Sequence[str] = ("reports", "history", "descriptions", "duplicates", "duplicate_eval")) -> DataFrame:
    """Create typed empty tables under ``warehouse``; existing tables are left untouched.

    Returns one row per table: name, path, and whether it was created now.
    """
    rows = []
    for name in names:
        path = os.path.join(warehouse, name)
        existed = table_exists(spark, path)
        if not existed:
            spark.createDataFrame([], TABLES[name]).write.mode("ignore").parquet(path)
        rows.append((name, path, not existed))
    return spark.createDataFrame(rows, "name string, path string, created boolean")
