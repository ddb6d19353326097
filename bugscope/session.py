"""Spark session settings and the shared storage folder.

Jobs cut lineage and store derived tables and models under the folder the
cluster names in ``spark.checkpoint.dir``: it is shared by all executors, so
a lost executor never loses a materialised step.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Driver heap for sessions this library starts; it only applies before the JVM starts.
    "spark.driver.memory": "8g",
}


def build_session(master: str | None = None, app_name: str = "bugscope", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume (UTC wall time, AQE)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**SESSION_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the cluster names none: a machine-local fallback would break
    as soon as an executor is lost.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.removeprefix("file:")


def warehouse_dir(spark: SparkSession, data_dir: str) -> str:
    """Folder for the tables and models derived from one input folder."""
    # A relative path is resolved by its own file system.
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(data_dir)
    whole = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()
    digest = hashlib.sha1(whole.encode()).hexdigest()[:12]
    return os.path.join(checkpoint_root(spark), "bugscope", digest)


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job (stream checkpoints, scratch tables)."""
    return os.path.join(checkpoint_root(spark), "bugscope-runs", f"{name}-{uuid.uuid4().hex[:12]}")


def shuffled(df: DataFrame) -> DataFrame:
    """``df``, never broadcast in joins.

    Spark guesses the size of words or shingles from that of the compressed files they came from, which can be far
    too little, and would gather such a table in the driver.
    """
    return df.hint("merge")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return it with a short plan."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
