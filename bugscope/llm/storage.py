"""Intermediate tables of a run, kept in the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bugscope.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh table of this run and read it back.

    Cuts the plan at data that outlives any executor, and gives later joins
    their own shuffles, which adaptive execution can split on hot keys.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of the corpus in ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
