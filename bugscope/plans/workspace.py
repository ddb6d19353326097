"""Inputs and stored tables of the jobs run over one input folder."""

from __future__ import annotations

import os
import threading

from pyspark.sql import DataFrame, SparkSession

from bugscope.operators import lifecycle
from bugscope.session import warehouse_dir
from bugscope.sources.tables import fingerprint, overwrite_table, read_table, table_exists, table_path

_LOCK = threading.Lock()
_BUILT: set[str] = set()


class Workspace:
    """The input tables of ``data_dir`` and the warehouse folder of its derived tables.

    The final table is stored once per process and read back by the jobs that
    need it, which cuts their lineage at a table every executor can read.
    """

    def __init__(self, spark: SparkSession, data_dir: str, warehouse: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.warehouse = warehouse or warehouse_dir(spark, data_dir)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def fingerprint(self, names: tuple[str, ...] = ("reports", "changes", "descriptions", "dupe_links")) -> str:
        """A digest of the input files that models are trained on."""
        return fingerprint(self.spark, [table_path(self.data_dir, n) for n in names])

    def path(self, *parts: str) -> str:
        return os.path.join(self.warehouse, *parts)

    def build_final(self) -> DataFrame:
        """Rebuild the final table from the inputs and store it."""
        final = lifecycle.final_table(self.table("reports"), self.table("changes"), self.table("descriptions"))
        stored = overwrite_table(final, self.path("final"))
        with _LOCK:
            _BUILT.add(self.path("final"))
        return stored

    def final(self) -> DataFrame:
        """The stored final table, built on first use in this process."""
        path = self.path("final")
        with _LOCK:
            ready = path in _BUILT and table_exists(self.spark, path)
        if ready:
            return self.spark.read.parquet(path)
        return self.build_final()

    def stored(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def has(self, name: str) -> bool:
        return table_exists(self.spark, self.path(name))
