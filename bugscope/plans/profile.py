"""Profiling jobs over the final table.

The profiled set drops reports filed as enhancements and reads the old
'--' priority as empty; the audits (mismatches) see the whole final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bugscope.operators import profile as P
from bugscope.plans.workspace import Workspace
from bugscope.sources.tables import overwrite_table


def _profiled(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.profiled_set(Workspace(spark, data_dir).final())


def _durations(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.resolution_duration(_profiled(spark, data_dir))


def resolution_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.resolution_mismatches(Workspace(spark, data_dir).final())


def status_mismatch_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.status_mismatch_count(Workspace(spark, data_dir).final())


def drop_enhancements(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.drop_enhancements(Workspace(spark, data_dir).final()).select("id", "severity_init", "severity_final")


def unify_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.unify_priority(Workspace(spark, data_dir).final()).select("id", "priority_init", "priority_final")


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.date_range(_profiled(spark, data_dir))


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.numeric_profile(_profiled(spark, data_dir))


def reassignment_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.reassignment_rates(_profiled(spark, data_dir))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.distinct_counts(_profiled(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.value_counts(_profiled(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.top_products(_profiled(spark, data_dir))


def top_product_reassignment(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.top_product_reassignment(_profiled(spark, data_dir))


def resolution_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.resolution_distribution(_profiled(spark, data_dir))


def resolution_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return _durations(spark, data_dir)


def duration_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.duration_profile(_durations(spark, data_dir))


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.duration_histogram(_durations(spark, data_dir))


def duration_bin_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.duration_bin_counts(_durations(spark, data_dir))


def default_value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.default_value_shares(P.unify_priority(Workspace(spark, data_dir).final()))


def product_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.product_profile(_profiled(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.approx_duration_quantiles(_durations(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace(spark, data_dir)
    return P.approx_distinct_counts(ws.table("reports"), ws.table("changes"))


def profile_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole profile and store each figure; returns an index of the stored tables."""
    ws = Workspace(spark, data_dir)
    final = ws.final()
    profiled = P.profiled_set(final)
    durations = P.resolution_duration(profiled)
    figures = {
        "resolution_mismatches": P.resolution_mismatches(final),
        "status_mismatch_count": P.status_mismatch_count(final),
        "date_range": P.date_range(profiled),
        "numeric_profile": P.numeric_profile(profiled),
        "reassignment_rates": P.reassignment_rates(profiled),
        "distinct_counts": P.distinct_counts(profiled),
        "value_counts": P.value_counts(profiled),
        "top_products": P.top_products(profiled),
        "top_product_reassignment": P.top_product_reassignment(profiled),
        "resolution_distribution": P.resolution_distribution(profiled),
        "duration_profile": P.duration_profile(durations),
        "duration_histogram": P.duration_histogram(durations),
        "duration_bin_counts": P.duration_bin_counts(durations),
        "product_profile": P.product_profile(profiled),
    }
    rows = []
    for name, df in figures.items():
        stored = overwrite_table(df, ws.path("profile", name))
        rows.append((name, ws.path("profile", name), stored.count()))
    return spark.createDataFrame(rows, "figure string, path string, rows bigint")
