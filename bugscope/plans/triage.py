"""Triage of newly submitted reports.

A new report is normalised into model-input shape, given a severity and a
priority by the stored stacked models, and compared with every final-table
report of its product that was open when it was submitted; the three
best-scoring ones are its likely originals. The whole table of new reports is
scored in one plan, so the same code serves a batch or each micro-batch of a
stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bugscope.functions.text import norm
from bugscope.models.pairs import DuplicateModel
from bugscope.models.stacking import StackedModel
from bugscope.operators import duplicates as DP
from bugscope.plans import duplicates as DJ
from bugscope.plans import models as MJ
from bugscope.plans.workspace import Workspace
from bugscope.session import run_dir
from bugscope.sources.tables import overwrite_table

# Values the submission form does not carry: version when missing, and the
# reporter's prior report count.
DEFAULT_VERSION = "trunk"
DEFAULT_PRIOR_REPORTS = 7
TOP_N = 3


def normalize_request(new_reports: DataFrame) -> DataFrame:
    """New reports in model-input shape: fields normalised, absent version and prior count defaulted."""
    version = norm("version")
    return new_reports.select(
        "id",
        "opening",
        F.lit(DEFAULT_PRIOR_REPORTS).cast("long").alias("reporter_bug_cnt"),
        norm("assignee").alias("assigned_to_init"),
        norm("cc").alias("cc_init"),
        norm("product").alias("product_init"),
        F.when(version == "", F.lit(DEFAULT_VERSION)).otherwise(version).alias("version_init"),
        norm("component").alias("component_init"),
        norm("op_sys").alias("op_sys_init"),
        norm("descr").alias("desc_init"),
        norm("short_desc").alias("short_desc_init"),
    )


def triage(
    new_reports: DataFrame,
    final: DataFrame,
    severity: StackedModel,
    priority: StackedModel,
    duplicate: DuplicateModel,
    n: int = TOP_N,
) -> DataFrame:
    """(id, priority, severity, duplicates) for every new report."""
    rows = normalize_request(new_reports)
    sev = severity.predict(rows).select("id", F.col("prediction").alias("severity"))
    pri = priority.predict(rows).select("id", F.upper("prediction").alias("priority"))
    queries = (
        new_reports.filter(F.col("product").isNotNull() & F.col("opening").isNotNull())
        .select("id")
        .join(rows, "id")
        .select(F.col("id").alias("query_id"), F.col("product_init").alias("product"), F.col("opening").alias("t"))
    )
    pairs = DP.open_candidates(final, queries).select(F.col("query_id").alias("id"), F.col("id").alias("duplicate_of_id"))
    cols = ("id", "component_init", "reporter", "op_sys_init", "desc_init", "short_desc_init")
    sides = final.select(*cols).unionByName(
        rows.join(new_reports.select("id", "reporter"), "id").select(*cols)
    )
    # Stored, since scoring joins it on id with tables that are partitioned in another way.
    sides = overwrite_table(sides, run_dir(final.sparkSession, "triage-sides"))
    best = DP.top_n_duplicates(duplicate.score(pairs, sides), n)
    titles = final.select(F.col("id").alias("duplicate_of_id"), "short_desc_init")
    lists = (
        best.join(titles, "duplicate_of_id")
        .groupBy("id")
        .agg(F.sort_array(F.collect_list(F.struct("rank", "duplicate_of_id", "short_desc_init"))).alias("_best"))
        .select(
            "id",
            F.transform(
                "_best", lambda b: F.struct(b["duplicate_of_id"].alias("id"), b["short_desc_init"].alias("short_desc_init"))
            ).alias("duplicates"),
        )
    )
    empty = F.array().cast("array<struct<id:bigint,short_desc_init:string>>")
    return (
        new_reports.select("id")
        .join(pri, "id", "left")
        .join(sev, "id", "left")
        .join(lists, "id", "left")
        .select("id", "priority", "severity", F.coalesce(F.col("duplicates"), empty).alias("duplicates"))
    )


def loaded_models(spark: SparkSession, data_dir: str) -> tuple[StackedModel, StackedModel, DuplicateModel]:
    """The stored severity, priority and duplicate models (trained first when absent)."""
    return (
        MJ.stacked_model(spark, data_dir, "severity"),
        MJ.stacked_model(spark, data_dir, "priority"),
        DJ.duplicate_model(spark, data_dir),
    )


def normalize_request_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_request(Workspace(spark, data_dir).table("new_reports"))


def triage_new_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the table of new reports and store the triage table."""
    ws = Workspace(spark, data_dir)
    sev, pri, dup = loaded_models(spark, data_dir)
    scored = triage(ws.table("new_reports"), ws.final(), sev, pri, dup)
    return overwrite_table(scored, ws.path("triage"))
