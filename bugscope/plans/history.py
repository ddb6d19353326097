"""Jobs over the change log as a history: moves, backlog, past states, track records and time to resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bugscope.operators import flows, survival, versions
from bugscope.plans.workspace import Workspace
from bugscope.sources.tables import overwrite_table


def reassignment_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Between which values reports are moved, how often, and how long the old value had held."""
    return flows.reassignment_flows(Workspace(spark, data_dir).table("changes"))


def monthly_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open reports per product at each month's end, with those that entered and left during the month."""
    return flows.monthly_backlog(Workspace(spark, data_dir).table("changes"))


def build_report_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change log as a stored table of unbroken states, so that any past moment can be looked up."""
    ws = Workspace(spark, data_dir)
    return overwrite_table(versions.report_versions(ws.table("changes")), ws.path("versions"))


def reporter_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many reports each report's reporter had filed before, and how those had turned out by then."""
    ws = Workspace(spark, data_dir)
    return versions.reporter_track_record(ws.table("reports"), ws.table("changes"), ws.table("new_reports"))


def resolution_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, the share of reports still open after a day, a week, a month and a year."""
    return survival.resolution_survival(Workspace(spark, data_dir).table("changes"))
