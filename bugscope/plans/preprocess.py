"""Jobs that land the raw tables and reconstruct report state.

Each job takes a session and an input folder and returns a DataFrame.
Jobs that own a table (reports, history, base, final) overwrite it in the
warehouse and return the stored copy.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bugscope.operators import lifecycle, refresh
from bugscope.plans.workspace import Workspace
from bugscope.schemas import ATTRS, HISTORY
from bugscope.session import cut_lineage
from bugscope.sources.parts import merge_parts, read_parts
from bugscope.sources.tables import create_tables, overwrite_table


def ingest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the report dump: one row per id; rows without an id go to a quarantine table."""
    ws = Workspace(spark, data_dir)
    raw = ws.table("reports")
    overwrite_table(lifecycle.rejected_reports(raw), ws.path("reports_rejected"))
    return overwrite_table(lifecycle.dedupe_reports(raw), ws.path("reports"))


def valid_changes(changes: DataFrame) -> DataFrame:
    """Change rows with a time, an id and a known attribute (repeats kept)."""
    ok = F.col("when_created").isNotNull() & F.col("id").isNotNull() & F.col("attr").isin(list(ATTRS))
    return changes.filter(ok)


def rejected_changes(changes: DataFrame) -> DataFrame:
    ok = F.col("when_created").isNotNull() & F.col("id").isNotNull() & F.col("attr").isin(list(ATTRS))
    return changes.filter(~F.coalesce(ok, F.lit(False)))


def ingest_change_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the eleven change logs as one history table partitioned by attribute.

    Rows without a time, an id or a known attribute go to a quarantine table;
    kept plus quarantined rows equal the input.
    """
    ws = Workspace(spark, data_dir)
    changes = ws.table("changes").select(*HISTORY.fieldNames())
    overwrite_table(rejected_changes(changes), ws.path("history_rejected"))
    stored = overwrite_table(valid_changes(changes), ws.path("history"), partition_by=["attr"])
    return stored.select(*HISTORY.fieldNames())


def base_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eligible reports: closed, first comment within ten minutes of filing."""
    ws = Workspace(spark, data_dir)
    base = lifecycle.base_reports(ws.table("reports"), ws.table("descriptions"))
    return overwrite_table(base, ws.path("base"))


def build_final_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and store the final table: state at creation and closure of each eligible report."""
    return Workspace(spark, data_dir).build_final()


def refresh_final_table(
    spark: SparkSession,
    data_dir: str,
    store: str,
    previous: Mapping[str, DataFrame] | None = None,
    touched: DataFrame | None = None,
) -> DataFrame:
    """Bring the final table stored in parts at ``store`` up to the current inputs of ``data_dir``.

    The touched ids are given (ids of newly landed rows) or found by comparing
    ``previous``, the input cut the stored table was built from, with the
    current tables. Only their rows and the rows of their reporters' other
    reports are recomputed, and only the parts that hold them are written; the store then equals a full rebuild.
    Returns the affected ids that are in the store, with whether each row changed.
    """
    ws = Workspace(spark, data_dir)
    current = {n: ws.table(n) for n in refresh.INPUTS}
    if touched is None:
        if previous is None:
            raise ValueError("give the touched ids or the previous input tables")
        touched = refresh.changed_ids(previous, current)
    touched = cut_lineage(touched.select("id").distinct())
    rows, affected = refresh.refreshed_rows(read_parts(spark, store), current, touched)
    affected = cut_lineage(affected)
    merge_parts(rows, store, gone=touched.filter("id is not null"))
    return affected


def create_empty_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the typed empty tables the jobs fill; existing tables are left as they are."""
    return create_tables(spark, Workspace(spark, data_dir).path("tables"))


def closed_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.closed_reports(Workspace(spark, data_dir).table("reports"))


def exclude_ids(spark: SparkSession, data_dir: str, ids: Iterable[int] | DataFrame = ()) -> DataFrame:
    return lifecycle.exclude_ids(Workspace(spark, data_dir).table("reports"), ids)


def clean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.clean_history(Workspace(spark, data_dir).table("changes"))


def attribute_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace(spark, data_dir)
    base = lifecycle.base_reports(ws.table("reports"), ws.table("descriptions"))
    return lifecycle.attribute_summary(base, ws.table("changes"))


def history_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    return lifecycle.history_ranks(Workspace(spark, data_dir).table("changes"))


def reporter_prior_count(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace(spark, data_dir)
    return lifecycle.reporter_prior_count(lifecycle.base_reports(ws.table("reports"), ws.table("descriptions")))
