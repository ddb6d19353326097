"""Jobs over stored API answers: parsing, pending work lists and resumable loads.

A load appends to a store folder: ``<store>/rows`` holds the rows added so
far (one sub-folder per load) and ``<store>/rejected`` the answers that
could not be used. Pending ids are always recomputed against the input table
plus ``<store>/rows``, so a rerun appends nothing twice and a load that
stopped half-way is simply run again.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bugscope.operators import audit
from bugscope.plans.workspace import Workspace
from bugscope.sources import responses as R
from bugscope.sources.dumps import split_dump_files
from bugscope.sources.tables import overwrite_table, table_exists


def _stored_rows(spark: SparkSession, store: str, schema: str) -> DataFrame:
    path = os.path.join(store, "rows")
    if table_exists(spark, path):
        return spark.read.schema(schema + ", load_id string").parquet(path)
    return spark.createDataFrame([], schema + ", load_id string")


def _append_load(rows: DataFrame, rejected: DataFrame, store: str, schema: str) -> DataFrame:
    load_id = uuid.uuid4().hex
    for df, name in ((rows, "rows"), (rejected, "rejected")):
        df.withColumn("load_id", F.lit(load_id)).write.mode("append").partitionBy("load_id").parquet(
            os.path.join(store, name)
        )
    spark = rows.sparkSession
    # A load without a good answer leaves no file to take a schema from.
    stored = spark.read.schema(f"{schema}, load_id string").parquet(os.path.join(store, "rows"))
    return stored.filter(F.col("load_id") == load_id)


def load_descriptions(
    reports: DataFrame, descriptions: DataFrame, responses: DataFrame, store: str, deny: Iterable[int] = ()
) -> DataFrame:
    """Append first comments for reports without one; returns the rows this load appended."""
    spark = reports.sparkSession
    schema = "id bigint, when_created timestamp_ntz, descr string"
    added = _stored_rows(spark, store, schema)
    pending = R.pending_description_ids(reports, [descriptions, added], deny)
    rows, rejected = R.new_descriptions(pending, responses)
    return _append_load(rows, rejected, store, schema).select("id", "when_created", "descr")


def load_duplicate_links(final: DataFrame, links: DataFrame, responses: DataFrame, store: str) -> DataFrame:
    """Append duplicate links for reports closed as duplicate without one; returns this load's rows."""
    spark = final.sparkSession
    schema = "id bigint, duplicate_of_id bigint"
    added = _stored_rows(spark, store, schema)
    pending = R.pending_link_ids(final, [links, added])
    rows, rejected = R.new_links(pending, responses)
    return _append_load(rows, rejected, store, schema).select("id", "duplicate_of_id")


def parse_first_comment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed comment answers; the unusable ones are also kept in a table of their own, with the reason."""
    ws = Workspace(spark, data_dir)
    parsed = R.parse_first_comment(ws.table("api_responses"))
    overwrite_table(parsed.filter(F.col("reason").isNotNull()).select("request_id", "id", "reason"), ws.path("rejected", "comments"))
    return parsed


def parse_duplicate_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed duplicate links; unusable answers are kept in a table of their own, with the reason."""
    ws = Workspace(spark, data_dir)
    answers = ws.table("api_responses")
    overwrite_table(R.rejection_reason_of_link(answers).select("request_id", "id", "reason"), ws.path("rejected", "dupe_of"))
    return R.parse_duplicate_link(answers)


def pending_descriptions(spark: SparkSession, data_dir: str, deny: Iterable[int] = (), limit: int | None = None) -> DataFrame:
    ws = Workspace(spark, data_dir)
    return R.limit_ids(R.pending_description_ids(ws.table("reports"), [ws.table("descriptions")], deny), limit)


def pending_duplicates(spark: SparkSession, data_dir: str, limit: int | None = None) -> DataFrame:
    ws = Workspace(spark, data_dir)
    return R.limit_ids(R.pending_link_ids(ws.final(), [ws.table("dupe_links")]), limit)


def request_url(
    spark: SparkSession, data_dir: str, comment_template: str = R.COMMENT_URL, link_template: str = R.DUPE_OF_URL
) -> DataFrame:
    """Request addresses of every pending id: comments for missing descriptions, links for missing duplicates."""
    ws = Workspace(spark, data_dir)
    comments = R.request_urls(R.pending_description_ids(ws.table("reports"), [ws.table("descriptions")]), "comments", comment_template)
    links = R.request_urls(R.pending_link_ids(ws.final(), [ws.table("dupe_links")]), "dupe_of", link_template)
    return comments.unionByName(links)


def enrich_descriptions(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Resumable load of first comments from stored answers; goes on where the last load into the same store ended."""
    ws = Workspace(spark, data_dir)
    store = store or ws.path("loads", "descriptions")
    return load_descriptions(ws.table("reports"), ws.table("descriptions"), ws.table("api_responses"), store)


def enrich_duplicate_links(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Resumable load of duplicate links from stored answers; goes on where the last load into the same store ended."""
    ws = Workspace(spark, data_dir)
    store = store or ws.path("loads", "dupe_links")
    return load_duplicate_links(ws.final(), ws.table("dupe_links"), ws.table("api_responses"), store)


def read_report_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the tracker's dump files as typed tables of reports and of updates, and return both as one.

    Bad files and updates without a time go to tables of their own.
    """
    ws = Workspace(spark, data_dir)
    reports, updates, bad = split_dump_files(ws.table("dump_files"))
    reports = overwrite_table(reports, ws.path("dump", "reports"))
    # Parsed once; most files are small and one is large, so rows are dealt out again.
    updates = overwrite_table(updates.hint("rebalance"), ws.path("dump", "updates"))
    overwrite_table(bad, ws.path("dump", "bad_files"))
    overwrite_table(updates.filter(F.col("when_created").isNull()), ws.path("dump", "untimed_updates"))
    history = overwrite_table(updates.filter(F.col("when_created").isNotNull()), ws.path("dump", "history"))
    rows = reports.withColumn("name", F.lit("reports")).unionByName(history.withColumnRenamed("attr", "name"), allowMissingColumns=True)
    return rows.select("name", "id", "opening", "reporter", "current_status", "current_resolution", "when_created", "what", "who")


def audit_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows of each source table break which rule; the rows themselves are kept in a table of their own."""
    ws = Workspace(spark, data_dir)
    tables = {name: ws.table(name) for name in audit.RULES}
    broken = [audit.broken_rules(name, rows, tables["reports"]) for name, rows in tables.items()]
    broken = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), broken)
    return audit.rule_counts(tables, overwrite_table(broken, ws.path("rejected", "source_rows")))
