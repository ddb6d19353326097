"""Structured Streaming jobs over tables that keep receiving rows.

Each job reads an input table as a file stream, keeps its state in a
checkpoint folder under the warehouse (so a stopped job resumes where it
left off), and writes its result table after every micro-batch. The jobs
here run with ``availableNow``: they process everything present and stop,
which is how a scheduler runs them periodically; pass ``trigger`` to keep
one running.

The aggregating jobs keep one row per key. A batch hands on the keys that it
changed, and only the parts of the result table that hold them are rewritten.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bugscope.functions.text import norm
from bugscope.plans import triage as TR
from bugscope.plans.workspace import Workspace
from bugscope.schemas import TABLES
from bugscope.sources.parts import merge_parts, read_parts, write_parts
from bugscope.sources.responses import parse_first_comment
from bugscope.sources.tables import table_exists, table_path


def read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Input table ``name`` as a file stream with its declared schema.

    A table stored as one file is read through its folder with a file-name
    filter, since a file stream source watches folders.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(TABLES[name])
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path) or ".")
    return reader.parquet(path)


def _run(query, trigger: dict | None):
    writer = query.trigger(**(trigger or {"availableNow": True}))
    handle = writer.start()
    if not trigger:
        handle.awaitTermination()
    return handle


def _keep_merged(spark: SparkSession, rows: DataFrame, path: str, keys: Sequence[str]):
    """A writer that merges the changed rows of each batch into the table at ``path``."""
    if not table_exists(spark, path):
        write_parts(spark.createDataFrame([], rows.schema), path)
    return rows.writeStream.outputMode("update").foreachBatch(lambda batch, _: merge_parts(batch, path, keys))


def report_state(changes: DataFrame) -> DataFrame:
    """(id, attr, n, last_when, value): update count, latest time and the greatest value at that time.

    Rows without a time are left out; a late row older than the latest only adds to the count.
    """
    ok = changes.filter(F.col("when_created").isNotNull() & F.col("id").isNotNull() & F.col("attr").isNotNull())
    agg = ok.groupBy("id", "attr").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.struct("when_created", norm("what").alias("what"))).alias("_last")
    )
    return agg.select(
        "id", "attr", F.col("n").cast("long"), F.col("_last.when_created").alias("last_when"), F.col("_last.what").alias("value")
    )


def current_first_comments(parsed: DataFrame) -> DataFrame:
    """Per id, the first comment of the good response fetched last (then the largest request id)."""
    good = parsed.filter(F.col("reason").isNull())
    best = good.groupBy("id").agg(F.max(F.struct("fetched_at", "request_id", "when_created", "descr")).alias("_b"))
    return best.select("id", F.col("_b.when_created").alias("when_created"), F.col("_b.descr").alias("descr"))


def stream_report_state(spark: SparkSession, data_dir: str, trigger: dict | None = None) -> DataFrame:
    """Keep each report's current attribute values and update counts from the change-log stream."""
    ws = Workspace(spark, data_dir)
    out, ck = ws.path("streams", "report_state", "table"), ws.path("streams", "report_state", "checkpoint")
    state = report_state(read_stream(spark, data_dir, "changes"))
    _run(_keep_merged(spark, state, out, ["id", "attr"]).option("checkpointLocation", ck), trigger)
    return read_parts(spark, out)


def stream_first_comments(spark: SparkSession, data_dir: str, trigger: dict | None = None) -> DataFrame:
    """Parse comment responses as they arrive; keep each report's current first comment.

    Bad responses are appended with their reason to a quarantine table by a
    second query over the same stream; they never replace a good answer.
    """
    ws = Workspace(spark, data_dir)
    base = ws.path("streams", "first_comments")
    parsed = parse_first_comment(read_stream(spark, data_dir, "api_responses"), keep=("fetched_at",))
    bad = parsed.filter(F.col("reason").isNotNull()).select("request_id", "id", "fetched_at", "reason")
    q_bad = (
        bad.writeStream.outputMode("append")
        .format("parquet")
        .option("path", os.path.join(base, "quarantine"))
        .option("checkpointLocation", os.path.join(base, "quarantine_checkpoint"))
    )
    _run(q_bad, trigger)
    out = os.path.join(base, "table")
    comments = current_first_comments(parsed.filter(F.col("id").isNotNull()))
    _run(_keep_merged(spark, comments, out, ["id"]).option("checkpointLocation", os.path.join(base, "checkpoint")), trigger)
    return read_parts(spark, out)


def stream_triage(spark: SparkSession, data_dir: str, trigger: dict | None = None) -> DataFrame:
    """Score new reports as they are submitted; each id is scored once, even across restarts.

    The models are loaded once when the stream starts. Each micro-batch keeps
    one row per id not yet in the triage table, scores them and appends.
    """
    ws = Workspace(spark, data_dir)
    base = ws.path("streams", "triage")
    out = os.path.join(base, "table")
    final = ws.final()
    sev, pri, dup = TR.loaded_models(spark, data_dir)
    cols = TABLES["new_reports"].fieldNames()

    def score(batch: DataFrame, batch_id: int) -> None:
        one = batch.groupBy("id").agg(F.min(F.struct(*[c for c in cols if c != "id"])).alias("_r"))
        rows = one.select("id", *[F.col(f"_r.{c}").alias(c) for c in cols if c != "id"])
        if table_exists(spark, out):
            rows = rows.join(spark.read.parquet(out).select("id"), "id", "left_anti")
        TR.triage(rows, final, sev, pri, dup).write.mode("append").parquet(out)

    query = read_stream(spark, data_dir, "new_reports").writeStream.foreachBatch(score).option(
        "checkpointLocation", os.path.join(base, "checkpoint")
    )
    _run(query, trigger)
    return spark.read.parquet(out)
