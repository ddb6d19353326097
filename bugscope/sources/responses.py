"""Parsing stored tracker API answers and loading them incrementally.

Answers were fetched per report and stored raw, so they include error pages,
cut-off JSON, error objects, empty lists and answers about another report.
Parsing keeps every request: good ones become rows, bad ones carry a reason.
Loads are resumable: pending ids are recomputed from what is stored, so a
rerun (or a run after a crash) appends only what is still missing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bugscope.functions.time import parse_api_time, shift_hours

COMMENTS_SCHEMA = "struct<bugs: map<string, struct<comments: array<struct<creation_time: string, raw_text: string>>>>>"

# The API reports times 9 hours ahead of the tracker's wall time.
API_CLOCK_OFFSET_HOURS = -9

COMMENT_URL = "https://tracker.example.org/rest/bug/{id}/comment"
DUPE_OF_URL = "https://tracker.example.org/rest/bug/{id}?include_fields=dupe_of"


def parse_first_comment(
    responses: DataFrame, clock_offset_hours: int = API_CLOCK_OFFSET_HOURS, keep: tuple[str, ...] = ()
) -> DataFrame:
    """One row per 'comments' request: the first comment, or a reason why there is none.

    ``keep`` names input columns (such as ``fetched_at``) to carry along.

    Reasons: ``not_json`` (body does not parse), ``wrong_id`` (the answer is
    about other reports), ``no_comments`` (no comment list, or an empty one),
    ``bad_time`` (the first comment's time is not 'YYYY-MM-DD[T ]HH:MM:SSZ').
    """
    r = responses.filter(F.col("kind") == "comments")
    valid = F.try_parse_json(F.col("body")).isNotNull()
    bugs = F.from_json(F.col("body"), COMMENTS_SCHEMA)["bugs"]
    entry = F.try_element_at(bugs, F.col("id").cast("string"))
    comments = entry["comments"]
    first = F.get(comments, 0)
    created = parse_api_time(first["creation_time"])
    parsed = r.select(
        "request_id",
        "id",
        *keep,
        valid.alias("_valid"),
        bugs.alias("_bugs"),
        entry.isNull().alias("_no_entry"),
        comments.alias("_comments"),
        created.alias("_created"),
        first["raw_text"].alias("_text"),
    )
    reason = (
        F.when(~F.col("_valid"), F.lit("not_json"))
        .when(F.col("_no_entry") & (F.coalesce(F.size("_bugs"), F.lit(0)) > 0), F.lit("wrong_id"))
        .when(F.coalesce(F.size("_comments"), F.lit(0)) <= 0, F.lit("no_comments"))
        .when(F.col("_created").isNull(), F.lit("bad_time"))
    )
    good = reason.isNull()
    return parsed.select(
        "request_id",
        "id",
        F.when(good, shift_hours("_created", clock_offset_hours)).alias("when_created"),
        F.when(good, F.col("_text")).alias("descr"),
        reason.alias("reason"),
        *keep,
    )


def parse_duplicate_link(responses: DataFrame) -> DataFrame:
    """One row per 'dupe_of' request: the linked original, with ``ok`` false for unusable answers.

    A JSON null link is kept (ok, NULL original); a missing key, an empty or
    absent list, or a body that is not JSON is rejected.
    """
    r = responses.filter(F.col("kind") == "dupe_of")
    v = F.try_parse_json(F.col("body"))
    first = F.try_variant_get(v, "$.bugs[0]", "map<string,variant>")
    has_key = F.coalesce(F.map_contains_key(first, F.lit("dupe_of")), F.lit(False))
    target = F.try_variant_get(v, "$.bugs[0].dupe_of", "bigint")
    return r.select(
        "request_id",
        "id",
        F.when(has_key, target).alias("duplicate_of_id"),
        has_key.alias("ok"),
    )


def rejection_reason_of_link(responses: DataFrame) -> DataFrame:
    """Rejected 'dupe_of' requests with a reason (not_json, no_bugs, missing_key)."""
    r = responses.filter(F.col("kind") == "dupe_of")
    v = F.try_parse_json(F.col("body"))
    size = F.coalesce(F.size(F.try_variant_get(v, "$.bugs", "array<variant>")), F.lit(0))
    first = F.try_variant_get(v, "$.bugs[0]", "map<string,variant>")
    reason = (
        F.when(v.isNull(), F.lit("not_json"))
        .when(size <= 0, F.lit("no_bugs"))
        .when(~F.coalesce(F.map_contains_key(first, F.lit("dupe_of")), F.lit(False)), F.lit("missing_key"))
    )
    return r.select("request_id", "id", "fetched_at", reason.alias("reason")).filter(F.col("reason").isNotNull())


def _latest_per_id(parsed: DataFrame, responses: DataFrame, value_cols: list[str]) -> DataFrame:
    """Per id, the parsed values of the latest good answer (by fetched_at, then request_id).

    A single aggregate with a struct maximum: combined map-side, so a report
    with many retries is not gathered in one task.
    """
    joined = parsed.join(responses.select("request_id", "fetched_at"), "request_id")
    best = joined.groupBy("id").agg(F.max(F.struct("fetched_at", "request_id", *value_cols)).alias("b"))
    return best.select("id", *[F.col(f"b.{c}").alias(c) for c in value_cols])


def pending_description_ids(reports: DataFrame, described: Iterable[DataFrame], deny: Iterable[int] = ()) -> DataFrame:
    """Distinct report ids with no description row in any of ``described``, minus a deny-list."""
    ids = reports.select("id").filter(F.col("id").isNotNull()).distinct()
    for d in described:
        ids = ids.join(d.select("id"), "id", "left_anti")
    deny_list = [int(i) for i in deny if i is not None]
    if deny_list:
        ids = ids.filter(~F.col("id").isin(deny_list))
    return ids


def pending_link_ids(final: DataFrame, linked: Iterable[DataFrame]) -> DataFrame:
    """Final-table reports resolved as duplicate with no link row in any of ``linked``."""
    ids = final.filter(F.col("resolution_final") == "duplicate").select("id")
    for d in linked:
        ids = ids.join(d.select("id"), "id", "left_anti")
    return ids


def limit_ids(ids: DataFrame, limit: int | None) -> DataFrame:
    """Ids ascending; with ``limit``, only the first ``limit`` (a work batch)."""
    ordered = ids.orderBy("id")
    return ordered.limit(limit) if limit is not None else ordered


def new_descriptions(pending: DataFrame, responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows to append for pending ids, and the rejected answers about those ids."""
    answers = responses.join(pending, "id", "left_semi")
    parsed = parse_first_comment(answers)
    good = parsed.filter(F.col("reason").isNull())
    rows = _latest_per_id(good, answers, ["when_created", "descr"])
    rejected = parsed.filter(F.col("reason").isNotNull()).select("request_id", "id", "reason")
    return rows.select("id", "when_created", "descr"), rejected


def new_links(pending: DataFrame, responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Link rows to append for pending ids, and the rejected answers about those ids."""
    answers = responses.join(pending, "id", "left_semi")
    parsed = parse_duplicate_link(answers)
    good = parsed.filter(F.col("ok"))
    rows = _latest_per_id(good, answers, ["duplicate_of_id"])
    rejected = rejection_reason_of_link(answers).select("request_id", "id", "reason")
    return rows.select("id", "duplicate_of_id"), rejected


def request_urls(ids: DataFrame, kind: str, template: str) -> DataFrame:
    """The request address of each id: ``template`` with '{id}' replaced by the decimal id."""
    before, _, after = template.partition("{id}")
    return ids.select("id", F.lit(kind).alias("kind"), F.concat(F.lit(before), F.col("id").cast("string"), F.lit(after)).alias("url"))

