"""Report lifecycle: from raw reports and change logs to the final table.

The final table holds, per eligible report, the update count, the value at
filing and the value at closure of each of the eleven attributes. It is
built from one aggregate of the change log keyed by report id, so the log is
shuffled once and joins on id reuse that partitioning.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bugscope.functions.text import norm
from bugscope.functions.time import micros
from bugscope.operators.ranking import day_bucket, prefix_counts
from bugscope.schemas import ATTRS, CLOSED_STATUSES, final_table_columns

REPORT_COLUMNS = ("id", "opening", "reporter", "current_status", "current_resolution")


def _nulls_last(c: str) -> list[Column]:
    return [F.col(c).isNull(), F.col(c)]


def dedupe_reports(reports: DataFrame) -> DataFrame:
    """One row per non-NULL id.

    Whole repeated rows collapse; among differing rows of one id the earliest
    opening wins (NULL last), then the smallest status, resolution and
    reporter (NULL last). Runs as a partial aggregate, so a hot id is
    combined map-side.
    """
    key = F.struct(
        *_nulls_last("opening"),
        *_nulls_last("current_status"),
        *_nulls_last("current_resolution"),
        *_nulls_last("reporter"),
    )
    best = (
        reports.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min(F.struct(key.alias("k"), *[F.col(c) for c in REPORT_COLUMNS[1:]])).alias("r"))
    )
    return best.select("id", *[F.col(f"r.{c}").alias(c) for c in REPORT_COLUMNS[1:]])


def rejected_reports(reports: DataFrame) -> DataFrame:
    """Report rows that cannot be keyed (NULL id)."""
    return reports.filter(F.col("id").isNull())


def closed_reports(reports: DataFrame, statuses: Iterable[str] = CLOSED_STATUSES) -> DataFrame:
    """Rows whose raw status is exactly one of the closed statuses (case-sensitive)."""
    return reports.filter(F.col("current_status").isin(list(statuses)))


def exclude_ids(reports: DataFrame, ids: Iterable[int] | DataFrame) -> DataFrame:
    """Rows whose id is not in a deny-list (a list of ids or a one-column table of ids)."""
    if isinstance(ids, DataFrame):
        deny = ids.select(F.col(ids.columns[0]).cast("long").alias("id")).filter(F.col("id").isNotNull())
        return reports.join(deny.distinct(), "id", "left_anti").select(*reports.columns)
    deny_list = [int(i) for i in ids if i is not None]
    if not deny_list:
        return reports
    return reports.filter(F.coalesce(~F.col("id").isin(deny_list), F.lit(True)))


def first_descriptions(descriptions: DataFrame) -> DataFrame:
    """Per id the earliest description row (ties to the smallest text, NULL text last)."""
    first = (
        descriptions.filter(F.col("id").isNotNull() & F.col("when_created").isNotNull())
        .groupBy("id")
        .agg(F.min(F.struct("when_created", F.col("descr").isNull().alias("no_text"), "descr")).alias("d"))
    )
    return first.select("id", F.col("d.when_created").alias("desc_when"), F.col("d.descr").alias("desc_init"))


def eligible_reports(reports: DataFrame, descriptions: DataFrame, max_lag_minutes: int = 10) -> DataFrame:
    """Closed reports whose first comment came less than ``max_lag_minutes`` after filing.

    The test is one-sided (a comment logged before filing passes). Carries
    the earliest description as ``desc_init``.
    """
    r = closed_reports(dedupe_reports(reports))
    d = first_descriptions(descriptions)
    lag_ok = F.col("desc_when") < F.col("opening") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(max_lag_minutes))
    return r.join(d, "id").filter(lag_ok).select(*REPORT_COLUMNS, "desc_init")


def base_reports(reports: DataFrame, descriptions: DataFrame, max_lag_minutes: int = 10) -> DataFrame:
    """The eligible set: closed reports described within the lag, with their own columns."""
    return eligible_reports(reports, descriptions, max_lag_minutes).select(*REPORT_COLUMNS)


def clean_history(changes: DataFrame) -> DataFrame:
    """Change rows with a time, ``what`` normalised (lower, trimmed, NULL as ''), author dropped."""
    return changes.filter(F.col("when_created").isNotNull()).select(
        "attr", "id", "when_created", norm("what").alias("what")
    )


def _known_updates(changes: DataFrame) -> DataFrame:
    return changes.filter(
        F.col("when_created").isNotNull() & F.col("id").isNotNull() & F.col("attr").isin(list(ATTRS))
    ).select("id", "attr", "when_created", norm("what").alias("what"), micros("when_created").alias("t"))


def attribute_summary(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Per base report and attribute: update count, value at filing, final value and its time.

    ``initial_val`` is the greatest value among the earliest updates, kept
    only when that time equals the filing time; ``final_val`` is the greatest
    value among the latest updates. Greatest is binary string order.
    """
    agg = (
        _known_updates(changes)
        .groupBy("id", "attr")
        .agg(
            F.count(F.lit(1)).alias("count_val"),
            F.max(F.struct((-F.col("t")).alias("neg_t"), "what")).alias("first"),
            F.max(F.struct("when_created", "what")).alias("last"),
        )
    )
    grid = base.select("id", "opening", F.explode(F.array(*[F.lit(a) for a in ATTRS])).alias("attr"))
    j = grid.join(agg, ["id", "attr"], "left")
    initial = F.when(-F.col("first.neg_t") == micros("opening"), F.col("first.what")).otherwise(F.lit(""))
    return j.select(
        "id",
        "attr",
        F.coalesce(F.col("count_val"), F.lit(0)).cast("long").alias("count_val"),
        F.coalesce(initial, F.lit("")).alias("initial_val"),
        F.coalesce(F.col("last.what"), F.lit("")).alias("final_val"),
        F.col("last.when_created").alias("final_when"),
    )


def history_ranks(changes: DataFrame) -> DataFrame:
    """Every change row with its rank from first and from last within (id, attr).

    Ties share a rank; a NULL time ranks after every time. Computed from
    prefix counts, so no (id, attr) group is sorted in one task.
    """
    keyed = changes.withColumn("_t", micros("when_created"))
    counts = prefix_counts(keyed, ["id", "attr"], "_t", day_bucket("_t"))
    nulls = (
        keyed.filter(F.col("_t").isNull() & F.col("id").isNotNull() & F.col("attr").isNotNull())
        .groupBy("id", "attr")
        .agg(F.count(F.lit(1)).alias("_n_null"))
    )
    totals = counts.groupBy("id", "attr").agg(F.max("n_key").alias("_n_key"))
    per_key = totals.join(nulls, ["id", "attr"], "full")
    j = keyed.join(counts, ["id", "attr", "_t"], "left").join(per_key, ["id", "attr"], "left")
    n_key = F.coalesce(F.col("_n_key"), F.lit(0))
    n_null = F.coalesce(F.col("_n_null"), F.lit(0))
    has_t = F.col("_t").isNotNull()
    n_before = F.coalesce(F.col("n_before"), F.lit(0))
    n_at = F.coalesce(F.col("n_at"), F.lit(0))
    rank_first = F.when(has_t, n_before + 1).otherwise(n_key + 1)
    rank_last = F.when(has_t, n_key - n_before - n_at + n_null + 1).otherwise(F.lit(1))
    return j.select(
        "attr",
        "id",
        "when_created",
        "what",
        "who",
        rank_first.cast("int").alias("rank_first"),
        rank_last.cast("int").alias("rank_last"),
    )


def reporter_prior_count(base: DataFrame) -> DataFrame:
    """Per base report: base reports by the same reporter filed strictly earlier (0 if unknown).

    Skew-safe: a reporter who files a third of all reports is split by day.
    """
    keyed = base.select("id", "reporter", micros("opening").alias("_t"))
    counts = prefix_counts(keyed, ["reporter"], "_t", day_bucket("_t"))
    return keyed.join(counts.select("reporter", "_t", "n_before"), ["reporter", "_t"], "left").select(
        "id", F.coalesce(F.col("n_before"), F.lit(0)).cast("long").alias("reporter_bug_cnt")
    )


def attribute_columns(changes: DataFrame) -> DataFrame:
    """One row per report id with count, first and last update of each attribute.

    A single aggregate keyed by id: partial aggregation runs map-side, and
    the eleven attributes become columns without a pivot job.
    """
    u = _known_updates(changes)
    aggs = []
    for a in ATTRS:
        is_a = F.col("attr") == F.lit(a)
        aggs += [
            F.count(F.when(is_a, F.lit(1))).alias(f"{a}_cnt"),
            F.max(F.when(is_a, F.struct((-F.col("t")).alias("neg_t"), "what"))).alias(f"{a}_first"),
            F.max(F.when(is_a, F.struct("when_created", "what"))).alias(f"{a}_last"),
        ]
    return u.groupBy("id").agg(*aggs)


def final_table(reports: DataFrame, changes: DataFrame, descriptions: DataFrame, max_lag_minutes: int = 10) -> DataFrame:
    """Each eligible report's state at creation and at closure, one wide row per report."""
    eligible = eligible_reports(reports, descriptions, max_lag_minutes)
    prior = reporter_prior_count(eligible)
    attrs = attribute_columns(changes)
    j = eligible.join(attrs, "id", "left").join(prior, "id", "left")
    opening_t = micros("opening")
    cols: list[Column] = [
        F.col("id"),
        F.col("opening"),
        F.col("reporter"),
        norm("current_status").alias("current_status"),
        norm("current_resolution").alias("current_resolution"),
    ]
    for a in ATTRS:
        first, last = F.col(f"{a}_first"), F.col(f"{a}_last")
        init = F.when(-first["neg_t"] == opening_t, first["what"])
        cols += [
            F.coalesce(F.col(f"{a}_cnt"), F.lit(0)).cast("long").alias(f"{a}_cnt"),
            F.coalesce(init, F.lit("")).alias(f"{a}_init"),
            F.coalesce(last["what"], F.lit("")).alias(f"{a}_final"),
        ]
    cols += [
        F.col("desc_init"),
        F.col("resolution_last.when_created").alias("closing"),
        F.coalesce(F.col("reporter_bug_cnt"), F.lit(0)).cast("long").alias("reporter_bug_cnt"),
    ]
    out = j.select(*cols)
    return out.select(*final_table_columns())
