"""Incremental refresh of a stored final table.

When new report, change or description rows arrive, only some reports move:
those whose own rows changed, plus the other reports of the same reporters,
whose count of earlier eligible reports can shift. The refresh recomputes just
those rows and keeps every other stored row as it is: only the touched ids'
rows get past the input scans (a broadcast semi-join when the id set is
small), nothing is shuffled but those rows and the touched reporters'
reports, and only the parts of the stored table that hold such rows are written anew. Input tables stored sorted or
bucketed by id let the scans skip files as well.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bugscope.operators import lifecycle
from bugscope.schemas import final_table_columns
from bugscope.session import cut_lineage

INPUTS = ("reports", "changes", "descriptions")


def changed_ids(previous: Mapping[str, DataFrame], current: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct ids with a row in one cut of an input table but not in the other.

    Rows are compared as multisets (a repeated row that appears once more
    counts as new), with NULLs equal, as SQL ``EXCEPT ALL`` does, and rows
    that disappeared count as well. Each table is one aggregate of the two
    cuts tagged +1 and -1, grouped by the whole row: a single shuffle per
    table for both directions, combined map-side, and exact.
    """
    parts = []
    for name in INPUTS:
        cols = previous[name].columns
        tagged = (
            current[name].select(*cols, F.lit(1).alias("_side"))
            .unionByName(previous[name].select(*cols, F.lit(-1).alias("_side")))
            .filter(F.col("id").isNotNull())
        )
        parts.append(tagged.groupBy(*cols).agg(F.sum("_side").alias("_net")).filter(F.col("_net") != 0).select("id"))
    ids = parts[0]
    for p in parts[1:]:
        ids = ids.unionByName(p)
    return ids.distinct()


def _only(df: DataFrame, ids: DataFrame) -> DataFrame:
    return df.join(ids, "id", "left_semi")


def _same(a: str, b: str) -> Column:
    """NULL-safe equality of every final-table column but the id."""
    cond = F.lit(True)
    for c in final_table_columns()[1:]:
        cond = cond & F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
    return cond


def refreshed_rows(
    stored: DataFrame,
    current: Mapping[str, DataFrame],
    touched: DataFrame,
    max_lag_minutes: int = 10,
) -> tuple[DataFrame, DataFrame]:
    """The rows to put into ``stored`` for ``touched`` ids, recomputed from ``current``.

    Returns ``(rows, affected)``: ``stored`` without the touched ids and those of ``rows``, together
    with ``rows``, equals the final table built from the current tables; ``affected`` has one row per affected id that is in
    that table with ``changed`` telling whether its row differs from the
    stored one (always true for a report that just became eligible). Touched ids that
    no longer qualify have no row.

    Affected ids are the touched ids plus the reports of the touched ids'
    reporters (before and after) whose ``reporter_bug_cnt`` moves. The rebuilt
    rows, the new counts and the moved rows are written to the shared
    checkpoint folder and never recomputed; adaptive execution broadcasts the id sets when they are small.
    """
    cols = final_table_columns()
    cnt = "reporter_bug_cnt"
    touched = cut_lineage(touched.select("id").filter(F.col("id").isNotNull()).distinct())

    # Rows of the touched ids, rebuilt from their own input rows; the reporter
    # count needs the reporter's other reports and is set below.
    rebuilt = cut_lineage(
        lifecycle.final_table(
            _only(current["reports"], touched),
            _only(current["changes"], touched),
            _only(current["descriptions"], touched),
            max_lag_minutes,
        ).drop(cnt)
    )

    kept = stored.join(touched, "id", "left_anti")
    reporters = (
        stored.join(touched, "id", "left_semi")
        .select("reporter")
        .unionByName(rebuilt.select("reporter"))
        .filter(F.col("reporter").isNotNull())
        .distinct()
    )

    # Every eligible report of those reporters after the refresh, and its new
    # count (skew-safe prefix counts, so a reporter with many reports is split).
    eligible = (
        kept.select("id", "reporter", "opening")
        .join(reporters, "reporter", "left_semi")
        .unionByName(rebuilt.select("id", "reporter", "opening"))
    )
    prior = cut_lineage(lifecycle.reporter_prior_count(eligible).withColumnRenamed(cnt, "_new_cnt"))

    moved = cut_lineage(
        kept.join(prior, "id")
        .filter(~F.col(cnt).eqNullSafe(F.col("_new_cnt")))
        .select(*[F.col("_new_cnt").alias(c) if c == cnt else F.col(c) for c in cols])
    )
    new_rows = rebuilt.join(prior, "id", "left").select(
        *[F.coalesce(F.col("_new_cnt"), F.lit(0)).cast("long").alias(c) if c == cnt else F.col(c) for c in cols]
    )

    rebuilt_flags = (
        new_rows.alias("n")
        .join(stored.join(touched, "id", "left_semi").alias("o"), F.col("n.id") == F.col("o.id"), "left")
        .select(F.col("n.id").alias("id"), (~(F.col("o.id").isNotNull() & _same("n", "o"))).alias("changed"))
    )
    # A moved row differs from its stored row in its count by construction.
    affected = rebuilt_flags.unionByName(moved.select("id", F.lit(True).alias("changed")))
    return moved.unionByName(new_rows).select(*cols), affected


def refresh_final(
    stored: DataFrame,
    current: Mapping[str, DataFrame],
    touched: DataFrame,
    max_lag_minutes: int = 10,
) -> tuple[DataFrame, DataFrame]:
    """``(final, affected)``: the whole refreshed table, and the affected ids as in :func:`refreshed_rows`."""
    rows, affected = refreshed_rows(stored, current, touched, max_lag_minutes)
    replaced = touched.select("id").unionByName(rows.select("id"))
    return stored.join(replaced, "id", "left_anti").unionByName(rows).select(*final_table_columns()), affected


def refresh_from_cuts(
    stored: DataFrame,
    previous: Mapping[str, DataFrame],
    current: Mapping[str, DataFrame],
    max_lag_minutes: int = 10,
) -> tuple[DataFrame, DataFrame]:
    """Refresh ``stored`` (built from ``previous``) to the ``current`` tables.

    Use when the new rows are not kept apart: the touched ids are found by
    comparing the two cuts of each input table.
    """
    return refresh_final(stored, current, changed_ids(previous, current), max_lag_minutes)
