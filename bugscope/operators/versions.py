"""Reports as they stood at past moments: unbroken states, and what was known of a reporter's earlier reports.

A report or a reporter with a large share of all updates is cut into stretches of time. States and
counts are found within a stretch, and one small row per stretch carries them on to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bugscope.functions.text import norm
from bugscope.functions.time import MICROS_PER_DAY, micros
from bugscope.operators.flows import STRETCH_DAYS, values_over_time, with_previous
from bugscope.operators.lifecycle import dedupe_reports
from bugscope.operators.ranking import day_bucket, prefix_sums
from bugscope.schemas import ATTRS

#: Resolutions, as normalised, that a reporter's record counts.
OUTCOMES = ("fixed", "duplicate", "invalid")


def report_versions(changes: DataFrame) -> DataFrame:
    """One row per report and unbroken state: its number, from when to when it held, and the eleven values.

    ``valid_to`` is NULL for the state that still holds. Of several values logged at one time the greatest
    counts; an attribute without a value yet is ''. Updates without a time or id are left out.
    """
    part = ["id", "_stretch"]
    known = changes.filter(F.col("when_created").isNotNull() & F.col("id").isNotNull() & F.col("attr").isin(list(ATTRS)))
    stretch = F.floor(micros("when_created") / F.lit(STRETCH_DAYS * MICROS_PER_DAY)).alias("_stretch")
    known = known.select("id", stretch, F.col("when_created").alias("valid_from"), "attr", norm("what").alias("what"))
    # One shuffle serves the grouping, the windows and the joins by stretch.
    logged = known.repartition(*part).groupBy(*part, "valid_from").agg(*[F.max(F.when(F.col("attr") == a, F.col("what"))).alias(a) for a in ATTRS])

    latest = lambda a: F.max(F.when(F.col(a).isNotNull(), F.struct("valid_from", a)))[a]
    carried = logged.groupBy(*part).agg(*[latest(a).alias(a) for a in ATTRS])
    earlier = Window.partitionBy("id").orderBy("_stretch")
    until = earlier.rowsBetween(Window.unboundedPreceding, -1)
    known_before = F.array(*[F.coalesce(F.last(a, ignorenulls=True).over(until), F.lit("")) for a in ATTRS])
    carried = carried.select(*part, known_before.alias("_carried"), (F.row_number().over(earlier) == 1).alias("_starts"))

    within = Window.partitionBy(*part).orderBy("valid_from")
    filled = logged.select(*part, "valid_from", *[F.last(a, ignorenulls=True).over(within).alias(a) for a in ATTRS]).join(carried, part)
    state = F.array(*[F.coalesce(F.col(a), F.col("_carried")[i]) for i, a in enumerate(ATTRS)])
    states = filled.select(*part, "valid_from", state.alias("_state"), "_carried", "_starts")
    before = F.coalesce(F.lag("_state").over(within), F.when(~F.col("_starts"), F.col("_carried")))
    states = states.withColumn("_before", before).filter(~F.col("_state").eqNullSafe(F.col("_before"))).select(*part, "valid_from", "_state")

    counts = states.groupBy(*part).agg(F.count(F.lit(1)).alias("n"), F.min("valid_from").alias("first"))
    counts = counts.select(*part, F.coalesce(F.sum("n").over(until), F.lit(0)).alias("_n"), F.lead("first").over(earlier).alias("_next"))
    return states.join(counts, part).select(
        "id",
        (F.col("_n") + F.row_number().over(within)).cast("int").alias("seq"),
        "valid_from",
        F.coalesce(F.lead("valid_from").over(within), "_next").alias("valid_to"),
        *[F.col("_state")[i].alias(a) for i, a in enumerate(ATTRS)],
    )


def reporter_track_record(reports: DataFrame, changes: DataFrame, new_reports: DataFrame) -> DataFrame:
    """Per report, stored (``is_new`` false) or new: its reporter's earlier reports, and how many were fixed, duplicate or invalid by then.

    Every filing and every change of a resolution is an event that adds to its reporter's counts or takes
    from them; a report's record is the sum of the events before it was filed. A report without a
    reporter or a filing time has no record: all its counts are 0.
    """
    stored = dedupe_reports(reports).select("id", F.lit(False).alias("is_new"), "reporter", micros("opening").alias("t"))
    new = new_reports.select("id", F.lit(True).alias("is_new"), "reporter", micros("opening").alias("t")).distinct()
    filed = stored.filter(F.col("reporter").isNotNull() & F.col("t").isNotNull()).select("id", "reporter", F.col("t").alias("filed"))

    resolved = with_previous(values_over_time(changes, ["resolution"]), ["id", "attr"], "value", "old")
    resolved = resolved.filter(~F.col("value").eqNullSafe(F.col("old"))).join(filed, "id")
    step = lambda o: (F.col("value") == o).cast("long") - F.coalesce((F.col("old") == o).cast("long"), F.lit(0))
    # What was logged before the filing counts from the filing on.
    events = resolved.select("reporter", F.greatest("t", "filed").alias("t"), F.lit(0).alias("reports"), *[step(o).alias(o) for o in OUTCOMES])
    none = [F.lit(0).alias(o) for o in OUTCOMES]
    rows = stored.unionByName(new)
    asked = rows.filter(F.col("reporter").isNotNull() & F.col("t").isNotNull()).select("reporter", "t", F.lit(0).alias("reports"), *none)
    events = events.unionByName(filed.select("reporter", F.col("filed").alias("t"), F.lit(1).alias("reports"), *none)).unionByName(asked)

    counts = ["reports", *OUTCOMES]
    record = prefix_sums(events, ["reporter"], "t", day_bucket("t"), counts)
    record = record.select("reporter", "t", *[F.col(f"{c}_before").alias(f"prior_{c}") for c in counts])
    out = [F.coalesce(f"prior_{c}", F.lit(0)).cast("long").alias(f"prior_{c}") for c in counts]
    return rows.join(record, ["reporter", "t"], "left").select("id", "is_new", *out)
