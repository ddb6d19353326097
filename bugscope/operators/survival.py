"""How long reports stay open, with those not resolved yet taken into account."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import mul

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bugscope.functions.text import norm
from bugscope.functions.time import MICROS_PER_DAY, micros
from bugscope.operators.flows import DONE
from bugscope.operators.ranking import day_bucket, prefix_sums

SURVIVAL_DAYS = (1, 7, 30, 365)


def watched_reports(changes: DataFrame) -> DataFrame:
    """(id, product, time, resolved): microseconds from a report's first status to its first resolution, or to the log's end if it has none."""
    known = changes.filter(F.col("when_created").isNotNull()).withColumn("t", micros("when_created"))
    # One row.
    end = known.agg(F.max("t").alias("end"))
    what, is_status = norm("what"), F.col("attr") == "bug_status"
    reports = known.filter(F.col("id").isNotNull() & F.col("attr").isin("bug_status", "product")).groupBy("id").agg(
        F.min(F.when(is_status, F.col("t"))).alias("start"),
        F.min(F.when(is_status & what.isin(list(DONE)), F.col("t"))).alias("done"),
        F.max(F.when(~is_status, F.struct((-F.col("t")).alias("t"), what.alias("what"))))["what"].alias("product"),
    )
    reports = reports.filter(F.col("start").isNotNull()).join(F.broadcast(end))
    time = F.coalesce("done", "end") - F.col("start")
    return reports.select("id", F.coalesce("product", F.lit("")).alias("product"), time.alias("time"), F.col("done").isNotNull().alias("resolved"))


def resolution_survival(changes: DataFrame, days: Sequence[int] = SURVIVAL_DAYS) -> DataFrame:
    """Per product and number of days: reports, those resolved by then, and the share still open by the Kaplan-Meier estimate.

    A reopened report stays resolved. The share is built up from one number of days to the next, so it never rises.
    """
    days = sorted(days)
    reports = watched_reports(changes).select("product", (-F.col("time")).alias("back"), F.lit(1).alias("n"), F.col("resolved").cast("long").alias("resolved"))
    # In falling order of time, those before are the reports watched for longer.
    times = prefix_sums(reports, ["product"], "back", day_bucket("back"), ["n", "resolved"])
    stays = 1 - F.col("resolved") / (F.col("n") + F.col("n_before"))
    up_to = lambda d: -F.col("back") <= F.lit(d * MICROS_PER_DAY)
    spans = [up_to(d) if i == 0 else up_to(d) & ~up_to(days[i - 1]) for i, d in enumerate(days)]
    totals = times.groupBy("product").agg(
        F.sum("n").alias("reports"),
        *[F.coalesce(F.sum(F.when(up_to(d), F.col("resolved"))), F.lit(0)).alias(f"resolved{d}") for d in days],
        *[F.coalesce(F.product(F.when(span & (F.col("resolved") > 0), stays)), F.lit(1.0)).alias(f"stays{d}") for d, span in zip(days, spans)],
    )
    share = lambda i: reduce(mul, [F.col(f"stays{d}") for d in days[: i + 1]])
    rows = [F.struct(F.lit(d).alias("days"), F.col("reports"), F.col(f"resolved{d}").alias("resolved"), share(i).alias("open_share")) for i, d in enumerate(days)]
    return totals.select("product", F.inline(F.array(*rows)))
