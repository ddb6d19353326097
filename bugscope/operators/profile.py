"""Exploratory profile of the final table.

All figures are single aggregates over the final table (or small grouped
results of it). Exact quantiles are computed from distinct values and
their cumulative counts, so no group's values are gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bugscope.functions.time import duration_bin, whole_days
from bugscope.operators.ranking import prefix_counts
from bugscope.schemas import ATTRS, NAMED_PRODUCTS

PROFILE_QUANTILES = (0.25, 0.5, 0.75)
REASSIGNED_ATTRS = ("priority", "severity", "component", "product")


def resolution_mismatches(final: DataFrame) -> DataFrame:
    """Rows whose last logged resolution differs from the current one (NULL-safe)."""
    return final.filter(~F.col("resolution_final").eqNullSafe(F.col("current_resolution"))).select(
        "id", "resolution_final", "current_resolution"
    )


def status_mismatch_count(final: DataFrame) -> DataFrame:
    """One row: reports whose last logged status differs from the current one, and the total."""
    return final.agg(
        F.count_if(~F.col("bug_status_final").eqNullSafe(F.col("current_status"))).cast("long").alias("mismatches"),
        F.count(F.lit(1)).cast("long").alias("total"),
    )


def drop_enhancements(final: DataFrame) -> DataFrame:
    """Reports not filed as enhancements (by initial severity)."""
    return final.filter(~F.col("severity_init").eqNullSafe(F.lit("enhancement")))


def unify_priority(final: DataFrame) -> DataFrame:
    """The old '--' priority becomes '' in initial and final priority."""
    out = final
    for c in ("priority_init", "priority_final"):
        out = out.withColumn(c, F.when(F.col(c) == "--", F.lit("")).otherwise(F.col(c)))
    return out


def profiled_set(final: DataFrame) -> DataFrame:
    """The set the profile describes: enhancements dropped, priority unified."""
    return unify_priority(drop_enhancements(final))


def date_range(profiled: DataFrame) -> DataFrame:
    return profiled.agg(
        F.min("opening").alias("min_opening"),
        F.max("opening").alias("max_opening"),
        F.min("closing").alias("min_closing"),
        F.max("closing").alias("max_closing"),
    )


def _long_format(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value) rows, one per input row and column, value as double."""
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])
    )
    return df.select(stacked.alias("kv")).select("kv.column_name", "kv.value")


def exact_quantiles(values: DataFrame, key: str, value: str, probs: Sequence[float], few_keys: bool = False) -> DataFrame:
    """Per key, the linearly interpolated quantile at position p * (n - 1) of the sorted non-NULL values.

    Distinct values are counted map-side and given cumulative counts; the
    two ranks around each position are then looked up by a range join
    against a table of (key, p) targets. With ``few_keys``, where their number does
    not grow with the data, ranges and targets are broadcast and the values stay where they are.
    """
    small = F.broadcast if few_keys else lambda df: df
    v = values.filter(F.col(value).isNotNull()).select(key, value)
    ranges = v.groupBy(key).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    keyed = v.join(small(ranges), key)
    span = F.greatest(F.col("_hi") - F.col("_lo"), F.lit(1e-300))
    keyed = keyed.withColumn("_b", F.least(F.floor((F.col(value) - F.col("_lo")) / span * 1024), F.lit(1023)))
    counted = prefix_counts(keyed.select(key, value, "_b"), [key], value, F.col("_b"))
    totals = counted.groupBy(key).agg(F.max("n_key").alias("n"))
    targets = totals.select(key, "n", F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p"))
    targets = targets.select(
        key,
        "p",
        (F.col("p") * (F.col("n") - 1)).alias("pos"),
        F.floor(F.col("p") * (F.col("n") - 1)).cast("long").alias("lo_rank"),
        F.least(F.ceil(F.col("p") * (F.col("n") - 1)), F.col("n") - 1).cast("long").alias("hi_rank"),
    )

    ranked = counted.select(F.col(key).alias("_k"), F.col(value).alias("_v"), "n_before", "n_at")

    def value_at(rank_col: str, alias: str) -> DataFrame:
        t = targets.select(key, "p", F.col(rank_col).alias("_r"))
        cond = (
            (F.col(key) == F.col("_k"))
            & (F.col("n_before") <= F.col("_r"))
            & (F.col("_r") < F.col("n_before") + F.col("n_at"))
        )
        return small(t).join(ranked, cond).select(key, "p", F.col("_v").alias(alias))

    lo = value_at("lo_rank", "_vlo")
    hi = value_at("hi_rank", "_vhi")
    j = targets.join(lo, [key, "p"]).join(hi, [key, "p"])
    frac = F.col("pos") - F.col("lo_rank")
    return j.select(key, "p", (F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * frac).alias("value"))


def describe(df: DataFrame, columns: Sequence[str], probs: Sequence[float] = PROFILE_QUANTILES) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max of each numeric column."""
    long = _long_format(df, columns)
    stats = long.groupBy("column_name").agg(
        F.count("value").cast("long").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    q = exact_quantiles(long, "column_name", "value", probs, few_keys=True)
    names = [f"p{int(round(p * 100))}" for p in probs]
    wide = q.groupBy("column_name").agg(
        *[F.max(F.when(F.col("p") == float(p), F.col("value"))).alias(n) for p, n in zip(probs, names)]
    )
    all_cols = F.explode(F.array(*[F.lit(c) for c in columns])).alias("column_name")
    base = df.sparkSession.range(1).select(all_cols)
    out = base.join(stats, "column_name", "left").join(wide, "column_name", "left")
    return out.select(
        "column_name",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min",
        *names,
        "max",
    )


def numeric_profile(profiled: DataFrame) -> DataFrame:
    cols = ["id", "reporter"] + [f"{a}_cnt" for a in ATTRS] + ["reporter_bug_cnt"]
    return describe(profiled, cols)


def _changed_rates(profiled: DataFrame, attrs: Sequence[str]) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("total")]
    aggs += [F.count_if(F.col(f"{a}_init") != F.col(f"{a}_final")).alias(f"{a}_changed") for a in attrs]
    one = profiled.agg(*aggs)
    rows = F.explode(F.array(*[F.struct(F.lit(a).alias("attr"), F.col(f"{a}_changed").alias("changed")) for a in attrs]))
    return one.select("total", rows.alias("r")).select(
        "r.attr",
        F.col("total").cast("long").alias("total"),
        F.col("r.changed").cast("long").alias("changed"),
    )


def _pct(changed: str, total: str) -> Column:
    return F.try_divide(F.col(changed) * F.lit(100.0), F.col(total))


def reassignment_rates(profiled: DataFrame) -> DataFrame:
    """Per attribute: reports, reports whose value at closure differs from filing, and the percentage."""
    r = _changed_rates(profiled, REASSIGNED_ATTRS)
    return r.select("attr", "total", "changed", _pct("changed", "total").alias("pct"))


def distinct_counts(profiled: DataFrame) -> DataFrame:
    one = profiled.agg(*[F.count_distinct(F.col(f"{a}_init")).alias(a) for a in REASSIGNED_ATTRS])
    rows = F.explode(F.array(*[F.struct(F.lit(a).alias("attr"), F.col(a).alias("d")) for a in REASSIGNED_ATTRS]))
    return one.select(rows.alias("r")).select("r.attr", F.col("r.d").cast("long").alias("distinct"))


def value_counts(profiled: DataFrame, attrs: Sequence[str] = ("priority", "severity")) -> DataFrame:
    rows = F.explode(F.array(*[F.struct(F.lit(a).alias("attr"), F.col(f"{a}_init").alias("value")) for a in attrs]))
    return (
        profiled.select(rows.alias("r"))
        .groupBy(F.col("r.attr").alias("attr"), F.col("r.value").alias("value"))
        .agg(F.count(F.lit(1)).cast("long").alias("n"))
    )


def top_products(profiled: DataFrame, n: int = 10) -> DataFrame:
    counts = profiled.groupBy(F.col("product_init").alias("product")).agg(F.count(F.lit(1)).cast("long").alias("n"))
    top = counts.orderBy(F.desc("n"), F.asc("product")).limit(n)
    w = Window.orderBy(F.desc("n"), F.asc("product"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "product", "n")


def fold_products(c: str, named: Sequence[str] = NAMED_PRODUCTS) -> Column:
    return F.when(F.col(c).isin(list(named)), F.col(c)).otherwise(F.lit("other"))


def top_product_reassignment(profiled: DataFrame, named: Sequence[str] = NAMED_PRODUCTS) -> DataFrame:
    one = profiled.agg(
        F.count(F.lit(1)).cast("long").alias("total"),
        F.count_if(fold_products("product_init", named) != fold_products("product_final", named))
        .cast("long")
        .alias("changed"),
    )
    return one.select("total", "changed", _pct("changed", "total").alias("pct"))


def resolution_distribution(profiled: DataFrame) -> DataFrame:
    counts = profiled.groupBy(F.col("resolution_final").alias("resolution")).agg(
        F.count(F.lit(1)).cast("long").alias("n")
    )
    return counts.select("resolution", "n", (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share"))


def resolution_duration(profiled: DataFrame) -> DataFrame:
    """Whole days from filing to closure, floored; NULL while a report has no closing."""
    return profiled.select("id", whole_days("opening", "closing").alias("duration_days"))


def duration_profile(durations: DataFrame) -> DataFrame:
    return describe(durations, ["duration_days"])


def duration_histogram(durations: DataFrame, bins: int = 100) -> DataFrame:
    """Counts in ``bins`` equal-width bins from min to max; the last bin is closed."""
    spark = durations.sparkSession
    v = durations.select(F.col("duration_days").alias("v")).filter(F.col("v").isNotNull())
    lo_hi = v.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    if lo_hi is None or lo_hi["lo"] is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, n bigint")
    lo, hi = float(lo_hi["lo"]), float(lo_hi["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    span = hi - lo
    b = F.least(F.floor((F.col("v") - F.lit(lo)) * F.lit(float(bins)) / F.lit(span)), F.lit(bins - 1)).cast("int")
    counts = v.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).cast("long").alias("n"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))

    def edge(k: Column) -> Column:
        return F.lit(lo) + k * F.lit(span) / F.lit(float(bins))

    return grid.join(counts, "bin", "left").select(
        "bin",
        edge(F.col("bin").cast("double")).alias("lower"),
        edge(F.col("bin").cast("double") + 1).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


def duration_bin_counts(durations: DataFrame, include_lowest: bool = False) -> DataFrame:
    """Reports per resolution-time class (day, week, month, year, more); unclassed left out."""
    b = duration_bin("duration_days", include_lowest)
    return (
        durations.select(b.alias("bin"))
        .filter(F.col("bin").isNotNull())
        .groupBy("bin")
        .agg(F.count(F.lit(1)).cast("long").alias("n"))
    )


def default_value_shares(final_unified: DataFrame) -> DataFrame:
    """Headline data-quality shares over the final table (priority already unified)."""
    c = F.col

    def share(cond: Column) -> Column:
        return F.avg(cond.cast("double"))

    return final_unified.agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        share(c("severity_init") == "normal").alias("severity_default"),
        share(c("severity_init") != c("severity_final")).alias("severity_changed"),
        share(c("priority_init") == "").alias("priority_empty"),
        share((c("priority_init") == "") & (c("priority_final") != "")).alias("priority_filled_later"),
        share(c("version_init") != c("version_final")).alias("version_changed"),
        share(c("product_init") != c("product_final")).alias("product_changed"),
        share(c("component_init") != c("component_final")).alias("component_changed"),
        F.avg(c("assigned_to_cnt").cast("double")).alias("assignee_updates"),
        share(c("resolution_final") == "duplicate").alias("duplicate_share"),
    )


def product_profile(profiled: DataFrame) -> DataFrame:
    """Per initial product: volume, duplicates, product moves, median resolution days, still open."""
    with_days = profiled.withColumn("duration_days", whole_days("opening", "closing"))
    agg = with_days.groupBy(F.col("product_init").alias("product")).agg(
        F.count(F.lit(1)).cast("long").alias("reports"),
        F.count_if(F.col("resolution_final") == "duplicate").cast("long").alias("duplicates"),
        F.avg((F.col("product_init") != F.col("product_final")).cast("double")).alias("moved"),
        F.count_if(F.col("closing").isNull()).cast("long").alias("still_open"),
    )
    med = exact_quantiles(with_days.select(F.col("product_init").alias("product"), "duration_days"), "product", "duration_days", [0.5])
    return agg.join(med.select("product", F.col("value").alias("median_days")), "product", "left").select(
        "product",
        "reports",
        "duplicates",
        (F.col("duplicates") / F.col("reports")).alias("duplicate_share"),
        "moved",
        "median_days",
        "still_open",
    )


def approx_duration_quantiles(durations: DataFrame, probs: Sequence[float] = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles (actual values, rank error about n / accuracy) from mergeable sketches."""
    q = durations.agg(F.percentile_approx("duration_days", [float(p) for p in probs], accuracy).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("q").alias("value"))
    return q.select(F.explode(pairs).alias("r")).select(F.col("r.p").alias("p"), F.col("r.value").cast("double").alias("value"))


def approx_distinct_counts(reports: DataFrame, changes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per calendar year: approximate distinct reporters (by filing year), updaters and attribute values."""
    rep = (
        reports.filter(F.col("opening").isNotNull())
        .groupBy(F.year("opening").alias("year"))
        .agg(F.approx_count_distinct("reporter", rsd).alias("reporters"))
    )
    value = F.when(F.col("what").isNotNull(), F.concat_ws("\u0000", F.col("attr"), F.lower(F.trim(F.col("what")))))
    chg = (
        changes.filter(F.col("when_created").isNotNull())
        .groupBy(F.year("when_created").alias("year"))
        .agg(F.approx_count_distinct("who", rsd).alias("updaters"), F.approx_count_distinct(value, rsd).alias("values"))
    )
    j = rep.join(chg, "year", "full")
    return j.select(
        F.col("year").cast("int").alias("year"),
        F.coalesce(F.col("reporters"), F.lit(0)).cast("long").alias("reporters"),
        F.coalesce(F.col("updaters"), F.lit(0)).cast("long").alias("updaters"),
        F.coalesce(F.col("values"), F.lit(0)).cast("long").alias("values"),
    )
