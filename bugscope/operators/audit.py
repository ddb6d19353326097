"""Whether separately loaded source tables fit together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bugscope.operators.lifecycle import dedupe_reports

#: The rules that each table is held to.
RULES = {
    "reports": ("repeated_id",),
    "changes": ("unknown_id", "too_early"),
    "descriptions": ("repeated_id", "unknown_id", "too_early"),
    "dupe_links": ("repeated_id", "unknown_id", "unknown_original"),
}


def broken_rules(name: str, rows: DataFrame, reports: DataFrame) -> DataFrame:
    """The rows of table ``name`` that break a rule, once per rule, with the columns table_name and rule before their own.

    A NULL id counts as unknown, never as repeated.
    """
    columns, checked, breaks = rows.columns, rows, {}
    if "repeated_id" in RULES[name]:
        repeated = rows.groupBy("id").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
        checked, breaks["repeated_id"] = checked.join(repeated, "id", "left"), F.col("_n").isNotNull()
    if "unknown_id" in RULES[name]:
        known = dedupe_reports(reports).select("id", F.col("opening").alias("_opening"), F.lit(True).alias("_known"))
        checked, breaks["unknown_id"] = checked.join(known, "id", "left"), F.col("_known").isNull()
    if "too_early" in RULES[name]:
        breaks["too_early"] = F.col("when_created") < F.col("_opening")
    if "unknown_original" in RULES[name]:
        originals = reports.select(F.col("id").alias("duplicate_of_id")).distinct().withColumn("_original", F.lit(True))
        checked = checked.join(originals, "duplicate_of_id", "left")
        breaks["unknown_original"] = F.col("duplicate_of_id").isNotNull() & F.col("_original").isNull()
    named: list[Column] = [F.when(broken, F.lit(rule)) for rule, broken in breaks.items()]
    rule = F.explode(F.array_compact(F.array(*named))).alias("rule")
    return checked.select(F.lit(name).alias("table_name"), rule, *columns)


def rule_counts(tables: dict[str, DataFrame], broken: DataFrame) -> DataFrame:
    """(table_name, rule, checked, failed) for every rule, also where no row breaks it."""
    sizes = None
    for name, rules in RULES.items():
        size = tables[name].agg(F.count(F.lit(1)).alias("checked"))
        size = size.select(F.lit(name).alias("table_name"), F.explode(F.array(*[F.lit(r) for r in rules])).alias("rule"), "checked")
        sizes = size if sizes is None else sizes.unionByName(size)
    failed = broken.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("failed"))
    return sizes.join(failed, ["table_name", "rule"], "left").fillna(0, ["failed"])
