"""Find secrets in all versions of all files, reading each distinct content once.

A version's content is addressed by its hash. The ledger records which rules have
read which contents and what they found; a run reads only pairs of content and rule
version that the ledger lacks, and then joins the findings to every path.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bugscope.llm.storage import corpus_table, free_name, stored
from bugscope.session import warehouse_dir
from bugscope.sources.tables import append_rows, table_exists


@dataclass(frozen=True)
class Rule:
    """``kind`` of secret, its pattern, and the least length of the pattern's ``group`` (0: the whole match)."""

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


VALUE = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RULES = (
    Rule("assign", 1, rf"((?i:password|passwd|secret|token|api_?key)){VALUE}", group=2, least=6),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}+"),
    Rule("hex", 1, r"[0-9a-f]{24,}+"),
    Rule("private_key", 2, r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
LEDGER = "blob string, rules array<string>, spans array<struct<kind: string, start: long, end: long>>"


def scan_versions(versions: DataFrame, ledger: DataFrame | None = None, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> tuple[DataFrame, DataFrame]:
    """The rows of ``versions`` with ``blob`` and ``spans`` in place of the text, and the new rows of the ledger.

    ``spans`` are (kind, start, end) in characters, end exclusive, in order of start and
    then of the rules; NULL texts are empty. ``ledger`` holds what earlier runs returned as second table.
    Findings of rules that are no longer in ``rules`` stay in the ledger but are not reported.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    blob = F.sha2(text.cast("binary"), 256)
    contents = versions.select(blob.alias("blob"), text.alias("text")).dropDuplicates(["blob"])
    wanted = F.array(*[F.lit(r.key) for r in rules])
    if ledger is None:
        contents = contents.withColumn("pending", wanted)
    else:
        seen = ledger.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("seen"))
        pending = F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>")))
        contents = contents.join(seen, "blob", "left").select("blob", "text", pending.alias("pending")).filter(F.size("pending") > 0)
    found = F.flatten(F.array(*[_matches(r) for r in rules]))
    read = stored(contents.select("blob", F.col("pending").alias("rules"), found.alias("found")), "scanned")
    new = stored(read.select("blob", "rules").join(_spans(read), "blob", "left").select("blob", "rules", F.coalesce("spans", F.array().cast("array<struct<kind: string, start: long, end: long>>")).alias("spans")), "ledger")
    known = new if ledger is None else ledger.select(new.columns).unionByName(new)
    order = F.array_position(wanted, F.col("key"))
    current = known.filter(F.size("spans") > 0).select("blob", F.explode("rules").alias("key"), "spans")
    current = current.filter(F.array_contains(wanted, F.col("key"))).select("blob", "key", order.alias("place"), F.explode("spans").alias("span"))
    current = current.filter(F.substring_index("key", "@", 1) == F.col("span.kind")).select("blob", "place", "span").distinct()
    current = current.groupBy("blob").agg(F.sort_array(F.collect_list(F.struct("span.start", "place", "span.end", "span.kind"))).alias("all"))
    spans = F.transform("all", lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
    of = free_name(versions, "of")
    current = stored(current.select(F.col("blob").alias("of"), spans.alias("spans")), "findings").withColumnRenamed("of", of)
    kept = [c for c in versions.columns if c not in (text_col, "blob", "spans")]
    paths = versions.select(*kept, blob.alias("blob")).join(current, F.col("blob") == F.col(of), "left")
    return paths.select(*kept, "blob", F.coalesce("spans", F.array().cast("array<struct<kind: string, start: long, end: long>>")).alias("spans")), new


def _matches(rule: Rule) -> Column:
    """For each match in ``text``: kind, its number, characters since the match before, its length, and whether it is long enough."""
    pattern, text = F.lit(rule.pattern), F.col("text")
    parts = F.arrays_zip(
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
        F.split(text, rule.pattern).alias("gap"),
    )
    rows = F.transform(
        parts,
        lambda x, i: F.struct(
            F.lit(rule.kind).alias("kind"), i.alias("number"), F.length(x["gap"]).alias("gap"), F.length(x["whole"]).alias("length"),
            (F.length(x["value"]) >= rule.least).alias("good"),
        ),
    )
    # The text after the last match has no match of its own.
    rows = F.filter(rows, lambda x: x["length"].isNotNull())
    empty = F.array().cast("array<struct<kind: string, number: int, gap: int, length: int, good: boolean>>")
    return F.when(F.array_contains("pending", rule.key) & text.rlike(rule.pattern), rows).otherwise(empty)


def _spans(read: DataFrame) -> DataFrame:
    """Per content, the places of its good matches, from running totals over gaps and matches."""
    matches = read.select("blob", F.explode("found").alias("m")).select("blob", "m.*")
    so_far = Window.partitionBy("blob", "kind").orderBy("number")
    matches = matches.withColumn("end", F.sum((F.col("gap") + F.col("length")).cast("long")).over(so_far)).filter("good")
    span = F.struct("kind", (F.col("end") - F.col("length")).alias("start"), "end")
    return matches.groupBy("blob").agg(F.collect_list(span).alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every stored document: counts by kind, all spans, and a digest of those of the first three rules.

    The ledger is kept with the tables derived from ``data_dir``, so that the next run reads new contents only.
    """
    path = f"{warehouse_dir(spark, data_dir)}/secret-ledger"
    ledger = spark.read.schema(LEDGER).parquet(path) if table_exists(spark, path) else None
    found, new = scan_versions(corpus_table(spark, data_dir, "documents").select("doc_id", "text"), ledger)
    append_rows(new, path)
    base = F.filter("spans", lambda x: x["kind"].isin("assign", "access", "hex"))
    written = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(written(base), 256).alias("base_sha256"), written("spans").alias("spans"))
