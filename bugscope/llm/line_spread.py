"""Remove boilerplate: lines that spread over many sites.

A HyperLogLog sketch of the sites of every line is built and merged by plain
aggregation, so a line that a third of all documents hold costs no more than
its sketch. Sketches settle the clear cases; lines whose estimate lies near the
threshold get an exact count of distinct sites.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bugscope.llm.storage import corpus_table, free_name, stored

#: A line on at least this many sites is boilerplate.
SITES = 4
#: Shorter lines repeat by chance, so they need more sites: twice as many at half this length.
FULL_CHARS = 20
#: log2 of the sketch's registers; its relative error is about 1.04 / sqrt(2 ** LG_REGISTERS).
LG_REGISTERS = 8
#: Estimates within this share of the threshold are counted exactly: four standard errors.
MARGIN = 0.26


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _is_blank(line: Column) -> Column:
    return ~line.rlike(r"(?U)\S")


def _needed(line: Column, sites: int) -> Column:
    """Sites from which a line that is not blank counts as boilerplate."""
    return F.greatest(F.lit(sites), F.ceil(F.lit(sites * FULL_CHARS) / F.length(F.trim(line))))


def boilerplate_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source", sites: int = SITES
) -> DataFrame:
    """Rows (line, spread, keeper) of lines found on at least ``sites`` distinct sites, or more if they are short.

    A line of fewer than ``FULL_CHARS`` characters needs as many times more sites as it is shorter. Blank lines
    are layout and never count.

    ``line`` is the hash of the trimmed line, ``spread`` its number of sites (estimated where it is clear) and
    ``keeper`` the smallest document id that holds it. NULL sites count for nothing.
    """
    lines = docs.filter(F.col(site_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("doc_id"), F.col(site_col).alias("site"), F.explode(F.split(text_col, "\n")).alias("line")
    )
    lines = lines.filter(~_is_blank(F.col("line"))).select(
        "doc_id", "site", _key(F.col("line")).alias("line"), _needed(F.col("line"), sites).alias("needed")
    )
    # A line cannot be on more sites than it has occurrences, which spares most lines a sketch.
    often = lines.groupBy("line").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("keeper"), F.min("needed").alias("needed"))
    often = stored(often.filter(F.col("n") >= F.col("needed")).select("line", "keeper", "needed"), "frequent-lines")
    held = stored(lines.select("line", "site").join(often, "line"), "line-sites")
    sketches = held.groupBy("line", "keeper", "needed").agg(F.hll_sketch_agg("site", LG_REGISTERS).alias("sketch"))
    estimated = stored(sketches.select("line", "keeper", "needed", F.hll_sketch_estimate("sketch").alias("spread")), "line-spread")
    is_near = F.abs(F.col("spread") - F.col("needed")) <= F.greatest(F.lit(1.0), MARGIN * F.col("needed"))
    exact = held.join(estimated.filter(is_near).select("line"), "line").select("line", "keeper", "needed", "site").distinct()
    exact = exact.groupBy("line", "keeper", "needed").agg(F.count(F.lit(1)).alias("spread"))
    found = estimated.filter(~is_near).unionByName(exact).filter(F.col("spread") >= F.col("needed"))
    return found.select("line", "spread", "keeper")


def remove_boilerplate(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    site_col: str = "source",
    sites: int = SITES,
    removed_col: str = "lines_removed",
) -> DataFrame:
    """The rows of ``docs`` with boilerplate lines cut from the text, and their number as ``removed_col``.

    The document with the smallest id keeps each such line, so no content is lost altogether.
    Other lines, their order and all other columns stay as they are (a column named like
    ``removed_col`` is replaced); a text may end up empty. NULL texts stay NULL. Rows that
    share an id are treated as one document, and rows without an id are left as they are.
    """
    common = stored(boilerplate_lines(docs, id_col, text_col, site_col, sites).select("line", "keeper"), "boilerplate")
    held = docs.select(F.col(id_col).alias("of"), F.explode(F.split(text_col, "\n")).alias("line"))
    held = held.filter(F.col("of").isNotNull() & ~_is_blank(F.col("line"))).select("of", _key(F.col("line")).alias("line"))
    cut = held.join(common, "line").filter(~F.col("of").eqNullSafe(F.col("keeper"))).groupBy("of").agg(F.collect_set("line").alias("cut_lines"))
    of, cut_lines = free_name(docs, "of"), free_name(docs, "cut_lines")
    cut = stored(cut, "lines-to-cut").toDF(of, cut_lines)
    # As many rows as there are documents with boilerplate, so it is never broadcast, however few there are now.
    marked = docs.join(cut.hint("merge"), F.col(id_col) == F.col(of), "left")
    lines = F.split(text_col, "\n")
    left = F.filter(lines, lambda line: ~F.array_contains(cut_lines, _key(line)))
    text = F.when(F.col(of).isNull(), F.col(text_col)).otherwise(F.array_join(left, "\n"))
    removed = F.when(F.col(of).isNull(), 0).otherwise(F.size(lines) - F.size(left))
    kept = [text.alias(c) if c == text_col else docs[c] for c in docs.columns if c != removed_col]
    return marked.select(*kept, removed.alias(removed_col))


def site_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored document without its boilerplate: doc_id, lines_removed and the cleaned text."""
    return remove_boilerplate(corpus_table(spark, data_dir, "documents")).select("doc_id", "lines_removed", "text")
