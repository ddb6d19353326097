"""Prepare a text corpus for training: four filters and a mix, each stored before the next.

Every stage takes ``(spark, docs, data_dir)`` and returns a table; all but the
last keep the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bugscope.llm import decontamination, jaccard_join, language_id, line_spread, mixing
from bugscope.llm.storage import corpus_table, free_name, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: NULL texts, texts without a letter, and doubtful ones.

    Where no document has a language to learn from, none can be told apart and all stay.
    """
    model = language_id.train(docs)
    if not model.languages:
        return docs
    names = tuple(free_name(docs, c) for c in ("lang_pred", "lang_score", "rejected"))
    return language_id.identify(docs, model, names=names).filter(~F.col(names[2])).select(docs.columns)


def cut_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut lines found on many sites; documents that held nothing else go. NULL texts and sources stay as they are."""
    removed = free_name(docs, "lines_removed")
    cleaned = line_spread.remove_boilerplate(docs, removed_col=removed)
    cleaned = cleaned.filter((F.col(removed) == 0) | (F.trim("text") != ""))
    length = F.when(F.col(removed) > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_each_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near copies, keep the document with the smallest id; texts without a word are copies of nothing."""
    groups = jaccard_join.shingle_links(docs)
    copies = groups.filter("doc_id <> component_id").select("doc_id").distinct()
    kept = docs.join(copies, "doc_id", "left_anti")
    # Rows that share an id and a text are copies too.
    return kept.dropDuplicates(["doc_id", "text"]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = decontamination.find_leaks(docs, corpus_table(spark, data_dir, "benchmark"))
    return docs.join(stored(leaks.select("doc_id").distinct(), "leaks"), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents until every source has its share of the words."""
    return mixing.mixture(docs)


STAGES = [
    ("language", keep_known_languages),
    ("boilerplate", cut_boilerplate),
    ("near_copies", keep_one_of_each_text),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"stage-{name}")
    return docs
