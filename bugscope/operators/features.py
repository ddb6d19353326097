"""Model inputs and tabular features of reports.

Features are plain column expressions over one row (no UDFs); the fitted
pieces (frequent components, category vocabularies) are small tables learned
from training rows only and joined back by value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bugscope.functions.hashing import unit_hash
from bugscope.functions.text import char_count, has_value, safe_column_name, tokens, word_count
from bugscope.operators.ranking import global_row_index
from bugscope.schemas import MODEL_INPUT_COLUMNS, PRODUCT_VOCAB, UNLABELED_PRIORITY, UNLABELED_SEVERITY, VERSION_VOCAB

RARE_COMPONENT = "unimportant"
CATEGORY_FIELDS = (("component", "component_init"), ("op_sys", "op_sys_init"))


def model_input(final: DataFrame) -> DataFrame:
    """The creation-time inputs, the reporter's prior count and both labels of every final-table report."""
    return final.select(*MODEL_INPUT_COLUMNS)


def priority_labeled(inputs: DataFrame, unlabeled: Sequence[str] = UNLABELED_PRIORITY) -> DataFrame:
    """Rows with a real priority label; the severity label is dropped."""
    return inputs.filter(~F.col("priority_final").isin(list(unlabeled))).drop("severity_final")


def severity_labeled(inputs: DataFrame, unlabeled: Sequence[str] = UNLABELED_SEVERITY) -> DataFrame:
    """Rows with a real severity label ('' stays a class); the priority label is dropped."""
    return inputs.filter(~F.col("severity_final").isin(list(unlabeled))).drop("priority_final")


def one_hot(column: str, vocabulary: Sequence[str], other: str = "other") -> list:
    """0/1 columns ``<column>_<value>``; values outside the vocabulary set the ``other`` column."""
    c = F.col(column)
    known = [v for v in vocabulary if v != other]
    cols = []
    for v in vocabulary:
        hit = (~c.isin(known) | c.isNull()) if v == other else (c == F.lit(v))
        cols.append(F.coalesce(hit, F.lit(False)).cast("int").alias(f"{column}_{safe_column_name(v)}"))
    return cols


NUMERIC_FEATURES = (
    ["reporter_bug_cnt", "assigned_to_init_bool", "cc_init_cnt", "short_desc_init_wordcnt", "desc_init_wordcnt"]
    + [f"product_init_{safe_column_name(v)}" for v in PRODUCT_VOCAB]
    + [f"version_init_{safe_column_name(v)}" for v in VERSION_VOCAB]
)


def report_features(inputs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The 19 numeric features plus the category and text columns the classifiers read.

    ``keep`` names extra input columns (for example a label) to carry along.
    """
    return inputs.select(
        "id",
        "reporter_bug_cnt",
        has_value("assigned_to_init").alias("assigned_to_init_bool"),
        char_count("cc_init", "@").alias("cc_init_cnt"),
        word_count("short_desc_init").alias("short_desc_init_wordcnt"),
        word_count("desc_init").alias("desc_init_wordcnt"),
        *one_hot("product_init", PRODUCT_VOCAB),
        *one_hot("version_init", VERSION_VOCAB),
        "component_init",
        "op_sys_init",
        "short_desc_init",
        "desc_init",
        *keep,
    )


def frequent_components(train: DataFrame, min_count: int = 100) -> DataFrame:
    """Components seen in more than ``min_count`` training rows (the stored list)."""
    return (
        train.groupBy("component_init")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > min_count)
        .select(F.col("component_init").alias("_frequent"))
    )


def apply_frequent_components(rows: DataFrame, frequent: DataFrame) -> DataFrame:
    """Replace components outside the frequent list by 'unimportant'."""
    j = rows.join(frequent, F.col("component_init") == F.col("_frequent"), "left")
    keep = F.col("_frequent").isNotNull()
    return j.withColumn(
        "component_init", F.when(keep, F.col("component_init")).otherwise(F.lit(RARE_COMPONENT))
    ).drop("_frequent")


def collapse_rare(train: DataFrame, rows: DataFrame, min_count: int = 100) -> DataFrame:
    """Components seen ``min_count`` times or fewer in training become 'unimportant' in ``rows``."""
    return apply_frequent_components(rows, frequent_components(train, min_count))


def category_tokens(rows: DataFrame) -> DataFrame:
    """(id, field, token) for each token occurrence of component and operating system."""
    parts = [
        rows.select("id", F.lit(field).alias("field"), F.explode(tokens(col)).alias("token"))
        for field, col in CATEGORY_FIELDS
    ]
    return parts[0].unionByName(parts[1])


def category_vocabulary(train: DataFrame) -> DataFrame:
    """Every (field, token) seen in the training rows."""
    return category_tokens(train).select("field", "token").distinct()


def category_token_counts(rows: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Per row and known token of component or OS: occurrences; unknown tokens are dropped."""
    counts = category_tokens(rows).groupBy("id", "field", "token").agg(F.count(F.lit(1)).cast("int").alias("n"))
    return counts.join(vocabulary, ["field", "token"], "left_semi").select("id", "field", "token", "n")


def train_test_split(rows: DataFrame, test_share: float = 0.25, seed: int = 42) -> DataFrame:
    """(id, test) per distinct id: the side depends only on the id and the seed."""
    ids = rows.select("id").filter(F.col("id").isNotNull()).distinct()
    return ids.select("id", (unit_hash(seed, "id") < F.lit(float(test_share))).alias("test"))


def in_test(id_col: str, test_share: float = 0.25, seed: int = 42) -> Column:
    """Whether the id hash puts a row on the test side."""
    return unit_hash(seed, id_col) < F.lit(float(test_share))


def split_rows(rows: DataFrame, test_share: float = 0.25, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """(training rows, test rows) by the id hash."""
    test = in_test("id", test_share, seed)
    return rows.filter(~test), rows.filter(test)


def kfold_assign(rows: DataFrame, k: int = 5) -> DataFrame:
    """(id, fold): ``k`` contiguous folds in id order; the first n mod k folds get one extra row."""
    ids = rows.select("id").filter(F.col("id").isNotNull()).distinct()
    indexed = global_row_index(ids, "id")
    n = ids.count()
    base, extra = divmod(n, k)
    cut = extra * (base + 1)
    idx = F.col("row_index")
    fold = F.when(idx < cut, F.floor(idx / F.lit(base + 1))).otherwise(
        F.lit(extra) + F.floor((idx - F.lit(cut)) / F.lit(max(base, 1)))
    )
    return indexed.select("id", fold.cast("int").alias("fold"))
