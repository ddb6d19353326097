"""Column functions over strings (all JVM-side built-ins, no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a run of two or more Unicode letters, digits or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"
# A word for shingling is a maximal run of Unicode letters or digits.
WORD_PATTERN = r"[\p{L}\p{N}]+"
# A word for counting is a maximal run of characters that are not Unicode
# whitespace (ASCII blanks, the information separators, NEL and the Z classes).
NON_BLANK_PATTERN = r"[^\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c: str | Column) -> Column:
    """Lower case, spaces (only) trimmed at both ends, NULL as ''."""
    return F.coalesce(F.lower(F.trim(_col(c))), F.lit(""))


def word_count(c: str | Column) -> Column:
    """Number of maximal runs of non-whitespace characters; 0 for '' or NULL."""
    return F.coalesce(F.regexp_count(_col(c), F.lit(NON_BLANK_PATTERN)), F.lit(0)).cast("int")


def char_count(c: str | Column, ch: str) -> Column:
    """Occurrences of one literal character; 0 for NULL."""
    return F.coalesce(F.regexp_count(_col(c), F.lit(ch)), F.lit(0)).cast("int")


def has_value(c: str | Column) -> Column:
    """0 for '' (or NULL), else 1."""
    return F.when(F.coalesce(_col(c), F.lit("")) == "", F.lit(0)).otherwise(F.lit(1)).cast("int")


def tokens(c: str | Column) -> Column:
    """Lower-cased tokens (runs of 2+ letters, digits or '_') as an array; [] for NULL."""
    return F.coalesce(F.regexp_extract_all(F.lower(_col(c)), F.lit(TOKEN_PATTERN), 0), F.array().cast("array<string>"))


def words(c: str | Column) -> Column:
    """Lower-cased maximal runs of letters or digits as an array; [] for NULL."""
    return F.coalesce(F.regexp_extract_all(F.lower(_col(c)), F.lit(WORD_PATTERN), 0), F.array().cast("array<string>"))


def safe_column_name(value: str) -> str:
    """Column-name form of a category value: dots and spaces become '_'."""
    return value.replace(".", "_").replace(" ", "_")
