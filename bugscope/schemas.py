"""Declared schemas and domain constants.

Every input is read with a declared ``StructType`` so a malformed file
fails fast instead of silently changing column types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven change-log attributes, in the column order of the final table.
ATTRS = (
    "assigned_to",
    "bug_status",
    "cc",
    "component",
    "op_sys",
    "priority",
    "product",
    "resolution",
    "severity",
    "short_desc",
    "version",
)

# Statuses that mark a report as closed (exact, case-sensitive values).
CLOSED_STATUSES = ("RESOLVED", "VERIFIED", "CLOSED")

# Tracker defaults that carry no label information.
UNLABELED_SEVERITY = ("normal", "enhancement")
UNLABELED_PRIORITY = ("", "--")

# Ordered label scales (most to least severe / urgent).
SEVERITY_SCALE = ("blocker", "critical", "major", "minor", "trivial")
PRIORITY_SCALE = ("p1", "p2", "p3", "p4", "p5")

# One-hot vocabularies of the tabular features; 'other' absorbs the rest.
PRODUCT_VOCAB = ("other", "core", "firefox", "thunderbird", "bugzilla", "browser", "webtools", "psm")
VERSION_VOCAB = ("other", "trunk", "unspecified", "other branch", "2.0 branch", "1.0 branch")

# Products kept by name when product reassignment is measured on a folded scale.
NAMED_PRODUCTS = ("core", "firefox", "thunderbird", "bugzilla", "browser", "webtools", "psm")

REPORTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("opening", T.TimestampNTZType()),
        T.StructField("reporter", T.LongType()),
        T.StructField("current_status", T.StringType()),
        T.StructField("current_resolution", T.StringType()),
    ]
)

CHANGES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("attr", T.StringType()),
        T.StructField("when_created", T.TimestampNTZType()),
        T.StructField("what", T.StringType()),
        T.StructField("who", T.LongType()),
    ]
)

# The landed history table: same columns as changes, attr first.
HISTORY = T.StructType(
    [
        T.StructField("attr", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("when_created", T.TimestampNTZType()),
        T.StructField("what", T.StringType()),
        T.StructField("who", T.LongType()),
    ]
)

DESCRIPTIONS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("when_created", T.TimestampNTZType()),
        T.StructField("descr", T.StringType()),
    ]
)

DUPE_LINKS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("duplicate_of_id", T.LongType()),
    ]
)

API_RESPONSES = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

NEW_REPORTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("opening", T.TimestampNTZType()),
        T.StructField("reporter", T.LongType()),
        T.StructField("product", T.StringType()),
        T.StructField("component", T.StringType()),
        T.StructField("op_sys", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("assignee", T.StringType()),
        T.StructField("cc", T.StringType()),
        T.StructField("short_desc", T.StringType()),
        T.StructField("descr", T.StringType()),
    ]
)

DUMP_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

DUPLICATE_EVAL = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("dupl_pos", T.IntegerType()),
        T.StructField("candidates", T.IntegerType()),
    ]
)

TABLES = {
    "reports": REPORTS,
    "changes": CHANGES,
    "history": HISTORY,
    "descriptions": DESCRIPTIONS,
    "dupe_links": DUPE_LINKS,
    "duplicates": DUPE_LINKS,
    "api_responses": API_RESPONSES,
    "new_reports": NEW_REPORTS,
    "dump_files": DUMP_FILES,
    "duplicate_eval": DUPLICATE_EVAL,
}

# Columns that describe one side of a report pair.
# Creation-time model inputs and the two labels.
MODEL_INPUT_COLUMNS = (
    "id",
    "reporter_bug_cnt",
    "assigned_to_init",
    "cc_init",
    "product_init",
    "version_init",
    "component_init",
    "op_sys_init",
    "desc_init",
    "short_desc_init",
    "priority_final",
    "severity_final",
)


def final_table_columns() -> list[str]:
    """Column order of the reconstructed final table."""
    cols = ["id", "opening", "reporter", "current_status", "current_resolution"]
    for a in ATTRS:
        cols += [f"{a}_cnt", f"{a}_init", f"{a}_final"]
    return cols + ["desc_init", "closing", "reporter_bug_cnt"]
