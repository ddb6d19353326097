"""Readers for the tracker's JSON dumps.

The dump has one file per table. ``reports.json`` is one object
``{"reports": {"<id>": {"opening": <epoch s>, "reporter": n,
"current_status": s, "current_resolution": s}}}``; each change log
``<attr>.json`` is ``{"<attr>": {"<id>": [{"when": <epoch s>, "what": v,
"who": n}, ...]}}``. A dump may also be split into several such files (a
folder of shards). Each file is a single JSON document, so one task parses
one file; everything after the parse (the map explode and all later work)
is spread over the cluster by id.

Fields are bound by name, and the names are parameters. ``what`` is read as
text, so a list or object value is kept as its JSON text.

Dump files may also come as rows of a table (name, body). Those that are cut off,
hold something else or stand under another file's name are told apart from the good ones.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bugscope.functions.time import from_epoch_seconds
from bugscope.schemas import ATTRS, CHANGES, REPORTS

# Table column -> JSON field name, for report objects and for change-log updates.
REPORT_FIELDS = {"opening": "opening", "reporter": "reporter", "current_status": "current_status", "current_resolution": "current_resolution"}
UPDATE_FIELDS = {"when_created": "when", "what": "what", "who": "who"}

_JSON_TYPES = {"opening": T.DoubleType(), "when_created": T.DoubleType(), "reporter": T.LongType(), "who": T.LongType()}


def _object_type(fields: Mapping[str, str]) -> T.StructType:
    return T.StructType([T.StructField(name, _JSON_TYPES.get(col, T.StringType())) for col, name in fields.items()])


def _value(col: str, field: str, struct: str) -> F.Column:
    v = F.col(f"{struct}.`{field}`")
    return from_epoch_seconds(v) if col in ("opening", "when_created") else v


def read_reports_json(spark: SparkSession, path: str, fields: Mapping[str, str] = REPORT_FIELDS) -> DataFrame:
    """One row per report of a reports dump (a file or a folder of files); the map key becomes ``id``."""
    schema = T.StructType([T.StructField("reports", T.MapType(T.StringType(), _object_type(fields)))])
    raw = spark.read.schema(schema).option("multiLine", True).option("recursiveFileLookup", True).json(path)
    rows = raw.select(F.explode("reports").alias("key", "r"))
    out = rows.select(
        F.col("key").cast("long").alias("id"),
        *[_value(col, name, "r").alias(col) for col, name in fields.items()],
    )
    return out.select(*[F.col(f.name).cast(f.dataType) for f in REPORTS.fields])


def read_history_json(spark: SparkSession, path: str, attr: str, fields: Mapping[str, str] = UPDATE_FIELDS) -> DataFrame:
    """One row per update of one attribute's change-log dump; an empty list gives no row."""
    update = _object_type(fields)
    schema = T.StructType([T.StructField(attr, T.MapType(T.StringType(), T.ArrayType(update)))])
    raw = spark.read.schema(schema).option("multiLine", True).option("recursiveFileLookup", True).json(path)
    rows = raw.select(F.explode(attr).alias("key", "updates")).select("key", F.explode("updates").alias("u"))
    out = rows.select(
        F.col("key").cast("long").alias("id"),
        F.lit(attr).alias("attr"),
        *[_value(col, name, "u").alias(col) for col, name in fields.items()],
    )
    return out.select(*[F.col(f.name).cast(f.dataType) for f in CHANGES.fields])


def read_history_dump(
    spark: SparkSession, folder: str, attrs: Sequence[str] = ATTRS, fields: Mapping[str, str] = UPDATE_FIELDS
) -> DataFrame:
    """The change logs of all ``attrs`` from ``<folder>/<attr>.json`` (a file or a folder of shards), as one table."""
    parts = [read_history_json(spark, os.path.join(folder, f"{a}.json"), a, fields) for a in attrs]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def split_dump_files(files: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Reports, updates and bad files of a table of dump files (file_id, name, body).

    A file is good when its body is one whole JSON object whose only key is its name, and that is ``reports`` or
    an attribute. Repeated entries and files all count. Updates come with their times, NULL where they have none;
    bad files with the reason: ``unknown_name``, ``not_json`` or ``wrong_name``.
    """
    # Inside a list, anything that follows the object spoils the whole.
    whole = lambda inner: F.from_json(F.concat(F.lit("["), "body", F.lit("]")), f"array<map<string, map<string, {inner}>>>")
    # Any list of objects is whole; what the objects hold is looked at next.
    outline = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), "array<map<string, string>>")
    known = F.col("name").isin("reports", *ATTRS)
    reason = (
        F.when(~known, "unknown_name")
        .when(F.coalesce(F.size(outline), F.lit(-1)) != 1, "not_json")
        .when(~F.map_keys(outline[0]).eqNullSafe(F.array("name")), "wrong_name")
    )
    checked = files.select("file_id", "name", "body", reason.alias("reason"))
    good = checked.filter(F.col("reason").isNull())

    def entries(rows: DataFrame, inner: str) -> DataFrame:
        return rows.select("name", F.explode(F.map_values(whole(inner)[0])[0]).alias("key", "entry"))

    def row(fields: Mapping[str, str], struct: str) -> list[F.Column]:
        return [_value(col, name, struct).alias(col) for col, name in fields.items()]

    reports = entries(good.filter("name = 'reports'"), _object_type(REPORT_FIELDS).simpleString())
    reports = reports.select(F.col("key").cast("long").alias("id"), *row(REPORT_FIELDS, "entry"))
    updates = entries(good.filter("name <> 'reports'"), f"array<{_object_type(UPDATE_FIELDS).simpleString()}>")
    updates = updates.select("name", "key", F.explode("entry").alias("u"))
    updates = updates.select(F.col("key").cast("long").alias("id"), F.col("name").alias("attr"), *row(UPDATE_FIELDS, "u"))
    typed = lambda df, schema: df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    return typed(reports, REPORTS), typed(updates, CHANGES), checked.filter(F.col("reason").isNotNull()).select("file_id", "name", "reason")
