"""Merging into a table stored in parts."""

from __future__ import annotations

import os

from bugscope.sources.parts import merge_parts, read_parts, write_parts


def files(path):
    return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_merge_touches_only_its_parts(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = lambda data: spark.createDataFrame(data, "id long, attr string, n int")
    stored = {(i, a): i for i in range(40) for a in "xy"}
    write_parts(rows([(*k, n) for k, n in stored.items()]), path, parts=16)
    before = files(path)
    merge_parts(rows([(3, "x", -1), (100, "z", 5)]), path, ["id", "attr"])
    stored |= {(3, "x"): -1, (100, "z"): 5}
    assert {(r.id, r.attr): r.n for r in read_parts(spark, path).collect()} == stored
    folders = lambda paths: {os.path.dirname(f) for f in paths}
    assert 1 <= len(folders(before - files(path))) <= 2 and len(folders(files(path))) == 16

    # Parts may lose all their rows and take new ones later.
    merge_parts(rows([]), path, gone=spark.range(200))
    assert read_parts(spark, path).count() == 0
    merge_parts(rows([]), path)
    merge_parts(rows([(7, "x", 1), (7, "y", 2)]), path)
    assert sorted(map(tuple, read_parts(spark, path).collect())) == [(7, "x", 1), (7, "y", 2)]
