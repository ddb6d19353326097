"""Incremental refresh of the final table equals a full rebuild, on small built rows."""

from __future__ import annotations

from datetime import datetime, timedelta

from bugscope.operators import lifecycle, refresh
from bugscope.schemas import CHANGES, DESCRIPTIONS, REPORTS, final_table_columns

T0 = datetime(2012, 1, 1, 9, 0, 0)


def _t(minutes: float) -> datetime:
    return T0 + timedelta(minutes=minutes)


def _tables(spark, reports, changes, descriptions):
    return {
        "reports": spark.createDataFrame(reports, REPORTS),
        "changes": spark.createDataFrame(changes, CHANGES),
        "descriptions": spark.createDataFrame(descriptions, DESCRIPTIONS),
    }


def _earlier_cut():
    reports = [
        (1, _t(0), 10, "RESOLVED", "FIXED"),
        (2, _t(100), 10, "CLOSED", "DUPLICATE"),
        (3, _t(200), 10, "VERIFIED", "FIXED"),
        (4, _t(50), 20, "RESOLVED", "WONTFIX"),
        (5, _t(60), None, "RESOLVED", "FIXED"),  # no reporter
        (6, _t(300), 20, "RESOLVED", "FIXED"),
        (6, _t(300), 20, "RESOLVED", "FIXED"),  # repeated row
        (7, _t(400), 30, "NEW", ""),  # open: not eligible
        (10, _t(250), 10, "RESOLVED", "FIXED"),
        (11, _t(175), 10, "RESOLVED", "INVALID"),
        (None, _t(10), 10, "RESOLVED", "FIXED"),  # no id
    ]
    changes = [
        (1, "priority", _t(0), "P2", 1),
        (1, "priority", _t(30), "P1", 1),
        (1, "severity", _t(0), "major", 1),
        (2, "product", _t(100), "Firefox", 2),
        (2, "resolution", _t(150), "duplicate", 2),
        (3, "component", _t(200), "General", 3),
        (3, "component", _t(200), "General", 3),  # repeated row
        (4, "op_sys", _t(50), "Linux", 4),
        (5, "version", None, "trunk", 5),  # no time
        (6, "cc", _t(300), "a@b", 6),
        (7, "bug_status", _t(400), "NEW", 7),
        (11, "priority", _t(175), "P4", 11),
    ]
    descriptions = [
        (1, _t(1), "crash on start"),
        (2, _t(101), "same crash"),
        (3, _t(205), None),
        (4, _t(52), "menu broken"),
        (5, _t(61), "slow"),
        (6, _t(301), "leak"),
        (7, _t(401), "open one"),
        (10, _t(250), "ten"),
        (11, _t(176), "eleven"),
    ]
    return reports, changes, descriptions


def _later_cut():
    reports, changes, descriptions = _earlier_cut()
    reports = [r for r in reports if r[0] != 3] + [
        (3, _t(200), 10, "REOPENED", ""),  # stops qualifying: moves reporter 10's counts
        (8, _t(150), 10, "RESOLVED", "FIXED"),  # new, earlier than 11: moves its count
        (9, _t(500), 40, "RESOLVED", "FIXED"),  # new, lone reporter
    ]
    changes = changes + [
        (1, "priority", _t(600), "P3", 1),  # new change on a stored report
        (8, "severity", _t(150), "minor", 8),
        (9, "product", _t(500), "Core", 9),
    ]
    descriptions = descriptions + [
        (8, _t(151), "new report"),
        (4, _t(52), "menu broken"),  # one more copy of a stored row: same result
        (9, _t(520), "described too late"),  # over ten minutes: not eligible
        (6, _t(299), "earlier comment"),  # changes desc_init of 6
    ]
    return reports, changes, descriptions


def _rows(df):
    return sorted(tuple(r) for r in df.select(*final_table_columns()).collect())


def test_refresh_equals_rebuild(spark):
    old = _tables(spark, *_earlier_cut())
    new = _tables(spark, *_later_cut())
    stored = lifecycle.final_table(old["reports"], old["changes"], old["descriptions"]).checkpoint()
    expected = lifecycle.final_table(new["reports"], new["changes"], new["descriptions"])

    final, affected = refresh.refresh_from_cuts(stored, old, new)
    assert _rows(final) == _rows(expected)

    got = {r["id"]: r["changed"] for r in affected.collect()}
    assert len(got) == affected.count()
    # 1: new change; 4: repeated comment row, same result; 6: earlier comment;
    # 8: new eligible report; 11: one more earlier report of its reporter.
    # 10 keeps its count (3 gone, 8 new), so it is not affected.
    assert got == {1: True, 4: False, 6: True, 8: True, 11: True}
    assert 3 not in {r["id"] for r in final.collect()}


def test_refresh_with_given_ids_and_nothing_new(spark):
    old = _tables(spark, *_earlier_cut())
    stored = lifecycle.final_table(old["reports"], old["changes"], old["descriptions"]).checkpoint()
    touched = spark.createDataFrame([(1,), (5,), (None,)], "id bigint")
    final, affected = refresh.refresh_final(stored, old, touched)
    assert _rows(final) == _rows(stored)
    assert {r["id"]: r["changed"] for r in affected.collect()} == {1: False, 5: False}
    assert refresh.changed_ids(old, old).count() == 0
