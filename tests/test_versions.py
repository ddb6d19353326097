"""Past states, track records, survival and the audit against plain computations over made-up reports and change logs."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from bugscope.operators import audit, survival, versions
from bugscope.schemas import ATTRS

CHANGES = "id long, attr string, when_created timestamp_ntz, what string, who long"
REPORTS = "id long, opening timestamp_ntz, reporter long, current_status string, current_resolution string"
NEW = "id long, opening timestamp_ntz, reporter long"
START = dt.datetime(2010, 1, 1)
DONE = ("resolved", "verified", "closed")


def clean(what):
    return (what or "").strip(" ").lower()


@pytest.fixture(scope="module")
def log():
    """Report 1 has a third of all updates; some are repeated, undated, of unknown attributes or at one time."""
    rng = random.Random(5)
    values = {
        "bug_status": ["NEW", "new ", "Resolved", "CLOSED", None],
        "product": ["Core", " core", "Firefox", None],
        "resolution": ["", "FIXED", "fixed ", "Duplicate", "INVALID", None],
        "cc": ["a", "b"],
        "keywords": ["x"],
    }
    rows = []
    for _ in range(1200):
        attr = rng.choice(list(values))
        when = START + dt.timedelta(days=rng.randrange(0, 400), hours=rng.choice([0, 0, 7]))
        rows.append((1 if rng.random() < 0.33 else rng.randrange(2, 90), attr, when, rng.choice(values[attr]), 5))
    rows += rows[:50] + [(3, "product", None, "core", 5), (95, "cc", START, "", 5)]
    rng.shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def reports():
    """Reporter 7 filed a third of all reports; some have no reporter or no time."""
    rng = random.Random(6)
    rows = []
    for i in range(1, 90):
        when = None if i % 17 == 0 else START + dt.timedelta(days=rng.randrange(0, 400), hours=rng.choice([0, 7]))
        rows.append((i, when, None if i % 13 == 0 else 7 if rng.random() < 0.33 else rng.randrange(1, 12), "NEW", ""))
    return rows + rows[:9]


def value_at(rows, i, attr, inside):
    """The greatest value at the latest time that ``inside`` accepts; '' without one."""
    own = [(when, clean(what)) for j, a, when, what, _ in rows if j == i and a == attr and when and inside(when)]
    return max(own)[1] if own else ""


def test_versions(spark, log):
    expected = []
    for i in {r[0] for r in log}:
        states = []
        for when in sorted({w for j, a, w, *_ in log if j == i and a in ATTRS and w}):
            state = tuple(value_at(log, i, a, lambda w: w <= when) for a in ATTRS)
            if not states or states[-1][1] != state:
                states.append((when, state))
        ends = [w for w, _ in states[1:]] + [None]
        expected += [(i, n + 1, when, end, *state) for n, ((when, state), end) in enumerate(zip(states, ends))]
    got = versions.report_versions(spark.createDataFrame(log, CHANGES))
    assert got.columns == ["id", "seq", "valid_from", "valid_to", *ATTRS]
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_track_record(spark, log, reports):
    new = [(1000 + n, START + dt.timedelta(days=40 * n), n) for n in range(12)] + [(1020, START, None), (1021, None, 7)]
    stored = sorted(set(r[:3] for r in reports), key=lambda r: r[0])
    expected = {}
    for is_new, rows in ((False, stored), (True, new)):
        for i, opening, reporter in rows:
            before = [j for j, when, who in stored if None not in (opening, reporter, when) and who == reporter and when < opening]
            turned_out = Counter(value_at(log, j, "resolution", lambda w: w < opening) for j in before)
            expected[i, is_new] = (len(before), *[turned_out[o] for o in versions.OUTCOMES])
    frames = spark.createDataFrame(reports, REPORTS), spark.createDataFrame(log, CHANGES), spark.createDataFrame(new + new[:3], NEW)
    got = versions.reporter_track_record(*frames)
    assert got.columns == ["id", "is_new", "prior_reports", "prior_fixed", "prior_duplicate", "prior_invalid"]
    rows = got.collect()
    assert len(rows) == len(expected) and {tuple(r)[:2]: tuple(r)[2:] for r in rows} == expected


def test_survival(spark, log):
    end = max(r[2] for r in log if r[2])
    watched = {}
    for i in {r[0] for r in log}:
        statuses = [(w, clean(what)) for j, a, w, what, _ in log if j == i and a == "bug_status" and w]
        if statuses:
            done = min((w for w, s in statuses if s in DONE), default=None)
            first = min((w for j, a, w, *_ in log if j == i and a == "product" and w), default=None)
            watched.setdefault(value_at(log, i, "product", lambda w: w == first), []).append(((done or end) - min(statuses)[0], done is not None))
    expected = {}
    for product, times in watched.items():
        for days in survival.SURVIVAL_DAYS:
            share, resolved = 1.0, [t for t, done in times if done and t <= dt.timedelta(days=days)]
            for t in set(resolved):
                share *= 1 - resolved.count(t) / sum(u >= t for u, _ in times)
            expected[product, days] = (len(times), len(resolved), pytest.approx(share, abs=1e-12))
    got = survival.resolution_survival(spark.createDataFrame(log, CHANGES))
    assert got.columns == ["product", "days", "reports", "resolved", "open_share"]
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got.collect()} == expected


def test_audit(spark):
    day = lambda n: START + dt.timedelta(days=n)
    tables = {
        "reports": spark.createDataFrame([(1, day(5), 1, "NEW", ""), (1, day(3), 1, "NEW", ""), (2, None, 1, "NEW", ""), (3, day(1), 1, "NEW", "")], REPORTS),
        "changes": spark.createDataFrame([(1, "cc", day(4), "a", 1), (1, "cc", day(2), "a", 1), (1, "cc", None, "a", 1), (2, "cc", day(0), "a", 1), (9, "cc", day(0), "a", 1)], CHANGES),
        "descriptions": spark.createDataFrame([(3, day(0), "x"), (3, day(0), "x"), (8, day(0), None)], "id long, when_created timestamp_ntz, descr string"),
        "dupe_links": spark.createDataFrame([(1, 7), (1, None), (6, 2)], "id long, duplicate_of_id long"),
    }
    expected = {
        ("reports", "repeated_id"): (4, 2),
        ("changes", "unknown_id"): (5, 1),
        ("changes", "too_early"): (5, 1),
        ("descriptions", "repeated_id"): (3, 2),
        ("descriptions", "unknown_id"): (3, 1),
        ("descriptions", "too_early"): (3, 2),
        ("dupe_links", "repeated_id"): (3, 2),
        ("dupe_links", "unknown_id"): (3, 1),
        ("dupe_links", "unknown_original"): (3, 1),
    }
    broken = None
    for name, rows in tables.items():
        found = audit.broken_rules(name, rows, tables["reports"])
        assert found.columns == ["table_name", "rule", *rows.columns]
        broken = found if broken is None else broken.unionByName(found, allowMissingColumns=True)
    counted = audit.rule_counts(tables, broken)
    assert {tuple(r)[:2]: tuple(r)[2:] for r in counted.collect()} == expected


def test_empty_tables(spark):
    changes, reports, new = (spark.createDataFrame([], s) for s in (CHANGES, REPORTS, NEW))
    assert versions.report_versions(changes).collect() == [] == survival.resolution_survival(changes).collect()
    assert versions.reporter_track_record(reports, changes, new).collect() == []
