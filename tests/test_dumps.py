"""JSON dump readers: built dump files read back to the rows they were written from."""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime, timedelta

from bugscope.sources.dumps import read_history_dump, read_history_json, read_reports_json, split_dump_files

EPOCH = datetime(1970, 1, 1)


def _wall(seconds):
    return None if seconds is None else EPOCH + timedelta(seconds=seconds)


def _write(path, obj, compact=False):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        if compact:
            json.dump(obj, f, separators=(",", ":"))
        else:
            json.dump(obj, f, indent=1)


def test_reports_dump_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    reports = {
        "101": {"opening": 1167656402, "reporter": 7, "current_status": "RESOLVED", "current_resolution": "FIXED"},
        "102": {"opening": 1167656402.5, "reporter": None, "current_status": "NEW", "current_resolution": ""},
        "103": {"current_status": "CLOSED", "opening": 0, "reporter": 8, "current_resolution": "DUPLICATE"},  # other field order
        "104": {"opening": None, "reporter": 9, "current_status": None},  # a field missing
    }
    # The dump is split over two shard files in one folder.
    _write(os.path.join(folder, "reports.json", "part-0.json"), {"reports": {k: reports[k] for k in ("101", "102")}})
    _write(os.path.join(folder, "reports.json", "part-1.json"), {"reports": {k: reports[k] for k in ("103", "104")}})

    got = sorted(tuple(r) for r in read_reports_json(spark, os.path.join(folder, "reports.json")).collect())
    want = sorted(
        (int(k), _wall(v.get("opening")), v.get("reporter"), v.get("current_status"), v.get("current_resolution"))
        for k, v in reports.items()
    )
    assert got == want


def test_history_dump_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    cc = {
        "5": [{"when": 1000, "what": "a@example.org", "who": 1}, {"when": 1000, "what": "a@example.org", "who": 1}],
        "6": [],  # no updates: no row
        "7": [{"when": 2000, "what": ["x", "y"], "who": 2}, {"when": None, "what": None, "who": None}],
    }
    severity = {"5": [{"who": 3, "what": "Major", "when": 1500}]}
    # A list value is kept as its JSON text as written, so this file is written compactly.
    _write(os.path.join(folder, "cc.json"), {"cc": cc}, compact=True)
    _write(os.path.join(folder, "severity.json"), {"severity": severity})

    got = sorted(read_history_dump(spark, folder, ["cc", "severity"]).collect(), key=str)
    want = sorted(
        [
            (5, "cc", _wall(1000), "a@example.org", 1),
            (5, "cc", _wall(1000), "a@example.org", 1),
            (7, "cc", _wall(2000), '["x","y"]', 2),
            (7, "cc", None, None, None),
            (5, "severity", _wall(1500), "Major", 3),
        ],
        key=str,
    )
    assert [tuple(r) for r in got] == [tuple(w) for w in want]
    assert read_history_json(spark, os.path.join(folder, "cc.json"), "cc").filter("id = 6").count() == 0


def test_dump_files_in_a_table(spark):
    # Made-up files, some of them damaged on purpose.
    log = '{"cc":{"5":[{"when":1000,"what":["é","\\u00e9"],"who":1},{"when":null,"what":" A ","who":2}],"6":[],"5":[{"what":"again","when":7}]}}'
    files = [
        ("reports", '{"reports": {"1": {"opening": 5, "reporter": 7, "current_status": "NEW", "current_resolution": ""}, "2": {}, "1": {"opening": null}}}'),
        ("cc", log), ("cc", log), ("cc", log[:-1]), ("cc", log + "}"), ("cc", log + " x"), ("severity", log), ("cc", "<html>503</html>"), ("cc", ""),
        ("keywords", '{"keywords":{}}'), ("product", '{"product":{}}'), ("version", '{"version":{},"product":{}}'), ("op_sys", "[]"),
    ]
    reports, updates, bad = split_dump_files(spark.createDataFrame([(k, *f) for k, f in enumerate(files)], "file_id long, name string, body string"))
    assert sorted(map(tuple, reports.collect()), key=str) == sorted([(1, _wall(5), 7, "NEW", ""), (2, None, None, None, None), (1, None, None, None, None)], key=str)
    once = [(5, "cc", _wall(1000), '["é","é"]', 1), (5, "cc", None, " A ", 2), (5, "cc", _wall(7), "again", None)]
    got = [(*r[:3], r.what.replace("\\u00e9", "é"), r.who) for r in updates.collect()]
    assert sorted(got, key=str) == sorted(once * 2, key=str)
    reasons = {3: "not_json", 4: "not_json", 5: "not_json", 6: "wrong_name", 7: "not_json", 8: "not_json", 9: "unknown_name", 11: "wrong_name", 12: "not_json"}
    assert {r.file_id: r.reason for r in bad.collect()} == reasons
