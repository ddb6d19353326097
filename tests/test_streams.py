"""A stream that is run again takes in only what arrived since."""

from __future__ import annotations

import datetime as dt

from bugscope.schemas import CHANGES
from bugscope.streaming.jobs import stream_report_state


def test_report_state_goes_on(spark, tmp_path):
    when = lambda day: dt.datetime(2010, 1, day)
    land = lambda rows: spark.createDataFrame(rows, CHANGES).coalesce(1).write.mode("append").parquet(str(tmp_path / "changes.parquet"))
    state = lambda: {(r.id, r.attr): (r.n, r.last_when, r.value) for r in stream_report_state(spark, str(tmp_path)).collect()}
    land([(1, "cc", when(1), "A", 1), (1, "cc", when(2), "b ", 1), (2, "cc", when(1), "c", 1), (3, "cc", None, "d", 1)])
    first = {(1, "cc"): (2, when(2), "b"), (2, "cc"): (1, when(1), "c")}
    assert state() == first == state()
    land([(1, "cc", when(3), None, 1), (1, "product", when(1), "Core", 1), (4, "cc", when(1), "e", 1)])
    assert state() == first | {(1, "cc"): (3, when(3), ""), (1, "product"): (1, when(1), "core"), (4, "cc"): (1, when(1), "e")}
