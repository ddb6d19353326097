"""Loads of stored answers go on where the last one ended."""

from __future__ import annotations

from bugscope.plans import ingest
from bugscope.plans.workspace import Workspace


def test_a_second_load_appends_nothing(spark, data_dir, tmp_path):
    first = ingest.enrich_descriptions(spark, data_dir, str(tmp_path)).count()
    assert first > 0
    assert ingest.enrich_descriptions(spark, data_dir, str(tmp_path)).count() == 0


def test_a_load_without_a_good_answer_leaves_all_pending(spark, data_dir, tmp_path):
    ws = Workspace(spark, data_dir)
    reports, known, answers = (ws.table(n) for n in ("reports", "descriptions", "api_responses"))
    store = str(tmp_path)
    assert ingest.load_descriptions(reports, known, answers.filter("false"), store).count() == 0
    half = answers.filter("id % 2 = 0")
    stopped = ingest.load_descriptions(reports, known, half, store)
    rest = ingest.load_descriptions(reports, known, answers, store)
    loaded = [r["id"] for r in stopped.select("id").union(rest.select("id")).collect()]
    assert len(loaded) == len(set(loaded)) > stopped.count() > 0
