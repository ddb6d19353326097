"""The stages of the corpus pipeline on small documents built here, with odd rows and clashing column names.

All texts are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
import pytest

import corpus_pipeline
from bugscope.llm import decontamination, mixing, secret_ledger, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, lines_removed string, of string, copies int, copy int, _guess int"


def sentence(rng, words, n=40):
    return " ".join(rng.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(3)
    words = {"en": [f"{a}{b}ing" for a in "bcdfgh" for b in "aeiou"], "de": [f"{a}{b}schen" for a in "klmnpr" for b in "aeiou"]}
    rows = [(k, sentence(rng, words["de" if k % 3 == 0 else "en"]), "de" if k % 3 == 0 else "en", f"s{k % 5}") for k in range(300)]
    item = sentence(random.Random(99), [f"q{k}z" for k in range(500)])
    rows += [(1000, rows[1][1], "en", "s1"), (1001, rows[4][1] + " end", None, "s2"), (1002, rows[7][1] + " " + item, "en", "s3")]
    rows += [(1003, None, None, "s1"), (1004, "", "en", "s1"), (1005, "12 34", None, None), (5, rows[5][1], "de", "s0")]
    rows = [(k, t if t is None or k >= 300 else f"{t}\nall rights reserved by nobody at all", lang, s) for k, t, lang, s in rows]
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame([(k, t, lang, s, len(t or ""), "mine", "own", "o", 7, 8, 9) for k, t, lang, s in rows], SCHEMA)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(0, item), (1, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_every_stage_does_its_work(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    ids = {}
    for name, stage in corpus_pipeline.STAGES:
        out = corpus_pipeline.stored(stage(spark, docs, corpus), name)
        if name != "mix":
            assert out.columns == docs.columns
        assert {r.score for r in out.select("score").distinct().collect()} == {"mine"}
        docs, ids[name] = out, [r.doc_id for r in out.select("doc_id").collect()]
    assert {1003, 1004, 1005}.isdisjoint(ids["language"]) and {1000, 1001, 1002} <= set(ids["language"])
    assert len(ids["boilerplate"]) == len(ids["language"])
    assert {1000, 1001}.isdisjoint(ids["near_copies"]) and ids["near_copies"].count(5) == 1
    assert set(ids["near_copies"]) - set(ids["benchmark_leaks"]) == {1002}
    assert set(ids["mix"]) <= set(ids["benchmark_leaks"])


def test_no_document_goes_when_no_language_is_known(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").drop("lang").selectExpr("*", "cast(null as string) lang")
    assert corpus_pipeline.keep_known_languages(spark, docs, corpus).count() == docs.count()


def test_empty_table(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, corpus), name)
    assert docs.count() == 0


def test_clashing_names_are_left_alone(spark):
    docs = spark.createDataFrame([(1, "a b c", "s", 1, 2, 3, 4)], "doc_id long, text string, source string, of int, of_size int, copies int, copy int")
    assert {tuple(r) for r in mixing.mixture(docs).collect()} == {(1, "a b c", "s", 1, 2, 3, 4)}
    found, _ = secret_ledger.scan_versions(docs)
    assert found.select("doc_id", "of", "copies").collect() == [(1, 1, 3)]


def test_alignment_equals_plain_smith_waterman():
    rng = np.random.default_rng(5)
    for _ in range(30):
        item, text = rng.integers(1, 6, rng.integers(1, 9)), rng.integers(1, 6, 15)
        cells = np.zeros((len(item) + 1, len(text) + 1))
        for i, a in enumerate(item):
            for j, b in enumerate(text):
                step = decontamination.MATCH if a == b else decontamination.MISMATCH
                cells[i + 1, j + 1] = max(0, cells[i, j] + step, cells[i, j + 1] - decontamination.GAP, cells[i + 1, j] - decontamination.GAP)
        assert decontamination.align(item.astype(np.uint64), text[None].astype(np.uint64))[0][0] == cells.max()


def test_wide_stretches_are_cut_so_that_each_copy_fits_into_a_part():
    width = np.array([10, 4_000, 50_000])
    doc, own, low, wide = decontamination.cut_wide(np.arange(3), np.arange(3), np.array([5, 100, 0]), width, np.array([20, 30, 40]))
    assert wide.max() < 700 and doc.tolist() == own.tolist()
    for k, first in ((1, 100), (2, 0)):
        begins, ends = low[doc == k], (low + wide)[doc == k]
        assert begins[0] == first and ends[-1] == first + width[k]
        assert (ends[:-1] - begins[1:] >= 90).all()


def test_many_toxic_words_take_linear_time():
    # Made-up toxic word, repeated half a million times.
    model = toxicity.ToxicityModel(np.zeros(toxicity.FEATURES), np.zeros((2, 2)))
    evidence, found = toxicity.tag(model, {b"bad": 5.0, b"ok": -5.0}, [b"ok bad", b"bad " * 500_000, b"", b"ok"])
    assert [len(f) for f in found] == [1, 500_000, 0, 0] and found[0].tolist() == [1]
