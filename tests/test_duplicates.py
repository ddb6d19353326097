"""Pair operators checked against brute-force versions on small built rows."""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import functions as F
from bugscope.operators import duplicates as DP

T0 = dt.datetime(2010, 1, 1)


def _t(days: float) -> dt.datetime:
    return T0 + dt.timedelta(days=days)


FINAL_SCHEMA = (
    "id long, opening timestamp_ntz, closing timestamp_ntz, product_init string, component_init string, "
    "reporter long, op_sys_init string, short_desc_init string, desc_init string"
)


def _final(spark):
    rows = [
        (1, _t(0), _t(400), "firefox", "general", 10, "linux", "crash on start", "firefox crashes on start"),
        (2, _t(5), _t(6), "firefox", "general", 11, "windows", "menu bug", "the menu is broken"),
        (3, _t(10), None, "firefox", "ui", 10, "linux", "still open", "never closed"),
        (4, _t(30), _t(30), "firefox", "ui", 12, None, "same time", "closing equals opening"),
        (5, _t(100), _t(200), "firefox", "general", None, "linux", "crash on start", "firefox crashes on start"),
        (6, _t(150), _t(800), "core", "js", 13, "mac", "js error", None),
        (7, _t(160), _t(170), "core", "js", 13, "mac", "", ""),
        (8, _t(400), _t(900), "firefox", "general", 10, "linux", "crash again", "crash again on start"),
        (9, None, _t(5), "firefox", "general", 10, "linux", "no opening", "no opening"),
        (10, _t(200), _t(300), "firefox", "ui", 14, "linux", "equal bound", "opens when 5 closes"),
    ]
    return spark.createDataFrame(rows, FINAL_SCHEMA)


def _brute_open(final_rows, product=None):
    out = set()
    for d, o in itertools.product(final_rows, final_rows):
        if d.id == o.id or d.opening is None or o.opening is None or o.closing is None:
            continue
        if product is not None and d.product_init != product:
            continue
        if o.product_init == d.product_init and o.opening < d.opening < o.closing:
            out.add((d.id, o.id))
    return out


def test_interval_join_equals_plain_join(spark):
    final = _final(spark)
    rows = final.collect()
    for days in (1, 7, 30, 365):
        got = {(r.id, r.duplicate_of_id) for r in DP.candidate_ids(final, None, bucket_days=days).collect()}
        assert got == _brute_open(rows)
    got = {(r.id, r.duplicate_of_id) for r in DP.candidate_ids(final, "firefox").collect()}
    assert got == _brute_open(rows, "firefox")


def test_candidate_pairs_carry_both_sides_through_one_join(spark, capsys):
    final = _final(spark)
    pairs = DP.candidate_pairs(final, "firefox")
    pairs.explain()
    # A second join would shuffle pairs.
    assert capsys.readouterr().out.count("Join ") == 1
    expected = DP.with_sides(DP.candidate_ids(final, "firefox"), final)
    key = lambda r: (r.id, r.duplicate_of_id)
    assert pairs.columns == expected.columns and sorted(pairs.collect(), key=key) == sorted(expected.collect(), key=key)


def test_candidate_ids_do_not_repeat(spark):
    pairs = DP.candidate_ids(_final(spark), None, bucket_days=1)
    assert pairs.count() == pairs.distinct().count()


def test_known_pairs_symmetric_and_distinct(spark):
    links = spark.createDataFrame(
        [(1, 2), (1, 2), (2, 1), (3, None), (4, 4), (5, 1)], "id long, duplicate_of_id long"
    )
    got = {(r.a, r.b) for r in DP.known_pairs(links).collect()}
    assert got == {(1, 2), (2, 1), (4, 4), (5, 1), (1, 5)}
    assert DP.known_pairs(links).count() == len(got)


def test_positive_pairs_and_funnel(spark):
    final = _final(spark)
    links = spark.createDataFrame(
        # 8 -> 1: 1 open at 8's filing? 400 is not < 400, so not open.
        [(5, 1), (5, 1), (8, 1), (2, 1), (7, 6), (2, None), (5, 99), (10, 5)],
        "id long, duplicate_of_id long",
    )
    got = {(r.id, r.duplicate_of_id) for r in DP.duplicate_pair_ids(links, final, "firefox").collect()}
    assert got == {(5, 1), (2, 1)}
    funnel = {r.name: r.n for r in DP.duplicate_pair_funnel(links, final, "firefox").collect()}
    assert funnel == {"all_links": 7, "target_known": 5, "original_open": 3, "same_product": 3, "in_product": 2}


def test_negative_draws_are_valid_and_complete(spark):
    pool = spark.createDataFrame([(i,) for i in range(100, 110)], "id long")
    positives = spark.createDataFrame([(100, 101), (105, 100), (109, 108)], "id long, duplicate_of_id long")
    known = DP.known_pairs(
        spark.createDataFrame([(100, 101), (100, 102), (100, 103), (105, 100), (109, 108)], "id long, duplicate_of_id long")
    )
    draws = DP.negative_pair_ids(positives, pool, known, seed=7)
    rows = draws.collect()
    banned = {(r.a, r.b) for r in known.collect()}
    per_pair = {}
    for r in rows:
        assert r.id != r.duplicate_of_id
        assert (r.id, r.duplicate_of_id) not in banned
        assert 100 <= r.duplicate_of_id < 110
        per_pair.setdefault(r.id, 0)
        per_pair[r.id] += 1
    assert per_pair == {100: 7, 105: 7, 109: 7}
    again = DP.negative_pair_ids(positives.repartition(3), pool.repartition(2), known, seed=7)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))


def test_negative_draw_with_one_valid_partner(spark):
    pool = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    positives = spark.createDataFrame([(1, 2)], "id long, duplicate_of_id long")
    known = DP.known_pairs(spark.createDataFrame([(1, 2)], "id long, duplicate_of_id long"))
    got = [r.duplicate_of_id for r in DP.negative_pair_ids(positives, pool, known).collect()]
    assert got == [3] * 7


def test_negative_draw_with_no_valid_partner(spark):
    pool = spark.createDataFrame([(1,), (2,)], "id long")
    positives = spark.createDataFrame([(1, 2)], "id long, duplicate_of_id long")
    known = DP.known_pairs(spark.createDataFrame([(1, 2)], "id long, duplicate_of_id long"))
    assert DP.negative_pair_ids(positives, pool, known).count() == 0


SCORED = [
    (1, 10, 0.9),
    (1, 11, 0.5),
    (1, 12, 0.5),
    (1, 13, 0.1),
    (2, 20, 0.3),
    (3, 30, 0.7),
    (3, 31, 0.7),
]


def test_top_n_orders_by_score_then_id(spark):
    scored = spark.createDataFrame(SCORED, "id long, duplicate_of_id long, score double")
    got = [(r.id, r.rank, r.duplicate_of_id) for r in DP.top_n_duplicates(scored, 3).orderBy("id", "rank").collect()]
    assert got == [(1, 1, 10), (1, 2, 11), (1, 3, 12), (2, 1, 20), (3, 1, 30), (3, 2, 31)]


def test_true_position_matches_sorting(spark):
    scored = spark.createDataFrame(SCORED, "id long, duplicate_of_id long, score double")
    truth = spark.createDataFrame(
        [(1, 12), (1, 13), (2, 99), (3, 31), (4, 40)], "id long, duplicate_of_id long"
    )
    got = {r.id: (r.dupl_pos, r.candidates) for r in DP.true_duplicate_position(truth, scored).collect()}
    assert got == {1: (2, 4), 2: (None, 1), 3: (1, 2), 4: (None, 0)}


def test_recall_at_k(spark):
    ev = spark.createDataFrame([(1, 0, 10), (2, 5, 20), (3, None, 30), (4, 60, 40)], "id long, dupl_pos int, candidates int")
    got = {r.k: (r.n, r.recall, r.mean_candidates) for r in DP.recall_at_k(ev).collect()}
    assert got == {3: (4, 0.25, 25.0), 10: (4, 0.5, 25.0), 50: (4, 0.5, 25.0)}


def test_pair_features_distances(spark):
    final = _final(spark)
    pairs = spark.createDataFrame([(5, 1), (7, 6), (2, 1), (10, 3)], "id long, duplicate_of_id long")
    vocab = DP.pair_vocabulary(final, pairs.select("id"))
    ids = pairs.select("id").unionByName(pairs.select(F.col("duplicate_of_id").alias("id")))
    feats = DP.pair_features(DP.comparison_sides(pairs, final), DP.report_vectors(final, ids, vocab))
    got = {(r.id, r.duplicate_of_id): r for r in feats.collect()}
    same = got[(5, 1)]
    assert abs(same.desc_dist) < 1e-9 and abs(same.short_desc_dist) < 1e-9
    assert (same.same_component, same.same_reporter, same.same_op_sys) == (1, 0, 1)
    empty = got[(7, 6)]
    assert empty.desc_dist == 1.0 and empty.short_desc_dist == 1.0
    assert (empty.same_component, empty.same_reporter, empty.same_op_sys) == (1, 1, 1)
    for r in got.values():
        assert 0.0 <= r.desc_dist <= 1.0 and 0.0 <= r.short_desc_dist <= 1.0


def _brute_roots(edges):
    nxt = {}
    for a, b in edges:
        if b is not None and a != b:
            nxt[a] = min(nxt.get(a, b), b)
    out = {}
    for v in nxt:
        path, seen = [v], {v: 0}
        cur = v
        while cur in nxt:
            cur = nxt[cur]
            if cur in seen:
                cyc = path[seen[cur]:]
                out[v] = (min(cyc), seen[cur])
                break
            seen[cur] = len(path)
            path.append(cur)
        else:
            out[v] = (cur, len(path) - 1)
    return out


def test_duplicate_roots_match_walks(spark):
    edges = [
        (1, 2), (2, 3), (3, None),  # chain to 3
        (4, 5), (5, 6), (6, 4), (7, 4), (8, 7),  # cycle 4-5-6 with a tail 8 -> 7 -> 4
        (9, 9),  # self link is no edge
        (10, 12), (10, 11), (11, 20),  # smallest target wins
        (30, 31), (31, 30),  # two-cycle
        (40, 41), (40, 41),  # repeated row
    ]
    links = spark.createDataFrame(edges, "id long, duplicate_of_id long")
    got = {r.id: (r.root, r.hops) for r in DP.duplicate_roots(links).collect()}
    assert got == _brute_roots(edges)
