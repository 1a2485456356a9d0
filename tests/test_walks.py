"""Sampling and walks: exact draws, frequencies, stop rules and resume."""

import hashlib
import os
import shutil

from pyspark.sql import functions as F

from wordtide import schemas
from wordtide.operators import walks as wk


def h(walk_id, step, seed=42):
    return int(hashlib.md5(f"{seed}:{walk_id}:{step}".encode()).hexdigest()[:15], 16)


def brute_next(model, word, walk_id, step, weighted):
    edges = sorted((w2, n) for (w1, w2), n in model.items() if w1 == word and n > 0)
    if not edges:
        return None
    weights = [n if weighted else 1 for _, n in edges]
    x = h(walk_id, step) % sum(weights)
    hi = 0
    for (w2, _), wt in zip(edges, weights):
        hi += wt
        if x < hi:
            return w2


MODEL = {("the", "cat"): 8, ("the", "dog"): 4, ("cat", "sat"): 4, ("sat", "42"): 1,
         ("42", "zoo"): 2, ("zoo", "closed"): 9, ("in", "the"): 7, ("i", "am"): 6,
         ("The", "end"): 1, ("the", "zero"): 0}


def model_df(spark):
    return spark.createDataFrame([(a, b, n) for (a, b), n in MODEL.items()], schemas.BIGRAMS)


def test_draws_match_brute_force(spark):
    seeds = spark.createDataFrame([(i, "the", 5) for i in range(200)], schemas.WALK_SEEDS)
    for weighted in (True, False):
        stats, cells = wk.sampling_table(model_df(spark), weighted)
        got = {r.walk_id: r.word for r in wk.next_step(
            wk.start_words(seeds).select("walk_id", "step", "word"), stats, cells).collect()}
        assert got == {i: brute_next(MODEL, "the", i, 0, weighted) for i in range(200)}


def test_frequencies_tell_uniform_from_weighted(spark):
    seeds = spark.createDataFrame([(i, "the", 2) for i in range(3000)], schemas.WALK_SEEDS)
    share = {}
    for weighted in (True, False):
        stats, cells = wk.sampling_table(model_df(spark), weighted)
        nxt = wk.next_step(wk.start_words(seeds).select("walk_id", "step", "word"), stats, cells)
        share[weighted] = nxt.where("word = 'cat'").count() / 3000
    assert abs(share[True] - 2 / 3) < 0.04
    assert abs(share[False] - 1 / 2) < 0.04


def test_walks_follow_model_and_stop_rules(spark, tmp_path):
    # Made-up start words, with odd ones: newline, empty, null, unknown, zero limit.
    seeds = spark.createDataFrame(
        [(1, "cat", 10), (2, "cat", 2), (3, "the\n", 4), (4, "", 3), (5, None, 3),
         (6, "nowhere", 3), (7, "the", 0), (8, "closed", 5)], schemas.WALK_SEEDS)
    walks = wk.generate_walks(spark, seeds, model_df(spark), str(tmp_path / "run"))
    got = {}
    for r in walks.collect():
        got.setdefault(r.walk_id, {})[r.step] = r.word
    assert [got[1][s] for s in sorted(got[1])] == ["cat", "sat", "42", "zoo", "closed"]
    assert [got[2][s] for s in sorted(got[2])] == ["cat", "sat"]
    assert len(got[3]) == 4 and got[3][0] == "the"
    assert got[6] == {0: "nowhere"} and got[8] == {0: "closed"}
    assert 4 not in got and 5 not in got and 7 not in got
    for steps in got.values():
        for s in range(1, len(steps)):
            assert MODEL.get((steps[s - 1], steps[s]), 0) > 0
            assert steps[s] == brute_next(MODEL, steps[s - 1], [k for k, v in got.items() if v is steps][0], s - 1, True)


def test_walks_resume_from_written_steps(spark, tmp_path):
    seeds = spark.createDataFrame([(i, "the", 6) for i in range(20)], schemas.WALK_SEEDS)
    run = str(tmp_path / "run")
    first = sorted(wk.generate_walks(spark, seeds, model_df(spark), run).collect())
    # as if the run had been stopped while it wrote step 3
    for step in range(3, 1 + max(r.step for r in first)):
        shutil.rmtree(f"{run}/step={step}")
    os.makedirs(f"{run}/step=3/_temporary")
    kept = os.stat(f"{run}/step=2/_SUCCESS").st_mtime_ns
    again = sorted(wk.generate_walks(spark, seeds, model_df(spark), run).collect())
    assert first == again and os.stat(f"{run}/step=2/_SUCCESS").st_mtime_ns == kept


def test_steps_do_not_shuffle_the_model(spark):
    stats, cells = wk.sampling_table(model_df(spark))
    cells = wk.dealt(wk.with_next_stats(cells, stats))
    frontier = spark.range(5).selectExpr("id AS walk_id", "concat('w', id) AS word", "9 AS max_words", "12L AS total", "4L AS width", "0 AS step")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a large frontier
    try:
        plan = wk.advance(frontier, cells)._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        cells.unpersist()
    assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 1, plan


def test_hot_word_spreads_over_cells(spark):
    edges = spark.createDataFrame([("hot", f"w{i:04d}", (i % 7) + 1) for i in range(1000)],
                                  schemas.BIGRAMS)
    stats, cells = wk.sampling_table(edges, True)
    per_cell = cells.groupBy("cell").count().agg(F.max("count")).collect()[0][0]
    assert cells.count() <= 2 * 1000 and per_cell <= 8


def test_sampling_does_not_depend_on_exchange_reuse(spark):
    edges = spark.range(20_000).selectExpr("'w' AS w1", "concat('s', lpad(id, 6, '0')) AS w2", "1 + id % 3 AS n")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        _, cells = wk.sampling_table(edges)
        ranges = sorted({(r.w2, r.lo, r.hi) for r in cells.collect()})
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    at = 0
    for i, (word, lo, hi) in enumerate(ranges):
        assert (lo, hi) == (at, at + 1 + i % 3), word
        at = hi


def test_rounds_read_few_rows_and_draw_the_same(spark, tmp_path):
    # a word with more edges than a pack holds, one of them far heavier than the others
    model = {("hot", f"w{i:04d}"): 100_000 if i == 500 else i % 7 + 1 for i in range(1000)} | {(f"w{i:04d}", "hot"): 2 for i in range(1000)}
    edges = spark.createDataFrame([(a, b, n) for (a, b), n in model.items()], schemas.BIGRAMS)
    seeds = spark.createDataFrame([(i, "hot", 4) for i in range(300)], schemas.WALK_SEEDS)
    for weighted in (True, False):
        _, packs = wk.packed_table(edges, weighted)
        assert packs.where("w1 = 'hot'").count() < 100
        want = set()
        for walk in range(300):
            word = "hot"
            for step in range(4):
                want.add((walk, step, word))
                word = brute_next(model, word, walk, step, weighted)
        got = [tuple(r) for r in wk.generate_walks(spark, seeds, edges, str(tmp_path / str(weighted)), weighted).collect()]
        assert len(got) == len(want) and set(got) == want
