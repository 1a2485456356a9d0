"""Approximate counts stay within their stated bounds (brute-force checks)."""

import random

from pyspark.sql import functions as F

from wordtide.operators import sketches as sk


def test_heavy_hitters_bound(spark):
    rng = random.Random(7)
    # Made-up skewed keys: one key holds a third of all items.
    items = ["hot"] * 4000 + [f"k{rng.randint(0, 3000)}" for _ in range(8000)]
    rng.shuffle(items)
    df = spark.createDataFrame([(x,) for x in items], "tag STRING").repartition(6)
    est = {r.tag: r.n_est for r in sk.heavy_hitters(df, "tag", 0.01).collect()}
    exact = {}
    for x in items:
        exact[x] = exact.get(x, 0) + 1
    for key, n in est.items():
        assert exact[key] - 0.01 * len(items) <= n <= exact[key]
    assert est["hot"] >= 4000 - 120
    top = sk.top_k(sk.heavy_hitters(df, "tag", 0.01), "tag", 3).collect()
    assert top[0].tag == "hot" and [r.rank for r in top] == [1, 2, 3]


def test_count_min_signed_bound(spark):
    rng = random.Random(3)
    rows = [(f"a{rng.randint(0, 500)}", f"b{rng.randint(0, 5)}", rng.randint(-5, 50)) for _ in range(5000)]
    df = spark.createDataFrame(rows, "w1 STRING, w2 STRING, c BIGINT")
    est = {(r.w1, r.w2): r.n_est for r in sk.count_min_estimates(df, ["w1", "w2"], "c", width=2048).collect()}
    exact, mass = {}, 0
    for a, b, c in rows:
        exact[(a, b)] = exact.get((a, b), 0) + c
        mass += abs(c)
    assert set(est) == set(exact)
    ok = sum(abs(est[k] - exact[k]) <= 0.002 * mass for k in exact)
    assert ok >= 0.99 * len(exact)


def test_pane_summaries_bound(spark):
    rows = [(p, f"t{i % 50}", (i % 13) + 1) for p in range(3) for i in range(200)]
    counts = spark.createDataFrame(rows, "pane BIGINT, tag STRING, n BIGINT").groupBy("pane", "tag").agg(
        F.sum("n").alias("n"))
    exact = {(r.pane, r.tag): r.n for r in counts.collect()}
    totals = {}
    for (p, _), n in exact.items():
        totals[p] = totals.get(p, 0) + n
    got = {(r.pane, r.tag): r.n_est for r in sk.pane_summaries(counts, "pane", "tag", 10).collect()}
    assert max(sum(1 for k in got if k[0] == p) for p in totals) <= 10
    for (p, t), n in got.items():
        assert exact[(p, t)] - totals[p] / 11 <= n <= exact[(p, t)]
