"""The approximate jobs keep their stated bounds on whole tables."""

from pyspark.sql import functions as F

from wordtide.operators import bigrams as bg
from wordtide.operators import posts as po
from wordtide.plans import approx, trends
from wordtide.sources.tables import read_table


def test_top_tags_undercount_by_at_most_epsilon(spark, small_dir):
    occ = po.tag_occurrences(read_table(spark, small_dir, "statuses"))
    exact = {r.tag: r["count"] for r in occ.groupBy("tag").count().collect()}
    slack = approx.TOP_TAG_EPSILON * sum(exact.values())
    found = approx.approx_top_tags(spark, small_dir).collect()
    assert len(found) == min(10, len(exact))
    assert all(exact[r.tag] - slack <= r.n_est <= exact[r.tag] for r in found)


def test_trending_tags_keep_every_frequent_tag(spark, small_dir):
    exact = {(r.window_end, r.tag): r.n for r in trends.windowed_tag_counts_30min(spark, small_dir).select(
        F.col("window_end").cast("long").alias("window_end"), "tag", "n").collect()}
    total = {}
    for (end, _), n in exact.items():
        total[end] = total.get(end, 0) + n
    found = {(r.window_end, r.tag): r.n_est for r in approx.approx_trending_tags_30min(spark, small_dir).select(
        F.col("window_end").cast("long").alias("window_end"), "tag", "n_est").collect()}
    assert {k for k, n in exact.items() if n >= approx.TRENDING_SUPPORT * total[k[0]]} <= found.keys()
    for key, n in found.items():
        assert exact[key] - total[key[0]] / (approx.TRENDING_COUNTERS + 1) <= n <= exact[key]


def test_bigram_estimates_stay_near_the_sums(spark, small_dir):
    good = bg.parse_ngram_lines(read_table(spark, small_dir, "ngram_lines"))
    exact = {(r.w1, r.w2): r.n for r in good.groupBy("w1", "w2").agg(F.sum("match_count").alias("n")).collect()}
    mass = good.agg(F.sum(F.abs("match_count"))).first()[0]
    found = {(r.w1, r.w2): r.n_est for r in approx.approx_bigram_counts(spark, small_dir).collect()}
    assert found.keys() == exact.keys()
    assert sum(abs(found[k] - n) <= 0.001 * mass for k, n in exact.items()) >= 0.99 * len(exact)
