"""Approximate counting jobs with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions import panes as P
from wordtide.operators import bigrams as bg
from wordtide.operators import posts as po
from wordtide.operators import sketches as sk
from wordtide.operators import windows as wn
from wordtide.sources.tables import read_table

TOP_TAG_EPSILON = 0.001
TRENDING_LENGTH_S = 1800
TRENDING_SUPPORT = 0.01
TRENDING_COUNTERS = 500
SLIDE_S = 10


def approx_top_tags(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most used hashtags over the whole feed: every estimate is within
    epsilon * T below the exact count, T being the number of occurrences."""
    occ = po.tag_occurrences(read_table(spark, data_dir, "statuses"))
    return sk.top_k(sk.heavy_hitters(occ, "tag", TOP_TAG_EPSILON), "tag", k)


def approx_trending_tags_30min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter tags of every 30-minute window sliding by 10 seconds.

    Each 10-second pane keeps a summary of at most C counters; a window sums
    the summaries of its 180 panes, so its state is bounded by 180 * C keys
    whatever the number of distinct tags, and each estimate undercounts by at
    most W / (C + 1), W being the window's occurrences. Pairs whose estimate
    reaches (support - 1/(C + 1)) * W are reported: this keeps every tag
    with at least ``support`` * W occurrences and nothing below half of it.
    """
    occ = po.tag_occurrences(read_table(spark, data_dir, "statuses"))
    pane_n = occ.groupBy(P.pane_start("ts", SLIDE_S).alias("pane"), "tag").agg(
        F.count(F.lit(1)).alias("n"))
    totals = wn.counts_from_panes(
        pane_n.groupBy("pane").agg(F.sum("n").alias("w")).withColumn("all", F.lit(0)),
        TRENDING_LENGTH_S, SLIDE_S, key="all", value="w").select("window_end", "w")
    summaries = sk.pane_summaries(pane_n, "pane", "tag", TRENDING_COUNTERS)
    windows = wn.counts_from_panes(summaries, TRENDING_LENGTH_S, SLIDE_S, key="tag", value="n_est")
    threshold = TRENDING_SUPPORT - 1.0 / (TRENDING_COUNTERS + 1)
    return (windows.join(totals, "window_end")
            .where(F.col("n_est") >= F.col("w") * F.lit(threshold))
            .select("window_end", "tag", "n_est"))


def approx_bigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate summed count of every corpus word pair from a count-min
    sketch of fixed size (error well under 0.1% of the total absolute count
    for all but a tiny fraction of pairs)."""
    good = bg.parse_ngram_lines(read_table(spark, data_dir, "ngram_lines"))
    return sk.count_min_estimates(good, ["w1", "w2"], "match_count")
