"""Repeated steps along the weighted links of a graph, for all nodes at once.

Links are (a, b, share), where the shares of each a sum to 1. They are dealt to the
tasks by ``a`` once and kept that way, so each step moves only the nodes' values.
Every step is written to shared storage before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from wordtide.session import saved


def outgoing_shares(edges: DataFrame, a: str, b: str, weight: str) -> DataFrame:
    """Links (a, b, share) from edges with positive weights, dealt by ``a`` and held."""
    used = edges.where(F.col(weight) > 0).select(F.col(a).alias("a"), F.col(b).alias("b"), F.col(weight).alias("w"))
    totals = used.groupBy("a").agg(F.sum("w").alias("total"))
    links = saved(used.join(totals, "a").select("a", "b", (F.col("w") / F.col("total")).alias("share")), "links")
    parts = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return links.repartition(parts, "a").persist()


def influence(accounts: DataFrame, links: DataFrame, damping: float = 0.85, error: float = 5e-5) -> DataFrame:
    """(account, score): the share of time that a reader spends on each account who
    follows its links with probability ``damping`` and else, or where there are no
    links, goes on at any account. Scores sum to 1.

    What accounts without links pass on reaches all alike. So the scores are in
    proportion to y = 1 + damping * (what y sends along the links), whose terms are
    added up step by step, from 1 on. ``gain`` is the newest term. If no account's
    gain is over ``r`` times its last one, none ever will be, as all that is sent is
    positive. What is still missing then is at most gain * r / (1 - r). In closed
    circles gains can take turns, so r may stay over 1. But all gains together shrink
    by ``damping`` at least, which bounds what any account still misses. The steps end
    once one of the two bounds is below the share ``error`` of every account's value.
    """
    state = saved(accounts.select("account", F.lit(1.0).alias("y"), F.lit(1.0).alias("gain")), "influence")
    missing = 1.0
    while missing > error:
        sent = (links.join(state.where("gain > 0"), links.a == state.account)
                .select(F.col("b").alias("account"), (damping * F.col("share") * F.col("gain")).alias("new"),
                        F.lit(0.0).alias("y"), F.lit(0.0).alias("old")))
        step = (sent.union(state.select("account", F.lit(0.0), "y", "gain")).groupBy("account")
                .agg(F.sum("new").alias("gain"), F.sum("y").alias("y"), F.sum("old").alias("old"))
                .select("account", (F.col("y") + F.col("gain")).alias("y"), "gain", "old"))
        seen = Observation()
        watched = step.observe(seen, F.max(F.when(F.col("gain") > 0, F.col("gain") / F.col("old"))).alias("ratio"),
                               F.max(F.col("gain") / F.col("y")).alias("gain"), F.sum("gain").alias("all"))
        state = saved(watched, "influence").drop("old")
        ratio, gain, together = (seen.get[k] or 0.0 for k in ("ratio", "gain", "all"))
        missing = together * damping / (1 - damping)  # values are 1 at least
        if ratio < 1:
            missing = min(missing, gain * ratio / (1 - ratio))
    total = state.agg(F.sum("y")).first()[0]
    return state.select("account", (F.col("y") / F.lit(total)).alias("score"))


def expected_visits(starts: DataFrame, links: DataFrame) -> DataFrame:
    """(word, expected): how often walks along the links visit each word on average.

    ``starts`` holds (word, limit, n): n walks from ``word`` that visit ``limit`` words
    at most. The walks at step t are those with a limit over t, so the visits are the
    sum over t of the starts with a limit over t, sent t steps on. That sum is built
    from its end: what is there so far goes one step on, and the starts with a limit
    over the step before join in. One value per word is enough, whatever the limits.
    """
    starts = saved(starts.groupBy("word", "limit").agg(F.sum("n").cast("double").alias("n")).where("limit > 0"), "starts")
    limits = sorted((r.limit for r in starts.select("limit").distinct().collect()), reverse=True)
    visits = starts.where("false").select("word", F.col("n").alias("expected"))
    for step in range(max(limits, default=0) - 1, -1, -1):
        sent = links.join(visits, links.a == visits.word).select(F.col("b").alias("word"), (F.col("share") * F.col("expected")).alias("n"))
        visits = saved(sent.union(starts.where(F.col("limit") > step).select("word", "n"))
                       .groupBy("word").agg(F.sum("n").alias("expected")), "visits")
    return visits
