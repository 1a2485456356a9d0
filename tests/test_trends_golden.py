"""Hand-worked hashtag cases: tokenising, windows, ranking and report lines."""

import datetime as dt
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from wordtide import schemas
from wordtide.operators import posts as po
from wordtide.operators import windows as wn

EPOCH = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
E0 = int(EPOCH.timestamp())

# Made-up posts: [post_id, seconds after EPOCH, author, text].
POSTS = [
    [1, 1, "ann", "#spark is fast @bob"],
    [2, 5, "bob", "#spark #data @ann @cy"],
    [3, 12, "ann", "#spark #spark"],
    [4, 15, "cy", "no tags @ann"],
    [5, 20, "dee", "#Spark  #data, # a#b"],
    [6, 125, "eve", "#data @bob:"],
    [7, 126, "fay", "x\n#hidden"],
    [8, 127, "gus", None],
]


def statuses(spark, rows=POSTS, repeat=(2,)):
    data = []
    for pid, sec, author, text in rows:
        ts = EPOCH + dt.timedelta(seconds=sec)
        row = (pid, ts, ts + dt.timedelta(seconds=1), (author, 1000 + pid), text, "en")
        data.append(row)
        if pid in repeat:
            data.append(row)
    return spark.createDataFrame(data, schemas.STATUSES)


def test_occurrences_follow_space_split_rules(spark):
    occ = po.tag_occurrences(statuses(spark)).orderBy("status_id", "pos").collect()
    assert len(occ) == 9
    assert [r.tag for r in occ if r.status_id == 5] == ["#Spark", "#data,", "#"]
    assert [r.tag for r in occ if r.status_id == 3] == ["#spark", "#spark"]
    assert {r.status_id for r in occ} == {1, 2, 3, 5, 6}
    assert [r.mentions for r in occ if r.status_id == 2] == ["@ann @cy", "@ann @cy"]


def test_extract_counts_null_and_empty(spark):
    rows = {r.post_id: r for r in po.extract_hashtags(statuses(spark)).collect()}
    assert rows[8].hashtags == "" and rows[8].n_tags == 0
    assert rows[7].hashtags == "" and rows[7].n_tags == 0
    assert rows[3].hashtags == "#spark #spark" and rows[3].n_tags == 2
    mentions = {r.post_id: r for r in po.extract_mentions(statuses(spark)).collect()}
    assert mentions[6].mentions == "@bob:"


def test_windowed_counts_match_brute_force(spark):
    occ = po.tag_occurrences(statuses(spark))
    got = {(r.window_end, r.tag): r.n for r in wn.windowed_counts(occ, 120).collect()}
    want = {}
    for r in occ.collect():
        t = int(r.ts.timestamp())
        for end in range((t // 10 + 1) * 10, t + 121, 10):
            if end - 120 <= t < end:
                want[(end, r.tag)] = want.get((end, r.tag), 0) + 1
    assert got == want


def test_late_rule_boundary(spark):
    base = EPOCH
    rows = [(1, base, base + dt.timedelta(minutes=10), ("a", 1), "#x", "en"),
            (2, base, base + dt.timedelta(minutes=10, microseconds=1000), ("b", 2), "#x", "en"),
            (2, base, base + dt.timedelta(minutes=10, microseconds=1000), ("b", 2), "#x", "en")]
    df = spark.createDataFrame(rows, schemas.STATUSES)
    late = po.late_status_quarantine(df).collect()
    assert [(r.status_id, r.lag_s, r.author) for r in late] == [(2, 600, "b")]
    assert po.on_time(df).select("status_id").distinct().collect()[0].status_id == 1


def test_top_n_is_planned_with_group_limit(spark):
    occ = po.tag_occurrences(statuses(spark))
    plan = wn.top_n(wn.windowed_counts(occ, 120), 5)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "Python" not in plan


def test_reach_discounts_one_prolific_account(spark):
    # Made-up feed: one account repeats #loud; three accounts use #wide once.
    rows = [[i, i, "desk", "#loud"] for i in range(1, 7)] + \
           [[10 + i, 2 + i, f"u{i}", "#wide"] for i in range(3)]
    occ = po.tag_occurrences(statuses(spark, rows, repeat=()))
    reach = {(r.window_end - E0, r.rank): (r.tag, r.authors, r.n) for r in wn.tag_reach(occ, 120).collect()}
    assert reach[(20, 1)] == ("#wide", 3, 3) and reach[(20, 2)] == ("#loud", 1, 6)
    counts = {(r.window_end - E0, r.tag): r.n for r in wn.windowed_counts(occ, 120).collect()}
    assert counts[(20, "#loud")] > counts[(20, "#wide")]


def test_bursts_compare_with_earlier_window(spark):
    rows = [[1, 5, "a", "#x"], [2, 125, "b", "#x #x #y"], [3, 126, "c", "#x"]]
    occ = po.tag_occurrences(statuses(spark, rows, repeat=()))
    got = {(r.window_end - E0, r.tag): (r.n, r.prev_n, r.growth) for r in wn.tag_bursts(occ, 120).collect()}
    assert got[(130, "#x")] == (3, 1, 2) and got[(130, "#y")] == (1, 0, 1)


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    from wordtide.sources.tables import read_table
    statuses_df = read_table(spark, small_dir, "statuses")
    results = []
    for parts in (1, 7):
        occ = po.tag_occurrences(statuses_df.repartition(parts))
        results.append((sorted(wn.windowed_details(occ, 1800).collect()),
                        sorted(wn.ranked_report(occ, 120, 1800, 5).collect())))
    assert results[0] == results[1]


def test_long_details_reach_over_time_blocks(spark):
    # one made-up hot tag, posted every 70 seconds for three hours
    posts = [[i, 70 * i, f"a{i}", f"#hot @m{i}"] for i in range(155)]
    occ = po.tag_occurrences(statuses(spark, posts, repeat=()))
    found = {r.window_end: r for r in wn.windowed_details(occ, 1800).collect()}
    assert len(found) == (70 * 154 // 10 * 10 + 1800) // 10
    for end, r in found.items():
        inside = [i for i in range(155) if end - 1800 <= E0 + 70 * i < end]
        assert r.n == len(inside)
        assert r.authors == ",".join(f"a{i}" for i in inside)
        assert r.mentions == " ".join(f"@m{i}" for i in inside)


def test_long_lists_of_a_hot_tag_are_spread_over_tasks(spark):
    # one tag in every pane of an hour; one task must not write its long windows in a row
    occ = spark.range(360).select(
        F.timestamp_seconds(F.col("id") * 10).alias("ts"), F.col("id").alias("status_id"), F.lit(0).alias("pos"), F.lit("#hot").alias("tag"),
        F.concat(F.lit("é"), "id").alias("author"), F.when(F.col("id") % 2 == 0, F.concat(F.lit("@m"), "id")).otherwise("").alias("mentions"))
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        rows = wn.windowed_details(occ, 1800).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert len(rows) == 539
    for row in rows:
        end = row["window_end"] // 10
        ids = range(max(0, end - 180), min(360, end))
        assert row["n"] == len(ids)
        assert row["authors"] == ",".join(f"é{i}" for i in ids)
        assert row["mentions"] == " ".join(f"@m{i}" for i in ids if i % 2 == 0)
    assert max(Counter(row["task"] for row in rows).values()) <= 140
