"""Sliding-window tag aggregates built from 10-second panes.

Each occurrence is aggregated once into its pane; windows are assembled from
pane partials. Counts over short windows (a handful of panes) copy each pane's
count to its windows and regroup; those over long windows (a 30-minute window
spans 180 panes) are running sums of enter/leave events. Ordered lists (authors,
mentions) are sorted inside each pane and then concatenated pane by pane, which
preserves the global (ts, status_id, pos) order because panes are disjoint time
ranges. Neighbouring windows are cut from one concatenation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtide.functions import panes as P
from wordtide.session import expect_long_values, saved

SLIDE_S = 10


def pane_counts(occ: DataFrame, slide_s: int = SLIDE_S) -> DataFrame:
    return occ.groupBy(P.pane_start("ts", slide_s).alias("pane"), "tag").agg(
        F.count(F.lit(1)).alias("n"))


def pane_details(occ: DataFrame, slide_s: int = SLIDE_S, *keys: str) -> DataFrame:
    """Per (pane, tag), and further ``keys``: count, comma-joined authors and
    space-joined mentions, both in (ts, status_id, pos) order."""
    items = F.array_sort(F.collect_list(F.struct(
        F.col("ts"), F.col("status_id"), F.col("pos"),
        F.coalesce(F.col("author"), F.lit("")).alias("author"), F.col("mentions"))))
    return (occ.groupBy(P.pane_start("ts", slide_s).alias("pane"), "tag", *keys)
            .agg(F.count(F.lit(1)).alias("n"), items.alias("items"))
            .select("pane", "tag", *keys, "n",
                    F.array_join(F.col("items.author"), ",").alias("authors"),
                    F.array_join(F.filter(F.col("items.mentions"), lambda m: m != ""), " ")
                    .alias("mentions")))


def windowed_counts(occ: DataFrame, length_s: int, slide_s: int = SLIDE_S) -> DataFrame:
    """(window_end, tag, n): occurrences per tag in every sliding window."""
    return counts_from_panes(pane_counts(occ, slide_s), length_s, slide_s)


# Windows spanning at most this many panes are summed by copying each pane to
# its windows and aggregating (cheap for small fan-outs); longer windows use
# running sums over enter/leave events.
MAX_COPIES = 30


def counts_from_panes(pane_n: DataFrame, length_s: int, slide_s: int = SLIDE_S,
                      key: str = "tag", value: str = "n") -> DataFrame:
    """(window_end, key, value): sliding-window sums of per-pane values."""
    if length_s // slide_s <= MAX_COPIES:
        return (pane_n.select(F.explode(P.window_ends("pane", length_s, slide_s)).alias("window_end"),
                              key, value)
                .groupBy("window_end", key).agg(F.sum(value).cast("long").alias(value)))
    return running_window_sums(pane_n, length_s, slide_s, key, value)


def running_window_sums(pane_n: DataFrame, length_s: int, slide_s: int = SLIDE_S,
                        key: str = "tag", value: str = "n") -> DataFrame:
    """Sliding-window sums of per-pane values, without re-aggregating copies.

    A pane starting at p belongs to the windows ending at p + slide through
    p + length. It adds its value when it enters (at p + slide) and removes
    it when it leaves (at p + length + slide). A running sum of these events
    per key, in time order, is constant between consecutive events, so each
    run expands directly into its window ends: the work is the size of the
    output, not 180 copies of every pane. A key has at most two events per
    pane, so the per-key sort is bounded by the time span, not by the data.
    """
    enter = pane_n.select(key, (F.col("pane") + F.lit(slide_s)).alias("t"), F.col(value).alias("d"))
    leave = pane_n.select(key, (F.col("pane") + F.lit(length_s + slide_s)).alias("t"),
                          (-F.col(value)).alias("d"))
    by_time = Window.partitionBy(key).orderBy("t")
    runs = (enter.unionByName(leave)
            .withColumn("total", F.sum("d").over(by_time.rangeBetween(Window.unboundedPreceding, 0)))
            .withColumn("next_t", F.lead("t").over(by_time))
            .where((F.col("next_t") > F.col("t")) & (F.col("total") != 0)))
    return runs.select(
        F.explode(F.sequence(F.col("t"), F.col("next_t") - F.lit(slide_s), F.lit(slide_s).cast("long")))
        .alias("window_end"), key, F.col("total").cast("long").alias(value))


#: Ends of short windows that one group of a tag's occurrences covers.
SHORT_GROUP_ENDS = 60


def windowed_details(occ: DataFrame, length_s: int, slide_s: int = SLIDE_S) -> DataFrame:
    """(window_end, tag, n, authors, mentions) for every window and tag."""
    if length_s // slide_s <= MAX_COPIES:
        return _short_details(occ, length_s, slide_s)
    details = pane_details(occ, slide_s)
    ends = running_window_sums(details.select("pane", "tag", "n"), length_s, slide_s)
    return details_for(ends, details, length_s, slide_s, carry=("n",))


def _short_details(occ: DataFrame, length_s: int, slide_s: int) -> DataFrame:
    """Details of short windows from one shuffle.

    Time is cut into blocks much longer than a window, so few occurrences belong to
    two. Occurrences are dealt by tag and block; panes, and then the block's windows,
    are put together where they are.
    """
    expect_long_values(occ.sparkSession)
    block_s, step = SHORT_GROUP_ENDS * slide_s, F.lit(slide_s).cast("long")

    def block(t: Column) -> Column:
        return F.floor(t / F.lit(block_s))

    pane = F.col("pane")
    dealt = (occ.withColumn("pane", P.pane_start("ts", slide_s))
             .withColumn("block", F.explode(F.sequence(block(pane), block(pane + F.lit(length_s - slide_s)))))
             .repartition("tag", "block"))
    groups = (pane_details(dealt, slide_s, "block").groupBy("tag", "block")
              .agg(F.array_sort(F.collect_list(F.struct("pane", "n", "authors", "mentions"))).alias("parts")))

    # a window is named by its last pane, t
    first, last = F.col("block") * block_s, (F.col("block") + 1) * block_s - slide_s
    ts = F.array_distinct(F.flatten(F.transform("parts", lambda p: F.sequence(
        F.greatest(p["pane"], first), F.least(p["pane"] + F.lit(length_s - slide_s), last), step))))
    windows = F.transform(ts, lambda t: F.struct(
        (t + step).alias("window_end"),
        F.filter("parts", lambda p: (p["pane"] <= t) & (p["pane"] > t - F.lit(length_s))).alias("parts")))
    parts = F.col("w.parts")
    return groups.select("tag", F.explode(windows).alias("w")).select(
        "w.window_end", "tag", F.aggregate(parts["n"], F.lit(0).cast("long"), lambda a, n: a + n).alias("n"),
        F.array_join(parts["authors"], ",").alias("authors"),
        F.array_join(F.filter(parts["mentions"], lambda m: m != ""), " ").alias("mentions"))


#: Ends of a tag's windows that one group writes out. Fewer spread a hot tag's long
#: lists over more tasks, but each pane is then copied to more groups.
GROUP_ENDS = 20


def details_for(keys: DataFrame, details: DataFrame, length_s: int, slide_s: int = SLIDE_S,
                carry: tuple = (), totals: tuple = ()) -> DataFrame:
    """Attach authors and mentions over ``length_s`` to (window_end, tag) keys.

    Time is cut into blocks, and each pane goes to the few blocks whose windows can
    hold it. There the tag's panes are joined once, in time order. A window's lists
    are a stretch of the joined ones, from the bytes before its first pane to those
    up to its last, so the panes aren't copied to every window. Columns named in
    ``carry`` ride along with the keys; ``totals`` are columns of ``details`` to sum
    over each window.
    """
    expect_long_values(keys.sparkSession)
    block_s = min(length_s, GROUP_ENDS * slide_s)

    def block(t: Column) -> Column:
        return F.floor(t / F.lit(block_s))

    t = F.col("t")
    # each list ends in a separator; panes without mentions add nothing to them
    sizes = [(F.octet_length("authors") + 1).cast("long").alias("authors_size"),
             F.when(F.col("mentions") != "", F.octet_length("mentions") + 1).otherwise(0).cast("long").alias("mentions_size")]
    panes = (details.select("tag", F.col("pane").alias("t"), F.struct("pane", "authors", "mentions").alias("part"), *sizes, *totals)
             .withColumn("block", F.explode(F.sequence(block(t), block(t + F.lit(length_s - slide_s))))))
    wanted = (keys.select("tag", (F.col("window_end") - F.lit(slide_s)).alias("t"), F.struct("window_end", *carry).alias("key"))
              .withColumn("block", block(t)))

    by_time = Window.partitionBy("tag", "block").orderBy("t")
    summed = ("authors_size", "mentions_size", *totals)
    upto = [F.coalesce(F.sum(c).over(by_time.rangeBetween(Window.unboundedPreceding, 0)), F.lit(0)).alias(f"{c}_upto") for c in summed]
    before = [F.coalesce(F.sum(c).over(by_time.rangeBetween(Window.unboundedPreceding, -length_s)), F.lit(0)).alias(f"{c}_before")
              for c in summed]
    places = [f"{c}_{end}" for c in summed for end in ("before", "upto")]
    window = F.when(F.col("key").isNotNull(), F.struct("key", *places))
    ordered = F.array_sort("parts")
    groups = (wanted.unionByName(panes, allowMissingColumns=True).select("tag", "block", "key", "part", *upto, *before)
              .groupBy("tag", "block").agg(F.collect_list("part").alias("parts"), F.collect_list(window).alias("windows"))
              .where(F.size("windows") > 0)
              .select("tag", "windows", F.array_join(ordered["authors"], ",").cast("binary").alias("authors"),
                      F.array_join(F.filter(ordered["mentions"], lambda m: m != ""), " ").cast("binary").alias("mentions")))

    def stretch(c: str) -> Column:
        start, end = F.col(f"{c}_size_before"), F.col(f"{c}_size_upto")
        return F.substring(F.col(c), (start + 1).cast("int"), F.greatest(end - start - 1, F.lit(0)).cast("int")).cast("string").alias(c)

    # A generator in compiled code holds all rows it makes of a group, here a group's windows
    # with their long lists. Spark doesn't compile lambda functions, so rows come one by one.
    one_by_one = F.filter("windows", lambda w: w.isNotNull())
    return (groups.select("tag", "authors", "mentions", F.inline(one_by_one))
            .select("key.window_end", "tag", *[F.col(f"key.{c}") for c in carry],
                    *[(F.col(f"{c}_upto") - F.col(f"{c}_before")).alias(c) for c in totals],
                    stretch("authors"), stretch("mentions")))


def details_of_few(keys: DataFrame, details: DataFrame, length_s: int, slide_s: int = SLIDE_S,
                   carry: tuple = (), totals: tuple = ()) -> DataFrame:
    """:func:`details_for` keys of a few tags, such as the winners: the panes of other
    tags are left out first. It reads ``keys`` twice, so callers store them."""
    used = details.join(keys.select("tag").distinct(), "tag", "left_semi")
    return details_for(keys, used, length_s, slide_s, carry, totals)


def top_n(summary: DataFrame, n: int = 5, partition: tuple = ("window_end",)) -> DataFrame:
    """Rank rows per window by n descending, ties by tag (code-point order),
    and keep ranks 1..n. Planned as a per-partition WindowGroupLimit before
    the shuffle, so each window ships at most n candidates."""
    w = Window.partitionBy(*partition).orderBy(F.col("n").desc(), F.col("tag").asc())
    return summary.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def ranked_report(occ: DataFrame, rank_length_s: int, detail_length_s: int,
                  n: int = 5, slide_s: int = SLIDE_S) -> DataFrame:
    """Top ``n`` tags per window, ranked by their count over ``rank_length_s``,
    with authors and mentions over ``detail_length_s``.

    Tags are ranked on their counts, then authors and mentions are gathered for the
    winners only. Both steps read ``occ``, so callers store it first.
    """
    winners = top_n(counts_from_panes(pane_counts(occ, slide_s), rank_length_s, slide_s), n)
    winners = saved(winners, "winners")
    used = occ.join(winners.select("tag").distinct(), "tag", "left_semi")
    ranked = details_for(winners, pane_details(used, slide_s), detail_length_s, slide_s, carry=("rank", "n"))
    return ranked.select("window_end", F.col("rank").cast("int").alias("rank"), "tag",
                         F.col("n").cast("long").alias("n"), "authors", "mentions")


def rank_changes(panes: DataFrame, late: DataFrame, length_s: int, n: int = 5, slide_s: int = SLIDE_S) -> DataFrame:
    """What late occurrences change in each window's top ``n``.

    ``panes`` holds the details of all occurrences (see :func:`pane_details`) and
    ``late`` the counts of the late ones. One row per window and tag ranked with or
    without them: both ranks and counts, and authors and mentions of all.
    """
    both = panes.join(late.select("pane", "tag", F.col("n").alias("n_late")), ["pane", "tag"], "left").fillna(0, ["n_late"])
    on_time = both.select("pane", "tag", (F.col("n") - F.col("n_late")).alias("n")).where("n > 0")

    def ranks(pane_n: DataFrame, name: str) -> DataFrame:
        return top_n(counts_from_panes(pane_n, length_s, slide_s), n).select("window_end", "tag", F.col("rank").cast("int").alias(name))

    ranked = saved(ranks(on_time, "rank_on_time").join(ranks(both.select("pane", "tag", "n"), "rank_all"), ["window_end", "tag"], "full"), "ranks")
    counted = both.select("pane", "tag", "authors", "mentions", F.col("n").alias("n_all"), (F.col("n") - F.col("n_late")).alias("n_on_time"))
    return details_of_few(ranked, counted, length_s, slide_s, carry=("rank_on_time", "rank_all"), totals=("n_on_time", "n_all"))


def tag_bursts(occ: DataFrame, length_s: int, n: int = 5, slide_s: int = SLIDE_S) -> DataFrame:
    """Top ``n`` tags per window by growth of their count over the window
    that ended ``length_s`` earlier (0 when the tag was absent then), ties by
    tag. Both counts come from the same pane partials; the earlier window is
    an equi-join on the shifted end."""
    counts = windowed_counts(occ, length_s, slide_s)
    earlier = counts.select((F.col("window_end") + F.lit(length_s)).alias("window_end"), "tag",
                            F.col("n").alias("prev_n"))
    grown = (counts.join(earlier, ["window_end", "tag"], "left")
             .select("window_end", "tag", "n",
                     F.coalesce(F.col("prev_n"), F.lit(0)).cast("long").alias("prev_n"))
             .withColumn("growth", F.col("n") - F.col("prev_n")))
    w = Window.partitionBy("window_end").orderBy(F.col("growth").desc(), F.col("tag").asc())
    return (grown.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("window_end", F.col("rank").cast("int").alias("rank"), "tag", "n", "prev_n",
                    "growth"))


def tag_reach(occ: DataFrame, length_s: int, n: int = 5, slide_s: int = SLIDE_S) -> DataFrame:
    """Top ``n`` tags per window by distinct authors (null authors not
    counted), ties by occurrences and then tag. One account repeating a tag
    raises its occurrences, not its reach. Distinct (pane, tag, author)
    triples are formed first, so the window fan-out applies to those, not to
    raw occurrences."""
    triples = (occ.where(F.col("author").isNotNull())
               .select(P.pane_start("ts", slide_s).alias("pane"), "tag", "author").distinct())
    reach = (triples.select(F.explode(P.window_ends("pane", length_s, slide_s)).alias("window_end"),
                            "tag", "author")
             .distinct().groupBy("window_end", "tag").agg(F.count(F.lit(1)).alias("authors")))
    ranked = reach.join(windowed_counts(occ, length_s, slide_s), ["window_end", "tag"])
    w = Window.partitionBy("window_end").orderBy(F.col("authors").desc(), F.col("n").desc(),
                                                 F.col("tag").asc())
    return (ranked.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("window_end", F.col("rank").cast("int").alias("rank"), "tag",
                    F.col("authors").cast("long").alias("authors"), F.col("n").cast("long").alias("n")))


def ranked_counts(pane_n: DataFrame, length_s: int, n: int = 5, slide_s: int = SLIDE_S) -> DataFrame:
    """Top ``n`` tags per window without their authors and mentions, from pane counts."""
    return top_n(counts_from_panes(pane_n, length_s, slide_s), n)


def episodes(ranked: DataFrame, slide_s: int = SLIDE_S) -> DataFrame:
    """Unbroken runs of windows in which a tag is ranked, per ``horizon_s``.

    Windows of a run are one slide apart, so their ends less their places in the
    tag's history are the same number, which tells runs apart.
    """
    place = F.row_number().over(Window.partitionBy("horizon_s", "tag").orderBy("window_end"))
    # the largest count, and of equal ones the earliest
    peak = F.max(F.struct("n", (-F.col("window_end")).alias("before")))
    return (ranked.withColumn("run", F.col("window_end") - slide_s * place)
            .groupBy("horizon_s", "tag", "run")
            .agg(F.min("window_end").alias("first_end"), F.max("window_end").alias("last_end"),
                 F.count(F.lit(1)).alias("n_windows"), F.min("rank").cast("int").alias("best_rank"), peak.alias("peak"))
            .select("horizon_s", "tag", "first_end", "last_end", "n_windows", "best_rank",
                    F.col("peak.n").alias("peak_n"), (-F.col("peak.before")).alias("peak_end")))
