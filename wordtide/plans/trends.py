"""Hashtag trend jobs over the stored status feed (batch).

Windows are named by their end in epoch seconds and slide by 10 seconds.
A repeated status_id always counts once. Unless a job says otherwise, no
late rule applies: every stored status counts, timed by created_at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions import formats
from wordtide.operators import graphs
from wordtide.operators import posts as po
from wordtide.operators import windows as wn
from wordtide.session import FEW_LONG_ROWS, saved, scratch_path
from wordtide.sources.tables import read_table

SHORT_S = 120
LONG_S = 1800
TOP_N = 5


def _statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "statuses")


def _occurrences(spark: SparkSession, data_dir: str, time_col: str = "created_at",
                 on_time_only: bool = False) -> DataFrame:
    st = _statuses(spark, data_dir)
    if on_time_only:
        st = po.on_time(st)
    return po.tag_occurrences(st, time_col)


def _stored_occurrences(spark: SparkSession, data_dir: str, time_col: str = "created_at") -> DataFrame:
    """The occurrences from one scan of the feed, for jobs that use them more than once."""
    return saved(_occurrences(spark, data_dir, time_col), "occurrences")


def project_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return po.project_posts(_statuses(spark, data_dir))


def extract_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    return po.extract_hashtags(_statuses(spark, data_dir))


def extract_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return po.extract_mentions(_statuses(spark, data_dir))


def explode_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    return _occurrences(spark, data_dir)


def late_status_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return po.late_status_quarantine(_statuses(spark, data_dir))


def windowed_tag_counts_2min(spark: SparkSession, data_dir: str) -> DataFrame:
    return wn.windowed_counts(_occurrences(spark, data_dir), SHORT_S)


def windowed_tag_counts_30min(spark: SparkSession, data_dir: str) -> DataFrame:
    return wn.windowed_counts(_occurrences(spark, data_dir), LONG_S)


def windowed_tag_details_2min(spark: SparkSession, data_dir: str) -> DataFrame:
    return wn.windowed_details(_occurrences(spark, data_dir), SHORT_S).drop("n")


def windowed_tag_details_30min(spark: SparkSession, data_dir: str) -> DataFrame:
    return wn.windowed_details(_occurrences(spark, data_dir), LONG_S).drop("n")


def join_tag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Details and counts of the same 2-minute window, produced by one fused
    aggregate: both sides share their keys, so the join is implicit."""
    return wn.windowed_details(_occurrences(spark, data_dir), SHORT_S).select(
        "window_end", "tag", "n", "authors", "mentions")


def join_tag_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    """2-minute counts paired with 30-minute details, for tags active in the
    last 2 minutes. Details are gathered only for the surviving keys."""
    details = wn.pane_details(_occurrences(spark, data_dir))
    counts = wn.counts_from_panes(details.select("pane", "tag", "n"), SHORT_S)
    return wn.details_for(counts, details, LONG_S, carry=("n",)).select(
        "window_end", "tag", "n", "authors", "mentions")


def top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return wn.ranked_report(_stored_occurrences(spark, data_dir), SHORT_S, SHORT_S, TOP_N)


def format_tag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_tags(spark, data_dir).select(
        "window_end", "rank", formats.tag_report_line("n", "tag", "authors", "mentions").alias("line"))


def arrival_time_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows placed by received_at instead of created_at; nothing is late."""
    return wn.ranked_report(_stored_occurrences(spark, data_dir, time_col="received_at"),
                            SHORT_S, SHORT_S, TOP_N)


def hashtag_trends_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both horizons' top-5 reports recomputed over the whole stored feed."""
    occ = _stored_occurrences(spark, data_dir)
    parts = [wn.ranked_report(occ, h, h, TOP_N).select(F.lit(h).cast("int").alias("horizon_s"), "*")
             for h in (SHORT_S, LONG_S)]
    return parts[0].unionByName(parts[1])


def trend_report(occ: DataFrame, rank_length_s: int, detail_length_s: int,
                 n: int = TOP_N) -> DataFrame:
    """Ranked rows plus their rendered report line."""
    ranked = wn.ranked_report(occ, rank_length_s, detail_length_s, n)
    return ranked.withColumn("line", formats.tag_report_line("n", "tag", "authors", "mentions"))


def tag_bursts_2min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags rising fastest: top 5 per 2-minute window by growth over the
    window that ended 2 minutes earlier."""
    return wn.tag_bursts(_occurrences(spark, data_dir), SHORT_S, TOP_N)


def tag_reach_2min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 5 tags per 2-minute window by distinct authors."""
    return wn.tag_reach(_occurrences(spark, data_dir), SHORT_S, TOP_N)


def trend_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history of trends: when each tag entered the top 5 of either horizon, how
    long it stayed and how high it rose."""
    panes = saved(wn.pane_counts(_occurrences(spark, data_dir)), "pane-counts")
    parts = [wn.ranked_counts(panes, h, TOP_N).select(F.lit(h).cast("int").alias("horizon_s"), "window_end", "rank", "tag", "n")
             for h in (SHORT_S, LONG_S)]
    return wn.episodes(parts[0].unionByName(parts[1]))


def related_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags that stand in the same statuses, to find what belongs together."""
    return po.related_tags(_statuses(spark, data_dir))


def mention_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts by influence: a mention counts for more if the account that makes it
    is itself mentioned by accounts that count."""
    accounts, mentions = po.mention_counts(_statuses(spark, data_dir))
    mentions = saved(mentions, "mentions")
    links = graphs.outgoing_shares(mentions, "a", "b", "n")
    scores = graphs.influence(accounts, links)
    links.unpersist()
    received = mentions.groupBy(F.col("b").alias("account")).agg(F.sum("n").alias("n_mentions"))
    return scores.join(received, "account", "left").select(
        "account", F.coalesce("n_mentions", F.lit(0)).cast("long").alias("n_mentions"), "score")


def replay_late(statuses: DataFrame, reports: str) -> DataFrame:
    """Fold the quarantined late statuses into the reports of both horizons.

    The corrected reports are written to ``reports`` with authors and mentions.
    Returns how each ranked tag's place and count differ with and without them."""
    quarantine = saved(po.late_status_quarantine(statuses).select("status_id"), "late")
    late = saved(wn.pane_counts(po.tag_occurrences(statuses.join(quarantine, "status_id", "left_semi"))), "late-panes")
    panes = saved(wn.pane_details(po.tag_occurrences(statuses)), "panes")
    parts = [wn.rank_changes(panes, late, h, TOP_N).select(F.lit(h).cast("int").alias("horizon_s"), "*") for h in (SHORT_S, LONG_S)]
    changes = saved(parts[0].unionByName(parts[1]), "rank-changes", **FEW_LONG_ROWS)
    (changes.where("rank_all IS NOT NULL").select(
        "horizon_s", "window_end", F.col("rank_all").alias("rank"), "tag", F.col("n_all").alias("n"), "authors", "mentions",
        formats.tag_report_line("n_all", "tag", "authors", "mentions").alias("line")).write.mode("overwrite").options(**FEW_LONG_ROWS).parquet(reports))
    return changes.drop("authors", "mentions")


def late_status_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the lateness limit changes each window's ranking."""
    changes = replay_late(_statuses(spark, data_dir), scratch_path(spark, "corrected-reports") + "/reports")
    return changes.select("horizon_s", "window_end", "tag", "rank_on_time", "rank_all", "n_on_time", "n_all")
