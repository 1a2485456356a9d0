"""From raw statuses to posts and hashtag occurrences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.functions import tokens as tk

LATENESS_S = 600


def unique_statuses(statuses: DataFrame) -> DataFrame:
    """One row per status_id.

    Re-delivered statuses are identical copies, so removing repeated rows of
    the (already projected) columns keeps one copy per status_id. A plain
    ``distinct`` plans as a hash aggregate combined map-side, where keeping
    the first row per id would need a sort-based aggregate.
    """
    return statuses.distinct()


def on_time(statuses: DataFrame, lateness_s: int = LATENESS_S) -> DataFrame:
    """Statuses received no more than ``lateness_s`` after creation."""
    lag = F.unix_micros("received_at") - F.unix_micros("created_at")
    return statuses.where(lag <= F.lit(lateness_s * 1_000_000))


def late(statuses: DataFrame, lateness_s: int = LATENESS_S) -> DataFrame:
    lag = F.unix_micros("received_at") - F.unix_micros("created_at")
    return statuses.where(lag > F.lit(lateness_s * 1_000_000))


def late_status_quarantine(statuses: DataFrame, lateness_s: int = LATENESS_S) -> DataFrame:
    """Distinct statuses the trend streams exclude as late, with their lag."""
    lag_us = F.unix_micros("received_at") - F.unix_micros("created_at")
    return unique_statuses(
        late(statuses, lateness_s).select(
            "status_id", "created_at", "received_at",
            F.floor(lag_us / F.lit(1_000_000)).cast("long").alias("lag_s"),
            F.col("user.screen_name").alias("author"))
    )


def project_posts(statuses: DataFrame) -> DataFrame:
    """post_id, event time, author's screen name and text; one row per status."""
    return unique_statuses(statuses.select(
        "status_id", "created_at", F.col("user.screen_name").alias("author"), "text")
    ).select(F.col("status_id").alias("post_id"), F.col("created_at").alias("ts"),
             "author", "text")


def extract_hashtags(statuses: DataFrame) -> DataFrame:
    tags = tk.hashtags("text")
    return unique_statuses(statuses.select("status_id", "text")).select(
        F.col("status_id").alias("post_id"),
        tk.joined(tags).alias("hashtags"),
        tk.counted(tags).alias("n_tags"))


def extract_mentions(statuses: DataFrame) -> DataFrame:
    ments = tk.mentions("text")
    return unique_statuses(statuses.select("status_id", "text")).select(
        F.col("status_id").alias("post_id"),
        tk.joined(ments).alias("mentions"),
        tk.counted(ments).alias("n_mentions"))


def tag_occurrences(statuses: DataFrame, time_col: str = "created_at") -> DataFrame:
    """One row per hashtag occurrence: status_id, pos, ts, tag, author, mentions.

    ``mentions`` is the post's whole mention list joined by one space, so every
    tag of a post carries the same list. Statuses are deduplicated after the
    tags and mentions are extracted and untagged posts dropped, so the
    shuffle moves tagged posts' short token lists, never their full text.
    """
    posts = statuses.select(
        "status_id", F.col(time_col).alias("ts"), F.col("user.screen_name").alias("author"),
        tk.hashtags("text").alias("tags"), tk.joined(tk.mentions("text")).alias("mentions"),
    ).where(F.size("tags") > 0)
    posts = unique_statuses(posts)
    return posts.select(
        "status_id", F.posexplode("tags").alias("pos", "tag"), "ts", "author", "mentions"
    ).select("status_id", F.col("pos").cast("int").alias("pos"), "ts", "tag", "author", "mentions")


def mention_counts(statuses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accounts (account), and (a, b, n): in how many of a's statuses b is mentioned.

    Names are authors' screen names and mentions without their ``@`` and without
    ``.,:;!?`` at the end. Null and empty names don't count, nor do accounts that
    mention themselves.
    """
    names = F.transform(tk.mentions("text"), lambda m: F.regexp_replace(F.substring(m, 2, 2**31 - 1), r"[.,:;!?]+\z", ""))
    posts = unique_statuses(statuses.select(
        "status_id", F.col("user.screen_name").alias("a"),
        F.array_remove(F.array_distinct(F.coalesce(names, F.array().cast("array<string>"))), "").alias("names")))
    named = posts.select("a", F.explode("names").alias("b"))
    accounts = posts.select(F.col("a").alias("account")).union(named.select("b")).where("account <> ''").distinct()
    return accounts, named.where("a <> '' AND a <> b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))


#: Tags of one status that are paired in place; longer lists are cut up and spread over tasks.
PAIRED_TAGS = 64


def related_tags(statuses: DataFrame) -> DataFrame:
    """Pairs of tags that share a status, with the statuses that hold both, either
    and each, as (tag_a, tag_b, n_both, n_a, n_b, overlap)."""
    tagged = unique_statuses(statuses.select("status_id", F.array_sort(F.array_distinct(tk.hashtags("text"))).alias("tags"))
                             .where(F.size("tags") > 0))
    counts = tagged.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))

    def pairs(rows: DataFrame, first: int | F.Column, last: F.Column) -> DataFrame:
        """Each tag from place ``first`` on, up to ``last``, with all behind it."""
        at = rows.select("tags", F.explode(F.sequence(F.lit(first) if isinstance(first, int) else first, last)).alias("i"))
        return at.select(F.get("tags", F.col("i")).alias("tag_a"),
                         F.explode(F.slice("tags", F.col("i") + 2, F.size("tags"))).alias("tag_b"))

    few = pairs(tagged.where(F.size("tags").between(2, PAIRED_TAGS)), 0, F.size("tags") - 2)
    begin = F.explode(F.sequence(F.lit(0), F.size("tags") - 2, F.lit(PAIRED_TAGS))).alias("begin")
    many = tagged.where(F.size("tags") > PAIRED_TAGS).select("status_id", "tags", begin).repartition("status_id", "begin")
    many = pairs(many, F.col("begin"), F.least(F.col("begin") + PAIRED_TAGS - 1, F.size("tags") - 2))
    both = few.union(many).groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("n_both"))
    return (both.join(counts.select(F.col("tag").alias("tag_a"), F.col("n").alias("n_a")), "tag_a")
            .join(counts.select(F.col("tag").alias("tag_b"), F.col("n").alias("n_b")), "tag_b")
            .select("tag_a", "tag_b", "n_both", "n_a", "n_b",
                    (F.col("n_both") / (F.col("n_a") + F.col("n_b") - F.col("n_both"))).alias("overlap")))
