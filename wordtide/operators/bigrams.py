"""Bigram model operators.

The canonical model is a flat edge table (w1, w2, n). Maps and per-word
views are derived from it; keeping the flat form avoids gathering a hot first
word (such as 'the') into one row except where a result asks for exactly that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtide.functions import formats, routing
from wordtide.functions import ngrams as ng


def parse_lines(lines: DataFrame, keep: tuple = ("shard", "member")) -> DataFrame:
    """All corpus lines with their parsed fields and a ``good`` flag."""
    cols = ng.parsed_columns("line")
    return lines.select(*keep, "line", *[c.alias(k) for k, c in cols.items()])


def parse_ngram_lines(lines: DataFrame) -> DataFrame:
    """Typed rows of the good lines; unreadable lines are dropped."""
    return (parse_lines(lines).where("good")
            .select("shard", "member", "w1", "w2", "year", "match_count"))


def parse_ngram_lines_strict(lines: DataFrame) -> DataFrame:
    """As :func:`parse_ngram_lines`, but any unreadable line fails the job.

    All lines are checked before anything is returned, so no later selection
    or limit can get past a bad one.
    """
    bad = ngram_line_quarantine(lines).select("line").first()
    if bad is not None:
        raise ValueError(f"unreadable corpus line: {bad.line}")
    return parse_ngram_lines(lines)


def ngram_line_quarantine(lines: DataFrame) -> DataFrame:
    """Unreadable lines with the reason: 'too_few_fields' or 'bad_count'."""
    return quarantined(parse_lines(lines))


def quarantined(parsed: DataFrame) -> DataFrame:
    """The bad lines of :func:`parse_lines` output, with their reason."""
    return parsed.where(~F.col("good")).select(
        "shard", "member", "line",
        ng.bad_reason(F.col("n_fields"), F.col("match_count")).alias("reason"))


def bigram_counts(parsed: DataFrame) -> DataFrame:
    """Sum of match_count per (w1, w2) over all good lines (partial sums are
    combined map-side before the shuffle)."""
    return parsed.groupBy("w1", "w2").agg(F.sum("match_count").cast("long").alias("n"))


def per_archive_counts(parsed: DataFrame) -> DataFrame:
    return (parsed.groupBy(F.col("shard").alias("archive"), "w1", "w2")
            .agg(F.sum("match_count").cast("long").alias("n")))


def flatten_successors(maps: DataFrame) -> DataFrame:
    """One edge per map entry, archives kept apart; null or empty maps give none."""
    return maps.select("archive", "w1", F.explode("successors").alias("w2", "n"))


def merge_models(*edges: DataFrame) -> DataFrame:
    """Bag union of edge tables, then the sum per word pair."""
    union = edges[0].select("w1", "w2", "n")
    for e in edges[1:]:
        union = union.unionByName(e.select("w1", "w2", "n"))
    return union.groupBy("w1", "w2").agg(F.sum("n").cast("long").alias("n"))


def successor_map(bigrams: DataFrame) -> DataFrame:
    """Each first word's successors as one map (entries in w2 order)."""
    entries = F.array_sort(F.collect_list(F.struct("w2", "n")))
    return (bigrams.groupBy("w1").agg(F.map_from_entries(entries).alias("successors"))
            .select("w1", "successors", F.size("successors").cast("int").alias("n_successors")))


def word_totals(bigrams: DataFrame) -> DataFrame:
    return bigrams.groupBy("w1").agg(F.sum("n").cast("long").alias("total"),
                                     F.count(F.lit(1)).alias("n_successors"))


def transition_probabilities(bigrams: DataFrame) -> DataFrame:
    """p(w2 | w1) = n / total of w1, null when the total is 0.

    Totals are a partial aggregate joined back on w1 rather than a window over
    w1, so a first word with a huge fan-out is split by the skew-join
    handling instead of landing whole in one task.
    """
    totals = bigrams.groupBy("w1").agg(F.sum("n").cast("long").alias("total"))
    return (bigrams.join(totals, "w1")
            .select("w1", "w2", "n", "total",
                    F.try_divide(F.col("n").cast("double"), F.col("total").cast("double")).alias("p")))


def route_by_initial(bigrams: DataFrame) -> DataFrame:
    init = routing.initial("w1")
    return (bigrams.select("w1", "w2", "n", init.alias("initial"))
            .where(F.col("initial").isNotNull())
            .withColumn("bucket", routing.bucket_of_initial(F.col("initial"))))


def route_by_whole_word(bigrams: DataFrame) -> DataFrame:
    return (bigrams.select("w1", "w2", "n",
                           F.lower(F.substring("w1", 1, 1)).alias("initial"),
                           routing.bucket_of_whole_word("w1").alias("bucket"))
            .where(F.col("bucket").isNotNull()))


def format_bigram_lines(bigrams: DataFrame) -> DataFrame:
    return bigrams.select("w1", "w2", formats.bigram_line().alias("line"))


def letter_group_balance(routed: DataFrame) -> DataFrame:
    return (routed.groupBy("bucket", "initial")
            .agg(F.count(F.lit(1)).alias("edges"),
                 F.countDistinct("w1").alias("words"),
                 F.sum("n").cast("long").alias("total")))


def usable(bigrams: DataFrame) -> DataFrame:
    """Edges a walk may take: positive counts only."""
    return bigrams.where(F.col("n") > 0)


def model_dead_ends(bigrams: DataFrame) -> DataFrame:
    """Words reachable by a usable edge that have no usable edge of their own."""
    u = usable(bigrams)
    targets = u.groupBy(F.col("w2").alias("word")).agg(F.count(F.lit(1)).alias("in_edges"))
    sources = u.select(F.col("w1").alias("word"))
    return targets.join(sources, "word", "left_anti")


def top_successors(bigrams: DataFrame, k: int = 3) -> DataFrame:
    """The k most frequent next words per first word (ties by w2)."""
    w = Window.partitionBy("w1").orderBy(F.col("n").desc(), F.col("w2").asc())
    return (usable(bigrams).withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("w1", F.col("rank").cast("int").alias("rank"), "w2", "n"))


def cumulative_snapshots(per_shard: DataFrame, shards: DataFrame | None = None) -> DataFrame:
    """The model as of each shard k: pair totals over shards <= k.

    ``per_shard`` holds (shard, w1, w2, n) summed per shard. A pair contributes
    to every present shard from its first appearance on; its running total is
    carried across shards where it does not occur. Shards are numbered by
    their rank among present shards so that gaps in numbering are skipped.
    ``shards`` lists the shard numbers to snapshot (default: those in
    ``per_shard``).
    """
    shards = (per_shard if shards is None else shards).select("shard").distinct()
    ranked = (shards.withColumn("idx", F.dense_rank().over(Window.orderBy("shard")))
              .withColumn("last_idx", F.max("idx").over(Window.partitionBy())))
    w = Window.partitionBy("w1", "w2").orderBy("idx")
    runs = (per_shard.join(ranked, "shard")
            .withColumn("n", F.sum("n").over(w))
            .withColumn("next_idx", F.lead("idx").over(w))
            .select("w1", "w2", "n",
                    F.explode(F.sequence(F.col("idx"),
                                         F.coalesce(F.col("next_idx") - 1, F.col("last_idx"))))
                    .alias("idx")))
    return (runs.join(ranked.select("idx", "shard"), "idx")
            .select("shard", "w1", "w2", F.col("n").cast("long").alias("n")))


def dated_counts(parsed: DataFrame) -> DataFrame:
    """(w1, w2, year, n) over good lines with a year and a positive count."""
    return (parsed.where("year IS NOT NULL AND match_count > 0").groupBy("w1", "w2", "year")
            .agg(F.sum("match_count").alias("n")))


def phrase_history(dated: DataFrame) -> DataFrame:
    """First, last and best year of each word pair, by its share of the year's text.

    Shares are compared as exact fractions, by cross-multiplying whole numbers. A
    pair holds one entry per year, so its list stays short whatever the corpus.
    There is one total for each calendar year, so totals are broadcast, after the
    counts have been dealt by pair as plain rows, which are smaller than lists.
    """
    totals = dated.groupBy("year").agg(F.sum("n").alias("total"))
    together = dated.repartition("w1", "w2").join(F.broadcast(totals), "year")

    def whole(number: Column) -> Column:
        return number.cast("decimal(19,0)")

    best = F.aggregate("years", F.get("years", F.lit(0)), lambda best, y: F.when(
        whole(y["n"]) * whole(best["total"]) > whole(best["n"]) * whole(y["total"]), y).otherwise(best))
    return (together.groupBy("w1", "w2").agg(F.array_sort(F.collect_list(F.struct("year", "n", "total"))).alias("years"))
            .withColumn("best", best)
            .select("w1", "w2", F.get("years", F.lit(0))["year"].alias("first_year"), F.element_at("years", -1)["year"].alias("last_year"),
                    F.col("best.year").alias("peak_year"),
                    (F.col("best.n").cast("double") / F.col("best.total").cast("double")).alias("peak_share")))


def held_out_perplexity(saved: DataFrame, held_out: DataFrame) -> DataFrame:
    """How well the other archives' model predicts each archive's pairs.

    ``saved`` and ``held_out`` hold (archive, w1, w2, n). The model that leaves an
    archive out is the merged one less that archive: only the counts of its own
    edges differ, so no model is built per archive.
    """
    def used(n: F.Column) -> F.Column:
        return F.greatest(n, F.lit(0))

    own = saved.groupBy("archive", "w1", "w2").agg(F.sum("n").alias("own"))
    merged = own.groupBy("w1", "w2").agg(F.sum("own").alias("all"))
    totals = merged.groupBy("w1").agg(F.sum(used(F.col("all"))).alias("total"))
    less = (own.join(merged, ["w1", "w2"]).groupBy("archive", "w1")
            .agg(F.sum(used(F.col("all")) - used(F.col("all") - F.col("own"))).alias("less")))
    scored = (held_out.where("n > 0").join(merged, ["w1", "w2"], "left").join(own, ["archive", "w1", "w2"], "left")
              .withColumn("left", F.col("all") - F.coalesce("own", F.lit(0)))
              .join(totals, "w1", "left").join(less, ["archive", "w1"], "left"))
    known = F.col("left") > 0
    chance = F.col("left") / (F.col("total") - F.coalesce("less", F.lit(0)))
    logs = F.sum(F.when(known, F.col("n") * F.ln(F.when(known, chance))))
    n_known = F.coalesce(F.sum(F.when(known, F.col("n"))), F.lit(0))
    return (scored.groupBy("archive").agg(F.sum("n").alias("n_pairs"), n_known.alias("n_known"), logs.alias("logs"))
            .select("archive", "n_pairs", "n_known", F.when(F.col("n_known") > 0, F.exp(-F.col("logs") / F.col("n_known"))).alias("perplexity")))


def audit_archives(parsed: DataFrame, maps: DataFrame, expected: DataFrame) -> DataFrame:
    """Compare each archive's saved model with a recount of its lines.

    ``parsed`` holds all lines with their fields (see :func:`parse_lines`), ``maps``
    the saved models and ``expected`` the archive numbers that must be reported.
    Both sides' pairs meet in one aggregate, so what either side lacks shows too.
    """
    recounted = per_archive_counts(parsed.where("good")).withColumn("saved", F.lit(False))
    pairs = (recounted.unionByName(flatten_successors(maps).withColumn("saved", F.lit(True))).groupBy("archive", "w1", "w2")
             .agg(F.sum(F.when(F.col("saved"), F.col("n"))).alias("s"), F.sum(F.when(~F.col("saved"), F.col("n"))).alias("r"),
                  F.max(F.col("saved").cast("int")).alias("in_saved"), F.max((~F.col("saved")).cast("int")).alias("in_lines")))
    zero = F.lit(0).cast("long")
    parts = [
        expected.select("archive", *[zero.alias(c) for c in ("n_lines", "n_bad", "n_recounted", "n_saved", "n_equal", "n_maps")]),
        parsed.groupBy(F.col("shard").alias("archive")).agg(F.count(F.lit(1)).alias("n_lines"), F.count_if(~F.col("good")).alias("n_bad")),
        pairs.groupBy("archive").agg(F.sum("in_lines").alias("n_recounted"), F.sum("in_saved").alias("n_saved"),
                                     F.count_if(F.col("s") == F.col("r")).alias("n_equal")),
        maps.groupBy("archive").agg(F.count(F.lit(1)).alias("n_maps")),
    ]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part, allowMissingColumns=True)
    counts = union.groupBy("archive").agg(*[F.sum(c).alias(c) for c in union.columns if c != "archive"])
    state = (F.when((F.col("n_lines") == 0) & (F.col("n_maps") == 0), "missing").when(F.col("n_maps") == 0, "not_saved")
             .when(F.col("n_lines") == 0, "no_lines")
             .when((F.col("n_equal") == F.col("n_recounted")) & (F.col("n_equal") == F.col("n_saved")), "equal").otherwise("different"))
    return counts.select("archive", "n_lines", "n_bad", "n_recounted", "n_saved", "n_equal", state.alias("state"))
