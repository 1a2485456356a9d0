"""Markov text generation over a bigram model, for many walks at once.

Every walk advances by one step per round; a round is one distributed join of
the frontier (the walks' current words) with a sampling table built once from
the model.

Sampling table. A word's usable edges (n > 0) are ordered by w2 and given
half-open ranges [lo, hi) of their cumulative weight, T being the word's total
weight. A draw x = h mod T picks the edge whose range holds x. Rather than a
range join (walks x successors for a busy word), the range [0, T) is cut into
at most k cells of equal width ceil(T / k), k being the word's edge count, and
each edge is listed under every cell it overlaps (at most 2k rows per word).
A walk then equi-joins on (word, x div width) and keeps the one overlapping
edge that holds x: on average two candidates, whatever the word's fan-out.
Uniform sampling is the same table with every weight set to 1.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from wordtide.functions.draws import draw
from wordtide.session import materialize
from wordtide.sources import paths


def _weighted_edges(bigrams: DataFrame, weighted: bool) -> DataFrame:
    return bigrams.where(F.col("n") > 0).select(
        "w1", "w2", (F.col("n") if weighted else F.lit(1).cast("long")).alias("wt"))


def _cell_widths(usable: DataFrame, edges_a_cell: int = 1) -> DataFrame:
    """(w1, total, width) per word with a usable edge."""
    cells = F.ceil(F.count(F.lit(1)) / edges_a_cell)
    return (usable.groupBy("w1").agg(F.sum("wt").alias("total"), cells.alias("k"))
            .select("w1", "total", F.greatest(F.lit(1).cast("long"), F.ceil(F.col("total") / F.col("k")).cast("long")).alias("width")))


def _overlapped_cells(lo: Column) -> Column:
    """One row per cell that [lo, hi) overlaps."""
    return F.explode(F.sequence(F.floor(lo / F.col("width")).cast("long"),
                                F.floor((F.col("hi") - 1) / F.col("width")).cast("long"))).alias("cell")


def _running_weights(edges: DataFrame) -> DataFrame:
    """``edges`` with hi, the running sum of wt per w1 in w2 order, and the edge's
    ``place`` among those of its word in the same ``chunk``.

    The prefix sum is computed in two levels so that a first word with a huge
    fan-out is not sorted in a single task: edges are range partitioned on
    (w1, w2), summed within each (partition, w1) chunk, and each chunk is
    offset by the totals of the same word's earlier chunks. Both sums must see
    the same chunks, so the partitioned edges are saved first.
    """
    parts = materialize(edges.repartitionByRange("w1", "w2").withColumn("chunk", F.spark_partition_id()))
    in_order = Window.partitionBy("chunk", "w1").orderBy("w2")
    local = parts.withColumn("local_hi", F.sum("wt").over(in_order)).withColumn("place", F.row_number().over(in_order))
    chunk_totals = parts.groupBy("w1", "chunk").agg(F.sum("wt").alias("chunk_total"))
    offsets = chunk_totals.withColumn(
        "offset",
        F.coalesce(F.sum("chunk_total").over(
            Window.partitionBy("w1").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)))
    return (local.join(offsets.select("w1", "chunk", "offset"), ["w1", "chunk"])
            .withColumn("hi", F.col("offset") + F.col("local_hi")).drop("offset", "local_hi"))


def sampling_table(bigrams: DataFrame, weighted: bool = True) -> tuple[DataFrame, DataFrame]:
    """Build (stats, cells) for drawing next words.

    stats: (w1, total, width) per word with a usable edge.
    cells: (w1, cell, lo, hi, w2), one row per edge and cell it overlaps.
    """
    usable = _weighted_edges(bigrams, weighted)
    stats = _cell_widths(usable)
    lo = F.col("hi") - F.col("wt")
    cells = _running_weights(usable).join(stats, "w1").select("w1", _overlapped_cells(lo), lo.alias("lo"), "hi", "w2")
    return stats, cells


def start_words(seeds: DataFrame, honour_limit: bool = True) -> DataFrame:
    """Step-0 frontier: trailing newlines stripped; null or empty words (and,
    when ``honour_limit``, walks allowed no word) give no row."""
    word = F.regexp_replace(F.col("word"), r"\n+\z", "")
    f = seeds.select("walk_id", F.lit(0).alias("step"), word.alias("word"), "max_words")
    f = f.where(F.col("word").isNotNull() & (F.length("word") > 0))
    if honour_limit:
        f = f.where(F.col("max_words") > 0)
    return f


def next_step(frontier: DataFrame, stats: DataFrame, cells: DataFrame, seed: int = 42) -> DataFrame:
    """Advance every walk of the frontier by one drawn word.

    Walks at a word with no usable edge (dead ends, unknown words) give no
    row. Output keeps the frontier's columns with step + 1 and the new word.
    """
    h = draw("walk_id", "step", seed)
    located = (frontier.join(stats, frontier["word"] == stats["w1"])
               .withColumn("x", F.pmod(h, F.col("total")))
               .withColumn("cell", F.floor(F.col("x") / F.col("width")).cast("long"))
               .drop("w1", "total", "width"))
    chosen = (located.join(cells, (located["word"] == cells["w1"]) & (located["cell"] == cells["cell"]))
              .where((F.col("lo") <= F.col("x")) & (F.col("x") < F.col("hi"))))
    extra = [c for c in frontier.columns if c not in ("walk_id", "step", "word")]
    return chosen.select("walk_id", (F.col("step") + 1).alias("step"), F.col("w2").alias("word"), *extra)


#: Neighbouring edges of a word that one row of a packed table holds.
PACK_EDGES = 64


def with_next_stats(edges: DataFrame, stats: DataFrame) -> DataFrame:
    """Edges, or cells, that also carry the drawing parameters (total, width) of their
    next word, null when the next word has no usable edge. A walk that takes
    such an edge already knows how to draw its following step, so each round
    needs a single join."""
    nxt = stats.select(F.col("w1").alias("w2"), F.col("total").alias("next_total"),
                       F.col("width").alias("next_width"))
    return edges.join(nxt, "w2", "left")


def packed_table(bigrams: DataFrame, weighted: bool = True) -> tuple[DataFrame, DataFrame]:
    """The sampling table for many rounds, with up to ``PACK_EDGES`` edges a row.

    Every round reads the whole table, so it has few rows: a word's neighbouring edges
    form a pack, and packs, not edges, are listed under the cells they overlap.

    stats: (w1, total, width) per word with a usable edge.
    packs: (w1, cell, lo, hi, edges), one row per pack and cell it overlaps.
    """
    usable = _weighted_edges(bigrams, weighted)
    stats = materialize(_cell_widths(usable, PACK_EDGES))
    edge = F.struct((F.col("hi") - F.col("wt")).alias("lo"), "hi", "w2", "next_total", "next_width")
    packs = (_running_weights(with_next_stats(usable, stats))
             .groupBy("w1", "chunk", F.floor((F.col("place") - 1) / PACK_EDGES).alias("pack"))
             .agg(F.min(F.col("hi") - F.col("wt")).alias("lo"), F.max("hi").alias("hi"), F.collect_list(edge).alias("edges")))
    return stats, packs.join(stats, "w1").select("w1", _overlapped_cells(F.col("lo")), "lo", "hi", "edges")


def advance(frontier: DataFrame, cells: DataFrame, seed: int = 42) -> DataFrame:
    """One round for walks that carry their word's (total, width): draw, look
    the draw up in the word's cell, and carry the next word's parameters.
    A row of ``cells`` holds an edge or a pack of ``edges``."""
    h = draw("walk_id", "step", seed)
    located = (frontier.withColumn("x", F.pmod(h, F.col("total")))
               .withColumn("cell", F.floor(F.col("x") / F.col("width")).cast("long")))

    def holds(lo: Column, hi: Column) -> Column:
        return (lo <= F.col("x")) & (F.col("x") < hi)

    chosen = (located.join(cells, (located["word"] == cells["w1"]) & (located["cell"] == cells["cell"]))
              .where(holds(F.col("lo"), F.col("hi"))))
    if "edges" in cells.columns:
        chosen = chosen.select("walk_id", "max_words", F.inline(F.filter("edges", lambda e: holds(e["lo"], e["hi"]))))
    return chosen.select("walk_id", F.col("w2").alias("word"), "max_words",
                         F.col("next_total").alias("total"), F.col("next_width").alias("width"))


def dealt(cells: DataFrame) -> DataFrame:
    """Cells held by the executors, partitioned and sorted by (word, cell), so that a
    round's join moves the frontier only. A stated number of partitions keeps them as
    they are; a saved table alone would be shuffled again in every round. Spark knows
    how held rows are partitioned only once they are there, so they are counted first."""
    parts = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    held = cells.repartition(parts, "w1", "cell").sortWithinPartitions("w1", "cell").persist(StorageLevel.MEMORY_AND_DISK)
    held.count()
    return held


STEP_SCHEMA = "walk_id BIGINT, word STRING, max_words INT, total BIGINT, width BIGINT"


def generate_walks(spark: SparkSession, seeds: DataFrame, bigrams: DataFrame, run_dir: str,
                   weighted: bool = True, seed: int = 42) -> DataFrame:
    """Run all walks to completion and return (walk_id, step, word).

    Each round's frontier is written under ``run_dir``/step=s before the next
    round starts, which cuts lineage and lets a stopped run resume: rerunning
    with the same ``run_dir`` continues after the last completed step. The
    model's usable edges are materialised once, and the sampling table built
    from them is checkpointed once and held by the executors (see :func:`dealt`),
    so that each round shuffles only the frontier.
    """
    model = materialize(bigrams.where(F.col("n") > 0).select("w1", "w2", "n"))
    stats, cells = packed_table(model, weighted)
    cells = dealt(materialize(cells))

    def step_path(s: int) -> str:
        return f"{run_dir}/step={s}"

    s = 0
    while paths.exists(spark, step_path(s + 1) + "/_SUCCESS"):
        s += 1
    if not paths.exists(spark, step_path(0) + "/_SUCCESS"):
        starts = start_words(seeds).join(stats, F.col("word") == F.col("w1"), "left")
        starts.select("walk_id", "word", "max_words", "total", "width").write.mode(
            "overwrite").parquet(step_path(0))
    rows = spark.read.schema(STEP_SCHEMA).parquet(step_path(s)).count()
    while rows > 0:
        frontier = (spark.read.schema(STEP_SCHEMA).parquet(step_path(s))
                    .where((F.col("max_words") > s + 1) & F.col("total").isNotNull())
                    .withColumn("step", F.lit(s)))
        seen = Observation(f"walk-step-{s}")
        nxt = advance(frontier, cells, seed).observe(seen, F.count(F.lit(1)).alias("rows"))
        nxt.write.mode("overwrite").parquet(step_path(s + 1))
        s += 1
        rows = seen.get["rows"]
    cells.unpersist()
    walks = spark.read.schema(STEP_SCHEMA + ", step INT").option("basePath", run_dir).parquet(run_dir)
    return walks.select("walk_id", F.col("step").cast("int").alias("step"), "word")
