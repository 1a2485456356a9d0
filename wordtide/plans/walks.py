"""Text generation jobs: draws and whole walks over the merged model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.operators import graphs
from wordtide.operators import walks as wk
from wordtide.plans.models import corpus_model, merged_model
from wordtide.session import scratch_path
from wordtide.sources.tables import read_table

SEED = 42


def _seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "walk_seeds")


def _sample_next(spark: SparkSession, data_dir: str, weighted: bool) -> DataFrame:
    stats, cells = wk.sampling_table(merged_model(spark, data_dir), weighted)
    frontier = wk.start_words(_seeds(spark, data_dir), honour_limit=False)
    nxt = wk.next_step(frontier.select("walk_id", "step", "word"), stats, cells, SEED)
    return nxt.select("walk_id", F.col("step").cast("int").alias("step"), "word")


def sample_next_uniform(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sample_next(spark, data_dir, weighted=False)


def sample_next_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sample_next(spark, data_dir, weighted=True)


def mumble_walks_uniform(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Walks that draw every successor alike. Calling again with the same
    ``run_dir`` continues a stopped run; by default each call is a new run."""
    return wk.generate_walks(spark, _seeds(spark, data_dir), merged_model(spark, data_dir),
                             run_dir or scratch_path(spark, "walks"), weighted=False, seed=SEED)


def mumble_walks_weighted(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """As :func:`mumble_walks_uniform`, with successors drawn by their counts."""
    return wk.generate_walks(spark, _seeds(spark, data_dir), merged_model(spark, data_dir),
                             run_dir or scratch_path(spark, "walks"), weighted=True, seed=SEED)


def sentences(walks: DataFrame) -> DataFrame:
    """One line of text per walk: its words in step order, space-joined."""
    ordered = F.array_sort(F.collect_list(F.struct("step", "word")))
    return (walks.groupBy("walk_id")
            .agg(ordered.alias("ws"))
            .select("walk_id", F.array_join(F.col("ws.word"), " ").alias("text"),
                    F.size("ws").cast("int").alias("n_words")))


def walk_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentences(mumble_walks_weighted(spark, data_dir))


def corpus_to_walks(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: corpus lines to a bigram model (persisted once for every
    round), then weighted walks from every start word."""
    return wk.generate_walks(spark, _seeds(spark, data_dir), corpus_model(spark, data_dir),
                             scratch_path(spark, "walks"), weighted=True, seed=SEED)


def expected_walk_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often weighted walks from all start words should emit each word, worked
    out without chance, to check generated text against."""
    starts = wk.start_words(_seeds(spark, data_dir)).groupBy("word", F.col("max_words").alias("limit")).agg(F.count(F.lit(1)).alias("n"))
    links = graphs.outgoing_shares(merged_model(spark, data_dir), "w1", "w2", "n")
    visits = graphs.expected_visits(starts, links)
    links.unpersist()
    return visits
