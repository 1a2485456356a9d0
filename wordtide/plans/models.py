"""Bigram model jobs: corpus lines to a saved model, saved archive models to
a merged model, and the routed per-initial exports read by text generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions import formats, routing
from wordtide.operators import bigrams as bg
from wordtide.operators import texts
from wordtide.session import materialize, scratch_path
from wordtide.sources import models as store
from wordtide.sources.tables import read_table

LOOKUP_WORD = "the"
#: The corpus is delivered in archives numbered from 0.
ARCHIVES = 100


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ngram_lines")


def _maps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "successor_maps")


def merged_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """All saved archive models folded into one edge table."""
    return bg.merge_models(bg.flatten_successors(_maps(spark, data_dir)))


def corpus_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bigram model of the corpus lines (bad lines dropped)."""
    return bg.bigram_counts(bg.parse_ngram_lines(_lines(spark, data_dir)))


# --- corpus lines -----------------------------------------------------------

def ingest_shard_range(spark: SparkSession, data_dir: str, first: int = 0,
                       last: int = 33) -> DataFrame:
    """Lines of archives first..last inclusive; the range filter is pushed
    into the Parquet scan."""
    lines = _lines(spark, data_dir)
    return lines.where(F.col("shard").between(first, last)).select("shard", "member", "line")


def parse_ngram_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return bg.parse_ngram_lines(_lines(spark, data_dir))


def parse_ngram_lines_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return bg.parse_ngram_lines_strict(_lines(spark, data_dir))


def ngram_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return bg.ngram_line_quarantine(_lines(spark, data_dir))


def bigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus_model(spark, data_dir)


def successor_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return bg.successor_map(corpus_model(spark, data_dir))


def build_model(lines: DataFrame, model_path: str, quarantine_path: str) -> None:
    """Parse corpus lines, set bad lines aside with their reason and write
    the summed model, replacing earlier copies of both.

    The two outputs are written by two scans of the lines rather than by
    saving the parsed corpus once and reading it twice: a scan costs less
    than writing a copy of the whole corpus. Parsing is a projection, so each
    scan stays a single pipelined stage up to the model's partial aggregate.
    """
    bg.quarantined(bg.parse_lines(lines)).write.mode("overwrite").parquet(quarantine_path)
    store.write_model(bg.bigram_counts(bg.parse_ngram_lines(lines)), model_path)


def ngram_model_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole job: validate and parse corpus lines, quarantine bad ones, and
    write the model table; the result is the table as written."""
    root = scratch_path(spark, "ngram-model")
    build_model(_lines(spark, data_dir), f"{root}/model", f"{root}/quarantine")
    return store.read_model(spark, f"{root}/model")


def write_model_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus model twice to one folder; the second write replaces
    the first, so reading back gives every edge once."""
    path = scratch_path(spark, "model-overwrite")
    model = corpus_model(spark, data_dir)
    store.write_model(model, path)
    store.write_model(model, path)
    return store.read_model(spark, path)


def cumulative_archive_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save one model snapshot per archive (totals of archives <= k) and read
    the saved snapshots back."""
    lines = _lines(spark, data_dir)
    per_shard = (bg.parse_ngram_lines(lines)
                 .groupBy("shard", "w1", "w2").agg(F.sum("match_count").alias("n")))
    path = scratch_path(spark, "snapshots")
    (bg.cumulative_snapshots(per_shard, lines.select("shard"))
     .repartitionByRange("shard", "w1", "w2").sortWithinPartitions("shard", "w1", "w2")
     .write.mode("overwrite").partitionBy("shard").parquet(path))
    snap = spark.read.schema("w1 STRING, w2 STRING, n BIGINT, shard INT").parquet(path)
    return snap.select("shard", "w1", "w2", "n")


def model_archive_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold newly parsed archives into the per-archive model store.

    The store starts as the saved successor maps. Each upsert writes a new
    version in which the delivered archives are replaced as a whole, even one
    whose lines are all unreadable. So a re-delivered archive never counts
    twice, and applying the same upsert again leaves the same rows.
    """
    path = scratch_path(spark, "archive-models")
    existing = (bg.flatten_successors(_maps(spark, data_dir))
                .groupBy("archive", "w1", "w2").agg(F.sum("n").cast("long").alias("n")))
    store.write_models_per_archive(existing, f"{path}/version=0", keep_others=False)
    lines = _lines(spark, data_dir)
    incoming = bg.per_archive_counts(bg.parse_ngram_lines(lines))
    delivered = lines.select(F.col("shard").alias("archive"))
    store.replace_archives(spark, path, delivered, incoming)
    return store.read_models_per_archive(spark, store.replace_archives(spark, path, delivered, incoming))


# --- saved archive models -----------------------------------------------------

def flatten_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    return bg.flatten_successors(_maps(spark, data_dir))


def merge_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return merged_model(spark, data_dir)


def word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return bg.word_totals(merged_model(spark, data_dir))


def transition_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    return bg.transition_probabilities(merged_model(spark, data_dir))


def route_by_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    return bg.route_by_initial(merged_model(spark, data_dir))


def route_by_whole_word(spark: SparkSession, data_dir: str) -> DataFrame:
    return bg.route_by_whole_word(merged_model(spark, data_dir))


def format_bigram_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return bg.format_bigram_lines(merged_model(spark, data_dir))


def letter_group_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return bg.letter_group_balance(bg.route_by_initial(merged_model(spark, data_dir)))


def model_dead_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    return bg.model_dead_ends(merged_model(spark, data_dir))


def top_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    return bg.top_successors(merged_model(spark, data_dir))


def write_by_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the routed merged model with one folder per (bucket, initial),
    then read it back."""
    path = scratch_path(spark, "by-initial")
    store.write_by_initial(bg.route_by_initial(merged_model(spark, data_dir)), path)
    return store.read_by_initial(spark, path).select("bucket", "initial", "w1", "w2", "n")


def lookup_successors(spark: SparkSession, data_dir: str, word: str = LOOKUP_WORD) -> DataFrame:
    """Build the per-initial store and look one word up in it, opening only
    the word's partition."""
    path = scratch_path(spark, "by-initial")
    bucket, initial = routing.lookup_place()
    placed = merged_model(spark, data_dir).withColumns({"bucket": bucket, "initial": initial})
    store.write_by_initial(placed, path)
    return store.lookup_successors(spark, path, word)


def export_letter_files(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Load saved archive models, merge, route and write the edges as text
    lines 'w1 w2<TAB>n', one folder per (bucket, initial), replacing any
    earlier export. Returns the exported edges."""
    routed = materialize(bg.route_by_initial(merged_model(spark, data_dir))
                         .withColumn("line", formats.bigram_line()))
    store.write_by_initial(routed, path, fmt="text")
    return routed.select("bucket", "initial", "w1", "w2", "n", "line")


def alphabetize_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_letter_files(spark, data_dir, scratch_path(spark, "letter-files"))


# --- own texts, checks and history ----------------------------------------------

def text_files_to_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a bigram model from text files, so that generated text can imitate them,
    and write it, replacing any earlier copy; the result is the table as written."""
    path = scratch_path(spark, "text-model")
    store.write_model(texts.text_bigrams(read_table(spark, data_dir, "text_lines")), path)
    return store.read_model(spark, path)


def archive_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each corpus archive arrived, and whether its saved model equals a
    recount of its lines, before models are merged."""
    expected = spark.range(ARCHIVES).select(F.col("id").cast("int").alias("archive"))
    return bg.audit_archives(bg.parse_lines(_lines(spark, data_dir)), _maps(spark, data_dir), expected)


def phrase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each phrase came into use, was most popular and was last seen."""
    return bg.phrase_history(bg.dated_counts(bg.parse_ngram_lines(_lines(spark, data_dir))))


def walk_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the merged model predicts archives that it has not seen, to compare
    model builds: each archive's pairs are scored by the model of all others."""
    held_out = bg.per_archive_counts(bg.parse_ngram_lines(_lines(spark, data_dir)))
    return bg.held_out_perplexity(bg.flatten_successors(_maps(spark, data_dir)), held_out)
