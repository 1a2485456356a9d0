"""Clean a corpus and pack it for training, stage by stage.

Each stage reads what the one before it kept, and its result is written before
the next begins, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from wordtide.llm import decontamination, line_dedup, packing, quality, simhash_dedup
from wordtide.llm.common import stored


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality.drop_low_quality(docs)


def line_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that an earlier document holds."""
    kept = line_dedup.drop_repeated_lines(docs)
    return kept.select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-copies."""
    return simhash_dedup.drop_near_copies(docs, shingle=4, distance=4)


def benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    items = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    return decontamination.drop_contaminated(docs, items)


def packing_plan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    pieces = packing.token_pieces(docs.select("doc_id", "text"), packing.read_ranks(os.environ["TOKENIZER_DIR"]), keep_text=False)
    return packing.pack(pieces.drop("ids"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_repeats),
    ("near duplicates", near_duplicates),
    ("benchmark passages", benchmark_passages),
    ("packing", packing_plan),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
