"""Keeping the bigram model current while corpus lines stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide import schemas
from wordtide.operators import bigrams as bg
from wordtide.sources import paths
from wordtide.streaming import runner


COMPACT_EVERY = 16
EDGE_SCHEMA = "w1 STRING, w2 STRING, n BIGINT"


def model_table(spark: SparkSession, model_dir: str, upto: int | None = None) -> DataFrame:
    """The model as of batch ``upto`` (default: the latest): per (w1, w2) the
    newest compacted base plus the deltas committed after it.

    Each batch commits the partial sums of its own good lines under its
    batch id, so a retried or restarted batch replaces its delta instead of
    adding it twice. Every ``COMPACT_EVERY`` batches the totals are written
    as a new base, so a read never sums more than that many deltas.
    """
    bases = [b for b in paths.partition_values(spark, f"{model_dir}/base", "upto")
             if upto is None or b <= upto]
    base_id = bases[-1] if bases else -1
    deltas = (spark.read.schema(EDGE_SCHEMA + ", batch BIGINT").parquet(f"{model_dir}/deltas")
              .where(F.col("batch") > base_id))
    if upto is not None:
        deltas = deltas.where(F.col("batch") <= upto)
    parts = deltas.select("w1", "w2", "n")
    if bases:
        parts = spark.read.schema(EDGE_SCHEMA).parquet(f"{model_dir}/base/upto={base_id}").unionByName(parts)
    return parts.groupBy("w1", "w2").agg(F.sum("n").cast("long").alias("n"))


def run_model_update(spark: SparkSession, source: str, model_dir: str, checkpoint: str,
                     until_end: bool = True, max_files_per_trigger: int | None = None,
                     compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Stream corpus lines (declared layout), quarantine bad lines and fold
    the good lines' counts into the model, one idempotent delta per batch."""
    stream = (spark.readStream.schema(schemas.NGRAM_LINES).format("parquet")
              .option("maxFilesPerTrigger", str(max_files_per_trigger or 1000))
              .load(source))
    spark.createDataFrame([], EDGE_SCHEMA).write.mode("append").parquet(f"{model_dir}/deltas/batch=-1")

    def fold(batch: DataFrame, batch_id: int) -> None:
        parsed = bg.parse_lines(batch).persist()
        (bg.quarantined(parsed)
         .write.mode("overwrite").parquet(f"{model_dir}/quarantine/batch={batch_id}"))
        (bg.bigram_counts(parsed.where("good"))
         .write.mode("overwrite").parquet(f"{model_dir}/deltas/batch={batch_id}"))
        parsed.unpersist()
        if (batch_id + 1) % compact_every == 0:
            (model_table(batch.sparkSession, model_dir, upto=batch_id)
             .write.mode("overwrite").parquet(f"{model_dir}/base/upto={batch_id}"))

    writer = stream.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint)
    query = runner.start(spark, runner.with_trigger(writer, until_end))
    runner.run(query)
    return model_table(spark, model_dir)
