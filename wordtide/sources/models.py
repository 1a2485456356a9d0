"""Saved bigram models: Parquet tables and per-initial text exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide import schemas
from wordtide.functions import routing
from wordtide.sources import paths


def write_model(bigrams: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Save the model, replacing any earlier copy by default. Rows are range
    partitioned and sorted by (w1, w2) so that Parquet min/max statistics let
    a lookup by word skip most row groups."""
    (bigrams.select("w1", "w2", "n")
     .repartitionByRange("w1", "w2")
     .sortWithinPartitions("w1", "w2")
     .write.mode(mode).parquet(path))


def read_model(spark: SparkSession, *paths: str) -> DataFrame:
    return spark.read.schema(schemas.BIGRAMS).parquet(*paths)


def write_models_per_archive(per_archive: DataFrame, path: str, mode: str = "overwrite",
                             keep_others: bool = True) -> None:
    """Save (archive, w1, w2, n) with one folder per archive. In 'overwrite'
    mode only the archives present in the input are replaced and all others
    keep their files, unless ``keep_others`` is off."""
    (per_archive.select("archive", "w1", "w2", "n")
     .repartitionByRange("archive", "w1", "w2")
     .sortWithinPartitions("archive", "w1", "w2")
     .write.mode(mode).option("partitionOverwriteMode", "dynamic" if keep_others else "static")
     .partitionBy("archive").parquet(path))


def read_models_per_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read many separately saved models as one dataset without merging keys.
    The archive number is taken from each model's folder name."""
    df = spark.read.schema(schemas.BIGRAMS).option("basePath", path).parquet(path)
    archive = F.regexp_extract(F.col("_metadata.file_path"), r"/archive=(-?[0-9]+)/", 1)
    return df.select(archive.cast("int").alias("archive"), "w1", "w2", "n")


def replace_archives(spark: SparkSession, path: str, delivered: DataFrame, incoming: DataFrame) -> str:
    """Replace whole archives in a versioned store and return the new version's
    folder. Every archive in ``delivered`` (column ``archive``) loses its old rows, even when
    ``incoming`` has none for it. Readers see a version once it is complete."""
    held = read_models_per_archive(spark, current_version(spark, path))
    rows = held.join(delivered.select("archive").distinct(), "archive", "left_anti").unionByName(incoming)
    new = f"{path}/version={max(paths.partition_values(spark, path, 'version')) + 1}"
    write_models_per_archive(rows, new, keep_others=False)
    return new


def current_version(spark: SparkSession, path: str) -> str:
    """The folder of a store's newest complete version."""
    return f"{path}/version={max(paths.partition_values(spark, path, 'version'))}"


def write_by_initial(routed: DataFrame, path: str, mode: str = "overwrite",
                     fmt: str = "parquet") -> None:
    """Write routed edges with one folder per (bucket, initial).

    Range partitioning on (bucket, initial, w1) spreads a heavy initial over
    several tasks (hash partitioning on the initial would put it in one),
    while each task still writes few folders, sorted by w1 for pushdown.
    ``fmt='text'`` writes the rendered ``line`` column instead.
    """
    out = routed.repartitionByRange("bucket", "initial", "w1").sortWithinPartitions(
        "bucket", "initial", "w1", "w2")
    if fmt == "text":
        out.select("bucket", "initial", "line").write.mode(mode).partitionBy(
            "bucket", "initial").text(path)
    else:
        out.select("bucket", "initial", "w1", "w2", "n").write.mode(mode).partitionBy(
            "bucket", "initial").parquet(path)


def read_by_initial(spark: SparkSession, path: str) -> DataFrame:
    schema = "w1 STRING, w2 STRING, n BIGINT, bucket INT, initial STRING"
    return spark.read.schema(schema).parquet(path)


def lookup_successors(spark: SparkSession, path: str, word: str) -> DataFrame:
    """Successors of ``word`` from a store written by :func:`write_by_initial`.

    The word's initial and bucket are derived up front, so partition pruning
    opens only that folder and the w1 filter is pushed into the Parquet scan.
    """
    bucket, init = routing.lookup_place(F.lit(word))
    store = read_by_initial(spark, path)
    return (store.where((F.col("initial") == init) & (F.col("bucket") == bucket) & (F.col("w1") == F.lit(word)))
            .select("w2", "n"))


def read_letter_files(spark: SparkSession, path: str, word: str) -> DataFrame:
    """Successors of ``word`` from per-initial text exports ('w1 w2<TAB>n').

    Only the folder of the word's initial is listed and read. Each line is
    split at its last tab into the pair and the count, and the pair at its
    first space.
    """
    init = routing.initial(F.lit(word))
    text = (spark.read.format("text").option("lineSep", "\n").option("basePath", path)
            .load(path)
            .where((F.col("initial") == init) & (F.col("bucket") == routing.bucket_of_initial(init))))
    line = F.col("value")
    pair = F.regexp_extract(line, r"(?s)^(.*)\t[^\t]*\z", 1)
    count = F.regexp_extract(line, r"\t([^\t]*)\z", 1)
    w1 = F.regexp_extract(pair, r"^([^ ]*) ", 1)
    w2 = F.regexp_extract(pair, r"(?s)^[^ ]* (.*)\z", 1)
    return (text.select(w1.alias("w1"), w2.alias("w2"), count.cast("long").alias("n"))
            .where(F.col("w1") == F.lit(word)).select("w2", "n"))
