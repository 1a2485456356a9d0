"""Find and remove passages of evaluation benchmarks in training documents.

Every run of ``size`` consecutive words of a benchmark item is a window; an item
with fewer words is one window as a whole. Windows are kept as hashes in a small
table that is broadcast to the tasks scanning the documents. Each document
window looks its hash up there, and hits are confirmed word by word.

Rows: a null text has no words. Rows that repeat both id and text give one
report. Items without words match nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.llm.common import lower_ascii, row_key, stored

#: Everything in ASCII but digits and lower-case letters separates words.
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The same for text in its original case.
CASED_BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Most windows that are broadcast (about 200 bytes each); more are joined by a shuffle.
BROADCAST_WINDOWS = 500_000


def words(text: Column) -> Column:
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), BREAKS), "")


def benchmark_windows(items: DataFrame, item_id: str = "item_id", text: str = "text",
                      size: int = 10) -> DataFrame:
    """Distinct windows with the items they occur in: window, n, hash, items."""
    split = items.select(F.col(item_id).cast("string").alias("item"), words(F.col(text)).alias("w"))
    split = split.where(F.size("w") > 0).withColumn("n", F.least(F.size("w"), F.lit(size)))
    starts = split.select("item", "w", "n", F.explode(F.sequence(F.lit(1), F.size("w") - F.col("n") + 1)).alias("i"))
    return (starts.select("item", "n", F.slice("w", F.col("i"), F.col("n")).alias("window"))
            .groupBy("n", "window").agg(F.collect_set("item").alias("items"))
            .withColumn("hash", F.xxhash64("window")))


def contamination_report(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         size: int = 10) -> DataFrame:
    """One row per document: its id, ``_text_hash``, n_words, n_hit (words inside
    any benchmark window), spans (merged [start, end) word ranges) and items
    (ids of the benchmark items found, as sorted strings)."""
    grams = benchmark_windows(items, size=size)
    grams = stored(grams, "benchmark-windows")
    lengths = [r.n for r in grams.groupBy("n").count().collect()]
    small = grams.count() <= BROADCAST_WINDOWS
    split = docs.select(*row_key(doc_id, text), words(F.col(text)).alias("w"))
    # position 0 stands for the document itself, so one pass also reports clean documents
    at = split.select("*", F.explode(F.sequence(F.lit(0), F.size("w"))).alias("i"))
    if lengths != [size]:
        at = at.select("*", F.explode(F.array(*[F.lit(n) for n in lengths or [size]])).alias("len"))
    else:
        at = at.withColumn("len", F.lit(size))
    at = at.where((F.col("i") == 0) | (F.col("i") + F.col("len") <= F.size("w") + 1))
    at = at.select("_id", "_text_hash", F.size("w").alias("n_words"), "i", "len",
                   F.slice("w", F.greatest("i", F.lit(1)), F.col("len")).alias("here"))
    at = at.withColumn("at_hash", F.when(F.col("i") > 0, F.xxhash64("here")).otherwise(F.xxhash64("_id", "n_words")))
    found = at.join(F.broadcast(grams) if small else grams,
                    (F.col("at_hash") == F.col("hash")) & (F.col("i") > 0) & (F.col("here") == F.col("window")), "left")
    found = found.where((F.col("i") == 0) | F.col("hash").isNotNull())
    span = F.when(F.col("i") > 0, F.struct((F.col("i") - 1).alias("start"), (F.col("i") - 1 + F.col("len")).alias("end")))
    per_doc = found.groupBy("_id", "_text_hash").agg(
        F.max("n_words").cast("long").alias("n_words"), F.collect_set(span).alias("hits"),
        F.collect_set("items").alias("items"))
    return per_doc.select(
        F.col("_id").alias(doc_id), "_text_hash", "n_words", _merged(F.sort_array("hits")).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten("items"))).alias("items")).withColumn(
        "n_hit", F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]))


def _merged(spans: Column) -> Column:
    """Union of [start, end) ranges sorted by start."""
    def step(acc: Column, s: Column) -> Column:
        apart = s["start"] > acc["end"]
        return F.struct(
            F.when(apart, F.concat(acc["done"], F.array(F.struct(acc["start"].alias("start"), acc["end"].alias("end")))))
            .otherwise(acc["done"]).alias("done"),
            F.when(apart, s["start"]).otherwise(acc["start"]).alias("start"),
            F.greatest(acc["end"], s["end"]).alias("end"))

    first = F.struct(F.array().cast("array<struct<start:int,end:int>>").alias("done"),
                     F.get(spans, 0)["start"].alias("start"), F.get(spans, 0)["end"].alias("end"))
    whole = F.aggregate(spans, first, step, lambda acc: F.concat(
        acc["done"], F.array(F.struct(acc["start"].alias("start"), acc["end"].alias("end")))))
    return F.when(F.size(spans) > 0, whole).otherwise(F.array().cast("array<struct<start:int,end:int>>"))


def drop_contaminated(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      size: int = 10) -> DataFrame:
    """The documents in which no benchmark window occurs, with all their columns."""
    hit = contamination_report(docs, items, doc_id, text, size).where("n_hit > 0")
    hit = hit.select(F.col(doc_id).alias("_id"), F.col("_text_hash").alias("_hit_hash"))
    return docs.join(hit, F.col("_id").eqNullSafe(docs[doc_id]) & (F.col("_hit_hash") == F.xxhash64(docs[text])), "left_anti")


def cut_contaminated(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     size: int = 10) -> DataFrame:
    """All documents, with the words inside benchmark windows cut from their
    text, each together with the separator behind it."""
    hit = contamination_report(docs, items, doc_id, text, size).where("n_hit > 0")
    hit = hit.select(F.col(doc_id).alias("_id"), F.col("_text_hash").alias("_hit_hash"), F.col("spans").alias("_cut"))
    cols = docs.columns
    joined = docs.join(hit, F.col("_id").eqNullSafe(docs[doc_id]) & (F.col("_hit_hash") == F.xxhash64(docs[text])), "left")
    parts = F.split(F.col(text), CASED_BREAKS)
    gaps = F.concat(F.regexp_extract_all(F.col(text), F.lit(CASED_BREAKS), F.lit(0)), F.array(F.lit("")))
    # text that opens with a separator has an empty part before its first word
    shift = F.when(F.get(parts, 0) == "", 1).otherwise(0)
    pieces = F.zip_with(parts, gaps, lambda word, gap: F.concat(word, gap))
    kept = F.filter(pieces, lambda _, i: ~F.exists("_cut", lambda s: (i - shift >= s["start"]) & (i - shift < s["end"])))
    return joined.withColumn(text, F.when(F.col("_cut").isNull(), F.col(text)).otherwise(F.array_join(kept, ""))).select(cols)
