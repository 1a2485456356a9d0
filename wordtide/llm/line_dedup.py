"""Remove lines that repeat across documents.

Lines are compared by key: white space stripped at both ends, A-Z lower-cased.
Keys are hashed and counted over all documents; a line whose key is found in
too many documents is dropped everywhere but in the document with the smallest
id. What stays is put together again by position.

Rows: a null or empty text is one empty line. Rows that share an id are one
document, so their common lines count once. Rows without an id keep all lines
and are not counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.llm.common import lower_ascii, row_key, stored

STRIP = " \t\n\x0b\f\r"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                        min_chars: int = 10, min_docs: int = 2) -> DataFrame:
    """All rows and columns, with repeated lines gone from ``text``, plus
    ``n_lines`` (before dropping) and ``n_dropped``.

    A key of at least ``min_chars`` characters is repeated when at least
    ``min_docs`` documents hold it."""
    key = F.trim(F.col("line"), F.lit(STRIP))
    lines = (docs.select(*row_key(doc_id, text), F.posexplode(_lines(F.col(text))).alias("pos", "line"))
             .select("_id", "_text_hash", "pos", lower_ascii(key).alias("key"))
             .where(F.col("_id").isNotNull() & (F.char_length("key") >= min_chars))
             # two seeds make 128 bits, enough to tell all lines of a huge corpus apart
             .select("_id", "_text_hash", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")))
    by_key = lines.groupBy("h1", "h2")
    if min_docs == 2:
        repeated = by_key.agg(F.min("_id").alias("_owner"), F.max("_id").alias("_last")).where("_owner < _last")
    else:
        repeated = (lines.select("h1", "h2", "_id").distinct().groupBy("h1", "h2")
                    .agg(F.min("_id").alias("_owner"), F.count("*").alias("n")).where(F.col("n") >= min_docs))
    # read back as a table of its own, so that the join can split a line that many documents hold
    repeated = stored(repeated.select("h1", "h2", "_owner"), "repeated-lines")
    drops = (lines.join(repeated, ["h1", "h2"]).where("_id <> _owner")
             .groupBy("_id", "_text_hash").agg(F.sort_array(F.collect_set("pos")).alias("_gone")))
    # the side with the texts is only hashed, never sorted
    joined = docs.join(drops.hint("shuffle_hash"),
                       (docs[doc_id] == F.col("_id")) & (F.xxhash64(docs[text]) == F.col("_text_hash")), "left")
    gone = F.coalesce(F.col("_gone"), F.array().cast("array<int>"))
    return (joined.select(*[docs[c] for c in docs.columns if c != text], _lines(docs[text]).alias("_lines"),
                          docs[text].alias("_whole"), gone.alias("_gone"))
            .select(*[F.col(c) for c in docs.columns if c != text],
                    F.when(F.size("_gone") == 0, F.col("_whole")).otherwise(_without("_lines", "_gone")).alias(text),
                    F.size("_lines").cast("long").alias("n_lines"), F.size("_gone").cast("long").alias("n_dropped"))
            .select(*docs.columns, "n_lines", "n_dropped"))


def _without(lines: str, gone: str) -> Column:
    """The lines between the sorted positions ``gone``, joined again."""
    starts = F.concat(F.array(F.lit(0)), F.transform(gone, lambda p: p + 1))
    ends = F.concat(F.col(gone), F.array(F.size(lines)))
    runs = F.zip_with(starts, ends, lambda a, b: F.slice(lines, a + 1, b - a))
    return F.array_join(F.flatten(runs), "\n")
