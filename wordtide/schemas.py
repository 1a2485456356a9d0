"""Declared schemas for every input and every canonical intermediate table.

Inputs are always read with these schemas, never inferred.
"""

from pyspark.sql import types as T

USER = T.StructType([
    T.StructField("screen_name", T.StringType()),
    T.StructField("id", T.LongType()),
])

# One delivered status of the post feed.
STATUSES = T.StructType([
    T.StructField("status_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("user", USER),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
])

# Raw lines of 2-gram corpus archives.
NGRAM_LINES = T.StructType([
    T.StructField("shard", T.IntegerType()),
    T.StructField("member", T.StringType()),
    T.StructField("line", T.StringType()),
])

# Successor maps saved per archive by earlier model builds.
SUCCESSOR_MAPS = T.StructType([
    T.StructField("archive", T.IntegerType()),
    T.StructField("w1", T.StringType()),
    T.StructField("successors", T.MapType(T.StringType(), T.LongType())),
])

TEXT_LINES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

WALK_SEEDS = T.StructType([
    T.StructField("walk_id", T.LongType()),
    T.StructField("word", T.StringType()),
    T.StructField("max_words", T.IntegerType()),
])

# The canonical bigram model: one weighted edge per word pair.
BIGRAMS = T.StructType([
    T.StructField("w1", T.StringType()),
    T.StructField("w2", T.StringType()),
    T.StructField("n", T.LongType()),
])

# The corpus as tab-delimited objects: five declared fields, no quoting.
NGRAM_OBJECT = T.StructType([
    T.StructField("ngram", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("match_count", T.LongType()),
    T.StructField("page_count", T.LongType()),
    T.StructField("volume_count", T.LongType()),
])

# A stored copy of the feed: one flat record per status.
STATUS_OBJECT = T.StructType([
    T.StructField("status_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("screen_name", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
])

TABLES = {
    "statuses": STATUSES,
    "ngram_lines": NGRAM_LINES,
    "successor_maps": SUCCESSOR_MAPS,
    "text_lines": TEXT_LINES,
    "walk_seeds": WALK_SEEDS,
}
