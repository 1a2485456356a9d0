"""Line filter and count jobs over the text_lines table and text files."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from wordtide.operators import lines as ln
from wordtide.session import materialize
from wordtide.sources.tables import read_table
from wordtide.sources.text import scan_text_lines

FILTER_NEEDLE = "the"
COUNT_NEEDLES = ["a", "b", "the", "ß", ""]
PAIR_NEEDLES = ["a", "b"]


def filter_lines(spark: SparkSession, data_dir: str, needle: str = FILTER_NEEDLE) -> DataFrame:
    return ln.filter_lines(read_table(spark, data_dir, "text_lines"), needle)


def count_matching_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ln.count_matching_lines(read_table(spark, data_dir, "text_lines"), COUNT_NEEDLES)


def line_needle_counts(spark: SparkSession, root: str, needles: list[str] = PAIR_NEEDLES) -> DataFrame:
    """Whole job: read the text files under ``root`` once, keep the lines
    cached, and count the lines containing each needle, one count per needle.

    The scan is materialised into the cache first; each count then reads the
    cached lines only. The counts are stored, so the cache can be released.
    """
    lines = scan_text_lines(spark, root).select("line").persist(StorageLevel.MEMORY_AND_DISK)
    lines.count()
    parts = [ln.count_matching_lines(lines, [nd]) for nd in needles]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = materialize(out)
    lines.unpersist()
    return out
