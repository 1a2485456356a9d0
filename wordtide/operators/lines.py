"""Line filters and counts over text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_lines(lines: DataFrame, needle: str) -> DataFrame:
    """Lines containing ``needle`` as a substring (case-sensitive, code point
    by code point)."""
    return lines.where(F.col("line").contains(F.lit(needle)))


def count_matching_lines(lines: DataFrame, needles: list[str]) -> DataFrame:
    """(needle, n) for several needles from a single pass: one aggregate with
    a conditional count per needle, then unpivoted to one row per needle."""
    counts = lines.agg(*[
        F.count_if(F.col("line").contains(F.lit(nd))).alias(f"n{i}") for i, nd in enumerate(needles)])
    stacked = F.inline(F.array(*[
        F.struct(F.lit(nd).alias("needle"), F.col(f"n{i}").alias("n")) for i, nd in enumerate(needles)]))
    return counts.select(stacked).select("needle", F.col("n").cast("long").alias("n"))
