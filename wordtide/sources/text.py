"""Text files read as one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.sources import paths


def scan_text_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every file under ``root``, tagged by the file's path.

    Only the newline character ends a line; one carriage return directly
    before it belongs to the line end and is removed. Everything else (empty
    lines, surrounding blanks, case) is kept. ``path`` is the file's location
    relative to ``root``, starting with '/'.
    """
    text = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
            .text(root))
    # The file path is a URI: decode its escapes, keeping '+' literal.
    file_path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    base = paths.full_path(spark, root).rstrip("/")
    relative = F.regexp_extract(file_path, r"(?s)^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/]*)?" + _literal(base) + r"(/.*)\z", 1)
    return text.select(relative.alias("path"),
                       F.regexp_replace(F.col("value"), r"\r\z", "").alias("line"))


def _literal(text: str) -> str:
    """Quote ``text`` for use inside a Java regular expression."""
    return r"\Q" + text.replace(r"\E", r"\E\\E\Q") + r"\E"
