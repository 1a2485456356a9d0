"""Word pairs of running texts that are stored line by line."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtide.functions import ngrams as ng
from wordtide.session import materialize


def text_bigrams(lines: DataFrame) -> DataFrame:
    """(w1, w2, n): how often two words are neighbours, over all files together.

    A file is one running text: its lines in ``line_no`` order, with a line end
    counting as white space. So the last word of a line and the next word of the
    file are neighbours too, however many blank lines lie between.

    Files of any size are split over tasks. Pairs inside lines need no order. For
    those across line ends, each line with a word hands on only its first and last
    one. These are range partitioned by file and line, paired within a partition,
    and the last line of each partition takes the first word of the file's next one.
    """
    split = lines.select("path", "line_no", ng.fields("line").alias("w")).where(F.size("w") > 0)
    inside = split.select(F.explode(F.zip_with(
        F.slice("w", F.lit(1), F.size("w") - 1), F.slice("w", F.lit(2), F.size("w") - 1),
        lambda a, b: F.struct(a.alias("w1"), b.alias("w2")))).alias("pair")).select("pair.*")
    ends = split.select("path", "line_no", F.get("w", F.lit(0)).alias("first"), F.element_at("w", -1).alias("last"))
    # both uses below must see the same partitions, so they are saved first
    ends = materialize(ends.repartitionByRange("path", "line_no", "first").withColumn("part", F.spark_partition_id()))
    in_part = Window.partitionBy("part", "path").orderBy("line_no", "first")
    heads = (ends.groupBy("path", "part").agg(F.min(F.struct("line_no", "first"))["first"].alias("head"))
             .withColumn("head", F.lead("head").over(Window.partitionBy("path").orderBy("part"))))
    followed = ends.withColumn("next", F.lead("first").over(in_part))
    across = (followed.where("next IS NOT NULL").select("last", "next")
              .union(followed.where("next IS NULL").join(heads, ["path", "part"]).where("head IS NOT NULL").select("last", "head")))
    return inside.union(across).groupBy("w1", "w2").agg(F.count(F.lit(1)).alias("n"))
