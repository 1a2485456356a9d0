"""Approximate counts in bounded memory.

* Heavy hitters (Misra-Gries summaries): each partition keeps at most K
  counters; summaries merge by addition, and a merged estimate undercounts by
  at most T / (K + 1), T being the number of counted items.
* Count-min sketch for signed counts: d rows of w cells, one for positive and
  one for negative mass; an estimate errs by at most e/w of the total absolute
  mass with probability at least 1 - exp(-d) per key. The sketch has a fixed
  d x w size, so broadcasting it is safe whatever the input size.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Ship this module's task functions by value, so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _misra_gries(key: str, counters: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for pdf in batches:
            if pdf.empty:
                continue
            summary = summary.add(pdf[key].value_counts(), fill_value=0).astype("int64")
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        yield pd.DataFrame({key: summary.index.astype(str), "n": summary.values.astype("int64")})
    return summarise


def heavy_hitters(items: DataFrame, key: str, epsilon: float) -> DataFrame:
    """(key, n_est) with n - epsilon * T <= n_est <= n for every key kept.

    Each partition streams its rows through a Misra-Gries summary of
    ceil(1 / epsilon) counters; summaries are summed per key across
    partitions (a partial aggregate before the shuffle).
    """
    counters = math.ceil(1 / epsilon)
    summaries = items.select(key).where(F.col(key).isNotNull()).mapInPandas(
        _misra_gries(key, counters), f"{key} STRING, n BIGINT")
    return summaries.groupBy(key).agg(F.sum("n").cast("long").alias("n_est"))


def top_k(estimates: DataFrame, key: str, k: int) -> DataFrame:
    """The k largest estimates, ranked (ties by key); planned as a
    per-partition top-k followed by one small merge."""
    best = estimates.orderBy(F.col("n_est").desc(), F.col(key).asc()).limit(k)
    w = Window.orderBy(F.col("n_est").desc(), F.col(key).asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank"), key, "n_est")


def pane_summaries(counts: DataFrame, group: str, key: str, counters: int) -> DataFrame:
    """Misra-Gries reduction of exact per-group counts to ``counters`` keys.

    Keeps the top counters per group, each lowered by the (counters+1)-th
    largest count of the group (0 when there are fewer keys)."""
    w = Window.partitionBy(group).orderBy(F.col("n").desc(), F.col(key).asc())
    ranked = counts.withColumn("r", F.row_number().over(w)).where(F.col("r") <= counters + 1)
    cut = F.max(F.when(F.col("r") == counters + 1, F.col("n"))).over(Window.partitionBy(group))
    return (ranked.withColumn("cut", F.coalesce(cut, F.lit(0)))
            .where(F.col("r") <= counters)
            .select(group, key, (F.col("n") - F.col("cut")).alias("n_est"))
            .where(F.col("n_est") > 0))


def count_min_estimates(items: DataFrame, keys: list[str], value: str, width: int = 8192,
                        depth: int = 5) -> DataFrame:
    """Estimated sum of ``value`` per distinct key from a count-min sketch.

    Positive and negative values go to separate sketches, so the estimate
    (min of positive cells minus min of negative cells) errs by at most
    e/width times the total absolute mass, with high probability.
    """
    def cell(i: int) -> F.Column:
        return F.pmod(F.xxhash64(F.lit(i), *[F.col(k) for k in keys]), F.lit(width))

    v = F.col(value)
    sketch = (items.select(F.explode(F.array(*[F.struct(F.lit(i).alias("row"), cell(i).alias("col"))
                                               for i in range(depth)])).alias("c"), v.alias("v"))
              .groupBy(F.col("c.row").alias("row"), F.col("c.col").alias("col"))
              .agg(F.sum(F.when(F.col("v") > 0, F.col("v")).otherwise(0)).alias("pos"),
                   F.sum(F.when(F.col("v") < 0, -F.col("v")).otherwise(0)).alias("neg")))
    pairs = items.select(*keys).distinct().select(
        *keys, *[cell(i).alias(f"col{i}") for i in range(depth)])
    for i in range(depth):
        row = F.broadcast(sketch.where(F.col("row") == i).select(
            F.col("col").alias(f"col{i}"), F.col("pos").alias(f"pos{i}"), F.col("neg").alias(f"neg{i}")))
        pairs = pairs.join(row, f"col{i}", "left")
    est = (F.least(*[F.coalesce(F.col(f"pos{i}"), F.lit(0)) for i in range(depth)])
           - F.least(*[F.coalesce(F.col(f"neg{i}"), F.lit(0)) for i in range(depth)]))
    return pairs.select(*keys, est.cast("long").alias("n_est"))
