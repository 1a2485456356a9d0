"""Spread records over shards through a fixed set of virtual slots.

A record's slot is a hash of its id and never changes. A small table maps each
slot to a shard; it is versioned, and rebalancing edits it, so that only the
records of moved slots change their shard. The number of slots bounds the map,
whatever the number of records.

Rows: a null text has no bytes. Rows without an id share one hash by their text.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.llm.common import number_array

SLOTS = 4096


def slot_of(doc_id: str, text: str, slots: int = SLOTS) -> Column:
    hashed = F.when(F.col(doc_id).isNull(), F.xxhash64(text)).otherwise(F.xxhash64(doc_id))
    return F.pmod(hashed, F.lit(slots)).cast("int")


def record_size(text: str) -> Column:
    """UTF-8 bytes of the text and one for its end."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def slot_bytes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", slots: int = SLOTS) -> list[int]:
    """Bytes per slot; at most ``slots`` rows reach the driver."""
    found = (docs.groupBy(slot_of(doc_id, text, slots).alias("vslot"))
             .agg(F.sum(record_size(text)).alias("n_bytes")).collect())
    sizes = [0] * slots
    for row in found:
        sizes[row.vslot] = row.n_bytes
    return sizes


def even_map(sizes: list[int], shards: int) -> list[int]:
    """A shard for each slot: the largest slot first, always to the lightest shard."""
    load = [(0, shard) for shard in range(shards)]
    shard_of = [0] * len(sizes)
    for slot in sorted(range(len(sizes)), key=lambda s: (-sizes[s], s)):
        n, shard = heapq.heappop(load)
        shard_of[slot] = shard
        heapq.heappush(load, (n + sizes[slot], shard))
    return shard_of


def rebalanced_map(shard_of: list[int], sizes: list[int], shards: int) -> list[int]:
    """An edited map for ``shards`` shards, moving few bytes.

    Slots of removed shards, and those that overfull shards can spare, go to
    the new shards, or to the lightest where there are none; all others stay."""
    target = sum(sizes) / shards
    load = [0] * shards
    out, moving = list(shard_of), []
    for slot in sorted(range(len(sizes)), key=lambda s: (-sizes[s], s)):
        shard = shard_of[slot]
        if shard < shards and load[shard] + sizes[slot] <= target:
            load[shard] += sizes[slot]
        else:
            moving.append(slot)
    new = range(max(shard_of) + 1, shards)
    lightest = [(load[shard], shard) for shard in new or range(shards)]
    heapq.heapify(lightest)
    for slot in moving:
        n, shard = heapq.heappop(lightest)
        out[slot] = shard
        heapq.heappush(lightest, (n + sizes[slot], shard))
    return out


def save_map(spark: SparkSession, path: str, version: int, shard_of: list[int]) -> None:
    """Store one version of the map as the folder ``version=N`` under ``path``;
    fails if that version exists, so two editors can't overwrite each other."""
    slots = spark.range(len(shard_of)).select(
        F.col("id").cast("int").alias("vslot"), F.get(number_array(shard_of, "int"), F.col("id").cast("int")).alias("shard"))
    slots.coalesce(1).write.parquet(f"{path}/version={version}")


def load_map(spark: SparkSession, path: str, version: int | None = None) -> list[int]:
    """The given version of a stored map, else the newest."""
    maps = spark.read.parquet(path)
    if version is None:
        version = maps.agg(F.max("version")).first()[0]
    return [r.shard for r in maps.where(F.col("version") == version).orderBy("vslot").collect()]


def assign_shards(docs: DataFrame, shard_of: list[int], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """All rows and columns with their virtual slot ``vslot`` and ``shard``."""
    vslot = slot_of(doc_id, text, len(shard_of))
    return docs.withColumn("vslot", vslot).withColumn("shard", F.get(number_array(shard_of, "int"), F.col("vslot")))


def with_places(assigned: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``place``: each row's gapless position in its shard, from 0.

    Rows are numbered within their virtual slot, behind the rows of the
    shard's earlier slots, so no task sorts a whole shard."""
    from pyspark.sql import Window

    before = Window.partitionBy("shard").orderBy("vslot").rowsBetween(Window.unboundedPreceding, -1)
    first = (assigned.groupBy("shard", "vslot").agg(F.count("*").alias("n"))
             .select("vslot", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))
    inside = F.row_number().over(Window.partitionBy("vslot").orderBy(*order))
    return (assigned.withColumn("inside", inside).join(F.broadcast(first), "vslot")
            .withColumn("place", (F.col("first") + F.col("inside") - 1).cast("long")).drop("first", "inside"))
