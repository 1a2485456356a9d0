"""Group vectors that point almost the same way, within each label.

Two vectors are linked when their cosine reaches a threshold; groups are the
connected components. Equal vectors are one node that stands for all its copies.

The links are found by descent through a neighbour graph. Each node keeps a list of
the nearest nodes it has met. The first ones come from sorting all nodes along the
signs of random projections, several times over, and comparing stretches of the
order. Then, round by round, the neighbours of each node are compared with each
other and the lists take in what is nearer, until no more links turn up.

A list that holds links only is saturated: there may be more than it has room for.
Writing them all out would take the square of a group's size, so the links of such
nodes are counted over their whole component. Where the component is so narrow
around its centre that all its members must be linked, its size tells the number;
other nodes are compared with the members, block by block.

An audit counts the links of a sample of nodes by comparing them with all others.
If too many were missed, the lists are enlarged, more orders are added and the
descent goes on.

Rows: a vector that is null, has null or non-finite components or only zeros, and one
without a label, is a group of its own. So is one whose length no other has. Rows
that repeat an id are vectors of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtide.llm.common import stored
from wordtide.llm.components import connected_components

THRESHOLD = 0.93
#: Neighbours that each node keeps at first.
NEIGHBOURS = 12
#: Random orders at first, and the signs by which each is sorted.
ORDERS, SIGNS = 8, 30
#: Nodes that are compared with each other at once, and neighbours that each takes from one order.
STRETCH, TAKEN = 256, 4
ROUNDS = 10
#: Nodes whose links are counted in full, the share that must have been found, and how often lists are enlarged.
AUDITED, RECALL, ENLARGED = 2000, 0.995, 5
#: Nodes of a component in one block.
BLOCK = 1024
PAIRS = "a bigint, b bigint, cosine double"


def _units(vectors: pa.ListArray) -> np.ndarray:
    """Rows of length 1, in double precision, for vectors of one size."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True, initial=1e-300)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _nodes(rows: DataFrame) -> DataFrame:
    """Distinct vectors that can have links: node, space (the label and vector size
    that they share with others), vector and copies."""
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)) & F.exists("vector", lambda x: x != 0)
    distinct = (rows.where(F.col("label").isNotNull() & F.col("vector").isNotNull()).where(usable)
                .groupBy("label", "vector").agg(F.count("*").alias("copies")))
    return stored(distinct.select(F.monotonically_increasing_id().alias("node"), F.xxhash64("label", F.size("vector")).alias("space"),
                                  "label", "vector", "copies"), "vectors")


def _compared(groups: DataFrame, most: int) -> DataFrame:
    """Pairs (a, b, cosine) within stretches of rows with equal ``key``: for each
    node the ``most`` nearest others whose cosine is over the node's ``least``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, node, least = (batch.column(c).to_numpy() for c in ("key", "node", "least"))
            starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else []
            found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
            for start, end in zip(starts, [*starts[1:], len(key)]):
                for at in range(start, end, STRETCH):
                    n = min(STRETCH, end - at)
                    if n < 2:
                        continue
                    rows = _units(batch.column("vector").slice(at, n))
                    cosines = rows @ rows.T
                    np.fill_diagonal(cosines, -2)
                    k = min(most, n - 1)
                    near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
                    cosines = np.take_along_axis(cosines, near, axis=1)
                    i, j = np.nonzero(cosines > least[at:at + n, None])
                    found.append((node[at + i], node[at + near[i, j]], cosines[i, j]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["a", "b", "cosine"])

    return groups.select("key", "node", "least", "vector").mapInArrow(run, PAIRS)


def _first_pairs(nodes: DataFrame, orders: range) -> DataFrame:
    """Pairs that lie close together in orders along random projections."""
    def signs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector")
            sizes = vectors.value_lengths().to_numpy()
            codes = np.zeros((len(sizes), len(orders)), np.int64)
            for size in np.unique(sizes):
                same = np.flatnonzero(sizes == size)
                rows = _units(vectors.take(pa.array(same)))
                for k, order in enumerate(orders):
                    planes = np.random.default_rng([order, int(size)]).standard_normal((size, SIGNS))
                    codes[same, k] = (rows @ planes > 0) @ (1 << np.arange(SIGNS))
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(list(codes), pa.list_(pa.int64()))], names=["node", "codes"])

    codes = nodes.select("node", "vector").mapInArrow(signs, "node bigint, codes array<bigint>")
    placed = stored(codes.select("node", F.posexplode("codes").alias("order", "code")), "orders")
    groups = (placed.join(nodes, "node").select(F.xxhash64("space", "order").alias("key"), "code", "node", F.lit(-2.0).alias("least"), "vector")
              .repartitionByRange("key", "code", "node").sortWithinPartitions("key", "code", "node"))
    return _compared(groups, TAKEN)


def _nearest(pairs: DataFrame, most: int) -> DataFrame:
    """The ``most`` nearest of all pairs of each node a."""
    nth = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("cosine"), "b"))
    pairs = pairs.repartition("a").groupBy("a", "b").agg(F.max("cosine").alias("cosine"))
    return stored(pairs.withColumn("nth", nth).where(F.col("nth") <= most).drop("nth"), "neighbours")


def _descended(nodes: DataFrame, lists: DataFrame, most: int, threshold: float) -> DataFrame:
    """Lists of up to ``most`` neighbours, refined until no more links turn up."""
    links = 0
    for _ in range(ROUNDS):
        least = lists.groupBy(F.col("a").alias("node")).agg(F.when(F.count("*") >= most, F.min("cosine")).alias("least"))
        known = nodes.select("node", "vector").join(least, "node", "left").fillna(-2.0, ["least"])
        both = lists.select(F.col("a").alias("key"), F.col("b").alias("node")).union(lists.select("b", "a")).distinct()
        groups = both.join(known, "node").repartition("key").sortWithinPartitions("key", "node")
        lists = _nearest(lists.union(_compared(groups, most)), most)
        now = lists.where(F.col("cosine") >= threshold).count()
        if now <= 1.001 * links:
            break
        links = now
    return lists


def _angles(members: DataFrame) -> DataFrame:
    """(node, angle) to the centre of the node's component, from its vector and ``centre``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            angles = [float(np.arccos(np.clip(_units(v) @ _units(c).T, -1, 1))[0, 0]) if any(c[0].as_py()) else math.pi
                      for v, c in ((batch.column("vector").slice(i, 1), batch.column("centre").slice(i, 1)) for i in range(batch.num_rows))]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(angles, pa.float64())], names=["node", "angle"])

    return members.select("node", "vector", "centre").mapInArrow(run, "node bigint, angle double")


def _counted(asked: DataFrame, members: DataFrame, threshold: float) -> DataFrame:
    """(node, others): copies of other nodes linked to each asked one, from rows with
    root, node, vector and copies. Both sides are cut into blocks of bounded size."""
    blocks = members.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))

    def side(rows: DataFrame, asks: bool) -> DataFrame:
        mine, other = ("p", "q") if asks else ("q", "p")
        return rows.join(blocks, "root").select("root", "node", "vector", "copies", F.lit(asks).alias("asks"), own.alias(mine), every.alias(other)) \
            .select("root", "p", "q", "asks", "node", "vector", "copies")

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        asks, given = rows[rows["asks"]], rows[~rows["asks"]]
        if not len(asks) or not len(given):
            return pd.DataFrame({"node": [], "others": []}).astype("int64")
        a, b = (_units(pa.array(list(x["vector"]))) for x in (asks, given))
        near = (a @ b.T >= threshold) & (asks["node"].to_numpy()[:, None] != given["node"].to_numpy())
        return pd.DataFrame({"node": asks["node"], "others": near @ given["copies"].to_numpy()})

    return (side(asked, True).union(side(members, False)).groupBy("root", "p", "q").applyInPandas(count, "node bigint, others bigint")
            .groupBy("node").agg(F.sum("others").alias("others")))


def _links(nodes: DataFrame, lists: DataFrame, most: int, threshold: float) -> DataFrame:
    """For each linked node: root (its component) and others, the copies of other
    nodes that it is linked to."""
    links = lists.where(F.col("cosine") >= threshold).select("a", "b")
    links = stored(links.union(links.select("b", "a")).distinct(), "links")
    roots = connected_components(links)
    roots = roots.union(roots.select("root", "root")).distinct()
    full = links.groupBy(F.col("a").alias("node")).agg(F.count("*").alias("n"))
    listed = (links.join(nodes.select(F.col("node").alias("b"), "copies"), "b").groupBy(F.col("a").alias("node"))
              .agg(F.sum("copies").alias("listed")))
    linked = stored(roots.join(full, "node").join(listed, "node").join(nodes.select("node", "vector", "copies"), "node"), "linked")

    # components of saturated nodes: measured by their width, or compared in blocks
    crowded = linked.groupBy("root").agg(F.max("n").alias("n"), F.sum("copies").alias("size")).where(F.col("n") >= most)
    members = linked.join(crowded.select("root", "size"), "root")
    centre = (members.select("root", F.posexplode("vector").alias("i", "x")).groupBy("root", "i").agg(F.avg("x").alias("x"))
              .groupBy("root").agg(F.array_sort(F.collect_list(F.struct("i", "x"))).getField("x").alias("centre")))
    members = stored(members.join(_angles(members.join(centre, "root")), "node"), "crowded")
    width = members.groupBy("root").agg(F.max("angle").alias("width"))
    sure = F.col("angle") + F.col("width") <= math.acos(threshold) - 1e-6
    members = members.join(width, "root").withColumn("sure", sure)
    counted = _counted(members.where((F.col("n") >= most) & ~F.col("sure")), members, threshold)
    whole = members.where("sure").select("node", (F.col("size") - F.col("copies")).alias("all"))
    return stored(linked.join(whole, "node", "left").join(counted, "node", "left").select(
        "node", "root", F.coalesce("all", "others", "listed").alias("others")), "link-counts")


def _recall(nodes: DataFrame, counts: DataFrame, threshold: float) -> float:
    """The share of all links of some nodes that were found."""
    asked = nodes.orderBy(F.xxhash64("vector"), "node").limit(AUDITED).select("node", "space", "vector").toArrow()
    spaces: dict[int, tuple] = {}
    space = asked.column("space").to_numpy()
    for s in np.unique(space):
        rows = asked.filter(pa.array(space == s)).combine_chunks()
        vectors = rows.column("vector")
        spaces[int(s)] = rows.column("node").to_numpy(), _units(vectors.chunk(0) if isinstance(vectors, pa.ChunkedArray) else vectors)
    shared = nodes.sparkSession.sparkContext.broadcast(spaces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            here, node, copies = (batch.column(c).to_numpy() for c in ("space", "node", "copies"))
            found = [(np.zeros(0, np.int64),) * 2]
            for s in np.unique(here):
                if int(s) in shared.value:
                    ids, rows = shared.value[int(s)]
                    at = np.flatnonzero(here == s)
                    near = (rows @ _units(batch.column("vector").take(pa.array(at))).T >= threshold) & (ids[:, None] != node[at])
                    found.append((ids, near @ copies[at]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["node", "true"])

    true = nodes.select("space", "node", "vector", "copies").mapInArrow(run, "node bigint, true bigint").groupBy("node").agg(F.sum("true").alias("true"))
    sums = true.join(counts, "node", "left").agg(F.sum("true").alias("true"), F.sum(F.least("true", F.coalesce("others", F.lit(0)))).alias("found")).first()
    return sums.found / sums.true if sums.true else 1.0


def group_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label",
                  threshold: float = THRESHOLD) -> DataFrame:
    """One row per vector: its id, n_links (other vectors linked to it), component_id
    (the smallest id in its group) and kept (whether that is its own)."""
    rows = vectors.select(F.col(vec_id).alias("id"), F.col(label).alias("label"), F.col(embedding).alias("vector"))
    nodes = _nodes(rows)
    most, orders = NEIGHBOURS, range(ORDERS)
    lists = _nearest(_first_pairs(nodes, orders), most)
    for _ in range(ENLARGED):
        lists = _descended(nodes, lists, most, threshold)
        counts = _links(nodes, lists, most, threshold)
        if _recall(nodes, counts, threshold) >= RECALL:
            break
        most, orders = 2 * most, range(orders.stop, 2 * orders.stop)
        lists = _nearest(lists.union(_first_pairs(nodes, orders)), most)
    grouped = nodes.join(counts, "node", "left").select(
        "label", "vector", F.coalesce("root", "node").alias("root"), (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    found = stored(rows.join(grouped, ["label", "vector"], "left").select("id", "root", "n_links"), "grouped")
    smallest = found.where("root is not null").groupBy("root").agg(F.min("id").alias("component_id"))
    return found.join(smallest, "root", "left").select(
        F.col("id").alias(vec_id), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce("component_id", "id").eqNullSafe(F.col("id")).alias("kept"))
