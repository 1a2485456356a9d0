"""Group near-copies of documents by SimHash fingerprints.

A fingerprint has a bit for each bit position that is set in over half of the
hashes of the text's shingles. Two documents are linked when their fingerprints
differ in few bits, and groups are the connected components.

Finding the links: the 64 bits are cut into 32 two-bit segments, and each
fingerprint is mapped to its segments' bit counts. The Manhattan distance of
two such vectors is never over the number of differing bits. The segments form
``GROUPS`` groups; vectors within distance d differ in at most d groups, so they
are equal in some choice of the others. Each choice with its counts is a cell
of a grid, and only fingerprints that share a cell are compared bit by bit.

Rows: a null text has no words; texts without words have fingerprint zero.
Rows that repeat an id are grouped like any others.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.llm.common import map_texts, stored
from wordtide.llm.components import connected_components

GROUPS = 7
#: Fingerprints of one cell that are compared in one go; larger cells are cut into blocks.
BLOCK = 4096
#: Groups of up to this many fingerprints are compared side by side.
SMALL = 24


def simhash(text: str | None, shingle: int = 4, seed: int = 42) -> int:
    """The fingerprint of one text as a signed 64-bit number."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    if len(words) <= shingle:
        hashes = [xxhash.xxh64_intdigest(joined, seed)]
    else:
        starts = [0, *(ends[:-shingle] + 1).tolist()]
        hashes = [xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in zip(starts, ends[shingle - 1:].tolist())]
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65_536):
        block = np.array(hashes[i:i + 65_536], "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", shingle: int = 4, seed: int = 42,
                     keep_text: bool = True) -> DataFrame:
    """All rows and columns with ``fingerprint``, a signed 64-bit number."""
    return map_texts(docs, text, lambda: lambda texts: [[simhash(t, shingle, seed) for t in texts]],
                     {"fingerprint": "bigint"}, keep_text)


def _masks(distance: int) -> list[int]:
    """For each choice of segment groups, the bits of these segments."""
    groups = [0] * max(GROUPS, distance + 2)
    for segment in range(32):
        groups[segment % len(groups)] |= 3 << 2 * segment
    masks = [sum(c) for c in combinations(groups, len(groups) - distance)]
    return [m - (m >> 63 << 64) for m in masks]


def _near(fps: np.ndarray, distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all of ``fps`` within ``distance``: each fingerprint is
    compared with those not reached yet, so near copies cost few comparisons."""
    links, left, queue = [], fps, []
    while len(left):
        if not queue:
            queue, left = [left[0]], left[1:]
        one = queue.pop()
        near = np.bitwise_count(left ^ one) <= distance
        if near.any():
            links.append((np.full(near.sum(), one), left[near]))
            queue.extend(left[near])
            left = left[~near]
    return links


def _cell_links(distance: int):
    """A function from batches of (cell, fp), sorted, to links within cells."""
    def links_of(cell: np.ndarray, fp: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
        sizes = np.diff(np.r_[starts, len(cell)])
        found = []
        for at, n in zip(starts[sizes > SMALL], sizes[sizes > SMALL]):
            found += _near(np.unique(fp[at:at + n]), distance)
        small = np.repeat(sizes <= SMALL, sizes)
        cell, fp = cell[small], fp[small]
        for lag in range(1, min(SMALL, len(fp))):
            near = (cell[lag:] == cell[:-lag]) & (np.bitwise_count(fp[lag:] ^ fp[:-lag]) <= distance)
            found.append((fp[:-lag][near], fp[lag:][near]))
        a, b = (np.concatenate(x) if x else np.zeros(0, np.uint64) for x in (list(zip(*found)) or [[], []]))
        return a, b

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []  # of the last cell, which may go on
        for batch in batches:
            cell, fp = batch.column("cell").to_numpy(), batch.column("fp").to_numpy().view(np.uint64)
            if not len(cell):
                continue
            cut = int((cell != cell[-1]).sum())
            if cut:
                held.append((cell[:cut], fp[:cut]))
                a, b = links_of(*(np.concatenate(x) for x in zip(*held)))
                yield pa.RecordBatch.from_pydict({"a": a.view(np.int64), "b": b.view(np.int64)})
                held = []
            held.append((cell[cut:], fp[cut:]))
        if held:
            a, b = links_of(*(np.concatenate(x) for x in zip(*held)))
            yield pa.RecordBatch.from_pydict({"a": a.view(np.int64), "b": b.view(np.int64)})

    return run


def fingerprint_links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links (a, b) that connect distinct fingerprints (column ``fp``) which
    differ in at most ``distance`` bits; some links may be implied by others."""
    # bit counts of all two-bit segments at once: sum and carry of each pair of bits
    fp, next_bit, low = F.col("fp"), F.shiftrightunsigned("fp", 1), F.lit(0x5555555555555555)
    counts = (fp.bitwiseXOR(next_bit).bitwiseAND(low)
              .bitwiseOR(F.shiftleft(fp.bitwiseAND(next_bit).bitwiseAND(low), 1)))
    masks = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(m).alias("m")) for i, m in enumerate(_masks(distance))])
    cells = (prints.select("fp", counts.alias("counts"), F.explode(masks).alias("choice"))
             .select("fp", F.xxhash64("choice.i", F.col("counts").bitwiseAND(F.col("choice.m"))).alias("cell")))
    # a crowded cell is cut into blocks, and each pair of blocks becomes a cell of its own
    crowded = stored(cells.groupBy("cell").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK), "crowded-cells")
    blocks = F.coalesce(F.ceil(F.col("n") / BLOCK), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    cut = (cells.join(crowded, "cell", "left").select("cell", "fp", blocks.alias("blocks"))
           .select("cell", "fp", "blocks", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
           .select("fp", F.when(F.col("blocks") == 1, F.col("cell")).otherwise(
               F.xxhash64("cell", F.least(own, "other"), F.greatest(own, "other"))).alias("cell")))
    return (cut.repartition("cell").sortWithinPartitions("cell", "fp").select("cell", "fp")
            .mapInArrow(_cell_links(distance), "a bigint, b bigint"))


def group_near_copies(prints: DataFrame, doc_id: str = "doc_id", distance: int = 4) -> DataFrame:
    """All rows and columns with ``component_id``, the smallest document id in the
    row's group, and ``component``, a fingerprint that stands for the group. Where
    ids are null or repeat, only the latter tells groups apart. Needs the column
    ``fingerprint``; the input is stored once."""
    prints = stored(prints, "fingerprints")
    classes = stored(prints.groupBy(F.col("fingerprint").alias("fp")).agg(F.min(doc_id).alias("first")), "classes")
    roots = connected_components(fingerprint_links(classes, distance))
    linked = classes.join(roots, classes.fp == roots.node, "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    smallest = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = linked.join(smallest, "root").select("fp", "component_id", F.col("root").alias("component"))
    return prints.join(labels, prints.fingerprint == labels.fp).drop("fp")


def drop_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4,
                     distance: int = 4, seed: int = 42) -> DataFrame:
    """One document of each group of near-copies, the one with the smallest id,
    with all its columns. Of rows in the group that repeat that id, one stays."""
    keyed = with_fingerprint(docs.withColumn("_row", F.monotonically_increasing_id()), text, shingle, seed)
    keyed = stored(keyed, "fingerprinted")
    groups = group_near_copies(keyed.select("_row", F.col(doc_id).alias("_id"), "fingerprint"), "_id", distance)
    keep = (groups.groupBy("component").agg(F.min(F.struct(F.col("_id").isNull(), "_id", "_row")).alias("best"))
            .select(F.col("best._row").alias("_row")))
    return keyed.join(keep, "_row", "left_semi").select(docs.columns)
