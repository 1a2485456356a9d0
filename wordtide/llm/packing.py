"""Pack tokenized documents into training sequences of a fixed length.

Documents are cut into pieces no longer than a sequence, and the pieces are
packed by best fit in rounds: the longest pieces that are left go, all at once,
to the fullest sequences that still take them. Pieces of one length are
interchangeable, so the rounds work on how many pieces each length has and how
many sequences each gap has. Both are bounded by the sequence length, whatever
the size of the corpus. A piece's rank among those of its length then tells its
sequence, which every task looks up for itself.

Rows: a null or empty text is a document of the end token alone. Rows that
repeat an id are documents of their own.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import _parse_datatype_string

from wordtide.llm.common import ARROW, Memo, number_array, stored

SEQUENCE = 2048
END = 0
#: Tokens that the vocabulary has besides its ranked ones, numbered after them.
ADDED = ("<|endoftext|>",)
#: How a byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space other than single spaces within a line and single line ends:
#: there, tokens can reach over a space and the text is encoded as a whole. So
#: are texts with NUL, which marks the cuts between words.
UNEVEN = re.compile(r"[^\S \n]|[\0\x1c-\x1f\x85]|\s\s|^\s|\s$")
#: Longest words whose ids a task remembers.
REMEMBERED = 64
#: Pieces of one length that are ranked by one task.
RANKED = 200_000


class Encoder:
    """Token ids of texts, as little-endian 32-bit numbers, for a vocabulary
    written as lines of base64 token and rank. Where a text spells out one of
    the ``added`` tokens, that is a single token.

    Sent to the tasks by broadcast, so each Python worker builds the vocabulary
    once and remembers encoded words from one task to the next."""

    def __init__(self, ranks: bytes, added: tuple[str, ...] = ()):
        self.ranks, self.added = ranks, added

    @cached_property
    def pieces(self) -> list[bytes]:
        return [base64.b64decode(line.split()[0]) for line in self.ranks.splitlines()]

    @cached_property
    def known(self) -> Memo:
        import tiktoken

        merges = {piece: rank for rank, piece in enumerate(self.pieces)}
        added = {token: len(merges) + i for i, token in enumerate(self.added)}
        vocabulary = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=merges, special_tokens=added)

        def encoded(text: str) -> bytes:
            spelled = any(token in text for token in added)
            ids = vocabulary.encode(text, allowed_special="all") if spelled else vocabulary.encode_ordinary(text)
            return struct.pack(f"<{len(ids)}I", *ids)

        return Memo(encoded, 1_000_000, REMEMBERED)

    def encode(self, text: str) -> bytes:
        if UNEVEN.search(text):
            return self.known.function(text)
        # no token reaches over a single space, so words are encoded once each
        return b"".join(map(self.known.__getitem__, text.replace(" ", "\0 ").split("\0")))


def read_ranks(tokenizer_dir: str, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    with open(os.path.join(tokenizer_dir, name), "rb") as f:
        return f.read()


def token_pieces(docs: DataFrame, ranks: bytes, text: str = "text", size: int = SEQUENCE, end: int = END,
                 keep_text: bool = True) -> DataFrame:
    """A row for each piece of a document, with the document's columns and
    ``piece`` (from 0), ``start`` (tokens before it), ``length`` and ``ids``, the
    token ids as little-endian 32-bit numbers. Every document closes with the
    ``end`` token. Only longer ones are cut; the first piece takes the remainder."""
    fields = {"piece": "int", "start": "bigint", "length": "bigint", "ids": "binary"}
    kept = [c for c in docs.columns if c not in fields and (keep_text or c != text)]
    schema = docs.select(*kept).schema
    for name, kind in fields.items():
        schema = schema.add(name, _parse_datatype_string(kind))
    shared = docs.sparkSession.sparkContext.broadcast(Encoder(ranks, ADDED))
    last = np.uint32(end).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = shared.value.encode
        for batch in batches:
            row, rows = [], []
            for i, value in enumerate(batch.column(text).to_pylist()):
                ids = encode(value) + last if value else last
                n = len(ids) // 4
                cuts = [0, *range(n % size or size, n + 1, size)] if n > size else [0, n]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    row.append(i)
                    rows.append((piece, a, b - a, ids[4 * a:4 * b]))
            taken = batch.select(kept).take(pa.array(row, pa.int64()))
            new = [pa.array([r[k] for r in rows], ARROW[kind]) for k, kind in enumerate(fields.values())]
            yield pa.RecordBatch.from_arrays([*taken.columns, *new], names=[*kept, *fields])

    return docs.select(*dict.fromkeys([*kept, text])).mapInArrow(run, schema)


def best_fit(counts: dict[int, int], size: int = SEQUENCE) -> list[tuple[int, int, int, int, int]]:
    """Pack ``counts[length]`` pieces of each length into sequences of ``size``.

    Returns runs (length, rank, sequence, each, offset): from that rank on, the
    pieces of that length fill consecutive sequences from ``sequence`` on,
    ``each`` of them side by side from ``offset`` on."""
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap: runs (first sequence, how many)
    order: list[int] = []  # the gaps that some sequence has, sorted
    runs, used = [], 0

    def open_gap(gap: int, first: int, n: int) -> None:
        if gap and n:
            if not gaps[gap]:
                order.insert(bisect_left(order, gap), gap)
            gaps[gap].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(order, length)
            if at < len(order):
                gap = order[at]
                first, n = gaps[gap].pop()
                if not gaps[gap]:
                    order.pop(at)
            else:
                gap, first, n = size, used, -(-left // (size // length))
                used += n
            each = gap // length
            full = min(n, left // each)
            if full:
                runs.append((length, rank, first, each, size - gap))
                open_gap(gap - each * length, first, full)
                rank, left = rank + full * each, left - full * each
            if full < n and left:  # fewer than a sequence would take
                runs.append((length, rank, first + full, left, size - gap))
                open_gap(gap - left * length, first + full, 1)
                rank, left, full = rank + left, 0, full + 1
            open_gap(gap, first + full, n - full)
    return runs


def pack(pieces: DataFrame, length: str = "length", size: int = SEQUENCE) -> DataFrame:
    """All rows and columns with ``sequence_id`` and ``offset``, the piece's place
    there. Sequences are filled without gaps from 0. The input is stored once."""
    pieces = stored(pieces, "pieces")
    counts = {r[0]: r[1] for r in pieces.groupBy(length).count().collect()}
    runs = sorted(best_fit(counts, size))
    # a common length is ranked in parts, so no task sorts more than about RANKED rows
    parts = {n: -(-count // RANKED) for n, count in counts.items()}
    spread = F.get(number_array([parts.get(n, 1) for n in range(size + 1)], "int"), F.col(length).cast("int"))
    order = [c for c in pieces.columns if c != length]
    part = F.pmod(F.xxhash64(*order), spread).cast("int")
    parted = pieces.withColumn("_part", part)
    inside = F.row_number().over(Window.partitionBy(length, "_part").orderBy(*order))
    sizes = parted.groupBy(length, "_part").count().where(F.col("_part") < max(parts.values(), default=1)).collect() \
        if any(k > 1 for k in parts.values()) else []
    before: dict[tuple[int, int], int] = {}
    seen: dict[int, int] = defaultdict(int)
    for n, p, count in sorted(map(tuple, sizes)):
        before[n, p] = seen[n]
        seen[n] += count

    keys = np.array([(n << 44) + rank for n, rank, *_ in runs], np.int64)
    table = np.array(runs, np.int64).reshape(-1, 5)
    shared = pieces.sparkSession.sparkContext.broadcast((keys, table, before))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, table, before = shared.value
        for batch in batches:
            n, p, inside = (batch.column(c).to_numpy().astype(np.int64) for c in (length, "_part", "_inside"))
            rank = inside - 1
            if before:
                rank = rank + np.array([before.get(x, 0) for x in zip(n.tolist(), p.tolist())], np.int64)
            found = table[np.searchsorted(keys, (n << 44) + rank, side="right") - 1]
            _, first, sequence, each, offset = found.T
            nth, place = np.divmod(rank - first, each)
            yield pa.RecordBatch.from_arrays(
                [*batch.select(names).columns, pa.array(sequence + nth), pa.array(offset + place * n)],
                names=[*names, "sequence_id", "offset"])

    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    schema = pieces.select(*names).schema.add("sequence_id", "long").add("offset", "long")
    return parted.withColumn("_inside", inside).mapInArrow(run, schema)
