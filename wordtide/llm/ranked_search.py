"""Rank documents by how well they match the texts of given items.

The score is a sum over the item's words: each counts by its rarity, and the more
often a document holds it, the more it adds, though ever less, and less in long
documents. All but the rarity is whole-number arithmetic, so equal documents get
equal scores on every machine.

Many documents score alike because they are copies, or differ only in words that no
item asks for. So documents are cut down to the words of the items and gathered
into classes: rows are dealt by a hash of their word counts and length factor, and
those that are equal in full are a class. Each class is scored once. Of its members,
taken by ascending id, only as many can be in a result as the result has places.

Items are taken in blocks of bounded size, and each block is sent to the tasks that
go through all classes. A task keeps the best of each item only.

Rows: a null text has no words; such documents are never found, and such items find
nothing. Rows of items that repeat both id and text count once; an id with several
texts gets a ranking for each. Documents that repeat an id are ranked row by row,
and those without one (ids are whole numbers) come last among equal scores.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from wordtide.llm.common import map_texts, stored

#: ASCII letters and digits and all other characters make words; A-Z are lower-cased.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if chr(c).isalnum() or c > 127 else 32 for c in range(256))
#: Most bytes of item texts that are held by each task at once (about).
ITEM_BYTES = 4_000_000
#: Numbers in the score table of the classes that are scored together.
TABLE = 2_000_000
LAST = 2**63 - 1


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(LETTERS).split()


def word_bags(docs: DataFrame, known: dict[bytes, int], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document: id, ``n`` (all its words) and ``bag``, how often it holds
    each known word, as pairs of 32-bit numbers sorted by word."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def make():
        number = shared.value.get

        def bag(words: list[bytes]) -> bytes:
            found = Counter(map(number, words))
            found.pop(None, None)
            return np.array(sorted(found.items()), "<i4").tobytes()

        def compute(texts: list) -> list[list]:
            split = [split_words(t) for t in texts]
            return [[len(w) for w in split], [bag(w) for w in split]]

        return compute

    return map_texts(docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("t")), "t", make,
                     {"n": "bigint", "bag": "binary"}, keep_text=False)


def _pairs(bags: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, word and count of every entry of a column of bags."""
    rows = bags.to_pylist()
    word, n = np.frombuffer(b"".join(rows), "<i4").reshape(-1, 2).T
    return np.repeat(np.arange(len(rows)), [len(b) // 8 for b in rows]), word, n.astype(np.int64)


def documents_with(bags: DataFrame, n_words: int) -> list[int]:
    """In how many documents each known word occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_words, np.int64)
        for batch in batches:
            total += np.bincount(_pairs(batch.column("bag"))[1], minlength=n_words)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], names=["word", "n"])

    out = [0] * n_words
    for row in bags.select("bag").mapInArrow(run, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")).collect():
        out[row.word] = row.n
    return out


def score_classes(bags: DataFrame, most: int) -> DataFrame:
    """Documents of equal ``m`` and ``bag`` as one row, with the ``most`` smallest ids."""
    nth = F.row_number().over(Window.partitionBy("m", "bag").orderBy(F.col("id").asc_nulls_last()))
    # a struct keeps null ids in the list, behind all others
    member = F.struct(F.col("id").isNull().alias("none"), "id")
    return (bags.withColumn("nth", nth).where(F.col("nth") <= most).groupBy("m", "bag")
            .agg(F.array_sort(F.collect_list(member)).getField("id").alias("members")))


def best_matches(classes: DataFrame, words: np.ndarray, weights: np.ndarray, starts: np.ndarray, n_words: int,
                 most: int) -> DataFrame:
    """(item, doc_id, score): in each task, the ``most`` best documents of each
    item. Item k asks for ``words[starts[k]:starts[k + 1]]`` with their weights."""
    shared = classes.sparkSession.sparkContext.broadcast((words, weights, starts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, weights, starts = shared.value
        best: list[list[tuple]] = [[] for _ in starts]
        least = np.ones(len(starts), np.int64)  # scores from which a class can still get in
        order = count()
        at_once = max(1, TABLE // (len(words) + n_words))
        for batch in batches:
            for part in (batch.slice(i, at_once) for i in range(0, batch.num_rows, at_once)):
                row, word, n = _pairs(part.column("bag"))
                m = part.column("m").to_numpy()
                gain = np.zeros((part.num_rows, n_words), np.int64)
                gain[row, word] = 1_000_000_000 * n // (1000 * n + 12 * m[row])
                scores = np.add.reduceat(gain[:, words] * weights, starts, axis=1)
                members = part.column("members")
                for k, item in zip(*(x.tolist() for x in np.nonzero(scores >= least))):
                    ids = members[k].as_py()
                    entry = (int(scores[k, item]), -LAST if ids[0] is None else -ids[0], next(order), ids)
                    if len(best[item]) < most:
                        heapq.heappush(best[item], entry)
                    else:
                        heapq.heappushpop(best[item], entry)
                    if len(best[item]) == most:
                        least[item] = best[item][0][0]
        rows = []
        for item, classes in enumerate(best):
            found = ((-score, LAST if i is None else i, i) for score, _, _, ids in classes for i in ids)
            rows += [(item, i, -score) for score, _, i in islice(sorted(found, key=lambda r: r[:2]), most)]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 3,
                                         names=["item", "doc_id", "score"])

    return classes.mapInArrow(run, "item bigint, doc_id bigint, score bigint")


def _search_block(docs: DataFrame, items: list[tuple], id_field: StructField, doc_id: str, text: str, most: int) -> DataFrame:
    """The ranking for a few items, given as (id, text)."""
    spark = docs.sparkSession
    asked = [(i, Counter(split_words(t))) for i, t in items]
    asked = [(i, words) for i, words in asked if words]
    known = {w: k for k, w in enumerate(sorted({w for _, words in asked for w in words}))}
    schema = StructType([StructField("item", LongType()), StructField("item_id", id_field.dataType)])
    names = spark.createDataFrame([(k, i) for k, (i, _) in enumerate(asked)], schema)
    bags = stored(word_bags(docs, known, doc_id, text), "word-bags")
    size = bags.agg(F.count_if(F.col("n") > 0).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("words")).first()
    if not known or not size.words:
        return names.limit(0).select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"))
    rarity = [math.floor(1000 * math.log((2 * size.docs + 2) / (2 * n + 1))) for n in documents_with(bags, len(known))]
    pairs = [(known[w], rarity[known[w]] * n) for _, words in asked for w, n in words.items()]
    starts = np.cumsum([0, *(len(words) for _, words in asked)])[:-1]
    m = F.expr(f"75 + (25 * n * {size.docs}L) div {size.words}L")
    classes = score_classes(bags.where(F.length("bag") > 0).select("id", m.alias("m"), "bag"), most)
    found = best_matches(classes, *np.array(pairs, np.int64).T, starts, len(known), most)
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last()))
    return (found.withColumn("rank", rank).where(F.col("rank") <= most).join(F.broadcast(names), "item")
            .select("item_id", "rank", "doc_id", "score"))


def search(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
           item_text: str = "text", most: int = 20) -> DataFrame:
    """The ``most`` best documents for each item: item_id, rank (from 1), doc_id, score."""
    items = items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("t")).distinct()
    size = items.agg(F.coalesce(F.sum(F.octet_length("t")), F.lit(0))).first()[0]
    blocks = max(1, -(-size // ITEM_BYTES))
    block = F.pmod(F.xxhash64("item_id", "t"), F.lit(blocks))
    found = [_search_block(docs, [tuple(r) for r in items.where(block == b).collect()], items.schema["item_id"], doc_id, text, most)
             for b in range(blocks)]
    out = found[0]
    for part in found[1:]:
        out = out.union(part)
    return out
