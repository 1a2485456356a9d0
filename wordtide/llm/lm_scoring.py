"""Score texts by their probability under a subword language model.

The pieces of an existing vocabulary each get a probability, learned from the
training documents. A text can be cut into pieces in many ways, and its
probability is the sum over all of them, found by one pass over its bytes.

No piece of the vocabulary has white space behind another character. So every
way to cut a text also cuts it before each white space that follows a word, and
the text's probability is the product over the units between, which are
remembered from one text to the next.

Rows: a null text is empty. Every text closes with an end mark that counts as a
piece (and as a token of the word baseline).
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.llm.common import RARE, Memo, map_texts, stored
from wordtide.llm.packing import REMEMBERED, Encoder

SPACE = " \t\n\x0b\f\r"
UNIT = re.compile(rb"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")
#: Words whose counts every task holds; the others are looked up by a join.
FREQUENT_WORDS = 200_000
PSEUDO_COUNT = 0.1
TINY = 1e-150
#: Units that a task counts before it passes them on.
HELD_UNITS = 300_000
#: Bytes of text after which it does so in any case.
HELD_BYTES = 64_000_000


def _lowered(text: str | None) -> bytes:
    """UTF-8 with A-Z lower-cased."""
    return (text or "").encode().lower()


def unit_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each unit (a word with the white space before it) occurs."""
    def passed_on(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts, pa.string()), pa.array(counts.values(), pa.int64())], names=["unit", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        held = 0
        for batch in batches:
            for value in batch.column(0).to_pylist():
                lowered = _lowered(value)
                counts.update(UNIT.findall(lowered))
                held += len(lowered)
                if len(counts) > HELD_UNITS or held > HELD_BYTES:
                    yield passed_on(counts)
                    counts.clear()
                    held = 0
        yield passed_on(counts)

    return docs.select(text).mapInArrow(run, "unit string, n bigint").groupBy("unit").agg(F.sum("n").alias("n"))


def piece_scores(units: DataFrame, n_texts: int, ranks: bytes) -> tuple[dict[bytes, float], float]:
    """Probabilities of the vocabulary's pieces and of the end mark. Pieces are
    counted in the vocabulary's own segmentation of each unit, so the result is
    as large as the vocabulary, whatever the corpus."""
    encoder = Encoder(ranks)
    shared = units.sparkSession.sparkContext.broadcast(encoder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, counts = shared.value.known.function, Counter()
        for batch in batches:
            for unit, n in zip(batch.column("unit").to_pylist(), batch.column("n").to_pylist()):
                for piece in memoryview(encode(unit)).cast("I"):
                    counts[piece] += n
        yield pa.RecordBatch.from_arrays([pa.array(counts, pa.int64()), pa.array(counts.values(), pa.int64())], names=["piece", "n"])

    found = units.mapInArrow(run, "piece bigint, n bigint").groupBy("piece").agg(F.sum("n").alias("n")).collect()
    counts = {r.piece: r.n for r in found}
    total = sum(counts.values()) + n_texts + PSEUDO_COUNT * (len(encoder.pieces) + 1)
    chances = {piece: (counts.get(i, 0) + PSEUDO_COUNT) / total for i, piece in enumerate(encoder.pieces)
               if not re.search(rb"[^ \t-\r][ \t-\r]", piece)}
    return chances, (n_texts + PSEUDO_COUNT) / total


class Lattice:
    """All ways to cut a unit into pieces with given probabilities.

    Sent to the tasks by broadcast, so each Python worker remembers the units
    it has scored from one task to the next."""

    def __init__(self, chances: dict[bytes, float]):
        self.chances = chances

    @cached_property
    def pieces(self) -> dict[bytes, float]:
        """The pieces' probabilities; their mere beginnings have 0."""
        return {piece[:n]: 0.0 for piece in self.chances for n in range(1, len(piece))} | self.chances

    @cached_property
    def longest(self) -> int:
        return max(map(len, self.chances))

    @cached_property
    def known(self) -> Memo:
        return Memo(self.score, 1_000_000, REMEMBERED)

    def score(self, unit: bytes) -> float:
        """Log10 of the summed probability of all ways to cut ``unit``. Sums that
        get too small for a float are scaled up, and the scale is kept as a log."""
        get, size, log_scale = self.pieces.get, len(unit), 0.0
        longest = self.longest
        reach = [1.0] + [0.0] * size
        for start in range(size):
            here = reach[start]
            if not here:
                continue
            if here < TINY:
                ahead = slice(start, start + longest)  # nothing is reached beyond
                reach[ahead] = [r / here for r in reach[ahead]]
                log_scale += math.log10(here)
                here = 1.0
            for end in range(start + 1, size + 1):
                chance = get(unit[start:end])
                if chance is None:
                    break
                reach[end] += here * chance
        return math.log10(reach[size]) + log_scale


def score_documents(docs: DataFrame, training: DataFrame, ranks: bytes, text: str = "text",
                    keep_text: bool = True) -> DataFrame:
    """All rows and columns with ``score`` (log10 probability of the lower-cased
    text), ``n_tokens`` (words and the end mark) and a word-frequency baseline:
    ``n_known`` (tokens seen in training), ``base_score`` and ``train_tokens``."""
    units = stored(unit_counts(training, text), "units")
    n_texts = training.count()
    chances, end = piece_scores(units, n_texts, ranks)
    counts = stored(units.select(F.ltrim(F.col("unit"), F.lit(SPACE)).alias("word"), "n").where("word <> ''")
                    .groupBy("word").agg(F.sum("n").alias("count")), "word-counts")
    size = counts.agg(F.count("*").alias("words"), F.coalesce(F.sum("count"), F.lit(0)).alias("tokens")).first()
    tokens, distinct = size.tokens + n_texts, size.words + (n_texts > 0)
    below = tokens + PSEUDO_COUNT * (distinct + 1)
    frequent = counts.orderBy(F.desc("count"), "word").limit(FREQUENT_WORDS).collect()
    logs = {r.word.encode(): math.log10((r["count"] + PSEUDO_COUNT) / below) for r in frequent}
    end_log = math.log10((n_texts + PSEUDO_COUNT) / below)
    shared = docs.sparkSession.sparkContext.broadcast((Lattice(chances), math.log10(end), logs))

    def make():
        cuts, end, logs = shared.value
        known = cuts.known

        def row(value: str | None) -> tuple:
            lowered = _lowered(value)
            score = end + sum(map(known.__getitem__, UNIT.findall(lowered)))
            words = lowered.split()
            found = list(map(logs.get, words))
            rare = Counter([w for w, log in zip(words, found) if log is None])
            base = sum([log for log in found if log is not None])
            return score, len(words) + 1, base, len(words) - rare.total(), [{"word": w, "n": n} for w, n in rare.items()]

        return lambda texts: [list(c) for c in zip(*map(row, texts))] or [[]] * 5

    fields = {"score": "double", "n_tokens": "bigint", "_base": "double", "_known": "bigint", "_rare": RARE}
    scored = stored(map_texts(docs.withColumn("_row", F.monotonically_increasing_id()), text, make, fields, keep_text), "scored")
    rare = (scored.select("_row", F.explode("_rare").alias("r")).select("_row", "r.word", "r.n").join(counts, "word", "left")
            .select("_row", "n", F.coalesce("count", F.lit(0)).alias("count"))
            .groupBy("_row").agg(F.sum(F.col("n") * F.log10((F.col("count") + PSEUDO_COUNT) / below)).alias("_more"),
                                 F.sum(F.when(F.col("count") > 0, F.col("n")).otherwise(0)).alias("_seen")))
    return (scored.join(rare, "_row", "left")
            .withColumns({"n_known": F.col("_known") + F.coalesce("_seen", F.lit(0)) + int(n_texts > 0),
                          "base_score": F.col("_base") + F.coalesce("_more", F.lit(0.0)) + end_log,
                          "train_tokens": F.lit(tokens).cast("long")})
            .drop("_row", "_base", "_known", "_rare", "_more", "_seen"))
