"""Reject low-quality documents with a short-circuit cascade of rules.

Each rule is a cheap test of one text. On a sample, the cascade measures what
each rule costs and how many documents it rejects, and then runs the rules by
rejections per second, so most bad documents cost one or two tests. The order
changes the time taken, never the verdict: a document is kept when no rule
rejects it.

Rows: a null text has no words and is judged as an empty one.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.llm.common import map_texts

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\f\r"
#: Documents on which rules are timed.
SAMPLE_DOCS = 2_000


class Measures:
    """Properties of one text, each computed when a rule first asks for it."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.encode().split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, SPACES))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def lines(self) -> list[str]:
        return [line for line in self.text.split("\n") if line.strip(SPACES)]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside any run of three words that occurs twice or more."""
        w = self.words
        runs = list(zip(w, w[1:], w[2:]))
        counts = Counter(runs)
        if len(counts) == len(runs):
            return 0
        covered, upto = 0, 0
        for i, run in enumerate(runs):
            if counts[run] > 1:
                covered += i + 3 - max(i, upto)
                upto = i + 3
        return covered


def too_short(m: Measures) -> bool:
    return m.n_words < 50


def repeats_itself(m: Measures) -> bool:
    return 100 * m.n_repeat_words > 50 * m.n_words


def symbol_heavy(m: Measures) -> bool:
    return 10 * m.n_symbols > m.n_words


def repeats_lines(m: Measures) -> bool:
    return 2 * m.n_dup_lines > len(m.lines)


def shouts(m: Measures) -> bool:
    """An exclamation mark for every fifth word."""
    return 5 * m.text.count("!") > m.n_words


def odd_word_length(m: Measures) -> bool:
    """Words of under 2 or over 15 characters on average."""
    return not 2 * m.n_words <= m.word_chars <= 15 * m.n_words


Rule = Callable[[Measures], bool]
RULES: list[Rule] = [too_short, repeats_itself, symbol_heavy, repeats_lines, shouts, odd_word_length]


def cascade_order(docs: DataFrame, text: str = "text", rules: list[Rule] = RULES,
                  sample_docs: int = SAMPLE_DOCS) -> list[Rule]:
    """``rules`` by rejections per second of work, measured on a sample."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seconds, rejected = [0.0] * len(rules), [0] * len(rules)
        for batch in batches:
            for value in batch.column(0).to_pylist():
                for i, rule in enumerate(rules):
                    m = Measures(value)
                    began = time.perf_counter()
                    rejected[i] += rule(m)
                    seconds[i] += time.perf_counter() - began
        yield pa.RecordBatch.from_pydict({"rule": list(range(len(rules))), "s": seconds, "n": rejected})

    fraction = min(1.0, sample_docs / max(1, docs.count()))
    found = (docs.select(text).sample(fraction, seed=7).mapInArrow(measure, "rule bigint, s double, n bigint")
             .groupBy("rule").agg(F.sum("s").alias("s"), F.sum("n").alias("n")).collect())
    gain = {r.rule: r.n / (r.s + 1e-9) for r in found}
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: (-gain.get(i, 0.0), i))]


def drop_low_quality(docs: DataFrame, text: str = "text", rules: list[Rule] = RULES) -> DataFrame:
    """The documents that no rule rejects, with all their columns."""
    ordered = cascade_order(docs, text, rules)

    def make():
        return lambda texts: [[not any(rule(m) for rule in ordered) for m in map(Measures, texts)]]

    return map_texts(docs, text, make, {"_kept": "boolean"}).where("_kept").select(docs.columns)


def quality_report(docs: DataFrame, text: str = "text", rules: list[Rule] = RULES) -> DataFrame:
    """All rows, their text replaced by its measures and ``kept``, the verdict."""
    ordered = cascade_order(docs, text, rules)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def make():
        def compute(texts: list) -> list[list]:
            rows = [[*(getattr(m, name) for name in names), not any(rule(m) for rule in ordered)] for m in map(Measures, texts)]
            return [list(c) for c in zip(*rows)] or [[]] * (len(names) + 1)
        return compute

    return map_texts(docs, text, make, {**dict.fromkeys(names, "bigint"), "kept": "boolean"}, keep_text=False)
