"""Identify the language of texts, word by word.

The model holds, for each language, how often its known words occur. A word it
does not know is scored by its four-character pieces, or by ever shorter ones
while none of them is known. A text takes the language in which its words are
likeliest.

Rows: a null text and one without letters get ``und`` and score 0. Rows whose
language is null teach nothing.
"""

from __future__ import annotations

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.llm.common import Memo, map_texts

#: Labelled documents of each language that the model learns from, at most (about).
TRAIN_DOCS = 20_000
#: Most words, and most character pieces, that the model holds.
TERMS = 100_000
LONGEST = 4
WORD = regex.compile(r"\p{L}+")


class LanguageModel:
    """Log frequencies of words and character pieces per language."""

    def __init__(self, words: dict[str, dict[str, int]], pieces: dict[str, dict[str, int]], languages: list[str]):
        self.languages = languages
        self.words = self._logs(words)
        by_size: dict[int, dict] = {}
        for piece, counts in pieces.items():
            by_size.setdefault(len(piece), {})[piece] = counts
        self.pieces = {n: self._logs(found) for n, found in by_size.items()}

    def _logs(self, counts: dict[str, dict[str, int]]) -> dict[str, np.ndarray]:
        table = np.array([[c.get(lang, 0) for lang in self.languages] for c in counts.values()], float)
        if not len(table):
            return {}
        table = np.log((table + 0.5) / (table.sum(axis=0) + 0.5 * len(table)))
        return dict(zip(counts, table))

    def word_scores(self, word: str) -> np.ndarray:
        if (known := self.words.get(word)) is not None:
            return known
        padded = f" {word} "
        for n in range(LONGEST, 0, -1):
            table = self.pieces.get(n, {})
            found = [table[p] for i in range(len(padded) - n + 1) if (p := padded[i:i + n]) in table]
            if found:
                return np.mean(found, axis=0)
        return np.zeros(len(self.languages))


def train(docs: DataFrame, lang: str = "lang", text: str = "text", train_docs: int = TRAIN_DOCS,
          terms: int = TERMS) -> LanguageModel:
    """Learn from labelled documents; of a language with more than ``train_docs``,
    from a sample of about so many. At most ``terms`` words and as many pieces are
    kept, those that are most frequent within some language."""
    labelled = docs.select(F.col(lang).alias("lang"), F.lower(text).alias("t")).where("lang is not null and t is not null")
    fractions = {r.lang: min(1.0, train_docs / r["count"]) for r in labelled.groupBy("lang").count().collect()}
    labelled = labelled.sampleBy("lang", fractions, seed=5)
    words = (labelled.select("lang", F.explode(F.split("t", r"[^\p{L}]+")).alias("term")).where("term <> ''")
             .groupBy("lang", "term").agg(F.count("*").alias("n")).persist())
    sizes_by_lang = words.groupBy("lang").agg(F.sum("n").alias("lang_size"))
    padded = F.concat(F.lit(" "), "term", F.lit(" "))
    sizes = F.explode(F.sequence(F.lit(1), F.lit(LONGEST))).alias("size")
    pieces = (words.select("lang", "n", F.split(padded, "").alias("w"), sizes).where(F.size("w") >= F.col("size"))
              .select("lang", "n", F.explode(F.transform(F.sequence(F.lit(1), F.size("w") - F.col("size") + 1),
                                                         lambda i: F.array_join(F.slice("w", i, F.col("size")), ""))).alias("term"))
              .groupBy("lang", "term").agg(F.sum("n").alias("n")))

    def frequent(table: DataFrame) -> dict[str, dict[str, int]]:
        """The most frequent terms with their counts by language. A term counts by
        its share in the language that uses it most, so no language crowds out another."""
        rows = (table.join(F.broadcast(sizes_by_lang), "lang").groupBy("term")
                .agg(F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by_lang"),
                     F.sum("n").alias("total"), F.max(F.col("n") / F.col("lang_size")).alias("share"))
                .where("total > 1").orderBy(F.desc("share"), "term").limit(terms).select("term", "by_lang").collect())
        return {r.term: r.by_lang for r in rows}

    languages = sorted(r.lang for r in words.select("lang").distinct().collect())
    model = LanguageModel(frequent(words), frequent(pieces), languages)
    words.unpersist()
    return model


def detect_language(docs: DataFrame, model: LanguageModel, text: str = "text", keep_text: bool = True) -> DataFrame:
    """All rows and columns with ``lang_pred`` and ``score``, the share of the
    likelihood (per word, geometric mean) that the language takes."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        model = shared.value
        rows: list[np.ndarray] = []
        table = np.zeros((0, len(model.languages)))

        def number(word: str) -> int:
            rows.append(model.word_scores(word))
            return len(rows) - 1

        numbers = Memo(number, limit=10**9)

        def compute(texts: list) -> list[list]:
            nonlocal table
            if len(rows) > 300_000:
                rows.clear()
                numbers.clear()
            found = [[numbers[w] for w in WORD.findall((t or "").lower())] for t in texts]
            table = np.array(rows).reshape(len(rows), len(model.languages))
            langs, scores = [], []
            for words in found:
                if not words or not model.languages:
                    langs.append("und")
                    scores.append(0.0)
                    continue
                mean = table[words].mean(axis=0)
                best = int(mean.argmax())
                langs.append(model.languages[best])
                scores.append(float(1 / np.exp(mean - mean[best]).sum()))
            return [langs, scores]

        return compute

    return map_texts(docs, text, make, {"lang_pred": "string", "score": "double"}, keep_text)
