"""Find passages that repeat themselves at a steady distance, word by word.

A run is a stretch of words in which each equals the one a period before it, at
least three periods and 24 words long, and which can't be extended. Loops of
this kind come from broken exports and from text that a model generated.

How runs are found: at every period p, a run of that period shows at some point
of a grid whose step grows with p, as a pair of equal words p apart. All grids
together have about n log n points for n words. From each pair, the run's ends
are where the two places stop to agree, ahead and behind. These lengths come
from a table over the text's suffixes: only those that start in a difference
cover are sorted, any two places reach it together after a few words, and the
least common prefix between two places of the sorted list gives the rest.

Rows: a null or empty text has no words and no runs. All rows are looked at by
themselves, so repeated ids don't matter.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame

from wordtide.llm.common import RUNS, map_texts

LEAST_WORDS = 24
LEAST_PERIODS = 3
#: Every distance modulo 13 lies between two members of the cover.
CYCLE, COVER = 13, (0, 1, 3, 9)
#: Words of texts that are looked at together; longer texts are by themselves.
TOGETHER = 1_000_000
#: Every run has two stretches of so many words, a period apart, on one side of a grid point.
AGREE = 8


def _dense(keys: np.ndarray) -> np.ndarray:
    """Numbers from 0 in the keys' order, equal for equal keys."""
    return np.unique(keys, return_inverse=True)[1]


class CommonPrefixes:
    """How many words two places of a text have in common from there on.

    The words are numbers from 0; the last ones must occur nowhere else."""

    def __init__(self, words: np.ndarray):
        self.words = np.concatenate([words, words.max(initial=0) + 1 + np.arange(CYCLE)])
        self.size = len(self.words)
        steps = np.arange(CYCLE)
        member = np.isin(steps, COVER)
        both = member[(steps[:, None, None] + steps) % CYCLE] & member[(steps[None, :, None] + steps) % CYCLE]
        self.ahead = both.argmax(axis=2)  # words until two places reach the cover together

    @cached_property
    def sampled(self) -> np.ndarray:
        """Places in the cover, cycle by cycle for each member."""
        return np.concatenate([np.arange(c, self.size, CYCLE) for c in COVER])

    @cached_property
    def number(self) -> np.ndarray:
        """For each place in the cover, its index in ``sampled``."""
        number = np.full(self.size, -1)
        number[self.sampled] = np.arange(len(self.sampled))
        return number

    def _followed(self, ranks: np.ndarray, by: int) -> np.ndarray:
        """Ranks of stretches made longer by the stretch ``by`` places on."""
        behind = np.zeros(len(ranks), np.int64)
        behind[:len(ranks) - by] = ranks[by:] + 1
        return _dense(ranks * (len(ranks) + 1) + behind)

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Ranks of the sampled places by their next 13, 26, 52 ... words, until
        all differ."""
        ranks = _dense(self.words)
        for by in (1, 2, 4, CYCLE - 8):
            ranks = self._followed(ranks, by)
        levels, n = [_dense(ranks[self.sampled])], len(self.sampled)
        last = np.concatenate([np.full(len(range(c, self.size, CYCLE)), c) for c in COVER])
        while levels[-1].max() < n - 1:
            by, ranks = 1 << len(levels) - 1, levels[-1]
            behind = np.zeros(n, np.int64)
            behind[:-by] = np.where(last[by:] == last[:-by], ranks[by:] + 1, 0)
            levels.append(_dense(ranks * (n + 1) + behind))
        return levels

    @cached_property
    def least(self) -> np.ndarray:
        """Row k: the least common prefix within 2^k neighbours of the sorted places."""
        order = np.argsort(self.levels[-1])
        a, b = order[:-1].copy(), order[1:].copy()
        common = np.zeros(len(a), np.int64)
        for k in range(len(self.levels) - 2, -1, -1):
            ranks = self.levels[k]
            same = ranks[a] == ranks[b]
            common += same * (CYCLE << k)
            a += same << k
            b += same << k
        common += self._compared(self.sampled[a], self.sampled[b], np.full(len(a), CYCLE))
        rows = [common.astype(np.int32)]
        while 2 << len(rows) - 1 <= len(common):
            half, row = 1 << len(rows) - 1, rows[-1].copy()
            row[:-half] = np.minimum(row[:-half], rows[-1][half:])
            rows.append(row)
        return np.array(rows)

    def _compared(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Common words from places i and j on, up to ``most``, one by one."""
        common = np.zeros(len(i), np.int64)
        left = np.flatnonzero(most > 0)
        while len(left):
            at = common[left]
            left = left[self.words[i[left] + at] == self.words[j[left] + at]]
            common[left] += 1
            left = left[common[left] < most[left]]
        return common

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        ahead = self.ahead[i % CYCLE, j % CYCLE]
        common = self._compared(i, j, ahead)
        far = np.flatnonzero(common == ahead)
        if len(far):
            ranks = self.levels[-1]
            a, b = (ranks[self.number[x[far] + ahead[far]]] for x in (i, j))
            low, high = np.minimum(a, b), np.maximum(a, b)
            k = np.frexp(high - low)[1] - 1
            common[far] += np.minimum(self.least[k, low], self.least[k, high - (1 << k)])
        return common


def _joined(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in a row, each closed by a number of its own, and their starts."""
    starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    words = np.zeros(starts[-1], np.int64)
    for t, start in zip(texts, starts):
        words[start:start + len(t)] = t + len(texts)
    words[starts[1:] - 1] = np.arange(len(texts))
    return words, starts


def _equal_pairs(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Grid points i with their period p where words i and i + p are equal. Texts
    must be sorted by length, longest first."""
    lengths = np.diff(starts) - 1
    points, periods, fits = [], [], len(lengths)
    for p in range(1, int(lengths[0]) // LEAST_PERIODS + 1):
        while fits and lengths[fits - 1] < max(LEAST_WORDS, LEAST_PERIODS * p):
            fits -= 1
        if not fits:
            break
        # so many words in a row of each run equal those a period on
        step, end = max((LEAST_PERIODS - 1) * p, LEAST_WORDS - p), starts[fits]
        found = np.flatnonzero(words[:end - p:step] == words[p:end:step]) * step
        points.append(found)
        periods.append(np.full(len(found), p))
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *points]), np.concatenate([none, *periods])


def _suspects(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The texts in which AGREE words on either side of some grid point equal
    those a period on. All others have no run."""
    i, p = _equal_pairs(words, starts)
    found = []
    for way in (1, -1):
        here, period = i, p
        for n in range(1, AGREE):
            at = here + way * n
            inside = (at >= 0) & (at + period < len(words))
            here, period, at = here[inside], period[inside], at[inside]
            same = words[at] == words[at + period]
            here, period = here[same], period[same]
        found.append(here)
    return np.unique(np.searchsorted(starts, np.concatenate(found), side="right") - 1)


def runs_of(texts: list[np.ndarray]) -> list[list[tuple[int, int, int]]]:
    """For each text, given as numbers for its words, its runs as (start, length,
    period), sorted by start and then period."""
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    order = sorted((i for i, t in enumerate(texts) if len(t) >= LEAST_WORDS), key=lambda i: -len(texts[i]))
    if order:
        order = [order[k] for k in _suspects(*_joined([texts[i] for i in order]))]
    if not order:
        return out
    words, starts = _joined([texts[i] for i in order])
    i, p = _equal_pairs(words, starts)
    ahead = CommonPrefixes(words)(i, i + p)
    behind = CommonPrefixes(words[::-1])(len(words) - i, len(words) - i - p)
    start, length = i - behind, behind + ahead + p
    long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * p)
    start, length, p = start[long], length[long], p[long]
    # a run shows again at multiples of its period
    by_place = np.lexsort((p, length, start))
    start, length, p = start[by_place], length[by_place], p[by_place]
    first = np.ones(len(start), bool)
    first[1:] = (np.diff(start) != 0) | (np.diff(length) != 0)
    start, length, p = start[first], length[first], p[first]
    text = np.searchsorted(starts, start, side="right") - 1
    for k, s, n, q in zip(text.tolist(), (start - starts[text]).tolist(), length.tolist(), p.tolist()):
        out[order[k]].append((s, n, q))
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in out]


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words joined by single spaces, with only the first period of each run."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return b" ".join([words[i] for i in np.flatnonzero(kept)] if runs else words).decode()


def find_runs(docs: DataFrame, text: str = "text", keep_text: bool = True) -> DataFrame:
    """All rows and columns with ``runs``, an array of (start, length, period) in
    words, and ``collapsed``, the text's words without the repeats."""
    def looked_at(split: list[list[bytes]]) -> list[tuple]:
        numbers: dict[bytes, int] = {}
        found = runs_of([np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64) for words in split])
        return [([{"start": s, "length": n, "period": p} for s, n, p in runs], collapsed(words, runs))
                for words, runs in zip(split, found)]

    def compute(texts: list) -> list[list]:
        rows: list[tuple] = []
        held, size = [], 0
        for value in texts:
            words = (value or "").encode().split()  # bytes split at ASCII white space only
            if held and size + len(words) > TOGETHER:
                rows += looked_at(held)
                held, size = [], 0
            held.append(words)
            size += len(words)
        rows += looked_at(held)
        return [list(c) for c in zip(*rows)] or [[], []]

    return map_texts(docs, text, lambda: compute, {"runs": RUNS, "collapsed": "string"}, keep_text)
