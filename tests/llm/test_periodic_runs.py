"""Runs of repeated words against a plain search through all periods."""

import random

import numpy as np

from wordtide.llm import periodic_runs


def plain_runs(w):
    found = {}
    for p in range(1, len(w) // 3 + 1):
        i = 0
        while i < len(w) - p:
            j = i
            while j < len(w) - p and w[j] == w[j + p]:
                j += 1
            if j > i and j - i + p >= max(24, 3 * p):
                found.setdefault((i, j - i + p), p)
            i = j + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_of_random_and_looping_words():
    draw = random.Random(3)
    for _ in range(150):
        texts = []
        for _ in range(draw.randint(1, 6)):
            n, kinds = draw.choice([0, 3, 24, 30, 80, 200]), draw.choice([1, 2, 3, 20])
            w = [draw.randrange(kinds) for _ in range(n)]
            if n and draw.random() < 0.7:
                a = draw.randrange(n)
                p = draw.randint(1, max(1, (n - a) // 3))
                w = [w[a + (i - a) % p] if i >= a else w[i] for i in range(n)]
            texts.append(w)
        assert periodic_runs.runs_of([np.array(w, np.int64) for w in texts]) == [plain_runs(w) for w in texts]


def test_odd_rows_and_clashing_columns(spark):
    loop = "so it goes " * 20  # a no-break space, as in the last row, doesn't end a word
    rows = [(1, None), (1, ""), (None, " \t\n"), (2, "once upon a time " + loop + "\nthe end"), (2, "x " * 5000), (3, "word\u00a0word " * 30)]
    docs = spark.createDataFrame([(i, t, "mine") for i, t in rows], "doc_id BIGINT, text STRING, runs STRING")
    found = {(r.doc_id, r.text): ([tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs.find_runs(docs).collect()}
    assert found == {(1, None): ([], ""), (1, ""): ([], ""), (None, " \t\n"): ([], ""),
                     rows[3]: ([(4, 60, 3)], "once upon a time so it goes the end"),
                     rows[4]: ([(0, 5000, 1)], "x"), rows[5]: ([(0, 30, 1)], "word\u00a0word")}
    again = periodic_runs.find_runs(periodic_runs.find_runs(docs), text="collapsed")
    assert again.columns == ["doc_id", "text", "runs", "collapsed"] and periodic_runs.find_runs(docs.limit(0)).count() == 0
