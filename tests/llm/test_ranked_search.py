"""Rankings against a plain scorer, over whole tables and odd rows."""

import math
import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.llm.brute_force import lower
from wordtide.llm import queries, ranked_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def ranking(docs, items, most=20):
    """{(item, rank, doc_id, score)} for (id, text) pairs."""
    bags = [(i, Counter(WORD.findall(lower(t)))) for i, t in docs]
    sizes = [b.total() for _, b in bags]
    n_docs, n_words = sum(n > 0 for n in sizes), sum(sizes)
    held = Counter(w for _, b in bags for w in b)
    out = set()
    for item, text in items:
        asked = WORD.findall(lower(text))
        scored = []
        for (i, bag), n in zip(bags, sizes):
            score = 0
            for w in asked:
                if bag[w]:
                    m = 75 + 25 * n * n_docs // n_words
                    rarity = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[w] + 1)))
                    score += rarity * (10**9 * bag[w] // (1000 * bag[w] + 12 * m))
            if score:
                scored.append((-score, i is None, i or 0, i))
        out |= {(item, k, i, -s) for k, (s, _, _, i) in enumerate(sorted(scored)[:most], 1)}
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_benchmark_matches(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs, items = (pq.read_table(f"{data_dir}/{t}.parquet", columns=[i, "text"]).to_pylist()
                   for t, i in (("documents", "doc_id"), ("benchmark", "item_id")))
    found = [tuple(r) for r in queries.benchmark_matches(spark, data_dir).collect()]
    assert len(found) == len(set(found))
    assert set(found) == ranking([tuple(d.values()) for d in docs], [tuple(i.values()) for i in items])


@pytest.mark.parametrize("item_bytes", [10**6, 12])
def test_copies_ties_and_odd_rows(spark, monkeypatch, item_bytes):
    monkeypatch.setattr(ranked_search, "ITEM_BYTES", item_bytes)
    docs = [(i, "red fox " + "filler " * (i % 2)) for i in range(60, 0, -1)]  # two classes, each larger than a result
    docs += [(None, "red fox "), (None, None), (7, "red Fox!"), (99, ""), (100, "Füchse 12 FÜCHSE"), (101, "füchse 12")]
    items = [(1, "The red FOX red"), (1, "The red FOX red"), (2, None), (3, "--"), (4, "füchse, 12"), (None, "fox"), (5, "unheard")]
    found = ranked_search.search(spark.createDataFrame(docs, "doc_id BIGINT, text STRING").repartition(5),
                                 spark.createDataFrame(items, "item_id INT, text STRING"))
    assert sorted(map(str, found.collect())) == sorted(
        f"Row(item_id={a}, rank={b}, doc_id={c}, score={d})" for a, b, c, d in ranking(docs, dict.fromkeys(items)))


def test_nothing_to_find(spark):
    docs = spark.createDataFrame([(1, "one")], "doc_id BIGINT, text STRING")
    items = spark.createDataFrame([(1, "one")], "item_id BIGINT, text STRING")
    assert ranked_search.search(docs, items.limit(0)).collect() == ranked_search.search(docs.limit(0), items).collect() == []
