"""Jobs with iterations or several plans, against plain Python on odd rows."""

import math
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from wordtide import schemas
from wordtide.operators import bigrams as bg
from wordtide.operators import graphs, texts
from wordtide.operators import posts as po
from wordtide.plans import trends, walks
from wordtide.sources import objects


def rows_of(folder, table):
    return pq.read_table(os.path.join(data_root(), folder, f"{table}.parquet")).to_pylist()


def exact_scores(mentions, accounts, damping=0.85):
    """Scores after so many rounds that doubles hold no more change."""
    total = defaultdict(int)
    for (a, _), n in mentions.items():
        total[a] += n
    score = dict.fromkeys(accounts, 1 / len(accounts))
    for _ in range(260):
        lost = sum(s for a, s in score.items() if not total[a])
        new = dict.fromkeys(accounts, (1 - damping + damping * lost) / len(accounts))
        for (a, b), n in mentions.items():
            new[b] += damping * score[a] * n / total[a]
        score = new
    return score


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_mention_influence(spark, folder):
    mentions, accounts = Counter(), set()
    for status in {r["status_id"]: r for r in rows_of(folder, "statuses")}.values():
        author = (status["user"] or {}).get("screen_name")
        names = {re.sub(r"[.,:;!?]+\Z", "", t[1:]) for t in (status["text"] or "").split(" ") if t.startswith("@")} - {""}
        accounts |= names | ({author} if author else set())
        mentions.update((author, b) for b in names if author and b != author)
    exact = exact_scores(mentions, accounts)
    found = {r.account: r for r in trends.mention_influence(spark, os.path.join(data_root(), folder)).collect()}
    received = Counter()
    for (_, b), n in mentions.items():
        received[b] += n
    assert found.keys() == accounts and sum(r.score for r in found.values()) == pytest.approx(1)
    assert all(r.n_mentions == received[a] and math.isclose(r.score, exact[a], rel_tol=1e-4) for a, r in found.items())


def test_influence_in_closed_circles(spark):
    # two accounts that mention only each other converge slowest
    mentions = {("a", "b"): 3, ("b", "a"): 1, ("c", "a"): 1, ("c", "d"): 2, ("d", "e"): 1}
    links = graphs.outgoing_shares(spark.createDataFrame([(*k, n) for k, n in mentions.items()], "a STRING, b STRING, n BIGINT"), "a", "b", "n")
    found = dict(graphs.influence(spark.createDataFrame([(x,) for x in "abcdef"], "account STRING"), links).collect())
    assert found == pytest.approx(exact_scores(mentions, "abcdef"), rel=1e-4)
    alone = graphs.influence(spark.createDataFrame([("x",), ("y",)], "account STRING"), links.where("false"))
    assert dict(alone.collect()) == {"x": 0.5, "y": 0.5}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_expected_walk_words(spark, folder):
    model = defaultdict(Counter)
    for r in rows_of(folder, "successor_maps"):
        for w2, n in r["successors"] or []:
            model[r["w1"]][w2] += n
    starts = defaultdict(Counter)
    for r in rows_of(folder, "walk_seeds"):
        if word := (r["word"] or "").rstrip("\n"):
            starts[r["max_words"]][word] += 1
    expected = Counter()
    for limit, at in starts.items():
        for _ in range(limit):
            expected.update(at)
            after = Counter()
            for word, mass in at.items():
                usable = {w2: n for w2, n in model[word].items() if n > 0} if word in model else {}
                for w2, n in usable.items():
                    after[w2] += mass * n / sum(usable.values())
            at = after
    found = dict(walks.expected_walk_words(spark, os.path.join(data_root(), folder)).collect())
    assert found == pytest.approx(dict(expected), rel=1e-9)


def test_expected_visits_of_the_smallest_model(spark):
    edges = spark.createDataFrame([("a", "b", 3), ("a", "c", 1), ("b", "a", 0)], schemas.BIGRAMS)
    links = graphs.outgoing_shares(edges, "w1", "w2", "n")
    visits = graphs.expected_visits(spark.createDataFrame([("a", 2, 1), ("z", 5, 2), ("a", 0, 9)], "word STRING, limit INT, n BIGINT"), links)
    assert dict(visits.collect()) == {"a": 1, "b": 0.75, "c": 0.25, "z": 2}


def test_statuses_with_very_many_tags(spark, monkeypatch):
    monkeypatch.setattr(po, "PAIRED_TAGS", 5)
    texts_ = [" ".join(f"#t{i:02d}" for i in range(n)) for n in (1, 2, 5, 6, 7, 23)] + ["#b #a #b", None, "none"]
    rows = [(i, None, None, None, t, None) for i, t in enumerate(texts_)] * 2
    held = [sorted({t for t in (x or "").split(" ") if t.startswith("#")}) for x in texts_]
    both = Counter((a, b) for tags in held for a in tags for b in tags if a < b)
    found = po.related_tags(spark.createDataFrame(rows, schemas.STATUSES)).collect()
    assert {(r.tag_a, r.tag_b): r.n_both for r in found} == both and len(found) == len(both)


def test_text_pairs_do_not_depend_on_line_breaks_or_partitions(spark):
    words = [f"w{i * i % 17}" for i in range(400)]
    broken = [("/a", 10 * i, w if i % 7 else f"  {w}\r") for i, w in enumerate(words)] + [("/a", 10 * i + 5, " \t") for i in range(0, 400, 3)]
    rows = broken + [("/b", 1, " ".join(words[:3])), ("/c", 1, ""), ("/d", 1, "alone")]
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that one file spans partitions
    try:
        found = {(r.w1, r.w2): r.n for r in texts.text_bigrams(spark.createDataFrame(rows, schemas.TEXT_LINES)).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert found == Counter(zip(words, words[1:])) + Counter(zip(words[:3], words[1:3]))


def test_peak_years_are_compared_exactly(spark):
    big = 3 * 10**17
    dated = spark.createDataFrame([("a", "b", 1900, big), ("x", "y", 1900, 2 * big), ("a", "b", 1901, big + 1), ("x", "y", 1901, 2 * big + 2),
                                   ("a", "b", 1902, big + 1), ("x", "y", 1902, 2 * big + 1)], "w1 STRING, w2 STRING, year INT, n BIGINT")
    found = {r.w1: (r.first_year, r.last_year, r.peak_year) for r in bg.phrase_history(dated).collect()}
    assert found == {"a": (1900, 1902, 1902), "x": (1900, 1902, 1900)}


def test_only_totals_are_shuffled_by_year(spark):
    # the first line comes twice, and two lines have no usable year or count
    lines = spark.createDataFrame([(0, 0, x) for x in (
        "a b\t1900\t2", "a b\t1900\t2", "a b\t1901\t4", "c d\t1900\t4", "c d\tx\t9", "c d\t1901\t0")],
        "shard INT, member INT, line STRING")
    dated = bg.dated_counts(bg.parse_ngram_lines(lines))
    found = bg.phrase_history(dated)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(year") == 1
    assert sorted(map(tuple, found.collect())) == [("a", "b", 1900, 1901, 1901, 1.0), ("c", "d", 1900, 1900, 1900, 0.5)]
    assert bg.phrase_history(dated.limit(0)).count() == 0


def test_quoted_objects(spark, tmp_path):
    # made-up records with all that quoting protects
    text = 'id,"a,b","say ""hi""\r\nand\n\tgo "\n7,,""\n8,plain, kept \n9\n"10","\\","x\ry",more\n'
    (tmp_path / "part.csv").write_bytes(text.encode())
    schema = "n INT, a STRING, b STRING"
    found = objects.scan_objects(spark, str(tmp_path), spark.createDataFrame([], schema).schema)
    assert sorted(map(tuple, found.collect()), key=lambda r: r[0] or 0) == [
        (None, "a,b", 'say "hi"\r\nand\n\tgo '), (7, None, ""), (8, "plain", " kept "), (9, None, None), (10, "\\", "x\ry")]
    plain = objects.scan_objects(spark, str(tmp_path), spark.createDataFrame([], schema).schema, quote=None)
    assert plain.where(F.col("a") == '"a').count() == 1
