"""Hand-worked corpus lines: parsing, counting, snapshots and routing."""

import pytest
from pyspark.sql import functions as F

from wordtide import schemas
from wordtide.operators import bigrams as bg

# Made-up corpus lines: [shard, line]; the last two are unreadable.
LINES = [
    [0, "the cat\t2000\t3\t2\t1"], [0, "the cat\t2001\t5\t4\t2"], [0, "the dog\t2000\t2\t2\t2"],
    [0, "cat sat\t2000\t4\t3\t1"], [0, "The end\t2000\t1\t1\t1"],
    [1, "the dog\t2002\t2\t1\t1"], [1, "in the\t2000\t7\t5\t3"], [1, "i am\t2000\t6\t6\t6"],
    [1, "sat 42\t2000\t1\t1\t1"], [1, "42 zoo\t2000\t2\t1\t1"], [1, "zoo closed\t2000\t9\t9\t9"],
    [1, "short line"], [1, "the cat\t2003\tx\t1\t1"],
]


@pytest.fixture
def lines(spark):
    return spark.createDataFrame([(s, f"m{s}", l) for s, l in LINES], schemas.NGRAM_LINES)


def test_drop_keeps_good_lines(lines):
    assert bg.parse_ngram_lines(lines).count() == 11
    reasons = sorted(r.reason for r in bg.ngram_line_quarantine(lines).collect())
    assert reasons == ["bad_count", "too_few_fields"]


def test_strict_parse_fails_on_bad_line(lines):
    with pytest.raises(Exception, match="unreadable corpus line"):
        bg.parse_ngram_lines_strict(lines).select("w1").take(1)
    good = lines.where(~F.col("line").isin("short line", "the cat\t2003\tx\t1\t1"))
    assert bg.parse_ngram_lines_strict(good).count() == 11


def test_parse_edge_cases(spark):
    # Made-up odd lines: signs, decimals, three words, extra white space.
    rows = [(0, "m", " a  b\t1999\t+7\t1\t1\r"), (0, "m", "a b\t2000\t3.0\t1\t1"),
            (0, "m", "a b c\t2000\t1\t1"), (0, "m", "a b\t99999999999\t-2\t1\t1"),
            (0, "m", "a b\t2000\t9223372036854775808\t1\t1"), (0, "m", "")]
    p = {r.line: r for r in bg.parse_lines(spark.createDataFrame(rows, schemas.NGRAM_LINES)).collect()}
    assert (p[" a  b\t1999\t+7\t1\t1\r"].match_count, p[" a  b\t1999\t+7\t1\t1\r"].year) == (7, 1999)
    assert not p["a b\t2000\t3.0\t1\t1"].good
    assert p["a b c\t2000\t1\t1"].good and p["a b c\t2000\t1\t1"].match_count == 2000
    assert p["a b\t99999999999\t-2\t1\t1"].year is None and p["a b\t99999999999\t-2\t1\t1"].match_count == -2
    assert not p["a b\t2000\t9223372036854775808\t1\t1"].good
    assert p[""].n_fields == 0 and not p[""].good


def test_counts_and_probabilities(lines):
    model = bg.bigram_counts(bg.parse_ngram_lines(lines))
    m = {(r.w1, r.w2): r.n for r in model.collect()}
    assert len(m) == 9 and sum(m.values()) == 42
    assert m[("the", "cat")] == 8 and m[("the", "dog")] == 4 and m[("The", "end")] == 1
    p = {(r.w1, r.w2): r.p for r in bg.transition_probabilities(model).collect()}
    assert p[("the", "cat")] == pytest.approx(2 / 3) and p[("the", "dog")] == pytest.approx(1 / 3)


def test_counts_do_not_depend_on_partitioning(lines):
    parsed = bg.parse_ngram_lines(lines)
    a = sorted(bg.bigram_counts(parsed).collect())
    b = sorted(bg.bigram_counts(parsed.repartition(7)).collect())
    assert a == b


def test_snapshots(lines):
    per_shard = bg.parse_ngram_lines(lines).groupBy("shard", "w1", "w2").agg(F.sum("match_count").alias("n"))
    snaps = bg.cumulative_snapshots(per_shard).collect()
    s0 = {(r.w1, r.w2): r.n for r in snaps if r.shard == 0}
    s1 = {(r.w1, r.w2): r.n for r in snaps if r.shard == 1}
    assert len(s0) == 4 and s0[("the", "dog")] == 2
    assert s1 == {(r.w1, r.w2): r.n for r in bg.bigram_counts(bg.parse_ngram_lines(lines)).collect()}


def test_snapshots_skip_missing_shard_numbers(spark):
    per_shard = spark.createDataFrame(
        [(2, "a", "b", 1), (5, "a", "b", 2), (5, "c", "d", 3), (9, "x", "y", 4)],
        "shard INT, w1 STRING, w2 STRING, n BIGINT")
    got = sorted((r.shard, r.w1, r.n) for r in bg.cumulative_snapshots(per_shard).collect())
    assert got == [(2, "a", 1), (5, "a", 3), (5, "c", 3), (9, "a", 3), (9, "c", 3), (9, "x", 4)]


def test_routing_modes(lines):
    model = bg.bigram_counts(bg.parse_ngram_lines(lines))
    by_initial = {r.w1 for r in bg.route_by_initial(model).collect()}
    assert "42" not in by_initial and bg.route_by_initial(model).count() == 8
    whole = bg.route_by_whole_word(model).collect()
    assert len(whole) == 6
    assert {r.w1 for r in whole}.isdisjoint({"in", "zoo", "42"})
    assert {r.w1: r.bucket for r in whole}["i"] == 1


def test_flatten_undoes_successor_map(lines):
    model = bg.bigram_counts(bg.parse_ngram_lines(lines))
    maps = bg.successor_map(model).withColumn("archive", F.lit(0))
    flat = bg.flatten_successors(maps).select("w1", "w2", "n")
    assert sorted(flat.collect()) == sorted(model.collect())


def test_dead_ends_and_top_successors(spark):
    model = spark.createDataFrame(
        [("a", "b", 3), ("a", "c", 3), ("a", "d", 1), ("a", "e", 5), ("b", "a", 0), ("c", "a", 2)],
        schemas.BIGRAMS)
    dead = {r.word: r.in_edges for r in bg.model_dead_ends(model).collect()}
    assert dead == {"b": 1, "d": 1, "e": 1}
    top = [(r.rank, r.w2) for r in bg.top_successors(model).where("w1 = 'a'").orderBy("rank").collect()]
    assert top == [(1, "e"), (2, "b"), (3, "c")]
