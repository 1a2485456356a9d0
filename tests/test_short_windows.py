"""Details of short windows against a plain computation, and their cost in shuffles."""

import datetime as dt

from wordtide.operators import windows as wn

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
# status_id, seconds after START, tag, author, mentions; some lie on either side of ten full minutes
ROWS = [(1, 0, "#a", "ann", "@x"), (2, 595, "#a", None, ""), (3, 599, "#b", "bob", "@y @z"), (4, 600, "#a", "cy", "@x"),
        (5, 601, "#a", "ann", ""), (6, 715, "#a", "dee", "@q"), (7, 1199, "#b", "eve", ""), (8, 595, "#a", "fay", "@f")]


def occurrences(spark):
    return spark.createDataFrame([(i, 0, START + dt.timedelta(seconds=s), tag, author, m) for i, s, tag, author, m in ROWS],
                                 "status_id BIGINT, pos INT, ts TIMESTAMP, tag STRING, author STRING, mentions STRING")


def test_windows_across_blocks(spark):
    t0, want = int(START.timestamp()), set()
    for end in range(10, 1400, 10):
        for tag in ("#a", "#b"):
            held = sorted((s, i, author or "", m) for i, s, t, author, m in ROWS if t == tag and end - 120 <= s < end)
            if held:
                want.add((t0 + end, tag, len(held), ",".join(h[2] for h in held), " ".join(h[3] for h in held if h[3])))
    got = [tuple(r) for r in wn.windowed_details(occurrences(spark), 120).collect()]
    assert len(got) == len(want) and set(got) == want


def test_occurrences_are_shuffled_once(spark):
    plan = wn.windowed_details(occurrences(spark), 120)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
