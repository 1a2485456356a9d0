"""Results with very long values can be written without holding many rows."""

import datetime as dt
import random

import pyarrow.parquet as pq

from wordtide.operators import windows as wn


def test_long_windows_are_written_in_small_row_groups(spark, tmp_path):
    names = random.Random(1)  # made-up authors, too random to be compressed away
    start = dt.datetime(2026, 3, 2, 1)
    occ = spark.createDataFrame(
        [(i, 0, start + dt.timedelta(seconds=10 * i), "#a", names.randbytes(1500).hex(), "") for i in range(200)],
        "status_id BIGINT, pos INT, ts TIMESTAMP, tag STRING, author STRING, mentions STRING")
    wn.windowed_details(occ, 1800).coalesce(1).write.parquet(str(tmp_path / "out"))
    files = [pq.read_metadata(f) for f in (tmp_path / "out").glob("*.parquet")]
    sizes = [f.row_group(i).total_byte_size for f in files for i in range(f.num_row_groups)]
    assert sum(f.num_rows for f in files) == 379
    assert max(sizes) < 32 << 20


def test_lists_of_one_group_are_held_at_a_time(spark):
    start = dt.datetime(2026, 3, 2, 1)
    occ = spark.createDataFrame([(i, 0, start + dt.timedelta(seconds=10 * i), "#a", "ann", "@x") for i in range(5)],
                                "status_id BIGINT, pos INT, ts TIMESTAMP, tag STRING, author STRING, mentions STRING")
    details = wn.windowed_details(occ, 1800)
    assert len(details.collect()) == 184
    plan = details._jdf.queryExecution().executedPlan().toString()
    # a star marks compiled steps, which hold all rows made of a group
    assert "Generate inline" in plan and ") Generate inline" not in plan
    assert "SortAggregate" in plan and "ObjectHashAggregate" not in plan
