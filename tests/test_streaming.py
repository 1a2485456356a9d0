"""Stream equals batch: several micro-batches, a late status, a re-delivered
status and a restart from the checkpoint."""

import datetime as dt
import glob
import os

from wordtide import schemas
from wordtide.streaming import corpus

EPOCH = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def feed_rows():
    # Made-up statuses over 40 minutes, a few tags, one late and one repeated.
    rows = []
    for i in range(240):
        created = EPOCH + dt.timedelta(seconds=10 * i + (i % 7))
        received = created + dt.timedelta(seconds=2)
        tags = ["#a"] * (1 + i % 2) + ([f"#t{i % 4}"] if i % 3 else []) + (["#late"] if i == 100 else [])
        text = " ".join(tags + [f"@u{i % 5}"] if i % 4 else tags)
        if i == 100:
            received = created + dt.timedelta(minutes=15)
        rows.append((i, created, received, (f"user{i % 9}", i % 9), text, "en"))
    rows.append(rows[50])
    return rows


def write_feed(spark, folder, rows, files=5):
    os.makedirs(folder, exist_ok=True)
    rows = sorted(rows, key=lambda r: (r[2], r[0]))
    size = -(-len(rows) // files)
    for k in range(files):
        chunk = rows[k * size:(k + 1) * size]
        _write_one(spark, spark.createDataFrame(chunk, schemas.STATUSES), folder, k)
    return folder


def _write_one(spark, df, folder, k):
    """Write ``df`` as one Parquet file in ``folder``, modified after file k-1."""
    staging = f"{folder}_staging/{k}"
    df.coalesce(1).write.parquet(staging)
    target = f"{folder}/part-{k:03d}.parquet"
    os.link(glob.glob(f"{staging}/part-*.parquet")[0], target)
    os.utime(target, (1_700_000_000 + k, 1_700_000_000 + k))


def test_model_update_counts_each_line_once(spark, tmp_path):
    folder = tmp_path / "lines"
    folder.mkdir()
    parts = [[(0, "m", "a b\t2000\t3\t1\t1"), (0, "m", "bad")], [(1, "n", "a b\t2001\t4\t1\t1")]]
    for k, part in enumerate(parts):
        _write_one(spark, spark.createDataFrame(part, schemas.NGRAM_LINES), str(folder), k)
    out, ckpt = str(tmp_path / "o"), str(tmp_path / "c")
    corpus.run_model_update(spark, str(folder), out, ckpt, max_files_per_trigger=1, compact_every=1)
    model = corpus.run_model_update(spark, str(folder), out, ckpt, max_files_per_trigger=1,
                                    compact_every=1)
    assert [tuple(r) for r in model.collect()] == [("a", "b", 7)]
    assert os.path.isdir(out + "/base/upto=1")
    first = corpus.model_table(spark, out, upto=0).collect()
    assert [tuple(r) for r in first] == [("a", "b", 3)]
