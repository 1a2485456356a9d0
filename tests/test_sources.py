"""Readers and writers: exact round trips through files the tests write."""

import os
import zipfile

from pyspark.sql import functions as F

from wordtide import schemas
from wordtide.operators import bigrams as bg
from wordtide.sources import archives, models, objects, text


def test_text_scan_round_trip(spark, tmp_path):
    # Made-up files with odd lines: empty, blank, CR before newline, inner CR.
    files = {"/a/one.txt": ["x", "", "  y\t", "z\r", "p\rq"], "/b/two.log": ["The", "ɑ"],
             "/c d/a b+c%.txt": ["odd name"]}
    for path, lines in files.items():
        target = str(tmp_path) + path
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as fh:
            fh.write(b"".join(l.encode() + b"\n" for l in lines))
    got = sorted((r.path, r.line) for r in text.scan_text_lines(spark, str(tmp_path)).collect())
    want = sorted((p, l[:-1] if l.endswith("\r") else l) for p, ls in files.items() for l in ls)
    assert got == want


def test_zip_scan_round_trip(spark, tmp_path):
    # Made-up archive members, including invalid UTF-8 and a kept CR.
    members = {3: {"2gram-03-0.tsv": [b"a b\t2000\t1\t1\t1", b"caf\xc3\xa9 x\r", b"bad \xff byte"],
                   "2gram-03-1.tsv": [b"", b"q r"]},
               12: {"2gram-12-0.tsv": [b"z z\t1\t2\t3\t4"]}}
    for shard, ms in members.items():
        with zipfile.ZipFile(tmp_path / f"corpus-{shard}.zip", "w") as zf:
            for name, lines in ms.items():
                zf.writestr(name, b"".join(l + b"\n" for l in lines))
    got = sorted(tuple(r) for r in archives.scan_zip_lines(spark, str(tmp_path), parallelism=3).collect())
    want = sorted((s, m, l.decode("utf-8", errors="replace"))
                  for s, ms in members.items() for m, ls in ms.items() for l in ls)
    assert got == want
    ranged = archives.scan_zip_lines(spark, str(tmp_path), first=0, last=5).collect()
    assert {r.shard for r in ranged} == {3}


def test_tab_objects_keep_quotes_and_empty_lines(spark, tmp_path):
    folder = tmp_path / "shard=4" / "member=x.tsv"
    folder.mkdir(parents=True)
    # Made-up records: quotes, an empty line, a CR line end, extra and missing fields.
    (folder / "part.txt").write_bytes(
        b'"the cat\t2000\t3\t2\t1\n\n"a\t3.0\t-1\t\t5\r\nw1 w2\t1\t2\t3\t4\t5\n')
    rows = objects.scan_tab_objects(spark, str(tmp_path)).collect()
    got = [(r.ngram, r.year, r.match_count, r.page_count, r.volume_count) for r in rows]
    assert sorted(got, key=str) == sorted([('"the cat', 2000, 3, 2, 1), ("", None, None, None, None),
                                           ('"a', None, -1, None, 5), ("w1 w2", 1, 2, 3, 4)], key=str)


def test_model_write_overwrites(spark, tmp_path):
    model = spark.createDataFrame([("a", "b", 1), ("a", "c", 2)], schemas.BIGRAMS)
    path = str(tmp_path / "model")
    models.write_model(model, path)
    models.write_model(model, path)
    assert sorted(models.read_model(spark, path).collect()) == sorted(model.collect())


def test_archive_upsert_replaces_whole_archives(spark, tmp_path):
    path = str(tmp_path / "archives")
    existing = spark.createDataFrame([(1, "a", "b", 5), (1, "a", "c", 1), (2, "x", "y", 3)],
                                     "archive INT, w1 STRING, w2 STRING, n BIGINT")
    models.write_models_per_archive(existing, path)
    incoming = spark.createDataFrame([(1, "a", "b", 7)], "archive INT, w1 STRING, w2 STRING, n BIGINT")
    models.write_models_per_archive(incoming, path)
    models.write_models_per_archive(incoming, path)
    got = sorted(tuple(r) for r in models.read_models_per_archive(spark, path).collect())
    assert got == [(1, "a", "b", 7), (2, "x", "y", 3)]


def test_delivered_archive_without_rows_is_emptied(spark, tmp_path):
    path, kind = str(tmp_path / "store"), "archive INT, w1 STRING, w2 STRING, n BIGINT"
    models.write_models_per_archive(spark.createDataFrame([(1, "a", "b", 5), (2, "x", "y", 3), (3, "p", "q", 1)], kind),
                                    f"{path}/version=0", keep_others=False)
    delivered = spark.createDataFrame([(1,), (2,)], "archive INT")
    incoming = spark.createDataFrame([(1, "a", "c", 7)], kind)
    for _ in range(2):
        models.replace_archives(spark, path, delivered, incoming)
        now = models.read_models_per_archive(spark, models.current_version(spark, path))
        assert sorted(map(tuple, now.collect())) == [(1, "a", "c", 7), (3, "p", "q", 1)]


def test_lookup_reads_one_partition(spark, tmp_path):
    model = spark.createDataFrame([("the", "cat", 2), ("the", "dog", 1), ("The", "end", 1),
                                   ("to", "be", 4), ("a", "b", 1), ("9", "x", 1)], schemas.BIGRAMS)
    path = str(tmp_path / "store")
    models.write_by_initial(bg.route_by_initial(model), path)
    found = models.lookup_successors(spark, path, "the")
    assert sorted(tuple(r) for r in found.collect()) == [("cat", 2), ("dog", 1)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "initial" in plan
    assert models.lookup_successors(spark, path, "nothing").count() == 0
    routed = bg.route_by_initial(model).withColumn("line", F.concat_ws("", F.col("w1"), F.lit(" "),
                                                                       F.col("w2"), F.lit("\t"), F.col("n")))
    text_path = str(tmp_path / "letters")
    models.write_by_initial(routed, text_path, fmt="text")
    assert sorted(tuple(r) for r in models.read_letter_files(spark, text_path, "the").collect()) == \
        [("cat", 2), ("dog", 1)]
    assert sorted(os.listdir(text_path + "/bucket=3")) == ["initial=t"]


def test_zip_line_split_across_chunk_boundaries():
    import io
    # Made-up bytes: CRs, an empty line, multi-byte characters and no final newline.
    data = "ab\r\n\ncafé ß\nlast".encode()
    for chunk in (1, 2, 3, 5, 64):
        got = list(archives._split_lines(io.BytesIO(data), chunk_bytes=chunk))
        assert got == data.split(b"\n")
