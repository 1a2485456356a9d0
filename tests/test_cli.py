"""The command line lists every batch job and runs one into Parquet."""

import os

from wordtide.__main__ import jobs, main


def test_lists_batch_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert {"top_tags", "ngram_model_build", "mumble_walks_weighted", "count_matching_lines"} <= set(listed)
    assert "export_letter_files" not in jobs()


def test_runs_a_job(spark, small_dir, tmp_path):
    out = str(tmp_path / "out")
    assert main(["word_totals", small_dir, out]) == 0
    assert os.path.exists(os.path.join(out, "_SUCCESS"))
    assert spark.read.parquet(out).columns == ["w1", "total", "n_successors"]
