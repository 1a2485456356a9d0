"""Plan shape: work stays in JVM expressions and scans read only what they need."""

import pytest

from wordtide.plans import lines, models, trends, walks

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow",
                "FlatMapGroupsInPandas", "PythonUDF")

JOBS = [trends.explode_hashtags, trends.top_tags, trends.hashtag_trends_backfill, trends.windowed_tag_details_30min,
        trends.join_tag_horizons, models.bigram_counts, models.transition_probabilities,
        models.top_successors, models.letter_group_balance, lines.count_matching_lines,
        walks.sample_next_weighted]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plan(spark, small_dir, job):
    plan = plan_of(job(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_status_scan_reads_only_needed_columns(spark, small_dir):
    """The occurrences that all trend jobs start from, and that rankings store once."""
    plan = plan_of(trends.explode_hashtags(spark, small_dir))
    assert "ReadSchema: struct<status_id:bigint,created_at:timestamp,user:struct<screen_name:string>,text:string>" in \
        trends.explode_hashtags(spark, small_dir)._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "received_at" not in plan and "lang" not in plan


def test_shard_range_filter_reaches_the_scan(spark, small_dir):
    df = models.ingest_shard_range(spark, small_dir)
    formatted = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "PushedFilters" in formatted and "GreaterThanOrEqual(shard,0)" in formatted
