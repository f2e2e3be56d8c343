"""Physical plans: pruned scans, no Python in the hot path, bounded broadcasts."""

from __future__ import annotations

from postpulse.plans import hashtags, ingest, trends


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ingest_is_narrow_and_cleans_once(spark, sf001):
    df = ingest.valid_posts(spark, sf001)
    df.collect()  # the adaptive plan shows its code-generated stages once it has run
    plan = _plan(df).split("== Initial Plan ==")[0]
    # At most the round-robin spread of a single-split input; no keyed shuffle.
    assert "hashpartitioning" not in plan and "rangepartitioning" not in plan
    assert plan.count("http[^") == 1
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_reports_read_only_needed_columns(spark, sf001):
    plan = _plan(trends.daily_engagement(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "raw_posts" in line][0]
    for unused in ("acctdesc", "username", "usercreatedts", "coordinates", "hashtags"):
        assert unused not in scan.split("ReadSchema")[1]


def test_language_filter_reaches_the_scan(spark, sf001):
    plan = _plan(ingest.filter_languages(spark, sf001))
    assert "PushedFilters" in plan and "language" in plan.split("PushedFilters")[1]


def test_top_tags_use_bounded_sort_and_broadcast(spark, sf001):
    plan = _plan(hashtags.restrict_to_top_hashtags(spark, sf001))
    assert "TakeOrderedAndProject" in plan or "Limit" in plan
    assert "Broadcast" in plan


def _final_plan(df) -> str:
    df.collect()
    return _plan(df).split("== Initial Plan ==")[0]


def test_thresholds_are_scalar_subqueries(spark, sf001):
    for job in (trends.detect_spikes, trends.daily_like_spikes, trends.author_activity):
        plan = _final_plan(job(spark, sf001))
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_shared_branches_scan_raw_posts_once(spark, sf001):
    # records that are dealt out after reading are also read and cleaned once for all branches
    spark.conf.set("spark.postpulse.readPartitions", "4")
    try:
        for job in (trends.language_sentiment_share, hashtags.hashtag_sentiment):
            plan = _final_plan(job(spark, sf001))
            assert plan.count("Scan parquet") == 1 and "ReusedExchange" in plan
    finally:
        spark.conf.unset("spark.postpulse.readPartitions")
