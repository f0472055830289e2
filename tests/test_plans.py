"""Plan checks: filters reach the scan, no Python evaluation, top-k stays a top-k."""

import contextlib
import io

from cropscope.plans import ranking_queries, summary_queries, tables


def _plan(df):
    """The physical plan as ``explain`` prints it (after execution, the final adaptive plan)."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_clean_scan_is_pruned_and_filtered(spark, sample_folder):
    plan = _plan(tables.clean_rows(spark, sample_folder))
    assert "PushedFilters: [IsNotNull(State)" in plan
    assert "src_file" not in plan and "received_at" not in plan


def test_no_python_in_plans(spark, sample_folder):
    for df in (
        tables.clean_rows(spark, sample_folder),
        ranking_queries.top_crops_per_state(spark, sample_folder),
        summary_queries.yearly_trend(spark, sample_folder),
    ):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_k_is_not_a_full_sort(spark, sample_folder):
    df = ranking_queries.top_crops_by_production(spark, sample_folder)
    df.collect()
    assert "TakeOrderedAndProject" in _plan(df)


def test_per_state_ranking_is_limited_early(spark, sample_folder):
    plan = _plan(ranking_queries.top_crops_per_state(spark, sample_folder))
    assert "WindowGroupLimit" in plan


def test_advice_joins_broadcast_without_nested_loops(spark, sample_folder):
    from cropscope.plans import recommend_queries

    df = recommend_queries.recommend_crops(spark, sample_folder)
    df.collect()
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_codes_are_attached_without_shuffling_the_rows(spark, sample_folder, monkeypatch):
    from cropscope.operators import features

    clean = tables.settled_rows(spark, sample_folder)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        encoded = features.encode_by_frequency(clean)
        rows = sorted(map(str, encoded.collect()))
        assert "hashpartitioning" not in _plan(encoded) and "SortMergeJoin" not in _plan(encoded)
        monkeypatch.setattr(features, "BROADCAST_LABELS", 0)
        shuffled = features.encode_by_frequency(clean)
        assert sorted(map(str, shuffled.collect())) == rows and "SortMergeJoin" in _plan(shuffled)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
