"""Physical plans: calls stay put until aggregated, and no Python runs per row."""

from __future__ import annotations

import pytest

from heatcall import config as C
from heatcall.operators import enrich
from heatcall.plans import reports
from heatcall.plans.study import Study


def _children(node):
    seq = node.children()
    return [seq.apply(i) for i in range(seq.size())]


def _walk(node):
    yield node
    for child in _children(node):
        yield from _walk(child)


def _plan(df):
    # The adaptive plan before it runs, exchanges included.
    executed = df._jdf.queryExecution().executedPlan()
    return executed.initialPlan() if executed.nodeName() == "AdaptiveSparkPlan" else executed


AGGREGATES = ("HashAggregate", "ObjectHashAggregate", "SortAggregate")


def _is_calls_scan(node) -> bool:
    return "Scan" in node.nodeName() and "ems_calls" in node.toString()


def _raw_path(node) -> bool:
    """Whether some path from ``node`` reaches the calls scan without an aggregate."""
    if _is_calls_scan(node):
        return True
    if node.nodeName() in AGGREGATES:
        return False
    return any(_raw_path(child) for child in _children(node))


@pytest.mark.parametrize(
    "name",
    ["ratio_by_group", "zscore_by_group", "percent_by_category", "care_category_matrix_all_zips",
     "condition_summary", "overall_ratio_by_bucket", "approx_degree_quantiles_by_group"],
)
def test_calls_are_aggregated_before_any_shuffle(spark, small_dir, name):
    plan = _plan(getattr(reports, name)(spark, small_dir))
    names = [n.nodeName() for n in _walk(plan)]
    assert "SortMergeJoin" not in names and "BroadcastNestedLoopJoin" not in names
    assert not any("Python" in n or "ArrowEval" in n for n in names)
    for node in _walk(plan):
        if node.nodeName() == "Exchange":
            assert not _raw_path(_children(node)[0]), f"{name}: unaggregated calls shuffled"


def test_calls_without_a_time_are_spread_over_join_keys(spark):
    # Made-up calls without a time, of different kinds.
    calls = spark.createDataFrame([(None, f"kind {i}", "21201") for i in range(50)], "temp_time_legacy timestamp_ntz, primary_impression string, zipcode string")
    keys = [r[0] for r in calls.select(enrich.call_key("temp_time_legacy")).collect()]
    assert len(set(keys)) > 40 and all(k.second == 1 for k in keys)


def test_scan_prunes_columns_and_pushes_filters(spark, small_dir):
    df = reports.ratio_by_group(spark, small_dir)
    scans = [n for n in _walk(_plan(df)) if _is_calls_scan(n)]
    assert scans
    text = scans[0].toString()
    assert "destination_code" not in text and "received_at" not in text.split("ReadSchema")[-1]


def test_readings_are_broadcast_only_within_their_bound(spark, small_dir):
    study = Study.load(spark, small_dir)
    bound = study.tables.readings_rows
    within = enrich.enrich(study.calls, study.readings, C.LEGACY, bound, max_rows=bound)
    beyond = enrich.enrich(study.calls, study.readings, C.LEGACY, bound, max_rows=bound - 1)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joins_within = [n.nodeName() for n in _walk(_plan(within)) if "Join" in n.nodeName()]
        joins_beyond = [n.nodeName() for n in _walk(_plan(beyond)) if "Join" in n.nodeName()]
        assert joins_within.count("BroadcastHashJoin") == len(joins_within)
        assert "SortMergeJoin" in joins_beyond
        assert beyond.count() == within.count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
