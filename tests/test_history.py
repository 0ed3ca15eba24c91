"""Versions of calls, added extract by extract.  All records are made up."""

from __future__ import annotations

from datetime import datetime

import pytest

from heatcall.operators.history import calls_as_of, mark_versions
from heatcall.plans.jobs import extend_history

from .helpers import call, calls_df

MAY, JUNE, JULY = (datetime(2016, month, 1) for month in (5, 6, 7))
EXTRACTS = {
    "a": [call(source="a", received=MAY), call(source="a", received=MAY), call("I2", source="a", received=MAY), call("", source="a", received=MAY)],
    "b": [call(source="b", received=JUNE, zipcode=None, code="5"), call("I3", source="b", received=JUNE)],
    "c": [call(source="c", received=JULY), call("I2", source="c", received=JULY)],
}


@pytest.mark.parametrize("order", ["abc", "cba", "bca"])
def test_any_order_of_extracts_gives_the_same_history(spark, scratch, order):
    for name in [*order, order[0]]:
        history = extend_history(spark, scratch, calls_df(spark, EXTRACTS[name]))
    found = sorted(tuple(r)[:1] + tuple(r)[7:] for r in history.collect())
    assert found == [
        ("I1", 1, MAY, JUNE, []),
        ("I1", 2, JUNE, JULY, ["zipcode", "destination_code"]),
        ("I1", 3, JULY, None, ["zipcode", "destination_code"]),
        ("I2", 1, MAY, None, []),
        ("I3", 1, JUNE, None, []),
    ]
    assert {(r.incident_number, r.destination_code) for r in calls_as_of(history, JUNE).collect()} == {("I1", "5"), ("I2", "4"), ("I3", "4")}
    assert calls_as_of(history, datetime(2016, 4, 30)).count() == 0


def test_versions_are_marked_with_one_shuffle_and_sort(spark):
    rows = [row for name in "abc" for row in EXTRACTS[name] if row[0]]
    marked = mark_versions(calls_df(spark, [*rows, call("I3", source="c", received=JULY)]))
    plan = marked._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.count("Sort ") == 1
    got = sorted((r.incident_number, r.source_file, r.version or 0, r.valid_from) for r in marked.collect())
    assert got == [("I1", "a", 1, MAY), ("I1", "b", 2, JUNE), ("I1", "c", 3, JULY), ("I2", "a", 0, None), ("I2", "c", 1, MAY), ("I3", "b", 0, None), ("I3", "c", 1, JUNE)]
