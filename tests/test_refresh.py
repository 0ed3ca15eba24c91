"""Extracts added, amended and withdrawn, against the whole study made anew.  All calls are made up."""

from __future__ import annotations

from collections import Counter

from heatcall.plans import refresh
from heatcall.plans.study import Study
from heatcall.sources import storage
from heatcall.sources.tables import StudyTables
from tests.helpers import call, calls_df, lists_df, reading, readings_df


def test_only_changed_extracts_are_built_again(spark, scratch):
    readings = [reading(), reading(time="11:54")]
    first = [call(source="2016.csv"), call(source="2016.csv"), call(source="2017", number="b", time="11:30:00"), call(source="a b/c=1", zipcode="1")]
    amended = [*first[:2], call(source="2017", number="b", time="16:30:00"), first[3], call(source="new")]

    def run(rows, hours=readings) -> dict:
        tables = StudyTables(calls_df(spark, rows), readings_df(spark, hours), lists_df(spark))
        found = {r.source_file: tuple(r)[1:] for r in refresh.refresh_extracts(spark, scratch, tables).collect()}
        study = Study(tables)
        for stage, want in ((refresh.CLEAN, study.calls), (refresh.ENRICHED, study.enriched())):
            assert Counter(refresh.read_saved(spark, scratch, stage).collect()) == Counter(want.collect())
        return found

    assert run(first) == {"2016.csv": (2, 2, 1), "2017": (1, 1, 1), "a b/c=1": (0, 0, 1)}
    before = storage.list_dirs(spark, f"{scratch}/clean")
    assert run(first[::-1]) == {"2016.csv": (2, 2, 1), "2017": (1, 1, 1), "a b/c=1": (0, 0, 1)}
    assert storage.list_dirs(spark, f"{scratch}/clean") == before
    assert run(amended) == {"2016.csv": (2, 2, 1), "2017": (1, 0, 2), "a b/c=1": (0, 0, 1), "new": (1, 1, 2)}
    # One of two equal rows goes, and an extract is withdrawn.
    assert run(amended[1:4]) == {"2016.csv": (1, 1, 3), "2017": (1, 0, 2), "a b/c=1": (0, 0, 1)}
    # Another reading concerns every extract.
    assert run(amended[1:4], [*readings, reading(time="16:54")]) == {"2016.csv": (1, 1, 4), "2017": (1, 1, 4), "a b/c=1": (0, 0, 4)}
