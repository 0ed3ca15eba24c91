"""The as-of join of calls and readings against a search of all readings for each call."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta
import random

import pytest

from heatcall.operators import cleaning, enrich
from heatcall.plans import reports
from heatcall.sources.tables import load_tables
from tests.helpers import call, calls_df, lists, reading, readings_df


def closest(time, readings, within):
    """The nearest reading, the earlier of two equally near, the lowest degree of one time."""
    best = min(((abs(t - time), t, degree) for t, degree in readings), default=None) if time else None
    return best[1:] if best and best[0] <= within else (None, None)


@pytest.mark.parametrize("within", [timedelta(minutes=25), timedelta(hours=1), timedelta(hours=40)])
@pytest.mark.parametrize("row_bound", [0, 10**9])
def test_every_call_gets_its_closest_reading(spark, within, row_bound):
    rng = random.Random(4)
    start = datetime(2016, 10, 28)  # over a clock change and a month's end
    readings = [(start + timedelta(minutes=rng.randrange(0, 9000)), rng.randint(-5, 119)) for _ in range(110)]
    readings += readings[:5] + [(t, d + 1) for t, d in readings[:9]] + [(datetime(2017, 3, 1, 0, 0), 50), (datetime(2017, 3, 1, 2, 0), 60)]
    times = [start + timedelta(seconds=rng.randrange(-9000, 550_000)) for _ in range(400)]
    times += [t + s * within for t, _ in readings[:20] for s in (-1, 1)] + [datetime(2017, 3, 1, 1, 0), datetime(2017, 3, 1, 1, 0, 1), None]
    rows = [call(number=f"I{i % 300}", date=f"{t:%-m/%-d/%y}" if t else "soon", time=f"{t:%H:%M:%S}" if t else "x") for i, t in enumerate(times)]
    calls = cleaning.clean_calls(calls_df(spark, rows), lists(spark))
    found = enrich.enrich_closest(calls, spark.createDataFrame(readings, "reading_time timestamp_ntz, degree int"), within, row_bound)
    got = Counter((r.incident_number, r.arrive_time, r.reading_time, r.degree) for r in found.collect())
    assert got == Counter((f"I{i % 300}", t, *closest(t, readings, within)) for i, t in enumerate(times))


def test_special_readings_count_and_faulty_ones_do_not(spark):
    rows = [reading(time="10:54", temperature="70.5"), reading(time="11:20:05", temperature="81", kind="SPECIAL"), reading(time="11:30", temperature="M"), reading(time="11:31", temperature="1")]
    calls = cleaning.clean_calls(calls_df(spark, [call(time="11:31:00"), call(time="12:20:00"), call(time="12:20:01")]), lists(spark))
    found = enrich.enrich_closest(calls, cleaning.timed_degrees(readings_df(spark, rows)))
    assert sorted(((r.arrive_time.minute, r.arrive_time.second, r.degree, r.bucket, r.bucket_order) for r in found.collect()), key=str) == [
        (20, 0, 81, "80s", "I"), (20, 1, None, None, None), (31, 0, 81, "80s", "I"),
    ]


def test_more_calls_have_a_reading_than_by_the_hour(spark, small_dir):
    found = reports.enrich_calls_closest_reading(spark, small_dir)
    calls = reports.clean_calls(spark, small_dir)
    assert found.drop("reading_time", "degree", "bucket", "bucket_order").exceptAll(calls).isEmpty() and found.count() == calls.count()
    hourly = reports.enrich_calls_nearest(spark, small_dir).select("incident_number", "arrive_time").distinct().count()
    assert found.filter("degree is not null").select("incident_number", "arrive_time").distinct().count() >= hourly
    readings = [(r.reading_time, r.degree) for r in cleaning.timed_degrees(load_tables(spark, small_dir).readings).collect()]
    for row in found.orderBy("incident_number", "arrive_time").limit(40).collect():
        assert (row.reading_time, row.degree) == closest(row.arrive_time, readings, timedelta(hours=1))


def test_the_join_compares_calls_by_hour(spark, small_dir):
    plan = reports.enrich_calls_closest_reading(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
