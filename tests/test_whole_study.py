"""The matrices made together, recovered calls, repaired labels and heat waves."""

from __future__ import annotations

import os
import shutil
from collections import Counter
from datetime import date

import pytest

from heatcall import config as C
from heatcall.operators import cleaning, enrich, heat_waves, spelling
from heatcall.plans import jobs, reports
from heatcall.plans.whole_study import MATRICES

from .helpers import call, calls_df, lists, reading, readings_df


def test_whole_study_equals_the_separate_reports(spark, small_dir):
    got = {tuple(r)[:4]: r.value for r in jobs.whole_study(spark, small_dir).collect()}
    want = {}
    for name, label, *_ in MATRICES:
        table = getattr(reports, name)(spark, small_dir)
        label = C.GROUP if label == "all" else label
        for row in table.collect():
            for column in table.columns:
                bucket = column.removesuffix("_sd")
                if bucket[:1].isdigit() and row[column] is not None:
                    want[name, row["zipcode"] if "zipcode" in table.columns else None, row[label], bucket] = row[column]
    assert got == pytest.approx(want)


def test_changed_inputs_start_new_stages(spark, small_dir, scratch):
    for name in ("ems_calls", "weather_readings", "value_lists"):
        shutil.copy(f"{small_dir}/{name}.parquet", scratch)
    root = jobs.job_root(spark, "stages", scratch)
    assert jobs.job_root(spark, "stages", scratch) == root
    os.utime(f"{scratch}/value_lists.parquet", (1, 1))
    assert jobs.job_root(spark, "stages", scratch) != root


def test_lost_calls_take_their_days_mean(spark):
    calls = cleaning.clean_calls(
        calls_df(spark, [call(number="hit"), call(number="lost", time="15:30:00"), call(number="no day", date="8/9/16"), call(number="no time", time="?")]),
        lists(spark),
    )
    readings = cleaning.clean_readings(readings_df(spark, [reading(temperature="70"), reading(time="11:54", temperature="81")]))
    got = {r.incident_number: (r.degree, r.bucket, r.bucket_order, r.filled) for r in enrich.recover_lost_calls(calls, readings).collect()}
    assert got == {"hit": (70, "70s", "H", False), "lost": (76, "70s", "H", True), "no day": (None, None, None, True), "no time": (None, None, None, True)}


def test_stray_spellings_take_the_standard_one(spark):
    # Made-up labels: Asthma is in the taxonomy, the second label isn't.
    spellings = ["ASTHMA", "\u00a0Asthma ", "Asthma", None, "Low \u2013 Sugar", "Low - Sugar", "low -  sugar", "Low - Sugar"]
    calls = cleaning.clean_calls(calls_df(spark, [call(impression=s) for s in spellings]), lists(spark))
    once = spelling.repair_impressions(calls, lists(spark))
    got = Counter((r.raw_impression, r.primary_impression, r.primary_impression_category) for r in once.collect())
    standard = [("Asthma", "Respiratory")] * 3 + [(None, None)] + [("Low - Sugar", "Low - Sugar")] * 4
    assert got == Counter((s, *found) for s, found in zip(spellings, standard))
    again = spelling.repair_impressions(once.drop("raw_impression"), lists(spark))
    assert all(r.raw_impression == r.primary_impression for r in again.collect())


def test_heat_waves_by_hand(spark):
    # Made-up July: days 1 to 3 are a wave, 4 and 5 are mild, 6 and 7 too short a run.
    heat = {1: 95, 2: 90, 3: 99, 4: 80, 5: 70, 6: 91, 7: 92}
    readings = cleaning.clean_readings(readings_df(spark, [reading(date=f"2016-07-0{d}", temperature=str(t)) for d, t in heat.items()]))
    days = [1, 1, 2, 4, 4, 6, 9]
    raw = [call(date=f"7/{d}/16") for d in days] + [call(date="7/5/16", impression=None), call(date="7/2/16", impression="Pain")]
    found = heat_waves.excess_calls(cleaning.clean_calls(calls_df(spark, raw), lists(spark)), readings)
    got = {r.primary_impression_category: tuple(r)[:3] + tuple(r)[4:] for r in found.collect()}
    wave = (date(2016, 7, 1), date(2016, 7, 3), 99)
    assert got == {
        "Respiratory": (*wave, 3, pytest.approx(9 / 4), pytest.approx(4 / 3)),
        None: (*wave, 0, pytest.approx(3 / 4), 0.0),
        "Other": (*wave, 1, 0.0, None),
    }
