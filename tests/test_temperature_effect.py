"""The effect of temperature on calls, by hand and by brute force."""

from __future__ import annotations

import math
from datetime import datetime

import numpy as np
import pytest

from heatcall import config as C
from heatcall.operators.temperature_effect import conditional_effect, effect_by_category
from heatcall.plans import reports


def test_effect_by_hand(spark):
    # Two Mondays of one July, the second ten degrees warmer, and an hour without a degree.
    cold, warm, unknown = datetime(2016, 7, 4, 10, 54), datetime(2016, 7, 11, 10, 54), datetime(2016, 7, 18, 10, 54)
    readings = spark.createDataFrame(
        [(cold, 70), (warm, 79), (warm, 81), (unknown, None), (datetime(2016, 7, 4, 11, 54), 99), (datetime(2016, 7, 4, 10, 5), 99)],
        "reading_time timestamp_ntz, degree int",
    )
    rows = [("Asthma", warm)] * 3 + [("Asthma", cold), ("Asthma", unknown), ("Asthma", None), (None, warm), ("Other", unknown)]
    calls = spark.createDataFrame(rows, f"{C.CATEGORY_COL} string, {C.SNAP_KEYS[C.NEAREST]} timestamp_ntz")
    found = {r[0]: tuple(r)[1:] for r in effect_by_category(calls, readings, 54).collect()}
    assert found == {"Asthma": (4, round(math.log(3), 6), round(10 / math.sqrt(75), 6)), None: (1, None, None)}
    assert effect_by_category(calls.limit(0), readings, 54).count() == 0


@pytest.mark.parametrize("spread", [0.01, 1, 40])
def test_effect_is_the_likeliest(spread):
    rng = np.random.default_rng(1)
    degrees = rng.normal(60, spread, (50, 5))
    gaps, calls = degrees - degrees[:, :1], rng.integers(1, 9, 50)

    def likelihood(effect: float) -> float:
        return -(calls * np.log(np.exp(effect * gaps).sum(axis=1))).sum()

    effect, error = conditional_effect(calls.astype(float), gaps.reshape(-1), np.arange(0, 250, 5))
    for aside in (-0.1, 0.1):
        assert likelihood(effect) - likelihood(effect + aside * error) == pytest.approx(0.005, rel=0.05)


@pytest.mark.parametrize("report", [reports.temperature_effect_by_category, reports.heat_wave_excess_calls])
def test_filters_on_raw_calls_do_not_parse_times(spark, small_dir, report):
    plan = report(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.split("\n") if "Filter" in line and "arrived_on_scene_time" in line]
    assert filters and not any("make_timestamp" in line for line in filters)
