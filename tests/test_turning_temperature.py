"""The turning temperature, against known lines and a search around the result."""

from __future__ import annotations

import numpy as np
import pytest

from heatcall import config as C
from heatcall.operators.turning_temperature import find_turn, fit_lines, turn_by_category


def test_known_lines_are_found():
    degrees = np.arange(20.0, 100)
    hours = 50 + degrees % 7
    calls = hours * np.exp(1 - 0.02 * np.minimum(degrees - 61, 0) + 0.03 * np.maximum(degrees - 61, 0))
    assert find_turn(degrees, hours, calls) == pytest.approx((61, -0.2, 0.3))


def test_no_other_lines_are_likelier():
    rng = np.random.default_rng(5)
    degrees = np.delete(np.arange(10.0, 60), [20, 21, 22])
    hours = rng.integers(1, 40, len(degrees)).astype(float)
    calls = rng.poisson(hours * 0.2).astype(float)
    turn, colder, warmer = find_turn(degrees, hours, calls)
    best, effects = fit_lines(degrees, hours, calls, turn)
    assert (colder, warmer) == tuple(effects[1:])
    for _ in range(200):
        level, cold, warm = effects + rng.normal(0, 0.01, 3)
        logs = level + cold * np.minimum(degrees - turn, 0) / 10 + warm * np.maximum(degrees - turn, 0) / 10 + np.log(hours)
        assert calls @ logs - np.exp(logs).sum() <= best
    called = degrees[calls > 0]
    assert all(fit_lines(degrees, hours, calls, k)[0] <= best + 1e-9 for k in range(int(called[1]) + 1, int(called[-2])))


def test_categories_with_few_degrees_have_no_turn(spark):
    readings = spark.createDataFrame([(d, "0s") for d in range(9)] * 2 + [(200, None)], "degree int, bucket string")
    rows = [("Asthma", d, "0s") for d in (0, 1, 4, 7, 8)] + [(None, 3, "0s")] * 2 + [("Other", d, "0s") for d in (1, 2, 3, 4)] + [("Gone", 200, None)]
    calls = spark.createDataFrame(rows, f"{C.CATEGORY_COL} string, degree int, bucket string")
    found = {r[0]: tuple(r)[1:] for r in turn_by_category(calls, readings).collect()}
    assert found[None] == (2, None, None, None)
    assert found["Other"] == (4, None, None, None)
    assert found["Asthma"][0] == 5 and 1 < found["Asthma"][1] < 7
    assert set(found) == {None, "Other", "Asthma"}
    assert turn_by_category(calls.limit(0), readings).count() == 0
