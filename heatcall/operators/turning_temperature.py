"""The temperature at which a condition's calls turn.

Calls per hour of exposure often fall towards mild weather and rise again in the heat.
Per condition category, the natural log of calls per hour follows one straight line
below a turning degree and another one above it (Poisson regression on counts).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatcall import config as C


def fit_lines(degrees: np.ndarray, hours: np.ndarray, calls: np.ndarray, turn: int) -> tuple[float, np.ndarray]:
    """The highest log-likelihood with this turning degree, and level, colder and warmer slope there."""
    # Scaled so that the three effects are of like size.
    x = np.column_stack([np.ones(len(degrees)), np.minimum(degrees - turn, 0) / 10, np.maximum(degrees - turn, 0) / 10])
    effects = np.array([np.log(calls.sum() / hours.sum()), 0.0, 0.0])

    def likelihood(effects: np.ndarray) -> float:
        logs = x @ effects + np.log(hours)
        return float(calls @ logs - np.exp(np.minimum(logs, 700)).sum())

    best = likelihood(effects)
    for _ in range(200):
        expected = hours * np.exp(x @ effects)
        slope = x.T @ (calls - expected)
        step = np.linalg.lstsq(x.T @ (expected[:, None] * x), slope, rcond=None)[0]
        # The likelihood is concave, so a step that lowers it was too long.
        while (reached := likelihood(effects + step)) < best and np.abs(step).max() > 1e-13:
            step /= 2
        if np.abs(step).max() <= 1e-13 or reached < best:
            break
        effects, gain, best = effects + step, reached - best, reached
        if gain == 0 and np.abs(step).max() < 1e-10:
            break
    return best, effects


def find_turn(degrees: np.ndarray, hours: np.ndarray, calls: np.ndarray) -> tuple[int, float, float] | None:
    """The likeliest turning degree and the slopes per ten degrees on its colder and warmer side.

    Two degrees with calls must lie on either side of it, or no finite slope is likeliest.
    Of equally likely ones, the lowest counts.
    """
    called = np.sort(degrees[calls > 0])
    if len(called) < 4:
        return None
    turns = range(int(called[1]) + 1, int(called[-2]))
    fits = [(turn, *fit_lines(degrees, hours, calls, turn)) for turn in turns]
    if not fits:
        return None
    highest = max(likelihood for _, likelihood, _ in fits)
    turn, _, effects = next(fit for fit in fits if fit[1] >= highest - 1e-11 * abs(highest))
    return turn, float(effects[1]), float(effects[2])


def turn_by_category(enriched: DataFrame, readings: DataFrame) -> DataFrame:
    """One row per condition category: its calls, turning degree and slopes.

    Calls and readings outside all buckets are left out.  The slopes are changes of the
    natural log of calls per hour for ten degrees more.  All three are null for a category
    with too few different degrees.  Calls are counted per degree before the shuffle, so a
    category's task holds one row for each degree of the buckets.
    """
    category = C.CATEGORY_COL
    inside = F.col("bucket").isNotNull()
    by_degree = readings.filter(inside).groupBy("degree").agg(F.count(F.lit(1)).alias("hours"))
    exposure = by_degree.select(F.array_sort(F.collect_list(F.struct("degree", "hours")))).scalar()
    counted = enriched.filter(inside).groupBy(category, "degree").agg(F.count(F.lit(1)).alias("calls"))
    cells = counted.groupBy(category).agg(F.sum("calls").alias("calls"), F.collect_list(F.struct("degree", "calls")).alias("cells"))
    result = f"{category} string, calls long, turning_degree int, colder_side double, warmer_side double"

    def estimate(batches):
        for batch in batches:
            rows = []
            for label, total, found, hours in batch.itertuples(index=False):
                called = {cell["degree"]: cell["calls"] for cell in found}
                degrees = np.array([at["degree"] for at in hours], float)
                calls = np.array([called.get(at["degree"], 0) for at in hours], float)
                turn = find_turn(degrees, np.array([at["hours"] for at in hours], float), calls)
                rows.append((label, total, *(turn or (None, None, None))))
            frame = pd.DataFrame(rows, columns=[category, "calls", "turning_degree", "colder_side", "warmer_side"])
            yield frame.astype({"turning_degree": "Int32"})

    return cells.withColumn("exposure", exposure).mapInPandas(estimate, result)
