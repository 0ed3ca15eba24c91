"""How call numbers follow the temperature when season, weekday and hour are equal.

Each call's hour is compared with the other hours of the same year, month, weekday
and hour of day (a time-stratified case-crossover design), so neither the season nor
the daily rhythm of calls can pass for an effect of temperature.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatcall import config as C


def hours_to_compare(readings: DataFrame, reading_minute: int) -> DataFrame:
    """``hour``, its mean ``degree``, and ``compared``, the degrees of all hours like it, itself included."""
    hour = F.col("hour")
    regular = readings.select(F.col("reading_time").alias("hour"), "degree").filter(F.minute(hour) == reading_minute)
    degrees = regular.groupBy("hour").agg(F.avg("degree").alias("degree")).filter("degree is not null")
    alike = Window.partitionBy(F.year(hour), F.month(hour), F.weekday(hour), F.hour(hour))
    return degrees.withColumn("compared", F.collect_list("degree").over(alike))


def conditional_effect(calls: np.ndarray, gaps: np.ndarray, starts: np.ndarray) -> tuple[float, float] | None:
    """The likeliest change of the log odds per degree, and its standard error.

    Hour ``i`` has ``calls[i]`` calls; ``gaps`` from ``starts[i]`` on are the degrees of
    the hours it is compared with, less its own.  None if no finite value is likeliest.
    """
    if gaps.max() <= 0 or gaps.min() >= 0:
        return None
    sizes = np.diff(np.append(starts, len(gaps)))

    def moments(effect: float) -> tuple[float, float]:
        """Sums over calls of the mean and the variance of the gaps, weighted by their odds."""
        logs = effect * gaps
        odds = np.exp(logs - np.repeat(np.maximum.reduceat(logs, starts), sizes))
        total = np.add.reduceat(odds, starts)
        mean = np.add.reduceat(odds * gaps, starts) / total
        spread = np.add.reduceat(odds * (gaps - np.repeat(mean, sizes)) ** 2, starts) / total
        return float(calls @ mean), float(calls @ spread)

    # The mean gap rises with the effect and is 0 at the likeliest one.  Newton's
    # steps find it; one that leaves the range still possible is replaced.
    low, high, effect = -np.inf, np.inf, 0.0
    while True:
        mean, spread = moments(effect)
        step = -mean / spread if spread > 0 else np.inf
        if abs(step) <= 1e-12 * (1 + abs(effect)):
            return effect, spread**-0.5
        low, high = (low, effect) if mean > 0 else (effect, high)
        following = effect + step
        if not low < following < high:
            following = (low + high) / 2 if np.isfinite(high - low) else 2 * effect - np.sign(mean)
        if following in (low, high):
            return effect, spread**-0.5
        effect = following


def effect_by_category(calls: DataFrame, readings: DataFrame, reading_minute: int, degrees: int = 10) -> DataFrame:
    """One row per condition category: its calls and the log odds ratio per ``degrees`` degrees.

    Calls whose nearest reading is missing are left out.  The effect is null for a
    category whose calls all fell in the warmest, or all in the coldest, of the hours
    compared.  Calls are counted per hour before they are shuffled, so a category's
    task holds at most one row per hour of the study.
    """
    category = C.CATEGORY_COL
    counted = calls.groupBy(category, F.col(C.SNAP_KEYS[C.NEAREST]).alias("hour")).agg(F.count("*").alias("calls"))
    hours = hours_to_compare(readings, reading_minute).withColumnRenamed("hour", "at")
    # Compared null-safely: from a plain comparison Spark would infer filters on the calls'
    # hour and evaluate them, with the whole time parser in them, for every raw row.
    cells = counted.join(hours, F.col("hour").eqNullSafe(F.col("at"))).select(category, "calls", "degree", "compared")

    def estimate(cell: pd.DataFrame) -> pd.DataFrame:
        sizes = cell["compared"].map(len).to_numpy()
        gaps = np.concatenate(cell["compared"].to_list()) - np.repeat(cell["degree"].to_numpy(), sizes)
        found = conditional_effect(cell["calls"].to_numpy(float), gaps, np.cumsum(sizes) - sizes)
        effect, error = (None, None) if found is None else (round(degrees * x, 6) for x in found)
        return pd.DataFrame({category: [cell[category].iloc[0]], "calls": [cell["calls"].sum()], "effect": [effect], "std_error": [error]})

    return cells.groupBy(category).applyInPandas(estimate, f"{category} string, calls long, effect double, std_error double")
