"""Completing the hourly temperature series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fill_missing_hours(readings: DataFrame, reading_minute: int = 54) -> DataFrame:
    """One row per day with readings and hour 0 to 23, at the reading minute.

    ``degree`` is the mean of the readings at exactly that time (two
    conflicting readings are averaged); an hour without one takes the mean
    of all that day's readings and ``filled`` is true.  The grid is built
    per day with ``sequence`` and ``explode``, so it grows with the series,
    not with the number of days squared.
    """
    timed = readings.filter(F.col("reading_time").isNotNull()).select(
        "reading_time", "degree", F.to_date("reading_time").alias("_day")
    )
    per_time = timed.groupBy(F.col("reading_time").alias("_rt")).agg(F.avg("degree").alias("_at_time"))
    per_day = timed.groupBy("_day").agg(F.avg("degree").alias("_day_mean"))
    grid = per_day.select(
        "_day", "_day_mean", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("_hour")
    ).select(
        F.make_timestamp_ntz(
            F.year("_day"), F.month("_day"), F.dayofmonth("_day"), F.col("_hour"), F.lit(reading_minute), F.lit(0)
        ).alias("reading_time"),
        "_day_mean",
    )
    joined = grid.join(per_time, F.col("reading_time") == F.col("_rt"), "left")
    return joined.select(
        "reading_time",
        F.coalesce(F.col("_at_time"), F.col("_day_mean")).cast("double").alias("degree"),
        F.col("_at_time").isNull().alias("filled"),
    )

