"""Heat waves, and the calls they bring beyond the usual."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatcall import config as C


def days_with_waves(readings: DataFrame, hot_degree: int, least_days: int) -> DataFrame:
    """``day``, ``month`` and ``peak`` of every day with readings, and the ``wave`` it is in.

    A wave is named by its first day: an unbroken run of at least ``least_days`` days
    that reach ``hot_degree``.  The windows run over one row per calendar day.
    """
    timed = readings.filter(F.col("reading_time").isNotNull())
    days = timed.groupBy(F.to_date("reading_time").alias("day")).agg(F.max("degree").alias("peak"))
    hot = F.col("peak") >= hot_degree
    # Consecutive days less their rank among days of their kind give one date per run.
    rank = F.row_number().over(Window.partitionBy("hot").orderBy("day"))
    runs = days.withColumn("hot", hot).withColumn("run", F.date_sub("day", rank))
    run = Window.partitionBy("hot", "run")
    long_enough = F.col("hot") & (F.count("*").over(run) >= least_days)
    return runs.select("day", F.month("day").alias("month"), "peak", F.when(long_enough, F.min("day").over(run)).alias("wave"))


def excess_calls(calls: DataFrame, readings: DataFrame, hot_degree: int = 90, least_days: int = 3) -> DataFrame:
    """One row per heat wave and condition category: its calls, and those expected.

    The usual calls of a category on a day are its mean over the days of that
    calendar month, in all years, outside heat waves.  ``expected`` adds them up over
    the wave's days; it is null if a month has no day outside heat waves.
    """
    days = days_with_waves(readings, hot_degree, least_days)
    category = F.col(C.CATEGORY_COL)
    per_day = calls.groupBy(F.to_date("arrive_time").alias("day"), category).agg(F.count("*").alias("calls"))
    # Compared null-safely, so that Spark infers no filter on the calls' day, which it would
    # evaluate for every raw row with the whole time parser in it.
    counted = per_day.join(days.withColumnRenamed("day", "on"), F.col("day").eqNullSafe(F.col("on")))

    quiet = F.col("wave").isNull()
    months = days.filter(quiet).groupBy("month").agg(F.count("*").alias("days"))
    seen = counted.groupBy(category, "month").agg(F.sum(F.when(quiet, F.col("calls"))).alias("calls"))
    by_month = seen.groupBy(category).agg(F.map_from_entries(F.collect_list(F.struct("month", "calls"))).alias("by_month"))
    usual = by_month.select(category, "by_month", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month")).join(months, "month", "left")
    usual = usual.select(category, "month", (F.coalesce(F.col("by_month")[F.col("month")], F.lit(0)) / F.col("days")).alias("usual"))

    waves = days.filter(~quiet)
    in_month = waves.groupBy("wave", "month").agg(F.count("*").alias("days"), F.max("day").alias("last"), F.max("peak").alias("peak"))
    expected = in_month.join(usual, "month").groupBy("wave", category).agg(
        F.max("last").alias("last_day"),
        F.max("peak").alias("peak_degree"),
        F.when(F.count("usual") == F.count("*"), F.sum(F.col("days") * F.col("usual"))).alias("expected"),
    )
    brought = counted.filter(~quiet).groupBy(F.col("wave").alias("in_wave"), category.alias("of")).agg(F.sum("calls").alias("brought"))
    joined = expected.join(brought, (F.col("wave") == F.col("in_wave")) & category.eqNullSafe(F.col("of")), "left")
    found = F.coalesce("brought", F.lit(0)).cast("long")
    return joined.select(
        F.col("wave").alias("first_day"),
        "last_day",
        "peak_degree",
        category,
        found.alias("calls"),
        "expected",
        F.try_divide(found, F.col("expected")).alias("ratio"),
    )
