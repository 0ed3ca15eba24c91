"""How far each cell of the ratio matrix can be trusted.

Calls of one month share its weather, its flu season and its events, so single calls
say too little about chance.  Whole months are left out in turn instead (a jackknife
over months).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatcall import config as C
from heatcall.operators.joins import broadcast_domain
from heatcall.operators.matrix import LabelFilter


def _by_month(rows: DataFrame, keys: Sequence[str], time: str, name: str) -> DataFrame:
    """Rows for each of the ``keys``, as ``name``, and ``<name>_by_month`` with an entry for each month."""
    month = F.trunc(time, "month").alias("month")
    counted = rows.groupBy(*keys, month).agg(F.count(F.lit(1)).alias(name))
    entry = F.when(F.col("month").isNotNull(), F.struct("month", name))
    return counted.groupBy(*keys).agg(F.sum(name).alias(name), F.array_sort(F.collect_list(entry)).alias(f"{name}_by_month"))


def _squared_changes() -> Column:
    """Sum over the bucket's months of the squared change of the ratio without that month.

    Null if a month holds all calls of the cell.
    """
    calls_of = F.map_from_entries("calls_by_month")

    def change(month: Column) -> Column:
        calls = F.col("calls") - F.coalesce(F.try_element_at(calls_of, month["month"]), F.lit(0))
        return F.try_divide((F.col("hours") - month["hours"]).cast("double"), calls) - F.col("hours_per_call")

    return F.aggregate("hours_by_month", F.lit(0.0), lambda total, month: total + F.pow(change(month), F.lit(2.0)))


def ratio_error_margins(enriched: DataFrame, readings: DataFrame, label: str, shown: Sequence[str], labels: LabelFilter) -> DataFrame:
    """Hours, calls, hours per call and its standard error for each label and shown bucket with calls.

    ``enriched`` are calls matched by the historical rule.  Readings and calls without a
    time are never left out.  A month without readings in a bucket has no calls there
    either and changes nothing.  The error is null where one month holds all calls.  Only
    counts by month are shuffled; a cell has one entry for each month.
    """
    kept = labels.apply(enriched.filter(F.col("bucket").isin(list(shown))))
    cells = _by_month(kept, [label, "bucket"], C.SNAP_KEYS[C.LEGACY], "calls")
    hours = broadcast_domain(_by_month(readings, ["bucket"], "reading_time", "hours"))
    months = readings.select(F.count_distinct(F.trunc("reading_time", "month"))).scalar()
    ratios = cells.join(hours, "bucket").withColumn("hours_per_call", F.col("hours") / F.col("calls")).withColumn("months", months)
    error = F.sqrt((F.col("months") - 1) / F.col("months") * _squared_changes())
    return ratios.select(label, "bucket", "hours", "calls", "hours_per_call", error.alias("std_error"))
