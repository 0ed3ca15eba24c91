"""Counts, shares and summaries over readings and enriched calls.

Each one is a grouped aggregate over a small key domain (degree, bucket,
label, area, month), so Spark aggregates partially on every executor before
the shuffle; shares over a group are window sums over the already
aggregated rows.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatcall import config as C
from heatcall.functions.buckets import bucket_sort_key, interval_bin
from heatcall.operators.joins import broadcast_domain
from heatcall.operators.matrix import cell_counts, hours_per_bucket


def _count(name: str) -> Column:
    return F.count(F.lit(1)).alias(name)


def _true(pred: Column) -> Column:
    return F.coalesce(pred, F.lit(False))


def count_sorted(df: DataFrame, key: str, name: str) -> DataFrame:
    """Rows per ``key`` as ``name``, sorted by the key, nulls last."""
    return df.groupBy(key).agg(_count(name)).orderBy(F.col(key).asc_nulls_last())


def count_by_bucket(df: DataFrame, name: str) -> DataFrame:
    """Rows per bucket as ``name``, buckets in numeric order, null last."""
    counted = df.groupBy("bucket").agg(_count(name))
    return counted.orderBy(bucket_sort_key(F.col("bucket")).asc_nulls_last(), F.col("bucket"))


def hours_by_degree(readings: DataFrame) -> DataFrame:
    return count_sorted(readings, "degree", "hours")


def hours_by_bucket(readings: DataFrame) -> DataFrame:
    return count_by_bucket(readings, "hours")


def calls_by_degree(enriched: DataFrame) -> DataFrame:
    return count_sorted(enriched, "degree", "calls")


def calls_by_bucket(enriched: DataFrame) -> DataFrame:
    return count_by_bucket(enriched, "calls")


def condition_counts_by_bucket(enriched: DataFrame, group: str) -> DataFrame:
    """Calls of one condition group per bucket, null and hidden buckets included."""
    rows = enriched.filter(F.col(C.GROUP) == group)
    counted = cell_counts(rows, [C.GROUP])
    return counted.orderBy(bucket_sort_key(F.col("bucket")).asc_nulls_last())


def condition_counts_by_degree(enriched: DataFrame, impression: str, skip_degrees: Sequence[int] = (1,)) -> DataFrame:
    """Calls with one impression per whole degree, leaving out fault degrees."""
    rows = enriched.filter((F.col(C.IMPRESSION) == impression) & ~F.col("degree").isin(list(skip_degrees)))
    return count_sorted(rows, "degree", "condition_count")


def condition_counts_by_zip(enriched: DataFrame, impression: str) -> DataFrame:
    """Calls with one impression per cleaned postal code."""
    rows = enriched.filter(F.col(C.IMPRESSION) == impression)
    return rows.groupBy("zipcode").agg(_count("count"))


def condition_summary(enriched: DataFrame, condition: str, keys: Sequence[str] = ("zipcode",)) -> DataFrame:
    """Per key: mean degree, calls with the condition, all calls, and their fraction.

    A null impression counts as not matching the condition.
    """
    match = _true(F.col(C.IMPRESSION) == condition)
    summary = enriched.groupBy(*keys).agg(
        F.avg("degree").alias("temp"),
        F.count_if(match).cast("long").alias("illness_total"),
        _count("total_cases"),
    )
    return summary.withColumn(
        "illness_perc", F.try_divide(F.col("illness_total"), F.col("total_cases")).cast("double")
    )


def summary_by_disposition(enriched: DataFrame) -> DataFrame:
    """Mean degree and call volume per patient disposition, text exact."""
    return enriched.groupBy("destination_patient_disposition").agg(
        F.avg("degree").alias("temp"), _count("count")
    )


def summary_by_month(enriched: DataFrame) -> DataFrame:
    """Call volume and mean degree per month of year, pooling years."""
    return (
        enriched.groupBy(F.month("arrive_time").cast("int").alias("month"))
        .agg(_count("total_count"), F.avg("degree").alias("temp"))
        .orderBy(F.col("month").asc_nulls_last())
    )


def condition_percent_by_bin(enriched: DataFrame, impression: str, width: int = 10) -> DataFrame:
    """An impression's share of calls within right-closed bins over the data's range.

    Per degree the calls and condition calls are counted (one aggregate over
    the calls); the bins are then formed over that per-degree table, whose
    size is bounded by the range of whole degrees, so the window that finds
    the lowest degree sees a few hundred rows at most.
    """
    match = _true(F.col(C.IMPRESSION) == impression)
    per_degree = (
        enriched.filter(F.col("degree").isNotNull())
        .groupBy("degree")
        .agg(_count("total"), F.count_if(match).cast("long").alias("cond"))
    )
    lowest = (F.floor(F.min("degree").over(Window.partitionBy()) / width) * width).cast("long")
    binned = per_degree.withColumn("_low", lowest).withColumn(
        "bins", interval_bin(F.col("degree"), F.col("_low"), width)
    )
    per_bin = binned.groupBy("bins").agg(
        F.sum("cond").cast("long").alias("condition_cases"),
        F.when(F.min("cond") > 0, F.sum("cond")).cast("long").alias("condition_cases_strict"),
        F.sum("total").cast("long").alias("total_cases"),
        F.min("degree").alias("_first"),
    )
    percent = F.bround(F.try_divide(F.col("condition_cases") * 100, F.col("total_cases")), 2)
    return per_bin.orderBy("_first").select(
        "bins",
        "condition_cases",
        "condition_cases_strict",
        "total_cases",
        percent.cast("double").alias("percent_condition"),
    )


def degree_quantiles(enriched: DataFrame, keys: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Rows, approximate median and 90th percentile of degree per key.

    ``percentile_approx`` keeps a mergeable sketch per group, so a hot
    label costs one sketch per task, and its rank error is at most
    ``n / accuracy``.
    """
    q = F.percentile_approx("degree", [0.5, 0.9], accuracy)
    agg = enriched.groupBy(*keys).agg(_count("n"), q.alias("_q"))
    return agg.select(
        *keys, "n", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90")
    )


def share_within(df: DataFrame, keys: Sequence[str], within: Sequence[str]) -> DataFrame:
    """Rows per ``keys`` as ``calls`` and, as ``percent``, their share of the
    rows with the same ``within`` values."""
    counted = df.groupBy(*keys).agg(_count("calls"))
    total = F.sum("calls").over(Window.partitionBy(*within))
    return counted.withColumn("percent", (F.col("calls") * 100 / total).cast("double"))


def overall_ratio_by_bucket(enriched: DataFrame, readings: DataFrame) -> DataFrame:
    """Hours, calls and hours per call for every bucket in the readings."""
    hours = hours_per_bucket(readings)
    calls = broadcast_domain(calls_by_bucket(enriched).withColumnRenamed("bucket", "_cb"))
    joined = hours.join(calls, hours["bucket"].eqNullSafe(calls["_cb"]), "left")
    calls_col = F.coalesce(F.col("calls"), F.lit(0)).cast("long")
    return joined.select(
        "bucket",
        "hours",
        calls_col.alias("calls"),
        F.try_divide(F.col("hours"), F.when(calls_col > 0, calls_col)).cast("double").alias("hours_per_call"),
    ).orderBy(bucket_sort_key(F.col("bucket")).asc_nulls_last())


def label_inventory(enriched: DataFrame) -> DataFrame:
    """Distinct impression, group and category combinations with their calls."""
    return enriched.groupBy(C.IMPRESSION, C.GROUP, C.CATEGORY_COL).agg(_count("calls"))


def readings_per_year(readings: DataFrame) -> DataFrame:
    """Readings per calendar year of their time; unparsed times form a null year."""
    return count_sorted(
        readings.withColumn("year", F.year("reading_time").cast("int")), "year", "hours"
    )


def readings_with_conflicts(readings: DataFrame) -> DataFrame:
    """Reading times holding two or more cleaned readings, with their degree range."""
    return (
        readings.filter(F.col("reading_time").isNotNull())
        .groupBy("reading_time")
        .agg(_count("readings"), F.min("degree").alias("min_degree"), F.max("degree").alias("max_degree"))
        .filter(F.col("readings") >= 2)
    )
