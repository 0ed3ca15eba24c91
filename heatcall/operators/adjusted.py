"""Percentages adjusted for how common each temperature is.

A plain share of a condition's calls by bucket mostly tracks how many hours
each bucket has.  Two adjustments remove that:

* ``exposure_adjusted_share``: the condition's share of its own calls in a
  bucket divided by the bucket's share of all hours.  1.0 means the
  condition occurs in that bucket exactly as often as the temperature does;
  2.0 means twice as often.
* ``standardized_ratio_by_area``: indirect standardisation by temperature.
  Each area's expected condition calls are its calls in each bucket times
  the city-wide share of the condition in that bucket; observed over
  expected, times 100, says whether the area has more of the condition than
  its temperature mix explains.

Both work on aggregated cells only.  The expected counts are a dot product
of two per-bucket vectors, one per area and one per label, joined onto the
observed (area, label) pairs, so no join ever emits all pairs of areas and
labels.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatcall.operators.joins import broadcast_domain
from heatcall.operators.matrix import cell_counts, hours_per_bucket


def exposure_adjusted_share(enriched: DataFrame, readings: DataFrame, label: str) -> DataFrame:
    """Per label and bucket: calls, hours, both shares and their ratio.

    Columns: ``label``, ``bucket``, ``calls``, ``hours``,
    ``percent_of_label_calls``, ``percent_of_hours`` and ``adjusted_index``
    (the first share over the second).  Null labels and the null bucket are
    values of their own.
    """
    cells = cell_counts(enriched, [label])
    label_total = F.sum("calls").over(Window.partitionBy(label))
    hours = hours_per_bucket(readings)
    all_hours = F.sum("hours").over(Window.partitionBy())
    # One row per bucket (at most thirteen): the empty window is bounded.
    hours = hours.withColumn("percent_of_hours", F.col("hours") * 100 / all_hours)
    side = broadcast_domain(hours.withColumnRenamed("bucket", "_hb"))
    joined = cells.withColumn("percent_of_label_calls", F.col("calls") * 100 / label_total).join(
        side, F.col("bucket").eqNullSafe(F.col("_hb")), "left"
    )
    return joined.select(
        label,
        "bucket",
        "calls",
        F.coalesce(F.col("hours"), F.lit(0)).cast("long").alias("hours"),
        F.col("percent_of_label_calls").cast("double"),
        F.col("percent_of_hours").cast("double"),
        F.try_divide(F.col("percent_of_label_calls"), F.col("percent_of_hours")).cast("double").alias("adjusted_index"),
    )


def standardized_ratio_by_area(
    enriched: DataFrame, label: str, area: str, buckets: Sequence[str | None]
) -> DataFrame:
    """Observed and temperature-expected condition calls per area and label.

    ``buckets`` lists every bucket value to standardise over (the null
    bucket included as ``None``).  Columns: ``area``, ``label``,
    ``observed``, ``expected`` and ``standardized_ratio`` (100 * observed /
    expected).
    """
    cells = cell_counts(enriched, [area, label])
    per_area = cells.groupBy(area, "bucket").agg(F.sum("calls").alias("_area_calls"))
    per_label = cells.groupBy(label, "bucket").agg(F.sum("calls").alias("_label_calls"))
    bucket_total = F.sum("_label_calls").over(Window.partitionBy("bucket"))
    rate = per_label.withColumn("_rate", F.col("_label_calls") / bucket_total)

    def spread(df: DataFrame, key: str, value: str, prefix: str) -> DataFrame:
        cols = [F.sum(F.when(F.col("bucket").eqNullSafe(F.lit(b)), F.col(value))).alias(f"{prefix}{i}") for i, b in enumerate(buckets)]
        return df.groupBy(key).agg(*cols)

    area_vec = spread(per_area, area, "_area_calls", "_a").withColumnRenamed(area, "_area_key")
    label_vec = spread(rate, label, "_rate", "_r").withColumnRenamed(label, "_label_key")
    observed = cells.groupBy(area, label).agg(F.sum("calls").alias("observed"))
    joined = observed.join(area_vec, F.col(area).eqNullSafe(F.col("_area_key")), "left").join(
        label_vec, F.col(label).eqNullSafe(F.col("_label_key")), "left"
    )
    expected = sum(
        (F.coalesce(F.col(f"_a{i}"), F.lit(0)) * F.coalesce(F.col(f"_r{i}"), F.lit(0.0)) for i in range(len(buckets))),
        F.lit(0.0),
    )
    return joined.select(
        area,
        label,
        F.col("observed").cast("long"),
        expected.cast("double").alias("expected"),
        F.try_divide(F.col("observed") * 100, expected).cast("double").alias("standardized_ratio"),
    )
