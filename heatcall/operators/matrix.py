"""The exposure matrix: one row per label, one column per temperature bucket.

Every matrix is built in three steps, so that only aggregated cells ever
cross the network:

1. ``cell_counts`` counts enriched calls per label and bucket.  Spark
   aggregates partially on each executor, so a hot label or area costs one
   partial row per task, not a skewed shuffle.
2. ``long_measure`` turns cells into a measure per cell, joining the hours
   per bucket (at most thirteen rows, broadcast) or the calls per bucket.
3. ``pivot_buckets`` spreads the long table into columns with an explicit
   bucket list, so Spark does not run a job to discover the values.

Cells and hours are null-safe on the bucket, so a label seen only in the
null bucket or a hidden bucket still gets its row of nulls.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatcall.operators.joins import broadcast_domain

RATIO = "ratio"
ZSCORE = "zscore"
PERCENT = "percent"

MEAN_COL = "call_to_temp_ratio_mean"
SD_COL = "call_to_temp_ratio_sd"
SD_SUFFIX = "_sd"


def cell_counts(enriched: DataFrame, keys: Sequence[str], bucket: str = "bucket") -> DataFrame:
    """Enriched rows per label keys and bucket, as ``calls``; null is a value."""
    return enriched.groupBy(*keys, bucket).agg(F.count(F.lit(1)).alias("calls"))


def hours_per_bucket(readings: DataFrame) -> DataFrame:
    """Readings per bucket, as ``hours``: each reading is one hour of exposure."""
    return readings.groupBy("bucket").agg(F.count(F.lit(1)).alias("hours"))


@dataclass(frozen=True)
class LabelFilter:
    """Which label rows a matrix keeps.

    ``only``: keep just these values of ``column``.  ``exclude``: drop these.
    ``drop_null``: drop rows whose label is null.  Matching is exact.
    """

    column: str | None = None
    only: tuple[str, ...] | None = None
    exclude: tuple[str, ...] = field(default_factory=tuple)
    drop_null: bool = False

    def apply(self, df: DataFrame) -> DataFrame:
        if self.column is None:
            return df
        col = F.col(self.column)
        if self.only is not None:
            df = df.filter(col.isin(list(self.only)))
        if self.exclude:
            df = df.filter(~F.coalesce(col.isin(list(self.exclude)), F.lit(False)))
        if self.drop_null:
            df = df.filter(col.isNotNull())
        return df


def long_measure(
    cells: DataFrame,
    hours: DataFrame,
    keys: Sequence[str],
    measure: str,
    shown: Sequence[str],
    labels: LabelFilter = LabelFilter(),
) -> DataFrame:
    """Per-cell measure in long form: ``keys``, ``bucket``, ``value``.

    * ``ratio``: hours in the bucket / calls in the cell; lower is busier.
    * ``zscore``: the ratio standardised across the row's shown buckets,
      sign flipped so positive means busier; also ``mean`` and ``sd``.
    * ``percent``: 100 * calls in the cell / calls in the bucket, the bucket
      total taken over all labels before the label filter.
    """
    if measure == PERCENT:
        totals = Window.partitionBy("bucket")
        cells = cells.withColumn("_total", F.sum("calls").over(totals))
        kept = labels.apply(cells)
        return kept.withColumn("value", F.try_divide(F.col("calls") * 100, F.col("_total")).cast("double"))

    kept = labels.apply(cells)
    side = broadcast_domain(hours.select(F.col("bucket").alias("_hb"), "hours"))
    joined = kept.join(side, kept["bucket"].eqNullSafe(side["_hb"]), "left").drop("_hb")
    ratio = F.try_divide(F.col("hours"), F.col("calls")).cast("double")
    if measure == RATIO:
        return joined.withColumn("value", ratio)
    if measure != ZSCORE:
        raise ValueError(f"unknown measure {measure!r}")
    row = Window.partitionBy(*keys)
    shown_ratio = F.when(F.col("bucket").isin(list(shown)), ratio)
    with_stats = joined.withColumn("_r", shown_ratio).withColumns(
        {MEAN_COL: F.avg("_r").over(row), SD_COL: F.stddev_samp("_r").over(row)}
    )
    score = F.when(F.col(SD_COL) != 0, (F.col(MEAN_COL) - F.col("_r")) / F.col(SD_COL))
    return with_stats.withColumn("value", score)


def pivot_buckets(
    long: DataFrame,
    keys: Sequence[str],
    shown: Sequence[str],
    suffix: str = "",
    extra: Sequence[str] = (),
) -> DataFrame:
    """Spread ``value`` into one column per shown bucket; absent cells are null.

    ``extra`` are per-row columns (constant within a row) carried after the
    bucket columns, such as the z-score mean and deviation.
    """
    wide = long.groupBy(*keys, *extra).pivot("bucket", list(shown)).agg(F.first("value"))
    bucket_cols = [F.col(f"`{b}`").alias(f"{b}{suffix}") for b in shown]
    return wide.select(*keys, *bucket_cols, *extra)


def bucket_matrix(
    cells: DataFrame,
    hours: DataFrame,
    keys: Sequence[str],
    measure: str,
    shown: Sequence[str],
    labels: LabelFilter = LabelFilter(),
) -> DataFrame:
    """The wide matrix of ``measure`` for label ``keys`` over ``shown`` buckets."""
    long = long_measure(cells, hours, keys, measure, shown, labels)
    if measure == ZSCORE:
        return pivot_buckets(long, keys, shown, suffix=SD_SUFFIX, extra=(MEAN_COL, SD_COL))
    return pivot_buckets(long, keys, shown)
