"""Counts of calls for every label level, area and temperature bucket at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatcall import config as C
from heatcall.operators import matrix
from heatcall.operators.joins import broadcast_domain
from heatcall.operators.labels import Lists, add_care_category

ALL = "all"
# Level -> the label column that it counts by.
LEVELS = {"impression": C.IMPRESSION, "group": C.GROUP, "category": C.CATEGORY_COL, "care_category": C.CARE_CATEGORY_COL}


def counts_cube(enriched: DataFrame, lists: Lists) -> DataFrame:
    """``level``, ``label``, ``zipcode``, ``citywide``, ``bucket`` and ``calls``.

    Each call counts at every level (``all`` has the label ``all``), for its area and,
    with a null ``zipcode``, citywide.  Null labels and buckets are values of their own.
    One aggregation makes all of them: calls are first counted by their finest cell on
    each executor, and only those cells are repeated for the levels and areas.
    """
    cells = add_care_category(matrix.cell_counts(enriched, ["zipcode", C.IMPRESSION, C.GROUP, C.CATEGORY_COL]), lists)
    labels = list(LEVELS.values())
    sets = [[*area, *label, "bucket"] for area in (["zipcode"], []) for label in ([], *([c] for c in labels))]
    grouped = cells.groupingSets(sets, "zipcode", *labels, "bucket").agg(
        F.sum("calls").alias("calls"), F.grouping("zipcode").alias("_no_area"), *[F.grouping(c).alias(f"_no_{level}") for level, c in LEVELS.items()]
    )
    level, label = F.lit(ALL), F.lit(ALL)
    for name, column in LEVELS.items():
        level = F.when(F.col(f"_no_{name}") == 0, F.lit(name)).otherwise(level)
        label = F.when(F.col(f"_no_{name}") == 0, F.col(column)).otherwise(label)
    return grouped.select(level.alias("level"), label.alias("label"), "zipcode", (F.col("_no_area") == 1).alias("citywide"), "bucket", "calls")


def with_measures(cube: DataFrame, hours: DataFrame) -> DataFrame:
    """The cube with ``hours``, ``hours_per_call`` and ``percent`` of the area's calls in the bucket."""
    here = Window.partitionBy("citywide", "zipcode", "bucket")
    total = F.sum(F.when(F.col("level") == ALL, F.col("calls"))).over(here)
    side = broadcast_domain(hours.select(F.col("bucket").alias("_hb"), "hours"))
    joined = cube.withColumn("_total", total).join(side, cube["bucket"].eqNullSafe(side["_hb"]), "left")
    return joined.select(
        "level",
        "label",
        "zipcode",
        "bucket",
        "calls",
        "hours",
        (F.col("hours") / F.col("calls")).alias("hours_per_call"),
        (100 * F.col("calls") / F.col("_total")).alias("percent"),
    )
