"""The study's matrices made together from one table of counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatcall import config as C
from heatcall.operators import cube, matrix
from heatcall.operators.cube import ALL
from heatcall.operators.matrix import PERCENT, RATIO, ZSCORE, LabelFilter
from heatcall.plans import reports

LEVEL_OF = {ALL: ALL, **{column: level for level, column in cube.LEVELS.items()}}
_CARE = LabelFilter(C.CARE_CATEGORY_COL, only=reports.CARE_FOCUS)


def _named(column: str) -> LabelFilter:
    return LabelFilter(column, **reports.WITHOUT_OTHER)


# Report, label column, measure, labels kept, and the postal codes of matrices by area.
CITY_WIDE, EVERY_AREA = None, ()
MATRICES = [
    ("ratio_by_group", C.GROUP, RATIO, _named(C.GROUP), CITY_WIDE),
    ("ratio_by_category", C.CATEGORY_COL, RATIO, _named(C.CATEGORY_COL), CITY_WIDE),
    ("ratio_by_impression", C.IMPRESSION, RATIO, _named(C.IMPRESSION), CITY_WIDE),
    ("zscore_by_group", C.GROUP, ZSCORE, LabelFilter(), CITY_WIDE),
    ("zscore_by_category", C.CATEGORY_COL, ZSCORE, _named(C.CATEGORY_COL), CITY_WIDE),
    ("zscore_by_impression", C.IMPRESSION, ZSCORE, _named(C.IMPRESSION), CITY_WIDE),
    ("percent_by_category", C.CATEGORY_COL, PERCENT, LabelFilter(), CITY_WIDE),
    ("percent_by_group", C.GROUP, PERCENT, LabelFilter(C.GROUP, only=(reports.ASTHMA,)), CITY_WIDE),
    ("percent_all_calls", ALL, PERCENT, LabelFilter(), CITY_WIDE),
    ("ratio_by_zip_group", C.GROUP, RATIO, LabelFilter(C.GROUP, only=(reports.COPD,)), EVERY_AREA),
    ("ratio_by_zip_category", C.CATEGORY_COL, RATIO, LabelFilter(C.CATEGORY_COL, only=(reports.HEART,)), EVERY_AREA),
    ("ratio_by_zip_care_category", C.CARE_CATEGORY_COL, RATIO, _CARE, ("21201",)),
]

# Matrices that show ten buckets; the others show eleven.
TEN_BUCKETS = ("percent_by_group", "percent_all_calls")


def all_matrices(study) -> DataFrame:
    """Every cell of ``MATRICES``: ``report``, ``zipcode``, ``label``, ``bucket``, ``value``.

    The calls are read and counted once, by ``counts_cube``, and each matrix picks its
    level and areas from those counts.
    """
    counts = cube.counts_cube(study.enriched(), study.lists).checkpoint()
    hours = study.hours.checkpoint()

    def cells(report: str, label: str, measure: str, kept: LabelFilter, areas: tuple[str, ...] | None) -> DataFrame:
        rows = counts.filter((F.col("level") == LEVEL_OF[label]) & (F.col("citywide") == (areas is CITY_WIDE)))
        if areas:
            rows = rows.filter(F.col("zipcode").isin(list(areas)))
        shown = study.cfg.percent_buckets if report in TEN_BUCKETS else study.cfg.matrix_buckets
        long = matrix.long_measure(rows.withColumnRenamed("label", label), hours, ["zipcode", label], measure, shown, kept)
        return long.filter(F.col("bucket").isin(shown) & F.col("value").isNotNull()).select(
            F.lit(report).alias("report"), "zipcode", F.col(label).alias("label"), "bucket", "value"
        )

    return reduce(DataFrame.union, [cells(*row) for row in MATRICES])
