"""Allow-lists and label taxonomies, applied as joins against ``value_lists``.

The lists are a table rather than literals in code, so a study can change
its area or taxonomy without a release.  Each list is joined to the calls
with a broadcast hash join when the value-list table is small enough, which
keeps the calls where they are: no shuffle of call rows.  Matching is exact
and case-sensitive; a null label never matches and passes through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatcall import config as C
from heatcall.operators.joins import LOOKUP_MAX_ROWS, broadcast_within


class Lists:
    """The value-list table plus the bound that licenses broadcasting it."""

    def __init__(self, lists: DataFrame, row_bound: int, max_rows: int = LOOKUP_MAX_ROWS):
        self.lists = lists
        self.row_bound = row_bound
        self.max_rows = max_rows

    def entries(self, name: str) -> DataFrame:
        """``value`` and ``target`` of one list, hinted for broadcast when bounded."""
        df = self.lists.filter(F.col("list_name") == name).select("value", "target")
        return broadcast_within(df, self.row_bound, self.max_rows)


def flag_membership(df: DataFrame, key: Column, lists: Lists, name: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``key`` is a value of list ``name``.

    A left join with a marker column, so the caller can both filter on the
    flag and report it; each value occurs once per list, so no row is
    duplicated.
    """
    marker = f"_{flag}_value"
    entries = lists.entries(name).select(F.col("value").alias(marker))
    joined = df.join(entries, key == F.col(marker), "left")
    return joined.withColumn(flag, F.col(marker).isNotNull()).drop(marker)


def map_through(df: DataFrame, key: str, lists: Lists, name: str, out: str) -> DataFrame:
    """Add ``out``: the list's target for ``key`` when listed, else ``key`` itself.

    Null keys stay null.  This is the category and care-category taxonomy.
    """
    value, target = f"_{out}_value", f"_{out}_target"
    entries = lists.entries(name).select(F.col("value").alias(value), F.col("target").alias(target))
    joined = df.join(entries, F.col(key) == F.col(value), "left")
    label = F.when(F.col(value).isNotNull(), F.col(target)).otherwise(F.col(key))
    return joined.withColumn(out, label).drop(value, target)


def add_group_and_category(df: DataFrame, lists: Lists) -> DataFrame:
    """Add the condition group and category of each call.

    Group: ``Other`` for impressions on the ``other_impression`` list, else
    the impression.  Category: the group's ``category`` target when listed,
    else the group.
    """
    flagged = flag_membership(df, F.col(C.IMPRESSION), lists, C.OTHER_IMPRESSION, "_is_other")
    grouped = flagged.withColumn(
        C.GROUP, F.when(F.col("_is_other"), F.lit(C.OTHER)).otherwise(F.col(C.IMPRESSION))
    ).drop("_is_other")
    return map_through(grouped, C.GROUP, lists, C.CATEGORY, C.CATEGORY_COL)


def add_care_category(df: DataFrame, lists: Lists) -> DataFrame:
    """Add the care category: heart groups merged, asthma and COPD kept apart."""
    return map_through(df, C.GROUP, lists, C.CARE_CATEGORY, C.CARE_CATEGORY_COL)
