"""Degrees, ten-degree buckets and right-closed interval bins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from heatcall.config import BucketLayout
from heatcall.functions.text import is_plain_decimal


def degree_from_text(text: Column) -> Column:
    """Whole degrees from temperature text, rounded half to even; junk is null.

    ``70.5`` gives 70 and ``69.5`` gives 70.  Text that is not a plain
    decimal number (``M``, ``71F``, ``NaN``, blank) gives null.
    """
    value = F.bround(text.try_cast("double"), 0)
    return F.when(is_plain_decimal(text), value.try_cast("int"))


def _in_layout(degree: Column, layout: BucketLayout) -> Column:
    top = layout.lowest + layout.width * layout.count
    return (degree >= layout.lowest) & (degree < top)


def _bucket_index(degree: Column, layout: BucketLayout) -> Column:
    return F.floor((degree - F.lit(layout.lowest)) / F.lit(layout.width)).cast("int")


def bucket_label(degree: Column, layout: BucketLayout = BucketLayout()) -> Column:
    """Bucket label of a degree, e.g. 73 -> ``70s``; null outside the layout."""
    low = F.lit(layout.lowest) + _bucket_index(degree, layout) * F.lit(layout.width)
    return F.when(_in_layout(degree, layout), F.concat(low.cast("string"), F.lit("s")))


def bucket_order(degree: Column, layout: BucketLayout = BucketLayout()) -> Column:
    """A letter that sorts buckets numerically: ``A`` for the first, ``L`` for the twelfth."""
    letter = F.chr(F.lit(65) + _bucket_index(degree, layout))
    return F.when(_in_layout(degree, layout), letter)


def bucket_sort_key(bucket: Column) -> Column:
    """Numeric lower edge of a bucket label, for sorting ``20s`` before ``100s``."""
    return F.regexp_extract(bucket, r"^(-?[0-9]+)s$", 1).try_cast("int")


def interval_bin(degree: Column, lowest_edge: Column, width: int = 10) -> Column:
    """Right-closed bin label of a degree, the first bin closed on both sides.

    With ``lowest_edge`` 60: 60..70 fall in ``[60,70]``, 71..80 in
    ``(70,80]``.  ``lowest_edge`` is the data's minimum rounded down to a
    multiple of ``width``.
    """
    first_top = lowest_edge + F.lit(width)
    upper = (F.ceil(degree / F.lit(width)) * F.lit(width)).cast("long")
    first = F.concat(
        F.lit("["), lowest_edge.cast("string"), F.lit(","), first_top.cast("string"), F.lit("]")
    )
    later = F.concat(
        F.lit("("), (upper - F.lit(width)).cast("string"), F.lit(","), upper.cast("string"), F.lit("]")
    )
    return F.when(degree <= first_top, first).otherwise(later)
