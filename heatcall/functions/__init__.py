"""Column expressions: every function takes and returns ``Column`` objects.

They compile to built-in Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from heatcall.functions.buckets import bucket_label, bucket_order, degree_from_text, interval_bin
from heatcall.functions.text import digits_only, is_plain_decimal
from heatcall.functions.times import (
    parse_arrival,
    parse_reading_time,
    snap_legacy,
    snap_nearest,
    with_minute,
)

__all__ = [
    "bucket_label",
    "bucket_order",
    "degree_from_text",
    "digits_only",
    "interval_bin",
    "is_plain_decimal",
    "parse_arrival",
    "parse_reading_time",
    "snap_legacy",
    "snap_nearest",
    "with_minute",
]
