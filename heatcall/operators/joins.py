"""Broadcast only what has a proven size bound.

``F.broadcast`` makes Spark ship a table to every task whatever its size.
These helpers add the hint only when a caller-supplied upper bound on the
row count is below a limit; otherwise Spark plans a shuffle join (or
adaptive execution converts it at run time from measured sizes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Value lists are configuration; anything above this is not a lookup table.
LOOKUP_MAX_ROWS = 1_000_000


def broadcast_within(df: DataFrame, row_bound: int, max_rows: int) -> DataFrame:
    """``df`` with a broadcast hint when ``row_bound <= max_rows``.

    ``row_bound`` must be an upper bound on ``df``'s rows, e.g. the row count
    of the table ``df`` was filtered or deduplicated from.
    """
    return F.broadcast(df) if row_bound <= max_rows else df


def broadcast_domain(df: DataFrame) -> DataFrame:
    """Broadcast a table whose rows are bounded by construction.

    For tables keyed by a small closed domain, such as one row per
    temperature bucket (at most thirteen) or a single summary row.
    """
    return F.broadcast(df)
