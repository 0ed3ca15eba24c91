"""Text cleanup expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, optional fraction: the only temperature text accepted.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def digits_only(col: Column) -> Column:
    """Strip every character that is not an ASCII digit; null stays null.

    ``MD 21201`` becomes ``21201`` and ``21201-1234`` becomes the nine
    digits ``212011234``: nothing is truncated.
    """
    return F.regexp_replace(col, "[^0-9]+", "")


def is_plain_decimal(col: Column) -> Column:
    """True when the text is a plain decimal number such as ``-4`` or ``70.5``.

    Text such as ``M``, ``71F``, ``NaN``, ``1e3`` or the empty string is
    rejected, which a bare cast would accept or fail on.
    """
    return col.rlike(PLAIN_DECIMAL)
