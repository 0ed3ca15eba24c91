"""Every version of every call, with the time during which it held."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatcall import config as C
from heatcall.operators.audit import gather_versions

# What a call says, as opposed to where and when its record came in.
CONTENT = [c for c in C.RAW_CALL_COLUMNS if c not in ("source_file", "received_at")]
# What is known of a version.
VERSION = ["version", "valid_from", "valid_to", "changed"]


def mark_versions(rows: DataFrame) -> DataFrame:
    """The distinct rows in ``rows`` (raw rows with a number), the last one of each version with what is known of it.

    Versions follow the order of receipt.  A row that says the same as the one before
    it starts none.  ``valid_to`` is null for the last version; ``changed`` names the
    columns that differ from the version before.  These columns, ``version`` and
    ``valid_from`` are null in all other rows.  The rows are shuffled and sorted once.
    """
    gathered, in_order = gather_versions(rows)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def differs(column: str) -> Column:
        return F.when(~F.col(column).eqNullSafe(F.col("_before")[column]), F.lit(column))

    first = F.col("_before").isNull()
    changed = F.when(first, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*map(differs, CONTENT))))
    starts = first | (F.size("_changed") > 0)
    compared = gathered.withColumn("_before", F.lag(F.struct(*CONTENT)).over(in_order)).withColumn("_changed", changed)
    begun = compared.withColumn("_start", F.when(starts, F.struct(F.col("received_at").alias("valid_from"), F.col("_changed").alias("changed"))))
    after = F.lead(F.struct("source_file", "received_at", F.col("_start").isNotNull().alias("starts"))).over(in_order)
    known = begun.select(
        *rows.columns,
        after.alias("_after"),
        F.count("_start").over(so_far).cast("int").alias("_version"),
        F.last("_start", ignorenulls=True).over(so_far).alias("_start"),
    )
    ends = F.col("_after").isNull() | F.col("_after.starts")
    # Equal rows follow each other, and the last of them stays.
    again = ~ends & (F.col("_after.source_file").eqNullSafe(F.col("source_file"))) & F.col("_after.received_at").eqNullSafe(F.col("received_at"))
    marks = {"version": F.col("_version"), "valid_from": F.col("_start.valid_from"), "valid_to": F.col("_after.received_at"), "changed": F.col("_start.changed")}
    return known.filter(~again).select(*rows.columns, *[F.when(ends, value).alias(name) for name, value in marks.items()])


def marked_versions(marked: DataFrame) -> DataFrame:
    """The versions among rows from ``mark_versions``, where these lie."""
    return marked.filter(F.col("version").isNotNull()).select(*CONTENT, *VERSION)


def version_history(rows: DataFrame) -> DataFrame:
    """One row per version of each incident number in ``rows``; see ``mark_versions``."""
    return marked_versions(mark_versions(rows))


def calls_as_of(history: DataFrame, moment: datetime) -> DataFrame:
    """The version of each call that held at ``moment``; calls received later are absent."""
    at = F.lit(moment).cast("timestamp_ntz")
    return history.filter((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(*CONTENT)
