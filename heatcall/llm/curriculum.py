"""Mix sources to target weights that change over the course of training.

Each source has a weight at the start and at the end of training and changes
evenly between them.  The integral of its weight gives its share of all tokens.
A document's place in its source's running total of tokens, looked up in the
inverse of that integral, is its position in training, from 0 to 1.

A source may be repeated up to ``max_repeats`` times; what it can't give is shared
among the others by weight.  Documents are taken whole, in the order of a hash of
their key, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatcall.llm.exact_copies import shuffle_partitions

# Weight at the start and at the end, dealt to the sources in order of name.
SCHEDULES = ((7.5, 2.5), (2.0, 2.0), (0.5, 1.5))
MAX_REPEATS = 3


def source_targets(sizes: DataFrame, schedules: Sequence[tuple[float, float]] = SCHEDULES, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` and ``tilt`` to one row for each ``source`` with its ``source_size``.

    The targets add up to all sizes.  The windows below hold one row for each source.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    starts, ends = (F.array(*(F.lit(float(s[i])) for s in schedules)) for i in (0, 1))
    start, end = (F.get(a, turn % len(schedules)) for a in (starts, ends))
    weighed = sizes.select("*", ((start + end) / 2).alias("weight"), ((end - start) / (end + start)).alias("tilt"))
    cap = max_repeats * F.col("source_size")
    by_room = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = F.coalesce(F.sum(cap).over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    after = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    # Tokens for each unit of weight if all sources with less room are at their cap.
    levels = weighed.withColumn("level", (F.sum("source_size").over(everything) - before) / after)
    level = F.max(F.when(F.col("level") * F.col("weight") <= cap, F.col("level"))).over(everything)
    return levels.select("source", "source_size", "tilt", F.least(cap.cast("double"), level * F.col("weight")).alias("target"))


def position(demand: Column, tilt: Column) -> Column:
    """When a source whose weight is ``1 + tilt * (2 t - 1)`` has given the share ``demand``."""
    return 2 * demand / ((1 - tilt) + F.sqrt((1 - tilt) * (1 - tilt) + 4 * tilt * demand))


def plan_mixture(
    docs: DataFrame,
    size: Column,
    key: str = "doc_id",
    source: str = "source",
    schedules: Sequence[tuple[float, float]] = SCHEDULES,
    max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """When, and how often, each document is used.

    Returns ``row`` (the input row), ``size``, ``source_size``, ``target``,
    ``taken`` (tokens used, repeats counted) and ``positions``, one for each use.
    A null source is a source of its own.  A document without tokens has size 0.

    The running totals of a source add up blocks of hashes, so that no task needs
    all rows of a source.
    """
    blocks = 4 * shuffle_partitions(docs)
    row = F.struct("*")
    rows = docs.select(row.alias("row"), F.col(source).alias("source"), size.cast("long").alias("size"), F.xxhash64(key).alias("hash"))
    rows = rows.withColumn("block", F.floor((F.col("hash") / 2.0**64 + 0.5) * blocks))
    summed = rows.groupBy("source", "block").agg(F.sum("size").alias("block_size"))
    targets = source_targets(summed.groupBy("source").agg(F.sum("block_size").alias("source_size")), schedules, max_repeats)
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = summed.select("source", "block", F.coalesce(F.sum("block_size").over(earlier), F.lit(0)).alias("start"))
    b, t = starts.alias("b"), targets.alias("t")
    bases = b.join(t, F.col("b.source").eqNullSafe(F.col("t.source"))).select("b.*", "source_size", "target", "tilt").alias("p")

    inside = Window.partitionBy("source", "block").orderBy("hash", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rows.withColumn("within", F.sum("size").over(inside) - F.col("size") / 2).alias("r")
    joined = placed.join(bases, F.col("r.source").eqNullSafe(F.col("p.source")) & (F.col("r.block") == F.col("p.block")))
    # The middle of the document in its source's running total.
    middle = F.col("start") + F.col("within")
    uses = F.col("target") / F.greatest("source_size", F.lit(1))
    whole = F.floor(uses)
    copies = (whole + (middle <= (uses - whole) * F.col("source_size")).cast("int")).cast("int")

    def used_at(use: Column) -> Column:
        demand = (use * F.col("source_size") + middle) / F.greatest("target", F.lit(1.0))
        return position(F.least(demand, F.lit(1.0)), F.col("tilt"))

    positions = F.when(copies > 0, F.transform(F.sequence(F.lit(0), copies - 1), used_at))
    return joined.select(
        "row", "size", "source_size", "target", (copies * F.col("size")).alias("taken"),
        F.coalesce(positions, F.array().cast("array<double>")).alias("positions"),
    )


def in_training_order(plan: DataFrame) -> DataFrame:
    """The documents of a plan, once for each use, sorted by position over all partitions."""
    uses = plan.select("row", F.explode("positions").alias("position"))
    return uses.orderBy("position").select("row.*")
