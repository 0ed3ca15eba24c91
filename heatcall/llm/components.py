"""Connected components of a graph that is a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _lowest(links: DataFrame) -> DataFrame:
    """Each link with the lowest of ``a`` and the nodes linked to it."""
    return links.join(links.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "a")


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``label``, the lowest id of its component, for every linked node.

    ``links`` has the columns ``a`` and ``b``.  Every round moves links to lower
    nodes, first from larger neighbours, then from smaller ones (Kiveris et al.),
    until all nodes hang on the lowest; rounds grow with the logarithm of the
    longest chain.  Links stay in tables and are saved after each round.
    """
    found = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while True:
        both = found.union(found.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _lowest(both).filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a != b")
        # A node hangs on its own lowest neighbour too.
        down = larger.union(both.groupBy("a").agg(F.min("b").alias("b")).filter("a > b")).distinct()
        smaller = _lowest(down)
        moved = (
            smaller.select(F.col("b").alias("a"), F.col("low").alias("b")).union(smaller.select("a", F.col("low").alias("b"))).filter("a != b").distinct().checkpoint()
        )
        changed = not moved.exceptAll(found).isEmpty()
        found = moved
        if not changed:
            break
    labels = found.select(F.col("a").alias("id"), F.col("b").alias("label"))
    return labels.union(labels.select(F.col("label").alias("id"), "label").distinct())
