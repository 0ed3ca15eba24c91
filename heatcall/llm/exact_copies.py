"""Exact deduplication by sorting texts by content.

Texts are dealt to ranges of their first characters and a digest, with splitters
that Spark samples, and sorted there by their whole content.  Equal texts are then
neighbours, which are compared in full.  Splitting on short keys keeps the sample
small however long the texts are.

A text with so many copies that they would fill a task is dealt over several
ranges; the winners of those parts, a few rows, are compared once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PREFIX_CHARS = 8


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def sort_copies(docs: DataFrame, order: list[Column], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Put each input row beside its copies, and number them by ``order``.

    Returns ``row`` (the input row), ``splits`` (over how many parts its copies
    are dealt), and of the row's part: ``keep_id``, ``group_size`` and ``first``.
    """
    rows = docs.select(F.struct("*").alias("row"))
    content = F.coalesce(F.col(f"row.`{text}`"), F.lit(""))
    rows = rows.withColumn("digest", F.xxhash64(content))
    # At most twice as many texts as partitions can have this many copies each.
    share = max(1, docs.count() // (2 * shuffle_partitions(docs)))
    large = rows.groupBy("digest").count().filter(F.col("count") > share).select("digest", F.ceil(F.col("count") / share).alias("splits"))
    rows = (
        rows.join(F.broadcast(large), "digest", "left")
        .withColumn("splits", F.coalesce("splits", F.lit(1)))
        .withColumn("part", F.pmod(F.xxhash64(F.col(f"row.`{key}`")), F.col("splits")))
        .withColumn("prefix", F.substring(content, 1, PREFIX_CHARS))
        .repartitionByRange("prefix", "digest", "splits", "part")
    )
    copies = Window.partitionBy("prefix", "digest", "splits", "part", content).orderBy(*order)
    whole = copies.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return rows.select(
        "row",
        "splits",
        F.first(F.col(f"row.`{key}`")).over(whole).alias("keep_id"),
        F.count("*").over(whole).alias("group_size"),
        (F.row_number().over(copies) == 1).alias("first"),
    )


def preference(key: str, keep: str) -> list[Column]:
    """Order in which copies are preferred: by identifier, null last."""
    column = F.col(f"row.`{key}`")
    return [column.desc_nulls_last() if keep == "largest" else column.asc_nulls_last()]


def find_copies(docs: DataFrame, keep: str = "smallest", key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row, which of its copies stays.

    Returns the key, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    Null texts count as empty.  Of rows that repeat a key and its text, one stays.
    """
    ordered = sort_copies(docs.select(key, text), preference(key, keep), key, text)
    digest = F.sha2(F.coalesce(F.col(f"row.`{text}`"), F.lit("")), 256)
    # A table of small rows: both the result and the comparison of parts read it.
    found = ordered.select(F.col(f"row.`{key}`").alias(key), "splits", "keep_id", "group_size", "first", digest.alias("text_sha256")).checkpoint()
    best = F.max("keep_id") if keep == "largest" else F.min("keep_id")
    # At most a few parts of each large group, so a few rows for each partition.
    merged = (
        found.filter("splits > 1 and first").groupBy("text_sha256").agg(best.alias("best_id"), F.sum("group_size").alias("total"))
    )
    joined = found.join(F.broadcast(merged), "text_sha256", "left")
    parted = F.col("total").isNotNull()
    keep_id = F.when(parted, F.col("best_id")).otherwise(F.col("keep_id"))
    return joined.select(
        key,
        keep_id.alias("keep_id"),
        F.coalesce("total", "group_size").alias("group_size"),
        (F.col("first") & F.col("keep_id").eqNullSafe(keep_id)).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame, keep: str = "smallest", key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``find_copies`` keeps, with all their columns."""
    order = preference(key, keep)
    winners = sort_copies(docs, order, key, text).filter("first").select("row", "splits")
    again = Window.partitionBy(F.coalesce(F.col(f"row.`{text}`"), F.lit(""))).orderBy(*order)
    merged = winners.filter("splits > 1").withColumn("n", F.row_number().over(again)).filter("n = 1")
    return winners.filter("splits = 1").select("row").union(merged.select("row")).select("row.*")
