"""One spelling per condition label, and typing errors put right."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatcall import config as C
from heatcall.operators.joins import broadcast_within
from heatcall.operators.labels import Lists, add_group_and_category


def label_key(text: Column) -> Column:
    """What spellings of one label share: case, kind of dash and white space don't count."""
    hyphens = F.translate(F.lower(text), "\u2013\u2014", "--")
    return F.trim(F.regexp_replace(hyphens, r"(?U)\s+", " "))


def standard_spellings(calls: DataFrame, lists: Lists) -> DataFrame:
    """``spelling`` and ``standard`` for each impression that isn't spelled as it should be.

    A label's standard is its spelling in the taxonomy, else the one most calls have;
    among equals, the first in code-point order.
    """
    used = calls.filter(F.col(C.IMPRESSION).isNotNull()).groupBy(F.col(C.IMPRESSION).alias("spelling")).agg(F.count("*").alias("calls"))
    taxonomy = lists.lists.filter(F.col("list_name").isin(C.OTHER_IMPRESSION, C.CATEGORY))
    listed = taxonomy.select(F.col("value").alias("spelling"), F.lit(None).cast("long").alias("calls"))
    # Nulls sort first, so a listed spelling comes before all others.
    preference = F.struct(-F.col("calls"), F.col("spelling"))
    standard = used.union(listed).groupBy(label_key(F.col("spelling")).alias("key")).agg(F.min(preference)["spelling"].alias("standard"))
    keyed = used.select("spelling", label_key(F.col("spelling")).alias("key"))
    return keyed.join(standard, "key").filter("spelling != standard").select("spelling", "standard")


def repair_impressions(calls: DataFrame, lists: Lists) -> DataFrame:
    """Cleaned calls with standard impressions, and groups and categories to match.

    ``raw_impression`` keeps the impression as it was.  Null stays null.
    """
    repairs = standard_spellings(calls, lists).checkpoint()
    repairs = broadcast_within(repairs, repairs.count(), lists.max_rows)
    joined = calls.join(repairs, F.col(C.IMPRESSION) == F.col("spelling"), "left")
    repaired = joined.withColumns(
        {"raw_impression": F.col(C.IMPRESSION), C.IMPRESSION: F.coalesce("standard", C.IMPRESSION)}
    ).drop(C.GROUP, C.CATEGORY_COL)
    return add_group_and_category(repaired, lists).select(*C.CLEAN_CALL_COLUMNS, "raw_impression")


def _fragments(key: Column) -> Column:
    """A label and what is left of it without one of its characters.

    Labels one typing error apart share a fragment.
    """
    without = F.transform(F.sequence(F.lit(1), F.length(key)), lambda i: F.concat(F.substring(key, F.lit(1), i - 1), F.substring(key, i + 1, F.length(key))))
    return F.array_distinct(F.array_append(without, key))


def _one_error_apart(a: Column, b: Column) -> Column:
    """A character missing, added or replaced, or two neighbours swapped."""

    def swapped(i: Column) -> Column:
        pair = F.concat(F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)))
        return F.concat(F.substring(a, F.lit(1), i - 1), pair, F.substring(a, i + 2, F.length(a))) == b

    places = F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1)))
    return (F.levenshtein(a, b) == 1) | ((F.length(a) == F.length(b)) & F.exists(places, swapped))


def typing_errors(calls: DataFrame, lists: Lists) -> DataFrame:
    """What each impression among the calls can mean.

    Returns ``typed_impression``, its ``calls``, ``candidates`` (how many labels of the
    study's lists it can be), those labels as ``options``, and ``corrected``, the label
    if there is just one.  Labels are compared by ``label_key``.  A label that is listed
    has itself as its one candidate.
    """
    used = calls.filter(F.col(C.IMPRESSION).isNotNull()).groupBy(F.col(C.IMPRESSION).alias("typed_impression")).agg(F.count("*").alias("calls"))
    # Used twice below; saved, the labels are counted in one pass over the calls.
    used = used.withColumn("typed_key", label_key(F.col("typed_impression"))).checkpoint()
    values = lists.lists.filter(F.col("list_name").isin(C.OTHER_IMPRESSION, C.CATEGORY)).select("value")
    # Spellings of one key are one label; a typed one of them stays as it is.
    listed = values.groupBy(label_key(F.col("value")).alias("key")).agg(F.min("value").alias("value"), F.collect_set("value").alias("spellings"))
    listed = listed.filter("key != ''")
    longest = broadcast_within(listed.agg(F.max(F.length("key")).alias("longest")), 1, lists.max_rows)
    equal = used.join(broadcast_within(listed, lists.row_bound, lists.max_rows), F.col("typed_key") == F.col("key"), "left")
    same = F.when(F.array_contains("spellings", F.col("typed_impression")), F.col("typed_impression")).otherwise(F.col("value"))
    equal = equal.select("typed_impression", "calls", "typed_key", same.alias("same"))
    # Only labels short enough to be one error away are cut into fragments.
    strays = equal.filter("same is null").join(longest, F.length("typed_key") <= F.col("longest") + 1)
    strays = strays.select("typed_impression", "typed_key", F.explode(_fragments(F.col("typed_key"))).alias("fragment"))
    parts = listed.select("key", "value", F.explode(_fragments(F.col("key"))).alias("fragment"))
    met = strays.join(parts, "fragment").select("typed_impression", "typed_key", "key", "value").distinct()
    near = met.filter(_one_error_apart(F.col("typed_key"), F.col("key"))).groupBy("typed_impression").agg(F.sort_array(F.collect_set("value")).alias("near"))
    options = F.coalesce(F.when(F.col("same").isNotNull(), F.array("same")), "near", F.array().cast("array<string>"))
    found = equal.join(near, "typed_impression", "left").select("typed_impression", "calls", F.size(options).alias("candidates"), options.alias("options"))
    return found.withColumn("corrected", F.when(F.col("candidates") == 1, F.get("options", F.lit(0))))


def correct_typing_errors(calls: DataFrame, errors: DataFrame, lists: Lists) -> DataFrame:
    """Cleaned calls with the labels that ``typing_errors`` found, and groups and categories to match.

    ``typed_impression`` keeps the label as typed, and ``candidates`` says how many
    listed labels it can be; it is only changed if there is just one.
    """
    known = errors.select(F.col("typed_impression").alias("_typed"), "candidates", "corrected")
    joined = calls.join(broadcast_within(known, known.count(), lists.max_rows), F.col(C.IMPRESSION) == F.col("_typed"), "left")
    corrected = joined.withColumns(
        {"typed_impression": F.col(C.IMPRESSION), C.IMPRESSION: F.coalesce("corrected", C.IMPRESSION), "candidates": F.coalesce("candidates", F.lit(0))}
    ).drop(C.GROUP, C.CATEGORY_COL)
    return add_group_and_category(corrected, lists).select(*C.CLEAN_CALL_COLUMNS, "typed_impression", "candidates")
