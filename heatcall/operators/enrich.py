"""Giving each call the temperature of its reading hour.

Snapping every call to the reading grid turns the nearest-reading lookup
into an equi-join on a timestamp key, so Spark never needs a range or
nested-loop join.  One station's readings are small (about 8,800 a year),
so they are broadcast to the calls behind a row bound; the calls are never
shuffled.  Above the bound Spark plans a shuffle join on the time key, whose
hottest key is one hour's calls.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatcall import config as C
from heatcall.config import DEFAULT, StudyConfig
from heatcall.functions import bucket_label, bucket_order
from heatcall.functions.times import with_minute
from heatcall.operators.joins import broadcast_within

_RT = "_reading_time"

# Stands in for a missing call key.  Reading times fall on whole minutes and
# this has a seconds part, so it never matches a reading.  With it the join
# key cannot be null, and Catalyst adds no not-null filter for it, a filter
# it would otherwise push into the scan with the whole time parser inlined.
# Whole minutes are added to it, different ones for different calls, so that a
# shuffle join does not send all calls without a key to one task.
_NO_KEY = "0001-01-01 00:00:01"
_NO_KEY_MINUTES = 100_000


def call_key(key: Column | str) -> Column:
    """A call's time key for joins: never null, and never equal to a reading's if it is missing."""
    key = F.col(key) if isinstance(key, str) else key
    minutes = F.pmod(F.xxhash64(C.IMPRESSION, "zipcode"), F.lit(_NO_KEY_MINUTES)).cast("int")
    return F.coalesce(key, F.lit(_NO_KEY).cast("timestamp_ntz") + F.make_dt_interval(mins=minutes))


def _reading_side(readings: DataFrame, row_bound: int, max_rows: int) -> DataFrame:
    side = readings.filter(F.col("reading_time").isNotNull()).select(
        F.col("reading_time").alias(_RT), *C.READING_CARRIED_COLUMNS
    )
    return broadcast_within(side, row_bound, max_rows)


def enrich(
    calls: DataFrame,
    readings: DataFrame,
    mode: str = C.LEGACY,
    row_bound: int = 0,
    max_rows: int = C.DEFAULT.broadcast_max_rows,
) -> DataFrame:
    """Pair each call with every reading at its snapped time.

    ``mode`` picks the key: ``legacy`` (the historical one-day-back rule) or
    ``nearest``.  Calls without a reading drop out, a call whose hour holds
    two readings appears twice, and null keys never match.  ``row_bound`` is
    an upper bound on the readings' rows that licenses broadcasting them.
    """
    key = C.SNAP_KEYS[mode]
    side = _reading_side(readings, row_bound, max_rows)
    joined = calls.join(side, call_key(key) == F.col(_RT), "inner")
    return joined.select(*C.ENRICHED_COLUMNS)


def closest_spans(readings: DataFrame, within: timedelta) -> DataFrame:
    """For each reading time the span of times that are closest to it.

    ``readings`` has ``reading_time`` and ``degree``.  A span begins just after
    ``_after`` and ends with ``_until``; it reaches at most ``within`` from the reading,
    and a time halfway between two readings belongs to the earlier one.  Spans don't
    overlap.  Of several readings at one time the lowest degree counts.
    """
    times = readings.groupBy("reading_time").agg(F.min("degree").alias("degree"))
    # Only readings up to twice as far away limit a span, so the readings are dealt to
    # periods, each with copies of the readings close before and after it.
    days = 1 + 4 * within // timedelta(days=1)
    reach = F.lit(2 * within)

    def period_of(time: Column) -> Column:
        return F.floor(F.date_diff(F.to_date(time), F.lit("1970-01-01").cast("date")) / days)

    own = period_of(F.col("reading_time"))
    periods = F.array_distinct(F.array(period_of(F.col("reading_time") - reach), own, period_of(F.col("reading_time") + reach)))
    dealt = times.withColumn("_own", own).withColumn("_period", F.explode(periods))
    order = Window.partitionBy("_period").orderBy("reading_time")
    time, earlier, later = F.col("reading_time"), F.lag("reading_time").over(order), F.lead("reading_time").over(order)
    allowed, moment = F.lit(within), F.lit(timedelta(microseconds=1))
    spans = dealt.select(
        "*",
        F.greatest(earlier + (time - earlier) / 2, time - allowed - moment).alias("_after"),
        F.least(time + (later - time) / 2, time + allowed).alias("_until"),
    )
    return spans.filter(F.col("_period") == F.col("_own")).drop("_period", "_own")


def enrich_closest(
    calls: DataFrame,
    readings: DataFrame,
    within: timedelta = timedelta(hours=1),
    row_bound: int = 0,
    cfg: StudyConfig = DEFAULT,
) -> DataFrame:
    """Every call with the reading closest to its arrival, before or after it.

    ``readings`` has ``reading_time`` and ``degree``, taken at any minute.  Each call
    comes back once; without an arrival time, or a reading at most ``within`` away, its
    reading is null.  As the readings' spans don't overlap, a call is in one at most, so
    nothing has to be sorted or ranked among the calls: spans and calls meet by hour.
    """
    spans = closest_spans(readings, within)
    hours = F.sequence(with_minute(F.col("_after"), 0), with_minute(F.col("_until"), 0), F.lit(timedelta(hours=1)))
    side = broadcast_within(spans.withColumn("_hour", F.explode(hours)), row_bound, cfg.broadcast_max_rows)
    arrival = F.col("arrive_time")
    met = (call_key(with_minute(arrival, 0)) == F.col("_hour")) & (arrival > F.col("_after")) & (arrival <= F.col("_until"))
    return calls.join(side, met, "left").select(
        *C.CLEAN_CALL_COLUMNS,
        "reading_time",
        "degree",
        bucket_label(F.col("degree"), cfg.buckets).alias("bucket"),
        bucket_order(F.col("degree"), cfg.buckets).alias("bucket_order"),
    )


def recover_lost_calls(calls: DataFrame, readings: DataFrame, row_bound: int = 0, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Enriched calls (historical rule) plus the calls that ``enrich`` loses, marked ``filled``.

    A filled call takes the mean degree of all readings on the date of its key,
    rounded half to even; without such readings, or without a key, its degree and
    bucket are null.  One pass over the calls serves both kinds.
    """
    key = F.col(C.SNAP_KEYS[C.LEGACY])
    side = _reading_side(readings, row_bound, cfg.broadcast_max_rows).drop("bucket", "bucket_order")
    days = readings.groupBy(F.to_date("reading_time").alias("_day")).agg(F.bround(F.avg("degree")).cast("int").alias("_mean"))
    joined = calls.join(side, call_key(C.SNAP_KEYS[C.LEGACY]) == F.col(_RT), "left").join(
        broadcast_within(days, row_bound, cfg.broadcast_max_rows), F.to_date(key) == F.col("_day"), "left"
    )
    filled = joined.withColumn("filled", F.col(_RT).isNull()).withColumn("degree", F.coalesce("degree", "_mean"))
    return filled.select(
        *C.CLEAN_CALL_COLUMNS,
        "degree",
        bucket_label(F.col("degree"), cfg.buckets).alias("bucket"),
        bucket_order(F.col("degree"), cfg.buckets).alias("bucket_order"),
        "filled",
    )


def reading_times(readings: DataFrame) -> DataFrame:
    """Distinct non-null reading times with how many readings each holds."""
    return (
        readings.filter(F.col("reading_time").isNotNull())
        .groupBy(F.col("reading_time").alias(_RT))
        .agg(F.count(F.lit(1)).alias("_readings"))
    )


def calls_without_reading(
    calls: DataFrame,
    readings: DataFrame,
    mode: str = C.LEGACY,
    row_bound: int = 0,
    max_rows: int = C.DEFAULT.broadcast_max_rows,
) -> DataFrame:
    """Calls that no reading matches, null keys included; repeats stay."""
    key = C.SNAP_KEYS[mode]
    times = broadcast_within(reading_times(readings).select(_RT), row_bound, max_rows)
    return calls.join(times, F.col(key) == F.col(_RT), "left_anti")


def readings_without_calls(calls: DataFrame, readings: DataFrame, mode: str = C.LEGACY) -> DataFrame:
    """Readings whose time equals no call's key, null times included.

    Call keys are deduplicated first (partial aggregation on each executor),
    so only distinct hours cross the network, never call rows.
    """
    key = C.SNAP_KEYS[mode]
    call_hours = calls.select(call_key(key).alias(_RT)).distinct()
    # Compared null-safely, call keys need no not-null filter, which Catalyst would push
    # into the scan of the calls with the whole time parser inlined.
    return readings.join(call_hours, F.col("reading_time").eqNullSafe(F.col(_RT)), "left_anti")


def join_loss(
    calls: DataFrame,
    readings: DataFrame,
    mode: str = C.LEGACY,
    row_bound: int = 0,
    max_rows: int = C.DEFAULT.broadcast_max_rows,
) -> DataFrame:
    """One row: calls, matched, unmatched, unmatched_share, enriched_rows.

    A single pass over the calls: each call looks up how many readings its
    hour holds, and a global aggregate sums partial counts.
    """
    key = C.SNAP_KEYS[mode]
    times = broadcast_within(reading_times(readings), row_bound, max_rows)
    looked_up = calls.select(key).join(times, F.col(key) == F.col(_RT), "left")
    totals = looked_up.agg(
        F.count(F.lit(1)).alias("calls"),
        F.count(F.col(_RT)).alias("matched"),
        F.coalesce(F.sum("_readings"), F.lit(0)).cast("long").alias("enriched_rows"),
    )
    return totals.select(
        "calls",
        "matched",
        (F.col("calls") - F.col("matched")).alias("unmatched"),
        F.try_divide(F.col("calls") - F.col("matched"), F.col("calls")).cast("double").alias("unmatched_share"),
        "enriched_rows",
    )
