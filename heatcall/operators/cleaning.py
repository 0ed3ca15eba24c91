"""Cleaning of raw call records and raw station readings.

Both cleaners first *annotate* every raw row with the first reason it is
unusable, then split: cleaned rows go on, and the quarantine lists the rest
with their reason.  Clean table and quarantine therefore never disagree.
Cleaning calls is a single narrow stage (filters, expressions and broadcast
joins against the value lists); cleaning readings adds one shuffle for the
row deduplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatcall import config as C
from heatcall.config import DEFAULT, StudyConfig
from heatcall.functions import (
    bucket_label,
    bucket_order,
    degree_from_text,
    digits_only,
    parse_arrival,
    parse_reading_time,
    snap_legacy,
    snap_nearest,
)
from heatcall.operators.labels import Lists, add_group_and_category, flag_membership

# Quarantine reasons, in the order they are tested.
EXCLUDED_DISPOSITION = "excluded_disposition"
INCOMPLETE = "incomplete"
OUTSIDE_STUDY_AREA = "outside_study_area"
UNPARSED_TIME = "unparsed_time"
NOT_HOURLY = "not_hourly"
BAD_TEMPERATURE = "bad_temperature"


def _true(pred: Column) -> Column:
    """A predicate that counts only when true: null counts as false."""
    return F.coalesce(pred, F.lit(False))


def incomplete_call(df: DataFrame) -> Column:
    """Blank arrival time, incident number, impression or zipcode, or a null date.

    Null text other than the date does not count: a null impression stays.
    """
    blank = (
        (F.col("arrived_on_scene_time") == "")
        | (F.col("incident_number") == "")
        | (F.col(C.IMPRESSION) == "")
        | (F.col("zipcode") == "")
    )
    return _true(blank) | F.col("incident_date").isNull()


def annotate_calls(raw: DataFrame, lists: Lists, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Raw calls plus ``zip_digits``, ``arrive_time``, ``reason`` and ``usable``.

    ``reason`` is the first of ``excluded_disposition``, ``incomplete``,
    ``outside_study_area`` and ``unparsed_time`` that applies, or null for a
    usable call.  ``usable`` says whether cleaning keeps the row: calls with
    ``unparsed_time`` are kept, with a null time.
    """
    disposition = F.col("destination_patient_disposition")
    df = raw.withColumn("zip_digits", digits_only(F.col("zipcode")))
    df = flag_membership(df, disposition, lists, C.EXCLUDED_DISPOSITION, "_excluded")
    df = flag_membership(df, F.col("zip_digits"), lists, C.STUDY_ZIP, "_in_study")
    df = df.withColumn("arrive_time", parse_arrival(F.col("incident_date"), F.col("arrived_on_scene_time")))
    excluded = disposition.isNull() | F.col("_excluded")
    incomplete = incomplete_call(df)
    outside = ~F.col("_in_study")
    reason = (
        F.when(excluded, F.lit(EXCLUDED_DISPOSITION))
        .when(incomplete, F.lit(INCOMPLETE))
        .when(outside, F.lit(OUTSIDE_STUDY_AREA))
        .when(F.col("arrive_time").isNull(), F.lit(UNPARSED_TIME))
    )
    # Whether cleaning keeps the row; it does not depend on the parsed time,
    # so filtering on it never evaluates the parser.
    usable = ~(excluded | incomplete | outside)
    return df.withColumns({"reason": reason, "usable": usable}).drop("_excluded", "_in_study")


def label_calls(annotated: DataFrame, lists: Lists, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Annotated calls plus their reading-time keys, condition group and category."""
    keyed = annotated.withColumns(
        {
            "temp_time_legacy": snap_legacy(F.col("arrive_time"), cfg.reading_minute, cfg.switch_minute),
            "temp_time_nearest": snap_nearest(F.col("arrive_time"), cfg.reading_minute, cfg.switch_minute),
        }
    )
    return add_group_and_category(keyed, lists)


def finish_calls(annotated: DataFrame, lists: Lists, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Cleaned calls from annotated ones: keys, labels and the output columns."""
    labelled = label_calls(annotated.filter(F.col("usable")), lists, cfg)
    return labelled.withColumn("zipcode", F.col("zip_digits")).select(*C.CLEAN_CALL_COLUMNS)


def clean_calls(raw: DataFrame, lists: Lists, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Patient calls in the study area with arrival time, reading keys and labels.

    Drops calls whose disposition is null or excluded, incomplete calls and
    calls outside the study ZIP codes; keeps calls whose time does not parse,
    with null times.  Repeated rows stay repeated.
    """
    return finish_calls(annotate_calls(raw, lists, cfg), lists, cfg)


def quarantine_calls(raw: DataFrame, lists: Lists, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Raw calls that cleaning drops or keeps without a time, with the reason."""
    annotated = annotate_calls(raw, lists, cfg)
    return annotated.filter(F.col("reason").isNotNull()).select(*C.RAW_CALL_COLUMNS, "reason")


def annotate_readings(raw: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Raw readings plus ``degree``, ``reading_time``, ``reason`` and ``usable``.

    ``reason`` is the first of ``not_hourly`` (the time lacks ``:54``),
    ``bad_temperature`` (no plain number, or a fault value such as 1) and
    ``unparsed_time`` that applies, or null.  ``usable`` says whether
    cleaning keeps the row; readings with an unparsed time are kept.
    """
    minute_tag = f":{cfg.reading_minute:02d}"
    df = raw.withColumns(
        {
            "degree": degree_from_text(F.col("TEMPERATURE")),
            "reading_time": parse_reading_time(F.col("DATE"), F.col("TIME")),
        }
    )
    not_hourly = ~_true(F.col("TIME").contains(minute_tag))
    bad_degree = F.col("degree").isNull() | F.col("degree").isin(list(cfg.invalid_degrees))
    reason = (
        F.when(not_hourly, F.lit(NOT_HOURLY))
        .when(bad_degree, F.lit(BAD_TEMPERATURE))
        .when(F.col("reading_time").isNull(), F.lit(UNPARSED_TIME))
    )
    return df.withColumns({"reason": reason, "usable": ~(not_hourly | bad_degree)})


def clean_readings(raw: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Whole-degree hourly readings with a minute-precision key and a bucket.

    Rows equal in station, date, time, degree and report type count once;
    two readings at one time with different degrees both stay, and each row
    is one hour of exposure.
    """
    annotated = annotate_readings(raw, cfg)
    kept = annotated.filter(F.col("usable"))
    bucketed = kept.withColumns(
        {
            "bucket": bucket_label(F.col("degree"), cfg.buckets),
            "bucket_order": bucket_order(F.col("degree"), cfg.buckets),
        }
    )
    return bucketed.select(*C.CLEAN_READING_COLUMNS).distinct()


def timed_degrees(raw: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """``reading_time`` and ``degree`` of every sound reading, whatever minute it was taken."""
    sound = F.col("reading_time").isNotNull() & F.col("degree").isNotNull() & ~F.col("degree").isin(list(cfg.invalid_degrees))
    return annotate_readings(raw, cfg).filter(sound).select("reading_time", "degree")


def quarantine_readings(raw: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Raw readings that cleaning drops or keeps without a time, with the reason."""
    annotated = annotate_readings(raw, cfg)
    return annotated.filter(F.col("reason").isNotNull()).select(*C.RAW_READING_COLUMNS, "reason")
