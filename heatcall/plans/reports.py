"""The study's reports, each a job of ``(spark, data_dir)`` returning a DataFrame.

``data_dir`` holds ``ems_calls``, ``weather_readings`` and ``value_lists``
as Parquet.  Reports use the historical (``legacy``) snapping rule unless
their name ends in ``_nearest``.  Parameters with defaults reproduce the
published study; pass others to study another condition or area.
"""

from __future__ import annotations

from datetime import timedelta
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatcall import config as C
from heatcall.operators import (
    adjusted, audit, cleaning, cube, enrich, error_margins, heat_waves, series, spelling, summaries, temperature_effect, turning_temperature,
)
from heatcall.operators.matrix import PERCENT, RATIO, ZSCORE, LabelFilter
from heatcall.plans.study import Study

COPD = "COPD (Emphysema/Chronic Bronchitis)"
HEART = "Heart/circulatory"
ASTHMA = "Asthma"
STEMI = "Chest Pain - STEMI"
# The care categories compared by area.
CARE_FOCUS = (ASTHMA, COPD, HEART)

WITHOUT_OTHER = dict(exclude=(C.OTHER,), drop_null=True)


# ---- cleaned and enriched stages -------------------------------------------------


def clean_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient calls in the study area with times, reading keys and labels."""
    return Study.load(spark, data_dir).calls


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-degree hourly readings with a time key and a ten-degree bucket."""
    return Study.load(spark, data_dir).readings


def enrich_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned call with the temperature of its reading hour (historical rule)."""
    return Study.load(spark, data_dir).enriched(C.LEGACY)


def enrich_calls_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned call with the temperature of the nearest minute-54 reading."""
    return Study.load(spark, data_dir).enriched(C.NEAREST)


def enrich_calls_closest_reading(spark: SparkSession, data_dir: str, within: timedelta = timedelta(hours=1)) -> DataFrame:
    """Each cleaned call with the reading closest to its arrival, taken at any minute."""
    study = Study.load(spark, data_dir)
    readings = cleaning.timed_degrees(study.tables.readings, study.cfg)
    return enrich.enrich_closest(study.calls, readings, within, study.tables.readings_rows, study.cfg)


def care_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched calls with a care category merging the heart groups."""
    return Study.load(spark, data_dir).care_enriched()


def quarantine_call_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw call records unusable for the study, each with its first failing reason."""
    study = Study.load(spark, data_dir)
    return cleaning.quarantine_calls(study.tables.calls, study.lists, study.cfg)


def quarantine_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw readings unusable as an hourly temperature, each with its first failing reason."""
    study = Study.load(spark, data_dir)
    return cleaning.quarantine_readings(study.tables.readings, study.cfg)


# ---- matrices ----------------------------------------------------------------------


def _matrix(spark, data_dir, keys, measure, labels, mode=C.LEGACY, shown=None) -> DataFrame:
    return Study.load(spark, data_dir).matrix(list(keys), measure, labels, shown=shown, mode=mode)


def ratio_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours of exposure per call by condition group and bucket, without Other."""
    return _matrix(spark, data_dir, [C.GROUP], RATIO, LabelFilter(C.GROUP, **WITHOUT_OTHER))


def ratio_by_group_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``ratio_by_group``, with calls matched to their nearest reading."""
    return _matrix(spark, data_dir, [C.GROUP], RATIO, LabelFilter(C.GROUP, **WITHOUT_OTHER), C.NEAREST)


def zscore_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negated z-scores of each group's ratios across buckets, Other and null included."""
    return _matrix(spark, data_dir, [C.GROUP], ZSCORE, LabelFilter())


def zscore_by_group_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``zscore_by_group``, with calls matched to their nearest reading."""
    return _matrix(spark, data_dir, [C.GROUP], ZSCORE, LabelFilter(), C.NEAREST)


def ratio_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours of exposure per call by condition category and bucket, without Other."""
    return _matrix(spark, data_dir, [C.CATEGORY_COL], RATIO, LabelFilter(C.CATEGORY_COL, **WITHOUT_OTHER))


def zscore_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negated z-scores of each category's ratios, without Other."""
    return _matrix(spark, data_dir, [C.CATEGORY_COL], ZSCORE, LabelFilter(C.CATEGORY_COL, **WITHOUT_OTHER))


def ratio_by_impression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours of exposure per call by raw impression, dropping only the label Other."""
    return _matrix(spark, data_dir, [C.IMPRESSION], RATIO, LabelFilter(C.IMPRESSION, **WITHOUT_OTHER))


def zscore_by_impression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negated z-scores by raw impression, dropping only the label Other."""
    return _matrix(spark, data_dir, [C.IMPRESSION], ZSCORE, LabelFilter(C.IMPRESSION, **WITHOUT_OTHER))


def percent_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's share of every bucket's calls, Other and null included."""
    return _matrix(spark, data_dir, [C.CATEGORY_COL], PERCENT, LabelFilter())


def percent_by_category_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``percent_by_category``, with calls matched to their nearest reading."""
    return _matrix(spark, data_dir, [C.CATEGORY_COL], PERCENT, LabelFilter(), C.NEAREST)


def percent_by_group(spark: SparkSession, data_dir: str, groups: Sequence[str] = (ASTHMA,)) -> DataFrame:
    """Chosen groups' share of every bucket's calls, over buckets 0s to 90s."""
    study = Study.load(spark, data_dir)
    labels = LabelFilter(C.GROUP, only=tuple(groups))
    return study.matrix([C.GROUP], PERCENT, labels, shown=study.cfg.percent_buckets)


def percent_all_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """A control row labelled ``all``: 100 in every bucket that has calls."""
    study = Study.load(spark, data_dir)
    rows = study.enriched().withColumn(C.GROUP, F.lit("all"))
    return study.matrix([C.GROUP], PERCENT, shown=study.cfg.percent_buckets, enriched=rows)


def ratio_by_zip_group(spark: SparkSession, data_dir: str, group: str = COPD) -> DataFrame:
    """Hours per call by postal code and bucket for one condition group."""
    labels = LabelFilter(C.GROUP, only=(group,))
    return _matrix(spark, data_dir, ["zipcode", C.GROUP], RATIO, labels)


def ratio_by_zip_category(spark: SparkSession, data_dir: str, category: str = HEART) -> DataFrame:
    """Hours per call by postal code and bucket for one condition category."""
    labels = LabelFilter(C.CATEGORY_COL, only=(category,))
    return _matrix(spark, data_dir, ["zipcode", C.CATEGORY_COL], RATIO, labels)


def _care_matrix(spark, data_dir, zips: Sequence[str] | None) -> DataFrame:
    study = Study.load(spark, data_dir)
    rows = study.care_enriched()
    if zips is not None:
        rows = rows.filter(F.col("zipcode").isin(list(zips)))
    labels = LabelFilter(C.CARE_CATEGORY_COL, only=CARE_FOCUS)
    return study.matrix(["zipcode", C.CARE_CATEGORY_COL], RATIO, labels, enriched=rows)


def ratio_by_zip_care_category(spark: SparkSession, data_dir: str, zips: Sequence[str] = ("21201",)) -> DataFrame:
    """Hours per call by bucket for asthma, COPD and heart care in chosen areas."""
    return _care_matrix(spark, data_dir, zips)


def care_category_matrix_all_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours per call by bucket for asthma, COPD and heart care in every area."""
    return _care_matrix(spark, data_dir, None)


# ---- counts and summaries ------------------------------------------------------------


def hours_per_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours of exposure at each whole degree."""
    return summaries.hours_by_degree(Study.load(spark, data_dir).readings)


def hours_per_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours of exposure in each bucket, numeric order, null last."""
    return summaries.hours_by_bucket(Study.load(spark, data_dir).readings)


def calls_per_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched calls at each whole degree."""
    return summaries.calls_by_degree(Study.load(spark, data_dir).enriched())


def calls_per_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched calls in each bucket, numeric order, null last."""
    return summaries.calls_by_bucket(Study.load(spark, data_dir).enriched())


def condition_counts_by_bucket(spark: SparkSession, data_dir: str, group: str = ASTHMA) -> DataFrame:
    """One condition group's calls per bucket."""
    return summaries.condition_counts_by_bucket(Study.load(spark, data_dir).enriched(), group)


def condition_counts_by_degree(spark: SparkSession, data_dir: str, impression: str = ASTHMA) -> DataFrame:
    """Calls with one impression per whole degree, without the fault degree 1."""
    study = Study.load(spark, data_dir)
    return summaries.condition_counts_by_degree(study.enriched(), impression, study.cfg.invalid_degrees)


def condition_percent_by_bin(spark: SparkSession, data_dir: str, impression: str = ASTHMA) -> DataFrame:
    """An impression's share of calls in right-closed ten-degree bins."""
    return summaries.condition_percent_by_bin(Study.load(spark, data_dir).enriched(), impression)


def condition_counts_by_zip(spark: SparkSession, data_dir: str, impression: str = STEMI) -> DataFrame:
    """Calls with one impression per postal code."""
    return summaries.condition_counts_by_zip(Study.load(spark, data_dir).enriched(), impression)


def condition_summary(
    spark: SparkSession, data_dir: str, condition: str = ASTHMA, keys: Sequence[str] = ("zipcode",)
) -> DataFrame:
    """Per area: mean degree, condition calls, all calls and the condition's fraction."""
    return summaries.condition_summary(Study.load(spark, data_dir).enriched(), condition, keys)


def summary_by_disposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean degree and call volume per patient disposition."""
    return summaries.summary_by_disposition(Study.load(spark, data_dir).enriched())


def summary_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call volume and mean degree per month of year."""
    return summaries.summary_by_month(Study.load(spark, data_dir).enriched())


def overall_ratio_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours, calls and hours per call for every bucket: the matrices' denominators."""
    study = Study.load(spark, data_dir)
    return summaries.overall_ratio_by_bucket(study.enriched(), study.readings)


def approx_degree_quantiles_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of call degree per condition group."""
    return summaries.degree_quantiles(Study.load(spark, data_dir).enriched(), [C.GROUP])


def condition_spread_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each group's calls per bucket as a share of the group's own calls."""
    enriched = Study.load(spark, data_dir).enriched()
    return summaries.share_within(enriched, [C.GROUP, "bucket"], [C.GROUP])


def condition_mix_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each group's calls per postal code as a share of the area's calls."""
    enriched = Study.load(spark, data_dir).enriched()
    return summaries.share_within(enriched, ["zipcode", C.GROUP], ["zipcode"])


def impression_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct impression, group and category combinations with their calls."""
    return summaries.label_inventory(Study.load(spark, data_dir).enriched())


# ---- join coverage -----------------------------------------------------------------


def calls_without_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned calls that the temperature join loses."""
    study = Study.load(spark, data_dir)
    return enrich.calls_without_reading(
        study.calls, study.readings, C.LEGACY, study.tables.readings_rows, study.cfg.broadcast_max_rows
    )


def unmatched_calls_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lost calls per incident date text."""
    lost = calls_without_reading(spark, data_dir)
    return lost.groupBy("incident_date").agg(F.count(F.lit(1)).alias("calls"))


def readings_without_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned readings whose hour received no cleaned call."""
    study = Study.load(spark, data_dir)
    return enrich.readings_without_calls(study.calls, study.readings, C.LEGACY)


def join_loss_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls kept and lost by the temperature join, in one row."""
    study = Study.load(spark, data_dir)
    return enrich.join_loss(
        study.calls, study.readings, C.LEGACY, study.tables.readings_rows, study.cfg.broadcast_max_rows
    )


def readings_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned readings per calendar year: the station's coverage."""
    return summaries.readings_per_year(Study.load(spark, data_dir).readings)


def readings_with_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading times holding more than one cleaned reading."""
    return summaries.readings_with_conflicts(Study.load(spark, data_dir).readings)


def recover_lost_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched calls, and those without a reading at their day's mean degree."""
    study = Study.load(spark, data_dir)
    return enrich.recover_lost_calls(study.calls, study.readings, study.tables.readings_rows, study.cfg)


def repair_impression_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned calls with one spelling per condition; the original is kept beside it."""
    study = Study.load(spark, data_dir)
    return spelling.repair_impressions(study.calls, study.lists)


def heat_wave_excess_calls(
    spark: SparkSession, data_dir: str, hot_degree: int = 90, least_days: int = 3
) -> DataFrame:
    """Each heat wave's calls per condition category, against what is usual for the month."""
    study = Study.load(spark, data_dir)
    return heat_waves.excess_calls(study.calls, study.readings, hot_degree, least_days)


def temperature_effect_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each condition category's calls follow the temperature, season and time of week held equal."""
    study = Study.load(spark, data_dir)
    return temperature_effect.effect_by_category(study.calls, study.readings, study.cfg.reading_minute)


def turning_temperature_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The degree at which each condition category's calls per hour turn, and the slopes around it."""
    study = Study.load(spark, data_dir)
    return turning_temperature.turn_by_category(study.enriched(C.NEAREST), study.readings)


def ratio_error_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell of ``ratio_by_group`` with its calls, hours and standard error."""
    study = Study.load(spark, data_dir)
    labels = LabelFilter(C.GROUP, **WITHOUT_OTHER)
    return error_margins.ratio_error_margins(study.enriched(), study.readings, C.GROUP, study.cfg.matrix_buckets, labels)


def call_counts_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls and hours per call for every label level, area and bucket at once."""
    study = Study.load(spark, data_dir)
    return cube.with_measures(cube.counts_cube(study.enriched(), study.lists), study.hours)


# ---- audits and the hourly series ----------------------------------------------------


def duplicate_incident_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident numbers carried by several raw records, with how they differ."""
    return audit.duplicate_incident_numbers(Study.load(spark, data_dir).tables.calls)


def ingest_audit_by_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw extract: rows, exact repeats, blank and repeated incident numbers."""
    return audit.audit_extracts(Study.load(spark, data_dir).tables.calls)


def merge_call_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of every incident, from all extracts' rows."""
    return audit.current_versions(Study.load(spark, data_dir).tables.calls)


def fill_missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly series with gaps filled by the day's mean degree."""
    study = Study.load(spark, data_dir)
    return series.fill_missing_hours(study.readings, study.cfg.reading_minute)


# ---- adjusted percentages and the general matrix -------------------------------------


def exposure_adjusted_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each group's share of its calls per bucket over the bucket's share of hours."""
    study = Study.load(spark, data_dir)
    return adjusted.exposure_adjusted_share(study.enriched(), study.readings, C.GROUP)


def standardized_ratio_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed over temperature-expected calls per postal code and group, times 100."""
    study = Study.load(spark, data_dir)
    buckets = [*study.cfg.buckets.labels, None]
    return adjusted.standardized_ratio_by_area(study.enriched(), C.GROUP, "zipcode", buckets)


def exposure_matrix(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = (C.GROUP,),
    measure: str = RATIO,
    only: Sequence[str] | None = None,
    exclude: Sequence[str] = (C.OTHER,),
    drop_null: bool = True,
    shown: Sequence[str] | None = None,
    mode: str = C.LEGACY,
) -> DataFrame:
    """Any matrix: ``ratio``, ``zscore`` or ``percent`` by any label keys.

    The label filter applies to the last key; ``shown`` picks the bucket
    columns and ``mode`` the snapping rule.  The defaults give the flagship
    ``ratio_by_group``.
    """
    labels = LabelFilter(keys[-1], tuple(only) if only is not None else None, tuple(exclude), drop_null)
    return _matrix(spark, data_dir, list(keys), measure, labels, mode, list(shown) if shown else None)
