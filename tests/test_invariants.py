"""Laws the reports obey on the real test tables."""

from __future__ import annotations

import statistics

import pytest
from pyspark.sql import functions as F

from heatcall import config as C
from heatcall.plans import reports
from heatcall.plans.study import Study
from heatcall.sources.tables import StudyTables

SHOWN = C.DEFAULT.matrix_buckets


def test_percent_columns_total_one_hundred(spark, small_dir):
    rows = reports.percent_by_category(spark, small_dir).collect()
    for b in SHOWN:
        values = [r[b] for r in rows if r[b] is not None]
        if values:
            assert sum(values) == pytest.approx(100.0)


def test_ratio_times_calls_is_hours(spark, small_dir):
    study = Study.load(spark, small_dir)
    hours = {r.bucket: r.hours for r in reports.hours_per_bucket(spark, small_dir).collect()}
    cells = {(r[C.GROUP], r.bucket): r.calls for r in study.enriched().groupBy(C.GROUP, "bucket").count().withColumnRenamed("count", "calls").collect()}
    for row in reports.ratio_by_group(spark, small_dir).collect():
        for b in SHOWN:
            if row[b] is not None:
                assert row[b] * cells[(row[C.GROUP], b)] == pytest.approx(hours[b])


def test_zscores_have_mean_zero_and_unit_deviation(spark, small_dir):
    for row in reports.zscore_by_group(spark, small_dir).collect():
        scores = [row[f"{b}_sd"] for b in SHOWN if row[f"{b}_sd"] is not None]
        if len(scores) >= 2:
            assert statistics.fmean(scores) == pytest.approx(0.0, abs=1e-9)
            assert statistics.stdev(scores) == pytest.approx(1.0)


def test_nearest_readings_lie_within_thirty_minutes(spark, small_dir):
    enriched = reports.enrich_calls_nearest(spark, small_dir)
    gap = F.abs(F.unix_timestamp(F.col("arrive_time").cast("timestamp")) - F.unix_timestamp(F.col("temp_time_nearest").cast("timestamp")))
    assert enriched.agg(F.max(gap)).collect()[0][0] <= 30 * 60


def test_join_loss_partitions_the_calls(spark, small_dir):
    loss = reports.join_loss_summary(spark, small_dir).collect()[0]
    assert loss.calls == loss.matched + loss.unmatched
    assert reports.calls_without_reading(spark, small_dir).count() == loss.unmatched
    assert reports.enrich_calls(spark, small_dir).count() == loss.enriched_rows >= loss.matched


def test_repartitioning_the_input_changes_nothing(spark, small_dir):
    study = Study.load(spark, small_dir)
    base = sorted((tuple(r) for r in study.matrix([C.GROUP], "ratio").collect()), key=repr)
    tables = study.tables
    spread = Study(StudyTables(tables.calls.repartition(13), tables.readings.repartition(5), tables.lists))
    assert sorted((tuple(r) for r in spread.matrix([C.GROUP], "ratio").collect()), key=repr) == base
