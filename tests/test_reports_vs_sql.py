"""Every report against its reference SQL, run in DuckDB over the same tables."""

from __future__ import annotations

import math
import os
from datetime import datetime

import duckdb
import pytest

from heatcall.plans import jobs, reports
from heatcall.plans import reference_sql as sql

TABLES = ("ems_calls", "weather_readings", "value_lists")

REPORTS = {
    "clean_calls": reports.clean_calls,
    "clean_readings": reports.clean_readings,
    "enrich_calls": reports.enrich_calls,
    "enrich_calls_nearest": reports.enrich_calls_nearest,
    "care_categories": reports.care_categories,
    "call_counts_cube": reports.call_counts_cube,
    "call_version_history": jobs.call_version_history,
    "ratio_error_margins": reports.ratio_error_margins,
    "quarantine_call_records": reports.quarantine_call_records,
    "quarantine_readings": reports.quarantine_readings,
    "ratio_by_group": reports.ratio_by_group,
    "ratio_by_group_nearest": reports.ratio_by_group_nearest,
    "zscore_by_group": reports.zscore_by_group,
    "zscore_by_group_nearest": reports.zscore_by_group_nearest,
    "ratio_by_category": reports.ratio_by_category,
    "zscore_by_category": reports.zscore_by_category,
    "ratio_by_impression": reports.ratio_by_impression,
    "zscore_by_impression": reports.zscore_by_impression,
    "percent_by_category": reports.percent_by_category,
    "percent_by_category_nearest": reports.percent_by_category_nearest,
    "percent_by_group": reports.percent_by_group,
    "percent_all_calls": reports.percent_all_calls,
    "ratio_by_zip_group": reports.ratio_by_zip_group,
    "ratio_by_zip_category": reports.ratio_by_zip_category,
    "ratio_by_zip_care_category": reports.ratio_by_zip_care_category,
    "care_category_matrix_all_zips": reports.care_category_matrix_all_zips,
    "hours_per_degree": reports.hours_per_degree,
    "hours_per_bucket": reports.hours_per_bucket,
    "calls_per_degree": reports.calls_per_degree,
    "calls_per_bucket": reports.calls_per_bucket,
    "condition_counts_by_bucket": reports.condition_counts_by_bucket,
    "condition_counts_by_degree": reports.condition_counts_by_degree,
    "condition_percent_by_bin": reports.condition_percent_by_bin,
    "condition_counts_by_zip": reports.condition_counts_by_zip,
    "condition_summary": reports.condition_summary,
    "summary_by_disposition": reports.summary_by_disposition,
    "summary_by_month": reports.summary_by_month,
    "overall_ratio_by_bucket": reports.overall_ratio_by_bucket,
    "condition_spread_by_group": reports.condition_spread_by_group,
    "condition_mix_by_zip": reports.condition_mix_by_zip,
    "impression_labels": reports.impression_labels,
    "calls_without_reading": reports.calls_without_reading,
    "unmatched_calls_by_date": reports.unmatched_calls_by_date,
    "readings_without_calls": reports.readings_without_calls,
    "join_loss_summary": reports.join_loss_summary,
    "readings_per_year": reports.readings_per_year,
    "readings_with_conflicts": reports.readings_with_conflicts,
    "duplicate_incident_numbers": reports.duplicate_incident_numbers,
    "ingest_audit_by_extract": reports.ingest_audit_by_extract,
    "merge_call_amendments": reports.merge_call_amendments,
    "fill_missing_hours": reports.fill_missing_hours,
    "exposure_matrix": reports.exposure_matrix,
    "export_study_csvs": jobs.export_study_csvs,
    "resume_study_from_checkpoint": jobs.resume_study_from_checkpoint,
    "exposure_adjusted_share": reports.exposure_adjusted_share,
    "standardized_ratio_by_zip": reports.standardized_ratio_by_zip,
}

# Reports whose SQL is listed under another name.
SQL_FOR = {
    "exposure_adjusted_share": sql.EXPOSURE_ADJUSTED_SHARE,
    "standardized_ratio_by_zip": sql.STANDARDIZED_RATIO_BY_ZIP,
}

# Reports whose row order is part of their result.
ORDERED = {"hours_per_degree", "hours_per_bucket", "calls_per_degree", "calls_per_bucket",
           "condition_counts_by_degree", "summary_by_month", "readings_per_year"}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if v is not None and hasattr(v, "as_integer_ratio") and not isinstance(v, (bool, int)):
        return round(float(v), 6)
    return v


def _rows(rows, ordered):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return out if ordered else sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def _close(a, b):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        for p, q in zip(x, y):
            if isinstance(p, float) and isinstance(q, float):
                if abs(p - q) > 1e-6 * max(1.0, abs(q)):
                    return False
            elif p != q:
                return False
    return True


def _duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"no test data at {path}")
    return path


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_reference_sql(spark, folder, name):
    df = REPORTS[name](spark, folder)
    rel = _duck(folder).sql(SQL_FOR.get(name) or sql.BY_QUERY[name])
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    ordered = name in ORDERED
    got, want = _rows(df.collect(), ordered), _rows(rel.fetchall(), ordered)
    assert _close(got, want), f"{name}: {len(got)} rows vs {len(want)}; first diff " + next(
        (f"{x} != {y}" for x, y in zip(got, want) if x != y), "in length"
    )
