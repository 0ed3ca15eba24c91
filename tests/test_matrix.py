"""The matrix operator on a worked example, plus bins and adjusted shares."""

from __future__ import annotations

import pytest

from heatcall import config as C
from heatcall.operators import summaries
from heatcall.operators.matrix import PERCENT, RATIO, ZSCORE, LabelFilter, bucket_matrix

SHOWN = C.DEFAULT.matrix_buckets

# Calls in the 60s, 70s and 80s buckets, which hold 4, 6 and 2 hours.
CALLS = {
    "Asthma": (1, 3, 2),
    "Cardiac Arrest": (2, 3, 1),
    "Hyperthermia": (0, 0, 4),
    "Other": (1, 2, 1),
}
HOURS = [("60s", 4), ("70s", 6), ("80s", 2), (None, 7)]


def _cells(spark, extra=()):
    rows = [
        (label, bucket, n)
        for label, counts in CALLS.items()
        for bucket, n in zip(("60s", "70s", "80s"), counts)
        if n
    ]
    return spark.createDataFrame(rows + list(extra), f"{C.GROUP} string, bucket string, calls long")


def _matrix(spark, measure, labels=LabelFilter(), extra=()):
    hours = spark.createDataFrame(HOURS, "bucket string, hours long")
    rows = bucket_matrix(_cells(spark, extra), hours, [C.GROUP], measure, SHOWN, labels).collect()
    return {r[C.GROUP]: r for r in rows}


def test_ratio_is_hours_over_calls_and_null_without_calls(spark):
    got = _matrix(spark, RATIO, LabelFilter(C.GROUP, exclude=(C.OTHER,), drop_null=True))
    assert set(got) == {"Asthma", "Cardiac Arrest", "Hyperthermia"}
    assert (got["Asthma"]["60s"], got["Asthma"]["70s"], got["Asthma"]["80s"]) == (4.0, 2.0, 1.0)
    assert (got["Hyperthermia"]["60s"], got["Hyperthermia"]["80s"]) == (None, 0.5)
    assert got["Asthma"]["0s"] is None


def test_negated_zscores_over_shown_buckets(spark):
    got = _matrix(spark, ZSCORE)
    asthma = got["Asthma"]
    assert asthma["call_to_temp_ratio_mean"] == pytest.approx(2.333333, abs=1e-6)
    assert asthma["call_to_temp_ratio_sd"] == pytest.approx(1.527525, abs=1e-6)
    assert [asthma[f"{b}_sd"] for b in ("60s", "70s", "80s")] == pytest.approx([-1.091089, 0.218218, 0.872872], abs=1e-6)
    cardiac = got["Cardiac Arrest"]
    assert cardiac["call_to_temp_ratio_sd"] == 0
    assert [cardiac[f"{b}_sd"] for b in ("60s", "70s", "80s")] == [None, None, None]
    heat = got["Hyperthermia"]
    assert heat["call_to_temp_ratio_mean"] == 0.5 and heat["call_to_temp_ratio_sd"] is None
    assert [got["Other"][f"{b}_sd"] for b in ("60s", "70s", "80s")] == pytest.approx([-1.0, 0.0, 1.0])


def test_percent_uses_bucket_totals_over_all_labels(spark):
    got = _matrix(spark, PERCENT, LabelFilter(C.GROUP, only=("Asthma", "Hyperthermia")))
    assert set(got) == {"Asthma", "Hyperthermia"}
    assert (got["Asthma"]["60s"], got["Asthma"]["70s"], got["Asthma"]["80s"]) == (25.0, 37.5, 25.0)
    assert (got["Hyperthermia"]["60s"], got["Hyperthermia"]["80s"]) == (None, 50.0)


def test_label_seen_only_in_hidden_buckets_gets_a_row_of_nulls(spark):
    got = _matrix(spark, RATIO, extra=[("Frostbite", None, 2), ("Heatstroke", "110s", 1)])
    for label in ("Frostbite", "Heatstroke"):
        assert [got[label][b] for b in SHOWN] == [None] * len(SHOWN)


def test_interval_bins_with_strict_and_lenient_sums(spark):
    # (degree, condition calls, all calls), expanded to one row per call.
    spec = [(60, 1, 4), (65, 1, 6), (70, 1, 10), (71, 0, 5), (80, 2, 5), (81, 1, 3)]
    rows = []
    for degree, cond, total in spec:
        rows += [("Asthma", degree)] * cond + [("Fall", degree)] * (total - cond)
    enriched = spark.createDataFrame(rows, f"{C.IMPRESSION} string, degree int")
    got = {r.bins: r for r in summaries.condition_percent_by_bin(enriched, "Asthma").collect()}
    assert [(b, got[b].condition_cases_strict, got[b].condition_cases, got[b].total_cases, got[b].percent_condition)
            for b in ("[60,70]", "(70,80]", "(80,90]")] == [
        ("[60,70]", 3, 3, 20, 15.0),
        ("(70,80]", None, 2, 10, 20.0),
        ("(80,90]", 1, 1, 3, 33.33),
    ]


def test_the_general_matrix_takes_the_care_category(spark, small_dir):
    from heatcall import config as C
    from heatcall.plans import reports

    got = reports.exposure_matrix(spark, small_dir, keys=(C.CARE_CATEGORY_COL,))
    assert got.columns[0] == C.CARE_CATEGORY_COL and got.count() > 0
