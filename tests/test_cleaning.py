"""Cleaning rules for calls and readings, on small hand-made tables."""

from __future__ import annotations

from datetime import datetime

from heatcall import config as C
from heatcall.operators import cleaning, enrich
from heatcall.operators.labels import add_care_category

from .helpers import call, calls_df, lists, reading, readings_df


def test_call_filters_and_reasons(spark):
    rows = [
        call(number="ok"),
        call(number="blank-impression", impression=""),
        call(number="null-impression", impression=None),
        call(number="null-date", date=None),
        call(number="excluded", disposition="No Patient Found"),
        call(number="blank-disposition", disposition=""),
        call(number="null-disposition", disposition=None),
        call(number="prefixed-zip", zipcode="MD 21201"),
        call(number="zip-plus-four", zipcode="21201-1234"),
        call(number="outside", zipcode="21204"),
        call(number="null-zip", zipcode=None),
        call(number="bad-time", time="n/a"),
        call(number="ok"),
    ]
    raw = calls_df(spark, rows)
    clean = cleaning.clean_calls(raw, lists(spark))
    kept = sorted(r.incident_number for r in clean.collect())
    assert kept == sorted(["ok", "ok", "null-impression", "prefixed-zip", "bad-time"])
    reasons = {r.incident_number: r.reason for r in cleaning.quarantine_calls(raw, lists(spark)).collect()}
    assert reasons == {
        "blank-impression": "incomplete",
        "null-date": "incomplete",
        "excluded": "excluded_disposition",
        "blank-disposition": "excluded_disposition",
        "null-disposition": "excluded_disposition",
        "zip-plus-four": "outside_study_area",
        "outside": "outside_study_area",
        "null-zip": "outside_study_area",
        "bad-time": "unparsed_time",
    }
    assert clean.count() + sum(1 for v in reasons.values() if v != "unparsed_time") == raw.count()


def test_labels_group_category_and_care_category(spark):
    rows = [call(number=i, impression=i) for i in ["Pain", "Croup", "Hypotension", "Seizure"]] + [
        call(number="none", impression=None)
    ]
    clean = cleaning.clean_calls(calls_df(spark, rows), lists(spark))
    got = {r.incident_number: (r[C.GROUP], r[C.CATEGORY_COL]) for r in clean.collect()}
    assert got == {
        "Pain": ("Other", "Other"),
        "Croup": ("Croup", "Respiratory"),
        "Hypotension": ("Hypotension", "Heart/circulatory"),
        "Seizure": ("Seizure", "Seizure"),
        "none": (None, None),
    }
    care = {r.incident_number: r[C.CARE_CATEGORY_COL] for r in add_care_category(clean, lists(spark)).collect()}
    assert care == {"Pain": "Other", "Croup": "Croup", "Hypotension": "Heart/circulatory", "Seizure": "Seizure", "none": None}


def test_reading_cleanup_keeps_conflicts_and_drops_repeats(spark):
    rows = [
        reading(time="10:54", temperature="70.1"),
        reading(time="10:54", temperature="70.2"),  # same degree and time: one reading
        reading(time="11:54", temperature="70"),
        reading(time="11:54", temperature="73"),  # conflicting degrees: both stay
        reading(time="10:17", temperature="70"),  # not hourly
        reading(time="10:15:54", temperature="65"),  # kept, keyed at 10:15
        reading(time="12:54", temperature="1.4"),  # rounds to the fault value 1
        reading(time="13:54", temperature="M"),
        reading(date="7/4/2016", time="14:54", temperature="80"),  # kept without a time
    ]
    raw = readings_df(spark, rows)
    clean = cleaning.clean_readings(raw).collect()
    got = sorted((r.reading_time, r.degree) for r in clean if r.reading_time is not None)
    assert got == [
        (datetime(2016, 7, 4, 10, 15), 65),
        (datetime(2016, 7, 4, 10, 54), 70),
        (datetime(2016, 7, 4, 11, 54), 70),
        (datetime(2016, 7, 4, 11, 54), 73),
    ]
    assert [r.degree for r in clean if r.reading_time is None] == [80]
    reasons = sorted(r.reason for r in cleaning.quarantine_readings(raw).collect())
    assert reasons == ["bad_temperature", "bad_temperature", "not_hourly", "unparsed_time"]


def test_time_join_duplicates_calls_in_conflicting_hours_and_skips_null_keys(spark):
    calls = cleaning.clean_calls(
        calls_df(spark, [call(number="a", time="11:30:00"), call(number="b", time="n/a"), call(number="c", time="11:10:00")]),
        lists(spark),
    )
    readings = cleaning.clean_readings(
        readings_df(spark, [reading(time="11:54", temperature="70"), reading(time="11:54", temperature="73"),
                            reading(date="7/4/2016", time="11:54", temperature="60")])
    )
    legacy = sorted((r.incident_number, r.degree) for r in enrich.enrich(calls, readings, C.LEGACY, 10, 100).collect())
    assert legacy == [("a", 70), ("a", 73)]
    nearest = sorted((r.incident_number, r.degree) for r in enrich.enrich(calls, readings, C.NEAREST, 10, 100).collect())
    assert nearest == [("a", 70), ("a", 73)]
    lost = sorted(r.incident_number for r in enrich.calls_without_reading(calls, readings, C.LEGACY, 10, 100).collect())
    assert lost == ["b", "c"]
    loss = enrich.join_loss(calls, readings, C.LEGACY, 10, 100).collect()[0]
    assert (loss.calls, loss.matched, loss.unmatched, loss.enriched_rows) == (3, 1, 2, 2)
