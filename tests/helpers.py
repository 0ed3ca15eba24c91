"""Small tables built by the tests.  All values are made up for the tests."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from heatcall import config as C
from heatcall.operators.labels import Lists

CALL_SCHEMA = ", ".join(f"{c} string" for c in C.RAW_CALL_COLUMNS if c != "received_at") + ", received_at timestamp_ntz"
READING_SCHEMA = ", ".join(f"{c} string" for c in C.RAW_READING_COLUMNS)
LIST_SCHEMA = "list_name string, value string, target string, rule_order int"

# A tiny study configuration in the shape of the value-list table.
LIST_ROWS = [
    ("excluded_disposition", "", None, 1),
    ("excluded_disposition", "No Patient Found", None, 2),
    ("study_zip", "21201", None, 1),
    ("study_zip", "21202", None, 2),
    ("other_impression", "Pain", None, 1),
    ("other_impression", "Other", None, 2),
    ("category", "Asthma", "Respiratory", 1),
    ("category", "Croup", "Respiratory", 2),
    ("category", "Hypotension", "Heart/circulatory", 3),
    ("category", "Cardiac Arrest", "Heart/circulatory", 4),
    ("care_category", "Hypotension", "Heart/circulatory", 1),
    ("care_category", "Cardiac Arrest", "Heart/circulatory", 2),
    ("care_category", "Asthma", "Asthma", 3),
]

RECEIVED = datetime(2016, 7, 4, 12, 0, 0)


def lists_df(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(LIST_ROWS, LIST_SCHEMA)


def lists(spark: SparkSession) -> Lists:
    return Lists(lists_df(spark), len(LIST_ROWS))


def call(
    number="I1",
    date="7/4/16",
    time="10:30:00",
    impression="Asthma",
    zipcode="21201",
    disposition="Transported",
    code="4",
    source="2016.csv",
    received=RECEIVED,
):
    return (number, date, time, impression, zipcode, disposition, code, source, received)


def calls_df(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, CALL_SCHEMA)


def reading(date="2016-07-04", time="10:54", temperature="70.5", station="STN-1", kind="ROUTINE"):
    return (station, date, time, temperature, kind)


def readings_df(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, READING_SCHEMA)
