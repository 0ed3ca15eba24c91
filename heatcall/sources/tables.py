"""The study's three input tables, read lazily from Parquet.

Nothing is read until an action runs, so Catalyst prunes unused columns and
pushes filters into the Parquet scan of each report.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CALLS_TABLE = "ems_calls"
READINGS_TABLE = "weather_readings"
LISTS_TABLE = "value_lists"

# Declared schemas: reading with them skips Spark's schema-inference job.
CALLS_SCHEMA = (
    "incident_number string, incident_date string, arrived_on_scene_time string, "
    "primary_impression string, zipcode string, destination_patient_disposition string, "
    "destination_code string, source_file string, received_at timestamp_ntz"
)
READINGS_SCHEMA = "station string, DATE string, TIME string, TEMPERATURE string, report_type string"
LISTS_SCHEMA = "list_name string, value string, target string, rule_order int"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


@dataclass
class StudyTables:
    """Raw calls, raw readings and the value lists of one study."""

    calls: DataFrame
    readings: DataFrame
    lists: DataFrame

    @cached_property
    def readings_rows(self) -> int:
        """Row count of the raw readings, an upper bound for the cleaned readings.

        Parquet answers it from file footers, so it costs no scan.
        """
        return self.readings.count()

    @cached_property
    def lists_rows(self) -> int:
        """Row count of the value lists, an upper bound for any single list."""
        return self.lists.count()


def load_tables(spark: SparkSession, data_dir: str) -> StudyTables:
    """Read ``ems_calls``, ``weather_readings`` and ``value_lists`` from ``data_dir``."""
    calls = spark.read.schema(CALLS_SCHEMA).parquet(table_path(data_dir, CALLS_TABLE))
    return StudyTables(
        calls=calls,
        readings=spark.read.schema(READINGS_SCHEMA).parquet(table_path(data_dir, READINGS_TABLE)),
        lists=spark.read.schema(LISTS_SCHEMA).parquet(table_path(data_dir, LISTS_TABLE)),
    )
