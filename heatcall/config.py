"""Study settings: bucket layout, snapping grid and default labels.

Everything that the analysis fixes by hand lives here, so that the same
operators serve any event table and any regular sensor series.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Names of the lists in the ``value_lists`` table.
EXCLUDED_DISPOSITION = "excluded_disposition"
STUDY_ZIP = "study_zip"
OTHER_IMPRESSION = "other_impression"
CATEGORY = "category"
CARE_CATEGORY = "care_category"

# Label of the catch-all condition group.
OTHER = "Other"

# Label columns, coarsest last.
IMPRESSION = "primary_impression"
GROUP = "primary_impression_group"
CATEGORY_COL = "primary_impression_category"
CARE_CATEGORY_COL = "primary_impression_care_category"

# Columns of the raw call records, in table order.
RAW_CALL_COLUMNS = [
    "incident_number",
    "incident_date",
    "arrived_on_scene_time",
    "primary_impression",
    "zipcode",
    "destination_patient_disposition",
    "destination_code",
    "source_file",
    "received_at",
]

# Columns of the raw station readings, in table order.
RAW_READING_COLUMNS = ["station", "DATE", "TIME", "TEMPERATURE", "report_type"]

# Columns added to calls by cleaning.
CALL_DERIVED_COLUMNS = [
    "arrive_time",
    "temp_time_legacy",
    "temp_time_nearest",
    GROUP,
    CATEGORY_COL,
]
CLEAN_CALL_COLUMNS = RAW_CALL_COLUMNS + CALL_DERIVED_COLUMNS

CLEAN_READING_COLUMNS = [
    "station",
    "DATE",
    "TIME",
    "report_type",
    "reading_time",
    "degree",
    "bucket",
    "bucket_order",
]

# Reading columns carried onto each enriched call.
READING_CARRIED_COLUMNS = ["degree", "bucket", "bucket_order"]
ENRICHED_COLUMNS = CLEAN_CALL_COLUMNS + READING_CARRIED_COLUMNS

# Snap modes of the call-to-reading time key.
LEGACY = "legacy"
NEAREST = "nearest"
SNAP_KEYS = {LEGACY: "temp_time_legacy", NEAREST: "temp_time_nearest"}


@dataclass(frozen=True)
class BucketLayout:
    """Equal-width temperature buckets labelled by their lower edge plus 's'.

    The default gives twelve buckets, ``0s`` to ``110s``; degrees outside
    ``[lowest, lowest + width * count)`` have no bucket.
    """

    width: int = 10
    count: int = 12
    lowest: int = 0

    @property
    def labels(self) -> list[str]:
        return [f"{self.lowest + i * self.width}s" for i in range(self.count)]

    def shown(self, n: int) -> list[str]:
        """The first ``n`` bucket labels, the columns a matrix displays."""
        return self.labels[:n]


@dataclass(frozen=True)
class StudyConfig:
    """Parameters of one study; the defaults reproduce the temperature study."""

    buckets: BucketLayout = field(default_factory=BucketLayout)
    # Readings are taken each hour at this minute.
    reading_minute: int = 54
    # Minute from which a call belongs to the same hour's reading.
    switch_minute: int = 24
    # Reading rows whose degree equals one of these are sensor faults.
    invalid_degrees: tuple[int, ...] = (1,)
    # A readings table is broadcast to the calls only up to this many rows:
    # about 114 station-years of hourly readings, some 64 MB once hashed
    # (a timestamp key plus degree and bucket, about 64 bytes a row).
    broadcast_max_rows: int = 1_000_000

    @property
    def matrix_buckets(self) -> list[str]:
        """Buckets shown in ratio and z-score matrices: 0s to 100s."""
        return self.buckets.shown(11)

    @property
    def percent_buckets(self) -> list[str]:
        """Buckets shown in the ten-column percent matrices: 0s to 90s."""
        return self.buckets.shown(10)


DEFAULT = StudyConfig()
