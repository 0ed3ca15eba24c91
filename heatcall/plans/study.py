"""One study: raw tables in, cleaned and enriched stages and reports out.

``Study`` holds the lazily built stages.  Each report is a DataFrame plan
over the raw Parquet tables; nothing runs until the caller acts on it, so
Catalyst sees the whole pipeline and prunes columns and pushes filters into
the scans.  ``Study.from_stages`` starts from saved stages instead (see
``heatcall.plans.stages``).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from heatcall import config as C
from heatcall.config import DEFAULT, StudyConfig
from heatcall.operators import cleaning, enrich, matrix
from heatcall.operators.labels import Lists, add_care_category
from heatcall.operators.matrix import LabelFilter
from heatcall.sources.tables import StudyTables, load_tables


class Study:
    """Cleaned calls, cleaned readings and enriched calls of one data folder."""

    def __init__(self, tables: StudyTables, cfg: StudyConfig = DEFAULT):
        self.tables = tables
        self.cfg = cfg
        self._saved: dict[str, DataFrame] = {}
        self._enriched: dict[str, DataFrame] = {}

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str, cfg: StudyConfig = DEFAULT) -> "Study":
        return cls(load_tables(spark, data_dir), cfg)

    @classmethod
    def from_stages(cls, tables: StudyTables, stages: dict[str, DataFrame], cfg: StudyConfig = DEFAULT) -> "Study":
        """A study whose cleaned or enriched stages were read from checkpoints."""
        study = cls(tables, cfg)
        study._saved.update(stages)
        return study

    @cached_property
    def lists(self) -> Lists:
        return Lists(self.tables.lists, self.tables.lists_rows)

    @cached_property
    def calls(self) -> DataFrame:
        """Cleaned calls (see ``cleaning.clean_calls``)."""
        if "calls" in self._saved:
            return self._saved["calls"]
        return cleaning.clean_calls(self.tables.calls, self.lists, self.cfg)

    @cached_property
    def readings(self) -> DataFrame:
        """Cleaned readings (see ``cleaning.clean_readings``)."""
        if "readings" in self._saved:
            return self._saved["readings"]
        return cleaning.clean_readings(self.tables.readings, self.cfg)

    def enriched(self, mode: str = C.LEGACY) -> DataFrame:
        """Calls paired with the reading at their snapped time (built once per mode)."""
        if mode == C.LEGACY and "enriched" in self._saved:
            return self._saved["enriched"]
        if mode not in self._enriched:
            self._enriched[mode] = enrich.enrich(
                self.calls, self.readings, mode, self.tables.readings_rows, self.cfg.broadcast_max_rows
            )
        return self._enriched[mode]

    def care_enriched(self, mode: str = C.LEGACY) -> DataFrame:
        """Enriched calls with the care-category label."""
        return add_care_category(self.enriched(mode), self.lists)

    @cached_property
    def hours(self) -> DataFrame:
        """Hours of exposure per bucket over all cleaned readings."""
        return matrix.hours_per_bucket(self.readings)

    def matrix(
        self,
        keys: list[str],
        measure: str,
        labels: LabelFilter = LabelFilter(),
        shown: list[str] | None = None,
        mode: str = C.LEGACY,
        enriched: DataFrame | None = None,
    ) -> DataFrame:
        """A bucket matrix of ``measure`` by label ``keys``; see ``operators.matrix``."""
        if shown is None:
            shown = self.cfg.matrix_buckets
        if enriched is not None:
            rows = enriched
        elif C.CARE_CATEGORY_COL in keys:
            rows = self.care_enriched(mode)
        else:
            rows = self.enriched(mode)
        cells = matrix.cell_counts(rows, keys)
        return matrix.bucket_matrix(cells, self.hours, keys, measure, shown, labels)
