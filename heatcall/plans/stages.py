"""Restartable stages: cleaned calls, cleaned readings, enriched calls.

Each stage is saved as a typed Parquet table in its own ``run-*`` folder.
A stage counts as finished only when Spark committed it (``_SUCCESS``); on
restart a finished stage is read instead of recomputed, and an unfinished
one is rebuilt whole in a fresh folder, never appended to.  Nothing is
deleted: a partial folder from a stopped run is simply ignored.

The store's root should identify its inputs; ``input_fingerprint`` gives a
folder name that changes when any input file changes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatcall import config as C
from heatcall.operators import enrich
from heatcall.plans.study import Study
from heatcall.sources import storage
from heatcall.sources.sinks import write_parquet
from heatcall.sources.tables import CALLS_TABLE, LISTS_TABLE, READINGS_TABLE, load_tables, table_path

# Bump when a stage's logic changes, so old checkpoints are not reused.
STAGE_FORMAT = "stages-v1"
STAGE_NAMES = ("clean_calls", "clean_readings", "enriched")


class StageStore:
    """Saved stages under ``root``, one sub-folder per stage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def finished(self, name: str) -> str | None:
        """Path of the committed copy of stage ``name``, if there is one."""
        return storage.latest_complete_run(self.spark, f"{self.root}/{name}")

    def load_or_build(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Read stage ``name`` if finished; otherwise build, save and read it."""
        done = self.finished(name)
        if done is None:
            done = f"{self.root}/{name}/{storage.new_run_name()}"
            write_parquet(build(), done)
        return self.spark.read.parquet(done)


def input_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """A short hash of the path, size and modification time of every input file."""
    paths = [table_path(data_dir, name) for name in (CALLS_TABLE, READINGS_TABLE, LISTS_TABLE)]
    # Without the content column, Spark lists the files but doesn't read them.
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    file = F.xxhash64("path", "length", "modificationTime")
    found = files.agg(F.count(F.lit(1)), F.bit_xor(file)).first()
    return hashlib.sha1(f"{STAGE_FORMAT}|{found[0]}|{found[1]}".encode()).hexdigest()[:16]


def run_stages(spark: SparkSession, data_dir: str, root: str, until: str = "enriched") -> DataFrame:
    """Build (or resume) the stages in order up to ``until``; return that stage.

    ``until`` is one of ``clean_calls``, ``clean_readings`` and ``enriched``;
    stopping early is how a partial run is simulated or scheduled.
    """
    tables = load_tables(spark, data_dir)
    study = Study(tables)
    store = StageStore(spark, root)
    calls = store.load_or_build("clean_calls", lambda: study.calls)
    if until == "clean_calls":
        return calls
    readings = store.load_or_build("clean_readings", lambda: study.readings)
    if until == "clean_readings":
        return readings

    def build_enriched() -> DataFrame:
        return enrich.enrich(calls, readings, C.LEGACY, tables.readings_rows, study.cfg.broadcast_max_rows)

    return store.load_or_build("enriched", build_enriched)

