"""Keeping the study current as extracts are added, replaced or withdrawn.

Cleaned and enriched calls are saved extract by extract.  A run compares a digest of
each extract's rows with the one that its saved part was made from, and cleans and joins
only the calls of extracts that differ.  Digests of the readings and value lists are
part of it, so a change in those makes all parts anew.  Nothing is deleted or written
over: a table of the current parts says which ones count.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatcall import config as C
from heatcall.operators import enrich
from heatcall.plans.stages import STAGE_FORMAT
from heatcall.plans.study import Study
from heatcall.sources import storage
from heatcall.sources.sinks import write_parquet
from heatcall.sources.tables import StudyTables

CLEAN, ENRICHED = "clean", "enriched"
PARTS_SCHEMA = "source_file string, digest string, run string, calls long, enriched_rows long, built_in_run int"


def digest(rows: DataFrame) -> Column:
    """An aggregate that changes with any row added, dropped or altered, but not with their order."""
    sums = []
    for seed in (1, 2):
        value = F.xxhash64(F.lit(seed), *rows.columns)
        # 24 bits at a time, so that the sums of many rows still fit.
        sums += [F.sum(F.shiftrightunsigned(value, shift).bitwiseAND(0xFFFFFF)) for shift in (40, 16)]
    return F.concat_ws("-", F.count(F.lit(1)), *sums)


def _current(spark: SparkSession, root: str) -> tuple[int, DataFrame]:
    """The number of the last run that changed anything, and its table of parts."""
    runs = storage.complete_runs(spark, f"{root}/parts")
    if not runs:
        return 0, spark.createDataFrame([], PARTS_SCHEMA)
    return len(runs), spark.read.schema(PARTS_SCHEMA).parquet(f"{root}/parts/{runs[-1]}")


def read_saved(spark: SparkSession, root: str, stage: str) -> DataFrame:
    """All current ``clean`` or ``enriched`` calls; only the folders of current parts are read."""
    columns = C.CLEAN_CALL_COLUMNS if stage == CLEAN else C.ENRICHED_COLUMNS
    # One row for each extract.
    places = [f"{r.run}/of {r.source_file}" for r in _current(spark, root)[1].collect()]
    if not places:
        raise FileNotFoundError(f"no extracts under {root}")
    saved = spark.read.parquet(f"{root}/{stage}")
    return saved.filter(F.concat_ws("/", "run", "extract").isin(places)).select(*columns)


def _save(df: DataFrame, path: str) -> DataFrame:
    write_parquet(df.withColumn("extract", F.concat(F.lit("of "), "source_file")), path, partition_by=["extract"])
    return df.sparkSession.read.schema(df.schema).parquet(path)


def refresh_extracts(spark: SparkSession, root: str, tables: StudyTables) -> DataFrame:
    """Bring the parts saved under ``root`` in line with ``tables``, and list them.

    Returns ``source_file``, ``calls`` and ``enriched_rows`` of its saved part, and
    ``built_in_run``, the number of the run that made it.  A run counts once its table of
    parts is written; one that was stopped is passed over.  A run without changes
    writes nothing.  Let one run at a time write to a ``root``.
    """
    around = "|".join([STAGE_FORMAT, *(t.agg(digest(t)).first()[0] for t in (tables.readings, tables.lists))])
    found = tables.calls.groupBy("source_file").agg(F.concat_ws("|", digest(tables.calls), F.lit(around)).alias("digest"))
    number, parts = _current(spark, root)
    # One row for each extract, old and new.
    now = {r.source_file: r.digest for r in found.collect()}
    held = {r.source_file: r for r in parts.collect()}
    changed = [name for name, value in now.items() if name not in held or held[name].digest != value]
    kept = [held[name] for name in now if name not in changed]
    if changed or len(kept) < len(held):
        run = storage.new_run_name()
        built = {}
        if changed:
            study = Study(replace(tables, calls=tables.calls.filter(F.col("source_file").isin(changed))))
            clean = _save(study.calls, f"{root}/{CLEAN}/run={run}")
            enriched = _save(enrich.enrich(clean, study.readings, C.LEGACY, tables.readings_rows, study.cfg.broadcast_max_rows), f"{root}/{ENRICHED}/run={run}")
            built = {stage: {r.source_file: r["count"] for r in df.groupBy("source_file").count().collect()} for stage, df in ((CLEAN, clean), (ENRICHED, enriched))}
        rows = [tuple(r) for r in kept]
        rows += [(name, now[name], run, built[CLEAN].get(name, 0), built[ENRICHED].get(name, 0), number + 1) for name in changed]
        write_parquet(spark.createDataFrame(rows, PARTS_SCHEMA), f"{root}/parts/{run}")
        parts = _current(spark, root)[1]
    return parts.select("source_file", "calls", "enriched_rows", "built_in_run")
