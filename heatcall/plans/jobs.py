"""Jobs that write the study's deliverables as well as returning them.

Outputs go under the shared folder from ``spark.checkpoint.dir``, in
``heatcall/<job>/<input fingerprint>/run-*``: every run writes a complete
new set of folders, so a rerun replaces the previous outputs for readers
(``storage.latest_complete_run``) without deleting anything.  Row-level
tables are returned as read back from the Parquet just written; small
sorted reports are returned as a reliable ``checkpoint()`` of themselves,
so the export and the returned rows come from one computation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatcall import config as C
from heatcall.operators import audit, cleaning, history, spelling, summaries
from heatcall.operators.labels import Lists
from heatcall.plans import reports
from heatcall.plans.stages import input_fingerprint, run_stages
from heatcall.plans.study import Study
from heatcall.plans.whole_study import all_matrices
from heatcall.sources import extracts, storage, workbooks
from heatcall.sources.sinks import write_csv, write_parquet
from heatcall.sources.tables import CALLS_SCHEMA, load_tables


def job_root(spark: SparkSession, job: str, data_dir: str) -> str:
    """Folder of one job's runs over the inputs in ``data_dir``."""
    return f"{storage.work_root(spark)}/heatcall/{job}/{input_fingerprint(spark, data_dir)}"


def dataset_root(spark: SparkSession, job: str, data_dir: str) -> str:
    """Folder of a job that goes on from its earlier runs over ``data_dir``, whatever has changed there."""
    name = data_dir.rstrip("/")
    return f"{storage.work_root(spark)}/heatcall/{job}/{storage.slug(name.rsplit('/', 1)[-1])}-{hashlib.sha1(name.encode()).hexdigest()[:12]}"


def new_run(spark: SparkSession, job: str, data_dir: str) -> str:
    return f"{job_root(spark, job, data_dir)}/{storage.new_run_name()}"


def save_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as typed Parquet at ``path`` and return it read back."""
    write_parquet(df, path)
    return spark.read.parquet(path)


def clean_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the calls, save them as Parquet and as CSV (``NA`` for null)."""
    run = new_run(spark, "calls", data_dir)
    table = save_table(spark, Study.load(spark, data_dir).calls, f"{run}/clean")
    write_csv(table, f"{run}/clean_csv")
    storage.mark_complete(spark, run)
    return table


def quarantine_call_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unusable raw calls with their reason and save them beside the cleaned calls."""
    study = Study.load(spark, data_dir)
    run = new_run(spark, "calls", data_dir)
    write_parquet(study.calls, f"{run}/clean")
    table = save_table(spark, cleaning.quarantine_calls(study.tables.calls, study.lists), f"{run}/quarantine")
    storage.mark_complete(spark, run)
    return table


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the station readings and save them as Parquet."""
    run = new_run(spark, "readings", data_dir)
    table = save_table(spark, Study.load(spark, data_dir).readings, f"{run}/clean")
    storage.mark_complete(spark, run)
    return table


def quarantine_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unusable raw readings with their reason and save them beside the cleaned readings."""
    study = Study.load(spark, data_dir)
    run = new_run(spark, "readings", data_dir)
    write_parquet(study.readings, f"{run}/clean")
    table = save_table(spark, cleaning.quarantine_readings(study.tables.readings), f"{run}/quarantine")
    storage.mark_complete(spark, run)
    return table


def enrich_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the calls (historical rule), save them as Parquet and as CSV."""
    run = new_run(spark, "enriched", data_dir)
    table = save_table(spark, Study.load(spark, data_dir).enriched(C.LEGACY), f"{run}/enriched")
    write_csv(table, f"{run}/enriched_csv")
    storage.mark_complete(spark, run)
    return table


def calls_per_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched calls per bucket, exported as the CSV ``all``."""
    result = reports.calls_per_bucket(spark, data_dir).checkpoint(eager=True)
    run = new_run(spark, "bucket_counts", data_dir)
    write_csv(result, f"{run}/all")
    storage.mark_complete(spark, run)
    return result


def condition_counts_by_bucket(spark: SparkSession, data_dir: str, group: str = reports.ASTHMA) -> DataFrame:
    """One group's calls per bucket, exported as a CSV named after the group."""
    result = reports.condition_counts_by_bucket(spark, data_dir, group).checkpoint(eager=True)
    run = new_run(spark, f"bucket_counts_{storage.slug(group)}", data_dir)
    write_csv(result, f"{run}/{storage.slug(group)}")
    storage.mark_complete(spark, run)
    return result


def export_study_csvs(spark: SparkSession, data_dir: str, group: str = reports.ASTHMA) -> DataFrame:
    """Write the four CSV deliverables and return each one's name and rows.

    ``ems_clean`` (cleaned calls), ``full_data`` (enriched calls), the
    group's bucket counts (``asthma`` by default) and ``all`` (calls per
    bucket).  Cleaned and enriched calls are staged as Parquet first, so
    each CSV is written from a saved table rather than recomputed.
    """
    run = new_run(spark, "exports", data_dir)
    staged = f"{run}/_stages"
    calls = run_stages(spark, data_dir, staged, until="clean_calls")
    enriched = run_stages(spark, data_dir, staged, until="enriched")
    written = [
        ("ems_clean", write_csv(calls, f"{run}/ems_clean")),
        ("full_data", write_csv(enriched, f"{run}/full_data")),
        (storage.slug(group), write_csv(summaries.condition_counts_by_bucket(enriched, group), f"{run}/{storage.slug(group)}")),
        ("all", write_csv(summaries.calls_by_bucket(enriched), f"{run}/all")),
    ]
    storage.mark_complete(spark, run)
    return spark.createDataFrame(written, "file string, rows bigint")


def resume_study_from_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched calls from restartable stages; finished stages are reused."""
    return run_stages(spark, data_dir, job_root(spark, "stages", data_dir), until="enriched")


def ingest_audit_by_extract(
    spark: SparkSession, data_dir: str, expected_extracts: Sequence[str] | None = None
) -> DataFrame:
    """Audit each raw extract; fail when an expected extract has no rows.

    Expected are the extracts of the last audit of ``data_dir`` that passed, unless
    others are named.
    """
    root = dataset_root(spark, "audits", data_dir)
    last = storage.latest_complete_run(spark, root)
    if expected_extracts is None and last:
        expected_extracts = [r["source_file"] for r in spark.read.parquet(last).select("source_file").collect()]
    result = audit.audit_extracts(Study.load(spark, data_dir).tables.calls).checkpoint(eager=True)
    audit.require_nonempty_extracts(result, expected_extracts or [])
    return save_table(spark, result, f"{root}/{storage.new_run_name()}")


def merge_call_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the extracts into the table of current versions, and return it."""
    calls = Study.load(spark, data_dir).tables.calls
    return upsert_extracts(spark, dataset_root(spark, "amendments", data_dir), calls)


def add_rows(
    spark: SparkSession, root: str, calls: DataFrame, done: Sequence[str], run: str, mark: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, int]:
    """Save the distinct numbered rows that the ``done`` runs haven't brought, in ``root/added``.

    ``mark`` drops repeated rows and adds columns about the others' versions, so that
    these can be told from the saved rows without shuffling them again.  Returns the
    saved rows and their number.  Rows of different extracts always differ, so only the
    rows held for these same extracts are read.
    """
    rows = audit.numbered_rows(calls)
    if done:
        # One name per extract file: a bounded list, not data.
        names = [r[0] for r in calls.select("source_file").distinct().collect()]
        held = held_rows(spark, root, done).filter(F.col("extract").isin(names) | F.col("extract").isNull())
        rows = rows.subtract(held.select(rows.columns))
    added, marked = f"{root}/added/run={run}", mark(rows)
    new = write_parquet(marked.withColumn("extract", F.col("source_file")), added, partition_by=["extract"])
    return spark.read.schema(marked.schema).parquet(added).select(*marked.columns), new


def held_rows(spark: SparkSession, root: str, done: Sequence[str]) -> DataFrame:
    """The rows that the ``done`` runs brought, with their ``run`` and ``extract``."""
    return spark.read.schema(f"{CALLS_SCHEMA}, run string, extract string").parquet(f"{root}/added").filter(F.col("run").isin(list(done)))


def call_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the extracts to the history of all calls' versions, and return it."""
    calls = Study.load(spark, data_dir).tables.calls
    return extend_history(spark, dataset_root(spark, "history", data_dir), calls)


def extend_history(spark: SparkSession, root: str, calls: DataFrame) -> DataFrame:
    """Add the rows of one or more extracts to the version history kept under ``root``.

    Only incident numbers with new rows get their versions anew; all others keep theirs.
    Running an extract again changes nothing, and any order of extracts gives the same
    table.  Let one run at a time write to a ``root``.
    """
    done = storage.complete_runs(spark, f"{root}/versions")
    run = storage.new_run_name()
    added, new = add_rows(spark, root, calls, done, run, history.mark_versions)
    if done and not new:
        return spark.read.parquet(f"{root}/versions/{done[-1]}")
    if not done:
        return save_table(spark, history.marked_versions(added), f"{root}/versions/{run}")
    rows = added.select(*C.RAW_CALL_COLUMNS)
    touched = rows.select("incident_number").distinct()
    earlier = held_rows(spark, root, done).join(touched, "incident_number", "left_semi").select(rows.columns)
    untouched = spark.read.parquet(f"{root}/versions/{done[-1]}").join(touched, "incident_number", "left_anti")
    return save_table(spark, history.version_history(rows.union(earlier)).unionByName(untouched), f"{root}/versions/{run}")


def upsert_extracts(spark: SparkSession, root: str, calls: DataFrame) -> DataFrame:
    """Upsert the rows of one or more extracts into the current versions kept under ``root``.

    ``root/added`` holds the distinct rows that each run brought, by extract, and
    ``root/current`` one row per incident number.  Rows of different extracts always
    differ, so only the rows held for these same extracts are read, and the new
    ones are merged with the current versions.  Running an extract again changes
    nothing, and any order of extracts gives the same table.  A run counts once its
    current versions are committed.  Let one run at a time write to a ``root``.
    """
    done = storage.complete_runs(spark, f"{root}/current")
    run = storage.new_run_name()
    added, new = add_rows(spark, root, calls, done, run, audit.mark_current)
    if done and not new:
        return spark.read.parquet(f"{root}/current/{done[-1]}")
    versions = added.filter(F.col("versions").isNotNull())
    if done:
        versions = audit.merge_versions(versions.unionByName(spark.read.parquet(f"{root}/current/{done[-1]}")))
    return save_table(spark, versions, f"{root}/current/{run}")


def whole_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """All matrices of the study, cell by cell, from one saved stage.

    Cleaned readings and enriched calls are made once and saved; a rerun on the same
    input files starts from them.  Returns ``report``, ``zipcode`` (null in city-wide
    matrices), ``label``, ``bucket`` and ``value``, without empty cells.
    """
    root = job_root(spark, "stages", data_dir)
    saved = {"enriched": run_stages(spark, data_dir, root), "readings": run_stages(spark, data_dir, root, until="clean_readings")}
    return all_matrices(Study.from_stages(load_tables(spark, data_dir), saved))


def ingest_call_extracts(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Land every CSV extract under ``folder`` as one Parquet table at ``out``."""
    return save_table(spark, extracts.read_call_extracts(spark, extracts.list_extracts(spark, folder)), out)


def ingest_call_workbooks(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Land the calls on all sheets of every workbook under ``folder`` as one Parquet table at ``out``."""
    calls = workbooks.read_workbooks(spark, folder, C.RAW_CALL_COLUMNS, all_sheets=True)
    return save_table(spark, calls.withColumn("received_at", F.col("received_at").cast("timestamp_ntz")), out)


def ingest_weather_workbooks(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Decode every workbook under ``folder`` into one raw readings table at ``out``."""
    return save_table(spark, workbooks.read_workbooks(spark, folder, C.RAW_READING_COLUMNS), out)


def clean_readings_from_workbooks(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Clean the readings of every workbook under ``folder`` and save them at ``out``."""
    return save_table(spark, cleaning.clean_readings(workbooks.read_workbooks(spark, folder, C.RAW_READING_COLUMNS)), out)


def correct_misspelled_labels(spark: SparkSession, calls: DataFrame, lists: Lists, out: str) -> DataFrame:
    """Correct typing errors in the labels of cleaned calls, which are saved under ``out``.

    Labels that could mean several conditions stay as typed and are listed in
    ``out/review``, with those conditions and the number of calls.
    """
    errors = spelling.typing_errors(calls, lists).checkpoint()
    write_parquet(errors.filter("candidates > 1").select("typed_impression", "calls", "options"), f"{out}/review")
    return save_table(spark, spelling.correct_typing_errors(calls, errors, lists), f"{out}/corrected")
