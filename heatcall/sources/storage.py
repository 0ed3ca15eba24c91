"""Where jobs write, and small file-system checks through Hadoop's API.

Jobs write under the shared folder named by ``spark.checkpoint.dir``, which a
cluster points at storage every executor can reach.  No job deletes or
overwrites anything: each run writes a new folder, and a run is complete once
Spark's ``_SUCCESS`` marker is in it.  Readers pick the newest complete run.
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs, from the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at storage shared by all executors"
        )
    return root.rstrip("/")


def slug(text: str) -> str:
    """A file-name-safe lower-case form of a label, e.g. ``Asthma`` -> ``asthma``."""
    return re.sub(r"[^a-z0-9]+", "_", text.lower()).strip("_") or "unnamed"


def new_run_name() -> str:
    """A unique, time-ordered folder name for one run of a job."""
    seconds, nanoseconds = divmod(time.time_ns(), 10**9)
    return f"run-{time.strftime('%Y%m%dT%H%M%S', time.gmtime(seconds))}-{nanoseconds:09d}-{uuid.uuid4().hex[:12]}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    fs, hpath = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write into ``path`` committed (its ``_SUCCESS`` exists)."""
    return exists(spark, f"{path.rstrip('/')}/{SUCCESS_MARKER}")


def mark_complete(spark: SparkSession, path: str) -> None:
    """Mark a run complete, once all its outputs have committed."""
    fs, hpath = _hadoop_path(spark, f"{path.rstrip('/')}/{SUCCESS_MARKER}")
    fs.create(hpath, False).close()


def complete_runs(spark: SparkSession, parent: str) -> list[str]:
    """Names of the committed ``run-*`` folders under ``parent``, oldest first."""
    runs = [name for name in list_dirs(spark, parent) if name.startswith("run-")]
    return [name for name in sorted(runs) if is_complete(spark, f"{parent.rstrip('/')}/{name}")]


def latest_complete_run(spark: SparkSession, parent: str) -> str | None:
    """Path of the newest committed ``run-*`` folder under ``parent``, if any."""
    runs = complete_runs(spark, parent)
    return f"{parent.rstrip('/')}/{runs[-1]}" if runs else None
