"""Writers for the study's outputs: typed Parquet tables and headered CSV.

Writers never delete: each call writes a new folder, and Spark's
``_SUCCESS`` marker in it says the write committed.  Row counts come from an
``Observation`` attached to the write, so counting costs no second pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Text written for null in CSV outputs; empty strings stay empty and quoted.
CSV_NULL = "NA"
# Partitions that a task writes at the same time; with more of them it sorts its rows.
OPEN_PARTITIONS = 64


@contextmanager
def unsorted_partitions(spark: SparkSession) -> Iterator[None]:
    """Partitioned writes begun inside keep a file open for each partition.

    Otherwise every task sorts its rows by partition first, on disk if they are many.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, OPEN_PARTITIONS)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    """Write ``df`` as a typed Parquet table at a new ``path``; returns its rows."""
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    with unsorted_partitions(df.sparkSession):
        observed.write.mode("errorifexists").parquet(path, partitionBy=list(partition_by) or None)
    return int(obs.get["rows"])


# CSV files are compressed at Hadoop's fastest level: a third less time for a third more bytes.
COMPRESSION = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

# Both sides of a CSV file: quotes are doubled, spaces kept, times exact to the microsecond.
CSV_OPTIONS = {
    "header": "true",
    "nullValue": CSV_NULL,
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, path: str) -> int:
    """Write ``df`` as headered CSV at a new ``path``, null as ``NA``; returns its rows.

    Empty strings are written as ``""``, so ``read_csv`` gives back every value
    as it was.  A text that equals the null token could not be told from null
    again: it fails the job.  The files are compressed (``.csv.gz``).
    """
    texts = [F.col(f"`{name}`") for name, kind in df.dtypes if kind == "string"]
    clashes = F.count_if(F.exists(F.array(*texts), lambda v: v.eqNullSafe(CSV_NULL)) if texts else F.lit(False))
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"), clashes.alias("clashes"))
    observed.write.mode("errorifexists").options(**CSV_OPTIONS, **COMPRESSION).option("emptyValue", '""').csv(path)
    if obs.get["clashes"]:
        raise ValueError(f"{obs.get['clashes']} rows of {path} hold the text {CSV_NULL!r}, which stands for null")
    return int(obs.get["rows"])


def read_csv(spark, path: str, schema) -> DataFrame:
    """Read a CSV written by ``write_csv`` back with the given schema."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("emptyValue", "").option("multiLine", "true").csv(path)
