"""Lines that many documents share, found with levelled runs of line hashes.

Documents are taken in batches.  A batch counts in how many of its documents each
line occurs, leaves out the lines that earlier runs have settled as common (a merge
anti-join), and adds the other counts as a sorted run of its own.  Every few runs are
merged into a longer one of the next level, so a count is rewritten only as often as
there are levels, and a common line stops costing anything soon after it is settled.

A line is compared without blanks at its ends and with A to Z in lower case, by two
independent 64-bit hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatcall.llm.words import lower_ascii
from heatcall.sources import storage

LEAST_DOCUMENTS = 10
BATCHES = 8
FAN_OUT = 4  # runs that are merged into one of the next level
MAX_BROADCAST = 500_000  # common lines sent to all tasks, some 50 MB
BLANKS = " \t\n\x0b\x0c\r"
HASH = ["hash", "check"]
RUN_SCHEMA = "hash long, check long, documents long"


def split_lines(text: Column) -> Column:
    """The lines of a text; null and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    return lower_ascii(F.btrim(line, F.lit(BLANKS)))


def hashes(key: Column) -> list[Column]:
    return [F.xxhash64(key).alias("hash"), F.xxhash64(F.lit(1), key).alias("check")]


class LineRuns:
    """The runs kept under ``root``, each named by the first and last batch that it covers.

    A merged run covers the ones it was made of, which readers then pass over.  So a
    stopped job goes on after its last complete run, and nothing needs deleting.
    Let one job at a time add to a ``root``.
    """

    def __init__(self, spark: SparkSession, root: str, least: int = LEAST_DOCUMENTS, fan_out: int = FAN_OUT):
        self.spark, self.root, self.least, self.fan_out = spark, root, least, fan_out

    def current(self) -> list[tuple[int, int, str]]:
        """First batch, last batch and folder of the longest runs, which cover every batch once."""
        spans = [(*map(int, name.split("-")[1:3]), f"{self.root}/{name}") for name in storage.complete_runs(self.spark, self.root)]
        found: list[tuple[int, int, str]] = []
        for first, last, path in sorted(spans, key=lambda s: (s[0], -s[1])):
            if not found or first > found[-1][1]:
                found.append((first, last, path))
        return found

    def counts(self, runs: list[tuple[int, int, str]]) -> DataFrame:
        if not runs:
            return self.spark.createDataFrame([], RUN_SCHEMA)
        return self.spark.read.schema(RUN_SCHEMA).parquet(*[path for *_, path in runs])

    def merged(self, runs: list[tuple[int, int, str]]) -> DataFrame:
        return self.counts(runs).groupBy(*HASH).agg(F.sum("documents").alias("documents"))

    def _write(self, run: DataFrame, first: int, last: int) -> None:
        unique = storage.new_run_name()[-12:]
        run.sortWithinPartitions(*HASH).write.parquet(f"{self.root}/run-{first:09d}-{last:09d}-{unique}")

    def add(self, batch: DataFrame) -> None:
        """Add the counts of a batch, which has the columns of a run and each line once."""
        runs = self.current()
        number = runs[-1][1] + 1 if runs else 0
        settled = self.counts(runs).filter(F.col("documents") >= self.least).select(*HASH)
        self._write(batch.join(settled.hint("merge"), HASH, "left_anti") if runs else batch, number, number)
        width = 1
        while (number + 1) % (width * self.fan_out) == 0:
            width *= self.fan_out
        if width > 1:
            first = number + 1 - width
            self._write(self.merged([run for run in self.current() if run[0] >= first]), first, number)

    def common(self) -> DataFrame:
        """Hashes of the lines that at least ``least`` documents have.

        ``documents`` leaves out what came after a line was settled.
        """
        return self.merged(self.current()).filter(F.col("documents") >= self.least)


def count_batches(docs: DataFrame, text: str = "text", batches: int = BATCHES) -> DataFrame:
    """In how many documents of each ``batch`` each line occurs; lines of blanks are left out."""
    keys = F.array_distinct(F.transform(split_lines(F.col(text)), line_key))
    dealt = docs.select(F.pmod(F.xxhash64(F.struct("*")), F.lit(batches)).cast("int").alias("batch"), F.explode(keys).alias("key"))
    return dealt.filter("key != ''").groupBy("batch", *hashes(F.col("key"))).agg(F.count("*").alias("documents"))


def find_common_lines(docs: DataFrame, root: str, text: str = "text", least: int = LEAST_DOCUMENTS, batches: int = BATCHES) -> DataFrame:
    """Hashes of the lines that at least ``least`` rows of ``docs`` have; works under the new folder ``root``."""
    spark = docs.sparkSession
    # One pass over the texts serves all batches.
    count_batches(docs, text, batches).write.partitionBy("batch").parquet(f"{root}/batches")
    counted = spark.read.schema(f"{RUN_SCHEMA}, batch int").parquet(f"{root}/batches")
    runs = LineRuns(spark, f"{root}/runs", least)
    for number in range(batches):
        runs.add(counted.filter(F.col("batch") == number).drop("batch"))
    return runs.common()


def only_common(lines: DataFrame, common: DataFrame) -> DataFrame:
    """The ``lines`` whose hashes are in ``common``, without sending a frequent line's rows to one task."""
    totals = common.agg(F.count("*"), F.sum("documents")).first()
    if totals[0] <= MAX_BROADCAST:
        return lines.join(F.broadcast(common), HASH, "left_semi")
    # Fewer lines than this many per partition can be so frequent.
    share = totals[1] // (2 * int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    hot = F.broadcast(common.filter(F.col("documents") > share))
    rest = lines.join(hot, HASH, "left_anti").join(common, HASH, "left_semi")
    return lines.join(hot, HASH, "left_semi").union(rest)


def drop_common_lines(docs: DataFrame, common: DataFrame, text: str = "text") -> DataFrame:
    """Every row of ``docs`` as ``row``, with ``kept_text``, ``n_lines`` and ``n_dropped``.

    All other lines stay as they are, joined by line breaks.  A text that loses all its
    lines becomes empty, and null counts as empty.  Repeated rows stay.
    """
    common = common.checkpoint()
    rows = docs.select(F.struct("*").alias("row"))
    content = F.col(f"row.`{text}`")
    # Rows with the same values lose the same lines.
    rows = rows.select("row", F.xxhash64("row").alias("row_hash"), F.xxhash64(F.lit(1), "row").alias("row_check"))
    lines = rows.select("row_hash", "row_check", F.posexplode(split_lines(content)).alias("place", "line"))
    lines = lines.select("row_hash", "row_check", "place", *hashes(line_key(F.col("line"))))
    dropped = only_common(lines, common).groupBy("row_hash", "row_check").agg(F.sort_array(F.collect_set("place")).alias("places"))
    joined = rows.join(dropped, ["row_hash", "row_check"], "left").select(
        "row", F.coalesce("places", F.array().cast("array<int>")).alias("places"), split_lines(content).alias("lines")
    )
    # The stretches between dropped lines, each cut out once.
    before = F.concat(F.array(F.lit(-1)), "places")
    after = F.concat("places", F.array(F.size("lines")))
    kept = F.flatten(F.zip_with(before, after, lambda a, b: F.slice("lines", a + 2, b - a - 1)))
    return joined.select(
        "row",
        F.array_join(kept, "\n").alias("kept_text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size("places").cast("long").alias("n_dropped"),
    )
