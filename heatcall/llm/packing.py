"""Pack documents into as few token sequences as possible.

Documents longer than a sequence are cut; all pieces are then counted by length.
A pattern is a set of lengths that fits one sequence.  The linear program "fewest
patterns that hold all pieces" is solved by multiplicative weights: lengths covered
so far lose price, and a knapsack over the prices gives the next pattern.  Whole
multiples of the patterns are used, and what rounding leaves is packed best-fit,
the longest pieces first.

Documents may be dealt into parts, such as the files of a table in training order.
Each part is packed by itself, and its sequences come before those of the next, so
training meets the documents in about their order.  A part's plan depends only on
the counts of at most ``capacity`` lengths.  Pieces are numbered within their length
and take their places by a join with the plan.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatcall.llm.exact_copies import shuffle_partitions
from heatcall.llm.tokens import encoder

CAPACITY = 1024
END_ID = 2
Pattern = dict[int, int]


def cut_documents(
    docs: DataFrame,
    ranks_file: str,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    key: str = "doc_id",
    text: str = "text",
    with_ids: bool = False,
    part: Column | None = None,
) -> DataFrame:
    """Pieces of every document: its ids, then ``end_id``, at most ``capacity`` at a time.

    Returns the key, ``piece``, ``start``, ``length``, ``ids_crc32``, ``part`` (text; the
    same for all documents unless given) and, if wanted, ``ids`` (little-endian unsigned 32-bit).  Only the first piece of a cut document
    may be shorter than the others.  A null text counts as empty.
    """
    end = np.array([end_id], "<u4").tobytes()
    key_type = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {key_type}, piece int, start long, length long, ids_crc32 long, part string" + ", ids binary" * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks_file).ids
        for batch in batches:
            rows, pieces, starts, lengths, sums, kept = [], [], [], [], [], []
            for row, content in enumerate(batch.column(1).to_pylist()):
                ids = encode(content or "") + end
                total, start, piece = len(ids) // 4, 0, 0
                while start < total:
                    length = (total - start - 1) % capacity + 1 if piece == 0 else capacity
                    part = ids[4 * start : 4 * (start + length)]
                    for column, value in ((rows, row), (pieces, piece), (starts, start), (lengths, length), (sums, zlib.crc32(part))):
                        column.append(value)
                    if with_ids:
                        kept.append(part)
                    start, piece = start + length, piece + 1
            places = pa.array(rows, pa.int64())
            columns = [batch.column(0).take(places), pa.array(pieces, pa.int32())]
            columns += [*(pa.array(c, pa.int64()) for c in (starts, lengths, sums)), batch.column(2).take(places)]
            names = [key, "piece", "start", "length", "ids_crc32", "part"]
            yield pa.RecordBatch.from_arrays(columns + [pa.array(kept, pa.binary())] * with_ids, names + ["ids"] * with_ids)
        # Workers live on after their tasks; later stages need the room.
        encoder.cache_clear()

    return docs.select(key, text, F.coalesce(F.lit("") if part is None else part, F.lit("")).alias("part")).mapInArrow(cut, schema)


def best_pattern(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> Pattern:
    """The most valuable lengths that fit together; a length may be used again.  ``lengths`` rise."""
    value, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), "right")
    for room in range(1, capacity + 1):
        value[room] = value[room - 1]
        if n := fitting[room]:
            totals = prices[:n] + value[room - lengths[:n]]
            if totals[best := int(totals.argmax())] > value[room]:
                value[room], last[room] = totals[best], best
    pattern: Pattern = {}
    room = capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
            continue
        length = int(lengths[last[room]])
        pattern[length] = pattern.get(length, 0) + 1
        room -= length
    return pattern


def solve_patterns(counts: dict[int, int], capacity: int, rate: float = 0.1, long_bonus: float = 0.3) -> list[tuple[Pattern, float]]:
    """Patterns and how often each is used, in fractions, covering every length exactly.

    Every step uses up a length, so there are at most as many steps as lengths.
    Prices start a little above proportion for long pieces, which are the hardest
    to place late.
    """
    lengths = np.array(sorted(counts))
    wanted = np.array([counts[int(n)] for n in lengths], float)
    covered, used = np.zeros(len(lengths)), []
    while (open_ := covered < 1 - 1e-9).any():
        left = lengths[open_]
        pattern = best_pattern(left, left * (1 + long_bonus * left / capacity) * np.exp(-rate * covered[open_]), capacity)
        places = np.searchsorted(lengths, list(pattern))
        copies = np.array(list(pattern.values()))
        times = float((wanted[places] * (1 - covered[places]) / copies).min())
        covered[places] += times * copies / wanted[places]
        used.append((pattern, times))
    return used


def fill_best(counts: dict[int, int], capacity: int) -> Pattern:
    """One sequence: the longest piece, then again the longest that still fits."""
    pattern: Pattern = {}
    room = capacity
    for length in sorted(counts, reverse=True):
        if copies := min(room // length, counts[length]):
            pattern[length] = copies
            room -= copies * length
    return pattern


def plan_patterns(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[Pattern, int]]:
    """Patterns and how many sequences use each; together they hold every piece once."""
    left = {n: c for n, c in counts.items() if c}
    plan = []

    def use(pattern: Pattern, times: int) -> None:
        plan.append((pattern, times))
        for length, copies in pattern.items():
            left[length] -= copies * times
            if not left[length]:
                del left[length]

    for pattern, times in solve_patterns(left, capacity) if left else ():
        if times >= 1:
            use(pattern, int(times))
    while left:
        pattern = fill_best(left, capacity)
        use(pattern, min(left[length] // copies for length, copies in pattern.items()))
    return plan


def places(plan: list[tuple[Pattern, int]]) -> Iterator[tuple[int, int, int, int, int, int]]:
    """For each pattern and length: length, first and last piece number, first sequence, sequences, offset."""
    sequence, taken = 0, {}
    for pattern, times in plan:
        offset = 0
        for length, copies in pattern.items():
            first = taken.get(length, 0)
            taken[length] = first + copies * times
            yield length, first, taken[length] - 1, sequence, times, offset
            offset += copies * length
        sequence += times


def pack(pieces: DataFrame, capacity: int = CAPACITY, key: str = "doc_id") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``part`` and a ``length`` of 1 to ``capacity``.

    Sequences are numbered by part, in the order of its text.  Reads ``pieces``
    several times; pass a saved table.
    """

    def plan(lengths: pd.DataFrame) -> pd.DataFrame:
        counts = dict(zip(lengths["length"].tolist(), lengths["count"].tolist()))
        spots = pd.DataFrame(places(plan_patterns(counts, capacity)), columns=["length", "first", "last", "sequence", "times", "at"])
        return spots.assign(part=lengths["part"].iloc[0])

    spots = "length long, first long, last long, sequence long, times long, at long, part string"
    # A stated number of partitions, since Spark would join such small ones and plan all parts in one task.
    counts = pieces.groupBy("part", "length").count().repartition(shuffle_partitions(pieces), "part")
    planned = counts.groupBy("part").applyInPandas(plan, spots).checkpoint()
    earlier_parts = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sequences = planned.groupBy("part").agg(F.max(F.col("sequence") + F.col("times")).alias("n"))
    firsts = sequences.select("part", F.coalesce(F.sum("n").over(earlier_parts), F.lit(0)).alias("sequences_before"))

    # Numbering by blocks, so that a very common length doesn't fill one task.
    dealt = pieces.withColumn("block", F.pmod(F.xxhash64(key, "piece"), F.lit(4 * shuffle_partitions(pieces))))
    earlier = Window.partitionBy("part", "length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("part", "length", "block").count().withColumn("before", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
    # The places that each block's pieces take, so that the pieces themselves move only once.
    spots_of_block = (
        starts.join(planned, ["part", "length"]).filter("before <= last and before + count > first").drop("count").join(firsts, "part")
    )
    inside = Window.partitionBy("part", "length", "block").orderBy(key, "piece")
    numbered = dealt.withColumn("within", F.row_number().over(inside) - 1)
    placed = numbered.join(spots_of_block, ["part", "length", "block"]).filter("before + within between first and last")
    turn = F.col("before") + F.col("within") - F.col("first")
    return placed.select(
        *(c for c in pieces.columns if c != "part"),
        (F.col("sequences_before") + F.col("sequence") + turn % F.col("times")).alias("sequence_id"),
        (F.col("at") + F.floor(turn / F.col("times")) * F.col("length")).alias("offset"),
    )


def pack_documents(
    docs: DataFrame,
    ranks_file: str,
    capacity: int = CAPACITY,
    key: str = "doc_id",
    text: str = "text",
    with_ids: bool = False,
    part: Column | None = None,
) -> DataFrame:
    """Cut, save and pack all documents; see ``cut_documents`` and ``pack``."""
    return pack(cut_documents(docs, ranks_file, capacity, key=key, text=text, with_ids=with_ids, part=part).checkpoint(), capacity, key)
