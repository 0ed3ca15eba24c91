"""Words of a batch of texts, split and numbered by Arrow kernels.

A word is a run of characters other than the space and tab to carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# The same words for Spark's and Java's regular expressions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Text to split at once: its words take some twenty times the room.
PART_BYTES = 4_000_000


def lower_ascii(text: Column) -> Column:
    """The text with A to Z in lower case and all other characters as they are."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, letters, letters.lower()))


def in_parts(texts: pa.Array, size: int = PART_BYTES) -> Iterator[pa.Array]:
    """The texts in order, in slices of up to ``size`` bytes; a longer text is a slice of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
        yield texts.slice(start, stop - start)
        start = stop


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the batch in order, and how many each text has; null has none."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = lists.flatten()
    # Blanks at either end of a text leave an empty string there.
    real = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy())
    return words.filter(pa.array(real)), np.bincount(rows[real], minlength=len(texts))


def sums_by_text(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum the per-word ``values`` (rows) of each text; texts without words get 0."""
    out = np.zeros((len(counts), *values.shape[1:]), values.dtype)
    starts = np.cumsum(counts) - counts
    filled = counts > 0
    if filled.any():
        out[filled] = np.add.reduceat(values, starts[filled])
    return out
