"""Words that differ by one letter, grouped under the commonest of them.

A word is a point: how often it has each letter.  Inserting or deleting a letter moves
it by one, replacing a letter by two, one up and one down.  So a word's neighbours are
found by range searches in k-d trees, one for the words of its own length and one each
for those a letter longer and shorter, in which boxes out of reach are passed over.
The order of the letters decides in the end.

The upper part of each tree, fitted to a bounded sample of the words, cuts the points
into boxes.  Every box is searched in a task of its own, which gets the words inside
and those within reach of it.  The sample only affects how evenly boxes are filled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatcall.llm.words import lower_ascii

RUN = r"[A-Za-z\u00C0-\u00FF]+"
SHORTEST = 5
LEAST = 3  # occurrences of a word
SAMPLE = 100_000  # words that the boxes are fitted to
BOX = 4000  # words in a box
LEAF = 24  # words that are compared without further cuts
PAIR_BYTES = 8_000_000  # letters compared at once


def spell(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All letters of the words, a byte each, and where each word starts (and the last ends)."""
    letters = [word.encode("latin-1") for word in words.to_pylist()]
    sizes = np.fromiter(map(len, letters), np.int64, len(letters))
    return np.frombuffer(b"".join(letters), np.uint8), np.concatenate([[0], np.cumsum(sizes)])


def count_letters(letters: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The point of each word: its number of each letter."""
    rows = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    return np.bincount(rows * 256 + letters, minlength=256 * (len(starts) - 1)).reshape(-1, 256).astype(np.int32)


def best_cut(points: np.ndarray) -> tuple[int, int] | None:
    """The letter and highest count on its lower side that halve the points best; None if all are equal."""
    middle = np.partition(points, len(points) // 2, axis=0)[len(points) // 2]
    options = []
    for cut in (middle, middle - 1):
        low = (points <= cut).sum(axis=0)
        letter = int(np.argmax(np.minimum(low, len(points) - low)))
        options.append((min(low[letter], len(points) - low[letter]), letter, int(cut[letter])))
    most, letter, cut = max(options)
    return (letter, cut) if most else None


def grow(points: np.ndarray, most: int) -> tuple | None:
    """A tree of cuts with up to ``most`` points in a leaf; a leaf is None."""
    cut = best_cut(points) if len(points) > most else None
    if cut is None:
        return None
    low = points[:, cut[0]] <= cut[1]
    return (*cut, grow(points[low], most), grow(points[~low], most))


def reach(tree: tuple | None, points: np.ndarray, up: int, down: int) -> Iterator[tuple[str, np.ndarray]]:
    """Each leaf's path and the points whose reach its box meets.

    A point may move by ``up`` letters more and ``down`` letters fewer.
    """

    def visit(node, path: str, rows: np.ndarray, more: np.ndarray, fewer: np.ndarray, box: dict) -> Iterator[tuple[str, np.ndarray]]:
        if not len(rows):
            return
        if node is None:
            yield path, rows
            return
        letter, cut, low, high = node
        least, most = box.get(letter, (0, int(points.max())))
        count = points[rows, letter]
        # How much further the point must move for this letter than the box so far asks.
        below = fewer + np.maximum(count - cut, 0) - np.maximum(count - most, 0)
        above = more + np.maximum(cut + 1 - count, 0) - np.maximum(least - count, 0)
        near = below <= down
        yield from visit(low, path + "0", rows[near], more[near], below[near], box | {letter: (least, cut)})
        near = above <= up
        yield from visit(high, path + "1", rows[near], above[near], fewer[near], box | {letter: (cut + 1, most)})

    zeros = np.zeros(len(points), np.int64)
    return visit(tree, "", np.arange(len(points)), zeros, zeros, {})


def one_edit(letters: np.ndarray, starts: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the words ``a`` and ``b``, as long or one longer than each other, are one edit apart."""
    sizes = np.diff(starts)
    longest = int(max(sizes[a].max(initial=0), sizes[b].max(initial=0)))
    step = max(1, PAIR_BYTES // max(1, longest))
    found = np.zeros(len(a), bool)
    padded = np.append(letters, np.uint8(0))
    for i in range(0, len(a), step):
        one, other = a[i : i + step], b[i : i + step]
        shorter = np.minimum(sizes[one], sizes[other])
        places = np.arange(int(shorter.max(initial=0)))
        inside = places < shorter[:, None]
        begins = [np.where(inside, padded[np.minimum(starts[w][:, None] + places, len(letters))], 0) for w in (one, other)]
        ends = [np.where(inside, padded[np.maximum(starts[w + 1][:, None] - 1 - places, 0)], 0) for w in (one, other)]
        alike = [np.where((x != y).any(1), (x != y).argmax(1), shorter) for x, y in (begins, ends)]
        # All but one letter of the longer word is in the common beginning and end.
        same = sizes[one] == sizes[other]
        found[i : i + step] = np.where(same, alike[0] + alike[1] == shorter - 1, alike[0] + alike[1] >= shorter)
    return found


def boxes_of(sample: DataFrame, total: int, box_words: int) -> dict[int, tuple | None]:
    """The upper tree for the words of each length."""
    words = sample.toArrow()["word"].combine_chunks()
    letters, starts = spell(words)
    points, sizes = count_letters(letters, starts), np.diff(starts)
    most = max(LEAF, box_words * len(words) // max(1, total))
    return {int(size): grow(points[sizes == size], most) for size in np.unique(sizes)}


# A word of one length is looked for among those of this length plus ``step``.
MOVES = {-1: (0, 1), 0: (1, 1), 1: (1, 0)}


def deal(trees: dict[int, tuple | None]) -> Callable:
    """Sends each word to its own box, and as a question to all boxes within reach."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters, starts = spell(batch.column(0))
            points, sizes = count_letters(letters, starts), np.diff(starts)
            rows, boxes, inside = [], [], []
            for size in np.unique(sizes):
                here = np.flatnonzero(sizes == size)
                for step, moves in {**MOVES, None: (0, 0)}.items():
                    length = int(size) + (step or 0)
                    for path, found in reach(trees.get(length), points[here], *moves):
                        rows.append(here[found])
                        boxes.append(np.full(len(found), f"{length}:{path}", object))
                        inside.append(np.full(len(found), step is None))
            if rows:
                taken = batch.take(pa.array(np.concatenate(rows)))
                placed = [pa.array(np.concatenate(boxes), pa.string()), pa.array(np.concatenate(inside)), *taken.columns]
                yield pa.RecordBatch.from_arrays(placed, ["box", "inside", "word", "n"])

    return place


def search(box: pa.Table) -> pa.Table:
    """How many words inside the box are one edit from each word, and the commonest of them."""
    words, n = box["word"].combine_chunks(), box["n"].to_numpy()
    letters, starts = spell(words)
    points, sizes = count_letters(letters, starts), np.diff(starts)
    inside = box["inside"].to_numpy()
    targets, asking = np.flatnonzero(inside), np.flatnonzero(~inside)
    if not len(targets):
        return _answers(words, n, asking[:0], asking[:0])
    # All letters that no word inside has count as one.
    used = np.flatnonzero(points[targets].any(0))
    points = np.column_stack([points[:, used], sizes - points[:, used].sum(1)]).astype(np.int16 if sizes.max() < 10_000 else np.int64)
    tree = grow(points[targets], LEAF)
    held = {path: targets[rows] for path, rows in reach(tree, points[targets], 0, 0)}
    pairs = []
    for size in np.unique(sizes[asking]):
        rows = asking[sizes[asking] == size]
        up, down = MOVES[int(sizes[targets[0]] - size)]
        for path, near in reach(tree, points[rows], up, down):
            members = held[path]
            step = max(1, PAIR_BYTES // (1024 * len(members)))
            for i in range(0, len(near), step):
                some = rows[near[i : i + step]]
                apart = np.abs(points[some][:, None] - points[members][None]).sum(2)
                x, y = np.nonzero(apart == up + down)
                pairs.append((some[x], members[y]))
    a, b = (np.concatenate([pair[side] for pair in pairs] or [targets[:0]]) for side in (0, 1))
    near = one_edit(letters, starts, a, b)
    return _answers(words, n, a[near], b[near])


def _answers(words: pa.Array, n: np.ndarray, a: np.ndarray, b: np.ndarray) -> pa.Table:
    texts = np.array(words.to_pylist(), object)
    # By the asking word, then the commonest other word, then the first in code-point order.
    order = np.lexsort((texts[b].astype(str), -n[b], a)) if len(a) else a
    asked, first, count = np.unique(a[order], return_index=True, return_counts=True)
    best = b[order][first]
    return pa.table({"word": pa.array(texts[asked], pa.string()), "near": pa.array(count), "form": pa.array(texts[best], pa.string()), "form_n": pa.array(n[best], pa.int64())})


def near_words(words: DataFrame, sample: int = SAMPLE, box_words: int = BOX) -> DataFrame:
    """``word``, ``n_near`` and of the commonest near word ``form`` and ``form_n``, where there is one.

    ``words`` has each ``word``, of letters up to U+00FF, once and its occurrences ``n``.
    """
    trees = boxes_of(words.select("word").orderBy(F.xxhash64("word")).limit(sample), words.count(), box_words)
    dealt = words.select("word", "n").mapInArrow(deal(trees), "box string, inside boolean, word string, n long")
    found = dealt.groupBy("box").applyInArrow(search, "word string, near long, form string, form_n long")
    # min_by keeps the first in code-point order among equals.
    best = F.min_by(F.struct("form", "form_n"), F.struct(-F.col("form_n"), F.col("form")))
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("best")).select("word", "n_near", "best.form", "best.form_n")


def follow(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last form that is reached from it; ``forms`` has ``word`` and ``form``.

    Each round doubles the steps taken, so their number grows with the logarithm of the
    longest chain.  Forms must not lead back to a word.
    """
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.toDF("root", "further")
        moved = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")).checkpoint()
        roots = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            return roots


def group_variants(words: DataFrame, ratio: int = 2, sample: int = SAMPLE, box_words: int = BOX) -> DataFrame:
    """Every word with its ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    The form is the commonest word that is one letter inserted, deleted or replaced
    away, if it is at least ``ratio`` (above 1) times as common; else null.  The root is
    the last word reached from form to form, or the word itself.
    """
    words = words.select("word", "n").checkpoint()
    near = near_words(words, sample, box_words)
    strong = F.col("form_n") >= ratio * F.col("n")
    found = words.join(near, "word", "left").select(
        "word", F.when(strong, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(strong, F.col("form_n")).alias("form_n")
    ).checkpoint()
    roots = follow(found.filter("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def count_words(runs: DataFrame, least: int = LEAST) -> DataFrame:
    """Words of at least ``SHORTEST`` letters with their occurrences ``n``; ``runs`` has one ``word`` a row."""
    return runs.filter(F.length("word") >= SHORTEST).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least)


def letter_runs(text: Column) -> Column:
    """All runs of letters in a text, with A to Z in lower case; null has none."""
    return F.regexp_extract_all(lower_ascii(text), F.lit(RUN), F.lit(0))
