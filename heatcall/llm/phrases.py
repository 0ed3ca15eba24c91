"""Frequent phrases and how strongly their words hold together.

A phrase can only be frequent if all its parts are (Apriori), so phrases are found
length by length.  The frequent ones of up to ``k - 1`` words go to all tasks as a
double-array trie: ``base[state] + digit`` is the next state if ``check`` there names
``state``, and a word's number has two digits.  Each task moves the states of all
positions of its texts through the trie together, one word at a time, and counts the
candidates: positions whose ``k - 1`` words end in a state, and so do the ``k - 1``
words from the next position on.  Spark adds up the tasks' counts.

A trie has a bounded number of phrases.  More are dealt, by their first word, to
several tries, with a pass over the texts for each.  Besides, every task holds eight
bytes for each frequent word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatcall.llm.near_copies import mix
from heatcall.llm.words import in_parts, lower_ascii

LEAST = 100  # occurrences of a frequent phrase
LONGEST = 5
TOP = 2000
MAX_PHRASES = 5_000_000  # in one trie, some 200 MB in each task
STOPS = ".,;:!?\n\x0b\x0c\r"
WORD = r"[^\x20\x09.,;:!?\x0A-\x0D]+"
FACTOR = np.uint64(0x9E3779B97F4A7C15)
SHIFT = 31
HASHED_BYTES = 64  # longer words are hashed one by one

# What each byte of a text is: part of a word, a blank, or a stop between pieces.
KIND = np.zeros(256, np.uint8)
KIND[[32, 9]] = 1
KIND[[ord(c) for c in STOPS]] = 2
LOWER = np.arange(256, dtype=np.uint64)
LOWER[65:91] += np.uint64(32)


def read_words(texts: pa.Array, langs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word with its language, and whether the next word follows in its piece."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint64), np.zeros(0, bool)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    kind = KIND[data]
    inside = np.concatenate([[False], kind == 0, [False]])
    edge = np.zeros(len(data) + 1, bool)  # a text begins or ends here
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    hashes = np.zeros(len(starts), np.uint64)
    sizes = ends - starts
    left, place = np.arange(len(starts)), 0
    while len(left) and place < HASHED_BYTES:
        hashes[left] = mix(hashes[left] * FACTOR + LOWER[data[starts[left] + place]] + np.uint64(1))
        place += 1
        left = left[sizes[left] > place]
    for i in left.tolist():
        word = data[starts[i] : ends[i]].tobytes().lower()
        hashes[i] = pd.util.hash_array(np.array([word.decode("latin-1")], object), categorize=False)[0]
    text = np.searchsorted(offsets, starts, "right") - 1
    coded = langs.dictionary_encode()
    names = np.array(coded.dictionary.to_pylist(), object)
    hashes = mix(hashes + pd.util.hash_array(names, categorize=False)[coded.indices.to_numpy()][text] * FACTOR)
    piece = np.searchsorted(np.flatnonzero(kind == 2), starts)
    follows = (text[1:] == text[:-1]) & (piece[1:] == piece[:-1])
    return hashes, np.append(follows, False)[: len(starts)]


@dataclass
class Trie:
    """A double-array trie of phrases; the states of single words are the words' numbers."""

    words: np.ndarray  # sorted hashes of the frequent words; a word's number is its place
    digits: int  # a word's number is read as two digits below this, so that next states lie close together
    base: np.ndarray
    check: np.ndarray
    phrase: np.ndarray  # identifier of the phrase that ends in each state

    @classmethod
    def of(cls, words: np.ndarray, levels: list[pa.Table]) -> "Trie":
        """A trie of the frequent words and of each level's phrases, as ``parent``, ``word`` and ``id``."""
        digits = int(len(words) ** 0.5) + 1
        room = len(words) + 3 * sum(len(level) for level in levels) + 2 * digits
        trie = cls(words, digits, np.zeros(room, np.int64), np.full(room, -1, np.int64), np.zeros(room, np.int64))
        trie.check[: len(words)] = -2  # taken by the words, which have no parent
        trie.phrase[: len(words)] = words.view(np.int64)
        above = np.arange(len(words))
        for level in levels:
            order = np.argsort(trie.phrase[above])
            parents = above[order][np.searchsorted(trie.phrase[above][order], level["parent"].to_numpy())]
            above = trie._add(parents, trie.number(level["word"].to_numpy().view(np.uint64)))
            trie.phrase[above] = level["id"].to_numpy()
        return trie

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """The numbers of words, -1 for those that are not frequent."""
        if not len(self.words):
            return np.full(len(hashes), -1)
        places = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[places] == hashes, places, -1)

    def next(self, states: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """The states that follow, -1 where the trie has none."""
        high, low = np.divmod(numbers, self.digits)
        return np.where(numbers >= 0, self._step(self._step(states, high), low), -1)

    def _step(self, states: np.ndarray, digits: np.ndarray) -> np.ndarray:
        slots = self.base[states] + digits
        return np.where((states >= 0) & (self.check[slots] == states), slots, -1)

    def _add(self, parents: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """Add a further word to each parent; returns the new states."""
        high, low = np.divmod(numbers, self.digits)
        edges, of_edge = np.unique(parents * self.digits + high, return_inverse=True)
        return self._place(self._place(edges // self.digits, edges % self.digits)[of_edge], low)

    def _place(self, parents: np.ndarray, digits: np.ndarray) -> np.ndarray:
        """Give each parent a base at which all its digits find free slots; returns their slots."""
        random = np.random.default_rng(7)
        slots = np.full(len(parents), -1)
        _, group, sizes = np.unique(parents, return_inverse=True, return_counts=True)
        # The largest groups choose first, while most slots are free.
        rank = np.log2(sizes).astype(int)[group]
        for size in range(rank.max(initial=-1), -1, -1):
            open_, failures = np.flatnonzero(rank == size), 0
            while len(open_):
                members = np.unique(group[open_], return_inverse=True)[1]
                bases = random.integers(len(self.words), len(self.check) - self.digits, members.max() + 1)[members]
                tried = bases + digits[open_]
                free = np.zeros(len(tried), bool)
                free[np.unique(tried, return_index=True)[1]] = True
                placed = np.bincount(members, ~(free & (self.check[tried] == -1)))[members] == 0
                done = open_[placed]
                slots[done] = tried[placed]
                self.check[slots[done]] = parents[done]
                self.base[parents[done]] = bases[placed]
                open_ = open_[~placed]
                failures = 0 if placed.any() else failures + 1
                if failures > 100:
                    self._grow()
                    failures = 0
        return slots

    def _grow(self) -> None:
        more = len(self.check) // 8 + 1
        self.base, self.phrase = np.pad(self.base, (0, more)), np.pad(self.phrase, (0, more))
        self.check = np.pad(self.check, (0, more), constant_values=-1)


def count_candidates(trie: Trie, numbers: np.ndarray, follows: np.ndarray, length: int, whole: bool) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the candidates of ``length`` words, each a state and a further word, and their counts.

    ``whole`` says that the trie holds all frequent phrases, so that the words from the
    second on must be one as well.
    """
    states, linked = numbers, follows
    for step in range(1, length - 1):
        states = np.where(linked[: len(states) - 1], trie.next(states[:-1], numbers[step:]), -1)
        linked = linked[:-1] & follows[step:]
    last = numbers[length - 1 :]
    fits = linked[: len(last)] & (states[: len(last)] >= 0) & (last >= 0)
    if whole:
        fits &= states[1 : len(last) + 1] >= 0
    codes, counts = np.unique((states[: len(last)][fits] << SHIFT) | last[fits], return_counts=True)
    return codes, counts


def find_longer(docs: DataFrame, trie: Trie, length: int, whole: bool, least: int) -> DataFrame:
    """The frequent phrases that extend those of the trie: ``parent``, ``word``, ``id`` and ``a``."""
    shared = docs.sparkSession.sparkContext.broadcast(trie)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in in_parts(batch.column(1)):
                hashes, follows = read_words(texts, batch.column(0).slice(done, len(texts)))
                done += len(texts)
                if len(hashes) >= length:
                    codes, counts = count_candidates(shared.value, shared.value.number(hashes), follows, length, whole)
                    yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(counts)], ["code", "n"])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch.column(0).to_numpy()
            parents, words = shared.value.phrase[codes >> SHIFT], shared.value.words[codes & ((1 << SHIFT) - 1)]
            ids = mix(parents.view(np.uint64) * FACTOR + words)
            yield pa.RecordBatch.from_arrays([pa.array(parents), pa.array(words.view(np.int64)), pa.array(ids.view(np.int64)), batch.column(1)], ["parent", "word", "id", "a"])

    counted = docs.mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("a")).filter(F.col("a") >= least)
    return counted.mapInArrow(decode, "parent long, word long, id long, a long")


def count_words(docs: DataFrame) -> DataFrame:
    """``lang``, ``phrase`` and ``a`` of every word; ``docs`` has ``lang`` and ``text``."""
    words = docs.select("lang", F.explode(F.regexp_extract_all("text", F.lit(WORD), 0)).alias("word")).groupBy("lang", "word").count()
    return words.groupBy("lang", lower_ascii(F.col("word")).alias("phrase")).agg(F.sum("count").alias("a"))


def with_hashes(words: DataFrame) -> DataFrame:
    """Words with the ``id`` that ``read_words`` gives them."""

    def hashed(langs: pa.Array, found: pa.Array) -> pa.Array:
        return pa.array(read_words(found, langs)[0].view(np.int64))

    return words.select(F.arrow_udf(hashed, "long")("lang", "phrase").alias("id"), "lang", "phrase", "a")


def frequent_phrases(docs: DataFrame, words: DataFrame, least: int = LEAST, longest: int = LONGEST, max_phrases: int = MAX_PHRASES) -> DataFrame:
    """``lang``, ``phrase``, ``k`` (its words) and ``a`` (occurrences) of all frequent phrases.

    ``docs`` has ``lang`` and ``text``, ``words`` comes from ``count_words``.
    """
    single = with_hashes(words.filter(F.col("a") >= least)).withColumn("first", F.col("id")).checkpoint()
    hashes = np.sort(single.select("id").toArrow()["id"].to_numpy().view(np.uint64))
    if len(np.unique(hashes)) < len(hashes):
        raise ValueError("two frequent words have the same hash")
    levels, found = [], single.select("lang", "phrase", F.lit(1).alias("k"), "a")
    above, size = single, 0
    for length in range(2, longest + 1):
        tries = 1 + size // max_phrases
        parts = []
        for part in range(tries):
            here = F.pmod(F.col("first"), F.lit(tries)) == part
            trie = Trie.of(hashes, [level.filter(here).select("parent", "word", "id").toArrow() for level in levels])
            longer = find_longer(docs, trie, length, tries == 1, least)
            first = above.filter(here).select(F.col("id").alias("parent"), "first", "lang", F.col("phrase").alias("start"))
            last = single.select(F.col("id").alias("word"), F.col("phrase").alias("end"))
            named = longer.join(first, "parent").join(last, "word")
            parts.append(named.select("parent", "word", "id", "first", "lang", F.concat_ws(" ", "start", "end").alias("phrase"), "a").checkpoint())
        above = parts[0]
        for part in parts[1:]:
            above = above.union(part)
        size = above.count()
        if not size:
            break
        levels.append(above)
        found = found.union(above.select("lang", "phrase", F.lit(length).alias("k"), "a"))
    return found


def part_of(phrase: Column, first: Column, length: Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), first, length), " ")


def score_phrases(found: DataFrame, totals: DataFrame) -> DataFrame:
    """Phrases of two words and more with their weakest cut.

    A cut into parts with ``l`` and ``r`` occurrences scores 1000 * a * n / (l * r),
    rounded down; ``totals`` has each language's number of words ``n``.  Equal scores
    give the earlier cut.  Left out are phrases that never occur outside a longer one.
    """
    longer = found.filter("k > 2")
    inner = longer.select("lang", "a", F.explode(F.array(part_of(F.col("phrase"), F.lit(1), F.col("k") - 1), part_of(F.col("phrase"), F.lit(2), F.col("k") - 1))).alias("phrase"))
    covered = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = found.filter("k > 1").join(covered, ["lang", "phrase"], "left").filter("longer is null or longer < a").drop("longer")
    cuts = kept.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("k") - 1)))
    cuts = cuts.withColumns({"left": part_of(F.col("phrase"), F.lit(1), F.col("cut")), "right": part_of(F.col("phrase"), F.col("cut") + 1, F.col("k") - F.col("cut"))})
    counts = found.select("lang", "phrase", "a")
    cuts = cuts.join(counts.toDF("lang", "left", "l"), ["lang", "left"]).join(counts.toDF("lang", "right", "r"), ["lang", "right"])
    exact = "cast(cast(1000 * cast(a as decimal(16, 0)) as decimal(19, 0)) * cast(n as decimal(16, 0)) as decimal(38, 0))"
    scored = cuts.join(totals, "lang").withColumn("score", F.expr(f"{exact} div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))"))
    weakest = F.min_by(F.struct("l", "r", "score"), F.struct("score", "cut"))
    return scored.groupBy("lang", "phrase", "a", "n").agg(weakest.alias("weakest")).select("lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")


def best_of_each(scored: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language with their ``rank``, ranked in shares first."""
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(32))
    first = scored.withColumn("share", share).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order)))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")
    return first.filter(F.col("rank") <= top).withColumn("rank", rank).filter(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations(docs: DataFrame, lang: str = "lang", text: str = "text", least: int = LEAST, longest: int = LONGEST, top: int = TOP, max_phrases: int = MAX_PHRASES) -> DataFrame:
    """The strongest phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    A to Z count as lower case.  Phrases don't cross punctuation or line breaks.  A null
    language is ``und``, a null text is empty, and repeated rows count each time.
    """
    docs = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.coalesce(text, F.lit("")).alias("text"))
    words = count_words(docs).checkpoint()
    found = frequent_phrases(docs, words, least, longest, max_phrases).checkpoint()
    return best_of_each(score_phrases(found, words.groupBy("lang").agg(F.sum("a").alias("n"))), top)
