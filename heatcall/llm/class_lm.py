"""Language-model scores from a class-based bigram model.

The model predicts each token's class from the class before, and the token from
its class.  Classes come from exchange clustering (Brown et al.): units move to the
class that makes the training text likeliest until few moves are left.  The most
frequent words are units of their own; all others first share a unit by their last two
letters.  Then each of them moves to the class that makes its own occurrences likeliest,
given the classes before them.  As the class before a token, such a word still counts
with its unit, which needs no look-up.

Counts cover all training texts.  Those of the most frequent words, of a fixed
number, travel with the scoring function; the other words of a text meet their
counts and classes in a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatcall.llm.words import in_parts, split_words

END = ""  # the token after each text; no word is empty
SMOOTHING = 0.1
CARRIED_WORDS = 200_000
OWN_UNITS = 1_000
ENDINGS = 300
CLASSES = 60
SWEEPS = 8
BACKOFF = 5.0
UNIT_WEIGHT = 3.0


def text_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokens of all texts, A-Z in lower case, each text followed by its end; and their numbers."""
    words, counts = split_words(pc.ascii_lower(texts))
    before = np.cumsum(counts)
    # Every word moves on by the number of ends before it; the last place holds the end token.
    order = np.insert(np.arange(len(words)), before, len(words))
    return pa.concat_arrays([words, pa.array([END])]).take(pa.array(order)), counts + 1


def count_tokens(texts: DataFrame, text: str = "text") -> DataFrame:
    """``word`` and ``n`` for every distinct token, added up in each batch before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_parts(batch.column(0)):
                found = text_tokens(part)[0].value_counts()
                yield pa.RecordBatch.from_arrays([found.field(0), found.field(1)], ["word", "n"])

    return texts.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Units:
    """Own units for some words, then units of endings, then one for the rest."""

    words: pa.Array
    endings: pa.Array

    def __len__(self) -> int:
        return len(self.words) + len(self.endings) + 1

    def of(self, words: pa.Array) -> np.ndarray:
        ending = pc.fill_null(pc.index_in(pc.utf8_slice_codeunits(words, -2), self.endings), len(self.endings))
        own = pc.index_in(words, self.words)
        return pc.coalesce(own, pc.add(ending, len(self.words))).to_numpy(zero_copy_only=False)


def choose_units(counts: DataFrame) -> Units:
    """The end token and the most frequent words, and the most frequent endings."""
    words = counts.filter(F.col("word") != END).orderBy(F.desc("n"), "word").limit(OWN_UNITS).select("word").toArrow()
    ending = F.right("word", F.lit(2)).alias("ending")
    endings = counts.groupBy(ending).agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "ending").limit(ENDINGS).select("ending").toArrow()
    return Units(pa.array([END, *words["word"].to_pylist()], pa.string()), pa.array(endings["ending"].to_pylist(), pa.string()))


def count_pairs(texts: DataFrame, units: Units, text: str = "text") -> np.ndarray:
    """How often each unit follows each other; a text's first token follows an end."""
    size = len(units)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_parts(batch.column(0)):
                coded = text_tokens(part)[0].dictionary_encode()
                codes = units.of(coded.dictionary)[coded.indices.to_numpy()]
                pairs, n = np.unique(previous(codes).astype(np.int64) * size + codes, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n, pa.int64())], ["pair", "n"])

    found = texts.select(text).mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(size * size)
    pairs[found["pair"].to_numpy()] = found["n"].to_numpy()
    return pairs.reshape(size, size)


def previous(codes: np.ndarray) -> np.ndarray:
    """The unit before each; texts end with the end token, so the first follows one too."""
    return np.concatenate([[0], codes[:-1]]) if len(codes) else codes


def entropy_term(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1e-12))


def exchange_classes(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """Class of each unit, by moving units while that makes the pairs likelier."""
    size = len(pairs)
    totals = pairs.sum(0) + pairs.sum(1)
    order = np.argsort(-totals, kind="stable")
    of = np.empty(size, int)
    of[order] = np.arange(size) % classes
    member = np.eye(classes)[of]
    table = member.T @ pairs @ member
    for _ in range(sweeps):
        moved = 0
        for unit in order:
            if not totals[unit]:
                continue
            old, own = of[unit], pairs[unit, unit]
            after = np.bincount(of, pairs[unit], classes)
            before = np.bincount(of, pairs[:, unit], classes)
            after[old] -= own
            before[old] -= own
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= own
            # What each class would gain: its row, its column, and where they cross.
            terms, cross = entropy_term(table), np.diag(table)
            row = (entropy_term(table + after) - terms).sum(1)
            column = (entropy_term(table + before[:, None]) - terms).sum(0)
            corner = entropy_term(cross + after + before + own) - entropy_term(cross + after) - entropy_term(cross + before) + entropy_term(cross)
            rows, columns = table.sum(1), table.sum(0)
            sums = entropy_term(rows + after.sum() + own) - entropy_term(rows) + entropy_term(columns + before.sum() + own) - entropy_term(columns)
            new = int(np.argmax(row + column + corner - sums))
            table[new] += after
            table[:, new] += before
            table[new, new] += own
            of[unit] = new
            moved += new != old
        if moved < size // 100:
            break
    return of


def class_words(texts: DataFrame, units: Units, classes: np.ndarray, likelier: np.ndarray, text: str = "text") -> DataFrame:
    """``word``, ``n`` and ``class`` of every word without a unit of its own.

    ``likelier`` has, for each class before a word (row), what each class would add to
    the log-likelihood.  Rows with a null ``word`` count, as ``class``, pairs of a class
    before and the word's own (``before * CLASSES + own``).
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_parts(batch.column(0)):
                coded = text_tokens(part)[0].dictionary_encode()
                indices, codes = coded.indices.to_numpy(), units.of(coded.dictionary)
                before = classes[previous(codes[indices])]
                other = codes[indices] >= len(units.words)
                pairs, n = np.unique(indices[other].astype(np.int64) * CLASSES + before[other], return_counts=True)
                word, before = np.divmod(pairs, CLASSES)
                yield pa.RecordBatch.from_arrays([coded.dictionary.take(pa.array(word)), pa.array(before, pa.int32()), pa.array(n, pa.int64())], ["word", "before", "n"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in batches:
            seen = batch.column(1)
            rows = np.repeat(np.arange(len(seen)), pc.list_value_length(seen).to_numpy())
            before, n = (seen.flatten().field(i).to_numpy() for i in range(2))
            table = np.bincount(rows * CLASSES + before, n, len(seen) * CLASSES).reshape(-1, CLASSES)
            first = classes[units.of(batch.column(0))]
            gains = table @ likelier
            # The unit's class starts ahead: a few occurrences alone say little.
            gains[np.arange(len(seen)), first] += UNIT_WEIGHT
            own = gains.argmax(1)
            pairs += np.bincount(before * CLASSES + own[rows], n, len(pairs)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(table.sum(1).astype(np.int64)), pa.array(own, pa.int32())], ["word", "n", "class"])
        at = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.nulls(len(at), pa.string()), pa.array(pairs[at]), pa.array(at, pa.int32())], ["word", "n", "class"])

    # Each task has counted its batches, so a word brings few rows; one shuffle serves both groupings.
    counted = texts.select(text).mapInArrow(count, "word string, before int, n long").repartition("word")
    by_word = counted.groupBy("word", "before").agg(F.sum("n").alias("n")).groupBy("word").agg(F.collect_list(F.struct("before", "n")))
    return by_word.mapInArrow(choose, "word string, n long, class int")


def most_frequent(words: DataFrame, most: int) -> DataFrame:
    """Up to ``most`` words: all above a cutoff count, found from how many words have about each count."""
    level = F.floor(F.log2("n") * 8)
    numbers = sorted(words.groupBy(level.alias("level")).count().collect(), reverse=True)
    fitting = np.cumsum([row["count"] for row in numbers]) <= most
    kept = [row["level"] for row, fits in zip(numbers, fitting) if fits]
    return words.filter(level >= min(kept)) if kept else words.limit(0)


@dataclass
class ClassModel:
    """What scoring needs besides the counts of rare words."""

    units: Units
    classes: np.ndarray
    transitions: np.ndarray  # log10 chance of a class (column) after another (row)
    emission_totals: np.ndarray  # log10 of each class's smoothed number of tokens
    carried: pa.Array
    carried_logs: np.ndarray
    carried_classes: np.ndarray
    train_tokens: int
    distinct: int


def fit(texts: DataFrame, text: str = "text") -> tuple[ClassModel, DataFrame]:
    """The model, and the saved counts and classes of all training tokens.  Null texts count as empty."""
    counts = count_tokens(texts, text).checkpoint()
    units = choose_units(counts)
    pairs = count_pairs(texts, units, text)
    classes = exchange_classes(pairs)
    member = np.eye(CLASSES)[classes]
    table = member.T @ pairs @ member
    # How likely each class before a word (row) is for words of a class (column).
    before = (table.sum(1, keepdims=True) + SMOOTHING) / (table + SMOOTHING).sum()
    likelier = np.log((table + BACKOFF * before) / (table.sum(0) + BACKOFF))
    others = class_words(texts, units, classes, likelier, text).checkpoint()
    # Words with a unit of their own keep its class.
    own = len(units.words)
    table = member.T @ pairs[:, :own] @ member[:own]
    for row in others.filter("word is null").groupBy("class").agg(F.sum("n").alias("n")).collect():
        table[divmod(row["class"], CLASSES)] += row["n"]
    places = texts.sparkSession.createDataFrame(list(zip(units.words.to_pylist(), classes[:own].tolist())), "word string, class int")
    words = counts.join(F.broadcast(places), "word").select("word", "n", "class").union(others.filter("word is not null"))
    kinds = np.zeros(CLASSES)
    for row in words.groupBy("class").count().collect():
        kinds[row["class"]] = row["count"]
    tokens = table.sum(0)
    # Pairs of classes never seen fall back on how common the class is.
    common = (tokens + SMOOTHING) / (tokens + SMOOTHING).sum()
    transitions = np.log10((table + BACKOFF * common) / (table.sum(1, keepdims=True) + BACKOFF))
    carried = most_frequent(words, CARRIED_WORDS).toArrow()
    model = ClassModel(
        units, classes, transitions, np.log10(tokens + SMOOTHING * (kinds + 1)), pa.array(carried["word"].to_pylist(), pa.string()),
        np.log10(carried["n"].to_numpy() + SMOOTHING), carried["class"].to_numpy(), int(tokens.sum()), int(kinds.sum()),
    )
    return model, words


def score(docs: DataFrame, model: ClassModel, counts: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text.

    Returns the key, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability by word frequency alone),
    ``score`` (by the class model) and ``perplexity`` (of the class model).
    A null text counts as empty: it has just its end.  Repeated rows stay apart.
    """
    key_type = docs.schema[key].dataType.simpleString()
    schema = f"row long, `{key}` {key_type}, word string, step int, n long, n_tokens long, n_known long, shared double, classed double"

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for texts in in_parts(batch.column(2)):
                yield from measure_part(batch.slice(start, len(texts)))
                start += len(texts)

    def measure_part(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        tokens, sizes = text_tokens(batch.column(2))
        coded = tokens.dictionary_encode()
        indices = coded.indices.to_numpy()
        place = pc.index_in(coded.dictionary, model.carried)
        known = pc.is_valid(place).to_numpy(zero_copy_only=False)
        place = pc.fill_null(place, -1).to_numpy(zero_copy_only=False)
        logs = np.append(model.carried_logs, 0.0)[place]
        by_unit = model.classes[model.units.of(coded.dictionary)]
        own = np.where(known, np.append(model.carried_classes, 0)[place], by_unit)
        # Texts end with the end token, so the first token follows one too.
        before = np.concatenate([model.classes[:1], by_unit[indices][:-1]])[: len(indices)]
        steps = np.where(known[indices], model.transitions[before, own[indices]] - model.emission_totals[own[indices]], 0.0)
        rows = np.repeat(np.arange(len(sizes)), sizes)
        sums = [np.bincount(rows, values, len(sizes)) for values in (known[indices], logs[indices], steps)]
        nothing = np.zeros(len(sizes), int)
        yield output(batch, np.arange(len(sizes)), pa.nulls(len(sizes), pa.string()), nothing, nothing, sizes, *sums)
        # The other words go on to meet their counts and classes, once for each text, word and class before.
        rare = ~known[indices]
        pairs, n = np.unique((rows[rare] * len(coded.dictionary) + indices[rare]) * CLASSES + before[rare], return_counts=True)
        pairs, before = np.divmod(pairs, CLASSES)
        at, word = np.divmod(pairs, max(1, len(coded.dictionary)))
        zero = np.zeros(len(at))
        for i in range(0, len(at), 100_000):
            part = slice(i, i + 100_000)
            step = before[part] * CLASSES + by_unit[word[part]]
            yield output(batch, at[part], coded.dictionary.take(pa.array(word[part])), step, n[part], zero[part], zero[part], zero[part], zero[part])

    def output(batch, at, words, step, n, sizes, known, shared, classed) -> pa.RecordBatch:
        places = pa.array(at, pa.int64())
        numbers = [pa.array(np.asarray(c, np.int64)) for c in (n, sizes, known)]
        columns = [batch.column(0).take(places), batch.column(1).take(places), words, pa.array(step, pa.int32()), *numbers, pa.array(shared), pa.array(classed)]
        return pa.RecordBatch.from_arrays(columns, ["row", key, "word", "step", "n", "n_tokens", "n_known", "shared", "classed"])

    def listed(values: np.ndarray) -> Column:
        """The values as one constant array."""
        return F.split(F.lit(",".join(map(repr, values.reshape(-1).tolist()))), ",").cast("array<double>")

    parts = docs.select(F.monotonically_increasing_id().alias("row"), key, text).mapInArrow(measure, schema)
    # Rows without a word get one that matches nothing and spreads them evenly.
    parts = parts.withColumn("word", F.coalesce("word", F.concat(F.lit("\t"), F.col("row").cast("string"))))
    met = parts.join(counts.withColumnRenamed("n", "seen"), "word", "left")
    # Words never seen keep the class of their unit.
    own = F.coalesce("class", F.col("step") % CLASSES)
    step = F.get(listed(model.transitions), F.col("step") - F.col("step") % CLASSES + own) - F.get(listed(model.emission_totals), own)
    summed = met.groupBy("row").agg(
        F.max(key).alias(key),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(F.col("seen").isNotNull(), F.col("n")).otherwise(0)).alias("n_known"),
        F.sum(F.col("shared") + F.col("n") * F.log10(F.coalesce("seen", F.lit(0)) + SMOOTHING)).alias("shared"),
        F.sum(F.col("classed") + F.when(F.col("n") > 0, F.col("n") * step).otherwise(0)).alias("classed"),
    )
    whole = float(np.log10(model.train_tokens + SMOOTHING * (model.distinct + 1)))
    return summed.select(
        key,
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        (F.col("shared") - F.col("n_tokens") * whole).alias("base_score"),
        (F.col("shared") + F.col("classed")).alias("score"),
        F.pow(F.lit(10.0), -(F.col("shared") + F.col("classed")) / F.col("n_tokens")).alias("perplexity"),
    )
