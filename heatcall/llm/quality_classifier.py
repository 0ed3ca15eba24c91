"""Quality classifier: random-indexing vectors, pooled, into a small network.

Every word gives two units: its lower-case form and its shape (``Word,`` has the
shape ``Aa,``).  A unit has a sparse random index vector; its context vector sums
the index vectors of the units around it in the training texts.  A text is the
mean of its units' context vectors, which a two-layer network turns into the
probability of label 1.  A temperature fitted on texts that the network has not
seen calibrates that probability.

The model is fitted on at most ``sample_rows`` labelled texts; scoring is an Arrow
function over any number of texts, with a model of fixed size.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatcall.llm.words import in_parts, split_words, sums_by_text

SAMPLE_ROWS = 4_000
MAX_UNITS = 20_000
MIN_COUNT = 3
DIMENSIONS = 64
NONZEROS = 4
REACH = 3
HIDDEN = 16
RARE = "\trare"
WORDS_AT_ONCE = 20_000


@dataclass(frozen=True)
class QualityModel:
    """Units with their vectors already sent through the first layer."""

    units: pa.Array
    projected: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: float
    temperature: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1 for each text."""
        # The mean is linear, so the first layer can be applied to units beforehand.
        means = [pooled(self.projected, *unit_codes(part, self.units)) for part in in_parts(texts)]
        hidden = np.tanh(np.concatenate([np.zeros((0, len(self.hidden_bias))), *means]) + self.hidden_bias)
        return sigmoid((hidden @ self.output + self.output_bias) / self.temperature)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * np.asarray(x, np.float64)))


def word_units(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Lower-case form and shape of each word; shapes start with a tab."""
    shapes = words
    for pattern, sign in ((r"\p{Lu}+", "A"), (r"[\p{Ll}\p{Lo}]+", "a"), (r"\p{N}+", "0")):
        shapes = pc.replace_substring_regex(shapes, pattern, sign)
    return pc.utf8_lower(words), pc.binary_join_element_wise("\t", shapes, "")


def unit_codes(texts: pa.Array, units: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unit numbers (word, shape) of every word, and each text's number of words.

    Units outside the table count as the last one, the unit of rare things.
    """
    words, counts = split_words(texts)
    coded = words.dictionary_encode()
    table = np.stack(
        [pc.fill_null(pc.index_in(u, units), len(units) - 1).to_numpy(zero_copy_only=False) for u in word_units(coded.dictionary)],
        axis=1,
    )
    return table.astype(np.int32)[coded.indices.to_numpy()], counts


def pooled(vectors: np.ndarray, codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Mean of the unit vectors of each text, a part of the texts at a time."""
    sums = np.zeros((len(counts), vectors.shape[1]))
    ends = np.cumsum(counts)
    start = 0
    while start < len(counts):
        first = ends[start] - counts[start]
        stop = max(start + 1, int(np.searchsorted(ends, first + WORDS_AT_ONCE, "right")))
        part = codes[first : ends[stop - 1]]
        sums[start:stop] = sums_by_text(vectors[part[:, 0]] + vectors[part[:, 1]], counts[start:stop])
        start = stop
    return sums / np.maximum(2 * counts, 1)[:, None]


def frequent_units(texts: pa.Array) -> pa.Array:
    """The units seen ``MIN_COUNT`` times or more, the most frequent first, then the rare one."""
    words = split_words(texts)[0].value_counts()
    units = pa.table({"unit": pa.concat_arrays(list(word_units(words.field(0)))), "n": pa.concat_arrays([words.field(1)] * 2)})
    seen = units.group_by("unit").aggregate([("n", "sum")]).filter(pc.field("n_sum") >= MIN_COUNT)
    kept = sorted((-c, u) for u, c in zip(seen["unit"].to_pylist(), seen["n_sum"].to_pylist()))
    return pa.array([u for _, u in kept[:MAX_UNITS]] + [RARE], pa.string())


def context_vectors(codes: np.ndarray, n_units: int, rng: np.random.Generator) -> np.ndarray:
    """Sum the index vectors of the units up to ``REACH`` places away, scaled to unit length."""
    flat = codes.reshape(-1)
    places = rng.integers(0, DIMENSIONS, (n_units, NONZEROS))
    signs = rng.choice([-1.0, 1.0], (n_units, NONZEROS))
    total = np.zeros(n_units * DIMENSIONS)
    for start in range(0, len(flat), 25 * WORDS_AT_ONCE):
        part = flat[start : start + 25 * WORDS_AT_ONCE]
        for step in range(1, REACH + 1):
            for centre, other in ((part[step:], part[:-step]), (part[:-step], part[step:])):
                for k in range(NONZEROS):
                    total += np.bincount(centre * DIMENSIONS + places[other, k], signs[other, k], len(total))
    vectors = total.reshape(n_units, DIMENSIONS)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    # Most contexts share the commonest units; what is left tells units apart.
    return vectors - vectors.mean(axis=0)


def fit_network(x: np.ndarray, y: np.ndarray, rng: np.random.Generator, steps: int = 400, rate: float = 0.02) -> list[np.ndarray]:
    """Weights of tanh(x W + b) v + c, fitted by Adam on the log loss."""
    weights = [rng.normal(0, 0.3, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.3, HIDDEN), np.zeros(1)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        w, b, v, c = weights
        hidden = np.tanh(x @ w + b)
        error = (sigmoid(hidden @ v + c) - y) / len(y)
        back = np.outer(error, v) * (1 - hidden**2)
        slopes = [x.T @ back + 1e-4 * w, back.sum(0), hidden.T @ error + 1e-4 * v, error.sum(keepdims=True)]
        for i, slope in enumerate(slopes):
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.999 * second[i] + 0.001 * slope**2
            weights[i] = weights[i] - rate * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return weights


def fit_temperature(logits: np.ndarray, y: np.ndarray) -> float:
    """The divisor of the logits that makes ``y`` likeliest."""
    if not len(y):
        return 1.0
    grid = np.geomspace(0.25, 8, 61)
    losses = [np.logaddexp(0, np.where(y == 1, -logits, logits) / t).mean() for t in grid]
    return float(grid[int(np.argmin(losses))])


def sample_labelled(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``text`` and ``label`` of the labelled documents whose keys hash lowest.

    ``labels`` has the columns ``key`` and ``label``.  Keys are chosen before any text
    is read, so that only the texts of the sample leave the scan.
    """
    known = labels.filter("label in (0, 1)").select(key, "label")
    chosen = docs.select(key).join(known, key).orderBy(F.xxhash64(key), "label").limit(sample_rows).distinct()
    # At most ``sample_rows`` small rows.
    return docs.select(key, F.col(text).alias("text")).join(F.broadcast(chosen), key).select("text", "label")


def fit(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS, seed: int = 7) -> QualityModel:
    """Fit on the columns ``text`` and ``label`` (0 or 1) of at most ``sample_rows`` rows.

    The sample takes the rows whose text and label hash lowest, so reruns agree.
    Rows with a null label are left out.  Without both labels in the sample,
    every text scores 0.5.  One task holds the sample; only the model leaves it.
    """
    known = labelled.select(F.coalesce("text", F.lit("")).alias("text"), F.col("label").cast("int").alias("label")).filter("label in (0, 1)")

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if parts := list(batches):
            rows = pa.Table.from_batches(parts)
            model = fit_sample(rows["text"].combine_chunks().cast(pa.string()), rows["label"].to_numpy(), seed)
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)])], ["model"])

    trained = known.orderBy(F.xxhash64("text", "label")).limit(sample_rows).mapInArrow(train, "model binary").collect()
    return pickle.loads(trained[0]["model"]) if trained else fit_sample(pa.array([], pa.string()), np.zeros(0, int), seed)


def fit_sample(texts: pa.Array, labels: np.ndarray, seed: int = 7) -> QualityModel:
    """Fit on texts and labels in memory."""
    rng = np.random.default_rng(seed)
    if len(np.unique(labels)) < 2:
        return QualityModel(pa.array([RARE]), np.zeros((1, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), 0.0, 1.0)
    units = frequent_units(texts)
    codes, counts = unit_codes(texts, units)
    vectors = context_vectors(codes, len(units), rng)
    x = pooled(vectors, codes, counts)
    held = rng.random(len(x)) < 0.2
    if len(np.unique(labels[~held])) < 2:
        held[:] = False
    centre, spread = x[~held].mean(0), x[~held].std(0) + 1e-6
    w, b, v, c = fit_network((x[~held] - centre) / spread, labels[~held], rng)
    w, b = w / spread[:, None], b - (centre / spread) @ w
    logits = np.tanh(x[held] @ w + b) @ v + c
    return QualityModel(units, vectors @ w, b, v, float(c[0]), fit_temperature(logits, labels[held]))


def quality_score(model: QualityModel) -> Callable[[Column | str], Column]:
    """A column function from a text to its probability of label 1.

    Null and empty texts get the score of a text without words.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return score
