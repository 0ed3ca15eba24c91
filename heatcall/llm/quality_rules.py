"""Quality rules whose cutoffs keep the share of good texts rejected under a limit.

Each rule rejects texts in which one measure is too high.  Sets of cutoffs, one for
each rule, are tried from lenient to strict on labelled good texts of one stratum,
such as a language.  A set passes if an exact binomial test shows that its rules
together reject fewer good texts than allowed; the first failure ends the sequence,
so no correction is needed within it.  The allowed error is divided by the number of
strata (Bonferroni).  Strata with too few good texts for any test to pass form one
stratum with the rows that have none.  Hence, with probability ``1 - error``, all
rules together reject at most ``max_rejected`` of the good texts in every stratum.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatcall.llm.words import in_parts, split_words

BLANKS = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
CONTINUATION = bytes(range(0x80, 0xC0))
MEASURES = "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long"

# Cutoffs of each rule, from lenient to strict.  The last ones are tried together, so
# the rule with the most cutoffs, for the surest sign of a bad text, tightens first.
RULES = {
    "symbols_per_word": (4.0, 3.0, 2.0, 1.5, 1.0, 0.7, 0.5, 0.35, 0.25, 0.15, 0.1, 0.05),
    "repeated_lines": (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1),
    "repeated_words": (0.45, 0.4, 0.35, 0.3, 0.25, 0.2, 0.15, 0.1),
    "word_length": (40.0, 30.0, 25.0, 20.0, 17.0, 15.0, 13.0, 12.0, 11.0, 10.0),
}


def repeated_words(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Words of each text inside 3-word windows that the text holds twice or more."""
    out = np.zeros(len(counts), np.int64)
    if len(codes) < 3:
        return out
    rows = np.repeat(np.arange(len(counts)), counts)
    # Number the word pairs, then the triples, so that no product can overflow.
    size = int(codes.max()) + 1
    pairs = np.unique(codes[:-1].astype(np.int64) * size + codes[1:], return_inverse=True)[1]
    triples = np.unique(pairs[:-1] * size + codes[2:], return_inverse=True)[1]
    inside = rows[:-2] == rows[2:]
    _, which, seen = np.unique(triples[inside] * len(counts) + rows[:-2][inside], return_inverse=True, return_counts=True)
    repeated = np.zeros(len(codes) - 2, bool)
    repeated[inside] = seen[which] > 1
    covered = np.zeros(len(codes), bool)
    for step in range(3):
        covered[step : len(codes) - 2 + step] |= repeated
    return np.bincount(rows[covered], minlength=len(counts))


def measure_texts(texts: pa.Array) -> pa.Array:
    """Counts of a text's words, their characters, symbols, lines and repeats; null counts as empty."""
    counts, chars, symbols, lines, copies, repeats = ([] for _ in range(6))
    for part in in_parts(texts):
        words, held = split_words(part)
        counts.extend(held)
        repeats.extend(repeated_words(words.dictionary_encode().indices.to_numpy(), held))
        for text in part.cast(pa.binary()).to_pylist():
            text = text or b""
            chars.append(len(text.translate(None, BLANKS + CONTINUATION)))
            symbols.append(len(text) - len(text.translate(None, SYMBOLS)))
            filled = [line for line in text.split(b"\n") if line.strip()]
            lines.append(len(filled))
            copies.append(len(filled) - len(set(filled)))
    columns = [pa.array(c, pa.int64()) for c in (counts, chars, symbols, lines, copies, repeats)]
    return pa.StructArray.from_arrays(columns, [c.split()[0] for c in MEASURES.split(", ")])


def rule_values() -> dict[str, Column]:
    """Each rule's measure, from the columns of ``MEASURES``."""

    def share(part: str, whole: str) -> Column:
        return F.col(part) / F.greatest(F.col(whole), F.lit(1))

    return {
        "symbols_per_word": share("n_symbols", "n_words"),
        "repeated_lines": share("n_dup_lines", "n_lines"),
        "repeated_words": share("n_repeat_words", "n_words"),
        "word_length": share("word_chars", "n_words"),
    }


def at_most(rejected: int, total: int, share: float) -> float:
    """Chance of at most ``rejected`` among ``total`` if each is rejected with chance ``share``."""
    if rejected >= total:
        return 1.0
    log_term = (
        math.lgamma(total + 1) - math.lgamma(rejected + 1) - math.lgamma(total - rejected + 1)
        + rejected * math.log(share) + (total - rejected) * math.log1p(-share)
    )
    if rejected > total * share:
        return 1.0  # no evidence; the terms below would not shrink
    term = chance = math.exp(log_term)
    for k in range(rejected, 0, -1):
        term *= k / (total - k + 1) * (1 - share) / share
        chance += term
        if term < 1e-12 * chance:
            break
    return min(chance, 1.0)


def cutoff_sets() -> list[dict[str, float]]:
    """Sets of cutoffs by rule, each at least as strict as the one before."""
    steps = max(map(len, RULES.values()))
    return [{rule: cuts[i - steps] for rule, cuts in RULES.items() if steps - i <= len(cuts)} for i in range(steps)]


def exceeds(cutoffs: dict[str, float]) -> Column:
    """True if any measure exceeds the cutoff of its rule."""
    values = rule_values()
    return reduce(Column.__or__, (values[rule] > cut for rule, cut in cutoffs.items()), F.lit(False))


def fit_cutoffs(good: DataFrame, stratum: str, max_rejected: float = 0.05, error: float = 0.05) -> dict[str | None, dict[str, float]]:
    """Cutoffs by stratum and rule from the measures of good texts.

    Counts cover all rows of ``good``.  The cutoffs under None are for all strata
    without their own, and for null.  They are missing if even all good texts of
    those strata are too few for any set to pass.
    """
    sets = cutoff_sets()
    rejected = [F.count_if(exceeds(cutoffs)).alias(f"set {i}") for i, cutoffs in enumerate(sets)]
    counted = good.groupBy(F.col(stratum).cast("string").alias("stratum")).agg(F.count("*").alias("total"), *rejected).collect()
    # Without a single rejection, a test passes from this many texts on.
    fewest = math.log(error / max(1, len(counted))) / math.log1p(-max_rejected)
    totals: dict[str | None, np.ndarray] = {}
    for name, *counts in counted:
        name = name if counts[0] >= fewest else None
        totals[name] = totals.get(name, 0) + np.array(counts)
    found: dict[str | None, dict[str, float]] = {name: {} for name in totals if name is not None}
    for name, (total, *counts) in totals.items():
        for cutoffs, n in zip(sets, counts):
            if at_most(int(n), int(total), max_rejected) > error / len(totals):
                break
            found[name] = cutoffs
    return found


def breaks_rule(cutoffs: dict[str | None, dict[str, float]], stratum: str) -> Column:
    """True if a measure exceeds the cutoff of its rule in the row's stratum."""
    own = (F.when(F.col(stratum).cast("string") == name, exceeds(cuts)) for name, cuts in cutoffs.items() if name is not None)
    return F.coalesce(*own, exceeds(cutoffs.get(None, {})))


def base_failed(min_words: int = 50, max_repeat_percent: int = 50) -> Column:
    """True for texts that are too short or mostly repeat themselves."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))


def check_rules(docs: DataFrame, good: DataFrame, keep: Sequence[str] = ("doc_id",), key: str = "doc_id", stratum: str = "lang") -> DataFrame:
    """Measure every text and decide whether it stays.

    ``good`` has the ``key`` of texts known to be good.  Returns the columns
    ``keep``, the measures, ``base_failed`` and ``kept``, one row per input row.
    Cutoffs come from good texts that pass the base rules, since the others are
    rejected anyway.
    """
    # Texts are measured once; the small rows serve both the cutoffs and the verdicts.
    names = dict.fromkeys([*keep, key, stratum])
    text_measures = F.arrow_udf(measure_texts, MEASURES)
    measured = docs.select(*names, text_measures("text").alias("_m")).select(*names, "_m.*").withColumn("base_failed", base_failed()).checkpoint()
    known = measured.filter("not base_failed").join(good.select(key).distinct(), key, "left_semi")
    cutoffs = fit_cutoffs(known, stratum)
    kept = ~F.col("base_failed") & ~breaks_rule(cutoffs, stratum)
    return measured.withColumn("kept", kept).select(*keep, *(c.split()[0] for c in MEASURES.split(", ")), "base_failed", "kept")
