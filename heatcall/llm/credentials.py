"""Secret scans: known credential patterns, and strings that look random.

Three patterns find assigned secrets, access keys and long hexadecimal strings.
Their values are the labelled samples of one character Markov model, and all words
too short to be a key are those of another.  A long run of key characters outside
the patterns' matches is a secret too if the model of secrets explains it far better
than that of ordinary words.  No run is judged by a model that has learned from it,
so keys are found however many there are.

Everything is a Spark expression; only the models' transition counts, at most two
for each pair of letters or digits, pass through the driver.
"""

from __future__ import annotations

import json
import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Kind, pattern, group that holds the value, and its fewest characters.
PATTERNS = (
    ("assign", ASSIGN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]{24,}", 0, 24),
)
# What a text must hold for any pattern to match; texts without it are passed over.
SIGNS = r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]|AKIA|[0-9a-f]{24}"
RANDOM = "random"
KEY_CHARACTERS = "A-Za-z0-9+/_=-"
SHORTEST_RUN = 16
RUN = f"[{KEY_CHARACTERS}]{{{SHORTEST_RUN},}}"
# Signs between letters and digits join ordinary words too, so they tell nothing.
ALPHABET = [ord(c) for c in string.digits + string.ascii_letters]
# Keys may hold any letter or digit; words hold those that they were seen with.
SMOOTHING = {True: 0.5, False: 0.1}
BACKOFF = 5.0
# Natural logarithm of how much likelier a run must be as a secret.
LEAST_RATIO = math.log(1000)


def spans(text: Column, pattern: str, group: int = 0) -> Column:
    """``start``, ``end`` and ``value`` of each match, in characters, the end excluded."""
    regex = F.lit(pattern)
    matches = F.regexp_extract_all(text, regex, F.lit(0))
    # What lies before each match; the text after the last is not needed.
    gaps = F.transform(F.split(text, pattern), lambda gap: F.length(gap))
    lengths = F.transform(matches, lambda m: F.length(m))
    steps = F.arrays_zip(gaps.alias("gap"), lengths.alias("length"))
    ends = F.aggregate(
        F.slice(steps, 1, F.size(lengths)),
        F.array().cast("array<int>"),
        lambda done, s: F.array_append(done, F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0)) + s["gap"] + s["length"]),
    )
    values = matches if group == 0 else F.regexp_extract_all(text, regex, F.lit(group))
    return F.transform(
        F.arrays_zip(ends.alias("end"), lengths.alias("length"), values.alias("value")),
        lambda s: F.struct((s["end"] - s["length"]).alias("start"), s["end"].alias("end"), s["value"].alias("value")),
    )


def of_kind(found: Column, kind: int, fewest: int = 0) -> Column:
    """Spans whose value has ``fewest`` characters or more, with their ``kind``."""
    return F.transform(
        F.filter(found, lambda s: F.length(s["value"]) >= fewest),
        lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end"), s["value"].alias("value")),
    )


def known_secrets(text: Column) -> Column:
    """Spans of all pattern matches, with ``kind``: the pattern's number."""
    found = [of_kind(spans(text, pattern, group), kind, fewest) for kind, (_, pattern, group, fewest) in enumerate(PATTERNS)]
    return F.array_sort(F.concat(*found))


def transitions(run: Column) -> Column:
    """Codes of neighbouring characters: 128 times the first plus the second."""
    codes = F.transform(F.split(run, ""), lambda c: F.ascii(c))
    return F.zip_with(F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes)), lambda a, b: a * 128 + b)


def fit_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of each character transition from labelled strings.

    ``samples`` has ``value`` and ``secret`` (boolean).  A value counts once, however
    many copies it has.  Without samples of one kind, its model is that of evenly
    random characters.  Transitions from or to other signs have a ratio of 0.
    """
    pairs = F.filter(transitions(F.col("value")), lambda p: p.between(0, 128**2 - 1))
    held = samples.distinct().select("secret", F.explode(F.array_distinct(pairs)).alias("pair"))
    counts: dict[bool, dict[int, int]] = {True: {}, False: {}}
    for row in held.groupBy("secret", "pair").count().collect():
        counts[row["secret"]][row["pair"]] = row["count"]
    ratios = [0.0] * 128**2
    for secret, seen in counts.items():
        common = {second: sum(seen.get(first * 128 + second, 0) for first in ALPHABET) + SMOOTHING[secret] for second in ALPHABET}
        total = sum(common.values())
        for first in ALPHABET:
            after = sum(seen.get(first * 128 + second, 0) for second in ALPHABET)
            for second in ALPHABET:
                # Transitions seen seldom fall back on how common the second character is.
                chance = (seen.get(first * 128 + second, 0) + BACKOFF * common[second] / total) / (after + BACKOFF)
                ratios[first * 128 + second] += math.log(chance) if secret else -math.log(chance)
    return ratios


def short_words(content: Column) -> Column:
    """Runs of key characters that are too short to be judged."""
    return F.filter(F.split(content, f"[^{KEY_CHARACTERS}]+"), lambda w: F.length(w).between(2, SHORTEST_RUN - 1))


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", least_ratio: float = LEAST_RATIO) -> DataFrame:
    """Spans of secrets in every text.

    Returns the key, ``known`` (the patterns' matches) and ``secrets`` (those and
    the runs that look random), each with ``start``, ``kind`` (number in
    ``PATTERNS``; the next number for random runs), ``end`` and ``value``, in order.
    Null texts count as empty.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")
    nothing = F.array().cast("array<struct<start:int,end:int,value:string>>")
    # Few texts have spans, so this table is small; it is read for samples and scores.
    found = docs.select(
        key,
        F.when(content.rlike(SIGNS), known_secrets(content)).otherwise(none).alias("known"),
        F.when(content.rlike(RUN), spans(content, RUN)).otherwise(nothing).alias("runs"),
    )
    apart = F.filter("runs", lambda r: ~F.exists("known", lambda k: (k["start"] < r["end"]) & (r["start"] < k["end"])))
    found = found.withColumn("runs", apart).checkpoint()

    secret = found.select(F.explode("known.value").alias("value"), F.lit(True).alias("secret"))
    ordinary = docs.select(F.explode(short_words(content)).alias("value"), F.lit(False).alias("secret"))
    ratios = F.from_json(F.lit(json.dumps(fit_ratios(secret.union(ordinary)))), "array<double>")

    def ratio(run: Column) -> Column:
        return F.aggregate(transitions(run), F.lit(0.0), lambda total, pair: total + F.get(ratios, pair))

    random = of_kind(F.filter("runs", lambda r: ratio(r["value"]) >= least_ratio), len(PATTERNS))
    return found.select(key, "known", F.array_sort(F.concat("known", random)).alias("secrets"))


def written(found: Column | str) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*(F.lit(p[0]) for p in PATTERNS), F.lit(RANDOM))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def count_kind(found: Column | str, kind: int) -> Column:
    return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long")
