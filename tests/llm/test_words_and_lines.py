"""Phrases, spelling variants and repeated lines against plain Python.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from heatcall.llm import phrases, repeated_lines, spelling_variants
from heatcall.llm.words import lower_ascii

LETTERS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


# ---- repeated lines ------------------------------------------------------------------

LINE_TEXTS = [
    None, "", "\n", "Menu\nfirst story\nmenu \n", "\tMENU\r\nsecond", " \n\nmenu", "a\nb\na\nc", "A \n b\nd", "É\na", "é\nb\nmenu\n",
    "\n".join(f"line {i}" for i in range(3000)) + "\nmenu", "last\nmenu",
]


def lines_kept(texts: list, least: int) -> list[tuple[int, int, str]]:
    keys = [[line.strip(" \t\n\x0b\x0c\r").translate(LETTERS) for line in (t or "").split("\n")] for t in texts]
    held = Counter(key for line_keys in keys for key in set(line_keys) if key)
    out = []
    for text, line_keys in zip(texts, keys):
        kept = [line for line, key in zip((text or "").split("\n"), line_keys) if held[key] < least]
        out.append((len(line_keys), len(line_keys) - len(kept), "\n".join(kept)))
    return out


@pytest.mark.parametrize("least, batches", [(2, 8), (3, 5), (7, 1)])
def test_common_lines_go_and_others_stay(spark, scratch, least, batches):
    # A row that is there twice counts twice; columns are named like results.
    texts = [*LINE_TEXTS, LINE_TEXTS[6]]
    rows = [(None if i == 3 else i % 12, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept_text string, n_lines int")
    common = repeated_lines.find_common_lines(docs, scratch + "/lines", least=least, batches=batches)
    found = repeated_lines.drop_common_lines(docs, common).collect()
    want = [(r[1], *w) for r, w in zip(rows, lines_kept(texts, least))]
    assert Counter((r.row.text, r.n_lines, r.n_dropped, r.kept_text) for r in found) == Counter(want)


def test_frequent_lines_beyond_the_broadcast_bound_go_too(spark, scratch, monkeypatch):
    monkeypatch.setattr(repeated_lines, "MAX_BROADCAST", 0)
    texts = ["menu\n" + str(i % 7) for i in range(60)] + ["alone"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    common = repeated_lines.find_common_lines(docs, scratch + "/lines", least=9)
    found = repeated_lines.drop_common_lines(docs, common).collect()
    assert Counter((r.n_lines, r.n_dropped, r.kept_text) for r in found) == Counter(lines_kept(texts, 9))


def test_runs_are_merged_by_level_and_taken_up_again(spark, scratch):
    counts = Counter()
    for number in range(9):
        # A new object for each batch, as after a restart.
        runs = repeated_lines.LineRuns(spark, scratch + "/runs", least=4, fan_out=2)
        batch = {line: 1 + line % 2 for line in range(number, number + 5)}
        counts.update(batch)
        runs.add(spark.createDataFrame([(line, line, n) for line, n in batch.items()], repeated_lines.RUN_SCHEMA))
    assert [(first, last) for first, last, _ in runs.current()] == [(0, 7), (8, 8)]
    assert {r.hash for r in runs.common().collect()} == {line for line, n in counts.items() if n >= 4}


def test_no_documents_have_no_lines(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    common = repeated_lines.find_common_lines(docs, scratch + "/lines")
    assert repeated_lines.drop_common_lines(docs, common).count() == 0


# ---- spelling variants ---------------------------------------------------------------


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = (a, b) if len(a) > len(b) else (b, a)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def variants(counts: dict[str, int]) -> set[tuple]:
    near_to = {w: [v for v in counts if near(w, v)] for w in counts}
    form = {}
    for word, others in near_to.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None
    out = set()
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        out.add((word, form[word], root, counts[word], len(near_to[word]), counts.get(form[word])))
    return out


@pytest.mark.parametrize("box, sample", [(4000, 100_000), (20, 100_000), (20, 15)])
def test_variants_are_those_of_all_pairs(spark, box, sample):
    rng = random.Random(5)
    counts = {"".join(rng.choices("abcé", k=rng.randint(5, 8))): rng.randint(3, 60) for _ in range(700)}
    # A chain of forms, words of equal counts, anagrams, and very long words.
    counts |= {"abcdefg": 3, "abcdefgh": 6, "abcdefghi": 12, "abcdefghij": 24, "listen": 5, "silent": 5, "z" * 5000: 3, "z" * 5001: 9}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = spelling_variants.group_variants(words, sample=sample, box_words=box)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {tuple(r) for r in found.collect()} == variants(counts)


def test_no_words_have_no_variants(spark):
    docs = spark.createDataFrame([(None,), ("",), ("one two",)], "text string")
    runs = docs.select(F.explode(spelling_variants.letter_runs(F.col("text"))).alias("word"))
    assert spelling_variants.group_variants(spelling_variants.count_words(runs)).count() == 0


def test_runs_of_letters(spark):
    text = "Ärger-über ÉTÉ's Ωmega naïveté3x ÷"
    found = spark.createDataFrame([(text,)], "text string").select(spelling_variants.letter_runs(F.col("text"))).first()[0]
    assert found == [run.translate(LETTERS) for run in re.findall("[A-Za-zÀ-ÿ]+", text)]


# ---- phrases -------------------------------------------------------------------------


def strongest(docs: list[tuple], least: int, top: int) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in docs:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LETTERS)):
            words = [w for w in re.split("[ \t]", piece) if w]
            totals[lang or "und"] += len(words)
            for k in range(1, 6):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if a >= least}
        covered = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1) if j - i < len(p) and a >= found[p[i:j]]}
        rows = []
        for phrase, a in frequent.items():
            if len(phrase) > 1 and phrase not in covered:
                cuts = [(1000 * a * totals[lang] // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                rows.append((score, a, " ".join(phrase), found[phrase[:k]], found[phrase[k:]]))
        rows.sort(key=lambda r: (-r[0], -r[1], r[2].encode()))
        out += [(lang, i, p, a, l, r, totals[lang], s) for i, (s, a, p, l, r) in enumerate(rows[:top], 1)]
    return out


@pytest.mark.parametrize("max_phrases, top", [(5_000_000, 2000), (40, 30)])
def test_phrases_are_those_of_plain_counting(spark, max_phrases, top):
    rng = random.Random(8)
    words = ["the", "The", "new", "york", "times", "é", "É", "of", "x" * 70, "x" * 71, "and\x1c", "a b"]
    texts = [(rng.choice(["en", "fr", None]), "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t ", ", ", "\n"]) for _ in range(rng.randint(0, 90)))) for _ in range(150)]
    texts += [("en", "new york times " * 50), ("en", None), (None, ""), ("de", " ... "), ("en", "only once here"), *[("en", "the fixed turn of phrase.")] * 12]
    docs = spark.createDataFrame([(i, *t, 0) for i, t in enumerate(texts)], "doc_id long, lang string, text string, a int")
    found = phrases.collocations(docs, least=8, top=top, max_phrases=max_phrases)
    assert sorted(map(tuple, found.collect())) == sorted(strongest(texts, 8, top))


def test_no_texts_have_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([(None, None)], "lang string, text string")).count() == 0


def test_a_trie_leads_to_every_phrase_and_no_other():
    rng = np.random.default_rng(2)
    import pyarrow as pa

    words = np.sort(rng.integers(0, 2**63, 300, np.uint64))
    pairs = np.unique(rng.integers(0, 300, (4000, 2)) ** 2 // 300, axis=0)
    level = pa.table({"parent": words.view(np.int64)[pairs[:, 0]], "word": words.view(np.int64)[pairs[:, 1]], "id": np.arange(len(pairs))})
    trie = phrases.Trie.of(words, [level])
    states, numbers = (grid.ravel() for grid in np.meshgrid(np.arange(300), np.arange(300), indexing="ij"))
    reached = trie.next(states, numbers)
    found = np.column_stack([states, numbers])[reached >= 0]
    assert np.array_equal(found, pairs) and np.array_equal(trie.phrase[reached[reached >= 0]], np.arange(len(pairs)))


def test_only_a_to_z_become_lower_case(spark):
    texts = ["ABC xyz", "ÀÉ Straße ABC", "", None]
    got = spark.createDataFrame([(t,) for t in texts], "text string").select(lower_ascii(F.col("text"))).collect()
    assert [r[0] for r in got] == ["abc xyz", "ÀÉ straße abc", "", None]
