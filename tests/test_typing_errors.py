"""Single typing errors in labels against every listed label, tried one by one.  All labels are made up."""

from __future__ import annotations

import random

from heatcall.operators import cleaning, spelling
from heatcall.operators.labels import Lists
from heatcall.plans import jobs
from tests.helpers import LIST_SCHEMA, call, calls_df

LISTED = ["Asthma", "Hypotension", "Hypertension", "Chest Pain - STEMI", "Pain", "Rain", "CO", "Other"]


def errors_of(label: str) -> set[str]:
    letters = "abeghinoprst -"
    found = {label[:i] + label[i + 1 :] for i in range(len(label))}
    found |= {label[:i] + c + label[i + k :] for i in range(len(label) + 1) for c in letters for k in (0, 1)}
    found |= {label[:i] + label[i + 1] + label[i] + label[i + 2 :] for i in range(len(label) - 1)}
    return found - {label}


def test_errors_are_corrected_where_one_label_fits(spark, scratch):
    rng = random.Random(9)
    typed = [w for label in LISTED for w in rng.sample(sorted(errors_of(label.lower())), 25)]
    typed += [*LISTED, "Hypetension", "chest pain –  stemi", "Gain", "Asthmaaa", None, "x; " * 900, "o", "Unlisted thing"]
    typed = [t for t in typed if t is None or t.strip()]
    rows = [("other_impression", "Pain", None, 1), ("other_impression", "Other", None, 2), ("study_zip", "21201", None, 1)]
    rows += [("category", label, f"{label}s", i) for i, label in enumerate(LISTED) if label not in ("Pain", "Other")]
    lists = Lists(spark.createDataFrame(rows, LIST_SCHEMA), len(rows))
    calls = cleaning.clean_calls(calls_df(spark, [call(number=f"I{i}", impression=t) for i, t in enumerate(typed + typed[:9])]), lists)
    found = jobs.correct_misspelled_labels(spark, calls, lists, f"{scratch}/out").collect()
    assert len(found) == len(typed) + 9

    def key(text: str) -> str:
        return " ".join(text.lower().replace("–", "-").split())

    errors = {label: errors_of(label.lower()) | {label.lower()} for label in LISTED}
    several = set()
    for row in found:
        text = row.typed_impression
        options = [] if text is None else [x for x in LISTED if x.lower() == key(text)] or [x for x in LISTED if key(text) in errors[x]]
        assert row.candidates == len(options), (text, options)
        assert row.primary_impression == (options[0] if len(options) == 1 else text)
        label = row.primary_impression
        group = "Other" if label in ("Pain", "Other") else label
        assert row.primary_impression_group == group
        assert row.primary_impression_category == (f"{label}s" if group in LISTED and group != "Other" else group)
        if len(options) > 1:
            several.add((text, tuple(sorted(options))))
    review = spark.read.parquet(f"{scratch}/out/review").collect()
    assert {(r.typed_impression, tuple(r.options)) for r in review} == several and ("Hypetension", ("Hypertension", "Hypotension")) in several


def test_labels_without_calls_or_lists(spark):
    lists = Lists(spark.createDataFrame([], LIST_SCHEMA), 0)
    calls = cleaning.clean_calls(calls_df(spark, []), lists)
    assert spelling.correct_typing_errors(calls, spelling.typing_errors(calls, lists), lists).count() == 0


def test_labels_are_counted_in_one_pass_over_the_calls(spark, scratch):
    lists = Lists(spark.createDataFrame([("category", "Asthma", "Respiratory", 1)], LIST_SCHEMA), 1)
    calls_df(spark, [call(impression="Astma"), call(impression="Asthma")]).write.parquet(f"{scratch}/calls")
    errors = spelling.typing_errors(spark.read.parquet(f"{scratch}/calls"), lists)
    assert "parquet" not in errors._jdf.queryExecution().optimizedPlan().toString()
    assert sorted((r.typed_impression, r.calls, r.corrected) for r in errors.collect()) == [("Asthma", 1, "Asthma"), ("Astma", 1, "Asthma")]
