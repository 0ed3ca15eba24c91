"""Round trips: CSV exports, CSV extracts, workbooks and restartable stages."""

from __future__ import annotations

import csv
import glob
import gzip
import io
import os
import shutil
import zipfile
from datetime import datetime

import pytest
from heatcall.plans import jobs, stages
from heatcall.sources import sinks, storage

from .helpers import call, calls_df


def test_csv_sink_keeps_nulls_and_empty_strings_apart(spark, scratch):
    rows = [call(number="a", impression=""), call(number="b", impression=None), call(number="c", code="")]
    df = calls_df(spark, rows)
    path = f"{scratch}/out"
    assert sinks.write_csv(df, path) == 3
    written = [name for name in os.listdir(path) if name.startswith("part-")]
    assert written and all(name.endswith(".csv.gz") for name in written)
    back = sinks.read_csv(spark, path, df.schema)
    got = {r.incident_number: (r.primary_impression, r.destination_code) for r in back.collect()}
    assert got == {"a": ("", "4"), "b": (None, "4"), "c": ("Asthma", "")}
    assert storage.is_complete(spark, path)


def test_partitions_are_written_without_a_sort_and_the_session_stays_as_it_was(spark, scratch):
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    with pytest.raises(KeyError), sinks.unsorted_partitions(spark):
        assert int(spark.conf.get(name)) > 3
        raise KeyError
    rows = spark.range(100).selectExpr("id", "id % 3 AS part")
    assert sinks.write_parquet(rows, f"{scratch}/out", ["part"]) == 100
    assert spark.conf.get(name) == before
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/out").collect())) == [(i, i % 3) for i in range(100)]


def _write_extract(path: str, headers: list[str], rows: list[list[str | None]]) -> None:
    with open(path, "w", newline="") as fh:
        writer = csv.writer(fh)
        writer.writerow(headers)
        for row in rows:
            writer.writerow(["NA" if v is None else v for v in row])


def _workbook(rows: list[list[str | None]], shared: bool) -> bytes:
    """A minimal workbook; ``shared`` stores text in the shared-string table."""
    strings: list[str] = []
    cells = []
    for r, values in enumerate(rows, start=1):
        parts = []
        for c, v in enumerate(values):
            if v is None:
                continue
            ref = f"{chr(65 + c)}{r}"
            if shared:
                strings.append(v)
                parts.append(f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>')
            else:
                parts.append(f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>')
        cells.append(f'<row r="{r}">{"".join(parts)}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook {ns} {rel_ns}><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        zf.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>',
        )
        zf.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{''.join(cells)}</sheetData></worksheet>")
        if shared:
            items = "".join(f"<si><t>{s}</t></si>" for s in strings)
            zf.writestr("xl/sharedStrings.xml", f"<sst {ns}>{items}</sst>")
    return buf.getvalue()


def test_stages_resume_and_ignore_partial_writes(spark, small_dir, scratch):
    root = f"{scratch}/stages"
    calls = stages.run_stages(spark, small_dir, root, until="clean_calls")
    first = stages.StageStore(spark, root).finished("clean_calls")
    # A stopped run left a newer-looking folder without a commit marker; it
    # must be ignored.
    os.makedirs(f"{root}/enriched/run-99991231T235959-partial")
    with open(f"{root}/enriched/run-99991231T235959-partial/part-0.parquet", "w") as fh:
        fh.write("not parquet")
    enriched = stages.run_stages(spark, small_dir, root, until="enriched")
    store = stages.StageStore(spark, root)
    assert store.finished("clean_calls") == first
    assert store.finished("enriched") is not None and "partial" not in store.finished("enriched")
    again = stages.run_stages(spark, small_dir, root, until="enriched")
    assert again.count() == enriched.count() > 0
    assert calls.count() > 0


def test_csv_exports_read_back_as_they_were(spark, scratch):
    # Made-up texts that a careless CSV writer would change.
    texts = [" padded ", 'say "hi"', "back\\slash", 'ends in \\"', "two\nlines", "a,b", "", None, '""', "'"]
    received = datetime(2016, 7, 4, 12, 0, 0, 123456)
    df = calls_df(spark, [call(number=f"I{i}", impression=text, received=received) for i, text in enumerate(texts)])
    sinks.write_csv(df, f"{scratch}/exact")
    back = sinks.read_csv(spark, f"{scratch}/exact", df.schema)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def test_csv_exports_refuse_a_text_that_stands_for_null(spark, scratch):
    with pytest.raises(ValueError, match="stands for null"):
        sinks.write_csv(calls_df(spark, [call(impression="NA")]), f"{scratch}/clash")


def test_readers_find_the_newest_complete_run(spark, small_dir, scratch):
    # A copy of its own has no runs yet, whatever earlier tests have left.
    small_dir = shutil.copytree(small_dir, f"{scratch}/data")
    jobs.calls_per_bucket(spark, small_dir)
    jobs.calls_per_bucket(spark, small_dir)
    root = jobs.job_root(spark, "bucket_counts", small_dir)
    newest = sorted(storage.list_dirs(spark, root))[-1]
    sinks.write_parquet(spark.range(1), f"{root}/run-99991231T235959-{storage.new_run_name()[-12:]}/all")
    assert storage.latest_complete_run(spark, root).endswith(newest)


def test_csv_files_are_compressed_at_the_fastest_level(spark, scratch):
    df = spark.range(0, 20000, 1, 1).selectExpr("concat('call ', id * 7919 % 10007, ' of ', id) as text")
    sinks.write_csv(df, f"{scratch}/fast")
    (path,) = glob.glob(f"{scratch}/fast/*.csv.gz")
    with gzip.open(path) as file:
        text = file.read()
    fast, usual = (len(gzip.compress(text, level)) for level in (1, 6))
    assert abs(os.path.getsize(path) - fast) < abs(os.path.getsize(path) - usual)
