"""Reports without reference SQL, checked against brute-force computations."""

from __future__ import annotations

import math
import time

import pandas as pd
import pytest

from heatcall import config as C
from heatcall.operators import adjusted
from heatcall.plans import reports
from heatcall.plans.study import Study

from .helpers import  lists


def test_approximate_quantiles_are_within_one_percent_of_rank(spark, small_dir):
    enriched = Study.load(spark, small_dir).enriched().select(C.GROUP, "degree").toPandas()
    got = reports.approx_degree_quantiles_by_group(spark, small_dir).toPandas()
    for row in got.itertuples(index=False):
        label = row[0]
        degrees = sorted(enriched.loc[enriched[C.GROUP].isna() if label is None else enriched[C.GROUP] == label, "degree"])
        n = len(degrees)
        assert row.n == n
        slack = max(1, math.ceil(0.01 * n))
        for q, value in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, d in enumerate(degrees) if d == value]
            assert ranks and min(abs(r - target) for r in ranks) <= slack


def test_exposure_adjusted_share_by_brute_force(spark, small_dir):
    study = Study.load(spark, small_dir)
    calls = study.enriched().select(C.GROUP, "bucket").toPandas().fillna({"bucket": "<none>"})
    hours = study.readings.select("bucket").toPandas().fillna({"bucket": "<none>"})
    hour_share = hours["bucket"].value_counts(normalize=True)
    got = adjusted.exposure_adjusted_share(study.enriched(), study.readings, C.GROUP).toPandas()
    for row in got.dropna(subset=[C.GROUP]).itertuples(index=False):
        mine = calls[calls[C.GROUP] == row[0]]
        bucket = row.bucket if row.bucket is not None else "<none>"
        share = (mine["bucket"] == bucket).mean()
        assert row.calls == (mine["bucket"] == bucket).sum()
        assert row.adjusted_index == pytest.approx(share / hour_share[bucket])


def test_standardized_ratio_by_brute_force(spark, small_dir):
    study = Study.load(spark, small_dir)
    df = study.enriched().select("zipcode", C.GROUP, "bucket").toPandas().fillna({"bucket": "<none>", C.GROUP: "<none>"})
    rate = df.groupby(["bucket", C.GROUP]).size() / df.groupby("bucket").size()
    got = reports.standardized_ratio_by_zip(spark, small_dir).toPandas().fillna({C.GROUP: "<none>"})
    for row in got.sample(n=min(40, len(got)), random_state=1).itertuples(index=False):
        area = df[df["zipcode"] == row.zipcode]
        expected = sum(n * rate.get((b, row[1]), 0.0) for b, n in area.groupby("bucket").size().items())
        assert row.observed == (area[C.GROUP] == row[1]).sum()
        assert row.expected == pytest.approx(expected)
        assert row.standardized_ratio == pytest.approx(100 * row.observed / expected)


def _replay_hourly(batches, lateness_hours):
    """Plain-Python replay of the hourly stream: closed counts and late ids.

    Batch n sees the watermark left by batches before it (latest arrival
    minus the lateness).  A record is late when its hour ended by then; the
    last watermark closes hours by the same comparison.
    """
    arrivals, counts, late = [], {}, []

    def ended(hour):
        return bool(arrivals) and hour + pd.Timedelta(hours=1) <= max(arrivals) - pd.Timedelta(hours=lateness_hours)

    for rows in batches:
        hours = [(number, arrival.floor("h")) for number, arrival in rows]
        late += [number for number, hour in hours if ended(hour)]
        for _, hour in [pair for pair in hours if not ended(pair[1])]:
            counts[hour] = counts.get(hour, 0) + 1
        arrivals += [arrival for _, arrival in rows]
    return {hour: n for hour, n in counts.items() if ended(hour)}, sorted(late)
