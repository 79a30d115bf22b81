"""Outages and outliers of meter readings, against plain loops."""

from __future__ import annotations

import datetime as dt
import re
import statistics
from collections import defaultdict

import pytest

from wattlake.plans import energy
from wattlake.plans.meters import energy_reading_outliers, meter_outages_by_node

HOUR = dt.timedelta(hours=1)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_outages_equal_walking_every_hour(spark, request, which):
    d = request.getfixturevalue(which)
    covered = defaultdict(set)
    for r in energy.energy_rows_with_schema(spark, d).collect():
        if r.node is not None and r.ts is not None:
            covered[r.site, r.node].add(r.ts.replace(minute=0, second=0, microsecond=0))
    latest, expected = max(max(h) for h in covered.values()), set()
    for (site, node), hours in covered.items():
        at, stopped, missing = min(hours), None, 0
        while at <= latest:
            if at in hours and stopped:
                expected.add((site, node, stopped, at, missing))
                stopped, missing = None, 0
            elif at not in hours:
                stopped, missing = stopped or at, missing + 1
            at += HOUR
        if stopped:
            expected.add((site, node, stopped, None, missing))
    rows = [tuple(r) for r in meter_outages_by_node(spark, d).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected


def test_outliers_equal_looking_back_from_each_reading(spark, odd, scratch):
    # A made-up meter beside the stored ones: repeated moments, a gap of months, the exact limit of 90 days and one runaway value.
    start = dt.datetime(2025, 1, 1)
    made = [(i, start + dt.timedelta(days=k), 1.0 + k % 3) for i, k in enumerate([*range(12), 11, 95, 96, 101, 300])] + [(99, start + dt.timedelta(days=12), 50.0)]
    stored = spark.read.parquet(f"{odd}/energy_readings.parquet")
    rows = spark.createDataFrame([(-1 - i, None, "made-up", str(ts), str(kwh)) for i, ts, kwh in made], "reading_id long, site string, node string, ts string, energy_kwh string")
    stored.unionByName(rows, allowMissingColumns=True).write.parquet(f"{scratch}/energy_readings.parquet")
    meters = defaultdict(list)
    for r in energy.energy_rows_with_schema(spark, scratch).collect():
        if None not in (r.node, r.ts, r.energy_kwh):
            meters[r.site, r.node].append((r.ts, r.energy_kwh, r.reading_id))
    got = {r.reading_id: r for r in energy_reading_outliers(spark, scratch).collect()}
    assert len(got) == sum(map(len, meters.values())) and got[-100].outlier
    for readings in meters.values():
        for ts, kwh, i in readings:
            earlier = [e for t, e, _ in readings if ts - dt.timedelta(days=90) <= t < ts]
            assert got[i].n_earlier == len(earlier)
            if len(earlier) < 5:
                assert (got[i].usual_low, got[i].usual_high, got[i].outlier) == (None, None, None)
                continue
            mean, reach = statistics.fmean(earlier), 3 * statistics.stdev(earlier)
            assert got[i].usual_low == pytest.approx(mean - reach, abs=1e-7) and got[i].usual_high == pytest.approx(mean + reach, abs=1e-7)
            assert got[i].outlier == (kwh < mean - reach - 1e-6 or kwh > mean + reach + 1e-6)


def test_outliers_are_found_from_running_totals(spark, odd, capsys):
    """A window that slides would go over up to 90 days of readings for every reading."""
    energy_reading_outliers(spark, odd).explain()
    starts = re.findall(r"specifiedwindowframe\(\w+, ([^,]+),", capsys.readouterr().out)
    assert starts and set(starts) == {"unboundedpreceding$()"}
