"""Seasonal baseline, covering weeks and z-scores against a plain Python computation."""

from __future__ import annotations

import calendar
import datetime as dt
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from epiweave.operators import seasonal as ss

SCHEMA = "report_id bigint, country string, start date, positive bigint, processed bigint"


def _years_back(d: dt.date, y: int) -> dt.date:
    year = d.year - y
    day = min(d.day, calendar.monthrange(year, d.month)[1])
    return dt.date(year, d.month, day)


def _brute_zscores(reports, origin, first, last, years):
    o = dt.date.fromisoformat(origin)
    out = {}
    for w in range(first, last + 1):
        g = o + dt.timedelta(days=7 * w)
        for country in {r[1] for r in reports}:
            own = [r for r in reports if r[1] == country]
            base = [r[3] for y in range(1, years + 1) for r in own
                    if abs((r[2] - _years_back(g, y)).days) < 15]
            cover = [r for r in own if r[2] < g < r[2] + dt.timedelta(days=7)]
            if not base or not cover:
                continue
            mean = statistics.fmean(base)
            sd = statistics.stdev(base) if len(base) > 1 else None
            zs = [(r[3] - mean) / sd for r in cover if sd]
            out[(country, g)] = statistics.fmean(zs) if zs else None
    return out


def test_band_is_strict_on_both_sides(spark):
    g = dt.date(2020, 6, 10)
    anchor = dt.date(2019, 6, 10)
    starts = [anchor - dt.timedelta(days=15), anchor - dt.timedelta(days=14),
              anchor + dt.timedelta(days=14), anchor + dt.timedelta(days=15)]
    reports = spark.createDataFrame([(i, "A", s, 10 * (i + 1), 100) for i, s in enumerate(starts)], SCHEMA)
    grid = spark.createDataFrame([(g,)], "grid_date date")
    rows = ss.seasonal_baseline(reports, grid, 1, 1).collect()
    assert [(r["n"], r["mean"]) for r in rows] == [(2, 25.0)]


def test_leap_day_anchor_falls_back_to_28_february(spark):
    grid = spark.createDataFrame([(dt.date(2020, 2, 29),)], "grid_date date")
    days = {r["day"] for r in ss.band_days(grid, 1).collect()}
    assert min(days) == dt.date(2019, 2, 28) - dt.timedelta(days=14)
    assert max(days) == dt.date(2019, 2, 28) + dt.timedelta(days=14)
    assert len(days) == 29


def test_covering_week_is_strict(spark):
    g = dt.date(2020, 6, 10)
    starts = [g, g - dt.timedelta(days=7), g - dt.timedelta(days=6), g - dt.timedelta(days=1)]
    reports = spark.createDataFrame([(i, "A", s, 1, 1) for i, s in enumerate(starts)], SCHEMA)
    grid = spark.createDataFrame([(g,)], "grid_date date")
    got = sorted(r["report_id"] for r in ss.covering_rows(reports, grid, 1).collect())
    assert got == [2, 3]


def test_week_grid_rejects_empty_range(spark):
    with pytest.raises(ValueError):
        ss.week_grid(spark, "2020-01-01", 5, 4)


@pytest.mark.parametrize("origin", ["2019-02-27", "2020-02-29"])
def test_zscores_match_plain_computation(spark, origin):
    rnd = random.Random(7)
    reports = []
    rid = 0
    for country, start in (("A", dt.date(2015, 11, 2)), ("B", dt.date(2016, 1, 4)), ("C", dt.date(2019, 1, 7))):
        d = start
        while d < dt.date(2020, 6, 1):
            if rnd.random() < 0.85:  # some weeks are missing
                pos = rnd.choice([0, 5, 5, 12, 30, 31, 80])
                reports.append((rid, country, d, pos, pos + rnd.randint(0, 50)))
                rid += 1
            d += dt.timedelta(days=7)
    # Two reports of one country in the same week, and one constant-valued country (sd 0).
    reports.append((rid, "A", dt.date(2019, 3, 4), 44, 50))
    for i in range(4):
        reports.append((rid + 1 + i, "Z", dt.date(2016 + i, 3, 4), 9, 9))
    reports.append((rid + 9, "Z", dt.date(2020, 3, 2), 9, 9))
    df = spark.createDataFrame(reports, SCHEMA)
    got = {(r["country"], r["start_date"]): r["devs"] for r in ss.seasonal_zscores(df, origin, 0, 10, 4).collect()}
    want = _brute_zscores(reports, origin, 0, 10, 4)
    assert set(got) == set(want)
    for k, v in want.items():
        if v is None:
            assert got[k] is None
        else:
            assert math.isclose(got[k], v, rel_tol=1e-9, abs_tol=1e-12)


def test_season_windows_count_each_start_near_an_anchor_without_joining_pairs(spark):
    starts = [dt.date(2011, 2, 14), dt.date(2011, 2, 15), dt.date(2011, 3, 14), dt.date(2011, 3, 15), dt.date(2012, 2, 28), dt.date(2012, 2, 28), dt.date(2015, 1, 1)]
    points = [("x", dt.date(2012, 2, 29)), ("x", dt.date(2013, 2, 28)), ("y", dt.date(2013, 2, 28)), ("x", dt.date(2013, 2, 28))]
    history = spark.createDataFrame([("x", d, 1) for d in starts], "country string, start date, n int")
    found = ss.season_windows(spark.createDataFrame(points, "country string, day date"), history, "day", 2, n=F.sum("n"))
    totals = {tuple(r[:2]): r[2] for r in found.groupBy("country", "day").agg(F.sum("n")).collect()}
    # 29 February goes back to 28 February, so its seasons start on 14 February and end on 14 March.
    assert totals == {("x", dt.date(2012, 2, 29)): 3, ("x", dt.date(2013, 2, 28)): 5, ("y", dt.date(2013, 2, 28)): None}
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()


def test_season_windows_list_anchors_after_the_shuffle_and_keep_odd_rows(spark):
    day, before = dt.date(2013, 3, 4), dt.date(2012, 3, 5)
    history = spark.createDataFrame([("x", before, 2.0), ("x", before, 2.0), ("x", None, 5.0), (None, before, 7.0), ("x", before, None)],
                                    "country string, start date, value double")
    points = spark.createDataFrame([("x", day), ("x", None), (None, day), ("z", day)], "country string, day date")
    found = ss.season_windows(points, history, "day", 1, n=F.count("value"), total=F.sum("value"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted([("x", day, 2, 4.0), (None, day, 1, 7.0), ("z", day, 0, None)], key=str)
    assert ss.season_windows(points, history.limit(0), "day", 3, n=F.count("value")).count() == 9
    plan = found.select("*")._jdf.queryExecution().executedPlan().toString()  # a copy that has not run has one plan
    assert plan.count("Generate explode(") == 2 and "Exchange" not in plan[:plan.rindex("Generate explode(")]


def test_seasonal_zscores_read_the_reports_once(spark):
    # Two reports a week, one without a number of positives in the last one.
    rows = [(i, "A", dt.date(2014 + i // 2, 3, 4), 3 * i % 7, 9) for i in range(10)] + [(10, "A", dt.date(2019, 3, 4), 8, 9), (11, "A", dt.date(2019, 3, 4), None, 9)]
    found = ss.seasonal_zscores(spark.createDataFrame(rows, SCHEMA), "2019-03-06", 0, 0, 5)
    earlier = [r[3] for r in rows[:10]]
    assert [r.devs for r in found.collect()] == pytest.approx([(8 - statistics.mean(earlier)) / statistics.stdev(earlier)])
    assert found._jdf.queryExecution().sparkPlan().toString().count("Join") == 1
