"""Series clean-up and reshaping against pandas and hand-computed values."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from epiweave.operators import panel as pn

SCHEMA = "country string, start_date date, devs double"


def _d(i):
    return dt.date(2020, 1, 1) + dt.timedelta(days=7 * i)


def test_centered_mean_worked_example(spark):
    values = [1, 2, 4, 8, 16, 32, 64]
    df = spark.createDataFrame([("X", _d(i), float(v)) for i, v in enumerate(values)], SCHEMA)
    got = [r["smoothed"] for r in pn.centered_mean(df).orderBy("start_date").collect()]
    assert got == [None, None, 3.75, 7.5, 15.0, 30.0, None]


def test_centered_mean_matches_pandas_rolling(spark):
    rows = [(c, _d(i), float((i * 7 + len(c)) % 11)) for c in ("A", "BB", "CCC") for i in range(9)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r["country"], r["start_date"]): r["smoothed"] for r in pn.centered_mean(df).collect()}
    pdf = pd.DataFrame(rows, columns=["country", "start_date", "devs"]).pivot(
        index="start_date", columns="country", values="devs")
    want = pdf.rolling(4, center=True).mean()
    for c in pdf.columns:
        for d, v in want[c].items():
            g = got[(c, d)]
            assert (g is None and pd.isna(v)) or g == pytest.approx(v)


def test_complete_series_keeps_only_series_present_on_every_date(spark):
    rows = [("full", _d(0), 1.0), ("full", _d(1), 2.0), ("full", _d(2), 3.0),
            ("gap", _d(0), 1.0), ("gap", _d(2), 3.0),
            ("nullish", _d(0), 1.0), ("nullish", _d(1), None), ("nullish", _d(2), 3.0)]
    df = spark.createDataFrame(rows, SCHEMA)
    kept = {r["country"] for r in pn.complete_series(df).collect()}
    assert kept == {"full"}
    # Pandas: transpose, drop missing, transpose back.
    wide = pd.DataFrame(rows, columns=["country", "start_date", "devs"]).pivot(
        index="start_date", columns="country", values="devs")
    assert set(wide.T.dropna().T.columns) == kept


def test_mostly_complete_series_fills_missing_dates_with_nulls(spark):
    # With a limit of 3, "b" (2 dates missing) stays and "c" (3 missing: one null, two absent) goes.
    rows = [("a", _d(0), 1.0), ("a", _d(1), 2.0), ("a", _d(2), 3.0), ("b", _d(0), 1.0),
            ("c", _d(1), None)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted((r["country"], r["start_date"], r["devs"]) for r in pn.mostly_complete_series(df, 3).collect())
    assert got == [("a", _d(0), 1.0), ("a", _d(1), 2.0), ("a", _d(2), 3.0),
                   ("b", _d(0), 1.0), ("b", _d(1), None), ("b", _d(2), None)]


def test_drop_series_ignores_absent_names(spark):
    df = spark.createDataFrame([("a", _d(0), 1.0), ("b", _d(0), 2.0)], SCHEMA)
    assert {r["country"] for r in pn.drop_series(df, ["b", "absent"]).collect()} == {"a"}
    assert pn.drop_series(df, []).count() == 2


def test_panel_round_trip_and_duplicate_cell(spark):
    rows = [("a", _d(0), 1.0), ("b", _d(0), None), ("a", _d(1), 3.0)]
    df = spark.createDataFrame(rows, SCHEMA)
    panel = pn.to_panel(df, "start_date", "country", "devs")
    assert panel.columns == ["start_date", "a", "b"]
    back = {(r["country"], r["start_date"]): r["devs"] for r in
            pn.from_panel(panel, "start_date", "country", "devs").collect()}
    assert back == {("a", _d(0)): 1.0, ("b", _d(0)): None, ("a", _d(1)): 3.0, ("b", _d(1)): None}
    dup = spark.createDataFrame(rows + [("a", _d(0), 9.0)], SCHEMA)
    with pytest.raises(ValueError):
        pn.to_panel(dup, "start_date", "country", "devs")
