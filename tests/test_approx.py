"""Approximate aggregates against exact answers on the sf0.01 tables, within their bounds."""

from __future__ import annotations

import bisect
import os

import duckdb

from epiweave.plans import surveillance as sv


def _duck(folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW flu_reports AS SELECT * FROM read_parquet('{os.path.join(folder, 'flu_reports.parquet')}')")
    return con


def test_reports_per_territory_year_within_bounds(spark, sf001):
    got = {(r["country"], r["year"]): r["reports"] for r in sv.approx_reports_per_territory_year(spark, sf001).collect()}
    exact_sql = f"""
        SELECT country, CAST(year(start) AS INT) AS year, count(DISTINCT report_id) AS n
        FROM ({sv.TYPED_FLU_REPORTS_SQL}) WHERE start IS NOT NULL GROUP BY 1, 2"""
    exact = {(c, y): n for c, y, n in _duck(sf001).execute(exact_sql).fetchall()}
    assert set(got) == set(exact)
    small = [k for k, n in exact.items() if n < 100]
    assert all(got[k] == exact[k] for k in small)
    close = sum(abs(got[k] - n) <= 0.05 * n for k, n in exact.items())
    assert close >= 0.95 * len(exact)


def test_positivity_quantiles_rank_within_one_percent(spark, sf001):
    rows = sv.approx_positivity_quantiles(spark, sf001).collect()
    sql = f"""SELECT country, positive / processed AS p FROM ({sv.TYPED_FLU_REPORTS_SQL}) WHERE processed > 0"""
    values = {}
    for country, p in _duck(sf001).execute(sql).fetchall():
        values.setdefault(country, []).append(p)
    assert {r["country"] for r in rows} == set(values)
    for r in rows:
        v = sorted(values[r["country"]])
        n = len(v)
        assert r["n"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            lo, hi = bisect.bisect_left(v, got), bisect.bisect_right(v, got)
            assert lo < hi, "the estimate must be one of the values"
            # Some rank at which the value sits is within 1% of n of the exact rank.
            target = q * n
            assert min(abs(k - target) for k in (lo, hi - 1, max(lo, min(hi - 1, round(target))))) <= 0.01 * n + 1
