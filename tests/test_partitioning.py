"""Results do not depend on how many partitions the shuffles use."""

from __future__ import annotations

from collections import Counter

import pytest

from epiweave.plans import outbreak, seasonal, surveillance


def _norm(v):
    # Sums of doubles in another order differ in the last bits.
    if isinstance(v, float):
        return round(v, 9)
    return tuple(v) if isinstance(v, list) else v


def _rows(df):
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


JOBS = [
    (surveillance.flu_row_ordinal, {}),
    (surveillance.detection_edges, {}),
    (surveillance.country_zone_edges, {}),
    (seasonal.seasonal_zscores, {}),
    (outbreak.outbreak_report_nodes, {}),
    (outbreak.connected_outbreaks, {"max_hops": 3}),
]


@pytest.mark.parametrize("job,kwargs", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_same_rows_with_other_partition_counts(spark, sf0001, job, kwargs):
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    try:
        results = []
        for n in ("1", "5", "13"):
            spark.conf.set(key, n)
            results.append(_rows(job(spark, sf0001, **kwargs)))
    finally:
        spark.conf.set(key, before)
    assert results[0] == results[1] == results[2]
    assert sum(results[0].values()) > 0
