"""Streaming jobs: arrivals in two steps, reruns and restarts never lose or repeat lines."""

from __future__ import annotations

import datetime as dt
import os
import random
import statistics

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from epiweave.operators.seasonal import positivity_anomalies
from epiweave.sources.tables import FLU_FEED_SCHEMA, OUTBREAK_FEED_SCHEMA
from epiweave.streaming import jobs as sj

# Feed and bulletin lines below are made up for the test.
FLU_BASE = dict(territory="T", transmission_zone="Z", start_date="2020-01-06", collected="5", processed="10",
                total_positive="2", total_negative="8", a_h1="", a_h1n1pdm09="", a_h3="", a_h5="",
                a_not_subtyped="", b_yamagata="", b_victoria="", b_not_subtyped="",
                received_at=dt.datetime(2020, 1, 20))
NEWS_BASE = dict(don_id="D1", link="l", headline="h", report_date="2020-01-02", country="Xland", iso="XXX",
                 disease_level1="Influenza A", disease_level2="H5N1", notes="n", cases_total="3", deaths="0",
                 cases_confirmed="1", outbreak_epicenter="", received_at=dt.datetime(2020, 1, 3))


def _arrow_schema(spark_schema):
    types = {"bigint": pa.int64(), "string": pa.string(), "timestamp_ntz": pa.timestamp("us")}
    return pa.schema([(f.name, types[f.dataType.simpleString()]) for f in spark_schema.fields])


def _arrive(folder, name, schema, base, lines):
    """Drop one Parquet file of ``lines`` into the watched folder."""
    os.makedirs(folder, exist_ok=True)
    names = schema.fieldNames()
    cols = {n: [{**base, **line}.get(n) for line in lines] for n in names}
    pq.write_table(pa.table(cols, schema=_arrow_schema(schema)), os.path.join(folder, name))


@pytest.fixture
def place(tmp_path):
    return {k: str(tmp_path / k) for k in ("src", "sink", "ckpt")}


def test_flu_ingest_appends_each_line_once_across_restarts(spark, place):
    def run():
        src = sj.file_stream(spark, place["src"], FLU_FEED_SCHEMA)
        return sorted(r["report_id"] for r in sj.ingest_flu_stream(spark, src, place["sink"], place["ckpt"]).collect())

    _arrive(place["src"], "a.parquet", FLU_FEED_SCHEMA, FLU_BASE,
            [dict(feed_row=1), dict(feed_row=2), dict(feed_row=3, collected="0")])
    assert run() == [1, 2]
    # A re-delivered copy of line 1 arrives with a new line.
    _arrive(place["src"], "b.parquet", FLU_FEED_SCHEMA, FLU_BASE, [dict(feed_row=1), dict(feed_row=4)])
    assert run() == [1, 2, 4]
    assert run() == [1, 2, 4]


def test_weekly_positivity_revises_a_week_when_late_lines_arrive(spark, place):
    def run():
        src = sj.file_stream(spark, place["src"], FLU_FEED_SCHEMA)
        rows = sj.weekly_positivity(spark, src, place["sink"], place["ckpt"]).collect()
        return {(r["country"], r["week_start"]): (r["reports"], r["processed"], r["positive"], r["positivity"])
                for r in rows}

    _arrive(place["src"], "a.parquet", FLU_FEED_SCHEMA, FLU_BASE,
            [dict(feed_row=1), dict(feed_row=2, start_date="2020-01-13", total_positive="5")])
    week1, week2 = ("T", dt.date(2020, 1, 6)), ("T", dt.date(2020, 1, 13))
    assert run() == {week1: (1, 10, 2, 0.2), week2: (1, 10, 5, 0.5)}
    # A late line for the first week, and a copy of a line already counted.
    _arrive(place["src"], "b.parquet", FLU_FEED_SCHEMA, FLU_BASE,
            [dict(feed_row=7, total_positive="8", received_at=dt.datetime(2021, 5, 1)), dict(feed_row=1)])
    assert run() == {week1: (2, 20, 10, 0.5), week2: (1, 10, 5, 0.5)}
    assert run() == {week1: (2, 20, 10, 0.5), week2: (1, 10, 5, 0.5)}


def _anomalies(lines):
    """Scores in plain Python: {(country, week): (positivity, baseline weeks, baseline, devs)}."""
    sums = {}
    for line in {line["feed_row"]: {**FLU_BASE, **line} for line in lines}.values():
        key = line["territory"], dt.date.fromisoformat(line["start_date"])
        tested, positive = sums.get(key, (0, 0))
        sums[key] = tested + int(line["processed"]), positive + int(line["total_positive"])
    share = {key: positive / tested if tested else None for key, (tested, positive) in sums.items()}
    want = {}
    for (country, week), value in share.items():
        anchors = [week.replace(year=week.year - y, day=28 if (week.month, week.day) == (2, 29) else week.day) for y in range(1, 21)]
        base = [v for (c, w), v in share.items() if c == country and v is not None and any(abs((w - a).days) < 15 for a in anchors)]
        score = None
        if value is not None and len(set(base)) > 1:
            score = round((value - statistics.mean(base)) / statistics.stdev(base), 9)
        want[country, week] = value, len(base), round(statistics.mean(base), 9) if base else None, score
    return want


def test_positivity_scores_do_not_depend_on_batches_or_restarts(spark, tmp_path):
    r = random.Random(4)
    lines = [dict(feed_row=i, territory=r.choice("TU"), total_positive=str(r.randint(0, 9)), processed=r.choice(["10", "20", "0"]),
                  start_date=str(r.choice([dt.date(2020, 2, 29), dt.date(2019, 3, 4)]) - dt.timedelta(days=7 * r.choice([0, 1, 2, 52, 53, 104, 107, 156]))))
             for i in range(70)]

    def run(folder):
        src = sj.file_stream(spark, f"{folder}/src", FLU_FEED_SCHEMA, max_files_per_trigger=1)
        rows = sj.weekly_positivity_anomalies(spark, src, f"{folder}/sink", f"{folder}/ckpt").collect()
        return {(x[0], x[1]): (x[2], x[3], *(None if v is None else round(v, 9) for v in x[4:])) for x in rows}

    for n in (1, 3):
        folder = str(tmp_path / str(n))
        for part in range(n):
            _arrive(f"{folder}/src", f"{part}.parquet", FLU_FEED_SCHEMA, FLU_BASE, lines[part::n] + lines[:2])
            if part == 1:
                run(folder)  # stop and go on later
        assert run(folder) == run(folder) == _anomalies(lines)


def test_a_late_line_sends_out_the_later_weeks_that_it_changes(spark, place):
    def run():
        src = sj.file_stream(spark, place["src"], FLU_FEED_SCHEMA)
        sj.weekly_positivity_anomalies(spark, src, place["sink"], place["ckpt"])
        log = spark.read.parquet(os.path.join(place["sink"], "scores"))
        last = log.agg(F.max("batch_id")).first()[0]
        return {(r["country"], str(r["week_start"]), r["baseline_weeks"]) for r in log.filter(F.col("batch_id") == last).collect()}

    weeks = ["2018-01-08", "2019-01-07", "2020-01-06", "2020-06-01"]
    _arrive(place["src"], "a.parquet", FLU_FEED_SCHEMA, FLU_BASE, [dict(feed_row=i, start_date=w) for i, w in enumerate(weeks)])
    assert run() == {("T", weeks[0], 0), ("T", weeks[1], 1), ("T", weeks[2], 2), ("T", weeks[3], 0)}
    _arrive(place["src"], "b.parquet", FLU_FEED_SCHEMA, FLU_BASE, [dict(feed_row=9, start_date="2018-12-31")])
    assert run() == {("T", "2018-12-31", 1), ("T", weeks[2], 3)}


def test_bulletin_dedup_keeps_the_first_copy(spark, place):
    def run():
        src = sj.file_stream(spark, place["src"], OUTBREAK_FEED_SCHEMA)
        return sorted((r["source_row"], r["don_id"]) for r in
                      sj.dedup_bulletins(spark, src, place["sink"], place["ckpt"]).collect())

    _arrive(place["src"], "a.parquet", OUTBREAK_FEED_SCHEMA, NEWS_BASE,
            [dict(source_row=5), dict(source_row=6, don_id="D2")])
    assert run() == [(5, "D1"), (6, "D2")]
    _arrive(place["src"], "b.parquet", OUTBREAK_FEED_SCHEMA, NEWS_BASE,
            [dict(source_row=9), dict(source_row=10, don_id="D3"), dict(source_row=11, don_id="D1", notes="other")])
    assert run() == [(5, "D1"), (6, "D2"), (10, "D3"), (11, "D1")]
    assert run() == [(5, "D1"), (6, "D2"), (10, "D3"), (11, "D1")]


def test_outbreak_graph_upsert_is_idempotent(spark, place):
    lookup = spark.createDataFrame([(1, "XXX", "Xland", "R", ""), (2, "YYY", "Yland", "R", "")],
                                   "line_no int, iso3 string, name string, region string, grid_cells string")

    def run():
        src = sj.file_stream(spark, place["src"], OUTBREAK_FEED_SCHEMA)
        v = sj.upsert_outbreak_graph(spark, src, lookup, place["sink"], place["ckpt"])
        e = spark.read.parquet(os.path.join(place["sink"], "outbreak_edges"))
        return (sorted((r["don_id"], r["headline"], r["lines"]) for r in v.collect()),
                sorted(r["source_row"] for r in e.collect()))

    _arrive(place["src"], "a.parquet", OUTBREAK_FEED_SCHEMA, NEWS_BASE,
            [dict(source_row=1), dict(source_row=2, iso="YYY", headline="h (update)")])
    assert run() == ([("D1", "h", 2)], [1, 2])
    _arrive(place["src"], "b.parquet", OUTBREAK_FEED_SCHEMA, NEWS_BASE,
            [dict(source_row=3, don_id="D2", headline="k"), dict(source_row=4, iso="YYY")])
    first = run()
    assert first == ([("D1", "h", 3), ("D2", "k", 1)], [1, 2, 3, 4])
    assert run() == first
    assert spark.read.parquet(os.path.join(place["sink"], "report_vertices")).groupBy("don_id").count().filter(
        F.col("count") > 1).count() == 0


def test_feed_streams_read_a_folder_table_like_a_single_file(spark, sf0001, tmp_path):
    from epiweave.streaming import jobs

    for name in ("flu_reports", "outbreak_news", "country_lookup"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (jobs.flu_feed_stream_ingest, jobs.weekly_positivity_stream, jobs.outbreak_news_stream_dedup, jobs.outbreak_graph_upsert):
        single = sorted(map(str, job(spark, sf0001).collect()))
        assert single and single == sorted(map(str, job(spark, str(tmp_path)).collect()))


def test_weekly_anomalies_compare_weeks_without_joining_their_pairs(spark):
    weeks = [("x", dt.date(2000 + y, 1, 3 + y % 3), 0.5 + 1e-9 * (y % 4)) for y in range(12)] + [("y", dt.date(2010, 1, 3), None)]
    df = spark.createDataFrame(weeks, "country string, week_start date, positivity double")
    found = positivity_anomalies(df, df, years=20)
    rows = {r.week_start.year: r for r in found.where("country = 'x'").collect()}
    earlier = [w[2] for w in weeks[:11]]
    assert rows[2011].baseline_weeks == 11
    assert rows[2011].devs == pytest.approx((weeks[11][2] - statistics.mean(earlier)) / statistics.stdev(earlier), rel=1e-5)
    assert rows[2000].baseline_weeks == 0 and rows[2000].devs is None
    assert found.select("baseline_weeks")._jdf.queryExecution().executedPlan().toString().count("Join") == 1  # back to the weeks


def test_lines_are_typed_before_copies_are_looked_for(spark, place):
    # In a plan, what stands below the removal of copies happens before its shuffle.
    _arrive(place["src"], "a.parquet", FLU_FEED_SCHEMA, FLU_BASE, [dict(feed_row=1)])
    totals = sj.weekly_totals_stream(sj.file_stream(spark, place["src"], FLU_FEED_SCHEMA))
    plan = totals._jdf.queryExecution().analyzed().toString()
    above, below = plan.split("Deduplicate")
    assert "start_date" in below and "start_date" not in above


def test_odd_lines_count_once_with_the_values_that_came_first(spark, place):
    # Made-up lines: no number, no territory, unreadable figures, and a line that comes back with other values.
    def run():
        src = sj.file_stream(spark, place["src"], FLU_FEED_SCHEMA)
        return {(r["country"], str(r["week_start"])): (r["reports"], r["processed"], r["positive"])
                for r in sj.weekly_positivity(spark, src, place["sink"], place["ckpt"]).collect()}

    _arrive(place["src"], "a.parquet", FLU_FEED_SCHEMA, FLU_BASE,
            [dict(feed_row=None), dict(feed_row=None), dict(feed_row=1, territory=None, processed="x"),
             dict(feed_row=2, start_date="soon"), dict(feed_row=3, start_date="2020-01-13", total_positive=None)])
    first = {("T", "2020-01-06"): (1, 10, 2), (None, "2020-01-06"): (1, None, 2), ("T", "2020-01-13"): (1, 10, 0)}
    assert run() == first
    _arrive(place["src"], "b.parquet", FLU_FEED_SCHEMA, FLU_BASE, [dict(feed_row=2), dict(feed_row=3, processed="99"), dict(feed_row=None)])
    assert run() == first
