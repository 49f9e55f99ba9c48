"""Bulletin terms, outbreaks, reporting gaps and evidence on lines made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import statistics

from pyspark.sql import functions as F

from epiweave.operators import episodes, evidence, seasonal
from epiweave.operators.taxa import latest_taxon_records
from epiweave.sources.tables import FLU_FEED_SCHEMA, OUTBREAK_FEED_SCHEMA


def _news(spark, lines):
    base = dict(country="Xland", iso="XXX", disease_level1="Flu", disease_level2="NA", report_date="2020-01-01", don_id="D1")
    names = OUTBREAK_FEED_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple({**base, "source_row": i, **line}.get(n) for n in names) for i, line in enumerate(lines)],
                                 OUTBREAK_FEED_SCHEMA)


def _lookup(spark):
    return spark.createDataFrame([(1, "XXX", "Xland", "R", ""), (2, "GLB", "Global", "", "")],
                                 "line_no int, iso3 string, name string, region string, grid_cells string")


NAMES = "name string, tax_id string, priority int"


def test_outbreaks_end_after_ninety_quiet_days(spark):
    lines = [dict(report_date="2020-01-01", cases_total="5", deaths="NA"), dict(report_date="2020-01-01", cases_total="5", deaths="NA"),
             dict(report_date="2020-03-31", don_id="D2", cases_total="1,200", disease_level1=" flu"),  # 90 days later
             dict(report_date="2020-06-30", don_id="D3", cases_total="7", deaths="2"),  # 91 days later
             dict(report_date="1 July 2020", don_id="D3"), dict(report_date="2020-01-05", country="Global", iso="NA"),
             dict(report_date="", don_id="D4"), dict(iso="ZZZ"), dict(disease_level1="NA")]
    got = episodes.outbreak_episodes(_news(spark, lines), _lookup(spark))
    day = dt.date.fromisoformat
    assert sorted(map(tuple, got.collect()), key=str) == [
        ("flu", "GLB", day("2020-01-05"), day("2020-01-05"), 1, None, None),
        ("flu", "XXX", day("2020-01-01"), day("2020-03-31"), 2, 1200, None),
        ("flu", "XXX", day("2020-06-30"), day("2020-07-01"), 1, 7, 2)]


def test_gaps_of_overlapping_reports_and_of_a_country_that_stopped(spark):
    day = dt.date.fromisoformat
    starts = [("A", "2020-01-01"), ("A ", "2020-01-04"), ("A", "2020-01-11"), ("A", "2020-01-20"), ("A", "2020-01-20"),
              ("B", "2020-01-01"), ("C", "2020-01-20"), ("D", None)]
    reports = spark.createDataFrame([(c, s and day(s)) for c, s in starts], "country string, start date")
    assert sorted(map(tuple, episodes.reporting_gaps(reports).collect())) == [
        ("A", day("2020-01-18"), day("2020-01-19"), 2, False), ("B", day("2020-01-08"), day("2020-01-26"), 19, True)]


def test_a_report_on_two_taxa_counts_once_above_both(spark):
    entry = "struct<tax_id:string,scientific_name:string,rank:string>"
    root = ("1", "root", "no rank")
    taxa = spark.createDataFrame(
        [("1", "root", "no rank", [], None), ("2", "two", "species", [root], None), ("3", "three", "species", [root, root], None)],
        f"tax_id string, scientific_name string, rank string, lineage_ex array<{entry}>, update_date string")
    mentions = spark.createDataFrame([("D1", "a", "2"), ("D1", "b", "3"), ("D2", "a", "2"), ("D3", "x", "7")], "don_id string, term string, tax_id string")
    news = _news(spark, [dict(), dict(don_id="D2", report_date="3 May 2021"), dict(don_id="D3")])
    base = dict(territory="T", collected="1", start_date="2020-02-03", a_h3="4", a_h5="0")
    feed = spark.createDataFrame([tuple({**base, "feed_row": i}.get(n) for n in FLU_FEED_SCHEMA.fieldNames()) for i in (1, 1, 2)], FLU_FEED_SCHEMA)
    agents = spark.createDataFrame([("a_h3", "3"), ("a_h5", "2")], "feed_column string, tax_id string")
    got = evidence.taxon_evidence_by_year(evidence.yearly_detections(feed, agents), evidence.yearly_mentions(news, mentions),
                                          latest_taxon_records(taxa))
    assert sorted(map(tuple, got.collect())) == [
        ("1", 2020, "root", 8, 1), ("1", 2021, "root", 0, 1), ("2", 2020, "two", 0, 1), ("2", 2021, "two", 0, 1), ("3", 2020, "three", 8, 1)]


def test_scores_at_given_dates_equal_plain_python(spark):
    r = random.Random(2)
    day = dt.date(2020, 2, 29)
    reports = [(r.choice("AB"), day - dt.timedelta(days=r.choice([0, 1, 6, 7, 364, 365, 380, 381, 352, 730, 1100])), r.choice([None, 1, 5, 9]))
               for _ in range(80)]
    points = [(c, d) for c in "ABC" for d in (day, dt.date(2020, 3, 3))]
    got = {(x[0], x[1]): tuple(x)[2:] for x in seasonal.zscores_at(
        spark.createDataFrame(points, "country string, date date"), spark.createDataFrame(reports, "country string, start date, positive bigint"), 20).collect()}
    for country, date in points:
        anchors = [date.replace(year=date.year - y, day=28 if date.day == 29 else date.day) for y in range(1, 21)]
        base = [v for c, s, v in reports for a in anchors if c == country and abs((s - a).days) < 15]
        cover = [v for c, s, v in reports if c == country and s < date < s + dt.timedelta(days=7)]
        known = [v for v in base if v is not None]
        scores = [(v - statistics.mean(known)) / statistics.stdev(known) for v in cover if v is not None] if len(set(known)) > 1 else []
        n_base, n_cover, devs = got[country, date]
        assert (n_base, n_cover) == (len(base), len(cover))
        assert devs is None and not scores or abs(devs - statistics.mean(scores)) < 1e-9


def test_seasons_are_joined_without_nested_loops(spark):
    points = spark.createDataFrame([("A", dt.date(2020, 1, 1))], "country string, date date")
    reports = spark.createDataFrame([("A", dt.date(2019, 1, 1), 1)], "country string, start date, positive bigint")
    plan = seasonal.zscores_at(points, reports, 20)._jdf.queryExecution().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_names_are_folded_for_comparison(spark):
    from epiweave.functions.columns import fold_name

    texts = spark.createDataFrame([("  A\tB \n",), ("\x1ca",), (None,)], "t string")
    assert [r[0] for r in texts.select(fold_name(F.col("t"))).collect()] == ["a b", "\x1ca", None]
