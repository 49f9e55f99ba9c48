"""Feed typing and numbering on small hand-made feeds with copies, blanks and nulls."""

from __future__ import annotations

import datetime as dt

from epiweave.operators import feeds as fd
from epiweave.plans.surveillance import subtype_season_detections
from epiweave.sources.tables import FLU_FEED_SCHEMA

# A made-up feed line; each test overrides some of its fields.
BASE = dict(territory="T", transmission_zone="Z", start_date="2020-01-06", collected="5", processed="4",
            total_positive="2", total_negative="2", a_h1="", a_h1n1pdm09="", a_h3="1", a_h5="",
            a_not_subtyped="", b_yamagata="", b_victoria="", b_not_subtyped="",
            received_at=dt.datetime(2020, 1, 20))


def _feed(spark, lines):
    names = FLU_FEED_SCHEMA.fieldNames()
    rows = [tuple({**BASE, **line}.get(n) for n in names) for line in lines]
    return spark.createDataFrame(rows, FLU_FEED_SCHEMA)


def test_row_ordinal_is_dense_in_feed_order_before_filtering(spark):
    # Feed rows out of order, with a re-delivered copy and lines that are later filtered out.
    lines = [dict(feed_row=40), dict(feed_row=3), dict(feed_row=17), dict(feed_row=9, collected="0"),
             dict(feed_row=100), dict(feed_row=55, collected=""), dict(feed_row=17)]
    feed = _feed(spark, lines)
    got = {r["feed_row"]: (r["ordinal"], r["retained"]) for r in fd.flu_row_ordinal(feed).collect()}
    assert got == {3: (0, True), 9: (1, False), 17: (2, True), 40: (3, True), 55: (4, False), 100: (5, True)}


def test_with_row_ordinal_over_many_partitions(spark):
    df = spark.range(0, 5000, 1, 13).selectExpr("id * 3 + 1 as k").orderBy("k", ascending=False)
    got = sorted((r["k"], r["ordinal"]) for r in fd.with_row_ordinal(df, "k").collect())
    assert got == [(3 * i + 1, i) for i in range(5000)]


def test_typed_reports_drop_uncollected_and_zero_blank_counts(spark):
    lines = [
        dict(feed_row=1),
        dict(feed_row=1),  # a re-delivered copy
        dict(feed_row=2, collected="0"),
        dict(feed_row=3, collected=None),
        dict(feed_row=4, processed="", total_positive=None, start_date=None),
        dict(feed_row=5, start_date="2020-02-30"),
    ]
    rows = {r["report_id"]: r for r in fd.typed_flu_reports(_feed(spark, lines)).collect()}
    assert sorted(rows) == [1, 4, 5]
    assert rows[1]["start"] == dt.date(2020, 1, 6) and rows[1]["duration"] == 7
    assert (rows[4]["processed"], rows[4]["positive"], rows[4]["start"]) == (0, 0, None)
    assert rows[5]["start"] is None


def test_late_report_audit_flags_only_late_lines(spark):
    lines = [dict(feed_row=1, received_at=dt.datetime(2020, 1, 20)),
             dict(feed_row=2, received_at=dt.datetime(2021, 6, 1))]
    got = [r["feed_row"] for r in fd.late_report_audit(_feed(spark, lines)).collect()]
    assert got == [2]


def test_reading_the_feed_holds_no_table_of_its_lines(spark):
    found = fd.validated_lines(_feed(spark, [{"feed_row": n, "transmission_zone": zone} for n, zone in ((1, "Z"), (1, "Z"), (2, "Z"), (3, None), (3, None))]))
    assert sorted(r.feed_row for r in found.collect()) == [1, 2, 3]
    below = found._jdf.queryExecution().sparkPlan().toString().split("Exchange")[-1]  # what runs before lines are dealt out
    assert "Aggregate" not in below


def test_season_detections_hold_no_table_of_lines_while_reading(spark, tmp_path):
    _feed(spark, [{"feed_row": 1}, {"feed_row": 1}, {"feed_row": 2, "a_h3": "4"}]).write.parquet(str(tmp_path / "flu_reports.parquet"))
    found = subtype_season_detections(spark, str(tmp_path))
    assert [(r.season, r.detections, r.reports) for r in found.where("feed_column = 'a_h3'").collect()] == [(2020, 5, 2)]
    assert "Aggregate" not in found._jdf.queryExecution().sparkPlan().toString().split("Exchange")[-1]
