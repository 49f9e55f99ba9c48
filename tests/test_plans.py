"""Physical plans: range joins stay equi-joins, Python stays out, scans read few columns."""

from __future__ import annotations

import re

import pytest

from epiweave.plans import outbreak, seasonal, surveillance

BAD = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython")

JOBS = [
    seasonal.seasonal_baseline, seasonal.covering_reports, seasonal.seasonal_zscores,
    seasonal.positivity_delta_report, seasonal.mostly_complete_series, seasonal.centered_mean,
    seasonal.zone_seasonal_zscores, seasonal.agent_seasonal_zscores,
    surveillance.resolve_taxon_ids, surveillance.suggest_spellings, surveillance.detection_edges,
    surveillance.subtype_season_detections, outbreak.mention_edges, outbreak.outbreak_edges,
    outbreak.outbreak_country_year_summary, outbreak.reconcile_vocabularies,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_nested_loops_products_or_row_python(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert not [b for b in BAD if b in plan], plan


def test_seasonal_scan_reads_only_used_feed_columns(spark, sf0001):
    key = "spark.sql.maxMetadataStringLength"  # scan details are cut at this length
    before = spark.conf.get(key)
    spark.conf.set(key, "10000")
    try:
        plan = _plan(seasonal.seasonal_zscores(spark, sf0001))
    finally:
        spark.conf.set(key, before)
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    feed = [s for s in schemas if "territory" in s]
    assert feed, plan
    for s in feed:
        cols = {c.split(":")[0] for c in s.split(",")}
        assert cols <= {"feed_row", "territory", "start_date", "collected", "processed", "total_positive"}, s
    assert "PushedFilters: [IsNotNull(start_date), GreaterThanOrEqual(start_date" in plan


def test_a_label_scan_reads_only_the_tables_of_its_label(spark, sf0001, monkeypatch):
    from epiweave.plans import common, outbreak

    monkeypatch.setattr(common, "cut_lineage", lambda df: df)  # keep the scans in the plan
    for label, tables in (("Region", {"country_lookup"}), ("SyndromicCategory", {"disease_catalog"})):
        files = outbreak.label_scan(spark, sf0001, label).inputFiles()
        assert {f.split("/")[-1].removesuffix(".parquet") for f in files} == tables


def test_ingest_reads_the_feed_twice_at_most(spark, sf0001, monkeypatch):
    from epiweave.plans import common, surveillance

    reads, read = [], common.read_flu_feed
    monkeypatch.setattr(common, "read_flu_feed", lambda *a: reads.append(1) or read(*a))
    surveillance.ingest_flu_surveillance(spark, sf0001)
    assert len(reads) <= 2


def test_ingest_shuffles_only_what_the_graph_takes_from_the_feed(spark, sf0001, monkeypatch):
    plans, cut = [], surveillance.cut_lineage
    monkeypatch.setattr(surveillance, "cut_lineage", lambda df: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or cut(df))
    surveillance.ingest_flu_surveillance(spark, sf0001)
    aggregates = [line for plan in plans for line in plan.splitlines() if "Aggregate [feed_row" in line]
    assert aggregates
    for column in ("start_date", "processed", "total_positive", "total_negative", "received_at"):
        assert not [line for line in aggregates if column in line]
