"""Jobs that store tables: a rerun replaces or merges, and never duplicates."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from epiweave.plans import outbreak, seasonal, surveillance
from epiweave.plans.common import output_dir
from epiweave.sources.tables import FLU_FEED_SCHEMA


def test_facet_cache_is_reused_only_when_complete(spark, sf0001):
    first = seasonal.country_facet_deviations(spark, sf0001).collect()
    # A second call reads the stored result; it must give the same rows.
    assert Counter(first) == Counter(seasonal.country_facet_deviations(spark, sf0001).collect())
    other = seasonal.country_facet_deviations(spark, sf0001, excluded=["Unassigned territory"])
    assert all(r["country"] != "Unassigned territory" for r in other.collect())


def test_vocabulary_export_writes_one_sorted_file_per_source(spark, sf0001):
    import glob
    import os

    vocab = outbreak.export_disease_vocabulary(spark, sf0001).collect()
    base = output_dir(spark, "export_disease_vocabulary", sf0001)
    for source in ("catalog", "bulletin"):
        files = [f for f in glob.glob(os.path.join(base, source, "part-*")) if os.path.getsize(f) > 0]
        assert len(files) == 1, source
        with open(files[0], encoding="utf-8") as fh:
            written = fh.read().split("\n")[:-1]
        names = sorted((r["name"] for r in vocab if r["source"] == source), key=lambda n: n.encode())
        assert written == names and names, source


def test_ingest_counts_odd_lines_as_before(spark, sf0001, tmp_path):
    # Made-up lines: copies, a missing number, territory and zone, and detections that are no numbers.
    base = {**dict.fromkeys(FLU_FEED_SCHEMA.fieldNames()), "territory": "T", "transmission_zone": "Z", "collected": "5"}
    lines = [{"feed_row": 1, "a_h1": "3", "a_h3": "0", "a_h5": ""}, {"feed_row": 1, "a_h1": "3", "a_h3": "0", "a_h5": ""},
             {"feed_row": 2, "territory": None, "a_h1": "x", "a_h3": " "}, {"feed_row": 3, "territory": "U", "transmission_zone": None},
             {"feed_row": 4, "collected": "0", "a_h1": "7"}, {"feed_row": 5, "collected": "x", "a_h1": "00"},
             {"feed_row": None, "territory": "V", "transmission_zone": "Y", "a_h1": "1"}]
    feed = spark.createDataFrame([tuple({**base, **line}.values()) for line in lines], FLU_FEED_SCHEMA)
    feed.write.parquet(f"{tmp_path}/flu_reports.parquet")
    for name in ("agent_columns", "taxon_names", "taxa"):
        os.symlink(f"{sf0001}/{name}.parquet", f"{tmp_path}/{name}.parquet")
    found = {(r["element"], r["type"]): r["count"] for r in surveillance.ingest_flu_surveillance(spark, str(tmp_path)).collect()}
    mapped = {r["feed_column"] for r in surveillance.agent_taxon_map(spark, str(tmp_path)).collect()}
    assert {"a_h1", "a_h3"} <= mapped
    assert found["vertex", "Report"] == 4 and found["vertex", "Country"] == 3 and found["vertex", "TransmissionZone"] == 1
    assert found["edge", "DETECTED"] == 4  # 3, x, a space and 00
    assert found["edge", "IN"] == 4 + 2
