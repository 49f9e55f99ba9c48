"""Readers and sinks on small files written by the test."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import types as T

from epiweave.sources import sinks, tables


def test_feed_csv_keeps_doubled_quotes_and_embedded_newlines(spark, tmp_path):
    path = tmp_path / "feed.csv"
    path.write_text('id,notes,count\n1,"said ""hello""",3\n2,"two\nlines",\n3,,0\n', encoding="utf-8")
    rows = tables.read_feed_csv(spark, str(path)).orderBy("id").collect()
    assert [tuple(r) for r in rows] == [("1", 'said "hello"', "3"), ("2", "two\nlines", None), ("3", None, "0")]
    assert all(isinstance(v, (str, type(None))) for r in rows for v in r)


LOOKUP = T.StructType([T.StructField("iso3", T.StringType()), T.StructField("name", T.StringType()),
                       T.StructField("region", T.StringType())])


def test_lookup_csv_reads_by_position_and_fails_on_a_bad_line(spark, tmp_path):
    good = tmp_path / "good.csv"
    good.write_text('AAA,"Alpha, Land",North\nBBB,Beta ,\n', encoding="utf-8")
    rows = [tuple(r) for r in tables.read_lookup_csv(spark, str(good), LOOKUP).collect()]
    assert rows == [("AAA", "Alpha, Land", "North"), ("BBB", "Beta ", None)]
    bad = tmp_path / "bad.csv"
    bad.write_text("AAA,Alpha,North\nBBB,Beta,South,extra\n", encoding="utf-8")
    with pytest.raises(Exception):
        tables.read_lookup_csv(spark, str(bad), LOOKUP).collect()


def test_read_documents_one_row_per_file(spark, tmp_path):
    (tmp_path / "a.xml").write_text("<a>\n<b>1</b>\n</a>", encoding="utf-8")
    (tmp_path / "b.xml").write_text("<c/>", encoding="utf-8")
    rows = {os.path.basename(r["path"]): r["body"] for r in tables.read_documents(spark, str(tmp_path)).collect()}
    assert rows == {"a.xml": "<a>\n<b>1</b>\n</a>", "b.xml": "<c/>"}


def test_sorted_text_export_is_one_sorted_file_of_distinct_values(spark, tmp_path):
    df = spark.createDataFrame([(v,) for v in ["pear", "apple", "Zebra", "apple", "mango"] * 3], "v string")
    out = str(tmp_path / "vocab")
    sinks.write_sorted_text(df.repartition(4), "v", out)
    files = [f for f in glob.glob(os.path.join(out, "part-*")) if os.path.getsize(f) > 0]
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as fh:
        assert fh.read().splitlines() == ["Zebra", "apple", "mango", "pear"]


def test_sorted_text_export_in_several_files(spark, tmp_path):
    out = str(tmp_path / "terms")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sinks.write_sorted_text(spark.range(1000, 3000), "id", out, one_file=False)
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    parts = [open(f, encoding="utf-8").read().splitlines() for f in sorted(glob.glob(os.path.join(out, "part-*")))]
    assert len(parts) > 1 and sum(parts, []) == [str(i) for i in range(1000, 3000)]


def test_materialize_builds_once_per_state_of_its_inputs(spark, tmp_path):
    path, feed = str(tmp_path / "cache"), tmp_path / "feed"
    feed.mkdir()
    (feed / "a").write_text("1")
    calls = []

    def result():
        def build():
            calls.append(1)
            return spark.createDataFrame([(len(calls),)], "n int")

        return [r["n"] for r in sinks.materialize(spark, path, build, [str(feed)]).collect()]

    assert result() == result() == [1]
    for marker in glob.glob(os.path.join(path, "*", "result", "_SUCCESS")):  # as if the write had been interrupted
        os.remove(marker)
    assert result() == result() == [2]
    (feed / "b").write_text("2")  # new lines under the same path
    assert result() == [3]
