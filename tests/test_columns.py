"""Scalar column expressions on hand-made edge cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from epiweave.functions import columns as C


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strip_removes_tabs_newlines_and_unicode_spaces(spark):
    got = _one(spark, C.strip, ["\tFever ", "  a b  ", " x ", "\n", None, "\x1cy\x1f"])
    assert got == ["Fever", "a b", "x", "", None, "y"]


def test_clean_name_collapses_spaces_then_drops_newlines(spark):
    got = _one(spark, C.clean_name, ["Influenza   A\n virus", " lead", "a\n\nb"])
    assert got == ["Influenza A virus", " lead", "ab"]


def test_sanitize_rank(spark):
    got = _one(spark, C.sanitize_rank, ["no rank", "species", "sub-species", "SEROTYPE", "forma specialis"])
    assert got == ["NoRank", "Species", "Sub-Species", "Serotype", "FormaSpecialis"]


def test_parse_count_blank_is_zero_other_text_is_null(spark):
    got = _one(spark, C.parse_count, ["12", "", None, "0", "1,000", "x", "-3"])
    assert got == [12, 0, 0, 0, None, None, None]


def test_parse_bulletin_date_both_forms(spark):
    got = _one(spark, C.parse_bulletin_date, ["2020-03-05", "5 March 2020", "05 march 2020", "", None,
                                               "31 February 2020", "2020-13-01", "March 2020"])
    assert got == [dt.date(2020, 3, 5), dt.date(2020, 3, 5), dt.date(2020, 3, 5), None, None, None, None, None]


def test_parse_thousands(spark):
    got = _one(spark, C.parse_thousands, ["1,234", "1234", "NA", "", None, "12 cases"])
    assert got == [1234, 1234, None, None, None, None]


def test_na_to_null_and_vertex_id(spark):
    assert _one(spark, C.na_to_null, ["NA", "", None, "H5N1", "na"]) == [None, None, None, "H5N1", "na"]
    assert _one(spark, lambda c: C.vertex_id("Disease", c), ["Ebola", None]) == ["Disease:Ebola", None]
