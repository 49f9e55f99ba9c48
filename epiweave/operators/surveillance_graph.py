"""Builders of the surveillance graph from the weekly laboratory feed: transmission zones,
countries, weekly reports and detections of agents.

Reports are identified by their ordinal in the feed (numbered before filtering), countries
by the exact territory text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiweave.functions.columns import parse_count, parse_iso_date, vertex_id
from epiweave.operators.feeds import REPORT_DURATION_DAYS, is_retained
from epiweave.sources.tables import FLU_DETECTION_COLUMNS


def transmission_zone_nodes(feed: DataFrame) -> DataFrame:
    """One vertex per distinct zone of the retained lines.

    Copies of a line carry the same zone, so no copy removal is needed before ``distinct``.
    """
    return (
        feed.filter(is_retained()).select(F.col("transmission_zone").alias("name"))
        .filter(F.col("name").isNotNull()).distinct()
        .select(vertex_id("TransmissionZone", "name").alias("id"), "name")
    )


def country_zone_edges(feed: DataFrame) -> DataFrame:
    """One country per territory, IN the zone of its first retained line (may be null).

    Copies of a line share its ``feed_row`` and zone, so they cannot change ``min_by``.
    """
    return feed.filter(is_retained()).groupBy(F.col("territory").alias("country")).agg(
        F.min_by("transmission_zone", "feed_row").alias("zone"))


def flu_report_nodes(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One report per retained line, keyed by its pre-filter ordinal.

    ``lines`` are the retained lines with ``row_ordinal`` (``retained_with_ordinal``).
    ``keep`` names further columns of the lines to carry along.
    """
    return lines.select(
        "row_ordinal", F.col("territory").alias("country"),
        parse_iso_date("start_date").alias("start"), F.lit(REPORT_DURATION_DAYS).alias("duration"),
        parse_count("collected").alias("collected"), parse_count("processed").alias("processed"),
        parse_count("total_positive").alias("positive"), parse_count("total_negative").alias("negative"), *(keep or []))


def _is_detected(value: str) -> Column:
    return ~F.coalesce(F.col(value), F.lit("")).isin("", "0")


def without_empty_detections(feed: DataFrame) -> DataFrame:
    """The feed with null in place of blank and '0' detections, which make no edges.

    Most detections are of this kind, and nulls take far less room than texts when lines are shuffled.
    """
    return feed.withColumns({c: F.when(_is_detected(c), F.col(c)) for c in FLU_DETECTION_COLUMNS if c in feed.columns})


def detection_edges(lines: DataFrame, agent_map: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Report DETECTED taxon per mapped column whose text is neither blank nor '0'.

    ``keep`` names further columns of the lines to carry along.

    Columns sharing a taxon give parallel edges, not a sum.  The map has at most one row
    per detection column, so it is broadcast.
    """
    cols = [c for c in FLU_DETECTION_COLUMNS if c in lines.columns]
    long = lines.unpivot(["row_ordinal", *(keep or [])], cols, "feed_column", "value")
    return (
        long.filter(_is_detected("value"))
        .join(F.broadcast(agent_map.select("feed_column", "tax_id")), "feed_column")
        .select("row_ordinal", *(keep or []), "feed_column", "tax_id",
                F.when(F.col("value").rlike(r"^[0-9]+$"), F.col("value").try_cast("bigint")).alias("count"))
    )
