"""Evidence for taxa from both feeds, rolled up through the taxonomy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiweave.functions.columns import parse_bulletin_date, parse_iso_date
from epiweave.operators.feeds import first_line_per_report, is_retained
from epiweave.operators.surveillance_graph import detection_edges
from epiweave.operators.taxa import taxon_nodes
from epiweave.sources.tables import FLU_DETECTION_COLUMNS


def yearly_detections(feed: DataFrame, agent_map: DataFrame) -> DataFrame:
    """(tax_id, year, detections) of the taxa that laboratory lines detect."""
    # Copies share feed_row and every value, so a distinct of the used columns removes them.
    lines = feed.filter(is_retained()).select(F.col("feed_row").alias("row_ordinal"), "start_date", *FLU_DETECTION_COLUMNS).distinct()
    found = detection_edges(lines, agent_map, keep=["start_date"])
    return (found.withColumn("year", F.year(parse_iso_date("start_date"))).filter("year is not null")
            .groupBy("tax_id", "year").agg(F.coalesce(F.sum("count"), F.lit(0)).alias("detections")))


def yearly_mentions(news: DataFrame, mentions: DataFrame) -> DataFrame:
    """(tax_id, year, don_id): bulletins with the taxa they mention, in the year of their first line."""
    years = first_line_per_report(news).select("don_id", F.year(parse_bulletin_date("report_date")).alias("year"))
    return mentions.join(years.filter("year is not null"), "don_id").select("tax_id", "year", "don_id").distinct()


def taxon_evidence_by_year(detections: DataFrame, mentions: DataFrame, records: DataFrame) -> DataFrame:
    """Per taxon and year: detections and bulletins of it or anything below it.

    Detections are summed per taxon before they are rolled up, so few rows meet at the upper taxa. A
    bulletin that names two taxa counts once for what lies above both; the distinct count works on
    (taxon, year, bulletin), so no task holds all bulletins of the root.
    """
    above = records.select("tax_id", F.explode(F.array_distinct(F.array_compact(
        F.concat(F.array("tax_id"), "lineage_ids")))).alias("above"))
    counted = (detections.join(above, "tax_id").groupBy(F.col("above").alias("tax_id"), "year")
               .agg(F.sum("detections").alias("detections"), F.lit(0).cast("long").alias("bulletins")))
    reports = (mentions.join(above, "tax_id").select(F.col("above").alias("tax_id"), "year", "don_id").distinct()
               .groupBy("tax_id", "year").agg(F.lit(0).cast("long").alias("detections"), F.count(F.lit(1)).alias("bulletins")))
    both = counted.unionByName(reports).groupBy("tax_id", "year").agg(
        F.sum("detections").cast("long").alias("detections"), F.sum("bulletins").cast("long").alias("bulletins"))
    return both.join(taxon_nodes(records).select("tax_id", "name"), "tax_id").select(
        "tax_id", "year", "name", "detections", "bulletins")
