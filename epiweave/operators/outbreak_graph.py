"""Builders of the outbreak graph: diseases, categories, symptoms, countries, regions,
bulletin reports and the edges between them.

Every builder is an equi-join or a distinct.  The lookup sides (catalog, country lookup,
crosswalk) are fixed-size reference files, so their joins are broadcast; the bulletin feed
is the only side that grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiweave.functions.columns import strip, vertex_id
from epiweave.operators.feeds import first_line_per_report, influenza_subtypes

GLOBAL_COUNTRY = "Global"
GLOBAL_CODE = "GLB"


def clean_symptoms(symptoms: DataFrame) -> DataFrame:
    """Symptom file without its header-as-data row, names stripped."""
    return (
        symptoms.select("unique_id", strip("disease").alias("disease"),
                        strip("symptom").alias("symptom"), "frequency")
        .filter(F.col("disease") != "Disease")
    )


def clean_countries(lookup: DataFrame) -> DataFrame:
    """Country lookup with code, name and region stripped; empty region becomes null."""
    region = strip("region")
    return lookup.select(
        "line_no", strip("iso3").alias("iso3"), strip("name").alias("name"),
        F.when(region != "", region).alias("region"),
    )


def disease_names(catalog: DataFrame) -> DataFrame:
    return catalog.select("name").filter(F.col("name").isNotNull()).distinct()


def disease_nodes(catalog: DataFrame) -> DataFrame:
    return disease_names(catalog).select(vertex_id("Disease", "name").alias("id"), "name")


def category_nodes(catalog: DataFrame) -> DataFrame:
    """One vertex per non-null syndromic category (a null type is not a category)."""
    return (
        catalog.select(F.col("disease_type").alias("name")).filter(F.col("name").isNotNull())
        .distinct().select(vertex_id("SyndromicCategory", "name").alias("id"), "name")
    )


def category_edges(catalog: DataFrame) -> DataFrame:
    """Category CONTAINS disease; ``edges`` parallel edges, one per catalog row."""
    return (
        catalog.filter(F.col("name").isNotNull() & F.col("disease_type").isNotNull())
        .groupBy(F.col("disease_type").alias("category"), F.col("name").alias("disease"))
        .agg(F.count(F.lit(1)).alias("edges"))
    )


def symptom_nodes(symptoms: DataFrame) -> DataFrame:
    return (
        clean_symptoms(symptoms).select(F.col("symptom").alias("name")).distinct()
        .select(vertex_id("Symptom", "name").alias("id"), "name")
    )


def symptom_edges(symptoms: DataFrame, catalog: DataFrame) -> DataFrame:
    """Disease CAUSES symptom per symptom row; diseases absent from the catalog drop out."""
    known = disease_names(catalog).withColumnRenamed("name", "disease")
    return clean_symptoms(symptoms).join(F.broadcast(known), "disease", "left_semi").select(
        "unique_id", "disease", "symptom", "frequency")


def country_nodes(lookup: DataFrame) -> DataFrame:
    """One vertex per stripped code; the first lookup line wins for a repeated code."""
    first = F.min_by(F.struct("name", "region"), F.col("line_no"))
    return (
        clean_countries(lookup).groupBy("iso3").agg(first.alias("_f"))
        .select(vertex_id("Country", "iso3").alias("id"), "iso3", "_f.name", "_f.region")
    )


def region_nodes(lookup: DataFrame) -> DataFrame:
    return (
        clean_countries(lookup).select(F.col("region").alias("name"))
        .filter(F.col("name").isNotNull()).distinct()
        .select(vertex_id("Region", "name").alias("id"), "name")
    )


def region_edges(lookup: DataFrame) -> DataFrame:
    """Region CONTAINS country, one per distinct (region, code)."""
    return clean_countries(lookup).filter(F.col("region").isNotNull()).select("region", "iso3").distinct()


def outbreak_report_nodes(news: DataFrame) -> DataFrame:
    """One vertex per report, with the values of its first line and its line count."""
    return first_line_per_report(news).select(
        vertex_id("DON", "don_id").alias("id"), "don_id", "link", "headline", "report_date", "lines")


def outbreak_country_code(news: DataFrame) -> DataFrame:
    """Bulletin lines with ``code``: 'GLB' for 'Global' lines, else the raw ISO text."""
    code = F.when(F.col("country") == GLOBAL_COUNTRY, F.lit(GLOBAL_CODE)).otherwise(F.col("iso"))
    return news.withColumn("code", code)


def outbreak_edges(news: DataFrame, lookup: DataFrame) -> DataFrame:
    """Report OUTBREAK country, one edge per bulletin line whose code is a country vertex."""
    codes = clean_countries(lookup).select(F.col("iso3").alias("code")).distinct()
    return (
        outbreak_country_code(news).join(F.broadcast(codes), "code", "left_semi")
        .select("source_row", "don_id", F.col("code").alias("iso3"), "notes", "cases_total",
                "deaths", "cases_confirmed", "outbreak_epicenter")
    )


def name_crosswalk(crosswalk: DataFrame) -> DataFrame:
    """Bulletin name -> canonical name; header line 1 skipped, the later line wins."""
    return (
        crosswalk.filter(F.col("line_no") != 1)
        .groupBy(F.col("dons_diseases").alias("source_name"))
        .agg(F.max_by("diseases", "line_no").alias("canonical"))
    )


def mention_edges(news: DataFrame, crosswalk: DataFrame, catalog: DataFrame) -> DataFrame:
    """Report MENTIONS disease via the crosswalk; de-duplicated before translation."""
    pairs = news.select("don_id", F.col("disease_level1").alias("level1")).distinct()
    xw = name_crosswalk(crosswalk).withColumnRenamed("source_name", "level1")
    known = disease_names(catalog).withColumnRenamed("name", "disease")
    return (
        pairs.join(F.broadcast(xw), "level1")
        .withColumnRenamed("canonical", "disease")
        .join(F.broadcast(known), "disease", "left_semi")
        .select("don_id", "level1", "disease")
    )


INFLUENZA_A_SPECIES = "Influenza A virus"


def serotype_mentions(news: DataFrame) -> DataFrame:
    """Distinct (report, serotype) with serotype = subtype + ' subtype'."""
    return (
        influenza_subtypes(news)
        .select("don_id", F.concat(F.col("subtype"), F.lit(" subtype")).alias("serotype"))
        .distinct()
    )


def serotype_merge(news: DataFrame, tree_vertices: DataFrame, tree_edges: DataFrame,
                   species: str = INFLUENZA_A_SPECIES) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Upsert bulletin serotypes into a taxonomy tree.

    Returns (new serotype vertices, new CONTAINS edges, MENTIONS edges).  Vertices and
    edges already in the tree are left as they are (insert if absent, never update), so
    applying the result twice changes nothing.  ``tree_vertices`` has (id, label, name);
    ``tree_edges`` has (parent_id, child_id).
    """
    mentions = serotype_mentions(news)
    serotypes = mentions.select(F.col("serotype").alias("name")).distinct().select(
        vertex_id("Serotype", "name").alias("id"), F.lit("Serotype").alias("label"), "name")
    new_vertices = serotypes.join(tree_vertices.select("id"), "id", "left_anti")
    # The species vertex id is '<Label>:<name>', so it is one value: a scalar subquery.
    parent = tree_vertices.filter((F.col("label") == "Species") & (F.col("name") == species)).select(
        F.min("id")).scalar()
    wanted = serotypes.select(parent.alias("parent_id"), F.col("id").alias("child_id")).filter(
        F.col("parent_id").isNotNull())
    new_edges = wanted.join(tree_edges.select("parent_id", "child_id"), ["parent_id", "child_id"], "left_anti")
    return new_vertices, new_edges, mentions
