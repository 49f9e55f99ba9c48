"""Shared assembly steps of the jobs: reading inputs and building the outbreak graph."""

from __future__ import annotations

import functools
import hashlib
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiweave.functions.columns import vertex_id
from epiweave.operators import outbreak_graph as og
from epiweave.operators import taxonomy_tree as tt
from epiweave.operators.traverse import PropertyGraph
from epiweave.session import cut_lineage, store_dir
from epiweave.sources.tables import read_flu_feed, read_outbreak_feed, read_table


class Inputs:
    """Lazy accessors for the input tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.dir, name)

    @property
    def flu(self) -> DataFrame:
        return read_flu_feed(self.spark, self.dir)

    @property
    def news(self) -> DataFrame:
        return read_outbreak_feed(self.spark, self.dir)

    @property
    def lookup(self) -> DataFrame:
        return self.table("country_lookup")

    @property
    def catalog(self) -> DataFrame:
        return self.table("disease_catalog")

    @property
    def symptoms(self) -> DataFrame:
        return self.table("symptom_links")

    @property
    def crosswalk(self) -> DataFrame:
        return self.table("disease_crosswalk")

    @property
    def agents(self) -> DataFrame:
        return self.table("agent_columns")

    @property
    def taxa(self) -> DataFrame:
        return self.table("taxa")

    @property
    def names(self) -> DataFrame:
        return self.table("taxon_names")

    @property
    def pages(self) -> DataFrame:
        return self.table("taxonomy_pages")

    @property
    def docs(self) -> DataFrame:
        return self.table("service_docs")


def output_dir(spark: SparkSession, job: str, tables_dir: str, *extra: str) -> str:
    """Stable per-input folder for a job's stored output."""
    tag = hashlib.sha1(tables_dir.encode("utf-8")).hexdigest()[:12]
    return store_dir(spark, job, tag, *extra)


def taxonomy_tree(inp: Inputs) -> DataFrame:
    """Parsed tree rows, checkpointed: the Python parse runs once per job."""
    return cut_lineage(tt.extract_taxonomy_trees(inp.pages))


def _v(df: DataFrame, label: str, id_col: str = "id", name_col: str = "name") -> DataFrame:
    return df.select(F.col(id_col).alias("id"), F.lit(label).alias("label"), F.col(name_col).cast("string").alias("name"))


def _e(df: DataFrame, src, dst, etype: str, count=None) -> DataFrame:
    return df.select(src.alias("src"), dst.alias("dst"), F.lit(etype).alias("type"),
                     (count if count is not None else F.lit(1)).cast("bigint").alias("edges"))


TREE = {"Family", "Genus", "Species", "Serotype"}


def outbreak_graph(inp: Inputs, tree: DataFrame | None = None, checkpoint: bool = True,
                   around: set[str] | None = None, types: set[str] | None = None) -> PropertyGraph:
    """The outbreak graph: vertices (id, label, name), edges with multiplicity.

    Vertex ids are '<Label>:<key>', so a vertex produced by two builders (a bulletin
    serotype that is also in the taxonomy tree) is one vertex.  With ``checkpoint`` the two
    tables are materialised once for the traversals that read them hop after hop; a job
    that only stores the graph passes False and writes each table once.

    ``around`` and ``types`` leave out what a query doesn't touch: only edges of these types with an end
    of these labels are built, and only the vertices that they may join. The input tables of other
    parts are then never read.
    """
    catalog, lookup, symptoms, news = inp.catalog, inp.lookup, inp.symptoms, inp.news

    @functools.cache
    def pages() -> DataFrame:
        return taxonomy_tree(inp) if tree is None else tree

    @functools.cache
    def serotypes() -> tuple[DataFrame, DataFrame, DataFrame]:
        return og.serotype_merge(news, tt.tree_vertices(pages()), tt.taxonomy_tree_graph(pages()))

    def outbreaks() -> DataFrame:
        lines = og.outbreak_edges(news, lookup).groupBy("don_id", "iso3").agg(F.count(F.lit(1)).alias("n"))
        return _e(lines, vertex_id("DON", "don_id"), vertex_id("Country", "iso3"), "OUTBREAK", F.col("n"))

    edge_parts = [  # type, labels of the ends, edges
        ("CONTAINS", {"SyndromicCategory", "Disease"}, lambda: _e(
            og.category_edges(catalog), vertex_id("SyndromicCategory", "category"), vertex_id("Disease", "disease"), "CONTAINS", F.col("edges"))),
        ("CAUSES", {"Disease", "Symptom"}, lambda: _e(
            og.symptom_edges(symptoms, catalog), vertex_id("Disease", "disease"), vertex_id("Symptom", "symptom"), "CAUSES")),
        ("CONTAINS", {"Region", "Country"}, lambda: _e(
            og.region_edges(lookup), vertex_id("Region", "region"), vertex_id("Country", "iso3"), "CONTAINS")),
        ("OUTBREAK", {"DON", "Country"}, outbreaks),
        ("MENTIONS", {"DON", "Disease"}, lambda: _e(
            og.mention_edges(news, inp.crosswalk, catalog), vertex_id("DON", "don_id"), vertex_id("Disease", "disease"), "MENTIONS")),
        ("CONTAINS", TREE, lambda: _e(
            tt.taxonomy_tree_graph(pages()), F.col("parent_id"), F.col("child_id"), "CONTAINS", F.col("edges"))),
        ("CAUSES", {"Species", "Serotype", "Disease"}, lambda: _e(
            tt.pathogen_edges(pages(), catalog), F.col("pathogen_id"), vertex_id("Disease", "disease"), "CAUSES")),
        ("CONTAINS", {"Species", "Serotype"}, lambda: _e(serotypes()[1], F.col("parent_id"), F.col("child_id"), "CONTAINS")),
        ("MENTIONS", {"DON", "Serotype"}, lambda: _e(
            serotypes()[2], vertex_id("DON", "don_id"), vertex_id("Serotype", "serotype"), "MENTIONS")),
    ]
    vertex_parts = [
        ({"Disease"}, lambda: _v(og.disease_nodes(catalog), "Disease")),
        ({"SyndromicCategory"}, lambda: _v(og.category_nodes(catalog), "SyndromicCategory")),
        ({"Symptom"}, lambda: _v(og.symptom_nodes(symptoms), "Symptom")),
        ({"Country"}, lambda: _v(og.country_nodes(lookup), "Country")),
        ({"Region"}, lambda: _v(og.region_nodes(lookup), "Region")),
        ({"DON"}, lambda: _v(og.outbreak_report_nodes(news), "DON", name_col="don_id")),
        (TREE, lambda: tt.tree_vertices(pages()).select("id", "label", "name")),
        ({"Serotype"}, lambda: serotypes()[0].select("id", "label", "name")),
    ]
    chosen = [(ends, build) for kind, ends, build in edge_parts
              if (types is None or kind in types) and (around is None or ends & around)]
    labels = set(around or ()).union(*[ends for ends, _ in chosen])
    vertices = functools.reduce(DataFrame.unionByName, [build() for of, build in vertex_parts if of & labels]).dropDuplicates(["id"])
    edges = (functools.reduce(DataFrame.unionByName, [build() for _, build in chosen])
             .groupBy("src", "dst", "type").agg(F.sum("edges").alias("edges")))
    if checkpoint:
        return PropertyGraph(cut_lineage(vertices), cut_lineage(edges))
    return PropertyGraph(vertices, edges)


def graph_counts(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(element, type, count): vertices per label and edges per type (parallel counted)."""
    v = vertices.groupBy(F.col("label").alias("type")).agg(F.count(F.lit(1)).alias("count")).withColumn(
        "element", F.lit("vertex"))
    e = edges.groupBy("type").agg(F.sum("edges").cast("bigint").alias("count")).withColumn("element", F.lit("edge"))
    return v.unionByName(e).select("element", "type", "count")


def most_reported_territory(inp: Inputs) -> str | None:
    """The territory with the most feed rows (ties: smallest name); one scalar.

    None for an empty feed, which then matches no report, so the job returns no rows.
    """
    row = (inp.flu.groupBy("territory").count()
           .orderBy(F.col("count").desc(), F.col("territory").asc()).first())
    return None if row is None else row["territory"]


def join_path(*parts: str) -> str:
    return posixpath.join(*parts)
