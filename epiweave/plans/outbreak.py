"""Jobs over the outbreak bulletins, the disease and symptom files and the outbreak graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiweave.functions.columns import parse_bulletin_date, strip
from epiweave.operators import episodes as ep
from epiweave.operators import feeds as fd
from epiweave.operators import outbreak_graph as og
from epiweave.operators import traverse as tv
from epiweave.operators.feeds import with_row_ordinal
from epiweave.operators.resolve import reconcile_vocabularies as _reconcile
from epiweave.plans.common import Inputs, graph_counts, join_path, outbreak_graph, output_dir
from epiweave.sources.graph_store import read_graph, write_graph
from epiweave.sources.sinks import write_sorted_text, write_table

INFLUENZA = "Influenza"


# ------------------------------------------------------------------ files and feed


def clean_symptoms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symptom file without the header-as-data row, with stripped names."""
    return og.clean_symptoms(Inputs(spark, tables_dir).symptoms)


def clean_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country lookup with stripped code, name and region."""
    return og.clean_countries(Inputs(spark, tables_dir).lookup)


def parse_outbreak_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed bulletin lines; lines with unreadable dates are written to a quarantine table."""
    inp = Inputs(spark, tables_dir)
    out = output_dir(spark, "parse_outbreak_feed", tables_dir)
    write_table(fd.quarantined_bulletins(inp.news), join_path(out, "quarantine"))
    write_table(fd.parse_outbreak_feed(inp.news), join_path(out, "bulletins"))
    return spark.read.parquet(join_path(out, "bulletins"))


def influenza_subtypes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (report, influenza A subtype) pairs."""
    return fd.influenza_subtypes(Inputs(spark, tables_dir).news)


def disease_search_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Taxonomy search terms from the distinct bulletin disease levels."""
    return fd.disease_search_terms(Inputs(spark, tables_dir).news)


def disease_vocabularies(catalog: DataFrame, news: DataFrame) -> DataFrame:
    """(source, name, rank): sorted distinct names of the catalog and of the bulletins."""
    cat = og.disease_names(catalog).select(F.lit("catalog").alias("source"), "name")
    firsts = news.groupBy("don_id").agg(F.min_by("disease_level1", "source_row").alias("name"))
    bul = firsts.filter(F.col("name").isNotNull()).select(F.lit("bulletin").alias("source"), "name").distinct()
    both = with_row_ordinal(cat.unionByName(bul), ["source", "name"])
    start = both.groupBy("source").agg(F.min("ordinal").alias("_first"))
    return both.join(F.broadcast(start), "source").select(
        "source", "name", (F.col("ordinal") - F.col("_first") + 1).cast("int").alias("rank"))


def export_disease_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted distinct disease names of both sources, each also written as a text file."""
    inp = Inputs(spark, tables_dir)
    vocab = disease_vocabularies(inp.catalog, inp.news)
    out = output_dir(spark, "export_disease_vocabulary", tables_dir)
    for source in ("catalog", "bulletin"):
        write_sorted_text(vocab.filter(F.col("source") == source), "name", join_path(out, source))
    return vocab


def latest_outbreak_reports(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most recent reports with a readable date, newest first."""
    reports = og.outbreak_report_nodes(Inputs(spark, tables_dir).news).select(
        "don_id", parse_bulletin_date("report_date").alias("report_date"), "headline"
    ).filter(F.col("report_date").isNotNull())
    top = reports.orderBy(F.col("report_date").desc(), F.col("don_id").asc()).limit(n)
    from pyspark.sql import Window

    # The top-n is at most n rows, so ranking them in one window is bounded.
    w = Window.orderBy(F.col("report_date").desc(), F.col("don_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "don_id", "report_date", "headline")


def outbreak_country_year_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country code and year: reports, lines, cases and deaths of matched lines.

    Repeated lines count once.  Each line is reduced to its copy digest and the few typed
    fields used, and those narrow rows are de-duplicated; copies reduce to equal rows.
    """
    inp = Inputs(spark, tables_dir)
    codes = og.clean_countries(inp.lookup).select(F.col("iso3").alias("code")).distinct()
    lines = (
        og.outbreak_country_code(inp.news).join(F.broadcast(codes), "code", "left_semi")
        .select(fd.bulletin_copy_key().alias("copy"), F.col("code").alias("iso3"), "don_id",
                F.year(parse_bulletin_date("report_date")).alias("year"),
                fd.parse_thousands("cases_total").alias("cases"), fd.parse_thousands("deaths").alias("deaths"))
        .filter(F.col("year").isNotNull())
        .distinct()
    )
    return lines.groupBy("iso3", "year").agg(
        F.count_distinct("don_id").alias("reports"), F.count(F.lit(1)).alias("lines"),
        F.sum("cases").alias("cases"), F.sum("deaths").alias("deaths"))


def outbreak_episodes(spark: SparkSession, tables_dir: str, max_gap_days: int = 90) -> DataFrame:
    """Outbreaks of a disease in a country, each with its span, bulletins and largest figures."""
    inp = Inputs(spark, tables_dir)
    return ep.outbreak_episodes(inp.news, inp.lookup, max_gap_days)


def territory_lookup_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed territories and bulletin codes that match no lookup entry, with line counts."""
    inp = Inputs(spark, tables_dir)
    names = inp.lookup.select(F.col("name").alias("value")).distinct()
    codes = inp.lookup.select(F.col("iso3").alias("value")).distinct()
    feed = inp.flu.groupBy(F.col("territory").alias("value")).agg(F.count(F.lit(1)).alias("lines"))
    bul = (og.outbreak_country_code(inp.news).filter(F.col("code").isNotNull())
           .groupBy(F.col("code").alias("value")).agg(F.count(F.lit(1)).alias("lines")))

    def unmatched(df: DataFrame, ref: DataFrame, source: str) -> DataFrame:
        miss = df.join(F.broadcast(ref), "value", "left_anti")
        stripped = ref.select(F.col("value").alias("_s"), F.lit(True).alias("stripped_match"))
        return (miss.withColumn("_s", strip("value")).join(F.broadcast(stripped), "_s", "left")
                .select(F.lit(source).alias("source"), "value", "lines",
                        F.coalesce("stripped_match", F.lit(False)).alias("stripped_match")))

    return unmatched(feed, names, "feed").unionByName(unmatched(bul, codes, "bulletin"))


# ------------------------------------------------------------------ graph builders


def disease_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return og.disease_nodes(Inputs(spark, tables_dir).catalog)


def category_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return og.category_nodes(Inputs(spark, tables_dir).catalog)


def category_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return og.category_edges(Inputs(spark, tables_dir).catalog)


def symptom_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return og.symptom_nodes(Inputs(spark, tables_dir).symptoms)


def symptom_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return og.symptom_edges(inp.symptoms, inp.catalog)


def country_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return og.country_nodes(Inputs(spark, tables_dir).lookup)


def region_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return og.region_nodes(Inputs(spark, tables_dir).lookup)


def region_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return og.region_edges(Inputs(spark, tables_dir).lookup)


def outbreak_report_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return og.outbreak_report_nodes(Inputs(spark, tables_dir).news)


def outbreak_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return og.outbreak_edges(inp.news, inp.lookup)


def name_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return og.name_crosswalk(Inputs(spark, tables_dir).crosswalk)


def mention_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return og.mention_edges(inp.news, inp.crosswalk, inp.catalog)


def reconcile_vocabularies(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return _reconcile(inp.catalog, inp.news, inp.crosswalk)


def serotype_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge bulletin serotypes into the stored taxonomy tree; returns the MENTIONS pairs.

    The tree vertices and CONTAINS edges are stored; new serotypes and their CONTAINS edge
    from the species are inserted only when absent, so running the merge twice changes
    nothing.
    """
    from epiweave.operators import taxonomy_tree as tt
    from epiweave.operators.taxa import merge_edges, merge_vertices
    from epiweave.plans.common import taxonomy_tree
    from epiweave.sources.sinks import path_exists

    inp = Inputs(spark, tables_dir)
    out = output_dir(spark, "serotype_merge", tables_dir)
    vpath, epath = join_path(out, "vertices"), join_path(out, "edges")
    if not all(path_exists(spark, join_path(p, "_SUCCESS")) for p in (vpath, epath)):  # or a first run was interrupted
        tree = taxonomy_tree(inp)
        write_table(tt.tree_vertices(tree).select("id", "label", "name"), vpath)
        write_table(tt.taxonomy_tree_graph(tree).select("parent_id", "child_id"), epath)
    stored_v, stored_e = spark.read.parquet(vpath), spark.read.parquet(epath)
    new_v, new_e, mentions = og.serotype_merge(inp.news, stored_v, stored_e)
    merged_v = merge_vertices(stored_v, new_v, "id")
    merged_e = merge_edges(stored_e, new_e, ["parent_id", "child_id"])
    # Write the merged tables next to the stored ones, then swap them in.
    write_table(merged_v, vpath + ".next")
    write_table(merged_e, epath + ".next")
    write_table(spark.read.parquet(vpath + ".next"), vpath)
    write_table(spark.read.parquet(epath + ".next"), epath)
    write_table(mentions, join_path(out, "mentions"))
    return spark.read.parquet(join_path(out, "mentions"))


def build_outbreak_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the outbreak graph; returns vertex and edge counts of the stored graph.

    Vertices are written partitioned by label and edges by type; a rerun overwrites.
    """
    g = outbreak_graph(Inputs(spark, tables_dir), checkpoint=False)
    path = output_dir(spark, "outbreak_graph", tables_dir)
    write_graph(g.vertices, g.edges, path)
    v, e = read_graph(spark, path, g.vertices.schema, g.edges.schema)
    return graph_counts(v, e)


# ------------------------------------------------------------------ traversals


def _graph(spark: SparkSession, tables_dir: str, around: set[str] | None = None, types: set[str] | None = None) -> tv.PropertyGraph:
    return outbreak_graph(Inputs(spark, tables_dir), around=around, types=types)


def label_scan(spark: SparkSession, tables_dir: str, label: str = "Region") -> DataFrame:
    """Every vertex of ``label`` with its name and degree."""
    return tv.label_scan(_graph(spark, tables_dir, around={label}), label)


def parent_taxa(spark: SparkSession, tables_dir: str, names: list[str] | None = None) -> DataFrame:
    """The CONTAINS parents of serotype vertices (all serotypes by default)."""
    g = _graph(spark, tables_dir, around={"Serotype"}, types={"CONTAINS"})
    seeds = g.nodes("Serotype")
    if names:
        seeds = seeds.filter(F.col("name").isin(*names))
    return tv.parents(g, seeds)


def ancestor_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every incoming path from each serotype to a Family vertex, any edge type."""
    g = _graph(spark, tables_dir)
    # Only vertices below a family can lead up to one: mark them first, and walk through no others.
    below = tv.reachable(g, g.nodes("Family"), "out")
    paths = tv.expand(tv.subgraph(g, below), g.nodes("Serotype"), direction="in", min_hops=1, until_empty=True)
    fam = g.nodes("Family").select(F.col("id").alias("node"))
    return (
        paths.join(fam, "node", "left_semi")
        .groupBy("seed_id", "node_path").agg(F.first("node").alias("family_id"),
                                              F.first("hops").cast("int").alias("hops"),
                                              F.sum("paths").alias("paths"))
        .select("seed_id", "node_path", "family_id", "hops", "paths")
    )


def expand_paths(spark: SparkSession, tables_dir: str, disease: str = INFLUENZA,
                 types: list[str] | None = None, direction: str = "both",
                 min_hops: int = 1, max_hops: int = 3) -> DataFrame:
    """Variable-length paths from a disease vertex, one row per (node path, type path)."""
    g = _graph(spark, tables_dir)
    seeds = g.find("Disease", name=disease)
    paths = tv.expand(g, seeds, direction=direction, types=types, min_hops=min_hops, max_hops=max_hops)
    return paths.groupBy("node_path", "type_path").agg(
        F.first("hops").cast("int").alias("hops"), F.sum("paths").alias("paths"))


def related_diseases(spark: SparkSession, tables_dir: str, disease: str = INFLUENZA) -> DataFrame:
    """Diseases one or two undirected CONTAINS hops away, with path counts."""
    g = _graph(spark, tables_dir, around={"Disease"}, types={"CONTAINS"})
    paths = tv.expand(g, g.find("Disease", name=disease), direction="both", types=["CONTAINS"],
                      min_hops=1, max_hops=2)
    dis = g.nodes("Disease").select(F.col("id").alias("node"), F.col("name").alias("related"))
    return paths.join(dis, "node").groupBy("related").agg(F.sum("paths").alias("paths"))


def disease_symptoms(spark: SparkSession, tables_dir: str, disease: str = INFLUENZA) -> DataFrame:
    """The CAUSES edges of one disease: symptom, frequency and source row."""
    inp = Inputs(spark, tables_dir)
    return og.symptom_edges(inp.symptoms, inp.catalog).filter(F.col("disease") == disease).select(
        "unique_id", "symptom", "frequency")


def disease_outbreaks(spark: SparkSession, tables_dir: str, disease: str | None = None) -> DataFrame:
    """OUTBREAK edges of the reports that mention a disease (every disease by default)."""
    inp = Inputs(spark, tables_dir)
    m = og.mention_edges(inp.news, inp.crosswalk, inp.catalog)
    if disease is not None:
        m = m.filter(F.col("disease") == disease)
    o = og.outbreak_edges(inp.news, inp.lookup).select("don_id", "source_row", "iso3")
    return m.join(o, "don_id").select("disease", "don_id", "level1", "source_row", "iso3")


def connected_outbreaks(spark: SparkSession, tables_dir: str, disease: str = INFLUENZA,
                        max_hops: int = 5) -> DataFrame:
    """OUTBREAK edges of reports 1..max_hops undirected hops from a disease, per path.

    Walks are merged on (end vertex, set of used edge groups), which is all that decides how
    they continue; the final OUTBREAK edge must not already be on the walk.
    """
    g = _graph(spark, tables_dir)
    scored = tv.closing_edge_counts(g, g.find("Disease", name=disease), max_hops, "OUTBREAK",
                                    target_label="DON")
    return scored.select(F.expr("substring(node, 5)").alias("don_id"),
                         F.expr("substring(other, 9)").alias("iso3"), "paths", "min_hops")


def reachable_outbreak_reports(spark: SparkSession, tables_dir: str, disease: str = INFLUENZA,
                               max_hops: int = 5) -> DataFrame:
    """Distinct reports within ``max_hops`` undirected hops of a disease, fewest hops."""
    g = _graph(spark, tables_dir)
    dist = tv.shortest_hops(g, g.find("Disease", name=disease), max_hops)
    dons = g.nodes("DON").select(F.col("id").alias("node"), F.col("name").alias("don_id"))
    return dist.join(dons, "node").select("don_id", F.col("hops").cast("int").alias("hops"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_STRIP = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"

CLEAN_SYMPTOMS_SQL = f"""
SELECT unique_id, {_STRIP.format(c='disease')} AS disease, {_STRIP.format(c='symptom')} AS symptom, frequency
FROM symptom_links WHERE {_STRIP.format(c='disease')} <> 'Disease'
"""

CLEAN_COUNTRIES_SQL = f"""
SELECT line_no, {_STRIP.format(c='iso3')} AS iso3, {_STRIP.format(c='name')} AS name,
       nullif({_STRIP.format(c='region')}, '') AS region FROM country_lookup
"""

INFLUENZA_SUBTYPES_SQL = """
SELECT DISTINCT don_id, disease_level2 AS subtype FROM outbreak_news
WHERE disease_level1 = 'Influenza A' AND disease_level2 <> 'NA'
"""

DISEASE_SEARCH_TERMS_SQL = """
SELECT level1, level2, CASE WHEN level2 <> '' THEN level1 || ' ' || level2 ELSE level1 END AS term FROM (
  SELECT DISTINCT CASE WHEN disease_level1 IS NULL OR disease_level1 = 'NA' THEN '' ELSE disease_level1 END AS level1,
                  CASE WHEN disease_level2 IS NULL OR disease_level2 = 'NA' THEN '' ELSE disease_level2 END AS level2
  FROM outbreak_news)
"""

EXPORT_DISEASE_VOCABULARY_SQL = """
SELECT source, name, CAST(row_number() OVER (PARTITION BY source ORDER BY encode(name)) AS INTEGER) AS rank FROM (
  SELECT DISTINCT 'catalog' AS source, name FROM disease_catalog WHERE name IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'bulletin', first(disease_level1 ORDER BY source_row) FROM outbreak_news GROUP BY don_id)
WHERE name IS NOT NULL
"""

DISEASE_NODES_SQL = "SELECT DISTINCT 'Disease:' || name AS id, name FROM disease_catalog WHERE name IS NOT NULL"
CATEGORY_NODES_SQL = ("SELECT DISTINCT 'SyndromicCategory:' || disease_type AS id, disease_type AS name "
                      "FROM disease_catalog WHERE disease_type IS NOT NULL")
CATEGORY_EDGES_SQL = """
SELECT disease_type AS category, name AS disease, count(*) AS edges FROM disease_catalog
WHERE name IS NOT NULL AND disease_type IS NOT NULL GROUP BY 1, 2
"""
SYMPTOM_NODES_SQL = f"SELECT DISTINCT 'Symptom:' || symptom AS id, symptom AS name FROM ({CLEAN_SYMPTOMS_SQL})"
SYMPTOM_EDGES_SQL = f"""
SELECT * FROM ({CLEAN_SYMPTOMS_SQL}) s WHERE s.disease IN (SELECT name FROM disease_catalog WHERE name IS NOT NULL)
"""
COUNTRY_NODES_SQL = f"""
SELECT 'Country:' || iso3 AS id, iso3, first(name ORDER BY line_no) AS name, first(region ORDER BY line_no) AS region
FROM ({CLEAN_COUNTRIES_SQL}) GROUP BY iso3
"""
REGION_NODES_SQL = f"SELECT DISTINCT 'Region:' || region AS id, region AS name FROM ({CLEAN_COUNTRIES_SQL}) WHERE region IS NOT NULL"
REGION_EDGES_SQL = f"SELECT DISTINCT region, iso3 FROM ({CLEAN_COUNTRIES_SQL}) WHERE region IS NOT NULL"

OUTBREAK_REPORT_NODES_SQL = """
SELECT 'DON:' || don_id AS id, don_id, first(link ORDER BY source_row) AS link,
       first(headline ORDER BY source_row) AS headline, first(report_date ORDER BY source_row) AS report_date,
       count(*) AS lines
FROM outbreak_news GROUP BY don_id
"""

OUTBREAK_EDGES_SQL = f"""
SELECT source_row, don_id, code AS iso3, notes, cases_total, deaths, cases_confirmed, outbreak_epicenter
FROM (SELECT *, CASE WHEN country = 'Global' THEN 'GLB' ELSE iso END AS code FROM outbreak_news)
WHERE code IN (SELECT iso3 FROM ({CLEAN_COUNTRIES_SQL}))
"""

NAME_CROSSWALK_SQL = """
SELECT dons_diseases AS source_name, arg_max(diseases, line_no) AS canonical
FROM disease_crosswalk WHERE line_no <> 1 GROUP BY dons_diseases
"""

RECONCILE_VOCABULARIES_SQL = f"""
WITH l AS (SELECT DISTINCT name AS left_name FROM disease_catalog WHERE name IS NOT NULL),
r AS (SELECT DISTINCT disease_level1 AS right_name FROM outbreak_news WHERE disease_level1 IS NOT NULL),
x AS ({NAME_CROSSWALK_SQL}),
m AS (
  SELECT l.left_name, r.right_name FROM r JOIN x ON x.source_name = r.right_name JOIN l ON l.left_name = x.canonical
  UNION
  SELECT l.left_name, r.right_name FROM r JOIN l
    ON lower({_STRIP.format(c='l.left_name')}) = lower({_STRIP.format(c='r.right_name')})
  WHERE r.right_name NOT IN (SELECT source_name FROM x)
)
SELECT left_name, right_name, 'matched' AS status FROM m
UNION ALL SELECT left_name, NULL, 'left_only' FROM l WHERE left_name NOT IN (SELECT left_name FROM m)
UNION ALL SELECT NULL, right_name, 'right_only' FROM r WHERE right_name NOT IN (SELECT right_name FROM m)
"""

MENTION_EDGES_SQL = f"""
SELECT p.don_id, p.level1, x.canonical AS disease
FROM (SELECT DISTINCT don_id, disease_level1 AS level1 FROM outbreak_news) p
JOIN ({NAME_CROSSWALK_SQL}) x ON x.source_name = p.level1
WHERE x.canonical IN (SELECT name FROM disease_catalog WHERE name IS NOT NULL)
"""

DISEASE_SYMPTOMS_SQL = f"SELECT unique_id, symptom, frequency FROM ({SYMPTOM_EDGES_SQL}) WHERE disease = 'Influenza'"

DISEASE_OUTBREAKS_SQL = f"""
SELECT m.disease, m.don_id, m.level1, o.source_row, o.iso3
FROM ({MENTION_EDGES_SQL}) m JOIN ({OUTBREAK_EDGES_SQL}) o ON o.don_id = m.don_id
"""

RELATED_DISEASES_SQL = f"""
WITH ce AS ({CATEGORY_EDGES_SQL})
SELECT b.disease AS related,
       sum(CASE WHEN b.disease = a.disease THEN a.edges * (a.edges - 1) ELSE a.edges * b.edges END) AS paths
FROM ce a JOIN ce b ON a.category = b.category WHERE a.disease = 'Influenza'
GROUP BY b.disease HAVING sum(CASE WHEN b.disease = a.disease THEN a.edges * (a.edges - 1) ELSE a.edges * b.edges END) > 0
"""

_BULLETIN_DATE_SQL = """coalesce(
  CASE WHEN regexp_full_match(report_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(report_date, '%Y-%m-%d') AS DATE) END,
  CASE WHEN regexp_full_match(trim(report_date), '[0-9]{1,2}\\s+[A-Za-z]+\\s+[0-9]{4}') THEN CAST(try_strptime(
     regexp_replace(trim(report_date), '\\s+', ' ', 'g'), '%d %B %Y') AS DATE) END)"""

LATEST_OUTBREAK_REPORTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY report_date DESC, don_id) AS INTEGER) AS rank, don_id, report_date, headline
FROM (SELECT don_id, {_BULLETIN_DATE_SQL.replace('report_date', 'first(report_date ORDER BY source_row)')} AS report_date,
             first(headline ORDER BY source_row) AS headline FROM outbreak_news GROUP BY don_id)
WHERE report_date IS NOT NULL ORDER BY report_date DESC, don_id LIMIT 10
"""

OUTBREAK_COUNTRY_YEAR_SUMMARY_SQL = f"""
WITH d AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY don_id, link, headline, report_date,
             country, iso, disease_level1, disease_level2, notes, cases_total, deaths, cases_confirmed,
             outbreak_epicenter, received_at ORDER BY source_row) AS rn FROM outbreak_news) WHERE rn = 1),
l AS (SELECT *, CASE WHEN country = 'Global' THEN 'GLB' ELSE iso END AS code, year({_BULLETIN_DATE_SQL}) AS year FROM d)
SELECT code AS iso3, CAST(year AS INTEGER) AS year, count(DISTINCT don_id) AS reports, count(*) AS lines,
  CAST(sum(CASE WHEN regexp_full_match(replace(cases_total, ',', ''), '[0-9]+') THEN CAST(replace(cases_total, ',', '') AS BIGINT) END) AS BIGINT) AS cases,
  CAST(sum(CASE WHEN regexp_full_match(replace(deaths, ',', ''), '[0-9]+') THEN CAST(replace(deaths, ',', '') AS BIGINT) END) AS BIGINT) AS deaths
FROM l WHERE code IN (SELECT iso3 FROM ({CLEAN_COUNTRIES_SQL})) AND year IS NOT NULL GROUP BY code, year
"""

TERRITORY_LOOKUP_MISMATCHES_SQL = f"""
SELECT 'feed' AS source, territory AS value, count(*) AS lines,
       {_STRIP.format(c='territory')} IN (SELECT name FROM country_lookup) AS stripped_match
FROM flu_reports WHERE territory NOT IN (SELECT name FROM country_lookup) GROUP BY territory
UNION ALL
SELECT 'bulletin', code, count(*), {_STRIP.format(c='code')} IN (SELECT iso3 FROM country_lookup)
FROM (SELECT CASE WHEN country = 'Global' THEN 'GLB' ELSE iso END AS code FROM outbreak_news)
WHERE code IS NOT NULL AND code NOT IN (SELECT iso3 FROM country_lookup) GROUP BY code
"""

PARSE_OUTBREAK_FEED_SQL = f"""
SELECT source_row, don_id, {_BULLETIN_DATE_SQL} AS report_date, country,
  CASE WHEN iso IN ('NA', '') THEN NULL ELSE iso END AS iso, disease_level1 AS level1,
  CASE WHEN disease_level2 IN ('NA', '') THEN NULL ELSE disease_level2 END AS level2,
  CASE WHEN regexp_full_match(replace(cases_total, ',', ''), '[0-9]+') THEN CAST(replace(cases_total, ',', '') AS BIGINT) END AS cases_total,
  CASE WHEN regexp_full_match(replace(deaths, ',', ''), '[0-9]+') THEN CAST(replace(deaths, ',', '') AS BIGINT) END AS deaths,
  CASE WHEN regexp_full_match(replace(cases_confirmed, ',', ''), '[0-9]+') THEN CAST(replace(cases_confirmed, ',', '') AS BIGINT) END AS cases_confirmed
FROM outbreak_news WHERE {_BULLETIN_DATE_SQL} IS NOT NULL
"""

# White space as Unicode defines it; names are compared folded.
_SPACE = "[\\s\x0b\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
FOLDED_SQL = "trim(regexp_replace(lower({c}), '" + _SPACE + "+', ' ', 'g'))"
TRIMMED_SQL = "regexp_replace({c}, '^" + _SPACE + "+|" + _SPACE + "+$', '', 'g')"

LINE_TERMS_SQL = """
SELECT *, CASE WHEN l2 <> '' THEN l1 || ' ' || l2 ELSE l1 END AS term FROM (
  SELECT *, CASE WHEN disease_level1 IS NULL OR disease_level1 = 'NA' THEN '' ELSE disease_level1 END AS l1,
         CASE WHEN disease_level2 IS NULL OR disease_level2 = 'NA' THEN '' ELSE disease_level2 END AS l2 FROM outbreak_news)
"""

OUTBREAK_EPISODES_SQL = f"""
WITH l AS (SELECT {FOLDED_SQL.format(c='term')} AS disease, iso3, {_BULLETIN_DATE_SQL} AS date, n.don_id,
                  CASE WHEN regexp_full_match(replace(n.cases_total, ',', ''), '[0-9]+') THEN CAST(replace(n.cases_total, ',', '') AS BIGINT) END AS cases,
                  CASE WHEN regexp_full_match(replace(n.deaths, ',', ''), '[0-9]+') THEN CAST(replace(n.deaths, ',', '') AS BIGINT) END AS deaths
           FROM (SELECT *, CASE WHEN country = 'Global' THEN 'GLB' ELSE iso END AS iso3 FROM ({LINE_TERMS_SQL})) n
           WHERE iso3 IN (SELECT iso3 FROM ({CLEAN_COUNTRIES_SQL}))),
s AS (SELECT *, coalesce(date - lag(date) OVER w > 90, true) AS starts FROM l WHERE disease <> '' AND date IS NOT NULL
      WINDOW w AS (PARTITION BY disease, iso3 ORDER BY date)),
g AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY disease, iso3 ORDER BY date) AS episode FROM s)
SELECT disease, iso3, min(date) AS first_date, max(date) AS last_date, count(DISTINCT don_id) AS reports,
       max(cases) AS cases, max(deaths) AS deaths FROM g GROUP BY disease, iso3, episode
"""
