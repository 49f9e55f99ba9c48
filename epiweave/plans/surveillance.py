"""Jobs over the weekly laboratory feed and the surveillance graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiweave.functions.columns import fold_name, parse_count, parse_iso_date, vertex_id
from epiweave.operators import episodes as ep
from epiweave.operators import evidence as ev
from epiweave.operators import feeds as fd
from epiweave.operators import resolve as rs
from epiweave.operators import surveillance_graph as sg
from epiweave.operators import taxa as tx
from epiweave.operators.seasonal import positivity
from epiweave.plans.common import Inputs, graph_counts, join_path, output_dir
from epiweave.plans.outbreak import FOLDED_SQL, LINE_TERMS_SQL, TRIMMED_SQL
from epiweave.session import cut_lineage
from epiweave.sources.graph_store import read_graph, upsert_graph, write_graph
from epiweave.sources.sinks import write_table
from epiweave.sources.tables import FLU_DETECTION_COLUMNS


def typed_flu_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed weekly reports, stored as a table and read back."""
    path = output_dir(spark, "typed_flu_reports", tables_dir)
    write_table(fd.typed_flu_reports(Inputs(spark, tables_dir).flu), path)
    return spark.read.parquet(path)


def flu_row_ordinal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fd.flu_row_ordinal(Inputs(spark, tables_dir).flu)


def late_report_audit(spark: SparkSession, tables_dir: str, lag_days: int = 28) -> DataFrame:
    return fd.late_report_audit(Inputs(spark, tables_dir).flu, lag_days)


def flu_feed_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate each line; accepted and quarantined lines are written to two tables."""
    feed = Inputs(spark, tables_dir).flu
    checked = cut_lineage(fd.validated_lines(feed))
    out = output_dir(spark, "flu_feed_validation", tables_dir)
    write_table(checked.filter("accepted").drop("accepted", "reason"), join_path(out, "accepted"))
    write_table(checked.filter(~F.col("accepted")).drop("accepted"), join_path(out, "quarantine"))
    return checked.select("feed_row", "accepted", "reason")


def transmission_zone_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sg.transmission_zone_nodes(Inputs(spark, tables_dir).flu)


def country_zone_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sg.country_zone_edges(Inputs(spark, tables_dir).flu)


def flu_report_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sg.flu_report_nodes(fd.retained_with_ordinal(Inputs(spark, tables_dir).flu))


def agent_taxon_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return rs.agent_taxon_map(inp.table("flu_reports").columns, inp.agents, inp.names)


def detection_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    amap = rs.agent_taxon_map(inp.table("flu_reports").columns, inp.agents, inp.names)
    return sg.detection_edges(fd.retained_with_ordinal(inp.flu), amap)


def resolve_taxon_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return rs.resolve_taxon_ids(rs.search_terms(inp.agents, inp.news), inp.names)


def unresolved_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms that found no taxon, also written as a text file for review."""
    inp = Inputs(spark, tables_dir)
    missing = rs.unresolved_terms(rs.resolve_taxon_ids(rs.search_terms(inp.agents, inp.news), inp.names))
    from epiweave.sources.sinks import write_sorted_text

    write_sorted_text(missing, "term", output_dir(spark, "unresolved_terms", tables_dir), one_file=False)
    return missing


def suggest_spellings(spark: SparkSession, tables_dir: str, max_distance: int = 2) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    missing = rs.unresolved_terms(rs.resolve_taxon_ids(rs.search_terms(inp.agents, inp.news), inp.names))
    return rs.suggest_spellings(missing, inp.names, max_distance)


def _agent_lineages(inp: Inputs) -> tuple[DataFrame, DataFrame]:
    amap = rs.agent_taxon_map(inp.table("flu_reports").columns, inp.agents, inp.names)
    records = tx.latest_taxon_records(inp.taxa)
    return tx.lineage_subgraph(records, amap.select("tax_id"))


def load_agent_taxa(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices of the taxa used by detection columns and their ancestors, upserted."""
    inp = Inputs(spark, tables_dir)
    vertices, edges = _agent_lineages(inp)
    upsert_graph(*_taxon_graph(vertices, edges), output_dir(spark, "surveillance_graph", tables_dir))
    return vertices.select("tax_id", "name", "label")


def enrich_outbreak_taxa(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve bulletin disease terms and load their taxa's lineages; write unresolved terms."""
    from epiweave.sources.sinks import write_sorted_text

    inp = Inputs(spark, tables_dir)
    terms = fd.disease_search_terms(inp.news).select("term").distinct()
    resolved = cut_lineage(rs.resolve_taxon_ids(terms, _all_names(inp), fold_name))
    out = output_dir(spark, "enrich_outbreak_taxa", tables_dir)
    write_sorted_text(rs.unresolved_terms(resolved), "term", join_path(out, "unresolved"), one_file=False)
    records = tx.latest_taxon_records(inp.taxa)
    vertices, edges = tx.lineage_subgraph(records, resolved.filter(F.col("tax_id").isNotNull()))
    upsert_graph(*_taxon_graph(vertices, edges), output_dir(spark, "outbreak_graph", tables_dir))
    return vertices.select("tax_id", "name", "label")


def _all_names(inp: Inputs) -> DataFrame:
    """The names that bulletins may use for a taxon: scientific and common ones."""
    return rs.name_index(inp.names, inp.table("taxon_common_names"))


def _taxon_graph(vertices: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Taxon vertices and lineage edges in the form of the stored graphs."""
    return (
        vertices.select(vertex_id("Taxon", "tax_id").alias("id"), F.lit("Taxon").alias("label"), "name", "rank"),
        edges.select(vertex_id("Taxon", "parent_id").alias("src"), vertex_id("Taxon", "child_id").alias("dst"),
                     F.lit("CONTAINS").alias("type"), F.lit(1).cast("bigint").alias("edges")))


def outbreak_report_taxon_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report MENTIONS taxon edges, added to the stored outbreak graph with the taxa and their lineages."""
    inp = Inputs(spark, tables_dir)
    mentions = cut_lineage(rs.report_taxon_mentions(inp.news, _all_names(inp), inp.taxa))
    vertices, edges = _taxon_graph(*tx.lineage_subgraph(tx.latest_taxon_records(inp.taxa), mentions))
    reports = mentions.select(vertex_id("DON", "don_id").alias("id"), F.lit("DON").alias("label"), F.col("don_id").alias("name"))
    mentioned = mentions.select(vertex_id("DON", "don_id").alias("src"), vertex_id("Taxon", "tax_id").alias("dst"),
                                F.lit("MENTIONS").alias("type"), F.lit(1).cast("bigint").alias("edges"), "term")
    upsert_graph(vertices.unionByName(reports, allowMissingColumns=True), edges.unionByName(mentioned, allowMissingColumns=True),
                 output_dir(spark, "outbreak_graph", tables_dir), edge_key=("src", "dst", "type", "term"))
    return mentions


def taxon_evidence_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Laboratory detections and bulletins per taxon and year, each counted for all taxa above it too."""
    inp = Inputs(spark, tables_dir)
    amap = rs.agent_taxon_map(inp.table("flu_reports").columns, inp.agents, inp.names)
    mentions = rs.report_taxon_mentions(inp.news, _all_names(inp), inp.taxa)
    return ev.taxon_evidence_by_year(ev.yearly_detections(inp.flu, amap), ev.yearly_mentions(inp.news, mentions),
                                     tx.latest_taxon_records(inp.taxa))


def territory_reporting_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods without any laboratory report, per territory that had begun to report."""
    return ep.reporting_gaps(fd.typed_flu_reports(Inputs(spark, tables_dir).flu, ["report_id", "country", "start"]))


def ingest_flu_surveillance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the feed into the surveillance graph, store it, and count what was stored.

    The reports are stored once with what the graph takes from their lines. Choosing these columns before
    the checkpoint keeps all others out of the scan and the shuffles.
    """
    inp = Inputs(spark, tables_dir)
    lines = fd.retained_with_ordinal(sg.without_empty_detections(inp.flu)).withColumn(
        "line", F.struct("feed_row", "territory", "transmission_zone", "collected"))
    reports = cut_lineage(sg.flu_report_nodes(lines, ["line", *FLU_DETECTION_COLUMNS]).select(
        "row_ordinal", "country", "line", *FLU_DETECTION_COLUMNS))
    zones = sg.transmission_zone_nodes(reports.select("line.*"))
    countries = sg.country_zone_edges(reports.select("line.*"))
    amap = rs.agent_taxon_map(inp.table("flu_reports").columns, inp.agents, inp.names)
    detections = sg.detection_edges(reports, amap)
    records = cut_lineage(tx.latest_taxon_records(inp.taxa))  # both tables use it twice
    tv, te = tx.lineage_subgraph(records, amap.select("tax_id"))

    def v(df, label, idc, name):
        return df.select(idc.alias("id"), F.lit(label).alias("label"), F.col(name).cast("string").alias("name"))

    def e(df, src, dst, etype):
        return df.select(src.alias("src"), dst.alias("dst"), F.lit(etype).alias("type"),
                         F.lit(1).cast("bigint").alias("edges"))

    report_id = vertex_id("Report", F.col("row_ordinal").cast("string"))
    vertices = (
        v(zones, "TransmissionZone", F.col("id"), "name")
        .unionByName(v(countries, "Country", vertex_id("Country", "country"), "country"))
        .unionByName(v(reports, "Report", report_id, "row_ordinal"))
        .unionByName(v(tv, "Taxon", vertex_id("Taxon", "tax_id"), "name"))
    )
    edges = (
        e(countries.filter(F.col("zone").isNotNull()), vertex_id("Country", "country"),
          vertex_id("TransmissionZone", "zone"), "IN")
        .unionByName(e(reports, report_id, vertex_id("Country", "country"), "IN"))
        .unionByName(e(detections, report_id, vertex_id("Taxon", "tax_id"), "DETECTED"))
        .unionByName(e(te, vertex_id("Taxon", "parent_id"), vertex_id("Taxon", "child_id"), "CONTAINS"))
    )
    path = output_dir(spark, "surveillance_graph", tables_dir)
    write_graph(vertices, edges, path)
    sv, se = read_graph(spark, path, vertices.schema, edges.schema)
    return graph_counts(sv, se)


def subtype_season_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detections per agent column and season, with their share of all positives.

    One aggregation per season computes all column sums at once; only the aggregated rows
    (seasons x columns) are reshaped to long form.
    """
    feed = Inputs(spark, tables_dir).flu
    cols = [c for c in FLU_DETECTION_COLUMNS if c in feed.columns]
    lines = fd.without_copies(feed.filter(fd.is_retained()).select("feed_row", "start_date", "total_positive", *cols))
    season = F.year(parse_iso_date("start_date"))
    aggs = [F.sum(parse_count("total_positive")).alias("_pos")]
    for c in cols:
        aggs.append(F.sum(parse_count(c)).alias(f"d_{c}"))
        aggs.append(F.count_if(~F.coalesce(F.col(c), F.lit("")).isin("", "0")).alias(f"r_{c}"))
    per_season = lines.filter(season.isNotNull()).groupBy(season.alias("season")).agg(*aggs)
    stacked = per_season.select(
        "season", "_pos",
        F.explode(F.array(*[F.struct(F.lit(c).alias("feed_column"), F.col(f"d_{c}").alias("detections"),
                                     F.col(f"r_{c}").alias("reports")) for c in cols])).alias("s"))
    return stacked.select(
        F.col("s.feed_column").alias("feed_column"), F.col("season").cast("int").alias("season"),
        F.col("s.detections").cast("bigint").alias("detections"), F.col("s.reports").cast("bigint").alias("reports"),
        F.when(F.col("_pos") != 0, F.col("s.detections") / F.col("_pos")).alias("share"))


def approx_reports_per_territory_year(spark: SparkSession, tables_dir: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct reports per territory and year with mergeable HLL sketches.

    Re-delivered lines share ``feed_row``, so the sketch absorbs them and no de-duplication
    shuffle is needed; only one sketch per (territory, year) is shuffled.  Small counts are
    held exactly by the sketch's list mode.
    """
    feed = Inputs(spark, tables_dir).flu
    year = F.year(parse_iso_date("start_date"))
    return (
        feed.filter(fd.is_retained() & year.isNotNull())
        .groupBy(F.col("territory").alias("country"), year.cast("int").alias("year"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("feed_row", lg_k)).alias("reports"))
    )


def approx_positivity_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of weekly positivity per territory."""
    reports = fd.typed_flu_reports(Inputs(spark, tables_dir).flu, ["report_id", "country", "positive", "processed"])
    pos = reports.filter(F.col("processed") > 0).withColumn("p", positivity())
    q = F.percentile_approx("p", [0.5, 0.9], accuracy)
    return pos.groupBy("country").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "country", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Plain statements of what the jobs above return, over views named after the tables.

_COUNT_SQL = "CASE WHEN {c} IS NULL OR {c} = '' THEN 0 WHEN regexp_full_match({c}, '[0-9]+') THEN TRY_CAST({c} AS BIGINT) END"
_DATE_SQL = "CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END"
RETAINED_LINES_SQL = "(SELECT DISTINCT * FROM flu_reports WHERE coalesce(collected, '') NOT IN ('', '0'))"

TYPED_FLU_REPORTS_SQL = f"""
SELECT feed_row AS report_id, territory AS country, transmission_zone AS zone, {_DATE_SQL} AS start,
       7 AS duration, {_COUNT_SQL.format(c='collected')} AS collected,
       {_COUNT_SQL.format(c='processed')} AS processed, {_COUNT_SQL.format(c='total_positive')} AS positive,
       {_COUNT_SQL.format(c='total_negative')} AS negative
FROM {RETAINED_LINES_SQL}
"""

FLU_ROW_ORDINAL_SQL = """
SELECT feed_row, dense_rank() OVER (ORDER BY feed_row) - 1 AS ordinal, retained
FROM (SELECT feed_row, bool_or(coalesce(collected, '') NOT IN ('', '0')) AS retained
      FROM flu_reports GROUP BY feed_row)
"""

LATE_REPORT_AUDIT_SQL = f"""
SELECT feed_row, country, start, received_at, CAST(CAST(received_at AS DATE) - (start + 7) AS INTEGER) AS delay_days
FROM (SELECT DISTINCT feed_row, territory AS country, {_DATE_SQL} AS start, received_at FROM flu_reports)
WHERE start IS NOT NULL AND received_at > CAST(start + 7 + 28 AS TIMESTAMP)
"""

_BLANK_OR_INT = "({c} IS NULL OR {c} = '' OR regexp_full_match({c}, '[0-9]+'))"
FLU_FEED_VALIDATION_SQL = f"""
SELECT feed_row, reason IS NULL AS accepted, reason FROM (
  SELECT feed_row, CASE
    WHEN ({_DATE_SQL}) IS NULL THEN 'no_start'
    WHEN NOT ({' AND '.join(_BLANK_OR_INT.format(c=c) for c in ['collected', 'processed', 'total_positive', 'total_negative', *FLU_DETECTION_COLUMNS])}) THEN 'bad_count'
    WHEN transmission_zone IS NULL OR transmission_zone = '' THEN 'no_zone' END AS reason
  FROM (SELECT DISTINCT * FROM flu_reports))
"""

TRANSMISSION_ZONE_NODES_SQL = f"""
SELECT DISTINCT 'TransmissionZone:' || transmission_zone AS id, transmission_zone AS name
FROM {RETAINED_LINES_SQL} WHERE transmission_zone IS NOT NULL
"""

COUNTRY_ZONE_EDGES_SQL = f"""
SELECT territory AS country, first(transmission_zone ORDER BY feed_row) AS zone
FROM {RETAINED_LINES_SQL} GROUP BY territory
"""

FLU_REPORT_NODES_SQL = f"""
WITH o AS ({FLU_ROW_ORDINAL_SQL}), t AS ({TYPED_FLU_REPORTS_SQL})
SELECT o.ordinal AS row_ordinal, t.country, t.start, t.duration, t.collected, t.processed, t.positive, t.negative
FROM t JOIN o ON o.feed_row = t.report_id
"""

SEARCH_TERMS_SQL = """
SELECT DISTINCT term FROM (
  SELECT search_term AS term FROM agent_columns
  UNION ALL
  SELECT CASE WHEN l2 <> '' THEN l1 || ' ' || l2 ELSE l1 END FROM (
    SELECT DISTINCT CASE WHEN disease_level1 IS NULL OR disease_level1 = 'NA' THEN '' ELSE disease_level1 END AS l1,
                    CASE WHEN disease_level2 IS NULL OR disease_level2 = 'NA' THEN '' ELSE disease_level2 END AS l2
    FROM outbreak_news)) WHERE term IS NOT NULL
"""

RESOLVE_TAXON_IDS_SQL = f"""
WITH terms AS ({SEARCH_TERMS_SQL}),
hits AS (SELECT t.term, n.tax_id, n.priority FROM terms t JOIN taxon_names n ON lower(t.term) = lower(n.name))
SELECT t.term, (SELECT h.tax_id FROM hits h WHERE h.term = t.term
                ORDER BY h.priority, CAST(h.tax_id AS DECIMAL(38,0)) LIMIT 1) AS tax_id
FROM terms t
"""

UNRESOLVED_TERMS_SQL = f"SELECT term FROM ({RESOLVE_TAXON_IDS_SQL}) WHERE tax_id IS NULL"

AGENT_TAXON_MAP_SQL = f"""
WITH m AS (SELECT feed_column, arg_max(search_term, line_no) AS search_term FROM agent_columns
           WHERE feed_column IN ({', '.join(repr(c) for c in FLU_DETECTION_COLUMNS)}) GROUP BY feed_column),
r AS ({RESOLVE_TAXON_IDS_SQL})
SELECT m.feed_column, m.search_term, r.tax_id FROM m JOIN r ON r.term = m.search_term WHERE r.tax_id IS NOT NULL
"""

DETECTION_EDGES_SQL = f"""
WITH o AS ({FLU_ROW_ORDINAL_SQL}), a AS ({AGENT_TAXON_MAP_SQL}),
src AS (SELECT feed_row, {', '.join(FLU_DETECTION_COLUMNS)} FROM {RETAINED_LINES_SQL}),
l AS (SELECT * FROM src UNPIVOT INCLUDE NULLS (value FOR feed_column IN ({', '.join(FLU_DETECTION_COLUMNS)})))
SELECT o.ordinal AS row_ordinal, l.feed_column, a.tax_id,
       CASE WHEN regexp_full_match(value, '[0-9]+') THEN TRY_CAST(value AS BIGINT) END AS count
FROM l JOIN a ON a.feed_column = l.feed_column JOIN o ON o.feed_row = l.feed_row
WHERE value IS NOT NULL AND value NOT IN ('', '0')
"""

SUBTYPE_SEASON_DETECTIONS_SQL = f"""
WITH l AS (SELECT *, year({_DATE_SQL}) AS season FROM {RETAINED_LINES_SQL} WHERE ({_DATE_SQL}) IS NOT NULL),
tot AS (SELECT season, sum({_COUNT_SQL.format(c='total_positive')}) AS pos FROM l GROUP BY season),
src AS (SELECT feed_row, season, {', '.join(FLU_DETECTION_COLUMNS)} FROM l),
u AS (SELECT * FROM src UNPIVOT INCLUDE NULLS (value FOR feed_column IN ({', '.join(FLU_DETECTION_COLUMNS)})))
SELECT u.feed_column, CAST(u.season AS INTEGER) AS season,
       CAST(sum(CASE WHEN value = '' THEN 0 WHEN regexp_full_match(value, '[0-9]+') THEN CAST(value AS BIGINT) END) AS BIGINT) AS detections,
       count(*) FILTER (WHERE value NOT IN ('', '0')) AS reports,
       CASE WHEN max(tot.pos) <> 0 THEN sum(CASE WHEN value = '' THEN 0 WHEN regexp_full_match(value, '[0-9]+') THEN CAST(value AS BIGINT) END) / max(tot.pos) END AS share
FROM u JOIN tot ON tot.season = u.season GROUP BY u.feed_column, u.season
"""


def _lineage_vertices_sql(used_ids_sql: str) -> str:
    """Taxon vertices of the used taxa that have a record, and of all their ancestors."""
    from epiweave.plans.taxonomy import _LATEST_ROWS_SQL, TAXON_NODES_SQL

    return f"""
WITH rec AS ({_LATEST_ROWS_SQL}),
used AS (SELECT tax_id, lineage_ex FROM rec WHERE tax_id IN ({used_ids_sql})),
ids AS (SELECT tax_id FROM used UNION SELECT u.e.tax_id FROM used, unnest(used.lineage_ex) u(e))
SELECT tax_id, name, label FROM ({TAXON_NODES_SQL}) WHERE tax_id IN (SELECT tax_id FROM ids)
"""


LOAD_AGENT_TAXA_SQL = _lineage_vertices_sql(f"SELECT tax_id FROM ({AGENT_TAXON_MAP_SQL})")


TERM_TAXA_SQL = f"""
SELECT t.term, arg_min(n.tax_id, (n.priority, CAST(n.tax_id AS DECIMAL(38,0)))) AS tax_id
FROM (SELECT DISTINCT term, {FOLDED_SQL.format(c='term')} AS k FROM ({LINE_TERMS_SQL})) t
JOIN (SELECT {FOLDED_SQL.format(c='name')} AS k, tax_id, priority FROM (
        SELECT name, tax_id, priority FROM taxon_names UNION ALL SELECT name, tax_id, priority FROM taxon_common_names)) n
  ON n.k = t.k AND t.k <> '' GROUP BY t.term
"""

ENRICH_OUTBREAK_TAXA_SQL = _lineage_vertices_sql(f"SELECT tax_id FROM ({TERM_TAXA_SQL})")

OUTBREAK_REPORT_TAXON_MENTIONS_SQL = f"""
SELECT DISTINCT l.don_id, l.term, t.tax_id FROM ({LINE_TERMS_SQL}) l JOIN ({TERM_TAXA_SQL}) t ON t.term = l.term
WHERE t.tax_id IN (SELECT tax_id FROM taxa)
"""


def _evidence_sql() -> str:
    from epiweave.plans.outbreak import _BULLETIN_DATE_SQL
    from epiweave.plans.taxonomy import _LATEST_ROWS_SQL, TAXON_NODES_SQL

    return f"""
WITH rec AS ({_LATEST_ROWS_SQL}),
above AS (SELECT tax_id, tax_id AS up FROM rec
          UNION SELECT tax_id, u.e.tax_id FROM rec, unnest(rec.lineage_ex) u(e) WHERE u.e.tax_id IS NOT NULL),
det AS (SELECT d.tax_id, year({_DATE_SQL}) AS year, d.count AS detections, NULL AS don_id
        FROM ({DETECTION_EDGES_SQL}) d JOIN ({FLU_ROW_ORDINAL_SQL}) o ON o.ordinal = d.row_ordinal
        JOIN {RETAINED_LINES_SQL} l ON l.feed_row = o.feed_row),
news AS (SELECT don_id, {_BULLETIN_DATE_SQL} AS day FROM (
           SELECT don_id, first(report_date ORDER BY source_row) AS report_date FROM outbreak_news GROUP BY don_id)),
ment AS (SELECT m.tax_id, year(n.day) AS year, NULL AS detections, m.don_id
         FROM ({OUTBREAK_REPORT_TAXON_MENTIONS_SQL}) m JOIN news n ON n.don_id = m.don_id),
facts AS (SELECT * FROM det UNION ALL SELECT * FROM ment)
SELECT a.up AS tax_id, CAST(f.year AS INTEGER) AS year, max(n.name) AS name,
       CAST(coalesce(sum(f.detections), 0) AS BIGINT) AS detections, count(DISTINCT f.don_id) AS bulletins
FROM facts f JOIN above a ON a.tax_id = f.tax_id JOIN ({TAXON_NODES_SQL}) n ON n.tax_id = a.up
WHERE f.year IS NOT NULL GROUP BY a.up, f.year
"""


TAXON_EVIDENCE_BY_YEAR_SQL = _evidence_sql()

TERRITORY_REPORTING_GAPS_SQL = f"""
WITH r AS (SELECT DISTINCT {TRIMMED_SQL.format(c='country')} AS country, start FROM ({TYPED_FLU_REPORTS_SQL}) WHERE start IS NOT NULL),
l AS (SELECT max(start) + 6 AS day FROM r),
days AS (SELECT country, CAST(unnest(generate_series(min(start), (SELECT day FROM l), INTERVAL 1 DAY)) AS DATE) AS day FROM r GROUP BY country),
open AS (SELECT country, day, day - CAST(row_number() OVER (PARTITION BY country ORDER BY day) AS INTEGER) AS run FROM days d
         WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.country = d.country AND d.day BETWEEN r.start AND r.start + 6))
SELECT country, min(day) AS gap_start, max(day) AS gap_end, CAST(count(*) AS INTEGER) AS days, max(day) = (SELECT day FROM l) AS ongoing
FROM open GROUP BY country, run
"""


def _ingest_counts_sql() -> str:
    from epiweave.plans.taxonomy import LINEAGE_EDGES_SQL

    counts = f"""
SELECT 'vertex' AS element, 'TransmissionZone' AS type, count(*) AS count FROM ({TRANSMISSION_ZONE_NODES_SQL})
UNION ALL SELECT 'vertex', 'Country', count(*) FROM ({COUNTRY_ZONE_EDGES_SQL})
UNION ALL SELECT 'vertex', 'Report', count(*) FROM ({FLU_REPORT_NODES_SQL})
UNION ALL SELECT 'vertex', 'Taxon', count(*) FROM ({LOAD_AGENT_TAXA_SQL})
UNION ALL SELECT 'edge', 'IN', (SELECT count(*) FROM ({COUNTRY_ZONE_EDGES_SQL}) WHERE zone IS NOT NULL)
                             + (SELECT count(*) FROM ({FLU_REPORT_NODES_SQL}))
UNION ALL SELECT 'edge', 'DETECTED', count(*) FROM ({DETECTION_EDGES_SQL})
UNION ALL SELECT 'edge', 'CONTAINS', count(*) FROM ({LINEAGE_EDGES_SQL})
          WHERE child_id IN (SELECT tax_id FROM ({LOAD_AGENT_TAXA_SQL}))
"""
    return f"SELECT element, type, count FROM ({counts}) WHERE count > 0"


INGEST_FLU_SURVEILLANCE_SQL = _ingest_counts_sql()
