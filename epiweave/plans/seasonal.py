"""Seasonal scoring jobs: baselines, covering reports, z-scores and the chart data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiweave.functions.columns import parse_bulletin_date, parse_count, parse_iso_date, trim_space
from epiweave.operators import feeds as fd
from epiweave.operators import outbreak_graph as og
from epiweave.operators import panel as pn
from epiweave.operators import seasonal as ss
from epiweave.plans.common import Inputs, join_path, most_reported_territory, output_dir
from epiweave.sources.sinks import materialize, write_table
from epiweave.sources.tables import FLU_DETECTION_COLUMNS, table_path

# Parameter sets of the charts: (origin, first week, last week, baseline years).
LINE_CHART = ("2017-01-01", 1, 155, 20)
FACET_CHART = ("2019-01-01", 1, 155, 20)
DETAIL = ("2020-01-01", 0, 104, 20)
DELTA = ("2020-01-01", 0, 52, 10)

DEFAULT_EXCLUDED = ["Unassigned territory"]

# Typed report columns that the seasonal jobs use.
SCORED_COLUMNS = ["report_id", "country", "start", "positive", "processed"]


def scored_reports(inp: Inputs, origin: str, first: int, last: int, years: int) -> DataFrame:
    """Typed reports with a start date that can matter for this grid.

    The date window is applied to the raw ISO text before de-duplication (copies share all
    values), so it reaches the Parquet scan as a pushed filter; a string that parses to a
    date inside the window always lies inside it lexicographically.
    """
    lo, hi = ss.report_date_range(origin, first, last, years)
    feed = inp.flu.filter((F.col("start_date") >= lo) & (F.col("start_date") <= hi))
    return fd.typed_flu_reports(feed, SCORED_COLUMNS).filter(F.col("start").isNotNull())


def seasonal_baseline(spark: SparkSession, tables_dir: str, params=LINE_CHART) -> DataFrame:
    origin, first, last, years = params
    reports = scored_reports(Inputs(spark, tables_dir), *params)
    grid = ss.week_grid(spark, origin, first, last)
    return ss.seasonal_baseline(reports, grid, last - first + 1, years)


def covering_reports(spark: SparkSession, tables_dir: str, params=LINE_CHART) -> DataFrame:
    origin, first, last, _ = params
    reports = scored_reports(Inputs(spark, tables_dir), origin, first, last, 0)
    grid = ss.week_grid(spark, origin, first, last)
    return ss.covering_rows(reports, grid, last - first + 1).select("grid_date", "report_id", "country", "positive")


def seasonal_zscores(spark: SparkSession, tables_dir: str, params=LINE_CHART) -> DataFrame:
    reports = scored_reports(Inputs(spark, tables_dir), *params)
    return ss.seasonal_zscores(reports, *params)


def zscore_detail(spark: SparkSession, tables_dir: str, country: str | None = None, params=DETAIL,
                  exclude_ids: list[int] | None = None) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    country = country or most_reported_territory(inp)
    return ss.zscore_detail(scored_reports(inp, *params), country, *params, exclude_ids=exclude_ids)


def count_delta(spark: SparkSession, tables_dir: str, country: str | None = None, params=DELTA) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    country = country or most_reported_territory(inp)
    return ss.count_delta(scored_reports(inp, *params), country, *params)


def positivity_delta_report(spark: SparkSession, tables_dir: str, country: str | None = None,
                            params=DELTA) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    country = country or most_reported_territory(inp)
    return ss.positivity_delta(scored_reports(inp, *params), country, *params)


def influenza_bulletin_lab_anomalies(spark: SparkSession, tables_dir: str, years: int = 20) -> DataFrame:
    """How unusual a country's laboratory positives were when a bulletin announced influenza there."""
    inp = Inputs(spark, tables_dir)
    countries = og.country_nodes(inp.lookup).filter(F.col("iso3") != og.GLOBAL_CODE).select(F.col("iso3").alias("code"), F.col("name").alias("country"))
    bulletins = (og.outbreak_country_code(inp.news.filter(F.col("disease_level1") == "Influenza A"))
                 .select("don_id", "code", parse_bulletin_date("report_date").alias("date"))
                 .filter("date is not null").distinct().join(F.broadcast(countries), "code"))
    reports = fd.typed_flu_reports(inp.flu, SCORED_COLUMNS).filter(F.col("start").isNotNull()).withColumn(
        "country", trim_space("country"))
    return bulletins.join(ss.zscores_at(bulletins, reports, years), ["country", "date"]).select(
        "don_id", F.col("code").alias("iso3"), F.col("date").alias("report_date"), "country",
        "baseline_reports", "covering_reports", "devs")


def complete_series(spark: SparkSession, tables_dir: str, params=LINE_CHART) -> DataFrame:
    return pn.complete_series(seasonal_zscores(spark, tables_dir, params))


def mostly_complete_series(spark: SparkSession, tables_dir: str, params=LINE_CHART, limit: int = 50) -> DataFrame:
    return pn.mostly_complete_series(seasonal_zscores(spark, tables_dir, params), limit)


def centered_mean(spark: SparkSession, tables_dir: str, params=LINE_CHART) -> DataFrame:
    return pn.centered_mean(complete_series(spark, tables_dir, params))


def deviation_series(zscores: DataFrame, excluded: list[str] | None) -> DataFrame:
    """Complete series, minus excluded countries (after the check), smoothed."""
    kept = pn.drop_series(pn.complete_series(zscores), excluded)
    return pn.centered_mean(kept, out="devs")


def seasonal_deviation_report(spark: SparkSession, tables_dir: str, params=LINE_CHART,
                              excluded: list[str] | None = None) -> DataFrame:
    """Smoothed z-scores of complete series, stored long and as a date-by-country table."""
    excluded = DEFAULT_EXCLUDED if excluded is None else excluded
    result = deviation_series(seasonal_zscores(spark, tables_dir, params), excluded)
    out = output_dir(spark, "seasonal_deviation_report", tables_dir, _param_tag(params, excluded))
    write_table(result, join_path(out, "long"))
    stored = spark.read.parquet(join_path(out, "long"))
    write_table(pn.to_panel(stored, "start_date", "country", "devs"), join_path(out, "panel"))
    return stored


def _param_tag(params, excluded) -> str:
    import hashlib

    text = repr((tuple(params), tuple(sorted(excluded or []))))
    return "p-" + hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]


def country_facet_deviations(spark: SparkSession, tables_dir: str, params=FACET_CHART,
                             excluded: list[str] | None = None) -> DataFrame:
    """The facet-chart series, reused from a complete cache written with the same parameters."""
    excluded = [] if excluded is None else excluded
    path = output_dir(spark, "country_facet_deviations", tables_dir, _param_tag(params, excluded))
    return materialize(spark, path,
                       lambda: deviation_series(seasonal_zscores(spark, tables_dir, params), excluded),
                       inputs=[table_path(tables_dir, "flu_reports")])


def zone_weekly_totals(spark: SparkSession, tables_dir: str, params=LINE_CHART) -> DataFrame:
    """Per transmission zone and week start: summed positives and tests of its reports.

    Each report counts in the zone of its own line; lines without a zone are left out.  The
    totals keep the report columns (``country`` holds the zone), so the seasonal operators
    score them like reports.
    """
    origin, first, last, years = params
    lo, hi = ss.report_date_range(origin, first, last, years)
    feed = Inputs(spark, tables_dir).flu.filter((F.col("start_date") >= lo) & (F.col("start_date") <= hi))
    reports = fd.typed_flu_reports(feed, ["report_id", "zone", "start", "positive", "processed"])
    return (reports.filter(F.col("start").isNotNull() & F.col("zone").isNotNull())
            .groupBy(F.col("zone").alias("country"), "start")
            .agg(F.sum("positive").alias("positive"), F.sum("processed").alias("processed")))


def zone_seasonal_zscores(spark: SparkSession, tables_dir: str, params=LINE_CHART) -> DataFrame:
    """How unusual each transmission zone's weekly positives were against the same season of
    earlier years: the country z-score applied to zone-week totals.

    Zones pool neighbouring territories, so a regional wave shows even when each territory's
    own figures are too small or too sparse to stand out.
    """
    totals = zone_weekly_totals(spark, tables_dir, params)
    return ss.seasonal_zscores(totals, *params).select(
        F.col("country").alias("zone"), "start_date", "devs")


def agent_weekly_counts(spark: SparkSession, tables_dir: str, params=LINE_CHART) -> DataFrame:
    """One row per retained report and detection column, shaped like a report.

    ``positive`` holds that column's count (blank as 0), ``country`` the territory and
    ``feed_column`` the agent, so the seasonal operators can score each (territory, agent)
    series.
    """
    origin, first, last, years = params
    lo, hi = ss.report_date_range(origin, first, last, years)
    feed = Inputs(spark, tables_dir).flu.filter((F.col("start_date") >= lo) & (F.col("start_date") <= hi))
    cols = [c for c in FLU_DETECTION_COLUMNS if c in feed.columns]
    lines = fd.without_copies(feed.filter(fd.is_retained()).select("feed_row", "territory", "start_date", *cols))
    long = lines.unpivot(["feed_row", "territory", "start_date"], cols, "feed_column", "value")
    return long.select(
        F.col("feed_row").alias("report_id"), F.col("territory").alias("country"), "feed_column",
        parse_iso_date("start_date").alias("start"), parse_count("value").alias("positive"),
    ).filter(F.col("start").isNotNull())


def agent_seasonal_zscores(spark: SparkSession, tables_dir: str, params=LINE_CHART) -> DataFrame:
    """How unusual each agent's detections were per territory and week, against the same
    season of earlier years: the country z-score applied to one detection column at a time.

    An unusual season of one subtype shows here even when total positives look normal.
    """
    counts = agent_weekly_counts(spark, tables_dir, params)
    return ss.seasonal_zscores(counts, *params, keys=("country", "feed_column")).select(
        "country", "feed_column", "start_date", "devs")


def top_seasonal_anomalies(spark: SparkSession, tables_dir: str, params=LINE_CHART, n: int = 20) -> DataFrame:
    """The ``n`` country-weeks with the largest averaged z-score (a top-k report)."""
    z = seasonal_zscores(spark, tables_dir, params).filter(F.col("devs").isNotNull())
    order = [F.col("devs").desc(), F.col("country").asc(), F.col("start_date").asc()]
    top = z.orderBy(*order).limit(n)
    # At most n rows reach this window.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "country", "start_date", "devs")


def deviation_panel(spark: SparkSession, tables_dir: str, params=LINE_CHART) -> DataFrame:
    """Z-score series reshaped to a date-by-country table and back to long form.

    The round trip fails on a duplicate (date, country) cell and keeps empty cells as nulls,
    so the long result has one row per (date, country) of the table.
    """
    z = seasonal_zscores(spark, tables_dir, params)
    panel = pn.to_panel(z, "start_date", "country", "devs")
    return pn.from_panel(panel, "start_date", "country", "devs").select("country", "start_date", "devs")


# ---------------------------------------------------------------- reference SQL (DuckDB)
# The band and covering joins are written as the plain inequality joins they replace.


def _reports_sql() -> str:
    from epiweave.plans.surveillance import TYPED_FLU_REPORTS_SQL

    return f"(SELECT * FROM ({TYPED_FLU_REPORTS_SQL}) WHERE start IS NOT NULL)"


def _grid_sql(origin: str, first: int, last: int) -> str:
    return f"(SELECT CAST(DATE '{origin}' + INTERVAL (7 * w) DAY AS DATE) AS g FROM range({first}, {last + 1}) t(w))"


def _baseline_sql(origin, first, last, years, reports="r") -> str:
    return f"""(SELECT {reports}.*, a.g FROM {reports}
      JOIN (SELECT g, CAST(g - INTERVAL (y) YEAR AS DATE) AS a FROM {_grid_sql(origin, first, last)}, range(1, {years + 1}) t(y)) a
      ON {reports}.start > a.a - INTERVAL 15 DAY AND {reports}.start < a.a + INTERVAL 15 DAY)"""


def _covering_sql(origin, first, last, reports="r") -> str:
    return f"""(SELECT {reports}.*, grid.g FROM {reports} JOIN {_grid_sql(origin, first, last)} grid
      ON {reports}.start < grid.g AND grid.g < {reports}.start + INTERVAL 7 DAY)"""


def _zscores_sql(origin, first, last, years, reports: str | None = None) -> str:
    return f"""
WITH r AS {reports or _reports_sql()},
base AS (SELECT country, g, count(*) AS n, avg(positive) AS mean, stddev_samp(positive) AS sd
         FROM {_baseline_sql(origin, first, last, years)} GROUP BY country, g),
cov AS {_covering_sql(origin, first, last)}
SELECT cov.country, cov.g AS start_date, avg(CASE WHEN base.sd <> 0 THEN (cov.positive - base.mean) / base.sd END) AS devs
FROM cov JOIN base ON base.country = cov.country AND base.g = cov.g GROUP BY cov.country, cov.g
"""


SEASONAL_ZSCORES_SQL = _zscores_sql(*LINE_CHART)

SEASONAL_BASELINE_SQL = f"""
WITH r AS {_reports_sql()}
SELECT country, g AS grid_date, count(*) AS n, avg(positive) AS mean, stddev_samp(positive) AS sd
FROM {_baseline_sql(*LINE_CHART)} GROUP BY country, g
"""

COVERING_REPORTS_SQL = f"""
WITH r AS {_reports_sql()}
SELECT g AS grid_date, report_id, country, positive FROM {_covering_sql(*LINE_CHART[:3])}
"""

_TOP_TERRITORY_SQL = "(SELECT territory FROM flu_reports GROUP BY territory ORDER BY count(*) DESC, territory LIMIT 1)"


def _one_country_sql(params, select: str, base_aggs: str) -> str:
    origin, first, last, years = params
    return f"""
WITH r AS (SELECT * FROM {_reports_sql()} WHERE country = {_TOP_TERRITORY_SQL}),
base AS (SELECT country, g, {base_aggs} FROM {_baseline_sql(origin, first, last, years)} GROUP BY country, g),
cov AS {_covering_sql(origin, first, last)}
SELECT {select} FROM cov JOIN base ON base.country = cov.country AND base.g = cov.g
"""


ZSCORE_DETAIL_SQL = _one_country_sql(
    DETAIL, "cov.g AS grid_date, cov.report_id, cov.positive AS observed, base.mean, base.sd, "
            "CASE WHEN base.sd <> 0 THEN (cov.positive - base.mean) / base.sd END AS z",
    "avg(positive) AS mean, stddev_samp(positive) AS sd")

COUNT_DELTA_SQL = _one_country_sql(
    DELTA, "cov.g AS grid_date, cov.report_id, cov.positive AS observed, base.mean, cov.positive - base.mean AS delta",
    "avg(positive) AS mean")

POSITIVITY_DELTA_REPORT_SQL = _one_country_sql(
    DELTA, "cov.g AS grid_date, cov.report_id, "
           "CASE WHEN cov.processed <> 0 THEN cov.positive / cov.processed END AS current, base.baseline, "
           "CASE WHEN cov.processed <> 0 THEN cov.positive / cov.processed END - base.baseline AS delta",
    "avg(CASE WHEN processed <> 0 THEN positive / processed END) AS baseline")

COMPLETE_SERIES_SQL = f"""
WITH z AS ({SEASONAL_ZSCORES_SQL.replace('WITH r AS', 'WITH r AS', 1)})
SELECT * FROM z WHERE country IN (
  SELECT country FROM z WHERE devs IS NOT NULL GROUP BY country
  HAVING count(DISTINCT start_date) = (SELECT count(DISTINCT start_date) FROM z))
"""

CENTERED_MEAN_SQL = f"""
SELECT country, start_date,
  CASE WHEN count(devs) OVER w = 4 THEN avg(devs) OVER w END AS smoothed
FROM ({COMPLETE_SERIES_SQL})
WINDOW w AS (PARTITION BY country ORDER BY start_date ROWS BETWEEN 2 PRECEDING AND 1 FOLLOWING)
"""

MOSTLY_COMPLETE_SERIES_SQL = f"""
WITH z AS ({SEASONAL_ZSCORES_SQL}),
d AS (SELECT DISTINCT start_date FROM z),
k AS (SELECT c.country FROM (SELECT DISTINCT country FROM z) c
      LEFT JOIN (SELECT country, count(DISTINCT start_date) AS have FROM z WHERE devs IS NOT NULL GROUP BY country) h
      ON h.country = c.country
      WHERE (SELECT count(*) FROM d) - coalesce(h.have, 0) < 50)
SELECT k.country, d.start_date, z.devs FROM k CROSS JOIN d
LEFT JOIN z ON z.country = k.country AND z.start_date = d.start_date AND z.devs IS NOT NULL
"""

TOP_SEASONAL_ANOMALIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY devs DESC, country, start_date) AS INTEGER) AS rank, country, start_date, devs
FROM ({SEASONAL_ZSCORES_SQL}) WHERE devs IS NOT NULL ORDER BY devs DESC, country, start_date LIMIT 20
"""

SEASONAL_DEVIATION_REPORT_SQL = f"""
SELECT country, start_date,
  CASE WHEN count(devs) OVER w = 4 THEN avg(devs) OVER w END AS devs
FROM ({COMPLETE_SERIES_SQL}) WHERE country <> 'Unassigned territory'
WINDOW w AS (PARTITION BY country ORDER BY start_date ROWS BETWEEN 2 PRECEDING AND 1 FOLLOWING)
"""

COUNTRY_FACET_DEVIATIONS_SQL = f"""
WITH z AS ({_zscores_sql(*FACET_CHART)}),
c AS (SELECT * FROM z WHERE country IN (
  SELECT country FROM z WHERE devs IS NOT NULL GROUP BY country
  HAVING count(DISTINCT start_date) = (SELECT count(DISTINCT start_date) FROM z)))
SELECT country, start_date, CASE WHEN count(devs) OVER w = 4 THEN avg(devs) OVER w END AS devs
FROM c WINDOW w AS (PARTITION BY country ORDER BY start_date ROWS BETWEEN 2 PRECEDING AND 1 FOLLOWING)
"""


def _zone_totals_sql() -> str:
    return f"""(SELECT zone AS country, start, sum(positive) AS positive, sum(processed) AS processed
      FROM {_reports_sql()} WHERE zone IS NOT NULL GROUP BY zone, start)"""


ZONE_SEASONAL_ZSCORES_SQL = (
    f"SELECT country AS zone, start_date, devs FROM ({_zscores_sql(*LINE_CHART, reports=_zone_totals_sql())})")


def _agent_counts_sql() -> str:
    from epiweave.plans.surveillance import _COUNT_SQL, _DATE_SQL, RETAINED_LINES_SQL

    cols = ", ".join(FLU_DETECTION_COLUMNS)
    return f"""(SELECT territory || chr(1) || feed_column AS country, start, positive FROM (
      SELECT territory, {_DATE_SQL} AS start, feed_column, {_COUNT_SQL.format(c='value')} AS positive
      FROM (SELECT feed_row, territory, start_date, {cols} FROM {RETAINED_LINES_SQL})
      UNPIVOT INCLUDE NULLS (value FOR feed_column IN ({cols}))) WHERE start IS NOT NULL)"""


AGENT_SEASONAL_ZSCORES_SQL = f"""
SELECT split_part(country, chr(1), 1) AS country, split_part(country, chr(1), 2) AS feed_column, start_date, devs
FROM ({_zscores_sql(*LINE_CHART, reports=_agent_counts_sql())})
"""


def _bulletin_anomalies_sql() -> str:
    from epiweave.plans.outbreak import _BULLETIN_DATE_SQL, COUNTRY_NODES_SQL, OUTBREAK_EDGES_SQL, TRIMMED_SQL
    from epiweave.plans.surveillance import TYPED_FLU_REPORTS_SQL

    return f"""
WITH b AS (SELECT DISTINCT n.don_id, e.iso3, {_BULLETIN_DATE_SQL} AS report_date, c.name AS country
           FROM outbreak_news n JOIN ({OUTBREAK_EDGES_SQL}) e ON e.source_row = n.source_row
           JOIN ({COUNTRY_NODES_SQL}) c ON c.iso3 = e.iso3
           WHERE n.disease_level1 = 'Influenza A' AND e.iso3 <> 'GLB' AND ({_BULLETIN_DATE_SQL}) IS NOT NULL),
r AS (SELECT {TRIMMED_SQL.format(c='country')} AS country, start, positive FROM ({TYPED_FLU_REPORTS_SQL}) WHERE start IS NOT NULL),
p AS (SELECT DISTINCT country, report_date FROM b),
a AS (SELECT country, report_date, CAST(report_date - to_years(CAST(y AS INTEGER)) AS DATE) AS anchor FROM p, range(1, 21) s(y)),
base AS (SELECT a.country, a.report_date, count(*) AS n, avg(positive) AS mean, stddev_samp(positive) AS sd
         FROM a JOIN r ON r.country = a.country AND r.start > a.anchor - 15 AND r.start < a.anchor + 15 GROUP BY ALL),
cover AS (SELECT p.country, p.report_date, count(*) AS n, avg(CASE WHEN sd <> 0 THEN (positive - mean) / sd END) AS devs
          FROM p JOIN r ON r.country = p.country AND r.start < p.report_date AND p.report_date < r.start + 7
          LEFT JOIN base ON base.country = p.country AND base.report_date = p.report_date GROUP BY ALL)
SELECT b.*, coalesce(base.n, 0) AS baseline_reports, coalesce(cover.n, 0) AS covering_reports, cover.devs
FROM b LEFT JOIN base USING (country, report_date) LEFT JOIN cover USING (country, report_date)
"""


INFLUENZA_BULLETIN_LAB_ANOMALIES_SQL = _bulletin_anomalies_sql()
