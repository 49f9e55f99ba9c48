"""Seasonal scoring of weekly reports against the same season of earlier years.

Two joins in the reference are range joins: the baseline band (``anchor - 15 < start <
anchor + 15``) and the covering week (``start < g < start + 7``).  Spark plans a plain
inequality join as a nested loop; here both become equi-joins on a date:

* the band side is expanded into one row per (grid date, calendar day) - its size is
  weeks x years x 29, fixed by the parameters and not by the data, so it is broadcast
  (a size check falls back to a shuffle join for very large parameter sets);
* each report is expanded over the six days strictly inside its week and joined with the
  broadcast grid.

Baseline statistics are aggregated per (country, grid date) right after the broadcast
join, so the partial aggregate runs map-side and only one row per group is shuffled.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiweave.operators.feeds import REPORT_DURATION_DAYS

BAND_HALF_WIDTH = 15  # strict: anchor - 15 < start < anchor + 15, i.e. 29 days
# Above this many band rows the band is not broadcast but shuffled like any other side.
BROADCAST_BAND_ROWS = 5_000_000


def week_grid(spark: SparkSession, origin: str, first: int, last: int) -> DataFrame:
    """Grid dates ``origin + 7w`` for w in first..last (both inclusive)."""
    if last < first:
        raise ValueError("week range is empty: last < first")
    return spark.range(first, last + 1).select(
        F.date_add(F.lit(origin).cast("date"), (F.col("id") * 7).cast("int")).alias("grid_date"))


def grid_bounds(origin: str, first: int, last: int) -> tuple[_dt.date, _dt.date]:
    o = _dt.date.fromisoformat(origin)
    return o + _dt.timedelta(days=7 * first), o + _dt.timedelta(days=7 * last)


def report_date_range(origin: str, first: int, last: int, years: int) -> tuple[str, str]:
    """Earliest and latest report start that can take part in a baseline or cover a date."""
    g0, g1 = grid_bounds(origin, first, last)
    lo = _dt.date(g0.year - years, 1, 1) - _dt.timedelta(days=BAND_HALF_WIDTH)
    hi = g1 + _dt.timedelta(days=BAND_HALF_WIDTH)
    return lo.isoformat(), hi.isoformat()


def band_days(grid: DataFrame, years: int, half_width: int = BAND_HALF_WIDTH) -> DataFrame:
    """(grid_date, day): days strictly within ``half_width`` of each anchor 1..years back.

    Anchors use ``add_months(g, -12y)``, so 29 February falls back to 28 February.
    """
    if years < 1:
        raise ValueError("years must be at least 1")
    return (
        grid.withColumn("y", F.explode(F.sequence(F.lit(1), F.lit(years))))
        .withColumn("anchor", F.add_months("grid_date", -12 * F.col("y")))
        .withColumn("k", F.explode(F.sequence(F.lit(-(half_width - 1)), F.lit(half_width - 1))))
        .select("grid_date", F.date_add("anchor", F.col("k")).alias("day"))
    )


def _maybe_broadcast(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_BAND_ROWS else df


def baseline_rows(reports: DataFrame, grid: DataFrame, n_grid: int, years: int) -> DataFrame:
    """Every (baseline report, grid date) pair: the report falls in a band of the date."""
    band = band_days(grid, years)
    rows = n_grid * years * (2 * BAND_HALF_WIDTH - 1)
    return reports.join(_maybe_broadcast(band, rows), reports["start"] == band["day"]).drop("day")


def covering_rows(reports: DataFrame, grid: DataFrame, n_grid: int) -> DataFrame:
    """Every (report, grid date) with start < grid_date < start + 7, strict at both ends."""
    expanded = reports.withColumn(
        "grid_date", F.explode(F.sequence(F.date_add("start", 1), F.date_add("start", REPORT_DURATION_DAYS - 1))))
    return expanded.join(_maybe_broadcast(grid, n_grid), "grid_date", "left_semi")


def seasonal_baseline(reports: DataFrame, grid: DataFrame, n_grid: int, years: int,
                      value: str = "positive", keys: tuple[str, ...] = ("country",)) -> DataFrame:
    """Per (series key, grid date): n, mean and sample deviation of baseline ``value``.

    A series is one ``country`` by default; ``keys`` names other series columns.
    """
    return (
        baseline_rows(reports, grid, n_grid, years)
        .groupBy(*keys, "grid_date")
        .agg(F.count(F.lit(1)).alias("n"), F.avg(value).cast("double").alias("mean"),
             F.stddev_samp(value).alias("sd"))
    )


def zscore(observed, mean, sd):
    """(observed - mean) / sd; null when sd is null or 0."""
    return F.when(sd != 0, (observed - mean) / sd)


def zscore_rows(reports: DataFrame, origin: str, first: int, last: int, years: int,
                keys: tuple[str, ...] = ("country",)) -> DataFrame:
    """Covering reports with their series' baseline and z-score, per grid date."""
    spark = reports.sparkSession
    grid = week_grid(spark, origin, first, last)
    n_grid = last - first + 1
    base = seasonal_baseline(reports, grid, n_grid, years, keys=keys)
    cover = covering_rows(reports, grid, n_grid)
    return (
        cover.join(base, [*keys, "grid_date"])
        .withColumn("z", zscore(F.col("positive").cast("double"), F.col("mean"), F.col("sd")))
    )


def daily_totals(reports: DataFrame, keys: tuple[str, ...] = ("country",)) -> DataFrame:
    """Per series and start: ``n`` reports, how many have a ``known`` number of positives, their ``sum`` and ``squares``.

    Sums of counts and of their squares are exact integers, so means and deviations of any set of days follow
    from them, and a series with very many reports costs no more than its days.
    """
    value = F.col("positive").cast("decimal(19,0)")
    return reports.groupBy(*keys, "start").agg(
        F.count(F.lit(1)).alias("n"), F.count("positive").alias("known"),
        F.sum(value).alias("sum"), F.sum(value * value).alias("squares"))


def deviation(known: Column, total: Column, squares: Column) -> Column:
    """Sample standard deviation of ``known`` values from their sum and sum of squares; null below two values."""
    exact = F.try_subtract(F.try_multiply(known.cast("decimal(19,0)"), squares), F.try_multiply(total, total))
    about = known * squares.cast("double") - F.pow(total.cast("double"), F.lit(2))  # beyond 38 digits
    return F.when(known > 1, F.sqrt(F.greatest(F.coalesce(exact.cast("double"), about), F.lit(0.0)) / (known * (known - 1))))


def seasonal_zscores(reports: DataFrame, origin: str, first: int, last: int, years: int,
                     keys: tuple[str, ...] = ("country",)) -> DataFrame:
    """Mean z-score of each series' covering reports per grid date.

    Reports are summed per day, and each day meets the grid dates that it covers or is a baseline of in one
    join. The mean z-score of reports with one baseline is the z-score of their mean.
    """
    grid = week_grid(reports.sparkSession, origin, first, last)
    week = F.sequence(F.date_sub("grid_date", REPORT_DURATION_DAYS - 1), F.date_sub("grid_date", 1))
    days = band_days(grid, years).withColumn("covers", F.lit(False)).unionByName(
        grid.select("grid_date", F.explode(week).alias("day"), F.lit(True).alias("covers")))
    rows = (last - first + 1) * (years * (2 * BAND_HALF_WIDTH - 1) + REPORT_DURATION_DAYS - 1)
    totals = daily_totals(reports.dropna(subset=list(keys)), keys)
    near = totals.join(_maybe_broadcast(days, rows), totals["start"] == days["day"])

    def summed(name: str, covers: bool) -> Column:
        return F.sum(F.when(F.col("covers") == covers, F.col(name)))

    scored = near.groupBy(*keys, F.col("grid_date").alias("start_date")).agg(
        summed("n", True).alias("covering"), summed("known", True).alias("seen"), summed("sum", True).alias("observed"),
        summed("n", False).alias("n"), summed("known", False).alias("known"), summed("sum", False).alias("sum"),
        summed("squares", False).alias("squares")).filter("covering > 0 and n > 0")
    return scored.select(*keys, "start_date", zscore(
        F.col("observed").cast("double") / F.col("seen"), F.col("sum").cast("double") / F.col("known"),
        deviation(F.col("known"), F.col("sum"), F.col("squares"))).alias("devs"))


def zscore_detail(reports: DataFrame, country: str, origin: str, first: int, last: int, years: int,
                  exclude_ids: list[int] | None = None) -> DataFrame:
    """One country's covering reports with observed value, baseline and z-score."""
    r = reports.filter(F.col("country") == country)
    if exclude_ids:
        r = r.filter(~F.col("report_id").isin(*exclude_ids))
    return zscore_rows(r, origin, first, last, years).select(
        "grid_date", "report_id", F.col("positive").alias("observed"), "mean", "sd", "z")


def count_delta(reports: DataFrame, country: str, origin: str, first: int, last: int, years: int) -> DataFrame:
    """One country's covering reports: positive count minus the seasonal mean."""
    return zscore_rows(reports.filter(F.col("country") == country), origin, first, last, years).select(
        "grid_date", "report_id", F.col("positive").alias("observed"), "mean",
        (F.col("positive") - F.col("mean")).alias("delta"))


def positivity(positive: str = "positive", processed: str = "processed"):
    """positive / processed, null when processed is 0."""
    return F.when(F.col(processed) != 0, F.col(positive) / F.col(processed))


def positivity_delta(reports: DataFrame, country: str, origin: str, first: int, last: int,
                     years: int) -> DataFrame:
    """Current positivity minus the mean positivity of the same season (mean of ratios)."""
    spark = reports.sparkSession
    r = reports.filter(F.col("country") == country).withColumn("ratio", positivity())
    grid = week_grid(spark, origin, first, last)
    n_grid = last - first + 1
    base = (baseline_rows(r, grid, n_grid, years).groupBy("country", "grid_date")
            .agg(F.avg("ratio").alias("baseline")))
    cover = covering_rows(r, grid, n_grid)
    return cover.join(base, ["country", "grid_date"]).select(
        "grid_date", "report_id", F.col("ratio").alias("current"), "baseline",
        (F.col("ratio") - F.col("baseline")).alias("delta"))


def season_windows(points: DataFrame, history: DataFrame, date: str, years: int, half_width: int = BAND_HALF_WIDTH,
                   **totals: Column) -> DataFrame:
    """``totals`` of a country's history around each anchor: (country, ``date``, totals), one row per point and year.

    ``points`` has country and ``date``, ``history`` has country, start and what the ``totals`` aggregate.
    The anchors of a point are its date shifted back 1 to ``years`` years, and a season holds the starts
    strictly within ``half_width`` days of one. The dates come from the data, so the seasons can't be laid out
    beforehand, and listing every pair of a point and a start would multiply the rows by the length of
    a season. Instead each country's days are read once in order, with a window that moves along: there is one
    row for each day that is an anchor, however many points share it.

    Points and history are shuffled by country before the anchors are listed, which are many times as many.
    The number of partitions is set, as adaptive execution would go by the size before that.
    """
    n_parts = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    figures = [c for c in history.columns if c not in ("country", "start")]
    anchors = F.transform(F.sequence(F.lit(1), F.lit(years)), lambda year: F.add_months("_date", -12 * year))
    days = (
        history.withColumn("_row", F.monotonically_increasing_id())  # keeps equal rows of the history apart
        .unionByName(points.select("country", F.col(date).alias("_date")).distinct(), allowMissingColumns=True)
        .repartition(n_parts, "country")
        .withColumn("start", F.explode(F.when(F.col("_row").isNull(), anchors).otherwise(F.array("start"))))
        .groupBy("country", "start", "_row", *figures).agg(F.collect_list("_date").alias("_dates"))
    )
    season = Window.partitionBy("country").orderBy(F.unix_date("start")).rangeBetween(1 - half_width, half_width - 1)
    return (
        days.select("country", "_dates", *[total.over(season).alias(name) for name, total in totals.items()])
        .filter(F.size("_dates") > 0)
        .select("country", F.explode("_dates").alias(date), *totals)
    )


def zscores_at(points: DataFrame, reports: DataFrame, years: int) -> DataFrame:
    """How unusual each country's positives were at given dates: (country, date) with its figures.

    For each point: ``baseline_reports`` and ``covering_reports`` count the reports of the same season of
    earlier years and those whose week contains the date; ``devs`` is the mean z-score of the latter.
    Points without reports have zero counts and null devs.
    """
    points = points.select("country", "date").distinct()
    days = daily_totals(reports)
    figures = {c: F.sum(c) for c in ("n", "known", "sum", "squares")}
    base = season_windows(points, days, "date", years, **figures).groupBy("country", "date").agg(
        F.sum("n").alias("baseline_reports"), F.sum("known").alias("known"), F.sum("sum").alias("sum"), F.sum("squares").alias("squares"))
    base = base.select("country", "date", "baseline_reports", (F.col("sum").cast("double") / F.col("known")).alias("mean"),
                       deviation(F.col("known"), F.col("sum"), F.col("squares")).alias("sd"))
    week = F.sequence(F.date_sub("date", REPORT_DURATION_DAYS - 1), F.date_sub("date", 1))
    cover = (points.withColumn("start", F.explode(week)).join(days, ["country", "start"]).groupBy("country", "date")
             .agg(F.sum("n").alias("covering_reports"), (F.sum("sum").cast("double") / F.sum("known")).alias("observed")))
    return (
        points.join(base, ["country", "date"], "left").join(cover, ["country", "date"], "left")
        .select("country", "date", F.coalesce("baseline_reports", F.lit(0)).alias("baseline_reports"),
                F.coalesce("covering_reports", F.lit(0)).alias("covering_reports"),
                zscore(F.col("observed"), F.col("mean"), F.col("sd")).alias("devs"))
    )


def positivity_anomalies(weeks: DataFrame, history: DataFrame, years: int = 20) -> DataFrame:
    """Seasonal z-score of the positivity of ``weeks`` (country, week_start, positivity).

    ``history`` holds the weeks to compare with, in the same form. Returns ``weeks`` with baseline_weeks,
    baseline (their mean, or null) and devs, which is null without a positivity, with fewer than two
    baseline weeks, and when these are all equal.
    """
    known = history.filter("positivity is not null").select("country", F.col("week_start").alias("start"), F.col("positivity").alias("value"))
    seasons = season_windows(weeks, known, "week_start", years, n=F.count("value"), mean=F.avg("value"),
                             spread=F.var_pop("value"), low=F.min("value"), high=F.max("value")).filter("n > 0")
    base = seasons.groupBy("country", "week_start").agg(
        F.sum("n").alias("baseline_weeks"), (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("baseline"),
        (F.min("low") < F.max("high")).alias("varies"), F.collect_list(F.struct("n", "mean", "spread")).alias("seasons"))
    # Squared distances from the common mean, season by season: at most ``years`` of them.
    squares = F.aggregate("seasons", F.lit(0.0), lambda total, s: total + s.n * (s.spread + F.pow(s["mean"] - F.col("baseline"), F.lit(2))))
    base = base.withColumn("sd", F.when(F.col("varies"), F.sqrt(squares / (F.col("baseline_weeks") - 1)))).drop("seasons")
    score = F.when(F.col("varies"), (F.col("positivity") - F.col("baseline")) / F.col("sd"))
    return weeks.join(base, ["country", "week_start"], "left").select(
        "country", "week_start", "positivity", F.coalesce("baseline_weeks", F.lit(0)).alias("baseline_weeks"),
        "baseline", score.alias("devs"))
