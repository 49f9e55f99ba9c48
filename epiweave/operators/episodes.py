"""Stretches of time in dated lines: outbreaks told apart by quiet spells, and gaps in reporting.

Lines are first reduced to one row per series and day. A series has no more of these than the
calendar has days, so ordering them in a window stays small however many lines a series has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiweave.functions.columns import fold_name, parse_bulletin_date, parse_thousands, trim_space
from epiweave.operators.feeds import REPORT_DURATION_DAYS, line_term
from epiweave.operators.outbreak_graph import clean_countries, outbreak_country_code


def outbreak_episodes(news: DataFrame, lookup: DataFrame, max_gap_days: int = 90) -> DataFrame:
    """Bulletins about one disease in one country, grouped into outbreaks.

    A line belongs to the same outbreak as the one before it if it is at most ``max_gap_days`` later.
    Bulletins repeat running totals, so an outbreak's cases and deaths are the largest ones reported.
    """
    codes = clean_countries(lookup).select(F.col("iso3").alias("code")).distinct()
    lines = (outbreak_country_code(news).join(F.broadcast(codes), "code", "left_semi")
             .select(fold_name(line_term()).alias("disease"), F.col("code").alias("iso3"),
                     parse_bulletin_date("report_date").alias("date"), "don_id",
                     parse_thousands("cases_total").alias("cases"), parse_thousands("deaths").alias("deaths"))
             .filter("disease != '' and date is not null"))
    series = ["disease", "iso3"]
    in_order = Window.partitionBy(*series).orderBy("date")
    starts = F.coalesce(F.datediff("date", F.lag("date").over(in_order)) > max_gap_days, F.lit(True))
    days = (lines.groupBy(*series, "date").agg(F.max("cases").alias("cases"), F.max("deaths").alias("deaths"))
            .withColumn("first_date", F.when(starts, F.col("date")))
            .withColumn("first_date", F.last("first_date", ignorenulls=True).over(in_order)))
    reports = (lines.select(*series, "date", "don_id").distinct().join(days, [*series, "date"])
               .groupBy(*series, "first_date").agg(F.count_distinct("don_id").alias("reports")))
    figures = days.groupBy(*series, "first_date").agg(
        F.max("date").alias("last_date"), F.max("cases").alias("cases"), F.max("deaths").alias("deaths"))
    return figures.join(reports, [*series, "first_date"]).select(
        *series, "first_date", "last_date", "reports", "cases", "deaths")


def reporting_gaps(reports: DataFrame) -> DataFrame:
    """Periods in which a country that had begun to report sent nothing.

    ``reports`` are typed weekly reports. All cover seven days, so between two starts in a row
    lies a gap if they are more than a week apart. The last day that any country covers ends the
    gaps of countries that have stopped.
    """
    starts = reports.filter("start is not null").select(trim_space("country").alias("country"), "start").distinct()
    last_day = starts.select(F.date_add(F.max("start"), REPORT_DURATION_DAYS - 1)).scalar()
    following = F.lead("start").over(Window.partitionBy("country").orderBy("start"))
    return (
        starts.select("country", F.date_add("start", REPORT_DURATION_DAYS).alias("gap_start"),
                      F.coalesce(F.date_sub(following, 1), last_day).alias("gap_end"), following.isNull().alias("ongoing"))
        .filter("gap_start <= gap_end")
        .select("country", "gap_start", "gap_end", (F.datediff("gap_end", "gap_start") + 1).alias("days"), "ongoing")
    )
