"""Series clean-up and reshaping for the seasonal charts.

The series stay long (country, date, value); a wide date-by-country matrix is only
produced for output.  Per-country windows are partitioned by country, and a series is at
most one row per grid week, so no window holds more than the grid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _date_count(df: DataFrame, time: str):
    """The number of distinct dates of ``df``, as a scalar subquery evaluated once."""
    return df.select(F.count_distinct(time)).scalar()


def _present(df: DataFrame, key: str, time: str, value: str) -> DataFrame:
    return df.filter(F.col(value).isNotNull() & ~F.isnan(F.col(value))).groupBy(key).agg(
        F.count_distinct(time).alias("_have"))


def complete_series(df: DataFrame, key: str = "country", time: str = "start_date",
                    value: str = "devs") -> DataFrame:
    """Keep the series with a non-null value on every date present anywhere in ``df``."""
    keep = _present(df, key, time, value).filter(F.col("_have") == _date_count(df, time)).select(key)
    return df.join(keep, key, "left_semi")


def mostly_complete_series(df: DataFrame, limit: int = 50, key: str = "country",
                           time: str = "start_date", value: str = "devs") -> DataFrame:
    """Keep series missing fewer than ``limit`` dates, densified to the full date set.

    The date set (at most one entry per grid week) is a scalar subquery; each kept series
    is exploded over it and left-joined with its values.
    """
    dates = df.select(F.sort_array(F.collect_set(time))).scalar()
    keys = df.select(key).distinct()
    have = keys.join(_present(df, key, time, value), key, "left").fillna(0, ["_have"])
    kept = have.filter(_date_count(df, time) - F.col("_have") < limit)
    grid = kept.select(key, F.explode(dates).alias(time))
    values = df.filter(F.col(value).isNotNull() & ~F.isnan(F.col(value))).select(key, time, value)
    return grid.join(values, [key, time], "left").select(key, time, value)


def drop_series(df: DataFrame, names: list[str] | None, key: str = "country") -> DataFrame:
    """Remove named series; names that are absent are ignored."""
    return df.filter(~F.col(key).isin(*names)) if names else df


def centered_mean(df: DataFrame, key: str = "country", time: str = "start_date",
                  value: str = "devs", out: str = "smoothed", before: int = 2, after: int = 1) -> DataFrame:
    """Mean over rows i-2..i+1 within each series; null unless all four values exist."""
    w = Window.partitionBy(key).orderBy(time).rowsBetween(-before, after)
    width = before + after + 1
    return df.select(key, time, F.when(F.count(value).over(w) == width, F.avg(value).over(w)).alias(out))


def to_panel(df: DataFrame, index: str, column: str, value: str) -> DataFrame:
    """Long -> wide (one column per ``column`` value); a duplicate cell fails the job.

    The column values (countries) are few and are read once to fix the output schema.
    """
    dup = df.groupBy(index, column).count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"duplicate cell in panel: {dup[0][index]!r}, {dup[0][column]!r}")
    cols = sorted(r[0] for r in df.select(column).distinct().collect())
    return df.groupBy(index).pivot(column, cols).agg(F.first(value)).orderBy(index)


def from_panel(panel: DataFrame, index: str, column: str, value: str, value_type: str = "double") -> DataFrame:
    """Wide -> long, keeping null cells.  A panel with no value columns gives no rows."""
    cols = [c for c in panel.columns if c != index]
    if not cols:
        return panel.select(index, F.lit(None).cast("string").alias(column),
                            F.lit(None).cast(value_type).alias(value)).limit(0)
    return panel.unpivot(index, cols, column, value)
