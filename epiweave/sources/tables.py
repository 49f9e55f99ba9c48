"""Readers for the raw inputs.

Feeds keep their text fields as strings (the jobs type them explicitly), so every reader
pins a schema instead of inferring one: inference would turn ids into numbers and read
blank fields inconsistently between files.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The eight detection columns of the weekly laboratory feed, in feed order.
FLU_DETECTION_COLUMNS = [
    "a_h1", "a_h1n1pdm09", "a_h3", "a_h5", "a_not_subtyped",
    "b_yamagata", "b_victoria", "b_not_subtyped",
]

_S = T.StringType()

FLU_FEED_SCHEMA = T.StructType(
    [T.StructField("feed_row", T.LongType()), T.StructField("territory", _S),
     T.StructField("transmission_zone", _S), T.StructField("start_date", _S)]
    + [T.StructField(c, _S) for c in ["collected", "processed", "total_positive", "total_negative"]]
    + [T.StructField(c, _S) for c in FLU_DETECTION_COLUMNS]
    + [T.StructField("received_at", T.TimestampNTZType())]
)

OUTBREAK_FEED_SCHEMA = T.StructType(
    [T.StructField("source_row", T.LongType())]
    + [T.StructField(c, _S) for c in [
        "don_id", "link", "headline", "report_date", "country", "iso", "disease_level1",
        "disease_level2", "notes", "cases_total", "deaths", "cases_confirmed",
        "outbreak_epicenter"]]
    + [T.StructField("received_at", T.TimestampNTZType())]
)


def table_path(tables_dir: str, name: str) -> str:
    return posixpath.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_flu_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly laboratory feed with its fixed all-string schema."""
    return spark.read.schema(FLU_FEED_SCHEMA).parquet(table_path(tables_dir, "flu_reports"))


def read_outbreak_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The outbreak bulletin feed with its fixed all-string schema."""
    return spark.read.schema(OUTBREAK_FEED_SCHEMA).parquet(table_path(tables_dir, "outbreak_news"))


def read_feed_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A CSV feed with a header row, every field a string.

    ``escape='"'`` and ``multiLine`` keep doubled quotes and embedded newlines intact; the
    defaults would corrupt both.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", False)
    return reader.csv(path)


def read_lookup_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool = False) -> DataFrame:
    """A lookup CSV read by field position; a line with the wrong field count fails the job."""
    return (
        spark.read.schema(schema)
        .option("header", header)
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .csv(path)
    )


def read_sql_table(spark: SparkSession, url: str, table: str, columns: list[str],
                   properties: dict[str, str] | None = None) -> DataFrame:
    """Columns of a relational table over JDBC, with DISTINCT left to the caller."""
    query = f"SELECT {', '.join(columns)} FROM {table}"
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Downloaded responses or pages, one row per file: (path, body)."""
    from pyspark.sql import functions as F

    # ``wholetext`` must be an argument of ``text``: its default there overrides an option.
    return (
        spark.read.text(path, wholetext=True)
        .select(F.input_file_name().alias("path"), F.col("value").alias("body"))
    )
