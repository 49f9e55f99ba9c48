"""Streaming jobs.

Sources are file streams over a folder of Parquet files (new files are new arrivals).
Every job runs with ``trigger(availableNow=True)`` when called as a batch job: it processes
what has arrived, in as many micro-batches as ``max_files_per_trigger`` gives, and stops;
rerunning it resumes from the checkpoint.

State:

* de-duplication of re-delivered lines keeps the seen keys in the state store (RocksDB
  when the cluster configures nothing else), because a late copy can arrive years later
  and no watermark could bound it;
* running aggregates keep one state row per group and emit updated groups; late lines are
  never dropped, they update their week;
* sinks are either the exactly-once file sink, or ``foreachBatch`` writes that are
  idempotent per batch id (each batch overwrites its own partition), so a replayed batch
  replaces itself instead of adding rows.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiweave.functions.columns import parse_count, parse_iso_date
from epiweave.operators import feeds as fd
from epiweave.operators import outbreak_graph as og
from epiweave.session import cut_lineage, store_dir
from epiweave.sources.tables import FLU_FEED_SCHEMA, OUTBREAK_FEED_SCHEMA

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
BUCKETS = 64


def _use_rocksdb(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def table_files(tables_dir: str, name: str) -> str:
    """A pattern for the files of a table, be it a single file or a folder of them.

    A plain path to a single file is no valid stream source; a pattern that only this one name
    matches is.
    """
    return posixpath.join(tables_dir, f"{name}.parque[t]")


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, glob: str | None = None,
                max_files_per_trigger: int | None = 1000) -> DataFrame:
    """A stream of the Parquet files arriving in ``folder`` (optionally matching ``glob``)."""
    r = spark.readStream.schema(schema)
    if glob:
        r = r.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(folder)


def _run(writer, checkpoint: str, sink: str | None = None) -> None:
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    q = w.start(sink) if sink else w.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


# ----------------------------------------------------------------- laboratory feed


def typed_report_stream(lines: DataFrame) -> DataFrame:
    """Retained lines, typed, de-duplicated on ``feed_row`` across batches.

    Lines are typed first because dates and numbers take less room in the shuffle than their texts.
    """
    typed = fd.type_reports(lines.filter(fd.is_retained()), id_name="feed_row")
    return typed.dropDuplicates(["feed_row"]).withColumnRenamed("feed_row", "report_id")


def _stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``, or no rows of ``schema`` when no batch has written it yet."""
    from epiweave.sources.sinks import path_exists

    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    # Partition columns of the stored table (e.g. hash buckets) are not part of the result.
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def ingest_flu_stream(spark: SparkSession, source: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Append each new retained line to the typed-report sink exactly once."""
    _use_rocksdb(spark)
    typed = typed_report_stream(source)
    _run(typed.writeStream.format("parquet").outputMode("append"), checkpoint, sink)
    return _stored(spark, sink, typed.schema)


def weekly_totals_stream(lines: DataFrame) -> DataFrame:
    """Running per-(country, week) totals of distinct retained lines with a start date."""
    typed = typed_report_stream(lines).filter(F.col("start").isNotNull())
    return typed.groupBy("country", F.col("start").alias("week_start")).agg(
        F.count(F.lit(1)).alias("reports"), F.sum("processed").alias("processed"),
        F.sum("positive").alias("positive"))


def _batch_log_writer(path: str):
    """foreachBatch sink: each batch overwrites its own ``batch_id`` partition."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(posixpath.join(path, f"batch_id={batch_id}"))

    return write


def latest_versions(spark: SparkSession, log: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """Compact an update log of rows of ``schema``: the row of the latest batch per key.

    ``max_by`` combines partially before the shuffle, so a key updated in every batch
    reaches its final task as one row per input partition.
    """
    from epiweave.sources.sinks import path_exists

    if not path_exists(spark, log):
        return spark.createDataFrame([], schema)
    df = spark.read.parquet(log)
    others = [c for c in df.columns if c not in keys and c != "batch_id"]
    return (df.groupBy(*keys).agg(F.max_by(F.struct(*others), "batch_id").alias("_r"))
            .select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others]))


def weekly_positivity(spark: SparkSession, source: DataFrame, log: str, checkpoint: str) -> DataFrame:
    """Maintain weekly totals as lines arrive; returns the compacted current totals."""
    _use_rocksdb(spark)
    agg = weekly_totals_stream(source)
    _run(agg.writeStream.outputMode("update").foreachBatch(_batch_log_writer(log)), checkpoint)
    cur = latest_versions(spark, log, ["country", "week_start"], agg.schema)
    return cur.select("country", "week_start", "reports", "processed", "positive",
                      F.when(F.col("processed") != 0, F.col("positive") / F.col("processed")).alias("positivity"))


def _positivity_weeks(totals: DataFrame) -> DataFrame:
    return totals.select("country", "week_start",
                         F.when(F.col("processed") != 0, F.col("positive") / F.col("processed")).alias("positivity"))


ANOMALY_SCHEMA = T.StructType([
    T.StructField("country", T.StringType()), T.StructField("week_start", T.DateType()),
    T.StructField("positivity", T.DoubleType()), T.StructField("baseline_weeks", T.LongType()),
    T.StructField("baseline", T.DoubleType()), T.StructField("devs", T.DoubleType())])


def weekly_positivity_anomalies(spark: SparkSession, source: DataFrame, path: str, checkpoint: str,
                                years: int = 20) -> DataFrame:
    """Keep the seasonal z-score of each country's weekly positivity up to date as lines arrive.

    The checkpoint holds the running totals per country and week. A batch that changes weeks logs
    their new totals, looks up which weeks they count for (their own, and the same season of later
    years), scores only these, and logs the scores. A repeated batch overwrites its own entries, so a
    restart counts nothing twice. The totals have a row per country and week, however many lines arrive.
    """
    from epiweave.operators.seasonal import positivity_anomalies, season_windows

    _use_rocksdb(spark)
    agg = weekly_totals_stream(source)
    totals, scores = posixpath.join(path, "totals"), posixpath.join(path, "scores")
    log_totals, log_scores = _batch_log_writer(totals), _batch_log_writer(scores)

    def score(batch: DataFrame, batch_id: int) -> None:
        log_totals(batch, batch_id)
        changed = spark.read.schema(agg.schema).parquet(posixpath.join(totals, f"batch_id={batch_id}")).select("country", "week_start")
        if changed.isEmpty():
            return
        weeks = cut_lineage(_positivity_weeks(latest_versions(spark, totals, ["country", "week_start"], agg.schema)))
        others = weeks.select("country", "week_start").join(changed, ["country", "week_start"], "left_anti")
        touched = others.join(changed.select("country").distinct(), "country", "left_semi")
        later = season_windows(touched, changed.withColumnRenamed("week_start", "start").withColumn("new", F.lit(1)),
                               "week_start", years, new=F.count("new")).filter("new > 0")
        revised = weeks.join(later.select("country", "week_start").unionByName(changed).distinct(), ["country", "week_start"], "left_semi")
        log_scores(positivity_anomalies(revised, weeks, years), batch_id)

    _run(agg.writeStream.outputMode("update").foreachBatch(score), checkpoint)
    return latest_versions(spark, scores, ["country", "week_start"], ANOMALY_SCHEMA)


# ----------------------------------------------------------------- bulletin feed

_DEDUP_OUTPUT = ["don_id", "country", "iso", "disease_level1", "disease_level2", "report_date"]


def dedup_bulletins(spark: SparkSession, source: DataFrame, log: str, checkpoint: str) -> DataFrame:
    """Collapse repeated bulletin lines (equal in all but ``source_row``) to the first copy.

    The state holds one row per distinct line: its digest, the smallest ``source_row``
    and the few output columns of that copy, never the free-text notes.
    """
    _use_rocksdb(spark)
    agg = source.withColumn("copy", fd.bulletin_copy_key()).groupBy("copy").agg(
        F.min("source_row").alias("source_row"),
        F.min_by(F.struct(*_DEDUP_OUTPUT), "source_row").alias("first"))
    _run(agg.writeStream.outputMode("update").foreachBatch(_batch_log_writer(log)), checkpoint)
    cur = latest_versions(spark, log, ["copy"], agg.schema)
    return cur.select("source_row", *[F.col(f"first.{c}").alias(c) for c in _DEDUP_OUTPUT])


def _bucket(col: str) -> F.Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(BUCKETS)).cast("int")


def upsert_outbreak_graph(spark: SparkSession, source: DataFrame, lookup: DataFrame, path: str,
                          checkpoint: str) -> DataFrame:
    """Merge arriving bulletin lines into stored report vertices and OUTBREAK edges.

    Per micro-batch: (1) lines are inserted into a line log keyed by ``source_row``
    (insert if absent); (2) the vertices of the reports touched by the batch are recomputed
    from the log (first line by smallest ``source_row``, line count); (3) OUTBREAK edges are
    inserted keyed by ``source_row``.  Tables are partitioned into hash buckets of their key
    and written with dynamic partition overwrite, so a batch rewrites only the buckets it
    touches, and replaying a batch gives the same tables.
    """
    log_p, vert_p, edge_p = (posixpath.join(path, x) for x in ("lines", "report_vertices", "outbreak_edges"))
    from epiweave.sources.sinks import path_exists

    def merge(batch: DataFrame, batch_id: int) -> None:
        b = batch.withColumn("bucket", _bucket("don_id")).persist()
        touched = [r[0] for r in b.select("bucket").distinct().collect()]  # at most BUCKETS values
        if not touched:
            b.unpersist()
            return
        if path_exists(spark, log_p):
            old = spark.read.parquet(log_p).filter(F.col("bucket").isin(touched))
            new = b.join(old.select("source_row"), "source_row", "left_anti")
            lines = old.unionByName(new.select(*old.columns))
        else:
            lines = b
        lines = cut_lineage(lines)
        lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(log_p)
        reports = b.select("don_id").distinct()
        verts = og.outbreak_report_nodes(lines.join(reports, "don_id", "left_semi")).select(
            "don_id", "link", "headline", "report_date", "lines").withColumn("bucket", _bucket("don_id"))
        if path_exists(spark, vert_p):
            keep = spark.read.parquet(vert_p).filter(F.col("bucket").isin(touched)).join(reports, "don_id", "left_anti")
            verts = keep.unionByName(verts.select(*keep.columns))
        (cut_lineage(verts).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket").parquet(vert_p))
        edges = og.outbreak_edges(b, lookup).withColumn("bucket", F.pmod(F.col("source_row"), F.lit(BUCKETS)).cast("int"))
        if path_exists(spark, edge_p):
            # Only the buckets of this batch's lines can hold its edges: prune the rest.
            edge_buckets = [r[0] for r in b.select(
                F.pmod(F.col("source_row"), F.lit(BUCKETS)).cast("int")).distinct().collect()]  # at most BUCKETS
            stored = spark.read.parquet(edge_p).filter(F.col("bucket").isin(edge_buckets))
            edges = edges.join(stored.select("source_row"), "source_row", "left_anti")
        edges.write.mode("append").partitionBy("bucket").parquet(edge_p)
        b.unpersist()

    _run(source.writeStream.foreachBatch(merge), checkpoint)
    schema = og.outbreak_report_nodes(source).select("don_id", "link", "headline", "report_date", "lines").schema
    return _stored(spark, vert_p, schema)


# ----------------------------------------------------------------- jobs over a table folder


def _paths(spark: SparkSession, job: str, tables_dir: str) -> tuple[str, str]:
    import hashlib

    tag = hashlib.sha1(tables_dir.encode("utf-8")).hexdigest()[:12]
    base = store_dir(spark, "streams", job, tag)
    return posixpath.join(base, "sink"), posixpath.join(base, "checkpoint")


def flu_feed_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the laboratory feed of ``tables_dir`` into the typed-report sink."""
    sink, ckpt = _paths(spark, "flu_feed_stream_ingest", tables_dir)
    src = file_stream(spark, table_files(tables_dir, "flu_reports"), FLU_FEED_SCHEMA)
    return ingest_flu_stream(spark, src, sink, ckpt)


def weekly_positivity_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    sink, ckpt = _paths(spark, "weekly_positivity_stream", tables_dir)
    src = file_stream(spark, table_files(tables_dir, "flu_reports"), FLU_FEED_SCHEMA)
    return weekly_positivity(spark, src, sink, ckpt)


def weekly_positivity_anomaly_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How unusual each country's weekly test positivity is for the season, kept current as lines arrive."""
    sink, ckpt = _paths(spark, "weekly_positivity_anomaly_stream", tables_dir)
    src = file_stream(spark, table_files(tables_dir, "flu_reports"), FLU_FEED_SCHEMA)
    return weekly_positivity_anomalies(spark, src, sink, ckpt)


def outbreak_news_stream_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    sink, ckpt = _paths(spark, "outbreak_news_stream_dedup", tables_dir)
    src = file_stream(spark, table_files(tables_dir, "outbreak_news"), OUTBREAK_FEED_SCHEMA)
    return dedup_bulletins(spark, src, sink, ckpt)


def outbreak_graph_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    from epiweave.sources.tables import read_table

    sink, ckpt = _paths(spark, "outbreak_graph_upsert", tables_dir)
    src = file_stream(spark, table_files(tables_dir, "outbreak_news"), OUTBREAK_FEED_SCHEMA)
    return upsert_outbreak_graph(spark, src, read_table(spark, tables_dir, "country_lookup"), sink, ckpt)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Final results once every line has arrived, whatever the batch boundaries.

def _typed_reports_sql() -> str:
    from epiweave.plans.surveillance import TYPED_FLU_REPORTS_SQL

    return TYPED_FLU_REPORTS_SQL


FLU_FEED_STREAM_INGEST_SQL = _typed_reports_sql()

WEEKLY_POSITIVITY_STREAM_SQL = f"""
SELECT country, start AS week_start, count(*) AS reports, sum(processed) AS processed,
       sum(positive) AS positive,
       CASE WHEN sum(processed) <> 0 THEN sum(positive) / sum(processed) END AS positivity
FROM ({FLU_FEED_STREAM_INGEST_SQL}) WHERE start IS NOT NULL GROUP BY country, start
"""

WEEKLY_POSITIVITY_ANOMALY_STREAM_SQL = f"""
WITH w AS ({WEEKLY_POSITIVITY_STREAM_SQL}),
anchors AS (SELECT country, week_start, CAST(week_start - to_years(CAST(y AS INTEGER)) AS DATE) AS anchor FROM w, range(1, 21) r(y)),
base AS (SELECT a.country, a.week_start, count(*) AS n, avg(h.positivity) AS mean,
                CASE WHEN min(h.positivity) < max(h.positivity) THEN stddev_samp(h.positivity) END AS sd
         FROM anchors a JOIN w h ON h.country = a.country AND h.positivity IS NOT NULL
              AND h.week_start BETWEEN a.anchor - 14 AND a.anchor + 14
         GROUP BY a.country, a.week_start)
SELECT w.country, w.week_start, w.positivity, coalesce(b.n, 0) AS baseline_weeks, b.mean AS baseline,
       (w.positivity - b.mean) / b.sd AS devs
FROM w LEFT JOIN base b ON b.country = w.country AND b.week_start = w.week_start
"""

OUTBREAK_NEWS_STREAM_DEDUP_SQL = """
SELECT min(source_row) AS source_row, don_id, country, iso, disease_level1, disease_level2, report_date
FROM outbreak_news
GROUP BY don_id, link, headline, report_date, country, iso, disease_level1, disease_level2, notes,
         cases_total, deaths, cases_confirmed, outbreak_epicenter, received_at
"""


def _report_nodes_sql() -> str:
    from epiweave.plans.outbreak import OUTBREAK_REPORT_NODES_SQL

    return OUTBREAK_REPORT_NODES_SQL


OUTBREAK_GRAPH_UPSERT_SQL = f"SELECT don_id, link, headline, report_date, lines FROM ({_report_nodes_sql()})"
