"""Typing, validation and numbering of the raw feeds.

The weekly laboratory feed may deliver a line twice; both copies share ``feed_row`` and all
values, so every job first keeps one line per ``feed_row``.  That is a shuffle on
``feed_row`` (at most a few copies per key, so it never skews).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiweave.functions.columns import (
    is_blank,
    na_to_null,
    parse_bulletin_date,
    parse_count,
    parse_iso_date,
    parse_thousands,
)
from epiweave.sources.tables import FLU_DETECTION_COLUMNS, OUTBREAK_FEED_SCHEMA

REPORT_DURATION_DAYS = 7


# ---------------------------------------------------------------------------- flu feed


def distinct_lines(feed: DataFrame, key: str = "feed_row") -> DataFrame:
    """One line per ``key``; re-delivered copies of a line collapse into one."""
    return feed.dropDuplicates([key])


def without_copies(lines: DataFrame, key: str = "feed_row") -> DataFrame:
    """Remove the copies of feed lines, which share ``key`` and every value.

    The lines are dealt out by ``key`` first. A plain ``distinct`` also looks for copies in each part of a
    file as it is read, and holds nearly all lines of that part in memory to find almost none.
    """
    return lines.repartition(key).distinct()


def is_retained(collected: Column | str = "collected") -> Column:
    """A line is retained when its collected count is neither blank nor the text '0'."""
    c = F.col(collected) if isinstance(collected, str) else collected
    return ~F.coalesce(c, F.lit("")).isin("", "0")


def retained_lines(feed: DataFrame) -> DataFrame:
    """Distinct feed lines whose collected field is neither null, empty nor '0'."""
    return distinct_lines(feed.filter(is_retained()))


def type_reports(lines: DataFrame, id_col: str = "feed_row", id_name: str = "report_id") -> DataFrame:
    """Typed weekly reports: parsed start date, 7-day duration, blank counts as 0."""
    return lines.select(
        F.col(id_col).alias(id_name),
        F.col("territory").alias("country"),
        F.col("transmission_zone").alias("zone"),
        parse_iso_date("start_date").alias("start"),
        F.lit(REPORT_DURATION_DAYS).alias("duration"),
        parse_count("collected").alias("collected"),
        parse_count("processed").alias("processed"),
        parse_count("total_positive").alias("positive"),
        parse_count("total_negative").alias("negative"),
    )


def typed_flu_reports(feed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Retained, de-duplicated and typed weekly laboratory reports keyed by ``report_id``.

    Lines sharing a ``feed_row`` are full copies, so they type to equal rows and a plain
    ``distinct`` of the typed columns removes them.  Typing first lets the scan read only
    the columns used, and the de-duplication is a hash aggregate on those few columns
    (``dropDuplicates`` keeps string columns in ``first`` buffers and plans a sort
    aggregate of the whole feed).  ``columns`` (which must include ``report_id``) narrows
    the typed columns before the de-duplication, so the scan reads only what a job uses.
    """
    typed = type_reports(feed.filter(is_retained()))
    if columns is not None:
        if "report_id" not in columns:
            raise ValueError("columns must include report_id")
        typed = typed.select(*columns)
    return without_copies(typed, "report_id")


def with_row_ordinal(df: DataFrame, key: str | list[str], ordinal: str = "ordinal") -> DataFrame:
    """Append the dense zero-based position of each row in ``key`` order.

    ``df`` must hold one row per ``key`` (one column or a list of columns).  Numbering a whole table without a
    single-partition window: rows are range-partitioned and sorted on ``key``, then
    ``monotonically_increasing_id`` encodes (partition, position); the per-partition counts
    (one row per partition, so tiny) give cumulative offsets that a broadcast join adds
    back.  The numbered rows are checkpointed first, so the sampled range bounds cannot
    differ between the count and the join, and a lost executor does not renumber rows.
    """
    from pyspark.sql import Window

    from epiweave.session import cut_lineage

    keys = [key] if isinstance(key, str) else list(key)
    n_parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbered = (
        df.repartitionByRange(n_parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright("_mid", 33))
        .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
        .drop("_mid")
    )
    numbered = cut_lineage(numbered)
    sizes = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (
        numbered.join(F.broadcast(offsets), "_pid")
        .withColumn(ordinal, F.col("_off") + F.col("_pos"))
        .drop("_pid", "_pos", "_off")
    )


def flu_row_ordinal(feed: DataFrame) -> DataFrame:
    """Zero-based ordinal of each distinct feed line, assigned before any filtering."""
    lines = feed.groupBy("feed_row").agg(
        F.max(is_retained().cast("int")).cast("boolean").alias("retained"))
    return with_row_ordinal(lines, "feed_row").select("feed_row", "ordinal", "retained")


def retained_with_ordinal(feed: DataFrame) -> DataFrame:
    """Retained distinct lines carrying their pre-filter ordinal as ``row_ordinal``."""
    ords = flu_row_ordinal(feed).filter("retained").select("feed_row", F.col("ordinal").alias("row_ordinal"))
    return retained_lines(feed).join(ords, "feed_row")


def late_report_audit(feed: DataFrame, lag_days: int = 28) -> DataFrame:
    """Feed lines received more than ``lag_days`` after the end of their reporting week.

    Copies of a line give equal result rows, so the few reported columns are projected
    first and de-duplicated with ``distinct``.
    """
    lines = feed
    start = parse_iso_date("start_date")
    week_end = F.date_add(start, REPORT_DURATION_DAYS)
    late = (
        lines.select("feed_row", F.col("territory").alias("country"), start.alias("start"),
                     F.col("received_at"), week_end.alias("_end"))
        .filter(F.col("start").isNotNull())
        .filter(F.col("received_at") > F.date_add("_end", lag_days).cast("timestamp_ntz"))
        .select("feed_row", "country", "start", "received_at",
                F.datediff(F.to_date("received_at"), F.col("_end")).alias("delay_days"))
    )
    return without_copies(late)


def _unsigned_int_or_blank(c: Column) -> Column:
    return is_blank(c) | c.rlike(r"^[0-9]+\z")


def validation_reason() -> Column:
    """The first failing check of a feed line, or null when the line is accepted."""
    counts_ok = F.lit(True)
    for c in ["collected", "processed", "total_positive", "total_negative", *FLU_DETECTION_COLUMNS]:
        counts_ok = counts_ok & _unsigned_int_or_blank(F.col(c))
    return (
        F.when(parse_iso_date("start_date").isNull(), F.lit("no_start"))
        .when(~counts_ok, F.lit("bad_count"))
        .when(is_blank("transmission_zone"), F.lit("no_zone"))
    )


def flu_feed_validation(feed: DataFrame) -> DataFrame:
    """Accept or quarantine each distinct feed line, with the first failing reason.

    Copies of a line get the same outcome, so the outcome is computed per raw line and the
    three narrow result columns are de-duplicated with one hash aggregate.
    """
    reason = validation_reason()
    return without_copies(feed.select("feed_row", reason.isNull().alias("accepted"), reason.alias("reason")))


def validated_lines(feed: DataFrame) -> DataFrame:
    """The distinct feed lines with ``accepted`` and ``reason`` appended.

    Lines sharing a ``feed_row`` are full copies, so ``distinct`` removes them.
    """
    reason = validation_reason()
    return without_copies(feed).select("*", reason.isNull().alias("accepted"), reason.alias("reason"))


# ---------------------------------------------------------------------- bulletin feed


def type_bulletins(news: DataFrame) -> DataFrame:
    """Bulletin lines with parsed date and figures; ``report_date`` null when unreadable."""
    return news.select(
        "source_row", "don_id",
        parse_bulletin_date("report_date").alias("report_date"),
        "country",
        na_to_null("iso").alias("iso"),
        F.col("disease_level1").alias("level1"),
        na_to_null("disease_level2").alias("level2"),
        parse_thousands("cases_total").alias("cases_total"),
        parse_thousands("deaths").alias("deaths"),
        parse_thousands("cases_confirmed").alias("cases_confirmed"),
    )


def parse_outbreak_feed(news: DataFrame) -> DataFrame:
    """Typed bulletin lines whose report date could be read."""
    return type_bulletins(news).filter(F.col("report_date").isNotNull())


def quarantined_bulletins(news: DataFrame) -> DataFrame:
    """Bulletin lines whose report date could not be read, with the reason."""
    return (
        news.filter(parse_bulletin_date("report_date").isNull())
        .withColumn("reason", F.lit("bad_report_date"))
    )


def influenza_subtypes(news: DataFrame, level1: str = "Influenza A") -> DataFrame:
    """Distinct (report, subtype) of influenza A lines; 'NA' level 2 is skipped, '' is kept."""
    return (
        news.filter((F.col("disease_level1") == level1) & (F.col("disease_level2") != "NA"))
        .select("don_id", F.col("disease_level2").alias("subtype"))
        .distinct()
    )


def _level(c: str) -> Column:
    return F.when(F.col(c).isNull() | (F.col(c) == "NA"), F.lit("")).otherwise(F.col(c))


def search_term(level1: Column, level2: Column) -> Column:
    """The two disease levels joined by a space, or the first one alone."""
    return F.when(level2 != "", F.concat_ws(" ", level1, level2)).otherwise(level1)


def line_term() -> Column:
    """The search term of a bulletin line."""
    return search_term(_level("disease_level1"), _level("disease_level2"))


def disease_search_terms(news: DataFrame) -> DataFrame:
    """Distinct (level 1, level 2) of the bulletins, joined by a space into a search term."""
    pairs = news.select(_level("disease_level1").alias("level1"), _level("disease_level2").alias("level2")).distinct()
    return pairs.select("level1", "level2", search_term(F.col("level1"), F.col("level2")).alias("term"))


BULLETIN_COPY_COLUMNS = [c for c in OUTBREAK_FEED_SCHEMA.fieldNames() if c != "source_row"]


def bulletin_copy_key() -> Column:
    """SHA-256 of a bulletin line without its ``source_row``: equal exactly for copies.

    Jobs that count repeated lines once group on this digest instead of on every column,
    so the free-text notes are read and hashed where they are scanned but never shuffled.
    The JSON rendering names every non-null field, so two lines differing only in which
    field is null cannot render alike; timestamps are rendered as text first, which keeps
    their microseconds.
    """
    types = {f.name: f.dataType for f in OUTBREAK_FEED_SCHEMA.fields}
    cols = [F.col(c).cast("string").alias(c) if isinstance(types[c], T.TimestampNTZType) else F.col(c)
            for c in BULLETIN_COPY_COLUMNS]
    return F.sha2(F.to_json(F.struct(*cols)), 256)


def first_line_per_report(news: DataFrame) -> DataFrame:
    """Per report: link, headline and raw report date of its first line, and its line count."""
    first = F.min_by(F.struct("link", "headline", "report_date"), F.col("source_row"))
    return news.groupBy("don_id").agg(first.alias("_f"), F.count(F.lit(1)).alias("lines")).select(
        "don_id", "_f.link", "_f.headline", "_f.report_date", "lines")
