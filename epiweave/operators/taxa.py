"""Taxon records: latest version per id, lineage rows, vertices, lineage edges, upserts and
subtree sizes.

The taxon table grows with the data.  Per-id work is a shuffle on ``tax_id``; lineages are
short arrays handled with ``posexplode`` and array functions inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiweave.functions.columns import sanitize_rank
from epiweave.session import cut_lineage


def _tax_num(c):
    return F.col(c).try_cast("decimal(38,0)") if isinstance(c, str) else c.try_cast("decimal(38,0)")


def _update_ts(c: str = "update_date"):
    return F.try_to_timestamp(F.col(c), F.lit("yyyy/MM/dd HH:mm:ss"))


def latest_taxon_records(taxa: DataFrame) -> DataFrame:
    """One record per ``tax_id``: the latest ``update_date``, then the smallest name.

    An aggregate (``min_by`` on (newest time first, smallest name)) rather than a ranking
    window: it combines partially before the shuffle, so a taxon fetched very many times
    reaches its final task as one row per input partition, not as all its versions.
    Records with an unreadable ``update_date`` lose to every dated one.
    """
    ts = _update_ts()
    newest_first = F.coalesce(-F.unix_micros(ts), F.lit(2**63 - 1))
    order = F.struct(newest_first.alias("t"), F.col("scientific_name").alias("n"))
    others = [c for c in taxa.columns if c != "tax_id"]
    return (
        taxa.groupBy("tax_id").agg(F.min_by(F.struct(*others), order).alias("_r"))
        .select("tax_id", *[F.col(f"_r.{c}").alias(c) for c in others])
        .select(*taxa.columns)
        .withColumn("lineage_ids", F.transform("lineage_ex", lambda e: e["tax_id"]))
    )


def lineage_table(records: DataFrame) -> DataFrame:
    """One row per ancestor of each record, root first (position 0)."""
    return records.select("tax_id", F.posexplode("lineage_ex").alias("position", "a")).select(
        "tax_id", F.col("position").cast("int").alias("position"),
        F.col("a.tax_id").alias("ancestor_id"), F.col("a.scientific_name").alias("ancestor_name"),
        F.col("a.rank").alias("ancestor_rank"))


def taxon_nodes(records: DataFrame) -> DataFrame:
    """Vertices for every record and every ancestor it names, labelled by sanitized rank.

    A record's own name and rank win over the lineage entries that mention its id; among
    lineage entries, the one of the numerically smallest record id is used.
    """
    own = records.select("tax_id", F.col("scientific_name").alias("name"), "rank",
                         F.lit(0).alias("_src"), F.lit(None).cast("decimal(38,0)").alias("_by"))
    named = lineage_table(records).select(
        F.col("ancestor_id").alias("tax_id"), F.col("ancestor_name").alias("name"),
        F.col("ancestor_rank").alias("rank"), F.lit(1).alias("_src"), _tax_num("tax_id").alias("_by"))
    best = F.min_by(F.struct("name", "rank"), F.struct("_src", "_by"))
    return (
        own.unionByName(named).groupBy("tax_id").agg(best.alias("_b"))
        .select("tax_id", "_b.name", "_b.rank", sanitize_rank(F.col("_b.rank")).alias("label"))
        .withColumn("labels", F.array(F.lit("Taxon"), F.col("label")))
    )


def lineage_edges(records: DataFrame) -> DataFrame:
    """CONTAINS between consecutive ancestors and from the last ancestor to the record."""
    ids = F.concat(F.col("lineage_ids"), F.array(F.col("tax_id")))
    n = F.size(ids) - 1
    pairs = F.arrays_zip(F.slice(ids, F.lit(1), n).alias("p"), F.slice(ids, F.lit(2), n).alias("c"))
    return (
        records.select(F.explode(pairs).alias("e"))
        .select(F.col("e.p").alias("parent_id"), F.col("e.c").alias("child_id")).distinct()
    )


def merge_vertices(stored: DataFrame, batch: DataFrame, key: str = "tax_id") -> DataFrame:
    """Insert-if-absent: stored rows unchanged, batch rows only for keys not stored."""
    new = batch.dropDuplicates([key]).join(stored.select(key), key, "left_anti")
    return stored.unionByName(new)


def merge_edges(stored: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Insert-if-absent for edges keyed by ``keys``."""
    new = batch.dropDuplicates(keys).join(stored.select(*keys), keys, "left_anti")
    return stored.unionByName(new)


UPSERT_CUTOFF = "2023/01/01 00:00:00"


def taxon_upsert(taxa: DataFrame, cutoff: str = UPSERT_CUTOFF) -> DataFrame:
    """Merge the records fetched after ``cutoff`` into the vertices stored before it.

    Identity is ``tax_id`` only: a stored vertex keeps its name and rank even when the
    batch renames it.  The result holds one row per vertex id of the whole table.
    """
    ts = _update_ts()
    stored = taxon_nodes(latest_taxon_records(taxa.filter(ts < F.to_timestamp(F.lit(cutoff), "yyyy/MM/dd HH:mm:ss"))))
    batch = taxon_nodes(latest_taxon_records(taxa.filter(
        ~(ts < F.to_timestamp(F.lit(cutoff), "yyyy/MM/dd HH:mm:ss")) | ts.isNull())))
    merged = merge_vertices(stored.withColumn("source", F.lit("stored")),
                            batch.withColumn("source", F.lit("batch")))
    all_ids = taxon_nodes(latest_taxon_records(taxa))
    return (
        all_ids.alias("a").join(merged.alias("m"), "tax_id", "left")
        .select("tax_id",
                F.coalesce(F.col("m.name"), F.col("a.name")).alias("name"),
                F.coalesce(F.col("m.rank"), F.col("a.rank")).alias("rank"),
                F.coalesce(F.col("m.source"), F.lit("batch")).alias("source"))
    )


def descendant_counts(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Distinct descendants and subtree height of every vertex of a parent->child graph.

    The transitive closure grows one edge per round: (ancestor, descendant) pairs at exact
    distance k are joined with the edges to get distance k+1; each round is checkpointed.
    The number of rounds is the height of the graph.  A pair (v, v) means a cycle, and the
    job fails instead of looping.
    """
    e = edges.select(F.col("parent_id").alias("a"), F.col("child_id").alias("d")).distinct()
    e = cut_lineage(e)
    frontier = e.withColumn("k", F.lit(1))
    closure = frontier
    k = 1
    while True:
        if frontier.filter(F.col("a") == F.col("d")).limit(1).count() > 0:
            raise ValueError("cycle in the taxon graph")
        nxt = (frontier.alias("f").join(e.alias("e"), F.col("f.d") == F.col("e.a"))
               .select(F.col("f.a").alias("a"), F.col("e.d").alias("d")).distinct()
               .withColumn("k", F.lit(k + 1)))
        nxt = cut_lineage(nxt)
        if nxt.limit(1).count() == 0:
            break
        k += 1
        closure = closure.unionByName(nxt)
        frontier = nxt
    stats = closure.groupBy("a").agg(F.count_distinct("d").alias("descendants"), F.max("k").alias("depth"))
    return (
        vertices.select("tax_id").join(stats.withColumnRenamed("a", "tax_id"), "tax_id", "left")
        .select("tax_id", F.coalesce("descendants", F.lit(0)).cast("bigint").alias("descendants"),
                F.coalesce("depth", F.lit(0)).cast("int").alias("depth"))
    )


def lineage_subgraph(records: DataFrame, used_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Vertices and lineage edges of the taxa in ``used_ids`` and all their ancestors."""
    chosen = records.join(used_ids.select("tax_id").distinct(), "tax_id", "left_semi")
    ids = chosen.select(F.explode(F.concat("lineage_ids", F.array("tax_id"))).alias("tax_id")).distinct()
    vertices = taxon_nodes(records).join(ids, "tax_id", "left_semi")
    edges = lineage_edges(records).join(ids.withColumnRenamed("tax_id", "child_id"), "child_id", "left_semi")
    return vertices, edges
