"""Exact Jaccard join of documents on their word n-grams, by a token-group matrix.

A document is the set of its shingles (n-grams of words). The join works on distinct sets, so
exact copies cost nothing beyond the first, in four steps:

1. Tokens. The shingles of a set are dealt into blocks by hash, and the content of a block is one
   token. Two sets over the threshold differ in fewer shingles than there are blocks, so they have
   whole blocks in common. No pair is missed, and a passage that many documents share makes no
   candidates, because blocks mix it with the rest of each text.
2. Groups. Every set is compared with the most central set that holds the same token: the one
   whose tokens most others hold. Confirmed links partition similar documents into groups.
3. Matrix. The tokens of all members are the group's row in the token-group matrix. The number of
   tokens that a set shares with the row bounds its overlap with any member from above.
4. Only groups whose bound qualifies are opened, and the set is compared with the members that
   share a token with it. These links join the groups.

A token held by many groups marks a crowd: copies of one text that differ too much from each other
to link. Listing their pairs token by token would take far more rows than there are sets, so the sets
of a crowd are compared directly, part by part.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiweave.llm.components import connected_components
from epiweave.llm.texts import hashes, slices, utf8, words
from epiweave.session import cut_lineage

CROWD = 16  # groups that hold one token
CELL_ITEMS = 1_000_000  # shingles of each of the two parts of a crowd that a task compares
BROADCAST_ROWS = 500_000  # rows of two numbers
BROADCAST_ITEMS = 1_000_000  # shingles, 8 bytes each; the driver builds several copies

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def shingles(text: bytes, size: int) -> np.ndarray:
    """Sorted distinct hashes of the word n-grams; a shorter text is one n-gram, an empty one none."""
    w = hashes(words(text))
    if not len(w):
        return w
    n = max(1, len(w) - size + 1)
    total = np.zeros(n, np.uint64)
    for i in range(min(size, len(w))):
        total = _mixed(total + w[i:i + n])
    return np.unique(total)


class Blocks:
    """How sets of each size are dealt into blocks, for a threshold in percent.

    Sizes are split into ranges. All sets of a range, and those just below that can reach into
    it, are dealt into the same number of blocks: the most shingles in which two sets over the
    threshold can differ, plus some spare ones that outweigh empty blocks.
    """

    def __init__(self, percent: int, widen: float = 1.5):
        self.percent, self.widen = percent, widen

    def _differ(self, total: int) -> int:
        """The most shingles in which two linked sets with ``total`` shingles together can differ."""
        return total * (100 - self.percent) // (100 + self.percent)

    def ranges(self, n: int) -> list[tuple[int, int, int]]:
        """(end, blocks, most differing shingles) of the size ranges in which a set of ``n`` can have links."""
        start, found = 1, []
        while start * self.percent <= 100 * n:
            end = max(start + 1, int(start * self.widen))
            differ = self._differ(n + min(end - 1, 100 * n // self.percent))
            if n < end and differ:  # otherwise only equal sets can link
                most = self._differ(2 * (end - 1))
                found.append((end, most + 2 + most // 10, differ))
            start = end
        return found

    def tokens(self, s: np.ndarray) -> tuple[np.ndarray, int]:
        """The block tokens of a set, and how many of them any set over the threshold shares.

        Empty blocks are no tokens: sets with nothing in common would share them. Each differing
        shingle spoils one block at most, so a set with more used blocks than that shares some with
        every partner. Some very short sets have too few. They also list their first shingles by
        hash, one more than they can lack in a partner; two such sets share one of these.
        """
        tokens, least = [np.zeros(0, np.int64)], len(s) + 1
        for end, blocks, differ in self.ranges(len(s)):
            part = s % np.uint64(blocks)
            order = np.argsort(part, kind="stable")
            part = part[order]
            first = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
            content = np.add.reduceat(_mixed(s[order]), first)
            least = min(least, len(first) - differ)
            tokens.append(_mixed(_mixed(content + part[first]) + np.uint64(end)).view(np.int64))
        if least < 1:
            tokens.append(_mixed(s[:len(s) * (100 - self.percent) // 100 + 1]).view(np.int64))
        return np.concatenate(tokens), max(1, least)


def _node(s: np.ndarray) -> int:
    """The key of a set: a hash of all its shingles."""
    return xxhash.xxh3_64_intdigest(s.tobytes()) - 2**63


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    """Arrays of int64 as one Arrow column, without a Python object per number."""
    ends = np.cumsum([0] + [len(a) for a in arrays], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *arrays])))


def _rows(documents: DataFrame, size: int) -> DataFrame:
    """(doc_id, node, n_shingles) of every document."""
    def read(batches):
        for batch in slices(batches):
            sets = [shingles(t, size) for t in utf8(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(_node, sets), pa.int64()),
                                              pa.array(map(len, sets), pa.int64())], ["doc_id", "node", "n_shingles"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(read, "doc_id bigint, node bigint, n_shingles bigint")


def _dealt(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """(node, token, least): the block tokens of every set, and how many of them any linked set shares.

    They go straight into a shuffle; texts are read again for all else, since token lists are about
    as large as the texts. A task gives the tokens of a set only once, however many copies it meets.
    """
    def deal(batches):
        blocks, seen = Blocks(percent), set()
        for batch in slices(batches):
            rows = []
            for text in utf8(batch.column(0)):
                s = shingles(text, size)
                if len(s) and (node := _node(s)) not in seen:
                    seen.add(node)
                    rows.append((node, *blocks.tokens(s)))
            yield pa.RecordBatch.from_arrays([pa.array([n for n, _, _ in rows], pa.int64()), _lists([t for _, t, _ in rows]),
                                              pa.array([least for _, _, least in rows], pa.int32())], ["node", "tokens", "least"])

    tokens = documents.select("text").mapInArrow(deal, "node bigint, tokens array<bigint>, least int")
    return tokens.select("node", F.explode("tokens").alias("token"), "least").repartition("token")


def _sets(documents: DataFrame, firsts: DataFrame, size: int) -> DataFrame:
    """(node, items) of the given sets, read again from the text of one document each."""
    def read(batches):
        for batch in slices(batches):
            rows = [(n, s) for n, t in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), strict=True)
                    if _node(s := shingles(t, size)) == n]
            yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in rows], pa.int64()),
                                              _lists([s.view(np.int64) for _, s in rows])], ["node", "items"])

    texts = documents.select(F.col("doc_id").cast("long"), "text").join(firsts, "doc_id").select("node", "text")
    return texts.mapInArrow(read, "node bigint, items array<bigint>")


def _stored(df: DataFrame) -> DataFrame:
    """Cut the lineage of a large step, and let Spark delete the shuffle files behind it.

    Spark deletes them when the driver collects garbage, which it may not do for the whole join.
    """
    df = cut_lineage(df)
    df.sparkSession.sparkContext._jvm.System.gc()
    return df


def _small(nodes: DataFrame) -> DataFrame:
    """A list of sets, broadcast if it is short enough."""
    nodes = cut_lineage(nodes)
    return F.broadcast(nodes) if nodes.count() <= BROADCAST_ROWS else nodes


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of sets whose Jaccard similarity reaches the threshold.

    Only the sets that occur in pairs are shuffled; on one side these are often a few central ones.
    """
    pairs = cut_lineage(pairs)

    def side(end: str, items: str) -> DataFrame:
        used = _small(pairs.select(F.col(end).alias("node")).distinct())
        return sets.join(used, "node", "left_semi").select(F.col("node").alias(end), F.col("items").alias(items))

    both = pairs.join(side("a", "x"), "a").join(side("b", "y"), "b")
    common = F.size(F.array_intersect("x", "y"))
    return both.withColumn("common", common).where(
        100 * F.col("common") >= percent * (F.size("x") + F.size("y") - F.col("common"))).select("a", "b")


def _promising(matrix: DataFrame, least: DataFrame) -> DataFrame:
    """The matrix without sets that have fewer tokens left than any two linked sets share."""
    able = matrix.groupBy("node").agg(F.count("*").alias("left")).join(least, "node").where("left >= least").select("node")
    return matrix.join(able, "node", "left_semi")


def _too_lonely(sets: DataFrame, percent: int) -> DataFrame:
    """Sets that cannot link, because too many of their shingles are in no other set.

    Only one part of the hash range is looked at, the same for all sets. It is large enough that a set
    with little in common with others shows more lonely shingles than it may have in all.
    """
    part = int(min(0.49, 1.5 * (100 - percent) / 100 + 0.05) * 2**64)
    items = sets.select("node", F.explode("items").alias("item")).where(F.col("item").between(0, part))
    lonely = items.groupBy("item").agg(F.min("node").alias("node"), F.max("node").alias("last")).where("node = last")
    return (lonely.groupBy("node").agg(F.count("*").alias("lonely")).join(sets.select("node", F.size("items").alias("size")), "node")
            .where(100 * F.col("lonely") > (100 - percent) * F.col("size")).select("node"))


def _spanning_links(cell: pa.Table, percent: int) -> pa.Table:
    """Links (a, b) that join the groups of all linked sets of one cell: never more than it has groups.

    Off the diagonal, only sets of different parts are compared. An index from shingles to sets counts
    what a set has in common with all others at once.
    """
    nodes, groups, parts = (cell.column(c).to_numpy() for c in ("node", "grp", "part"))
    groups, lists = groups.copy(), cell.column("items").combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    _, item, held = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
    holders = np.repeat(np.arange(len(nodes)), sizes)[np.argsort(item, kind="stable")]
    begin, ends, links = np.cumsum(held) - held, np.cumsum(sizes), []
    across = parts.min() != parts.max()
    for x in np.flatnonzero(parts == parts.min()):
        own = item[ends[x] - sizes[x]:ends[x]]
        n = held[own]
        common = np.bincount(holders[np.repeat(begin[own] - np.cumsum(n) + n, n) + np.arange(n.sum())], minlength=len(nodes))
        linked = (100 * common >= percent * (sizes + sizes[x] - common)) & (groups != groups[x])
        if across:
            linked &= parts != parts[x]
        joined, first = np.unique(groups[linked], return_index=True)
        links += [(nodes[x], y) for y in nodes[linked][first]]
        groups[np.isin(groups, joined)] = groups[x]
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def _crowd_links(crowd: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between the groups of each crowd, from sets compared directly.

    Sets that share a token meet at its most central set. Those around one central set are dealt into
    parts of bounded size, and every two parts are a cell of their own, so no task holds a whole crowd.
    """
    ties = cut_lineage(crowd.select("first", "node", "grp").distinct().join(sets.select("node", F.size("items").alias("size")), "node"))
    parts = (ties.groupBy("first").agg(F.ceil(F.sum("size") / CELL_ITEMS).alias("parts"), F.min("grp").alias("x"), F.max("grp").alias("y"))
             .where("x < y").select("first", "parts"))
    placed = ties.join(parts, "first").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))
    cells = (placed.select("first", "node", "grp", "part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other"))
             .select("first", F.least("part", "other").alias("row"), F.greatest("part", "other").alias("column"), "part", "node", "grp"))
    return cells.join(sets, "node").groupBy("first", "row", "column").applyInArrow(
        lambda cell: _spanning_links(cell, percent), "a bigint, b bigint")


def similar_documents(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``documents``.

    Rows are linked when their sets of ``size``-word shingles have a Jaccard similarity of at
    least ``percent``; the component is the smallest doc_id reachable by links. A row without
    words has no shingles and is its own component. A row without doc_id links like any other
    and gets the component of its group, or null if no member has an id.
    """
    dealt = _dealt(documents, size, percent)
    # Counting ``least`` makes both readers of ``dealt`` need the same columns, so they share one shuffle.
    pools = (dealt.groupBy("token").agg(F.min("node").alias("x"), F.max("node").alias("y"), F.count("least").alias("holders"))
             .where("x < y").select("token", "holders"))
    shared = _stored(dealt.join(pools, "token").distinct())  # tokens of two sets or more
    least = cut_lineage(shared.groupBy("node").agg(F.min("least").alias("least"), F.count("*").alias("left"))
                        .where("left >= least").select("node", "least"))
    rows = cut_lineage(_rows(documents, size))

    firsts = _small(rows.where("doc_id is not null").join(least, "node", "left_semi").groupBy("node").agg(F.min("doc_id").alias("doc_id")))
    sets = _sets(documents, firsts, size)
    if not rows.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty():
        sets = sets.dropDuplicates(["node"])  # rows that share a doc_id may have the same text
    sets = _stored(sets)
    sets = sets.join(_small(_too_lonely(sets, percent)), "node", "left_anti")
    if (sets.agg(F.sum(F.size("items"))).first()[0] or 0) <= BROADCAST_ITEMS:
        sets = F.broadcast(sets)

    shared = _stored(shared.drop("least").join(sets.select("node"), "node", "left_semi"))
    central = shared.groupBy("node").agg(F.sum("holders").alias("weight"))
    centres = shared.join(central, "node").groupBy("token").agg(F.max_by("node", F.struct("weight", "node")).alias("first"))
    matrix = _stored(shared.select("token", "node").join(centres, "token"))

    pairs = (matrix.where("node != first").groupBy(F.col("first").alias("a"), F.col("node").alias("b")).agg(F.count("*").alias("shared"))
             .join(least.withColumnRenamed("node", "b"), "b").where("shared >= least").select("a", "b"))
    links = _stored(_confirmed(pairs, sets, percent))
    groups = connected_components(links)
    matrix = matrix.join(groups, "node", "left").select("token", "node", "first", F.coalesce("component", "node").alias("grp"))
    for _ in range(2):  # sets that go leave other tokens to a single group
        apart = matrix.groupBy("token").agg(F.count_distinct("grp").alias("groups")).where("groups > 1")
        matrix = _stored(_promising(matrix.drop("groups").join(apart, "token"), least))
    links = links.unionByName(_stored(_crowd_links(matrix.where(F.col("groups") > CROWD), sets, percent)))

    # Sets that share no token of a crowd have all their common tokens here.
    matrix = matrix.where(F.col("groups") <= CROWD)
    unions = matrix.select("token", F.col("grp").alias("other")).distinct()
    bound = (matrix.join(unions, "token").where("grp < other")
             .groupBy("node", "other").agg(F.count("*").alias("shared"))
             .join(least, "node").where("shared >= least").select("node", "other"))
    members = matrix.select("token", F.col("node").alias("member"), F.col("grp").alias("other"))
    opened = (matrix.join(bound, "node").join(members, ["token", "other"])
              .groupBy(F.col("node").alias("a"), F.col("member").alias("b")).agg(F.count("*").alias("shared"))
              .join(least.withColumnRenamed("node", "a"), "a").where("shared >= least").select("a", "b"))
    links = links.unionByName(_confirmed(opened, sets, percent))

    components = connected_components(links)
    classes = rows.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("smallest"))
    labelled = classes.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = labelled.groupBy("component").agg(F.min("smallest").alias("component_id"))
    named = labelled.join(smallest, "component").select("node", "component_id")
    return (rows.select("doc_id", "node", "n_shingles").join(named, "node", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))
