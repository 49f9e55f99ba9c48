"""Merkle manifest of a dataset: one digest for all documents, and a short proof for each.

Every document is a leaf. The leaves of a language, in order of doc_id, are hashed in pairs up to
the language's root, and the language roots likewise up to the root of the dataset. A proof holds
the digests beside the path from a leaf to the root, so one document can be checked without the rest.

The binary digits of a leaf's rank say where it hangs. Blocks of 256 neighbours are rolled up by
grouping away one digit after another, each group nesting the structs of its two halves; a block
lies in one partition, so this takes one shuffle. One transform then walks the nested struct down
to the leaves and collects their proofs. What lies above a block comes from the next round, which
treats the block digests as leaves; that takes a join with one row per block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiweave.operators.feeds import with_row_ordinal
from epiweave.session import cut_lineage

LEAF_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
DIGITS = 8  # binary digits rolled up per round, so a block holds at most 256 nodes
BLOCK = 2**DIGITS
# Paths of up to this many blocks are broadcast: at most about 12 MB.
BROADCAST_ROWS = 4096


def leaf_digest(values: list[Column]) -> Column:
    """SHA-256 of the values, each as its UTF-8 length, a colon and its text, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the digests beside its path, lowest first."""
    return F.aggregate(path, leaf, lambda digest, run: F.sha2(F.concat(run["before"], digest, run["after"]), 256))


def manifest(documents: DataFrame, received: dict[str, str] | None = None) -> DataFrame:
    """Leaf, language root, dataset root and checked proof of every document.

    Returns doc_id, leaf, subroot, root, proof_sha256 (digest of the concatenated proof),
    folded_root, verified and path, the proof itself. ``received`` maps columns of LEAF_COLUMNS to
    columns that hold the values of a received copy; folded_root is then computed from that copy,
    and verified says whether it still leads to the root.

    Null values have a digest of their own, and null languages come first. Rows that share a
    doc_id, or repeat a whole row, are leaves of their own, in order of their digests. No
    documents give no rows. Further columns of ``documents`` play no part.
    """
    copy = received or {}
    leaves = documents.select(
        "doc_id", "lang", leaf_digest([F.col(c) for c in LEAF_COLUMNS]).alias("leaf"),
        leaf_digest([F.col(copy.get(c, c)) for c in LEAF_COLUMNS]).alias("received"))
    leaves = with_row_ordinal(leaves, ["lang", "doc_id", "leaf", "received"])
    languages = cut_lineage(leaves.groupBy("lang").agg(F.min("ordinal").alias("first"), F.count(F.lit(1)).alias("size")))
    counted = languages.agg(F.count(F.lit(1)), F.max("size"), F.sum(F.ceil(F.col("size") / BLOCK))).first()
    n_languages, largest, n_blocks = counted[0], counted[1] or 0, counted[2] or 0
    languages = with_row_ordinal(languages.withColumnRenamed("lang", "language"), "language", "tree")
    nodes = (leaves.join(_small(languages, n_languages), F.col("lang").eqNullSafe(F.col("language")))
             .select("tree", "size", (F.col("ordinal") - F.col("first")).alias("rank"), F.col("leaf").alias("digest"),
                     F.struct("doc_id", "received").alias("item")))
    within = _climb(nodes, largest)
    roots = within[-1][0].select(F.lit(0).cast("long").alias("tree"), F.lit(n_languages).cast("long").alias("size"),
                                 F.col("tree").alias("rank"), "node.digest", F.struct("tree", "block").alias("item"))
    across = _climb(roots, n_languages)
    top, digits = across[-1]
    paths = _descend(top.withColumns({"path": F.array().cast("array<struct<before:string,after:string>>"),
                                      "root": F.col("node.digest")}), digits, "root")
    for blocks, digits in reversed(across[:-1]):
        paths = _descend(_below(paths, blocks, n_languages), digits, "root")
    paths = paths.withColumn("subroot", F.col("digest"))
    for blocks, digits in reversed(within):
        paths = _descend(_below(paths, blocks, n_blocks), digits, "root", "subroot")
    proof = F.array_join(F.transform("path", lambda run: F.concat(run["before"], run["after"])), "")
    folded = fold(F.col("item.received"), F.col("path"))
    return paths.select(
        "item.doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.sha2(proof, 256).alias("proof_sha256"),
        folded.alias("folded_root"), "path").withColumn("verified", F.col("folded_root") == F.col("root")).select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified", "path")


def _small(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def _climb(nodes: DataFrame, largest: int) -> list[tuple[DataFrame, int]]:
    """Rounds of block tables, each with its number of digits, until every tree is one block."""
    rounds = []
    while True:
        digits = min(DIGITS, max(1, (largest - 1).bit_length()))
        blocks = cut_lineage(_roll_up(nodes, digits))
        rounds.append((blocks, digits))
        largest = -(-largest // 2**digits)
        if largest <= 1:
            return rounds
        nodes = blocks.select("tree", F.ceil(F.col("size") / 2**digits).alias("size"), F.col("block").alias("rank"),
                              "node.digest", F.struct("tree", "block").alias("item"))


def _roll_up(nodes: DataFrame, count: int) -> DataFrame:
    """(tree, size, block, node): blocks of neighbouring nodes as one nested struct each.

    ``size`` is the number of nodes that the tree has on the lowest level of this round. A node
    that is alone on its level is the tree's root and isn't hashed again.
    """
    digits = [f"digit_{k}" for k in range(count)]
    rows = nodes.select(
        "tree", "size", F.shiftright("rank", count).alias("block"),
        *[F.shiftright("rank", k).bitwiseAND(F.lit(1).cast("long")).alias(d) for k, d in enumerate(digits)],
        F.struct("digest", "item").alias("node")).repartition("tree", "block")
    for k, digit in enumerate(digits):
        halves = [F.min(F.when(F.col(digit) == half, F.col("node"))).alias(f"half_{half}") for half in (0, 1)]
        rows = rows.groupBy("tree", "size", "block", *digits[k + 1:]).agg(*halves)
        joined = F.sha2(F.concat(F.col("half_0.digest"), F.coalesce("half_1.digest", F.lit(""))), 256)
        rows = rows.select("tree", "size", "block", *digits[k + 1:], F.struct(
            F.when(F.col("size") > 2**k, joined).otherwise(F.col("half_0.digest")).alias("digest"),
            F.array_compact(F.array("half_0", "half_1")).alias("halves")).alias("node"))
    return rows


def _below(paths: DataFrame, blocks: DataFrame, rows: int) -> DataFrame:
    """The block table of a lower round with the path above each of its blocks."""
    above = paths.select("item.*", *[c for c in paths.columns if c not in ("item", "digest")])
    return blocks.join(_small(above, rows), ["tree", "block"])


def _descend(blocks: DataFrame, digits: int, *carried: str) -> DataFrame:
    """One row per leaf of each block: its item, its digest and its whole path."""
    walked = _walk(F.col("node"), digits, F.col("path"))
    return blocks.select(*carried, F.explode(walked).alias("_leaf")).select(*carried, "_leaf.*")


def _walk(node: Column, level: int, above: Column) -> Column:
    if level == 0:
        return F.array(F.struct(node["item"].alias("item"), node["digest"].alias("digest"), above.alias("path")))
    halves = node["halves"]

    def step(half: Column, i: Column) -> Column:
        run = F.struct(F.when(i == 1, halves[0]["digest"]).otherwise("").alias("before"),
                       F.when(i == 0, F.coalesce(F.get(halves, F.lit(1))["digest"], F.lit(""))).otherwise("").alias("after"))
        runs = F.filter(F.array(run), lambda _: F.col("size") > 2 ** (level - 1))  # a lone node has no run
        return _walk(half, level - 1, F.concat(runs, above))

    return F.flatten(F.transform(halves, step))
