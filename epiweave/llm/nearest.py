"""Approximate nearest neighbours by collision counting on query-centred windows.

Every vector is projected on a number of random lines, and the projections of each line are kept
in a sorted array. A query opens a window around its own projection on every line. Vectors that lie
in at least a given share of the windows collide often enough to be verified with their exact
cosine. While too few are found, the windows grow by a fixed factor (virtual rehashing), so no
second index is needed.

Vectors are spread over shards of bounded size and queries over blocks. Each shard answers each
block of queries, and the best answers of all shards are merged.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiweave.session import cut_lineage

SHARD_ROWS, QUERY_ROWS = 25_000, 2_000


class CollisionIndex:
    """Sorted projections of unit vectors; repeated vectors are stored once, with all their ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, lines: int, seed: int):
        order = np.argsort(ids, kind="stable")
        self.vectors, place = np.unique(vectors[order], axis=0, return_inverse=True)
        by_place = np.argsort(place.reshape(-1), kind="stable")
        self.ids = np.split(ids[order][by_place], np.cumsum(np.bincount(place.reshape(-1)))[:-1])
        self.unit = self.vectors / np.linalg.norm(self.vectors, axis=1)[:, None]
        self.lines = np.random.default_rng(seed).standard_normal((vectors.shape[1], lines))
        projected = self.unit @ self.lines
        self.order = np.argsort(projected, axis=0).T.astype(np.int32)
        self.sorted = np.sort(projected, axis=0).T

    def search(self, query_id: int, vector: np.ndarray, k: int, width: float, share: float, wanted: int, grow: float) -> list[tuple[int, float]]:
        """The ``k`` verified vectors of largest cosine; ties go to the smaller id."""
        unit = vector / np.linalg.norm(vector)
        centre, n = unit @ self.lines, len(self.vectors)
        while True:
            inside = [order[a:b] for order, line, c in zip(self.order, self.sorted, centre, strict=True)
                      for a, b in [np.searchsorted(line, (c - width, c + width))]]
            hits = np.bincount(np.concatenate(inside), minlength=n)
            close = np.flatnonzero(hits >= share * len(inside))
            if len(close) >= min(n, wanted):
                break
            width *= grow
        cosine = (self.vectors[close] @ vector) / (np.linalg.norm(self.vectors[close], axis=1) * np.linalg.norm(vector))
        best = np.argsort(-cosine, kind="stable")[: k + 1]
        least = cosine[best[-1]]
        found = [(int(i), float(cosine[j])) for j in np.flatnonzero(cosine >= least)
                 for i in self.ids[close[j]][: k + 1] if i != query_id]
        return sorted(found, key=lambda x: (-x[1], x[0]))[:k]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, lines: int = 128, width: float = 1.0,
            share: float = 0.55, wanted: int = 200, grow: float = 1.25, seed: int = 7) -> DataFrame:
    """The ``k`` nearest of ``vectors`` for each row of ``queries`` (both vec_id, embedding).

    Returns (query_id, rank, vec_id, score): the cosine in double precision, nearest first, ties to
    the smaller vec_id. A row never finds its own vec_id; repeated rows count once. Vectors that are
    null, zero or empty, or hold a null or non-finite component, take no part, nor do rows without
    vec_id. Queries and vectors of different length never meet.
    """
    def usable(df: DataFrame) -> DataFrame:
        x = F.col("embedding").cast("array<double>")
        good = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0)
        return df.where(F.col("vec_id").isNotNull() & good).select(F.col("vec_id").cast("long"), x.alias("embedding")).distinct()

    vectors, queries = cut_lineage(usable(vectors)), cut_lineage(usable(queries))
    shards = max(1, ceil(vectors.count() / SHARD_ROWS))
    blocks = max(1, ceil(queries.count() / QUERY_ROWS))
    size = F.size("embedding").alias("size")
    data = vectors.select("*", size, F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("long").alias("shard"),
                          F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    asked = queries.select("*", size, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"),
                           F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"))

    def search(data: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(data) and len(asked):
            index = CollisionIndex(data.vec_id.to_numpy(), np.stack(data.embedding), lines, seed)
            for query, vector in zip(asked.vec_id, asked.embedding, strict=True):
                rows += [(query, i, s) for i, s in index.search(query, vector, k, width, share, wanted, grow)]
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])

    keys = ["size", "shard", "block"]
    found = data.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
