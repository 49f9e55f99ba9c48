"""Interleave the documents of several sources so that the mix follows target weights.

The documents of a source are cut into blocks of equal size. Under proportionate-fair (Pfair)
scheduling, block i of a source with weight w is released at slot (i-1)/w and due at i/w, and each
slot takes the released block that is due first. At every point of the mix, the number of blocks
of a source is then within one block of its target.

Once a source runs out, the others go on with their weights scaled up; their release times and
deadlines allow for it. All times are exact fractions, so no error adds up over a long mix.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from heapq import heapify, heappop, heappush
from math import ceil, lcm

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SALT_ROWS = 1000  # rows numbered together
RUN = 256  # blocks of a source whose slots are kept in one row
BROADCAST_BLOCKS = 8_000_000  # at 8 bytes each


def order(blocks: dict[str, int], weights: dict[str, float]) -> Iterator[str]:
    """The source of each slot, by earliest deadline among the released blocks."""
    blocks = {s: n for s, n in blocks.items() if n > 0}
    exact = {s: Fraction(weights[s]) for s in blocks}
    unit = lcm(*(w.denominator for w in exact.values()))
    weight = {s: int(w * unit) for s, w in exact.items()}
    ends = sorted(blocks, key=lambda s: Fraction(blocks[s], weight[s]))
    done, over = dict.fromkeys(blocks, 0), dict.fromkeys(blocks, 0)
    gone, live = [0], [sum(weight.values())]  # blocks and remaining weight after each source that runs out
    for s in ends:
        gone.append(gone[-1] + blocks[s])
        live.append(live[-1] - weight[s])

    def time(s: str, i: int) -> tuple[int, int]:
        """When ``s`` should have had ``i`` blocks, rounded down and up to whole slots."""
        k = over[s]
        while k < len(ends) and blocks[ends[k]] * weight[s] <= i * weight[ends[k]]:
            k += 1
        over[s] = k
        share = i * live[k]
        return gone[k] + share // weight[s], gone[k] - (-share // weight[s])

    waiting, ready = [(0, s) for s in blocks], []
    heapify(waiting)
    for slot in range(sum(blocks.values())):
        while waiting and waiting[0][0] <= slot:
            s = heappop(waiting)[1]
            heappush(ready, (time(s, done[s] + 1)[1], -weight[s], s))
        s = heappop(ready)[2]
        yield s
        done[s] += 1
        if done[s] < blocks[s]:
            heappush(waiting, (time(s, done[s])[0], s))


def timetable(spark: SparkSession, parts: list[tuple[dict[str, int], dict[str, float]]]) -> DataFrame:
    """(_source, _run, _slots): the slots of the blocks of each source, ``RUN`` blocks to a row.

    ``parts`` are blocks and weights of mixes that follow one another. One task deals the slots in
    turn; it reads no documents and holds one row of each source.
    """
    names = ["_source", "_run", "_slots"]

    def deal(batches):
        for _ in batches:
            slot, runs, slots = 0, defaultdict(int), defaultdict(list)

            def row(s: str) -> pa.RecordBatch:
                found = pa.RecordBatch.from_arrays([pa.array([s]), pa.array([runs[s]], pa.int64()), pa.array([slots.pop(s)], pa.list_(pa.int64()))], names)
                runs[s] += 1
                return found

            for blocks, weights in parts:
                for s in order(blocks, weights):
                    slots[s].append(slot)
                    slot += 1
                    if len(slots[s]) == RUN:
                        yield row(s)
            for s in list(slots):
                yield row(s)

    return spark.range(0, 1, 1, 1).mapInArrow(deal, "_source string, _run long, _slots array<long>")


def mix(documents: DataFrame, weights: dict[str | None, float] | None = None, block_rows: int = 100,
        smoothing: float = 0.5) -> DataFrame:
    """Every row of ``documents`` with ``block``, ``slot`` and ``place``; sorted by slot and place
    they are the mix. ``block`` counts the blocks of the row's source, ``slot`` those of the mix.

    ``weights`` gives the target weight of each source. Without it, weights are the numbers of
    documents to the power ``smoothing``, which lifts small sources. A source without a positive
    weight comes after all others. A null source is a source of its own. Within a source,
    documents are in the order of a hash of their doc_id. No row is dropped or repeated.

    The number of sources is taken to be small: their counts are held by the driver.
    """
    documents = documents.drop("block", "slot", "place")
    spark, key = documents.sparkSession, F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("-"))
    counts = {r["_key"]: r["count"] for r in documents.groupBy(key.alias("_key")).count().collect()}
    if weights is None:
        wanted = {s: n**smoothing for s, n in counts.items()}
    else:
        named = {"-" if s is None else f"={s}": w for s, w in weights.items()}
        wanted = {s: max(0.0, named.get(s, 0.0)) for s in counts}
    blocks = {s: ceil(n / block_rows) for s, n in counts.items()}
    parts = [({s: blocks[s] for s in part}, part) for part in
             ({s: w for s, w in wanted.items() if w > 0}, {s: 1.0 for s, w in wanted.items() if w <= 0})]

    salts = spark.createDataFrame([(s, ceil(n / SALT_ROWS)) for s, n in counts.items()], "_key string, _salts int")
    random = F.xxhash64("doc_id")
    salted = (documents.withColumn("_key", key).join(F.broadcast(salts), "_key")
              .withColumn("_salt", F.pmod(random, F.col("_salts"))).drop("_salts"))
    before = Window.partitionBy("_key").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (salted.groupBy("_key", "_salt").count()
               .select("_key", "_salt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before")))
    row = F.row_number().over(Window.partitionBy("_key", "_salt").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id")) - 1
    numbered = (salted.withColumn("_row", row).join(offsets, ["_key", "_salt"])
                .withColumn("_row", F.col("_row") + F.col("_before"))
                .withColumn("block", F.floor(F.col("_row") / block_rows)).withColumn("place", (F.col("_row") % block_rows).cast("int")))
    table = timetable(spark, parts)
    table = F.broadcast(table) if sum(blocks.values()) <= BROADCAST_BLOCKS else table.hint("merge")
    return (numbered.withColumn("_run", F.floor(F.col("block") / RUN)).withColumnRenamed("_key", "_source").join(table, ["_source", "_run"])
            .withColumn("slot", F.element_at("_slots", (F.col("block") % RUN + 1).cast("int")))
            .select(*documents.columns, "block", "slot", "place"))
