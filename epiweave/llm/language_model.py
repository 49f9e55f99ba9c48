"""Log-likelihood of whole documents under a gated recurrent language model.

Word counts are taken over all training documents. The most frequent words are the vocabulary of
the recurrent model; every other word belongs to one of a few classes by its ending. The model
predicts the class of such a word, and the counts give the word within its class, so each text,
with unseen words too, has a proper probability.

The network starts from a small sample and then reads every training document once, in a few
rounds. In a round, each task trains a copy of the network on its share of the documents, and the
weights of all copies are averaged.
"""

from __future__ import annotations

import copy
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiweave.llm.gated_network import Network, Shape
from epiweave.llm.texts import utf8
from epiweave.session import cut_lineage

ENDINGS = 32  # classes of words outside the vocabulary
SHARED_WORDS = 1_000_000  # most frequent words whose counts every task holds, 16 bytes each
CHUNK = 200  # documents read at a time
ROUNDS = [0.01, 0.005, 0.002]  # learning rates; each round reads an equal share of the documents
STREAMS, WINDOW = 1024, 24  # most sequences that a task trains on side by side, and words between updates
PIECES = 16  # the weights are averaged in so many pieces


def word_keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A key for each word of some texts, and the number of words of each text.

    The upper 5 bits of a key are the class of the word's last byte, the rest is a hash: the sum
    of a mixed number for each byte and its place in the word. All words are hashed at once.
    """
    line = np.frombuffer(b" ".join([b"", *texts, b""]).lower(), np.uint8)
    space = (line == 32) | ((line >= 9) & (line <= 13))
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    sizes = np.diff(np.searchsorted(starts, np.cumsum([1, *(len(t) + 1 for t in texts)])))
    if not len(starts):
        return np.zeros(0, np.int64), sizes
    lengths = ends - starts
    firsts = np.cumsum(lengths) - lengths
    letters = line[~space]
    mixed = (np.arange(len(letters)) - np.repeat(firsts, lengths)).astype(np.uint64) << np.uint64(8) | letters
    for factor in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9):
        mixed = (mixed + np.uint64(1)) * np.uint64(factor)
        mixed ^= mixed >> np.uint64(32)
    ending = line[ends - 1].astype(np.uint64) * np.uint64(7) % np.uint64(ENDINGS)
    return ((np.add.reduceat(mixed, firsts) >> np.uint64(5)) | (ending << np.uint64(59))).view(np.int64), sizes


def count_words(documents: DataFrame) -> DataFrame:
    """(word, n): how often each word key occurs in all texts. Tasks add up before the shuffle."""
    def count(batches):
        parts, size = [], 0

        def added() -> pa.RecordBatch:
            key, n = np.unique(np.concatenate(parts), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(key), pa.array(n)], ["word", "n"])

        for batch in batches:
            for i in range(0, batch.num_rows, CHUNK):
                keys, _ = word_keys(utf8(batch.column("text").slice(i, CHUNK)))
                parts.append(keys)
                size += len(keys)
                if size > 5_000_000:
                    yield added()
                    parts, size = [], 0
        if size:
            yield added()

    return documents.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Model:
    """What every task needs: frequent words with their counts, the ids of the vocabulary among
    them, the size of each class of other words, and the network."""

    keys: np.ndarray
    counts: np.ndarray
    ids: np.ndarray
    class_sizes: np.ndarray
    network: Network

    def sequence(self, texts: list[bytes]) -> np.ndarray:
        """The ids of all texts in a row, each text with its end."""
        keys, sizes = word_keys(texts)
        ids = (keys.view(np.uint64) >> np.uint64(59)).astype(int) + self.network.shape.words
        chosen = np.flatnonzero(self.ids >= 0)
        if len(chosen):
            vocabulary = self.keys[chosen]
            at = np.minimum(np.searchsorted(vocabulary, keys), len(chosen) - 1)
            ids = np.where(vocabulary[at] == keys, self.ids[chosen][at], ids)
        return np.insert(ids, np.cumsum(sizes), self.network.shape.words + ENDINGS)

    def read(self, texts: list[bytes]) -> list[tuple]:
        """For each text: ids, known words, sum of log10(count + 1) of frequent words, the same of
        the vocabulary, and the keys of all other words."""
        keys, sizes = word_keys(texts)
        at = np.minimum(np.searchsorted(self.keys, keys), max(0, len(self.keys) - 1))
        shared = self.keys[at] == keys if len(self.keys) else np.zeros(len(keys), bool)
        log = np.where(shared, np.log10(self.counts[at] + 1) if len(self.keys) else 0, 0)
        vocabulary = self.network.shape.words
        ids = np.where(shared, self.ids[at] if len(self.keys) else -1, -1)
        ids = np.where(ids >= 0, ids, vocabulary + (keys.view(np.uint64) >> np.uint64(59)).astype(int))
        ends = np.cumsum(sizes)
        return [(np.r_[ids[a:b], vocabulary + ENDINGS], int(shared[a:b].sum()), float(log[a:b].sum()),
                 float(log[a:b][ids[a:b] < vocabulary].sum()), keys[a:b][~shared[a:b]])
                for a, b in zip(ends - sizes, ends, strict=True)]


def train(training: DataFrame, counts: DataFrame, vocabulary: int = 3072, per_class: int = 64, texts: int = 1500) -> Model:
    """Build the vocabulary from counts of the whole corpus, start the network on a stable choice
    of at most ``texts`` documents and train it on all of them."""
    levels = sorted(((r.n, r["count"]) for r in counts.groupBy("n").count().toLocalIterator()), reverse=True)
    total, least = 0, levels[0][0] + 1 if levels else 1
    for n, size in levels:
        total += size
        if total > SHARED_WORDS:
            break
        least = n
    table = counts.where(F.col("n") >= least).toArrow()
    keys, n = table["word"].to_numpy().astype(np.int64), table["n"].to_numpy().astype(np.int64)
    order = np.argsort(keys)
    keys, n = keys[order], n[order]
    chosen = np.lexsort((keys, -n))[:vocabulary]
    ids = np.full(len(keys), -1)
    ids[chosen] = np.arange(len(chosen))

    by_class = counts.groupBy(F.shiftrightunsigned("word", 59).cast("int").alias("k")).agg(F.sum("n").alias("n"), F.count("*").alias("v"))
    sizes = np.ones(ENDINGS)
    for r in by_class.collect():
        sizes[r.k] += r.n + r.v
    np.subtract.at(sizes, (keys[chosen].view(np.uint64) >> np.uint64(59)).astype(int), n[chosen] + 1)

    model = Model(keys, n, ids, sizes, Network(Shape(len(chosen), per_class, ENDINGS + 1)))
    sample = training.select("doc_id", "text").orderBy(F.xxhash64("doc_id"), "doc_id", F.xxhash64("text")).select("doc_id").limit(texts).distinct()
    read = [r.text.encode() for r in training.join(F.broadcast(sample), "doc_id").select("text").where("text is not null").toLocalIterator()]
    if read:
        start = model.network.shape.words + ENDINGS
        model.network.train(np.concatenate([[start], *[model.sequence(read[i:i + CHUNK]) for i in range(0, len(read), CHUNK)]]))
        for number, rate in enumerate(ROUNDS):
            share = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(len(ROUNDS))) == number
            train_round(training.where(share), model, rate)
    return model


def train_round(documents: DataFrame, model: Model, rate: float) -> None:
    """Train a copy of the network on each partition of ``documents`` and take the mean of the
    copies, weighted by their numbers of words."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def learn(batches):
        m, task = shared.value, TaskContext.get().partitionId()
        network, parts, size, total = copy.deepcopy(m.network), [], 0, 0
        full = STREAMS * (20 * WINDOW + 1)
        for batch in batches:
            for i in range(0, batch.num_rows, CHUNK):
                parts.append(m.sequence(utf8(batch.column("text").slice(i, CHUNK))))
                size += len(parts[-1])
                if size >= full:
                    ids = np.concatenate(parts)
                    network.train(ids[:full], WINDOW, STREAMS, None, rate)
                    parts, size, total = [ids[full:]], size - full, total + full
        if size > 1:
            network.train(np.concatenate(parts), WINDOW, max(96, size // (20 * WINDOW)), None, rate)
            total += size
        if total:
            pieces = np.array_split(np.concatenate([a.ravel() for a in network.p.values()]), PIECES)
            yield pa.RecordBatch.from_arrays([pa.array(range(PIECES), pa.int32()), pa.array([task] * PIECES, pa.int32()), pa.array([total] * PIECES, pa.int64()),
                                              pa.array([p.tobytes() for p in pieces], pa.binary())], ["piece", "task", "n", "weights"])

    def average(batches):
        piece, total, added = None, 0, None

        def mean() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([piece], pa.int32()), pa.array([(added / total).astype(np.float32).tobytes()], pa.binary())], ["piece", "weights"])

        for batch in batches:
            for k, n, weights in zip(*(batch.column(c).to_pylist() for c in ("piece", "n", "weights")), strict=True):
                if k != piece:
                    if total:
                        yield mean()
                    piece, total, added = k, 0, 0.0
                total, added = total + n, added + n * np.frombuffer(weights, np.float32).astype(float)
        if total:
            yield mean()

    copies = documents.select("text").mapInArrow(learn, "piece int, task int, n long, weights binary")
    means = copies.repartition("piece").sortWithinPartitions("piece", "task").mapInArrow(average, "piece int, weights binary").collect()
    if means:
        flat, at = np.concatenate([np.frombuffer(r.weights, np.float32) for r in sorted(means, key=lambda r: r.piece)]), 0
        for k, a in model.network.p.items():
            model.network.p[k] = flat[at:at + a.size].reshape(a.shape).copy()
            at += a.size
    shared.unpersist()


def score(documents: DataFrame, held_out: Column) -> DataFrame:
    """Score every row of ``documents`` (doc_id, text), learning from rows that are not held out.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens seen in training),
    train_tokens, base_score (log10 probability by counts alone, with one added to each) and score
    (log10 probability by the model). Null and empty texts consist of their end.
    """
    documents = documents.select("doc_id", "text", held_out.alias("held_out"))
    training = documents.where("not held_out")
    counts = cut_lineage(count_words(training))
    ends = training.count()
    n_words, n_types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens = n_words + ends
    types = n_types + int(ends > 0)
    model = documents.sparkSession.sparkContext.broadcast(train(training, counts))

    def read(batches):
        task, row, m = TaskContext.get().partitionId(), 0, model.value
        log_size = np.log10(m.class_sizes)
        for batch in batches:
            texts, found = utf8(batch.column("text")), []
            for i in range(0, len(texts), CHUNK):
                found += m.read(texts[i:i + CHUNK])
            likely = m.network.score([f[0] for f in found], m.network.shape.words + ENDINGS) / math.log(10)
            outside = [log_size[(i := f[0][:-1] - m.network.shape.words)[i >= 0]].sum() for f in found]
            columns = [pa.array(np.arange(row, row + len(found)) + (task << 33)), batch.column("doc_id"), batch.column("held_out"),
                       pa.array([len(f[0]) for f in found], pa.int64()), pa.array([f[1] for f in found], pa.int64()),
                       pa.array([f[2] for f in found], pa.float64()),
                       pa.array([p - f[3] - o for p, f, o in zip(likely, found, outside, strict=True)], pa.float64()),
                       pa.array([f[4] for f in found], pa.list_(pa.int64()))]
            row += len(found)
            yield pa.RecordBatch.from_arrays(columns, names)

    names = ["row", "doc_id", "held_out", "n_tokens", "known", "logs", "model", "rare"]
    kind = dict(documents.dtypes)["doc_id"]
    rows = cut_lineage(documents.mapInArrow(read, f"row long, doc_id {kind}, held_out boolean, n_tokens long, known long, "
                                                  "logs double, model double, rare array<long>"))
    rare = (rows.select("row", F.explode("rare").alias("word")).join(counts, "word")
            .groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("rare_logs")))
    logs = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0))
    return rows.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("known") + F.coalesce("more", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (logs + math.log10(ends + 1) - F.col("n_tokens") * math.log10(tokens + types + 1)).alias("base_score"),
        (F.col("model") + logs).alias("score"))
