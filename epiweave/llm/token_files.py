"""Documents as token ids in binary files that give any single token without decoding a block.

The ids are written as directly addressable codes. Each id is cut into chunks of eight bits. The
first level holds the lowest chunk of every id, the next level the second chunk of the ids that have
one, and so on. A bitmap beside each level marks the ids that go on, and a rank directory counts the
marks before every 64th id, so the place of an id on the next level is one look-up and one bit count.

A file is little-endian: an 8-byte mark, six int64 (partition, number in it, documents, tokens,
levels, null ids), then int64 arrays of doc_ids and of document ends, then per level its length, its
chunks, and, but for the last level, the rank directory (uint32) and the bitmap (64-bit words).
A line feed ends the file. Files follow each other by partition and number.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator
from itertools import pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from epiweave.llm.texts import slices
from epiweave.session import cut_lineage

MARK = b"TOKENS01"
FILE_TOKENS = 4 * 2**20  # a file ends with the document that reaches this many ids
KNOWN_WORDS = 2**20  # words that a worker remembers, about 200 bytes each
SLICE_BYTES = 4 * 2**20  # texts that are encoded at once; more of them share more words
BROADCAST_FILES = 100_000  # one row of about 40 bytes each


def pack(ids: np.ndarray) -> list[np.ndarray]:
    """The arrays of directly addressable codes, level by level."""
    parts = []
    while True:
        more = ids > 0xFF
        parts += [np.array([len(ids)], np.int64), (ids & 0xFF).astype(np.uint8)]
        if not more.any():
            return parts
        bits = np.zeros(-(-len(ids) // 64) * 64, np.uint8)
        bits[: len(ids)] = more
        words = np.packbits(bits, bitorder="little").view(np.uint64)
        before = np.cumsum(np.bitwise_count(words), dtype=np.uint32) - np.bitwise_count(words)
        parts += [before.astype(np.uint32), words]
        ids = ids[more] >> 8


class TokenFile:
    """One file, opened over its bytes or a memory map."""

    def __init__(self, data: bytes):
        self.data, self.at = memoryview(data), len(MARK)
        if bytes(self.data[: self.at]) != MARK:
            raise ValueError("not a token file")
        self.partition, self.number, documents, self.n_tokens, levels, nulls = map(int, self._take(np.int64, 6))
        self.doc_ids = [None] * nulls + self._take(np.int64, documents)[nulls:].tolist()
        self.ends = self._take(np.int64, documents)
        self.levels = []
        for level in range(levels):
            n = int(self._take(np.int64, 1)[0])
            chunks = self._take(np.uint8, n)
            last = level == levels - 1
            self.levels.append((chunks, None, None) if last else
                               (chunks, self._take(np.uint32, -(-n // 64)), self._take(np.uint64, -(-n // 64))))

    def _take(self, kind: type, n: int) -> np.ndarray:
        found = np.frombuffer(self.data, kind, n, self.at)
        self.at += found.nbytes
        return found

    def tokens(self, positions: np.ndarray) -> np.ndarray:
        """The ids at any positions of the file, each found directly."""
        ids, open_, at = np.zeros(len(positions), np.uint32), np.arange(len(positions)), np.asarray(positions, np.int64)
        for level, (chunks, before, words) in enumerate(self.levels):
            ids[open_] |= chunks[at].astype(np.uint32) << np.uint32(8 * level)
            if words is None:
                break
            word, bit = words[at >> 6], (at & 63).astype(np.uint64)
            goes_on = (word >> bit) & np.uint64(1) == 1
            rank = before[at >> 6] + np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            open_, at = open_[goes_on], rank[goes_on].astype(np.int64)
        return ids

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """(doc_id, first position, ids) of every document in the file."""
        start = 0
        for doc_id, end in zip(self.doc_ids, self.ends.tolist()):
            yield doc_id, start, self.tokens(np.arange(start, end))
            start = end


class Encoder:
    """Ids of texts as little-endian 32-bit integers.

    With ``by_word``, texts are split at white space and each word is encoded once and remembered.
    """

    def __init__(self, vocabulary: str, by_word: bool):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core
        self.tokenizer, self.by_word, self.known = Tokenizer.from_str(vocabulary), by_word, {}

    def _learned(self, words: list[str]) -> Iterator[bytes]:
        """Encode new words in lines of 200, and cut the ids where a word begins: much faster than one by one."""
        lines = [words[at:at + 200] for at in range(0, len(words), 200)]
        for line, found in zip(lines, self.tokenizer.encode_batch([" ".join(line) for line in lines], add_special_tokens=False)):
            ids, offsets = np.array(found.ids, "<u4").tobytes(), found.offsets
            places = np.fromiter(map(itemgetter(0), offsets), np.int64, len(offsets))
            ends = np.cumsum(np.fromiter(map(len, line), np.int64, len(line)) + 1)
            cuts = [0, *(4 * np.searchsorted(places, ends)).tolist()]
            every = [ids[start:end] for start, end in pairwise(cuts)]
            self.known.update(zip(line, every))
            yield from every

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; a null text has none."""
        texts = texts.cast(pa.large_string()).fill_null("")
        if not self.by_word:
            found = self.tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
            return [np.array(e.ids, "<u4") for e in found]
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()  # much faster than to_pylist
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        found = list(map(self.known.get, distinct))
        new = [at for at, ids in enumerate(found) if ids is None]
        for at, ids in zip(new, self._learned([distinct[at] for at in new])):
            found[at] = ids
        # Each word of the texts takes its stretch of the ids of the distinct words.
        sizes, used = np.fromiter(map(len, found), np.int64, len(found)) // 4, coded.indices.to_numpy()
        n, starts = sizes[used], np.cumsum(sizes) - sizes
        ends = np.cumsum(n)
        ids = np.frombuffer(b"".join(found), "<u4")[np.repeat(starts[used] - ends + n, n) + np.arange(n.sum())]
        cuts = np.append(0, ends)[words.offsets.to_numpy()].tolist()
        return [ids[start:end] for start, end in pairwise(cuts)]


# Tasks that follow each other in a worker share what it knows.
_encoder = functools.lru_cache(maxsize=1)(Encoder)


def _file(number: int, doc_ids: list[int | None], ids: list[np.ndarray]) -> pa.RecordBatch:
    everything, ends = np.concatenate(ids), np.cumsum([len(i) for i in ids], dtype=np.int64)
    levels = pack(everything)
    head = np.array([TaskContext.get().partitionId(), number, len(ids), len(everything), (len(levels) + 2) // 4,
                     doc_ids.count(None)], np.int64)
    arrays = [head, np.array([d or 0 for d in doc_ids], np.int64), ends, *levels]
    return pa.RecordBatch.from_pydict({"file": pa.array([MARK + b"".join(a.tobytes() for a in arrays)], pa.binary())})


def _encode(batches: Iterator[pa.RecordBatch], vocabulary: str, end_id: int, by_word: bool) -> Iterator[pa.RecordBatch]:
    encoder, end = _encoder(vocabulary, by_word), np.array([end_id], "<u4")
    number, doc_ids, ids, size = 0, [], [], 0
    parts = (part for batch in batches for part in slices([batch], 1 + batch.num_rows * SLICE_BYTES // (batch.nbytes + 1)))
    for part in parts:
        for doc_id, found in zip(part.column("doc_id").to_pylist(), encoder.encode(part.column("text"))):
            ids.append(np.concatenate([found, end]))
            doc_ids.append(doc_id)
            size += len(ids[-1])
            if size >= FILE_TOKENS:
                yield _file(number, doc_ids, ids)
                number, doc_ids, ids, size = number + 1, [], [], 0
    if ids:
        yield _file(number, doc_ids, ids)


def write(documents: DataFrame, folder: str, vocabulary: str, end_id: int, by_word: bool = False) -> None:
    """Write the ids of all documents, in order of doc_id, as token files into a new folder.

    ``vocabulary`` is the text of a tokenizer file. ``end_id`` ends every document. ``by_word`` is for
    vocabularies that drop white space: texts are then encoded word by word, and each word once.

    A null or empty text is its end alone. Null ids come first. Rows that share a doc_id are documents
    of their own. Each task encodes a stretch of doc_ids as a stream and holds one file at a time.
    Spark commits the files, so a task that is run again leaves no second copy.
    """
    key = [F.col("doc_id"), F.xxhash64("text")]
    rows = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange(*key).sortWithinPartitions(*key)
    files = rows.mapInArrow(functools.partial(_encode, vocabulary=vocabulary, end_id=end_id, by_word=by_word), "file binary")
    # The text sink writes a string's bytes as they are, and one row per file makes each row a file.
    files.select(F.col("file").cast("string")).write.option("maxRecordsPerFile", 1).text(folder)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for data in batch.column("content"):
            if len(data.as_py()) == 0:
                continue
            file = TokenFile(data.as_py())
            rows = [(d, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())) for d, start, ids in file.documents()]
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
            place = [pa.array([v] * len(rows), pa.int64()) for v in (file.partition, file.number)]
            yield pa.RecordBatch.from_arrays(place + columns, ["partition", "number", "doc_id", "place", "n_tokens", "ids_crc32"])


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document of a folder of token files lies, with a checksum of its ids.

    Returns doc_id, start (ids of all documents before it), n_tokens and ids_crc32 (of its ids as
    little-endian 32-bit integers), all from the files alone.
    """
    files = spark.read.format("binaryFile").load(folder).select("content")
    found = cut_lineage(files.mapInArrow(
        _digests, "partition long, number long, doc_id long, place long, n_tokens long, ids_crc32 long"))
    sizes = found.groupBy("partition", "number").agg(F.sum("n_tokens").alias("size"))
    sizes = cut_lineage(sizes)
    before = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    partitions = sizes.groupBy("partition").agg(F.sum("size").alias("size")).select(
        "partition", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("first"))
    inside = Window.partitionBy("partition").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(partitions, "partition").select(
        "partition", "number", (F.col("first") + F.col("inside")).alias("first"))
    if sizes.count() <= BROADCAST_FILES:
        starts = F.broadcast(starts)
    return found.join(starts, ["partition", "number"]).select(
        "doc_id", (F.col("first") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")
