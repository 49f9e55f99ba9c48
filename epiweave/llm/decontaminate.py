"""Find and remove benchmark passages in training documents.

Each benchmark item is cut into windows of consecutive normalised words. The windows form a
hash set that is broadcast to the tasks, which scan the windows of every whole document, look
them up and confirm each hit word by word. A document word inside any confirmed window is hit.

A benchmark is small next to a corpus, but its size is checked all the same: it is read in
slices of bounded length, and each slice is one pass over the same rows without a shuffle.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiweave.llm.texts import hashes, utf8

# A-Z in lower case; every other ASCII character that is no digit or letter separates words.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_HITS = "_hits"


def normalised(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return text.translate(_FOLD).split()


def _window_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each window of ``size`` consecutive words."""
    n = len(word_hashes) - size + 1
    total = np.zeros(max(0, n), np.uint64)
    for i in range(size if n > 0 else 0):
        total = (total ^ word_hashes[i:i + n]) * _FACTOR
        total ^= total >> np.uint64(29)
    return total


class Windows:
    """The windows of some benchmark items: hashes by window size, and words to confirm hits."""

    def __init__(self, items: list[tuple[int | None, str | None]], size: int):
        self.items: dict[tuple[bytes, ...], set[int]] = {}
        for item, text in items:
            found = normalised((text or "").encode())
            length = min(size, len(found))
            for i in range(len(found) - length + 1 if found else 0):
                self.items.setdefault(tuple(found[i:i + length]), set()).update([] if item is None else [item])
        by_size: dict[int, list[int]] = {}
        for window in self.items:
            by_size.setdefault(len(window), []).append(int(_window_hashes(hashes(list(window)), len(window))[0]))
        self.hashes = {n: np.sort(np.array(h, np.uint64)) for n, h in by_size.items()}

    def scan(self, texts: list[list[bytes]]) -> list[tuple[list[tuple[int, int]], set[int]]]:
        """For each text: the (start, end) word ranges of confirmed windows, and their items."""
        found: list[tuple[list[tuple[int, int]], set[int]]] = [([], set()) for _ in texts]
        starts = np.cumsum([0] + [len(t) for t in texts])
        joined = [w for t in texts for w in t]
        word_hashes = hashes(joined)
        for size, known in self.hashes.items():
            windows = _window_hashes(word_hashes, size)
            at = np.searchsorted(known, windows)
            hits = np.flatnonzero(known[np.minimum(at, len(known) - 1)] == windows)
            for start, text in zip(hits.tolist(), (np.searchsorted(starts, hits, "right") - 1).tolist(), strict=True):
                end = start + size
                items = self.items.get(tuple(joined[start:end]))
                if items is not None and end <= starts[text + 1]:
                    first = int(starts[text])
                    found[text][0].append((start - first, end - first))
                    found[text][1].update(items)
        return found


def _slices(benchmark: DataFrame, most_chars: int) -> list[list[tuple[int | None, str | None]]]:
    """Benchmark items in lists of bounded total length; a longer item has a list of its own."""
    slices, size = [[]], 0
    for row in benchmark.select("item_id", "text").distinct().toLocalIterator():
        size += len(row.text or "")
        if size > most_chars and slices[-1]:
            slices.append([])
            size = len(row.text or "")
        slices[-1].append((row.item_id, row.text))
    return slices


def find_hits(documents: DataFrame, benchmark: DataFrame, size: int = 13, slice_chars: int = 20_000_000) -> DataFrame:
    """Every row of ``documents`` with a column ``_hits``: hit word ranges and their items.

    An item of fewer than ``size`` words, but not none, is one window. Null and empty texts
    have no words. Repeated item rows count once; the words of an item without id are hit, but
    it is not listed.
    """
    spark, columns = documents.sparkSession, documents.drop(_HITS)
    kind = "struct<starts: array<int>, ends: array<int>, items: array<bigint>>"
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in columns.schema] + [f"{_HITS} {kind}"])
    arrow = pa.struct([("starts", pa.list_(pa.int32())), ("ends", pa.list_(pa.int32())), ("items", pa.list_(pa.int64()))])
    found = columns.withColumn(_HITS, F.lit(None).cast(kind))
    for items in _slices(benchmark, slice_chars):
        shared = spark.sparkContext.broadcast(Windows(items, size))

        def scan(batches, shared=shared):
            for batch in batches:
                earlier = batch.column(_HITS).to_pylist()
                hits = []
                for i in range(0, batch.num_rows, 256):  # bounds the words held at a time
                    texts = [normalised(t) for t in utf8(batch.column("text").slice(i, 256))]
                    for (ranges, items), before in zip(shared.value.scan(texts), earlier[i:i + 256], strict=True):
                        before = before or {"starts": [], "ends": [], "items": []}
                        hits.append({"starts": before["starts"] + [s for s, _ in ranges],
                                     "ends": before["ends"] + [e for _, e in ranges],
                                     "items": sorted({*before["items"], *items})})
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(hits, arrow)], batch.schema.names)

        found = found.mapInArrow(scan, schema)
    return found


def _covered(starts: list[int], ends: list[int]) -> list[tuple[int, int]]:
    """Word ranges merged where they touch or overlap."""
    merged: list[list[int]] = []
    for start, end in sorted(zip(starts, ends, strict=True)):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(end, merged[-1][1])
        else:
            merged.append([start, end])
    return [tuple(r) for r in merged]


def _contaminated(hit: int, words: int, percent: int) -> bool:
    return hit > 0 and 100 * hit >= percent * words


def measure(documents: DataFrame, benchmark: DataFrame, size: int = 13, percent: int = 5) -> DataFrame:
    """Per document: its words, hit words and items found, and whether it is contaminated,
    that is, whether ``percent`` of its words or more are hit."""
    def report(batches):
        for batch in batches:
            rows = []
            for doc, text, hits in zip(batch.column(0).to_pylist(), utf8(batch.column("text")), batch.column(_HITS).to_pylist(), strict=True):
                n, hit = len(normalised(text)), sum(e - s for s, e in _covered(hits["starts"], hits["ends"]))
                items = sorted(map(str, hits["items"]))
                rows.append({"doc_id": doc, "n_words": n, "n_hit": hit, "n_items": len(items),
                             "items_sha256": hashlib.sha256(",".join(items).encode()).hexdigest(),
                             "contaminated": _contaminated(hit, n, percent)})
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_hit", pa.int64()), ("n_items", pa.int64()),
                        ("items_sha256", pa.string()), ("contaminated", pa.bool_())])
    return find_hits(documents.select(F.col("doc_id").cast("long"), "text"), benchmark, size).mapInArrow(
        report, "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean")


def _cut(text: bytes, ranges: list[tuple[int, int]]) -> str:
    """The text without the characters from the first to the last word of each range."""
    places = [m.span() for m in re.finditer(rb"[^ ]+", text.translate(_FOLD))]
    kept, at = [], 0
    for start, end in ranges:
        kept.append(text[at:places[start][0]])
        at = places[end - 1][1]
    return b"".join([*kept, text[at:]]).decode()


def remove_hits(documents: DataFrame, benchmark: DataFrame, size: int = 13, percent: int = 5, spans: bool = False) -> DataFrame:
    """``documents`` without benchmark passages: contaminated documents go, all others stay.

    With ``spans``, no document goes; hit passages are cut out of every text instead.
    """
    columns = documents.columns

    def clean(batches):
        for batch in batches:
            texts, keep = utf8(batch.column("text")), []
            new = batch.column("text").to_pylist() if spans else None
            for i, (text, hits) in enumerate(zip(texts, batch.column(_HITS).to_pylist(), strict=True)):
                ranges = _covered(hits["starts"], hits["ends"])
                if spans and ranges:
                    new[i] = _cut(text, ranges)
                keep.append(spans or not ranges or not _contaminated(sum(e - s for s, e in ranges), len(normalised(text)), percent))
            arrays = [pa.array(new, batch.schema.field("text").type) if spans and n == "text" else batch.column(n) for n in columns]
            yield pa.RecordBatch.from_arrays(arrays, columns).filter(pa.array(keep, pa.bool_()))

    return find_hits(documents, benchmark, size).mapInArrow(clean, documents.schema)
