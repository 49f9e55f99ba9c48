"""Whole texts as bytes, words and word hashes, for code that runs inside Spark tasks.

Texts travel as UTF-8 bytes: ``bytes.lower`` folds A-Z only and ``bytes.split`` splits on
ASCII white space only, which is what the word rules of this package ask for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow string column as UTF-8 bytes; a null text is empty."""
    return [t or b"" for t in column.cast(pa.large_binary()).to_pylist()]


def slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The batches in small parts, so that a task holds what it derives from few texts at a time."""
    return (batch.slice(at, rows) for batch in batches for at in range(0, batch.num_rows, rows))


def words(text: bytes) -> list[bytes]:
    """Lower-cased (A-Z) words between ASCII white space."""
    return text.lower().split()


def hashes(items: list[bytes]) -> np.ndarray:
    """64-bit hashes of byte strings."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, items), np.uint64, len(items))


def fold(key: str, parts: int) -> Column:
    """A stable fold number of each row, 0 to ``parts`` - 1, from the text of its key."""
    return F.crc32(F.col(key).cast("string")) % parts


def add_columns(batch: pa.RecordBatch, names: list[str], values: list[pa.Array]) -> pa.RecordBatch:
    """The rows of a batch without its texts, with further columns."""
    kept = [n for n in batch.schema.names if n != "text"]
    return pa.RecordBatch.from_arrays([batch.column(n) for n in kept] + values, kept + names)


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: dict[int, int]) -> DataFrame:
    """Texts of at most ``rows[value]`` documents for each value of a label, as (label, text).

    Rows are chosen by a hash of their key, so the choice is stable and unrelated to their
    content. The chosen keys are broadcast, and their number is bounded by ``rows``.
    """
    known = labels.select("doc_id", F.col(label).alias("label")).where("doc_id is not null").distinct()
    chosen = None
    for value, most in rows.items():
        part = known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        chosen = part if chosen is None else chosen.unionByName(part)
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")
