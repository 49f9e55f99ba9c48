"""Toxicity scores by compression distance.

Two zstandard dictionaries are trained, one on toxic and one on ordinary text. Each word
window of a text is compressed with both; the bytes that the toxic dictionary saves over the
ordinary one say how much the window reads like toxic text. A logistic curve, fitted on the
labelled texts, calibrates the savings of all windows into a score between 0 and 1.

A dictionary is a list of records, each a frequent word or word beginning after a separator.
A window is framed by the same separator, so a known word compresses into a single match and
the byte difference stands out from the noise of very short inputs.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiweave.llm.linear import fit_logistic, logistic
from epiweave.llm.texts import add_columns, labelled_sample, utf8, words

SEPARATOR = bytes(range(1, 7))
SAVINGS = range(2, 13)  # thresholds in bytes at which the windows of a text are counted
CACHED_WORDS = 300_000


@dataclass
class Model:
    toxic: bytes
    ordinary: bytes
    weights: np.ndarray


def _beginnings(texts: list[set[bytes]], least: int, among: set[bytes] | None = None) -> Counter:
    """In how many texts each word or word beginning occurs, where that is at least ``least``.

    A beginning is only counted if the one that is a character shorter was frequent.
    """
    found: Counter = Counter()
    for size in range(3, 13):
        level: Counter = Counter()
        for text in texts:
            level.update({w[:size] for w in text if len(w) >= size and (size == 3 or w[: size - 1] in found)})
        found.update({k: n for k, n in level.items() if n >= least})
    whole: Counter = Counter()
    for text in texts:
        whole.update({w + SEPARATOR for w in text if w[:12] in found})
    found.update({k: n for k, n in whole.items() if n >= least})
    return found if among is None else Counter({k: found[k] for k in among})


def _evidence(toxic: int, n_toxic: int, ordinary: int, n_ordinary: int) -> float:
    """Log-likelihood ratio of separate rates in toxic and ordinary texts over a common one."""
    def fit(k: int, n: int, rate: float) -> float:
        return (k * math.log(rate) if k else 0) + ((n - k) * math.log(1 - rate) if n > k else 0)

    common = (toxic + ordinary) / (n_toxic + n_ordinary)
    return (fit(toxic, n_toxic, toxic / n_toxic) + fit(ordinary, n_ordinary, ordinary / n_ordinary)
            - fit(toxic, n_toxic, common) - fit(ordinary, n_ordinary, common))


def train_dictionaries(toxic: list[set[bytes]], ordinary: list[set[bytes]], evidence: float = 9,
                       times: float = 5, ordinary_size: int = 100_000) -> tuple[bytes, bytes]:
    """The records of both dictionaries, from the distinct words of labelled texts.

    A toxic record occurs ``times`` as often in toxic texts, beyond chance by ``evidence``.
    Ordinary records are the words that most ordinary texts hold. Frequent ones come last,
    where zstandard reaches them with the shortest offsets.
    """
    known = _beginnings(toxic, 4)
    usual = _beginnings(ordinary, 1 if len(ordinary) < 50 else 2)
    rated = []
    for k, n in known.items():
        here, there = n / len(toxic), usual.get(k, 0) / max(1, len(ordinary))
        if here > times * there and (e := _evidence(n, len(toxic), usual.get(k, 0), max(1, len(ordinary)))) >= evidence:
            rated.append((-e, -len(k), k))
    chosen: list[bytes] = []
    for _, _, k in sorted(rated):
        if not any(k in c for c in chosen):
            chosen.append(k)
    counts: Counter = Counter()
    for text in ordinary:
        counts.update(text)
    size, common = 0, []
    for w, _ in sorted(counts.items(), key=lambda x: (-x[1], x[0])):
        size += len(w) + len(SEPARATOR)
        if size > ordinary_size:
            break
        common.append(w)
    return (b"".join(SEPARATOR + k for k in reversed(chosen)),
            SEPARATOR + SEPARATOR.join(reversed(common)) + SEPARATOR)


class _Windows:
    """Bytes saved by the toxic dictionary on word windows; repeated windows are remembered."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        filler = bytes(48 + i % 7 for i in range(len(toxic)))  # keeps both dictionaries, and so offsets, of one length
        self.compress = [self._compressor(first + ordinary) for first in (filler, toxic)]
        self.saved: dict[bytes, int] = {}

    @staticmethod
    def _compressor(content: bytes):
        parameters = zstandard.ZstdCompressionParameters.from_level(
            12, strategy=zstandard.STRATEGY_BTULTRA2, min_match=3, write_content_size=False)
        data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        return zstandard.ZstdCompressor(compression_params=parameters, dict_data=data).compress

    def features(self, text: bytes) -> np.ndarray:
        """Counts, shares and presence of windows that save at least so many bytes, and length."""
        saved = self.saved
        if len(saved) > CACHED_WORDS:
            saved.clear()
        found = []
        for w in words(text):
            s = saved.get(w)
            if s is None:
                window = SEPARATOR + w + SEPARATOR
                s = saved[w] = len(self.compress[0](window)) - len(self.compress[1](window))
            found.append(s)
        n = len(found)
        over = np.bincount(np.clip(found, 0, SAVINGS[-1]), minlength=SAVINGS[-1] + 1)[::-1].cumsum()[::-1] if n else np.zeros(SAVINGS[-1] + 1)
        over = over[SAVINGS[0]:].astype(float)
        return np.concatenate([np.log1p(over), over / (n + 20), over > 0, [math.log1p(n)]])


def train(documents: DataFrame, labels: DataFrame, toxic_rows: int = 1000, ordinary_rows: int = 3000) -> Model | None:
    """Train on at most so many labelled documents of either kind; None if one kind is missing."""
    rows = [(r.label, (r.text or "").encode()) for r in
            labelled_sample(documents, labels, "toxic", {1: toxic_rows, 0: ordinary_rows}).toLocalIterator()]
    rows.sort()
    kinds = [[set(words(t)) for k, t in rows if k == kind] for kind in (1, 0)]
    if not all(kinds):
        return None
    toxic, ordinary = train_dictionaries(*kinds)
    windows = _Windows(toxic, ordinary)
    features = np.array([windows.features(t) for _, t in rows])
    return Model(toxic, ordinary, fit_logistic(features, np.array([k for k, _ in rows], float)))


def score(documents: DataFrame, model: Model | None, threshold: float = 0.7) -> DataFrame:
    """Every row of ``documents`` without its text, with ``score`` and ``predicted``.

    Null and empty texts have no windows and get the score of a text without toxic signs.
    Without a model (no labelled text of one kind) every score is 0.
    """
    fields = "score double, predicted int"
    kept = documents.drop("text", "score", "predicted")
    if model is None:
        return kept.select("*", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))

    def rate(batches):
        windows = _Windows(model.toxic, model.ordinary)
        for batch in batches:
            texts = utf8(batch.column("text"))
            if texts:
                p = logistic(np.array([windows.features(t) for t in texts]), model.weights)
                yield add_columns(batch, ["score", "predicted"],
                                  [pa.array(p), pa.array((p >= threshold).astype(np.int32))])

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema] + [fields])
    return documents.drop("score", "predicted").mapInArrow(rate, schema)
