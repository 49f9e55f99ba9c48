"""Text quality by positive-unlabelled learning.

Trusted good texts are the positives; ordinary web text, good and bad, is the unlabelled set.
A linear model over surface features minimises the non-negative unbiased risk: with class
prior p, risk(positives as good) * p + max(0, risk(unlabelled as bad) - p * risk(positives as bad)).
No text is ever needed as a known bad example.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiweave.llm.linear import sigmoid
from epiweave.llm.texts import add_columns, slices, utf8, words

MARKS = np.frombuffer(b"!\"#$%&'()*+-/:;<=>?@[\\]^_`{|}~", np.uint8)  # all but , and .
N_FEATURES = len(MARKS) + 11


def features(text: bytes) -> np.ndarray:
    """Shares of marks, capitals, digits, repeated words and lines, and word and text lengths."""
    codes = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    n = max(1, len(text))
    upper, lower = codes[65:91].sum(), codes[97:123].sum()
    found = words(text)
    m = max(1, len(found))
    lines = [x for x in text.split(b"\n") if x.strip()]
    again = sum(map(bytes.__eq__, found, found[1:]))
    marks = codes[MARKS]
    shares = [marks.sum() / n, upper / max(1, upper + lower), codes[48:58].sum() / n, again / m,
              1 - len(set(found)) / m if m > 50 else 0, 1 - len(set(lines)) / max(1, len(lines)),
              (codes[:32].sum() - codes[[9, 10, 13]].sum()) / n, min(1, sum(map(len, found)) / m / 40)]
    return np.r_[np.sqrt(marks / n), np.sqrt(np.maximum(0, shares)), np.log1p(len(found)) / 10, len(found) == 0, 1.0]


def _collected(texts: DataFrame) -> np.ndarray:
    """Feature rows of a bounded set of texts, with their role first."""
    def extract(batches):
        for batch in batches:
            rows = [features(t) for t in utf8(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("role"), pa.array(rows, pa.list_(pa.float64()))], ["role", "x"])

    rows = texts.mapInArrow(extract, "role int, x array<double>").collect()
    return np.array(sorted([r.role, *r.x] for r in rows)).reshape(-1, 1 + N_FEATURES)


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500, rate: float = 0.05,
        decay: float = 1e-4) -> np.ndarray:
    """Weights that minimise the non-negative risk with the logistic loss, by Adam.

    Where the estimated risk on bad texts is below zero, the model has begun to fit single
    unlabelled rows; the step then goes against that part of the risk.
    """
    w = np.zeros(positive.shape[1])
    m, v = np.zeros_like(w), np.zeros_like(w)
    for t in range(1, steps + 1):
        p, u = sigmoid(positive @ w), sigmoid(unlabelled @ w)
        good = positive.T @ (p - 1) / len(p)
        bad = unlabelled.T @ u / len(u) - prior * positive.T @ p / len(p)
        risk = -np.log1p(-np.minimum(u, 1 - 1e-12)).mean() + prior * np.log1p(-np.minimum(p, 1 - 1e-12)).mean()
        g = prior * good + bad if risk >= 0 else -bad
        g = g + decay * w
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w = w - rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return w


def train(documents: DataFrame, labels: DataFrame, positives: int = 4000, unlabelled: int = 12000) -> np.ndarray | None:
    """Train on at most so many trusted and so many unlabelled documents; None without positives.

    ``labels`` holds the rows that may be learnt from. The class prior is the share of good
    documents among them. The unlabelled rows are chosen by a hash of their key.
    """
    known = labels.select("doc_id", "quality").where("doc_id is not null and quality is not null").distinct()
    counts = {r.quality: r["count"] for r in known.groupBy("quality").count().collect()}
    if not counts.get(1):
        return None
    prior = min(0.98, (counts[1] + 1) / (sum(counts.values()) + 2))
    trusted = known.where("quality = 1").orderBy(F.xxhash64("doc_id"), "doc_id").limit(positives)
    web = documents.select("doc_id").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id").limit(unlabelled).where("doc_id is not null")
    chosen = trusted.select("doc_id", F.lit(1).alias("role")).unionByName(web.distinct().select("doc_id", F.lit(0).alias("role")))
    rows = _collected(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("role", "text"))
    parts = [rows[rows[:, 0] == role, 1:] for role in (1, 0)]
    return fit(*parts, prior) if all(len(p) for p in parts) else None


def score(documents: DataFrame, weights: np.ndarray | None, threshold: float = 0.3, keep_text: bool = False) -> DataFrame:
    """Every row of ``documents`` with ``score`` and ``predicted``; the text only if asked for.

    Null and empty texts are scored by their lack of words. Without weights (nothing to learn
    from) every score is 1, so nothing is rejected.
    """
    documents = documents.drop("score", "predicted")
    kept = documents if keep_text else documents.drop("text")
    if weights is None:
        return kept.select("*", F.lit(1.0).alias("score"), F.lit(1).alias("predicted"))

    def rate(batches):
        for batch in slices(batches):
            texts = utf8(batch.column("text"))
            if texts:
                p = sigmoid(np.array([features(t) for t in texts]) @ weights)
                values = [pa.array(p), pa.array((p >= threshold).astype(np.int32))]
                if keep_text:
                    yield pa.RecordBatch.from_arrays([*batch.columns, *values], [*batch.schema.names, "score", "predicted"])
                else:
                    yield add_columns(batch, ["score", "predicted"], values)

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema] + ["score double, predicted int"])
    return documents.mapInArrow(rate, schema)
