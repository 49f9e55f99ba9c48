"""A gated recurrent network over word ids in numpy, with a class-factored softmax.

The next word is predicted in two steps, its class and then the word within the class, so the cost
of a step does not grow with the vocabulary. Words outside the vocabulary have a class only.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


BLOCK = 1024  # states whose next words are predicted at a time; the figures of more don't fit a core's cache
SEQUENCES = 1024  # texts that are scored side by side


@dataclass
class Shape:
    """Ids below ``words`` are vocabulary words, ``per_class`` to a class; each further id is a
    class of its own."""

    words: int
    per_class: int
    others: int

    @property
    def word_classes(self) -> int:
        return -(-self.words // self.per_class)

    def classes(self, ids: np.ndarray) -> np.ndarray:
        return np.where(ids < self.words, ids // self.per_class, self.word_classes + ids - self.words)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _softmax(x: np.ndarray, places: np.ndarray, errors: bool) -> np.ndarray:
    """The log-probability of one place in each column of ``x``. With ``errors``, ``x`` becomes the error of the prediction."""
    columns = np.arange(x.shape[1])
    x -= x.max(0)
    found = x[places, columns]
    np.exp(x, out=x)
    total = x.sum(0)
    if errors:
        x /= total
        x[places, columns] -= 1
    return found - np.log(total)


class Network:
    def __init__(self, shape: Shape, hidden: int = 24, seed: int = 5):
        r, self.shape, self.hidden = np.random.default_rng(seed), shape, hidden
        new = lambda *size: (r.standard_normal(size) * 0.1).astype(np.float32)
        classes = shape.word_classes + shape.others
        self.p = {"x": new(shape.words + shape.others, 3 * hidden), "u": new(hidden, 3 * hidden), "c": new(hidden, classes),
                  "cb": np.zeros(classes, np.float32), "w": new(shape.word_classes, hidden, shape.per_class),
                  "wb": np.zeros((shape.word_classes, shape.per_class), np.float32)}
        self.moments, self.steps = [{k: np.zeros_like(a) for k, a in self.p.items()} for _ in "mv"], 0
        spare = shape.word_classes * shape.per_class - shape.words
        if spare:
            self.p["wb"][-1, shape.per_class - spare:] = -1e4  # places without a word

    def step(self, x: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, tuple]:
        """The states after one more word with the inputs ``x``. Each column is a sequence, so that every gate lies in one piece."""
        n = self.hidden
        u = self.p["u"].T @ h
        gates, inner = _sigmoid(x[:2 * n] + u[:2 * n]), u[2 * n:]
        z, reset = gates[:n], gates[n:]
        new = np.tanh(x[2 * n:] + reset * inner)
        return new + z * (h - new), (h, z, reset, inner, new)

    def log_likelihood(self, h: np.ndarray, ids: np.ndarray, grads: dict | None = None) -> np.ndarray:
        """log P(ids) after states ``h``; with ``grads``, adds up gradients and keeps that of h."""
        classes = self.shape.classes(ids)
        order = np.argsort(classes, kind="stable")
        classes, places, h = classes[order], ids[order] % self.shape.per_class, h[order]
        found, back = np.zeros(len(ids), np.float32), np.zeros_like(h)

        def predict(at: slice, right: np.ndarray, weights: tuple, sums: tuple | None) -> None:
            x = weights[0].T @ h[at].T
            x += weights[1][:, None]
            found[at] += _softmax(x, right, sums is not None)
            if sums is not None:
                sums[0][...] += (x @ h[at]).T
                sums[1][...] += x.sum(1)
                back[at] += x.T @ weights[0].T

        for at in range(0, len(ids), BLOCK):
            part = slice(at, at + BLOCK)
            predict(part, classes[part], (self.p["c"], self.p["cb"]), grads and (grads["c"], grads["cb"]))
        ends = np.searchsorted(classes, np.arange(self.shape.word_classes + 1))
        for k in np.flatnonzero(np.diff(ends)):
            part = slice(ends[k], ends[k + 1])
            predict(part, places[part], (self.p["w"][k], self.p["wb"][k]), grads and (grads["w"][k], grads["wb"][k]))
        total = np.empty_like(found)
        total[order] = found
        if grads is not None:
            grads["h"] = np.empty_like(back)
            grads["h"][order] = back
        return total

    def train(self, stream: np.ndarray, window: int = 24, streams: int = 96, steps: int | None = 500, rate: float = 0.01) -> None:
        """Truncated backpropagation through time over a long sequence of ids, cut into parallel
        streams whose states are carried from window to window. Adam updates, whose moments are
        kept for the next call. Without ``steps``, the sequence is read once at an even rate."""
        streams = max(1, min(streams, len(stream) // (window + 1)))
        length = -(-len(stream) // streams)
        data = np.resize(stream, (streams, length))  # the last stream is filled up from the start
        m, v = self.moments
        h, at, n = np.zeros((self.hidden, streams), np.float32), 0, self.hidden
        for t in range(1, (steps or -(-(length - 1) // window)) + 1):
            if at + 1 >= length:
                at, h = 0, np.zeros_like(h)
            part = data[:, at:at + window + 1]
            at += window
            states, kept = [], []
            for x in self.p["x"][part[:, :-1].T].transpose(0, 2, 1).copy():
                h, cache = self.step(x, h)
                states.append(h)
                kept.append(cache)
            if not states:
                return
            g = {k: np.zeros_like(a) for k, a in self.p.items()}
            self.log_likelihood(np.concatenate([h.T for h in states]), part[:, 1:].T.ravel(), g)
            above = g.pop("h").reshape(len(states), streams, n).transpose(0, 2, 1).copy()
            back, d_x = np.zeros_like(h), np.empty((3 * n, len(states), streams), np.float32)
            for i in range(len(states) - 1, -1, -1):
                before, z, reset, inner, new = kept[i]
                d = above[i] + back
                d_new = d * (1 - z) * (1 - new * new)
                d_u = np.concatenate([d * (before - new) * z * (1 - z), d_new * inner * reset * (1 - reset), d_new])
                d_x[:, i] = d_u
                d_u[2 * n:] *= reset
                g["u"] += before @ d_u.T
                back = d * z + self.p["u"] @ d_u
            read, columns = part[:, :-1].T.ravel(), np.zeros(g["x"].shape[::-1], np.float32)
            for column, d in zip(columns, d_x.reshape(3 * n, -1), strict=True):  # much faster than adding rows
                np.add.at(column, read, d)
            g["x"] = columns.T.copy()
            scale = 1 / (streams * len(states))
            now = rate * min(1, 4 * (1 - t / (steps + 1))) if steps else rate
            self.steps += 1
            for k, a in self.p.items():
                grad = g[k] * scale
                m[k] = 0.9 * m[k] + 0.1 * grad
                v[k] = 0.99 * v[k] + 0.01 * grad * grad
                a -= (now * (m[k] / (1 - 0.9**self.steps)) / (np.sqrt(v[k] / (1 - 0.99**self.steps)) + 1e-8)).astype(np.float32)

    def score(self, texts: list[np.ndarray], start: int, window: int = 32) -> np.ndarray:
        """Natural log-likelihood of whole id sequences, each read after the id ``start``.

        The sequences advance together in windows, longest first; their states are carried over.
        """
        order = np.argsort([-len(t) for t in texts], kind="stable")
        total = np.zeros(len(texts))
        for at in range(0, len(order), SEQUENCES):
            part = order[at:at + SEQUENCES]
            total[part] = self._score([texts[i] for i in part], start, window)
        return total

    def _score(self, texts: list[np.ndarray], start: int, window: int) -> np.ndarray:
        """``score`` for texts that are sorted by falling length."""
        joined, lengths = np.concatenate(texts), np.array([len(t) for t in texts])
        starts = np.cumsum(lengths) - lengths
        total, h = np.zeros(len(texts)), np.zeros((self.hidden, len(texts)), np.float32)
        last = np.full(len(texts), start)
        for at in range(0, int(lengths[0]), window):
            live = int((lengths > at).sum())
            steps = np.arange(at, min(at + window, int(lengths[0])))[:, None]
            there = steps < lengths[:live]
            ids = np.where(there, joined[np.minimum(starts[:live] + steps, len(joined) - 1)], 0)
            states, h, last = [], h[:, :live].copy(), last[:live]
            before = np.vstack([last, ids])
            for x in self.p["x"][before[:-1]].transpose(0, 2, 1).copy():
                h, _ = self.step(x, h)
                states.append(h.T)
            last = before[-1]
            found = np.zeros(there.shape)
            found[there] = self.log_likelihood(np.stack(states)[there], ids[there])
            total[:live] += found.sum(0)
        return total
