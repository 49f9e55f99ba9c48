"""Main text of web pages by a linear-chain conditional random field over leaf blocks.

A page is a sequence of leaf blocks: runs of text between block-level tags. Each block is described
by the tags and class names around it and by its length, punctuation and links. The field scores
every labelling of the sequence (article or not) from these features and from neighbouring labels;
it is trained on labelled pages, and Viterbi decoding finds the best labelling of a new page.

Containers that hold the whole page, such as a form around everything or a body with the class
``footer-dark``, tell no block from another, so they are left out of the description.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from epiweave.llm.labelled_pages import Block, labelled_pages

INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby s samp small span strike strong sub sup time tt u var wbr br img".split())
SILENT = set("head title script style noscript template textarea select option button svg iframe object canvas audio video math".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
CLOSES_ITSELF = {"li": "li", "tr": "tr", "td": "td th", "th": "td th", "dt": "dt dd", "dd": "dt dd"}
LISTS = set("ul ol dl table".split())
NEST = 40  # a block is described by this many of its outermost and of its innermost open elements
IN_HEAD = set("head base basefont bgsound link meta noframes noscript script style template title".split())


class _Blocks(HTMLParser):
    """Leaf blocks of a page, as (ancestors, text, share of linked text)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str]] = []  # tag, and tag with its id and classes
        self.count: Counter = Counter()  # open elements by tag
        self.silent = self.links = self.linked = 0
        self.parts: list[str] = []
        self.blocks: list[tuple[tuple[str, ...], str, float]] = []

    def flush(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                near = self.open if len(self.open) <= 2 * NEST else self.open[:NEST] + self.open[-NEST:]
                ancestors = tuple(name for tag, name in near if tag not in INLINE)
                self.blocks.append((ancestors, text, min(1.0, self.linked / len(text))))
            self.parts, self.linked = [], 0

    def pop(self, index: int) -> None:
        for tag, _ in self.open[index:]:
            self.silent -= tag in SILENT
            self.links -= tag == "a"
            self.count[tag] -= 1
        del self.open[index:]

    def end_head(self, tag: str = "") -> None:
        """Close a head whose end tag is left out, where ``tag`` or text begins the body."""
        if not self.count["head"]:
            return
        inner = {"template"} if tag == "body" else {"template", "noscript", "svg"}  # these may hold other elements
        for i, (name, _) in enumerate(self.open):
            if name == "head":
                if not any(below in inner for below, _ in self.open[i + 1:]):
                    self.pop(i)
                break

    def handle_starttag(self, tag, attrs):
        if self.silent and tag not in IN_HEAD:
            self.end_head(tag)
        if tag not in INLINE:
            self.flush()
            ends = CLOSES_ITSELF.get(tag, "").split()
            for i in range(len(self.open) - 1, -1, -1):
                name = self.open[i][0]
                if name == "p" or name in ends:
                    self.pop(i)
                    break
                if name in LISTS or name not in INLINE and not ends:
                    break
        elif tag == "br":
            self.parts.append(" ")
        if tag not in VOID:
            given = dict(attrs)
            name = tag + "".join("." + (given.get(k) or "") for k in ("id", "class", "role") if given.get(k))
            self.open.append((tag, name))
            self.silent += tag in SILENT
            self.links += tag == "a"
            self.count[tag] += 1

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.flush()
        if not self.count[tag]:
            return
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self.pop(i)
                break
            if tag in INLINE and self.open[i][0] not in INLINE:
                break

    def handle_data(self, data):
        if self.silent and self.open[-1][0] == "head" and data.strip():
            self.end_head()
        if not self.silent:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)


def leaf_blocks(html: str) -> list[tuple[tuple[str, ...], str, float]]:
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.flush()
    return parser.blocks


def within_page(blocks: list[tuple]) -> list[tuple[str, ...]]:
    """The ancestors of all blocks of a page, without those that hold the whole page.

    Forms that hold most of the page's text are layout, and are left out as well.
    """
    in_forms = [any(name.startswith("form") for name in ancestors) for ancestors, *_ in blocks]
    inside = sum(len(b[1]) for b, form in zip(blocks, in_forms, strict=True) if form)
    layout = 2 * inside > sum(len(b[1]) for b in blocks)
    described = [tuple(n for n in b[0] if not n.startswith("form")) if layout and form else b[0] for b, form in zip(blocks, in_forms, strict=True)]
    shared = len(commonprefix([a[:-1] for a in described])) if described else 0
    return [a[shared:] for a in described]


@lru_cache(100_000)
def _names(name: str) -> tuple[str, ...]:
    """The tag of an element and the words of its id and classes."""
    tag, *names = re.split(r"[^a-z0-9]+", re.sub(r"([a-z])([A-Z])", r"\1-\2", name).lower())
    return (tag, *filter(None, names))


def ancestor_features(ancestors: tuple[str, ...]) -> list[str]:
    """Tags and the words of ids and classes, and each of them inside an article."""
    found, inside = set(), False
    for name in ancestors:
        tag, *names = _names(name)
        for feature in [f"<{tag}>", *names]:
            found.add(feature)
            if inside:
                found.add(f"article {feature}")
            found.update({feature[:-1]} if feature.endswith("s") and len(feature) > 3 else ())
        inside = inside or tag in ("article", "main")
    return sorted(found | {f"last {_names(ancestors[-1])[0]}"} if ancestors else found)


def text_features(text: str, linked: float) -> list[str]:
    """Length on a logarithmic scale, final punctuation, links and copyright signs."""
    return [f"length {min(7, (text.count(' ') + 1).bit_length())}", f"stop {text[-1] in '.!?:;\"”»'}",
            f"linked {round(2 * linked)}", f"rights {'©' in text[:40]}"]


class Field:
    """Feature weights in favour of the article label, and transition scores [from][to]."""

    def __init__(self, weights: dict[str, float], steps: list[list[float]]):
        self.weights, self.steps, self.known = weights, steps, {}

    def score(self, ancestors: tuple[str, ...], text: str, linked: float) -> float:
        if ancestors not in self.known:
            if len(self.known) > 100_000:
                self.known.clear()
            self.known[ancestors] = sum(self.weights.get(f, 0.0) for f in ancestor_features(ancestors))
        return self.known[ancestors] + sum(self.weights.get(f, 0.0) for f in text_features(text, linked))

    def decode(self, scores: list[float]) -> list[int]:
        """The best label sequence (Viterbi)."""
        (aa, ab), (ba, bb) = self.steps
        other, article, back = 0.0, 0.0, []
        for i, s in enumerate(scores):
            if i:
                back.append((other + aa < article + ba, other + ab < article + bb))
                other, article = max(other + aa, article + ba), max(other + ab, article + bb)
            article += s
        labels = [int(article > other)] if scores else []
        for step in reversed(back):
            labels.append(int(step[labels[-1]]))
        return labels[::-1]


def train(pages: list[list[Block]], steps: int = 150, rate: float = 0.1, ridge: float = 1e-3) -> Field:
    """Maximise the conditional likelihood of the labels, with forward-backward and Adam."""
    described = [[ancestor_features(a) + text_features(t, linked) for a, (_, t, linked, _) in zip(within_page(page), page, strict=True)]
                 for page in pages]
    names = sorted({f for page in described for block in page for f in block})
    at = {f: i for i, f in enumerate(names)}
    n, longest = len(pages), max(map(len, pages))
    x = np.zeros((longest, n, len(names)), np.float32)
    y, mask = np.zeros((longest, n), int), np.zeros((longest, n), bool)
    for p, page in enumerate(pages):
        for t, block in enumerate(described[p]):
            x[t, p, [at[f] for f in block]] = 1
            y[t, p], mask[t, p] = page[t][3], True
    both = mask[1:] & mask[:-1]
    seen = np.array([[((y[:-1] == a) & (y[1:] == b) & both).sum() for b in (0, 1)] for a in (0, 1)])
    w = np.zeros(len(names) + 4)
    m, v = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        trans = w[-4:].reshape(2, 2)
        emit = np.zeros((longest, n, 2))
        emit[..., 1] = x @ w[:-4].astype(np.float32)
        forward, backward = np.zeros_like(emit), np.zeros_like(emit)
        forward[0] = emit[0]
        for t in range(1, longest):
            new = np.logaddexp.reduce(forward[t - 1][:, :, None] + trans, axis=1) + emit[t]
            forward[t] = np.where(mask[t][:, None], new, forward[t - 1])
        for t in range(longest - 2, -1, -1):
            new = np.logaddexp.reduce(trans + (emit[t + 1] + backward[t + 1])[:, None, :], axis=2)
            backward[t] = np.where(mask[t + 1][:, None], new, 0)
        total = np.logaddexp.reduce(forward[-1], axis=1)
        article = np.exp(forward[..., 1] + backward[..., 1] - total) * mask
        pairs = np.exp(forward[:-1, :, :, None] + trans + (emit[1:] + backward[1:])[:, :, None, :] - total[:, None, None]) * both[..., None, None]
        g = np.r_[np.tensordot((article - y * mask).astype(np.float32), x, 2), (pairs.sum((0, 1)) - seen).ravel()] / n + ridge * w
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return Field(dict(zip(names, w[:-4].tolist(), strict=True)), w[-4:].reshape(2, 2).tolist())


def main_text(html: str, field: Field) -> str:
    """The article of a page, one line per block; empty if there is none."""
    blocks = leaf_blocks(html)
    ancestors = within_page(blocks)
    labels = field.decode([field.score(a, text, linked) for a, (_, text, linked) in zip(ancestors, blocks, strict=True)])
    return "\n".join(text for (_, text, _), label in zip(blocks, labels, strict=True) if label)


def extract(pages: DataFrame, field: Field | None = None) -> DataFrame:
    """(page_id, url, text, n_chars) of every row of ``pages``. A null page is empty.

    Repeated pages give repeated rows. A page without an article, or without any text, has an empty text.
    """
    field = field or train(labelled_pages())

    def read(batches):
        for batch in batches:
            texts = [main_text(h or "", field) for h in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                                              pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    kinds = dict(pages.dtypes)
    return pages.select("page_id", "url", "html").mapInArrow(
        read, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars bigint")
