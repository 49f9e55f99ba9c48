"""Graph queries on the outbreak graph built from the sf0.001 tables, against brute force.

The graph is collected once (it is small at this scale) and every query is recomputed by
plain enumeration over its edges, with parallel edges kept as separate edges.
"""

from __future__ import annotations

from collections import Counter, defaultdict, deque

import pytest

from epiweave.plans import outbreak
from epiweave.plans.common import Inputs, outbreak_graph

SEED = "Disease:Influenza"


@pytest.fixture(scope="module")
def graph(spark, sf0001):
    g = outbreak_graph(Inputs(spark, sf0001))
    labels = {r["id"]: r["label"] for r in g.vertices.collect()}
    edges = []
    for r in g.edges.collect():
        edges += [(r["src"], r["dst"], r["type"])] * r["edges"]
    return labels, edges


def _incident(edges, direction, types=None):
    """vertex -> [(edge index, other end)]; a self-loop is one step either way."""
    out = defaultdict(list)
    for i, (a, b, t) in enumerate(edges):
        if types is not None and t not in types:
            continue
        if direction in ("out", "both"):
            out[a].append((i, b))
        if direction == "in" or (direction == "both" and a != b):
            out[b].append((i, a))
    return out


def _walks(edges, seed, max_hops, direction="both", types=None):
    inc = _incident(edges, direction, types)
    found = []

    def rec(v, used, nodes):
        if used:
            found.append((tuple(nodes), tuple(used)))
        if len(used) == max_hops:
            return
        for i, nxt in inc.get(v, ()):
            if i not in used:
                rec(nxt, used + [i], nodes + [nxt])

    rec(seed, [], [seed])
    return found


def test_reachable_outbreak_reports(spark, sf0001, graph):
    labels, edges = graph
    nbrs = defaultdict(set)
    for a, b, _ in edges:
        nbrs[a].add(b)
        nbrs[b].add(a)
    dist, queue = {SEED: 0}, deque([SEED])
    while queue:
        v = queue.popleft()
        for w in nbrs[v]:
            if w not in dist:
                dist[w] = dist[v] + 1
                queue.append(w)
    want = {v[len("DON:"):]: d for v, d in dist.items() if labels.get(v) == "DON" and 1 <= d <= 5}
    got = {r["don_id"]: r["hops"] for r in outbreak.reachable_outbreak_reports(spark, sf0001).collect()}
    assert got == want and want


def test_connected_outbreaks(spark, sf0001, graph):
    labels, edges = graph
    closing = defaultdict(list)
    for j, (a, b, t) in enumerate(edges):
        if t == "OUTBREAK":
            closing[a].append((j, b))
    counts, fewest = Counter(), {}
    for nodes, used in _walks(edges, SEED, 3):
        end = nodes[-1]
        if labels.get(end) != "DON":
            continue
        for j, country in closing[end]:
            if j not in used:
                key = (end[len("DON:"):], country[len("Country:"):])
                counts[key] += 1
                fewest[key] = min(fewest.get(key, 99), len(used))
    want = {k: (n, fewest[k]) for k, n in counts.items()}
    got = {(r["don_id"], r["iso3"]): (r["paths"], r["min_hops"])
           for r in outbreak.connected_outbreaks(spark, sf0001, max_hops=3).collect()}
    assert got == want and want


def test_expand_paths(spark, sf0001, graph):
    _, edges = graph
    want = Counter()
    for nodes, used in _walks(edges, SEED, 2):
        want[(nodes, tuple(edges[i][2] for i in used))] += 1
    got = {(tuple(r["node_path"]), tuple(r["type_path"])): r["paths"]
           for r in outbreak.expand_paths(spark, sf0001, max_hops=2).collect()}
    assert got == dict(want)


def test_related_diseases(spark, sf0001, graph):
    labels, edges = graph
    want = Counter()
    for nodes, _ in _walks(edges, SEED, 2, types={"CONTAINS"}):
        if labels.get(nodes[-1]) == "Disease":
            want[nodes[-1][len("Disease:"):]] += 1
    got = {r["related"]: r["paths"] for r in outbreak.related_diseases(spark, sf0001).collect()}
    assert got == dict(want)


def test_ancestor_paths(spark, sf0001, graph):
    labels, edges = graph
    want = Counter()
    for seed in (v for v, lab in labels.items() if lab == "Serotype"):
        for nodes, _ in _walks(edges, seed, 64, direction="in"):
            if labels.get(nodes[-1]) == "Family":
                want[(seed, nodes, nodes[-1], len(nodes) - 1)] += 1
    got = {(r["seed_id"], tuple(r["node_path"]), r["family_id"], r["hops"]): r["paths"]
           for r in outbreak.ancestor_paths(spark, sf0001).collect()}
    assert got == dict(want) and want


def test_label_scan_degrees(spark, sf0001, graph):
    labels, edges = graph
    deg = Counter()
    for a, b, _ in edges:
        deg[a] += 1
        if b != a:
            deg[b] += 1
    want = {v: deg[v] for v, lab in labels.items() if lab == "Region"}
    got = {r["id"]: r["degree"] for r in outbreak.label_scan(spark, sf0001).collect()}
    assert got == want


def test_parent_taxa(spark, sf0001, graph):
    labels, edges = graph
    want = Counter()
    for a, b, t in edges:
        if t == "CONTAINS" and labels.get(b) == "Serotype":
            want[(b, a, labels.get(a))] += 1
    got = {(r["seed_id"], r["parent_id"], r["parent_label"]): r["edges"]
           for r in outbreak.parent_taxa(spark, sf0001).collect()}
    assert got == dict(want) and want
