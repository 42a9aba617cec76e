"""Communities of high modularity keep their laws on random graphs; components equal a search."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from quarry.operators.communities import modularity_communities
from quarry.operators.graph import connected_components


def graph(kind):
    rng = random.Random(4)
    name = "v{:03d}".format
    if kind == "groups":
        pairs = [(a, b) for a in range(150) for b in range(a) if rng.random() < (.5 if a // 15 == b // 15 else .01)]
    elif kind == "star":
        pairs = [(70, i) for i in range(120)]
    elif kind == "path":
        pairs = [(i, i + 1) for i in range(120)]
    else:
        pairs = [(rng.randrange(150), rng.randrange(150)) for _ in range(110)]
    return {(name(min(p)), name(max(p))) for p in pairs if p[0] != p[1]}


def components(edges, vertices):
    root = {v: v for v in vertices}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {v: find(v) for v in vertices}


def test_components_of_a_long_path_and_a_star(spark):
    edges = graph("path") | {(f"w{a}", f"w{b}") for a, b in graph("star")}
    found = connected_components(spark.createDataFrame(list(edges), "src string, dst string")).collect()
    assert {r.vertex: r.component for r in found} == components(edges, {v for edge in edges for v in edge})


@pytest.mark.parametrize("kind", ["groups", "sparse"])
def test_laws(spark, kind):
    edges = graph(kind)
    m, degree = len(edges), Counter(v for edge in edges for v in edge)
    # Repeats, both directions and a self-link must not matter.
    rows = [*edges, *[(b, a) for a, b in list(edges)[:9]], ("v001", "v001")]
    links = spark.createDataFrame(rows, "src string, dst string")
    parts = components(edges, degree)
    assert {r.vertex: r.component for r in connected_components(links).collect()} == parts

    found = modularity_communities(links).collect()
    community = {r.vertex: r.community for r in found}
    assert len(found) == len(degree) and set(community) == set(degree)
    assert community == components([e for e in edges if community[e[0]] == community[e[1]]], degree)

    def modularity(of):
        sums = Counter()
        for v, k in degree.items():
            sums[of[v]] += k
        return sum(of[a] == of[b] for a, b in edges) / m - sum((d / 2 / m) ** 2 for d in sums.values())

    q = found[0].q
    assert {r.q for r in found} == {q} and abs(q - modularity(community)) < 1e-9 and q >= modularity(parts) - 1e-9

    sums, between, near = Counter(), Counter(), defaultdict(Counter)
    for v, k in degree.items():
        sums[community[v]] += k
    for a, b in edges:
        near[a][community[b]] += 1
        near[b][community[a]] += 1
        if community[a] != community[b]:
            between[frozenset((community[a], community[b]))] += 1
    assert all(w / m - sums[a] * sums[b] / (2 * m * m) <= 1e-9 for (a, b), w in between.items())
    movable = sum(any((w - near[v][community[v]]) / m - k * (sums[c] - sums[community[v]] + k) / (2 * m * m) > 1e-9
                      for c, w in near[v].items() if c != community[v]) for v, k in degree.items())
    assert movable <= max(1, len(degree) // 100)


def test_no_edges(spark):
    assert modularity_communities(spark.createDataFrame([("a", "a")], "src string, dst string")).collect() == []
