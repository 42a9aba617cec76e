"""Randomized properties against brute force, and independence of layout."""

from __future__ import annotations

import itertools
import math
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.operators import graph as gr
from quarry.operators import itemsets as it
from test_laws import _brute_betweenness

SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

baskets_st = st.lists(st.sets(st.sampled_from("abcdefg"), min_size=1, max_size=6),
                      min_size=1, max_size=25)
edges_st = st.lists(st.tuples(st.integers(0, 11), st.integers(0, 11)), min_size=1, max_size=30)


def _brute_itemsets(baskets, support):
    counts = Counter()
    for b in baskets:
        for k in range(1, len(b) + 1):
            counts.update(itertools.combinations(sorted(b), k))
    return {k: v for k, v in counts.items() if v >= support}


@SETTINGS
@given(baskets=baskets_st, support=st.integers(1, 4))
def test_every_mining_method_is_exact(spark, baskets, support):
    df = spark.createDataFrame([(i, sorted(b)) for i, b in enumerate(baskets)],
                               "key int, items array<string>")
    want = _brute_itemsets(baskets, support)
    shard = F.pmod(F.col("key"), F.lit(3))
    for method in ("fpgrowth", "apriori", "son"):
        got = it.frequent_itemsets(df, support, method=method, shard=shard, n_shards=3)
        assert {tuple(r["items"]): r["support"] for r in got.collect()} == want, method


def _label_vertices(edges):
    return [(f"v{u:02d}", f"v{w:02d}") for u, w in edges]


def _brute_components(adj):
    out = {}
    for v in sorted(adj):
        if v in out:
            continue
        comp, todo = {v}, [v]
        while todo:
            for y in adj[todo.pop()]:
                if y not in comp:
                    comp.add(y)
                    todo.append(y)
        out.update({y: min(comp) for y in comp})
    return out


def _brute_label_propagation(adj, rounds):
    label = {v: v for v in adj}
    for _ in range(rounds):
        nxt = {}
        for v, ns in adj.items():
            counts = Counter(label[n] for n in ns)
            nxt[v] = min(counts, key=lambda lab: (-counts[lab], lab))
        label = nxt
    return label


@SETTINGS
@given(edges=edges_st, parts=st.integers(1, 5))
def test_graph_operators_match_brute_force(spark, edges, parts):
    named = _label_vertices(edges)
    df = spark.createDataFrame(named, "src string, dst string").repartition(parts)
    adj = {}
    for u, w in named:
        if u != w:
            adj.setdefault(u, set()).add(w)
            adj.setdefault(w, set()).add(u)
    simple = gr.canonical_edges(df)
    if not adj:
        assert simple.count() == 0
        return
    got = {r["vertex"]: r["component"] for r in gr.connected_components(simple).collect()}
    assert got == _brute_components(adj)
    bet = {(r["src"], r["dst"]): r["betweenness"] for r in gr.edge_betweenness(simple).collect()}
    want = _brute_betweenness(adj)
    assert bet.keys() == want.keys()
    assert all(math.isclose(bet[e], want[e], rel_tol=1e-9) for e in want)
    lp = {r["vertex"]: r["community"] for r in gr.label_propagation(simple, 3).collect()}
    assert lp == _brute_label_propagation(adj, 3)
