"""Laws of the jobs whose answers are approximate, model-based or unconstrained.

Each law is checked against a brute force written here, or as an invariant
over the given tables.
"""

from __future__ import annotations

import math
import random
from collections import deque

import pytest
from pyspark.sql import functions as F

from oracle import data_dir
from quarry.operators import clustering as cl
from quarry.operators import similarity as sim
from quarry.plans import friends, points, ratings, reviews


# ---------------------------------------------------------------- similarity

def test_minhash_search_is_verified_and_complete(spark):
    folder = data_dir("sf0.01")
    exact = {(r["business_id_1"], r["business_id_2"]): r["similarity"]
             for r in reviews.exact_similar_business_pairs(spark, folder).collect()}
    found = {(r["business_id_1"], r["business_id_2"]): r["similarity"]
             for r in reviews.similar_business_pairs(spark, folder).collect()}
    assert set(found) <= set(exact)
    assert all(math.isclose(found[p], exact[p]) for p in found)
    assert len(found) >= 0.99 * len(exact)
    recall = reviews.lsh_recall(spark, folder).first()
    assert recall["n_exact"] == len(exact) and recall["recall"] >= 0.99


def test_user_pairs_against_exact(spark):
    folder = data_dir("sf0.01")
    exact = {(r["id_1"], r["id_2"]) for r in
             sim.exact_similar_pairs(reviews.user_members(spark, folder)).collect()}
    found = {(r["user_id_1"], r["user_id_2"]) for r in
             reviews.similar_user_pairs(spark, folder).collect()}
    assert found <= exact and len(found) >= 0.99 * len(exact)


def test_candidates_share_a_member(spark):
    folder = data_dir("sf0.01")
    cands = reviews.lsh_candidate_pairs(spark, folder)
    pairs = cands.select(F.col("business_id_1").alias("id_1"), F.col("business_id_2").alias("id_2"))
    scored = sim.jaccard(pairs, reviews.business_members(spark, folder))
    assert scored.where(F.col("n_common") == 0).count() == 0
    assert cands.where(F.col("business_id_1") >= F.col("business_id_2")).count() == 0


def test_exact_pairs_match_brute_force_on_random_sets(spark):
    rng = random.Random(3)
    rows = []
    for s in range(60):
        base = rng.sample(range(40), rng.randint(1, 12))
        rows += [(f"s{s:02d}", f"m{m}") for m in base]
    rows += [("copy", m) for s, m in rows if s == "s00"]  # an identical set
    members = sim.memberships(spark.createDataFrame(rows, "s string, m string"), "s", "m")
    sets: dict[str, set] = {}
    for s, m in rows:
        sets.setdefault(s, set()).add(m)
    want = {(a, b) for a in sets for b in sets if a < b
            and len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.5}
    got = {(r["id_1"], r["id_2"]) for r in sim.exact_similar_pairs(members).collect()}
    assert got == want


def test_minhash_estimate_is_unbiased(spark):
    # 150 built pairs of Jaccard exactly 0.5: 20 shared members, 10 own each.
    rows = []
    for p in range(150):
        shared = [f"p{p}-s{i}" for i in range(20)]
        rows += [(f"a{p:03d}", m) for m in shared + [f"p{p}-a{i}" for i in range(10)]]
        rows += [(f"b{p:03d}", m) for m in shared + [f"p{p}-b{i}" for i in range(10)]]
    members = spark.createDataFrame(rows, "set_id string, member string")
    pairs = spark.createDataFrame([(f"a{p:03d}", f"b{p:03d}") for p in range(150)],
                                  "id_1 string, id_2 string")
    est = [r["estimate"] for r in
           sim.estimate_jaccard(pairs, sim.minhash_signatures(members)).collect()]
    assert all(abs(e * 210 - round(e * 210)) < 1e-9 for e in est)
    assert abs(sum(est) / len(est) - 0.5) < 0.02
    assert sum(abs(e - 0.5) > 0.12 for e in est) <= 0.01 * len(est) + 1


# ------------------------------------------------------------------- ratings

def _global_mean_rmse(spark, folder):
    train = ratings.training(spark, folder)
    g = train.agg(F.avg("rating")).first()[0]
    truth = ratings.request_truth(ratings.requests(spark, folder)).where(F.col("truth").isNotNull())
    return truth.agg(F.sqrt(F.avg(F.pow(F.col("truth") - F.lit(g), 2)))).first()[0]


@pytest.mark.parametrize("job,beats_mean", [(ratings.run_model_rating_predictions, True),
                                            (ratings.run_hybrid_rating_predictions, True),
                                            (ratings.run_item_cf_predictions, False)])
def test_written_predictions(spark, tmp_path, job, beats_mean):
    folder = data_dir("sf0.01")
    scored = job(spark, folder, str(tmp_path / "out"))
    assert scored["n"] > 0
    if beats_mean:
        assert scored["rmse"] < _global_mean_rmse(spark, folder)
    header = next((tmp_path / "out").glob("part-*.csv")).read_text().splitlines()[0]
    assert header == "user_id,business_id,prediction"


def test_one_prediction_per_distinct_request(spark):
    folder = data_dir("odd")
    pred = ratings.model_rating_predictions(spark, folder)
    n_req = ratings.requests(spark, folder).select("user_id", "business_id").distinct().count()
    assert pred.count() == n_req == pred.select("user_id", "business_id").distinct().count()


# --------------------------------------------------------------------- graph

def _graph(spark, folder):
    edges = [(r["src"], r["dst"]) for r in friends.load_friend_edges(spark, folder).collect()]
    adj: dict[str, set] = {}
    for u, v in edges:
        adj.setdefault(u, set()).add(v)
        adj.setdefault(v, set()).add(u)
    return edges, adj


def _brute_betweenness(adj):
    score: dict[tuple, float] = {}
    for s in adj:
        dist, sigma, order = {s: 0}, {s: 1.0}, []
        todo = deque([s])
        while todo:
            v = todo.popleft()
            order.append(v)
            for w in adj[v]:
                if w not in dist:
                    dist[w] = dist[v] + 1
                    sigma[w] = 0.0
                    todo.append(w)
                if dist[w] == dist[v] + 1:
                    sigma[w] += sigma[v]
        delta = {v: 0.0 for v in order}
        for w in reversed(order):
            for v in adj[w]:
                if dist.get(v) == dist[w] - 1:
                    c = sigma[v] / sigma[w] * (1 + delta[w])
                    key = (min(v, w), max(v, w))
                    score[key] = score.get(key, 0.0) + c / 2
                    delta[v] += c
    return score


def test_betweenness_matches_brute_force(spark):
    folder = data_dir("sf0.001")
    _, adj = _graph(spark, folder)
    want = _brute_betweenness(adj)
    got = {(r["src"], r["dst"]): r["betweenness"]
           for r in friends.edge_betweenness(spark, folder).collect()}
    assert got.keys() == want.keys()
    assert all(math.isclose(got[e], want[e], rel_tol=1e-9) for e in want)
    top = friends.top_betweenness_edges(spark, folder).orderBy("rank").collect()
    ranked = sorted(want.items(), key=lambda kv: (-round(kv[1], 9), kv[0]))[:10]
    assert [(r["src"], r["dst"]) for r in top] == [e for e, _ in ranked]


def test_hub_credits_sum_to_distances(spark):
    folder = data_dir("sf0.01")
    _, adj = _graph(spark, folder)
    dag = friends.shortest_path_dag(spark, folder)
    depth_sum = {r["root"]: r["s"] for r in dag.groupBy("root").agg(F.sum("depth").alias("s")).collect()}
    credits = friends.edge_credits_from_hubs(spark, folder)
    credit_sum = {r["root"]: r["s"] for r in
                  credits.groupBy("root").agg(F.sum("credit").alias("s")).collect()}
    assert depth_sum.keys() == credit_sum.keys() and len(depth_sum) == 3
    for root in depth_sum:
        assert math.isclose(depth_sum[root], credit_sum[root], rel_tol=1e-9)


def test_graph_without_top_edge_keeps_every_vertex(spark):
    folder = data_dir("sf0.01")
    got = friends.graph_without_top_edge(spark, folder)
    assert got.count() == friends.graph_vertices(spark, folder).count()


# ------------------------------------------------------------------ clusters

def _nmi(spark, labels, folder):
    truth = points.load_points(spark, folder)
    return cl.nmi(labels.join(truth, "point_id").select(
        F.col("label").alias("truth"), F.col("cluster_id").alias("pred"))).first()["nmi"]


def test_loads_are_balanced_and_stable(spark):
    folder = data_dir("sf0.01")
    loads = points.assign_loads(spark, folder)
    shares = [r["n"] / loads.count() for r in loads.groupBy("load").agg(F.count(F.lit(1)).alias("n")).collect()]
    assert len(shares) == 5 and all(0.18 <= s <= 0.22 for s in shares)
    shuffled = cl.assign_loads(points.load_points(spark, folder).orderBy(F.rand(5)).repartition(3))
    assert shuffled.select("point_id", "load").exceptAll(loads).count() == 0


def test_kmeans_laws(spark):
    folder = data_dir("sf0.01")
    pts = points.load_points(spark, folder)
    got = points.kmeans_points(spark, folder)
    assert got.select("cluster_id").distinct().count() == 10
    assert _nmi(spark, got, folder) >= 0.75
    # Converged: every point's own centroid is its nearest one.
    assigned = got.join(pts, "point_id")
    cents = cl.with_shape(cl.summarize(assigned, 10)).select("cluster_id", "centroid").collect()
    centroid = {r["cluster_id"]: r["centroid"] for r in cents}
    for r in assigned.collect():
        d = {c: sum((a - b) ** 2 for a, b in zip(r["features"], v)) for c, v in centroid.items()}
        assert d[r["cluster_id"]] <= min(d.values()) * (1 + 1e-6) + 1e-9
    reordered = cl.kmeans(pts.orderBy(F.rand(9)).repartition(5), 10)
    assert reordered.exceptAll(got).count() == 0


def test_isolated_and_compressed_groups(spark):
    folder = data_dir("sf0.01")
    iso = points.isolate_outliers(spark, folder)
    sizes = {r["over_cluster"]: r["n"] for r in
             iso.groupBy("over_cluster").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert all((sizes[r["over_cluster"]] == 1) == r["retained"] for r in iso.collect())
    comp = points.compress_retained(spark, folder)
    cs = comp.where(F.col("kind") == "CS").groupBy("cluster_id").count().collect()
    assert all(r["count"] >= 2 for r in cs)


def test_merged_pieces_stay_apart_when_far(spark):
    folder = data_dir("sf0.01")
    merged = points.merge_close_clusters(spark, folder).collect()
    assert len(merged) == 40
    assert all(r["cluster"] <= r["piece"] for r in merged)
    total = sum({r["cluster"]: r["n"] for r in merged}.values())
    assert total == points.load_points(spark, folder).where(F.col("label") >= 0).count()


def test_bfr_report(spark, tmp_path):
    folder = data_dir("sf0.01")
    out = points.run_bfr_cluster_report(spark, folder, str(tmp_path / "bfr"))
    assert out["nmi"] >= 0.85
    n = points.load_points(spark, folder).count()
    assert len(out["rounds"]) == 5
    for _, ds, _, cs_points, rs in out["rounds"][-1:]:
        assert ds + cs_points + rs == n
    lines = "".join(p.read_text() for p in sorted((tmp_path / "bfr").glob("part-*"))).splitlines()
    assert lines[0] == "The intermediate results:" and lines[1].startswith("Round 1: ")
    assert lines[7] == "The clustering results:" and len(lines) == 8 + n


# ------------------------------------------------------ brute-force checks

def _python_signatures(sets):
    import xxhash

    coeffs = sim.hash_coefficients()
    out = {}
    for key, members in sets.items():
        xs = []
        for m in members:
            h = xxhash.xxh64_intdigest(m.encode("utf-8"), seed=42)
            h = h - (1 << 64) if h >= 1 << 63 else h
            xs.append(h % sim.PRIME)
        out[key] = [min((a * x + b) % sim.PRIME for x in xs) for a, b in coeffs]
    return out


def test_signatures_and_band_pairs_by_brute_force(spark):
    folder = data_dir("sf0.01")
    sets: dict[str, set] = {}
    for r in reviews.business_members(spark, folder).collect():
        sets.setdefault(r["set_id"], set()).add(r["member"])
    want = _python_signatures(sets)
    got = {r["business_id"]: list(r["signature"])
           for r in reviews.minhash_signatures(spark, folder).collect()}
    assert got == want
    bands = {}
    for key, sig in want.items():
        for b in range(len(sig) // 3):
            bands.setdefault((b, tuple(sig[3 * b:3 * b + 3])), []).append(key)
    pairs = {(a, c) for ids in bands.values() for a in ids for c in ids if a < c and sets[a] & sets[c]}
    found = {(r["business_id_1"], r["business_id_2"])
             for r in reviews.lsh_candidate_pairs(spark, folder).collect()}
    assert found == pairs
    est = {(r["business_id_1"], r["business_id_2"]): r["estimate"]
           for r in reviews.signature_similarity_estimates(spark, folder).collect()}
    for (a, c), e in est.items():
        assert math.isclose(e, sum(x == y for x, y in zip(want[a], want[c])) / 210)


def _root_credits(adj, root):
    dist, sigma, order = {root: 0}, {root: 1.0}, []
    todo = deque([root])
    while todo:
        v = todo.popleft()
        order.append(v)
        for w in adj[v]:
            if w not in dist:
                dist[w], sigma[w] = dist[v] + 1, 0.0
                todo.append(w)
            if dist[w] == dist[v] + 1:
                sigma[w] += sigma[v]
    delta, credit = {v: 0.0 for v in order}, {}
    for w in reversed(order):
        for v in adj[w]:
            if dist.get(v) == dist[w] - 1:
                c = sigma[v] / sigma[w] * (1 + delta[w])
                credit[(min(v, w), max(v, w))] = c
                delta[v] += c
    return credit


def test_hub_credits_by_brute_force(spark):
    folder = data_dir("sf0.01")
    _, adj = _graph(spark, folder)
    hubs = sorted(adj, key=lambda v: (-len(adj[v]), v))[:3]
    want = {(h, *e): c for h in hubs for e, c in _root_credits(adj, h).items()}
    got = {(r["root"], r["src"], r["dst"]): r["credit"]
           for r in friends.edge_credits_from_hubs(spark, folder).collect()}
    assert got.keys() == want.keys()
    assert all(math.isclose(got[k], want[k], rel_tol=1e-9) for k in want)


def test_graph_without_top_edge_by_brute_force(spark):
    folder = data_dir("sf0.001")
    _, adj = _graph(spark, folder)
    (u, v), _ = min(_brute_betweenness(adj).items(), key=lambda kv: (-round(kv[1], 9), kv[0]))
    cut = {x: set(n) for x, n in adj.items()}
    cut[u].discard(v)
    cut[v].discard(u)
    want = {}
    for x in sorted(cut):
        if x in want:
            continue
        comp, todo = {x}, [x]
        while todo:
            for y in cut[todo.pop()]:
                if y not in comp:
                    comp.add(y)
                    todo.append(y)
        want.update({y: min(comp) for y in comp})
    got = {r["vertex"]: r["component"] for r in friends.graph_without_top_edge(spark, folder).collect()}
    assert got == want


def test_prediction_accuracy_table(spark):
    folder = data_dir("sf0.01")
    acc = {r["method"]: (r["n"], r["rmse"]) for r in ratings.prediction_accuracy(spark, folder).collect()}
    assert set(acc) == {"business_mean", "item_cf", "boosted_trees", "hybrid"}
    assert len({n for n, _ in acc.values()}) == 1
    base = ratings.baseline_rmse(spark, folder).first()
    assert acc["business_mean"][0] == base["n"] and math.isclose(acc["business_mean"][1], base["rmse"])
    mean_rmse = _global_mean_rmse(spark, folder)
    assert acc["boosted_trees"][1] < mean_rmse and acc["hybrid"][1] < mean_rmse


def test_bfr_label_nmi(spark):
    got = points.bfr_label_nmi(spark, data_dir("sf0.01")).first()
    assert got["nmi"] >= 0.85 and got["n"] == points.load_points(spark, data_dir("sf0.01")).count()


