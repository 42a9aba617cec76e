"""Hand-worked cases with answers fixed by the definitions of each operator."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from quarry.operators import clustering as cl
from quarry.operators import graph as gr
from quarry.operators import itemsets as it
from quarry.operators import recommend as rc
from quarry.operators import similarity as sim

SEVEN_EDGES = [("0", "1"), ("0", "2"), ("1", "2"), ("2", "3"), ("3", "4"), ("3", "5"),
               ("3", "6"), ("4", "5"), ("5", "6")]
SEVEN_BETWEENNESS = {("0", "1"): 1.0, ("0", "2"): 5.0, ("1", "2"): 5.0, ("2", "3"): 12.0,
                     ("3", "4"): 4.5, ("3", "5"): 4.0, ("3", "6"): 4.5, ("4", "5"): 1.5,
                     ("5", "6"): 1.5}


@pytest.fixture
def seven(spark):
    return spark.createDataFrame(SEVEN_EDGES, "src string, dst string")


# ------------------------------------------------------------------ itemsets

@pytest.fixture
def five_baskets(spark):
    rows = [(1, ["a", "b", "c"]), (2, ["a", "b", "c"]), (3, ["a", "b"]),
            (4, ["a", "c", "d"]), (5, ["b", "c"])]
    return spark.createDataFrame(rows, "key int, items array<string>")


EXPECTED_ITEMSETS = {("a",): 4, ("b",): 4, ("c",): 4, ("a", "b"): 3, ("a", "c"): 3,
                     ("b", "c"): 3, ("a", "b", "c"): 2}


@pytest.mark.parametrize("method", ["fpgrowth", "apriori", "son"])
def test_frequent_itemsets_all_methods(five_baskets, method):
    got = it.frequent_itemsets(five_baskets, 2, method=method,
                               shard=F.pmod(F.col("key"), F.lit(2)), n_shards=2)
    assert {tuple(r["items"]): r["support"] for r in got.collect()} == EXPECTED_ITEMSETS


def test_basket_filter_counts_repeated_lines(spark):
    lines = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, "a"), (2, "b")],
                                  "key int, item string")
    kept = it.filter_baskets(it.build_baskets(lines, ["key"], "item"), 2)
    assert [r["key"] for r in kept.collect()] == [1]


def test_son_candidates_contain_frequent(five_baskets):
    cands = it.son_candidates(five_baskets, 2, F.pmod(F.col("key"), F.lit(2)), 2)
    got = {tuple(r["items"]) for r in cands.collect()}
    assert set(EXPECTED_ITEMSETS) <= got


# ---------------------------------------------------------------- similarity

@pytest.fixture
def four_sets(spark):
    sets = {"X": [1, 2, 3], "Y": [2, 3, 4], "Z": [1, 2, 3], "W": [3, 9]}
    rows = [(k, str(m)) for k, ms in sets.items() for m in ms]
    rows.append(("X", "1"))  # a repeated membership line changes nothing
    return sim.memberships(spark.createDataFrame(rows, "s string, m string"), "s", "m")


EXPECTED_PAIRS = {("X", "Y"): 0.5, ("X", "Z"): 1.0, ("Y", "Z"): 0.5}


def test_exact_similar_pairs(four_sets):
    got = sim.exact_similar_pairs(four_sets, 0.5)
    assert {(r["id_1"], r["id_2"]): r["similarity"] for r in got.collect()} == EXPECTED_PAIRS


def test_minhash_search_finds_planted_pairs(four_sets):
    search = sim.similar_pairs(four_sets, 0.5)
    assert {(r["id_1"], r["id_2"]): r["similarity"] for r in search.found.collect()} == EXPECTED_PAIRS
    counts = search.counts()
    assert counts["n_pairs"] == 3 and counts["n_collisions"] == 0


def test_large_buckets_keep_every_pair(spark):
    # Made-up bands: one bucket above the size that one task joins, one small.
    n = 1200
    rows = [(f"s{i:04d}", 0, [1, 2, 3]) for i in range(n)] + [("s0000", 1, [4, 5, 6]), ("t", 1, [4, 5, 6])]
    bands = spark.createDataFrame(rows, "set_id string, band int, band_key array<long>")
    pairs = sim.lsh_candidates(bands)
    assert pairs.count() == n * (n - 1) // 2 + 1
    assert pairs.distinct().count() == pairs.count() and pairs.where("id_1 >= id_2").isEmpty()


def test_identical_sets_share_all_bands(four_sets):
    sigs = {r["set_id"]: r["signature"] for r in sim.minhash_signatures(four_sets).collect()}
    assert sigs["X"] == sigs["Z"]
    assert len(sigs["X"]) == sim.N_HASHES


def test_empty_sets_have_no_similarity(spark):
    members = spark.createDataFrame([("A", "u")], "set_id string, member string")
    sizes = spark.createDataFrame([("A", 1), ("B", 0), ("C", 0)], "set_id string, size long")
    pairs = spark.createDataFrame([("A", "B"), ("B", "C")], "id_1 string, id_2 string")
    got = {(r["id_1"], r["id_2"]): (r["n_common"], r["n_union"], r["similarity"])
           for r in sim.jaccard(pairs, members, sizes).collect()}
    assert got == {("A", "B"): (0, 1, 0.0), ("B", "C"): (0, 0, None)}


# ------------------------------------------------------------------- ratings

@pytest.fixture
def small_train(spark):
    rows = [("u1", "A", 5.0), ("u2", "A", 3.0), ("u3", "A", 1.0),
            ("u1", "B", 4.0), ("u2", "B", 2.0), ("u4", "B", 3.0),
            ("u1", "C", 1.0), ("u3", "C", 5.0), ("u5", "C", 3.0),
            ("u4", "D", 4.0)]
    return spark.createDataFrame(rows, "user_id string, business_id string, rating double")


SMALL_REQUESTS = [("u4", "A"), ("u3", "B"), ("u5", "A"), ("u9", "D"), ("u4", "Z"),
                  ("u9", "Z"), ("u1", "A")]


def test_item_weights(spark, small_train):
    stats = rc.business_stats(small_train)
    pairs = spark.createDataFrame([("A", "B"), ("A", "C"), ("B", "C"), ("A", "D"), ("C", "D"),
                                   ("B", "D")], "business_1 string, business_2 string")
    w = rc.item_weights(rc.item_correlation(small_train, pairs, stats), stats)
    got = {(r["business_1"], r["business_2"]): round(r["weight"], 6) for r in w.collect()}
    assert got == {("A", "B"): 0.707107, ("A", "C"): 0.0, ("B", "C"): 0.0, ("A", "D"): 0.5,
                   ("C", "D"): 0.5, ("B", "D"): 0.5}


@pytest.mark.parametrize("both_new,zero_weight,expected", [
    (3.0, 0.5, {("u4", "A"): 3.414214, ("u3", "B"): 1.0, ("u5", "A"): 0.5, ("u9", "D"): 4.0,
                ("u4", "Z"): 3.5, ("u9", "Z"): 3.0, ("u1", "A"): 5.0}),
    (2.5, 0.0, {("u4", "A"): 3.414214, ("u3", "B"): 1.0, ("u5", "A"): 0.0, ("u9", "D"): 4.0,
                ("u4", "Z"): 3.5, ("u9", "Z"): 2.5, ("u1", "A"): 5.0}),
])
def test_cf_cascade(spark, small_train, both_new, zero_weight, expected):
    req = spark.createDataFrame(SMALL_REQUESTS + [("u4", "A")], "user_id string, business_id string")
    got = rc.cf_predict(small_train, req, both_new, zero_weight)
    assert {(r["user_id"], r["business_id"]): round(r["prediction"], 6)
            for r in got.collect()} == expected
    assert got.count() == len(SMALL_REQUESTS)


@pytest.mark.parametrize("n_user,n_business,heavy_min,expected", [
    (249, 250, None, 3.0), (250, 250, None, 3.1), (None, None, None, 3.0),
    (250, 2500, None, 3.1), (250, 2500, 2500, 3.2), (250, 2499, 2500, 3.1)])
def test_hybrid_gate(spark, n_user, n_business, heavy_min, expected):
    cf = spark.createDataFrame([("u", "b", 5.0)], "user_id string, business_id string, prediction double")
    model = spark.createDataFrame([("u", "b", 3.0)],
                                  "user_id string, business_id string, prediction double")
    rows = [] if n_user is None else [("u", "b", n_business, n_user)]
    support = spark.createDataFrame(rows, "user_id string, business_id string, n_business long, n_user long")
    got = rc.hybrid_predict(cf, model, support, heavy_min=heavy_min).first()
    assert math.isclose(got["prediction"], expected)


# --------------------------------------------------------------------- graph

def test_seven_vertex_betweenness(seven):
    got = {(r["src"], r["dst"]): r["betweenness"] for r in gr.edge_betweenness(seven).collect()}
    assert got.keys() == SEVEN_BETWEENNESS.keys()
    for edge, value in SEVEN_BETWEENNESS.items():
        assert math.isclose(got[edge], value)


def test_seven_vertex_betweenness_in_root_batches(seven):
    got = {(r["src"], r["dst"]): r["betweenness"]
           for r in gr.edge_betweenness(seven, root_batch=2).collect()}
    for edge, value in SEVEN_BETWEENNESS.items():
        assert math.isclose(got[edge], value)


@pytest.mark.parametrize("rounds,expected", [(5, "0002323"), (4, "0003232")])
def test_label_propagation_oscillates(seven, rounds, expected):
    got = {r["vertex"]: r["community"] for r in gr.label_propagation(seven, rounds).collect()}
    assert "".join(got[str(i)] for i in range(7)) == expected


def test_components_keep_isolated_vertices(spark, seven):
    cut = spark.createDataFrame([("2", "3")], "src string, dst string")
    verts = gr.vertices(seven).select("vertex")
    comps = gr.connected_components(gr.remove_edges(seven, cut), verts)
    assert {r["vertex"]: r["component"] for r in comps.collect()} == {
        "0": "0", "1": "0", "2": "0", "3": "3", "4": "3", "5": "3", "6": "3"}


def test_components_of_a_long_chain(spark):
    # A path of 40 vertices: the star rounds need far fewer than 40 rounds.
    ids = [f"v{i:02d}" for i in range(40)]
    edges = spark.createDataFrame(list(zip(ids[1:], ids[:-1])), "src string, dst string")
    comps = gr.connected_components(edges)
    assert {r["component"] for r in comps.collect()} == {"v00"}


def test_shortest_path_counts(spark, seven):
    roots = spark.createDataFrame([("0",)], "root string")
    got = {r["vertex"]: (r["depth"], r["n_paths"], r["parents"])
           for r in gr.shortest_paths(seven, roots).collect()}
    assert got["3"] == (2, 1.0, ["2"])
    assert got["5"] == (3, 1.0, ["3"])
    assert got["0"] == (0, 1.0, [])


# ------------------------------------------------------------------ clusters

SQUARE = [(0.0, 0.0), (2.0, 0.0), (0.0, 2.0), (2.0, 2.0)]


def _square_summaries():
    out = []
    for cid, shift in ((0, 0.0), (1, 4.0)):
        pts = [(x + shift, y) for x, y in SQUARE]
        out.append(cl.Summary(cid, 4, [sum(p[0] for p in pts), sum(p[1] for p in pts)],
                              [sum(p[0] ** 2 for p in pts), sum(p[1] ** 2 for p in pts)]))
    return out


def test_square_summary_shape():
    s = _square_summaries()[0]
    assert s.centroid == [1.0, 1.0]
    assert s.sigma == [1.0, 1.0]


@pytest.mark.parametrize("point,expected", [((4.0, 1.0), ("DS", 1)), ((1.0, 4.0), ("RS", -1)),
                                            ((21.0, 1.0), ("RS", -1))])
def test_route_by_mahalanobis(spark, point, expected):
    pts = spark.createDataFrame([(1, list(point))], "point_id long, features array<double>")
    got = cl.route(pts, _square_summaries(), [], 2).first()
    assert (got["kind"], got["cluster_id"]) == expected


def test_far_clusters_do_not_merge():
    owner = cl.merge_clusters(_square_summaries(), 2)
    assert owner == {0: 0, 1: 1}


def test_zero_sigma_matches_only_equal_values(spark):
    flat = cl.Summary(0, 2, [2.0, 4.0], [2.0, 8.0])  # points (1, 2) twice: sigma 0
    pts = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.5])], "point_id long, features array<double>")
    got = {r["point_id"]: r["distance"] for r in cl.point_distances(pts, [flat], 2).collect()}
    assert got == {1: 0.0, 2: None}


def test_nmi_worked_case(spark):
    rows = list(zip([0, 0, 0, 1, 1, 1], [0, 0, 1, 1, -1, -1]))
    got = cl.nmi(spark.createDataFrame(rows, "truth int, pred int")).first()
    assert round(got["nmi"], 6) == 0.515804


def test_boosted_trees_need_training_rows(spark):
    empty = spark.createDataFrame([], "user_stars double, user_review_count double, "
                                      "business_stars double, business_review_count double, "
                                      "rating double")
    with pytest.raises(ValueError):
        rc.fit_rating_model(empty)
