"""Every report job writes its files in the documented layout."""

from __future__ import annotations

import re

from oracle import data_dir
from quarry.plans import friends, points, ratings, reviews, shop


def _lines(folder):
    return "".join(p.read_text() for p in sorted(folder.glob("part-*"))).splitlines()


def test_itemset_report(spark, tmp_path):
    out = shop.run_basket_itemsets_report(spark, data_dir("sf0.001"), str(tmp_path / "r"))
    lines = _lines(tmp_path / "r")
    assert lines[0] == "Candidates:" and "Frequent Itemsets:" in lines
    frequent = lines[lines.index("Frequent Itemsets:") + 1:]
    assert sum(line.count("(") for line in frequent) == out["frequent"]
    assert out["candidates"] >= out["frequent"]


def test_similar_pairs_report(spark, tmp_path):
    counts = reviews.run_similar_business_pairs(spark, data_dir("sf0.01"), str(tmp_path / "s"))
    lines = _lines(tmp_path / "s")
    assert lines[0] == "business_id_1,business_id_2,similarity"
    assert len(lines) - 1 == counts["n_pairs"] <= counts["n_candidates"]
    rows = [tuple(line.split(",")[:2]) for line in lines[1:]]
    assert rows == sorted(rows) and counts["n_collisions"] == 0


def test_graph_reports(spark, tmp_path):
    folder = data_dir("sf0.001")
    n_edges = friends.run_edge_betweenness_report(spark, folder, str(tmp_path / "b"))
    lines = _lines(tmp_path / "b")
    assert len(lines) == n_edges
    pattern = re.compile(r"^\('([^']+)', '([^']+)'\), ([0-9.E-]+)$")
    scores = [float(pattern.match(line).group(3)) for line in lines]
    assert scores == sorted(scores, reverse=True)
    n_comm = friends.run_label_propagation_communities(spark, folder, str(tmp_path / "lp"))
    assert len(_lines(tmp_path / "lp")) == n_comm


def test_prediction_reports(spark, tmp_path):
    scored = ratings.run_item_cf_predictions(spark, data_dir("sf0.001"), str(tmp_path / "p"))
    lines = _lines(tmp_path / "p")
    assert lines[0] == "user_id,business_id,prediction" and scored["n"] > 0
    assert len(lines) - 1 == ratings.requests(spark, data_dir("sf0.001")).select(
        "user_id", "business_id").distinct().count()


def test_cluster_report(spark, tmp_path):
    out = points.run_bfr_cluster_report(spark, data_dir("sf0.001"), str(tmp_path / "c"))
    lines = _lines(tmp_path / "c")
    assert [line.split(":")[0] for line in lines[1:6]] == [f"Round {i}" for i in range(1, 6)]
    ids = [int(line.split(",")[0]) for line in lines[8:]]
    assert ids == sorted(ids) and 0.0 <= out["nmi"] <= 1.0
