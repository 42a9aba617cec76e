"""History features, the backtest, rules and suggestions on small built tables."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from oracle import data_dir
from quarry.functions.ordering import earlier_totals
from quarry.operators import clustering, itemsets, rules, similarity
from quarry.plans import ratings, shop


def test_totals_before_each_moment_with_a_busy_key(spark):
    rng = random.Random(1)
    rows = [("busy" if rng.random() < .7 else f"k{rng.randrange(9)}", rng.randrange(40), float(rng.randint(1, 5)))
            for _ in range(800)]
    got = earlier_totals(spark.createDataFrame(rows, "key string, t int, value double"), "key", "t", "value", n_ranges=6)
    seen = {(r.key, r.t): (r.total or 0.0, r.n) for r in got.collect()}
    assert seen == {(k, t): (sum(v for a, b, v in rows if a == k and b < t), sum(a == k and b < t for a, b, _ in rows))
                    for k, t, _ in rows}


def test_backtest_beats_the_mean_and_ignores_the_future(spark, tmp_path):
    folder = data_dir("sf0.01")
    scored = {r.review_id: r.prediction for r in ratings.rating_backtest(spark, folder).collect()}
    report = ratings.run_rating_backtest(spark, folder)
    assert report["n"] == len(scored) >= 500 and report["rmse"] < report["mean_rmse"]

    reviews = spark.read.parquet(f"{folder}/reviews.parquet")
    changed = reviews.where("stars between 1 and 5").orderBy(F.desc("review_date")).offset(100).first()
    stars = F.when(F.col("review_id") == changed.review_id, 6 - F.col("stars")).otherwise(F.col("stars"))
    reviews.withColumn("stars", stars).write.parquet(f"{tmp_path}/reviews.parquet")
    again = {r.review_id: r.prediction for r in ratings.rating_backtest(spark, str(tmp_path)).collect()}
    dates = {r.review_id: r.review_date for r in reviews.select("review_id", "review_date").distinct().collect()}
    early = [i for i in scored if dates[i] <= changed.review_date]
    assert len(early) > 400 and all(abs(scored[i] - again[i]) < 1e-9 for i in early)


def test_backtest_without_earlier_years(spark, tmp_path):
    rows = [(f"r{i}", "u", "b", 4.0, 0, dt.datetime(2020, 5, 1 + i), "made up") for i in range(3)]
    spark.createDataFrame(rows, "review_id string, user_id string, business_id string, stars double, useful int, "
                          "review_date timestamp_ntz, text string").write.parquet(f"{tmp_path}/reviews.parquet")
    assert ratings.rating_backtest(spark, str(tmp_path)).collect() == []


def test_itemsets_on_bitmaps_match_a_count_of_all_baskets(spark):
    rng = random.Random(6)
    baskets = [(g, sorted(rng.sample("abcdefgh", rng.randint(1, 6)))) for g in ("x", "y") for _ in range(1500)]
    frame = spark.createDataFrame(baskets, "g string, items array<string>").repartition(3)
    count = lambda g, items: sum(k == g and set(items) <= set(basket) for k, basket in baskets)
    found = {(r.g, tuple(r["items"])): r.support for r in itemsets.apriori(frame, 150, by=["g"]).collect()}
    assert all(count(*key) == n >= 150 for key, n in found.items())
    singles = {(g, (i,)) for g in "xy" for i in "abcdefgh"}
    grown = {(g, (*s, i)) for g, s in found for i in "abcdefgh" if i > s[-1]}
    assert {key for key in singles | grown if count(*key) >= 150} == set(found)
    asked = spark.createDataFrame([("x", ["a", "b"]), ("y", ["c"]), ("x", ["a", "z"])], "g string, items array<string>")
    assert {(r.g, tuple(r["items"])): r.support for r in itemsets.itemset_support(frame, asked, ["g"]).collect()} == {
        ("x", ("a", "b")): count("x", "ab"), ("y", ("c",)): count("y", "c")}


def test_suggestions_match_a_check_of_every_rule(spark):
    rng = random.Random(8)
    history = {f"{c}": set(rng.sample("abcdefghij", rng.randint(1, 7))) for c in range(60)}
    known = {(tuple(sorted(rng.sample("abcdefghij", rng.randint(1, 3)))), rng.choice("abcdefghij")): rng.randint(5, 9) / 10
             for _ in range(40)}
    known = {key: c for key, c in known.items() if key[1] not in key[0]}
    got = rules.suggest(
        spark.createDataFrame([(c, p) for c, ps in history.items() for p in ps], "customer_id string, product_id string"),
        spark.createDataFrame([(list(a), c, s) for (a, c), s in known.items()],
                              "antecedent array<string>, consequent string, confidence double"))
    want = set()
    for customer, products in history.items():
        best = {}
        for (antecedent, product), confidence in known.items():
            if products.issuperset(antecedent) and product not in products:
                best[product] = max(confidence, best.get(product, 0))
        ranked = sorted(best.items(), key=lambda item: (-item[1], item[0]))[:5]
        want |= {(customer, rank, product, c) for rank, (product, c) in enumerate(ranked, 1)}
    assert {tuple(r) for r in got.collect()} == want


def test_sets_that_must_share_two_members(spark):
    rng = random.Random(9)
    rows = []
    for s in range(120):
        base = range(s % 12 * 7, s % 12 * 7 + rng.choice([8, 20, 40, 60]))
        rows += [(f"s{s:03d}", f"m{m}") for m in base if rng.random() < .8]
    members = spark.createDataFrame(rows, "set_id string, member string")
    enough = members.groupBy("set_id").count().where("count >= 5")
    members = members.join(enough, "set_id", "left_semi")
    one, two = ({tuple(r) for r in similarity.exact_similar_pairs(members, shared=n).collect()} for n in (1, 2))
    assert one == two and len(one) > 100


def test_kmeans_settles_on_points_with_rounding_noise(spark):
    rng = random.Random(3)
    points = [(i, [1e6 * (i % 3) + rng.random() / 3 for _ in range(2)]) for i in range(600)]
    got = clustering.kmeans(spark.createDataFrame(points, "point_id long, features array<double>"), 3, max_iter=5)
    assert got.select("cluster_id").distinct().count() == 3


def test_segments_keep_their_laws(spark):
    rows = shop.customer_segments(spark, data_dir("sf0.01")).collect()
    raw = np.array([[r.recency_days, r.n_days, max(r.spend, 0)] for r in rows], float)
    x = np.log1p(raw)
    x = (x - x.mean(0)) / x.std(0)
    segment = np.array([r.segment for r in rows])
    means = np.array([x[segment == s].mean(0) for s in range(1, 6)])
    far = ((x[:, None] - means) ** 2).sum(2)
    own = far[np.arange(len(x)), segment - 1]
    assert (own <= far.min(1) * (1 + 1e-6) + 1e-12).all() and own.sum() <= (x ** 2).sum() / 2
    spend = [np.mean([r.spend for r in rows if r.segment == s]) for s in range(1, 6)]
    assert spend == sorted(spend, reverse=True)
