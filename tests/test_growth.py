"""What jobs keep between their steps grows with the input, not with the pairs that a busy user makes."""

import random
from datetime import datetime
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.operators import itemsets, meetings, recommend, rules, similarity
from quarry.plans import ratings, reviews, shop
from quarry.sources.tables import BUSINESS_PROFILES_SCHEMA, USER_PROFILES_SCHEMA


FEW = 55  # bytes for each review, which goes to up to 19 blocks


@pytest.fixture(scope="module")
def busy_user(spark, tmp_path_factory):
    """Made-up tables: one user rated 80 businesses and asks about 60 others; (folder, number of rows)."""
    folder = str(tmp_path_factory.mktemp("busy"))
    pairs = [("busy", f"b{i:03}") for i in range(80)] + [(f"u{i % 20}", f"b{i * 7 % 140:03}") for i in range(280)]
    lines = [(f"r{i}", user, business, float(1 + i * i % 5), 0, datetime(2020, 1 + i % 12, 1), "") for i, (user, business) in enumerate(pairs)]
    spark.createDataFrame(lines, "review_id string, user_id string, business_id string, stars double, useful int, "
                          "review_date timestamp_ntz, text string").write.parquet(f"{folder}/reviews.parquet")
    asked = [("busy", f"b{i:03}", 3.0) for i in range(80, 140)]
    spark.createDataFrame(asked, "user_id string, business_id string, stars double").write.parquet(f"{folder}/rating_requests.parquet")
    for name, schema in (("user_profiles", USER_PROFILES_SCHEMA), ("business_profiles", BUSINESS_PROFILES_SCHEMA)):
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder, len(lines) + len(asked)


def watch(monkeypatch, *modules):
    """Numbers of rows of whatever the modules keep between steps, as they come."""
    kept = []

    def watched(keep):
        def keep_and_count(df):
            out = keep(df)
            kept.append(out.count())
            return out
        return keep_and_count

    for module in modules:
        for name in {"cut_lineage", "stage"} & set(vars(module)):
            monkeypatch.setattr(module, name, watched(getattr(module, name)))
    return kept


@pytest.mark.parametrize("job", [
    ratings.item_pair_correlations,
    ratings.item_pair_weights,
    ratings.neighbour_predictions,
    ratings.item_cf_predictions,
    ratings.cf_branch_counts,
    ratings.hybrid_blend,
    ratings.prediction_accuracy,
    ratings.hybrid_rating_predictions,
])
def test_pairs_of_a_busy_user_are_not_kept(spark, busy_user, monkeypatch, job):
    folder, n_rows = busy_user
    kept = watch(monkeypatch, ratings, recommend)
    monkeypatch.setattr(recommend, "MIN_SUPPORT", 1)
    assert job(spark, folder).count() > 0
    assert max(kept) <= n_rows


@pytest.fixture(scope="module")
def slightly_alike(spark, tmp_path_factory):
    """Made-up reviews whose users, and businesses, are nearly all a third alike; (folder, number of rows)."""
    folder = str(tmp_path_factory.mktemp("alike"))
    pairs = [(f"u{i}", f"all{j}") for i in range(60) for j in range(3)]
    pairs += [(user, f"own{i}-{j}") for i in range(60) for j in range(3) for user in (f"u{i}", "busy")]
    pairs += [("twin", business) for user, business in pairs if user == "u0"]
    lines = [(f"r{i}", user, business, 3.0, 0, datetime(2020, 1, 1), "") for i, (user, business) in enumerate(pairs)]
    spark.createDataFrame(lines, "review_id string, user_id string, business_id string, stars double, useful int, "
                          "review_date timestamp_ntz, text string").write.parquet(f"{folder}/reviews.parquet")
    return folder, len(lines)


@pytest.mark.parametrize("job", [
    reviews.exact_similar_business_pairs,
    reviews.similar_business_groups,
    reviews.signature_similarity_estimates,
    reviews.lsh_recall,
    reviews.similar_user_pairs,
    reviews.similar_user_groups,
])
def test_pairs_that_are_not_similar_are_not_kept(spark, slightly_alike, monkeypatch, job):
    folder, n_rows = slightly_alike
    kept = watch(monkeypatch, reviews, similarity)
    assert job(spark, folder).count() > 0
    assert max(kept) <= n_rows


@pytest.mark.parametrize("job", [reviews.signature_similarity_estimates, reviews.lsh_recall])
def test_members_are_kept_once(spark, slightly_alike, monkeypatch, job):
    kept = watch(monkeypatch, reviews, similarity)
    job(spark, slightly_alike[0]).collect()
    assert kept.count(max(kept)) == 1


@pytest.fixture(scope="module")
def well_mixed(spark, tmp_path_factory):
    """Made-up tables: 400 users rated 60 of 600 businesses each and ask about another; (folder, number of reviews)."""
    folder, rng = str(tmp_path_factory.mktemp("mixed")), random.Random(7)
    chosen = [(f"user number {u:011}", f"business no {b:010}") for u in range(400) for b in rng.sample(range(600), 61)]
    lines = [(f"review {i:015}", *pair, float(rng.randint(1, 5)), 0, datetime(2019 + i % 2, 1, 1), "") for i, pair in enumerate(chosen) if i % 61]
    # Two businesses, and two users, with the same reviews as each other.
    lines += [(f"twin {i}-{j}", f"guest {i}", f"twin {j}", 3.0, 0, datetime(2019, 1, 1), "") for i in range(12) for j in range(2)]
    lines += [(f"pair {i}-{j}", f"pair {i}", f"business no {j:010}", 3.0, 0, datetime(2019, 1, 1), "") for i in range(2) for j in range(9)]
    spark.createDataFrame(lines, "review_id string, user_id string, business_id string, stars double, useful int, "
                          "review_date timestamp_ntz, text string").write.parquet(f"{folder}/reviews.parquet")
    spark.createDataFrame([(*pair, 3.0) for pair in chosen[::61]], "user_id string, business_id string, stars double").write.parquet(
        f"{folder}/rating_requests.parquet")
    for name, schema in (("user_profiles", USER_PROFILES_SCHEMA), ("business_profiles", BUSINESS_PROFILES_SCHEMA)):
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder, len(lines)


def watch_blocks(monkeypatch, *modules):
    """Bytes of what the modules deal out to blocks, as they come."""
    sent = []

    def watched(deal):
        def deal_and_measure(*args):
            out = deal(*args)
            sent.append(out.toArrow().nbytes)
            return out
        return deal_and_measure

    for module in modules:
        for name in {"by_block", "packed"} & set(vars(module)):
            monkeypatch.setattr(module, name, watched(getattr(module, name)))
    return sent


@pytest.mark.parametrize("job", [
    ratings.neighbour_predictions,
    ratings.hybrid_blend,
    ratings.cf_branch_counts,
    ratings.item_cf_predictions,
    ratings.item_pair_weights,
    ratings.prediction_accuracy,
    ratings.hybrid_rating_predictions,
    reviews.lsh_recall,
    reviews.signature_similarity_estimates,
    reviews.similar_business_groups,
    reviews.similar_user_pairs,
    reviews.similar_user_groups,
    ratings.recommendation_backtest,
])
def test_blocks_get_few_bytes(spark, well_mixed, monkeypatch, job):
    folder, n_rows = well_mixed
    sent = watch_blocks(monkeypatch, recommend, similarity)
    monkeypatch.setattr(recommend, "MIN_SUPPORT", 1)
    assert job(spark, folder).count() > 0
    assert max(sent) <= FEW * n_rows


@pytest.fixture(scope="module")
def reviewers(spark, tmp_path_factory):
    """Made-up reviews of two years: 40 users rated 15 of 30 businesses each."""
    folder, rng = str(tmp_path_factory.mktemp("reviewers")), random.Random(4)
    lines = [(f"r{u}-{b}", f"u{u}", f"b{b}", float(rng.randint(1, 5)), 0, datetime(rng.choice([2019, 2020]), 1, 1), "")
             for u in range(40) for b in rng.sample(range(30), 15)]
    spark.createDataFrame(lines, "review_id string, user_id string, business_id string, stars double, useful int, "
                          "review_date timestamp_ntz, text string").write.parquet(f"{folder}/reviews.parquet")
    return folder


@pytest.mark.parametrize("job", [
    ratings.business_recommendations,
    ratings.recommendation_backtest,
])
def test_recommendations_do_not_depend_on_the_parts(spark, reviewers, monkeypatch, job):
    rounded = lambda: {tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in job(spark, reviewers).collect()}
    whole = rounded()
    monkeypatch.setattr(recommend, "PART_WEIGHTS", 60)
    monkeypatch.setattr(recommend, "PART_RATINGS", 90)
    assert whole and rounded() == whole


def test_suggestions_keep_no_row_per_customer_and_rule(spark, monkeypatch):
    # Made-up histories: 30 customers who satisfy all of 10 rules.
    histories = spark.createDataFrame([(f"c{i}", p) for i in range(30) for p in ("a", "b")], "customer_id string, product_id string")
    found = spark.createDataFrame([(["a", "b"], f"p{i}", i / 10) for i in range(10)],
                                  "antecedent array<string>, consequent string, confidence double")
    kept = watch(monkeypatch, rules)
    got = rules.suggest(histories, found)
    assert {tuple(r) for r in got.collect()} == {(f"c{i}", n, f"p{10 - n}", 1 - n / 10) for i in range(30) for n in range(1, 6)}
    assert max(kept) <= 10


def test_subclasses_leave_only_counts(spark, tmp_path, monkeypatch):
    # Made-up shop lines: 40 customers buy 7 of 8 subclasses each, so nearly every set of these is frequent.
    lines = [("1/2/2020", str(c), f"s{i}", f"p{i}") for c in range(40) for i in range(8) if i != c % 8]
    spark.createDataFrame(lines, "txn_date string, customer_id string, subclass string, product_id string").write.parquet(f"{tmp_path}/purchases.parquet")

    def refuse(*args, **kwargs):
        raise AssertionError("copies most of every basket for each of its items")

    monkeypatch.setattr(itemsets, "FPGrowth", refuse)
    got = {tuple(r["items"]): r["support"] for r in shop.subclass_itemsets(spark, str(tmp_path)).collect()}
    sets = (x for k in range(1, 9) for x in combinations([f"s{i}" for i in range(8)], k))
    assert got == {x: 5 * (8 - len(x)) for x in sets if 5 * (8 - len(x)) >= 8}


def test_a_task_counts_in_few_blocks(spark):
    blocks = 800
    maps = spark.range(blocks * 3).selectExpr(f"id % {blocks} block", "concat('p', id % 3) item")
    spread = itemsets.whole_blocks(maps, blocks * itemsets.BLOCK).withColumn("task", F.spark_partition_id())
    assert spread.groupBy("block").agg(F.count_distinct("task").alias("n")).where("n > 1").isEmpty()
    assert spread.groupBy("task").agg(F.count_distinct("block").alias("n")).agg(F.max("n")).first()[0] <= 4 * itemsets.BLOCKS_AT_ONCE


def test_lines_of_a_user_move_once(spark, slightly_alike, capsys):
    reviews.user_members(spark, slightly_alike[0]).explain()
    moves = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line]
    assert moves and all("hashpartitioning(user_id" in line and "REPARTITION_BY_COL" in line for line in moves)


def test_known_and_new_businesses_come_from_one_grouping(spark, reviewers, monkeypatch, capsys):
    keep = ratings.stage
    monkeypatch.setattr(ratings, "stage", lambda df: df.explain() or keep(df))
    assert ratings.recommendation_backtest(spark, reviewers).count() > 0
    plans = capsys.readouterr().out
    assert "Exchange hashpartitioning" in plans and "LeftAnti" not in plans


def test_blocks_get_only_sets_of_about_their_size(spark, monkeypatch):
    # Made-up sets: 32 of 4 members and 32 of 40, which all share two members; the first two are alike, as are the last two.
    sizes = {f"s{i:02}": 4 if i < 32 else 40 for i in range(64)}
    own = {name: {"s00": "s01", "s63": "s62"}.get(name, name) for name in sizes}
    rows = [(name, f"all{i}" if i < 2 else f"{own[name]}-{i}") for name, size in sizes.items() for i in range(size)]
    sent, deal = [], similarity.by_block

    def deal_and_keep(*args):
        out = deal(*args)
        sent.extend(meetings.unpacked(pa.table({"packed": [r["packed"]]}))["id"].to_pylist() for r in out.collect())
        return out

    monkeypatch.setattr(similarity, "by_block", deal_and_keep)
    members = spark.createDataFrame(rows, "set_id string, member string")
    assert {tuple(r) for r in similarity.exact_similar_pairs(members).collect()} == {("s00", "s01", 4, 4, 1.0), ("s62", "s63", 40, 40, 1.0)}
    assert sent and all(len({i < 32 for i in ids}) == 1 for lists in sent for ids in lists)
    assert similarity.exact_similar_pairs(members.limit(0)).collect() == []


def test_user_groups_with_null_and_repeated_lines(spark, tmp_path):
    # Made-up reviews: two users are alike, another has as many businesses only if nulls or repeats count.
    lines = [(user, f"b{i}") for user in ("u1", "u2") for i in range(5)] + [("u3", f"b{i}") for i in range(4)]
    lines += [("u1", "b0"), ("u3", "b0"), ("u3", None), (None, "b0"), (None, None)]
    spark.createDataFrame(lines, "user_id string, business_id string").write.parquet(f"{tmp_path}/reviews.parquet")
    assert {tuple(r) for r in reviews.similar_user_groups(spark, str(tmp_path)).collect()} == {("u1", "u1", 2), ("u2", "u1", 2)}
