"""Plan guards: no all-pairs joins or row-at-a-time Python, layout-independent results."""

from __future__ import annotations

import re

import pytest

from oracle import data_dir, differences, rows_of_spark
from quarry.plans import friends, points, quality, ratings, reviews, shop
from quarry.session import cut_lineage

FORBIDDEN = re.compile(r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython")

JOBS = [shop.purchases, shop.large_baskets, shop.frequent_products, shop.extend_itemsets,
        shop.itemset_support, shop.monthly_itemsets, shop.son_candidates,
        shop.itemsets_by_size, shop.basket_itemsets_report, shop.customer_product_suggestions,
        reviews.load_ratings, reviews.member_sets, reviews.lsh_candidate_pairs,
        reviews.exact_similar_business_pairs, reviews.similar_business_pairs,
        reviews.signature_similarity_estimates, reviews.lsh_recall,
        reviews.same_name_listing_overlap, reviews.similar_user_groups,
        ratings.item_pair_correlations, ratings.item_cf_predictions, ratings.baseline_rmse,
        ratings.rating_features, ratings.hybrid_blend, ratings.prediction_accuracy,
        ratings.business_recommendations, ratings.point_in_time_rating_features,
        friends.shortest_path_dag, friends.edge_credits_from_hubs, friends.top_betweenness_edges,
        friends.graph_without_top_edge, friends.community_modularity, friends.community_lists,
        points.mahalanobis_to_clusters, points.route_points, points.label_nmi,
        points.update_summaries, points.cluster_distances, points.absorb_clusters,
        points.bfr_cluster_report, quality.input_quality_report]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def earlier_plans(spark, monkeypatch):
    """Plans of all frames that a job checkpoints; its last plan no longer shows them."""
    frame, plans = type(spark.range(1)), []
    checkpoint = frame.checkpoint

    def noted(df, *args, **options):
        plans.append(plan_of(df))
        return checkpoint(df, *args, **options)

    monkeypatch.setattr(frame, "checkpoint", noted)
    return plans


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_all_pairs_join_or_row_python(spark, earlier_plans, job):
    last = plan_of(job(spark, data_dir("sf0.001")))
    for plan in [*earlier_plans, last]:
        assert not FORBIDDEN.search(plan), FORBIDDEN.search(plan).group(0)


def test_an_all_pairs_join_before_a_checkpoint_is_seen(spark, earlier_plans):
    crossed = cut_lineage(spark.range(3).crossJoin(spark.range(3).withColumnRenamed("id", "other")))
    assert not FORBIDDEN.search(plan_of(crossed))
    assert any(FORBIDDEN.search(plan) for plan in earlier_plans)


LAYOUT_JOBS = [shop.basket_itemsets_report, reviews.exact_similar_business_pairs,
               ratings.item_cf_predictions, friends.connected_components,
               friends.label_propagation_communities, friends.edge_betweenness,
               points.route_points, reviews.encode_user_ids]


@pytest.mark.parametrize("job", LAYOUT_JOBS, ids=[j.__name__ for j in LAYOUT_JOBS])
def test_results_do_not_depend_on_partition_count(spark, job):
    folder = data_dir("sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = rows_of_spark(job(spark, folder))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = rows_of_spark(job(spark, folder))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    # Sums may differ in the last bits with the order of addition.
    assert not differences(few, many)
