"""Every job with reference SQL equals it, on the smallest scale and on the odd tables.

The odd tables repeat rows and keys and carry nulls; jobs whose cost is
dominated by itemset counting run on the smallest scale only.
"""

from __future__ import annotations

import pytest

from oracle import assert_same, data_dir, duck
from quarry.plans import (friends, friends_sql, points, points_sql, quality, quality_sql, ratings,
                          ratings_sql, reviews, reviews_sql, shop, shop_sql)

CASES = [
    (shop.purchases, shop_sql.LOAD_PURCHASES),
    (shop.baskets, shop_sql.BUILD_BASKETS),
    (shop.large_baskets, shop_sql.LARGE_BASKETS),
    (shop.frequent_products, shop_sql.FREQUENT_PRODUCTS),
    (shop.extend_itemsets, shop_sql.EXTEND_ITEMSETS),
    (shop.itemset_support, shop_sql.ITEMSET_SUPPORT),
    (shop.monthly_itemsets, shop_sql.MONTHLY_ITEMSETS),
    (shop.son_candidates, shop_sql.SON_CANDIDATES),
    (shop.itemsets_by_size, shop_sql.ITEMSETS_BY_SIZE),
    (shop.subclass_itemsets, shop_sql.SUBCLASS_ITEMSETS),
    (shop.co_reviewed_businesses, shop_sql.CO_REVIEWED_BUSINESSES),
    (shop.basket_itemsets_report, shop_sql.BASKET_ITEMSETS),
    (shop.product_association_rules, shop_sql.PRODUCT_ASSOCIATION_RULES),
    (shop.customer_product_suggestions, shop_sql.CUSTOMER_PRODUCT_SUGGESTIONS),
    (shop.product_sequences, shop_sql.PRODUCT_SEQUENCES),
    (reviews.coordinated_reviewers, reviews_sql.COORDINATED_REVIEWERS),
    (reviews.load_ratings, reviews_sql.LOAD_RATINGS),
    (reviews.load_user_profiles, reviews_sql.LOAD_USER_PROFILES),
    (reviews.load_business_profiles, reviews_sql.LOAD_BUSINESS_PROFILES),
    (reviews.entity_counts, reviews_sql.ENTITY_COUNTS),
    (reviews.encode_user_ids, reviews_sql.ENCODE_USER_IDS),
    (reviews.encode_business_ids, reviews_sql.ENCODE_BUSINESS_IDS),
    (reviews.member_sets, reviews_sql.MEMBER_SETS),
    (reviews.exact_similar_business_pairs, reviews_sql.EXACT_SIMILAR_BUSINESS_PAIRS),
    (reviews.same_name_listing_overlap, reviews_sql.SAME_NAME_LISTING_OVERLAP),
    (reviews.similar_user_groups, reviews_sql.SIMILAR_USER_GROUPS),
    (reviews.similar_business_groups, reviews_sql.SIMILAR_BUSINESS_GROUPS),
    (ratings.user_rating_histories, ratings_sql.USER_RATING_HISTORIES),
    (ratings.business_rating_histories, ratings_sql.BUSINESS_RATING_HISTORIES),
    (ratings.business_rating_stats, ratings_sql.BUSINESS_RATING_STATS),
    (ratings.user_rating_stats, ratings_sql.USER_RATING_STATS),
    (ratings.item_pair_correlations, ratings_sql.ITEM_PAIR_CORRELATIONS),
    (ratings.item_pair_weights, ratings_sql.ITEM_PAIR_WEIGHTS),
    (ratings.neighbour_predictions, ratings_sql.NEIGHBOUR_PREDICTIONS),
    (ratings.cf_branch_counts, ratings_sql.CF_BRANCH_COUNTS),
    (ratings.item_cf_predictions, ratings_sql.ITEM_CF_PREDICTIONS),
    (ratings.baseline_rmse, ratings_sql.BASELINE_RMSE),
    (ratings.rating_features, ratings_sql.RATING_FEATURES),
    (ratings.pair_support, ratings_sql.PAIR_SUPPORT),
    (ratings.hybrid_blend, ratings_sql.HYBRID_BLEND),
    (ratings.business_recommendations, ratings_sql.BUSINESS_RECOMMENDATIONS),
    (ratings.point_in_time_rating_features, ratings_sql.POINT_IN_TIME_RATING_FEATURES),
    (ratings.recommendation_backtest, ratings_sql.RECOMMENDATION_BACKTEST),
    (friends.community_favourites, friends_sql.COMMUNITY_FAVOURITES),
    (friends.load_friend_edges, friends_sql.LOAD_FRIEND_EDGES),
    (friends.graph_vertices, friends_sql.GRAPH_VERTICES),
    (friends.symmetric_edges, friends_sql.SYMMETRIC_EDGES),
    (friends.vertex_adjacency, friends_sql.VERTEX_ADJACENCY),
    (friends.reachable_from_hubs, friends_sql.REACHABLE_FROM_HUBS),
    (friends.shortest_path_dag, friends_sql.SHORTEST_PATH_DAG),
    (friends.connected_components, friends_sql.CONNECTED_COMPONENTS),
    (friends.community_lists, friends_sql.COMMUNITY_LISTS),
    (friends.label_propagation_communities, friends_sql.LABEL_PROPAGATION_COMMUNITIES),
    (friends.community_modularity, friends_sql.COMMUNITY_MODULARITY),
    (points.load_points, points_sql.LOAD_POINTS),
    (points.label_cluster_summaries, points_sql.LABEL_CLUSTER_SUMMARIES),
    (points.mahalanobis_to_clusters, points_sql.MAHALANOBIS_TO_CLUSTERS),
    (points.route_points, points_sql.ROUTE_POINTS),
    (points.label_nmi, points_sql.LABEL_NMI),
    (points.update_summaries, points_sql.UPDATE_SUMMARIES),
    (points.cluster_distances, points_sql.CLUSTER_DISTANCES),
    (points.absorb_clusters, points_sql.ABSORB_CLUSTERS),
    (quality.input_quality_report, quality_sql.INPUT_QUALITY_REPORT),
]

ODD_SKIPPED = {shop.itemset_support, shop.extend_itemsets, shop.monthly_itemsets,
               shop.son_candidates, shop.subclass_itemsets}


def _id(case):
    return case[0].__name__


@pytest.mark.parametrize("job,sql", CASES, ids=[_id(c) for c in CASES])
def test_smallest_scale(spark, job, sql):
    folder = data_dir("sf0.001")
    assert_same(job(spark, folder), duck(folder), sql)


@pytest.mark.parametrize("job,sql", [c for c in CASES if c[0] not in ODD_SKIPPED],
                         ids=[_id(c) for c in CASES if c[0] not in ODD_SKIPPED])
def test_odd_tables(spark, job, sql):
    folder = data_dir("odd")
    assert_same(job(spark, folder), duck(folder), sql)
