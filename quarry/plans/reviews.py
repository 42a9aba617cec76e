"""Jobs over the review site's tables: loaders, id encodings and set similarity.

A business's reviewer set is every user with any review line for it,
whatever the stars; a user's business set likewise. Similarity is Jaccard.
Training ratings (valid stars, one per user-business pair) come from
:func:`quarry.sources.tables.training_ratings`.

Every job takes the folder that holds the tables as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.ordering import dense_rank_index
from quarry.operators import graph as gr
from quarry.operators import similarity as sim
from quarry.operators.coincidence import coinciding_pairs
from quarry.session import stage
from quarry.sources import sinks
from quarry.sources.tables import (BUSINESS_PROFILES_SCHEMA, load_business_profiles as _biz,
                                   load_ratings as _ratings, load_reviews,
                                   load_user_profiles as _users, read_table)

# Users need this many distinct businesses to take part in user similarity.
MIN_USER_BUSINESSES = 5


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review lines with their declared schema."""
    return load_reviews(spark, _path(data_dir, "reviews"))


# ------------------------------------------------------------------ loaders

def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One training rating per (user_id, business_id): mean of valid reviews."""
    return _ratings(spark, _path(data_dir, "reviews")).rows


def load_ratings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of review lines set aside by the rating loader, by reason."""
    return _ratings(spark, _path(data_dir, "reviews")).report


def load_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup of each user's site rating and review count, one row per user."""
    return _users(spark, _path(data_dir, "user_profiles"))


def load_business_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup of each business's site rating and review count."""
    return _biz(spark, _path(data_dir, "business_profiles"))


def entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users, distinct businesses and lines of the review table."""
    return reviews(spark, data_dir).agg(
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("business_id").alias("n_businesses"),
        F.count(F.lit(1)).alias("n_lines"))


def _encode(spark: SparkSession, data_dir: str, col: str) -> DataFrame:
    ids = reviews(spark, data_dir).select(col).distinct()
    return dense_rank_index(ids, [col], "idx").select(col, "idx")


def encode_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense zero-based index of every reviewing user, in id order."""
    return _encode(spark, data_dir, "user_id")


def encode_business_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense zero-based index of every reviewed business, in id order."""
    return _encode(spark, data_dir, "business_id")


# --------------------------------------------------------------- similarity

def business_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """(set_id = business_id, member = user_id), every review line counted."""
    return sim.memberships(reviews(spark, data_dir), "business_id", "user_id")


def user_members(spark: SparkSession, data_dir: str,
                 min_size: int = MIN_USER_BUSINESSES) -> DataFrame:
    """(set_id = user_id, member = business_id) for users with enough businesses."""
    # Repeats, sizes and the choice all need a user's lines in one place, so these move once.
    members = sim.memberships(reviews(spark, data_dir).select("user_id", "business_id").repartition("user_id"),
                              "user_id", "business_id")
    active = (members.groupBy("set_id").agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("n") >= min_size).select("set_id"))
    return members.join(active, "set_id", "left_semi")


def _business_pair_cols(df: DataFrame) -> list:
    return [F.col("id_1").alias("business_id_1"), F.col("id_2").alias("business_id_2")]


def member_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every business with its sorted distinct reviewers and their number."""
    return sim.member_sets(business_members(spark, data_dir)).select(
        F.col("set_id").alias("business_id"), "members", "size")


def minhash_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """210-value seeded min-hash signature of every business's reviewer set."""
    return sim.minhash_signatures(business_members(spark, data_dir)).select(
        F.col("set_id").alias("business_id"), "signature")


def lsh_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """70 bands of three signature values per business."""
    sigs = sim.minhash_signatures(business_members(spark, data_dir))
    return sim.lsh_bands(sigs).select(F.col("set_id").alias("business_id"), "band", "band_key")


def lsh_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business pairs agreeing on at least one whole band.

    Pairs that only agree because different reviewers hash alike are left out.
    """
    members = stage(business_members(spark, data_dir))
    pairs = stage(sim.lsh_candidates(stage(sim.lsh_bands(sim.minhash_signatures(members)))))
    shared = sim.jaccard(pairs, members).where("n_common > 0")
    return shared.select(*_business_pair_cols(shared))


def exact_similar_business_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """All business pairs with reviewer-set Jaccard >= 0.5, exactly."""
    found = sim.exact_similar_pairs(business_members(spark, data_dir))
    return found.select(*_business_pair_cols(found), "similarity", "n_common")


def _similar_businesses(spark: SparkSession, data_dir: str):
    return sim.similar_pairs(business_members(spark, data_dir))


def similar_business_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business pairs found by banded min-hashing with exact Jaccard >= 0.5."""
    found = _similar_businesses(spark, data_dir).found
    return found.select(*_business_pair_cols(found), "similarity")


def run_similar_business_pairs(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write the similar business pairs as sorted CSV; return the counts."""
    search = _similar_businesses(spark, data_dir)
    found = stage(search.found.select(*_business_pair_cols(search.found), "similarity"))
    sinks.write_similar_pairs(found, out_dir)
    return search.counts()


def signature_similarity_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """MinHash estimate next to the exact Jaccard of every similar business pair."""
    members = stage(business_members(spark, data_dir))
    exact = stage(sim.exact_similar_pairs(members, stored=True))
    alike = exact.select(F.explode(F.array("id_1", "id_2")).alias("set_id")).distinct()
    est = sim.estimate_jaccard(exact.select("id_1", "id_2", "similarity"),
                               sim.minhash_signatures(members.join(alike, "set_id", "left_semi")))
    joined = exact.join(est, ["id_1", "id_2"])
    return joined.select(*_business_pair_cols(joined), "estimate", "similarity")


def similar_user_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active user pairs found by banded min-hashing with exact Jaccard >= 0.5."""
    found = sim.similar_pairs(user_members(spark, data_dir)).found
    return found.select(F.col("id_1").alias("user_id_1"), F.col("id_2").alias("user_id_2"),
                        "similarity")


def lsh_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact similar business pairs, pairs found by min-hashing, and recall."""
    members = stage(business_members(spark, data_dir))
    exact = stage(sim.exact_similar_pairs(members, stored=True).select("id_1", "id_2"))
    found = stage(sim.similar_pairs(members, stored=True).found.select("id_1", "id_2"))
    n_exact, n_found = exact.count(), found.count()
    n_hit = found.join(exact, ["id_1", "id_2"], "left_semi").count()
    recall = 1.0 if n_exact == 0 else n_hit / n_exact
    return spark.createDataFrame([(n_exact, n_found, recall)],
                                 "n_exact long, n_found long, recall double")


def _listing_key(col: str):
    return F.lower(F.trim(F.col(col)))


def same_name_listing_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewer overlap of businesses listed twice under one name in one city."""
    profiles = read_table(spark, _path(data_dir, "business_profiles"), BUSINESS_PROFILES_SCHEMA)
    keyed = profiles.select("business_id", _listing_key("name").alias("nk"),
                            _listing_key("city").alias("ck"))
    left, right = keyed.alias("l"), keyed.alias("r")
    pairs = (left.join(right, ["nk", "ck"])
             .where(F.col("l.business_id") < F.col("r.business_id"))
             .select(F.col("l.business_id").alias("id_1"), F.col("r.business_id").alias("id_2")))
    pairs = stage(pairs)
    members = business_members(spark, data_dir)
    sizes = sim.set_sizes(members)
    # Businesses without reviews have empty sets: size 0.
    all_sizes = (profiles.select(F.col("business_id").alias("set_id"))
                 .join(sizes, "set_id", "left")
                 .select("set_id", F.coalesce("size", F.lit(0)).cast("long").alias("size")))
    scored = sim.jaccard(pairs, members, all_sizes)
    return scored.select(*_business_pair_cols(scored), "n_common", "n_union",
                         F.when(F.col("n_union") > 0, F.col("n_common") / F.col("n_union"))
                         .alias("similarity"))


def similar_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of active users linked by exact Jaccard >= 0.5."""
    # Users with five businesses or more that are half alike have at least four in common.
    links = sim.exact_similar_pairs(user_members(spark, data_dir), shared=4)
    edges = stage(links.select(F.col("id_1").alias("src"), F.col("id_2").alias("dst")))
    comps = stage(gr.connected_components(edges))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comps.join(sizes, "component").select(
        F.col("vertex").alias("user_id"), F.col("component").alias("group"), "group_size")


def similar_business_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of businesses linked by reviewer-set Jaccard >= 0.5.

    Second listings of one business share most reviewers, so each group is
    a candidate set of duplicate listings.
    """
    links = sim.exact_similar_pairs(business_members(spark, data_dir))
    edges = stage(links.select(F.col("id_1").alias("src"), F.col("id_2").alias("dst")))
    comps = stage(gr.connected_components(edges))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comps.join(sizes, "component").select(
        F.col("vertex").alias("business_id"), F.col("component").alias("group"), "group_size")


def coordinated_reviewers(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Pairs of users who reviewed three businesses or more within a month of each other, as bought reviews are."""
    visits = reviews(spark, data_dir).select(
        F.col("user_id").alias("id"), F.col("business_id").alias("place"), F.col("review_date").alias("at"))
    found = coinciding_pairs(stage(visits.distinct()), days)
    return found.select(F.col("id_1").alias("user_id_1"), F.col("id_2").alias("user_id_2"),
                        F.col("n_places").alias("n_businesses"), "share")
