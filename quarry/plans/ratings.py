"""Rating prediction jobs: indexes, filtering, boosted trees and the blend.

Training ratings: review lines with stars 1..5, a repeated review_id once,
one rating per (user, business) = mean of its lines. Requests are the
distinct (user_id, business_id) pairs of ``rating_requests``; a request's
truth is the mean of its non-null stars.

Every job takes the folder that holds the tables as ``<name>.parquet``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import recommend as rc
from quarry.session import cut_lineage, stage
from quarry.sources import sinks
from quarry.sources.tables import (distinct_reviews, load_business_profiles, load_ratings, load_requests,
                                   load_reviews, load_user_profiles, request_truth, training_ratings,
                                   valid_stars)


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training ratings: valid stars, a review once, one mean rating per pair."""
    return load_ratings(spark, _path(data_dir, "reviews")).rows.select(
        "user_id", "business_id", "rating")


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested (user_id, business_id) pairs with held-out stars or null."""
    return load_requests(spark, _path(data_dir, "rating_requests"))


@dataclass
class Inputs:
    train: DataFrame
    requests: DataFrame


def _inputs(spark: SparkSession, data_dir: str) -> Inputs:
    return Inputs(stage(training(spark, data_dir)), requests(spark, data_dir))


# ------------------------------------------------------------------ indexes

def user_rating_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's (business_id, rating) history sorted by business."""
    return rc.rating_histories(training(spark, data_dir), "user_id", "business_id")


def business_rating_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each business's (user_id, rating) history sorted by user."""
    return rc.rating_histories(training(spark, data_dir), "business_id", "user_id")


def business_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean training rating and number of raters of every business."""
    return rc.business_stats(training(spark, data_dir))


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean training rating and number of rated businesses of every user."""
    return rc.user_stats(training(spark, data_dir))


# ------------------------------------------------------ collaborative filter

def item_pair_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centred co-rating sums and Pearson correlation of the needed pairs."""
    inp = _inputs(spark, data_dir)
    return rc.item_correlation(inp.train, inp.requests, rc.business_stats(inp.train))


def item_pair_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamped neighbour weights of the needed pairs."""
    inp = _inputs(spark, data_dir)
    stats = stage(rc.business_stats(inp.train))
    return rc.item_weights(rc.item_correlation(inp.train, inp.requests, stats), stats)


def _neighbour_predictions(inp: Inputs) -> DataFrame:
    return rc.cf_neighbourhood(inp.train, inp.requests)


def neighbour_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted mean of the user's other ratings for every open request."""
    return _neighbour_predictions(_inputs(spark, data_dir))


def _cf(inp: Inputs, both_new: float, zero_weight: float) -> DataFrame:
    nb = stage(_neighbour_predictions(inp))
    return rc.cf_predict(inp.train, inp.requests, both_new, zero_weight, neighbourhood=nb)


def cf_branch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of requests decided by each branch of the filtering cascade."""
    cf = _cf(_inputs(spark, data_dir), rc.CF_BOTH_NEW, rc.CF_ZERO_WEIGHT)
    return cf.groupBy("branch").agg(F.count(F.lit(1)).alias("n"))


def item_cf_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item-based filtering prediction of every distinct request."""
    cf = _cf(_inputs(spark, data_dir), rc.CF_BOTH_NEW, rc.CF_ZERO_WEIGHT)
    return cf.select("user_id", "business_id", "prediction")


def _truth(inp: Inputs) -> DataFrame:
    return rc.distinct_requests(inp.requests).join(request_truth(inp.requests),
                                                   ["user_id", "business_id"])


def _write_and_score(pred: DataFrame, inp: Inputs, out_dir: str) -> dict:
    pred = cut_lineage(pred)
    sinks.write_predictions(pred, out_dir)
    return rc.rmse(pred, _truth(inp)).first().asDict()


def run_item_cf_predictions(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write filtering predictions as CSV; return (n, rmse) over labelled pairs."""
    inp = _inputs(spark, data_dir)
    cf = _cf(inp, rc.CF_BOTH_NEW, rc.CF_ZERO_WEIGHT)
    return _write_and_score(cf.select("user_id", "business_id", "prediction"), inp, out_dir)


def baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of the business mean (else the global mean) on labelled requests."""
    inp = _inputs(spark, data_dir)
    global_mean = inp.train.agg(F.avg("rating")).first()[0]
    bs = rc.business_stats(inp.train).select("business_id", F.col("mean").alias("b_mean"))
    pred = (rc.distinct_requests(inp.requests).join(bs, "business_id", "left")
            .select("user_id", "business_id",
                    F.coalesce("b_mean", F.lit(global_mean)).alias("prediction")))
    return rc.rmse(pred, request_truth(inp.requests))


# ------------------------------------------------------------ boosted trees

def _profiles(spark: SparkSession, data_dir: str):
    users = load_user_profiles(spark, _path(data_dir, "user_profiles"))
    businesses = load_business_profiles(spark, _path(data_dir, "business_profiles"))
    return cut_lineage(users), cut_lineage(businesses)


def rating_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four profile features and the label of every distinct request."""
    users, businesses = _profiles(spark, data_dir)
    truth = request_truth(requests(spark, data_dir)).withColumnRenamed("truth", "label")
    return rc.rating_features(truth, users, businesses).select(
        "user_id", "business_id", *rc.FEATURES, "label")


def _fit(spark: SparkSession, data_dir: str, inp: Inputs):
    """(model, users, businesses); the model is None when there is no training row."""
    users, businesses = _profiles(spark, data_dir)
    train_features = cut_lineage(rc.rating_features(inp.train, users, businesses).select(*rc.FEATURES, "rating"))
    if train_features.limit(1).count() == 0:
        return None, users, businesses
    model = rc.fit_rating_model(train_features, label="rating")
    return model, users, businesses


def fit_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted trees summarized: importance of each feature and training RMSE."""
    inp = _inputs(spark, data_dir)
    model, users, businesses = _fit(spark, data_dir, inp)
    schema = "feature string, importance double, train_rmse double, n_train long, n_trees int"
    if model is None:
        return spark.createDataFrame([], schema)
    gbt = model.stages[-1]
    importances = gbt.featureImportances.toArray().tolist()
    scored = rc.model_predict(model, rc.rating_features(inp.train, users, businesses))
    fit = scored.agg(
        F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("rating"), 2))).alias("train_rmse"),
        F.count(F.lit(1)).alias("n_train")).first()
    rows = [(name, float(v), float(fit["train_rmse"]), int(fit["n_train"]), int(gbt.getNumTrees))
            for name, v in zip(rc.FEATURES, importances)]
    return spark.createDataFrame(rows, schema)


def _model_predictions(spark: SparkSession, data_dir: str, inp: Inputs) -> DataFrame:
    model, users, businesses = _fit(spark, data_dir, inp)
    req = rc.distinct_requests(inp.requests)
    if model is None:
        # Nothing to learn from: every request is left without a model score.
        return req.select("user_id", "business_id",
                          F.lit(None).cast("double").alias("prediction"))
    return rc.model_predict(model, rc.rating_features(req, users, businesses)).select(
        "user_id", "business_id", "prediction")


def model_rating_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted-tree prediction of every distinct request."""
    return _model_predictions(spark, data_dir, _inputs(spark, data_dir))


def run_model_rating_predictions(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write model predictions as CSV; return (n, rmse) over labelled pairs."""
    inp = _inputs(spark, data_dir)
    return _write_and_score(_model_predictions(spark, data_dir, inp), inp, out_dir)


# ------------------------------------------------------------------- hybrid

def pair_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training counts behind each request's user and business."""
    inp = _inputs(spark, data_dir)
    return rc.pair_support(inp.train, inp.requests)


def hybrid_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hybrid gate applied with the business's site stars as model score."""
    inp = _inputs(spark, data_dir)
    cf = _cf(inp, rc.HYBRID_BOTH_NEW, rc.HYBRID_ZERO_WEIGHT)
    _, businesses = _profiles(spark, data_dir)
    stand_in = (rc.distinct_requests(inp.requests).join(businesses, "business_id", "left")
                .select("user_id", "business_id",
                        F.coalesce("stars", F.lit(rc.DEFAULT_STARS)).alias("prediction")))
    return rc.hybrid_predict(cf, stand_in, rc.pair_support(inp.train, inp.requests))


def _hybrid(inp: Inputs, model: DataFrame) -> DataFrame:
    support = cut_lineage(rc.pair_support(inp.train, inp.requests))
    # Filtering is costly and counts only where both sides have enough ratings.
    blended = inp.requests.join(
        support.where((F.col("n_user") >= rc.MIN_SUPPORT) & (F.col("n_business") >= rc.MIN_SUPPORT)),
        ["user_id", "business_id"], "left_semi")
    cf = cut_lineage(_cf(Inputs(inp.train, blended), rc.HYBRID_BOTH_NEW, rc.HYBRID_ZERO_WEIGHT))
    return rc.hybrid_predict(cf, model, support)


def hybrid_rating_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend of filtering and boosted trees for every distinct request."""
    inp = _inputs(spark, data_dir)
    out = _hybrid(inp, cut_lineage(_model_predictions(spark, data_dir, inp)))
    return out.select("user_id", "business_id", "prediction", "tier")


def run_hybrid_rating_predictions(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write hybrid predictions as CSV; return (n, rmse) over labelled pairs."""
    inp = _inputs(spark, data_dir)
    out = _hybrid(inp, cut_lineage(_model_predictions(spark, data_dir, inp)))
    return _write_and_score(out.select("user_id", "business_id", "prediction"), inp, out_dir)


def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """(method, n, rmse) of every predictor over the labelled requests.

    Methods: the business-mean baseline, item-based filtering, boosted
    trees and the hybrid blend, all scored on the same distinct pairs.
    """
    inp = _inputs(spark, data_dir)
    truth = _truth(inp)
    cf = cut_lineage(_cf(inp, rc.CF_BOTH_NEW, rc.CF_ZERO_WEIGHT))
    model = cut_lineage(_model_predictions(spark, data_dir, inp))
    hybrid = _hybrid(inp, model)
    global_mean = inp.train.agg(F.avg("rating")).first()[0]
    bs = rc.business_stats(inp.train).select("business_id", F.col("mean").alias("b_mean"))
    baseline = (rc.distinct_requests(inp.requests).join(bs, "business_id", "left")
                .select("user_id", "business_id",
                        F.coalesce("b_mean", F.lit(global_mean)).alias("prediction")))
    scored = [rc.rmse(pred.select("user_id", "business_id", "prediction"), truth)
              .select(F.lit(name).alias("method"), "n", "rmse")
              for name, pred in (("business_mean", baseline), ("item_cf", cf),
                                 ("boosted_trees", model), ("hybrid", hybrid))]
    out = scored[0]
    for part in scored[1:]:
        out = out.unionByName(part)
    return out


# -------------------------------------------------- recommendations, history

def business_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten businesses new to each user, by predicted rating."""
    train = stage(training(spark, data_dir))
    seen = load_reviews(spark, _path(data_dir, "reviews")).select("user_id", "business_id").distinct()
    return rc.recommend_businesses(train, seen, stage(rc.co_rated_weights(train)))


def _reviews_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = load_reviews(spark, _path(data_dir, "reviews")).where(valid_stars(F.col("stars")))
    return rc.history_features(cut_lineage(distinct_reviews(
        reviews.select("review_id", "user_id", "business_id", "review_date", "stars"))))


def point_in_time_rating_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating history of every review's user and business as it stood just before the review."""
    return _reviews_with_history(spark, data_dir).drop("review_date")


def rating_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stars and prediction of the latest year's reviews, by trees trained on all earlier ones."""
    reviews = cut_lineage(_reviews_with_history(spark, data_dir))
    cutoff = F.lit(reviews.agg(F.date_trunc("year", F.max("review_date"))).first()[0]).cast("timestamp_ntz")
    # The trees sample rows for their split points: a fixed layout keeps them the same from run to run.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    past = reviews.where(F.col("review_date") < cutoff).repartition(parts, "review_id").sortWithinPartitions("review_id")
    latest = reviews.where(F.col("review_date") >= cutoff)
    if past.isEmpty():
        return latest.limit(0).select("review_id", F.col("label").alias("stars"), F.col("label").alias("prediction"))
    model = rc.fit_rating_model(past, label="label")
    return rc.model_predict(model, latest).select("review_id", F.col("label").alias("stars"), "prediction")


def run_rating_backtest(spark: SparkSession, data_dir: str) -> dict:
    """Number of predicted reviews, their RMSE, and the RMSE of the mean stars of the earlier reviews."""
    scored = cut_lineage(rating_backtest(spark, data_dir))
    past = _reviews_with_history(spark, data_dir).join(scored, "review_id", "left_anti").agg(F.avg("label")).first()[0]
    error = lambda p: F.sqrt(F.avg(F.pow(p - F.col("stars"), 2)))
    return scored.agg(F.count("*").alias("n"), error(F.col("prediction")).alias("rmse"),
                      error(F.lit(past)).alias("mean_rmse")).first().asDict()


def recommendation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the businesses that users took up in the latest year were recommended, or popular, before it."""
    reviews = stage(load_reviews(spark, _path(data_dir, "reviews")).select(
        "review_id", "user_id", "business_id", "stars", "review_date"))
    cutoff = F.lit(reviews.agg(F.date_trunc("year", F.max("review_date"))).first()[0]).cast("timestamp_ntz")
    past = reviews.where(F.col("review_date") < cutoff)
    pair = ["user_id", "business_id"]
    # The first review of a business tells whether a user already knew it, so one grouping gives both lists.
    met = stage(reviews.groupBy(*pair).agg((F.min("review_date") >= cutoff).alias("is_new")))
    seen, new = (met.where(which).select(*pair) for which in (~F.col("is_new"), F.col("is_new")))
    train = stage(training_ratings(past).rows.select(*pair, "rating"))
    listed = stage(rc.recommend_businesses(train, seen, stage(rc.co_rated_weights(train))))
    hit = lambda found, name: found.select(*pair, F.lit(1).alias(name))
    marked = (new.join(listed.select("user_id").distinct(), "user_id", "left_semi")
              .join(hit(listed, "hit"), pair, "left").join(hit(rc.popular_hits(seen, new), "popular"), pair, "left"))
    return marked.groupBy("user_id").agg(F.count("*").alias("n_new"), F.count("hit").alias("hits"),
                                         F.count("popular").alias("popular_hits"))


def run_recommendation_backtest(spark: SparkSession, data_dir: str) -> dict:
    """Total hits of the recommended and of the popular lists over all users."""
    return recommendation_backtest(spark, data_dir).agg(
        F.sum("hits").alias("hits"), F.sum("popular_hits").alias("popular_hits")).first().asDict()
