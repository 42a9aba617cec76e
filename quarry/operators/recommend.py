"""Rating prediction: item-based collaborative filtering, boosted trees, a blend.

Inputs are a training frame (user_id, business_id, rating), one rating per
pair, and a frame of requested (user_id, business_id) pairs.

Collaborative filtering predicts a rating as the weighted mean of the user's
ratings of every other business j, weighted by the similarity w(b, j) of the
requested business b to j. The weight is the Pearson correlation over users
who rated both, centred on whole-business means, or, when it is undefined,
``1 − |μ_b − μ_j| / 2``; both are clamped to [0, 1]. Pairs with no co-rater
therefore still carry weight, so only the pairs that requests need are
built, never the full business-by-business matrix.

Co-rating sums are added up in blocks of requested businesses (see
:mod:`quarry.operators.meetings`): neither a pair's co-raters nor, for
predictions, the pairs are ever rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.ordering import dense_rank_index, earlier_totals
from quarry.operators.meetings import Meetings, block_count, by_block, flat, packed, stretches, unpacked
from quarry.session import broadcast_if_small, cut_lineage, stage

# Cold-start answers and blend constants of the two recommenders.
CF_BOTH_NEW = 3.0
CF_ZERO_WEIGHT = 0.5
HYBRID_BOTH_NEW = 2.5
HYBRID_ZERO_WEIGHT = 0.0
MIN_SUPPORT = 250
CF_SHARE = 0.05
MODEL_SHARE = 0.95
# Blend for businesses with at least ``heavy_min`` raters, when that tier is on.
HEAVY_CF_SHARE = 0.1
HEAVY_MODEL_SHARE = 0.9
# Feature defaults for a missing profile or field.
DEFAULT_STARS = 2.5
DEFAULT_COUNT = 10.0
FEATURES = ["user_stars", "user_review_count", "business_stars", "business_review_count"]
MODEL_SEED = 42
# Recommendations: co-raters of two neighbours, rated neighbours of a candidate, list length.
MIN_CO_RATERS = 5
MIN_NEIGHBOURS = 3
N_RECOMMENDED = 10
NOISE = 1e-9  # squares and weights up to this count as zero there
PART_WEIGHTS, PART_RATINGS = 4_000_000, 1_000_000  # of candidates and of users that meet in a task
# Co-rating sums smaller than this count as zero (rounding noise of centring).
ZERO_TOLERANCE = 1e-12
# So many business means are sent to every task rather than shuffling the pairs.
MOST_MEANS = 500_000
COARSE = 32  # blocks of requested businesses are so coarse (see block_count)


def rating_histories(train: DataFrame, by: str, other: str) -> DataFrame:
    """(by, history array<struct<other, rating>> sorted by ``other``, n)."""
    return (train.groupBy(by)
            .agg(F.array_sort(F.collect_list(F.struct(F.col(other), F.col("rating"))))
                 .alias("history"))
            .select(by, "history", F.size("history").cast("long").alias("n")))


def business_stats(train: DataFrame) -> DataFrame:
    """(business_id, mean, n): mean rating and number of raters."""
    return train.groupBy("business_id").agg(F.avg("rating").alias("mean"),
                                            F.count(F.lit(1)).alias("n"))


def user_stats(train: DataFrame) -> DataFrame:
    """(user_id, mean, n): mean rating and number of rated businesses."""
    return train.groupBy("user_id").agg(F.avg("rating").alias("mean"),
                                        F.count(F.lit(1)).alias("n"))


def distinct_requests(requests: DataFrame) -> DataFrame:
    return requests.select("user_id", "business_id").distinct()


def open_requests(train: DataFrame, requests: DataFrame) -> DataFrame:
    """Distinct requests whose user and business are known and pair unrated."""
    req = distinct_requests(requests)
    return (req.join(train.select("user_id").distinct(), "user_id", "left_semi")
            .join(train.select("business_id").distinct(), "business_id", "left_semi")
            .join(train.select("user_id", "business_id"), ["user_id", "business_id"],
                  "left_anti"))


def _rated_and_asked(train: DataFrame, pairs: DataFrame, items: DataFrame, blocks: int) -> DataFrame:
    """What each block of businesses needs, packed (user_id, id, rating, asked, other).

    ``id`` and ``rating`` are all ratings of a user who rated a requested business of the block or asks for one, and
    ``asked`` are the latter. Where single pairs are listed, these are ``asked`` and ``other`` instead.
    """
    listed = "business_1" in pairs.columns
    wanted = pairs.select(F.col("business_1" if listed else "business_id").alias("business_id"))
    known = broadcast_if_small(items.join(wanted.distinct().withColumn("hit", F.lit(True)), "business_id", "left").select(
        "business_id", "id", F.when(F.col("hit"), F.col("id") % blocks).alias("to")), MOST_MEANS)
    rows = train.join(known, "business_id").select("user_id", F.struct("id", "rating", "to").alias("rated"), F.lit(None).cast("int").alias("asks"))
    if not listed:
        rows = rows.unionByName(distinct_requests(pairs).dropna().join(known, "business_id").select(
            "user_id", F.lit(None).cast(rows.schema["rated"].dataType).alias("rated"), F.col("id").alias("asks")))
    # A request is open when the user rated other businesses, but not this one.
    lists = (rows.repartition("user_id").groupBy("user_id").agg(F.collect_list("rated").alias("rated"), F.collect_list("asks").alias("asks"))
             .where(F.size("rated") > 0).withColumn("asks", F.array_except("asks", "rated.id"))
             .where(F.size("rated") + F.size("asks") > 1))
    to = F.array_distinct(F.concat(F.filter("rated.to", lambda x: x.isNotNull()), F.transform("asks", lambda x: x % blocks)))
    asked = F.filter("asks", lambda x: x % blocks == F.col("block"))
    none = F.array().cast("array<int>")
    dealt = lists.select("user_id", "rated", "asks", F.explode(to).alias("block")).select(
        "block", F.col("rated.id").alias("id"), F.col("rated.rating").alias("rating"), asked.alias("asked"), none.alias("other"),
        F.when(F.size(asked) > 0, F.col("user_id")).alias("user_id"))
    if listed:
        one, two = (items.select(F.col("business_id").alias(f"business_{i}"), F.col("id").alias(x)) for i, x in ((1, "asked"), (2, "other")))
        dealt = dealt.unionByName(pairs.join(one, "business_1").join(two, "business_2").groupBy("asked").agg(
            F.collect_set("other").alias("other")).select(
            (F.col("asked") % blocks).alias("block"), none.alias("id"), F.array().cast("array<double>").alias("rating"),
            F.array("asked").alias("asked"), "other", F.lit(None).cast("string").alias("user_id")))
    return packed(dealt)


def _numbered(stats: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """(business_id, id) with dense numbers, and the mean rating of each number."""
    items = stage(dense_rank_index(stats.select("business_id", "mean"), ["business_id"], "id")
                  .withColumn("id", F.col("id").cast("int")))
    short = items.select("id", "mean").toArrow()
    return items.select("business_id", "id"), short["mean"].to_numpy()[np.argsort(short["id"].to_numpy())]


def _by_request(rows: pa.Table, block: int, blocks: int, means: np.ndarray):
    """For each requested business of a block: who asks, the businesses needed with it, and their co-rating sums.

    Yields the business, the rows of those who ask, how many businesses each of them needs, these businesses and their
    ratings by who asks; then n_common, num, den_1 and den_2 for each of the latter.
    """
    met = Meetings(rows, block, blocks)
    if "asked" not in met.rows.column_names:
        return
    numbers = lambda lists: flat(lists)[1].to_numpy(zero_copy_only=False)
    c = numbers(met.rows["rating"]) - means[met.ids]
    asked_from, asked = flat(met.rows["asked"])
    asked = asked.to_numpy(zero_copy_only=False)
    other_from, other = flat(met.rows["other"])
    other, ratings = other.to_numpy(zero_copy_only=False), numbers(met.rows["rating"])
    order = np.argsort(asked, kind="stable")
    for at in np.split(order, np.flatnonzero(np.diff(asked[order])) + 1) if len(order) else []:
        one = int(asked[at[0]])
        row = np.searchsorted(asked_from, at, "right") - 1
        if len(other):
            two, rating, length = other[stretches(other_from[row], other_from[row + 1] - other_from[row])], None, None
        else:
            length = met.starts[row + 1] - met.starts[row]
            place = stretches(met.starts[row], length)
            two, rating = met.ids[place], ratings[place]
        found, n, sums = met.of(one, lambda a, b: (c[a] * c[b], c[a] * c[a], c[b] * c[b]))
        if len(found):
            spot = np.minimum(np.searchsorted(found, two), len(found) - 1)
            hit = found[spot] == two
            sums = [np.where(hit, x[spot], 0) for x in (n, *sums)]
        else:
            sums = [np.zeros(len(two), np.int64), *[np.zeros(len(two))] * 3]
        yield one, row, length, two, rating, sums


def item_correlation(train: DataFrame, pairs: DataFrame, stats: DataFrame) -> DataFrame:
    """(business_1, business_2, n_common, num, den_1, den_2, pearson).

    ``pairs`` has (business_1, business_2), or requests (user_id, business_id), which stand for all pairs that their
    predictions need: the requested business with each one that the user rated. Sums run over
    co-raters, centred on whole-business means. Every distinct pair gets a row, with zero sums when no user rated both.
    """
    items, means = _numbered(stats)
    blocks = block_count(train.count(), COARSE)

    def correlate(key, rows):
        found = [(np.zeros(0, np.int32),) * 2 + (np.zeros(0, np.int64),) + (np.zeros(0),) * 3]
        for one, _, _, two, _, sums in _by_request(rows, key[0].as_py(), blocks, means):
            two, once = np.unique(two, return_index=True)
            found.append((np.repeat(np.int32(one), len(two)), two, *[x[once] for x in sums]))
        return pa.table([np.concatenate(x) for x in zip(*found)], ["one", "two", "n_common", "num", "den_1", "den_2"])

    out = _rated_and_asked(train, pairs, items, blocks).groupBy("block").applyInArrow(
        correlate, "one int, two int, n_common long, num double, den_1 double, den_2 double")
    # One short row per business, but a row per pair: only the former should move.
    known = broadcast_if_small(items, MOST_MEANS)
    for i, x in ((1, "one"), (2, "two")):
        out = out.join(known.withColumnsRenamed({"business_id": f"business_{i}", "id": x}), x)
    defined = (F.col("den_1") > ZERO_TOLERANCE) & (F.col("den_2") > ZERO_TOLERANCE)
    return out.select("business_1", "business_2", "n_common", "num", "den_1", "den_2").withColumn(
        "pearson", F.when(defined, F.col("num") / F.sqrt(F.col("den_1") * F.col("den_2"))))


def item_weights(correlations: DataFrame, stats: DataFrame) -> DataFrame:
    """(business_1, business_2, weight): Pearson or mean closeness, in [0, 1]."""
    # One short row per business, but a row per pair: only the former should move.
    means = broadcast_if_small(stats.select("business_id", "mean"), MOST_MEANS)
    m1, m2 = (means.withColumnsRenamed({"business_id": f"business_{i}", "mean": f"mean_{i}"}) for i in (1, 2))
    raw = F.coalesce(F.col("pearson"),
                     F.lit(1.0) - F.abs(F.col("mean_1") - F.col("mean_2")) / 2.0)
    return (correlations.join(m1, "business_1").join(m2, "business_2")
            .select("business_1", "business_2",
                    F.least(F.lit(1.0), F.greatest(F.lit(0.0), raw)).alias("weight")))

# Weight sums up to this are rounding noise and count as zero.
NO_WEIGHT = 1e-12


def neighbour_predict(train: DataFrame, requests: DataFrame, stats: DataFrame) -> DataFrame:
    """(user_id, business_id, prediction, weight_sum, n_neighbours) of every open request (see open_requests).

    Weighted mean over every other business the user rated; null prediction
    when the weights sum to zero. The weights are those of :func:`item_weights`; as
    there are far more of them than ratings, each block adds up its own and returns a row per request.
    """
    items, means = _numbered(stats)
    blocks = block_count(train.count(), COARSE)

    def predict(key, rows):
        users = unpacked(rows)["user_id"].combine_chunks()
        found = [pa.table([pa.array([], kind) for kind in kinds], names)]
        for one, row, length, two, rating, (_, num, den_1, den_2) in _by_request(rows, key[0].as_py(), blocks, means):
            defined = (den_1 > ZERO_TOLERANCE) & (den_2 > ZERO_TOLERANCE)
            pearson = num / np.sqrt(np.where(defined, den_1 * den_2, 1.0))
            weight = np.clip(np.where(defined, pearson, 1.0 - np.abs(means[one] - means[two]) / 2.0), 0.0, 1.0)
            request = np.repeat(np.arange(len(row)), length)
            sums = [np.bincount(request, w, minlength=len(row)) for w in (rating * weight, weight)]
            found.append(pa.table([users.take(pa.array(row)), pa.array(np.repeat(np.int32(one), len(row))),
                                   *map(pa.array, sums), pa.array(length)], names))
        return pa.concat_tables(found)

    names = ["user_id", "id", "num", "weight_sum", "n_neighbours"]
    kinds = [pa.string(), pa.int32(), pa.float64(), pa.float64(), pa.int64()]
    out = _rated_and_asked(train, requests, items, blocks).groupBy("block").applyInArrow(
        predict, "user_id string, id int, num double, weight_sum double, n_neighbours long")
    return out.join(broadcast_if_small(items, MOST_MEANS), "id").select(
        "user_id", "business_id", F.when(F.col("weight_sum") > NO_WEIGHT, F.col("num") / F.col("weight_sum"))
        .alias("prediction"), "weight_sum", "n_neighbours")


def cf_neighbourhood(train: DataFrame, requests: DataFrame) -> DataFrame:
    """Neighbour predictions for every open request (see neighbour_predict)."""
    return neighbour_predict(train, requests, business_stats(train))


def cf_predict(train: DataFrame, requests: DataFrame, both_new: float = CF_BOTH_NEW,
               zero_weight: float = CF_ZERO_WEIGHT,
               neighbourhood: DataFrame | None = None) -> DataFrame:
    """(user_id, business_id, prediction, branch) for every distinct request.

    Branches, first match wins: both_new, new_user (business mean),
    new_business (user mean), rated (the known rating), zero_weight,
    neighbours.
    """
    if neighbourhood is None:
        neighbourhood = cf_neighbourhood(train, requests)
    req = distinct_requests(requests)
    bs = business_stats(train).select("business_id", F.col("mean").alias("b_mean"))
    us = user_stats(train).select("user_id", F.col("mean").alias("u_mean"))
    known = train.select("user_id", "business_id", F.col("rating").alias("known"))
    nb = neighbourhood.select("user_id", "business_id", F.col("prediction").alias("nb_pred"),
                              "weight_sum")
    joined = (req.join(us, "user_id", "left").join(bs, "business_id", "left")
              .join(known, ["user_id", "business_id"], "left")
              .join(nb, ["user_id", "business_id"], "left"))
    no_user, no_biz = F.col("u_mean").isNull(), F.col("b_mean").isNull()
    branch = (F.when(no_user & no_biz, "both_new")
              .when(no_user, "new_user")
              .when(no_biz, "new_business")
              .when(F.col("known").isNotNull(), "rated")
              .when(F.coalesce(F.col("weight_sum"), F.lit(0.0)) <= NO_WEIGHT, "zero_weight")
              .otherwise("neighbours"))
    pred = (F.when(F.col("branch") == "both_new", F.lit(both_new))
            .when(F.col("branch") == "new_user", F.col("b_mean"))
            .when(F.col("branch") == "new_business", F.col("u_mean"))
            .when(F.col("branch") == "rated", F.col("known"))
            .when(F.col("branch") == "zero_weight", F.lit(zero_weight))
            .otherwise(F.col("nb_pred")))
    return (joined.withColumn("branch", branch)
            .select("user_id", "business_id", pred.cast("double").alias("prediction"), "branch"))


def rating_features(pairs: DataFrame, users: DataFrame, businesses: DataFrame) -> DataFrame:
    """Four profile features per pair; 2.5 for a missing star value, 10 for a count.

    ``users`` and ``businesses`` are lookups (id, stars, review_count), one
    row per id. Other columns of ``pairs`` are carried along.
    """
    u = users.select("user_id", F.col("stars").alias("_us"), F.col("review_count").alias("_uc"))
    b = businesses.select("business_id", F.col("stars").alias("_bs"),
                          F.col("review_count").alias("_bc"))
    joined = pairs.join(u, "user_id", "left").join(b, "business_id", "left")
    return (joined
            .withColumn("user_stars", F.coalesce("_us", F.lit(DEFAULT_STARS)).cast("double"))
            .withColumn("user_review_count", F.coalesce("_uc", F.lit(DEFAULT_COUNT)).cast("double"))
            .withColumn("business_stars", F.coalesce("_bs", F.lit(DEFAULT_STARS)).cast("double"))
            .withColumn("business_review_count",
                        F.coalesce("_bc", F.lit(DEFAULT_COUNT)).cast("double"))
            .drop("_us", "_uc", "_bs", "_bc"))


def fit_rating_model(features: DataFrame, label: str = "rating",
                     seed: int = MODEL_SEED) -> PipelineModel:
    """Gradient-boosted regression trees with library defaults and a fixed seed.

    Raises ValueError when there is no row to learn from.
    """
    if features.limit(1).count() == 0:
        raise ValueError("no training rows: boosted trees cannot be fitted")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol=label, predictionCol="prediction",
                       seed=seed)
    return Pipeline(stages=[assembler, gbt]).fit(features.select(*FEATURES, label))


def model_predict(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Model score of every row (unclipped); drops the feature vector."""
    return model.transform(features).drop("features")


def pair_support(train: DataFrame, requests: DataFrame) -> DataFrame:
    """(user_id, business_id, n_business, n_user) for requests with both sides known."""
    bs = business_stats(train).select("business_id", F.col("n").alias("n_business"))
    us = user_stats(train).select("user_id", F.col("n").alias("n_user"))
    return (distinct_requests(requests).join(bs, "business_id").join(us, "user_id")
            .select("user_id", "business_id", "n_business", "n_user"))


def hybrid_predict(cf: DataFrame, model: DataFrame, support: DataFrame,
                   min_support: int = MIN_SUPPORT, heavy_min: int | None = None) -> DataFrame:
    """(user_id, business_id, cf, model, tier, prediction).

    ``cf`` and ``model`` carry (user_id, business_id, prediction); ``cf`` may
    leave out pairs that are not blended. The blend
    ``0.05·cf + 0.95·model`` is used only when both sides have at least
    ``min_support`` training ratings; otherwise the model alone. With
    ``heavy_min``, trusted pairs whose business has at least that many
    raters get ``0.1·cf + 0.9·model`` (tier 'heavy_blend'); off by default.
    """
    c = cf.select("user_id", "business_id", F.col("prediction").alias("cf"))
    m = model.select("user_id", "business_id", F.col("prediction").alias("model"))
    joined = (m.join(c, ["user_id", "business_id"], "left")
              .join(support, ["user_id", "business_id"], "left"))
    trusted = ((F.col("n_user") >= min_support) & (F.col("n_business") >= min_support))
    trusted = F.coalesce(trusted, F.lit(False))
    heavy = F.lit(False) if heavy_min is None else (
        trusted & (F.col("n_business") >= F.lit(heavy_min)))
    tier = F.when(heavy, "heavy_blend").when(trusted, "blend").otherwise("model")
    pred = (F.when(heavy, F.lit(HEAVY_CF_SHARE) * F.col("cf")
                   + F.lit(HEAVY_MODEL_SHARE) * F.col("model"))
            .when(trusted, F.lit(CF_SHARE) * F.col("cf") + F.lit(MODEL_SHARE) * F.col("model"))
            .otherwise(F.col("model")))
    return joined.select("user_id", "business_id", "cf", "model", tier.alias("tier"),
                         pred.alias("prediction"))


def rmse(pred: DataFrame, truth: DataFrame) -> DataFrame:
    """(n, rmse) over pairs with a known truth; truth is (user_id, business_id, truth)."""
    joined = pred.join(truth.where(F.col("truth").isNotNull()), ["user_id", "business_id"])
    return joined.agg(F.count(F.lit(1)).alias("n"),
                      F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("truth"), 2))).alias("rmse"))


def co_rated_weights(train: DataFrame, min_common: int = MIN_CO_RATERS) -> DataFrame:
    """(business_1, business_2, weight) for businesses that at least ``min_common`` users rated both.

    Both orders of a pair are listed; weights up to ``NOISE`` are left out. Co-ratings are
    summed in blocks of businesses, so only pairs with enough of them become rows.
    """
    stats = stage(business_stats(train).where(F.col("n") >= min_common))
    items, means = _numbered(stats)
    known = broadcast_if_small(items, MOST_MEANS)
    rated = train.join(known, "business_id").select("user_id", "id", "rating")
    blocks = block_count(train.count(), COARSE)

    def correlate(key, rows):
        met = Meetings(rows, key[0].as_py(), blocks)
        if not len(met.ids):
            return pa.table([pa.array([], kind) for kind in kinds], names)
        c = flat(met.rows["rating"])[1].to_numpy(zero_copy_only=False) - means[met.ids]
        found = [(np.zeros(0, np.int64),) * 2 + (np.zeros(0),) * 3]
        for one in met.members():
            two, n, sums = met.of(one, lambda a, b: (c[a] * c[b], c[a] * c[a], c[b] * c[b]))
            often = (two > one) & (n >= min_common)
            found.append((np.repeat(np.int64(one), often.sum()), two[often], *[x[often] for x in sums]))
        return pa.table([pa.array(np.concatenate(x)) for x in zip(*found)], names)

    names, kinds = ["one", "two", "num", "den_1", "den_2"], [pa.int64()] * 2 + [pa.float64()] * 3
    sums = by_block(rated, ["user_id"], blocks, ["rating"]).groupBy("block").applyInArrow(
        correlate, "one long, two long, num double, den_1 double, den_2 double")
    one, two = (broadcast_if_small(items.join(stats, "business_id").select(
        F.col("id").alias(x), F.col("business_id").alias(f"business_{i}"), F.col("mean").alias(f"mean_{i}")), MOST_MEANS)
        for i, x in ((1, "one"), (2, "two")))
    pearson = F.when((F.col("den_1") > NOISE) & (F.col("den_2") > NOISE),
                     F.col("num") / F.sqrt(F.col("den_1") * F.col("den_2")))
    weight = F.least(F.lit(1.0), F.coalesce(pearson, F.lit(1.0) - F.abs(F.col("mean_1") - F.col("mean_2")) / 2))
    found = (sums.join(one, "one").join(two, "two").select("business_1", "business_2", weight.alias("weight"))
             .where(F.col("weight") > NOISE))
    both = F.array(F.struct("business_1", "business_2"), F.struct(
        F.col("business_2").alias("business_1"), F.col("business_1").alias("business_2")))
    return found.select(F.explode(both).alias("pair"), "weight").select("pair.*", "weight")


def recommend_businesses(train: DataFrame, seen: DataFrame, weights: DataFrame, k: int = N_RECOMMENDED,
                         min_neighbours: int = MIN_NEIGHBOURS) -> DataFrame:
    """(user_id, rank, business_id, prediction, n_neighbours): each user's ``k`` best new businesses.

    ``seen`` lists (user_id, business_id) pairs that are not new; ``weights`` is that
    of :func:`co_rated_weights`. A candidate needs ``min_neighbours`` neighbours that the user rated.
    Users and candidates are dealt out in parts. Each part of the one meets each of the other in a task, which
    returns the best candidates of its users; the many others are never rows.
    """
    ids = cut_lineage(dense_rank_index(weights.select(F.col("business_1").alias("business_id")).distinct(),
                                       ["business_id"], "id").withColumn("id", F.col("id").cast("int")))
    parts, groups = max(4, weights.count() // PART_WEIGHTS), max(4, train.count() // PART_RATINGS)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    task = F.col("group") * parts + F.col("part")
    known = broadcast_if_small(ids, MOST_MEANS)
    near, new = (known.withColumnsRenamed({"business_id": f"business_{i}", "id": x}) for i, x in ((1, "near"), (2, "new")))
    links = (weights.join(near, "business_1").join(new, "business_2")
             .select("near", "new", "weight", (F.col("new") % parts).alias("part"), every(groups).alias("group"))
             .select("near", "new", "weight", task.alias("block")))
    rated = train.join(known, "business_id").groupBy("user_id").agg(F.collect_list(F.struct("id", "rating")).alias("rated"))
    past = seen.join(known, "business_id").groupBy("user_id").agg(F.collect_list("id").alias("seen"))
    users = rated.join(past, "user_id", "left").select(
        "user_id", F.col("rated.id").alias("id"), F.col("rated.rating").alias("rating"),
        F.coalesce("seen", F.array().cast("array<int>")).alias("seen"),
        F.pmod(F.xxhash64("user_id"), F.lit(groups)).cast("int").alias("group"), every(parts).alias("part")).select("user_id", "id", "rating", "seen", task.alias("block"))

    def best_of(key, links, users):
        part, links, users = key[0].as_py() % parts, unpacked(links), unpacked(users)
        if not links.num_rows or not users.num_rows:
            return pa.table([pa.array([], kind) for kind in (pa.string(), pa.int64(), pa.float64(), pa.int64())], names)
        near, new, weight = (links[x].to_numpy() for x in ("near", "new", "weight"))
        order = np.argsort(near, kind="stable")
        near, new, weight = near[order], new[order] // parts, weight[order]
        (begins, ids), (_, ratings), (seen_from, seen) = (flat(users[x]) for x in ("id", "rating", "seen"))
        ids, ratings, seen = (x.to_numpy(zero_copy_only=False) for x in (ids, ratings, seen))
        width = int(new.max()) + 1 if len(new) else 0
        first, last = np.searchsorted(near, ids), np.searchsorted(near, ids, "right")
        found = [(np.zeros(0, np.int64),) * 2 + (np.zeros(0), np.zeros(0, np.int64))]
        for user in range(len(users) if width else 0):
            own = slice(begins[user], begins[user + 1])
            length = last[own] - first[own]
            place = stretches(first[own], length)
            n = np.bincount(new[place], minlength=width)
            past = seen[seen_from[user]:seen_from[user + 1]]
            n[past[(past % parts == part) & (past // parts < width)] // parts] = 0
            enough = np.flatnonzero(n >= min_neighbours)
            if not len(enough):
                continue
            total = np.bincount(new[place], weight[place], minlength=width)[enough]
            score = np.bincount(new[place], weight[place] * np.repeat(ratings[own], length), minlength=width)[enough] / total
            # Twice as many as needed, in case scores round differently in the final ranking.
            top = np.lexsort((enough, -n[enough], -np.round(score, 9)))[:2 * k]
            found.append((np.repeat(np.int64(user), len(top)), enough[top] * parts + part, score[top], n[enough[top]]))
        user, *rest = (np.concatenate(x) for x in zip(*found))
        return pa.table([users["user_id"].combine_chunks().take(pa.array(user)), *map(pa.array, rest)],
                        names)

    names = ["user_id", "id", "prediction", "n_neighbours"]
    scored = packed(links).groupBy("block").cogroup(packed(users).groupBy("block")).applyInArrow(
        best_of, "user_id string, id long, prediction double, n_neighbours long").join(ids, "id")
    best = Window.partitionBy("user_id").orderBy(
        F.desc(F.round("prediction", 9)), F.desc("n_neighbours"), "business_id")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("user_id", "rank", "business_id", "prediction", "n_neighbours"))


def history_features(reviews: DataFrame) -> DataFrame:
    """Each review's four features as they stood just before it was written, and its stars as ``label``.

    ``reviews`` has distinct (review_id, user_id, business_id, review_date, stars). Means
    and numbers run over strictly earlier reviews of the same user and of the same business; without any, the
    defaults of an unknown profile stand in.
    """
    out = reviews
    for side in ("user", "business"):
        before = earlier_totals(reviews, f"{side}_id", "review_date", "stars")
        out = out.join(before.select(
            f"{side}_id", "review_date",
            F.when(F.col("n") > 0, F.col("total") / F.col("n")).otherwise(DEFAULT_STARS).alias(f"{side}_stars"),
            F.when(F.col("n") > 0, F.col("n")).otherwise(int(DEFAULT_COUNT)).alias(f"{side}_review_count")),
            [f"{side}_id", "review_date"])
    return out.select("review_id", "review_date", *FEATURES, F.col("stars").alias("label"))


def popular_hits(seen: DataFrame, new: DataFrame, k: int = N_RECOMMENDED) -> DataFrame:
    """Rows (user_id, business_id) of ``new`` that are among the ``k`` most popular businesses the user has not seen.

    Popularity is the number of users in ``seen``, ties to the smaller id. A business is on a
    user's list when fewer than ``k`` more popular ones are new to them, so the
    lists themselves are never written out.
    """
    counts = seen.groupBy("business_id").agg((-F.count("*")).alias("less"))
    places = cut_lineage(dense_rank_index(counts, ["less", "business_id"], "place").select("business_id", "place"))
    both = (seen.select("user_id", "business_id", F.lit(1).alias("own"))
            .unionByName(new.select("user_id", "business_id", F.lit(0).alias("own"))).join(places, "business_id"))
    before = Window.partitionBy("user_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return (both.withColumn("known", F.coalesce(F.sum("own").over(before), F.lit(0)))
            .where((F.col("own") == 0) & (F.col("place") - F.col("known") < k)).select("user_id", "business_id"))
