"""Incremental BFR clustering with Mahalanobis routing, on Spark.

Points are rows (point_id, features array<double>). A cluster summary is
(cluster_id, n, sum, sumsq): the count and per-dimension sums of
coordinates and of squares, from which centroid and population sigma follow.
Main clusters (DS), mini-clusters (CS) and retained points (RS) follow
Bradley, Fayyad and Reina.

Summaries are few (the main clusters plus the mini-clusters made from the
retained set) and do not grow with the data, so routing collects them and
embeds them in the column expression as a literal array: every point
computes its distances in place, without a join. Points, memberships and
the retained set stay distributed.

Distance is the diagonal Mahalanobis distance ``sqrt(sum(((x - c) / s)^2))``;
a dimension with sigma 0 adds 0 when x equals the centroid there and makes
the distance null (no match) otherwise. A point joins the nearest cluster
strictly within ``2 * sqrt(d)``, ties to the smaller id.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import cut_lineage

N_LOADS = 5
LOAD_SEED = 553
OVERCLUSTER = 5
KMEANS_SEED = 7
KMEANS_MAX_ITER = 300
# Centres that move no further than this have settled: sums that arrive in another order differ
# in their last digits, so a tolerance of zero might never be met.
SETTLED = 1e-9


def threshold(dims: int) -> float:
    """Routing radius 2 * sqrt(d)."""
    return 2.0 * math.sqrt(dims)


def assign_loads(points: DataFrame, n_loads: int = N_LOADS, seed: int = LOAD_SEED) -> DataFrame:
    """Add ``load`` in 1..n: a seeded hash of point_id, independent of row order."""
    return points.withColumn(
        "load", (F.pmod(F.xxhash64(F.lit(seed), F.col("point_id")), F.lit(n_loads)) + 1).cast("int"))


def _canonical(points: DataFrame) -> DataFrame:
    """Fixed layout by point_id, so seeded k-means does not depend on row order."""
    n = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return points.repartition(n, "point_id").sortWithinPartitions("point_id")


def kmeans(points: DataFrame, k: int, seed: int = KMEANS_SEED,
           max_iter: int = KMEANS_MAX_ITER) -> DataFrame:
    """(point_id, cluster_id) by Euclidean k-means (MLlib), run to convergence.

    Returns no rows for an empty input; asks for at most as many clusters
    as there are points.
    """
    n = points.count()
    if n == 0:
        return points.sparkSession.createDataFrame([], "point_id long, cluster_id int")
    data = cut_lineage(_canonical(points.select("point_id", "features"))
                       .withColumn("vec", array_to_vector("features")))
    # Left unpersisted on purpose: MLlib then caches its own vector copy of
    # the input for the iterations.
    while True:
        model = KMeans(k=min(k, n), seed=seed, maxIter=max_iter, tol=SETTLED,
                       featuresCol="vec", predictionCol="cluster_id").fit(data)
        if model.summary.numIter < max_iter:
            break
        # Still moving: the same seed repeats the same path, so go further along it.
        max_iter *= 4
    return model.transform(data).select("point_id", F.col("cluster_id").cast("int"))


def summarize(assigned: DataFrame, dims: int, key: str = "cluster_id") -> DataFrame:
    """(key, n, sum, sumsq) per cluster; one partial aggregate per dimension."""
    x = F.col("features")
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(x[i]).alias(f"s{i}") for i in range(dims)]
    aggs += [F.sum(x[i] * x[i]).alias(f"q{i}") for i in range(dims)]
    return (assigned.groupBy(key).agg(*aggs)
            .select(key, "n",
                    F.array(*[F.col(f"s{i}") for i in range(dims)]).alias("sum"),
                    F.array(*[F.col(f"q{i}") for i in range(dims)]).alias("sumsq")))


def with_shape(summaries: DataFrame) -> DataFrame:
    """Add centroid and population sigma (variance floored at 0)."""
    centroid = F.transform("sum", lambda s: s / F.col("n"))
    sigma = F.zip_with("sumsq", "centroid",
                       lambda q, c: F.sqrt(F.greatest(q / F.col("n") - c * c, F.lit(0.0))))
    return summaries.withColumn("centroid", centroid).withColumn("sigma", sigma)


def add_summaries(a: DataFrame, b: DataFrame, key: str = "cluster_id") -> DataFrame:
    """Sum two summary frames cluster by cluster (either may lack a cluster)."""
    both = a.select(key, "n", "sum", "sumsq").unionByName(b.select(key, "n", "sum", "sumsq"))
    dims_sum = F.aggregate(
        F.collect_list("sum"), F.lit(None).cast("array<double>"),
        lambda acc, v: F.when(acc.isNull(), v).otherwise(F.zip_with(acc, v, lambda p, q: p + q)))
    dims_sq = F.aggregate(
        F.collect_list("sumsq"), F.lit(None).cast("array<double>"),
        lambda acc, v: F.when(acc.isNull(), v).otherwise(F.zip_with(acc, v, lambda p, q: p + q)))
    return both.groupBy(key).agg(F.sum("n").alias("n"), dims_sum.alias("sum"),
                                 dims_sq.alias("sumsq"))


@dataclass
class Summary:
    cluster_id: int
    n: int
    sum: list
    sumsq: list

    @property
    def centroid(self) -> list:
        return [s / self.n for s in self.sum]

    @property
    def sigma(self) -> list:
        return [math.sqrt(max(q / self.n - c * c, 0.0)) for q, c in zip(self.sumsq, self.centroid)]


def collect_summaries(summaries: DataFrame, key: str = "cluster_id") -> list[Summary]:
    """Bring the (few) summaries to the driver, ordered by id."""
    rows = summaries.select(key, "n", "sum", "sumsq").orderBy(key).collect()
    return [Summary(int(r[key]), int(r["n"]), list(r["sum"]), list(r["sumsq"])) for r in rows]


def mahalanobis(x: Column, centroid: Column, sigma: Column, dims: int) -> Column:
    """Diagonal Mahalanobis distance; null when a sigma-0 dimension differs."""
    def term(i):
        diff = x[i] - centroid[i]
        return F.when(sigma[i] == 0, F.when(diff == 0, F.lit(0.0))) \
            .otherwise((diff / sigma[i]) * (diff / sigma[i]))
    total = term(0)
    for i in range(1, dims):
        total = total + term(i)
    return F.sqrt(total)


def _summary_literal(summaries: list[Summary]) -> Column:
    """The summaries as an array<struct<cid, c, s>> literal."""
    if not summaries:
        return F.array().cast("array<struct<cid:int,c:array<double>,s:array<double>>>")
    return F.array(*[
        F.struct(F.lit(s.cluster_id).cast("int").alias("cid"),
                 F.array(*[F.lit(float(v)) for v in s.centroid]).alias("c"),
                 F.array(*[F.lit(float(v)) for v in s.sigma]).alias("s"))
        for s in summaries])


def distances(points: DataFrame, summaries: list[Summary], dims: int) -> Column:
    """array<struct<d, cid>> of a point's distance to every summary."""
    lit = _summary_literal(summaries)
    return F.transform(lit, lambda s: F.struct(
        mahalanobis(F.col("features"), s["c"], s["s"], dims).alias("d"), s["cid"].alias("cid")))


def nearest_within(points: DataFrame, summaries: list[Summary], dims: int,
                   radius: float) -> Column:
    """cluster id of the nearest summary strictly within ``radius``, else null."""
    near = F.filter(distances(points, summaries, dims),
                    lambda e: e["d"].isNotNull() & (e["d"] < F.lit(radius)))
    best = F.array_min(near)
    return best["cid"]


def point_distances(points: DataFrame, summaries: list[Summary], dims: int) -> DataFrame:
    """(point_id, cluster_id, distance) for every point and summary."""
    return (points.select("point_id", F.explode(distances(points, summaries, dims)).alias("e"))
            .select("point_id", F.col("e.cid").alias("cluster_id"), F.col("e.d").alias("distance")))


def route(points: DataFrame, ds: list[Summary], cs: list[Summary], dims: int,
          radius: float | None = None) -> DataFrame:
    """Add kind ('DS', 'CS' or 'RS') and cluster_id (-1 for RS)."""
    if radius is None:
        radius = threshold(dims)
    to_ds = nearest_within(points, ds, dims, radius)
    to_cs = nearest_within(points, cs, dims, radius)
    routed = points.withColumn("_ds", to_ds).withColumn("_cs", to_cs)
    kind = (F.when(F.col("_ds").isNotNull(), "DS").when(F.col("_cs").isNotNull(), "CS")
            .otherwise("RS"))
    cid = F.coalesce(F.col("_ds"), F.col("_cs"), F.lit(-1)).cast("int")
    return routed.withColumn("kind", kind).withColumn("cluster_id", cid).drop("_ds", "_cs")


def isolate_outliers(points: DataFrame, k: int, factor: int = OVERCLUSTER,
                     seed: int = KMEANS_SEED) -> DataFrame:
    """(point_id, over_cluster, retained): over-cluster with factor*k centres;
    points alone in their cluster are retained."""
    over = cut_lineage(kmeans(points, factor * k, seed))
    sizes = over.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("size"))
    return (over.join(sizes, "cluster_id")
            .select("point_id", F.col("cluster_id").alias("over_cluster"),
                    (F.col("size") == 1).alias("retained")))


def compress_retained(retained: DataFrame, k: int, id_base: int, factor: int = OVERCLUSTER,
                      seed: int = KMEANS_SEED) -> DataFrame:
    """(point_id, kind, cluster_id) for retained points.

    Only when more than factor*k points wait: k-means with factor*k centres;
    groups of two or more become mini-clusters numbered from ``id_base``,
    singletons stay retained.
    """
    n = retained.count()
    if n <= factor * k:
        return retained.select("point_id", F.lit("RS").alias("kind"),
                               F.lit(-1).cast("int").alias("cluster_id"))
    groups = cut_lineage(kmeans(retained, factor * k, seed))
    sizes = groups.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("size"))
    grouped = groups.join(sizes, "cluster_id")
    many = F.col("size") >= 2
    return grouped.select(
        "point_id",
        F.when(many, "CS").otherwise("RS").alias("kind"),
        F.when(many, F.col("cluster_id") + F.lit(id_base)).otherwise(F.lit(-1))
        .cast("int").alias("cluster_id"))


def _pair_distance(a: Summary, b: Summary, dims: int) -> float | None:
    """Smaller non-null one-sided distance between two centroids."""
    def one(x: Summary, c: Summary):
        total = 0.0
        for xi, ci, si in zip(x.centroid, c.centroid, c.sigma):
            if si == 0:
                if xi != ci:
                    return None
            else:
                total += ((xi - ci) / si) ** 2
        return math.sqrt(total)
    d1, d2 = one(a, b), one(b, a)
    vals = [d for d in (d1, d2) if d is not None]
    return min(vals) if vals else None


def cluster_distances(summaries: DataFrame, dims: int, key: str = "cluster_id") -> DataFrame:
    """(id_1 < id_2, distance): smaller one-sided distance between centroids.

    Summaries are few: each row meets the others through a literal array of
    all summaries, without a join.
    """
    shaped = with_shape(summaries.select(key, "n", "sum", "sumsq"))
    others = _summary_literal(collect_summaries(summaries, key))
    mine = F.col("centroid"), F.col("sigma")
    pairs = F.transform(
        F.filter(others, lambda o: o["cid"] > F.col(key)),
        lambda o: F.struct(
            o["cid"].alias("id_2"),
            mahalanobis(mine[0], o["c"], o["s"], dims).alias("d12"),
            mahalanobis(o["c"], mine[0], mine[1], dims).alias("d21")))
    rows = shaped.select(F.col(key).cast("int").alias("id_1"), F.explode(pairs).alias("p"))
    d12, d21 = F.col("p.d12"), F.col("p.d21")
    dist = F.when(d12.isNull(), d21).when(d21.isNull(), d12).otherwise(F.least(d12, d21))
    return rows.select("id_1", F.col("p.id_2").alias("id_2"), dist.alias("distance"))


def merge_clusters(summaries: list[Summary], dims: int,
                   radius: float | None = None) -> dict[int, int]:
    """Merge mutually nearest summaries closer than ``radius`` until none are.

    Works on the few mini-cluster summaries; returns a map from every input
    id to the id of its final cluster (the smallest id merged into it).
    """
    if radius is None:
        radius = threshold(dims)
    current = {s.cluster_id: s for s in summaries}
    owner = {s.cluster_id: s.cluster_id for s in summaries}
    while True:
        ids = sorted(current)
        nearest: dict[int, tuple[float, int]] = {}
        for i, a in enumerate(ids):
            for b in ids[i + 1:]:
                d = _pair_distance(current[a], current[b], dims)
                if d is None:
                    continue
                for x, y in ((a, b), (b, a)):
                    if x not in nearest or (d, y) < nearest[x]:
                        nearest[x] = (d, y)
        merges = [(a, nearest[a][1]) for a in ids
                  if a in nearest and nearest[a][0] < radius
                  and nearest.get(nearest[a][1], (None, None))[1] == a and a < nearest[a][1]]
        if not merges:
            return owner
        for a, b in merges:
            sa, sb = current.pop(a), current.pop(b)
            current[a] = Summary(a, sa.n + sb.n, [x + y for x, y in zip(sa.sum, sb.sum)],
                                 [x + y for x, y in zip(sa.sumsq, sb.sumsq)])
            for k, v in owner.items():
                if v == b:
                    owner[k] = a


def nmi(pairs: DataFrame, truth: str = "truth", pred: str = "pred") -> DataFrame:
    """(n, nmi): mutual information over the mean of the two entropies."""
    spark = pairs.sparkSession
    pairs = cut_lineage(pairs.select(truth, pred))
    n = pairs.count()
    empty = spark.createDataFrame([(0, 1.0)], "n long, nmi double")
    if n == 0:
        return empty
    cont = pairs.groupBy(truth, pred).agg(F.count(F.lit(1)).alias("nij"))
    a = pairs.groupBy(truth).agg(F.count(F.lit(1)).alias("ai"))
    b = pairs.groupBy(pred).agg(F.count(F.lit(1)).alias("bj"))
    total = F.lit(float(n))
    mi = (cont.join(a, truth).join(b, pred)
          .agg(F.sum(F.col("nij") / total
                     * F.log(total * F.col("nij") / (F.col("ai") * F.col("bj")))))
          .first()[0])
    ht = a.agg(F.sum(-(F.col("ai") / total) * F.log(F.col("ai") / total))).first()[0]
    hp = b.agg(F.sum(-(F.col("bj") / total) * F.log(F.col("bj") / total))).first()[0]
    denom = (ht + hp) / 2.0
    score = 1.0 if denom <= 1e-15 else max(0.0, min(1.0, mi / denom))
    return spark.createDataFrame([(n, float(score))], "n long, nmi double")
