"""Clustering jobs over the sensor feed's points.

Points are read once per point_id (re-delivered rows are identical) with a
true label (0..9, or -1 for points of no main group) and ten coordinates.
Several jobs use the true groups as ready-made cluster summaries, so each
BFR stage can be checked on its own; the full job clusters from scratch.

Every job takes the folder that holds the tables as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import bfr
from quarry.operators import clustering as cl
from quarry.session import cut_lineage
from quarry.sources import sinks
from quarry.sources.tables import POINT_DIMENSIONS, load_points as _load, load_points_timed

K = 10
DIMS = POINT_DIMENSIONS
# Points measured before this day seed the summaries of update_summaries.
# measured_at has no time zone, so the bound has none either: the split does
# not move with the session's time zone.
SEED_BEFORE = "2017-01-01 00:00:00"
N_PIECES = 4


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per point: point_id, label, ten features."""
    return _load(spark, _path(data_dir, "feature_points")).rows


def load_points_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct points and the number rejected for a wrong feature count."""
    return _load(spark, _path(data_dir, "feature_points")).report


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return cut_lineage(load_points(spark, data_dir))


def assign_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load (1..5) of every point, a seeded function of its id."""
    return cl.assign_loads(load_points(spark, data_dir)).select("point_id", "load")


def kmeans_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten Euclidean k-means clusters over all points."""
    return cl.kmeans(_points(spark, data_dir), K)


def isolate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """First load over-clustered into fifty clusters; lone points are retained."""
    first = cl.assign_loads(_points(spark, data_dir)).where(F.col("load") == 1)
    return cl.isolate_outliers(first, K)


def _label_summaries(points: DataFrame) -> DataFrame:
    grouped = points.where(F.col("label") >= 0).withColumn("cluster_id", F.col("label"))
    return cl.summarize(grouped, DIMS)


def label_cluster_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, sums, centroid and population sigma of every true group."""
    s = cl.with_shape(_label_summaries(load_points(spark, data_dir)))
    return s.select(F.col("cluster_id").cast("int"), "n", "sum", "sumsq", "centroid", "sigma")


def _true_groups(points: DataFrame) -> list:
    return cl.collect_summaries(_label_summaries(points))


def mahalanobis_to_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance of every point to every true group's summary."""
    points = _points(spark, data_dir)
    return cl.point_distances(points, _true_groups(points), DIMS)


def _routed(points: DataFrame) -> DataFrame:
    return cl.route(points, _true_groups(points), [], DIMS)


def route_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest true group within 2*sqrt(10), or retained."""
    return _routed(_points(spark, data_dir)).select("point_id", "kind", "cluster_id")


def label_nmi(spark: SparkSession, data_dir: str) -> DataFrame:
    """NMI of the routed clustering against the true labels."""
    routed = _routed(_points(spark, data_dir))
    return cl.nmi(routed.select(F.col("label").alias("truth"), F.col("cluster_id").alias("pred")))


def update_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeds from early points, later points folded in against frozen seeds."""
    timed = cut_lineage(load_points_timed(spark, _path(data_dir, "feature_points")).rows)
    bound = F.lit(SEED_BEFORE).cast("timestamp_ntz")
    early = timed.where(F.col("measured_at") < bound)
    later = timed.where(~(F.col("measured_at") < bound))
    seeds = cl.collect_summaries(_label_summaries(early))
    routed = cut_lineage(cl.route(later.select("point_id", "features"), seeds, [], DIMS))
    added = cl.summarize(routed.where(F.col("kind") == "DS"), DIMS)
    seed_frame = _label_summaries(early)
    total = cl.add_summaries(seed_frame, added)
    retained = routed.where(F.col("kind") == "RS").count()
    return total.select(F.col("cluster_id").cast("int"), F.col("n").cast("long"), "sum", "sumsq",
                        F.lit(retained).cast("long").alias("n_retained"))


def compress_retained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points no true group accepts, regrouped into mini-clusters."""
    points = _points(spark, data_dir)
    routed = cut_lineage(_routed(points))
    retained = routed.where(F.col("kind") == "RS").select("point_id", "features")
    return cl.compress_retained(retained, K, id_base=0)


def cluster_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smaller one-sided centroid distance between every two true groups."""
    s = _label_summaries(load_points(spark, data_dir))
    return cl.cluster_distances(s, DIMS)


def merge_close_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces (label, point_id mod 4) merged while mutually nearest and close."""
    points = load_points(spark, data_dir).where(F.col("label") >= 0)
    pieces = points.withColumn(
        "piece", F.format_string("%d-%d", F.col("label"), F.pmod("point_id", F.lit(N_PIECES))))
    names = sorted(r["piece"] for r in pieces.select("piece").distinct().collect())
    index = {name: i for i, name in enumerate(names)}
    idx = spark.createDataFrame(list(index.items()), "piece string, cluster_id int")
    summaries = cl.collect_summaries(cl.summarize(pieces.join(F.broadcast(idx), "piece"), DIMS))
    owner = cl.merge_clusters(summaries, DIMS)
    sizes: dict[int, int] = {}
    for s in summaries:
        sizes[owner[s.cluster_id]] = sizes.get(owner[s.cluster_id], 0) + s.n
    rows = [(names[s.cluster_id], names[owner[s.cluster_id]], sizes[owner[s.cluster_id]])
            for s in summaries]
    return spark.createDataFrame(rows, "piece string, cluster string, n long")


def absorb_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odd-id label groups folded into the even-id group that accepts their centroid."""
    points = _points(spark, data_dir)
    even = points.where((F.pmod("point_id", F.lit(2)) == 0) & (F.col("label") >= 0))
    odd = points.where(F.pmod("point_id", F.lit(2)) == 1)
    main = _true_groups(even)
    minis = cl.collect_summaries(
        cl.summarize(odd.withColumn("cluster_id", F.col("label")), DIMS))
    state = bfr.BfrState(K, DIMS, ds=main, cs=minis,
                         members=bfr.MemberLog(spark))
    _, target = bfr.absorb(state)
    rows = [(m.cluster_id, m.n, target.get(m.cluster_id, -1)) for m in minis]
    return spark.createDataFrame(rows, "mini_label int, n long, cluster_id int")


def _bfr(spark: SparkSession, data_dir: str):
    points = _points(spark, data_dir)
    state = bfr.run_loads(points, K, DIMS)
    return points, state


def bfr_cluster_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label of every point after five-load BFR clustering (-1: no main cluster)."""
    points, state = _bfr(spark, data_dir)
    return bfr.labels(state, points)


def bfr_round_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-load counters of the five-load clustering: main-cluster points,
    mini-clusters, mini-cluster points and retained points."""
    _, state = _bfr(spark, data_dir)
    return bfr.rounds_frame(spark, state)


def bfr_label_nmi(spark: SparkSession, data_dir: str) -> DataFrame:
    """NMI of the five-load clustering's labels against the true labels."""
    points, state = _bfr(spark, data_dir)
    labelled = bfr.labels(state, points).join(points, "point_id")
    return cl.nmi(labelled.select(F.col("label").alias("truth"),
                                  F.col("cluster_id").alias("pred")))


def run_bfr_cluster_report(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write round counters and point labels; return the NMI against labels."""
    points, state = _bfr(spark, data_dir)
    result = cut_lineage(bfr.labels(state, points))
    sinks.write_cluster_report(bfr.rounds_frame(spark, state), result, out_dir)
    scored = cl.nmi(result.join(points, "point_id").select(
        F.col("label").alias("truth"), F.col("cluster_id").alias("pred")))
    return {"rounds": state.rounds, **scored.first().asDict()}
