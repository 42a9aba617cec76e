"""BFR clustering as a Structured Streaming job.

Each micro-batch of arriving points is one load of :mod:`quarry.operators.bfr`.
Until more than ``overcluster * k`` points have arrived they are buffered;
the first batch that passes that mark seeds the main clusters from the
buffer. A point_id delivered again is ignored: each batch is joined to the ids in the
saved memberships, so no ids are held in memory between batches.

State lives in ``state_dir``. Memberships are appended once per round
under ``members/r=<round>`` and never rewritten. Each committed batch has a
folder ``v=<batch_id>`` with the summaries, the maps of renamed
mini-cluster ids, the retained points, the buffer and the round counters
as Parquet, plus a ``commit`` marker written last.
A batch whose marker exists is skipped, so a replay after a failure never
counts a batch twice, and a restarted query resumes from the newest
committed version. ``state_dir`` must be a shared folder on a cluster.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators import bfr
from quarry.operators import clustering as cl
from quarry.session import cut_lineage

SUMMARY_SCHEMA = "cluster_id int, n long, sum array<double>, sumsq array<double>"
MAP_SCHEMA = "seq int, round int, old int, kind string, new int"
ROUND_SCHEMA = "round int, ds_points long, cs_clusters long, cs_points long, rs_points long"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def committed_versions(spark: SparkSession, state_dir: str) -> list[int]:
    """Batch ids with a complete saved state, ascending."""
    if not _exists(spark, state_dir):
        return []
    fs, p = _fs(spark, state_dir)
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("v=") and _exists(spark, f"{state_dir}/{name}/commit"):
            out.append(int(name[2:]))
    return sorted(out)


def _save_summaries(spark: SparkSession, rows: list, path: str) -> None:
    data = [(s.cluster_id, s.n, [float(x) for x in s.sum], [float(x) for x in s.sumsq])
            for s in rows]
    spark.createDataFrame(data, SUMMARY_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)


def _load_summaries(spark: SparkSession, path: str) -> list:
    return [cl.Summary(r["cluster_id"], r["n"], list(r["sum"]), list(r["sumsq"]))
            for r in spark.read.parquet(path).orderBy("cluster_id").collect()]


def save_state(spark: SparkSession, state: bfr.BfrState, buffer: DataFrame, state_dir: str,
               batch_id: int) -> None:
    """Write every part of the state, then the commit marker."""
    base = f"{state_dir}/v={batch_id}"
    _save_summaries(spark, state.ds, f"{base}/ds")
    _save_summaries(spark, state.cs, f"{base}/cs")
    log = state.members
    for round_no in sorted(log.parts):
        if round_no not in log.saved:
            log.parts[round_no].write.mode("overwrite").parquet(
                f"{state_dir}/members/r={round_no}")
            log.saved.add(round_no)
    maps = [(i, r, old, kind, new) for i, (r, m) in enumerate(log.maps)
            for old, (kind, new) in m.items()]
    spark.createDataFrame(maps, MAP_SCHEMA).coalesce(1).write.mode("overwrite") \
        .parquet(f"{base}/maps")
    state.rs.write.mode("overwrite").parquet(f"{base}/rs")
    buffer.write.mode("overwrite").parquet(f"{base}/buffer")
    spark.createDataFrame(state.rounds, ROUND_SCHEMA).coalesce(1).write.mode("overwrite") \
        .parquet(f"{base}/rounds")
    spark.createDataFrame([(batch_id,)], "batch_id long").coalesce(1).write.mode("overwrite") \
        .parquet(f"{base}/commit")


def load_state(spark: SparkSession, state_dir: str, k: int, dims: int,
               before: int | None = None) -> tuple[bfr.BfrState, DataFrame]:
    """Newest committed state (below ``before`` if given) and its buffer."""
    versions = [v for v in committed_versions(spark, state_dir) if before is None or v < before]
    if not versions:
        state = bfr.empty_state(spark, k, dims)
        return state, spark.createDataFrame([], bfr.RS_SCHEMA)
    base = f"{state_dir}/v={versions[-1]}"
    rounds = [tuple(r) for r in spark.read.parquet(f"{base}/rounds").orderBy("round").collect()]
    log = bfr.MemberLog(spark)
    for round_no in range(1, len(rounds) + 1):
        path = f"{state_dir}/members/r={round_no}"
        if _exists(spark, path):
            log.parts[round_no] = spark.read.parquet(path)
            log.saved.add(round_no)
    grouped: dict[int, tuple[int, dict]] = {}
    for r in spark.read.parquet(f"{base}/maps").orderBy("seq").collect():
        grouped.setdefault(r["seq"], (r["round"], {}))[1][r["old"]] = (r["kind"], r["new"])
    log.maps = [grouped[i] for i in sorted(grouped)]
    state = bfr.BfrState(
        k, dims, ds=_load_summaries(spark, f"{base}/ds"), cs=_load_summaries(spark, f"{base}/cs"),
        members=log, rs=spark.read.parquet(f"{base}/rs"), rounds=rounds, round_no=len(rounds))
    return state, spark.read.parquet(f"{base}/buffer")


def _seen(state: bfr.BfrState, buffer: DataFrame) -> DataFrame:
    return (state.members.frame().select("point_id").unionByName(state.rs.select("point_id"))
            .unionByName(buffer.select("point_id")))


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, state_dir: str,
                  k: int, dims: int) -> None:
    """Fold one micro-batch into the saved state (skipped if already committed)."""
    if _exists(spark, f"{state_dir}/v={batch_id}/commit"):
        return
    state, buffer = load_state(spark, state_dir, k, dims, before=batch_id)
    known = [frame.select("point_id") for frame in (*state.members.parts.values(), state.rs, buffer)]
    fresh = cut_lineage(batch.select("point_id", "features")
                        .where(F.size("features") == dims).dropDuplicates(["point_id"])
                        .join(reduce(DataFrame.unionByName, known), "point_id", "left_anti"))
    if not state.seeded:
        buffer = cut_lineage(buffer.unionByName(fresh))
        if buffer.count() > cl.OVERCLUSTER * k:
            state = bfr.seed(state, buffer)
            buffer = spark.createDataFrame([], bfr.RS_SCHEMA)
    else:
        state = bfr.step(state, fresh)
    save_state(spark, state, buffer, state_dir, batch_id)


def start(stream: DataFrame, state_dir: str, checkpoint_dir: str, k: int = 10, dims: int = 10,
          available_now: bool = True) -> StreamingQuery:
    """Start the clustering stream over ``stream`` (point_id, features, ...)."""
    spark = stream.sparkSession

    def run(batch: DataFrame, batch_id: int) -> None:
        process_batch(spark, batch, batch_id, state_dir, k, dims)

    writer = (stream.writeStream.foreachBatch(run)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_labels(spark: SparkSession, state_dir: str, k: int = 10,
                   dims: int = 10) -> tuple[DataFrame, DataFrame]:
    """(labels, rounds) of the newest saved state.

    Mini-clusters are folded into main clusters on a snapshot, since a
    stream has no last load; the saved state is not changed. A stream that
    never passed the seeding mark is seeded from its buffer here.
    """
    state, buffer = load_state(spark, state_dir, k, dims)
    if not state.seeded and not buffer.isEmpty():
        state = bfr.seed(state, buffer)
        buffer = spark.createDataFrame([], bfr.RS_SCHEMA)
    if state.seeded:
        state, _ = bfr.absorb(state)
    seen = _seen(state, buffer).distinct()
    labels = bfr.labels(state, seen)
    rounds = spark.createDataFrame(state.rounds + [bfr.counters(state)], ROUND_SCHEMA)
    return labels, rounds
