"""The clustering stream: restarts, replays and re-delivered points."""

from __future__ import annotations

from pyspark.sql import functions as F

from oracle import data_dir
from quarry.operators import clustering as cl
from quarry.sources.tables import FEATURE_POINTS_SCHEMA
from quarry.streaming import bfr_stream

N_DROPS = 5


def _drops(spark):
    """Five arrival-ordered drops; the last one re-delivers ten earlier points."""
    rows = spark.read.schema(FEATURE_POINTS_SCHEMA).parquet(
        f"{data_dir('sf0.01')}/feature_points.parquet")
    ranged = rows.repartitionByRange(N_DROPS, "arrived_at", "point_id").withColumn(
        "drop", F.spark_partition_id()).checkpoint(eager=True)
    drops = [ranged.where(F.col("drop") == i).drop("drop") for i in range(N_DROPS)]
    drops[-1] = drops[-1].unionByName(drops[0].orderBy("point_id").limit(10))
    return rows, drops


def _deliver(drops, folder, which):
    for i in which:
        drops[i].coalesce(1).write.mode("append").parquet(folder)


def _run(spark, base):
    stream = (spark.readStream.schema(FEATURE_POINTS_SCHEMA)
              .option("maxFilesPerTrigger", 1).parquet(f"{base}/in"))
    bfr_stream.start(stream, f"{base}/state", f"{base}/ckpt").awaitTermination()


def test_restart_gives_the_same_rows(spark, tmp_path):
    rows, drops = _drops(spark)
    whole, split = str(tmp_path / "whole"), str(tmp_path / "split")
    _deliver(drops, f"{whole}/in", range(N_DROPS))
    _run(spark, whole)
    _deliver(drops, f"{split}/in", [0, 1])
    _run(spark, split)
    assert bfr_stream.committed_versions(spark, f"{split}/state") == [0, 1]
    _deliver(drops, f"{split}/in", [2, 3, 4])
    _run(spark, split)
    assert bfr_stream.committed_versions(spark, f"{split}/state") == [0, 1, 2, 3, 4]

    a, rounds = bfr_stream.current_labels(spark, f"{whole}/state")
    b, _ = bfr_stream.current_labels(spark, f"{split}/state")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    n = rows.select("point_id").distinct().count()
    assert a.count() == n and a.select("point_id").distinct().count() == n
    last = rounds.orderBy(F.desc("round")).first()
    assert last["ds_points"] + last["cs_points"] + last["rs_points"] == n
    nmi = cl.nmi(a.join(rows.dropDuplicates(["point_id"]), "point_id")
                 .select(F.col("label").alias("truth"), F.col("cluster_id").alias("pred")))
    assert nmi.first()["nmi"] >= 0.85


def test_replayed_batch_is_ignored(spark, tmp_path):
    _, drops = _drops(spark)
    base = str(tmp_path / "replay")
    _deliver(drops, f"{base}/in", [0, 1, 2])
    _run(spark, base)
    before, _ = bfr_stream.current_labels(spark, f"{base}/state")
    before = before.checkpoint(eager=True)
    bfr_stream.process_batch(spark, drops[1], 1, f"{base}/state", 10, 10)
    bfr_stream.process_batch(spark, drops[2], 2, f"{base}/state", 10, 10)
    after, _ = bfr_stream.current_labels(spark, f"{base}/state")
    assert after.exceptAll(before).count() == 0 and before.exceptAll(after).count() == 0
