"""Lines repeated across documents, found against levelled sorted runs.

The keys of all lines seen so far lie in runs: Parquet folders sorted by key.
Batches of documents arrive in ascending ``doc_id`` order. Each batch is
anti-joined with the runs, and its new keys become a run of level 0. When a
level has ``fanout`` runs they are merged into one run of the next level, so a
batch meets few runs, and each key is rewritten once per level.
"""

from __future__ import annotations

import functools
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text import NO_ID, id_or_lowest, stage

BLANKS = " \t\n\v\f\r"
SHORTEST = 10  # characters; shorter lines are never repeats


def line_keys(text: str) -> list[bytes | None]:
    """A 16-byte key per line, None for short lines. Blanks at the ends and the case of A-Z don't count."""
    return [hashlib.blake2b(line.encode().lower(), digest_size=16).digest() if len(line) >= SHORTEST else None
            for line in (x.strip(BLANKS) for x in text.split("\n"))]


class LineRuns:
    """Line keys of earlier batches, in a folder.

    A run's name gives its level and the batches it covers, so a reopened
    folder knows which runs a merged run replaced. A run without Spark's
    success mark is ignored and its batch can be repeated.
    """

    def __init__(self, spark: SparkSession, path: str, fanout: int = 4):
        self.spark, self.path, self.fanout = spark, path.rstrip("/"), fanout

    def _active(self) -> list[tuple[int, int, int]]:
        """(level, first batch, last batch) of the runs that no other run covers, oldest first."""
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/*/_SUCCESS")
        system = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [f.getPath().getParent().getName() for f in system.globStatus(folder) or []]
        runs = [tuple(map(int, n.split("-")[1:])) for n in names]
        return sorted((r for r in runs if not any(o[0] > r[0] and o[1] <= r[1] and r[2] <= o[2] for o in runs)),
                      key=lambda r: r[1])

    def _read(self, runs) -> DataFrame:
        frames = [self.spark.read.schema("key binary").parquet(f"{self.path}/run-{a}-{b}-{c}") for a, b, c in runs]
        return functools.reduce(DataFrame.union, frames, self.spark.createDataFrame([], "key binary"))

    def _write(self, keys: DataFrame, run) -> None:
        (keys.repartitionByRange("key").sortWithinPartitions("key")
         .write.mode("overwrite").parquet("{}/run-{}-{}-{}".format(self.path, *run)))

    def absorb(self, lines: DataFrame) -> DataFrame:
        """Add a batch of (``owner``, ``key``) and return those of its rows that repeat an earlier line.

        A row repeats if a run has its key or a smaller owner of the batch does.
        """
        runs = self._active()
        number = max((r[2] for r in runs), default=-1) + 1
        firsts = lines.groupBy("key").agg(F.min("owner").alias("first"), F.max("owner").alias("last"))
        if runs:
            earlier = self._read(runs).withColumn("seen", F.lit(True))
            firsts = firsts.join(earlier, "key", "left")
        else:
            firsts = firsts.withColumn("seen", F.lit(None).cast("boolean"))
        firsts = stage(firsts)
        self._write(firsts.where("seen is null").select("key"), (0, number, number))
        level, runs = 0, [*runs, (0, number, number)]
        while len(full := [r for r in runs if r[0] == level]) >= self.fanout:
            merged = (level + 1, full[0][1], full[-1][2])
            self._write(self._read(full), merged)
            runs, level = [r for r in runs if r[0] != level] + [merged], level + 1
        repeated = firsts.where("seen or last > first")
        return lines.join(repeated, "key").where("seen or owner > first").select("owner", "key")


def drop_repeated_lines(docs: DataFrame, runs: LineRuns, batches: int = 4) -> DataFrame:
    """Every row's text without lines that a document of smaller id has, or that the runs know.

    Returns ``doc_id``, ``text`` (the other lines, joined by line feeds),
    ``n_lines`` and ``n_dropped``. Lines under ten characters, not counting
    blanks at the ends, always stay, as do repeats within one document. A null
    text is one empty line. A null id counts as the smallest; rows of one id
    are one document. The table is split by id into ``batches``, taken in order.
    """
    rows = docs.select(id_or_lowest().alias("owner"), F.coalesce("text", F.lit("")).alias("text"))

    def keys(frames):
        for frame in frames:
            yield frame[["owner"]].assign(key=[[*{*line_keys(t)} - {None}] for t in frame["text"]])

    lines = stage(rows.mapInPandas(keys, "owner long, key array<binary>"))
    cuts = lines.agg(F.percentile_approx("owner", [i / batches for i in range(1, batches)])).first()[0] or []
    repeats = []
    for low, high in zip([None, *cuts], [*cuts, None]):
        batch = lines
        if low is not None:
            batch = batch.where(F.col("owner") > low)
        if high is not None:
            batch = batch.where(F.col("owner") <= high)
        repeats.append(stage(runs.absorb(batch.select("owner", F.explode("key").alias("key")))))
    dropped = (functools.reduce(DataFrame.union, repeats)
               .groupBy("owner").agg(F.collect_set("key").alias("dropped")))

    def clean(frames):
        for frame in frames:
            kept, counts = [], []
            for text, gone in zip(frame["text"], frame["dropped"]):
                lines = text.split("\n")
                if gone is not None:
                    gone = {bytes(k) for k in gone}
                    text = "\n".join(x for x, k in zip(lines, line_keys(text)) if k not in gone)
                    stay = sum(k not in gone for k in line_keys("\n".join(lines)))
                else:
                    stay = len(lines)
                kept.append(text)
                counts.append((len(lines), len(lines) - stay))
            n_lines, n_dropped = zip(*counts) if counts else ((), ())
            yield frame[["owner"]].assign(text=kept, n_lines=n_lines, n_dropped=n_dropped)

    cleaned = rows.join(dropped.hint("shuffle_hash"), "owner", "left").mapInPandas(
        clean, "owner long, text string, n_lines long, n_dropped long")
    return cleaned.select(F.nullif("owner", F.lit(NO_ID)).alias("doc_id"), "text", "n_lines", "n_dropped")
