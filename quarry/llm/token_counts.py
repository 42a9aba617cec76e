"""Token counts with a digest cache.

A text's count depends only on its content and on the tokenizer, so counts
are stored under both digests. A run joins its texts to the stored counts,
encodes each distinct missing text once and appends what it learned.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.encoding import batches, encoder
from quarry.llm.text import id_or_lowest, stage

CACHE = T.StructType([
    T.StructField("tokenizer", T.StringType()),
    T.StructField("digest", T.BinaryType()),
    T.StructField("n_tokens", T.LongType()),
])


def read_definition(path: str) -> str:
    """A ``tokenizers`` JSON file as text; the driver reads it once and tasks get the content."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def _read_cache(spark, path: str) -> DataFrame:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if system.exists(folder):
        return spark.read.schema(CACHE).parquet(path)
    return spark.createDataFrame([], CACHE)


def count_tokens(docs: DataFrame, definition: str, cache: str) -> DataFrame:
    """Each row's ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of its whole text.

    ``definition`` is the content of a ``tokenizers`` JSON file and ``cache``
    a folder of stored counts, made when missing. Null counts as the empty
    text: no bytes, no tokens. Repeated rows and ids each return a row; other
    columns are ignored. Two runs that append at once may store a count twice,
    which changes no result.
    """
    version = hashlib.sha256(definition.encode()).hexdigest()
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "digest", F.unhex(F.sha2("text", 256)))
    sizes = stage(rows.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes")))
    stored = _read_cache(docs.sparkSession, cache).where(F.col("tokenizer") == version)

    # One row stands for all copies of a text. Ids spread the texts evenly
    # over the join, however many copies a text has.
    missing = sizes.join(stored, "digest", "left_anti").groupBy("digest").agg(
        F.min(id_or_lowest()).alias("key"))
    texts = (rows.withColumn("key", id_or_lowest())
             .join(missing.hint("shuffle_hash"), ["key", "digest"]).select("digest", "text"))

    def encode(frames):
        tokenizer = encoder(definition)
        for frame in frames:
            for a, b in batches(frame["text"]):
                part = frame.iloc[a:b]
                _, ends = tokenizer.encode(part["text"].tolist())
                yield part[["digest"]].assign(n_tokens=np.diff(ends))

    (texts.mapInPandas(encode, "digest binary, n_tokens long")
     .dropDuplicates(["digest"])  # rows that repeat both id and text
     .select(F.lit(version).alias("tokenizer"), "digest", "n_tokens")
     .write.mode("append").parquet(cache))
    counts = (_read_cache(docs.sparkSession, cache).where(F.col("tokenizer") == version)
              .groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")))
    return sizes.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens")
