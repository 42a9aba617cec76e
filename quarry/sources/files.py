"""Readers for the plain-text layouts the jobs also accept.

Each reader declares its schema and returns the same columns as the
Parquet path, so every job runs unchanged on text inputs:

- ratings: headered CSV ``user_id,business_id,stars``; stars may be absent
  (pairs to score);
- shop lines: quoted CSV with a header, date in field 0, customer number in
  field 1, product in field 5;
- profiles: JSON lines, user or business records;
- edges: two ids separated by one space per line, no header;
- points: headerless CSV ``point_id,label,x1,...,xd``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.sources.tables import (BUSINESS_PROFILES_SCHEMA, USER_PROFILES_SCHEMA, Loaded,
                                   parse_purchases)

RATINGS_CSV_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.DoubleType()),
])


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """(user_id, business_id, stars); stars is null when the file has two columns."""
    return spark.read.schema(RATINGS_CSV_SCHEMA).option("header", True).csv(path)


def read_transactions_csv(spark: SparkSession, path: str) -> Loaded:
    """Quoted shop lines: fields 0, 1 and 5 typed as the Parquet loader does."""
    raw = (spark.read.option("header", True).option("quote", '"').csv(path))
    cols = raw.columns
    lines = raw.select(F.col(cols[0]).alias("txn_date"), F.col(cols[1]).alias("customer_id"),
                       F.col(cols[5]).alias("product_id"),
                       F.lit(None).cast("string").alias("subclass"))
    return parse_purchases(lines)


def read_user_profiles_json(spark: SparkSession, path: str) -> DataFrame:
    """User records from JSON lines: (user_id, stars, review_count)."""
    raw = spark.read.schema(USER_PROFILES_SCHEMA).json(path)
    return raw.select("user_id", F.col("average_stars").cast("double").alias("stars"),
                      F.col("review_count").cast("double").alias("review_count")) \
        .dropDuplicates(["user_id"])


def read_business_profiles_json(spark: SparkSession, path: str) -> DataFrame:
    """Business records from JSON lines: (business_id, stars, review_count)."""
    raw = spark.read.schema(BUSINESS_PROFILES_SCHEMA).json(path)
    return raw.select("business_id", F.col("stars").cast("double").alias("stars"),
                      F.col("review_count").cast("double").alias("review_count"))


def read_edges_text(spark: SparkSession, path: str) -> DataFrame:
    """(src, dst) from lines of two ids separated by one space."""
    schema = T.StructType([T.StructField("src", T.StringType()),
                           T.StructField("dst", T.StringType())])
    return spark.read.schema(schema).option("sep", " ").csv(path)


def read_points_csv(spark: SparkSession, path: str, dims: int) -> DataFrame:
    """(point_id, label, features) from headerless CSV lines of any width.

    Lines with another number of coordinates than ``dims``, or with a value
    that is not a number, are dropped.
    """
    parts = F.split(F.col("value"), ",")
    rows = spark.read.text(path).where(F.length(F.trim("value")) > 0)
    typed = rows.select(
        F.trim(parts.getItem(0)).try_cast("long").alias("point_id"),
        F.trim(parts.getItem(1)).try_cast("int").alias("label"),
        F.transform(F.slice(parts, 3, F.size(parts) - 2), lambda x: F.trim(x).try_cast("double"))
        .alias("features"))
    ok = (F.col("point_id").isNotNull() & (F.size("features") == dims)
          & F.forall("features", lambda x: x.isNotNull()))
    return typed.where(ok)
