"""Readers for the raw tables of a review site and a grocery chain.

Every reader declares the schema it relies on, so Parquet scans prune to the
declared columns and a changed file layout fails loudly instead of being
guessed. Cleaning that the downstream jobs share lives here: leading zeros
of customer numbers, invalid star values, repeated review and profile lines,
self-links and repeats in the friendship list, re-delivered points.

Readers that drop or set aside rows return a :class:`Loaded`: the clean rows
plus a small frame of counts that says what was removed and why.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PURCHASES_SCHEMA = T.StructType([
    T.StructField("txn_date", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("age_band", T.StringType()),
    T.StructField("postcode", T.StringType()),
    T.StructField("subclass", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("cost", T.LongType()),
    T.StructField("price", T.LongType()),
])

REVIEWS_SCHEMA = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("useful", T.IntegerType()),
    T.StructField("review_date", T.TimestampNTZType()),
    T.StructField("text", T.StringType()),
])

REQUESTS_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.DoubleType()),
])

USER_PROFILES_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("review_count", T.LongType()),
    T.StructField("average_stars", T.DoubleType()),
    T.StructField("member_since", T.TimestampNTZType()),
    T.StructField("fans", T.IntegerType()),
    T.StructField("elite", T.ArrayType(T.IntegerType())),
])

BUSINESS_PROFILES_SCHEMA = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("review_count", T.LongType()),
    T.StructField("is_open", T.IntegerType()),
    T.StructField("categories", T.ArrayType(T.StringType())),
    T.StructField("attributes", T.StructType([
        T.StructField("price_range", T.IntegerType()),
        T.StructField("takes_reservations", T.BooleanType()),
        T.StructField("wifi", T.StringType()),
    ])),
])

FRIEND_LINKS_SCHEMA = T.StructType([
    T.StructField("src", T.StringType()),
    T.StructField("dst", T.StringType()),
    T.StructField("linked_at", T.TimestampNTZType()),
])

FEATURE_POINTS_SCHEMA = T.StructType([
    T.StructField("point_id", T.LongType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
    T.StructField("measured_at", T.TimestampNTZType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
])

PRODUCT_CATALOG_SCHEMA = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("subclass", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("list_price", T.LongType()),
])

# Number of coordinates of a delivered point.
POINT_DIMENSIONS = 10


@dataclass
class Loaded:
    """Clean rows and a one-row frame of counts of what was set aside."""

    rows: DataFrame
    report: DataFrame


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parquet scan with a declared schema."""
    return spark.read.schema(schema).parquet(path)


def customer_number(col: Column) -> Column:
    """Customer number without leading zeros; all zeros become '0'.

    Null when the value is not a string of digits.
    """
    trimmed = F.trim(col)
    return F.when(trimmed.rlike("^[0-9]+$"),
                  F.regexp_replace(trimmed, "^0+(?=[0-9])", ""))


def sale_date(col: Column) -> Column:
    """``M/D/YYYY`` day of sale as a date; null when it does not parse."""
    return F.try_to_date(F.trim(col), "M/d/yyyy")


# ---------------------------------------------------------------- purchases

def parse_purchases(raw: DataFrame) -> Loaded:
    """Shop lines to (txn_date date, customer_id, product_id) plus all raw columns.

    Every input line gives one row; lines whose date or customer number does
    not parse are set aside. Exact repeats are separate lines and are kept.
    """
    typed = raw.select(
        sale_date(F.col("txn_date")).alias("txn_date"),
        customer_number(F.col("customer_id")).alias("customer_id"),
        F.col("product_id"),
        F.trim(F.col("subclass")).alias("subclass"),
    )
    ok = F.col("txn_date").isNotNull() & F.col("customer_id").isNotNull()
    rows = typed.where(ok)
    report = typed.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("txn_date").isNull()).alias("bad_date"),
        F.count_if(F.col("customer_id").isNull()).alias("bad_customer"),
        F.count_if(~F.coalesce(ok, F.lit(False))).alias("set_aside"),
    )
    return Loaded(rows, report)


def load_purchases(spark: SparkSession, path: str) -> Loaded:
    """Read shop lines with a declared schema and type them (see parse_purchases)."""
    return parse_purchases(read_table(spark, path, PURCHASES_SCHEMA))


# ------------------------------------------------------------------ reviews

def valid_stars(col: Column) -> Column:
    """A star value is usable when present and within 1..5."""
    return col.isNotNull() & (col >= 1.0) & (col <= 5.0)


def distinct_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review_id; repeated lines of a review are identical copies."""
    return reviews.dropDuplicates(["review_id"])


def training_ratings(reviews: DataFrame) -> Loaded:
    """One rating per (user_id, business_id): the mean of its valid reviews.

    A review is valid when its stars lie in 1..5; repeated review_id lines
    count once. ``n_reviews`` is the number of distinct valid reviews behind
    the rating. The report counts quarantined lines by reason.
    """
    lines = reviews.select("review_id", "user_id", "business_id", "stars")
    good = valid_stars(F.col("stars"))
    # Copies of one review_id are identical, so the group key carries the
    # pair and stars. Both groupings find all rows of a user in one place, so the lines move once.
    per_review = (lines.where(good).repartition("user_id")
                  .groupBy("user_id", "business_id", "review_id")
                  .agg(F.first("stars").alias("stars")))
    rows = (per_review.groupBy("user_id", "business_id")
            .agg(F.avg("stars").alias("rating"),
                 F.count(F.lit(1)).alias("n_reviews")))
    report = lines.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("stars").isNull()).alias("null_stars"),
        F.count_if(F.col("stars").isNotNull() & ~good).alias("out_of_range_stars"),
        F.count_distinct(F.when(good, F.col("review_id"))).alias("valid_reviews"),
    )
    return Loaded(rows, report)


def load_reviews(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, REVIEWS_SCHEMA)


def load_ratings(spark: SparkSession, path: str) -> Loaded:
    """Review lines to one training rating per user-business pair."""
    return training_ratings(load_reviews(spark, path))


def load_requests(spark: SparkSession, path: str) -> DataFrame:
    """Rating requests: (user_id, business_id, stars or null)."""
    return read_table(spark, path, REQUESTS_SCHEMA)


def request_truth(requests: DataFrame) -> DataFrame:
    """One row per distinct requested pair; ``truth`` = mean of non-null stars."""
    return (requests.groupBy("user_id", "business_id")
            .agg(F.avg("stars").alias("truth")))


# ----------------------------------------------------------------- profiles

def user_profile_lookup(profiles: DataFrame) -> DataFrame:
    """(user_id, stars, review_count double), one row per user.

    Repeated user records are identical copies, so any copy serves.
    """
    return (profiles.select(
        "user_id",
        F.col("average_stars").cast("double").alias("stars"),
        F.col("review_count").cast("double").alias("review_count"))
        .dropDuplicates(["user_id"]))


def business_profile_lookup(profiles: DataFrame) -> DataFrame:
    """(business_id, stars, review_count double), one row per business."""
    return profiles.select(
        "business_id",
        F.col("stars").cast("double").alias("stars"),
        F.col("review_count").cast("double").alias("review_count"))


def load_user_profiles(spark: SparkSession, path: str) -> DataFrame:
    return user_profile_lookup(read_table(spark, path, USER_PROFILES_SCHEMA))


def load_business_profiles(spark: SparkSession, path: str) -> DataFrame:
    return business_profile_lookup(read_table(spark, path, BUSINESS_PROFILES_SCHEMA))


# ------------------------------------------------------------------ friends

def simple_edges(links: DataFrame) -> Loaded:
    """Undirected simple graph: one (src < dst) row per unordered pair.

    Self-links are dropped; direction, repeats and extra columns do not matter.
    """
    lines = links.select("src", "dst").where(
        F.col("src").isNotNull() & F.col("dst").isNotNull())
    pairs = lines.select(F.least("src", "dst").alias("src"),
                         F.greatest("src", "dst").alias("dst"))
    rows = pairs.where(F.col("src") != F.col("dst")).distinct()
    distinct_pair = F.when(F.col("src") != F.col("dst"), F.struct("src", "dst"))
    report = (pairs.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("src") == F.col("dst")).alias("self_links"),
        F.count_distinct(distinct_pair).alias("n_edges"))
        .withColumn("collapsed_repeats",
                    F.col("n_lines") - F.col("self_links") - F.col("n_edges")))
    return Loaded(rows, report)


def load_friend_edges(spark: SparkSession, path: str) -> Loaded:
    return simple_edges(read_table(spark, path, FRIEND_LINKS_SCHEMA))


# ------------------------------------------------------------------- points

def distinct_points(raw: DataFrame, dims: int = POINT_DIMENSIONS) -> Loaded:
    """One row per point_id with label and features; wrong widths set aside.

    Re-delivered rows of a point are identical, so one copy is kept. Any
    other column of ``raw`` (delivery times) is carried along.
    """
    deduped = raw.dropDuplicates(["point_id"])
    ok = F.size("features") == dims
    rows = deduped.where(ok)
    report = deduped.agg(
        F.count(F.lit(1)).alias("n_points"),
        F.count_if(~F.coalesce(ok, F.lit(False))).alias("wrong_width"))
    return Loaded(rows, report)


def load_points(spark: SparkSession, path: str, dims: int = POINT_DIMENSIONS) -> Loaded:
    loaded = distinct_points(read_table(spark, path, FEATURE_POINTS_SCHEMA), dims)
    return Loaded(loaded.rows.select("point_id", "label", "features"), loaded.report)


def load_points_timed(spark: SparkSession, path: str,
                      dims: int = POINT_DIMENSIONS) -> Loaded:
    """As load_points, keeping measured_at and arrived_at."""
    return distinct_points(read_table(spark, path, FEATURE_POINTS_SCHEMA), dims)
