"""Round trips: text inputs read back to the Parquet loaders' rows, report layouts."""

from __future__ import annotations

from pyspark.sql import functions as F

from oracle import data_dir
from quarry.operators import graph as gr
from quarry.plans import friends, points, ratings, reviews, shop
from quarry.sources import files, sinks
from quarry.sources.tables import FRIEND_LINKS_SCHEMA, simple_edges


def _same(a, b):
    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=repr)
    assert rows(a) == rows(b)


def test_ratings_csv(spark, tmp_path):
    src = ratings.requests(spark, data_dir("sf0.001"))
    src.write.option("header", True).csv(str(tmp_path / "req"))
    _same(files.read_ratings_csv(spark, str(tmp_path / "req")), src)
    # Pairs to score may come without the stars column.
    src.select("user_id", "business_id").write.option("header", True).csv(str(tmp_path / "pairs"))
    back = files.read_ratings_csv(spark, str(tmp_path / "pairs"))
    assert back.where(F.col("stars").isNotNull()).count() == 0 and back.count() == src.count()


def test_transactions_csv(spark, tmp_path):
    folder = data_dir("sf0.001")
    raw = spark.read.parquet(f"{folder}/purchases.parquet")
    raw.write.option("header", True).option("quoteAll", True).csv(str(tmp_path / "tx"))
    back = files.read_transactions_csv(spark, str(tmp_path / "tx")).rows
    _same(back.select("txn_date", "customer_id", "product_id"), shop.purchases(spark, folder))


def test_profiles_json(spark, tmp_path):
    folder = data_dir("odd")
    spark.read.parquet(f"{folder}/user_profiles.parquet").write.json(str(tmp_path / "u"))
    spark.read.parquet(f"{folder}/business_profiles.parquet").write.json(str(tmp_path / "b"))
    _same(files.read_user_profiles_json(spark, str(tmp_path / "u")),
          reviews.load_user_profiles(spark, folder))
    _same(files.read_business_profiles_json(spark, str(tmp_path / "b")),
          reviews.load_business_profiles(spark, folder))


def test_edges_text(spark, tmp_path):
    folder = data_dir("odd")
    links = spark.read.schema(FRIEND_LINKS_SCHEMA).parquet(f"{folder}/friend_links.parquet")
    links.select("src", "dst").write.option("sep", " ").csv(str(tmp_path / "e"))
    back = simple_edges(files.read_edges_text(spark, str(tmp_path / "e"))).rows
    _same(back, friends.load_friend_edges(spark, folder))


def test_points_csv(spark, tmp_path):
    folder = data_dir("sf0.001")
    pts = points.load_points(spark, folder)
    lines = pts.select(F.concat_ws(",", F.col("point_id").cast("string"),
                                   F.col("label").cast("string"),
                                   F.array_join(F.transform("features", lambda x: x.cast("string")), ","))
                       .alias("value"))
    # Made-up broken lines: a short row and a non-numeric coordinate.
    odd = spark.createDataFrame([("999999,1,1.0,2.0",), ("999998,1," + ",".join(["x"] * 10),)], "value string")
    lines.unionByName(odd).write.text(str(tmp_path / "p"))
    _same(files.read_points_csv(spark, str(tmp_path / "p"), 10), pts)


def _text(folder):
    return "".join(p.read_text() for p in sorted(folder.glob("part-*"))).splitlines()


def test_itemset_report_layout(spark, tmp_path):
    sets = spark.createDataFrame([(["b"],), (["a"],), (["a", "b"],)], "items array<string>")
    sinks.write_itemsets(sets, sets.where(F.size("items") == 1), str(tmp_path / "r"))
    assert _text(tmp_path / "r") == ["Candidates:", "('a'),('b')", "('a', 'b')", "",
                                     "Frequent Itemsets:", "('a'),('b')", ""]


def test_pairs_betweenness_and_communities_layout(spark, tmp_path):
    pairs = spark.createDataFrame([("b", "c", 0.5), ("a", "b", 1.0)],
                                  "business_id_1 string, business_id_2 string, similarity double")
    sinks.write_similar_pairs(pairs, str(tmp_path / "s"))
    assert _text(tmp_path / "s") == ["business_id_1,business_id_2,similarity", "a,b,1.0", "b,c,0.5"]
    scores = spark.createDataFrame([("a", "b", 1.5), ("b", "c", 12.0)],
                                   "src string, dst string, betweenness double")
    sinks.write_betweenness(scores.coalesce(1), str(tmp_path / "b"))
    assert _text(tmp_path / "b") == ["('b', 'c'), 12.0", "('a', 'b'), 1.5"]
    members = spark.createDataFrame([("x", "x"), ("y", "x"), ("a", "a")],
                                    "vertex string, community string")
    sinks.write_communities(members.coalesce(1), str(tmp_path / "c"))
    assert _text(tmp_path / "c") == ["'a'", "'x', 'y'"]
    assert gr.community_lists(members).orderBy("position").first()["members"] == ["a"]


def test_transactions_set_aside_bad_lines(spark, tmp_path):
    # Made-up shop lines: a padded customer, an all-zero customer, a bad date
    # and a customer number with letters.
    rows = [("1/2/2020", "0000012345", "A", "100", "123456", "p1"),
            ("1/2/2020", "12345", "A", "100", "123456", "p2"),
            ("1/3/2020", "000", "B", "200", "123456", "p1"),
            ("13/45/2020", "7", "B", "200", "123456", "p1"),
            ("1/4/2020", "12a45", "B", "200", "123456", "p3")]
    cols = "txn_date string, customer_id string, age_band string, postcode string, " \
           "subclass string, product_id string"
    spark.createDataFrame(rows, cols).write.option("header", True).option("quoteAll", True) \
        .csv(str(tmp_path / "tx"))
    loaded = files.read_transactions_csv(spark, str(tmp_path / "tx"))
    got = sorted((str(r["txn_date"]), r["customer_id"], r["product_id"]) for r in loaded.rows.collect())
    assert got == [("2020-01-02", "12345", "p1"), ("2020-01-02", "12345", "p2"),
                   ("2020-01-03", "0", "p1")]
    report = loaded.report.first()
    assert (report["n_lines"], report["bad_date"], report["bad_customer"], report["set_aside"]) == \
        (5, 1, 1, 2)
