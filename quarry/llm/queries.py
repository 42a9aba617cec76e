"""Corpus jobs over whole tables: each reads its tables and applies one operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (decontamination, exact_duplicates, licenses, line_duplicates, main_text, mixing, near_duplicates,
                        personal_data, quality, token_counts, token_files)
from quarry.llm.text import new_folder
from quarry.session import table

CONTEXT_TOKENS = 512  # documents above this need cutting before training


def _tokenizer() -> str:
    return token_counts.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the context length."""
    counts = token_counts.count_tokens(
        table(spark, data_dir, "documents"), _tokenizer(), new_folder(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compressed token ids and list them as read back from the files."""
    return write_and_read_tokens(spark, table(spark, data_dir, "documents"))


def write_and_read_tokens(spark: SparkSession, docs: DataFrame) -> DataFrame:
    path = new_folder(spark, "token-files")
    token_files.write_tokens(docs, _tokenizer(), path)
    return token_files.read_tokens(spark, path)


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the one that stays of its group of equal texts."""
    return exact_duplicates.exact_duplicates(table(spark, data_dir, "documents"))


def drop_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and dropped repeats of every document, with the hash of what is left."""
    runs = line_duplicates.LineRuns(spark, new_folder(spark, "line-runs"))
    cleaned = line_duplicates.drop_repeated_lines(table(spark, data_dir, "documents"), runs)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in how many."""
    found = decontamination.find_benchmark_passages(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix with source weights 1, 2, 3, repeating, takes from every document, and for which shards."""
    docs = table(spark, data_dir, "documents")
    mix = mixing.mix_sources(docs, mixing.cycled_weights(docs))
    return mix.select("doc_id", "size", "source_size", "target", F.aggregate(
        "copies", F.lit(0).cast("long"), lambda total, c: total + c["words"]).alias("taken"),
        F.transform("copies", lambda c: F.struct(c["shard"], c["words"])).alias("shards"))


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence names and notices in every document."""
    found = licenses.scan_licenses(table(spark, data_dir, "documents"))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"), F.array_max("places").cast("long").alias("last_word"),
        F.array_join("base_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labels; the rest can test it."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = table(spark, data_dir, "labels").where(~held_out)
    scores = quality.score_quality(table(spark, data_dir, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def find_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's class of near duplicates and its number of similar texts."""
    return near_duplicates.similar_documents(table(spark, data_dir, "documents")).drop("text_key")


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: numbers by kind and all spans as text."""
    found = personal_data.find_personal_data(table(spark, data_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(listed(F.filter(
        "spans", lambda s: s["kind"] != "learned")), 256).alias("base_sha256"), listed("spans").alias("spans"))


def extract_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page and its length."""
    return main_text.main_texts(table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
