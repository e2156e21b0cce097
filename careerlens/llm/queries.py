"""Corpus operators applied to the tables of one folder, (spark, source_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careerlens.llm import (bpe, divergence, embedding_dedup, exact_dedup, licences, packing, passages, pivot_search, sharding,
                            simhash, token_counts, toxicity)
from careerlens.llm.tables import documents, text_hash


def _tokenizer(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays, and the text's digest."""
    return exact_dedup.duplicate_groups(documents(spark, source_dir)).drop("text_hash")


EXACT_DUPLICATES_SQL = """
WITH t AS (SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS x
           FROM documents)
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       row_number() OVER (PARTITION BY x ORDER BY doc_id DESC NULLS LAST) = 1 AS kept, sha256(x) AS text_sha256
FROM t WINDOW w AS (PARTITION BY x)
"""


def simhash_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its fingerprint and the smallest doc_id among its near-duplicates."""
    return simhash.near_duplicates(documents(spark, source_dir)).drop("text_hash")


def embedding_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding with how many near-duplicates it has and the one that stands for them."""
    return embedding_dedup.near_duplicates(spark.read.parquet(f"{source_dir}/embeddings.parquet"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in 24 shards of near-equal bytes, equal texts together."""
    placed = sharding.shard_documents(documents(spark, source_dir))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    return packing.pack_documents(documents(spark, source_dir), _tokenizer("byte_bpe_50k.json"), keep_ids=False)


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    vocabulary = _tokenizer("word_bpe_49k.json")
    both = bpe.decoded(bpe.encoded(documents(spark, source_dir), vocabulary), vocabulary)
    return both.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's tokens, and whether they exceed a context of 2048."""
    counts = token_counts.token_counts(documents(spark, source_dir), _tokenizer("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's words, how many lie in passages of earlier documents, and a digest of the others."""
    docs = documents(spark, source_dir)
    less = passages.shortened(docs).select("doc_id", "text_hash", "n_removed", F.sha2(passages.one_spaced(F.col("text")), 256).alias("less"))
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    whole = docs.select("doc_id", text_hash(F.col("text")).alias("text_hash"), words.alias("n_words"),
                        F.sha2(passages.one_spaced(F.col("text")), 256).alias("whole"))
    return whole.join(less, ["doc_id", "text_hash"], "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("less", "whole").alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's toxicity by a model that never saw the labels of the held-out ones."""
    docs = documents(spark, source_dir)
    model = toxicity.train(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    return (docs.select("doc_id", toxicity.held_out().alias("held_out"), toxicity.score("text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the licence it is, and the licences that its lines state."""
    return licences.licence_scan(documents(spark, source_dir), licences.known_licences(spark))


def source_divergence(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far apart the sources of each language are, and the terms that stand out in each."""
    pairs, terms = divergence.divergence(documents(spark, source_dir))
    farthest = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "other")
    pairs = pairs.withColumn("rank", F.row_number().over(farthest))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.withColumnRenamed("other", "item").withColumn("part", F.lit("pair")).select(*columns)
            .unionByName(terms.withColumnRenamed("term", "item").withColumn("part", F.lit("term")).select(*columns)))


def top_inner_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 5 other embeddings with the largest inner products for every 50th one, components in 256ths."""
    rows = spark.read.parquet(f"{source_dir}/embeddings.parquet").select(
        "vec_id", pivot_search.whole_numbers(F.col("embedding"), 256).alias("vector"))
    return pivot_search.top_scores(rows, rows.where("vec_id % 50 = 0"), 5)
