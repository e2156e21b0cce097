"""Clean a document corpus and pack it for training.

Toxic documents go first, then copies, then near-copies, then passages that other
documents have already; what is left is packed into token sequences.  Each stage
is written as a table and read again by the next one, so a run that loses
executors repeats at most the stage it is in.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careerlens.llm import exact_dedup, packing, passages, simhash, toxicity
from careerlens.llm.tables import documents
from careerlens.session import stage

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the classifier doesn't find toxic."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Every document, without passages that an earlier one has."""
    return passages.drop_repeated_passages(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The token ids of every document and their places in sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``source_dir``."""
    docs = documents(spark, source_dir)
    for name, work in STAGES:
        docs = stage(work(spark, docs, source_dir), name)
    return docs
