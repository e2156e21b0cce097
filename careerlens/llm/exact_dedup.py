"""Exact duplicates by deterministic block naming.

A text is cut into blocks of fixed size.  Equal blocks get the same name and
different blocks different ones; then adjacent names are paired and the pairs
are named in the same way, until one name stands for each whole text.  Two
texts are equal exactly if they have as many blocks and the same last name.

A name is an integer pair: the value's 64-bit hash, and its place in sort order
among the different values with that hash.  Names therefore don't depend on how
rows are spread over tasks, and can't collide.  Only values that do share a hash
are sorted, so a text crosses the network once, and copies of one text are
merged before they do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careerlens.llm.tables import cut, only, text_hash, texts, without

BLOCK_BYTES = 16_384
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised(text: Column) -> Column:
    """``text`` with A-Z in lower case and nothing else changed; missing is empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def named(rows: DataFrame, value: str, bucket=F.xxhash64) -> DataFrame:
    """Replace column ``value`` by ``name``: equal for equal values, else different.

    ``bucket`` maps a column to a long; any function gives right names.
    """
    rows = rows.withColumn("_bucket", bucket(F.col(value)))
    crowded = cut(rows.select("_bucket", value).distinct().groupBy("_bucket").count().where("count > 1"))
    if crowded.isEmpty():
        place = F.lit(0)
    else:
        order = Window.partitionBy("_bucket").orderBy(value)
        places = (rows.join(crowded, "_bucket", "left_semi").select("_bucket", value).distinct()
                  .withColumn("_place", F.row_number().over(order)))
        rows = rows.join(places, ["_bucket", value], "left")
        place = F.coalesce("_place", F.lit(0))
    return rows.withColumn("name", F.struct(F.col("_bucket").alias("bucket"), place.alias("place"))).drop(
        "_bucket", "_place", value)


def duplicate_groups(docs: DataFrame, block_bytes: int = BLOCK_BYTES, bucket=F.xxhash64) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256, text_hash.

    Texts are equal when they are identical after lower-casing A-Z; a missing
    text is an empty one.  Of each group exactly one row stays: one with the
    largest doc_id, and of several rows with that id any one.  Rows with a missing
    doc_id are members like others and stay only if no other member has an id.
    """
    blocks = texts(docs).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", text_hash(F.col("text")).alias("text_hash"),
        F.encode(normalised(F.col("text")), "UTF-8").alias("data"))
    count = F.greatest(F.ceil(F.length("data") / block_bytes), F.lit(1)).cast("int")
    document = F.struct("row", "doc_id", "text_hash", F.sha2("data", 256).alias("text_sha256")).alias("document")
    blocks = blocks.select(document, count.alias("blocks"), F.posexplode(F.transform(
        F.sequence(F.lit(0), count - 1), lambda i: F.substring(F.col("data"), i * block_bytes + 1, F.lit(block_bytes)))
    ).alias("at", "block"))
    level = cut(named(blocks, "block", bucket).withColumn("left", F.col("blocks")))
    done = level.where("left = 1")
    while not (level := level.where("left > 1")).isEmpty():
        half = F.floor(F.col("at") / 2)
        first = F.max(F.when(F.col("at") % 2 == 0, F.col("name")))
        second = F.max(F.when(F.col("at") % 2 == 1, F.col("name")))
        pairs = (level.groupBy("document", "blocks", "left", half.alias("at"))
                 .agg(F.struct(first.alias("first"), second.alias("second")).alias("pair"))
                 .withColumn("left", F.ceil(F.col("left") / 2)))
        level = cut(named(pairs, "pair", bucket))
        done = done.unionByName(level.where("left = 1"))
    # A table of its own, so that Spark can split a group that holds many documents over several join tasks.
    # Row numbers were written with the blocks, so they are the same on both sides of the join.
    groups = cut(done.groupBy("blocks", "name").agg(
        F.max(F.struct("document.doc_id", "document.row")).alias("keep"), F.count("*").alias("group_size")))
    return done.join(groups, ["blocks", "name"]).select(
        "document.doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("document.row") == F.col("keep.row")).alias("kept"),
        "document.text_sha256", "document.text_hash")


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of equal texts, all columns kept."""
    keys = cut(duplicate_groups(docs).where("group_size > 1").groupBy("doc_id", "text_hash").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("copies")))
    left = without(docs, keys.where("not kept"))
    repeated = keys.where("kept and copies > 1")
    if repeated.isEmpty():
        return left
    # Rows that share their doc_id and text: the keys can't tell them apart, so one of each is taken.
    once = only(left, repeated).withColumn("_text_hash", text_hash(F.col("text"))).dropDuplicates(["doc_id", "_text_hash"])
    return without(left, repeated).unionByName(once.drop("_text_hash"))
