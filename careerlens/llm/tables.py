"""Helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careerlens.session import checkpoint_dir, stage

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def small_batches(spark: SparkSession) -> None:
    """Hand rows to Python workers a few MB at a time, unless the session sets a size of its own.

    A worker holds several copies of a batch at once, and texts may be long.
    """
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, str(4 << 20))


def texts(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` and ``text``, a missing text as the empty one.

    Every operator starts from these two columns, so further columns of the
    input, whatever their names, never meet the operator's own.
    """
    small_batches(docs.sparkSession)
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def cut(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` in the session's shared folder and read it from there."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose (doc_id, text) are in ``dropped``.

    ``dropped`` has ``doc_id`` and ``text_hash`` (see ``text_hash``).  A missing
    doc_id is matched like a value; the hash keeps rows that share a doc_id apart.
    """
    return _matched(docs, dropped, "left_anti")


def only(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``without`` would drop."""
    return _matched(docs, wanted, "left_semi")


def _matched(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    keys = keys.select(F.col("doc_id").alias("_key_id"), F.col("text_hash").alias("_key_hash"))
    return docs.join(keys, docs["doc_id"].eqNullSafe(keys["_key_id"]) & (text_hash(docs["text"]) == keys["_key_hash"]), how)


def text_hash(text):
    return F.xxhash64(F.coalesce(text, F.lit("")))


def numbered(rows: DataFrame, groups: list[str], order: list[str], block_rows: int = 50_000) -> DataFrame:
    """Add ``position``: a gapless number from 0 within each group.

    A group may hold most rows, so it isn't numbered in one task: rows are
    dealt into blocks by a hash of ``order``, counted per block, and numbered
    within the block from the sum of the blocks before it.  ``order`` should
    tell rows apart; rows equal in it get neighbouring numbers in any order.
    ``rows`` is evaluated three times; pass a checkpointed table.
    """
    blocks = max(1, -(-rows.count() // block_rows))
    dealt = rows.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    before = Window.partitionBy(*groups).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(*groups, "_block").count()
              .withColumn("_start", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count"))
    within = Window.partitionBy(*groups, "_block").orderBy(*order)
    return (dealt.join(starts, [*groups, "_block"])
            .withColumn("position", F.col("_start") + F.row_number().over(within) - 1)
            .drop("_block", "_start"))


def spread(rows: DataFrame, key: str, member: str, most: int = 20_000, hot: bool = False) -> DataFrame:
    """Give ``rows`` a ``cell`` such that any two rows of a key share a cell.

    Rows that are alone with their key are left out.  A key of up to ``most`` rows is one cell.  A larger one is cut into g parts
    and every pair of parts is a cell, so each row goes to g cells and no task
    has to hold more than two parts.  ``part`` and ``other`` name the two parts
    of the cell, the row's own first; two rows of one part also meet in other
    cells than their own part's, where part and other are equal.

    Where single keys may have very many rows (``hot``), the counts are written
    first: Spark can then split the join with them, or needs no shuffle for it.
    ``rows`` is evaluated twice in that case; pass a written table.
    """
    shared = (rows.groupBy(key).count().where("count > 1")
              .select(key, F.ceil(F.col("count") / most).alias("_parts")))
    return (rows.join(stage(shared, "shared-keys") if hot else shared, key)
            .withColumn("part", F.pmod(F.xxhash64(member), "_parts"))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1)))
            .withColumn("cell", F.xxhash64(key, F.least("part", "other"), F.greatest("part", "other")))
            .drop("_parts"))


def by_group(rows: DataFrame, key: str, work: Callable[[pd.DataFrame], Iterable[tuple]], schema: dict[str, str]) -> DataFrame:
    """Rows of ``schema`` that ``work`` makes from each group of two or more rows with an equal ``key`` (long).

    Spark deals and sorts the rows by key; each task walks along its sorted
    rows.  That costs far less than a call of a grouped function for each of
    millions of small groups.
    """
    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in uncut(batches, key):
            keys = batch[key].to_numpy()
            edges = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True])
            made = [row for at in np.flatnonzero(np.diff(edges) > 1) for row in work(batch.iloc[edges[at]:edges[at + 1]])]
            if made:
                yield pd.DataFrame(made, columns=[*schema])

    kinds = ", ".join(f"{name} {kind}" for name, kind in schema.items())
    return rows.repartition(key).sortWithinPartitions(key).mapInPandas(walk, kinds)


def uncut(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """The same rows in batches that end where a group ends."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        keys = batch[key].to_numpy()
        if held and held[-1][key].iloc[-1] != keys[0]:
            yield pd.concat(held)
            held = []
        others = np.flatnonzero(keys != keys[-1])
        if len(others):
            yield pd.concat([*held, batch.iloc[:others[-1] + 1]])
            held = []
        held.append(batch.iloc[others[-1] + 1 if len(others) else 0:])
    if held:
        yield pd.concat(held)


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (a, b): its smallest reachable node.

    Alternating large-star and small-star steps: each node's neighbours are
    hung on the smallest of them until every component is a star.  Links stay
    in Spark, one checkpoint a step; the number of steps grows with the
    logarithm of the longest chain.
    """
    stars = cut(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = stars.union(stars.select("b", "a"))
        # Written first: Spark can then split the join where one node has very many neighbours.
        low = stage(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")), "lowest-neighbours")
        stars = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = stars.groupBy("a").agg(F.min("b").alias("low"))
        stars = cut(stars.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                    .union(low).distinct())
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                stars.select(F.col("b"), F.col("b")).distinct())
        before = now
