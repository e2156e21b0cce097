"""Exact search for the vectors with the largest inner products, by a pivot table.

Distances of every vector to a few pivots are computed once.  By the triangle
inequality, two vectors are at least as far apart as their distances to any pivot
differ, and the largest of these bounds caps their inner product.  A query looks
at candidates from the highest cap down and stops where no cap reaches its k-th
best score, so what it leaves out can't belong to the result.

Vectors are packed in blocks near one pivot.  A first pass looks only at the
block nearest to a query; the scores found there rule out most other blocks
before these are sent anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careerlens.llm.tables import small_batches
from careerlens.session import stage

PIVOTS = 32
SAMPLE = 1_000  # vectors that pivots are chosen from
BLOCK = 2_048  # vectors
STEP = 64  # candidates looked at together
NOTHING = -(1 << 63)


def pivots_of(sample: np.ndarray, most: int = PIVOTS) -> np.ndarray:
    """Up to ``most`` rows of ``sample``, each the one farthest from those before it."""
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    chosen, near = [0], np.linalg.norm(sample - sample[0], axis=1)
    while len(chosen) < most and near.max() > 0:
        chosen.append(int(near.argmax()))
        near = np.minimum(near, np.linalg.norm(sample - sample[chosen[-1]], axis=1))
    return sample[chosen]


def caps(norms: np.ndarray, others: np.ndarray, gaps: np.ndarray) -> np.ndarray:
    """The most that inner products can be, from squared norms and least distances; a little more for rounding."""
    both = norms + others
    return (both - np.square(gaps)) / 2 + both * 1e-9 + 1


def _best(own: int, query: np.ndarray, cap: np.ndarray, ids: np.ndarray, vectors: np.ndarray, least: int, k: int) -> list[tuple[int, int]]:
    """(score, vec_id) of the ``k`` best rows that score ``least`` or more, looked at by falling cap."""
    rows = np.flatnonzero((cap >= least) & (ids != own))
    if len(rows) > STEP:
        rows = rows[np.argsort(-cap[rows])]
    found: list[tuple[int, int]] = []
    for at in range(0, len(rows), STEP):
        some = rows[at:at + STEP]
        if cap[some[0]] < least:
            break
        scores = vectors[some] @ query
        good = scores >= least
        found = sorted([*found, *zip((-scores[good]).tolist(), ids[some[good]].tolist())])[:k]
        if len(found) == k:
            least = max(least, -found[-1][0])
    return [(-score, vec_id) for score, vec_id in found]


def _searched(batches: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.itertuples():
            asked, ids, least = (np.frombuffer(x, np.int64) for x in (row.q_ids, row.ids, row.q_least))
            queries, vectors = (np.frombuffer(x, np.int64).reshape(n, -1) for x, n in ((row.q_vectors, len(asked)), (row.vectors, len(ids))))
            far, table = (np.frombuffer(x, np.float64).reshape(n, -1) for x, n in ((row.q_table, len(asked)), (row.table, len(ids))))
            norms, others = (np.square(x.astype(float)).sum(axis=1) for x in (queries, vectors))
            # The whole block first, then its rows.
            gap = np.maximum(table.min(axis=0) - far, far - table.max(axis=0)).max(axis=1).clip(0)
            found = []
            for i in np.flatnonzero(caps(norms, others.max(), gap) >= least):
                cap = caps(norms[i], others, np.abs(table - far[i]).max(axis=1))
                found += [(asked[i], n, score) for score, n in _best(asked[i], queries[i], cap, ids, vectors, least[i], k)]
            if found:
                yield pd.DataFrame(found, columns=["query_id", "vec_id", "score"])


def _packed(rows: DataFrame, *key: str) -> DataFrame:
    """One row a block: its vec_ids, vectors, pivot distances and least scores as bytes, and their ranges."""
    def pack(some: pd.DataFrame) -> pd.DataFrame:
        vectors, table = np.stack(some["vector"]).astype(np.int64), np.stack(some["far"]).astype(float)
        made = {x: some[x].iloc[0] for x in key} | {
            "ids": some["vec_id"].to_numpy(np.int64).tobytes(), "vectors": vectors.tobytes(), "table": table.tobytes(),
            "least": some["least"].to_numpy(np.int64).tobytes(), "low": table.min(axis=0), "high": table.max(axis=0),
            "norm": np.square(vectors.astype(float)).sum(axis=1).max(), "worst": some["least"].min()}
        return pd.DataFrame([made])

    keys = ", ".join(f"{x} long" for x in key)
    return rows.groupBy(*key).applyInPandas(
        pack, f"{keys}, ids binary, vectors binary, table binary, least binary, low array<double>, high array<double>, norm double, worst long")


def _in_parts(rows: DataFrame, key: str) -> DataFrame:
    """Add ``part``, so that each part of a key has about BLOCK rows."""
    parts = rows.groupBy(key).agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    return rows.join(parts, key).withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts")).drop("parts")


def _asking(blocks: DataFrame) -> DataFrame:
    return blocks.select([F.col(x).alias(f"q_{x}") for x in blocks.columns])


def _search(pairs: DataFrame, k: int) -> DataFrame:
    columns = [f"{q}{x}" for q in ("q_", "") for x in ("ids", "vectors", "table")]
    return pairs.select(*columns, "q_least").mapInPandas(lambda x: _searched(x, k), "query_id long, vec_id long, score long")


def whole_numbers(vector: Column, scale: int) -> Column:
    """floor(scale * x) for each component x; null for a vector with a missing or non-finite one."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(scale * x.cast("double"))))


def top_scores(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the ``k`` best rows of ``vectors`` for each of ``queries``.

    Both have vec_id and ``vector`` (array<long>).  The score is the inner
    product; equal scores are ranked by vec_id.  A row isn't compared with its own
    vec_id.  Rows without a vec_id or vector take no part.  A vector shorter than
    others counts as going on with zeros.  Squared norms must stay below 2^62.
    """
    spark = vectors.sparkSession
    small_batches(spark)
    vectors, queries = (x.where("vec_id is not null and vector is not null").select("vec_id", "vector") for x in (vectors, queries))
    # Of equal vectors only the smallest ids can be in a result: k, and one more as a query skips its own.
    equal = Window.partitionBy("vector").orderBy("vec_id")
    vectors = vectors.withColumn("copy", F.row_number().over(equal)).where(F.col("copy") <= k + 1).drop("copy")
    size = max(x.agg(F.max(F.size("vector"))).first()[0] or 0 for x in (vectors, queries))
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).collect()
    pivots = pivots_of(np.array([r.vector + [0] * (size - len(r.vector)) for r in sample], float).reshape(len(sample), size))

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                own = np.stack(batch["vector"]).astype(float)
                far = np.stack([np.linalg.norm(own - p, axis=1) for p in pivots], axis=1)
                yield batch.assign(far=[*far], cell=far.argmin(axis=1))

    def table(rows: DataFrame) -> DataFrame:
        longer = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size("vector"))).alias("vector")
        return rows.select("vec_id", longer).mapInPandas(
            placed, "vec_id long, vector array<long>, far array<double>, cell long").withColumn("least", F.lit(NOTHING))

    blocks = stage(_packed(_in_parts(table(vectors), "cell"), "cell", "part"), "vectors")
    asked = stage(table(queries), "queries")
    near = _asking(_packed(_in_parts(asked, "cell"), "cell", "part")).join(blocks.where("part = 0"), F.col("q_cell") == F.col("cell"))
    first = _search(near, k).groupBy(F.col("query_id").alias("vec_id")).agg(
        F.when(F.count("*") >= k, F.min("score")).alias("first"))
    asked = stage(asked.join(first, "vec_id", "left").withColumn("least", F.coalesce("first", "least")).drop("first"), "bounds")
    # Few queries make few blocks of mixed cells, as each block of queries is sent each block of vectors it needs.
    wanted = min(len(pivots), -(-asked.count() // BLOCK))
    asked = asked.withColumn("cell", F.floor(F.col("cell") * wanted / len(pivots)))
    asking = stage(_asking(_packed(_in_parts(asked, "cell"), "cell", "part")), "asked")
    numbers = blocks.select("cell", "part", "low", "high", "norm")
    gaps = F.zip_with(F.arrays_zip("low", "high"), F.arrays_zip("q_low", "q_high"),
                      lambda own, its: F.greatest(own["low"] - its["q_high"], its["q_low"] - own["high"], F.lit(0.0)))
    cap = (F.col("norm") + F.col("q_norm") - F.pow(F.array_max(gaps), 2)) / 2 + (F.col("norm") + F.col("q_norm")) * 1e-9 + 1
    met = stage(asking.select("q_cell", "q_part", "q_low", "q_high", "q_norm", "q_worst", F.explode(F.sequence(F.lit(0), F.lit(len(pivots) - 1))).alias("cell"))
                .join(numbers, "cell").where(cap >= F.col("q_worst")).select("q_cell", "q_part", "cell", "part"), "met")
    pairs = met.join(asking, ["q_cell", "q_part"]).join(blocks, ["cell", "part"])
    found = _search(pairs.repartition(max(1, min(met.count(), 10_000)), "q_cell", "q_part", "cell", "part"), k)
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
