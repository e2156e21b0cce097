"""Shards of near-equal bytes by k-d tree partitioning.

Documents are points in a space of metadata dimensions.  The tree starts with
all of them and splits a node at the weighted median (by bytes) of its widest
dimension, until a leaf holds the bytes of one shard.  A node for an odd number
of shards splits in the nearest ratio.  Medians are found on all executors at
once: each pass sums bytes per interval, for every node of a level, and the next
pass divides only the interval that holds the median.

Only the tree and those sums reach Spark's driver, both bounded by the number of
shards.  Documents with equal texts have equal coordinates and stay together.  A
text whose copies alone exceed a shard gets a shard of its own first.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careerlens.llm.tables import cut, numbered, texts

SHARDS = 24
INTERVALS = 1024
ROW_BYTES = 8


@dataclass
class Node:
    """Documents for which ``where`` holds; they go to ``shards`` shards from ``first`` on."""

    where: Column
    first: int
    shards: int
    total: int = 0
    by: str = ""
    low: int = 0
    high: int = 0
    below: int = 0
    cut: int | None = field(default=None)


def _dimensions() -> dict[str, Column]:
    """Metadata of a text as whole numbers; the hash in the low bits tells texts apart."""
    own = F.col("digest").bitwiseAND(F.lit((1 << 32) - 1))
    lines = F.regexp_count("text", F.lit("\n"))
    return {"length": F.shiftleft(F.octet_length("text").cast("long"), 32) + own,
            "lines": F.shiftleft(lines.cast("long"), 32) + own,
            "digest": F.shiftrightunsigned("digest", 2)}


def _split(points: DataFrame, nodes: list[Node], widths: dict[str, int], tolerance: int) -> None:
    """Set ``by`` and ``cut`` of each node: points with ``by`` < ``cut`` go to its first half."""
    place = F.coalesce(*[F.when(n.where, k) for k, n in enumerate(nodes)])
    here = points.withColumn("node", place).where("node is not null")
    ranges = {r["node"]: r for r in here.groupBy("node").agg(F.sum("size").alias("total"), *[
        f(d).alias(f"{f.__name__}_{d}") for d in widths for f in (F.min, F.max)]).collect()}
    for k, n in enumerate(nodes):
        if r := ranges.get(k):
            n.total = r["total"]
            n.by = max(widths, key=lambda d: (r[f"max_{d}"] - r[f"min_{d}"]) / max(1, widths[d]))
            n.low, n.high = r[f"min_{n.by}"], r[f"max_{n.by}"] + 1
    open_ = {k: n for k, n in enumerate(nodes) if n.by}
    while open_:
        steps = {k: max(1, -(-(n.high - n.low) // INTERVALS)) for k, n in open_.items()}
        interval = F.coalesce(*[
            F.when((F.col("node") == k) & (F.col(n.by) >= n.low) & (F.col(n.by) < n.high),
                   F.floor((F.col(n.by) - n.low) / steps[k])) for k, n in open_.items()])
        sums: dict[int, list[tuple[int, int]]] = {}
        for r in (here.withColumn("interval", interval).where("interval is not null")
                  .groupBy("node", "interval").agg(F.sum("size").alias("size")).collect()):
            sums.setdefault(r["node"], []).append((r["interval"], r["size"]))
        for k, n in list(open_.items()):
            aim = n.total * (n.shards // 2) // n.shards
            for at, size in sorted(sums[k]):
                if n.below + size >= aim:
                    break
                n.below += size
            start = n.low + at * steps[k]
            if steps[k] == 1 or size <= tolerance:
                n.cut = start if aim - n.below < n.below + size - aim else start + steps[k]
                del open_[k]
            else:
                n.low, n.high = start, min(n.high, start + steps[k])


def shards_of(points: DataFrame, dimensions: list[str], shards: int = SHARDS) -> Column:
    """The shard (0 to ``shards`` - 1) of a row of ``points``, as an expression over its columns.

    ``points`` has a ``size`` and long ``dimensions``; rows equal in all of them
    share a shard.
    """
    ends = points.agg(F.sum("size"), *[f(d) for d in dimensions for f in (F.min, F.max)]).first()
    if ends[0] is None:
        return F.lit(0)
    widths = {d: ends[2 * k + 2] - ends[2 * k + 1] for k, d in enumerate(dimensions)}
    rest, left, shard = ends[0], shards, None
    large = points.groupBy(*dimensions).agg(F.sum("size").alias("size")).orderBy(F.desc("size"), *dimensions).limit(shards)
    alone: list[tuple[Column, int]] = []
    for r in large.collect():
        if left > 1 and r["size"] * left >= rest:
            rest, left = rest - r["size"], left - 1
            same = F.lit(True)
            for d in dimensions:
                same &= F.col(d) == r[d]
            alone.append((same, left))
    others = F.lit(True)
    for same, _ in alone:
        others &= ~same
    nodes, leaves = [Node(others, 0, left)], []
    while nodes:
        leaves += [n for n in nodes if n.shards == 1]
        nodes = [n for n in nodes if n.shards > 1]
        if nodes:
            _split(points, nodes, widths, tolerance=max(1, ends[0] // shards // 500))
        halves = []
        for n in nodes:
            if n.cut is None:  # no documents
                continue
            less, part = F.col(n.by) < n.cut, n.shards // 2
            halves += [Node(n.where & less, n.first, part), Node(n.where & ~less, n.first + part, n.shards - part)]
        nodes = halves
    for same, number in [*alone, *[(n.where, n.first) for n in leaves]]:
        shard = F.when(same, number) if shard is None else shard.when(same, number)
    return F.lit(0) if shard is None else shard.otherwise(0)


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot for each row of ``docs``.

    size is the text's UTF-8 bytes plus 8 (a missing text has none); slots
    count from 0 within a shard.  Equal texts share a shard, a missing text
    being equal to an empty one.  With few or no documents some shards are empty.
    """
    dimensions = _dimensions()
    points = texts(docs).withColumn("digest", F.xxhash64("text"))
    points = cut(points.select(
        "doc_id", (F.octet_length("text") + ROW_BYTES).cast("long").alias("size"),
        F.crc32(F.encode("text", "UTF-8")).alias("text_crc32"), *[c.alias(d) for d, c in dimensions.items()]))
    placed = cut(points.select("doc_id", "size", "text_crc32",
                               shards_of(points, list(dimensions), shards).cast("int").alias("shard")))
    return numbered(placed, ["shard"], ["doc_id", "text_crc32"]).withColumnRenamed("position", "slot")
