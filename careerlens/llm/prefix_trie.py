"""Shared prefixes of conversations as a trie, with totals of every subtree.

Conversations that begin with the same turns share nodes.  A node stands for one
sequence of turns and is named by its smallest conversation and its depth, so
names need no central numbering.

Totals over subtrees come from parallel tree contraction.  Each round first rakes:
leaves hand their totals to their parents and go.  Then it compresses: nodes with one
child that draw a higher number than this child and their parent are taken out, and
the child hangs on the parent.  That thins out any tree, however deep or lopsided, so
the number of rounds grows with the logarithm of its size.  Going back through
the rounds gives the nodes taken out their totals too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careerlens.session import stage

#: Ids of this range of numbers are joined to one text before a node's digest.
IDS_TOGETHER = 1024


def subtree_totals(tree: DataFrame, values: Sequence[str]) -> DataFrame:
    """``node`` and each of ``values`` summed over the node's subtree, itself included.

    ``tree`` has ``node`` (unique), its ``parent`` (null for a root) and the values
    (long, not null).  Several roots are fine.  Every parent must be a node.
    """
    def each(make) -> list[Column]:
        return [made.alias(name) for v in values for name, made in make(v)]

    own, up = F.col, lambda v: F.col(f"up_{v}")  # up: what a node adds to its parent beside its own total
    kids = tree.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("kids"))
    live = stage(tree.select("node", "parent", *values).join(kids, "node", "left").fillna(0, "kids").select(
        "*", *each(lambda v: [(f"up_{v}", F.lit(0).cast("long"))])), "tree")
    leaf, rounds = F.col("kids") == 0, []
    while not live.isEmpty():
        raked = live.where(leaf).select("node", *values)
        given = live.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
            F.count(F.when(~leaf, 1)).alias("left"), F.min(F.when(~leaf, F.col("node"))).alias("heir"),
            *each(lambda v: [(f"add_{v}", F.coalesce(F.sum(F.when(leaf, own(v) + up(v))), F.lit(0)))]))
        rest = live.where(~leaf).join(given, "node").select(
            "node", "parent", F.col("left").alias("kids"), "heir",
            *each(lambda v: [(v, own(v) + F.col(f"add_{v}")), (f"up_{v}", up(v))]))

        drawn, below, above = (F.xxhash64(F.lit(len(rounds)), name) for name in ("node", "heir", "parent"))
        out = (F.col("kids") == 1) & F.col("parent").isNotNull() & (drawn > below) & (drawn > above)
        gone = rest.where(out).select(
            F.col("heir").alias("node"), F.col("node").alias("gone"), F.col("parent").alias("above"),
            *each(lambda v: [(f"gone_{v}", own(v)), (f"gone_up_{v}", up(v))]))
        live = stage(rest.where(~F.coalesce(out, F.lit(False))).join(gone, "node", "left").select(
            "node", F.coalesce("above", "parent").alias("parent"), "kids", "gone", *values,
            # The total of the node taken out is its heir's and this.
            *each(lambda v: [(f"rest_{v}", up(v) + F.col(f"gone_{v}"))]),
            *each(lambda v: [(f"up_{v}", up(v) + F.coalesce(F.col(f"gone_{v}") + F.col(f"gone_up_{v}"), F.lit(0)))])), "compressed")
        rounds.append((raked, live.where("gone is not null").select("gone", "node", *[f"rest_{v}" for v in values])))
    totals = tree.select("node", *values).limit(0)
    for number, (raked, compressed) in reversed([*enumerate(rounds)]):
        back = compressed.join(totals, "node").select(
            F.col("gone").alias("node"), *each(lambda v: [(v, own(v) + F.col(f"rest_{v}"))]))
        totals = totals.unionByName(back).unionByName(raked)
        if number % 2 == 0:  # keeps the plan short
            totals = stage(totals, "totals")
    return totals


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie over all conversations, and where each conversation ends.

    ``turns`` has conv_id, turn, role and text.  Turns are ordered by ``turn``, a
    missing one first, and those of equal numbers by role and text.  Missing roles
    and texts are empty; repeated rows are turns of their own.  Rows without a
    conv_id are left out.  ``conversations`` may name (conv_id) some that have no turns.

    Nodes: conv_id (the smallest conversation that starts with this sequence of
    turns), depth (its turns; 0 for the root), parent_conv_id, n_convs, n_children,
    n_leaves, and saved_tokens: the words that storing each node of the subtree
    once saves over storing it for each of its conversations.
    Ends: conv_id, node_conv_id and depth.
    """
    turns = turns.where("conv_id is not null").select(
        "conv_id", "turn", *[F.coalesce(x, F.lit("")).alias(x) for x in ("role", "text")])
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    # A sequence is known by two combined hashes of its turns, each taken with its place.
    marks = {f"mark{k}": F.xxhash64(F.lit(k), "depth", "role", "text") for k in (1, 2)}
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = (turns.withColumn("depth", F.row_number().over(order)).withColumns(marks)
            .withColumns({f"name{k}": F.bit_xor(f"mark{k}").over(so_far) for k in (1, 2)})
            .select("conv_id", "depth", "name1", "name2", *[F.col(f"name{k}").bitwiseXOR(F.col(f"mark{k}")).alias(f"parent{k}") for k in (1, 2)],
                    F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words")))
    everyone = turns.select("conv_id")
    if conversations is not None:
        everyone = everyone.union(conversations.where("conv_id is not null").select("conv_id"))
    zero = F.lit(0).cast("long")
    roots = everyone.distinct().select("conv_id", F.lit(0).alias("depth"), zero.alias("name1"), zero.alias("name2"),
                                       zero.alias("parent1"), zero.alias("parent2"), zero.alias("words"))
    rows = stage(rows.unionByName(roots), "prefixes")
    name = ["depth", "name1", "name2"]
    nodes = stage(rows.groupBy(*name).agg(
        F.min("conv_id").alias("first_id"), F.count("*").alias("n_convs"),
        *[F.max(x).alias(x) for x in ("parent1", "parent2", "words")]), "nodes")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("name1").alias("parent1"), F.col("name2").alias("parent2"),
                           F.col("first_id").alias("parent_id"))
    # Written at once: Spark can then split the join where one node has very many children.
    nodes = stage(nodes.join(parents, ["depth", "parent1", "parent2"], "left"), "linked")
    node = F.struct(F.col("first_id").alias("conv_id"), "depth")
    parent = F.when(F.col("depth") > 0, F.struct(F.col("parent_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")))
    tree = nodes.select(node.alias("node"), parent.alias("parent"), "n_convs",
                        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    children = tree.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    tree = stage(tree.join(children, "node", "left").fillna(0, "n_children")
                 .withColumn("n_leaves", (F.col("n_children") == 0).cast("long")), "trie")
    totals = subtree_totals(tree, ["n_leaves", "saved_tokens"])
    described = tree.select("node", F.col("parent.conv_id").alias("parent_conv_id"), "n_convs", "n_children").join(totals, "node").select(
        "node.conv_id", F.col("node.depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
    last = rows.groupBy("conv_id").agg(F.max(F.struct(*name)).alias("at")).select("conv_id", "at.*")
    ends = last.join(nodes.select(*name, F.col("first_id").alias("node_conv_id")), name)
    return described, stage(ends.select("conv_id", "node_conv_id", F.col("depth").cast("long").alias("depth")), "ends")


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    at, digest, done = None, None, []
    for batch in batches:
        for *key, ids in zip(batch["node_conv_id"], batch["depth"], batch["ids"]):
            if key != at:
                if at:
                    done.append((*at, digest.hexdigest()))
                at, digest = key, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield pd.DataFrame(done, columns=["conv_id", "depth", "ends_sha256"])
        done = []
    if at:
        yield pd.DataFrame([(*at, digest.hexdigest())], columns=["conv_id", "depth", "ends_sha256"])


def with_end_digests(nodes: DataFrame, ends: DataFrame) -> DataFrame:
    """``nodes`` with ends_sha256: the SHA-256 of the ids, ascending and comma-joined, that end there.

    Ids are joined by ranges of numbers first and the texts hashed one after
    another, so a node where very many conversations end needs little memory.
    """
    texts = ends.groupBy("node_conv_id", "depth", F.floor(F.col("conv_id") / IDS_TOGETHER).alias("range")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda x: x.cast("string")), ",").alias("ids"))
    digests = (texts.repartition("node_conv_id", "depth").sortWithinPartitions("node_conv_id", "depth", "range")
               .select("node_conv_id", "depth", "ids").mapInPandas(_digests, "conv_id long, depth long, ends_sha256 string"))
    return nodes.join(digests, ["conv_id", "depth"], "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)))
