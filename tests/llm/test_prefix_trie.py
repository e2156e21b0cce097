"""The conversation trie against brute force, on conversations made up for these tests."""

import hashlib
import random

from careerlens.llm.prefix_trie import prefix_trie, subtree_totals, with_end_digests


def test_totals_of_deep_and_lopsided_trees(spark):
    rng = random.Random(1)
    parents = {0: None} | {k: k - 1 for k in range(1, 40)}  # a chain
    parents |= {k: rng.choice([0, 5, rng.randrange(k)]) for k in range(40, 120)}
    parents |= {200: None, 201: None, 202: 201}  # other roots
    own = {k: rng.randrange(9) for k in parents}
    want = {k: [1, own[k]] for k in parents}
    for k in sorted(parents, reverse=True):
        if parents[k] is not None:
            want[parents[k]] = [a + b for a, b in zip(want[parents[k]], want[k])]
    tree = spark.createDataFrame([(k, p, 1, own[k]) for k, p in parents.items()], "node long, parent long, size long, own long")
    assert {r.node: [r.size, r.own] for r in subtree_totals(tree, ["size", "own"]).collect()} == want


def brute_force(conversations):
    nodes, children = {}, {}
    for conv_id, turns in conversations.items():
        for k in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:k]), []).append(conv_id)
    for node in nodes:
        if node:
            children.setdefault(node[:-1], []).append(node)
    totals, rows = {}, []
    for node in sorted(nodes, key=len, reverse=True):
        saved = (len(nodes[node]) - 1) * len(node[-1][1].split()) if node else 0
        below = [totals[x] for x in children.get(node, [])]
        totals[node] = sum(x for x, _ in below) or 1, saved + sum(x for _, x in below)
        ends = sorted(c for c in nodes[node] if len(conversations[c]) == len(node))
        rows.append((min(nodes[node]), len(node), min(nodes[node[:-1]]) if node else None, len(nodes[node]),
                     len(children.get(node, [])), *totals[node], hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows)


def test_trie_matches_brute_force(spark):
    rng = random.Random(2)
    conversations = {c: [(rng.choice(["user", "assistant"]), rng.choice(["hi", "how are you", ""])) for _ in range(rng.randrange(1, 6))]
                     for c in range(-3, 2500, 20)}
    conversations |= {c: [("user", "the same for all")] for c in range(5000, 7500)} | {1: [("", "")], 9999: []}
    rows = [(c, n, *turn, "n") for c, turns in conversations.items() for n, turn in enumerate(turns)]
    rows = [(c, None if c == 1 else n, role or None, text or None, x) for c, n, role, text, x in rows] + [(None, 0, "user", "no id", "n")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, name1 string")
    nodes = with_end_digests(*prefix_trie(turns, spark.createDataFrame([(9999,)], "conv_id long")))
    assert nodes.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert sorted(map(tuple, nodes.collect())) == brute_force(conversations)


def test_turns_are_ordered_and_repeated_ones_kept(spark):
    rows = [(1, 2, "b", "x"), (1, None, "a", "x"), (1, 2, "b", "x"), (1, 2, "a", "y")]
    turns = spark.createDataFrame(rows + [(2, n, *x) for n, x in enumerate([("a", "x"), ("a", "y"), ("b", "x"), ("b", "x")])],
                                  "conv_id long, turn long, role string, text string")
    nodes, ends = prefix_trie(turns)
    assert {r.n_convs for r in nodes.collect()} == {2}
    assert sorted(map(tuple, ends.collect())) == [(1, 1, 4), (2, 1, 4)]
    none = prefix_trie(turns.limit(0))
    assert with_end_digests(*none).count() == 0
