"""Near-duplicates by SimHash, found with a pigeonring filter.

A 64-bit fingerprint is cut into a ring of ``distance + 1`` segments.  If two
fingerprints differ in at most ``distance`` bits, then some segment starts a
chain in which the first segment has no difference and every longer run of
consecutive segments stays within its proportional share of the budget.  Such a
chain gives the keys to look for partners by: the first segment whole, and, of
the next two, which differ in few bits, all but as many parts as may differ.
Within a key the chain's remaining budgets prune the candidates before the full
bit count.  No pair within the distance is missed.

Equal fingerprints are merged first.  A key with many fingerprints is cut into
cells, and a cell reports only links that span its groups, at most one less than
it has fingerprints, never all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careerlens.llm.tables import by_group, components, cut, spread, text_hash, texts, without
from careerlens.session import stage

BITS = 64
SHINGLE_WORDS = 4
DISTANCE = 4
SEED = 42
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash over all word shingles, repeats included; 0 for a text without words.

    A bit is 1 if it is set in more than half of the shingles' hashes.  A text of
    fewer words is one shingle.  Words end at ASCII white space.
    """
    words = text.encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    runs = range(max(1, len(words) - shingle_words + 1))
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle_words]), SEED) for i in runs], "<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, text_hash and the fingerprint (as a signed long) of each row."""
    @F.pandas_udf("long")
    def prints(batch: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(x, shingle_words) for x in batch], np.uint64).view(np.int64))

    return texts(docs).select("doc_id", text_hash(F.col("text")).alias("text_hash"), prints("text").alias("fingerprint"))


def _mask(start: float, end: float) -> int:
    """Bits from ``start`` to ``end`` on the ring."""
    return sum(1 << (i % BITS) for i in range(round(start), round(end)))


def chains(distance: int, parts: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """(key mask, [(mask, budget), ...]) for each way in which a chain can start."""
    segments = distance + 1
    width = BITS / segments
    found = []
    for i in range(segments):
        start = i * width
        budgets = [(_mask(start, start + n * width), n * distance // segments) for n in range(2, segments + 1)]
        follow, differ = (budgets[1] if segments > 2 else budgets[0]) if budgets else (0, 0)
        size = (follow & ~_mask(start, start + width)).bit_count() / parts
        cuts = [_mask(start + width + p * size, start + width + (p + 1) * size) for p in range(parts)]
        for same in combinations(cuts, parts - differ):
            found.append((_mask(start, start + width) | sum(same), budgets))
    return found


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def linked(prints: DataFrame, distance: int = DISTANCE, parts: int = 4) -> DataFrame:
    """Links (a, b) between fingerprints that differ in at most ``distance`` bits.

    ``prints`` has one distinct ``fingerprint`` a row.  The links join the same
    fingerprints as all pairs within the distance would.  More ``parts`` make
    more keys of more bits, which suits larger corpora.
    """
    ring = chains(distance, parts)
    keys = F.array(*[
        F.struct(F.lit(n).alias("chain"), F.xxhash64(F.lit(n), F.col("fingerprint").bitwiseAND(F.lit(_signed(key)))).alias("key"))
        for n, (key, _) in enumerate(ring)])
    rows = prints.select("fingerprint", F.explode(keys).alias("at")).select("fingerprint", "at.*")

    def spanning(cell: pd.DataFrame) -> Iterator[tuple[int, int]]:
        budgets = ring[cell["chain"].iloc[0]][1]
        rest = np.unique(cell["fingerprint"].to_numpy()).view(np.uint64)
        reached: list[np.uint64] = []
        while len(rest):
            if reached:
                one = reached.pop()
            else:
                one, rest = rest[0], rest[1:]
            differ, near = rest ^ one, np.arange(len(rest))
            for mask, budget in budgets:
                near = near[np.bitwise_count(differ[near] & np.uint64(mask)) <= budget]
            if len(near):
                yield from ((one.view(np.int64), other) for other in rest[near].view(np.int64))
                reached.extend(rest[near])
                rest = np.delete(rest, near)

    return by_group(spread(rows, "key", "fingerprint"), "cell", spanning, {"a": "long", "b": "long"})


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """doc_id, text_hash, fingerprint (16 hex digits) and component_id for each row of ``docs``.

    component_id is the smallest doc_id that links reach, the row's own
    included.  Rows without a doc_id link like others; a component of such rows
    alone has no component_id.  Texts without words share fingerprint 0.
    """
    rows = cut(fingerprints(docs, shingle_words))
    prints = cut(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    groups = cut(components(linked(prints, distance)))
    first = (prints.join(groups, F.col("fingerprint") == F.col("node"), "left")
             .withColumn("component", F.coalesce("component", "fingerprint")))
    # Written first: Spark can then split the join where one component has very many fingerprints.
    lowest = stage(first.groupBy("component").agg(F.min("first_id").alias("component_id")), "components")
    named = cut(first.join(lowest, "component").select("fingerprint", "component_id"))
    return rows.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "text_hash")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """``docs`` with the smallest doc_id of each group of near-duplicates, all columns kept.

    Rows without a doc_id go where a row with one is near, else they stay.
    """
    found = near_duplicates(docs, shingle_words, distance)
    return without(docs, found.where("component_id is not null and not doc_id <=> component_id"))
