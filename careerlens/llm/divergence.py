"""How the words of sources differ, by count-level bitmaps.

Within a language, a source's share of a word depends on nothing but how often the
word occurs in it.  So the words are kept as bitmaps, one for each source and count.
The AND of two sources' bitmaps, bits counted, tells how many words occur k times in
one and l times in the other; that number times the difference of the two shares is
what they add to the sources' divergence.  Words that a source lacks are the
complement of its bitmaps, so they are never stored.

Words are dealt into small blocks of similar frequency.  A block has few different
counts, and one task needs no more than a block.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careerlens.llm.tables import by_group, small_batches
from careerlens.session import stage

LEAST_DOCS = 30
ADDED = 5  # to every count, so that no share is zero
ONE = 1_000_000_000  # shares are in parts of this
TOP_TERMS = 50
BLOCK_TERMS = 512
HELD_TERMS = 200_000  # by a task, before it hands its counts on
#: Terms are runs of ASCII letters, in lower case, and of all characters beyond ASCII.
_TERMS = bytes(b if b > 127 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def terms(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(_TERMS).split()


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    found: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def rows() -> pd.DataFrame:
        made = [(*group, term.decode("utf-8", "surrogatepass"), n, docs[term])
                for group, (counts, docs) in found.items() for term, n in counts.items()]
        made += [(*group, None, 0, 0) for group in found]
        found.clear()
        return pd.DataFrame(made, columns=["lang", "source", "term", "n", "docs"])

    for batch in batches:
        for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
            counts, docs = found.setdefault((lang, source), (Counter(), Counter()))
            own = terms(text)
            counts.update(own)
            docs.update({*own})
        if sum(len(counts) for counts, _ in found.values()) > HELD_TERMS:
            yield rows()
    yield rows()


def term_counts(docs: DataFrame) -> DataFrame:
    """lang, source, term, n (occurrences) and docs (documents that have it); each group also has a row of a null term."""
    small_batches(docs.sparkSession)
    kept = docs.select(*[F.coalesce(x, F.lit("")).alias(x) for x in ("lang", "source", "text")])
    return (kept.mapInPandas(_counted, "lang string, source string, term string, n long, docs long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def _share(count: Column, total: Column, kinds: Column) -> Column:
    """1 + floor(ONE * (count + ADDED) / (total + ADDED * kinds)), exactly."""
    return F.call_function("div", (count + ADDED).cast("decimal(19,0)") * F.lit(ONE).cast("decimal(10,0)"),
                           (total + F.lit(ADDED) * kinds).cast("decimal(19,0)")) + 1


def _compare(block: pd.DataFrame) -> Iterator[tuple[str, str, str, int]]:
    """The divergence of each two sources over one block's terms."""
    kinds, at = np.unique(block["term"].fillna("").to_numpy(str), return_inverse=True)
    words = len(kinds) // 64 + 1
    size = len(kinds) - ("" in kinds[:1])
    sources = []
    for source, own in block.assign(at=at).groupby("source"):
        none, own = own["p"][own["term"].isna()].iloc[0], own[own["term"].notna()]
        levels, first, level = np.unique(own["n"], return_index=True, return_inverse=True)
        bits = np.zeros((len(levels), words), np.uint64)
        place = own["at"].to_numpy()
        np.bitwise_or.at(bits, (level, place // 64), np.uint64(1) << (place % 64).astype(np.uint64))
        sources.append((source, bits, np.bincount(level, minlength=len(levels)), np.r_[none, own["p"].to_numpy()[first]]))
    lang = block["lang"].iloc[0]
    for (a, bits, sizes, p), (b, others, counts, q) in combinations(sources, 2):
        cells = np.zeros((len(p), len(q)), np.int64)
        cells[1:, 1:] = sum(np.bitwise_count(bits[:, None, w] & others[None, :, w]).astype(np.int64) for w in range(words))
        cells[1:, 0] = sizes - cells[1:, 1:].sum(axis=1)
        cells[0, 1:] = counts - cells[1:, 1:].sum(axis=0)
        cells[0, 0] = size - cells.sum()
        yield lang, a, b, int((cells * np.abs(p[:, None] - q)).sum())


def divergence(docs: DataFrame, least_docs: int = LEAST_DOCS, top_terms: int = TOP_TERMS) -> tuple[DataFrame, DataFrame]:
    """How far the sources of each language are apart, and the terms that set each one apart.

    ``docs`` has text, lang and source; missing ones are empty.  Each language keeps
    the terms of at least ``least_docs`` documents.  A term's share in a source is
    in parts of ONE, rounded down, plus 1; every count is raised by ADDED first.

    Pairs: lang, source, other and value, the sum of the differences of the shares
    over all kept terms, for each two sources of a language in both orders; 0 where
    no term is kept.  Terms: lang, source, term, value and rank for the
    ``top_terms`` terms whose share in the source most exceeds that in its language.
    """
    counts = stage(term_counts(docs), "term-counts")
    kept = stage(counts.where("term is not null").groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("everywhere"))
                 .where(F.col("docs") >= least_docs).select("lang", "term", "everywhere"), "terms")
    cells = stage(counts.where("term is not null").select("lang", "source", "term", "n").join(kept, ["lang", "term"]), "cells")
    langs = kept.groupBy("lang").agg(F.count("*").alias("kinds"), F.sum("everywhere").alias("lang_total"))
    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = stage(counts.where("term is null").select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
                   .fillna(0, ["total", "kinds", "lang_total"]), "groups")
    shares = cells.join(groups, ["lang", "source"]).withColumns({
        "p": _share(F.col("n"), F.col("total"), F.col("kinds")), "q": _share(F.col("everywhere"), F.col("lang_total"), F.col("kinds"))})

    best = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "term")
    terms = (shares.where("p > q").select("lang", "source", "term", (F.col("p") - F.col("q")).alias("value"))
             .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top_terms))

    band = F.floor(2 * F.log2("everywhere"))
    bands = kept.groupBy("lang", band.alias("band")).agg(F.ceil(F.count("*") / BLOCK_TERMS).alias("parts"))
    dealt = (shares.withColumn("band", band).join(bands, ["lang", "band"])
             .select("lang", "source", "term", "n", "p", F.xxhash64("lang", "band", F.pmod(F.xxhash64("term"), "parts")).alias("block")))
    # Each block hears of every source, and each language has a block without terms.
    blocks = (bands.select("lang", "band", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
              .unionByName(groups.select("lang", F.lit(-1).cast("long").alias("band"), F.lit(0).cast("long").alias("part")).distinct()))
    nothing = F.when(F.col("kinds") > 0, _share(F.lit(0), F.col("total"), F.col("kinds"))).otherwise(0)
    absent = blocks.join(groups, "lang").select("lang", "source", F.lit(None).cast("string").alias("term"), F.lit(0).cast("long").alias("n"),
                                                nothing.alias("p"), F.xxhash64("lang", "band", "part").alias("block"))
    sums = stage(by_group(dealt.unionByName(absent), "block", _compare, {"lang": "string", "a": "string", "b": "string", "value": "long"})
                 .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")), "pairs")
    pairs = sums.select("lang", F.col("a").alias("source"), F.col("b").alias("other"), "value").union(sums.select("lang", "b", "a", "value"))
    return pairs, terms
