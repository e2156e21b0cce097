"""Passages that repeat across documents, found by super-k-mers.

A window is a run of consecutive words.  Its minimiser is the smallest hash among
the short word runs inside it, so equal windows have equal minimisers, and
neighbouring windows mostly share theirs.  Windows in a row with one minimiser
travel together as one packed string, a super-k-mer, to the minimiser's bucket.
There the windows are sorted, which finds each one's first document exactly.

Only minimisers that occur in several documents can belong to repeated windows,
so only their strings are packed.  Equal strings are merged on the way, and known
by their SHA-256 from then on; a bucket with many different ones is cut into cells.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careerlens.llm.tables import by_group, cut, spread, text_hash, texts
from careerlens.session import stage

WINDOW = 50
MINIMISER_WORDS = 10
MOST_WINDOWS = 1_000  # of one packed string
#: Words end at ASCII white space.
_WORD = re.compile(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")


def one_spaced(text: Column) -> Column:
    """The words of ``text`` joined by one space."""
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "))


def super_kmers(text: str, window: int = WINDOW, size: int = MINIMISER_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The minimisers of a text's windows in order, and the first window of each, ending with the number of windows."""
    words = text.encode("utf-8", "surrogatepass").split()
    if len(words) < window:
        return np.empty(0, np.int64), np.zeros(1, np.int32)
    own = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    size = min(size, window)
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + own[k:k + len(runs)]
    runs = (runs ^ runs >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    # The smallest of ``span`` neighbours, from the smallest of 1, 2, 4, ... neighbours.
    span, reach = window - size + 1, 1
    while reach < span:
        step = min(reach, span - reach)
        runs, reach = np.minimum(runs[:-step], runs[step:]), reach + step
    starts = np.flatnonzero(np.r_[True, runs[1:] != runs[:-1]])
    ends = np.r_[starts[1:], len(runs)]
    if (ends - starts).max() > MOST_WINDOWS:
        starts = np.concatenate([np.arange(a, b, MOST_WINDOWS) for a, b in zip(starts, ends)])
    return runs[starts].view(np.int64), np.r_[starts, len(runs)].astype(np.int32)


def _owners(cell: pd.DataFrame, window: int) -> Iterator[tuple[int, bytes, list[int]]]:
    """For each packed string, the first document of each of its windows."""
    found = []
    strings = [x.split(" ") for x in cell["words"]]
    for n, (words, first) in enumerate(zip(strings, cell["first_id"])):
        found += [(" ".join(words[k:k + window]), first, n, k) for k in range(len(words) - window + 1)]
    found.sort()
    owners = [[0] * (len(words) - window + 1) for words in strings]
    for _, same in groupby(found, key=lambda x: x[0]):
        first = None
        for _, doc_id, n, k in same:
            first = doc_id if first is None else first
            owners[n][k] = first
    return zip(cell["minimiser"], cell["name"], owners)


def _without(text: str, starts: np.ndarray, window: int) -> tuple[int, str]:
    """The number of words that windows at ``starts`` cover, and ``text`` without them."""
    words = _WORD.findall(text)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    gone = np.cumsum(edges)[:-1] > 0
    return int(gone.sum()), "".join(word for word, out in zip(words, gone) if not out)


def shortened(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """doc_id, text_hash, n_removed and the text that is left, for documents that lose words.

    A document loses each word that lies in a window whose words also occur in
    a row in a document with a smaller doc_id.  White space after a kept word
    stays.  Texts shorter than a window, missing ones and rows without a doc_id
    lose nothing and take nothing from others.  Rows with one doc_id don't
    shorten each other.
    """
    @F.pandas_udf("minimiser array<long>, start array<int>")
    def spans(batch: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([super_kmers(x, window) for x in batch], columns=["minimiser", "start"])

    @F.pandas_udf("array<string>")
    def packed(texts: pd.Series, starts: pd.Series, counts: pd.Series) -> pd.Series:
        made = []
        for text, own, count in zip(texts, starts, counts):
            words = text.encode("utf-8", "surrogatepass").split()
            made.append([b" ".join(words[a:a + n + window - 1]).decode("utf-8", "surrogatepass") for a, n in zip(own, count)])
        return pd.Series(made)

    @F.pandas_udf("n_removed long, text string")
    def rest(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_without(*x, window) for x in zip(texts, starts)], columns=["n_removed", "text"])

    rows = texts(docs).where("doc_id is not null").withColumn("text_hash", text_hash(F.col("text")))
    own = stage(rows.select("doc_id", "text_hash", spans("text").alias("own")).where("size(own.minimiser) > 0"), "super-kmers")
    own = own.select("doc_id", "text_hash", F.col("own.start").alias("starts"), F.posexplode("own.minimiser").alias("at", "minimiser"))
    # A table keeps no partitioning by minimiser, so Spark can split the join with it where one is very common.
    shared = stage(own.groupBy("minimiser").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"))
                   .where("a < b").select("minimiser"), "shared-minimisers")
    own = own.select("doc_id", "text_hash", "minimiser", F.col("starts")[F.col("at")].alias("start"),
                     (F.col("starts")[F.col("at") + 1] - F.col("starts")[F.col("at")]).alias("count"))
    suspects = own.join(shared, "minimiser").groupBy("doc_id", "text_hash").agg(
        F.collect_list(F.struct("minimiser", "start", "count")).alias("own"))
    suspects = stage(rows.join(suspects, ["doc_id", "text_hash"]), "suspects")

    strings = (suspects.withColumn("words", packed("text", "own.start", "own.count"))
               .select("doc_id", "text_hash", F.explode(F.arrays_zip("own", "words")).alias("one"))
               .select("doc_id", "text_hash", "one.own.*", "one.words").withColumn("name", F.unhex(F.sha2("words", 256))))
    kinds = stage(strings.groupBy("minimiser", "name", "words").agg(F.min("doc_id").alias("first_id")), "strings")
    owners = by_group(spread(kinds, "minimiser", "name", 5_000, hot=True), "cell", lambda cell: _owners(cell, window),
                      {"minimiser": "long", "name": "binary", "owners": "array<long>"})
    # A string that is alone in its bucket has one first document for all of its windows.
    alone = F.when(F.col("first_id") < F.col("doc_id"), F.sequence(F.lit(0), F.col("count") - 1))
    owned = F.filter(F.sequence(F.lit(0), F.col("count") - 1), lambda k: F.get("owners", k) < F.col("doc_id"))
    kinds = cut(kinds.drop("words").join(owners, ["minimiser", "name"], "left"))
    hits = (strings.drop("words").join(kinds, ["minimiser", "name"])
            .withColumn("hits", F.when(F.col("owners").isNull(), alone).otherwise(owned)).where("size(hits) > 0")
            .select("doc_id", "text_hash", F.transform("hits", lambda k: k + F.col("start")).alias("hits"))
            .groupBy("doc_id", "text_hash").agg(F.flatten(F.collect_list("hits")).alias("hits")))
    return (suspects.select("doc_id", "text_hash", "text").join(cut(hits), ["doc_id", "text_hash"])
            .dropDuplicates(["doc_id", "text_hash"])
            .select("doc_id", "text_hash", rest("text", "hits").alias("rest")).select("doc_id", "text_hash", "rest.*"))


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with repeated passages cut out of their texts, all rows and columns kept."""
    less = shortened(docs, window).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("text").alias("_rest"))
    joined = docs.join(less, (docs["doc_id"] == F.col("_id")) & (text_hash(docs["text"]) == F.col("_hash")), "left")
    text = F.coalesce(F.col("_rest"), docs["text"]).alias("text")
    return joined.select(*[text if name == "text" else docs[name] for name in docs.columns])
