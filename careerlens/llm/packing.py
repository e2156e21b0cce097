"""Token sequences of fixed length, packed by non-negative least squares.

A document is cut into whole windows and one remainder.  Remainders are combined:
every way to fill a window with two or three lengths is a column, and
non-negative least squares finds how often to use each so that the columns add up
to the histogram of lengths.  The counts are rounded down to what the histogram
holds; what is left over is packed greedily, longest first.

The plan is made from the histogram alone, which has one count for each length
below the window, whatever the corpus.  Spark then numbers the pieces of each
length and looks up each number's place in the plan.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from careerlens.llm.tables import cut, numbered, texts
from careerlens.session import stage

WINDOW = 1024
END = 0
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: The pattern's engine fails on runs of white space some ten times as long.
LONG_RUN = regex.compile(r"\p{White_Space}{100000,}")


@lru_cache(maxsize=1)
def byte_level_encoding(tokenizer: str) -> tiktoken.Encoding:
    """The byte-level BPE of a tokenizers JSON file's text, merges ranked by id."""
    told = json.loads(tokenizer)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]  # written as the characters from 256 on
    byte = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}
    special = {x["content"]: x["id"] for x in told["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): n for token, n in told["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=1)
def _library(tokenizer: str) -> Tokenizer:
    return Tokenizer.from_str(tokenizer)


def token_ids(text: str, tokenizer: str) -> np.ndarray:
    """The ids of ``text``.  Very long runs of white space are taken out and encoded by themselves."""
    encoding, made, at = byte_level_encoding(tokenizer), [], 0
    for run in LONG_RUN.finditer(text) if len(text) >= 100_000 else ():
        # The last white-space character belongs to the word that follows, unless a special string or nothing does.
        end = run.end() - (run.end() < len(text) and not text.startswith((*encoding.special_tokens_set,), run.end()))
        made.append(encoding.encode_to_numpy(text[at:run.start()], allowed_special="all"))
        made.append(np.array(_library(tokenizer).encode(text[run.start():end], add_special_tokens=False).ids))
        at = end
    return np.concatenate([*made, encoding.encode_to_numpy(text[at:], allowed_special="all")])


def pieces(docs: DataFrame, tokenizer_file: str, window: int = WINDOW, end: int = END) -> DataFrame:
    """doc_id, start, length, ids and doc_tokens of each piece of at most ``window`` tokens.

    ids holds little-endian unsigned 32-bit integers.  Every document ends with
    the id ``end``, so one without text is one piece of one token.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()

    @F.pandas_udf("binary")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(lambda text: np.append(token_ids(text, tokenizer), end).astype("<u4").tobytes())

    rows = texts(docs).select("doc_id", encoded("text").alias("all"))
    tokens = F.octet_length("all").cast("long") / 4
    rows = rows.select("doc_id", "all", tokens.cast("long").alias("doc_tokens"))
    rows = rows.withColumn("start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("doc_tokens") - 1, F.lit(window).cast("long"))))
    ids = F.substring("all", (F.col("start") * 4 + 1).cast("int"), F.lit(window * 4))
    return rows.select("doc_id", "start", F.least(F.lit(window), F.col("doc_tokens") - F.col("start")).alias("length"),
                       ids.alias("ids"), "doc_tokens")


def _combinations(window: int) -> np.ndarray:
    """Every pair and triple of lengths that fills ``window``, longest first, padded with 0."""
    long = np.arange(1, window)
    a, b = (x.ravel() for x in np.meshgrid(long, np.arange(1, window), indexing="ij"))
    c = window - a - b
    return np.stack([a, b, c], axis=1)[(a >= b) & (b >= c) & (c >= 0)]


def solve(counts: np.ndarray, columns: np.ndarray, rounds: int = 300) -> np.ndarray:
    """x >= 0 that brings the sum of x times ``columns`` close to ``counts`` in squares.

    Projected gradient steps with momentum.  A column is a row of lengths;
    length 0 stands for nothing.
    """
    x = ahead = np.zeros(len(columns))
    # A bound on the largest eigenvalue: the most that one length and its partners share.
    uses = np.bincount(columns.ravel(), minlength=len(counts))
    step, pace = 1.0 / (columns.shape[1] * max(1, uses[1:].max())), 1.0
    for _ in range(rounds):
        made = sum(np.bincount(part, weights=ahead, minlength=len(counts)) for part in columns.T)
        short = counts - made
        short[0] = 0
        new = np.maximum(0, ahead + step * short[columns].sum(axis=1))
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead, x, pace = new + (pace - 1) / faster * (new - x), new, faster
    return x


def plan(counts: np.ndarray, window: int = WINDOW) -> list[tuple[int, tuple[int, ...]]]:
    """(repeats, lengths) of sequences that use up ``counts`` (pieces by length) exactly."""
    left = counts.astype(np.int64).copy()
    made: list[tuple[int, tuple[int, ...]]] = []

    def use(lengths: list[int], most: int | None = None) -> None:
        own = {n: len([*same]) for n, same in groupby(sorted(lengths))}
        times = min(left[n] // k for n, k in own.items())
        times = int(times if most is None else min(times, most))
        if times:
            for n, k in own.items():
                left[n] -= k * times
            made.append((times, tuple(lengths)))

    columns = _combinations(window)
    columns = columns[((left[columns] > 0) | (columns == 0)).all(axis=1)]
    if len(columns):
        repeats = solve(left.astype(float), columns)
        for k in np.argsort(-repeats, kind="stable"):
            if repeats[k] < 0.5:
                break
            use([int(n) for n in columns[k] if n], round(repeats[k]))
    while left.any():
        lengths, room, rest = [], window, left.copy()
        while len(fits := np.flatnonzero(rest[:room + 1])):
            n = int(fits[-1])
            lengths.append(n)
            rest[n] -= 1
            room -= n
        use(lengths)
    return made


def pack(parts: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add sequence_id and offset to ``parts`` (doc_id, start, length and any others).

    Every piece lies whole in one sequence; offsets are gapless from 0.
    """
    spark = parts.sparkSession
    parts = numbered(parts, ["length"], ["doc_id", "start"])
    counts = np.zeros(window + 1, np.int64)
    for length, count in parts.groupBy("length").count().collect():
        counts[length] = count
    full, counts[window] = int(counts[window]), 0
    places, sequence, used = [(window, 0, full, 0, 0)], full, np.zeros(window + 1, np.int64)
    for repeats, lengths in plan(counts, window):
        offset = 0
        for n in lengths:
            places.append((n, int(used[n]), int(used[n]) + repeats, sequence, offset))
            used[n] += repeats
            offset += n
        sequence += repeats
    # As many rows as the plan has slots: bounded by the window, not by the corpus.
    slots = spark.createDataFrame(places, "_length long, _from long, _to long, _sequence long, offset long")
    own = (F.col("length") == F.col("_length")) & (F.col("position") >= F.col("_from")) & (F.col("position") < F.col("_to"))
    return (parts.join(F.broadcast(slots), own)
            .withColumn("sequence_id", F.col("_sequence") + F.col("position") - F.col("_from"))
            .drop("position", "_length", "_from", "_to", "_sequence"))


def pack_documents(docs: DataFrame, tokenizer_file: str, window: int = WINDOW, keep_ids: bool = True) -> DataFrame:
    """Tokenize ``docs`` and place every token in a sequence of at most ``window``.

    One row a piece: doc_id, start, length, ids (unless ``keep_ids`` is false),
    ids_crc32, doc_tokens, offset and sequence_id.  Missing texts are empty ones.
    """
    parts = pieces(docs, tokenizer_file, window).withColumn("ids_crc32", F.crc32("ids"))
    if not keep_ids:
        return pack(cut(parts.drop("ids")), window)
    # Places are found without the ids, which are most of the bytes, and joined to them once.
    parts = stage(parts.withColumn("piece", F.monotonically_increasing_id()), "pieces")
    places = pack(parts.select("piece", "doc_id", "start", "length"), window).select("piece", "offset", "sequence_id")
    return parts.join(places, "piece").drop("piece")
