"""Token counts by a finite-state transducer compiled from a BPE vocabulary.

The encoding of a prefix followed by one more symbol depends only on the tokens
that may still grow: a deterministic transducer can read a word symbol by symbol
and say at each transition by how much the number of tokens changes.  States and
transitions are compiled when first met and kept, up to a bound.

A long text is cut into chunks that Spark counts in parallel.  White space sends
every state to the start state.  So a chunk, as a map from the state before it to
the state after it and the tokens between, is given by its text up to the first
white space, the count up to the last one, and the text after that.  These maps
compose in any grouping; each document's are composed in pairs, then pairs of
pairs, until one is left.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careerlens.llm.bpe import Remembered, Vocabulary, read, vocabulary_of
from careerlens.llm.tables import texts

CHUNK_CHARS = 1 << 16
TRANSITIONS = 300_000
_SPACE = re.compile("[ \n]")


class CountingTransducer:
    """Counts the tokens of one word, given as the symbols of ``vocabulary``."""

    def __init__(self, vocabulary: Vocabulary, most: int = TRANSITIONS):
        self.merges, self.most = vocabulary.merges, most
        parts = {joined: (rank, *pair) for pair, (rank, joined) in self.merges.items()}
        spelled: dict[int, tuple[int, ...]] = {}

        def spell(token: int) -> tuple[int, ...]:
            if token not in spelled:
                spelled[token] = spell(parts[token][1]) + spell(parts[token][2]) if token in parts else (token,)
            return spelled[token]

        #: Tokens as paths from node 0: (node, symbol) -> node, and the token that a node ends.
        self.paths: dict[tuple[int, int], int] = {}
        self.ends: dict[int, int] = {}
        for token in vocabulary.ids.values():
            if vocabulary.merge([*spell(token)]) == [token]:
                node = 0
                for symbol in spell(token):
                    node = self.paths.setdefault((node, symbol), len(self.paths) + 1)
                self.ends[node] = token
        self.grows = {node for node, _ in self.paths}
        # What stands at a token's last (first) place while it is merged, and the rank that ends it.
        self.last = {t: self._places(t, parts, 2) for t in self.ends.values()}
        self.first = {t: self._places(t, parts, 1) for t in self.ends.values()}
        self.apart = Remembered(lambda pair: self._apart(*pair), most)
        self._reset()

    @staticmethod
    def _places(token: int, parts: dict[int, tuple[int, int, int]], side: int) -> list[tuple[int, float]]:
        found, until = [(token, float("inf"))], 0.0
        while token in parts:
            until, token = parts[token][0], parts[token][side]
            found.append((token, until))
        return found

    def _apart(self, left: int, right: int) -> bool:
        """Whether the two tokens stay separate when their symbols are encoded together."""
        for a, ends_a in self.last[left]:
            for b, ends_b in self.first[right]:
                found = self.merges.get((a, b))
                # Of equal ranks the leftmost merge comes first.
                if found and found[0] < ends_a and found[0] <= ends_b:
                    return False
        return True

    def _reset(self) -> None:
        start = ((0, None, 0),)
        self.states, self.numbers = [start], {start: 0}
        self.moves: dict[tuple[int, int], tuple[int, int]] = {}

    def _compile(self, state: int, symbol: int) -> tuple[int, int]:
        """Next state and change of the count.

        A state lists the places where a token may have begun: its path so far,
        the token before it, and the count there relative to the count now.
        """
        change, token, begun = 0, None, []
        for node, before, count in self.states[state]:
            node = self.paths.get((node, symbol))
            if node is None:
                continue
            if (own := self.ends.get(node)) is not None and (before is None or self.apart[before, own]):
                change, token = count + 1, own
            if node in self.grows:
                begun.append((node, before, count))
        after = (*((node, before, count - change) for node, before, count in begun), (0, token, 0))
        if after not in self.numbers:
            self.numbers[after] = len(self.states)
            self.states.append(after)
        self.moves[state, symbol] = move = self.numbers[after], change
        return move

    def count(self, symbols: list[int]) -> int:
        if len(self.moves) > self.most:
            self._reset()
        state, total, moves = 0, 0, self.moves
        for symbol in symbols:
            state, change = moves.get((state, symbol)) or self._compile(state, symbol)
            total += change
        return total


class ChunkMap(NamedTuple):
    """What a chunk does to the transducer: see the module's text.

    A chunk without white space is all ``head`` and has no ``tokens``.
    """

    head: str
    tokens: int | None
    tail: str


def chunk_map(text: str, count: Callable[[str], int]) -> ChunkMap:
    first = _SPACE.search(text)
    if not first:
        return ChunkMap(text, None, "")
    last = max(text.rfind(" "), text.rfind("\n"))
    return ChunkMap(text[:first.start()], count(text[first.start():last]), text[last + 1:])


def compose(a: ChunkMap, b: ChunkMap, count: Callable[[str], int]) -> ChunkMap:
    if a.tokens is None:
        return ChunkMap(a.head + b.head, b.tokens, b.tail)
    if b.tokens is None:
        return ChunkMap(a.head, a.tokens, a.tail + b.head)
    return ChunkMap(a.head, a.tokens + count(a.tail + b.head) + b.tokens, b.tail)


def total(maps: list[ChunkMap], count: Callable[[str], int]) -> int:
    """The tokens of a whole text from the maps of its chunks, in order."""
    while len(maps) > 1:
        maps = [compose(*maps[k:k + 2], count) if k + 1 < len(maps) else maps[k] for k in range(0, len(maps), 2)]
    return sum(count(x) for x in (maps[0].head, maps[0].tail)) + (maps[0].tokens or 0)


@lru_cache(maxsize=1)
def counter(tokenizer: str) -> Callable[[str], int]:
    """Counts the tokens of a text; keeps its tables from one Spark task to the next."""
    vocabulary = vocabulary_of(tokenizer)
    transducer = CountingTransducer(vocabulary)
    known = Remembered(lambda word: 1 if word in vocabulary.special else transducer.count(vocabulary.symbols(word)))
    return lambda text: sum(map(known.__getitem__, vocabulary.words(text)))


def token_counts(docs: DataFrame, tokenizer_file: str, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of each row; a missing text is empty and has none."""
    tokenizer = read(tokenizer_file)

    @F.pandas_udf("head string, tokens long, tail string")
    def mapped(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        count = counter(tokenizer)
        for batch in batches:
            made = pd.DataFrame([chunk_map(x, count) for x in batch], columns=ChunkMap._fields)
            yield made.astype({"tokens": "Int64"})

    @F.pandas_udf("long")
    def totals(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = counter(tokenizer)
        for batch in batches:
            yield batch.map(lambda chunks: total([ChunkMap(*(x["map"][f] for f in ChunkMap._fields)) for x in chunks], count))

    chunks = F.greatest(F.ceil(F.length("text") / chunk_chars), F.lit(1)).cast("int")
    cut = F.transform(F.sequence(F.lit(0), chunks - 1),
                      lambda k: F.substring(F.col("text"), k * chunk_chars + 1, F.lit(chunk_chars)))
    rows = (texts(docs).withColumn("row", F.monotonically_increasing_id())
            .select("row", "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.posexplode(cut).alias("at", "chunk"))
            .select("row", "doc_id", "n_bytes", F.struct("at", mapped("chunk").alias("map")).alias("chunk")))
    return (rows.groupBy("row", "doc_id", "n_bytes").agg(F.array_sort(F.collect_list("chunk")).alias("chunks"))
            .select("doc_id", "n_bytes", totals("chunks").alias("n_tokens")))
