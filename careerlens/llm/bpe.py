"""Byte-pair encoding with a queue of merges over a linked list of symbols.

Each word starts as a doubly linked list of its symbols.  A priority queue holds
the merges of neighbouring symbols by rank, leftmost first.  A merge joins two
symbols and queues the merges with the new neighbours; entries whose symbols have
changed since are stale and skipped.  Words of usual length, of which a corpus has
millions, take the same merges in the same order, but side by side in arrays.  A
decoded text is the vocabulary strings of its ids, joined by a space as the
vocabulary's own library does for a tokenizer without a decoder.

Texts are encoded in Spark tasks, a batch of rows at a time.  What stands between
spaces is encoded once a batch, however often it occurs there.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush
from unicodedata import category, normalize

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from careerlens.llm.tables import texts

REMEMBERED = 100_000
#: Longer words (bytes) are merged by the queue: side by side, a long word takes a pass over all words for each merge.
SIDE_BY_SIDE = 64
#: Pieces of text that are encoded side by side, which bounds the arrays for very long texts.
PIECES = 1 << 17
NO_MERGE = 1 << 30


class Remembered(dict):
    """Results of ``work`` by argument, forgotten all at once when there are too many."""

    def __init__(self, work: Callable, most: int = REMEMBERED):
        super().__init__()
        self.work, self.most = work, most

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        self[key] = found = self.work(key)
        return found


def unassigned(text: str) -> bool:
    """Whether Python's Unicode tables don't know some character; other tables may be newer and see a letter there."""
    return not text.isascii() and any(category(x) == "Cn" for x in set(text))


class Vocabulary:
    """A word-level BPE vocabulary (tokenizers JSON text) whose words end in a marked symbol."""

    def __init__(self, tokenizer: str):
        told = json.loads(tokenizer)
        model = told["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.special = {x["content"]: x["id"] for x in told["added_tokens"]}
        self.strings = {n: token for token, n in [*self.ids.items(), *self.special.items()]}
        self.end = model["end_of_word_suffix"]
        #: (left id, right id): (rank, joined id)
        self.merges = {(self.ids[a], self.ids[b]): (rank, self.ids[a + b]) for rank, (a, b) in enumerate(model["merges"])}
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]  # written as the characters from 256 on
        self.bytes = {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(others)}
        self._tokenizer = tokenizer
        word = told["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._words, self._words_and_ends = regex.compile(word), regex.compile(f"{word}|\n")

    @cached_property
    def _specials(self) -> regex.Pattern:
        return regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")

    @cached_property
    def _library(self) -> Callable[[str], list[str]]:
        """Splits texts by the vocabulary's own library: slower, with character tables of its own."""
        library, back = Tokenizer.from_str(self._tokenizer), {c: b for b, c in self.bytes.items()}
        split, normal = library.pre_tokenizer.pre_tokenize_str, library.normalizer.normalize_str
        return lambda text: [bytes(map(back.__getitem__, word)).decode() for word, _ in split(normal(text))]

    def words(self, text: str) -> list[str]:
        """The words of ``text``; special strings stand as they are."""
        if not any(x in text for x in self.special):
            return self._library(text) if unassigned(text) else self._words.findall(self.normal(text))
        parts = self._specials.split(text)
        return [w for part in parts for w in ([part] if part in self.special else self.words(part))]

    def plain(self, text: str) -> bool:
        """Whether the words of ``text`` are those of its ``normal`` form, piece by piece between spaces."""
        return not (any(x in text for x in self.special) or unassigned(text))

    @staticmethod
    def normal(text: str) -> str:
        # Sigma is the only letter whose lower case Python picks by its neighbours.
        return normalize("NFC", text).replace("Σ", "σ").lower()

    def symbols(self, word: str) -> list[int]:
        letters = [self.bytes[b] for b in word.encode()]
        letters[-1] += self.end
        return [self.ids[x] for x in letters]

    def encode(self, word: str) -> list[int]:
        """The ids of one word."""
        if word in self.special:
            return [self.special[word]]
        return self.merge(self.symbols(word))

    def merge(self, symbols: list[int]) -> list[int]:
        merges = self.merges
        symbols, end = [*symbols], len(symbols)
        after, before = [*range(1, end + 1)], [*range(-1, end - 1)]
        queue = [(merges[pair][0], at, merges[pair][1], pair)
                 for at, pair in enumerate(zip(symbols, symbols[1:])) if pair in merges]
        heapify(queue)
        while queue:
            _, at, joined, (left, right) = heappop(queue)
            other = after[at]
            if symbols[at] != left or other == end or symbols[other] != right:
                continue  # stale
            symbols[at], symbols[other] = joined, -1
            after[at] = following = after[other]
            if following < end:
                before[following] = at
                pair = joined, symbols[following]
                if found := merges.get(pair):
                    heappush(queue, (found[0], at, found[1], pair))
            if (previous := before[at]) >= 0:
                pair = symbols[previous], joined
                if found := merges.get(pair):
                    heappush(queue, (found[0], previous, found[1], pair))
        return [x for x in symbols if x >= 0]

    @cached_property
    def _arrays(self) -> tuple[np.ndarray, ...]:
        """The merges' pairs in ascending order and their ranks; joined ids by rank; ids of bytes within and at the end of a word."""
        pairs = np.array([left << 32 | right for left, right in self.merges], np.int64)
        ranks, joined = np.array([*self.merges.values()], np.int64).T
        by_rank = np.zeros(ranks.max() + 1, np.int64)
        by_rank[ranks] = joined
        order = np.argsort(pairs)
        letters = [self.bytes[b] for b in range(256)]
        return (pairs[order], ranks[order], by_rank, np.array([self.ids[x] for x in letters]),
                np.array([self.ids[x + self.end] for x in letters]))

    def _ranks(self, symbols: np.ndarray, owners: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The ranks of the merges of the symbols ``at`` with the next ones of their words."""
        pairs, ranks, *_ = self._arrays
        after = np.minimum(at + 1, len(symbols) - 1)
        wanted = symbols[at] << 32 | symbols[after]
        found = np.minimum(np.searchsorted(pairs, wanted), len(pairs) - 1)
        return np.where((pairs[found] == wanted) & (owners[at] == owners[after]) & (after > at), ranks[found], NO_MERGE)

    def encode_all(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``words`` in order, and for each id the number of its word.

        Every word takes one merge at a time, its lowest rank, leftmost first: what ``merge`` does.
        """
        *_, by_rank, letters, ends = self._arrays
        sizes = pc.binary_length(words).to_numpy()
        spelled = np.frombuffer(pc.binary_join(pa.ListArray.from_arrays(np.array([0, len(words)], "int32"), words), "")[0].as_buffer(), np.uint8)
        symbols, owners = letters[spelled], np.repeat(np.arange(len(words)), sizes)
        last = np.cumsum(sizes)[sizes > 0] - 1
        symbols[last] = ends[spelled[last]]
        finished = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        if len(long := np.flatnonzero(sizes > SIDE_BY_SIDE)):
            for n in long.tolist():
                ids = self.encode(words[n].as_py())
                finished.append((np.full(len(ids), n), np.array(ids)))
            short = np.repeat(sizes <= SIDE_BY_SIDE, sizes)
            symbols, owners = symbols[short], owners[short]
        ranks = self._ranks(symbols, owners, np.arange(len(symbols)))
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, owners[1:] != owners[:-1]])
            best = np.minimum.reduceat(ranks * len(symbols) + np.arange(len(symbols)), starts)
            going = best < NO_MERGE * len(symbols)
            kept = np.repeat(going, np.diff(np.r_[starts, len(symbols)]))
            finished.append((owners[~kept], symbols[~kept]))
            at = best[going] % len(symbols)
            symbols[at] = by_rank[ranks[at]]
            kept[at + 1] = False
            at = np.cumsum(kept)[at] - 1
            symbols, owners, ranks = symbols[kept], owners[kept], ranks[kept]
            changed = np.r_[at, at[at > 0] - 1]
            ranks[changed] = self._ranks(symbols, owners, changed)
        owners, symbols = map(np.concatenate, zip(*finished))
        order = np.argsort(owners, kind="stable")
        return symbols[order].astype("<u4"), owners[order]

    def encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """The ids, as bytes, of each piece of normal text; a piece holds no line feed."""
        single = pc.utf8_is_alpha(pieces)  # letters only: one word
        ids, owners = self.encode_all(pieces.filter(single))
        found = pa.array(self._words_and_ends.findall("\n".join(pieces.filter(pc.invert(single)).to_pylist())), pa.string())
        end = pc.equal(found, "\n").to_numpy(zero_copy_only=False)
        others, words = self.encode_all(found.filter(pa.array(~end)))
        places = np.argsort(~single.to_numpy(zero_copy_only=False), kind="stable")
        owners = np.r_[owners, pc.sum(single).as_py() + np.cumsum(end)[~end][words]]
        edges = np.r_[0, 4 * np.cumsum(np.bincount(owners, minlength=len(pieces)))].astype("int32")
        grouped = pa.Array.from_buffers(pa.binary(), len(pieces), [None, pa.py_buffer(edges), pa.py_buffer(np.r_[ids, others])])
        return grouped.take(pa.array(np.argsort(places)))

    def encode_texts(self, texts: list[str]) -> list[bytes | None]:
        """The ids (little-endian unsigned 32-bit integers) of each text that is ``plain``, None for others."""
        if not texts:
            return []
        # No word crosses a space or a line feed.
        normal = pa.array([self.normal(x).replace("\n", " ") if self.plain(x) else None for x in texts], pa.string())
        cut = pc.split_pattern(normal.fill_null(""), " ")
        pieces = cut.flatten().dictionary_encode()
        known = [self.encode_pieces(pieces.dictionary[n:n + PIECES]) for n in range(0, len(pieces.dictionary), PIECES)]
        joined = pc.binary_join(pa.ListArray.from_arrays(cut.offsets, pa.concat_arrays(known).take(pieces.indices)), b"")
        return pc.if_else(normal.is_valid(), joined, None).to_pylist()


@lru_cache(maxsize=1)
def vocabulary_of(tokenizer: str) -> Vocabulary:
    """Kept from one Spark task to the next in the same Python worker."""
    return Vocabulary(tokenizer)


@lru_cache(maxsize=1)
def _known_ids(tokenizer: str) -> Remembered:
    vocabulary = vocabulary_of(tokenizer)
    return Remembered(lambda word: np.array(vocabulary.encode(word), "<u4").tobytes())


@lru_cache(maxsize=1)
def _strings(tokenizer: str) -> pa.Array:
    """The vocabulary's strings by id."""
    known = vocabulary_of(tokenizer).strings
    return pa.array([known.get(n) for n in range(max(known) + 1)], pa.string())


def read(tokenizer_file: str) -> str:
    """The vocabulary file's text, to be sent to the executors: a few MB, whatever the corpus."""
    with open(tokenizer_file, encoding="utf-8") as file:
        return file.read()


def encoded(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id and ids (little-endian unsigned 32-bit integers) of each row; a missing text is empty."""
    tokenizer = read(tokenizer_file)

    @F.pandas_udf("binary")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocabulary, known = vocabulary_of(tokenizer), _known_ids(tokenizer)
        for batch in batches:
            found = zip(batch, vocabulary.encode_texts(batch.tolist()))
            yield pd.Series([b"".join(map(known.__getitem__, vocabulary.words(text))) if own is None else own for text, own in found], dtype=object)

    return texts(docs).select("doc_id", ids("text").alias("ids"))


def decoded(tokens: DataFrame, tokenizer_file: str) -> DataFrame:
    """``tokens`` with the decoded ``text`` of its column ``ids``."""
    tokenizer = read(tokenizer_file)

    @F.pandas_udf("string")
    def strings(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = _strings(tokenizer)
        for batch in batches:
            edges = np.cumsum([0, *(len(ids) // 4 for ids in batch)]).astype("int32")
            tokens = known.take(pa.array(np.frombuffer(b"".join(batch), "<u4")))
            yield pc.binary_join(pa.ListArray.from_arrays(edges, tokens), " ").to_pandas()

    return tokens.withColumn("text", strings("ids"))
