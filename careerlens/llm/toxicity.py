"""Toxicity scores by non-negative positive-unlabelled learning.

Confirmed toxic texts are few and a text without a label may be toxic or not.  So
the classifier learns from positives and unlabelled texts only: the risk on
negatives is what the unlabelled texts show minus the share that positives, at
their known rate in the corpus, account for.  That difference is kept from
falling below zero, which stops a flexible model from fitting the few positives
by heart.

The model is linear over words and their first letters, which also catch words
not seen before.  It keeps the features that positives show significantly more
often than unlabelled texts do.  It is fitted with numpy on a bounded sample;
every text is scored whole, in Spark tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careerlens.llm.bpe import Remembered
from careerlens.llm.tables import texts

START_LETTERS = 4
#: How many standard deviations more often positives must show a feature.
SIGNIFICANT = 5.0
_WORD = re.compile(r"\w+")


def word_features(word: str) -> tuple[int, int]:
    """Hashes of the word and of its first letters, the latter with the highest bit set."""
    whole, start = (crc32(x.encode("utf-8", "surrogatepass")) for x in (word, word[:START_LETTERS]))
    return whole & 0x7FFFFFFF, start | 0x80000000


def distinct_words(text: str) -> set[str]:
    return set(_WORD.findall(text.lower()))


def features(text: str) -> np.ndarray:
    """The features of each distinct word of a text."""
    return np.array([word_features(x) for x in distinct_words(text)], np.uint32).ravel()


@dataclass
class Model:
    """Adds up the weights of a text's features."""

    weights: dict[int, float]
    bias: float

    def word(self, word: str) -> float:
        return sum(self.weights.get(x, 0.0) for x in word_features(word))

    def scores(self, batch: pd.Series, known: dict[str, float]) -> np.ndarray:
        """Between 0 and 1 for each text; ``known`` maps a word to its weight."""
        return _sigmoid(np.array([sum(map(known.__getitem__, distinct_words(x))) for x in batch], float) + self.bias)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _telling(positive: list[np.ndarray], unlabelled: list[np.ndarray], most: int) -> np.ndarray:
    """The ``most`` features that positives show most significantly more often."""
    kinds, counts = np.unique(np.concatenate([np.unique(x) for x in positive]), return_counts=True)
    other = np.concatenate([np.unique(x) for x in unlabelled])
    other = np.bincount(np.searchsorted(kinds, other[np.isin(other, kinds)]), minlength=len(kinds))
    share = (counts + other) / (len(positive) + len(unlabelled))
    # The standard error of the difference between the two shares.
    error = np.sqrt(share * (1 - share) * (1 / len(positive) + 1 / len(unlabelled))) + 1e-12
    excess = (counts / len(positive) - other / len(unlabelled)) / error
    best = np.argsort(-excess, kind="stable")[:most]
    return np.sort(kinds[best[(excess[best] > SIGNIFICANT) & (counts[best] > 2)]])


def fit(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, most_features: int = 512,
        steps: int = 600, rate: float = 0.05, decay: float = 1e-4) -> Model:
    """Minimise the non-negative risk with the logistic loss, by Adam steps over all rows.

    ``prior`` is the share of positives among the unlabelled rows.  Without rows
    of either kind every text gets the prior as its score.
    """
    prior = min(max(prior, 1e-4), 1 - 1e-4)
    bias = float(np.log(prior / (1 - prior)))
    if not positive or not unlabelled or not len(kinds := _telling(positive, unlabelled, most_features)):
        return Model({}, bias)

    def matrix(rows: list[np.ndarray]) -> np.ndarray:
        made = np.zeros((len(rows), len(kinds) + 1), np.float32)
        made[:, -1] = 1
        for own, row in zip(made, rows):
            np.add.at(own, np.searchsorted(kinds, row[np.isin(row, kinds)]), 1)
        return made

    known, other = matrix(positive), matrix(unlabelled)
    weights, mean, spread = np.r_[np.zeros(len(kinds)), bias], 0.0, 0.0
    for step in range(1, steps + 1):
        p, u = (_sigmoid(rows @ weights.astype(np.float32)) for rows in (known, other))
        # The loss of calling a row positive (negative) has the slope s - 1 (s) at its score s.
        negative = prior * np.log1p(-np.minimum(p, 0.999999)).mean() - np.log1p(-np.minimum(u, 0.999999)).mean()
        if negative >= 0:
            slope = other.T @ u / len(u) - prior * known.sum(axis=0) / len(p)
        else:
            slope = prior * (known.T @ p) / len(p) - other.T @ u / len(u)
        slope[:-1] += decay * weights[:-1]
        mean, spread = 0.9 * mean + 0.1 * slope, 0.999 * spread + 0.001 * slope * slope
        weights = weights - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
    return Model(dict(zip(kinds.tolist(), weights[:-1].tolist())), float(weights[-1]))


def held_out() -> Column:
    """A fifth of the documents, whose labels no model may learn from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def train(docs: DataFrame, labels: DataFrame, most_positives: int = 4_000, most_unlabelled: int = 8_000,
          most_features: int = 512) -> Model:
    """Fit a model to texts that ``labels`` (doc_id, toxic) confirm as toxic, and unlabelled ones.

    Only documents that aren't held out are used.  The sample is bounded, since it is
    fitted in one place: up to ``most_positives`` toxic and ``most_unlabelled`` other
    texts, drawn by a hash of doc_id, and the ``most_features`` features that tell
    toxic ones best.  The share of toxic texts comes from all labels.
    """
    labels = labels.where(~held_out() & F.col("toxic").isNotNull())
    prior = labels.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0] or 0.0

    @F.pandas_udf("binary")
    def extracted(batch: pd.Series) -> pd.Series:
        return batch.map(lambda text: features(text).tobytes())

    def drawn(ids: DataFrame, most: int) -> list[np.ndarray]:
        some = ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        rows = texts(docs).join(F.broadcast(some), "doc_id").select(extracted("text").alias("own"))
        return [np.frombuffer(own, np.uint32) for own, in rows.collect()]

    return fit(drawn(labels.where("toxic = 1"), most_positives), drawn(docs.where(~held_out()), most_unlabelled), prior, most_features)


def score(text: str | Column, model: Model) -> Column:
    """The score of a text column, from 0 to 1; a missing text scores like an empty one."""
    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = Remembered(model.word)
        for batch in batches:
            yield pd.Series(model.scores(batch, known))

    return scores(F.coalesce(text, F.lit("")))


def drop_toxic(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """``docs`` without those that score ``least`` or more, all columns kept."""
    return docs.where(score("text", train(docs, labels)) < least)
