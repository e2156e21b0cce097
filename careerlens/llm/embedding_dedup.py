"""Near-duplicate embeddings by spherical-cap filters.

A filter is a direction; a vector falls into its cap if it lies close enough to
it.  Similar vectors share a cap with high probability, so only vectors that
meet in some cap are compared, by their exact cosine.  The directions form
product codes: after a random rotation the dimensions are cut into blocks, each
block has a small random code, and every combination of one word a block is a
direction.  A vector finds its caps by decoding block by block, dropping each
partial combination that the best remaining words can't lift over the threshold.
Several codes even out how many caps a vector falls into.

With the default codes a pair at the default cosine is found with a probability
of about 0.999, and closer pairs with a higher one.  A pair is counted in the
first cap it shares, so no pairs leave a task: only a count a vector, and links
that span the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careerlens.llm.tables import components, cut, spread, uncut

COSINE = 0.93
CODES, BLOCKS, WORDS = 14, 2, 128
CAPS = 3  # a vector's caps in each code, on average
LARGE = 64  # rows of a cell that is compared by itself


class Code:
    """Directions for vectors of ``size`` dimensions, always the same for one ``seed``."""

    def __init__(self, size: int, caps: int = CAPS, seed: int = 0, blocks: int = BLOCKS, words: int = WORDS):
        rng = np.random.default_rng([seed, size])
        self.rotation = np.linalg.qr(rng.standard_normal((size, size)))[0]
        self.parts = np.array_split(np.arange(size), min(blocks, size))
        self.words = [x / np.linalg.norm(x, axis=1, keepdims=True)
                      for x in (rng.standard_normal((words, len(part))) for part in self.parts)]
        self.size = words ** len(self.parts)
        # The score that random vectors reach in ``caps`` directions on average.
        drawn = rng.standard_normal((200, size))
        scores = np.zeros((len(drawn), 1))
        for own in self._scores(drawn / np.linalg.norm(drawn, axis=1, keepdims=True)):
            scores = (scores[:, :, None] + own[:, None, :]).reshape(len(drawn), -1)
        self.least = float(np.quantile(scores, 1 - min(1, caps / self.size)))

    def _scores(self, units: np.ndarray) -> list[np.ndarray]:
        turned = units @ self.rotation
        return [turned[:, part] @ words.T for part, words in zip(self.parts, self.words)]

    def caps(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, cap) for every cap that a row of ``units`` falls into, by row."""
        own = self._scores(units)
        best = np.array([x.max(axis=1) for x in own])
        row, cap, score = np.arange(len(units)), np.zeros(len(units), np.int64), np.zeros(len(units))
        for k, scores in enumerate(own):
            total = score[:, None] + scores[row]
            at, word = np.nonzero(total + best[k + 1:, row].sum(axis=0)[:, None] >= self.least)
            row, cap, score = row[at], cap[at] * scores.shape[1] + word, total[at, word]
        return row, cap


def caps_of(units: np.ndarray, codes: list[Code]) -> tuple[np.ndarray, np.ndarray]:
    """(row, cap) over all ``codes``, by row; caps of different codes have different numbers."""
    found = [code.caps(units) for code in codes]
    row = np.concatenate([r for r, _ in found])
    cap = np.concatenate([c + k * codes[k].size for k, (_, c) in enumerate(found)])
    order = np.argsort(row, kind="stable")
    return row[order], cap[order]


def _filtered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    codes: dict[int, list[Code]] = {}
    for batch in batches:
        for size, rows in batch.groupby(batch["embedding"].map(len)):
            if size not in codes:
                codes[size] = [Code(size, seed=k) for k in range(CODES)]
            for at in range(0, len(rows), 500):
                some = rows.iloc[at:at + 500]
                row, cap = caps_of(_units(some["embedding"]), codes[size])
                if len(row):
                    yield some.iloc[np.unique(row)].assign(caps=np.split(cap, np.flatnonzero(np.diff(row)) + 1))


def _units(vectors: pd.Series) -> np.ndarray:
    units = np.stack(vectors.to_numpy()).astype(np.float64)
    units /= np.abs(units).max(axis=1, keepdims=True)  # keeps squares of very small and large values finite
    return units / np.linalg.norm(units, axis=1, keepdims=True)


def _unmet(caps: np.ndarray, a: np.ndarray, b: np.ndarray, cap: np.ndarray) -> np.ndarray:
    """Which pairs of rows ``a``, ``b`` share no cap before ``cap``; pairs that do are counted there."""
    new = np.ones(len(a), bool)
    for at in range(0, len(a), 20_000):
        some = slice(at, at + 20_000)
        own, its = caps[a[some]], caps[b[some]]
        own = np.where((own >= 0) & (own < cap[some, None]), own, -1)  # which its caps never hold
        new[some] = ~(own[:, :, None] == its[:, None, :]).any(axis=(1, 2))
    return new


def _forest(near: np.ndarray) -> np.ndarray:
    """For each of many small graphs (boolean matrices), the smallest node that each node reaches."""
    size = near.shape[1]
    lowest = np.broadcast_to(np.arange(size), near.shape[:2])
    while True:
        reached = np.minimum(lowest, np.where(near, lowest[:, None, :], size).min(axis=2))
        reached = np.take_along_axis(reached, reached, axis=1)
        if (reached == lowest).all():
            return lowest
        lowest = reached


def _small_cells(batch: pd.DataFrame, units: np.ndarray, caps: np.ndarray, starts: np.ndarray, size: int, cosine: float) -> Iterator[np.ndarray]:
    """Rows (a, b, n) for all cells of ``size`` rows at once."""
    ids, copies, part, other, cap = (batch[x].to_numpy() for x in ("first_id", "copies", "part", "other", "cap"))
    for at in range(0, len(starts), step := max(1, 2_000_000 // (size * max(size, units.shape[1])))):
        rows = starts[at:at + step, None] + np.arange(size)
        near = units[rows] @ units[rows].transpose(0, 2, 1) >= cosine
        # Two rows of one part meet in the cell of that part alone.
        near &= (part[rows][:, :, None] != part[rows][:, None, :]) | (part[rows] == other[rows])[:, :1, None]
        cell, i, j = np.nonzero(np.triu(near, 1))
        a, b = rows[cell, i], rows[cell, j]
        new = _unmet(caps, a, b, cap[a])
        cell, i, j, a, b = (x[new] for x in (cell, i, j, a, b))
        linked = np.zeros(near.shape, bool)
        linked[cell, i, j] = linked[cell, j, i] = True
        node, lowest = np.broadcast_to(np.arange(size), rows.shape), _forest(linked)
        spans = lowest != node
        yield np.stack([ids[np.r_[a, b]], ids[np.r_[a, b]], copies[np.r_[b, a]]], axis=1)
        yield np.stack([ids[rows[spans]], ids[np.take_along_axis(rows, lowest, axis=1)[spans]], np.zeros(spans.sum(), np.int64)], axis=1)


def _large_cell(cell: pd.DataFrame, units: np.ndarray, cosine: float) -> np.ndarray:
    """Rows (a, b, n) for one cell of many rows."""
    ids, copies, part = (cell[x].to_numpy() for x in ("first_id", "copies", "part"))
    cap, alone = cell["cap"].iloc[0], cell["other"].iloc[0] == part[0]
    near = np.zeros((len(ids), len(ids)), bool)
    counts = np.zeros(len(ids), np.int64)
    # Pairs that share an earlier cap are counted there.
    earlier = [(i, c) for i, own in enumerate(cell["caps"]) for c in own if c < cap]
    met = np.zeros((len(ids), 1), np.float32)
    if earlier:
        at, found = np.array(earlier).T
        kinds, found = np.unique(found, return_inverse=True)
        met = np.zeros((len(ids), len(kinds)), np.float32)
        met[at, found] = 1
    for i in range(0, len(ids), 512):
        rows = slice(i, i + 512)
        near[rows] = units[rows] @ units.T >= cosine
        near[rows][ids[rows, None] == ids] = False
        new = near[rows] & (met[rows] @ met.T == 0)
        counts[rows] = (new if alone else new & (part[rows, None] != part)) @ copies
    rest, reached, links = np.flatnonzero(near.any(axis=1)), [], []
    while len(rest):
        if reached:
            one = reached.pop()
        else:
            one, rest = rest[0], rest[1:]
        hit = near[one, rest]
        links += [(ids[one], ids[x], 0) for x in rest[hit]]
        reached.extend(rest[hit])
        rest = rest[~hit]
    some = np.flatnonzero(counts)
    return np.array([*zip(ids[some], ids[some], counts[some]), *links], np.int64).reshape(-1, 3)


def _compared(batches: Iterator[pd.DataFrame], cosine: float) -> Iterator[pd.DataFrame]:
    """Rows (a, b, n): vector a = b links to n rows more; or n is 0 and links lead from a to b.

    Rows come sorted by cell.  Cells of equal size are compared together; only
    large ones are taken one by one.
    """
    for whole in uncut(batches, "cell"):
        sizes = whole["embedding"].map(len).to_numpy()
        for width in np.unique(sizes):
            batch = whole[sizes == width]
            units = _units(batch["embedding"])
            # Cells with equal names by a collision of hashes differ in label or cap.
            keys = batch[["cell", "label", "cap"]].to_numpy()
            starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
            lengths = np.diff(np.r_[starts, len(batch)])
            most = max(batch["caps"].map(len))
            caps = np.full((len(batch), most), -2, np.int64)
            for row, own in enumerate(batch["caps"]):
                caps[row, :len(own)] = own
            found = [x for n in np.unique(lengths[(lengths > 1) & (lengths <= LARGE)])
                     for x in _small_cells(batch, units, caps, starts[lengths == n], n, cosine)]
            found += [_large_cell(batch.iloc[at:at + n], units[at:at + n], cosine)
                      for at, n in zip(starts[lengths > LARGE], lengths[lengths > LARGE])]
            if found:
                yield pd.DataFrame(np.concatenate(found), columns=["a", "b", "n"])


def near_duplicates(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """vec_id, n_links, component_id and kept for each row of ``vectors``.

    Rows link if their labels are equal and the cosine of their embeddings is at
    least ``cosine``.  Rows without a label, and embeddings that are missing,
    empty, zero or hold a missing or non-finite value, link with nothing, nor do
    embeddings of different sizes.  Equal embeddings link with each other; they
    are compared with others once.  component_id is the smallest vec_id that
    links reach; rows without a vec_id are left out of the links.
    """
    rows = vectors.select("vec_id", "label", "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    same = F.when(F.coalesce(usable, F.lit(False)), F.struct("label", "embedding"))
    kinds = cut(rows.withColumn("same", same).where("same is not null").groupBy("same").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")))
    kind = dict(vectors.dtypes)
    points = kinds.select("first_id", "copies", "same.*")
    filtered = cut(points.mapInPandas(
        _filtered, f"first_id long, copies long, label {kind['label']}, embedding {kind['embedding']}, caps array<int>"))
    met = (filtered.select("first_id", "label", F.size("embedding").alias("size"), F.explode("caps").alias("cap"))
           .select("first_id", "cap", F.xxhash64("label", "size", "cap").alias("key")))
    cells = spread(met, "key", "first_id", 2_000).join(filtered, "first_id")
    found = cut(cells.repartition("cell").sortWithinPartitions("cell", "label", "cap")
                .mapInPandas(lambda x: _compared(x, cosine), "a long, b long, n long"))
    links = cut(found.groupBy(F.col("a").alias("first_id")).agg(F.sum("n").alias("others")))
    groups = cut(components(found.where("a <> b")).withColumnRenamed("node", "first_id"))
    classes = cut(kinds.join(links, "first_id", "left").join(groups, "first_id", "left").select(
        "same", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
        F.coalesce("component", "first_id").alias("component_id")))
    return (rows.withColumn("same", same).join(classes, "same", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
