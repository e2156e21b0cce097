"""Long/wide reshaping: pivots with explicit values, slot unpivots, labelled unions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pivot_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    value_col: str,
    values: dict[str, str],
    agg: Callable[[Column], Column],
) -> DataFrame:
    """Long to wide: one output column per pivot value, aggregated by ``agg``.

    ``values`` maps each pivot value to its output column; other pivot values
    are ignored and an absent cell is NULL.  The pivot is written as
    conditional aggregates, so it is one map-side-combined aggregation and
    needs no pass over the data to find the pivot values.
    """
    cols = [
        agg(F.when(F.col(pivot_col) == v, F.col(value_col))).alias(out)
        for v, out in values.items()
    ]
    return df.groupBy(*keys).agg(*cols)


def pivot_values(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    value_col: str,
    values: dict[str, str],
    on_duplicate: str = "error",
) -> DataFrame:
    """Long to wide with one value per cell and no aggregate.

    Two input rows for the same keys and pivot value are a collision: with
    ``on_duplicate='error'`` the query fails naming the cell; with ``'first'``
    the smallest value is kept.  NULL key values group together.
    """
    hits = {out: F.col(pivot_col) == v for v, out in values.items()}
    cells = [F.max(F.when(hit, F.col(value_col))).alias(out) for out, hit in hits.items()]
    if on_duplicate != "error":
        return df.groupBy(*keys).agg(*cells)
    # A filter, unlike a check inside a cell, also runs when nothing reads the cells.
    counts = {out: f"_rows_{out}" for out in values.values()}
    wide = df.groupBy(*keys).agg(*cells, *[F.count(F.when(hits[out], 1)).alias(n) for out, n in counts.items()])
    crowded = F.concat_ws(", ", *[F.when(F.col(n) > 1, F.lit(out)) for out, n in counts.items()])
    message = F.concat(F.lit("pivot collision: several rows for "), crowded, F.lit(" at keys "), F.to_json(F.struct(*keys)))
    single = F.greatest(F.lit(0), *counts.values()) <= 1
    return wide.where(F.when(single, True).otherwise(F.raise_error(message).cast("boolean"))).drop(*counts.values())


def unpivot_slots(
    df: DataFrame,
    ids: Sequence[str],
    slot_cols: Sequence[str],
    slot_name: str = "slot",
    value_name: str = "value",
    drop_blank: bool = True,
) -> DataFrame:
    """Wide to long over numbered slot columns: one row per (ids, slot).

    The slot number is the column's 1-based position in ``slot_cols``.  With
    ``drop_blank`` NULL and empty values are left out; the text is not trimmed.
    """
    pairs = ", ".join(f"{i}, CAST(`{c}` AS STRING)" for i, c in enumerate(slot_cols, start=1))
    entries = F.expr(f"stack({len(slot_cols)}, {pairs}) AS (`{slot_name}`, `{value_name}`)")
    out = df.select(*ids, entries)
    out = out.withColumn(slot_name, F.col(slot_name).cast("int"))
    if drop_blank:
        out = out.where(F.col(value_name).isNotNull() & (F.col(value_name) != ""))
    return out


def pack_slots(slot_cols: Sequence[str]) -> Column:
    """A row's filled slot values as one ordered array (NULL and '' skipped)."""
    return F.filter(F.array(*[F.col(c) for c in slot_cols]), lambda x: x.isNotNull() & (x != ""))


def union_labelled(frames: dict[str, DataFrame], label_col: str) -> DataFrame:
    """Stack tables by column name, each tagged with its label; repeats kept."""
    tagged = [df.withColumn(label_col, F.lit(label)) for label, df in frames.items()]
    return reduce(lambda a, b: a.unionByName(b), tagged)
