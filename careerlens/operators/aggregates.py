"""Aggregates with the study's missing-value rules and ordered text lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careerlens.settings import NULL_TEXT

# A list ordering term: column name and whether it sorts descending.
ListOrder = tuple[str, bool]


def strict_mean(value: str) -> Column:
    """Mean of a group, or NULL when any member is NULL (no silent skipping)."""
    v = F.col(value)
    return F.when(F.count(v) == F.count(F.lit(1)), F.avg(v))


def strict_sum(value: str) -> Column:
    """Sum of a group, or NULL when any member is NULL."""
    v = F.col(value)
    return F.when(F.count(v) == F.count(F.lit(1)), F.sum(v))


def weighted_mean(x: str, w: str, skip_nulls: bool = False) -> Column:
    """sum(x * w) / sum(w) over a group.

    NULL when any weight is NULL, when a value is NULL under a non-zero weight,
    or when the weights add to zero.  Rows with zero weight add nothing.  With
    ``skip_nulls`` a row missing its value or weight is left out of both sums.
    """
    xc, wc = F.col(x), F.col(w)
    if skip_nulls:
        both = xc.isNotNull() & wc.isNotNull()
        total = F.sum(F.when(both, wc))
        return F.when(total != 0, F.try_divide(F.sum(F.when(both, xc * wc)), total))
    broken = F.max((wc.isNull() | (xc.isNull() & (wc != 0))).cast("int")) == 1
    total = F.sum(wc)
    return F.when(~broken & (total != 0), F.try_divide(F.sum(xc * wc), total))


def weighted_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    x: str,
    w: str,
    quantiles: dict[str, tuple[int, int]],
    total: str = "w_total",
    skip_nulls: bool = False,
) -> DataFrame:
    """Lower weighted quantiles of ``x`` per group, weighted by ``w``.

    ``quantiles`` maps an output column to a fraction (num, den).  The quantile
    is the smallest value whose cumulative weight (every row with a value at
    most it) reaches num/den of the group's total weight; the test is
    ``den * cum >= num * total`` in the weight's own type, so integer weights
    compare exactly.  Weights must not be negative.

    Missing values follow ``weighted_mean``: every quantile is NULL when a
    weight is NULL, a value is NULL under a non-zero weight, or the weights add
    to zero; ``skip_nulls`` leaves rows missing a value or weight out instead.
    Returns the keys, ``n_rows`` (rows used), ``total`` (the weight sum, NULL
    when a weight is missing) and one column per quantile.

    Rows are first summed per (group, value), so the running-sum window holds
    one row per distinct value of a group however many rows share a value;
    the window and the final aggregate share one shuffle on the keys.
    """
    keys = list(keys)
    rows = df.select(*keys, F.col(x).alias("_x"), F.col(w).alias("_w"))
    if skip_nulls:
        rows = rows.where(F.col("_x").isNotNull() & F.col("_w").isNotNull())
    xc, wc = F.col("_x"), F.col("_w")
    per_value = rows.groupBy(*keys, "_x").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(wc).alias("_nw"),
        F.sum(wc).alias("_w"),
        F.max((wc.isNull() | (xc.isNull() & (wc != 0))).cast("int")).alias("_broken"),
    )
    group = Window.partitionBy(*keys)
    running = group.orderBy("_x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    valued = per_value.withColumns({
        "_total": F.sum("_w").over(group),
        "_cum": F.sum(F.when(xc.isNotNull(), wc)).over(running),
    })
    n_rows = F.sum("_n")
    usable = (F.max("_broken") == 0) & (F.sum("_w") != 0)
    reached = {
        out: F.min(F.when(F.col("_cum") * den >= F.col("_total") * num, xc))
        for out, (num, den) in quantiles.items()
    }
    return valued.groupBy(*keys).agg(
        n_rows.alias("n_rows"),
        F.when(F.sum("_nw") == n_rows, F.sum("_w")).alias(total),
        *[F.when(usable, q).alias(out) for out, q in reached.items()],
    )


def complement_sums(df: DataFrame, whole: Sequence[str], values: dict[str, str]) -> DataFrame:
    """Add, for each row, the sum of a value over all other rows with equal ``whole`` keys.

    ``values`` maps a value column to the new column.  The complement is the total
    less the row's own value, so rows never meet in pairs.  Use exact types: with
    doubles a remainder of rounding would stay where no other row is left.
    """
    totals = df.groupBy(*whole).agg(*[F.sum(v).alias(out) for v, out in values.items()])
    return df.join(totals, list(whole)).withColumns({out: F.col(out) - F.col(v) for v, out in values.items()})


def _list_struct(order: Sequence[ListOrder], fields: Sequence[str]) -> Column:
    parts = []
    for i, (name, desc) in enumerate(order):
        parts.append((-F.col(name) if desc else F.col(name)).alias(f"_k{i}"))
    parts += [F.col(f).alias(f) for f in fields]
    return F.struct(*parts)


def ordered_string_agg(
    value: str,
    order: Sequence[ListOrder],
    sep: str = ",",
    null_text: str = NULL_TEXT,
) -> Column:
    """Join a group's values into one text, in the given order, repeats kept.

    ``order`` lists (column, descending) pairs; descending columns must be
    numeric.  A NULL value prints as ``null_text``.  Ties on every ordering
    column fall back to the value itself, so the text is deterministic.
    """
    items = F.array_sort(F.collect_list(_list_struct(order, [value])))
    return F.array_join(F.transform(items, lambda s: s[value]), sep, null_text)


def _field(name: str):
    return lambda s: s[name]


def aligned_string_agg(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ListOrder],
    fields: dict[str, str],
    sep: str = ",",
    null_text: str = NULL_TEXT,
) -> DataFrame:
    """Several joined lists per group whose i-th entries come from the same row.

    ``fields`` maps output column to source column.  One sorted list of row
    structs is built per group, and each output joins one field of it.
    """
    src = list(dict.fromkeys(fields.values()))
    grouped = df.groupBy(*keys).agg(
        F.array_sort(F.collect_list(_list_struct(order, src))).alias("_items")
    )
    return grouped.select(
        *keys,
        *[
            F.array_join(F.transform("_items", _field(c)), sep, null_text).alias(out)
            for out, c in fields.items()
        ],
    )
