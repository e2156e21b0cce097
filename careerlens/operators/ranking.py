"""Row selection by rank: group maxima, top-k with ties, keep-first, positions.

Each operator is written so that one very large group (a key holding a large
share of all rows) is reduced map-side before any shuffle: values are counted
or compared with partial aggregates, and only small per-group summaries travel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from careerlens.session import stage

# An ordering term: column name, "asc" or "desc", and whether NULLs go last.
Order = tuple[str, str, bool]


def rows_at_group_max(
    df: DataFrame, keys: Sequence[str], value: str, skip_nulls: bool = False
) -> DataFrame:
    """Rows whose ``value`` equals the largest value of their group; ties all kept.

    Unless ``skip_nulls``, a group holding any NULL value yields no rows (the
    maximum of a set with a missing member is missing).  The maximum is found by an
    aggregate, which Spark combines map-side, and joined back: no task holds a group.
    """
    whole = df.groupBy(*[F.col(k).alias(f"_key_{k}") for k in keys]).agg(
        F.max(value).alias("_largest"), F.count(F.when(F.col(value).isNull(), 1)).alias("_missing"))
    if not skip_nulls:
        whole = whole.where(F.col("_missing") == 0)
    same = F.col(value) == F.col("_largest")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_key_{k}"))
    return df.join(whole, same, "left_semi")


def top_k_with_ties(
    df: DataFrame, keys: Sequence[str], value: str, k: int, rank_col: str = "rank"
) -> DataFrame:
    """Rows whose rank within their group is at most ``k``, highest value first.

    A row's rank is 1 plus the number of rows of its group with a strictly larger
    value, so rows tied at the boundary are all kept and repeated rows count.
    NULL values are never ranked.

    The values of a group's first ``k`` rows are the ones to keep, and a value's first
    place among them is its rank.  Spark limits each group to ``k`` rows before the
    shuffle (by default for ``k`` up to 1,000).  The ranks are then joined back to the
    rows.  So no task has to hold a group, nor all rows tied at its boundary: a join
    can be split where one value has many rows.  The ranks are the small side of that
    join and are hashed, so the rows needn't be sorted for it.
    """
    rows = df.where(F.col(value).isNotNull())
    largest = Window.partitionBy(*keys).orderBy(F.col(value).desc())
    first = rows.select(*keys, value).withColumn("_nth", F.row_number().over(largest)).where(F.col("_nth") <= k)
    kept = (first.groupBy(*keys, value).agg(F.min("_nth").alias(rank_col))
            .select(*[F.col(c).alias(f"_kept_{c}") for c in [*keys, value]], rank_col))
    same = F.col(value) == F.col(f"_kept_{value}")
    for c in keys:
        same &= F.col(c).eqNullSafe(F.col(f"_kept_{c}"))
    return rows.join(kept.hint("shuffle_hash"), same).select(*df.columns, rank_col)


def _sort_key(order: Sequence[Order], dtypes: dict[str, T.DataType]) -> list[Column] | None:
    """Struct fields that sort ascending in the requested order, or None when a
    descending term is not numeric (and so cannot be negated)."""
    fields: list[Column] = []
    for i, (name, direction, nulls_last) in enumerate(order):
        c = F.col(name)
        desc = direction == "desc"
        if desc:
            if isinstance(dtypes[name], T.BooleanType):
                c = ~c
            elif isinstance(dtypes[name], T.NumericType):
                c = -c
            else:
                return None
        # Struct comparison puts NULL first; a leading flag moves it last.
        if nulls_last:
            fields.append(F.col(name).isNull().alias(f"_o{i}n"))
        fields.append(c.alias(f"_o{i}"))
    return fields


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Order]) -> DataFrame:
    """The first whole row of each key in the given order (keep-first dedup).

    Rows tied on every ordering term are broken by the remaining columns, so the
    result does not depend on input order or partitioning.  The choice is a
    ``min`` over a struct, which Spark pre-aggregates on the map side: a key with
    millions of rows sends one candidate per partition to the shuffle.
    """
    keys = list(keys)
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    fields = _sort_key(order, dtypes)
    cols = df.columns
    if fields is None:
        w = Window.partitionBy(*keys).orderBy(
            *[
                (F.col(n).desc_nulls_last() if nl else F.col(n).desc_nulls_first())
                if d == "desc"
                else (F.col(n).asc_nulls_last() if nl else F.col(n).asc_nulls_first())
                for n, d, nl in order
            ],
            *[F.col(c).asc_nulls_first() for c in cols if c not in keys],
        )
        return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
    payload = [F.col(c).alias(c) for c in cols if c not in keys]
    best = F.min(F.struct(*fields, F.struct(*payload).alias("_row"))).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*[F.col(c) if c in keys else F.col(f"_best._row.{c}").alias(c) for c in cols])


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number all rows 1..n in a total ``order``, without a single-task window.

    The rows are range-partitioned and sorted in parallel and tagged with
    (partition, index within partition); the tagged rows are written once as a
    table in the checkpoint folder, so the numbering below reads fixed data
    rather than recomputing a sort.  Position = rows in earlier partitions +
    index + 1; only one count per sorted partition is broadcast.
    """
    staged = stage(df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id()), "positions")
    part = F.shiftrightunsigned("_rid", 33)
    counts = staged.groupBy(part.alias("_p")).agg(F.count(F.lit(1)).alias("_c"))
    offsets = counts.withColumn(
        "_off",
        F.coalesce(
            F.sum("_c").over(Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_p", "_off")
    out = staged.join(F.broadcast(offsets), part == F.col("_p"))
    within = F.col("_rid") - F.shiftleft(F.col("_p"), 33)
    return out.withColumn(name, (F.col("_off") + within + 1).cast("long")).drop(
        "_rid", "_p", "_off"
    )
