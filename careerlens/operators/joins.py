"""Joins with explicit missing-key rules, crosswalk composition and lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str | tuple[str, str]],
    how: str = "left",
    null_safe: bool = False,
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Join on equal keys, keeping the left key columns once.

    A key is a column name, or a pair of the left and the right table's names for
    it.  Other columns that both tables have get ``suffixes``, so none is
    ambiguous.  With ``null_safe`` a NULL key matches a NULL key (``<=>``); Spark
    still plans it as an equi-join.  Leave it off where NULL keys should match
    nothing: then NULL-keyed rows never meet in one partition.  In a full or right
    join the key columns hold the right table's keys where no left row matches.
    """
    pairs = [(k, k) if isinstance(k, str) else k for k in keys]
    ours, theirs = [a for a, _ in pairs], [b for _, b in pairs]
    if how in ("left_semi", "left_anti"):
        suffixes = ("", "")
    shared = {c for c in left.columns if c not in ours} & {c for c in right.columns if c not in theirs}
    # A right column may also have the name of a left key, and the other way round.
    others = {c: c + suffixes[1] if c in shared or c in ours else c for c in right.columns if c not in theirs}
    df = left.select(*[F.col(c).alias(c + suffixes[0] if c in shared else c) for c in left.columns])
    r = right.select(*[F.col(b).alias(f"_key{n}") for n, b in enumerate(theirs)], *[F.col(c).alias(name) for c, name in others.items()])
    same = [df[a].eqNullSafe(r[f"_key{n}"]) if null_safe else df[a] == r[f"_key{n}"] for n, a in enumerate(ours)]
    out = df.join(r, same, how)
    if how in ("left_semi", "left_anti"):
        return out
    if how in ("right", "right_outer", "full", "outer", "full_outer"):
        out = out.withColumns({a: F.coalesce(df[a], F.col(f"_key{n}")) for n, a in enumerate(ours)})
    return out.drop(*[f"_key{n}" for n in range(len(ours))])


def dictionary_lookup(
    df: DataFrame,
    dictionary: DataFrame,
    key: str,
    dict_key: str,
    value: str,
    out: str,
    unique: bool = False,
) -> DataFrame:
    """Add ``out`` = the dictionary's ``value`` for ``df[key]`` matched exactly.

    A miss gives NULL; a key repeated k times in the dictionary gives k rows,
    or, with ``unique``, fails the query naming the key.  Dictionaries are
    small, but their size is not assumed: Spark broadcasts them at run time
    only when their measured size allows.
    """
    d = dictionary.select(F.col(dict_key).alias("_dk"), F.col(value).alias(out))
    if unique:
        n = F.count(F.lit(1)).over(Window.partitionBy("_dk"))
        d = d.withColumn(
            out,
            F.when(n > 1, F.raise_error(F.concat(F.lit("repeated dictionary key: "), F.col("_dk"))))
            .otherwise(F.col(out)),
        )
    return df.join(d, df[key] == d["_dk"], "left").drop("_dk")


def compose_crosswalk(
    a_to_b: DataFrame, b_to_c: DataFrame, a: str, b: str, c: str
) -> DataFrame:
    """Distinct end-to-end (a, c) pairs of two code mappings joined on ``b``.

    An ``a`` code none of whose ``b`` codes reaches any ``c`` keeps one row with
    NULL ``c``; a code that reaches at least one ``c`` gets no NULL row.
    """
    pairs = a_to_b.select(a, b).distinct().join(
        b_to_c.select(b, c).distinct(), on=b, how="left"
    )
    reached = pairs.groupBy(a).agg(F.max(F.col(c).isNotNull().cast("int")).alias("_hit"))
    found = pairs.where(F.col(c).isNotNull()).select(a, c).distinct()
    missing = reached.where(F.col("_hit") == 0).select(a, F.lit(None).cast("string").alias(c))
    return found.unionByName(missing)
