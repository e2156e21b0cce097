"""Differences between two versions of a table, and merges of returned values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changed_values(old: DataFrame, new: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """One row (key, attribute, change, old_value, new_value) per attribute that differs between two versions.

    Both tables have one row a key.  Values are compared exactly as text; NULL
    equals only NULL.  ``change`` is 'changed' where both versions have the key,
    else 'added' or 'removed'; a missing row's attributes count as NULL.
    """
    def packed(df: DataFrame, name: str) -> DataFrame:
        return df.select(key, F.struct(*[F.col(c).cast("string").alias(c) for c in attributes]).alias(name))

    both = packed(old, "old").join(packed(new, "new"), key, "full")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    pairs = F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(f"old.{c}").alias("old_value"), F.col(f"new.{c}").alias("new_value"))
                      for c in attributes])
    differing = F.filter(pairs, lambda x: ~x["old_value"].eqNullSafe(x["new_value"]))
    return both.select(key, change.alias("change"), F.explode(differing).alias("_x")).select(
        key, "_x.attribute", "change", "_x.old_value", "_x.new_value")


def fill_missing_values(table: DataFrame, returned: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Merge ``returned`` (keys and value) into ``table`` where it has no value yet.

    A returned key that the table lacks, or has only with NULL values, gets the
    returned value in one new row, which takes the place of the NULL ones.  Every
    other row of the table stays, repeats included, so merging again changes
    nothing.  Of several values returned for one key the smallest counts; NULL
    ones and NULL keys are passed over.  New rows have NULL in other columns.
    """
    keys = list(keys)
    known = table.where(F.col(value).isNotNull()).select(*keys)
    fresh = (returned.dropna(subset=[*keys, value]).groupBy(*keys).agg(F.min(value).alias(value))
             .join(known, keys, "left_anti"))
    return table.join(fresh.select(*keys), keys, "left_anti").select(*table.columns).unionByName(fresh, allowMissingColumns=True)
