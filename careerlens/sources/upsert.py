"""Stored tables that take changes without rewriting what they hold.

The folder ``rows`` of a stored table has one subfolder for each change, numbered
from 0, the first content.  A change holds its new rows, and its keys alone where
a key may have lost all of its rows.  Once it is written whole, its number is
added to the folder ``done`` as a single file; readers pass over changes without
one.  So a stop at any point loses nothing, and a change applied again leaves the
same table.

Reads go through all changes since the last whole one.  After ``MERGE_AFTER`` changes
the current rows are written as a new whole change, so reads cost about the same
however long a table has been kept.  Older changes stay on disk, unread.

Where the current rows follow from all rows that ever arrived, in any order and
however often (such as the largest value of each key), ``add_rows`` adds rows
without reading the table, and ``read_combined`` combines them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHANGE = "change_no"
KEY_ONLY = "_key_only"
WHOLE = "whole"
MERGE_AFTER = 20


def _changes(spark: SparkSession, path: str) -> tuple[int | None, int | None]:
    """The numbers of the newest whole change and of the newest change, None where no table is stored."""
    try:
        done = spark.read.schema(f"{CHANGE} int, {WHOLE} boolean").parquet(f"{path}/done")
        # Tables stored before changes were merged have one whole change, the first.
        return done.agg(F.max(F.when(F.coalesce(WHOLE, F.col(CHANGE) == 0), F.col(CHANGE))), F.max(CHANGE)).first()[:]
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e):
            return None, None
        raise


def last_change(spark: SparkSession, path: str) -> int | None:
    """The number of the newest finished change, None where no table is stored."""
    return _changes(spark, path)[1]


def _add(rows: DataFrame, path: str, number: int, whole: bool = False) -> None:
    # Replaces only what a stopped attempt at the same change left.
    rows.write.mode("overwrite").parquet(f"{path}/rows/{CHANGE}={number}")
    done = rows.sparkSession.range(number, number + 1, 1, 1).select(F.col("id").cast("int").alias(CHANGE), F.lit(whole).alias(WHOLE))
    done.write.mode("append").parquet(f"{path}/done")


def store(df: DataFrame, path: str) -> None:
    """Store ``df`` as a new table at ``path``, which must not hold one yet."""
    if last_change(df.sparkSession, path) is not None:
        raise ValueError(f"{path} already holds a stored table")
    _add(df.withColumn(KEY_ONLY, F.lit(False)), path, 0, whole=True)


def merge_changes(spark: SparkSession, path: str, keys: Sequence[str]) -> None:
    """Write the current rows as a whole change, from which reads start from now on."""
    rows = read_stored(spark, path, keys).withColumn(KEY_ONLY, F.lit(False))
    _add(rows, path, last_change(spark, path) + 1, whole=True)


def replace_keys(
    new_rows: DataFrame, path: str, keys: Sequence[str], replaced_keys: DataFrame | None = None, merge_after: int | None = MERGE_AFTER
) -> None:
    """Replace the stored rows of every key in ``new_rows`` and ``replaced_keys`` by ``new_rows``.

    A key of ``replaced_keys`` without new rows disappears.  Only the change itself
    is written, and every ``merge_after`` changes (None: never) the merged table.
    Always pass the same ``keys``.  One job at a time may change a table.
    """
    spark = new_rows.sparkSession
    whole, last = _changes(spark, path)
    if merge_after is not None and last - whole >= merge_after:
        merge_changes(spark, path, keys)
        last += 1
    rows = new_rows.withColumn(KEY_ONLY, F.lit(False))
    if replaced_keys is not None:
        gone = replaced_keys.select(*keys).distinct().withColumn(KEY_ONLY, F.lit(True))
        rows = rows.unionByName(gone, allowMissingColumns=True)
    _add(rows, path, last + 1)


def _rows_since(spark: SparkSession, path: str, whole: int, last: int) -> DataFrame:
    # Only the folders that count are listed and read.
    return spark.read.option("basePath", f"{path}/rows").parquet(*[f"{path}/rows/{CHANGE}={n}" for n in range(whole, last + 1)])


def add_rows(new_rows: DataFrame, path: str, combine: Callable[[DataFrame], DataFrame], merge_after: int = MERGE_AFTER) -> None:
    """Add ``new_rows`` to the table at ``path``, which is created if need be.

    ``combine`` gives the current rows of all rows that arrived; combining combined
    rows with further ones must give the same.  One job at a time may change a table.
    """
    spark = new_rows.sparkSession
    whole, last = _changes(spark, path)
    if last is None:
        store(new_rows, path)
        return
    if last - whole >= merge_after:
        last += 1
        _add(read_combined(spark, path, combine).withColumn(KEY_ONLY, F.lit(False)), path, last, whole=True)
    _add(new_rows.withColumn(KEY_ONLY, F.lit(False)), path, last + 1)


def read_combined(spark: SparkSession, path: str, combine: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The current rows of a table that ``add_rows`` keeps."""
    return combine(_rows_since(spark, path, *_changes(spark, path)).drop(CHANGE, KEY_ONLY))


def read_stored(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The current rows: those of each key's newest change.  NULL key parts are equal."""
    whole, last = _changes(spark, path)
    rows = _rows_since(spark, path, whole, last)
    newest = (rows.where(F.col(CHANGE) > whole).groupBy(*[F.col(k).alias(f"_key_{k}") for k in keys])
              .agg(F.max(CHANGE).alias("_newest")))
    older = F.col(CHANGE) < F.col("_newest")
    for k in keys:
        older &= F.col(k).eqNullSafe(F.col(f"_key_{k}"))
    return rows.where(~F.col(KEY_ONLY)).join(newest, older, "left_anti").drop(CHANGE, KEY_ONLY)
