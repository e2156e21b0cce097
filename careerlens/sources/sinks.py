"""Writers for tables, per-key folders, CSV exports and paragraph text files.

Every writer overwrites its target, so a rerun replaces earlier output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careerlens.settings import NULL_TEXT


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as Parquet at ``path``; with ``partition_by`` one folder per
    key value (a key with no rows gets no folder).  Rows are regrouped by key
    first, so the number of files of a key follows its size."""
    if partition_by:
        df.hint("rebalance", *partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)


def write_csv(
    df: DataFrame,
    path: str,
    order: Sequence[Column] = (),
    null_text: str = NULL_TEXT,
    single_file: bool = False,
) -> None:
    """Write ``df`` as UTF-8 CSV with a header, NULL as ``null_text``, text
    quoted only when needed with inner quotes doubled, white space at the ends
    of fields kept, and no row numbers.

    The rows are sorted by ``order`` with a range-partitioned sort and written
    in parallel as part files whose names follow the order; every part starts
    with the header, so ``spark.read.csv(path, header=True)`` or reading the
    parts by name gives the rows in order.  ``single_file=True`` funnels the
    sorted rows through one task into one file, for small exports only.
    """
    out = df.orderBy(*order) if order else df
    if single_file:
        out = out.coalesce(1)
    (out.write.mode("overwrite")
        .option("header", True).option("nullValue", null_text).option("emptyValue", '""')
        .option("quote", '"').option("escape", '"').option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(path))


def write_paragraphs(
    df: DataFrame, path: str, text_col: str, order: Sequence[Column], single_file: bool = False
) -> None:
    """Write one paragraph per row in ``order``, a blank line between them.

    The text writer ends every row with a line break; a paragraph that does
    not already end with one gets one first, so paragraphs are always
    separated by exactly one empty line.  As for CSV, the sorted paragraphs
    are written as ordered part files (their concatenation by name is the
    document), or through one task with ``single_file=True``.
    """
    text = F.col(text_col)
    body = F.when(text.endswith("\n"), text).otherwise(F.concat(text, F.lit("\n")))
    out = df.orderBy(*order).select(body.alias("value"))
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").text(path)
