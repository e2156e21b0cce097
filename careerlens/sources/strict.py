"""Strict reads of tab-separated survey files: no line is padded, cut or lost.

A line that doesn't fit its file's header, or holds text where a number belongs,
is set aside unchanged with the reason; every other line is loaded with the
table's types.  Both come from one pass over the lines, without quoting.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from careerlens.functions.expressions import all_of
from careerlens.sources.delimited import HEADER_ALIASES, files_by_header, normalize_header

WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
MALFORMED = ["source", "occ_code", "n_fields", "reason", "line"]


def _readable(text: Column, kind: T.DataType) -> Column:
    """Whether ``text`` is missing or a value of type ``kind``."""
    if not isinstance(kind, T.NumericType):
        return F.lit(True)
    pattern = NUMBER if isinstance(kind, T.FractionalType) else WHOLE_NUMBER
    return text.isNull() | (text.rlike(pattern) & text.try_cast(kind).isNotNull())


def _fitting(names: list[str], schema: T.StructType, null_text: str) -> str:
    """A pattern of lines that certainly fit: a single test for nearly every line.  Others may fit too, such as those with long numbers."""
    kinds = {names.index(f.name): f.dataType for f in schema.fields}

    def field(kind: T.DataType | None) -> str:
        if not isinstance(kind, T.NumericType):
            return r"[^\t]*+"
        number = NUMBER[1:-2] if isinstance(kind, (T.DoubleType, T.FloatType)) else "[+-]?[0-9]{1,2}"
        if isinstance(kind, (T.IntegerType, T.LongType)):
            number = "[+-]?[0-9]{1,9}"
        return rf"(?:\Q{null_text}\E|{number})"

    return "^" + r"\t".join(field(kinds.get(n)) for n in range(len(names))) + r"\z"


def checked_lines(spark: SparkSession, path: str, schema: T.StructType, source: str, null_text: str = "NA") -> DataFrame:
    """Every line of the files at ``path`` but their headers: the columns of ``schema``, and of MALFORMED.

    ``reason`` is NULL for a line that fits.  Else it is too_few_fields,
    too_many_fields or bad_number, and the table's columns are NULL.  Each file is
    mapped by its own header, in which every column must appear.
    """
    parts = []
    for header, files in files_by_header(spark, path).items():
        names = [HEADER_ALIASES.get(n, n) for n in map(normalize_header, header.split("\t"))]
        if missing := [n for n in schema.names if n not in names]:
            raise ValueError(f"{source}: missing required column(s) {', '.join(missing)}")
        # Split in a step of its own, so that Spark splits a line once and not for every column.
        lines = spark.read.text(files).select(F.col("value").alias("line")).where(F.col("line") != header)
        lines = lines.select("line", F.split("line", "\t", -1).alias("fields"))
        count = F.size("fields")
        values = {f.name: F.nullif(F.get("fields", F.lit(names.index(f.name))), F.lit(null_text)) for f in schema.fields}
        numbers = all_of([_readable(values[f.name], f.dataType) for f in schema.fields])
        reason = (F.when(F.col("line").rlike(_fitting(names, schema, null_text)), F.lit(None).cast("string"))
                  .when(count < len(names), "too_few_fields").when(count > len(names), "too_many_fields").when(~numbers, "bad_number"))
        rows = lines.select("line", "fields", reason.alias("reason"))
        parts.append(rows.select(
            *[F.when(F.col("reason").isNull(), values[f.name].try_cast(f.dataType)).alias(f.name) for f in schema.fields],
            F.struct(F.lit(source).alias("source"), F.get("fields", F.lit(0)).alias("occ_code"), count.alias("n_fields"), "reason", "line").alias("malformed")))
    if not parts:
        raise ValueError(f"{source}: no lines at {path}")
    return reduce(DataFrame.unionByName, parts)


def split_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The typed rows, and the malformed lines, of ``checked_lines``."""
    good = lines.where("malformed.reason is null").drop("malformed")
    return good, lines.where("malformed.reason is not null").select(*[F.col(f"malformed.{c}") for c in MALFORMED])
