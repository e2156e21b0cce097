"""Read the study's Parquet tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from careerlens.schemas import TABLES


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``source_dir`` (one ``<name>.parquet`` per table).

    The declared schema is applied, so only the named columns are read and the
    scan can prune and push filters into the files.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(source_dir, name))


class Tables:
    """Lazy accessor for the tables in one folder: ``Tables(spark, d).ratings``."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        df = read_table(self.spark, self.source_dir, name)
        self.__dict__[name] = df
        return df
