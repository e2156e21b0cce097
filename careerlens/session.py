"""Shared-storage helpers: where a job may put intermediate and default output.

On a cluster the checkpoint folder named by ``spark.checkpoint.dir`` is the
shared, reliable place for work files.  It is read from the session; only a
local session without one gets a fresh private folder, which is what tests use.
"""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting one up only for a local master."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder the executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="careerlens-ckpt-"))
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint folder for output ``name``."""
    return f"{checkpoint_dir(spark).rstrip('/')}/careerlens/{name}-{uuid.uuid4().hex[:12]}"


_copies: ContextVar[list[str] | None] = ContextVar("copies", default=None)


@contextmanager
def working_copies(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that ``stage`` writes inside this block at its end.

    For jobs whose results are all written by then: a DataFrame made in the block
    that still reads a staged table can't be used after it.
    """
    made: list[str] = []
    token = _copies.set(made)
    try:
        yield
    finally:
        _copies.reset(token)
        for name in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a table under the checkpoint folder and read it back.

    Used where one job needs the same intermediate in several separately
    executed plans: it cuts the lineage, so later plans (and a lost executor)
    read the written files instead of recomputing the upstream joins.
    """
    path = work_path(df.sparkSession, name)
    if (copies := _copies.get()) is not None:
        copies.append(path)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cluster_conf(
    input_bytes: int,
    partition_bytes: int = 256 << 20,
    min_partitions: int = 200,
) -> dict[str, str]:
    """Session settings for a run over ``input_bytes`` of Parquet input.

    Scan splits and the advisory shuffle partition size are ``partition_bytes``;
    the initial number of shuffle partitions is enough for the whole input to
    shuffle at that size, and adaptive execution
    coalesces the small shuffles of the dimension tables and splits skewed join
    partitions (one occupation may hold a large share of all ratings).  The
    checkpoint folder is not set here: it must name shared storage.
    """
    parts = max(min_partitions, math.ceil(input_bytes / partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(parts),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
