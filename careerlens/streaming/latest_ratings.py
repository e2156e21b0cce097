"""Keep the latest-ratings table current while rating files keep arriving.

Rating files land in a folder; a Structured Streaming query reads them in
batches and adds each batch's best row per (occupation, element, scale) to a
stored table, which gives the best of all batches when it is read.  The table is
the stream's only memory of ratings, so the work of a batch doesn't grow with what
arrived before.  Progress lives in the checkpoint folder, so a stopped query
resumes where it left off: a batch added twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careerlens.functions.expressions import month_year_key
from careerlens.schemas import RATINGS
from careerlens.sources.upsert import add_rows, last_change, read_combined, store

KEYS = ["occ_code", "element_id", "scale_id"]
COLUMNS = ["occ_code", "measure", "element_id", "element_name", "scale_id", "data_value", "n_resp", "rated_on"]
PAYLOAD = [c for c in COLUMNS if c not in KEYS]


def best_rating(rows: DataFrame) -> DataFrame:
    """The latest rating per key as a ``min`` over a sort struct.

    Order: latest readable month/year first (unreadable last), rows with a
    value first, larger value, larger respondent count; remaining ties are
    broken by the other columns, exactly as the batch keep-first does.

    Most keys have few rows, so rows are brought together by key first and sorted
    once there, not also before the shuffle.
    """
    when = month_year_key("rated_on")
    v, n = F.col("data_value"), F.col("n_resp")
    sort = F.struct(
        when.isNull().alias("_o0n"), (-when).alias("_o0"),
        v.isNull().alias("_o1n"), (-v).alias("_o1"),
        n.isNull().alias("_o2n"), (-n).alias("_o2"),
        F.struct(*[F.col(c) for c in PAYLOAD]).alias("_row"),
    )
    best = rows.repartition(*KEYS).groupBy(*KEYS).agg(F.min(sort).alias("_best"))
    return best.select(*[F.col(c) if c in KEYS else F.col(f"_best._row.{c}").alias(c) for c in COLUMNS])


def run_latest_ratings(
    spark: SparkSession,
    source_folder: str,
    table_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every rating file now in ``source_folder`` and stop.

    Run it again when more files have arrived; already processed files are
    skipped and earlier keys are only replaced by better rows.  The stored
    table at ``table_path`` is created empty on the first run.

    A checkpoint of a stream that kept its ratings in a state store can't be resumed:
    give a new ``checkpoint_path``.  All files are then read again, which changes nothing.
    """
    if last_change(spark, table_path) is None:
        store(spark.createDataFrame([], RATINGS).select(*COLUMNS), table_path)
    reader = spark.readStream.schema(RATINGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(source_folder).select(*COLUMNS)
    query = (
        rows.writeStream
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(lambda batch, _: add_rows(best_rating(batch), table_path, best_rating))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_latest_ratings(spark: SparkSession, table_path: str) -> DataFrame:
    return read_combined(spark, table_path, best_rating)
