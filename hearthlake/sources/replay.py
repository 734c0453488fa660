"""Replay stored rows through a streaming job to backfill its state or test it on historical data."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from hearthlake.sources.tables import UNLIMITED_FILE_AGE_OPTIONS
from hearthlake.storage import files
from hearthlake.storage.scratch import generate_scratch_path


def replay(
    job: Callable[..., DataFrame], *tables: DataFrame, num_batches: int = 3
) -> DataFrame:
    """Replay the tables through `job(*streams, folder)` in `ingestion_time` order and return its last result.

    The job resumes from its checkpoint for each batch and then stops, like a scheduled run.
    Batches are never split, regardless of size, so rows with equal ingestion times always arrive together.
    """
    spark = tables[0].sparkSession
    scratch_dir = generate_scratch_path(spark, "replay")
    batch_index_col = _replay_batch_index(tables, num_batches)
    input_dirs = [
        f"{scratch_dir}/feed_{table_index}" for table_index in range(len(tables))
    ]
    for table, input_dir in zip(tables, input_dirs):
        # Stage batches in `_waiting`, which streams ignore, then publish each one by moving it out.
        table.withColumn("delivery", batch_index_col).write.partitionBy(
            "delivery"
        ).parquet(f"{input_dir}/_waiting")

    for batch_index in range(num_batches):
        streams = []
        for table, input_dir in zip(tables, input_dirs):
            for staged_path in files.glob(
                spark, input_dir, f"_waiting/delivery={batch_index}"
            ):
                files.move(spark, staged_path, f"{input_dir}/{batch_index}")
            reader = spark.readStream.schema(table.schema).options(
                **UNLIMITED_FILE_AGE_OPTIONS, recursiveFileLookup=True
            )
            streams.append(reader.parquet(input_dir))
        result = job(*streams, f"{scratch_dir}/job")
    return result


def _replay_batch_index(tables: Sequence[DataFrame], num_batches: int) -> Column:
    """Assign a batch index by splitting the tables' `ingestion_time` range into `num_batches` equal intervals."""
    ingestion_times = reduce(
        DataFrame.union,
        (table.selectExpr("unix_micros(ingestion_time) AS micros") for table in tables),
    )
    min_micros, max_micros = (
        ingestion_times.agg(F.min("micros"), F.max("micros")).fillna(0).first()
    )
    return expr(
        f"(unix_micros(ingestion_time) - {min_micros}) * {num_batches} DIV {max_micros + 1 - min_micros}"
    )
