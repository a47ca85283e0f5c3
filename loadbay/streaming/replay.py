"""Replay stored data through a streaming job, e.g. to backfill a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loadbay.shared import get_scratch_folder

BATCHES = 3

# High enough to keep every core busy, but low enough that a failed batch is cheap to retry.
MAX_FILES_PER_CORE = 8


def read_file_stream(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType,
    batches: int = BATCHES,
    **options,
) -> DataFrame:
    """Stream the files under `path`, spreading existing files over at least `batches` micro-batches.

    Batch size scales with the backlog up to a cap set by cluster parallelism, so larger backlogs take more batches.
    """
    num_files = len(
        spark.read.options(**options).load(path, file_format, schema).inputFiles()
    )
    target_batch_size = min(
        -(-num_files // batches), (num_files - 1) // max(1, batches - 1)
    )
    files_per_batch = max(
        1,
        min(
            target_batch_size,
            MAX_FILES_PER_CORE * spark.sparkContext.defaultParallelism,
        ),
    )
    return spark.readStream.options(**options, maxFilesPerTrigger=files_per_batch).load(
        path, file_format, schema
    )


def replay_parquet(spark: SparkSession, path: str, batches: int = BATCHES) -> DataFrame:
    """Stream a Parquet table in place, using its existing schema.

    A table with fewer files than batches is first split into smaller scratch files, without a shuffle.
    """
    df = spark.read.parquet(path)
    if len(df.inputFiles()) < batches:
        num_files = batches * df.rdd.getNumPartitions()
        path = get_scratch_folder(spark).new_child("replay").path
        df.write.option(
            "maxRecordsPerFile", max(1, -(-df.count() // num_files))
        ).parquet(path)
    return read_file_stream(spark, path, "parquet", df.schema, batches)
