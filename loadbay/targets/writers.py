"""Helpers for parallel writes: limiting parallelism, counting written rows and reporting failures."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from loadbay.errors import LoadFailed

_WRITER_COLUMN = "_loadbay_writer"

WriteFn = Callable[[DataFrame], None]


def write_and_count_by_partition(
    df: DataFrame, max_writers: int | None, write: WriteFn
) -> Counter[int]:
    """Call `write` and return row counts by partition, without a second scan.

    The input is coalesced to at most `max_writers` partitions. Without a limit there may
    be millions of tasks, so all rows are then counted under writer 0.
    """
    if max_writers is None:
        observation = Observation()
        write(df.observe(observation, F.count("*").alias("rows")))
        return Counter({0: observation.get["rows"]})
    tagged_df = df.coalesce(max_writers).withColumn(
        _WRITER_COLUMN, F.spark_partition_id()
    )
    return write_and_count_by_value(
        tagged_df,
        _WRITER_COLUMN,
        max_writers,
        lambda observed_df: write(observed_df.drop(_WRITER_COLUMN)),
    )


def write_and_count_by_value(
    df: DataFrame, column: str, max_distinct_values: int, write: WriteFn
) -> Counter[int]:
    """Call `write` and return row counts by value of `column`, a low-cardinality integer column."""
    # With more bins than distinct values, the histogram only merges bins of equal value, so its counts are exact.
    observation, counts = Observation(), Counter()
    histogram = F.histogram_numeric(
        F.col(column).cast("double"), F.lit(max_distinct_values + 1)
    )
    write(df.observe(observation, histogram.alias("bins")))
    for value, count in observation.get["bins"] or []:
        counts[round(value)] += int(count)
    return counts


@contextmanager
def failures_explained(what: str) -> Iterator[None]:
    """Re-raise Spark and database errors as `LoadFailed`, with the root cause in the message."""
    try:
        yield
    except (Py4JJavaError, PySparkException) as error:
        raise LoadFailed(f"{what}: {_get_root_cause_message(error)}") from error


def _get_root_cause_message(error: Exception) -> str:
    if not isinstance(error, Py4JJavaError):
        return str(error).strip()
    cause = error.java_exception
    while cause.getCause() is not None:
        cause = cause.getCause()
    return (cause.getMessage() or cause.toString()).strip()
