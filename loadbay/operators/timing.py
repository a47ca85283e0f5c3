"""Benchmark the overhead of each delivery guarantee on a given database."""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import partial
from statistics import fmean

from pyspark.sql import DataFrame

from loadbay.errors import TableExists
from loadbay.functions.frames import cached, create_small_dataframe
from loadbay.operators.load import load
from loadbay.plans.options import BEST_EFFORT, NO_DUPLICATES
from loadbay.shared import get_scratch_folder
from loadbay.targets.base import Table
from loadbay.targets.jdbc.catalog import sql_name
from loadbay.targets.jdbc.table import JdbcTable

PLAIN = "PLAIN"
RUNS = 3

TIMING_SCHEMA = (
    "target string, writer string, table_lock boolean, runs int, row_count bigint, "
    "mean_seconds double, rows_per_second double, times_best_effort double"
)


def benchmark_overwrites(rows: DataFrame, table: Table, runs: int = RUNS) -> DataFrame:
    """Overwrite a new table `runs` times per write configuration, and report mean durations and the `target` type.

    The input is cached first to exclude source reads from the timings. Configurations are interleaved
    so that cluster warm-up or contention does not bias the results. For folder tables, a table lock
    only affects when rows become visible, not how they are written.
    """
    if table.exists():
        raise TableExists(f"{table.name} exists, and timing would overwrite it")
    with cached(rows):
        return _run_benchmark(rows, table, runs)


def _run_benchmark(rows: DataFrame, table: Table, runs: int) -> DataFrame:
    row_count = load(rows, table).rows_written
    writers: dict[tuple[str, bool], Callable[[], object]] = {
        (PLAIN, False): partial(_write_baseline, rows, table)
    }
    for table_lock in (False, True):
        for level in (BEST_EFFORT, NO_DUPLICATES):
            writers[level, table_lock] = partial(
                load,
                rows,
                table,
                "overwrite",
                reliabilityLevel=level,
                tableLock=table_lock,
            )

    durations = {config: [] for config in writers}
    for _ in range(runs):
        for config, overwrite in writers.items():
            start_time = time.perf_counter()
            overwrite()
            durations[config].append(time.perf_counter() - start_time)
            table.vacuum()

    means = {config: fmean(samples) for config, samples in durations.items()}
    best_effort_mean = means[BEST_EFFORT, False]
    results = [
        (*config, runs, row_count, mean, row_count / mean, mean / best_effort_mean)
        for config, mean in means.items()
    ]
    target_type = "jdbc" if isinstance(table, JdbcTable) else "folders"
    return create_small_dataframe(
        table.spark, [(target_type, *result) for result in results], TIMING_SCHEMA
    )


def _write_baseline(rows: DataFrame, table: Table) -> None:
    """Write with Spark's built-in writer, using default options and none of this library's validation."""
    if isinstance(table, JdbcTable):
        rows.write.jdbc(
            table.database.url,
            sql_name(table.name),
            "overwrite",
            table.database.properties,
        )
    else:
        with get_scratch_folder(table.spark).temporary_child("plain") as folder:
            rows.write.parquet(folder.path)
