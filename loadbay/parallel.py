"""Run Spark actions concurrently and monitor the jobs they submit."""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_THREADS = 32
SHUTDOWN_TIMEOUT_SECONDS = 30


def parallel_map(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `action` to the items concurrently and return the results in input order.

    Blocks until every action finishes. If any fail, the first error is raised with the others
    attached as notes.
    """
    with ThreadPoolExecutor(MAX_THREADS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    errors = [future.exception() for future in futures if future.exception()]
    if errors:
        for error in errors[1:]:
            errors[0].add_note(f"failed at the same time: {error}")
        raise errors[0]
    return [future.result() for future in futures]


def run_in_parallel(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run zero-argument actions concurrently, with the same ordering and error handling as `parallel_map`."""
    return parallel_map(spark, lambda action: action(), actions)


def ensure_min_partitions(
    df: DataFrame, min_partitions: int | None = None
) -> DataFrame:
    """Repartition `df` if it has fewer than `min_partitions`, which defaults to the cluster's default parallelism.

    An input with enough partitions is returned unchanged, avoiding a shuffle.
    """
    min_partitions = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= min_partitions
        else df.repartition(min_partitions)
    )


@contextmanager
def supervised(spark: SparkSession, timeout_seconds: int = 0) -> Iterator[None]:
    """Cancel the block's Spark jobs after the timeout, if set, and wait for their tasks to stop on failure.

    Spark reports a job failure immediately, while its other tasks may still be writing. Cleaning up
    before they stop would leave orphaned output.
    """
    sc = spark.sparkContext
    job_tag = f"loadbay-{uuid.uuid4().hex}"
    timeout_timer = threading.Timer(timeout_seconds, sc.cancelJobsWithTag, [job_tag])
    sc.addJobTag(job_tag)
    try:
        if timeout_seconds:
            timeout_timer.start()
        yield
    except Exception:
        deadline = time.monotonic() + SHUTDOWN_TIMEOUT_SECONDS
        while _has_running_tasks(spark, job_tag) and time.monotonic() < deadline:
            time.sleep(0.02)
        raise
    finally:
        timeout_timer.cancel()
        sc.removeJobTag(job_tag)


def _has_running_tasks(spark: SparkSession, job_tag: str) -> bool:
    tracker = spark.sparkContext.statusTracker()
    job_ids = spark._jsc.sc().statusTracker().getJobIdsForTag(job_tag)
    jobs = [job for job in map(tracker.getJobInfo, job_ids) if job]
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    return any(job.status == "RUNNING" for job in jobs) or any(
        stage and stage.numActiveTasks for stage in stages
    )
