"""Shared job helpers for reading source tables and creating temporary databases and paths."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from loadbay.connector import connect
from loadbay.errors import LoadbayError
from loadbay.operators.load import load
from loadbay.shared import get_scratch_folder
from loadbay.streaming.replay import replay_parquet
from loadbay.streaming.sinks import MicroBatch, Sink, run_available_now
from loadbay.targets.base import Database, Table
from loadbay.targets.sharded import ShardedDatabase

log = logging.getLogger(__name__)

# Config key for the address template of job databases: {id} is replaced with a unique ID and {name}
# with the database name. By default, databases are directories under `spark.checkpoint.dir`.
ADDRESS_SETTING = "spark.loadbay.jobs.address"
DATABASE_NAME = "depot"
NODES = range(4)


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_source_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Return the same rows as `read_source`, as a stream of several micro-batches."""
    return replay_parquet(spark, f"{data_dir}/{name}.parquet")


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return an unused path on shared storage that is removed when the application ends."""
    return get_scratch_folder(spark).new_child(label).path


def new_address(spark: SparkSession) -> str:
    if template := spark.conf.get(ADDRESS_SETTING, None):
        return template.format(id=uuid.uuid4().hex, name=DATABASE_NAME)
    return f"{new_temp_path(spark, 'database')}/{DATABASE_NAME}"


def create_temp_database(spark: SparkSession) -> Database:
    return connect(spark, new_address(spark))


def create_sharded_database(
    spark: SparkSession, node_ids: Iterable[int] = NODES
) -> ShardedDatabase:
    return ShardedDatabase(
        spark, {node_id: create_temp_database(spark) for node_id in node_ids}
    )


def create_table_from_dataframe(
    rows: DataFrame, name: str, database: Database | None = None, **table_options
) -> Table:
    """Create a table from a DataFrame's schema and rows, in a new temporary database unless one is given."""
    table = (database or create_temp_database(rows.sparkSession)).create_table(
        name, rows.schema, **table_options
    )
    load(rows, table, "append")
    return table


@contextmanager
def refused(error: type[LoadbayError], naming: str = "") -> Iterator[None]:
    """Assert that the block raises `error` with a message containing `naming`."""
    try:
        yield
    except error as exc:
        if naming not in str(exc):
            raise
        log.info("refused, as it has to be: %s", exc)
    else:
        raise LoadbayError(
            f"a write went through that should have raised {error.__name__}"
        )


def require_no_staging(*tables: Table) -> None:
    if staging_names := [name for table in tables for name in table.staging()]:
        raise LoadbayError(f"staging was left behind: {', '.join(staging_names)}")


def drain_with_restart(
    stream: DataFrame,
    sink: Sink,
    output_mode: str = "append",
    stop_after_batch: int = 1,
) -> None:
    """Drain a stream in two runs, injecting a failure into the first so that the second replays a batch.

    The failure occurs after the batch is written to the sink but before it is committed to the checkpoint.
    """
    checkpoint_path = new_temp_path(stream.sparkSession, "progress")
    failed_batch_ids = []

    def write_then_fail(batch: MicroBatch) -> None:
        sink(batch)
        if batch.number == stop_after_batch:
            failed_batch_ids.append(batch.number)
            raise InterruptedError("the stream is stopped before it saves its progress")

    try:
        run_available_now(stream, write_then_fail, checkpoint_path, output_mode)
    except StreamingQueryException:
        if not failed_batch_ids:
            raise
    run_available_now(stream, sink, checkpoint_path, output_mode)
