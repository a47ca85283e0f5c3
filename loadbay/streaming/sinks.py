"""Streaming table sinks that support exactly-once micro-batch writes across restarts."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadbay.functions.times import SECONDS_PER_HOUR
from loadbay.operators.load import LoadResult, load
from loadbay.operators.merge import get_latest_versions
from loadbay.operators.shards import append_once_per_node
from loadbay.plans.options import NO_DUPLICATES
from loadbay.plans.replacement import RowsWhere
from loadbay.shared import Folder, pins_released
from loadbay.targets.base import Table
from loadbay.targets.sharded import ShardedTable

BATCH_COLUMN = "batch_no"

# How long replaced rows are retained so that in-flight queries can still read them.
READER_GRACE_SECONDS = SECONDS_PER_HOUR

_STREAM_ID_FILE = "stream_id"


@dataclass(frozen=True)
class MicroBatch:
    rows: DataFrame
    stream_id: str
    number: int

    @property
    def once(self) -> dict:
        """Load options that make writing this batch idempotent."""
        return {
            "reliabilityLevel": NO_DUPLICATES,
            "loadId": self.stream_id,
            "loadSequence": self.number,
        }


Sink = Callable[[MicroBatch], object]


def append_once(table: Table, **options) -> Sink:
    """Return an exactly-once sink that atomically commits each batch together with its batch ID.

    Each node of a sharded table commits its own shard. The sink returns the number of rows written.
    """

    def write_batch(batch: MicroBatch) -> int:
        if table.has_published(batch.stream_id, batch.number):
            # A stateful stream only commits its state when the batch is evaluated.
            batch.rows.write.format("noop").mode("append").save()
            return 0
        _run_table_maintenance(table)
        if isinstance(table, ShardedTable):
            node_results = append_once_per_node(
                batch.rows, table, batch.stream_id, sequence=batch.number, **options
            )
            return sum(result.rows_written for result in node_results.values())
        return load(batch.rows, table, "append", **options | batch.once).rows_written

    return write_batch


def append_best_effort(table: Table, **options) -> Sink:
    """Return an at-least-once sink that appends directly. This is fastest, but a restart may duplicate a batch."""

    def write_batch(batch: MicroBatch) -> LoadResult:
        _run_table_maintenance(table)
        return load(batch.rows, table, "append", **options)

    return write_batch


def _run_table_maintenance(table: Table) -> None:
    """Compact and vacuum the table so that read and write costs do not grow with the number of batches."""
    table.gather_small_loads()
    table.vacuum(READER_GRACE_SECONDS)


class LatestRows:
    """Stores an update-mode aggregation as a changelog, appending each batch's changed rows to a table.

    The table has the aggregation's columns plus `batch_no`, and `read` returns the latest row per key.
    Superseded rows are compacted away once the table grows by a factor of `growth`, so the amortized
    cost depends on batch size rather than the number of keys.
    """

    def __init__(self, table: Table, key: str, growth: int = 4):
        self.table = table
        self.key = key
        self.growth = growth
        self._rows = self._rows_when_compact = table.count()

    def store(self, batch: MicroBatch) -> None:
        versioned_df = batch.rows.withColumn(
            BATCH_COLUMN, F.lit(batch.number).cast("bigint")
        )
        self._rows += append_once(self.table, ignoreNullability=True)(
            replace(batch, rows=versioned_df)
        )
        self._rows_when_compact = self._rows_when_compact or self._rows
        if self._rows > self.growth * self._rows_when_compact:
            self.compact()

    def read(self) -> DataFrame:
        return self._latest().drop(BATCH_COLUMN)

    def compact(self) -> None:
        """Atomically rewrite the table with only the latest row per key."""
        options = {"reliabilityLevel": NO_DUPLICATES, "ignoreNullability": True}
        result = load(
            self._latest(),
            self.table,
            "append",
            replacing=RowsWhere("1 = 1"),
            **options,
        )
        self._rows = self._rows_when_compact = result.rows_written
        self.table.vacuum(READER_GRACE_SECONDS)

    def _latest(self) -> DataFrame:
        return get_latest_versions(self.table.read(), self.key, [BATCH_COLUMN])


def start_stream(
    stream_df: DataFrame,
    sink: Sink,
    checkpoint_path: str,
    output_mode: str = "append",
    **trigger_options,
) -> StreamingQuery:
    """Start or resume a stream that is checkpointed to a folder on shared storage.

    The stream ID is stored with the checkpoint. A fresh checkpoint restarts batch IDs at 0 and gets
    a new stream ID, so tables do not mistake its batches for duplicates.
    """
    checkpoint = Folder(stream_df.sparkSession, checkpoint_path)
    checkpoint.create_once(_STREAM_ID_FILE, uuid.uuid4().hex)
    stream_id = checkpoint.read_text(_STREAM_ID_FILE)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with pins_released():
            sink(MicroBatch(batch_df, stream_id, batch_id))

    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", (checkpoint / "spark").path
    )
    return (writer.trigger(**trigger_options) if trigger_options else writer).start(
        outputMode=output_mode
    )


def run_available_now(
    stream_df: DataFrame, sink: Sink, checkpoint_path: str, output_mode: str = "append"
) -> None:
    """Process all currently available input, blocking until the query finishes."""
    start_stream(
        stream_df, sink, checkpoint_path, output_mode, availableNow=True
    ).awaitTermination()
