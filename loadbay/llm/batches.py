"""Running numpy and Arrow code inside Spark tasks, on pieces of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.shared import ship_library

# Working arrays are many times the size of their text, so a batch is worked on in slices of about this size.
SLICE_BYTES = 2**20


def document_text(name: str = "text") -> Column:
    """The text as Python code gets it: empty instead of null, and with broken UTF-8 replaced."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Runs of whole texts of about `slice_bytes` each.

    Arrow and numpy cannot use each other's spare memory, so Arrow's is given back after each run.
    """
    sizes = pc.binary_length(texts).to_numpy()
    cuts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // slice_bytes)) + 1
    for start, stop in pairwise([0, *cuts.tolist(), len(texts)]):
        yield slice(start, stop)
        pa.default_memory_pool().release_unused()


def make_text_udf(
    spark: SparkSession,
    function: Callable[..., pa.Array],
    returns: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Make a column function of one that maps Arrow arrays, texts first, to an array of the same length."""
    ship_library(spark)

    def sliced(*columns: pa.Array) -> pa.Array:
        parts = iter_text_slices(columns[0], slice_bytes)
        return pa.concat_arrays(
            [function(*(column[part] for column in columns)) for part in parts]
        )

    sliced.__name__ = function.__name__
    return F.arrow_udf(sliced, returns)


def map_batches(
    frame: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Turn each Arrow batch of a frame into any number of rows."""
    ship_library(frame.sparkSession)
    return frame.mapInArrow(lambda batches: map(function, batches), schema)


def map_text_batches(
    frame: DataFrame,
    function: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Like `map_batches` for a frame with a `text`, where results are large: those of each slice leave at once."""

    def by_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            function(batch[part])
            for batch in batches
            for part in iter_text_slices(batch["text"], slice_bytes)
        )

    ship_library(frame.sparkSession)
    return frame.mapInArrow(by_slice, schema)


def map_groups(
    frame: DataFrame, keys: list[str], function: Callable[[pa.Table], pa.Table], schema
) -> DataFrame:
    """Turn each group into any number of rows. The caller sees to it that a group fits in memory."""
    ship_library(frame.sparkSession)
    return frame.groupBy(*keys).applyInArrow(lambda group: function(group), schema)


def map_groups_batched(
    frame: DataFrame,
    key: str,
    function: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Like `map_groups` for tiny groups: the function gets many whole groups at once, sorted by their numeric key."""

    def cut_between_groups(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        unfinished = []
        for batch in batches:
            rows = pa.concat_batches([*unfinished, batch])
            keys = rows[key].to_numpy()
            last_group = np.searchsorted(keys, keys[-1])
            unfinished = [rows[last_group:]]
            if last_group:
                yield function(rows[:last_group])
        yield from map(function, unfinished)

    ship_library(frame.sparkSession)
    return (
        frame.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(cut_between_groups, schema)
    )
