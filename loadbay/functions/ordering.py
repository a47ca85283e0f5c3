"""Distributed row numbering and lag that avoid moving all rows, or all rows of a key, to a single task.

Rows are sorted into balanced range partitions and materialized, because the range boundaries would
change if executor loss forced Spark to sort again. After that, only each partition's size is needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadbay.functions.frames import create_small_dataframe
from loadbay.shared import Folder, pin

# `monotonically_increasing_id` stores the row index in the lower 33 bits and the partition id in the upper bits.
_IDS_PER_PARTITION = 2**33


def row_index_in_partition() -> Column:
    """Return each row's zero-based index within its partition."""
    return F.monotonically_increasing_id() % _IDS_PER_PARTITION


def numbered(
    df: DataFrame, output_col: str, folder: Folder | None = None
) -> tuple[DataFrame, int]:
    """Add a contiguous zero-based row index in current partition order, and return the result and row count."""
    materialized_df, id_ranges = _materialize_with_id_ranges(df, folder)
    start_indices = list(
        accumulate((max_id - min_id + 1 for _, min_id, max_id in id_ranges), initial=0)
    )
    offsets = [
        (partition, start - min_id)
        for (partition, min_id, _), start in zip(id_ranges, start_indices)
    ]
    offsets_df = F.broadcast(
        create_small_dataframe(
            df.sparkSession, offsets, "_partition int, _shift bigint"
        )
    )
    indexed_df = materialized_df.join(offsets_df, "_partition").withColumn(
        output_col, F.col("_row") + F.col("_shift")
    )
    return indexed_df.drop("_partition", "_row", "_shift"), start_indices[-1]


def with_row_index(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global zero-based row index, ordered by `order_by`."""
    return numbered(df.orderBy(*order_by), output_col)[0]


def with_previous_row(
    df: DataFrame, key: str, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a struct column holding the previous row with the same key, ordered by `order_by`.

    A skewed key spans many range partitions. The last row of each partition is copied into the next
    one, so the window never has to cross a partition boundary.
    """
    materialized_df, id_ranges = _materialize_with_id_ranges(df.orderBy(key, *order_by))
    boundaries = [
        (max_id, next_partition)
        for (_, _, max_id), (next_partition, _, _) in pairwise(id_ranges)
    ]
    boundaries_df = F.broadcast(
        create_small_dataframe(df.sparkSession, boundaries, "_row bigint, _lent_to int")
    )
    target_partition = F.explode(F.array_compact(F.array("_partition", "_lent_to")))
    previous_row = F.lag(F.struct(*df.columns)).over(
        Window.partitionBy("_range", key).orderBy("_row")
    )
    return (
        materialized_df.join(boundaries_df, "_row", "left")
        .withColumn("_range", target_partition)
        .withColumn(output_col, previous_row)
        .filter(F.col("_range") == F.col("_partition"))
        .select(*df.columns, output_col)
    )


def _materialize_with_id_ranges(
    df: DataFrame, folder: Folder | None = None
) -> tuple[DataFrame, list[tuple[int, int, int]]]:
    """Materialize the rows with consecutive ids within each partition, and collect each partition's min and max id."""
    id_columns = {
        "_partition": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    materialized_df = pin(df.withColumns(id_columns), folder)
    id_ranges_df = materialized_df.groupBy("_partition").agg(
        F.min("_row"), F.max("_row")
    )
    return materialized_df, sorted(map(tuple, id_ranges_df.collect()))
