"""Profile text columns to choose bounded SQL types that are wide enough for every value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.functions.frames import named
from loadbay.functions.values import utf16_length
from loadbay.plans.sql_types import MAX_BOUNDED_TEXT_LENGTH, UNBOUNDED_TEXT

# 2**14 HyperLogLog registers give a standard error of 0.8% and use a few kilobytes per column and task.
SKETCH_PRECISION = 14


def profile_text_columns(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Return one row per column with its null count, maximum length, SQL type and approximate distinct count.

    The data is scanned once. `max_units` is in UTF-16 code units, the unit of NVARCHAR lengths.
    """
    stats_df = df.agg(
        F.array(*map(_column_stats, column_names)).alias("columns")
    ).select(F.inline("columns"))
    max_units = F.col("max_units")
    bounded_type = F.format_string("NVARCHAR(%d)", F.greatest(max_units, F.lit(1)))
    sql_type = F.when(max_units > MAX_BOUNDED_TEXT_LENGTH, UNBOUNDED_TEXT).otherwise(
        bounded_type
    )
    return stats_df.select(
        "col_name",
        "null_count",
        "max_units",
        sql_type.alias("sql_type"),
        "distinct_estimate",
    )


def _column_stats(name: str) -> Column:
    column = named(name)
    # Hash the values first, because the sketch would otherwise ignore empty strings.
    sketch = F.hll_sketch_agg(
        F.when(column.isNotNull(), F.xxhash64(column)), SKETCH_PRECISION
    )
    return F.struct(
        F.lit(name).alias("col_name"),
        F.count_if(column.isNull()).alias("null_count"),
        F.coalesce(F.max(utf16_length(column)), F.lit(0)).alias("max_units"),
        F.hll_sketch_estimate(sketch).alias("distinct_estimate"),
    )
