"""Reconciliation checks for missing, duplicate or stale rows after best-effort loads.

Rows are compared by aggregation rather than by join. This collapses duplicates before the shuffle,
makes comparisons null-safe, and avoids any extra cost for skewed keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from loadbay.functions.frames import first_match, named, union_with_label
from loadbay.targets.sharded import NODE_COLUMN

KEYS_PER_BLOCK = 256

# For types other than exact numerics, converts a value to its contribution to the column's control total.
_CONTROL_TOTAL_FUNCTIONS = {
    "string": F.octet_length,
    "binary": F.octet_length,
    "float": F.hash,
    "double": F.hash,
    "date": F.unix_date,
    "timestamp": F.unix_micros,
    "timestamp_ntz": lambda ts: F.timestamp_diff(
        "MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01'"), ts
    ),
}


def find_replica_drift(
    replicas_df: DataFrame, node_count: int | None = None
) -> DataFrame:
    """Find rows whose occurrence count differs between the nodes of a replicated table.

    `replicas_df` contains every node's rows, tagged with `node_no`; pass `node_count` if a node may be
    empty. Each drifted row is returned once, with `min_copies`, `max_copies` and `nodes_lacking`.
    """
    node_count = node_count or replicas_df.select(NODE_COLUMN).distinct().count()
    data_cols = [named(name) for name in replicas_df.columns if name != NODE_COLUMN]
    missing_node_count = (node_count - F.count("*")).cast("int")
    return (
        replicas_df.groupBy(*data_cols, NODE_COLUMN)
        .agg(F.count("*").alias("_copies"))
        .groupBy(data_cols)
        .agg(
            F.when(missing_node_count > 0, 0)
            .otherwise(F.min("_copies"))
            .alias("min_copies"),
            F.max("_copies").alias("max_copies"),
            missing_node_count.alias("nodes_lacking"),
        )
        .filter("min_copies <> max_copies")
    )


def find_load_differences(
    source_df: DataFrame, target_df: DataFrame, key: str
) -> DataFrame:
    """Return one row for each key that is not stored in the target exactly once with its source values.

    `problem` is "missing", "unknown" (not in the source), "changed" (at least one target row differs) or
    "duplicated". `copies` counts the key's target rows, and `matching_copies` those that match the source.
    """
    versions_df = (
        union_with_label(
            "_is_source", {True: source_df, False: target_df.select(*source_df.columns)}
        )
        .groupBy(*source_df.columns)
        .agg(
            F.bool_or("_is_source").alias("_is_source"),
            F.count_if(~F.col("_is_source")).alias("_copies"),
        )
    )
    key_counts_df = versions_df.groupBy(key).agg(
        F.bool_or("_is_source").alias("_is_source"),
        F.sum("_copies").alias("copies"),
        F.sum(F.when(F.col("_is_source"), F.col("_copies")).otherwise(0)).alias(
            "matching_copies"
        ),
    )
    target_count = F.col("copies")
    problem = first_match(
        [
            (target_count == 0, "missing"),
            (~F.col("_is_source"), "unknown"),
            (F.col("matching_copies") < target_count, "changed"),
            (target_count > 1, "duplicated"),
        ]
    )
    return key_counts_df.select(
        key, problem.alias("problem"), "copies", "matching_copies"
    ).filter("problem IS NOT NULL")


def find_mismatched_blocks(
    source_df: DataFrame,
    replicas_df: DataFrame,
    key: str,
    block_size: int = KEYS_PER_BLOCK,
) -> DataFrame:
    """Find the blocks of an integer `key` where a replica differs from the source, and the columns that differ.

    Each column of a block is reduced to an order-independent checksum (an exact sum of hashes).
    Only the checksums are shuffled, which makes this a cheap way to find key ranges that need reloading.
    """
    first_key = (named(key) - F.pmod(named(key), block_size)).alias("first_key")
    hashes = (
        F.xxhash64(named(key), named(name).isNull(), named(name))
        for name in source_df.columns
    )
    checksums = F.array(*(F.sum(hash_col.cast("decimal(20,0)")) for hash_col in hashes))
    expected_df = source_df.groupBy(first_key).agg(
        F.count("*").alias("source_rows"), checksums.alias("_wanted")
    )
    actual_df = replicas_df.groupBy(NODE_COLUMN, first_key).agg(
        F.count("*").alias("stored_rows"), checksums.alias("_held")
    )

    mismatched_cols = (
        F.when(~F.col("_wanted")[i].eqNullSafe(F.col("_held")[i]), name)
        for i, name in enumerate(source_df.columns)
    )
    return (
        expected_df.withColumn(
            NODE_COLUMN, replicas_df.agg(F.collect_set(NODE_COLUMN)).scalar()
        )
        .withColumn(NODE_COLUMN, F.explode(NODE_COLUMN))
        .join(actual_df, [NODE_COLUMN, "first_key"], "full")
        .fillna(0, ["source_rows", "stored_rows"])
        .withColumn("differing_columns", F.concat_ws(",", *mismatched_cols))
        .filter("differing_columns <> ''")
        .drop("_wanted", "_held")
    )


def compute_control_totals(df: DataFrame) -> DataFrame:
    """Compute an exact control total for every column in a single pass.

    Returns one row per column with `col_pos`, `col_name`, `row_count`, `null_count` and `control_total`.
    The total sums numeric values, byte lengths for strings, epoch days for dates and epoch microseconds
    for timestamps. Floating-point values are hashed first, because their sum depends on row order.
    """

    def summarize_column(field: StructField) -> Column:
        column = named(field.name)
        amount = _CONTROL_TOTAL_FUNCTIONS.get(field.dataType.typeName(), lambda x: x)(
            column
        ).cast("decimal(38,2)")
        return F.struct(
            F.lit(field.name).alias("col_name"),
            F.count("*").alias("row_count"),
            F.count_if(column.isNull()).alias("null_count"),
            F.coalesce(F.sum(F.when(column.isNotNull(), amount)), F.lit(0)).alias(
                "control_total"
            ),
        )

    totals_df = df.agg(F.array(*map(summarize_column, df.schema)).alias("all")).select(
        F.posexplode("all")
    )
    return totals_df.select((F.col("pos") + 1).alias("col_pos"), "col.*")


def count_row_occurrences(df: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in `copies`."""
    return df.groupBy(*map(named, df.columns)).agg(F.count("*").alias("copies"))
