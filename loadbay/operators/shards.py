"""Load and maintain sharded tables: row placement, resumable loads, deduplication and resharding."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.errors import CountMismatch, PlacementRefused
from loadbay.functions.frames import named
from loadbay.functions.values import cast_to_target_column
from loadbay.operators.audit import find_load_differences
from loadbay.operators.copying import EXACT_COPY_OPTIONS, copy_table
from loadbay.operators.load import LoadResult, validate_load, load
from loadbay.parallel import parallel_map
from loadbay.plans.options import (
    BY_ROW,
    NO_DUPLICATES,
    REPLICATED,
    ROUND_ROBIN,
    LoadOptions,
)
from loadbay.plans.replacement import RowsWithSameKey
from loadbay.shared import pin
from loadbay.targets.base import Table
from loadbay.targets.sharded import NODE_COLUMN, ShardedTable
from loadbay.targets.writers import failures_explained


def restore_nodes(df: DataFrame, table: ShardedTable) -> Counter[int]:
    """Append each row unchanged to the node given by its `node_no`, regardless of the distribution policy."""
    options = LoadOptions.parse(
        {**EXACT_COPY_OPTIONS, "dataPoolDistPolicy": table.existing_definition().policy}
    )
    plan = validate_load(df.drop(NODE_COLUMN), table, "append", options)
    aligned_df = df.select(
        *(
            cast_to_target_column(field, column, options)
            for field, column in plan.pairs
        ),
        NODE_COLUMN,
    )
    with failures_explained(f"the nodes of {table.name} could not be restored"):
        return table.place(aligned_df, F.col(NODE_COLUMN), plan)


def append_once_per_node(
    df: DataFrame,
    table: ShardedTable,
    load_id: str,
    hash_columns: Sequence[str] = (),
    sequence: int = 0,
    **options,
) -> dict[int, LoadResult]:
    """Append rows with one atomic, idempotent publish per node.

    No transaction spans the nodes, so a failure can leave only some of them loaded. Retrying the
    same call loads the rest. For a round-robin table, each row is routed by a hash of `hash_columns`
    (all columns by default), so it reaches the same node however the input is partitioned on retry.
    """
    publish_options = {
        "reliabilityLevel": NO_DUPLICATES,
        "loadId": load_id,
        "loadSequence": sequence,
        "ignoreNullability": True,
    }

    def publish_shard(shard: Table, shard_df: DataFrame = df) -> LoadResult:
        return load(shard_df, shard, "append", **options | publish_options)

    if table.existing_definition().policy == REPLICATED:
        return dict(
            zip(
                table.shards,
                parallel_map(table.spark, publish_shard, table.all_shards().values()),
            )
        )
    target_node = table.node_for(F.xxhash64(*map(named, hash_columns or df.columns)))
    pending_nodes = [
        node_no
        for node_no, shard in table.all_shards().items()
        if not shard.has_published(load_id, sequence)
    ]
    return table.distribute(
        df.filter(target_node.isin(pending_nodes)), target_node, publish_shard
    )


def deduplicate_shards(table: ShardedTable) -> None:
    """Deduplicate a round-robin table, keeping each distinct row on the lowest-numbered node that holds it.

    That node has the row both before and after its rewrite, and each rewrite is atomic. An
    interrupted job therefore loses no rows, and rerunning it completes the deduplication.
    """
    if table.existing_definition().policy != ROUND_ROBIN:
        raise PlacementRefused(f"{table.name} is meant to have each row on every node")

    def rewrite_shard(shard: Table, shard_df: DataFrame) -> LoadResult:
        overwrite_options = {"truncate": True, "reliabilityLevel": NO_DUPLICATES}
        return load(
            shard_df.drop(NODE_COLUMN),
            shard,
            "overwrite",
            **overwrite_options,
            **EXACT_COPY_OPTIONS,
        )

    df = table.read_nodes()
    data_columns = [named(name) for name in df.columns if name != NODE_COLUMN]
    table.distribute(
        df.groupBy(data_columns).agg(F.min(NODE_COLUMN).alias(NODE_COLUMN)),
        F.col(NODE_COLUMN),
        rewrite_shard,
    )


def repair_table(source_df: DataFrame, table: ShardedTable, key: str) -> DataFrame:
    """Reconcile a round-robin table with its source, which must be unique by `key`, and return the differences found.

    Only missing, unexpected, changed or duplicated keys are deleted and reloaded. Each node is
    updated atomically, so an interrupted repair is completed by the next run.
    """
    if table.existing_definition().policy != ROUND_ROBIN:
        raise PlacementRefused(f"{table.name} is meant to have each row on every node")
    differences_df = pin(find_load_differences(source_df, table.read(), key))
    if differences_df.isEmpty():
        return differences_df
    mismatched_keys_df = differences_df.select(named(key).alias("_key"))
    replacement = RowsWithSameKey((key,), removed=mismatched_keys_df)

    def repair_shard(shard: Table, shard_df: DataFrame) -> LoadResult:
        return load(
            shard_df,
            shard,
            "append",
            replacing=replacement,
            reliabilityLevel=NO_DUPLICATES,
            **EXACT_COPY_OPTIONS,
        )

    reload_df = source_df.join(
        mismatched_keys_df, named(key).eqNullSafe(F.col("_key")), "left_semi"
    )
    table.distribute(reload_df, table.node_for(F.xxhash64(named(key))), repair_shard)
    if remaining_count := find_load_differences(source_df, table.read(), key).count():
        raise CountMismatch(
            f"{remaining_count} keys of {table.name} still differ from the source"
        )
    return differences_df


def reshard(source_table: ShardedTable, target_table: ShardedTable) -> LoadResult:
    """Copy a table and its definition to other nodes and verify the row count. `source_table` is not modified.

    Round-robin tables are distributed row by row, which balances the shards without a shuffle.
    """
    definition = source_table.existing_definition()
    target_table.create(definition)
    return copy_table(
        source_table,
        target_table,
        dataPoolDistPolicy=definition.policy,
        dataPoolSpread=BY_ROW,
    )
