"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard has many virtual nodes on a hash ring. Keys are assigned in hash order, each to the next
virtual node clockwise whose shard has spare capacity. No shard can exceed its capacity, and adding
a shard moves few keys other than those assigned to it.

Keys on the same arc (between two adjacent virtual nodes) differ only in their order. The assignment
therefore depends only on the key count per arc, and a row's shard can be looked up from its rank on
the ring. This needs only one range-partitioned sort and built-in expressions.
"""

from __future__ import annotations

import hashlib
import json
import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.functions.frames import named
from loadbay.shared import pin


class SlotRange(NamedTuple):
    """A range of consecutive rows on the ring, assigned to consecutive slots of one shard."""

    first_rank: int
    shard: int
    first_slot: int


@dataclass(frozen=True)
class HashRing:
    """A consistent hash ring with bounded loads.

    `slack` is the fraction by which a shard may exceed the mean load. Higher values displace fewer keys.
    """

    shards: int
    virtual_nodes: int = 256
    slack: float = 0.0

    def __post_init__(self) -> None:
        if self.shards < 1 or self.virtual_nodes < 1 or self.slack < 0:
            raise ValueError(
                "a ring needs a shard, a virtual node and a slack of at least 0"
            )

    @cached_property
    def points(self) -> list[tuple[int, int]]:
        """The (position, shard) of every virtual node, in clockwise order."""

        def hash_position(name: str) -> int:
            return int.from_bytes(
                hashlib.blake2b(name.encode(), digest_size=8).digest(), signed=True
            )

        nodes = range(self.virtual_nodes)
        return sorted(
            (hash_position(f"{shard}/{node}"), shard)
            for shard in range(self.shards)
            for node in nodes
        )

    def capacities(self, row_count: int) -> list[int]:
        base_capacity, remainder = divmod(
            row_count + math.ceil(row_count * self.slack), self.shards
        )
        return [base_capacity + (shard < remainder) for shard in range(self.shards)]

    def place(self, arc_counts: Mapping[int, int]) -> list[SlotRange]:
        """Assign each arc's rows to slot ranges in one pass over the ring.

        Arc i ends at point i, and the arc after the last point wraps around to the first.
        """
        capacities = self.capacities(sum(arc_counts.values()))
        loads = [0] * self.shards
        slot_ranges, rank = [], 0
        for point, remaining in sorted(arc_counts.items()):
            while remaining:
                _, shard = self.points[point % len(self.points)]
                if assigned := min(remaining, capacities[shard] - loads[shard]):
                    slot_ranges.append(SlotRange(rank, shard, loads[shard]))
                loads[shard] += assigned
                rank = rank + assigned
                remaining = remaining - assigned
                point = point + 1
        return slot_ranges


def assign_shards(df: DataFrame, ring: HashRing, key: str = "doc_id") -> DataFrame:
    """Add `shard` and `slot` columns, where `slot` is a contiguous zero-based index within the shard.

    Without slack, shard sizes differ by at most one row. Null is treated as a regular key. Rows
    with duplicate keys get one slot each, in arbitrary order, and may overflow into several
    shards. With unique keys, the result is independent of the input partitioning.
    """
    # Sorting by source partition id as well lets a skewed key span several range partitions.
    sort_cols = {
        "position": F.xxhash64(named(key)),
        "key": named(key),
        "origin": F.spark_partition_id(),
    }
    row_struct = F.struct(*map(named, df.columns)).alias("row")
    sorted_df = df.select(
        row_struct, *(expr.alias(name) for name, expr in sort_cols.items())
    ).orderBy(*sort_cols)
    indexed_df = pin(
        sorted_df.select(
            "row",
            _count_below(
                [position for position, _ in ring.points], F.col("position")
            ).alias("arc"),
            F.spark_partition_id().alias("range"),
            F.monotonically_increasing_id().alias("number"),
        )
    )
    # Partitions and arcs share one sort order, so this collects at most (partitions + arcs) rows.
    groups = (
        indexed_df.groupBy("range", "arc")
        .agg(F.min("number").alias("first"), F.count("*").alias("rows"))
        .collect()
    )
    groups.sort(key=lambda group: group.first)
    arc_counts = Counter()
    rank_offsets = [0] * (1 + max((group.range for group in groups), default=0))
    for group, rank in zip(
        groups, accumulate((group.rows for group in groups), initial=0)
    ):
        arc_counts[group.arc] += group.rows
        rank_offsets[group.range] = rank - group.first
    slot_ranges = ring.place(arc_counts)

    ranked_df = indexed_df.withColumn(
        "rank", F.col("number") + F.get(_array_literal(rank_offsets), "range")
    )
    assigned_df = ranked_df.withColumn(
        "run", _count_below([r.first_rank for r in slot_ranges], F.col("rank") + 1) - 1
    )
    return assigned_df.select(
        *(
            F.col("row")[name].alias(name)
            for name in df.columns
            if name.lower() not in ("shard", "slot")
        ),
        F.get(_array_literal([r.shard for r in slot_ranges]), "run")
        .cast("int")
        .alias("shard"),
        (
            F.col("rank")
            + F.get(
                _array_literal([r.first_slot - r.first_rank for r in slot_ranges]),
                "run",
            )
        ).alias("slot"),
    )


def _array_literal(values: Sequence[int]) -> Column:
    """Build an array column from a single literal; a Python list would create one expression per element."""
    return F.from_json(F.lit(json.dumps(values)), "array<bigint>")


def _count_below(sorted_values: Sequence[int], value: Column) -> Column:
    """Count the elements of `sorted_values` that are less than `value`, using binary search."""
    array_col = _array_literal(sorted_values)
    steps = F.lit(
        [2**power for power in range(len(sorted_values).bit_length(), -1, -1)]
    )
    return F.aggregate(
        steps,
        F.lit(0),
        lambda low, step: F.when(
            F.get(array_col, low + step - 1) < value, low + step
        ).otherwise(low),
    )
