"""Range-partition a table on integer columns to read it in parallel over multiple connections."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.errors import InvalidOption
from loadbay.functions.frames import named, union_with_label
from loadbay.functions.sql_text import quote_identifier
from loadbay.plans.key_range import KeyRange
from loadbay.targets.base import Table

RANGE_COLUMN = "range_no"

# This quantile sketch size keeps each bound's rank error below 0.1% of the row count.
SKETCH_SIZE = 4096

# Sampling this many keys per range balances the range sizes to within about 5%.
KEYS_PER_RANGE = 400

_NEVER, _ALWAYS = "1 = 0", "1 = 1"


def compute_equal_width_bounds(lower: int, upper: int, num_ranges: int) -> list[int]:
    """Return the bounds that split the interval from `lower` to `upper` into equal-width ranges."""
    if lower > upper:
        raise InvalidOption("lowerBound", "is above upperBound")
    return sorted(
        {lower + (upper - lower) * i // num_ranges for i in range(1, num_ranges)}
    )


def compute_quantile_bounds(df: DataFrame, column: str, num_ranges: int) -> DataFrame:
    """Return bounds (`bound_no`, `upper_bound`) that split a column into ranges of near-equal row counts.

    Each task aggregates its rows into a small KLL sketch, which avoids a sort and tolerates skew. Unlike
    `percentile_approx`, the sketch preserves full 64-bit key precision.
    """
    quantiles = F.lit([i / num_ranges for i in range(1, num_ranges)])
    sketch = F.kll_sketch_agg_bigint(named(column), SKETCH_SIZE)
    bounds = F.when(
        F.count(named(column)) > 0, F.kll_sketch_get_quantile_bigint(sketch, quantiles)
    )
    bounds_df = df.agg(bounds.alias("bounds")).select(F.posexplode("bounds"))
    return bounds_df.selectExpr("pos + 1 AS bound_no", "col AS upper_bound")


def build_key_ranges(column: str, bounds: Sequence[int]) -> list[KeyRange]:
    """Build disjoint ranges covering all rows. The first and last are unbounded, and the first includes nulls."""
    return [
        KeyRange(column, lower, upper)
        for lower, upper in pairwise([None, *bounds, None])
    ]


def build_balanced_predicates(
    df: DataFrame, columns: Sequence[str], num_ranges: int
) -> list[str]:
    """Build disjoint SQL predicates that split all rows into near-equal ranges over a composite key.

    A single-column bound cannot split rows that share a skewed value or null, so the next column
    breaks ties. Bounds come from a small sample, which affects balance but not which rows are read.
    """
    keys_df = df.select(*map(named, columns))
    sample_size = KEYS_PER_RANGE * num_ranges
    sample = (
        keys_df.sample(min(1.0, sample_size / max(1, keys_df.count())), seed=0)
        .orderBy(*map(named, columns))
        .collect()
    )
    bounds = dict.fromkeys(
        tuple(sample[len(sample) * i // num_ranges])
        for i in range(1, num_ranges)
        if sample
    )
    bound_predicates = [
        _NEVER,
        *(_less_than_predicate(columns, bound) for bound in bounds),
        _ALWAYS,
    ]
    return [
        f"NOT ({lower}) AND ({upper})" for lower, upper in pairwise(bound_predicates)
    ]


def read_ranges(table: Table, splits: Sequence[KeyRange | str], **options) -> DataFrame:
    """Read key ranges or predicates in parallel, one connection each, adding their index as `range_no`."""

    def read_split(split: KeyRange | str) -> DataFrame:
        read = table.read_range if isinstance(split, KeyRange) else table.read
        return read(split, **{"numPartitions": 1, **options})

    return union_with_label(RANGE_COLUMN, dict(enumerate(map(read_split, splits))))


def _less_than_predicate(columns: Sequence[str], bound: Sequence[int | None]) -> str:
    """Build a null-safe predicate matching the rows that sort before `bound`, with nulls first."""
    if not columns:
        return _NEVER
    name = quote_identifier(columns[0])
    value = bound[0]
    tiebreaker = _less_than_predicate(columns[1:], bound[1:])
    if value is None:
        return f"{name} IS NULL AND ({tiebreaker})"
    return (
        f"{name} IS NULL OR {name} < {value} OR ({name} = {value} AND ({tiebreaker}))"
    )
